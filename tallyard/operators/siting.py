"""Facility location: selecting new sites from weighted demand points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    transform,
)

from tallyard.functions.geo import vector_to_lon_lat, miles_between, unit_vector
from tallyard.functions.numbers import sum_where
from tallyard.operators.proximity import as_sites, join_within_miles
from tallyard.sources.readers import literal_table
from tallyard.sources.scratch import materialize, materialize_with_metrics

Centre = tuple[float, float]

# Floating-point error can put the centroid of a single point up to this far from that point.
_SAME_POINT_MILES = 1e-9
_CELL_DEGREES = 1.0


def add_sites_greedily(
    points: DataFrame,
    id_col: str,
    weight_col: str,
    max_sites: int,
    tie_tolerance_miles: float,
) -> DataFrame:
    """Select up to ``max_sites`` points as sites, each time saving the most weighted miles.

    ``points`` must include ``current_miles``, the distance to the nearest existing site. Savings
    within ``tie_tolerance_miles`` of the best are tied, and the lowest integer in ``id_col`` wins.
    Returns one row per ``pick`` with that id, the remaining ``total_miles`` and the weight that the
    site ``gained``.

    One candidate per grid cell is evaluated first to get an upper bound on the savings in that cell.
    Only cells that could still hold the best site are fully evaluated. No pairs are materialized.
    """
    cell = struct(
        *[floor(col(axis) / _CELL_DEGREES).alias(axis) for axis in ("lon", "lat")]
    )
    points = materialize(
        points.select(id_col, weight_col, "lon", "lat", "current_miles")
    )
    candidates = points.select(id_col, cell, "lon", "lat").toDF(
        "candidate", "cell", "lon", "lat"
    )

    schema = f"pick int, {id_col} bigint, total_miles double, gained bigint"
    result = literal_table(points.sparkSession, schema)
    selected_ids = []
    while len(selected_ids) < max_sites:
        remaining_candidates = as_sites(
            candidates.filter(~col("candidate").isin(selected_ids))
        )
        best_site = _select_best_site(
            points, weight_col, remaining_candidates, tie_tolerance_miles
        )
        if best_site is None:
            break
        selected_ids.append(best_site.candidate)
        miles = miles_between(
            "lon", "lat", lit(best_site.site_lon), lit(best_site.site_lat)
        )
        current_miles = col("current_miles")
        updates = {
            "current_miles": least(current_miles, miles),
            "gained": miles < current_miles,
        }
        points = materialize(points.withColumns(updates))
        total_miles = F.sum(col(weight_col) * current_miles)
        gained_weight = sum_where(col("gained"), weight_col)
        result = result.union(
            points.select(
                lit(len(selected_ids)),
                lit(selected_ids[-1]),
                total_miles,
                gained_weight,
            )
        )
    return result


def _select_best_site(
    points: DataFrame,
    weight_col: str,
    candidates: DataFrame,
    tie_tolerance_miles: float,
) -> Row | None:
    points = points.repartition(
        points.sparkSession.sparkContext.defaultParallelism, "lon", "lat"
    )
    current_miles = col("current_miles")
    site_cols = ["site_lon", "site_lat"]

    def sum_savings(miles: Column) -> Column:
        return F.sum(col(weight_col) * greatest(current_miles - miles, lit(0.0)))

    def filter_near_best(scores: DataFrame, score_col: str) -> DataFrame:
        scores = materialize(scores)
        return scores.filter(
            col(score_col)
            >= scores.select(F.max("saving")).scalar() - tie_tolerance_miles
        )

    cell_centre = [(col("cell")[axis] + 0.5) * _CELL_DEGREES for axis in ("lon", "lat")]
    miles_to_centre = miles_between(*cell_centre, *site_cols)
    representatives = candidates.groupBy("cell").agg(
        min_by(struct(*site_cols), miles_to_centre).alias("scout"),
        (F.min(miles_to_centre) + F.max(miles_to_centre)).alias("spread"),
    )
    representatives, metrics = materialize_with_metrics(
        representatives.select("cell", "scout.*", "spread"),
        spread=coalesce(F.max("spread"), lit(0.0)),
    )
    exact_saving = sum_savings(col("miles")).alias("saving")
    bounds = (
        join_within_miles(points, representatives, current_miles + metrics["spread"])
        .groupBy("cell")
        .agg(exact_saving, sum_savings(col("miles") - col("spread")).alias("at_most"))
    )
    viable_candidates = materialize(
        candidates.join(filter_near_best(bounds, "at_most"), "cell", "left_semi")
    )
    # Every candidate joins to its own point, so it is scored even if it saves nothing.
    site_scores = (
        join_within_miles(points, viable_candidates, current_miles)
        .groupBy("candidate", *site_cols)
        .agg(exact_saving)
    )
    return filter_near_best(site_scores, "saving").orderBy("candidate").first()


def with_nearest_centre(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the nearest ``centre`` (1-based) from a short list, its coordinates and ``miles`` to it."""
    coordinates = ", ".join(f"array({lon!r}D, {lat!r}D)" for lon, lat in centres)
    candidates = transform(
        expr(f"cast(array({coordinates}) as array<array<double>>)"),
        lambda lon_lat, index: struct(
            miles_between("lon", "lat", lon_lat[0], lon_lat[1]).alias("miles"),
            (index + 1).alias("centre"),
            lon_lat[0].alias("centre_lon"),
            lon_lat[1].alias("centre_lat"),
        ),
    )
    return points.select("*", inline(array(array_min(candidates))))


def spherical_k_means(
    points: DataFrame,
    weight_col: str,
    centres: Sequence[Centre],
    tolerance_miles: float,
) -> list[Centre]:
    """Update ``centres`` until each is within the tolerance of its cluster's weighted centroid.

    Lloyd's algorithm never increases the sum of squared distances, so the result is at least as
    good as the initial centres. An empty cluster is reseeded at the point farthest from its
    assigned centre, or dropped if every point already coincides with a centre.
    """
    centroid_lon, centroid_lat = vector_to_lon_lat(
        *[F.sum(col(weight_col) * v) for v in unit_vector("lon", "lat")]
    )
    aggregates = [
        struct(centroid_lon, centroid_lat).alias("mass"),
        miles_between(centroid_lon, centroid_lat, "centre_lon", "centre_lat").alias(
            "drift"
        ),
        F.max(struct("miles", "lon", "lat")).alias("outlier"),
    ]
    centres, k = list(centres), len(centres)
    while centres:
        assigned = with_nearest_centre(points, centres)
        clusters = sorted(
            assigned.groupBy("centre", "centre_lon", "centre_lat")
            .agg(*aggregates)
            .collect()
        )
        outliers = [c.outlier for c in clusters if c.outlier.miles > _SAME_POINT_MILES]
        new_seeds = sorted(outliers, reverse=True)[: k - len(clusters)]
        converged = all(cluster.drift <= tolerance_miles for cluster in clusters)
        if converged and not new_seeds:
            return [(cluster.centre_lon, cluster.centre_lat) for cluster in clusters]
        centres = [tuple(cluster.mass) for cluster in clusters]
        centres += [(outlier.lon, outlier.lat) for outlier in new_seeds]
    return centres
