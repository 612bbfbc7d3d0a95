"""Exact nearest-neighbour and radius searches as equi-joins on a grid index.

Points are unit vectors in a recursively subdivided cube, so the poles and the antimeridian need no
special handling. Each site is indexed by its cell at every level. A point probes at most 27 cells,
at the level whose cell width matches its search radius. Points have ``lon`` and ``lat`` columns and
sites have ``site_lon`` and ``site_lat``; rows without coordinates never match.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    struct,
)

from tallyard.functions.geo import (
    chord_length,
    vector_to_lon_lat,
    miles_between,
    unit_vector,
)
from tallyard.operators.ranking import top_n
from tallyard.sources.scratch import materialize

# Level 0 is one cell, 4 earth radii wide; the cells of the finest level are a mile wide.
_FINEST_LEVEL = 14
# Pads the search radius by a few millimetres so rounding cannot exclude a site on the boundary.
_EPSILON = 1e-9
_AXES = ("_x", "_y", "_z")
_SITE_AXES = ("_site_x", "_site_y", "_site_z")


def as_sites(points: DataFrame) -> DataFrame:
    return points.withColumnsRenamed({"lon": "site_lon", "lat": "site_lat"})


def join_within_miles(
    points: DataFrame, sites: DataFrame, radius: Column | float
) -> DataFrame:
    """Join each point to every site at most ``radius`` miles away, adding the distance ``miles``.

    The radius may vary per point.
    """
    queries = _with_unit_vector(points, _AXES, "lon", "lat").withColumn(
        "_reach", chord_length(lit(radius))
    )
    pairs = _join_within_reach(queries, _build_site_index(sites))
    return pairs.filter(col("miles") <= radius).select(
        *points.columns, *sites.columns, "miles"
    )


def nearest_sites(
    points: DataFrame, sites: DataFrame, k: int = 1, tie_break: str | None = None
) -> DataFrame:
    """Join each distinct point row to its ``k`` nearest sites, with ``miles`` and rank ``choice``.

    Equidistant sites are ordered by the ``tie_break`` column; without one they share a rank and are
    all kept. ``sites`` is read twice, so callers should materialize it.
    """
    if tie_break:
        sites = top_n(sites, ["site_lon", "site_lat"], [tie_break], k, "_place").drop(
            "_place"
        )
    site_index = _build_site_index(sites)

    # Any cell with at least k sites bounds the search radius: none of them is farther away than
    # the farthest corner of their bounding box.
    bounding_boxes = site_index.groupBy("_cell").agg(
        count("*").alias("_sites"),
        *[F.min(site).alias(f"_low{axis}") for axis, site in zip(_AXES, _SITE_AXES)],
        *[F.max(site).alias(f"_high{axis}") for axis, site in zip(_AXES, _SITE_AXES)],
    )
    max_distance = _length([f"greatest({a} - _low{a}, _high{a} - {a})" for a in _AXES])
    queries = (
        _explode_grid_levels(_with_unit_vector(points, _AXES, "lon", "lat"), _AXES)
        .join(bounding_boxes.filter(col("_sites") >= k), "_cell", "left")
        .groupBy(*points.columns)
        .agg(coalesce(F.min(max_distance), lit(2.0)).alias("_reach"))
    )
    pairs = _join_within_reach(
        _with_unit_vector(queries, _AXES, "lon", "lat"), site_index
    )
    pairs = pairs.select(*points.columns, *sites.columns, "miles")
    order_by = ["miles", tie_break] if tie_break else ["miles"]
    return top_n(pairs, points.columns, order_by, k, "choice", keep_ties=not tie_break)


def diameters(points: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return the maximum pairwise distance in miles per key, or 0 for a single point.

    Distances from the point farthest from the centroid give a lower bound. By the triangle
    inequality, only points near the boundary can exceed it, so only those points are compared
    pairwise.
    """
    keys = list(keys)
    points = materialize(points.select(*keys, "lon", "lat").dropna().distinct())
    centre_lon, centre_lat = vector_to_lon_lat(
        *[F.sum(axis) for axis in unit_vector("lon", "lat")]
    )
    centres = points.groupBy(*keys).agg(
        centre_lon.alias("site_lon"), centre_lat.alias("site_lat")
    )
    miles = miles_between("lon", "lat", "site_lon", "site_lat")
    radii = materialize(
        points.join(centres, keys).select(*points.columns, miles.alias("out"))
    )
    outermost = radii.groupBy(*keys).agg(
        F.max(struct(col("out").alias("rim"), "lon", "lat")).alias("point")
    )
    lower_bounds = (
        radii.join(as_sites(outermost.select(*keys, "point.*")), keys)
        .groupBy(*keys, "rim")
        .agg(F.max(miles).alias(output_col))
    )
    candidates = radii.join(lower_bounds, keys).filter(
        col("out") + col("rim") > col(output_col)
    )
    candidate_sites = as_sites(
        candidates.select(*keys, "lon", "lat", col("out").alias("site_out"))
    )
    pair_distances = (
        candidates.join(candidate_sites, keys)
        .filter(col("site_out").between(col(output_col) - col("out"), col("out")))
        .select(*keys, miles.alias(output_col))
    )
    distances = lower_bounds.drop("rim").unionByName(pair_distances)
    return distances.groupBy(*keys).agg(F.max(output_col).alias(output_col))


def _with_unit_vector(
    df: DataFrame, axes: Sequence[str], lon: str, lat: str
) -> DataFrame:
    return df.dropna(subset=[lon, lat]).withColumns(
        dict(zip(axes, unit_vector(lon, lat)))
    )


def _length(components: Sequence[str]) -> Column:
    return sqrt(reduce(add, [expr(f"({part}) * ({part})") for part in components]))


def _cell_index_sql(position: str) -> str:
    """Return the SQL expression for a position's cell index along one axis at ``_level``."""
    return f"floor((least(greatest({position}, -1), 1) + 2) / 4 * shiftleft(1, _level))"


def _cell(x: str, y: str, z: str) -> Column:
    """Pack the level and the three cell indices into one join key, 16 bits each."""
    return expr(f"((_level * 65536L + {x}) * 65536 + {y}) * 65536 + {z}")


def _explode_grid_levels(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    levels = explode(sequence(lit(0), lit(_FINEST_LEVEL)))
    return df.withColumn("_level", levels).withColumn(
        "_cell", _cell(*map(_cell_index_sql, axes))
    )


def _build_site_index(sites: DataFrame) -> DataFrame:
    site_vectors = _with_unit_vector(sites, _SITE_AXES, "site_lon", "site_lat")
    return _explode_grid_levels(site_vectors, _SITE_AXES).drop("_level")


def _join_within_reach(points: DataFrame, site_index: DataFrame) -> DataFrame:
    level = f"cast(least(floor(log2(4 / _reach)), {_FINEST_LEVEL}) as int)"
    probes = points.withColumn("_reach", col("_reach") + _EPSILON)
    probes = probes.withColumn("_level", expr(level))
    for axis in _AXES:
        cell_range = f"sequence({_cell_index_sql(f'{axis} - _reach')}, {_cell_index_sql(f'{axis} + _reach')})"
        probes = probes.withColumn(f"_cell{axis}", explode(expr(cell_range)))
    chord_distance = _length(
        [f"{axis} - {site}" for axis, site in zip(_AXES, _SITE_AXES)]
    )
    return (
        probes.withColumn("_cell", _cell(*[f"_cell{axis}" for axis in _AXES]))
        .join(site_index, "_cell")
        .filter(chord_distance <= col("_reach"))
        .withColumn("miles", miles_between("lon", "lat", "site_lon", "site_lat"))
    )
