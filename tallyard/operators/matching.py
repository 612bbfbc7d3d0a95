"""Stable matching of members to nearby sites with limited capacity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit

from tallyard.operators.proximity import nearest_sites
from tallyard.operators.ranking import first_per_key
from tallyard.operators.sequences import with_preceding_sum
from tallyard.sources.scratch import materialize, materialize_with_metrics

_POINT_COLUMNS = ["lon", "lat"]
_BLOCK_COLUMNS = [*_POINT_COLUMNS, "first", "size"]
_PROPOSAL_COLUMNS = ["choice", "site", "miles"]
# Initial number of candidate sites per point. Expanded only for points rejected by all of them.
_INITIAL_CHOICE_COUNT = 8


def stable_assignment(
    members: DataFrame, member_col: str, sites: DataFrame, site_col: str, capacity: int
) -> DataFrame:
    """Return the stable matching of members to sites as ``member_col``, ``site_col`` and ``miles``.

    Both sides prefer the shorter distance, then the lower id. Total capacity must cover all members.

    Runs deferred acceptance (Gale and Shapley, 1962) on blocks instead of individual members.
    Members at the same point share a preference list, so a contiguous range of them in id order
    (``size`` members from offset ``first``) proposes as one row and splits if it is only partially
    accepted. Individual members are read at the start and at the end.
    """
    members = members.select(member_col, *_POINT_COLUMNS)
    sites = sites.select(col(site_col).alias("site"), "site_lon", "site_lat")
    points, totals = materialize_with_metrics(
        members.groupBy(*_POINT_COLUMNS).agg(count("*").alias("size")),
        members=F.sum("size"),
    )
    site_count = sites.count()
    if (totals["members"] or 0) > site_count * capacity:
        raise ValueError(
            f"{site_count} sites of capacity {capacity} cannot take every member"
        )

    choice_count = _INITIAL_CHOICE_COUNT
    choices = materialize(_rank_candidate_sites(points, sites, choice_count))
    blocks = points.withColumn("first", lit(0)).join(
        choices.filter("choice = 1"), _POINT_COLUMNS
    )
    while True:
        decisions, metrics = materialize_with_metrics(
            _apply_capacity(blocks, capacity),
            turned_away=expr("any(kept < size)"),
            contested=expr("any(contested)"),
            out_of_choices=expr("any(site is null)"),
        )
        if not metrics["turned_away"]:
            assigned = _assign_members_to_sites(decisions, members, member_col)
            return assigned.select(member_col, col("site").alias(site_col), "miles")
        if metrics["contested"]:
            decisions = materialize(_break_ties_by_id(decisions, members, member_col))
        if metrics["out_of_choices"]:
            choice_count = min(4 * choice_count, site_count)
            expanded = _rank_candidate_sites(
                decisions.filter(col("site").isNull()), sites, choice_count
            )
            choices = materialize(choices.unionByName(expanded))
        blocks = _next_proposals(decisions, choices)


def _rank_candidate_sites(
    points: DataFrame, sites: DataFrame, choice_count: int
) -> DataFrame:
    nearest = nearest_sites(
        points.select(*_POINT_COLUMNS), sites, choice_count, tie_break="site"
    )
    return nearest.select(*_POINT_COLUMNS, "choice", "site", "miles")


def _apply_capacity(blocks: DataFrame, capacity: int) -> DataFrame:
    """Add each block's accepted member count (``kept``) and whether it ``fills`` its site.

    A block is ``contested`` if several points at exactly the same distance compete for the site's
    remaining capacity (``room``). These ties must be broken by member id.
    """
    by_miles = "partition by site order by miles"
    tie_window = f"{by_miles} range between current row and current row"
    windowed = blocks.selectExpr(
        "*",
        f"{capacity} - sum(size) over ({by_miles}, lon, lat, first) + size as free",
        f"sum(size) over ({tie_window}) as rivals",
        f"sum(size) over ({by_miles}) as no_farther",
        f"min((lon, lat)) over ({tie_window}) != max((lon, lat)) over ({tie_window}) as mixed",
    )
    return windowed.selectExpr(
        *blocks.columns,
        "if(site is null, 0, greatest(0, least(size, free))) as kept",
        "free between 1 and size as fills",
        f"{capacity} - no_farther + rivals as room",
        "site is not null and mixed and room between 1 and rivals - 1 as contested",
    )


def _break_ties_by_id(
    decisions: DataFrame, members: DataFrame, member_col: str
) -> DataFrame:
    tied = materialize(
        _expand_block_members(decisions.filter("contested"), members, member_col)
    )
    ranked = with_preceding_sum(tied, ["site"], [member_col], lit(1), "_ahead")
    resolved = ranked.groupBy(*decisions.drop("kept").columns).agg(
        count_if(col("_ahead") < col("room")).alias("kept")
    )
    return decisions.filter(~col("contested")).unionByName(resolved)


def _next_proposals(decisions: DataFrame, choices: DataFrame) -> DataFrame:
    """Keep the accepted part of each block and move the rejected part to its next feasible site.

    A rejected part that has exhausted its candidate sites gets a null site.
    """
    accepted = decisions.filter("kept > 0").selectExpr(
        *_POINT_COLUMNS, "first", "kept as size", *_PROPOSAL_COLUMNS
    )
    rejected = decisions.filter("kept < size").selectExpr(
        *_POINT_COLUMNS,
        "first + kept as first",
        "size - kept as size",
        "choice as tried",
    )
    full_sites = decisions.filter("fills").selectExpr("site", "miles as farthest")
    candidates = (
        rejected.join(choices, _POINT_COLUMNS)
        .join(full_sites, "site", "left")
        .filter("choice > tried and (farthest is null or miles <= farthest)")
        .select(*_BLOCK_COLUMNS, *_PROPOSAL_COLUMNS)
        .union(rejected.selectExpr(*_BLOCK_COLUMNS, "tried", "null", "null"))
    )
    return accepted.union(
        first_per_key(candidates, _BLOCK_COLUMNS, [isnull("site"), "choice"])
    )


def _expand_block_members(
    blocks: DataFrame, members: DataFrame, member_col: str
) -> DataFrame:
    """Expand ``blocks`` to one row per member, keeping the block columns."""
    matched = members.join(blocks, _POINT_COLUMNS, "left_semi")
    numbered = with_preceding_sum(
        matched, _POINT_COLUMNS, [member_col], lit(1), "_number"
    )
    offset = col("_number") - col("first")
    return (
        numbered.join(blocks, _POINT_COLUMNS)
        .filter(offset.between(0, col("size") - 1))
        .drop("_number")
    )


def _assign_members_to_sites(
    blocks: DataFrame, members: DataFrame, member_col: str
) -> DataFrame:
    """Assign each member its block's site. Only points with multiple blocks need a member sort."""
    block_count = count("*").over(Window.partitionBy(*_POINT_COLUMNS))
    blocks = materialize(
        blocks.select(
            *_BLOCK_COLUMNS, "site", "miles", (block_count > 1).alias("split")
        )
    )
    unsplit = members.join(blocks.filter(~col("split")), _POINT_COLUMNS)
    return unsplit.unionByName(
        _expand_block_members(blocks.filter("split"), members, member_col)
    )
