"""Frequent itemset mining. Itemsets are represented as sorted arrays of distinct strings."""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_intersect,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    get,
    posexplode,
    when,
)

from tallyard.sources.scratch import materialize, materialize_with_count


def frequent_itemsets(
    baskets: DataFrame, items: str, weight: str, min_support: int
) -> DataFrame:
    """Return each ``itemset`` and its support (total basket weight), if at least ``min_support``.

    Uses Apriori (Agrawal and Srikant, 1994): only frequent itemsets are extended, one item at a
    time. Each level is a plain aggregation that can spill to disk, whereas an FP-tree would have to
    hold all baskets containing a popular item in one task's memory.
    """
    prefixes = baskets.select(
        _empty_set().alias("itemset"), col(items).alias("rest"), weight
    )
    levels = []
    while True:
        candidates = prefixes.select(
            "*", posexplode("rest").alias("position", "item")
        ).select(
            array_append("itemset", col("item")).alias("itemset"),
            F.slice("rest", col("position") + 2, F.size("rest")).alias("rest"),
            weight,
        )
        support = candidates.groupBy("itemset").agg(F.sum(weight).alias(weight))
        frequent, count = materialize_with_count(
            support.filter(col(weight) >= min_support)
        )
        levels.append(frequent)
        # An itemset of size n + 1 is frequent only if all n + 1 of its subsets of size n are.
        if count <= len(levels):
            return reduce(DataFrame.unionByName, levels)
        prefixes = candidates.join(frequent, "itemset", "left_semi")
        if len(levels) == 1:
            # This list is small: at most the total weighted basket size divided by ``min_support``.
            frequent_items = frequent.select(collect_list(get("itemset", 0))).scalar()
            prefixes = prefixes.withColumn(
                "rest", array_intersect("rest", frequent_items)
            )
        grouped = prefixes.filter(F.size("rest") > 0).groupBy("itemset", "rest")
        prefixes = materialize(grouped.agg(F.sum(weight).alias(weight)))


def subsets(items: str, max_items: int) -> Column:
    """Return all non-empty subsets of an itemset known to have at most ``max_items`` items."""
    positions = range(max_items)
    index_sets = [
        indices for size in positions for indices in combinations(positions, size + 1)
    ]
    return array_compact(
        array(
            *[
                when(
                    F.size(items) > indices[-1],
                    array(*[get(items, i) for i in indices]),
                )
                for indices in index_sets
            ]
        )
    )


def contained_itemsets(
    df: DataFrame, items: str, itemsets: DataFrame, max_items: int
) -> DataFrame:
    """Return each row once per ``itemset`` in ``itemsets`` that is a subset of its ``items``.

    ``itemsets`` must be downward closed (include the subsets of each itemset). Only extensions
    present in ``itemsets`` are generated, to avoid enumerating every combination of a large basket.
    """
    extensions = materialize(
        itemsets.groupBy(
            F.slice("itemset", 1, F.size("itemset") - 1).alias("itemset")
        ).agg(collect_set(element_at("itemset", -1)).alias("_next"))
    )

    def extend_itemsets(level: DataFrame, next_items: Column) -> DataFrame:
        extended = array_append("itemset", col("_item")).alias("itemset")
        return level.withColumn("_item", explode(next_items)).select(
            *df.columns, extended
        )

    singletons = extensions.filter("size(itemset) = 0").select(
        explode("_next").alias("_item")
    )
    levels = [
        extend_itemsets(df.withColumn("itemset", _empty_set()), col(items)).join(
            singletons, get("itemset", 0) == col("_item"), "left_semi"
        )
    ]
    while len(levels) < max_items:
        prefixes = levels[-1].join(extensions, "itemset")
        levels.append(extend_itemsets(prefixes, array_intersect("_next", items)))
    return reduce(DataFrame.unionByName, levels)


def _empty_set() -> Column:
    return array().cast("array<string>")
