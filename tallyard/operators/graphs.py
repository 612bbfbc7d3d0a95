"""Graph algorithms on edge lists with ``source`` and ``target`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyard.operators.skew import force_shuffle_join, skew_join
from tallyard.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_LINKS_PER_PIECE = 2**16
_EDGES_PER_TASK = 2**20


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component`` (the lowest node id in the component) and ``component_size`` to
    ``nodes``, which must be distinct.

    Uses randomized contraction until no edges remain, following Bögeholz, Brand and Todor,
    "In-database connected component analysis" (2020). Each iteration shrinks the graph by a
    constant factor, so even a long chain converges in a logarithmic number of iterations.
    """
    label_maps = []
    edges, edge_count = _distinct_edges(edges)
    while edge_count:
        label_maps.append(_merge_neighbours(edges, seed=len(label_maps)))
        for endpoint in ("source", "target"):
            edges = _relabel(edges, endpoint, label_maps[-1])
        edges, edge_count = _distinct_edges(edges)

    labelled = nodes.withColumn("_label", col(node_col))
    if label_maps:
        labels = label_maps.pop()
        while label_maps:
            labels = _relabel(label_maps.pop(), "label", labels)
        labelled = materialize(_relabel(labelled, "_label", labels))
    components = labelled.groupBy("_label").agg(
        F.min(node_col).alias("component"), count("*").alias("component_size")
    )
    return skew_join(labelled, materialize(components), ["_label"]).drop("_label")


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = ("source", "target")
    without_loops = edges.filter(col("source") != col("target"))
    ordered = without_loops.select(least(*endpoints), greatest(*endpoints)).toDF(
        *endpoints
    )
    return materialize_with_count(ordered.distinct())


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``label`` such that nodes with the same label are connected.

    Each node picks its neighbour with the lowest seeded hash. Its label is that neighbour or the
    neighbour's own pick, whichever hashes lower. The second hop contracts a star in one iteration.
    """
    symmetric_edges = edges.unionByName(edges.toDF("target", "source"))
    target_hash = xxhash64("target", lit(seed))
    picks = materialize(
        symmetric_edges.groupBy(col("source").alias("node")).agg(
            min_by("target", target_hash).alias("pick"),
            F.min(target_hash).alias("draw"),
        )
    )
    next_hops = picks.toDF("pick", "next_pick", "next_draw")
    label = when(col("next_draw") < col("draw"), col("next_pick")).otherwise(
        col("pick")
    )
    return materialize(
        skew_join(picks, next_hops, ["pick"]).select("node", label.alias("label"))
    )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    joined = df.join(labels.toDF(node_col, "_new"), node_col, "left")
    return joined.withColumn(node_col, coalesce("_new", node_col)).select(*df.columns)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node`` after a fixed number of iterations.

    ``nodes`` is a single column of distinct ids. A node distributes its score in proportion to the
    ``weight`` of its outgoing edges, or uniformly to all nodes if it has none. Scores sum to 1.
    """
    # Iterate on numeric surrogate keys, which are much cheaper to join on than string ids.
    node_index = nodes.toDF("node").withColumn("number", monotonically_increasing_id())
    node_index, node_count = materialize_with_count(node_index)
    node_index = force_shuffle_join(node_index)
    outgoing = edges.groupBy("source").agg(
        F.sum("weight").alias("outgoing"),
        ceil(count("*") / _LINKS_PER_PIECE).alias("pieces"),
    )
    source_nodes = materialize(
        outgoing.join(node_index.toDF("source", "sender"), "source")
    )
    transitions = (
        edges.join(force_shuffle_join(source_nodes), "source")
        .join(node_index.toDF("target", "number"), "target")
        .withColumn("share", col("weight") / col("outgoing") * damping)
        .withColumn("piece", pmod(xxhash64("number"), "pieces"))
        .select("sender", "number", "share", "piece", lit(1).alias("pieces"))
    )
    # Zero-weight self-loops keep nodes with no incoming links in every iteration's result, and
    # carry the number of salt buckets (``pieces``) for each node's outgoing links.
    salt_counts = node_index.select("number", lit(1).alias("pieces"))
    salt_counts = salt_counts.union(
        source_nodes.filter("pieces > 1").select("sender", "pieces")
    )
    links = transitions.union(
        salt_counts.select("number", "number", lit(0.0), lit(0), "pieces")
    )
    links, link_count = materialize_with_count(links)
    # A broadcast would send all scores through the driver in every iteration. Instead, persist the
    # pre-partitioned links and shuffle the scores; high-degree nodes are salted to limit skew.
    spark = nodes.sparkSession
    join_keys = ["sender", "piece"]
    parallelism = min(
        spark.sparkContext.defaultParallelism, link_count // _LINKS_PER_PIECE
    )
    num_partitions = max(parallelism, link_count // _EDGES_PER_TASK, 2)
    links = (
        links.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    # A score is the sum of incoming contributions plus a uniform share of the undistributed mass.
    salt_count = F.max("pieces").alias("pieces")
    incoming = salt_counts.groupBy("number").agg(lit(0.0).alias("received"), salt_count)
    base_score = 1 / max(node_count, 1)
    salt = explode(sequence(lit(0), col("pieces") - 1))
    try:
        for _ in range(iterations):
            scores = incoming.select("number", salt, "received").toDF(
                *join_keys, "received"
            )
            contribution = (col("received") + base_score) * col("share")
            incoming, metrics = materialize_with_metrics(
                links.join(force_shuffle_join(scores), join_keys)
                .groupBy("number")
                .agg(F.sum(contribution).alias("received"), salt_count),
                carried=coalesce(F.sum("received"), lit(0.0)),
            )
            base_score = (1 - metrics["carried"]) / max(node_count, 1)
    finally:
        links.unpersist()
    score = (col("received") + base_score).alias("score")
    return node_index.join(incoming, "number").select("node", score)
