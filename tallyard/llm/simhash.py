"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming distance search."""

from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    count,
    explode,
    first,
    from_json,
    lit,
    min_by,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from tallyard.llm.batches import values
from tallyard.llm.corpus import (
    DOC_KEY,
    as_doc_id,
    key_columns,
    run_steps,
    text_bytes,
    unused_column_name,
    join_findings,
)
from tallyard.operators.graphs import connected_components
from tallyard.operators.skew import skew_join
from tallyard.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**16


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of UTF-8 encoded text as a signed 64-bit integer.

    Text is split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(data, shingle_words) for data in values(texts)], pa.int64()
        )

    return simhash(text)


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each connected
    component is identified by its smallest document id. Null and empty texts have fingerprint zero
    and are matched like any other. Fingerprints are deduplicated before the search, so exact
    duplicates are searched only once.
    """
    groups = run_steps(
        documents.sparkSession,
        lambda: _cluster_documents(documents, shingle_words, max_distance),
    )
    return join_findings(
        documents,
        groups,
        lambda findings: {
            "fingerprint": findings["fingerprint"],
            "component_id": as_doc_id(findings["first"]["doc"]),
        },
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the earliest document in each ``simhash_groups`` group.

    If that document has multiple rows, one is selected deterministically.
    """

    def find_canonical_documents() -> DataFrame:
        groups = _cluster_documents(documents, shingle_words, max_distance)
        return groups.filter(struct(*DOC_KEY) == col("first")).select(*DOC_KEY, "rows")

    canonical = run_steps(documents.sparkSession, find_canonical_documents)
    count_col = unused_column_name(documents, "rows")
    annotated = join_findings(
        documents, canonical, lambda findings: {count_col: findings["rows"]}
    )
    unique_rows = annotated.filter(col(count_col) == 1).drop(count_col)
    if canonical.filter(col("rows") > 1).isEmpty():
        return unique_rows
    duplicates = annotated.filter(col(count_col) > 1).drop(count_col)
    duplicates = duplicates.select(*key_columns(), struct("*").alias("row"))
    deduplicated = duplicates.groupBy(*DOC_KEY).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def find_hamming_edges(vertices: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``source``, ``target``) connecting nearby distinct ``fingerprint`` values.

    Two values within ``max_distance`` bits share a midpoint variant, so each value emits all
    variants within half that distance, rounded up. The number of values per variant is bounded by
    the size of that Hamming ball. Each is paired only with the value nearest to the variant, which
    is within ``max_distance`` of both endpoints of any edge with that midpoint. This gives the same
    connected components as the full edge set.
    """
    masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), num_flips)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    mask_array = from_json(lit(str(signed_masks)), "array<bigint>")
    mask, variant = col("mask"), col("variant")
    variants = vertices.select("fingerprint", explode(mask_array).alias("mask")).select(
        col("fingerprint").bitwiseXOR(mask).alias("variant"), "mask"
    )
    variant_window = Window.partitionBy("variant").orderBy(bit_count(mask), mask)
    nearest_mask = first(mask).over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    pairs = variants.select(
        variant.bitwiseXOR(nearest_mask).alias("source"),
        variant.bitwiseXOR(mask).alias("target"),
    )
    distance = bit_count(col("source").bitwiseXOR(col("target")))
    return pairs.filter(distance.between(1, max_distance)).distinct()


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's fingerprint, ``rows`` count and its cluster's ``first`` key."""
    fingerprint_col = fingerprint(text_bytes(), shingle_words).alias("fingerprint")
    doc_hashes = documents.select(*key_columns(), fingerprint_col).groupBy(
        *DOC_KEY, "fingerprint"
    )
    doc_hashes = materialize(doc_hashes.agg(count("*").alias("rows")))
    vertices = materialize(
        doc_hashes.groupBy("fingerprint").agg(F.min(struct(*DOC_KEY)).alias("first"))
    )
    # Repartition first: each row explodes into a Hamming ball, a fan-out that Spark cannot infer
    # from file sizes.
    edges = find_hamming_edges(vertices.repartition("fingerprint"), max_distance)
    members = materialize(connected_components(vertices, "fingerprint", edges))
    canonical_keys = materialize(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    groups = skew_join(
        members.select("fingerprint", "component"), canonical_keys, ["component"]
    )
    return skew_join(doc_hashes, materialize(groups.drop("component")), ["fingerprint"])


def _simhash(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)
