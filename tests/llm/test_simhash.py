import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyard.llm.queries import near_duplicates
from tallyard.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    check_and_collect_results,
    read_documents,
)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bits = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_sample_groups_match_all_pairs_reference(spark, sample):
    fingerprints = {doc_id: simhash(text) for doc_id, text in read_documents(sample)}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = [
        (i, f"{fingerprints[i]:016x}", component_id)
        for i, component_id in connected_components(fingerprints, edges).items()
    ]
    assert sorted(map(tuple, near_duplicates(spark, sample).collect())) == sorted(
        expected
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_hamming_edges_preserve_connected_components(spark, distance):
    rng = random.Random(distance)
    value = -5
    fingerprints = set()
    for _ in range(150):
        for bit in rng.sample([*range(30), 63], rng.randint(1, 5)):
            value ^= -(2**63) if bit == 63 else 1 << bit
        fingerprints.add(value)
    pairs = combinations(fingerprints, 2)
    all_edges = {
        frozenset((a, b)) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = set(map(frozenset, find_hamming_edges(fingerprints_df, distance).collect()))
    assert edges <= all_edges
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, all_edges
    )


def test_handles_edge_case_documents(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "Two\tWORDS"),
        (2, "two words"),
        (3, "É"),
        (4, "é"),
    ]
    expected_components = {901: 900, 902: 900, None: 903, 2: 1}
    results = check_and_collect_results(
        simhash_groups(documents(spark, rows)), "fingerprint", "component_id"
    )
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in results
    ) == Counter(
        (doc_id, simhash(text), expected_components.get(doc_id, doc_id))
        for doc_id, text in rows
    )
    deduped = check_and_collect_results(drop_near_duplicates(documents(spark, rows)))
    assert sorted(doc_id for (doc_id,) in deduped) == [
        1,
        3,
        4,
        900,
        903,
        904,
        905,
        905,
        906,
    ]
    assert simhash_groups(documents(spark, [])).collect() == []
