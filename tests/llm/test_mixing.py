import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyard.llm.mixing import mix_sources, plan_mix, allocate_by_weight
from tallyard.llm.queries import source_mix
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    check_and_collect_results,
    read_source_table,
)


@pytest.mark.parametrize(
    ("weights", "limits", "expected"),
    [
        ([5, 2, 1], [100, 100, 100], [50, 20, 10]),
        ([5, 2, 1], [20, 100, 100], [20, 40, 20]),
        ([5, 2, 1], [20, 30, 100], [20, 30, 30]),
        ([5, 2, 0], [0, 30, 100], [0, 30, 0]),
    ],
)
def test_redistributes_allocation_above_limits(weights, limits, expected):
    assert allocate_by_weight(80, np.array(weights), np.array(limits)) == pytest.approx(
        expected
    )


def test_each_sample_source_reaches_target_size(spark, sample):
    mix = {row.doc_id: row for row in source_mix(spark, sample).collect()}
    by_source = defaultdict(list)
    for document in read_source_table(sample):
        row = mix.pop(document["doc_id"])
        assert row.size == len(document["text"].encode().split())
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        by_source[document["source"]].append(row)
    groups = [by_source[name] for name in sorted(by_source)]
    sizes = np.array([sum(row.size for row in rows) for rows in groups])
    targets = allocate_by_weight(
        sizes.sum(), np.resize([5, 2, 1], len(sizes)), 3 * sizes
    )
    for rows, size, target in zip(groups, sizes, targets):
        assert {(row.source_size, row.target) for row in rows} == {(size, target)}
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=0.05)
    assert not mix


def test_sampling_preserves_language_distribution_and_is_deterministic(spark, setting):
    strata = (
        [("a", "en")] * 160
        + [("a", "fr")] * 40
        + [("b", "en")] * 40
        + [("b", "fr")] * 160
    )
    sources, languages = zip(*strata)
    rows = [(doc_id, generate_text(doc_id, 10)) for doc_id in range(len(strata))]
    docs_df = documents(spark, rows, source=sources, lang=languages)

    def collect_mix_plan(df):
        plan_df = plan_mix(df, {"a": 3, "b": 1}, ["lang"])
        return sorted(check_and_collect_results(plan_df, "size", "rate", "taken"))

    actual = collect_mix_plan(docs_df)
    rates = {stratum: row[2] for stratum, row in zip(strata, actual)}
    assert sum(row[3] for row in actual[:200]) == 3000
    # A single sampling rate per source would make 65% of the words English.
    assert (160 * rates["a", "en"] + 40 * rates["b", "en"]) / 400 == pytest.approx(
        0.5, abs=0.02
    )
    assert rates["a", "en"] / rates["a", "fr"] == pytest.approx(
        rates["b", "en"] / rates["b", "fr"]
    )
    setting("spark.sql.shuffle.partitions", "3")
    assert collect_mix_plan(docs_df.repartition(5)) == actual


def test_handles_edge_cases_and_capped_source(spark):
    rows = make_edge_case_documents()
    sources = ["empty"] * 3 + ["Small"] * 6 + [None]
    docs_df = documents(spark, rows, source=sources, lang=[None, "en"] * 5)
    mixed = check_and_collect_results(
        mix_sources(docs_df, [5, 2, 1], preserve=["lang"]), "size", "target", "copy"
    )
    assert Counter(row[0] for row in mixed) == {None: 3, 903: 3, 904: 6, 905: 6, 906: 1}
    assert {row[2] for row in mixed} == {3 * 323, 30_323 - 3 * 323}
    assert plan_mix(documents(spark, [], source=[]), [1]).collect() == []


def test_source_weights_take_precedence_over_language_distribution(spark):
    rows = [(doc_id, generate_text(doc_id, 10)) for doc_id in range(100)]
    docs_df = documents(spark, rows, source=["a", "b"] * 50, lang=["en", "fr"] * 50)
    actual = check_and_collect_results(
        plan_mix(docs_df, [9, 1], ["lang"]), "size", "taken"
    )
    assert [
        sum(row[2] for row in actual if row[0] % 2 == source_index)
        for source_index in (0, 1)
    ] == [900, 100]
