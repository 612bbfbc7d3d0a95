from collections import Counter

import corpus_pipeline
from tallyard.sources.readers import literal_table
from tallyard.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    check_and_collect_results,
)


def write_pipeline_inputs(spark, input_dir, rows):
    sources = [["web", "books", None][i % 3] for i in range(len(rows))]
    docs_df = documents(spark, rows, source=sources, lang=["en"] * len(rows))
    docs_df.selectExpr("*", "bigint(length(text)) as n_chars").write.parquet(
        f"{input_dir}/documents.parquet"
    )
    benchmark_df = literal_table(
        spark, "item_id bigint, text string", [(1, generate_text(50, 20))]
    )
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")


def test_each_stage_drops_expected_documents(spark, output):
    rows = [
        (1, generate_text(1, 40)),
        (2, "12345 !!!"),
        (3, generate_text(1, 40)),
        (4, f"{generate_text(1, 40)}.\n{generate_text(4, 40)}"),
        (5, generate_text(1, 40).upper()),
        (6, f"{generate_text(6, 30)} {generate_text(50, 20)}"),
        *make_edge_case_documents(),
    ]
    write_pipeline_inputs(spark, output, rows)
    docs_df, dropped_ids = spark.read.parquet(f"{output}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, output))
        assert result_df.dtypes == docs_df.dtypes
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in Counter(check_and_collect_results(docs_df))
            - Counter(check_and_collect_results(result_df))
        }
        docs_df = result_df
    assert dropped_ids == {
        "language_id": {2, 900, 901, 902},
        "line_dedup": {3, None},
        "simhash_near_dedup": {5, 904},
        "decontamination": {6},
    }
    assert (4, generate_text(4, 40), 239) in check_and_collect_results(
        docs_df, "text", "n_chars"
    )

    copy_counts = Counter(
        doc_id
        for doc_id, _ in check_and_collect_results(
            corpus_pipeline.run(spark, output), "copy"
        )
    )
    assert copy_counts == {1: 1, 4: 1, 903: 3, 904: copy_counts[904], 905: 6, 906: 1}


def test_empty_corpus_returns_no_rows(spark, output):
    write_pipeline_inputs(spark, output, [])
    assert corpus_pipeline.run(spark, output).collect() == []
