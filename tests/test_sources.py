"""Tests for schema-enforced reads and for writing reports, scratch tables and stored tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, expr, lit

from tallyard.sources.folders import Folder
from tallyard.sources.readers import literal_table, read_table, repartition_small_table
from tallyard.sources.reports import publish, write_report
from tallyard.sources.schemas import SchemaError, conform_to_schema
from tallyard.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_path,
    short_lived_scratch,
)
from tallyard.sources.tables import Load, StoredTable
from tests.comparing import get_physical_plan, collect_rows
from tests.tables import at

COUNTS_SCHEMA = "day date, n int"


def counts(spark, *rows: tuple[int, int]):
    return literal_table(
        spark, COUNTS_SCHEMA, [(f"2024-01-{day:02d}", n) for day, n in rows]
    )


def collect_daily_counts(df) -> list[tuple[int, int]]:
    return sorted((day.day, n) for day, n in df.collect())


def test_schema_error_lists_all_invalid_columns(spark):
    df = spark.sql("select 'x' customer_id, true is_active")
    with pytest.raises(
        SchemaError, match="customer_id is string, not bigint; tag_id is missing"
    ):
        conform_to_schema(df, "customer_survey")


def test_casts_compatible_types_and_drops_extra_columns(spark):
    orders_df = spark.sql(
        "select 1 O_ORDERKEY, 2 o_custkey, 3.50 o_totalprice, date'2024-01-02' o_orderdate,"
        " 'p' o_orderpriority, 'extra' o_comment"
    )
    assert collect_rows(conform_to_schema(orders_df, "orders")) == [
        (1, 2, 3.5, at("2024-01-02"), "p")
    ]


def test_timezone_aware_timestamps_are_read_as_utc(spark, setting):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    actions_df = spark.sql(
        "select 1L user_id, date'2024-01-02' event_date,"
        " timestamp'2024-01-02 23:00:00Z' created_at, 'x' event_name"
    )
    assert conform_to_schema(actions_df, "event_rollup_table").first().created_at == at(
        "2024-01-02 23:00"
    )


@pytest.mark.parametrize("tags", ["""'["a", " b"]'""", """parse_json('["a", " b"]')"""])
def test_parses_json_tag_lists(spark, tags):
    recipes_df = spark.sql(f"select 'r' recipe_id, 'n' recipe_name, {tags} tag_list")
    assert conform_to_schema(recipes_df, "recipe").first().tag_list == ["a", " b"]


def test_reads_tables_from_catalog(spark):
    spark.sql("select 1L tag_id, 'fig' tag_property").createOrReplaceGlobalTempView(
        "recipe_tags"
    )
    assert collect_rows(read_table(spark, "catalog:global_temp", "recipe_tags")) == [
        (1, "fig")
    ]


def test_repartitions_only_tables_with_few_small_files(spark, output):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=parallelism).write.parquet(output)
    assert "Exchange" not in get_physical_plan(
        repartition_small_table(spark.read.parquet(output))
    )
    single_file_df = spark.read.parquet(str(next(Path(output).glob("*.parquet"))))
    assert repartition_small_table(single_file_df).rdd.getNumPartitions() == parallelism


def test_reports_are_sorted_across_files_and_never_overwritten(spark, output, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = list(range(499, -1, -1))
    report_df = write_report(spark.range(500), output, [desc("id")])
    files = sorted(Path(output).glob("*.parquet"))
    assert len(files) > 1
    assert [
        n for file in files for n in pq.read_table(file)["id"].to_pylist()
    ] == expected
    assert [row.id for row in report_df.collect()] == expected
    with pytest.raises(FileExistsError, match="other rows"):
        write_report(spark.range(1), output, ["id"])
    assert write_report(spark.range(500), output, [desc("id")]).count() == 500
    assert sorted(Path(output).glob("*.parquet")) == files


def test_failed_publish_leaves_no_partial_output(spark, tmp_path, output):
    with pytest.raises(PySparkException):
        publish(spark.range(3).select(expr("1 / id").alias("id")), output)
    assert list(tmp_path.iterdir()) == []
    assert publish(spark.range(3), output).count() == 3


def make_session_stub(spark, conf: dict[str, str]) -> SimpleNamespace:
    """Return a session stub with the given config, which cannot be changed on a running session."""
    attributes = {
        name: getattr(spark, name) for name in ("sparkContext", "_jvm", "_jsc")
    }
    return SimpleNamespace(conf=conf, **attributes)


def test_scratch_path_defaults_to_warehouse_dir(spark, output, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    path = scratch_path(
        make_session_stub(spark, {"spark.sql.warehouse.dir": output}), "step"
    )
    assert Path(path).parents[1] == Path(output)


def test_materialize_with_cleanup_deletes_intermediate_tables(spark):
    intermediates = []

    def double_ids():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].selectExpr("id * 2 as id")

    assert sorted(collect_rows(materialize_with_cleanup(double_ids))) == [
        (0,),
        (2,),
        (4,),
    ]
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediates[0].inputFiles()
    )


def test_short_lived_scratch_deletes_only_scratch_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with short_lived_scratch():
        scoped_df = materialize(spark.range(2))
        report_df = write_report(scoped_df, None, ["id"])
    assert (outer_df.count(), report_df.count()) == (1, 2)
    assert Folder(spark, scoped_df.inputFiles()[0].rsplit("/", 1)[0]).names() == []


def test_scratch_table_is_broadcast_only_below_threshold(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "100kB")
    large_df = spark.range(10**9)
    assert "BroadcastHashJoin" in get_physical_plan(
        large_df.join(materialize(spark.range(10)), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(materialize(spark.range(10**5)), "id")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, output, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(
            make_session_stub(spark, {"spark.sql.warehouse.dir": output}), "step"
        )
    configured_session = make_session_stub(spark, {"spark.checkpoint.dir": "hdfs:///x"})
    assert scratch_path(configured_session, "step").startswith("hdfs:///x/")


def test_stored_table_appends_and_replaces_partitions(spark, output):
    table = StoredTable(spark, output, COUNTS_SCHEMA, "day")
    assert (
        table.read().dtypes == [("day", "date"), ("n", "int")]
        and table.read().isEmpty()
    )
    assert table.append(counts(spark, (1, 10), (2, 20), (3, 30))) == table.partitions()
    table.append(counts(spark, (1, 11)))
    old_snapshot_df = table.read()
    table.replace(["2024-01-02", "2024-01-03"], counts(spark, (2, 21)))

    assert collect_daily_counts(StoredTable.open(spark, output).read()) == [
        (1, 10),
        (1, 11),
        (2, 21),
    ]
    assert collect_daily_counts(table.read(["2024-01-02", "2024-01-09"])) == [(2, 21)]
    assert collect_daily_counts(old_snapshot_df) == [(1, 10), (1, 11), (2, 20), (3, 30)]
    unreferenced_dirs = [Path(folder).name for folder in table.unlisted_folders()]
    assert unreferenced_dirs == ["day=2024-01-02", "day=2024-01-03"]


def test_failed_write_leaves_table_unchanged(spark, output):
    table = StoredTable(spark, output, COUNTS_SCHEMA, "day")
    table.append(counts(spark, (1, 10)), Load("first"))
    failing_df = counts(spark, (1, 1), (2, 0)).withColumn("n", expr("int(1 div n)"))
    with pytest.raises(PySparkException):
        table.replace(["2024-01-01"], failing_df, Load("second"))
    assert collect_daily_counts(table.read()) == [(1, 10)]
    assert table.has(Load("first")) and not table.has(Load("second"))


def test_stored_table_tracks_highest_version_per_load(spark, output):
    StoredTable(spark, output, COUNTS_SCHEMA, "day").append(
        counts(spark), Load("stream", 4)
    )
    table = StoredTable.open(spark, output)
    assert [table.has(Load("stream", version)) for version in (3, 4, 5)] == [
        True,
        True,
        False,
    ]


def test_compaction_preserves_rows_and_reduces_file_count(spark, output):
    table = StoredTable(spark, output, COUNTS_SCHEMA, "day")
    for n in range(3):
        table.append(counts(spark, (1, n)))
    table.compact(most_writes=2)
    assert collect_daily_counts(table.read()) == [(1, 0), (1, 1), (1, 2)]
    assert len(table.read().inputFiles()) == 1


def test_day_filter_prunes_partitions(spark, output):
    table = StoredTable(spark, output, COUNTS_SCHEMA, "day")
    table.append(counts(spark, (1, 10), (2, 20)))
    plan = get_physical_plan(table.read().filter(col("day") == date(2024, 1, 2)))
    assert "2024-01-02" in plan.split("PartitionFilters")[1]


def test_stored_table_rejects_schema_mismatch_and_missing_path(spark, output):
    table = StoredTable(spark, output, COUNTS_SCHEMA, "day")
    table.append(counts(spark, (1, 10)))
    with pytest.raises(SchemaError):
        StoredTable(spark, output, "day date, n string", "day")
    with pytest.raises(SchemaError):
        table.append(counts(spark, (1, 10)).withColumn("n", lit("text")))
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, f"{output}-elsewhere")


def test_published_file_is_never_overwritten(spark, output):
    folder = Folder(spark, output)
    folder.publish_text("listing", "één")
    with pytest.raises(FileExistsError):
        folder.publish_text("listing", "two")
    assert folder.read_text("listing") == "één"
