"""Tests for the order jobs on hand-computed cases."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyard.plans.orders.exports import clean_order_export
from tallyard.plans.orders.reports import urgent_order_report
from tests.comparing import assert_same_rows
from tests.tables import at

HEADER = "o_orderkey,o_custkey,o_orderdate,o_orderpriority,o_totalprice\n"


@pytest.mark.parametrize(
    ("prices", "price_order", "total", "keys"),
    [
        ([9.0, 80.0, 700.0, 1000.0], "highest", 1780, "3,2,1"),
        ([9.0, 80.0, 700.0, 1000.0], "text_asc", 1780, "3,2,1"),
        ([10.0, 20.0, 30.0, 40.0], "highest", 90, "3,2,1"),
        ([10.0, 20.0, 30.0, 40.0], "text_asc", 60, "0,1,2"),
    ],
)
def test_price_sort_modes(spark, make_source, prices, price_order, total, keys):
    source = make_source(
        customer=[(1, "AUTOMOBILE")],
        orders=[
            (n, 1, price, at("1997-01-01"), "1-URGENT")
            for n, price in enumerate(prices)
        ],
        lineitem=[(0, 7, 2.0, 5.0)],
    )
    row = urgent_order_report(spark, source, price_order=price_order).first()
    assert (row.total_spent, row.order_numbers) == (total, keys)
    assert (row.part_1_key, row.part_2_key) == (7, None)


def test_customers_without_line_items_do_not_count_toward_limit(spark, make_source):
    days = [at("1997-01-01") + timedelta(n) for n in range(10)]
    source = make_source(
        customer=[(n, "AUTOMOBILE") for n in range(10)],
        orders=[(n, n, 1.0, day, "1-URGENT") for n, day in enumerate(days)],
        lineitem=[(n, 1, 1.0, 1.0) for n in (0, 1, 8)],
    )
    report = urgent_order_report(spark, source, limit=2)
    assert [row.customer_key for row in report.collect()] == [8, 1]


def test_urgent_order_report_does_not_shuffle_line_items(
    spark, sample, setting, written_plans
):
    setting("spark.sql.autoBroadcastJoinThreshold", "50kB")
    urgent_order_report(spark, sample)
    (plan,) = [plan for plan in written_plans if "lineitem" in plan]
    assert "Exchange hashpartitioning(order_key" not in plan


def test_rejects_unknown_price_order(spark, empty):
    with pytest.raises(ValueError, match="price_order"):
        urgent_order_report(spark, empty, price_order="lowest")


def clean(spark, folder, csv_text: str):
    (folder / "export.csv").write_text(csv_text)
    paths = [f"{folder}/{name}" for name in ("export.csv", "orders", "rejects")]
    return clean_order_export(spark, *paths)


def test_export_cleaning(spark, tmp_path):
    # The malformed records are synthetic.
    lines = [
        '"1,234","5,678",1997-03-04,1-URGENT,"56,789.10"',
        '2,3,1997-03-04," 2-""HIGH"",\nnext line",-0.50',
        "3,3,1997-03-04,,1.00",
        "4,,1997-03-04,x,1.00",
        "5,3,1997-02-30,x,1.00",
        '6,3,1997-03-04,x,"12,345,678,901.00"',
        "n/a,3,1997-03-04,x,1.00",
    ]
    day = date(1997, 3, 4)
    assert_same_rows(
        clean(spark, tmp_path, HEADER + "\n".join(lines)).collect(),
        [
            (1234, 5678, day, "urgent", Decimal("56789.10")),
            (2, 3, day, ' 2-"high",\nnext line', Decimal("-0.50")),
            (3, 3, day, None, Decimal("1.00")),
        ],
    )
    rejects = spark.read.parquet(f"{tmp_path}/rejects").select("o_orderkey", "reason")
    assert dict(rejects.collect()) == {
        "4": "bad_customer_key",
        "5": "bad_order_date",
        "6": "bad_total_price",
        "n/a": "bad_order_key",
    }


def test_export_cleaning_fails_on_header_mismatch(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        clean(
            spark,
            tmp_path,
            HEADER.replace("o_custkey", "o_clerk") + "1,2,1997-03-04,x,1.00",
        )


def test_export_cleaning_is_idempotent_after_partial_failure(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    rejects_path = str(tmp_path / "rejects")
    export_path.write_text(HEADER + "1,2,1997-03-04,x,1.00\n2,,1997-03-04,x,1.00")
    with pytest.raises(Py4JJavaError):
        clean_order_export(
            spark, str(export_path), f"{export_path}/unwritable", rejects_path
        )
    for _ in range(2):
        assert (
            clean_order_export(
                spark, str(export_path), f"{tmp_path}/typed", rejects_path
            ).count()
            == 1
        )
    assert spark.read.parquet(rejects_path).count() == 1


def test_parses_string_keys_and_prices(spark, make_source):
    source = make_source(
        customer=[(1000, "automobile")], lineitem=[(1200, 7, 2.0, 5.0)]
    )

    def run_report(*prices: str | None) -> tuple:
        orders = {
            "o_orderkey": ["1,200", "30", "4"],
            "o_custkey": ["1,000"] * 3,
            "o_totalprice": prices,
            "o_orderdate": [at("1997-01-01")] * 3,
            "o_orderpriority": ["1-URGENT"] * 3,
        }
        pq.write_table(pa.table(orders), f"{source}/orders.parquet")
        return urgent_order_report(spark, source).first()[:4]

    expected = 1000, date(1997, 1, 1), Decimal("10900.10"), "1200,30,4"
    assert run_report("10,000.10", "900.00", "") == expected
    with pytest.raises(PySparkException, match="o_totalprice holds no number: n/a"):
        run_report("1.00", None, "n/a")
