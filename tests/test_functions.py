"""Edge-case tests for column expressions."""

import calendar
import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tallyard.functions import dates, geo, numbers, text
from tests.tables import at


@pytest.fixture
def value(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


def timestamp_ntz_literal(timestamp: str):
    return lit(timestamp).cast("timestamp_ntz")


@pytest.mark.parametrize(
    ("raw", "cleaned"),
    [
        (" Gary ", "gary"),
        ("\tGary", "\tgary"),
        ("ZÉLA ", "zéla "),
        (" ", ""),
        (None, None),
    ],
)
def test_clean_lowercases_and_trims_only_spaces(value, raw, cleaned):
    assert value(text.clean(lit(raw))) == cleaned


def test_strip_leading_treats_argument_as_character_set(value):
    assert value(text.strip_leading(lit("1-1-urgent"), "1-")) == "urgent"
    assert value(text.strip_leading(lit("2-high"), "1-")) == "2-high"


def test_full_name_requires_both_parts(value):
    assert value(text.full_name(lit("Al"), lit("Bo"))) == "Al Bo"
    assert value(text.full_name(lit("Al"), lit(None))) is None


def test_normalise_tags_drops_blanks_and_duplicates(value):
    tags = lit([' "Fig" ', "fig", None, " ", "éa", "b"])
    assert value(text.normalise_tags(tags)) == ["b", "fig", "éa"]
    assert value(text.normalise_tags(lit(None).cast("array<string>"))) == []


@pytest.mark.parametrize(
    ("amount", "rounded"),
    [
        (1.005, Decimal("1.01")),
        (-0.125, Decimal("-0.13")),
        (1e10, None),
        (math.nan, None),
    ],
)
def test_to_money_rounds_half_up_or_returns_null(value, amount, rounded):
    assert value(numbers.to_money(lit(amount))) == rounded


def test_parses_numbers_with_thousands_separators(value):
    assert value(numbers.parse_grouped_number(lit("1,234,567"), "bigint")) == 1234567
    assert value(numbers.parse_grouped_number(lit("n/a"), "bigint")) is None


def test_ratios_round_half_up_exactly(value):
    assert value(numbers.rounded_ratio(lit(201), lit(200))) == 1.01
    assert value(numbers.rounded_ratio(lit(1), lit(0))) is None


@pytest.mark.parametrize(
    ("day", "first_weekday", "start"),
    [
        (date(2024, 1, 7), calendar.SUNDAY, date(2024, 1, 7)),
        (date(2024, 1, 6), calendar.SUNDAY, date(2023, 12, 31)),
        (date(2024, 1, 7), calendar.MONDAY, date(2024, 1, 1)),
    ],
)
def test_week_start_in_spark_and_python(value, day, first_weekday, start):
    assert value(dates.week_of(lit(day), first_weekday)) == start
    assert dates.week_start(day, first_weekday) == start


def test_months_between_counts_month_boundaries(value):
    assert (
        value(dates.months_between(lit(date(2023, 12, 31)), lit(date(2024, 2, 1)))) == 2
    )


@pytest.mark.parametrize("day", ["2024-05-01", "1969-12-31"])
def test_second_boundaries_differ_from_elapsed_seconds(value, day):
    start = timestamp_ntz_literal(f"{day} 00:00:00.9")
    end = timestamp_ntz_literal(f"{day} 00:00:01.1")
    assert value(dates.second_boundaries_between(start, end)) == 1
    assert value(dates.elapsed_seconds(start, end)) == Decimal("0.2")


def test_timestamps_ignore_dst_in_session_time_zone(value, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    before_gap = timestamp_ntz_literal("2024-03-10 01:30:00")
    in_gap = timestamp_ntz_literal("2024-03-10 02:30:00.000001")
    assert (
        value(
            dates.second_boundaries_between(
                before_gap, timestamp_ntz_literal("2024-03-10 03:30:00")
            )
        )
        == 7200
    )
    round_trip = dates.timestamp_to_utc_ntz(dates.utc_ntz_to_timestamp(in_gap))
    assert value(round_trip) == at("2024-03-10 02:30:00.000001")


@pytest.mark.parametrize(
    ("a", "b", "metres"),
    [
        ((-87.6, 41.9), (-87.6, 41.9), 0),
        ((0.0, 0.0), (0.0, 1.0), 111_195.08),
        ((179.5, 0.0), (-179.5, 0.0), 111_195.08),
        ((10.0, 35.3), (-170.0, -35.3), 20_015_114.44),
    ],
)
def test_distances_in_both_directions(value, a, b, metres):
    for coords in ([*a, *b], [*b, *a]):
        assert value(geo.miles_between(*map(lit, coords))) == pytest.approx(
            metres / 1609
        )


def test_distance_is_null_for_null_coordinate(value):
    assert value(geo.miles_between(lit(1.0), lit(None), lit(2.0), lit(3.0))) is None


@pytest.mark.parametrize("lat", [math.nan, math.inf, -math.inf, None])
def test_is_finite_point_rejects_nan_infinity_and_null(value, lat):
    assert not value(geo.is_finite_point(lit(1.0), lit(lat).cast("double")))
