"""Geocode records by city and state."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from tallyard.functions.geo import is_finite_point, miles_between
from tallyard.functions.text import clean

PLACE_KEY = ["city", "state"]


def with_place(df: DataFrame, city_col: str, state_col: str) -> DataFrame:
    """Add the normalized ``city`` and ``state`` columns used as the join key for places."""
    return df.withColumns({"city": clean(city_col), "state": clean(state_col)})


def gazetteer_entries(cities: DataFrame) -> DataFrame:
    """Return city, state, city_id, lon and lat for every entry that has a city and state.

    If either coordinate is missing or not finite, both are set to null.
    """
    lon = col("geo_location.lon")
    lat = col("geo_location.lat")
    is_valid = is_finite_point(lon, lat)
    named = with_place(
        cities.dropna(subset=["city_name", "state_abbr"]), "city_name", "state_abbr"
    )
    return named.select(
        *PLACE_KEY,
        "city_id",
        when(is_valid, lon).alias("lon"),
        when(is_valid, lat).alias("lat"),
    )


def deduplicate_places(cities: DataFrame) -> DataFrame:
    """Deduplicate entries with coordinates by city and state, keeping the lowest ``city_id``."""
    return (
        gazetteer_entries(cities)
        .filter(col("lon").isNotNull())
        .groupBy(*PLACE_KEY)
        .agg(
            F.min("city_id").alias("city_id"),
            min_by("lon", "city_id").alias("lon"),
            min_by("lat", "city_id").alias("lat"),
        )
    )


def geocode(
    df: DataFrame, places: DataFrame, city_col: str, state_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``places`` on normalized city and state.

    Each matching entry produces a row, so pass the output of ``deduplicate_places`` unless
    duplicates are intended.
    """
    return with_place(df, city_col, state_col).join(places, PLACE_KEY, how)


def hub_names(hubs: Sequence[tuple[str, str]]) -> list[str]:
    """Return a column prefix per (city, state): the city, plus the state if any city repeats."""
    cities = [city.strip().lower() for city, _ in hubs]
    names = (
        cities
        if len(set(cities)) == len(cities)
        else [" ".join(hub).lower() for hub in hubs]
    )
    return [re.sub(r"[^a-z0-9]+", "_", name) for name in names]


def with_hub_distances(
    points: DataFrame, places: DataFrame, hubs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Add a ``<hub>_miles`` distance column for each (city, state) hub.

    ``places`` must be deduplicated. The distance is null if the hub is not in ``places``.
    """
    for name, (city, state) in zip(hub_names(hubs), hubs):
        is_hub = (col("city") == clean(lit(city))) & (col("state") == clean(lit(state)))
        points = (
            points.withColumn(
                "_hub", places.filter(is_hub).select(struct("lon", "lat")).scalar()
            )
            .withColumn(
                f"{name}_miles", miles_between("lon", "lat", "_hub.lon", "_hub.lat")
            )
            .drop("_hub")
        )
    return points
