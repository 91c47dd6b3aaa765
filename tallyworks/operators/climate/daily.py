"""Deduplicate raw readings to one temperature per location and day.

A location is an exact ``(country, state, city)`` key, where the state may be null. Its time series
has at most one row per valid date regardless of the number of readings, which bounds window sizes.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions.dates import try_make_date
from tallyworks.operators.climate.cleaning import has_valid_temp

LOCATION_KEY = ["country", "state", "city"]
READING_KEY = [*LOCATION_KEY, "year", "month", "day"]

# Sorting is fastest with the highest-cardinality column first.
_CITY_FIRST_KEY = ["city", "state", "country"]


def reading_date() -> Column:
    """Return the date of a reading, or null if it is missing or invalid."""
    return try_make_date(F.col("year"), F.col("month"), F.col("day"))


def with_obs_date(readings: DataFrame) -> DataFrame:
    """Add ``obs_date`` and drop readings without a valid date."""
    return readings.withColumn("obs_date", reading_date()).filter(
        F.col("obs_date").isNotNull()
    )


def filter_dated_locations(readings: DataFrame) -> DataFrame:
    """Keep readings with a country, a city and a valid date, which is added as ``obs_date``."""
    return with_obs_date(
        readings.filter(F.col("country").isNotNull() & F.col("city").isNotNull())
    )


def get_daily_temperatures(
    readings: DataFrame, *, keep_missing: bool = False
) -> DataFrame:
    """Return ``(country, state, city, obs_date, temp)`` for every date with a valid reading.

    ``temp`` is the most recently received valid temperature, with ties going to the highest. With
    ``keep_missing``, dates with only placeholder values are kept with a null ``temp``. Aggregating
    by day before applying any window distributes a skewed location across many tasks.
    """
    latest_valid = F.max(F.when(has_valid_temp(), F.struct("received_at", "temp")))[
        "temp"
    ]
    return (
        filter_dated_locations(
            readings if keep_missing else readings.filter(has_valid_temp())
        )
        .groupBy("obs_date", *_CITY_FIRST_KEY)
        .agg(latest_valid.alias("temp"))
        .select(*LOCATION_KEY, "obs_date", "temp")
    )


def location_window(*extra_keys: Column | str) -> WindowSpec:
    """Return a window partitioned by location and any ``extra_keys``."""
    return Window.partitionBy(*_CITY_FIRST_KEY, *extra_keys)


def date_ordered_window(*extra_keys: Column | str) -> WindowSpec:
    """Return ``location_window`` ordered by ``obs_date``."""
    return location_window(*extra_keys).orderBy("obs_date")


def date_range_window(start: int, end: int) -> WindowSpec:
    """Return a location window from ``start`` to ``end`` calendar days after each row's date."""
    return location_window().orderBy(F.unix_date("obs_date")).rangeBetween(start, end)


def to_change_records(readings: DataFrame) -> DataFrame:
    """Convert readings to change records; a null ``temp`` is a tombstone for a location and day."""
    temp = F.when(has_valid_temp(), F.col("temp")).alias("temp")
    return readings.select(*READING_KEY, temp, "received_at")


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each location and day, including tombstones.

    Ties on ``received_at`` go to the highest temperature, with tombstones ranked last.
    """
    latest = F.max(F.struct("received_at", "temp")).alias("newest")
    # This is a sort-based aggregate, so a leading numeric key avoids most string comparisons.
    date_key = F.expr("(bigint(year) * 100 + month) * 100 + day")
    deduplicated = versions.groupBy(
        date_key, *_CITY_FIRST_KEY, "year", "month", "day"
    ).agg(latest)
    return deduplicated.select(*READING_KEY, "newest.temp", "newest.received_at")
