"""Climate normals, moving averages and extremes for each location's daily temperature series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.climate.daily import (
    LOCATION_KEY,
    date_ordered_window,
    date_range_window,
    get_daily_temperatures,
    location_window,
)


def _daily_temperatures_with_month(readings: DataFrame) -> DataFrame:
    return get_daily_temperatures(readings).withColumn("month", F.month("obs_date"))


def previous_day_temp() -> Column:
    """Return the previous calendar day's temperature in a location's daily series, or null."""
    window = date_ordered_window()
    is_consecutive = F.datediff("obs_date", F.lag("obs_date").over(window)) == 1
    return F.when(is_consecutive, F.lag("temp").over(window))


def monthly_normals(readings: DataFrame) -> DataFrame:
    """Compute count, mean, exact median and sample stddev per location and calendar month."""
    by_month = _daily_temperatures_with_month(readings).groupBy(*LOCATION_KEY, "month")
    return by_month.agg(
        F.count("*").alias("n_days"),
        F.avg("temp").alias("avg_temp"),
        F.median("temp").alias("median_temp"),
        F.stddev_samp("temp").alias("stddev_temp"),
    )


def moving_average(readings: DataFrame, days: int = 30) -> DataFrame:
    """Return daily temperatures with a count and mean over the trailing ``days`` calendar days."""
    trailing_window = date_range_window(1 - days, 0)
    return get_daily_temperatures(readings).select(
        "*",
        F.count("*").over(trailing_window).cast("int").alias("n_days"),
        F.avg("temp").over(trailing_window).alias("avg_temp"),
    )


def anomalies(readings: DataFrame, z_threshold: float = 2.5) -> DataFrame:
    """Find days over ``z_threshold`` standard deviations from their location's monthly normal."""
    month_window = location_window("month")
    with_normals = _daily_temperatures_with_month(readings).select(
        *LOCATION_KEY,
        "obs_date",
        "temp",
        F.avg("temp").over(month_window).alias("normal_temp"),
        F.stddev_samp("temp").over(month_window).alias("stddev_temp"),
    )
    abs_deviation = F.abs(F.col("temp") - F.col("normal_temp"))
    stddev = F.col("stddev_temp")
    # Require a positive stddev, since the mean of identical values can be off by a rounding error.
    return with_normals.filter((stddev > 0) & (abs_deviation > z_threshold * stddev))


def yearly_departures(readings: DataFrame) -> DataFrame:
    """Return the mean departure from normal as ``(country, year, n_days, avg_departure)``.

    A plain yearly mean is biased by which locations and seasons have data, so each day is first
    compared with its location's monthly normal. Days whose normal is based on a single year are
    excluded, as that year would be compared with itself.
    """
    month_window = location_window("month")
    year = F.year("obs_date")
    departures = _daily_temperatures_with_month(readings).select(
        "country",
        year.alias("year"),
        (F.col("temp") - F.avg("temp").over(month_window)).alias("departure"),
        (F.min(year).over(month_window) < F.max(year).over(month_window)).alias(
            "spans_years"
        ),
    )
    return (
        departures.filter("spans_years")
        .groupBy("country", "year")
        .agg(F.count("*").alias("n_days"), F.avg("departure").alias("avg_departure"))
    )


def heat_waves(
    readings: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days above a per-location percentile.

    ``threshold`` is the exact nearest-rank percentile. A missing day ends a run.
    """
    rank_window = location_window().orderBy("temp")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    meets_percentile = 100 * F.row_number().over(rank_window) >= percentile * F.count(
        "*"
    ).over(full_window)
    hot_days = (
        get_daily_temperatures(readings)
        .withColumn("reaches", meets_percentile)
        .withColumn(
            "threshold",
            F.min(F.when(F.col("reaches"), F.col("temp"))).over(full_window),
        )
        .filter(F.col("temp") > F.col("threshold"))
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    run_id = F.date_sub("obs_date", F.row_number().over(date_ordered_window()))
    runs = (
        hot_days.withColumn("run", run_id)
        .groupBy(*LOCATION_KEY, "run")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count("*").cast("int").alias("n_days"),
            F.max("temp").alias("peak_temp"),
            F.max("threshold").alias("threshold"),
        )
    )
    return runs.filter(F.col("n_days") >= min_days).drop("run")


def record_highs(readings: DataFrame) -> DataFrame:
    """Find days that break their location's record high for the calendar month.

    ``previous_temp`` and ``previous_date`` describe the previous record. The first observation for
    a calendar month sets the initial record and is not returned.
    """
    month_window = date_ordered_window("month")
    running_max = F.max("temp").over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_high = F.col("previous_temp")
    return (
        _daily_temperatures_with_month(readings)
        .withColumn("previous_temp", running_max)
        .filter(previous_high.isNull() | (F.col("temp") > previous_high))
        .withColumn("previous_date", F.lag("obs_date").over(month_window))
        .filter(previous_high.isNotNull())
        .drop("month")
    )
