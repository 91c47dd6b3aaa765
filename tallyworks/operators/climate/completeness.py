"""Coverage metrics, gap detection and interpolation for temperature time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.climate.cleaning import has_valid_temp
from tallyworks.operators.climate.daily import (
    LOCATION_KEY,
    date_ordered_window,
    get_daily_temperatures,
    filter_dated_locations,
    reading_date,
)


def reading_coverage(readings: DataFrame) -> DataFrame:
    """Count total rows, invalid rows and days covered per location and year, including null keys.

    ``n_missing`` counts rows without a valid temperature, and ``n_bad_date`` counts rows with a
    valid temperature but an invalid date. The remaining rows cover ``n_days`` distinct dates, of
    which ``n_conflict_days`` have conflicting temperatures.
    """
    is_valid = F.coalesce(has_valid_temp(), F.lit(False))
    daily_counts = readings.groupBy(
        *LOCATION_KEY,
        "year",
        is_valid.alias("is_valid"),
        F.when(is_valid, reading_date()).alias("obs_date"),
    ).agg(F.count("*").alias("n"), (F.min("temp") < F.max("temp")).alias("in_conflict"))
    n = F.col("n")
    has_temp = F.col("is_valid")
    is_usable = F.col("obs_date").isNotNull()
    return daily_counts.groupBy(*LOCATION_KEY, "year").agg(
        F.sum(n).alias("n_rows"),
        F.sum(F.when(~has_temp, n).otherwise(0)).alias("n_missing"),
        F.sum(F.when(has_temp & ~is_usable, n).otherwise(0)).alias("n_bad_date"),
        F.count_if(is_usable).alias("n_days"),
        F.count_if(is_usable & F.col("in_conflict")).alias("n_conflict_days"),
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Return ``(country, state, city, first_date, last_date, n_days)`` for each gap in a series.

    Each location's observed days are packed into a bitmask per month, so only monthly rows are
    shuffled.
    """

    def get_last_observed_date(day_mask: Column) -> Column:
        return F.when(
            day_mask > 0, F.date_add("month_start", F.length(F.bin(day_mask)) - 1)
        )

    monthly_masks = (
        filter_dated_locations(readings.filter(has_valid_temp()))
        .groupBy(*LOCATION_KEY, F.trunc("obs_date", "month").alias("month_start"))
        .agg(F.expr("bit_or(shiftleft(1L, day - 1))").alias("days"))
    )
    month_window = Window.partitionBy(LOCATION_KEY).orderBy("month_start")
    # A gap can only end just before the start of a run: a set bit whose next lower bit is unset.
    run_starts = (
        monthly_masks.withColumn(
            "last_before_month",
            F.lag(get_last_observed_date(F.col("days"))).over(month_window),
        )
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .filter("bit_get(days & ~shiftleft(days, 1), bit) = 1")
    )
    run_start_date = F.date_add("month_start", "bit")
    previous_date = F.coalesce(
        get_last_observed_date(F.expr("days % shiftleft(1L, bit)")), "last_before_month"
    )
    gaps = run_starts.select(
        *LOCATION_KEY,
        F.date_add(previous_date, 1).alias("first_date"),
        F.date_sub(run_start_date, 1).alias("last_date"),
        (F.datediff(run_start_date, previous_date) - 1).alias("n_days"),
    )
    return gaps.filter(F.col("n_days") > 0)


def fill_missing_temperatures(readings: DataFrame) -> DataFrame:
    """Interpolate the temperature for each day that has only missing-value sentinels.

    ``filled_temp`` is linearly interpolated between the nearest valid days, ``date_before`` and
    ``date_after``. It is null if either side has no valid day.
    """
    date_window = date_ordered_window()
    valid_reading = F.when(F.col("temp").isNotNull(), F.struct("obs_date", "temp"))
    # Use lag/lead because an unbounded-following window frame would be rescanned for every row.
    daily_temps = (
        get_daily_temperatures(readings, keep_missing=True)
        .withColumn("known", valid_reading)
        .withColumn("before", F.expr("lag(known) IGNORE NULLS").over(date_window))
        .withColumn("after", F.expr("lead(known) IGNORE NULLS").over(date_window))
    )
    elapsed_days = F.datediff("obs_date", "before.obs_date")
    span_days = F.datediff("after.obs_date", "before.obs_date")
    interpolated = (
        F.col("before.temp")
        + (F.col("after.temp") - F.col("before.temp")) * elapsed_days / span_days
    )
    return daily_temps.filter(F.col("temp").isNull()).select(
        *LOCATION_KEY,
        "obs_date",
        F.col("before.obs_date").alias("date_before"),
        F.col("after.obs_date").alias("date_after"),
        interpolated.alias("filled_temp"),
    )
