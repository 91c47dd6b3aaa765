"""Mean, minimum and maximum temperatures by region, country, city and time.

Every operator accepts raw readings or ``summarize`` output that includes its grouping columns, so
multiple reports can share one scan of the input. Placeholder values are excluded and duplicates are
counted. Means are always weighted by reading count, never computed as an average of averages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.defaults import (
    CITIES_COUNTRY,
    MONTHLY_REGION,
    SORTED_YEARS_REGION,
    WARMEST_CITIES_COUNTRY,
    YEARS_REGION,
)
from tallyworks.functions.dates import zero_pad_month
from tallyworks.operators.climate.cleaning import filter_equals, has_valid_temp
from tallyworks.operators.ranking import top_per_group


def _summary_merge_aggs() -> list[Column]:
    return [
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    ]


def summarize(readings: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate readings or a finer summary to ``(*keys, n, total, min_temp, max_temp)``."""
    if "temp" not in readings.columns:
        return readings.groupBy(*keys).agg(*_summary_merge_aggs())
    return (
        readings.filter(has_valid_temp())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.sum("temp").alias("total"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
        )
    )


def mean_temp() -> Column:
    """Compute ``avg_temp`` from a summary row's ``total`` and ``n``."""
    return (F.col("total") / F.col("n")).alias("avg_temp")


def avg_by(readings: DataFrame, *keys: str) -> DataFrame:
    """Return the mean temperature per group as ``(*keys, avg_temp)``."""
    return summarize(readings, *keys).select(*keys, mean_temp())


def avg_by_region(readings: DataFrame) -> DataFrame:
    """Return the mean temperature per region as ``(region, avg_temp)``."""
    return avg_by(readings, "region")


def min_max_by_region(readings: DataFrame) -> DataFrame:
    """Return the temperature range per region as ``(region, min_temp, max_temp)``."""
    return summarize(readings, "region").select("region", "min_temp", "max_temp")


def yearly_avg(readings: DataFrame, region: str = YEARS_REGION) -> DataFrame:
    """Return ``(year, avg_temp)`` across all countries in a region."""
    return avg_by(filter_equals(readings, "region", region), "year")


def yearly_avg_sorted(
    readings: DataFrame, region: str = SORTED_YEARS_REGION
) -> DataFrame:
    """Return ``yearly_avg`` sorted by year."""
    return yearly_avg(readings, region).orderBy("year")


def avg_by_city(readings: DataFrame, country: str = CITIES_COUNTRY) -> DataFrame:
    """Return ``(city, avg_temp)`` for one country, merging same-named cities across states."""
    return avg_by(filter_equals(readings, "country", country), "city")


def warmest_cities(
    readings: DataFrame, country: str = WARMEST_CITIES_COUNTRY, k: int = 10
) -> DataFrame:
    """Return the top ``k`` cities from ``avg_by_city``, warmest first, breaking ties by name."""
    return avg_by_city(readings, country).orderBy(F.desc("avg_temp"), "city").limit(k)


def monthly_avg_by_country(
    readings: DataFrame, region: str = MONTHLY_REGION
) -> DataFrame:
    """Return ``(country, month, avg_temp)`` across all years for a region (case-insensitive).

    ``month`` is a zero-padded string, so it sorts correctly and ``3`` is grouped with ``03``.
    """
    in_region = filter_equals(readings, "region", region, ignore_case=True)
    return avg_by(
        in_region.withColumn("month", zero_pad_month(F.col("month"))),
        "country",
        "month",
    )


def warmest_cities_per_country(readings: DataFrame, k: int = 10) -> DataFrame:
    """Return each country's ``k`` warmest cities as ``(country, position, city, n, avg_temp)``."""
    city_stats = summarize(
        readings.dropna(subset=["country", "city"]), "country", "city"
    )
    means = city_stats.select("country", "city", "n", mean_temp())
    ranked = top_per_group(means, ["country"], [F.desc("avg_temp"), "city"], k)
    return ranked.select("country", "position", "city", "n", "avg_temp")


def yearly_avg_by_region(readings: DataFrame) -> DataFrame:
    """Return each region's yearly mean with its previous-calendar-year and overall means."""
    yearly_stats = summarize(
        readings.dropna(subset=["region", "year"]), "region", "year"
    )
    region_window = Window.partitionBy("region")
    ordered_window = region_window.orderBy("year")
    is_consecutive = F.lag("year").over(ordered_window) + 1 == F.col("year")
    return yearly_stats.select(
        "region",
        "year",
        "n",
        mean_temp(),
        F.when(is_consecutive, F.lag(mean_temp()).over(ordered_window)).alias(
            "previous_avg_temp"
        ),
        (F.sum("total").over(region_window) / F.sum("n").over(region_window)).alias(
            "overall_avg_temp"
        ),
    )


def temperature_rollup(readings: DataFrame) -> DataFrame:
    """Compute count, mean, minimum and maximum at the city, country, region and world levels.

    ``level`` distinguishes nulls in the source data from nulls introduced by the rollup.
    """
    dimensions = ("region", "country", "city")
    level = (
        F.when(F.grouping("region") == 1, "world")
        .when(F.grouping("country") == 1, "region")
        .when(F.grouping("city") == 1, "country")
        .otherwise("city")
    )
    # Pre-aggregate by city so the rollup does not expand every reading into four rows.
    grouped = summarize(readings, *dimensions).rollup(*dimensions)
    return grouped.agg(level.alias("level"), *_summary_merge_aggs()).select(
        "level", *dimensions, "n", mean_temp(), "min_temp", "max_temp"
    )
