"""Temperature correlation between each city and its country's capital."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.climate.capitals import with_is_capital
from tallyworks.operators.climate.daily import LOCATION_KEY, get_daily_temperatures
from tallyworks.operators.climate.series import previous_day_temp
from tallyworks.operators.joins import prepare_for_skew_join
from tallyworks.storage.scratch import materialize


def capital_correlations(
    readings: DataFrame, capitals: DataFrame, min_days: int = 10
) -> DataFrame:
    """Return ``(country, state, city, n_days, correlation)`` for each non-capital location.

    Correlates day-over-day changes, since seasonality alone would make raw temperatures correlate.
    Changes are averaged across a country's capitals, so each location joins to one row per day.
    The correlation is null if either series is constant.
    """
    changes = (
        get_daily_temperatures(readings)
        .select(
            *LOCATION_KEY,
            "obs_date",
            (F.col("temp") - previous_day_temp()).alias("change")
        )
        .filter(F.col("change").isNotNull())
    )
    changes = materialize(with_is_capital(changes, capitals))
    capital_changes = (
        changes.filter("is_capital")
        .groupBy("country", "obs_date")
        .agg(F.avg("change").alias("capital_change"))
    )
    # corr fails on a constant series. Compare min and max, as rounding can leave stddev nonzero.
    city_change = F.col("change")
    capital_change = F.col("capital_change")
    both_vary = (F.min(city_change) < F.max(city_change)) & (
        F.min(capital_change) < F.max(capital_change)
    )
    stddev_product = F.stddev_pop(city_change) * F.stddev_pop(capital_change)
    correlation = F.when(
        both_vary,
        F.try_divide(F.covar_pop(city_change, capital_change), stddev_product),
    )
    return (
        changes.filter(~F.col("is_capital"))
        .join(prepare_for_skew_join(capital_changes), ["country", "obs_date"])
        .groupBy(LOCATION_KEY)
        .agg(F.count("*").alias("n_days"), correlation.alias("correlation"))
        .filter(F.col("n_days") >= min_days)
    )
