"""A one-day-ahead temperature forecast for every location."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.climate.daily import (
    LOCATION_KEY,
    date_ordered_window,
    date_range_window,
    get_daily_temperatures,
)
from tallyworks.operators.climate.series import previous_day_temp
from tallyworks.storage.scratch import materialize

_FEATURES = ("to_recent_days", "to_fortnight", "to_normal")


def _build_features(readings: DataFrame) -> DataFrame:
    """Compute three trailing means minus ``previous_temp``, dropping days where it is null."""
    month_window = date_ordered_window(F.month("obs_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    windows = date_range_window(-3, -1), date_range_window(-14, -1), month_window
    means = {
        name: F.avg("temp").over(window) for name, window in zip(_FEATURES, windows)
    }
    return (
        get_daily_temperatures(readings)
        .withColumns({"previous_temp": previous_day_temp(), **means})
        .filter(F.col("previous_temp").isNotNull())
        .withColumns(
            {name: F.zeroifnull(F.col(name) - F.col("previous_temp")) for name in means}
        )
    )


def _fit_weights(training: DataFrame) -> list[float]:
    """Fit least-squares weights to predict the temperature change; return zeros for empty input."""
    columns = (*_FEATURES, "(temp - previous_temp)")
    moment_exprs = (
        f"zeroifnull(sum({feature} * {column}))"
        for feature in _FEATURES
        for column in columns
    )
    moments = np.reshape(
        training.selectExpr(*moment_exprs).first(), (len(_FEATURES), -1)
    )
    weights = np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-9)[0]
    # Round to keep forecasts reproducible, since the last digits depend on summation order.
    return np.around(weights, 8).tolist()


def next_day_forecast(readings: DataFrame, test_from: str = "2012-01-01") -> DataFrame:
    """Train on dates before ``test_from`` and forecast the remaining dates one day ahead.

    The forecast adjusts the previous day's temperature towards three means: the last 3 days, the
    last 14 days and the location's earlier days in the same calendar month. One linear model shared
    by all locations learns the weights. Features use only data from before the forecast date.
    """
    features = materialize(_build_features(readings))
    is_test = F.col("obs_date") >= F.lit(test_from).cast("date")
    weights = _fit_weights(features.filter(~is_test))
    predicted_change = sum(
        weight * F.col(name) for weight, name in zip(weights, _FEATURES)
    )
    forecast = (F.col("previous_temp") + predicted_change).alias("forecast")
    return features.filter(is_test).select(
        *LOCATION_KEY, "obs_date", "temp", "previous_temp", forecast
    )
