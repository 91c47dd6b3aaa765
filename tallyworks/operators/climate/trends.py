"""Estimate each location's seasonal cycle and long-term temperature trend."""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import MIN_YEAR, MAX_YEAR
from tallyworks.operators.climate.daily import LOCATION_KEY, get_daily_temperatures

_REFERENCE_DATE = "2000-01-01"
_DAYS_PER_YEAR = 365.25
_REGRESSION_TERMS = ("t", "sine", "cosine")


def _covariance_col_name(first: str, second: str) -> str:
    """Return the column name for the covariance of two variables."""
    return "cov_" + "_".join(sorted((first, second)))


def _determinant_sql(variables: tuple[str, ...]) -> str:
    """Build SQL for the determinant of the 3x3 covariance matrix of terms against ``variables``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_col_name(t, v) for v in variables] for t in _REGRESSION_TERMS
    )
    return f"({a} * ({e}*{i} - {f}*{h}) - {b} * ({d}*{i} - {f}*{g}) + {c} * ({d}*{h} - {e}*{g}))"


def _coefficient_sql(term: str) -> str:
    """Build SQL for one least-squares coefficient using Cramer's rule."""
    numerator_vars = tuple(
        "temp" if other == term else other for other in _REGRESSION_TERMS
    )
    return f"try_divide({_determinant_sql(numerator_vars)}, {_determinant_sql(_REGRESSION_TERMS)})"


def _bitmap_count_distinct(value_sql: str, span: int) -> Column:
    """Return a distinct-count aggregate for values within ``span`` consecutive integers.

    Each value sets a bit in a bitmap, which avoids the extra shuffle of ``count_distinct``.
    """
    n_words = math.ceil(span / 64)
    bit = f"pmod({value_sql}, {64 * n_words})"
    words = (
        f"if({bit} div 64 = {word}, shiftleft(1L, {bit} % 64), 0L)"
        for word in range(n_words)
    )
    return F.expr(" + ".join(f"bit_count(bit_or({word}))" for word in words))


def warming_trends(
    readings: DataFrame, min_days: int = 30, min_months: int = 4, min_years: int = 3
) -> DataFrame:
    """Fit ``a + b t + c sin(2 pi t) + d cos(2 pi t)`` to each location's daily series, t in years.

    Returns ``n_days``, ``trend_per_decade``, the seasonal ``amplitude`` and the ``rmse`` of the
    fit. Locations with too few days, calendar months or years to separate trend from seasonality
    are excluded. The fit needs only covariances, so it runs as a regular aggregation.
    """
    t = F.datediff("obs_date", F.lit(_REFERENCE_DATE)) / _DAYS_PER_YEAR
    terms = {"t": t, "sine": F.sin(math.tau * t), "cosine": F.cos(math.tau * t)}
    covariances = (
        F.covar_pop(*pair).alias(_covariance_col_name(*pair))
        for pair in combinations_with_replacement((*_REGRESSION_TERMS, "temp"), 2)
    )
    n_months = _bitmap_count_distinct("month(obs_date)", span=12)
    n_years = _bitmap_count_distinct("year(obs_date)", span=MAX_YEAR - MIN_YEAR + 1)
    location_fits = (
        get_daily_temperatures(readings)
        .withColumns(terms)
        .groupBy(LOCATION_KEY)
        .agg(
            F.count("*").alias("n_days"),
            ((n_months >= min_months) & (n_years >= min_years)).alias("is_spread"),
            *covariances,
        )
        .filter(F.col("is_spread") & (F.col("n_days") >= min_days))
        .withColumns(
            {
                f"{term}_weight": F.expr(_coefficient_sql(term))
                for term in _REGRESSION_TERMS
            }
        )
    )
    explained_var = sum(
        F.col(f"{term}_weight") * F.col(_covariance_col_name(term, "temp"))
        for term in _REGRESSION_TERMS
    )
    residual_var = F.greatest(
        F.col(_covariance_col_name("temp", "temp")) - explained_var, F.lit(0.0)
    )
    return location_fits.select(
        *LOCATION_KEY,
        "n_days",
        (10 * F.col("t_weight")).alias("trend_per_decade"),
        F.hypot("sine_weight", "cosine_weight").alias("amplitude"),
        F.sqrt(residual_var).alias("rmse"),
    )
