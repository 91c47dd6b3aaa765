"""Date and time expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates outside these years are treated as typos. This also bounds the length of a daily series.
MIN_YEAR = 1900
MAX_YEAR = 2100


def _clamp(value: Column, lower: int, upper: int) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def is_valid_month(year: Column, month: Column) -> Column:
    return year.between(MIN_YEAR, MAX_YEAR) & month.between(1, 12)


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date, returning null if it is invalid or outside the supported year range."""
    # Clamp the inputs: make_date fails on invalid values, and the optimizer may evaluate it before
    # any guard condition.
    start = F.make_date(
        _clamp(year, MIN_YEAR, MAX_YEAR), _clamp(month, 1, 12), F.lit(1)
    )
    in_month = (day >= 1) & ((day <= 28) | (day <= F.dayofmonth(F.last_day(start))))
    return F.when(
        is_valid_month(year, month) & in_month,
        F.date_add(start, _clamp(day, 1, 31) - 1),
    )


def year_month_key(year: Column, month: Column) -> Column:
    """Return a YYYYMM integer key. Invalid months map to 0, capping the cardinality at 2,413."""
    return F.when(is_valid_month(year, month), 100 * year + month).otherwise(0)


def zero_pad_month(month: Column) -> Column:
    """Cast a month to string without validation, zero-padding single characters for sorting."""
    text = month.cast("string")
    return F.when(F.length(text) == 1, F.concat(F.lit("0"), text)).otherwise(text)


def epoch_seconds(utc_time: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to whole seconds since the Unix epoch."""
    elapsed = utc_time - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.floor(elapsed.cast("decimal(20, 6)")).cast("bigint")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a TIMESTAMP_NTZ."""
    return F.trunc(timestamp.cast("date"), "week")


def start_of_day(date: str) -> Column:
    """Return the start of an ISO date as a TIMESTAMP_NTZ."""
    return F.lit(date).cast("timestamp_ntz")
