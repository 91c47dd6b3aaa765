"""Numeric expressions for parsing, validation, formatting and hash-based sampling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign, returning null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal such as ``+5`` or ``6.4E+01`` as a double, or return null if invalid.

    A plain cast is too lenient: it also accepts ``NaN``, ``Infinity``, ``7d`` and ``0x1p3``.
    """
    value = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(is_finite(value), value)


def format_two_decimals(value: Column) -> Column:
    """Format to exactly two decimal places, using half-even rounding on the exact binary value.

    For example, 2.675 gives ``2.67`` and 0.125 gives ``0.12``; ``format_string`` would round up.
    """
    return F.call_function("format_number", value, F.lit("0.00"))


def hash_uniform(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in the open interval (0, 1).

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    top_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12)
    return (top_bits + 0.5) / float(1 << 52)


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash rows uniformly and deterministically into buckets 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*cols), n_buckets).cast("int")
