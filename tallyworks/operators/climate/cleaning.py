"""Filter out invalid readings and normalize location names."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.strings import clean_name, spelling_key
from tallyworks.operators.joins import broadcast_if_small, estimate_size_bytes
from tallyworks.storage.scratch import materialize

# Feeds use sentinels such as -99 for missing temperatures. Values at or below this are missing.
MISSING_TEMP_THRESHOLD = -90.0


def has_valid_temp() -> Column:
    """Check that ``temp`` is finite and not a sentinel. Supports Parquet predicate pushdown."""
    return (F.col("temp") > MISSING_TEMP_THRESHOLD) & (F.col("temp") < math.inf)


def drop_missing(
    df: DataFrame, col: str = "temp", threshold: float = MISSING_TEMP_THRESHOLD
) -> DataFrame:
    """Keep rows where ``col`` is strictly above ``threshold``. Nulls and NaNs are dropped."""
    return df.filter((F.col(col) > threshold) & ~F.isnan(col))


def filter_equals(
    df: DataFrame, col: str, value: str, ignore_case: bool = False
) -> DataFrame:
    """Keep rows where ``col`` equals ``value``. Whitespace is not trimmed."""
    if ignore_case:
        return df.filter(F.lower(col) == F.lower(F.lit(value)))
    return df.filter(F.col(col) == value)


def normalize_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Clean the names in ``cols`` and add a lowercase ``<col>_key`` for each.

    Nulls become empty strings.
    """
    cleaned = df.withColumns(
        {col: F.coalesce(clean_name(F.col(col)), F.lit("")) for col in cols}
    )
    return cleaned.withColumns({f"{col}_key": F.lower(col) for col in cols})


def count_location_spellings(readings: DataFrame) -> DataFrame:
    """Return each distinct raw country and city pair with its cleaned names, keys and row count."""
    spelling_counts = (
        readings.groupBy("country", "city")
        .agg(F.count("*").alias("n"))
        .withColumns({"raw_country": F.col("country"), "raw_city": F.col("city")})
    )
    return normalize_keys(spelling_counts, ["country", "city"]).select(
        "raw_country", "raw_city", "country", "city", "country_key", "city_key", "n"
    )


def standardize_spellings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace names in ``cols`` with the most frequent spelling per column and ``spelling_key``.

    Reports compare names exactly, so ``ASIA`` and ``"Asia"`` would otherwise be separate regions.
    Ties go to the first spelling in byte order. Blank names are left unchanged.
    """
    unpivoted_names = F.explode(
        F.create_map(*(part for col in cols for part in (F.lit(col), F.col(col))))
    )
    spelling_counts = materialize(
        df.select(unpivoted_names.alias("field", "spelling"))
        .groupBy("field", "spelling")
        .agg(F.count("*").alias("n"))
        .withColumn("key", spelling_key(F.col("spelling")))
    )
    canonical_spellings = (
        spelling_counts.filter(F.col("key") != "")
        .groupBy("field", "key")
        .agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("_usual"))
    )
    variants = materialize(
        spelling_counts.join(canonical_spellings, ["field", "key"]).filter(
            "spelling <> _usual"
        )
    )
    n_bytes = estimate_size_bytes(variants)
    standardized = df
    for col in cols:
        column_variants = variants.filter(F.col("field") == col)
        lookup = column_variants.select(F.col("spelling").alias(col), "_usual")
        joined = standardized.join(broadcast_if_small(lookup, n_bytes), col, "left")
        standardized = joined.withColumn(col, F.coalesce("_usual", col)).select(
            df.columns
        )
    return standardized
