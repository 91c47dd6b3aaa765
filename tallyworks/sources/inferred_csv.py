"""CSV readers that take column names from the header and infer types from the values."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import parse_decimal, parse_integer

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
_TYPES = ("int", "bigint", "double", "string")
_NON_FINITE = ("NaN", "Infinity", "+Infinity", "-Infinity", "Inf", "+Inf", "-Inf")


def _narrowest_type_index(text: Column) -> Column:
    """Return the ``_TYPES`` index of the narrowest type that fits a value, or null for null."""
    return (
        F.when(text.isin(*_NON_FINITE), _TYPES.index("double"))
        # Fast path for most strings: no finite number starts with a character that sorts after "9".
        .when(text >= ":", _TYPES.index("string"))
        .when(parse_integer(text, "int").isNotNull(), _TYPES.index("int"))
        .when(parse_integer(text).isNotNull(), _TYPES.index("bigint"))
        .when(parse_decimal(text).isNotNull(), _TYPES.index("double"))
        .when(text.isNotNull(), _TYPES.index("string"))
    )


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c1``, ``c2``, etc., since header names may contain dots or backticks."""
    return df.toDF(*(f"c{position}" for position in range(1, len(df.columns) + 1)))


def read_csv_text(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with headers, loading every column as a string. Empty fields become null.

    Reading fails if the files' headers differ other than by case. ``multi_line`` allows line breaks
    in quoted fields, but prevents a file from being split across tasks.
    """
    options = {"header": True, "escape": '"', "multiLine": multi_line}
    schema_df = spark.read.csv(path, **options)
    return spark.read.csv(
        path, schema_df.schema, enforceSchema=len(schema_df.inputFiles()) < 2, **options
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    *,
    text_columns: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with ``read_csv_text`` and cast each column to its inferred type.

    Each column gets the narrowest of int, bigint, double and string that fits its values across
    all files, which requires one full scan. Columns in ``text_columns`` (lowercase names) remain
    strings even if they look numeric.
    """
    raw_df = read_csv_text(spark, path, multi_line=multi_line)
    renamed_df = _rename_columns_by_position(raw_df)
    type_indices = renamed_df.select(
        [F.max(_narrowest_type_index(F.col(c))) for c in renamed_df.columns]
    ).first()
    types = (
        (
            "string"
            if type_index is None or name.lower() in text_columns
            else _TYPES[type_index]
        )
        for name, type_index in zip(raw_df.columns, type_indices or ())
    )
    cast_exprs = [
        F.col(column).cast(data_type)
        for column, data_type in zip(renamed_df.columns, types)
    ]
    return renamed_df.select(cast_exprs).toDF(*raw_df.columns)


def describe_columns(df: DataFrame) -> DataFrame:
    """Compute ``(position, column_name, data_type, n_rows, n_null)`` per column in one pass."""
    column_stats = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(f"c{position}")).alias("n_null"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    stats_df = _rename_columns_by_position(df).agg(
        F.array(*column_stats).alias("columns")
    )
    return stats_df.select(F.inline("columns"))
