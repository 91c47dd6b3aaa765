"""Streaming jobs that validate, deduplicate and aggregate temperature readings."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import year_month_key, zero_pad_month
from tallyworks.operators.climate import capitals
from tallyworks.operators.climate.cleaning import has_valid_temp
from tallyworks.operators.climate.daily import with_obs_date
from tallyworks.operators.climate.summaries import mean_temp, summarize
from tallyworks.sources.readings import (
    READING_FIELDS,
    parse_reading_lines,
    with_numeric_dates,
)
from tallyworks.sources.tables import read_table
from tallyworks.storage.table import MergedTable, StoredTable
from tallyworks.streaming.memory import DistinctTable
from tallyworks.streaming.runner import (
    TriggerConfig,
    run_stream,
    read_file_path_stream,
    read_table_stream,
)

_READING_SCHEMA = (
    "region string, country string, state string, city string, month int, day int, year int,"
    " temp double"
)
_SUMMARY_KEYS = ("region", "country", "month")
_MONTH_KEYS = ("country", "year", "month")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def stream_ingest_readings(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Parse incoming raw lines, append valid readings to a typed table and quarantine the rest.

    The input is Parquet with columns (file_id, line_no, line). Each line is written exactly once,
    to one of the two tables.
    """
    schema = f"file_id bigint, line_no bigint, {_READING_SCHEMA}"
    readings_table = StoredTable(spark, f"{output_path}/readings", schema)
    quarantine_table = StoredTable(spark, f"{output_path}/quarantine")

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_reading_lines(lines_df).withColumnRenamed("verdict", "reason")
        is_valid = F.coalesce(has_valid_temp(), F.lit(False))
        valid_df = with_numeric_dates(parsed_df.filter(is_valid))
        readings_table.append(
            valid_df.select("file_id", "line_no", *READING_FIELDS), batch_id
        )
        invalid_df = parsed_df.filter(~is_valid).select(
            "file_id", "line_no", "line", "reason"
        )
        quarantine_table.append(invalid_df, batch_id)

    run_stream(
        read_table_stream(spark, input_path, "reading_lines", pace),
        output_path,
        process_batch,
        pace,
    )
    return readings_table.read()


def stream_dedup_readings(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append distinct readings, dropping duplicates and redeliveries however late they arrive.

    The output table doubles as the deduplication state, avoiding a second copy in a state store.
    Each batch scans only the months it contains and shuffles only the stored readings it matches.
    """
    schema = f"{_READING_SCHEMA}, period int"
    table = DistinctTable(spark, f"{output_path}/readings", schema, zone="period")
    period = year_month_key(F.col("year"), F.col("month")).alias("period")
    readings_df = read_table_stream(spark, input_path, "readings", pace).select(
        *READING_FIELDS, period
    )
    run_stream(readings_df, output_path, table.append, pace)
    return table.read().drop("period")


def _monthly_totals_table(spark: SparkSession, output_path: str) -> MergedTable:
    def sum_totals(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n", "total", "n_late"))
        return df.groupBy(*_MONTH_KEYS).agg(*sums)

    schema = (
        "country string, year int, month int, n bigint, total double, n_late bigint"
    )
    return MergedTable(spark, f"{output_path}/months", schema, sum_totals)


def monthly_temperatures(spark: SparkSession, output_path: str) -> DataFrame:
    """Read ``stream_monthly_temperature`` output as (country, year, month, n, avg_temp, n_late)."""
    totals_df = _monthly_totals_table(spark, output_path).read()
    return totals_df.select(
        *_MONTH_KEYS, "n", F.try_divide("total", "n").alias("avg_temp"), "n_late"
    )


def stream_monthly_temperature(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    grace_days: int = 7,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each country's monthly mean, with a cutoff ``grace_days`` after month end.

    Readings received after the cutoff are counted as late and excluded from the mean. Lateness is
    based on ``received_at``, not on processing time.
    """
    cutoff_date = F.date_add(F.last_day("obs_date"), grace_days)
    is_late = F.col("received_at").cast("date") > cutoff_date
    readings_df = read_table_stream(spark, input_path, "readings", pace)
    valid_df = with_obs_date(
        readings_df.filter(has_valid_temp() & F.col("country").isNotNull())
    )
    increments_df = valid_df.select(
        *_MONTH_KEYS,
        (~is_late).cast("bigint").alias("n"),
        F.when(is_late, 0.0).otherwise(F.col("temp")).alias("total"),
        is_late.cast("bigint").alias("n_late"),
    )
    run_stream(
        increments_df,
        output_path,
        _monthly_totals_table(spark, output_path).append,
        pace,
    )
    return monthly_temperatures(spark, output_path)


def capital_maxima_table(spark: SparkSession, output_path: str) -> MergedTable:
    """Return the ``stream_capital_max`` output table: (country_key, capital_key, n, max_temp)."""

    def merge_maxima(df: DataFrame) -> DataFrame:
        aggregations = F.sum("n").alias("n"), F.max("max_temp").alias("max_temp")
        return df.groupBy(capitals.JOIN_KEYS).agg(*aggregations)

    schema = "country_key string, capital_key string, n bigint, max_temp double"
    return MergedTable(spark, f"{output_path}/maxima", schema, merge_maxima)


def stream_capital_max(
    spark: SparkSession,
    input_path: str,
    capitals_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each listed capital's all-time maximum temperature, matching names by join key."""
    table = capital_maxima_table(spark, output_path)
    capitals_df = read_table(spark, capitals_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(capitals.capital_max_by_key(batch_df, capitals_df), batch_id)

    readings_df = read_table_stream(spark, input_path, "readings", pace).select(
        "country", "city", "temp"
    )
    run_stream(readings_df, output_path, process_batch, pace)
    return table.read()


def _summary_table(spark: SparkSession, output_path: str) -> MergedTable:
    schema = (
        "region string, country string, month string, n bigint, total double, min_temp double,"
        " max_temp double"
    )
    return MergedTable(
        spark,
        f"{output_path}/summary",
        schema,
        lambda df: summarize(df, *_SUMMARY_KEYS),
    )


def monthly_summary(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the count, mean, min and max per region, country and month as of the last refresh."""
    summary_df = _summary_table(spark, output_path).read()
    return summary_df.select(*_SUMMARY_KEYS, "n", mean_temp(), "min_temp", "max_temp")


def _deduplicate_landed_files(landed_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return the landed file paths, excluding redeliveries of the same source file."""
    source = F.regexp_replace("file", r"(/file_id=[^/]*)/[^/]*\z", "$1").alias("source")
    delivery_id = F.regexp_extract(
        "file", r"/part-\d+-([0-9a-f-]{36})[^/]*\z", 1
    ).alias("delivery")
    landed_df = landed_df.select(
        "file", source, delivery_id, F.lit(True).alias("is_new")
    )
    loaded_df = loaded_df.select("file", source, delivery_id, F.lit(False))
    first_delivery = F.min_by("delivery", F.struct("is_new", "delivery")).alias(
        "delivery"
    )
    first_deliveries_df = (
        landed_df.union(loaded_df).groupBy("source").agg(first_delivery)
    )
    return landed_df.join(first_deliveries_df, ["source", "delivery"]).select("file")


def refresh_monthly_summary(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally merge raw CSV files that have not been loaded yet into the monthly summary.

    A file is identified by its path or, if multipart, by its ``file_id=ID`` subdirectory. Only the
    parts of its first delivery are loaded; redeliveries are skipped without being opened. The
    ``loaded_files`` table records which batch loaded each path.
    """
    summary_table = _summary_table(spark, output_path)
    schema = "file string, batch_id bigint"
    loaded_files_table = StoredTable(spark, f"{output_path}/loaded_files", schema)

    def process_batch(landed_df: DataFrame, batch_id: int) -> None:
        new_files_df = _deduplicate_landed_files(landed_df, loaded_files_table.read())
        # Safe to collect: Spark has already listed at least this many paths to plan the batch.
        paths = [row.file for row in new_files_df.collect()]
        if not paths:
            return
        escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
        lines_df = spark.read.text(escaped_paths).toDF("line")
        readings_df = parse_reading_lines(lines_df).withColumn(
            "month", zero_pad_month(F.col("month"))
        )
        summary_table.append(summarize(readings_df, *_SUMMARY_KEYS), batch_id)
        loaded_files_table.append(
            new_files_df.selectExpr("file", f"bigint({batch_id}) AS batch_id"), batch_id
        )

    run_stream(
        read_file_path_stream(spark, input_path, pace), output_path, process_batch, pace
    )
    return monthly_summary(spark, output_path)
