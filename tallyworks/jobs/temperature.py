"""Temperature reports and exports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.defaults import (
    CITIES_COUNTRY,
    MONTHLY_REGION,
    RECENT_YEAR,
    SORTED_YEARS_REGION,
    WARMEST_CITIES_COUNTRY,
    YEARS_REGION,
)
from tallyworks.functions.delimited import with_parsed_column
from tallyworks.functions.numbers import parse_decimal, format_two_decimals
from tallyworks.operators.climate import capitals, summaries
from tallyworks.operators.climate.cleaning import drop_missing, filter_equals
from tallyworks.operators.climate.daily import READING_KEY
from tallyworks.session import run_concurrently
from tallyworks.sources.capitals import read_capital_entries
from tallyworks.sources.inferred_csv import read_csv_text
from tallyworks.sources.readings import read_readings
from tallyworks.sources.tables import read_table
from tallyworks.storage.scratch import materialize
from tallyworks.storage.text_output import (
    materialize_and_write_lines,
    write_lines,
    write_tsv,
)

# The finest grain any report needs. All reports roll up from a single summary at this grain.
_REPORT_GRAIN = ("region", "country", "city", "year")


def monthly_temperature(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    *,
    region: str = MONTHLY_REGION,
) -> DataFrame:
    """Write a region's mean temperature by country and calendar month, sorted, to a new directory."""
    readings = read_readings(spark, readings_path, numeric_dates=False)
    means = summaries.monthly_avg_by_country(readings, region)
    return materialize_and_write_lines(means, output_path, ["country", "month"])


def capital_max_last_listed(
    spark: SparkSession, readings_path: str, capitals_path: str, output_path: str
) -> DataFrame:
    """Write the maximum temperature of each country's last listed capital to a new directory."""
    max_temps = capitals.capital_max_lookup(
        read_readings(spark, readings_path), read_capital_entries(spark, capitals_path)
    )
    return materialize_and_write_lines(max_temps, output_path, ["country", "city"])


def capital_max_all_listed(
    spark: SparkSession, readings_path: str, capitals_path: str, output_path: str
) -> DataFrame:
    """Write the maximum temperature of every listed capital to a new directory."""
    max_temps = capitals.capital_max_shuffle(
        read_readings(spark, readings_path), read_capital_entries(spark, capitals_path)
    )
    return materialize_and_write_lines(
        max_temps, output_path, [F.lower("country"), F.lower("capital")]
    )


def temperature_report(
    spark: SparkSession,
    readings_path: str,
    capitals_path: str,
    output_root: str,
    *,
    region: str = SORTED_YEARS_REGION,
    country: str = WARMEST_CITIES_COUNTRY,
    k: int = 10,
) -> DataFrame:
    """Overwrite four report directories using a single scan of the raw temperature files.

    The reports cover min and max by region, one region's yearly means, one country's warmest cities
    and the capitals' yearly means. Returns unrounded (report, name, year, temp) rows.
    """
    readings = read_readings(spark, readings_path, numeric_dates=False)
    summary = materialize(summaries.summarize(readings, *_REPORT_GRAIN))
    extremes = summaries.min_max_by_region(summary)
    yearly_means = summaries.yearly_avg(summary, region)
    top_cities = summaries.warmest_cities(summary, country, k)
    capital_means = capitals.capital_yearly_avg(
        summary, read_capital_entries(spark, capitals_path)
    )

    formatted_mean = format_two_decimals(F.col("avg_temp")).alias("mean")
    outputs = {
        "region_extremes": extremes,
        "region_years": yearly_means.orderBy("year"),
        "warmest_cities": top_cities.select("city", formatted_mean),
        "capital_years": capital_means.select(
            "country", "year", formatted_mean
        ).orderBy("country", "year"),
    }
    write = partial(write_lines, replace=True)
    run_concurrently(
        spark,
        (partial(write, df, f"{output_root}/{name}") for name, df in outputs.items()),
    )

    all_years = F.lit("all")
    reports = [
        extremes.select(F.lit("region_min"), "region", all_years, "min_temp"),
        extremes.select(F.lit("region_max"), "region", all_years, "max_temp"),
        yearly_means.select(F.lit("region_year"), F.lit(region), "year", "avg_temp"),
        top_cities.select(F.lit("warmest_city"), "city", all_years, "avg_temp"),
        capital_means.select(F.lit("capital_year"), "country", "year", "avg_temp"),
    ]
    return reduce(DataFrame.union, reports).toDF("report", "name", "year", "temp")


def _read_readings_with_header(
    spark: SparkSession, path: str, multi_line: bool
) -> DataFrame:
    """Load CSV readings with case-insensitive headers, mapping ``AvgTemperature`` to ``temp``."""
    raw = read_csv_text(spark, path, multi_line=multi_line)
    renamed = raw.toDF(*(name.lower() for name in raw.columns))
    # Parse each value instead of inferring a schema, so the files are scanned once and an invalid
    # value only affects its own row.
    typed = with_parsed_column(
        renamed.withColumnRenamed("avgtemperature", "temp"),
        "temp",
        parse_decimal(F.trim("temp")),
    )
    return typed.withColumn("year", F.col("year").try_cast("bigint"))


def capital_report(
    spark: SparkSession,
    readings_path: str,
    capitals_path: str,
    output_root: str,
    *,
    region: str = YEARS_REGION,
    country: str = CITIES_COUNTRY,
    min_year: int = RECENT_YEAR,
    multi_line: bool = False,
) -> DataFrame:
    """Overwrite six single-file mean temperature reports from CSV files with headers.

    The reports cover means by region, by year for one region, by city for one country, by capital
    overall and since ``min_year``, and the latter formatted as sentences. Returns
    (report, name, country, avg_temp) rows.
    """
    readings = _read_readings_with_header(spark, readings_path, multi_line)
    capitals_df = read_csv_text(spark, capitals_path, multi_line=multi_line)
    summary = materialize(summaries.summarize(readings, *_REPORT_GRAIN))
    reports = {
        "region": summaries.avg_by_region(summary),
        "year": summaries.yearly_avg(summary, region),
        "city": summaries.avg_by_city(summary, country),
        "capital": capitals.capital_avg(summary, capitals_df),
        "capital_since": capitals.capital_avg_since(summary, capitals_df, min_year),
    }
    sentences = capitals.capital_sentences(reports["capital_since"]).select(
        "final_output"
    )
    outputs = {**reports, "sentences": sentences}
    run_concurrently(
        spark,
        (
            partial(write_tsv, df, f"{output_root}/{name}")
            for name, df in outputs.items()
        ),
    )

    labelled_reports = (
        df.select(
            F.lit(report).alias("report"),
            df[0].cast("string").alias("name"),
            "country" if "country" in df.columns else F.lit(None).alias("country"),
            "avg_temp",
        )
        for report, df in reports.items()
    )
    return reduce(DataFrame.union, labelled_reports)


def capital_sentences(
    spark: SparkSession,
    readings_path: str,
    capitals_path: str,
    output_path: str,
    *,
    min_year: int = RECENT_YEAR,
) -> DataFrame:
    """Write each capital's mean temperature since ``min_year`` as a sentence.

    Reads the typed readings and capitals tables and overwrites the output file.
    """
    readings = read_table(spark, readings_path)
    capitals_df = read_table(spark, capitals_path)
    means = capitals.capital_avg_since(readings, capitals_df, min_year)
    sentences = materialize(capitals.capital_sentences(means))
    write_tsv(sentences.select("final_output"), output_path)
    return sentences


def export_region(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    *,
    region: str = MONTHLY_REGION,
    replace: bool = False,
) -> DataFrame:
    """Export a region's readings as globally sorted text, excluding missing-value sentinels."""
    region_df = filter_equals(
        read_table(spark, readings_path), "region", region, ignore_case=True
    )
    valid_df = drop_missing(region_df).select(*READING_KEY, "temp")
    write_lines(valid_df, output_path, valid_df.columns, replace=replace)
    return valid_df
