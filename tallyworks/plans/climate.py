"""Queries that summarize and model the temperatures in ``readings``."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import temperature as jobs
from tallyworks.operators.climate import (
    completeness,
    estimates,
    forecast,
    series,
    summaries,
    trends,
    zones,
)
from tallyworks.plans.running import (
    stage_capitals_file,
    new_output_path,
    run_streaming_job,
    run_batch_job,
)
from tallyworks.sources.lines import read_lines
from tallyworks.sources.tables import load_table
from tallyworks.storage import text_output
from tallyworks.streaming import readings as streams


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "readings")


def avg_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature of each region."""
    return summaries.avg_by_region(_load_readings(spark, data_dir))


def min_max_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum temperature of each region."""
    return summaries.min_max_by_region(_load_readings(spark, data_dir))


def yearly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Africa's yearly mean temperature."""
    return summaries.yearly_avg(_load_readings(spark, data_dir))


def yearly_avg_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Europe's yearly mean temperature, sorted by year."""
    return summaries.yearly_avg_sorted(_load_readings(spark, data_dir))


def avg_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature of each city in Jordan."""
    return summaries.avg_by_city(_load_readings(spark, data_dir))


def warmest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warmest cities in the US."""
    return summaries.warmest_cities(_load_readings(spark, data_dir))


def monthly_avg_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperatures in Asia, grouped and sorted by country and calendar month."""
    return summaries.monthly_avg_by_country(_load_readings(spark, data_dir)).orderBy(
        "country", "month"
    )


def temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean, min and max temperatures at city, country, region and world level."""
    return summaries.temperature_rollup(_load_readings(spark, data_dir))


def yearly_avg_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's yearly mean with its previous-year and overall means."""
    return summaries.yearly_avg_by_region(_load_readings(spark, data_dir))


def warmest_cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warmest cities in each country."""
    return summaries.warmest_cities_per_country(_load_readings(spark, data_dir))


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate temperature percentiles for each country."""
    return estimates.approx_percentiles(_load_readings(spark, data_dir))


def monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly climate normals for each location."""
    return series.monthly_normals(_load_readings(spark, data_dir))


def moving_avg_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's daily temperatures with a trailing 30-day moving average."""
    return series.moving_average(_load_readings(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily temperatures that are outliers for their location and calendar month."""
    return series.anomalies(_load_readings(spark, data_dir))


def yearly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean departure from local monthly normals by country and year."""
    return series.yearly_departures(_load_readings(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days above the location's 90th percentile."""
    return series.heat_waves(_load_readings(spark, data_dir))


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a location broke its record high for the calendar month."""
    return series.record_highs(_load_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a location has no valid readings."""
    return completeness.reading_gaps(_load_readings(spark, data_dir))


def fill_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperatures for days that have only missing-value placeholders."""
    return completeness.fill_missing_temperatures(_load_readings(spark, data_dir))


def warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's warming per decade and seasonal amplitude."""
    return trends.warming_trends(_load_readings(spark, data_dir))


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day temperatures from 2012 onward with a model trained on earlier years."""
    return forecast.next_day_forecast(_load_readings(spark, data_dir))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into six climate zones by their monthly mean temperatures."""
    return zones.climate_zones(_load_readings(spark, data_dir))


def _city_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    city_stats = summaries.summarize(
        _load_readings(spark, data_dir), "country", "city", "year"
    )
    return city_stats.drop("n", "total")


def write_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each city's yearly extremes as sorted, unquoted text and read the lines back."""
    path = new_output_path(spark)
    text_output.write_lines(
        _city_min_max(spark, data_dir), path, ["country", "city", "year"]
    )
    return read_lines(spark, path)


def write_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each region's temperature extremes to a single TSV file and read it back."""
    path = new_output_path(spark)
    extremes = min_max_by_region(spark, data_dir)
    text_output.write_tsv(extremes, path)
    return spark.read.csv(path, extremes.schema, sep="\t", multiLine=True)


def monthly_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV files and write sorted monthly mean temperatures for Asian countries."""
    return run_batch_job(
        jobs.monthly_temperature, load_table(spark, data_dir, "reading_lines")
    )


def temperature_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four temperature reports from raw CSV files."""
    lines = load_table(spark, data_dir, "reading_lines")
    return run_batch_job(
        jobs.temperature_report, lines, stage_capitals_file(spark, data_dir)
    )


def stream_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's monthly means and late-arrival counts from a stream of readings."""
    return run_streaming_job(
        streams.stream_monthly_temperature, _load_readings(spark, data_dir)
    )
