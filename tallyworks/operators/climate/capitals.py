"""Readings matched against a list of capitals, ``(seq, country, capital)``.

The reports use different rules, and ``capital_match_audit`` shows what each of them catches:

=========  ==========================================================================
exact      Country and city equal the list's.
city only  The city equals a listed capital, whatever the country.
by key     Both names are equal once cleaned and lower-cased, see ``strings.name_key``.
=========  ==========================================================================

Wherever the result allows it, readings are reduced to one row per place before the join. A place
with a third of all readings is then one row like any other, and each spelling is cleaned only once.
Null names match nothing.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.defaults import RECENT_YEAR
from tallyworks.functions.numbers import format_two_decimals
from tallyworks.functions.strings import clean_name, name_key
from tallyworks.operators.climate.cleaning import has_valid_temp
from tallyworks.operators.climate.daily import with_obs_date
from tallyworks.operators.climate.summaries import avg_by, summarize
from tallyworks.operators.joins import broadcast_if_small, is_broadcastable
from tallyworks.storage.scratch import materialize

JOIN_KEYS = ["country_key", "capital_key"]

# The published sentence; its slots are the capital, the country and the mean.
SENTENCE_TEMPLATE = "%s is the capital of %s and its average temperature is %s"


def _with_capital_join_keys(capitals: DataFrame) -> DataFrame:
    keys = (name_key(F.col(name)) for name in ("country", "capital"))
    return capitals.withColumns(dict(zip(JOIN_KEYS, keys)))


def _with_location_join_keys(places: DataFrame) -> DataFrame:
    # For a key that could be null, a join would push a null check, and with it the whole cleaning,
    # below the aggregation and onto every reading.
    keys = (
        F.coalesce(name_key(F.col(name)), F.lit("")) for name in ("country", "city")
    )
    return places.dropna(subset=["country", "city"]).withColumns(
        dict(zip(JOIN_KEYS, keys))
    )


def _select_capital_locations(capitals: DataFrame) -> DataFrame:
    return capitals.select("country", F.col("capital").alias("city"))


def with_is_capital(rows: DataFrame, capitals: DataFrame) -> DataFrame:
    """Add whether a row's exact ``country`` and ``city`` are on the list."""
    listed = (
        _select_capital_locations(capitals)
        .distinct()
        .withColumn("is_capital", F.lit(True))
    )
    return rows.join(broadcast_if_small(listed), ["country", "city"], "left").fillna(
        False, ["is_capital"]
    )


def capital_max_lookup(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """``(country, city, max_temp)`` of each country's last listed capital, matched by key.

    Names are cleaned but keep the readings' case, so case variants stay apart. The list is looked
    up from a broadcast if it is small enough.
    """
    last_listed = (
        _with_capital_join_keys(capitals)
        .groupBy("country_key")
        .agg(F.max_by("capital_key", "seq").alias("capital_key"))
    )
    places = _with_location_join_keys(summarize(readings, "country", "city"))
    matched = places.join(broadcast_if_small(last_listed), JOIN_KEYS)
    names = (clean_name(F.col(name)).alias(name) for name in ("country", "city"))
    return matched.groupBy(*names).agg(F.max("max_temp").alias("max_temp"))


def capital_max_shuffle(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """``(country, capital, max_temp)`` of every listed capital, matched by key.

    Names are the cleaned spelling of the capital's last entry, so the readings' case variants
    merge. Both sides have one row per key when they meet in a sort-merge join.
    """
    spelling = F.struct(
        *(clean_name(F.col(name)).alias(name) for name in ("country", "capital"))
    )
    listed = (
        _with_capital_join_keys(capitals)
        .groupBy(JOIN_KEYS)
        .agg(F.max_by(spelling, "seq").alias("s"))
    )
    maxima = summarize(
        _with_location_join_keys(summarize(readings, "country", "city")), *JOIN_KEYS
    )
    return maxima.join(listed.hint("merge"), JOIN_KEYS).select("s.*", "max_temp")


def capital_max_by_key(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """``(country_key, capital_key, n, max_temp)`` of every listed capital that has readings."""
    places = _with_location_join_keys(summarize(readings, "country", "city"))
    listed = _with_capital_join_keys(capitals).select(JOIN_KEYS).distinct()
    return summarize(places.join(listed, JOIN_KEYS), *JOIN_KEYS).select(
        *JOIN_KEYS, "n", "max_temp"
    )


def capital_yearly_avg(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """``(country, year, avg_temp)`` of the cities named like a country's capitals.

    Only the city is matched, so a namesake abroad counts too. Several capitals pool into one mean,
    in which a capital that is listed twice weighs twice.
    """
    entries = (
        _select_capital_locations(capitals)
        .groupBy("country", "city")
        .agg(F.count("*").alias("times"))
    )
    paired = summarize(readings, "city", "year").join(entries, "city")
    weighted = paired.withColumns(
        {name: F.col(name) * F.col("times") for name in ("n", "total")}
    )
    return avg_by(weighted, "country", "year")


def _select_capital_avg_columns(means: DataFrame) -> DataFrame:
    return means.select(F.col("city").alias("capital"), "country", "avg_temp")


def capital_avg(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """``(capital, country, avg_temp)`` of every listed capital with readings, matched exactly."""
    means = avg_by(readings, "country", "city")
    return _select_capital_avg_columns(
        means.join(_select_capital_locations(capitals).distinct(), ["country", "city"])
    )


def capital_avg_broadcast(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """``capital_avg`` with the list sent to the scan, so that other cities are never aggregated.

    With a list too large to broadcast, this is plain ``capital_avg``.
    """
    listed = _select_capital_locations(capitals)
    if not is_broadcastable(listed):
        return capital_avg(readings, capitals)
    in_capitals = readings.join(F.broadcast(listed), ["country", "city"], "left_semi")
    return _select_capital_avg_columns(avg_by(in_capitals, "country", "city"))


def capital_avg_since(
    readings: DataFrame, capitals: DataFrame, min_year: int = RECENT_YEAR
) -> DataFrame:
    """``capital_avg`` over the readings from a year on."""
    return capital_avg(readings.filter(F.col("year") >= min_year), capitals)


def capital_sentences(capital_avgs: DataFrame) -> DataFrame:
    """Add ``final_output``, which states a row of ``capital_avg`` as a sentence."""
    sentence = F.format_string(
        SENTENCE_TEMPLATE, "capital", "country", format_two_decimals(F.col("avg_temp"))
    )
    return capital_avgs.withColumn("final_output", sentence)


def capital_hottest_days(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """``(country_key, capital_key, obs_date, max_temp)`` for all dates at a year's maximum."""
    spellings = _with_location_join_keys(readings.select("country", "city").distinct())
    matching = materialize(
        spellings.join(
            _with_capital_join_keys(capitals).select(JOIN_KEYS).distinct(), JOIN_KEYS
        )
    )
    days = (
        with_obs_date(readings.filter(has_valid_temp()))
        .join(broadcast_if_small(matching), ["country", "city"])
        .groupBy(*JOIN_KEYS, "obs_date")
        .agg(F.max("temp").alias("max_temp"))
    )
    year_max = F.max("max_temp").over(
        Window.partitionBy(*JOIN_KEYS, F.year("obs_date"))
    )
    flagged = days.withColumn("is_hottest", F.col("max_temp") == year_max)
    return flagged.filter("is_hottest").drop("is_hottest")


def capital_vs_country(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """Per country and year, the count and mean of its capitals' readings and of all its others.

    Names match exactly, and a year without a capital's reading gives no row.
    """
    keys = ["country", "city", "year"]
    cities = with_is_capital(summarize(readings.dropna(subset=keys), *keys), capitals)
    figures = []
    for side, belongs in (
        ("capital", F.col("is_capital")),
        ("other", ~F.col("is_capital")),
    ):
        n, total = (F.sum(F.when(belongs, F.col(name))) for name in ("n", "total"))
        figures += [
            F.zeroifnull(n).alias(f"n_{side}"),
            (total / n).alias(f"{side}_avg_temp"),
        ]
    return (
        cities.groupBy("country", "year").agg(*figures).filter(F.col("n_capital") > 0)
    )


def capital_match_audit(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """For each entry of the list, the number of readings it gets under each matching rule.

    ``is_last_listed`` marks the entries that ``capital_max_lookup`` uses.
    """
    places = materialize(
        summarize(readings, "country", "city").select("country", "city", "n")
    )
    rules = {
        "n_exact": (places, ["country", "city"]),
        "n_city_only": (places, ["city"]),
        "n_by_key": (_with_location_join_keys(places), JOIN_KEYS),
    }
    is_last = F.col("seq") == F.max("seq").over(Window.partitionBy("country_key"))
    audit = _with_capital_join_keys(capitals).withColumns(
        {
            "city": F.col("capital"),
            "is_last_listed": F.col("country").isNotNull() & is_last,
        }
    )
    for name, (rows, keys) in rules.items():
        audit = audit.join(rows.groupBy(keys).agg(F.sum("n").alias(name)), keys, "left")
    counts = (F.zeroifnull(name).alias(name) for name in rules)
    return audit.select("seq", "country", "capital", *counts, "is_last_listed")
