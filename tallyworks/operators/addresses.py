"""Parse, deduplicate and validate raw address lines to produce one record per id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.delimited import get_csv_field, split_csv, with_parsed_column
from tallyworks.functions.numbers import parse_integer
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.storage.scratch import materialize

FIELDS = ("name", "town", "raw_state", "postcode", "street")


def with_id(record_lines: DataFrame) -> DataFrame:
    """Add ``id``, parsed from the first CSV field. It is null if the field is not an integer."""
    parsed = with_parsed_column(record_lines, "fields", split_csv(F.col("line"), 1))
    return parsed.withColumn(
        "id", parse_integer(get_csv_field(F.col("fields"), 0))
    ).drop("fields")


def get_latest_addresses(record_lines: DataFrame) -> DataFrame:
    """Return each ``id`` with the ``FIELDS`` of its latest line, null where missing or empty."""
    latest = (
        with_id(record_lines)
        .filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.max_by("line", F.struct("file_id", "line_no")).alias("line"))
    )
    parsed = with_parsed_column(
        latest, "fields", split_csv(F.col("line"), 1 + len(FIELDS))
    )
    field_cols = (
        F.nullif(get_csv_field(F.col("fields"), index), F.lit("")).alias(name)
        for index, name in enumerate(FIELDS, start=1)
    )
    return parsed.select("id", *field_cols)


def validate_states(addresses: DataFrame) -> DataFrame:
    """Add ``state`` and ``status`` by checking ``raw_state`` against the mode for its postcode.

    The status is ``unchecked`` if the postcode has no known state, ``filled`` if the address had no
    state, ``agrees`` if the two match case-insensitively, and ``conflict`` otherwise. On conflict,
    the address keeps its original state.
    """
    addresses = materialize(addresses)
    raw_state = F.col("raw_state")
    expected_state = F.col("usual")
    state_lookup = materialize(
        addresses.dropna(subset=["postcode", "raw_state"])
        .groupBy("postcode", "raw_state")
        .agg(F.count("*").alias("n"))
        .groupBy("postcode")
        .agg(F.min_by(raw_state, F.struct(-F.col("n"), raw_state)).alias("usual"))
    )
    status = (
        F.when(expected_state.isNull(), "unchecked")
        .when(raw_state.isNull(), "filled")
        .when(F.lower(raw_state) == F.lower(expected_state), "agrees")
        .otherwise("conflict")
    )
    state = F.when(F.col("status").isin("filled", "agrees"), expected_state).otherwise(
        raw_state
    )
    joined = addresses.join(broadcast_if_small(state_lookup), "postcode", "left")
    return joined.withColumn("status", status).select(
        "id", *FIELDS, state.alias("state"), "status"
    )
