"""DuckDB reference SQL for the queries that load and clean readings."""

from tallyworks.plans.common_sql import (
    OBS_DATE,
    PADDED_MONTH,
    PARSED_READING_LINES,
    VALID_READING_LINES,
    VALID_TEMP,
    clean_name_sql,
    trim_sql,
    parse_integer_sql,
)


def _spelling_key_sql(name: str) -> str:
    single_spaced = rf"regexp_replace({name}, '[\t\n\r\pZ]+', ' ', 'g')"
    return rf"""lower(trim(regexp_replace({single_spaced}, '["\p{{Cc}}\p{{Cf}}]', '', 'g'), ' '))"""


def _canonical_spelling_sql(column: str) -> str:
    return f"""coalesce((
        SELECT first(name ORDER BY n DESC, name)
        FROM (SELECT {column} AS name, count(*) AS n FROM readings GROUP BY 1)
        WHERE {_spelling_key_sql("name")} = nullif({_spelling_key_sql(f"r.{column}")}, '')
    ), r.{column}) AS {column}"""


_TYPED_FIELDS = f"""
region, country, state, city, {parse_integer_sql("month", "INT")} AS month,
{parse_integer_sql("day", "INT")} AS day, {parse_integer_sql("year", "INT")} AS year, temp
"""

READ_READINGS = (
    f"SELECT {_TYPED_FIELDS} FROM {PARSED_READING_LINES} WHERE temp IS NOT NULL"
)

INGEST_READINGS = READ_READINGS

STREAM_INGEST_READINGS = (
    f"SELECT file_id, line_no, {_TYPED_FIELDS} FROM {VALID_READING_LINES}"
)

READ_CSV_INFERRED = """
SELECT nullif(region, '') AS region, nullif(country, '') AS country, nullif(state, '') AS state,
       nullif(city, '') AS city, month, day, year, temp
FROM readings
"""

LOAD_CSV_INFERRED = f"""
WITH columns (position, column_name) AS (
    VALUES (1, 'region'), (2, 'country'), (3, 'state'), (4, 'city'), (5, 'month'), (6, 'day'),
           (7, 'year'), (8, 'temp')
),
cells AS (
    SELECT unnest(range(1, 9)) AS place,
           unnest([region, country, state, city, month::VARCHAR, day::VARCHAR, year::VARCHAR,
                   temp::VARCHAR]) AS value
    FROM ({READ_CSV_INFERRED})
)
SELECT position, column_name,
       CASE count(value) WHEN 0 THEN 'string'
                         WHEN count({parse_integer_sql("value", "INT")}) THEN 'int'
                         WHEN count({parse_integer_sql("value")}) THEN 'bigint'
                         WHEN count(try_cast(value AS DOUBLE)) THEN 'double'
                         ELSE 'string' END AS data_type,
       count(place) AS n_rows, count(place) - count(value) AS n_null
FROM columns LEFT JOIN cells ON place = position GROUP BY position, column_name
"""

DROP_MISSING = "SELECT * FROM readings WHERE temp > -90 AND NOT isnan(temp)"

FILTER_EQUALS = "SELECT * FROM readings WHERE lower(region) = 'asia'"

EXPORT_REGION_READINGS = f"""
SELECT country, state, city, year, month, day, temp FROM ({DROP_MISSING})
WHERE lower(region) = 'asia'
"""

NORMALIZE_KEYS = f"""
SELECT *, lower(country) AS country_key, lower(city) AS city_key FROM (
    SELECT * REPLACE (coalesce({clean_name_sql("country")}, '') AS country,
                      coalesce({clean_name_sql("city")}, '') AS city)
    FROM readings)
"""

NORMALIZE_PLACE_KEYS = f"""
SELECT raw_country, raw_city, coalesce({clean_name_sql("raw_country")}, '') AS country,
       coalesce({clean_name_sql("raw_city")}, '') AS city, lower(country) AS country_key,
       lower(city) AS city_key, n
FROM (SELECT country AS raw_country, city AS raw_city, count(*) AS n FROM readings GROUP BY ALL)
"""

UNIFY_PLACE_NAMES = f"""
SELECT * REPLACE ({_canonical_spelling_sql("region")}, {_canonical_spelling_sql("country")}, {_canonical_spelling_sql("city")}) FROM readings r
"""

READING_COVERAGE = f"""
SELECT country, state, city, year, count(*) AS n_rows, count(*) FILTER (NOT valid) AS n_missing,
       count(*) FILTER (valid AND obs_date IS NULL) AS n_bad_date,
       count(DISTINCT obs_date) FILTER (valid) AS n_days,
       count(DISTINCT obs_date) FILTER (valid AND n_temps > 1) AS n_conflict_days
FROM (
    SELECT *, count(DISTINCT temp) OVER (PARTITION BY country, state, city, obs_date, valid)
        AS n_temps
    FROM (SELECT *, {VALID_TEMP} AS valid, {OBS_DATE} AS obs_date FROM readings))
GROUP BY country, state, city, year
"""

READING_FILE_AUDIT = f"""
SELECT file_id,
       CASE WHEN {trim_sql("line")} = '' THEN 'blank' WHEN region = 'Region' THEN 'header'
            WHEN n_fields < 8 THEN 'short' WHEN temp IS NULL THEN 'bad_temp'
            WHEN temp <= -90 THEN 'missing' ELSE 'valid' END AS verdict,
       count(*) AS n
FROM {PARSED_READING_LINES} GROUP BY ALL
"""

UPSERT_READINGS = f"""
SELECT country, state, city, year, month, day, temp, received_at FROM (
    SELECT *, {VALID_TEMP} AS valid FROM readings
    QUALIFY row_number() OVER (PARTITION BY country, state, city, year, month, day
                               ORDER BY received_at DESC, valid DESC, temp DESC) = 1)
WHERE valid
"""

REFRESH_MONTHLY_SUMMARY = f"""
SELECT region, country, {PADDED_MONTH} AS month, count(*) AS n, avg(temp) AS avg_temp,
       min(temp) AS min_temp, max(temp) AS max_temp
FROM {VALID_READING_LINES} GROUP BY 1, 2, 3
"""

STREAM_DEDUP_READINGS = "SELECT DISTINCT * EXCLUDE (received_at) FROM readings"
