"""DuckDB SQL fragments shared by the reference queries.

The reference queries express the expected results as directly as possible. They are not designed
to scale and share no logic with the operators under test.
"""


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def clean_name_sql(name: str) -> str:
    return rf"""regexp_replace(replace({trim_sql(name)}, '"', ''), '[^\x20-\x7E]', '', 'g')"""


def key(name: str) -> str:
    return f"lower({clean_name_sql(name)})"


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+')"
        f" THEN try_cast({expr} AS {sql_type}) END"
    )


def parse_double_sql(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def split_csv_sql(line: str) -> str:
    """Return SQL that splits a CSV line into a list of fields, preserving their quotes."""
    return f"""regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)"""


def parse_csv_field_sql(field: str) -> str:
    quoted_pattern = """'^"((?:[^"]|"")*)"?(.*)$'"""
    unescaped = f"""replace(regexp_extract({field}, {quoted_pattern}, 1), '""', '"')"""
    unquoted = f"{unescaped} || regexp_extract({field}, {quoted_pattern}, 2)"
    return trim_sql(
        f"""CASE WHEN starts_with({field}, '"') THEN {unquoted} ELSE {field} END"""
    )


VALID_TEMP = "coalesce(isfinite(temp) AND temp > -90, false)"

OBS_DATE = """
CASE WHEN year BETWEEN 1900 AND 2100 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
     THEN try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) END
"""

PADDED_MONTH = (
    "CASE WHEN length(month::VARCHAR) = 1 THEN '0' || month ELSE month::VARCHAR END"
)

VALID_READINGS = f"(SELECT * FROM readings WHERE {VALID_TEMP})"

DATED_READINGS = f"""(
    SELECT * FROM (SELECT *, {OBS_DATE} AS obs_date FROM readings) WHERE obs_date IS NOT NULL
)"""

DAILY_TEMPERATURES = f"""(
    SELECT country, state, city, obs_date, temp FROM {DATED_READINGS}
    WHERE country IS NOT NULL AND city IS NOT NULL AND {VALID_TEMP}
    QUALIFY row_number() OVER (
        PARTITION BY country, state, city, obs_date ORDER BY received_at DESC, temp DESC) = 1
)"""

PARSED_READING_LINES = f"""(
    SELECT * EXCLUDE (temp_text), {parse_double_sql("temp_text")} AS temp FROM (
        SELECT file_id, line_no, line, len(f) AS n_fields,
               {parse_csv_field_sql("f[1]")} AS region, {parse_csv_field_sql("f[2]")} AS country,
               {parse_csv_field_sql("f[3]")} AS state, {parse_csv_field_sql("f[4]")} AS city,
               {parse_csv_field_sql("f[5]")} AS month, {parse_csv_field_sql("f[6]")} AS day,
               {parse_csv_field_sql("f[7]")} AS year, {parse_csv_field_sql("f[8]")} AS temp_text
        FROM (SELECT *, {split_csv_sql("line")} AS f FROM reading_lines))
)"""

VALID_READING_LINES = f"(SELECT * FROM {PARSED_READING_LINES} WHERE temp > -90)"

PARSED_CAPITAL_LINES = f"""(
    SELECT row_number() OVER (ORDER BY line_no) AS seq, country, capital FROM (
        SELECT line_no, {parse_csv_field_sql("f[1]")} AS country, {parse_csv_field_sql("f[2]")} AS capital
        FROM (SELECT line_no, {split_csv_sql("line")} AS f FROM capital_lines) WHERE len(f) >= 2)
    WHERE country <> 'country'
)"""
