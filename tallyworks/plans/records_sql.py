"""DuckDB reference SQL for the record queries."""

from tallyworks.plans.common_sql import (
    split_csv_sql,
    parse_csv_field_sql,
    trim_sql,
    parse_integer_sql,
)

_FIELDS = f"""(
    SELECT file_id, line_no, field_index, {trim_sql("field")} AS value FROM (
        SELECT file_id, line_no, (generate_subscripts(f, 1) - 1)::INT AS field_index,
               unnest(f) AS field
        FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM record_lines
              WHERE rtrim(line, ',') <> ''))
)"""

_STATES = (
    f"(SELECT file_id, line_no, value AS state FROM {_FIELDS} WHERE field_index = 3)"
)

EXTRACT_FIELD = f"SELECT state AS key FROM {_STATES}"

STATE_COUNT_JOB = f"SELECT state, count(*) AS n FROM {_STATES} GROUP BY state"

COUNT_BY_FIELD = f"SELECT state AS key, n FROM ({STATE_COUNT_JOB})"

STREAM_STATE_LEADERS = (
    f"SELECT *, n = max(n) OVER () AS is_leader FROM ({STATE_COUNT_JOB})"
)

TOP_STATE_JOB = f"SELECT state, n FROM ({STREAM_STATE_LEADERS}) WHERE is_leader"

MOST_FREQUENT_FIELD = f"SELECT state AS key, n FROM ({TOP_STATE_JOB})"

RECORD_FIELD_PROFILE = f"""
SELECT field_index, sum(times)::BIGINT AS n,
       coalesce(sum(times) FILTER (value = ''), 0)::BIGINT AS n_empty, count(*) AS n_distinct,
       max(length(value))::INT AS max_length, first(value ORDER BY times DESC, value) AS top_value,
       max(times) AS top_n
FROM (SELECT field_index, value, count(*) AS times FROM {_FIELDS} GROUP BY ALL)
GROUP BY field_index
"""

STATE_RECORD_INDEX = f"""
SELECT state, file_id, count(*) AS n, list(line_no ORDER BY line_no) AS line_nos
FROM {_STATES} GROUP BY state, file_id
"""

_ADDRESS_FIELDS = ", ".join(
    f"nullif({parse_csv_field_sql(f'f[{position}]')}, '') AS {name}"
    for position, name in enumerate(
        ("name", "town", "raw_state", "postcode", "street"), start=2
    )
)

ADDRESS_TABLE_JOB = f"""
WITH latest AS (
    SELECT {parse_integer_sql(parse_csv_field_sql("f[1]"))} AS id, {_ADDRESS_FIELDS}
    FROM (SELECT *, {split_csv_sql("line")} AS f FROM record_lines) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1
), usual_states AS (
    SELECT postcode, first(raw_state ORDER BY n DESC, raw_state) AS usual
    FROM (SELECT postcode, raw_state, count(*) AS n FROM latest GROUP BY ALL)
    WHERE raw_state IS NOT NULL GROUP BY postcode
)
SELECT * EXCLUDE (usual, status),
       if(status IN ('filled', 'agrees'), usual, raw_state) AS state, status
FROM (
    SELECT latest.*, usual,
           CASE WHEN usual IS NULL THEN 'unchecked' WHEN raw_state IS NULL THEN 'filled'
                WHEN lower(raw_state) = lower(usual) THEN 'agrees' ELSE 'conflict' END AS status
    FROM latest LEFT JOIN usual_states USING (postcode))
"""
