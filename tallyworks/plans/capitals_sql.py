"""DuckDB reference SQL for the capital queries."""

from tallyworks.plans.common_sql import (
    DAILY_TEMPERATURES,
    DATED_READINGS,
    PARSED_CAPITAL_LINES,
    VALID_READING_LINES,
    VALID_READINGS,
    VALID_TEMP,
    clean_name_sql,
    key,
)

_TABLE_CTES = f"valid AS {VALID_READINGS}, listed AS (SELECT * FROM capitals)"

_RAW_FILE_CTES = f"valid AS {VALID_READING_LINES}, listed AS {PARSED_CAPITAL_LINES}"

_IS_CAPITAL = (
    "EXISTS (SELECT 1 FROM listed l WHERE l.country = r.country AND l.capital = r.city)"
)

_JOIN_CONDITION = (
    f"{key('r.country')} = {key('l.country')} AND {key('r.city')} = {key('l.capital')}"
)

_READING_KEYS = f"{key('r.country')} AS country_key, {key('r.city')} AS capital_key"

_LAST_LISTED_MAXIMA = f"""
SELECT {clean_name_sql("r.country")} AS country, {clean_name_sql("r.city")} AS city, max(temp) AS max_temp
FROM valid r JOIN (
    SELECT * FROM listed QUALIFY seq = max(seq) OVER (PARTITION BY {key("country")})
) l ON {_JOIN_CONDITION}
GROUP BY 1, 2
"""

_ALL_LISTED_MAXIMA = f"""
SELECT {clean_name_sql("l.country")} AS country, {clean_name_sql("l.capital")} AS capital, max(temp) AS max_temp
FROM valid r JOIN (
    SELECT * FROM listed
    QUALIFY seq = max(seq) OVER (PARTITION BY {key("country")}, {key("capital")})
) l ON {_JOIN_CONDITION}
GROUP BY 1, 2
"""

INGEST_CAPITALS = f"SELECT * FROM {PARSED_CAPITAL_LINES}"

CAPITAL_AVG = f"""
WITH {_TABLE_CTES}
SELECT city AS capital, country, avg(temp) AS avg_temp FROM valid r WHERE {_IS_CAPITAL} GROUP BY ALL
"""

CAPITAL_AVG_BROADCAST = CAPITAL_AVG

CAPITAL_AVG_SINCE = f"""
WITH {_TABLE_CTES}
SELECT city AS capital, country, avg(temp) AS avg_temp FROM valid r
WHERE year >= 2012 AND {_IS_CAPITAL} GROUP BY ALL
"""

CAPITAL_YEARLY_AVG = f"""
WITH {_TABLE_CTES}
SELECT listed.country, year, avg(temp) AS avg_temp FROM valid JOIN listed ON city = capital
GROUP BY ALL
"""

CAPITAL_MAX_LOOKUP = f"WITH {_TABLE_CTES} {_LAST_LISTED_MAXIMA}"

CAPITAL_MAX_LAST_LISTED_JOB = f"WITH {_RAW_FILE_CTES} {_LAST_LISTED_MAXIMA}"

CAPITAL_MAX_SHUFFLE = f"WITH {_TABLE_CTES} {_ALL_LISTED_MAXIMA}"

CAPITAL_MAX_ALL_LISTED_JOB = f"WITH {_RAW_FILE_CTES} {_ALL_LISTED_MAXIMA}"

CAPITAL_HOTTEST_DAYS = f"""
SELECT DISTINCT country_key, capital_key, obs_date, temp AS max_temp FROM (
    SELECT {_READING_KEYS}, obs_date, temp
    FROM {DATED_READINGS} r SEMI JOIN capitals l ON {_JOIN_CONDITION} WHERE {VALID_TEMP})
QUALIFY temp = max(temp) OVER (PARTITION BY country_key, capital_key, year(obs_date))
"""

CAPITAL_VS_COUNTRY = f"""
WITH {_TABLE_CTES}
SELECT country, year, count(*) FILTER (is_capital) AS n_capital,
       avg(temp) FILTER (is_capital) AS capital_avg_temp,
       count(*) FILTER (NOT is_capital) AS n_other,
       avg(temp) FILTER (NOT is_capital) AS other_avg_temp
FROM (SELECT *, {_IS_CAPITAL} AS is_capital FROM valid r
      WHERE country IS NOT NULL AND city IS NOT NULL AND year IS NOT NULL)
GROUP BY country, year HAVING n_capital > 0
"""

CAPITAL_MATCH_AUDIT = f"""
WITH valid AS MATERIALIZED (SELECT country, city, {_READING_KEYS} FROM {VALID_READINGS} r),
listed AS MATERIALIZED (
    SELECT *, {key("country")} AS country_key, {key("capital")} AS capital_key FROM capitals
)
SELECT seq, country, capital,
       (SELECT count(*) FROM valid r WHERE r.country = l.country AND r.city = l.capital) AS n_exact,
       (SELECT count(*) FROM valid r WHERE r.city = l.capital) AS n_city_only,
       (SELECT count(*) FROM valid r
        WHERE r.country_key = l.country_key AND r.capital_key = l.capital_key) AS n_by_key,
       country IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM listed later WHERE later.country_key = l.country_key AND later.seq > l.seq
       ) AS is_last_listed
FROM listed l
"""

CAPITAL_CORRELATIONS = f"""
WITH listed AS (SELECT * FROM capitals),
daily AS {DAILY_TEMPERATURES},
changes AS (
    SELECT r.*, r.temp - before.temp AS change, {_IS_CAPITAL} AS is_capital
    FROM daily r JOIN daily before
      ON r.country = before.country AND r.state IS NOT DISTINCT FROM before.state
     AND r.city = before.city AND r.obs_date = before.obs_date + 1
),
capital_changes AS (
    SELECT country, obs_date, avg(change) AS capital_change FROM changes WHERE is_capital
    GROUP BY ALL
)
SELECT country, state, city, count(*) AS n_days,
       CASE WHEN min(change) < max(change) AND min(capital_change) < max(capital_change)
            THEN corr(change, capital_change) END AS correlation
FROM changes JOIN capital_changes USING (country, obs_date) WHERE NOT is_capital
GROUP BY country, state, city HAVING count(*) >= 10
"""

CAPITAL_REPORT_JOB = f"""
WITH valid AS (
    SELECT nullif(region, '') AS region, nullif(country, '') AS country, nullif(city, '') AS city,
           year, temp
    FROM {VALID_READINGS}
),
listed AS (SELECT * FROM capitals)
SELECT 'region' AS report, region AS name, NULL::VARCHAR AS country, avg(temp) AS avg_temp
FROM valid GROUP BY region
UNION ALL SELECT 'year', year::VARCHAR, NULL, avg(temp) FROM valid WHERE region = 'Africa'
          GROUP BY year
UNION ALL SELECT 'city', city, NULL, avg(temp) FROM valid WHERE country = 'Jordan' GROUP BY city
UNION ALL SELECT 'capital', city, country, avg(temp) FROM valid r WHERE {_IS_CAPITAL}
          GROUP BY city, country
UNION ALL SELECT 'capital_since', city, country, avg(temp) FROM valid r
          WHERE year >= 2012 AND {_IS_CAPITAL} GROUP BY city, country
"""

STREAM_CAPITAL_MAX = f"""
SELECT {_READING_KEYS}, count(*) AS n, max(temp) AS max_temp
FROM {VALID_READINGS} r SEMI JOIN capitals l ON {_JOIN_CONDITION} GROUP BY 1, 2
"""
