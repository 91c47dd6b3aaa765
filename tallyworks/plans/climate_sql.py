"""DuckDB reference SQL for the temperature queries."""

from tallyworks.plans.common_sql import (
    DAILY_TEMPERATURES,
    DATED_READINGS,
    PADDED_MONTH,
    PARSED_CAPITAL_LINES,
    VALID_READING_LINES,
    VALID_READINGS,
    VALID_TEMP,
)

_SUMMARY_AGGS = (
    "count(*) AS n, avg(temp) AS avg_temp, min(temp) AS min_temp, max(temp) AS max_temp"
)

_LOCATION_JOIN_CONDITION = (
    "a.country = b.country AND a.state IS NOT DISTINCT FROM b.state AND a.city = b.city"
)

AVG_BY_REGION = (
    f"SELECT region, avg(temp) AS avg_temp FROM {VALID_READINGS} GROUP BY region"
)

MIN_MAX_BY_REGION = f"""
SELECT region, min(temp) AS min_temp, max(temp) AS max_temp FROM {VALID_READINGS} GROUP BY region
"""

YEARLY_AVG = f"""
SELECT year, avg(temp) AS avg_temp FROM {VALID_READINGS} WHERE region = 'Africa' GROUP BY year
"""

YEARLY_AVG_SORTED = f"""
SELECT year, avg(temp) AS avg_temp FROM {VALID_READINGS} WHERE region = 'Europe'
GROUP BY year ORDER BY year NULLS FIRST
"""

AVG_BY_CITY = f"""
SELECT city, avg(temp) AS avg_temp FROM {VALID_READINGS} WHERE country = 'Jordan' GROUP BY city
"""

WARMEST_CITIES = f"""
SELECT city, avg(temp) AS avg_temp FROM {VALID_READINGS} WHERE country = 'US'
GROUP BY city ORDER BY avg_temp DESC, city NULLS FIRST LIMIT 10
"""

MONTHLY_AVG_BY_COUNTRY = f"""
SELECT country, {PADDED_MONTH} AS month, avg(temp) AS avg_temp FROM {VALID_READINGS}
WHERE lower(region) = 'asia' GROUP BY 1, 2
"""

MONTHLY_TEMPERATURE_JOB = f"""
SELECT country, {PADDED_MONTH} AS month, avg(temp) AS avg_temp FROM {VALID_READING_LINES}
WHERE lower(region) = 'asia' GROUP BY 1, 2
"""

TEMPERATURE_ROLLUP = f"""
WITH valid AS {VALID_READINGS}
SELECT 'city' AS level, region, country, city, {_SUMMARY_AGGS} FROM valid GROUP BY region, country, city
UNION ALL SELECT 'country', region, country, NULL, {_SUMMARY_AGGS} FROM valid GROUP BY region, country
UNION ALL SELECT 'region', region, NULL, NULL, {_SUMMARY_AGGS} FROM valid GROUP BY region
UNION ALL SELECT 'world', NULL, NULL, NULL, {_SUMMARY_AGGS} FROM valid HAVING count(*) > 0
"""

YEARLY_AVG_BY_REGION = f"""
WITH used AS (SELECT * FROM {VALID_READINGS} WHERE region IS NOT NULL AND year IS NOT NULL),
years AS (SELECT region, year, count(*) AS n, avg(temp) AS avg_temp FROM used GROUP BY ALL)
SELECT a.*, b.avg_temp AS previous_avg_temp,
       (SELECT avg(temp) FROM used WHERE used.region = a.region) AS overall_avg_temp
FROM years a LEFT JOIN years b ON a.region = b.region AND b.year = a.year::BIGINT - 1
"""

WARMEST_CITIES_PER_COUNTRY = f"""
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY avg_temp DESC, city)::INT AS position,
       city, n, avg_temp
FROM (SELECT country, city, count(*) AS n, avg(temp) AS avg_temp FROM {VALID_READINGS}
      WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
"""

MONTHLY_NORMALS = f"""
SELECT country, state, city, month(obs_date)::INT AS month, count(*) AS n_days,
       avg(temp) AS avg_temp, median(temp) AS median_temp, stddev_samp(temp) AS stddev_temp
FROM {DAILY_TEMPERATURES} GROUP BY ALL
"""

MOVING_AVG_TEMPERATURE = f"""
SELECT *, count(*) OVER recent::INT AS n_days, avg(temp) OVER recent AS avg_temp
FROM {DAILY_TEMPERATURES}
WINDOW recent AS (PARTITION BY country, state, city ORDER BY obs_date
                  RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

TEMPERATURE_ANOMALIES = f"""
SELECT *, avg(temp) OVER same AS normal_temp, stddev_samp(temp) OVER same AS stddev_temp
FROM {DAILY_TEMPERATURES}
WINDOW same AS (PARTITION BY country, state, city, month(obs_date))
QUALIFY min(temp) OVER same < max(temp) OVER same AND abs(temp - normal_temp) > 2.5 * stddev_temp
"""

YEARLY_DEPARTURES = f"""
WITH daily AS {DAILY_TEMPERATURES},
normals AS (
    SELECT country, state, city, month(obs_date) AS month, avg(temp) AS normal_temp FROM daily
    GROUP BY ALL HAVING count(DISTINCT year(obs_date)) > 1
)
SELECT a.country, year(obs_date)::INT AS year, count(*) AS n_days,
       avg(temp - normal_temp) AS avg_departure
FROM daily a JOIN normals b ON {_LOCATION_JOIN_CONDITION} AND month(obs_date) = month GROUP BY ALL
"""

HEAT_WAVES = f"""
WITH daily AS {DAILY_TEMPERATURES},
thresholds AS (
    SELECT country, state, city, list(temp ORDER BY temp)[(9 * count(*) + 9) // 10] AS threshold
    FROM daily GROUP BY country, state, city
),
hot AS (
    SELECT a.*, threshold, obs_date - row_number() OVER (
        PARTITION BY a.country, a.state, a.city ORDER BY obs_date)::INT AS run
    FROM daily a JOIN thresholds b ON {_LOCATION_JOIN_CONDITION} WHERE temp > threshold
)
SELECT country, state, city, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*)::INT AS n_days, max(temp) AS peak_temp, threshold
FROM hot GROUP BY country, state, city, threshold, run HAVING count(*) >= 3
"""

RECORD_HIGHS = f"""
WITH daily AS {DAILY_TEMPERATURES}
SELECT a.*, max(b.temp) AS previous_temp,
       first(b.obs_date ORDER BY b.temp DESC, b.obs_date) AS previous_date
FROM daily a JOIN daily b
  ON {_LOCATION_JOIN_CONDITION} AND month(a.obs_date) = month(b.obs_date) AND b.obs_date < a.obs_date
GROUP BY a.country, a.state, a.city, a.obs_date, a.temp HAVING a.temp > max(b.temp)
"""

READING_GAPS = f"""
SELECT country, state, city, obs_date + 1 AS first_date, next_date - 1 AS last_date,
       (next_date - obs_date - 1)::INT AS n_days
FROM (SELECT *, lead(obs_date) OVER (PARTITION BY country, state, city ORDER BY obs_date)
          AS next_date
      FROM {DAILY_TEMPERATURES})
WHERE next_date - obs_date > 1
"""

FILL_MISSING_TEMPERATURES = f"""
WITH holes AS (
    SELECT country, state, city, obs_date FROM {DATED_READINGS}
    WHERE country IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL HAVING NOT bool_or({VALID_TEMP})
),
sides AS (
    SELECT a.*, max(b.obs_date) FILTER (b.obs_date < a.obs_date) AS date_before,
           min(b.obs_date) FILTER (b.obs_date > a.obs_date) AS date_after,
           arg_max(b.temp, b.obs_date) FILTER (b.obs_date < a.obs_date) AS temp_before,
           arg_min(b.temp, b.obs_date) FILTER (b.obs_date > a.obs_date) AS temp_after
    FROM holes a LEFT JOIN {DAILY_TEMPERATURES} b ON {_LOCATION_JOIN_CONDITION}
    GROUP BY a.country, a.state, a.city, a.obs_date
)
SELECT * EXCLUDE (temp_before, temp_after),
       temp_before
       + (temp_after - temp_before) * (obs_date - date_before) / (date_after - date_before)
           AS filled_temp
FROM sides
"""

TEMPERATURE_REPORT_JOB = f"""
WITH valid AS MATERIALIZED {VALID_READING_LINES}
SELECT 'region_min' AS report, region AS name, 'all' AS year, min(temp) AS temp
FROM valid GROUP BY region
UNION ALL SELECT 'region_max', region, 'all', max(temp) FROM valid GROUP BY region
UNION ALL SELECT 'region_year', region, year, avg(temp) FROM valid WHERE region = 'Europe'
          GROUP BY region, year
UNION ALL (SELECT 'warmest_city', city, 'all', avg(temp) FROM valid WHERE country = 'US'
           GROUP BY city ORDER BY 4 DESC, city LIMIT 10)
UNION ALL SELECT 'capital_year', listed.country, year, avg(temp)
          FROM valid JOIN {PARSED_CAPITAL_LINES} listed ON city = capital
          GROUP BY listed.country, year
"""

STREAM_MONTHLY_TEMPERATURE = f"""
SELECT country, year, month, count(*) FILTER (NOT late) AS n,
       avg(temp) FILTER (NOT late) AS avg_temp, count(*) FILTER (late) AS n_late
FROM (SELECT *, received_at >= date_trunc('month', obs_date) + INTERVAL '1 month 7 days' AS late
      FROM {DATED_READINGS} WHERE country IS NOT NULL AND {VALID_TEMP})
GROUP BY country, year, month
"""
