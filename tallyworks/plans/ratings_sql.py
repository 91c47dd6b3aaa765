"""DuckDB reference SQL for the rating queries."""

from tallyworks.plans.common_sql import parse_double_sql, trim_sql, parse_integer_sql


def _field_sql(position: int) -> str:
    return trim_sql(f"string_split(line, '::')[{position}]")


_RATING_FIELDS = f"""
{parse_integer_sql(_field_sql(1))} AS user_id, {parse_integer_sql(_field_sql(2))} AS item_id,
{parse_double_sql(_field_sql(3))} AS rating
"""

LATEST_RATINGS = """(
    SELECT * FROM ratings WHERE isfinite(rating)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)"""

_DATED_RATINGS = (
    "(SELECT * FROM ratings WHERE isfinite(rating) AND rated_at IS NOT NULL)"
)

READ_RATINGS = f"SELECT {_RATING_FIELDS} FROM rating_lines"

INGEST_RATINGS = READ_RATINGS

RATING_FEED_AUDIT = f"""
SELECT line_id, line,
       CASE WHEN {trim_sql("line")} = '' THEN 'blank'
            WHEN len(string_split(line, '::')) < 3 THEN 'short'
            WHEN user_id IS NULL THEN 'bad_user' WHEN item_id IS NULL THEN 'bad_item'
            WHEN rating IS NULL THEN 'bad_rating' END AS reason
FROM (SELECT *, {_RATING_FIELDS} FROM rating_feed) WHERE reason IS NOT NULL
"""

ITEM_RANKING = f"""
WITH kept AS {LATEST_RATINGS}
SELECT *, row_number() OVER (ORDER BY score DESC, item_id) AS position FROM (
    SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
           (sum(rating) + 10 * (SELECT avg(rating) FROM kept)) / (count(*) + 10) AS score
    FROM kept GROUP BY item_id)
"""

USER_RATING_PROFILE = f"""
WITH kept AS {LATEST_RATINGS}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       stddev_samp(rating) AS stddev_rating, count(peer_mean) AS n_shared,
       avg(peer_mean) AS peer_avg_rating
FROM (
    SELECT own.user_id, own.item_id, own.rating, avg(peer.rating) AS peer_mean
    FROM kept own LEFT JOIN kept peer ON own.item_id = peer.item_id AND own.user_id <> peer.user_id
    GROUP BY ALL)
GROUP BY user_id
"""

ITEM_SIMILARITY = f"""
WITH kept AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY item_id)) AS length
    FROM {LATEST_RATINGS}
)
SELECT * FROM (
    SELECT a.item_id, b.item_id AS other_id, count(*) AS n_common,
           sum(a.rating * b.rating) / (max(a.length) * max(b.length)) AS cosine
    FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    WHERE a.length > 0 AND b.length > 0 GROUP BY 1, 2 HAVING count(*) >= 5)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY cosine DESC, other_id) <= 10
"""

STREAM_RATING_UPSERT = f"""
SELECT user_id, item_id, rating, epoch_seconds, line_id FROM (
    SELECT line_id, {_RATING_FIELDS},
           coalesce({parse_integer_sql(_field_sql(4))}, floor(epoch(received_at))::BIGINT) AS epoch_seconds
    FROM rating_feed)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY epoch_seconds DESC, line_id DESC) = 1
"""

STREAM_RATING_SESSIONS = f"""
WITH paused AS (
    SELECT *, rated_at >= lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)
                          + INTERVAL 30 MINUTES AS follows_pause
    FROM {_DATED_RATINGS}
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       avg(rating) AS avg_rating
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY rated_at)
          AS sitting
      FROM paused)
GROUP BY user_id, sitting
"""

STREAM_TRENDING_ITEMS = f"""
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY n_ratings DESC, item_id)::INT
           AS position,
       item_id, n_ratings, avg_rating
FROM (SELECT date_trunc('week', rated_at)::DATE AS week_start, item_id, count(*) AS n_ratings,
             avg(rating) AS avg_rating
      FROM (SELECT DISTINCT * FROM {_DATED_RATINGS}) GROUP BY ALL)
QUALIFY position <= 10
"""
