"""DuckDB reference SQL for the final output of the streaming jobs."""

from ratinglens.defaults import MIN_RATINGS
from ratinglens.plans.shared_sql import (
    BROAD_BAND,
    DISTINCT_EVENTS,
    FINITE_COUNT,
    FINITE_MEAN,
    JOINED_CTE,
    MODEL_AND_NEIGHBOURS_CTES,
    IS_POSITIVE_RATING,
    DISTINCT_REQUESTS,
    model,
)

_STAR_JOIN = f"{DISTINCT_EVENTS} JOIN readers USING (user_id) JOIN books USING (isbn)"

STREAM_RATING_INGEST = f"""
SELECT event_id, user_id, isbn, nullif(rating, 'NaN') AS rating,
    CASE WHEN user_id IS NULL OR isbn IS NULL THEN 'missing_key'
        WHEN (rating BETWEEN 0 AND 10) IS NOT TRUE THEN 'bad_rating'
        WHEN (isbn IN (SELECT isbn FROM books)) IS NOT TRUE THEN 'unknown_isbn'
        WHEN (user_id IN (SELECT user_id FROM readers)) IS NOT TRUE THEN 'unknown_user'
        ELSE 'accepted' END AS status
FROM {DISTINCT_EVENTS}
"""

STREAM_TITLE_STATS = f"""
SELECT title, {FINITE_COUNT} AS n_ratings, {FINITE_MEAN} AS mean_rating FROM {_STAR_JOIN} GROUP BY ALL
"""

STREAM_TOP_TITLE_BY_AGE_BAND = f"""
SELECT * FROM (SELECT {BROAD_BAND} AS age_band, title, {FINITE_COUNT} AS n_ratings FROM {_STAR_JOIN} GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY age_band ORDER BY n_ratings DESC, title) = 1
"""

STREAM_DAILY_TOP_TITLES = f"""
WITH days AS (
    SELECT make_timestamp(epoch_us(rated_at))::DATE AS rated_on, title,
        count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM {DISTINCT_EVENTS} JOIN books USING (isbn) WHERE isfinite(rating) AND received_at <= rated_at + INTERVAL 24 HOURS
    GROUP BY ALL)
SELECT rated_on,
    (row_number() OVER (PARTITION BY rated_on ORDER BY n_ratings DESC, mean_rating DESC, title))::INT AS rank,
    title, n_ratings, mean_rating
FROM days QUALIFY rank <= 10
"""

STREAM_NEWLY_POPULAR_TITLES = f"""
WITH {JOINED_CTE},
arrivals AS (
    SELECT title, received_at, count(*) OVER (PARTITION BY title ORDER BY received_at) AS n_arrived
    FROM {DISTINCT_EVENTS} JOIN books USING (isbn) WHERE {IS_POSITIVE_RATING} AND title IS NOT NULL),
before AS (SELECT title, count(*) AS n FROM joined GROUP BY title)
SELECT title, coalesce(n, 0) AS n_before, min(received_at) AS reached_at FROM arrivals LEFT JOIN before USING (title)
WHERE n_before < {MIN_RATINGS} AND n_before + n_arrived >= {MIN_RATINGS} GROUP BY ALL
"""

STREAM_REQUEST_MISS_RATE = f"""
WITH {model()}
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
    count(*) - count(n_ratings) AS n_missed, n_missed / n_requests AS miss_rate
FROM {DISTINCT_REQUESTS} LEFT JOIN titles USING (title) GROUP BY hour_start
"""

STREAM_REQUEST_SESSIONS = f"""
WITH pauses AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY user_id ORDER BY requested_at) + INTERVAL 30 MINUTES
        AS after_pause
    FROM {DISTINCT_REQUESTS} WHERE user_id IS NOT NULL),
visits AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY requested_at) AS visit FROM pauses)
SELECT user_id, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS n_requests,
    count(DISTINCT title) AS n_titles
FROM visits GROUP BY user_id, visit
"""

STREAM_REQUEST_CONVERSIONS = f"""
WITH {MODEL_AND_NEIGHBOURS_CTES}
SELECT request_id, event_id, user_id, min(rank) AS best_rank
FROM title_requests asked JOIN rating_feed USING (user_id) JOIN books USING (isbn)
JOIN neighbours ON query_title = asked.title AND neighbours.title = books.title
WHERE rated_at > requested_at AND rated_at <= requested_at + INTERVAL 24 HOURS GROUP BY ALL
"""
