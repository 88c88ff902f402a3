"""DuckDB reference SQL for the analysis queries."""

from ratinglens.defaults import FOCUS_TITLE, MIN_RATINGS
from ratinglens.plans.shared_sql import (
    BROAD_BAND,
    FINITE_COUNT,
    FINITE_MEAN,
    FIVE_YEAR_BAND,
    JOINED_CTE,
    YEAR,
)

_STAR_JOIN = "ratings JOIN readers USING (user_id) JOIN books USING (isbn)"


def _top_n_sql(subquery: str, columns: str, order_by: str, n: int) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY {order_by}, title))::INT AS rank, {columns} FROM ({subquery}) QUALIFY rank <= {n}
"""


AGE_DISTRIBUTION = f"""
SELECT (row_number() OVER (ORDER BY age_band))::INT AS position, *
FROM (SELECT {FIVE_YEAR_BAND} AS age_band, count(*) AS n_readers FROM readers WHERE age BETWEEN 10 AND 100 GROUP BY ALL)
"""

READER_ACTIVITY_BY_AGE = f"""
WITH ages AS (
    SELECT user_id, max(age) AS age FROM readers WHERE age BETWEEN 10 AND 100 AND user_id IS NOT NULL GROUP BY ALL),
activity AS (SELECT user_id, age, {FINITE_COUNT} AS n FROM ages LEFT JOIN ratings USING (user_id) GROUP BY ALL)
SELECT {FIVE_YEAR_BAND} AS age_band, count(*) AS n_readers, count(*) FILTER (n > 0) AS n_active,
    sum(n)::BIGINT AS n_ratings, quantile_disc(n, 0.5) FILTER (n > 0) AS median_ratings
FROM activity GROUP BY ALL
"""

_ALL_RATER_TITLE_STATS = f"""
SELECT title, {FINITE_COUNT} AS n_ratings, {FINITE_MEAN} AS mean_rating
FROM ratings JOIN books USING (isbn) GROUP BY ALL
"""
_TOP_MEANS = _top_n_sql(_ALL_RATER_TITLE_STATS, "*", "mean_rating DESC", 20)

TITLE_MEANS = f"SELECT title, mean_rating FROM ({_ALL_RATER_TITLE_STATS})"

TOP_MEAN_TITLES = f"SELECT rank, title, mean_rating FROM ({_TOP_MEANS})"

TITLE_STATS = f"SELECT title, {FINITE_COUNT} AS n_ratings, {FINITE_MEAN} AS mean_rating FROM {_STAR_JOIN} GROUP BY ALL"

SINGLE_TITLE_STATS = f"""
SELECT {FINITE_COUNT} AS n_ratings, {FINITE_MEAN} AS mean_rating FROM {_STAR_JOIN} WHERE title = '{FOCUS_TITLE}'
"""

BEST_TITLES = _top_n_sql(
    TITLE_STATS, "title, mean_rating, n_ratings", "mean_rating DESC, n_ratings DESC", 10
)

BEST_TITLE = f"SELECT * FROM ({BEST_TITLES}) WHERE rank = 1"

MOST_RATED_TITLES = _top_n_sql(
    TITLE_STATS, "title, n_ratings, mean_rating", "n_ratings DESC, mean_rating DESC", 10
)

MOST_RATED_TITLE = f"SELECT * FROM ({MOST_RATED_TITLES}) WHERE rank = 1"

BAND_TITLE_COUNTS = f"SELECT {BROAD_BAND} AS age_band, title, {FINITE_COUNT} AS n_ratings FROM {_STAR_JOIN} GROUP BY ALL"

BAND_TITLE_RANKING = f"""
SELECT row_number() OVER (ORDER BY age_band, n_ratings DESC, title) AS position, *,
    row_number() OVER (PARTITION BY age_band ORDER BY n_ratings DESC, title) AS rank
FROM ({BAND_TITLE_COUNTS})
"""

TOP_TITLE_BY_AGE_BAND = (
    f"SELECT age_band, title, n_ratings FROM ({BAND_TITLE_RANKING}) WHERE rank = 1"
)

TOP_TITLES_BY_BAND = f"SELECT age_band, title, n_ratings, rank::INT AS rank FROM ({BAND_TITLE_RANKING}) WHERE rank <= 3"

EXPLORATORY_REPORT = f"""
SELECT 'ages' AS section, position, age_band, NULL::TEXT AS title, n_readers AS n, NULL::DOUBLE AS mean_rating
    FROM ({AGE_DISTRIBUTION})
UNION ALL SELECT 'top_mean', rank, NULL, title, n_ratings, mean_rating FROM ({_TOP_MEANS})
UNION ALL SELECT 'best', rank, NULL, title, n_ratings, mean_rating FROM ({BEST_TITLES})
UNION ALL SELECT 'most_rated', rank, NULL, title, n_ratings, mean_rating FROM ({MOST_RATED_TITLES})
UNION ALL SELECT 'band_top', (row_number() OVER (ORDER BY age_band))::INT, *, NULL FROM ({TOP_TITLE_BY_AGE_BAND})
UNION ALL SELECT 'spot_check', 1, NULL, '{FOCUS_TITLE}', * FROM ({SINGLE_TITLE_STATS})
"""

_WEIGHTED_RATINGS = f"""
WITH {JOINED_CTE}, titled AS (SELECT * FROM joined WHERE title IS NOT NULL)
SELECT title, count(*) AS n_ratings, avg(rating) AS mean_rating,
    (sum(rating) + {MIN_RATINGS} * (SELECT avg(rating) FROM titled)) / (count(*) + {MIN_RATINGS}) AS weighted_rating
FROM titled GROUP BY title
"""

WEIGHTED_BEST_TITLES = _top_n_sql(
    _WEIGHTED_RATINGS, "*", "round(weighted_rating, 9) DESC", 10
)

POPULARITY_VS_SCORE = """
WITH kept AS (
    SELECT [title] AS title, rating, (10 ** floor(log10(count(*) OVER (PARTITION BY title))))::BIGINT AS tier
    FROM ratings JOIN books USING (isbn) WHERE rating BETWEEN 0 AND 10)
SELECT tier, count(DISTINCT title) AS n_titles, count(*) AS n_ratings, avg((rating = 0)::INT) AS zero_share,
    avg((rating > 0 AND rating <= 5)::INT) AS low_share, avg(rating) FILTER (rating > 0) AS mean_score
FROM kept GROUP BY tier
"""

_BIAS_ITERATION_CTES = ",\n".join(
    f"""of_titles_{step + 1} AS MATERIALIZED (
    SELECT title, sum(rating - mean - bias) / (10 + count(*)) AS bias
    FROM kept JOIN of_readers_{step} USING (user_id) GROUP BY title),
of_readers_{step + 1} AS MATERIALIZED (
    SELECT user_id, sum(rating - mean - bias) / (15 + count(*)) AS bias
    FROM kept JOIN of_titles_{step + 1} USING (title) GROUP BY user_id)"""
    for step in range(10)
)

RATING_BIASES = f"""
WITH {JOINED_CTE},
kept AS MATERIALIZED (
    SELECT title, user_id, rating, avg(rating) OVER () AS mean FROM joined
    WHERE title IS NOT NULL AND user_id IS NOT NULL),
of_readers_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM kept),
{_BIAS_ITERATION_CTES}
SELECT title, count(*) AS n_ratings, avg(rating) AS mean_rating, first(mean + bias) AS adjusted_rating
FROM kept JOIN of_titles_10 USING (title) GROUP BY title
"""

AUTHOR_STATS = f"""
WITH {JOINED_CTE},
authors AS (SELECT author, count(DISTINCT title) AS n_titles FROM books WHERE author IS NOT NULL GROUP BY ALL),
leaders AS (
    SELECT author, title AS top_title FROM joined WHERE title IS NOT NULL GROUP BY author, title
    QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, title) = 1)
SELECT author, n_titles, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_readers,
    avg(rating) AS mean_rating, top_title
FROM authors LEFT JOIN joined USING (author) LEFT JOIN leaders USING (author) GROUP BY ALL
"""

_TOTAL_AGGREGATES = """count(*) AS n_ratings, count(DISTINCT isbn) AS n_isbns, count(DISTINCT user_id) AS n_readers,
    avg(rating) AS mean_rating"""

PUBLISHER_DECADE_TOTALS = f"""
WITH {JOINED_CTE}, dated AS (SELECT *, nullif({YEAR}, 0) // 10 * 10 AS decade FROM joined)
SELECT 'decade' AS level, publisher, decade, {_TOTAL_AGGREGATES} FROM dated GROUP BY publisher, decade
UNION ALL SELECT 'publisher', publisher, NULL, {_TOTAL_AGGREGATES} FROM dated GROUP BY publisher
UNION ALL SELECT 'all', NULL, NULL, {_TOTAL_AGGREGATES} FROM dated HAVING count(*) > 0
"""
