"""DuckDB reference SQL for the incremental queries, with all changes applied."""

from ratinglens.plans.shared_sql import (
    DISTINCT_EVENTS,
    NORMS_CTE,
    IS_POSITIVE_RATING,
    NEIGHBOUR_SEARCH_CTES,
    model,
)
from ratinglens.plans.similarity_sql import ALL_TITLE_NEIGHBOURS

_CATALOGUE_COLUMNS = (
    "isbn, title, author, year_raw, publisher, image_url_m, image_url_l"
)

MERGE_BOOK_UPDATES = f"""
WITH deciding AS (
    SELECT * FROM book_updates WHERE isbn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT {_CATALOGUE_COLUMNS}, update_id FROM deciding WHERE NOT is_deleted
UNION ALL
SELECT {_CATALOGUE_COLUMNS}, NULL FROM books ANTI JOIN deciding USING (isbn) WHERE isbn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY book_seq) = 1
"""

_IS_VALID_RATING = (
    "user_id IS NOT NULL AND isbn IS NOT NULL AND rating BETWEEN 0 AND 10"
)

UPSERT_FEED_RATINGS = f"""
WITH latest AS (
    SELECT user_id, isbn, rating, event_id FROM rating_feed WHERE {_IS_VALID_RATING}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, isbn ORDER BY coalesce(rated_at, received_at) DESC, event_id DESC) = 1)
SELECT * FROM latest
UNION ALL
SELECT user_id, isbn, avg(rating), NULL FROM ratings ANTI JOIN latest USING (user_id, isbn) WHERE {_IS_VALID_RATING}
GROUP BY user_id, isbn
"""

_JOINED_WITH_FEED_CTE = f"""joined AS (
    SELECT * FROM (
        SELECT *, false AS is_added FROM ratings UNION ALL SELECT user_id, isbn, rating, true FROM {DISTINCT_EVENTS}
    ) JOIN books USING (isbn) WHERE {IS_POSITIVE_RATING})"""

REFRESH_TITLE_MODEL = f"""
WITH before AS (WITH {model()} SELECT title FROM titles), {model(joined=_JOINED_WITH_FEED_CTE)}, {NORMS_CTE},
added AS (SELECT title, count(*) FILTER (is_added) AS n_added FROM joined GROUP BY title)
SELECT title, n_ratings, n_added, n_readers, norm, title NOT IN (SELECT title FROM before) AS is_new
FROM titles JOIN added USING (title) JOIN norms USING (title)
"""

TRENDING_TITLES = f"""
WITH {_JOINED_WITH_FEED_CTE},
counts AS (
    SELECT title, count(*) FILTER (NOT is_added) AS n_before, count(*) FILTER (is_added) AS n_new
    FROM joined WHERE title IS NOT NULL GROUP BY title),
scored AS (
    SELECT *, (n_new - expected) / sqrt(expected + 5) AS surprise
    FROM (SELECT *, coalesce(n_before * sum(n_new) OVER () / nullif(sum(n_before) OVER (), 0), 0) AS expected
        FROM counts))
SELECT (row_number() OVER (ORDER BY round(surprise, 9) DESC, title))::INT AS rank, * FROM scored QUALIFY rank <= 20
"""

NEIGHBOUR_CHANGES = f"""
WITH earlier AS ({ALL_TITLE_NEIGHBOURS}), later AS (WITH {model(joined=_JOINED_WITH_FEED_CTE)}, {NEIGHBOUR_SEARCH_CTES} SELECT * FROM neighbours)
SELECT query_title, title, earlier.rank AS old_rank, later.rank AS new_rank
FROM earlier FULL JOIN later USING (query_title, title) WHERE earlier.rank IS DISTINCT FROM later.rank
"""
