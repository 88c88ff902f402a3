"""DuckDB reference SQL for the exact similarity queries."""

from ratinglens.defaults import (
    FOCUS_TITLE,
    LONG_TAIL_MIN_RATINGS,
    MIN_RATINGS,
    NEIGHBOURS,
)
from ratinglens.plans.shared_sql import (
    BROAD_BAND,
    MODEL_AND_NEIGHBOURS_CTES,
    NORMS_CTE,
    IS_POSITIVE_RATING,
    NEIGHBOUR_SEARCH_CTES,
    YEAR,
    model,
)

BUILD_TITLE_MODEL = f"""
WITH {model()}, {NORMS_CTE}
SELECT titles.title, n_ratings, n_readers, norm, author, year_raw, publisher, image_url_l
FROM titles JOIN norms USING (title) JOIN books USING (book_seq)
"""

RATING_CELLS = f"""
WITH {model()}, {NORMS_CTE}
SELECT title, feature AS user_id, value AS mean_rating, value / norm AS unit_weight FROM cells JOIN norms USING (title)
"""

TITLE_NORMS = f"WITH {model()}, {NORMS_CTE} SELECT * FROM norms"

REQUESTED_VECTORS = (
    f"SELECT * FROM ({RATING_CELLS}) WHERE title IN (SELECT title FROM title_requests)"
)

_NUMBERED_CELLS = f"""
WITH {model()}
SELECT dense_rank() OVER (ORDER BY title) - 1 AS row_index, dense_rank() OVER (ORDER BY feature) - 1 AS column_index, *
FROM cells
"""

SPARSE_MATRIX_EXPORT = f"SELECT row_index, column_index, value FROM ({_NUMBERED_CELLS})"

YEAR_CELLS = f"""
SELECT title, isbn, avg({YEAR}) AS mean_year FROM books WHERE title <> '' AND isbn <> '' AND {YEAR} IS NOT NULL
GROUP BY ALL
"""

ALL_TITLE_NEIGHBOURS = f"WITH {MODEL_AND_NEIGHBOURS_CTES} SELECT * FROM neighbours"

REQUESTED_NEIGHBOURS = (
    f"{ALL_TITLE_NEIGHBOURS} WHERE query_title IN (SELECT title FROM title_requests)"
)

DISTANCES_FROM_TITLE = f"""
WITH {MODEL_AND_NEIGHBOURS_CTES} SELECT title, n_shared, distance FROM distances WHERE query_title = '{FOCUS_TITLE}'
"""

LONG_TAIL_NEIGHBOURS = f"WITH {model(LONG_TAIL_MIN_RATINGS)}, {NEIGHBOUR_SEARCH_CTES} SELECT * FROM neighbours"

NEIGHBOURS_FOR_UNPOPULAR_TITLES = f"""
WITH {model(1)}, {NORMS_CTE},
weights AS (SELECT * FROM cells JOIN norms USING (title) JOIN titles USING (title)),
pairs AS (
    SELECT a.title AS query_title, b.title, abs(round(1 - sum(a.value * b.value / a.norm / b.norm), 6)) AS distance,
        count(*) AS n_shared
    FROM weights a JOIN weights b USING (feature)
    WHERE a.n_ratings < {MIN_RATINGS} AND b.n_ratings >= {MIN_RATINGS} GROUP BY a.title, b.title)
SELECT query_title, (row_number() OVER (PARTITION BY query_title ORDER BY distance, title))::INT AS rank,
    title, distance, n_shared
FROM pairs QUALIFY rank <= {NEIGHBOURS}
"""

NEIGHBOURS_BY_AGE_BAND = "\nUNION ALL\n".join(
    f"""(WITH cells AS (
    SELECT * FROM (WITH {model()} SELECT * FROM cells)
    WHERE feature IN (SELECT user_id FROM readers WHERE {BROAD_BAND} = '{band}')),
{NEIGHBOUR_SEARCH_CTES}
SELECT '{band}' AS age_band, * FROM neighbours)"""
    for band in ("10-20", "21-30", "31-40", "41-50", "51+")
)

_JOINED_BY_AUTHOR_CTE = f"""joined AS (
    SELECT author AS title, book_seq, user_id, rating FROM ratings JOIN books USING (isbn) WHERE {IS_POSITIVE_RATING})"""

SIMILAR_AUTHORS = f"""
WITH {model(joined=_JOINED_BY_AUTHOR_CTE)}, {NEIGHBOUR_SEARCH_CTES}
SELECT query_title AS query_author, rank, title AS author, distance FROM neighbours
"""

ALSO_READ_TITLES = """
WITH links AS (
    SELECT DISTINCT title, user_id FROM ratings JOIN books USING (isbn)
    WHERE isfinite(rating) AND rating >= 0 AND title IS NOT NULL AND user_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY title) AS n_readers FROM links)
SELECT a.title, b.title AS other_title, count(*) AS n_both, count(*) / a.n_readers AS confidence,
    count(*) / a.n_readers / (b.n_readers / (SELECT count(DISTINCT user_id) FROM links)) AS lift
FROM counted a JOIN counted b USING (user_id) WHERE a.title <> b.title
GROUP BY a.title, b.title, a.n_readers, b.n_readers HAVING count(*) >= 50
"""
