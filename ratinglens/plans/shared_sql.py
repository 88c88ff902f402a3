"""Shared fragments of the DuckDB reference SQL that the tests compare the Spark queries against.

They use brute-force joins and all-pairs comparisons, so they share no optimisations with the
Spark code and are only suitable for small tables.
"""

from ratinglens.defaults import MIN_RATINGS, NEIGHBOURS

IS_POSITIVE_RATING = "isfinite(rating) AND rating > 0"

BROAD_BAND = """CASE WHEN age BETWEEN 10 AND 20 THEN '10-20' WHEN age BETWEEN 21 AND 30 THEN '21-30'
    WHEN age BETWEEN 31 AND 40 THEN '31-40' WHEN age BETWEEN 41 AND 50 THEN '41-50' ELSE '51+' END"""

FIVE_YEAR_BAND = """CASE WHEN age BETWEEN 0 AND 5 THEN '0-5'
    WHEN age BETWEEN 0 AND 100 THEN (5 * ceil(age / 5)::INT - 4) || '-' || 5 * ceil(age / 5)::INT
    ELSE 'Unknown' END"""

YEAR = "CASE WHEN regexp_full_match(year_raw, '[0-9]{1,4}') THEN year_raw::INT END"

NORMALISED_TITLE = (
    r"trim(regexp_replace(lower(title), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ')"
)

FINITE_COUNT = "count(*) FILTER (isfinite(rating))"
FINITE_MEAN = "avg(rating) FILTER (isfinite(rating))"

DISTINCT_EVENTS = "(SELECT DISTINCT * FROM rating_feed)"
DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM title_requests)"

JOINED_CTE = f"joined AS (SELECT * FROM ratings JOIN books USING (isbn) WHERE {IS_POSITIVE_RATING})"

LINKS_CTES = f"""{JOINED_CTE},
links AS (SELECT DISTINCT title, user_id FROM joined WHERE title IS NOT NULL AND user_id IS NOT NULL)"""


def model(min_ratings: int = MIN_RATINGS, joined: str = JOINED_CTE) -> str:
    """Build the ``joined``, ``titles`` and ``cells`` CTEs."""
    return f"""{joined},
titles AS (
    SELECT title, count(*) AS n_ratings, min(book_seq) AS book_seq FROM joined WHERE title IS NOT NULL
    GROUP BY title HAVING count(*) >= {min_ratings} AND count(user_id) > 0),
cells AS (
    SELECT title, user_id AS feature, avg(rating) AS value FROM joined JOIN titles USING (title)
    WHERE user_id IS NOT NULL GROUP BY ALL)"""


NORMS_CTE = "norms AS (SELECT title, count(*) AS n_readers, sqrt(sum(value * value)) AS norm FROM cells GROUP BY ALL)"

# Requires a ``cells`` CTE. Computes pairwise cosine ``distances`` and each title's nearest ``neighbours``.
NEIGHBOUR_SEARCH_CTES = f"""{NORMS_CTE},
dots AS (
    SELECT a.title AS query_title, b.title, sum(a.value * b.value) AS dot, count(*) AS n_shared
    FROM cells a JOIN cells b USING (feature) GROUP BY ALL),
distances AS (
    SELECT a.title AS query_title, b.title, coalesce(n_shared, 0) AS n_shared,
        abs(round(1 - coalesce(dot / nullif(a.norm * b.norm, 0), 0), 6)) AS distance
    FROM norms a CROSS JOIN norms b LEFT JOIN dots ON dots.query_title = a.title AND dots.title = b.title),
neighbours AS (
    SELECT query_title, (row_number() OVER (PARTITION BY query_title ORDER BY distance, title))::INT AS rank,
        title, distance
    FROM distances WHERE title <> query_title QUALIFY rank <= {NEIGHBOURS})"""

MODEL_AND_NEIGHBOURS_CTES = f"{model()},\n{NEIGHBOUR_SEARCH_CTES}"
