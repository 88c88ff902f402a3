"""DuckDB reference SQL for the profiling queries."""

from ratinglens.defaults import MIN_RATINGS
from ratinglens.plans.shared_sql import (
    JOINED_CTE,
    NORMALISED_TITLE,
    IS_POSITIVE_RATING,
    model,
)
from ratinglens.sources.schemas import CSV_SCHEMAS

PREVIEW_BOOKS = "SELECT * FROM books ORDER BY book_seq LIMIT 5"

PREVIEW_RATINGS = "SELECT * FROM ratings ORDER BY ALL NULLS LAST LIMIT 5"

TABLE_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{schema.name}' AS table_name, '{field.name}' AS column_name, {position} AS position,
    lower(typeof(first({field.name}))).replace('varchar', 'string') AS data_type, true AS is_nullable,
    count(*) AS n_rows, {len(schema.fields)} AS n_columns,
    count(*) - count({f"nullif({field.name}, 'NaN')" if field.data_type == "double" else field.name}) AS n_missing
FROM {schema.name}"""
    for schema in CSV_SCHEMAS
    for position, field in enumerate(schema.fields, 1)
)

SCHEMA_REPORT = f"SELECT table_name, column_name, position, data_type, is_nullable FROM ({TABLE_PROFILE})"

TABLE_SHAPE = f"SELECT DISTINCT table_name, n_rows, n_columns FROM ({TABLE_PROFILE})"

MISSING_COUNTS = f"SELECT table_name, column_name, n_missing FROM ({TABLE_PROFILE})"

KEY_INTEGRITY_REPORT = """
SELECT 'unknown_isbn' AS check_name, count(*) AS n_rows FROM ratings ANTI JOIN books USING (isbn)
UNION ALL SELECT 'unknown_user', count(*) FROM ratings ANTI JOIN readers USING (user_id)
UNION ALL SELECT 'unrated_book', count(*) FROM books ANTI JOIN ratings USING (isbn)
UNION ALL SELECT 'invalid_rating', count(*) FROM ratings WHERE (rating BETWEEN 0 AND 10) IS NOT TRUE
UNION ALL SELECT 'invalid_age', count(*) FROM readers WHERE (age BETWEEN 10 AND 100) IS NOT TRUE
UNION ALL SELECT 'repeated_isbn', count(isbn) - count(DISTINCT isbn) FROM books
UNION ALL SELECT 'repeated_user', count(user_id) - count(DISTINCT user_id) FROM readers
UNION ALL SELECT 'repeated_rating', count(*) - count(DISTINCT (user_id, isbn)) FROM ratings
    WHERE user_id IS NOT NULL AND isbn IS NOT NULL
"""

TITLE_SPELLING_VARIANTS = f"""
WITH {JOINED_CTE},
spellings AS (
    SELECT title, {NORMALISED_TITLE} AS plain, count(isbn) AS n_ratings
    FROM (SELECT DISTINCT title FROM books WHERE title IS NOT NULL) LEFT JOIN joined USING (title) GROUP BY ALL)
SELECT title, first(title) OVER (PARTITION BY plain ORDER BY n_ratings DESC, title) AS leading_title, n_ratings,
    (sum(n_ratings) OVER (PARTITION BY plain))::BIGINT AS group_ratings
FROM spellings QUALIFY count(*) OVER (PARTITION BY plain) > 1
"""

_NORMALISED_ISBN = "isbn.replace(' ', '').replace('-', '').replace('x', 'X')"
_REPAIRED_ISBN = f"CASE WHEN length({_NORMALISED_ISBN}) BETWEEN 7 AND 9 THEN lpad({_NORMALISED_ISBN}, 10, '0') ELSE {_NORMALISED_ISBN} END"

RECOVER_ORPHAN_ISBNS = f"""
WITH orphans AS (
    SELECT isbn, count(*) AS n_rows, {_REPAIRED_ISBN} AS repaired_isbn
    FROM ratings ANTI JOIN books USING (isbn) WHERE isbn IS NOT NULL GROUP BY ALL),
checked AS (
    SELECT *, regexp_full_match(repaired_isbn, '[0-9]{{9}}[0-9X]')
        AND list_sum([(strpos('0123456789X', repaired_isbn[i]) - 1) * (11 - i) FOR i IN range(1, 11)]) % 11 = 0
        AS is_valid
    FROM orphans),
entries AS (SELECT {_REPAIRED_ISBN} AS repaired_isbn, true AS is_valid, min(book_seq) AS book_seq FROM books GROUP BY ALL)
SELECT * FROM checked LEFT JOIN entries USING (repaired_isbn, is_valid)
"""

_FUNNEL_COUNTS = "count(*) AS n_rows, count(DISTINCT user_id) AS n_readers, count(DISTINCT isbn) AS n_isbns"

CLEANING_FUNNEL = f"""
WITH {JOINED_CTE}
SELECT 1 AS step, 'all' AS stage, {_FUNNEL_COUNTS} FROM ratings
UNION ALL SELECT 2, 'positive', {_FUNNEL_COUNTS} FROM ratings WHERE {IS_POSITIVE_RATING}
UNION ALL SELECT 3, 'joined', {_FUNNEL_COUNTS} FROM joined
UNION ALL SELECT 4, 'titled', {_FUNNEL_COUNTS} FROM joined WHERE title IS NOT NULL
UNION ALL SELECT 5, 'popular', {_FUNNEL_COUNTS} FROM joined
    WHERE title IN (SELECT title FROM joined GROUP BY title HAVING count(*) >= {MIN_RATINGS})
"""

TITLE_COUNT_SUMMARY = f"""
WITH {JOINED_CTE}, counts AS (SELECT count(*) AS n FROM joined WHERE title IS NOT NULL GROUP BY title)
SELECT count(*) AS n_titles, avg(n) AS mean_count, stddev_samp(n) AS std_count, min(n) AS min_count,
    quantile_disc(n, 0.25) AS q25, quantile_disc(n, 0.5) AS q50, quantile_disc(n, 0.75) AS q75, max(n) AS max_count
FROM counts
"""

MATRIX_SHAPE = f"""
WITH {model()}
SELECT count(DISTINCT title) AS n_titles, (SELECT coalesce(sum(n_ratings), 0)::BIGINT FROM titles) AS n_ratings,
    count(DISTINCT feature) AS n_readers, count(*) AS n_cells, n_cells / nullif(n_titles * n_readers, 0) AS density
FROM cells
"""

THRESHOLD_SWEEP = "\nUNION ALL\n".join(f"""(WITH {model(min_count)}
SELECT {min_count} AS min_count, count(DISTINCT title) AS n_titles,
    (SELECT coalesce(sum(n_ratings), 0)::BIGINT FROM titles) AS n_ratings,
    count(DISTINCT feature) AS n_readers, count(*) AS n_cells,
    (SELECT count(DISTINCT request_id) FROM title_requests JOIN titles USING (title)) AS n_requests
FROM cells)""" for min_count in (1, 10, 50, 100, 250, 500, 1000))
