"""DuckDB reference SQL for the graph queries."""

from ratinglens.defaults import FOCUS_TITLE
from ratinglens.plans.shared_sql import LINKS_CTES, MODEL_AND_NEIGHBOURS_CTES

TITLE_CLUSTERS = f"""
WITH RECURSIVE {MODEL_AND_NEIGHBOURS_CTES},
mutual AS MATERIALIZED (SELECT query_title, title FROM neighbours INTERSECT SELECT title, query_title FROM neighbours),
reach (title, other) AS (
    SELECT title, title FROM titles
    UNION SELECT reach.title, mutual.title FROM reach JOIN mutual ON other = query_title)
SELECT title, min(other) AS cluster_title, count(*) AS cluster_size FROM reach GROUP BY title
"""

_PAGERANK_ITERATION_CTES = ",\n".join(
    f"""scores_{step + 1} AS MATERIALIZED (
    SELECT target AS title, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * share) AS score
    FROM edges JOIN scores_{step} ON title = source GROUP BY target)"""
    for step in range(20)
)

TITLE_PAGERANK = f"""
WITH {MODEL_AND_NEIGHBOURS_CTES},
nodes AS MATERIALIZED (SELECT title, count(*) OVER () AS n FROM titles),
edges (source, target, share) AS MATERIALIZED (
    SELECT query_title, title, 1 / count(*) OVER (PARTITION BY query_title) FROM neighbours
    UNION ALL SELECT title, title, (n = 1)::INT FROM nodes),
scores_0 AS (SELECT title, 1 / n AS score FROM nodes),
{_PAGERANK_ITERATION_CTES}
SELECT * FROM scores_20
"""

_WALK_ITERATION_CTES = ",\n".join(f"""scores_{step + 1} AS MATERIALIZED (
    SELECT title, 0.85 * sum(held / n_titles) + if(title = '{FOCUS_TITLE}', 0.15, 0) AS score
    FROM edges JOIN (
        SELECT user_id, sum(score / n_readers) AS held FROM edges JOIN scores_{step} USING (title) GROUP BY user_id
    ) USING (user_id) GROUP BY title)""" for step in range(10))

RANDOM_WALK_RECOMMENDATIONS = f"""
WITH {LINKS_CTES},
edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY title) AS n_readers, count(*) OVER (PARTITION BY user_id) AS n_titles
    FROM links),
scores_0 AS (SELECT '{FOCUS_TITLE}' AS title, 1 AS score),
{_WALK_ITERATION_CTES}
SELECT * FROM scores_10
"""

# Each iteration keeps the edges that met the degree thresholds in the previous one, until no more are pruned.
DENSE_RATING_CORE = f"""
WITH RECURSIVE {LINKS_CTES},
passes (user_id, title, passed, all_passed) AS (
    SELECT user_id, title, true, false FROM links
    UNION ALL
    SELECT *, bool_and(enough) OVER () FROM (
        SELECT user_id, title,
            count(*) OVER (PARTITION BY user_id) >= 5 AND count(*) OVER (PARTITION BY title) >= 10 AS enough
        FROM passes WHERE passed AND NOT all_passed))
SELECT user_id, title FROM passes WHERE all_passed
"""

EDITION_GROUPS = """
WITH RECURSIVE ties (one, other) AS MATERIALIZED (
    SELECT a.book_seq, b.book_seq FROM books a JOIN books b USING (isbn) WHERE isbn <> ''
    UNION SELECT a.book_seq, b.book_seq FROM books a JOIN books b USING (title) WHERE title <> ''),
reach (book_seq, reached) AS (
    SELECT book_seq, book_seq FROM books UNION SELECT book_seq, other FROM reach JOIN ties ON one = reached)
SELECT book_seq, min(reached) AS group_seq, count(*) AS group_size FROM reach GROUP BY book_seq
"""
