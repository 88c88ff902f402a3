"""DuckDB reference SQL for the recommendation queries that do not use random sampling."""

from ratinglens.defaults import FOCUS_TITLE, NEIGHBOURS
from ratinglens.plans.preparation_sql import TITLE_DETAILS
from ratinglens.plans.shared_sql import (
    BROAD_BAND,
    MODEL_AND_NEIGHBOURS_CTES,
    NORMALISED_TITLE,
    IS_POSITIVE_RATING,
    DISTINCT_REQUESTS,
    NEIGHBOUR_SEARCH_CTES,
    model,
)
from ratinglens.plans.similarity_sql import YEAR_CELLS

RESOLVE_REQUESTS = f"""
WITH {model()}, counts AS (SELECT title, count(*) AS n FROM joined GROUP BY ALL)
SELECT request_id, title,
    CASE WHEN title IN (SELECT title FROM titles) THEN 'known' WHEN coalesce(title, '') = '' THEN 'missing'
        WHEN title IN (SELECT title FROM books) THEN 'unpopular' ELSE 'unlisted' END AS status,
    coalesce(n, 0) AS n_ratings
FROM {DISTINCT_REQUESTS} LEFT JOIN counts USING (title)
"""

RECOMMEND_FOR_REQUESTS = f"""
WITH {MODEL_AND_NEIGHBOURS_CTES}
SELECT request_id, query_title, rank, titles.title, author, year_raw, publisher, image_url_l, distance
FROM neighbours JOIN titles USING (title) JOIN books USING (book_seq) JOIN {DISTINCT_REQUESTS} asked ON asked.title = query_title
"""

TITLE_DETAILS_JSON = TITLE_DETAILS

RECOMMENDATION_LINES = f"""
WITH {MODEL_AND_NEIGHBOURS_CTES}
SELECT *, printf('%d: %s, with distance of %.6f:', rank, title, distance) AS line
FROM neighbours WHERE query_title = '{FOCUS_TITLE}'
UNION ALL SELECT title, 0, title, 0, 'Recommendations for ' || title || ':' FROM titles WHERE title = '{FOCUS_TITLE}'
"""

RECOMMEND_BY_YEAR = f"""
WITH cells (title, feature, value) AS ({YEAR_CELLS}), {NEIGHBOUR_SEARCH_CTES}
SELECT query_title, rank, distance, books.* FROM neighbours JOIN books ON books.title = neighbours.title
WHERE query_title IN (SELECT title FROM title_requests)
"""

# DuckDB computes edit distance over bytes, so each pair is first re-encoded with one byte per code point.
SUGGEST_TITLES_FOR_MISSES = f"""
WITH {model()},
misses AS (
    SELECT title AS query_title, {NORMALISED_TITLE} AS typed, count(DISTINCT request_id) AS n_requests
    FROM title_requests ANTI JOIN titles USING (title) WHERE title IS NOT NULL GROUP BY ALL),
pairs AS MATERIALIZED (
    SELECT *, array_to_string(list_distinct(split(typed || plain, '')), '') AS alphabet
    FROM misses JOIN (SELECT *, {NORMALISED_TITLE} AS plain FROM titles) ON abs(length(typed) - length(plain)) <= 2
    WHERE levenshtein(typed, plain) <= 8),
bytes AS (SELECT string_agg(chr(code::INT), '') AS letters FROM range(1, 128) codes(code))
SELECT query_title, title,
    levenshtein(translate(typed, alphabet, letters), translate(plain, alphabet, letters))::INT AS n_edits, n_requests
FROM pairs, bytes WHERE n_edits <= 2
QUALIFY row_number() OVER (PARTITION BY query_title ORDER BY n_edits, n_ratings DESC, title) = 1
"""

READER_RECOMMENDATIONS = f"""
WITH {MODEL_AND_NEIGHBOURS_CTES},
scores AS (
    SELECT feature, neighbours.title, sum(value * (1 - distance)) AS score
    FROM cells JOIN neighbours ON cells.title = query_title GROUP BY ALL)
SELECT feature AS user_id, (row_number() OVER (PARTITION BY feature ORDER BY round(score, 9) DESC, title))::INT AS rank,
    title, score
FROM scores ANTI JOIN cells USING (feature, title) QUALIFY rank <= {NEIGHBOURS}
"""

COLD_START_RECOMMENDATIONS = f"""
WITH {model()},
bands AS (
    SELECT user_id, if(age IS NULL, 'Unknown', {BROAD_BAND}) AS age_band
    FROM (SELECT user_id, floor(max(age) FILTER (age BETWEEN 10 AND 100)) AS age FROM readers GROUP BY ALL)
    WHERE user_id IS NOT NULL),
charts AS (SELECT age_band, title, count(*) AS n FROM cells JOIN bands ON user_id = feature GROUP BY ALL)
SELECT user_id, age_band, (row_number() OVER (PARTITION BY user_id ORDER BY n DESC, title))::INT AS rank, title
FROM bands JOIN charts USING (age_band) ANTI JOIN (FROM ratings JOIN books USING (isbn)) USING (user_id, title)
WHERE user_id NOT IN (SELECT feature FROM cells) QUALIFY rank <= {NEIGHBOURS}
"""

RECOMMENDER_HIT_RATE = f"""
WITH {MODEL_AND_NEIGHBOURS_CTES},
later AS (
    SELECT user_id AS feature, title FROM rating_feed JOIN books USING (isbn)
    WHERE {IS_POSITIVE_RATING} AND title IN (SELECT title FROM titles) AND user_id IN (SELECT feature FROM cells)
    EXCEPT SELECT feature, title FROM cells),
offers AS (
    SELECT feature, neighbours.title, min(rank) AS rank FROM cells JOIN neighbours ON cells.title = query_title
    GROUP BY ALL),
cases AS (SELECT * FROM later LEFT JOIN offers USING (feature, title))
SELECT k::INT AS k, count(title) AS n_cases, count(*) FILTER (rank <= k) AS n_hits,
    n_hits / nullif(n_cases, 0) AS hit_rate
FROM range(1, {NEIGHBOURS} + 1) lengths(k) LEFT JOIN cases ON true GROUP BY lengths.k
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {MODEL_AND_NEIGHBOURS_CTES}
SELECT titles.title, count(DISTINCT query_title) AS n_lists, count(DISTINCT request_id) AS n_requests
FROM titles LEFT JOIN neighbours USING (title) LEFT JOIN title_requests asked ON asked.title = query_title GROUP BY ALL
"""
