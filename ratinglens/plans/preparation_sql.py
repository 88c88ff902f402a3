"""DuckDB reference SQL for the data preparation queries."""

from ratinglens.defaults import FOCUS_TITLE, MIN_RATINGS
from ratinglens.plans.shared_sql import (
    BROAD_BAND,
    FIVE_YEAR_BAND,
    JOINED_CTE,
    IS_POSITIVE_RATING,
)

_RATING_COLUMNS = "user_id, isbn, nullif(rating, 'NaN') AS rating"
_READER_COLUMNS = f"nullif(age, 'NaN') AS age, {BROAD_BAND} AS age_band"
_EDITION_COLUMNS = "book_seq, title, author, year_raw, publisher"

READERS_OF_PLAUSIBLE_AGE = "SELECT * FROM readers WHERE age BETWEEN 10 AND 100"

READERS_IN_FIVE_YEAR_BANDS = (
    f"SELECT user_id, {FIVE_YEAR_BAND} AS age_band FROM readers"
)

READERS_IN_BROAD_BANDS = f"SELECT user_id, {BROAD_BAND} AS age_band FROM readers"

POSITIVE_RATINGS = f"SELECT * FROM ratings WHERE {IS_POSITIVE_RATING}"

BOOKS_UNDER_CSV_HEADERS = """
SELECT isbn AS "ISBN", title AS "Book-Title", author AS "Book-Author", year_raw AS "Year-Of-Publication",
    publisher AS "Publisher", image_url_m AS "Image-URL-M", image_url_l AS "Image-URL-L"
FROM books
"""

RATINGS_WITH_BOOKS = (
    f"SELECT {_RATING_COLUMNS}, {_EDITION_COLUMNS} FROM ratings JOIN books USING (isbn)"
)

RATINGS_WITH_READERS = f"SELECT {_RATING_COLUMNS}, {_READER_COLUMNS} FROM ratings JOIN readers USING (user_id)"

TITLED_RATINGS = f"SELECT * FROM ({RATINGS_WITH_BOOKS}) WHERE {IS_POSITIVE_RATING} AND title IS NOT NULL"

FILLED_RATINGS = f"SELECT * FROM ({RATINGS_WITH_BOOKS}) WHERE rating IS NOT NULL"

RATINGS_OF_TITLE = f"SELECT * FROM ({RATINGS_WITH_BOOKS}) WHERE title = '{FOCUS_TITLE}'"

RATING_FACTS = f"""
SELECT {_RATING_COLUMNS}, {_READER_COLUMNS}, {_EDITION_COLUMNS} FROM ratings JOIN readers USING (user_id) JOIN books USING (isbn)
"""

POSITIVE_COUNTS = f"WITH {JOINED_CTE} SELECT title, count(*) AS n_ratings FROM joined WHERE title IS NOT NULL GROUP BY ALL"

RATINGS_WITH_TITLE_COUNTS = f"""
WITH {JOINED_CTE}
SELECT book_seq, isbn, title, user_id, rating, nullif(count(title) OVER (PARTITION BY title), 0) AS n_ratings
FROM joined
"""

TITLED_RATINGS_WITH_COUNTS = (
    f"SELECT * FROM ({RATINGS_WITH_TITLE_COUNTS}) WHERE title IS NOT NULL"
)

POPULAR_RATINGS = (
    f"SELECT * FROM ({RATINGS_WITH_TITLE_COUNTS}) WHERE n_ratings >= {MIN_RATINGS}"
)

TITLE_DETAILS = f"""
WITH {JOINED_CTE}
SELECT title, count(*) OVER (PARTITION BY title) AS n_ratings, book_seq, isbn, author, year_raw, publisher, image_url_l
FROM joined WHERE title IS NOT NULL QUALIFY row_number() OVER (PARTITION BY title ORDER BY book_seq) = 1
"""

EDITIONS_OF_REQUESTED_TITLES = (
    "SELECT * FROM books WHERE title IN (SELECT title FROM title_requests)"
)

EDITIONS_OF_POPULAR_TITLES = (
    f"SELECT * FROM books WHERE title IN (SELECT title FROM ({POPULAR_RATINGS}))"
)
