"""DuckDB reference SQL for the CSV ingestion queries."""

from ratinglens.plans.shared_sql import (
    IS_POSITIVE_RATING,
    NEIGHBOUR_SEARCH_CTES,
    YEAR,
    model,
)

_RAW_LINES = """(
    SELECT 'books_csv' AS table_name, * FROM books_csv
    UNION ALL SELECT 'readers_csv', * FROM readers_csv
    UNION ALL SELECT 'ratings_csv', * FROM ratings_csv)"""

# A quote after a backslash never closes a field.
_FIELD_PATTERN = r'"(?:[^"\\]|\\+[^\\]|"")*"|[^",]*'

_SPLIT_FIELDS = f"""CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)*') THEN [
    if(starts_with(field, '"'), regexp_replace(field[2:-2], '\\\\"|""', '"', 'g'), field)
    FOR field IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] END"""

_INTEGER_PATTERN = "'-?[0-9]+'"
_DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"


def _text_field_sql(header: str) -> str:
    field = f"fields[list_position(header, '{header}')]"
    return f"CASE WHEN {field} NOT IN ('', 'NA', 'NaN', 'NULL') THEN {field} END"


_RECORDS_CTES = f"""
split AS MATERIALIZED (
    SELECT *, {_SPLIT_FIELDS} AS fields, line_no = min(line_no) OVER (PARTITION BY table_name, file_name) AS is_header
    FROM {_RAW_LINES}),
headers AS (SELECT table_name, file_name, coalesce(fields, []) AS header FROM split WHERE is_header),
records AS (
    SELECT *, {_text_field_sql("User-ID")} AS user_text, {_text_field_sql("Age")} AS age_text, {_text_field_sql("Book-Rating")} AS rating_text,
        CASE WHEN fields IS NULL THEN 'quoting' WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN NOT regexp_full_match(user_text, {_INTEGER_PATTERN})
                OR user_text IS NOT NULL AND try_cast(user_text AS BIGINT) IS NULL
                OR NOT regexp_full_match(age_text, {_DECIMAL_PATTERN})
                OR NOT regexp_full_match(rating_text, {_DECIMAL_PATTERN}) THEN 'number' END AS reason
    FROM split JOIN headers USING (table_name, file_name) WHERE NOT is_header AND line_text <> '')"""


def _valid_records_sql(table_name: str, columns: str) -> str:
    return f"""WITH {_RECORDS_CTES}
SELECT file_name, line_no, {columns} FROM records WHERE table_name = '{table_name}' AND reason IS NULL"""


_USER_ID_COLUMN = "try_cast(user_text AS BIGINT) AS user_id"

LOAD_BOOKS_CSV = _valid_records_sql(
    "books_csv",
    f"""{_text_field_sql("ISBN")} AS isbn, {_text_field_sql("Book-Title")} AS title, {_text_field_sql("Book-Author")} AS author,
    {_text_field_sql("Year-Of-Publication")} AS year_raw, {YEAR} AS year, {_text_field_sql("Publisher")} AS publisher,
    {_text_field_sql("Image-URL-L")} AS image_url_l""",
)

LOAD_READERS_CSV = _valid_records_sql(
    "readers_csv", f"{_USER_ID_COLUMN}, try_cast(age_text AS DOUBLE) AS age"
)

LOAD_RATINGS_CSV = _valid_records_sql(
    "ratings_csv",
    f"{_USER_ID_COLUMN}, {_text_field_sql('ISBN')} AS isbn, try_cast(rating_text AS DOUBLE) AS rating",
)

CSV_REJECTED_LINES = f"""
WITH {_RECORDS_CTES} SELECT table_name, file_name, line_no, reason, line_text FROM records WHERE reason IS NOT NULL
"""

CSV_INFERRED_SCHEMA = f"""
WITH {_RECORDS_CTES},
names AS (
    SELECT table_name, file_name, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name
    FROM headers),
texts AS (
    SELECT table_name, file_name, generate_subscripts(fields, 1)::INT AS position, nullif(unnest(fields), '') AS text
    FROM records WHERE len(fields) = len(header)),
kinds AS (SELECT *, regexp_full_match(text, {_INTEGER_PATTERN}) AS is_whole FROM texts WHERE text IS NOT NULL)
SELECT table_name, file_name, position, column_name,
    CASE WHEN bool_and(is_whole AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(is_whole AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, {_DECIMAL_PATTERN})) THEN 'double' ELSE 'string' END AS data_type,
    count(text) AS n_values
FROM names LEFT JOIN kinds USING (table_name, file_name, position) GROUP BY table_name, file_name, position, column_name
"""

_JOINED_CSV_CTE = f"""joined AS MATERIALIZED (
    SELECT title, 0 AS book_seq, user_id, rating FROM ({LOAD_RATINGS_CSV}) JOIN ({LOAD_BOOKS_CSV}) USING (isbn)
    WHERE {IS_POSITIVE_RATING})"""

CSV_TO_NEIGHBOURS = f"WITH {model(joined=_JOINED_CSV_CTE)}, {NEIGHBOUR_SEARCH_CTES} SELECT * FROM neighbours"
