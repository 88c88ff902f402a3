"""Input table schemas: column names, types and CSV headers."""

from collections.abc import Iterable
from dataclasses import dataclass


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


@dataclass(frozen=True)
class Field:
    """A column definition with an optional CSV header name."""

    name: str
    data_type: str
    header: str | None = None


@dataclass(frozen=True)
class TableSchema:
    """The schema of a table. The ``essential`` columns are required by every job."""

    name: str
    fields: tuple[Field, ...]
    essential: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def csv_fields(self) -> tuple[Field, ...]:
        """The fields that appear in CSV files."""
        return tuple(field for field in self.fields if field.header)

    def check(
        self, columns: Iterable[str], source: str, extra_required: Iterable[str] = ()
    ) -> None:
        """Validate that the essential and ``extra_required`` columns are present, by name or by CSV header."""
        columns, required = list(columns), {*self.essential, *extra_required}
        missing = [
            f"{field.name} ({field.header})" if field.header else field.name
            for field in self.fields
            if field.name in required
            and field.name not in columns
            and field.header not in columns
        ]
        if missing:
            raise MissingColumnError(
                f"The {self.name} input {source} has no column {', '.join(missing)}; "
                f"its columns are {', '.join(columns)}."
            )


_EDITION_FIELDS = (
    Field("isbn", "string", "ISBN"),
    Field("title", "string", "Book-Title"),
    Field("author", "string", "Book-Author"),
    Field("year_raw", "string", "Year-Of-Publication"),
    Field("publisher", "string", "Publisher"),
    Field("image_url_m", "string", "Image-URL-M"),
    Field("image_url_l", "string", "Image-URL-L"),
)
_USER_ID_FIELD = Field("user_id", "bigint", "User-ID")
_AGE_FIELD = Field("age", "double", "Age")
_RATING_VALUE_FIELD = Field("rating", "double", "Book-Rating")
_RATING_FIELDS = (_USER_ID_FIELD, Field("isbn", "string", "ISBN"), _RATING_VALUE_FIELD)

# CSV fields that must be numeric.
NUMERIC_FIELDS = (_USER_ID_FIELD, _AGE_FIELD, _RATING_VALUE_FIELD)

EDITION_COLUMNS = tuple(field.name for field in _EDITION_FIELDS)

# Book details shown alongside the title in a recommendation.
DETAIL_COLUMNS = ("author", "year_raw", "publisher", "image_url_l")


def _build_required_schema(name: str, *fields: Field) -> TableSchema:
    return TableSchema(name, fields, tuple(field.name for field in fields))


BOOKS = TableSchema(
    "books", (Field("book_seq", "bigint"), *_EDITION_FIELDS), ("isbn", "title")
)
READERS = _build_required_schema("readers", _USER_ID_FIELD, _AGE_FIELD)
RATINGS = _build_required_schema("ratings", *_RATING_FIELDS)
RATING_FEED = _build_required_schema(
    "rating_feed",
    Field("event_id", "bigint"),
    *_RATING_FIELDS,
    Field("rated_at", "timestamp"),
    Field("received_at", "timestamp"),
)
TITLE_REQUESTS = TableSchema(
    "title_requests",
    (
        Field("request_id", "bigint"),
        Field("title", "string"),
        Field("user_id", "bigint"),
        Field("requested_at", "timestamp"),
    ),
    ("request_id", "title"),
)
BOOK_UPDATES = _build_required_schema(
    "book_updates",
    Field("update_id", "bigint"),
    *_EDITION_FIELDS,
    Field("is_deleted", "boolean"),
    Field("updated_at", "timestamp"),
)

# Raw files stored as a table, one row per line.
RAW_LINES = _build_required_schema(
    "raw lines",
    Field("file_name", "string"),
    Field("line_no", "bigint"),
    Field("line_text", "string"),
)

# Schemas of the tables ingested from CSV files.
CSV_SCHEMAS = (BOOKS, READERS, RATINGS)
