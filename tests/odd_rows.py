"""Edge-case rows to append to the sample tables. All rows, including the malformed lines, are synthetic."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratinglens.sources.schemas import (
    BOOK_UPDATES,
    BOOKS,
    RATING_FEED,
    RATINGS,
    RAW_LINES,
    READERS,
    TITLE_REQUESTS,
)
from tests.support import make_arrow_table

LARGE_ID = 10**12
NOON = datetime(2024, 3, 10, 12, tzinfo=UTC)
DAY = timedelta(days=1)
HALF_HOUR = timedelta(minutes=30)
TICK = timedelta(microseconds=1)

# These titles sort in this order by code point, but in reverse by UTF-16 code unit. Both get identical ratings.
TIED_TITLES = ("Ａ twin", "\U0001f4da twin")

EDGE_CASE_ROWS = {
    "books": (
        BOOKS,
        [
            (-LARGE_ID, "unrated", "Hermit", "Never Shown", "0"),
            (LARGE_ID, "hermit", "Hermit", None, "1999\n"),
            (LARGE_ID + 1, "twin-1", TIED_TITLES[0], "", "١٩"),
            (LARGE_ID + 2, "twin-2", TIED_TITLES[1], "", "0007"),
            (LARGE_ID + 3, "nobody", "Rated by nobody known", "Anon", "2001"),
            (LARGE_ID + 4, "", "", "Anon", "2001"),
            (LARGE_ID + 5, "", None, "Anon", "5"),
            (LARGE_ID + 6, None, "HERMIT\t", "Anon", "2001"),
            (LARGE_ID + 7, "riser", "Riser"),
            (LARGE_ID + 8, "riser", "Riser"),
            (LARGE_ID + 9,),
        ],
    ),
    "readers": (
        READERS,
        [
            (LARGE_ID, 10),
            (LARGE_ID, 20.5),
            (LARGE_ID, 20.5),
            (-1, 100),
            (-2, math.inf),
            (-3, -math.inf),
            (None, 30),
            (-4, math.nan),
        ],
    ),
    "ratings": (
        RATINGS,
        [
            *[(LARGE_ID, "hermit", 7)] * 250,
            *[(None, "nobody", 9)] * 250,
            *[
                (user_id, isbn, 1 + user_id % 10)
                for user_id in range(1, 251)
                for isbn in ("twin-1", "twin-2")
            ],
            *[(i * 7, "", 1 + i % 9) for i in range(260)],
            *[(-1, "riser", 5)] * 123,
            *[
                (-1, "hermit", rating)
                for rating in (math.inf, -math.inf, math.nan, None, -0.0, -3)
            ],
            (None, None, None),
        ],
    ),
    "rating_feed": (
        RATING_FEED,
        [
            *[(LARGE_ID, -1, "riser", 8, NOON, NOON + DAY)] * 3,
            (LARGE_ID + 1, -1, "riser", 0, NOON, NOON + DAY + TICK),
            (LARGE_ID + 2, None, "riser", 2, None, NOON - 9 * DAY),
            (LARGE_ID + 3, -2, "riser", math.inf, NOON, NOON),
            (
                LARGE_ID + 4,
                -2,
                "nobody",
                4,
                datetime(1969, 12, 31, 23, tzinfo=UTC),
                datetime(1970, 1, 1, tzinfo=UTC),
            ),
            (-LARGE_ID, None, None, None, None, NOON),
        ],
    ),
    "title_requests": (
        TITLE_REQUESTS,
        [
            *[(LARGE_ID, "Hermit", -1, NOON)] * 3,
            (LARGE_ID + 1, "", -1, NOON + HALF_HOUR),
            (LARGE_ID + 2, None, -1, NOON + 2 * HALF_HOUR + TICK),
            (LARGE_ID + 3, TIED_TITLES[0], None, NOON),
            (LARGE_ID + 4, "\U0001f4d6 TWIN", None, NOON),
            (LARGE_ID + 5, "Rated by nobody known", -2, NOON),
            (-LARGE_ID, " x", -2, NOON),
        ],
    ),
    "book_updates": (
        BOOK_UPDATES,
        [
            (-LARGE_ID, "hermit", *[None] * 6, True, NOON),
            (
                LARGE_ID,
                "hermit",
                "An older change that comes later",
                *[None] * 5,
                False,
                NOON - DAY,
            ),
            (LARGE_ID + 1, "riser", *[None] * 6, True, NOON),
            (LARGE_ID + 2, "riser", *[None] * 6, False, NOON),
            (LARGE_ID + 3, None, "No ISBN", *[None] * 5, False, NOON),
        ],
    ),
    "books_csv": (
        RAW_LINES,
        [
            ("_in/b+ü %20[1].csv", line_no, text)
            for line_no, text in zip(
                range(-2, 99, 3),
                [
                    '"Book-Title",ISBN',
                    '"a ""b"", \\"c\\"",01',
                    'back\\slash,"NULL"',
                    '"ends in \\",02',
                    'st"ray,03',
                    '"closed"early,04',
                    "",
                    ' NA ,"carriage\rreturn"',
                    "tail,05\r",
                    f'"{'long ""words"", ' * 5000}",06',
                ],
            )
        ],
    ),
    "readers_csv": (
        RAW_LINES,
        [
            ("", 5, "Age,User-ID"),
            ("", 6, "-0.50,-9223372036854775808"),
            ("", 7, "1,9223372036854775808"),
            ("", 8, "1e3,1"),
            ("", 9, "5., 1"),
            ("", LARGE_ID, "007,000000000000000000000001"),
        ],
    ),
    "ratings_csv": (
        RAW_LINES,
        [
            ("lacking.csv", 1, "ISBN"),
            ("lacking.csv", 2, "0042"),
            ("lacking.csv", 3, ","),
        ],
    ),
}


def write_tables_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables to ``target_dir`` with the edge-case rows appended."""
    for table_name, (schema, rows) in EDGE_CASE_ROWS.items():
        edge_case_table = make_arrow_table(schema, rows)
        sample_table = pq.read_table(source_dir / f"{table_name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            target_dir / f"{table_name}.parquet",
        )


def write_empty_tables(target_dir: Path) -> None:
    """Write each input table with its schema and no rows."""
    for table_name, (schema, _) in EDGE_CASE_ROWS.items():
        pq.write_table(
            make_arrow_table(schema, []), target_dir / f"{table_name}.parquet"
        )
