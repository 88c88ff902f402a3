"""Tests for column expressions on boundary values and edge cases."""

import math
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from ratinglens.functions import ages, catalogue, csv_fields, ratings, times
from tests.support import make_df


def check(spark, data_type, column_fn, cases):
    df = make_df(spark, f"value {data_type}", [(value,) for value, _ in cases])
    assert [row[0] for row in df.select(column_fn(F.col("value"))).collect()] == [
        expected for _, expected in cases
    ]


def test_five_year_bands_are_right_closed(spark):
    cases = [
        (0, "0-5"),
        (5, "0-5"),
        (5.1, "6-10"),
        (10, "6-10"),
        (20, "16-20"),
        (20.5, "21-25"),
        (100, "96-100"),
    ]
    unknown_cases = [(age, "Unknown") for age in (-1, 100.5, math.nan, math.inf, None)]
    check(spark, "double", ages.five_year_band, cases + unknown_cases)


def test_broad_band_defaults_to_oldest_unless_fallback_label_is_given(spark):
    cases = [
        (10, "10-20"),
        (20, "10-20"),
        (21, "21-30"),
        (40, "31-40"),
        (50, "41-50"),
        (51, "51+"),
    ]
    unmatched_ages = (9, 20.5, math.nan, None)
    check(
        spark,
        "double",
        ages.broad_band,
        cases + [(age, "51+") for age in unmatched_ages],
    )
    check(
        spark,
        "double",
        lambda age: ages.broad_band(age, "?"),
        cases + [(age, "?") for age in unmatched_ages],
    )


def test_only_finite_ratings_above_zero_are_positive(spark):
    cases = [
        (0.5, True),
        (11, True),
        (0, False),
        (-1, False),
        (math.nan, False),
        (math.inf, False),
        (None, None),
    ]
    check(spark, "double", ratings.is_positive, cases)


def test_year_parsing_accepts_up_to_four_ascii_digits(spark):
    invalid = ("n.d.", "c1987", "12345", " 1987", "1987\n", "-5", "١٩", "", None)
    check(
        spark,
        "string",
        catalogue.publication_year,
        [("1987", 1987), ("0", 0), *((text, None) for text in invalid)],
    )
    check(
        spark,
        "string",
        catalogue.publication_decade,
        [("1987", 1980), ("2000", 2000), ("7", 0), ("0", None)],
    )


def test_text_normalisation_preserves_accents_and_non_breaking_spaces(spark):
    check(
        spark,
        "string",
        catalogue.plain_form,
        [(" ÉTÉ \t\n\x0b Noir ", "été noir"), ("A B", "a b")],
    )


def test_repairs_and_validates_isbns(spark):
    repair_cases = [
        ("0-8044-2957-x ", "080442957X"),
        ("306406152", "0306406152"),
        ("123456", "123456"),
    ]
    check(spark, "string", catalogue.repair_isbn, repair_cases)
    validation_cases = [
        ("080442957X", True),
        ("0306406152", True),
        ("0306406153", False),
        ("X306406152", False),
        (None, False),
    ]
    check(spark, "string", catalogue.is_valid_isbn, validation_cases)


def test_csv_parsing_supports_doubled_and_backslash_escaped_quotes(spark):
    # The malformed lines are synthetic test data.
    valid_cases = [
        ("a,,b,", ["a", "", "b", ""]),
        ('"a ""b"", c",d', ['a "b", c', "d"]),
        ('"d \\"e\\", f","",""""', ['d "e", f', "", '"']),
        ('"a\\b", c ', ["a\\b", " c "]),
        ('"a\\\\"b"', ['a\\"b']),
    ]
    malformed_cases = [
        (line, None)
        for line in ('"open', 'a"b', '"a"b', '"a" ,b', ' "a"', '"""', '"a\\",b')
    ]
    check(spark, "string", csv_fields.field_texts, valid_cases + malformed_cases)


def test_infers_narrowest_data_type(spark):
    numeric_cases = [
        ("-2147483648", 0),
        ("007", 0),
        ("2147483648", 1),
        ("9223372036854775808", 2),
        ("-1.50", 2),
    ]
    string_cases = [(text, 3) for text in ("NaN", "1e3", "+1", " 1", "1.", ".5")]
    check(spark, "string", csv_fields.type_width, numeric_cases + string_cases)


def test_utc_date_ignores_session_time_zone(spark):
    year_end_cases = [
        (datetime(year, 12, 31, 23, 59, tzinfo=UTC), date(year, 12, 31))
        for year in (1969, 2024)
    ]
    check(spark, "timestamp", times.utc_date, year_end_cases)
