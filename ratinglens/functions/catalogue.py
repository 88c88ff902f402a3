"""Expressions for normalizing and validating catalogue titles, years and ISBNs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISBN_LENGTH = 10
ISBN_MODULUS = 11

# An ISBN that was stored as a number may have lost up to three leading zeros.
SHORTEST_PADDED_ISBN = 7


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def plain_form(title: Column) -> Column:
    """Normalize a title: lowercase it, collapse ASCII whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(title), r"\s+", " "))


def publication_year(year_raw: Column) -> Column:
    """Parse the year as an integer, or return null if it is not one to four ASCII digits."""
    return F.when(year_raw.rlike(r"\A[0-9]{1,4}\z"), year_raw.try_cast("int"))


def publication_decade(year_raw: Column) -> Column:
    """Return the first year of the decade, or null for year 0, the sentinel for an unknown year."""
    year = publication_year(year_raw)
    return F.when(year > 0, year - year % 10)


def repair_isbn(isbn: Column) -> Column:
    """Normalize an ISBN: strip spaces and hyphens, uppercase the X and restore leading zeros."""
    cleaned = F.translate(isbn, "x- ", "X")
    needs_padding = F.length(cleaned).between(SHORTEST_PADDED_ISBN, ISBN_LENGTH - 1)
    return F.when(needs_padding, F.lpad(cleaned, ISBN_LENGTH, "0")).otherwise(cleaned)


def is_valid_isbn(isbn: Column) -> Column:
    """Check whether the value is a well-formed ISBN-10 with a valid check digit. Never returns null."""

    def get_digit(position: int) -> Column:
        character = F.substring(isbn, position + 1, 1)
        return F.when(character == "X", 10).otherwise(F.ascii(character) - ord("0"))

    checksum = sum(
        get_digit(position) * (ISBN_LENGTH - position)
        for position in range(ISBN_LENGTH)
    )
    return F.when(
        isbn.rlike(r"\A[0-9]{9}[0-9X]\z"), checksum % ISBN_MODULUS == 0
    ).otherwise(False)
