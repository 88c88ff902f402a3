"""Strict parsing of a single CSV line.

Spark's CSV reader supports one escape character per scan and silently repairs bad quoting. Input files
mix ``""`` with ``\\"`` and malformed lines must be reported, so these expressions split the lines instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value.
MISSING_VALUES = ("", "NA", "NaN", "NULL")

# Possessive quantifiers keep matching time linear and stack depth constant for lines of any length.
_ESCAPED_QUOTE = r'\\"|""'
_FIELD = rf'(?>"(?:[^"\\]++|{_ESCAPED_QUOTE}|\\)*+"|[^",]*+)'
_STANDARD_FIELD = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'

_INTEGER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# The pattern that each numeric type accepts, ordered from the narrowest type to the widest.
NUMBER_PATTERNS = {"int": _INTEGER, "bigint": _INTEGER, "double": _DECIMAL}
TYPES_BY_WIDTH = (*NUMBER_PATTERNS, "string")


def split_fields(line: Column, backslash: bool | Column = True) -> Column:
    """Split a line into fields, keeping their quotes. Return null if a quote is misplaced or unclosed.

    A doubled quote is always treated as escaped. ``backslash`` also enables backslash-escaped quotes.
    """

    def extract_fields(pattern: str) -> Column:
        fields = F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({pattern}),"), 1
        )
        return F.when(line.rlike(rf"\A{pattern}(?:,{pattern})*+\z"), fields)

    quoted_fields = F.when(F.lit(backslash), extract_fields(_FIELD)).otherwise(
        extract_fields(_STANDARD_FIELD)
    )
    return F.when(~line.contains('"'), F.split(line, ",")).otherwise(quoted_fields)


def unquote(field: Column, *, backslash: bool | Column = True) -> Column:
    """Strip the enclosing quotes from a :func:`split_fields` field and unescape any inner quotes."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    escaped_quote = F.when(F.lit(backslash), _ESCAPED_QUOTE).otherwise('""')
    unescaped = F.when(
        content.contains('"'), F.regexp_replace(content, escaped_quote, '"')
    ).otherwise(content)
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def field_texts(line: Column) -> Column:
    """Split a line into unquoted field values."""
    return F.transform(split_fields(line), lambda field: unquote(field))


def missing_to_null(
    text: Column, null_values: tuple[str, ...] = MISSING_VALUES
) -> Column:
    """Replace any of ``null_values`` with null."""
    return F.when(~text.isin(*null_values), text)


def parse_as(text: Column, data_type: str) -> Column:
    """Strictly cast text to one of :data:`TYPES_BY_WIDTH`.

    Numbers that are out of range or not in plain decimal notation become null.
    """
    if data_type == "string":
        return text
    return F.when(text.rlike(NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def parse_leniently(text: Column, data_type: str) -> Column:
    """Cast text to any type using Spark's rules, returning null on failure. "34.0" also counts as an integer."""
    return (
        F.regexp_replace(text, r"\.0*\z", "")
        if data_type in ("int", "bigint")
        else text
    ).try_cast(data_type)


def type_width(text: Column) -> Column:
    """Return the index in :data:`TYPES_BY_WIDTH` of the narrowest type that can represent the text."""
    return F.coalesce(
        *(
            F.when(parse_as(text, name).isNotNull(), width)
            for width, name in enumerate(TYPES_BY_WIDTH)
        )
    )
