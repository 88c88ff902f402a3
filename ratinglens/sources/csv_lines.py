"""Validate and parse lines from CSV files with different schemas.

The input is a DataFrame of ``file_name, line_no, line_text``. Each file's first line is its header,
and columns are resolved by name per file.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.functions.csv_fields import (
    MISSING_VALUES,
    TYPES_BY_WIDTH,
    field_texts,
    missing_to_null,
    parse_as,
    split_fields,
    type_width,
    unquote,
)
from ratinglens.operators.skew import skew_join, repartition_if_small
from ratinglens.sources.multiline import needs_backslash_escape, merge_multiline_records
from ratinglens.sources.schemas import Field
from ratinglens.sources.scratch import materialize

MAX_COLUMNS = 1000

# Metadata columns included in every parsed record.
RECORD_COLUMNS = ("file_name", "line_no", "reason", "line_text")


class CsvLines:
    """Parser for raw CSV lines. ``headers`` holds ``file_name, header_no, columns, backslash`` for each file.

    Each line is one record, unless ``multiline`` allows line breaks in quoted fields. ``backslash`` controls
    whether a backslash escapes a quote; None enables it only for files that cannot be parsed otherwise.
    """

    def __init__(
        self, lines: DataFrame, multiline: bool = False, backslash: bool | None = True
    ):
        uses_escape = (
            F.bool_or(needs_backslash_escape(F.col("line_text")))
            if backslash is None
            else F.lit(backslash)
        )
        candidates = (
            lines.filter("opens_split")
            if "opens_split" in lines.columns and backslash is not None
            else lines
        )
        columns = F.coalesce(field_texts(F.col("header")), F.array()).alias("columns")
        first_lines = candidates.groupBy("file_name").agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line_text", "line_no").alias("header"),
            uses_escape.alias("backslash"),
        )
        self.headers = materialize(
            first_lines.select("file_name", "header_no", columns, "backslash")
        )
        self._backslash = F.col("backslash") if backslash is None else backslash
        self._lines = (
            merge_multiline_records(lines, self.headers)
            if multiline
            else lines.drop("ending", "opens_split")
        )

    def column_names(self) -> list[str]:
        """Return the distinct column names across all headers, ordered by first occurrence."""
        positions = self.headers.select(
            "file_name", F.posexplode("columns").alias("place", "name")
        )
        names_df = (
            positions.groupBy("name")
            .agg(F.min(F.struct("file_name", "place")).alias("first"))
            .orderBy("first")
        )
        names = [row["name"] for row in names_df.take(MAX_COLUMNS + 1)]
        if len(names) > MAX_COLUMNS:
            raise ValueError(
                f"The files name more than {MAX_COLUMNS} columns; do they all begin with a header?"
            )
        return names

    def parse(
        self,
        fields: Sequence[Field],
        convert: Callable[[Column, str], Column] = parse_as,
        missing: tuple[str, ...] = MISSING_VALUES,
    ) -> DataFrame:
        """Parse records into typed fields, populating ``reason`` and ``line_text`` for malformed records.

        The reason is 'quoting', 'field_count', 'number', or null for a valid record. Columns missing
        from a file are null. Headers and empty lines are skipped.
        """
        fields_by_alias = {f"_{index}": field for index, field in enumerate(fields)}
        positions = {
            alias: F.array_position("columns", field.header).cast("int") - 1
            for alias, field in fields_by_alias.items()
        }
        records = self._records(self.headers.withColumns(positions))
        unquoted = {
            alias: unquote(F.get("fields", alias), backslash=self._backslash)
            for alias in fields_by_alias
        }
        records = _with_columns_no_inline(records, unquoted)
        raw_values = {
            alias: missing_to_null(F.col(alias), missing) for alias in fields_by_alias
        }
        typed_values = {
            f"value{alias}": convert(raw_values[alias], field.data_type)
            for alias, field in fields_by_alias.items()
        }

        reason = F.when(F.col("fields").isNull(), "quoting").when(
            ~F.col("is_complete"), "field_count"
        )
        for alias, raw_value in raw_values.items():
            reason = reason.when(
                F.col(f"value{alias}").isNull() & raw_value.isNotNull(), "number"
            )
        return _with_columns_no_inline(records, typed_values).select(
            "file_name",
            "line_no",
            *(
                F.col(f"value{alias}").alias(field.name)
                for alias, field in fields_by_alias.items()
            ),
            reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("line_text")).alias("line_text"),
        )

    def infer_types(self) -> DataFrame:
        """Return ``file_name, position, column_name, data_type, n_values`` for every column of every file.

        The inferred type is the narrowest that fits all non-empty values in the well-formed records.
        """
        column_stats = (
            self._records(self.headers)
            .filter("is_complete")
            .select("file_name", F.posexplode("fields").alias("place", "field"))
            .filter(~F.col("field").isin("", '""'))
            .select(
                "file_name",
                "place",
                unquote(F.col("field"), backslash=self._backslash).alias("text"),
            )
            .groupBy("file_name", "place")
            .agg(
                F.max(type_width(F.col("text"))).alias("width"),
                F.count("*").alias("n_values"),
            )
        )
        columns = self.headers.select(
            "file_name", F.posexplode("columns").alias("place", "column_name")
        )
        return columns.join(column_stats, ["file_name", "place"], "left").select(
            "file_name",
            (F.col("place") + 1).alias("position"),
            "column_name",
            F.coalesce(
                F.get(F.lit(list(TYPES_BY_WIDTH)), "width"), F.lit("string")
            ).alias("data_type"),
            F.coalesce("n_values", F.lit(0)).alias("n_values"),
        )

    def _records(self, headers: DataFrame) -> DataFrame:
        headers = headers.withColumn("n_columns", F.size("columns")).drop("columns")
        lines = skew_join(repartition_if_small(self._lines), headers, "file_name")
        records = lines.filter(
            (F.col("line_no") > F.col("header_no")) & (F.col("line_text") != "")
        )
        records = _with_columns_no_inline(
            records, {"fields": split_fields(F.col("line_text"), self._backslash)}
        )
        return records.withColumn("is_complete", F.size("fields") == F.col("n_columns"))


def _with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but via a generator so Spark cannot inline them into downstream filters."""
    values = F.explode(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
    return (
        df.withColumn("_values", values)
        .drop(*columns)
        .select("*", "_values.*")
        .drop("_values")
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the valid records from :meth:`CsvLines.parse`, with their file name and line number."""
    return records.filter(F.col("reason").isNull()).drop("reason", "line_text")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return ``file_name, line_no, reason, line_text`` for the malformed records."""
    return records.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )
