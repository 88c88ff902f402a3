"""Reassemble multiline CSV records without scanning each file sequentially.

Whether a line ends inside quotes depends on whether it starts inside them. Each block of lines computes
its end state for both start states, and these transitions are then composed across the file's blocks.
Only lines containing a quote are considered, since no other line can change the state.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratinglens.functions.csv_fields import split_fields
from ratinglens.operators.skew import skew_join
from ratinglens.sources.scratch import materialize

BLOCK_LINES = 4096

_LINE_KEY = ["file_name", "line_no"]
_BLOCK_KEY = ["file_name", "block"]

# The (prefix, suffix) that balances the quotes of a line that starts or ends inside a quoted field.
_QUOTE_PADDING_BY_ROLE = {
    "whole": ("", ""),
    "opening": ("", ' "'),
    "closing": ('" ', ""),
    "inner": ('" ', ' "'),
}


def needs_backslash_escape(line: Column) -> Column:
    """Return whether a line parses only with backslash-escaped quotes. Never true for standard CSV."""
    is_standard = F.coalesce(*_count_fields_by_role(line, False).values()).isNotNull()
    return line.contains('\\"') & ~is_standard & split_fields(line).isNotNull()


def merge_multiline_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Merge each multiline record into one row, preserving its embedded line endings.

    ``lines`` provides each line's ``ending``, and ``headers`` each file's ``columns`` and ``backslash``
    flag. Spans with an unclosed quote or the wrong field count are left unmerged, so a truncated line
    does not cause valid lines to be rejected.
    """
    text = F.col("line_text")
    raw_lines = lines.select(*_LINE_KEY, "line_text")
    quoted = skew_join(
        raw_lines.filter(text.contains('"')),
        headers.select("file_name", "backslash"),
        "file_name",
    )
    field_counts = materialize(
        quoted.withColumns(_count_fields_by_role(text, F.col("backslash"))).drop(
            "line_text", "backslash"
        )
    )
    if field_counts.filter(F.col("opening").isNotNull()).isEmpty():
        return raw_lines

    spans = skew_join(
        _find_multiline_spans(field_counts),
        headers,
        "file_name",
        keys_like=field_counts,
    )
    valid_spans = materialize(
        spans.filter(F.col("n_commas") + 1 == F.size("columns")).drop("columns")
    )
    span_lines = valid_spans.withColumn(
        "line_no", F.explode(F.sequence("first_no", "last_no"))
    )
    part = (
        F.when(F.col("line_no") < F.col("last_no"), F.concat(text, "ending"))
        .otherwise(text)
        .alias("part")
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", part)))["part"], ""
    )
    records = (
        lines.join(span_lines, _LINE_KEY)
        .groupBy("file_name", "first_no")
        .agg(merged_text)
    )
    return raw_lines.join(span_lines, _LINE_KEY, "left_anti").union(records)


def _count_fields_by_role(line: Column, backslash: bool | Column) -> dict[str, Column]:
    """Return the line's field count for each role, or null where it does not parse in that role."""
    return {
        role: F.array_size(
            split_fields(F.concat(F.lit(prefix), line, F.lit(suffix)), backslash)
        )
        for role, (prefix, suffix) in _QUOTE_PADDING_BY_ROLE.items()
    }


def _find_multiline_spans(field_counts: DataFrame) -> DataFrame:
    """Return ``file_name, first_no, last_no, n_commas`` for each span of lines from opening to closing quote."""
    opens_quote = F.col("opening").isNotNull()
    can_continue = F.coalesce("closing", "inner").isNotNull()
    # A line that cannot continue an open record starts a new one.
    stays_in_quotes = F.when(can_continue, F.col("inner").isNotNull()).otherwise(
        opens_quote
    )
    block = F.floor(F.col("line_no") / BLOCK_LINES)
    transitions = field_counts.withColumns(
        {"block": block, "from_outside": opens_quote, "from_inside": stays_in_quotes}
    )
    block_window = Window.partitionBy(_BLOCK_KEY).orderBy("line_no")
    file_window = Window.partitionBy("file_name").orderBy("block")
    line_states = _accumulate_quote_states(transitions, block_window)
    block_states = line_states.groupBy(_BLOCK_KEY).agg(
        *(_last_value_by(name, "line_no") for name in ("from_outside", "from_inside"))
    )
    start_states = _accumulate_quote_states(block_states, file_window).select(
        *_BLOCK_KEY, F.lag("from_outside", 1, False).over(file_window).alias("entered")
    )

    is_open = F.when(F.col("entered"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    is_continuation = (
        F.coalesce(F.lag(is_open).over(block_window), "entered") & can_continue
    )
    flagged = line_states.join(start_states, _BLOCK_KEY).withColumns(
        {"is_open": is_open, "continues": is_continuation}
    )
    n_fields = F.when(F.col("continues"), F.coalesce("closing", "inner")).otherwise(
        F.coalesce("whole", "opening")
    )
    first_no = F.max(F.when(~F.col("continues"), F.col("line_no"))).over(block_window)
    numbered = flagged.withColumns(
        {"first_no": first_no, "last_no": F.col("line_no"), "n_commas": n_fields - 1}
    )

    span_aggs = (
        F.max("last_no").alias("last_no"),
        F.sum("n_commas").alias("n_commas"),
        _last_value_by("is_open", "last_no"),
    )
    partial_spans = (
        numbered.filter("is_open OR continues")
        .groupBy(*_BLOCK_KEY, "first_no")
        .agg(*span_aggs)
    )
    # Only partial spans that are left open or continue from an earlier block are merged across blocks.
    cross_block_window = Window.partitionBy(
        "file_name", F.when(~F.col("is_open"), F.col("first_no"))
    ).orderBy("last_no")
    spans = (
        partial_spans.withColumn("first_no", F.max("first_no").over(cross_block_window))
        .groupBy("file_name", "first_no")
        .agg(*span_aggs)
    )
    return spans.filter(~F.col("is_open")).drop("is_open")


def _accumulate_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each transition's two end states with the cumulative end states over ``window``.

    A transition preserves the state, toggles it, or sets it to a constant. The cumulative state is
    therefore the last value set, inverted once for each subsequent toggle.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    flipped = F.col("flipped")
    with_parity = transitions.withColumn(
        "flipped", F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    last_set = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(window)
    start_states = {"from_outside": F.lit(False), "from_inside": F.lit(True)}
    return with_parity.withColumns(
        {
            name: F.coalesce(last_set, start) != flipped
            for name, start in start_states.items()
        }
    )


def _last_value_by(column: str, order_column: str) -> Column:
    return F.max_by(column, order_column).alias(column)
