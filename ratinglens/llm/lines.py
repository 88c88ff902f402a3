"""Deduplicate runs of consecutive lines across the corpus using only built-in DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects the line with the smallest hash in
each window, so two copies of a run that meets the minimum length always select the same line.
Positions that share a fingerprint are extended in both directions, and match as far as their
extensions are equal. Matching uses aggregation instead of pairwise comparison, so the cost stays
linear in the number of occurrences, even for a line that appears in a third of the corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.documents import (
    bind,
    salted_shuffle_join,
    document_key,
    pack_keyed_rows,
)
from ratinglens.sources.scratch import materialize


@dataclass(frozen=True)
class MinRunLength:
    """Minimum length of a run to deduplicate. Reaching either the line count or the word count is sufficient."""

    lines: int = 3
    words: int = 50

    def reached_by(self, run: Column) -> Column:
        """Return whether an array of lines meets the minimum length."""
        n_words = sum(
            F.coalesce(F.get(run, index)["words"], F.lit(0))
            for index in range(self.lines)
        )
        return (F.size(run) >= self.lines) | (n_words >= self.words)


def delete_repeated_lines(
    docs: DataFrame, min_length: MinRunLength = MinRunLength()
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, preserving all rows and columns.

    A line is deleted if it belongs to a run of at least ``min_length`` that also starts earlier: in a
    document with a lower id, or earlier in the same document. Null ids sort last, and rows with the
    same id and text are treated as one document and get the same result. Comparison ignores leading
    and trailing spaces, tabs and carriage returns. Blank lines neither count towards nor break a run,
    and are deleted with the preceding line. A null text stays null, and a text with all lines deleted
    becomes empty. If an ``n_chars`` column exists, it is recomputed for modified texts.
    """
    deduplicated = _deduplicate_lines(docs, min_length)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("deleted").isNull(), F.col("row.n_chars")).otherwise(length),
        )
    return deduplicated.select(row.alias("row")).select("row.*")


def repeated_line_report(
    docs: DataFrame, min_length: MinRunLength = MinRunLength()
) -> DataFrame:
    """Report the result of :func:`delete_repeated_lines` as ``doc_id, text, n_lines, n_deleted`` for each row."""
    return _deduplicate_lines(docs.select("doc_id", "text"), min_length).select(
        "row.doc_id",
        "text",
        F.coalesce(F.regexp_count("row.text", F.lit("\n")) + 1, F.lit(0))
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce(F.array_size("deleted"), F.lit(0)).cast("bigint").alias("n_deleted"),
    )


def _deduplicate_lines(docs: DataFrame, min_length: MinRunLength) -> DataFrame:
    """Return each original ``row``, its ``deleted`` line numbers and the remaining ``text``."""
    line_metadata = materialize(
        docs.select(
            document_key(),
            bind(F.split("text", "\n"), _build_line_metadata).alias("lines"),
        )
    )
    matched = line_metadata.dropDuplicates(["doc"]).join(
        _find_matching_positions(line_metadata, min_length).hint("merge"), "doc"
    )
    runs = materialize(_extend_matches(matched, min_length))
    deleted_lines = _find_duplicate_runs(runs).select(
        "doc", F.explode(F.sequence("first_line", "last_line")).alias("line_no")
    )
    deleted_by_doc = deleted_lines.groupBy("doc").agg(
        F.collect_set("line_no").alias("deleted")
    )
    text = F.col("row.text")
    remaining_text = F.when(F.col("deleted").isNull(), text).otherwise(
        bind(F.split(text, "\n"), _join_remaining_lines)
    )
    joined = salted_shuffle_join(
        pack_keyed_rows(docs), deleted_by_doc, "doc", "left", keys_like=line_metadata
    )
    return joined.select("row", "deleted", remaining_text.alias("text"))


def _build_line_metadata(texts: Column) -> Column:
    """Return each non-blank line's number, next non-blank line number, two independent hashes and word count."""
    trimmed = F.transform(
        texts,
        lambda text, line_no: F.struct(
            line_no.alias("no"), F.btrim(text, F.lit(" \t\r")).alias("text")
        ),
    )

    def describe_lines(non_blank: Column) -> Column:
        return F.transform(
            non_blank,
            lambda line, index: F.struct(
                line["no"].alias("no"),
                F.coalesce(F.get(non_blank, index + 1)["no"], F.size(texts)).alias(
                    "next_no"
                ),
                F.xxhash64(line["text"]).alias("hash"),
                F.xxhash64(F.lit(1), line["text"]).alias("second_hash"),
                F.regexp_count(line["text"], F.lit(r"\S+")).alias("words"),
            ),
        )

    return bind(F.filter(trimmed, lambda line: line["text"] != ""), describe_lines)


def _window_minima(min_length: MinRunLength) -> Column:
    """Return the winnowed positions. Each line starts a window: the shortest run that meets ``min_length``."""

    def find_min_position(_: Column, start: Column) -> Column:
        sizes = F.sequence(F.lit(1), F.lit(min_length.lines))
        window_size = F.array_min(
            F.filter(
                sizes,
                lambda n: bind(F.slice("lines", start + 1, n), min_length.reached_by),
            )
        )
        hashes = F.slice("lines", start + 1, window_size)["hash"]
        return bind(
            hashes,
            lambda window: start
            + F.array_position(window, F.array_min(window)).cast("int")
            - 1,
        )

    return F.array_distinct(F.array_compact(F.transform("lines", find_min_position)))


def _find_matching_positions(
    line_metadata: DataFrame, min_length: MinRunLength
) -> DataFrame:
    """Return ``doc, positions`` for the winnowed lines whose fingerprint is selected more than once."""
    selected = F.transform(
        _window_minima(min_length),
        lambda position: F.struct(
            position.alias("position"),
            F.col("lines")[position]["hash"].alias("fingerprint"),
        ),
    )
    fingerprints = materialize(line_metadata.select("doc", F.inline(selected)))
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    matched = salted_shuffle_join(
        fingerprints, duplicate_fingerprints, "fingerprint", "left_semi"
    )
    return matched.groupBy("doc").agg(
        F.sort_array(F.collect_set("position")).alias("positions")
    )


def _extend_matches(matched: DataFrame, min_length: MinRunLength) -> DataFrame:
    """Extend each position in both directions to ``min_length``, returning ``doc, first_line, last_line, run``.

    Longer matches need no separate rows because the extensions of their fingerprints cover them.
    """

    def extend_position(position: Column, index: Column) -> Column:
        def extend_forward(start: Column) -> Column:
            ends = F.sequence(
                position, F.least(start + min_length.lines, F.size("lines")) - 1
            )
            runs = F.transform(
                ends, lambda end: F.slice("lines", start + 1, end - start + 1)
            )
            return F.transform(F.filter(runs, min_length.reached_by), _summarize_run)

        # Runs that include the previous position are already generated from that position.
        min_start = F.greatest(
            position - min_length.lines + 1, F.get("positions", index - 1) + 1, F.lit(0)
        )
        return F.flatten(F.transform(F.sequence(min_start, position), extend_forward))

    return matched.select(
        "doc", F.inline(F.flatten(F.transform("positions", extend_position)))
    )


def _summarize_run(run: Column) -> Column:
    digest = F.struct(
        F.xxhash64(run["hash"]).alias("hash"),
        F.xxhash64(run["second_hash"]).alias("check"),
    )
    last_line = F.element_at(run, -1)["next_no"] - 1
    return F.struct(
        run[0]["no"].alias("first_line"),
        last_line.alias("last_line"),
        digest.alias("run"),
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    location = F.struct("doc", "first_line")
    first_occurrences = runs.groupBy("run").agg(
        F.min(location).alias("earliest"), F.count("*").alias("n_places")
    )
    repeated_runs = first_occurrences.filter(F.col("n_places") > 1).drop("n_places")
    return salted_shuffle_join(runs, repeated_runs, "run").filter(
        location > F.col("earliest")
    )


def _join_remaining_lines(lines: Column) -> Column:
    remaining_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "deleted"
    )
    return F.array_join(
        F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
    )
