"""Entity resolution for catalogue rows: group editions and match them to works."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.functions.catalogue import is_non_empty, is_valid_isbn, repair_isbn
from ratinglens.operators.fuzzy import find_fuzzy_matches
from ratinglens.operators.graphs import find_connected_components
from ratinglens.operators.skew import lookup_join, skew_join, repartition_if_small
from ratinglens.operators.tallies import positive, aggregate_edition_ratings
from ratinglens.sources.scratch import materialize

# Title suffixes that describe an edition rather than a work. Others are inferred from the catalogue.
EDITION_NOTE_PATTERN = r"a novel|revised|(un)?abridged|illustrated|paperback|hardcover|large print|(\w+ )*edition"

# A suffix is also an edition note if at least this share of its titles exist without it, unless it marks sequels.
NOTE_SHARE_THRESHOLD = 0.5

# A subtitled book is a sequel if at least this share and number of its readers also rated the base title.
SEQUEL_SHARE_THRESHOLD = 0.5
MIN_SEQUEL_READERS = 3

_CATALOGUE_COLUMNS = ("book_seq", "isbn", "title", "author")

# A title's trailing parenthesised text, or the text from its last colon or comma onwards.
_SUFFIX_PATTERN = r"(?:\([^()]*\)\s*|[:,][^:,()]*)\z"

# Accents and apostrophes, which are removed rather than treated as word separators.
_IGNORED_MARKS_PATTERN = r"[\p{InCombiningDiacriticalMarks}'\x{2019}]"

# Volume suffixes distinguish the books of a series, so they are kept however many authors use them.
_VOLUME_PATTERN = r"\d|\b(book|part|vol|volume)\b"

# Short words, numbers and Roman numerals must match exactly, because any edit changes their meaning.
_EXACT_WORD_PATTERN = r"\A(?:.{0,3}|[ivxlcdm]+)\z|\d"


def group_editions(books: DataFrame) -> DataFrame:
    """Group rows transitively by shared ISBN or title, returning ``book_seq, group_seq, group_size``.

    Rows with the same title are first collapsed into one node, so only ISBNs with several titles link nodes.
    """
    book_nodes = materialize(
        _with_group_min(
            books.select("book_seq", "isbn", "title"), ["title"], "book_seq"
        ).drop("title")
    )
    book_nodes = book_nodes.withColumnRenamed("first", "node")
    edges = _with_group_min(book_nodes.select("isbn", "node"), ["isbn"], "node").select(
        "node", "first"
    )
    nodes = materialize(
        find_connected_components(book_nodes.groupBy("node").count(), "node", edges)
    )
    sizes = nodes.groupBy("component").agg(F.sum("count").alias("group_size"))
    groups = skew_join(nodes.select("node", "component"), sizes, "component")
    grouped = skew_join(
        book_nodes.select("book_seq", "node"), groups, "node", size_like=nodes
    )
    return grouped.select(
        "book_seq", F.col("component").alias("group_seq"), "group_size"
    )


def match_works(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Assign every catalogue row to a work.

    Rows belong to the same work if their title and author match, ignoring case, accents, character
    width, punctuation, author name order and edition notes such as "(Pocket Edition)". Identical
    titles by different authors remain separate. A missing author is filled from rows with the same
    title and ISBN, falling back to the title alone, provided the author is unambiguous. A subtitled
    title is merged with the same author's base title, unless it is numbered or reader overlap indicates
    a sequel. An author's titles that match phonetically and are within an edit distance of two are
    merged as spelling variants. Rows without a title are never merged.

    Returns ``book_seq, isbn, title, author`` with ``work_seq`` (the work's lowest ``book_seq``),
    ``work_title`` and ``work_author`` (from its most rated row), ``n_entries`` (its row count) and
    ``n_ratings`` (its ratings above 0, counting duplicate ISBNs once).
    """
    catalogue = _normalise_books(books, ratings)
    # Carry only the columns needed for matching; the others are joined back afterwards.
    match_keys = _strip_subtitles(
        _fill_missing_authors(
            _strip_edition_notes(catalogue.drop("title", "author", "n_ratings"))
        ),
        ratings,
    )
    matched = _merge_spelling_variants(
        materialize(_with_group_min(match_keys, ["name", "writer"], "book_seq"))
    )
    members = materialize(
        catalogue.select(*_CATALOGUE_COLUMNS, "n_ratings").join(matched, "book_seq")
    )
    sort_key = F.struct(
        F.col("author").isNull(), -F.col("n_ratings"), "book_seq", "title", "author"
    )
    works = (
        members.groupBy("work_seq", "isbn")
        .agg(
            F.min(sort_key).alias("leader"),
            F.count("*").alias("n_entries"),
            F.max("n_ratings").alias("n_ratings"),
        )
        .groupBy("work_seq")
        .agg(
            F.min("leader")["title"].alias("work_title"),
            F.min("leader")["author"].alias("work_author"),
            F.sum("n_entries").alias("n_entries"),
            F.sum("n_ratings").alias("n_ratings"),
        )
    )
    entries = members.select(*_CATALOGUE_COLUMNS, "work_seq")
    return skew_join(entries, works, "work_seq").select(
        *_CATALOGUE_COLUMNS, *works.columns
    )


def _normalise_books(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``n_ratings`` and the normalised keys ``name`` (``stem`` plus ``ending``), ``writer`` and ``edition``."""
    normalise = _make_text_normaliser()
    sorted_names = F.array_join(
        F.sort_array(F.split(normalise(F.col("author")), " ")), " "
    )
    normalised = aggregate_edition_ratings(
        repartition_if_small(books.select(*_CATALOGUE_COLUMNS)), ratings, "left"
    ).select(
        *_CATALOGUE_COLUMNS,
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
        normalise(F.col("title")).alias("name"),
        normalise(F.regexp_replace("title", _SUFFIX_PATTERN, "")).alias("stem"),
        normalise(F.regexp_extract("title", _SUFFIX_PATTERN, 0)).alias("ending"),
        F.nullif(sorted_names, F.lit("")).alias("writer"),
        repair_isbn(F.col("isbn")).alias("edition"),
    )
    has_removable_suffix = (
        is_non_empty(F.col("stem"))
        & is_non_empty(F.col("ending"))
        & ~F.col("ending").rlike(_VOLUME_PATTERN)
    )
    validated_columns = {
        "ending": F.when(has_removable_suffix, F.col("ending")),
        "edition": F.when(is_valid_isbn(F.col("edition")), F.col("edition")),
    }
    return materialize(normalised.withColumns(validated_columns))


def _strip_edition_notes(books: DataFrame) -> DataFrame:
    """Remove known edition notes from the normalised titles."""
    is_edition_note = F.col("ending").rlike(rf"\A(?:{EDITION_NOTE_PATTERN})\z")
    return books.withColumn(
        "name", F.when(is_edition_note, F.col("stem")).otherwise(F.col("name"))
    )


def _fill_missing_authors(books: DataFrame) -> DataFrame:
    """Fill null ``writer`` values. Unresolved rows can match only rows with the same valid ISBN."""
    filled = without_author = books.filter(F.col("writer").isNull())
    with_author = books.filter(F.col("writer").isNotNull())
    name_hash = F.xxhash64("name").alias("name_hash")
    candidates = lookup_join(
        with_author.select("*", name_hash),
        without_author.select(name_hash).distinct(),
        "name_hash",
    )
    candidates = materialize(candidates.select("name", "edition", "writer"))
    for join_keys in (["name", "edition"], ["name"]):
        unique_author = F.when(
            F.min("writer") == F.max("writer"), F.min("writer")
        ).alias("only_writer")
        filled = skew_join(
            filled,
            candidates.groupBy(join_keys).agg(unique_author),
            join_keys,
            "left",
            keys_like=without_author,
        )
        filled = filled.withColumn("writer", F.coalesce("writer", "only_writer")).drop(
            "only_writer"
        )
    filled = filled.withColumn(
        "writer", F.coalesce("writer", F.concat(F.lit("#"), "edition"))
    )
    return with_author.unionByName(materialize(filled))


def _strip_subtitles(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Remove a suffix if the same author has the base title, or most titles with that suffix also exist without it.

    Readers usually rate only one edition of a book, but often rate its sequel too. A suffix is therefore
    kept if reader overlap with the base title is high, either for this book or across all books with that suffix.
    """
    variant_keys = ["stem", "writer", "ending"]
    base_keys = ["stem", "writer"]
    suffixed_titles = (
        books.filter(F.col("name") != F.col("stem"))
        .select(variant_keys)
        .dropna()
        .distinct()
    )
    base_titles = books.select(
        F.col("name").alias("stem"), "writer", F.lit(True).alias("has_bare")
    ).distinct()
    variants = materialize(
        skew_join(suffixed_titles, base_titles, base_keys, "left", size_like=books)
    )
    variants_with_base = variants.filter("has_bare")
    raters = (
        positive(ratings).filter(F.col("user_id").isNotNull()).select("isbn", "user_id")
    )

    def get_distinct_readers(df: DataFrame, keys: list[str]) -> DataFrame:
        editions = skew_join(
            df.select("isbn", *keys),
            variants_with_base.select(keys).distinct(),
            keys,
            "left_semi",
        )
        return (
            lookup_join(raters, editions.distinct(), "isbn")
            .select(*keys, "user_id")
            .distinct()
        )

    base_readers = get_distinct_readers(
        books.withColumn("stem", F.col("name")), base_keys
    ).withColumn("read_both", F.lit(True))
    overlap = (
        get_distinct_readers(books, variant_keys)
        .join(base_readers, [*base_keys, "user_id"], "left")
        .groupBy(variant_keys)
    )
    overlap_counts = overlap.agg(
        F.count("read_both").alias("n_both"), F.count("*").alias("n_readers")
    )
    variant_stats = materialize(
        variants.join(overlap_counts, variant_keys, "left").fillna(
            0, ["n_both", "n_readers"]
        )
    )

    def is_sequel(n_both: Column, n_readers: Column) -> Column:
        return (n_both >= MIN_SEQUEL_READERS) & (
            n_both >= SEQUEL_SHARE_THRESHOLD * n_readers
        )

    suffix_flags = variant_stats.groupBy("ending").agg(
        is_sequel(F.sum("n_both"), F.sum("n_readers")).alias("marks_sequels"),
        (F.count("has_bare") >= NOTE_SHARE_THRESHOLD * F.count("*")).alias("is_note"),
    )
    is_separate_work = F.col("marks_sequels") | is_sequel(
        F.col("n_both"), F.col("n_readers")
    )
    title_mapping = (
        skew_join(variant_stats, suffix_flags, "ending", size_like=variant_stats)
        .filter((F.col("has_bare") | F.col("is_note")) & ~is_separate_work)
        .groupBy(F.concat_ws(" ", "stem", "ending").alias("name"), "writer")
        .agg(F.min("stem").alias("bare_name"))
    )
    joined = skew_join(
        books.select("book_seq", "name", "writer"),
        materialize(title_mapping),
        ["name", "writer"],
        "left",
    )
    return materialize(
        joined.select(
            "book_seq", F.coalesce("bare_name", "name").alias("name"), "writer"
        )
    )


def _merge_spelling_variants(books: DataFrame) -> DataFrame:
    """Map ``book_seq`` to ``work_seq``, the minimum ``first`` across spelling variants of an author's title."""
    words = F.split("name", " ")
    phonetic_codes = F.transform(
        words,
        lambda word: F.when(word.rlike(_EXACT_WORD_PATTERN), word).otherwise(
            F.soundex(word)
        ),
    )
    titles = books.filter(
        (F.col("book_seq") == F.col("first"))
        & is_non_empty(F.col("name"))
        & is_non_empty(F.col("writer"))
    )
    titles = titles.select(
        "first",
        "name",
        F.md5(F.concat_ws("/", "writer", phonetic_codes)).alias("sound"),
    )
    candidate_blocks = titles.groupBy("sound").count().filter(F.col("count") > 1)
    # Prefix each title with its blocking key (a hash of author and phonetic codes) so it only matches within its block.
    candidates = skew_join(titles, candidate_blocks, "sound", "left_semi").select(
        "first", F.concat("sound", "name").alias("text")
    )
    candidates = materialize(candidates)
    pairs = find_fuzzy_matches(
        candidates.select("text"), candidates.select("text")
    ).filter(F.col("query") < F.col("target"))
    edges = pairs.join(candidates.toDF("one", "query"), "query").join(
        candidates.toDF("other", "target"), "target"
    )
    components = find_connected_components(
        candidates.select("first"), "first", edges.select("one", "other")
    ).select("first", "component")
    joined = skew_join(
        books.select("book_seq", "first"),
        components,
        "first",
        "left",
        size_like=candidates,
    )
    return materialize(
        joined.select("book_seq", F.coalesce("component", "first").alias("work_seq"))
    )


def _with_group_min(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add ``first``, the minimum of ``column`` grouped by ``keys``. Rows with a null or empty key use their own value."""
    with_valid_keys = df
    for key in keys:
        with_valid_keys = with_valid_keys.filter(is_non_empty(F.col(key)))
    group_mins = with_valid_keys.groupBy(*keys).agg(F.min(column).alias("first"))
    return skew_join(df, group_mins, keys, "left").withColumn(
        "first", F.coalesce("first", column)
    )


def _make_text_normaliser() -> Callable[[Column], Column]:
    """Return a function that normalises text to lower-case words without accents or punctuation."""

    @F.arrow_udf("string")
    def decompose(text: pa.Array) -> pa.Array:
        return pc.utf8_lower(pc.utf8_normalize(text, "NFKD"))

    def normalise(text: Column) -> Column:
        unaccented = F.regexp_replace(decompose(text), _IGNORED_MARKS_PATTERN, "")
        return F.trim(
            F.regexp_replace(
                F.regexp_replace(unaccented, "&(amp;)?", " and "),
                r"[^\p{L}\p{M}\p{N}]+",
                " ",
            )
        )

    return normalise
