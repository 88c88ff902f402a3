"""Table profiling and data quality checks for join keys and values."""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.functions.ages import is_plausible_age
from ratinglens.functions.catalogue import is_valid_isbn, plain_form, repair_isbn
from ratinglens.functions.ratings import is_valid_rating
from ratinglens.operators.skew import skew_join
from ratinglens.operators.tallies import aggregate_positive_ratings
from ratinglens.sources.scratch import materialize


def preview(df: DataFrame, *order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by the given columns (default: all), regardless of storage order."""
    return df.orderBy(
        *(F.asc_nulls_last(name) for name in order_by or df.columns)
    ).limit(n)


def schemas(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Describe each table's schema, one row per column, without reading any data."""
    output_cols = ["table_name", "column_name", "position", "data_type", "is_nullable"]
    records = [
        (name, field.name, position, field.dataType.simpleString(), field.nullable)
        for name, df in tables.items()
        for position, field in enumerate(df.schema, 1)
    ]
    schema_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*records))), output_cols)
    )
    return schema_df.withColumn("position", F.col("position").cast("int"))


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, n_rows, n_columns`` for each table without reading column data."""
    shapes = (
        df.agg(F.lit(name), F.count("*"), F.lit(len(df.columns)))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, shapes).toDF("table_name", "n_rows", "n_columns")


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table with its type, its null/NaN count and the table's dimensions."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = []
    for position, field in enumerate(df.schema, 1):
        column = df[f"`{field.name}`"]
        data_type = field.dataType.simpleString()
        is_missing = (
            column.isNull() | F.isnan(column)
            if data_type in ("float", "double")
            else column.isNull()
        )
        column_stats.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(data_type).alias("data_type"),
                F.lit(field.nullable).alias("is_nullable"),
                F.count("*").alias("n_rows"),
                F.lit(len(df.columns)).alias("n_columns"),
                F.count_if(is_missing).alias("n_missing"),
            )
        )
    return df.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))


def check_key_integrity(
    books: DataFrame, readers: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count orphan records, invalid values and duplicate keys, returning ``check_name, n_rows``.

    Both sides of each key are unioned and counted in one aggregation, which avoids a skewed join.
    """
    n_listed = F.col("n_listed")
    n_rated = F.col("n_rated")

    def count_by_key(dimension: DataFrame, key: str, is_valid: Column) -> DataFrame:
        dimension_keys = dimension.select(
            key, F.lit(True).alias("is_listed"), is_valid.alias("is_valid")
        )
        rating_keys = ratings.select(
            key, F.lit(False), is_valid_rating(F.col("rating"))
        )
        is_listed = F.col("is_listed")
        is_invalid = ~F.col("is_valid").eqNullSafe(True)
        return (
            dimension_keys.union(rating_keys)
            .groupBy(key)
            .agg(
                F.count_if(is_listed).alias("n_listed"),
                F.count_if(~is_listed).alias("n_rated"),
                F.count_if(is_listed & is_invalid).alias("n_listed_invalid"),
                F.count_if(~is_listed & is_invalid).alias("n_rated_invalid"),
            )
        )

    def count_unmatched(key: str, n_rows: Column, n_matches: Column) -> Column:
        return F.when(F.col(key).isNull() | (n_matches == 0), n_rows)

    def count_duplicates(key: str) -> Column:
        return F.when(F.col(key).isNotNull() & (n_listed > 0), n_listed - 1)

    isbn_checks = _count_violations(
        count_by_key(books, "isbn", F.lit(True)),
        unknown_isbn=count_unmatched("isbn", n_rated, n_listed),
        unrated_book=count_unmatched("isbn", n_listed, n_rated),
        repeated_isbn=count_duplicates("isbn"),
    )
    user_checks = _count_violations(
        count_by_key(readers, "user_id", is_plausible_age(F.col("age"))),
        unknown_user=count_unmatched("user_id", n_rated, n_listed),
        repeated_user=count_duplicates("user_id"),
        invalid_age=F.col("n_listed_invalid"),
        invalid_rating=F.col("n_rated_invalid"),
    )
    pair_counts = (
        ratings.dropna(subset=["user_id", "isbn"]).groupBy("user_id", "isbn").count()
    )
    return isbn_checks.union(user_checks).union(
        _count_violations(pair_counts, repeated_rating=F.col("count") - 1)
    )


def _count_violations(df: DataFrame, **checks: Column) -> DataFrame:
    totals = df.agg(
        *(
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in checks.items()
        )
    )
    return totals.unpivot([], list(checks), "check_name", "n_rows")


def find_spelling_variants(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find titles that differ only in case or whitespace, along with each group's most-rated spelling."""
    spellings = materialize(
        aggregate_positive_ratings(books, ratings, how="left").select(
            "title",
            plain_form(F.col("title")).alias("plain"),
            F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
        )
    )
    groups = spellings.groupBy("plain").agg(
        F.min(F.struct(-F.col("n_ratings"), "title"))["title"].alias("leading_title"),
        F.sum("n_ratings").alias("group_ratings"),
        F.count("*").alias("n_spellings"),
    )
    variants = skew_join(spellings, groups.filter(F.col("n_spellings") > 1), "plain")
    return variants.select("title", "leading_title", "n_ratings", "group_ratings")


def find_orphan_isbns(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find rated ISBNs missing from the catalogue, with each repaired ISBN and the entry it matches, if any."""
    repaired_isbn = repair_isbn(F.col("isbn")).alias("repaired_isbn")
    isbn_counts = (
        ratings.filter(F.col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(F.count("*").alias("n_rows"))
    )
    orphans = isbn_counts.join(
        books.select("isbn").distinct(), "isbn", "left_anti"
    ).select("*", repaired_isbn)
    book_lookup = books.groupBy(repaired_isbn).agg(F.min("book_seq").alias("book_seq"))
    validated = orphans.withColumn("is_valid", is_valid_isbn(F.col("repaired_isbn")))
    matched = validated.join(book_lookup, "repaired_isbn", "left")
    book_seq = F.when(F.col("is_valid"), F.col("book_seq")).alias("book_seq")
    return matched.select("isbn", "n_rows", "repaired_isbn", "is_valid", book_seq)
