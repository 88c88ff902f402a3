"""Convert between raw text files and a DataFrame of ``file_name, line_no, line_text``.

Files of any size are read and written in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglens.operators.ranking import position_in_partition
from ratinglens.operators.skew import skew_join
from ratinglens.sources import filesystem
from ratinglens.sources.scratch import materialize

LINES_PER_CHUNK = 250_000

_CHUNK_PATH_PATTERN = r"/file=([0-9a-f]{32})/first_line=(-?[0-9]+)/[^/]*\z"

# Lookup table of original file names. Spark's file listing skips it because of the leading underscore.
_FILE_NAMES_TABLE = "_names/table"

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def write_files(
    lines: DataFrame, directory: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write a DataFrame of lines as text files under ``directory``.

    Large files are written in chunks, partitioned by file name hash and first line number. Gaps in
    the numbering are filled with empty lines, so :func:`read_lines` recovers the original line numbers.
    """
    line_no = F.col("line_no")
    text = F.col("line_text")
    chunk_window = Window.partitionBy(
        "file_name", line_no - F.pmod(line_no, F.lit(lines_per_piece))
    ).orderBy(line_no)
    gap = F.coalesce(line_no - F.lag(line_no).over(chunk_window) - 1, F.lit(0)).cast(
        "int"
    )
    newline_error = F.raise_error(
        F.format_string("Line %d of %s holds a line break.", line_no, "file_name")
    )
    chunks = lines.select(
        F.md5("file_name").alias("file"),
        F.first(line_no).over(chunk_window).alias("first_line"),
        F.concat(
            F.repeat(F.lit("\r\n"), gap),
            F.when(text.contains("\n"), newline_error).otherwise(text),
        ).alias("value"),
        line_no,
    )
    ordered = chunks.sortWithinPartitions("file", "first_line", "line_no").drop(
        "line_no"
    )
    ordered.write.partitionBy("file", "first_line").option("maxRecordsPerFile", 0).text(
        directory, lineSep="\r\n"
    )
    lines.select("file_name").distinct().write.parquet(
        f"{directory}/{_FILE_NAMES_TABLE}"
    )


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``path, file_name, n_bytes`` for non-empty files or chunks under a directory, without reading them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    named_files = _with_file_names(
        files.withColumn("uri", F.col("_metadata.file_path")), directory
    )
    return named_files.select("path", "file_name", F.col("length").alias("n_bytes"))


def read_lines(
    spark: SparkSession, directory: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read all text files under ``directory``, or only those in ``paths``, with 1-based line numbers.

    Returns ``file_name, line_no, line_text``, the line ``ending``, and ``opens_split``, which flags the first
    line of each input split. File names are relative to ``directory``. An initial scan counts the lines per
    split, so later scans can assign line numbers without shuffling or copying the text.
    """
    # Pin the minimum partition count so that all scans use the same splits, even if the cluster is resized.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    paths = (
        [directory]
        if paths is None
        else [filesystem.escape_glob(path) for path in paths]
    )
    raw_lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        position_in_partition().alias("serial"),
        "value",
    )
    splits = raw_lines.groupBy("uri", "split").agg(
        F.min("serial").alias("start"), F.count("*").alias("size")
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy("uri").orderBy("split")
    ) - F.col("size")
    first_line = F.coalesce(
        F.regexp_extract("uri", _CHUNK_PATH_PATTERN, 2).try_cast("bigint"), F.lit(1)
    )
    split_offsets = materialize(
        _with_file_names(splits.withColumn("base", first_line + n_preceding), directory)
    )

    value = F.col("value")
    offset = F.col("serial") - F.col("start")
    file_changed_error = F.raise_error(
        F.format_string("%s changed while it was being read.", "uri")
    )
    return skew_join(
        raw_lines, split_offsets, ["uri", "split"], "left", keys_like=split_offsets
    ).select(
        F.coalesce("file_name", file_changed_error).alias("file_name"),
        F.when(offset.between(0, F.col("size") - 1), offset + F.col("base"))
        .otherwise(file_changed_error)
        .alias("line_no"),
        F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line_text"),
        F.when(value.endswith("\r"), "\r\n").otherwise("\n").alias("ending"),
        (offset == 0).alias("opens_split"),
    )


def _with_file_names(files: DataFrame, directory: str) -> DataFrame:
    """Add ``file_name``: the original name for :func:`write_files` chunks, else ``uri`` relative to ``directory``."""
    spark = files.sparkSession
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    relative_path = F.replace(
        path, F.lit(f"{filesystem.qualify_path(spark, directory)}/")
    )
    if not filesystem.exists(spark, f"{directory}/{_FILE_NAMES_TABLE}"):
        return files.withColumn("file_name", relative_path)
    names = spark.read.schema("file_name string").parquet(
        filesystem.escape_glob(f"{directory}/{_FILE_NAMES_TABLE}")
    )
    named_files = files.join(
        names,
        F.regexp_extract("uri", _CHUNK_PATH_PATTERN, 1) == F.md5("file_name"),
        "left",
    )
    return named_files.withColumn("file_name", F.coalesce("file_name", relative_path))
