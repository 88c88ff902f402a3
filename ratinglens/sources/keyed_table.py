"""A merge-on-read table with one row per key, maintained by upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.sources.store import Store

# Number of batches that can accumulate before they are compacted into a new snapshot.
COMPACTION_THRESHOLD = 32

_ROWS = "rows"

# Maximum number of 64-bit words in the changed-key bitmap, which limits its broadcast size.
_BITMAP_WORDS = 2**21


class KeyedTable:
    """A table that keeps the row with the highest ``version`` for each key.

    Version columns are compared in order, with nulls lowest. Batch order therefore does not matter,
    and a late-arriving older change never overwrites a newer one. An upsert writes only its own rows,
    which are merged on read and periodically compacted into a snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        version: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.store = Store(spark, path)
        self.key = list(key)
        self.version = list(version)
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.store.current())

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot if the table does not exist. ``df`` must have one row per key."""
        if not self.exists():
            self.store.publish(_ROWS, df)

    def upsert(self, batch_id: str | int, df: DataFrame) -> None:
        """Upsert a batch of rows, skipping the write if that batch is already committed."""
        self.store.append(batch_id, **{_ROWS: self._latest(df)})
        if len(self.store.current()) > self._compact_after:
            self.compact()

    def read(self) -> DataFrame:
        """Return the latest row for each key.

        Base rows are shuffled only if their key matches the changed-key bitmap. With ten million
        changed keys, the false positive rate is about 7%.
        """
        commits = self.store.current()
        base = self.store.read(_ROWS, commits[:1])
        if len(commits) == 1:
            return base
        changes = self.store.read(_ROWS, commits[1:])
        key_hash = F.xxhash64(*self.key)
        word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS)).alias(
            "_word"
        )
        bit_mask = F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(key_hash, F.lit(64)).cast("int"),
        )
        bitmap = changes.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
        joined = base.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
        maybe_changed = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
        merge_candidates = (
            joined.filter(maybe_changed).select(base.columns).unionByName(changes)
        )
        return (
            joined.filter(~maybe_changed)
            .select(base.columns)
            .unionByName(self._latest(merge_candidates))
        )

    def compact(self) -> None:
        """Compact the batches into a snapshot so that reads no longer need a merge."""
        if len(self.store.current()) > 1:
            self.store.publish(_ROWS, self.read())

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct(*df.drop(*self.key).columns), F.struct(*self.version)
        )
        return (
            df.groupBy(self.key)
            .agg(latest.alias("_row"))
            .select(*self.key, "_row.*")
            .select(df.columns)
        )
