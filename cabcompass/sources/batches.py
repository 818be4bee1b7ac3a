"""Parquet tables that are written incrementally and stay readable if a job fails mid-write.

Each batch is written to its own directory and becomes visible once Spark commits it with a
`_SUCCESS` marker. Write cost therefore scales with the size of the batch, not the table.
Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import LongType, StructField, StructType

from cabcompass.files import Folder
from cabcompass.operators.joins import broadcast_if_small
from cabcompass.scratch import stage

_BATCH = "batch"
_MERGED = "merged"
_SNAPSHOT = "snapshot"
_BATCH_NO = "_batch_no"
# Rewrite a snapshot only once the changes since it reach this fraction of its size.
_SNAPSHOT_THRESHOLD_RATIO = 0.25


class BatchLog:
    """An append-only table with idempotent writes, keyed by increasing batch number.

    Every `compact_after` batches are compacted into one part with well-sized files, which `read`
    uses instead of the original batches. Each row is compacted at most once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        compact_after: int = 32,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.compact_after = compact_after
        self._folder = Folder(spark, path)

    def last_batch_no(self) -> int | None:
        return max(
            self._latest(_SNAPSHOT) + self._latest(_MERGED) + self._latest(_BATCH),
            default=None,
        )

    def write(self, batch_no: int, df: DataFrame) -> None:
        """Write a batch, overwriting any partial attempt. An already committed batch is left unchanged.

        Table columns missing from `df` are filled with nulls.
        """
        self._commit(_BATCH, batch_no, df)
        self._compact()

    def append(self, df: DataFrame) -> None:
        """Write a batch with the next available batch number."""
        last_batch_no = self.last_batch_no()
        self.write(0 if last_batch_no is None else last_batch_no + 1, df)

    def changes_after(self, batch_no: int) -> DataFrame:
        """Return the rows of all committed batches after `batch_no`."""
        return self._scan(_BATCH, list(self._committed(_BATCH, after=batch_no))).drop(
            _BATCH_NO
        )

    def read(self) -> DataFrame:
        merged_nos = list(self._committed(_MERGED))
        uncompacted = self.changes_after(max(merged_nos, default=-1))
        return (
            self._scan(_MERGED, merged_nos).drop(_BATCH_NO).unionByName(uncompacted)
            if merged_nos
            else uncompacted
        )

    def _compact(self) -> None:
        uncompacted_nos = list(
            self._committed(_BATCH, after=max(self._latest(_MERGED), default=-1))
        )
        if len(uncompacted_nos) >= self.compact_after:
            self._commit(
                _MERGED,
                max(uncompacted_nos),
                self._scan(_BATCH, uncompacted_nos).hint("rebalance"),
            )

    def _part(self, kind: str, batch_no: int) -> Folder:
        return self._folder / f"{kind}-{batch_no:010d}"

    def _is_committed(self, kind: str, batch_no: int) -> bool:
        return (self._part(kind, batch_no) / "_SUCCESS").exists()

    def _committed(self, kind: str, after: int = -1) -> Iterator[int]:
        """Return the batch numbers of the committed parts, newest first."""
        batch_nos = [
            int(name.split("-")[1])
            for name in self._folder.names()
            if name.startswith(f"{kind}-")
        ]
        return (
            batch_no
            for batch_no in reversed(batch_nos)
            if batch_no > after and self._is_committed(kind, batch_no)
        )

    def _latest(self, kind: str) -> list[int]:
        return list(islice(self._committed(kind), 1))

    def _commit(
        self, kind: str, batch_no: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        if not self._is_committed(kind, batch_no):
            output_df = df.to(self.schema).withColumn(
                _BATCH_NO, lit(batch_no).cast("bigint")
            )
            output_df = (
                output_df.hint("rebalance", *partition_by)
                if partition_by
                else output_df
            )
            writer = output_df.write.mode("overwrite").option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.partitionBy(*partition_by).parquet(self._part(kind, batch_no).uri)

    def _scan(self, kind: str, batch_nos: Sequence[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BATCH_NO, LongType())])
        if not batch_nos:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = (self._part(kind, batch_no).uri for batch_no in batch_nos)
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)


class UpsertTable(BatchLog):
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same key.

    Reads merge the latest snapshot with subsequent changes. Every `compact_after` batches, the
    changes are compacted into one part, or into a new snapshot if they are large; older directories
    can then be expired. Snapshots are partitioned by `partition_by`, which must be key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 32,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, compact_after)
        self.keys = list(keys)
        self.partition_by = list(partition_by)

    def initialize(self, df: DataFrame, batch_no: int = 0) -> None:
        """Write the table's base snapshot. Subsequent batches must have higher batch numbers."""
        self._commit(_SNAPSHOT, batch_no, df, self.partition_by)

    def _compact(self) -> None:
        parts = self._live_parts()
        if len(parts[_BATCH]) < self.compact_after:
            return
        sizes = {
            kind: sum(
                self._part(kind, batch_no).size_in_bytes() for batch_no in parts[kind]
            )
            for kind in parts
        }
        if (
            sizes[_MERGED] + sizes[_BATCH]
            >= _SNAPSHOT_THRESHOLD_RATIO * sizes[_SNAPSHOT]
        ):
            self.initialize(self.read(), max(parts[_BATCH]))
        else:
            self._commit(
                _MERGED, max(parts[_BATCH]), self._newest(self._changes(parts))
            )

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current rows. The snapshot is not shuffled if the changed keys can be broadcast.

        `predicate` is a filter that enables file skipping. It may only reference columns that are
        immutable for a given key.
        """
        parts = self._live_parts()
        predicate = lit(True) if predicate is None else predicate
        base = self._scan(_SNAPSHOT, parts[_SNAPSHOT]).filter(predicate)
        changes = self._changes(parts).filter(predicate)
        if parts[_SNAPSHOT] and (parts[_MERGED] or parts[_BATCH]):
            base = base.join(
                broadcast_if_small(changes.select(self.keys)), self.keys, "left_anti"
            )
        return self._newest(changes).unionByName(base.drop(_BATCH_NO))

    def lookup(
        self, lookup_keys: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Return the current rows that match a row of `lookup_keys` on all of its columns.

        `predicate` behaves as in `read`. Both arguments may only use columns that are immutable for a given key.
        """
        parts = self._live_parts()
        versions = self._scan(_SNAPSHOT, parts[_SNAPSHOT]).unionByName(
            self._changes(parts)
        )
        if predicate is not None:
            versions = versions.filter(predicate)
        if any(parts.values()):
            versions = versions.join(
                broadcast_if_small(lookup_keys.distinct()),
                lookup_keys.columns,
                "left_semi",
            )
        return (
            self._newest(versions)
            if parts[_MERGED] or parts[_BATCH]
            else versions.drop(_BATCH_NO)
        )

    def track(self, lookup_keys: DataFrame) -> Callable[[], DataFrame]:
        """Materialize a lookup and return a function that reads its rows with all later batches applied.

        The function scans only the matched rows and the later batches, regardless of table size. It
        repeats the lookup if the table has since been initialized or compacted.
        """
        last_batch_no = self.last_batch_no()
        base_batch_no = -1 if last_batch_no is None else last_batch_no
        matched = stage(self.lookup(lookup_keys), "tracked").withColumn(
            _BATCH_NO, lit(base_batch_no)
        )

        def read_current() -> DataFrame:
            if any(
                batch_no > base_batch_no
                for batch_no in self._latest(_SNAPSHOT) + self._latest(_MERGED)
            ):
                return self.lookup(lookup_keys)
            changes = self._scan(
                _BATCH, list(self._committed(_BATCH, after=base_batch_no))
            )
            return self._newest(changes.unionByName(matched))

        return read_current

    def _live_parts(self) -> dict[str, list[int]]:
        snapshot_nos = self._latest(_SNAPSHOT)
        merged_nos = list(
            islice(self._committed(_MERGED, after=max(snapshot_nos, default=-1)), 1)
        )
        batch_nos = list(
            self._committed(_BATCH, after=max(snapshot_nos + merged_nos, default=-1))
        )
        return {_SNAPSHOT: snapshot_nos, _MERGED: merged_nos, _BATCH: batch_nos}

    def _changes(self, parts: dict[str, list[int]]) -> DataFrame:
        batches = self._scan(_BATCH, parts[_BATCH])
        return (
            batches.unionByName(self._scan(_MERGED, parts[_MERGED]))
            if parts[_MERGED]
            else batches
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc(_BATCH_NO))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .select(self.schema.names)
        )
