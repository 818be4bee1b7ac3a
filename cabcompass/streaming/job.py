"""Shared logic for starting, stopping and resuming streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabcompass.operators.dedup import dedup_keep_first
from cabcompass.scratch import checkpoint
from cabcompass.session import temporary_settings
from cabcompass.sources.batches import UpsertTable

# Caps the micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 32 << 30

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files as they arrive in `path` or its subdirectories."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
    )
    # The default maxFileAge would skip files more than a week older than the newest one seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


class StreamJob(ABC):
    """Base class for a streaming query that stores its tables and checkpoint in one directory.

    A job recreated on the same directory resumes from the checkpoint. Spark retries the unfinished
    micro-batch with the same batch number, and table writes are idempotent per batch number.
    """

    # Streaming input tables and their declared schemas.
    inputs: dict[str, StructType]
    # Optional deduplication key for redelivered rows. If set, `store` receives each ID only once.
    delivery_id: str | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation, run in update mode. By default, pass the single input through."""
        [stream] = streams
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of `transform`'s output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self,
        *paths: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with one path per input. Trigger every `interval`, or use `availableNow` if unset.

        `state_partitions` cannot change after the first run. It defaults to the session's shuffle partitions.
        """
        streams = [
            read_parquet_stream(self.spark, *source)
            for source in zip(paths, self.inputs.values(), strict=True)
        ]
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_once)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with temporary_settings(self.spark, {**_STATE_SETTINGS, **shuffle_settings}):
            return writer.start()

    def catch_up(self, *paths: str, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(*paths, state_partitions=state_partitions).awaitTermination()

    def _store_once(self, batch: DataFrame, batch_no: int) -> None:
        # Checkpointing updates the streaming state exactly once, even if the batch is already
        # committed, is read several times, or an executor is lost during the write.
        batch = checkpoint(batch)
        if self.delivery_id:
            self._store_first_deliveries(batch, batch_no, self.delivery_id)
        else:
            self.store(batch, batch_no)

    def _store_first_deliveries(
        self, batch: DataFrame, batch_no: int, key: str
    ) -> None:
        """Deduplicate before any shuffle in `store`, tracking IDs in a narrow table instead of streaming state."""
        seen_ids_table = UpsertTable(
            self.spark, f"{self.folder}/seen", f"{key} bigint", [key]
        )
        seen_ids = seen_ids_table.read(
            col(key).between(*batch.agg(F.min(key), F.max(key)).first())
        )
        new_records = checkpoint(
            dedup_keep_first(batch, [key], [key]).join(seen_ids, key, "left_anti")
        )
        self.store(new_records, batch_no)
        # Commit the IDs last: a retry after this point finds no new records, so they must already be stored.
        seen_ids_table.write(batch_no, new_records)
