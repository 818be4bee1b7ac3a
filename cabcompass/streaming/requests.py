"""Streaming jobs that recommend zones for driver requests and match requests to subsequent pickups."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode
from pyspark.sql.types import StructType

from cabcompass.functions.times import HOUR, seconds_between, time_bucket_index
from cabcompass.operators.history import ZoneRecommender
from cabcompass.operators.timeline import next_within
from cabcompass.plans.recommend import build_recommender
from cabcompass.schemas import ID, REQUEST_SCHEMA, START_TIME_COLUMN, TEXT, TIME, fields
from cabcompass.scratch import checkpoint, create_scratch_dir
from cabcompass.session import run_concurrently
from cabcompass.sources.batches import BatchLog, UpsertTable
from cabcompass.sources.tables import read_table
from cabcompass.streaming.job import StreamJob
from cabcompass.streaming.replay import replay

TRIP_START_SCHEMA = StructType(
    fields(ingest_seq=ID, unique_key=TEXT, taxi_id=TEXT, trip_start_timestamp=TIME)
)


class Recommendations(StreamJob):
    """Recommends the top zones once per request and writes requests with no recommendation to a side table."""

    inputs = {"driver_requests": REQUEST_SCHEMA}
    delivery_id = "request_id"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        adviser: ZoneRecommender,
        zones_per_answer: int = 3,
    ):
        super().__init__(spark, folder)
        self.adviser = adviser
        self.zones_per_answer = zones_per_answer
        schema = "request_id bigint, rank int, name string, travel_minutes int, final_potential double"
        self._answers = BatchLog(spark, f"{folder}/answers", schema)
        self.unanswered = BatchLog(spark, f"{folder}/unanswered", REQUEST_SCHEMA)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        recommendations = checkpoint(
            self.adviser.best_zones(batch, self.zones_per_answer)
        )
        is_answered = col("rank").isNotNull()
        run_concurrently(
            self.spark,
            lambda: self._answers.write(batch_no, recommendations.filter(is_answered)),
            lambda: self.unanswered.write(
                batch_no, recommendations.filter(~is_answered)
            ),
        )

    def result(self) -> DataFrame:
        return self._answers.read()


class RequestPickups(StreamJob):
    """Matches each request to its taxi's next trip, regardless of arrival order.

    A stream-stream join would pair every request of a busy taxi with every trip. Instead, both
    sides are stored by taxi and time bucket, and each micro-batch recomputes only its own
    requests and the stored requests that its trips could match.
    """

    inputs = {"driver_requests": REQUEST_SCHEMA, "taxi_trips": TRIP_START_SCHEMA}

    def __init__(self, spark: SparkSession, folder: str, patience: timedelta = HOUR):
        super().__init__(spark, folder)
        self.patience = patience
        starts_schema = StructType(TRIP_START_SCHEMA.fields + fields(slot=ID))
        self._starts = UpsertTable(
            spark, f"{folder}/starts", starts_schema, ["ingest_seq"]
        )
        outcomes_schema = StructType(
            fields(request_id=ID, as_of=TIME) + starts_schema.fields
        )
        self._outcomes = UpsertTable(
            spark, f"{folder}/outcomes", outcomes_schema, ["request_id"]
        )

    def transform(self, requests: DataFrame, trips: DataFrame) -> DataFrame:
        pickups = trips.dropna(subset=["taxi_id", START_TIME_COLUMN])
        events = requests.select("request_id", "taxi_id", "as_of").unionByName(
            pickups, allowMissingColumns=True
        )
        return events.withColumn(
            "slot",
            time_bucket_index(coalesce("as_of", START_TIME_COLUMN), self.patience),
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        slot = col("slot")
        min_slot, max_slot = batch.agg(F.min(slot) - 2, F.max(slot) + 2).first()
        if min_slot is None:
            return
        in_slot_range = slot.between(min_slot, max_slot)

        def build_lookup_keys(events: DataFrame, slot_offset: int) -> DataFrame:
            return events.select(
                "taxi_id", explode(array(slot, slot + slot_offset)).alias("slot")
            )

        request_cols = ["request_id", "taxi_id", "as_of", "slot"]
        new_pickups = batch.filter(col("request_id").isNull())
        _, affected = run_concurrently(
            self.spark,
            lambda: self._starts.write(batch_no, new_pickups),
            lambda: self._outcomes.lookup(
                build_lookup_keys(new_pickups, -1), in_slot_range
            ),
        )
        new_requests = batch.filter(col("request_id").isNotNull())
        requests = checkpoint(
            affected.select(request_cols)
            .unionByName(new_requests.select(request_cols))
            .distinct()
        )
        pickups = self._starts.lookup(
            build_lookup_keys(requests, 1), in_slot_range
        ).drop("slot")
        outcomes = next_within(
            requests,
            pickups,
            "taxi_id",
            "as_of",
            [START_TIME_COLUMN, "ingest_seq"],
            self.patience,
        )
        self._outcomes.write(batch_no, outcomes)

    def result(self) -> DataFrame:
        wait_seconds = seconds_between(col("as_of"), col(START_TIME_COLUMN)).alias(
            "wait_seconds"
        )
        return self._outcomes.read().select(
            "request_id", "ingest_seq", "unique_key", START_TIME_COLUMN, wait_seconds
        )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay driver requests as a stream and return the top three zones for each."""
    recommender = build_recommender(
        read_table(spark, data_dir, "zoned_trips"),
        read_table(spark, data_dir, "route_responses"),
    )
    return replay(
        Recommendations(
            spark, create_scratch_dir(spark, "recommendations"), recommender
        ),
        data_dir,
    )


def stream_request_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to the first trip its taxi started within the next hour, if any."""
    return replay(
        RequestPickups(spark, create_scratch_dir(spark, "request-pickups")), data_dir
    )
