"""Zone recommendations based on live travel times, with routing responses cached and refreshed when stale."""

import logging
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, desc_nulls_first, lit

from cabcompass.functions.geo import EARTH_RADIUS_KM
from cabcompass.functions.times import time_literal, to_utc
from cabcompass.operators.cohorts import DEFAULT_SCORING, ScoringConfig
from cabcompass.operators.dedup import dedup_keep_first
from cabcompass.operators.routing import (
    CallPolicy,
    TimeAwareRouter,
    StraightLineRouter,
    call_router,
    bind_departure_time,
)
from cabcompass.operators.scoring import zone_potential
from cabcompass.operators.travel import (
    PAIR_KEYS,
    pairs_from_origin,
    filter_successful_calls,
    zone_centroids,
)
from cabcompass.operators.trips import filter_named_zones
from cabcompass.plans.defaults import AS_OF, ORIGIN
from cabcompass.plans.recommend import Recommendation, build_recommendation
from cabcompass.schemas import ROUTE_CALL_SCHEMA
from cabcompass.scratch import checkpoint, checkpoint_and_measure, create_scratch_dir
from cabcompass.sources.batches import BatchLog
from cabcompass.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_RESPONSE_AGE = timedelta(minutes=15)
RUN_TIMES = (AS_OF, AS_OF + timedelta(minutes=10), AS_OF + timedelta(hours=3))


class RouteResponseStore(BatchLog):
    """History of routing service responses, with the same schema as the route call log."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ROUTE_CALL_SCHEMA)

    def add(self, calls: DataFrame) -> DataFrame:
        """Append `calls` and return the new rows as read back from storage."""
        last_batch_no = self.last_batch_no()
        self.append(calls)
        return self.changes_after(-1 if last_batch_no is None else last_batch_no)


class LiveRecommender:
    """Ranks zones using travel times cached for at most `max_age`; None refetches them on every run."""

    def __init__(
        self,
        zoned_trips: DataFrame,
        router: TimeAwareRouter,
        answers: RouteResponseStore,
        max_age: timedelta | None = MAX_RESPONSE_AGE,
        scoring: ScoringConfig = DEFAULT_SCORING,
        policy: CallPolicy = CallPolicy(),
    ):
        self.router = router
        self.answers = answers
        self.max_age = max_age
        self.scoring = scoring
        self.policy = policy
        self._pickups = filter_named_zones(zoned_trips)
        self._centroids = checkpoint(zone_centroids(zoned_trips))

    def recommend(self, origin: str, as_of: datetime) -> Recommendation:
        """Rank zones, including each travel time's `called_at`. Zones without a successful response are excluded."""
        travel_times = self._travel_times(origin, to_utc(as_of))
        recommendation = build_recommendation(
            zone_potential(self._pickups, as_of, self.scoring),
            travel_times,
            origin,
            self.scoring,
        )
        ranking = recommendation.ranking.join(
            travel_times.select(col("destination").alias("name"), "called_at"), "name"
        )
        columns = [
            "rank",
            "name",
            "revenue_potential",
            "travel_minutes",
            "called_at",
            "final_potential",
        ]
        return Recommendation(ranking.select(columns), recommendation.message)

    def _travel_times(self, origin: str, as_of: datetime) -> DataFrame:
        """Return the latest fresh response for each zone, calling the routing service on cache misses."""
        pairs = pairs_from_origin(self._centroids, origin)
        is_fresh = lit(False)
        if self.max_age is not None:
            is_fresh = col("called_at").between(
                time_literal(as_of - self.max_age), time_literal(as_of)
            )
        cached_calls = self.answers.read().filter((col("origin") == origin) & is_fresh)
        successful_calls = checkpoint(
            filter_successful_calls(cached_calls, self.scoring.duration_mode)
        )

        missing_pairs, metrics = checkpoint_and_measure(
            pairs.join(successful_calls, PAIR_KEYS, "left_anti"), pairs=count("*")
        )
        log.info("asking the routing service for %d pairs", metrics["pairs"])
        if metrics["pairs"]:
            responses = call_router(
                missing_pairs, bind_departure_time(self.router, as_of), self.policy
            ).dropna(subset=["response"])
            new_calls = self.answers.add(
                responses.withColumn("called_at", time_literal(as_of))
            )
            successful_calls = successful_calls.unionByName(
                filter_successful_calls(new_calls, self.scoring.duration_mode)
            )
        latest_calls = dedup_keep_first(
            successful_calls,
            PAIR_KEYS,
            [desc("called_at"), desc_nulls_first("call_id"), "travel_minutes"],
        )
        return checkpoint(latest_calls.join(pairs, PAIR_KEYS, "left_semi"))


def recommend_zone_live(
    spark: SparkSession, data_dir: str, router: TimeAwareRouter | None = None
) -> DataFrame:
    """Rank zones at each of `RUN_TIMES`, sharing a response store seeded from the route call log."""
    response_store = RouteResponseStore(spark, create_scratch_dir(spark, "answers"))
    response_store.append(read_table(spark, data_dir, "route_log"))
    zoned_trips = read_table(spark, data_dir, "zoned_trips")
    recommender = LiveRecommender(
        zoned_trips, router or StraightLineRouter(EARTH_RADIUS_KM), response_store
    )
    rankings = (
        recommender.recommend(ORIGIN, as_of).ranking.select(
            time_literal(as_of).alias("as_of"), "*"
        )
        for as_of in RUN_TIMES
    )
    return reduce(DataFrame.unionByName, rankings)
