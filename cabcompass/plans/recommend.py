"""Recommendations: rank a taxi's candidate zones by historical earnings and travel time."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cabcompass.functions.rates import PAID_RATE, RIDE_RATE, format_recommendation
from cabcompass.operators import scoring as score
from cabcompass.operators.cohorts import (
    COHORTS,
    DEFAULT_SCORING,
    LEGACY_SCORING,
    ScoringConfig,
    label_cohorts,
)
from cabcompass.operators.dispatch import assign_requests_to_zones
from cabcompass.operators.history import ZoneRecommender, ZoneHistory
from cabcompass.operators.ordering import top_k_per_group
from cabcompass.operators.routing import Router
from cabcompass.operators.travel import (
    pairs_from_origin,
    get_latest_travel_times,
    zone_centroids,
)
from cabcompass.operators.trips import prepare_for_analysis, filter_named_zones
from cabcompass.plans.defaults import AS_OF, ORIGIN
from cabcompass.plans.routes import fill_missing_travel_times
from cabcompass.schemas import START_TIME_COLUMN
from cabcompass.scratch import (
    checkpoint,
    checkpoint_and_measure,
    create_scratch_dir,
    stage,
)
from cabcompass.session import run_concurrently
from cabcompass.sources.tables import (
    read_table,
    create_scratch_database,
    sink_table,
    overwrite_tables,
)

log = logging.getLogger(__name__)

RANKING_COLUMNS = [
    "rank",
    "name",
    "revenue_potential",
    "travel_minutes",
    "final_potential",
]
RATE_OPERATORS = {PAID_RATE: score.paid_per_minute, RIDE_RATE: score.rides_per_minute}


@dataclass(frozen=True)
class Recommendation:
    """A zone ranking and the message recommending the top zone; `message` is `None` if no zone has a score."""

    ranking: DataFrame
    message: str | None


def store_cohort_tables(
    trips: DataFrame,
    database: str,
    as_of: datetime,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> dict[str, DataFrame]:
    """Overwrite the managed tables `cohort_<cohort>` from one scan of the trips, and return them by cohort."""
    cohorts = score.split_cohorts(
        stage(prepare_for_analysis(label_cohorts(trips, as_of, scoring)), "cohorts")
    )
    stored = overwrite_tables(
        trips.sparkSession,
        database,
        {f"cohort_{name}": df for name, df in cohorts.items()},
    )
    return {name: stored[f"cohort_{name}"] for name in COHORTS}


def store_rate_tables(
    cohorts: dict[str, DataFrame], database: str
) -> dict[str, dict[str, DataFrame]]:
    """Overwrite the six managed tables `<rate>_<cohort>`, and return them by rate and cohort."""
    tables = {
        f"{rate}_{cohort}": compute_rate(filter_named_zones(trips))
        for rate, compute_rate in RATE_OPERATORS.items()
        for cohort, trips in cohorts.items()
    }
    stored = overwrite_tables(cohorts["recent"].sparkSession, database, tables)
    return {
        rate: {cohort: stored[f"{rate}_{cohort}"] for cohort in cohorts}
        for rate in RATE_OPERATORS
    }


def _potential_from_tables(
    trips: DataFrame, database: str, as_of: datetime, scoring: ScoringConfig
) -> DataFrame:
    rates = store_rate_tables(
        store_cohort_tables(trips, database, as_of, scoring), database
    )
    blended_ride_rates = score.blend_rides(rates[RIDE_RATE], scoring.weights)
    return score.revenue_potential(
        blended_ride_rates, score.blend_paid(rates[PAID_RATE], scoring.weights)
    )


def build_recommendation(
    revenue: DataFrame, travel_times: DataFrame, origin: str, scoring: ScoringConfig
) -> Recommendation:
    """Rank the zones by their revenue potential and their travel times from one origin."""
    scores = score.final_potential(revenue, travel_times, scoring.horizon_minutes)
    message = when(
        col("rank") == 1, format_recommendation(col("name"), col("final_potential"))
    )
    ranking, metrics = checkpoint_and_measure(
        score.rank_zones(scores).select(RANKING_COLUMNS), message=F.max(message)
    )
    log.info("%s", metrics["message"] or f"No zone can be recommended from {origin}.")
    return Recommendation(ranking, metrics["message"])


def recommend(
    trips: DataFrame,
    responses: DataFrame,
    origin: str,
    as_of: datetime,
    scoring: ScoringConfig = DEFAULT_SCORING,
    database: str | None = None,
    router: Router | None = None,
) -> Recommendation:
    """Rank the zones for a taxi that is in zone `origin` at `as_of`.

    By default this scans the prepared trips once and writes no tables. With a `database`, the zone
    centroids, the three cohorts and their six rate tables are overwritten there, so that the
    intermediate results can be inspected. With a `router`, routes from the origin that no saved
    response covers are fetched between the centroids; without one, those zones are excluded.
    `plans.live` also refreshes stale responses and persists them between runs.
    """
    spark = trips.sparkSession
    centroids = zone_centroids(trips)
    if database:
        centroids, revenue = run_concurrently(
            spark,
            lambda: sink_table(centroids, f"{database}.zone_centroids"),
            lambda: _potential_from_tables(trips, database, as_of, scoring),
        )
    else:
        revenue = score.zone_potential(filter_named_zones(trips), as_of, scoring)

    responses = responses.filter(col("origin") == origin)
    if router:
        pairs = pairs_from_origin(checkpoint(centroids), origin)
        cache_dir = create_scratch_dir(spark, "fetched-routes")
        travel_times = fill_missing_travel_times(
            pairs, responses, router, cache_dir, duration_mode=scoring.duration_mode
        )
        travel_times = travel_times.filter(col("travel_minutes").isNotNull())
    else:
        travel_times = get_latest_travel_times(responses, scoring.duration_mode)
    return build_recommendation(revenue, travel_times, origin, scoring)


def best_zone_per_origin(
    trips: DataFrame,
    responses: DataFrame,
    as_of: datetime,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return the top-ranked zone for each origin at `as_of`, with the recommendation `message`."""
    revenue = score.zone_potential(filter_named_zones(trips), as_of, scoring)
    travel_times = get_latest_travel_times(responses, scoring.duration_mode)
    scores = score.final_potential(revenue, travel_times, scoring.horizon_minutes)
    top_zones = top_k_per_group(
        scores.filter(col("final_potential").isNotNull()),
        ["origin"],
        score.ranking_order(),
        1,
    )
    message = format_recommendation(col("name"), col("final_potential"))
    return top_zones.select(
        "origin", "name", "travel_minutes", "final_potential", message.alias("message")
    )


def build_recommender(
    trips: DataFrame, responses: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> ZoneRecommender:
    """Build a recommender for any origin and time from aggregated trip history and the latest saved travel times."""
    history = ZoneHistory(filter_named_zones(trips), scoring)
    return ZoneRecommender(
        history, get_latest_travel_times(responses, scoring.duration_mode)
    )


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "zoned_trips"), read_table(
        spark, data_dir, "route_responses"
    )


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "driver_requests")
        .select("request_id", "origin", "as_of")
        .distinct()
    )


def recommend_zone(
    spark: SparkSession, data_dir: str, origin: str = ORIGIN, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the main job: materialize the cohort and rate tables, then rank all zones for one origin and time."""
    return recommend(
        *_load_inputs(spark, data_dir),
        origin,
        as_of,
        database=create_scratch_database(spark),
    ).ranking


def recommend_zone_legacy(
    spark: SparkSession, data_dir: str, origin: str = ORIGIN, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank zones with legacy scoring: a shifted weekday, an open-ended recent period and first-token durations."""
    return recommend(
        *_load_inputs(spark, data_dir), origin, as_of, LEGACY_SCORING
    ).ranking


def build_cohort_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the cohort tables and return their trips, labeled by cohort."""
    cohorts = store_cohort_tables(
        read_table(spark, data_dir, "zoned_trips"),
        create_scratch_database(spark),
        as_of,
    )
    return score.union_cohorts(cohorts).select(
        "cohort",
        "unique_key",
        "name",
        START_TIME_COLUMN,
        "day_of_week",
        "trip_seconds",
        "trip_total",
    )


def build_rate_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the rate tables and return earnings and rides per trip minute for each cohort and zone."""
    pickups = filter_named_zones(read_table(spark, data_dir, "zoned_trips"))
    pickups = pickups.select("name", START_TIME_COLUMN, "trip_seconds", "trip_total")
    cohorts = score.split_cohorts(stage(label_cohorts(pickups, as_of), "cohorts"))
    rates = store_rate_tables(cohorts, create_scratch_database(spark))
    return score.union_cohorts(rates[PAID_RATE]).join(
        score.union_cohorts(rates[RIDE_RATE]), ["cohort", "name"]
    )


def zone_revenue_potential(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each zone's blended rates and revenue potential, before adjusting for travel time."""
    return score.zone_potential(
        filter_named_zones(read_table(spark, data_dir, "zoned_trips")), as_of
    )


def recommend_all_origins(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top-ranked zone for each origin, with the message shown to the taxi driver."""
    return best_zone_per_origin(*_load_inputs(spark, data_dir), as_of)


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked zone for each request, based on that request's origin and time."""
    recommendations = build_recommender(*_load_inputs(spark, data_dir)).best_zones(
        _load_requests(spark, data_dir)
    )
    return recommendations.select(
        "request_id", "name", "travel_minutes", "final_potential"
    )


def spread_drivers_over_zones(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = timedelta(minutes=15),
    zones: int = 4,
) -> DataFrame:
    """Assign a zone to each request, distributing the requests in each time `window` over at least `zones` zones."""
    return assign_requests_to_zones(
        _load_requests(spark, data_dir),
        build_recommender(*_load_inputs(spark, data_dir)),
        window,
        zones,
    )
