"""Fleet analysis: idle taxi supply by zone, and outcomes after a recommendation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from cabcompass.functions.times import (
    HOUR,
    minutes_between,
    time_bucket_index,
    time_bucket_start,
)
from cabcompass.operators.cleaning import clean_trips
from cabcompass.operators.history import ZoneRecommender
from cabcompass.operators.spatial import ZoneIndex
from cabcompass.operators.timeline import next_within, trailing_sums, with_lag
from cabcompass.plans.recommend import build_recommender
from cabcompass.schemas import (
    DROPOFF_COORDINATE_COLUMNS,
    END,
    PICKUP_COORDINATE_COLUMNS,
    START_TIME_COLUMN,
)
from cabcompass.scratch import stage
from cabcompass.sources.tables import read_table

# A taxi that is idle for longer than this between trips is considered off duty.
LONGEST_VACANCY = 2 * HOUR


def compute_idle_intervals(
    trips: DataFrame, max_idle: timedelta = LONGEST_VACANCY
) -> DataFrame:
    """Return the idle intervals (`since`, `until`) between each taxi's consecutive trips, with the dropoff location."""
    with_dropoff = trips.withColumn(
        "_dropoff", struct(col(END).alias("since"), *DROPOFF_COORDINATE_COLUMNS)
    )
    with_previous = with_lag(
        with_dropoff,
        "taxi_id",
        [START_TIME_COLUMN, END, "unique_key"],
        "_dropoff",
        "_previous",
    )
    intervals = with_previous.select(
        "_previous.*", col(START_TIME_COLUMN).alias("until")
    )
    idle_start = col("since")
    idle_end = col("until")
    return intervals.filter(
        (idle_start < idle_end) & (idle_end <= idle_start + max_idle)
    )


def compute_supply_and_demand(
    trips: DataFrame, zones: DataFrame, max_idle: timedelta = LONGEST_VACANCY
) -> DataFrame:
    """Aggregate pickups, idle minutes and peak concurrent idle taxis per zone and hour.

    Trips that end before they start are excluded. Arrivals and departures are pre-aggregated by timestamp
    before the window sort, so the sort cost of a busy hour is bounded by its number of distinct timestamps.
    """
    valid_trips = trips.filter(col(END) >= col(START_TIME_COLUMN))
    trips = stage(
        valid_trips.select(
            "unique_key",
            "taxi_id",
            START_TIME_COLUMN,
            END,
            *PICKUP_COORDINATE_COLUMNS,
            *DROPOFF_COORDINATE_COLUMNS
        ),
        "trips",
    )
    zone_index = ZoneIndex(zones.select("cartodb_id", "geometry"))
    hour_start = col("hour_start")

    hour_buckets = array(
        *(
            time_bucket_start(col("since"), HOUR) + offset * HOUR
            for offset in range(max_idle // HOUR + 2)
        )
    )
    idle_start = greatest("since", hour_start)
    idle_end = least("until", hour_start + HOUR)
    arrival = struct(
        idle_start.alias("time"),
        lit(1).alias("change"),
        minutes_between(idle_start, idle_end).alias("minutes"),
    )
    departure = struct(
        idle_end.alias("time"), lit(-1).alias("change"), lit(0.0).alias("minutes")
    )
    supply = (
        zone_index.join(
            compute_idle_intervals(trips, max_idle), *DROPOFF_COORDINATE_COLUMNS
        )
        .withColumn("hour_start", explode(hour_buckets))
        .filter(idle_start < idle_end)
        .select(
            "cartodb_id",
            hour_start,
            inline(array(arrival, departure)),
            lit(0).alias("pickups"),
        )
    )
    pickup_hour = time_bucket_start(col(START_TIME_COLUMN), HOUR)
    demand = zone_index.join(trips, *PICKUP_COORDINATE_COLUMNS).select(
        "cartodb_id", pickup_hour, pickup_hour, lit(0), lit(0.0), lit(1)
    )

    group_keys = ["cartodb_id", "hour_start"]
    sum_exprs = (F.sum(name).alias(name) for name in ("change", "minutes", "pickups"))
    event_totals = supply.union(demand).groupBy(*group_keys, "time").agg(*sum_exprs)
    return (
        event_totals.withColumn(
            "vacant",
            F.sum("change").over(Window.partitionBy(group_keys).orderBy("time")),
        )
        .groupBy(group_keys)
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("minutes").alias("vacant_minutes"),
            F.max("vacant").alias("peak_vacant"),
        )
        .withColumn(
            "vacant_minutes_per_pickup", try_divide("vacant_minutes", "pickups")
        )
    )


def _filter_candidate_fares(
    fares: DataFrame, requests: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Keep fares that may start within `max_wait` after a request from the same taxi, without duplicating rows.

    The join keys are taxi and time bucket, with requests pre-aggregated into one time range per key.
    This spreads a busy taxi across tasks to limit skew, and avoids joining fares to individual requests.
    """
    request_time = col("as_of")
    trip_start = col(START_TIME_COLUMN)
    buckets = sequence(
        time_bucket_index(request_time, max_wait),
        time_bucket_index(request_time + max_wait, max_wait),
    )
    request_ranges = (
        requests.select("taxi_id", request_time, explode(buckets).alias("_slot"))
        .groupBy(col("taxi_id").alias("_taxi"), "_slot")
        .agg(
            F.min(request_time).alias("_after"),
            F.max(request_time + max_wait).alias("_through"),
        )
    )
    in_bucket = (col("taxi_id") == col("_taxi")) & (
        time_bucket_index(trip_start, max_wait) == col("_slot")
    )
    in_range = (col("_after") < trip_start) & (trip_start <= col("_through"))
    return fares.join(request_ranges.hint("merge"), in_bucket & in_range, "left_semi")


def compute_uptake(
    requests: DataFrame,
    recommender: ZoneRecommender,
    trips: DataFrame,
    zones: DataFrame,
    max_wait: timedelta = HOUR,
) -> DataFrame:
    """Aggregate wait time and revenue within `max_wait` after a request, by whether the recommendation was followed."""
    recommendations = recommender.best_zones(
        requests.select("request_id", "taxi_id", "origin", "as_of").distinct()
    )
    recommendations = stage(
        recommendations.select(
            "request_id", "taxi_id", "as_of", col("name").alias("advice")
        ),
        "advice",
    )
    fares = trips.select(
        "taxi_id",
        START_TIME_COLUMN,
        "ingest_seq",
        "trip_total",
        *PICKUP_COORDINATE_COLUMNS
    )
    fares = stage(_filter_candidate_fares(fares, recommendations, max_wait), "fares")

    revenue = fares.groupBy("taxi_id", col(START_TIME_COLUMN).alias("until")).agg(
        F.sum("trip_total").alias("hour_total")
    )
    request_windows = recommendations.withColumn("until", col("as_of") + max_wait)
    with_revenue = trailing_sums(
        request_windows,
        revenue,
        ["taxi_id"],
        "until",
        max_wait,
        ["hour_total"],
        open_start=True,
    )
    with_next_fare = next_within(
        with_revenue,
        fares,
        "taxi_id",
        "as_of",
        [START_TIME_COLUMN, "ingest_seq"],
        max_wait,
    )

    in_recommended_zone = col("name") == col("advice")
    with_pickup_zone = ZoneIndex(zones.select("name", "geometry")).join(
        with_next_fare, *PICKUP_COORDINATE_COLUMNS, "left", only=in_recommended_zone
    )
    outcome = (
        when(col("advice").isNull(), "no_advice")
        .when(col(START_TIME_COLUMN).isNull(), "no_fare")
        .when(in_recommended_zone, "followed")
        .otherwise("elsewhere")
    )
    return (
        with_pickup_zone.distinct()
        .groupBy(outcome.alias("outcome"))
        .agg(
            count("*").alias("requests"),
            count(START_TIME_COLUMN).alias("with_fare"),
            avg(minutes_between(col("as_of"), col(START_TIME_COLUMN))).alias(
                "mean_wait_minutes"
            ),
            avg("trip_total").alias("mean_next_total"),
            avg("hour_total").alias("mean_hour_total"),
        )
    )


def zone_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare idle taxis with pickups per zone and hour to measure competition, which the score ignores."""
    trips = clean_trips(read_table(spark, data_dir, "taxi_trips"))
    return compute_supply_and_demand(trips, read_table(spark, data_dir, "zones"))


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wait time and revenue by whether a taxi's next pickup was in the recommended zone."""
    table_names = (
        "driver_requests",
        "zoned_trips",
        "route_responses",
        "taxi_trips",
        "zones",
    )
    requests, prepared_trips, responses, raw_trips, zones = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return compute_uptake(
        requests,
        build_recommender(prepared_trips, responses),
        clean_trips(raw_trips),
        zones,
    )
