"""Individual steps of the prepare, load and recommend jobs, exposed as named queries.

The jobs run these steps in a single plan and return only the final result. These queries expose the
intermediate outputs, to help trace how a row was cleaned or how a zone's score was calculated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, hour, month, year

from cabcompass.functions.geo import format_coordinates, make_point
from cabcompass.functions.rates import PAID_RATE, RIDE_RATE, format_recommendation
from cabcompass.operators import scoring, travel
from cabcompass.operators.cleaning import (
    POSITION_CHECKS,
    get_complete_records,
    drop_missing,
)
from cabcompass.operators.cohorts import (
    DEFAULT_SCORING,
    LEGACY_SCORING,
    ScoringConfig,
    cohort_filters,
    filter_cohort_trips,
)
from cabcompass.operators.dedup import find_duplicate_keys
from cabcompass.operators.geocoding import reverse_geocode
from cabcompass.operators.ordering import head
from cabcompass.operators.spatial import join_point_in_polygon
from cabcompass.operators.trips import (
    cast_timestamps,
    prepare_for_analysis,
    filter_named_zones,
)
from cabcompass.plans.defaults import AS_OF, ORIGIN
from cabcompass.plans.geography import ADDRESS_RANGE_KM
from cabcompass.schemas import (
    AREA_COLUMNS,
    END,
    PICKUP_COORDINATE_COLUMNS,
    START_TIME_COLUMN,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
)
from cabcompass.scratch import checkpoint, create_scratch_dir
from cabcompass.sources.csv import read_export, sink_csv
from cabcompass.sources.parquet import publish_dataset, sink_parquet
from cabcompass.sources.tables import (
    read_table,
    read_table_for_parsing,
    create_scratch_database,
    sink_table,
)

_ARCHIVE_KEY = ("unique_key", "index_right")
_WEIGHTS = DEFAULT_SCORING.weights


def feed_appended_to_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a CSV directory with the raw trips, append the update feed and read the result back."""
    export_dir = create_scratch_dir(spark, "export")
    for table, mode in (("taxi_trips", "overwrite"), ("trip_updates", "append")):
        sink_csv(
            read_table(spark, data_dir, table).select(*TRIP_COLUMNS), export_dir, mode
        )
    return read_export(spark, export_dir, TRIP_SCHEMA)


def trips_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have both a dropoff location and a pickup latitude."""
    return drop_missing(read_table(spark, data_dir, "taxi_trips"), POSITION_CHECKS)


def trips_without_area_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the census tract and community area columns from the raw rows that have both positions."""
    return trips_with_positions(spark, data_dir).drop(*AREA_COLUMNS)


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass all cleaning checks, before deduplication."""
    return get_complete_records(read_table(spark, data_dir, "taxi_trips"))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip keys among the complete rows."""
    return find_duplicate_keys(complete_trips(spark, data_dir), ["unique_key"])


def pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's pickup coordinates as a (longitude, latitude) point."""
    point = make_point(*map(col, PICKUP_COORDINATE_COLUMNS)).alias("point")
    return (
        read_table(spark, data_dir, "taxi_trips")
        .select("ingest_seq", point)
        .select("ingest_seq", "point.*")
    )


def pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw row to every zone that contains its pickup point."""
    trips_df, zones_df = (
        read_table(spark, data_dir, table) for table in ("taxi_trips", "zones")
    )
    zoned_df = join_point_in_polygon(trips_df, zones_df, *PICKUP_COORDINATE_COLUMNS)
    return zoned_df.select(
        "ingest_seq", "cartodb_id", "name", "created_at", "updated_at"
    )


def stored_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows' pickup zones to Parquet and read them back."""
    return sink_parquet(
        pickup_zones(spark, data_dir), create_scratch_dir(spark, "pickup-zones")
    )


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prepared trips as stored."""
    return read_table(spark, data_dir, "zoned_trips")


def archive_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first `rows` prepared trips in zone-tagging order."""
    return head(archive(spark, data_dir), rows, ["__index_level_0__", *_ARCHIVE_KEY])


def published_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a validated copy of the prepared trips."""
    return publish_dataset(
        archive(spark, data_dir), create_scratch_dir(spark, "published")
    )


def typed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived row's start and end timestamps in UTC."""
    return cast_timestamps(archive(spark, data_dir)).select(
        *_ARCHIVE_KEY, START_TIME_COLUMN, END
    )


def start_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived row's day of the week (1 = Sunday, 7 = Saturday)."""
    return prepare_for_analysis(archive(spark, data_dir)).select(
        "unique_key", "name", "day_of_week"
    )


def start_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the start year, month, day and hour used to assign archived rows to cohorts."""
    extractors = {
        "start_year": year,
        "start_month": month,
        "start_day": dayofmonth,
        "start_hour": hour,
    }
    columns = [
        extract(START_TIME_COLUMN).alias(name) for name, extract in extractors.items()
    ]
    return typed_times(spark, data_dir).select(*_ARCHIVE_KEY, *columns)


def zone_pickup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone and coordinates of each archived pickup, used to compute the zone centroids."""
    return (
        archive(spark, data_dir)
        .select("name", *PICKUP_COORDINATE_COLUMNS)
        .toDF("zone", "longitude", "latitude")
    )


def _cohort(
    spark: SparkSession,
    data_dir: str,
    cohort: str,
    options: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    cohort_trips_df = filter_cohort_trips(archive(spark, data_dir), AS_OF, options)
    return prepare_for_analysis(
        cohort_trips_df.filter(cohort_filters(AS_OF, options)[cohort])
    )


def recent_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips from the ten weeks up to `AS_OF` that started in the same hour of day."""
    return _cohort(spark, data_dir, "recent")


def stored_recent_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recent cohort to a managed table and read it back by name."""
    return sink_table(
        recent_cohort(spark, data_dir),
        f"{create_scratch_database(spark)}.cohort_recent",
    )


def legacy_recent_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy recent cohort, which has no upper bound on start time."""
    return _cohort(spark, data_dir, "recent", LEGACY_SCORING)


def weekday_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips from prior years with the same month and weekday as `AS_OF`."""
    return _cohort(spark, data_dir, "weekday")


def legacy_weekday_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy weekday cohort, which is shifted two days back."""
    return _cohort(spark, data_dir, "weekday", LEGACY_SCORING)


def date_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips from prior years with the same month and day as `AS_OF`."""
    return _cohort(spark, data_dir, "date")


def _cohort_rates(
    spark: SparkSession, data_dir: str, *rates: str
) -> dict[str, DataFrame]:
    """Return one small DataFrame of zone rates per cohort, computed in a single scan."""
    rates_df = scoring.rates_by_cohort(
        filter_named_zones(archive(spark, data_dir)), AS_OF
    )
    return scoring.split_cohorts(checkpoint(rates_df.select("cohort", "name", *rates)))


def paid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's all-time revenue per trip minute."""
    return scoring.paid_per_minute(filter_named_zones(archive(spark, data_dir)))


def stored_paid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the all-time paid rates to a managed table and read it back by name."""
    return sink_table(
        paid_rates(spark, data_dir), f"{create_scratch_database(spark)}.{PAID_RATE}"
    )


def ride_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's all-time rides per trip minute."""
    return scoring.rides_per_minute(filter_named_zones(archive(spark, data_dir)))


def weighted_paid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's paid rates along with their weighted values."""
    cohort_rates = _cohort_rates(spark, data_dir, PAID_RATE)
    weighted_rates = {
        cohort: scoring.apply_weight(
            cohort_rates[cohort], PAID_RATE, weight, "weighted"
        )
        for cohort, weight in zip(cohort_rates, _WEIGHTS)
    }
    return scoring.union_cohorts(weighted_rates)


def paid_shares_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the weighted paid rates to one row per zone, filling missing cohorts with 0."""
    return scoring.pivot_weighted_paid_rates(
        _cohort_rates(spark, data_dir, PAID_RATE), _WEIGHTS
    )


def stacked_ride_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ride rates of the three cohorts."""
    return scoring.union_cohorts(_cohort_rates(spark, data_dir, RIDE_RATE))


def paid_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's weighted sum of paid rates."""
    return scoring.blend_paid(_cohort_rates(spark, data_dir, PAID_RATE), _WEIGHTS)


def ride_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's weighted sum of ride rates."""
    return scoring.blend_rides(_cohort_rates(spark, data_dir, RIDE_RATE), _WEIGHTS)


def product_of_blends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's revenue potential as the product of its blended ride and paid rates."""
    rates = _cohort_rates(spark, data_dir, PAID_RATE, RIDE_RATE)
    return scoring.revenue_potential(
        scoring.blend_rides(rates, _WEIGHTS), scoring.blend_paid(rates, _WEIGHTS)
    )


def origin_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin zone's centroid (mean pickup point), where every route starts."""
    return travel.zone_centroids(archive(spark, data_dir)).filter(col("name") == ORIGIN)


def routes_from_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the origin centroid with every zone centroid."""
    centroids_df = checkpoint(travel.zone_centroids(archive(spark, data_dir)))
    return travel.pairs_from_origin(centroids_df, ORIGIN).drop(
        "origin_text", "destination_text"
    )


def minutes_from_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travel time in minutes from the origin to each zone, or null if there is no route."""
    pairs_df = routes_from_origin(spark, data_dir)
    travel_times_df = travel.travel_times(
        pairs_df, read_table(spark, data_dir, "route_responses")
    )
    return travel_times_df.select(*travel.PAIR_KEYS, "travel_minutes")


def scores_from_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's revenue potential, adjusted for travel time from the origin."""
    responses = read_table(spark, data_dir, "route_responses").filter(
        col("origin") == ORIGIN
    )
    revenue = scoring.zone_potential(
        filter_named_zones(archive(spark, data_dir)), AS_OF
    )
    return scoring.final_potential(
        revenue,
        travel.get_latest_travel_times(responses),
        DEFAULT_SCORING.horizon_minutes,
    )


def best_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring zone."""
    return scoring.get_top_zones(scores_from_origin(spark, data_dir)).select(
        "name", "final_potential"
    )


def announcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendation message for the highest-scoring zone."""
    message = format_recommendation(col("name"), col("final_potential"))
    return best_zone(spark, data_dir).select("name", message.alias("message"))


def _request_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "driver_requests")
        .select("request_id", "latitude", "longitude")
        .distinct()
    )


def request_position_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's coordinates as a string for the routing service."""
    position_text = format_coordinates(col("latitude"), col("longitude"))
    return _request_positions(spark, data_dir).select(
        "request_id", position_text.alias("position_text")
    )


def request_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each request's coordinates to the nearest address."""
    places = read_table(spark, data_dir, "places")
    geocoded = reverse_geocode(
        _request_positions(spark, data_dir),
        places,
        "longitude",
        "latitude",
        ADDRESS_RANGE_KM,
    )
    return geocoded.drop("longitude", "latitude")


def call_duration_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the duration text from each logged response."""
    return travel.with_duration_text(
        read_table_for_parsing(spark, data_dir, "route_log")
    )


def call_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the travel time in minutes from each logged response."""
    return travel.with_travel_minutes(
        read_table_for_parsing(spark, data_dir, "route_log")
    )


def legacy_call_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first word of each logged response's duration text as minutes."""
    return travel.with_travel_minutes(
        read_table_for_parsing(spark, data_dir, "route_log"),
        LEGACY_SCORING.duration_mode,
    )
