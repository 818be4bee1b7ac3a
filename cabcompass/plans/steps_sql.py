"""Reference SQL for the queries in `steps`."""

from cabcompass.plans import shared_sql as shared
from cabcompass.plans.extract_sql import EXPORTED_COLUMNS
from cabcompass.plans.geography_sql import nearest_places
from cabcompass.plans.prepare_sql import LOAD_TRIPS
from cabcompass.plans.recommend_sql import MESSAGE
from cabcompass.plans.routes_sql import PAIRS
from cabcompass.plans.shared_sql import (
    AS_OF,
    ORIGIN,
    PICKUPS,
    REQUESTS,
    ROUTES,
    SCORES,
    potentials,
    build_query,
    timed,
)


def _cohort(cohort: str, legacy: bool = False) -> str:
    return f"""SELECT * EXCLUDE (began, as_of)
        FROM (SELECT *, trip_start_timestamp AS began, {AS_OF} AS as_of FROM ({LOAD_TRIPS}))
        WHERE {shared.cohort_predicates(legacy)[cohort]}"""


def _from_rates(select: str) -> str:
    return build_query(PICKUPS, potentials(), ROUTES, SCORES, select)


def _from_calls(columns: str) -> str:
    return build_query(
        timed("route_log"),
        f"""SELECT call_id, called_at, origin, destination, {columns}
        FROM timed JOIN (SELECT call_id FROM route_log) USING (call_id)""",
    )


FEED_APPENDED_TO_EXPORT = f"SELECT {EXPORTED_COLUMNS} FROM (FROM taxi_trips UNION ALL BY NAME FROM trip_updates)"

TRIPS_WITH_POSITIONS = f"""
    SELECT * FROM taxi_trips WHERE {shared.is_present("dropoff_location")} AND {shared.is_present("pickup_latitude")}"""
TRIPS_WITHOUT_AREA_COLUMNS = (
    f"SELECT ingest_seq, {shared.CLEAN_LIST} FROM ({TRIPS_WITH_POSITIONS})"
)
COMPLETE_TRIPS = build_query(shared.COMPLETE, "SELECT * FROM complete")
REPEATED_KEYS = build_query(
    shared.COMPLETE,
    "SELECT unique_key, count(*) AS copies FROM complete GROUP BY unique_key HAVING copies > 1",
)

PICKUP_POINTS = (
    "SELECT ingest_seq, pickup_longitude AS x, pickup_latitude AS y FROM taxi_trips"
)
PICKUP_ZONES = STORED_PICKUP_ZONES = build_query(
    shared.pickup_containment("taxi_trips"),
    f"""SELECT ingest_seq, cartodb_id, name, created_at, updated_at
    FROM taxi_trips JOIN holds ON {shared.AT_PICKUP} JOIN zones ON cartodb_id = zone_id""",
)

ARCHIVE = PUBLISHED_ARCHIVE = "SELECT * FROM zoned_trips"
ARCHIVE_PREVIEW = (
    f"{ARCHIVE} ORDER BY __index_level_0__, unique_key, index_right LIMIT 5"
)
TYPED_TIMES = build_query(
    shared.ARCHIVE,
    "SELECT unique_key, index_right, trip_start_timestamp, trip_end_timestamp FROM archive",
)
START_WEEKDAYS = f"SELECT unique_key, name, day_of_week FROM ({LOAD_TRIPS})"
START_CALENDAR_PARTS = f"""
    SELECT unique_key, index_right, year(began)::INT AS start_year, month(began)::INT AS start_month,
        day(began)::INT AS start_day, hour(began)::INT AS start_hour
    FROM (SELECT *, trip_start_timestamp AS began FROM ({TYPED_TIMES}))"""
ZONE_PICKUP_POSITIONS = """
    SELECT name AS zone, pickup_longitude AS longitude, pickup_latitude AS latitude FROM zoned_trips"""

RECENT_COHORT = STORED_RECENT_COHORT = _cohort("recent")
LEGACY_RECENT_COHORT = _cohort("recent", legacy=True)
WEEKDAY_COHORT = _cohort("weekday")
LEGACY_WEEKDAY_COHORT = _cohort("weekday", legacy=True)
DATE_COHORT = _cohort("date")

_PER_ZONE = "FROM zoned_trips WHERE name IS NOT NULL GROUP BY name"
PAID_RATES = STORED_PAID_RATES = (
    f"SELECT name, {shared.PAID_RATE} AS avg_paid_per_minute {_PER_ZONE}"
)
RIDE_RATES = f"SELECT name, {shared.RIDE_RATE} AS avg_rides_per_minute {_PER_ZONE}"
WEIGHTED_PAID_RATES = _from_rates(
    "SELECT cohort, name, paid AS avg_paid_per_minute, paid * weight AS weighted FROM rates"
)
PAID_SHARES_BY_COHORT = _from_rates(
    """SELECT name, coalesce(sum(paid * weight) FILTER (cohort = 'recent'), 0) AS weighted_recent,
        coalesce(sum(paid * weight) FILTER (cohort = 'weekday'), 0) AS weighted_weekday,
        coalesce(sum(paid * weight) FILTER (cohort = 'date'), 0) AS weighted_date
    FROM rates GROUP BY name"""
)
STACKED_RIDE_RATES = _from_rates(
    "SELECT cohort, name, rides AS avg_rides_per_minute FROM rates"
)
PAID_BLEND = _from_rates(
    "SELECT name, paid AS total_weighted_paid_per_minute FROM potentials"
)
RIDE_BLEND = _from_rates(
    "SELECT name, rides AS total_weighted_rides_per_minute FROM potentials"
)
PRODUCT_OF_BLENDS = _from_rates("SELECT name, revenue_potential FROM potentials")

ORIGIN_CENTROID = build_query(PAIRS, f"SELECT * FROM centroids WHERE name = {ORIGIN}")
ROUTES_FROM_ORIGIN = build_query(PAIRS, f"SELECT * FROM pairs WHERE origin = {ORIGIN}")
MINUTES_FROM_ORIGIN = build_query(
    PAIRS,
    ROUTES,
    f"""SELECT origin, destination, travel_minutes
    FROM pairs LEFT JOIN routes USING (origin, destination) WHERE origin = {ORIGIN}""",
)
SCORES_FROM_ORIGIN = _from_rates(
    f"SELECT * EXCLUDE (as_of) FROM scores WHERE origin = {ORIGIN}"
)
BEST_ZONE = f"""
    SELECT name, final_potential FROM ({SCORES_FROM_ORIGIN}) ORDER BY {shared.ranking_order("final_potential")} LIMIT 1"""
ANNOUNCEMENT = f"SELECT name, {MESSAGE} AS message FROM ({BEST_ZONE})"

REQUEST_POSITION_TEXTS = build_query(
    REQUESTS,
    "SELECT request_id, latitude::VARCHAR || ',' || longitude::VARCHAR AS position_text FROM requests",
)
REQUEST_ADDRESSES = build_query(
    REQUESTS,
    nearest_places("SELECT longitude, latitude FROM requests"),
    """SELECT request_id, place_id, address, distance_km
    FROM requests LEFT JOIN nearest ON x = longitude AND y = latitude""",
)

CALL_DURATION_TEXTS = _from_calls("duration_text")
CALL_MINUTES = _from_calls("travel_minutes")
LEGACY_CALL_MINUTES = _from_calls("first_word_minutes AS travel_minutes")
