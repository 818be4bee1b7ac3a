"""Batch SQL queries that compute the streaming jobs' final tables from the same input."""

from cabcompass.plans.ingest_sql import CSV_RECORDS
from cabcompass.plans.routes_sql import ZONE_CENTROIDS
from cabcompass.plans.shared_sql import (
    ANSWERS,
    AT_PICKUP,
    COMPLETE_UPDATES,
    PAID_RATE,
    PICKUPS,
    REQUESTS,
    RIDE_RATE,
    pickup_containment,
    potentials,
    build_query,
    timed,
)

STREAM_INGEST_TRIP_CSV = build_query(
    CSV_RECORDS,
    "SELECT line_no, status, unique_key, trip_start_timestamp, trip_total FROM lines LEFT JOIN records USING (line_no)",
)

STREAM_PREPARE_TRIPS = build_query(
    COMPLETE_UPDATES,
    "kept AS (FROM complete_updates QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY update_id) = 1)",
    pickup_containment("kept"),
    f"SELECT kept.*, cartodb_id, name FROM kept JOIN holds ON {AT_PICKUP} JOIN zones ON cartodb_id = zone_id",
)

STREAM_LATE_DELIVERIES = """
    SELECT trip_start_timestamp::DATE AS start_date, count(*) AS updates,
        count(*) FILTER (arrived_at > trip_start_timestamp + INTERVAL 24 HOUR) AS late_updates,
        trunc(max(epoch(arrived_at - trip_start_timestamp)))::BIGINT AS max_delay_seconds
    FROM (SELECT DISTINCT update_id, arrived_at, trip_start_timestamp FROM trip_updates)
    WHERE trip_start_timestamp IS NOT NULL GROUP BY ALL"""

STREAM_ZONE_HOUR_RATES = build_query(
    PICKUPS,
    f"""SELECT name, date_trunc('hour', began) AS window_start, count(*) AS trips,
        {PAID_RATE} AS avg_paid_per_minute, {RIDE_RATE} AS avg_rides_per_minute
    FROM pickups GROUP BY ALL""",
)

STREAM_ZONE_SCOREBOARD = build_query(
    PICKUPS,
    potentials(),
    f"""SELECT name, trips, average_longitude, average_latitude, revenue_potential
    FROM ({ZONE_CENTROIDS}) LEFT JOIN potentials USING (name)""",
)

STREAM_LATEST_ROUTES = build_query(
    timed("route_log"),
    """counts AS (
        SELECT origin, destination, count(*) AS calls, count(*) - count(travel_minutes) AS failed_calls
        FROM timed WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY ALL)""",
    """latest AS (
        FROM timed WHERE travel_minutes IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY called_at DESC, call_id DESC) = 1)""",
    "SELECT counts.*, call_id, called_at, travel_minutes FROM counts LEFT JOIN latest USING (origin, destination)",
)

STREAM_RECOMMENDATIONS = build_query(
    ANSWERS,
    "SELECT request_id, rank, name, travel_minutes, final_potential FROM answers WHERE rank <= 3",
)

STREAM_REQUEST_PICKUPS = build_query(
    REQUESTS,
    """SELECT request_id, ingest_seq, unique_key, trip_start_timestamp,
        floor(epoch(trip_start_timestamp - as_of))::BIGINT AS wait_seconds
    FROM requests LEFT JOIN taxi_trips ON taxi_trips.taxi_id = requests.taxi_id
        AND trip_start_timestamp > as_of AND trip_start_timestamp <= as_of + INTERVAL 60 MINUTE
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY trip_start_timestamp, ingest_seq) = 1""",
)
