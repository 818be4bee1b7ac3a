"""Reference SQL for the `routes` queries."""

from cabcompass.plans.shared_sql import (
    REQUESTS,
    ROUTES,
    haversine_km_sql,
    build_query,
    timed,
)

ZONE_CENTROIDS = """
    SELECT name, avg(pickup_longitude) AS average_longitude, avg(pickup_latitude) AS average_latitude, count(*) AS trips
    FROM zoned_trips WHERE name IS NOT NULL GROUP BY name"""

PAIRS = f"""centroids AS MATERIALIZED ({ZONE_CENTROIDS}), pairs AS (
    SELECT a.name AS origin, a.average_latitude AS origin_latitude, a.average_longitude AS origin_longitude,
        b.name AS destination, b.average_latitude AS destination_latitude, b.average_longitude AS destination_longitude
    FROM centroids AS a, centroids AS b)"""

PAIR_KM = haversine_km_sql(
    "origin_longitude",
    "origin_latitude",
    "destination_longitude",
    "destination_latitude",
)

PARSE_ROUTE_DURATIONS = build_query(
    timed("route_log"),
    "SELECT call_id, duration_text, travel_minutes, first_word_minutes FROM timed",
)

TRAVEL_TIME_MATRIX = build_query(
    PAIRS,
    ROUTES,
    "SELECT origin, destination, travel_minutes, response_id FROM pairs JOIN routes USING (origin, destination)",
)

FETCH_MISSING_ROUTES = build_query(
    PAIRS,
    ROUTES,
    f"""SELECT origin, destination, coalesce(travel_minutes, 1 + floor(2 * {PAIR_KM}))::INT AS travel_minutes,
        CASE WHEN response_id IS NULL THEN 'fetched' ELSE 'saved' END AS source
    FROM pairs LEFT JOIN routes USING (origin, destination)""",
)

REQUEST_TRAVEL_TIMES = build_query(
    REQUESTS,
    timed("route_log"),
    """SELECT request_id, destination, call_id, travel_minutes, floor(epoch(as_of - called_at))::BIGINT AS age_seconds
    FROM requests JOIN timed USING (origin)
    WHERE destination IS NOT NULL AND travel_minutes IS NOT NULL AND called_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY request_id, destination ORDER BY called_at DESC, call_id DESC) = 1""",
)

FASTEST_TRAVEL_TIMES = build_query(
    timed("route_log"),
    """drives AS MATERIALIZED (
        SELECT origin, destination, travel_minutes FROM timed WHERE origin <> destination AND travel_minutes IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY called_at DESC, call_id DESC) = 1)""",
    """chains(origin, destination, minutes, legs) AS (
        SELECT origin, destination, travel_minutes::BIGINT, 1 FROM drives
        UNION ALL
        SELECT chains.origin, drives.destination, min(minutes + travel_minutes), legs + 1
        FROM chains JOIN drives ON drives.origin = chains.destination
        WHERE legs < (SELECT count(DISTINCT origin) FROM drives) GROUP BY ALL)""",
    """SELECT origin, destination, minutes AS fastest_minutes, legs, travel_minutes AS direct_minutes
    FROM chains LEFT JOIN drives USING (origin, destination) WHERE origin <> destination
    QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY minutes, legs) = 1""",
)
