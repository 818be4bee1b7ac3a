"""Plain SQL equivalents of the `flows` queries."""

from cabcompass.plans.shared_sql import CLEAN, ROUTES, containment, build_query

_ENDPOINT_COORDINATES = """
    SELECT pickup_longitude, pickup_latitude FROM clean
    UNION ALL SELECT dropoff_longitude, dropoff_latitude FROM clean"""

_ENDPOINT_ZONES = f"""{CLEAN}, {containment(_ENDPOINT_COORDINATES)}, ends AS (
    SELECT unique_key, trip_total, trip_seconds, pickup.zone_id AS source, dropoff.zone_id AS target
    FROM clean JOIN holds AS pickup ON pickup.x = pickup_longitude AND pickup.y = pickup_latitude
    LEFT JOIN holds AS dropoff ON dropoff.x = dropoff_longitude AND dropoff.y = dropoff_latitude)"""

_TRANSITIONS = """moves AS MATERIALIZED (
    SELECT unique_key, trip_total, trip_seconds, min(source) AS source, min(target) AS target
    FROM ends WHERE ends.target IS NOT NULL GROUP BY ALL)"""

ZONE_FLOWS = build_query(
    _ENDPOINT_ZONES,
    """SELECT source AS pickup_zone_id, target AS dropoff_zone_id, count(*) AS trips, sum(trip_total) AS total_paid,
        count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM ends GROUP BY source, target""",
)

OBSERVED_TRAVEL_TIMES = build_query(
    _ENDPOINT_ZONES,
    ROUTES,
    """drives AS (
        SELECT DISTINCT unique_key, trip_seconds / 60 AS minutes, a.name AS origin, b.name AS destination
        FROM ends JOIN zones AS a ON a.cartodb_id = source JOIN zones AS b ON b.cartodb_id = target
        WHERE trip_seconds > 0 AND a.name IS NOT NULL AND b.name IS NOT NULL)""",
    """SELECT origin, destination, count(*) AS trips, quantile_cont(minutes, 0.5) AS median_minutes,
        quantile_cont(minutes, 0.9) AS p90_minutes, any_value(travel_minutes) AS routed_minutes
    FROM drives LEFT JOIN routes USING (origin, destination) GROUP BY origin, destination""",
)

FLEET_STEADY_STATE = build_query(
    _ENDPOINT_ZONES,
    _TRANSITIONS,
    """nodes AS MATERIALIZED (
        SELECT cartodb_id, count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
            count(*) OVER () AS zone_count
        FROM (SELECT unnest([source, target]) AS cartodb_id, unnest([true, false]) AS is_pickup FROM moves)
        GROUP BY cartodb_id)""",
    """chances AS MATERIALIZED (
        SELECT a.cartodb_id AS here, b.cartodb_id AS there, CASE WHEN a.pickups = 0 THEN 1 / a.zone_count
            ELSE 0.15::DOUBLE / a.zone_count + 0.85::DOUBLE * count(unique_key) / a.pickups END AS chance
        FROM nodes AS a CROSS JOIN nodes AS b LEFT JOIN moves ON source = a.cartodb_id AND target = b.cartodb_id
        GROUP BY here, there, a.pickups, a.zone_count)""",
    """walk(step, cartodb_id, share) AS (
        SELECT 0, cartodb_id, 1 / zone_count FROM nodes
        UNION ALL
        SELECT step + 1, there, sum(share * chance) FROM walk JOIN chances ON here = cartodb_id
        WHERE step < 200 GROUP BY step, there)""",
    "SELECT cartodb_id, pickups, dropoffs, share FROM nodes JOIN walk USING (cartodb_id) WHERE step = 200",
)

MULTI_FARE_ZONE_VALUE = build_query(
    _ENDPOINT_ZONES,
    _TRANSITIONS,
    "after_0 AS (SELECT cartodb_id, 0.0::DOUBLE AS expected_paid, 0.0::DOUBLE AS expected_minutes FROM zones)",
    *(
        f"""after_{num_fares} AS (
            SELECT source AS cartodb_id, count(*) AS trips,
                avg(trip_total + coalesce(later.expected_paid, 0)) AS expected_paid,
                avg(trip_seconds / 60 + coalesce(later.expected_minutes, 0)) AS expected_minutes
            FROM moves LEFT JOIN after_{num_fares - 1} AS later ON later.cartodb_id = target GROUP BY source)"""
        for num_fares in range(1, 6)
    ),
    "SELECT *, expected_paid / nullif(expected_minutes, 0) AS paid_per_minute FROM after_5",
)
