"""SQL equivalents of the `geography` plans that have exact results."""

from cabcompass.plans.shared_sql import (
    ARCHIVED_TRIPS,
    AT_PICKUP,
    CLEAN,
    REQUESTS,
    containment,
    haversine_km_sql,
    pickup_containment,
    build_query,
)


def nearest_places(points_sql: str) -> str:
    """Build CTEs ending in `nearest`, which holds the closest place within 0.5 km of each point `(x, y)`."""
    return f"""
    spots AS MATERIALIZED (SELECT DISTINCT x, y FROM ({points_sql}) AS given(x, y) WHERE abs(x) <= 180 AND abs(y) <= 90),
    known AS MATERIALIZED (SELECT * FROM places WHERE NOT isnan(longitude) AND NOT isnan(latitude)),
    nearest AS (
        SELECT x, y, place_id, address, {haversine_km_sql("x", "y", "longitude", "latitude")} AS distance_km
        FROM spots JOIN known ON latitude BETWEEN y - 0.005 AND y + 0.005 WHERE distance_km <= 0.5
        QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY distance_km, place_id) = 1)"""


REVERSE_GEOCODE_PICKUPS = build_query(
    nearest_places("SELECT pickup_longitude, pickup_latitude FROM taxi_trips"),
    f"SELECT ingest_seq, place_id, address, distance_km FROM taxi_trips LEFT JOIN nearest ON {AT_PICKUP}",
)

ZONE_MATCH_AUDIT = build_query(
    CLEAN,
    pickup_containment("clean"),
    """matches AS (
        SELECT x, y, count(*) FILTER (odd AND NOT on_border) AS inside, bool_or(on_border) AS on_border
        FROM relations GROUP BY x, y)""",
    f"""SELECT pickup_longitude, pickup_latitude,
        CASE WHEN inside > 1 THEN 'overlap' WHEN on_border THEN 'border' ELSE 'outside' END AS status,
        coalesce(inside, 0)::INT AS zone_count, count(*) AS trips, sum(trip_total) AS total_paid
    FROM clean LEFT JOIN matches ON {AT_PICKUP} WHERE coalesce(inside, 0) <> 1 GROUP BY ALL""",
)

ZONE_PICKUP_DENSITY = build_query(
    CLEAN,
    pickup_containment("clean"),
    f"""means AS (
        SELECT zone_id, count(*) AS pickups, avg(x) AS x, avg(y) AS y
        FROM clean JOIN holds ON {AT_PICKUP} GROUP BY zone_id)""",
    """placed AS (
        SELECT zone_id, pickups,
            count_if((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1 AS centroid_inside
        FROM means JOIN edges USING (zone_id) GROUP BY ALL)""",
    """parts AS (
        SELECT cartodb_id AS zone_id, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no
        FROM (SELECT cartodb_id, unnest(geometry) AS polygon FROM zones))""",
    """sizes AS (
        SELECT zone_id, sum(CASE ring_no WHEN 1 THEN 0.5 ELSE -0.5 END * abs(list_sum([
            (ring[i][1] - ring[1][1]) * (ring[i + 1][2] - ring[1][2])
            - (ring[i + 1][1] - ring[1][1]) * (ring[i][2] - ring[1][2]) FOR i IN range(1, len(ring))]))) AS degrees
        FROM parts GROUP BY zone_id)""",
    "middles AS (SELECT zone_id, (min(y1) + max(y1)) / 2 AS latitude FROM edges GROUP BY zone_id)",
    """SELECT zone_id AS cartodb_id, name, coalesce(pickups, 0) AS trips,
        coalesce(degrees * 111.195 * 111.195 * cos(radians(latitude)), 0) AS area_km2,
        trips / nullif(area_km2, 0) AS trips_per_km2, centroid_inside
    FROM (SELECT cartodb_id AS zone_id, name FROM zones)
    LEFT JOIN placed USING (zone_id) LEFT JOIN sizes USING (zone_id) LEFT JOIN middles USING (zone_id)""",
)

LOCATE_REQUESTS = build_query(
    REQUESTS,
    "named AS (FROM zones WHERE name IS NOT NULL)",
    containment("SELECT longitude, latitude FROM requests", "named"),
    """feet AS (
        SELECT *, least(1, greatest(0, coalesce(((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))
            / nullif(pow(x2 - x1, 2) + pow(y2 - y1, 2), 0), 0))) AS along
        FROM points, edges)""",
    """to_borders AS (
        SELECT x, y, zone_id,
            min(sqrt(pow(x - x1 - along * (x2 - x1), 2) + pow(y - y1 - along * (y2 - y1), 2))) AS distance
        FROM feet GROUP BY ALL)""",
    """tied AS (
        SELECT x, y, zone_id, CASE WHEN odd OR on_border THEN 0 ELSE distance END AS distance_degrees
        FROM to_borders LEFT JOIN relations USING (x, y, zone_id)
        QUALIFY distance_degrees <= min(distance_degrees) OVER (PARTITION BY x, y) + 1e-9)""",
    "chosen AS (FROM tied QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY zone_id) = 1)",
    """SELECT request_id, cartodb_id, name, distance_degrees, coalesce(name = origin, false) AS matches_origin
    FROM requests LEFT JOIN chosen ON x = longitude AND y = latitude LEFT JOIN named ON cartodb_id = zone_id""",
)

PICKUPS_NEAR_REQUESTS = build_query(
    CLEAN,
    REQUESTS,
    "located AS MATERIALIZED (FROM requests WHERE abs(longitude) <= 180 AND abs(latitude) <= 90)",
    "fares AS MATERIALIZED (FROM clean WHERE abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90)",
    f"""near AS (
        SELECT request_id, fares.taxi_id AS taxi, trip_total
        FROM located JOIN fares ON trip_start_timestamp > as_of - INTERVAL 1 HOUR AND trip_start_timestamp <= as_of
        WHERE {haversine_km_sql("longitude", "latitude", "pickup_longitude", "pickup_latitude")} <= 2)""",
    """SELECT request_id, count(taxi) AS trips, count(DISTINCT taxi) AS taxis,
        coalesce(sum(trip_total), 0) AS total_paid
    FROM requests LEFT JOIN near USING (request_id) GROUP BY request_id""",
)

PICKUP_HOTSPOTS = build_query(
    ARCHIVED_TRIPS,
    """cells AS (
        SELECT floor(pickup_longitude * 256)::BIGINT AS cell_x, floor(pickup_latitude * 256)::BIGINT AS cell_y,
            count(*) AS trips
        FROM archived_trips GROUP BY ALL)""",
    "dense AS MATERIALIZED (FROM cells WHERE trips >= (SELECT avg(trips) FROM cells))",
    """reached(cell_x, cell_y, x, y, trips_there) AS (
        SELECT cell_x, cell_y, cell_x, cell_y, trips FROM dense
        UNION
        SELECT reached.cell_x, reached.cell_y, dense.cell_x, dense.cell_y, trips
        FROM reached JOIN dense ON abs(dense.cell_x - x) <= 1 AND abs(dense.cell_y - y) <= 1)""",
    """SELECT cell_x, cell_y, trips, min([x, y])[1] AS hotspot_x, min([x, y])[2] AS hotspot_y,
        count(*) AS hotspot_cells, sum(trips_there)::BIGINT AS hotspot_trips
    FROM dense JOIN reached USING (cell_x, cell_y) GROUP BY cell_x, cell_y, trips""",
)
