"""Plain SQL equivalents of the `fleet` queries."""

from cabcompass.plans.shared_sql import (
    ANSWERS,
    AT_PICKUP,
    CLEAN,
    containment,
    pickup_containment,
    build_query,
)

ZONE_SUPPLY_DEMAND = build_query(
    CLEAN,
    containment("""SELECT pickup_longitude, pickup_latitude FROM clean
        UNION ALL SELECT dropoff_longitude, dropoff_latitude FROM clean"""),
    """driven AS (
        SELECT *, trip_end_timestamp AS since, lead(trip_start_timestamp) OVER (
            PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_end_timestamp, unique_key) AS till
        FROM clean WHERE trip_end_timestamp >= trip_start_timestamp)""",
    """spells AS (
        SELECT zone_id, since, till, unnest(range(date_trunc('hour', since), till, INTERVAL 1 HOUR)) AS hour_start
        FROM driven JOIN holds ON x = dropoff_longitude AND y = dropoff_latitude
        WHERE since < till AND till <= since + INTERVAL 2 HOUR)""",
    """parts AS MATERIALIZED (
        SELECT zone_id, hour_start, greatest(since, hour_start) AS since,
            least(till, hour_start + INTERVAL 1 HOUR) AS till
        FROM spells)""",
    f"""facts AS (
        SELECT zone_id, hour_start, 0 AS picked_up, epoch(till - since) / 60 AS minutes, (
            SELECT count(*) FROM parts AS other
            WHERE other.zone_id = own.zone_id AND other.hour_start = own.hour_start
                AND other.since <= own.since AND own.since < other.till) AS vacant
        FROM parts AS own
        UNION ALL
        SELECT zone_id, date_trunc('hour', trip_start_timestamp), 1, 0, 0 FROM driven JOIN holds ON {AT_PICKUP})""",
    """SELECT zone_id AS cartodb_id, hour_start, sum(picked_up)::BIGINT AS pickups, sum(minutes) AS vacant_minutes,
        max(vacant) AS peak_vacant, vacant_minutes / nullif(pickups, 0) AS vacant_minutes_per_pickup
    FROM facts GROUP BY zone_id, hour_start""",
)

RECOMMENDATION_UPTAKE = build_query(
    ANSWERS,
    CLEAN,
    pickup_containment("clean"),
    """next_fares AS (
        SELECT request_id, epoch(trip_start_timestamp - as_of) / 60 AS wait, trip_total, pickup_longitude,
            pickup_latitude, sum(trip_total) OVER (PARTITION BY request_id) AS hour_total
        FROM requests JOIN clean USING (taxi_id)
        WHERE as_of < trip_start_timestamp AND trip_start_timestamp <= as_of + INTERVAL 1 HOUR
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY trip_start_timestamp, ingest_seq) = 1)""",
    "advised AS (SELECT request_id, name FROM answers WHERE rank = 1)",
    f"""followed AS (
        SELECT request_id FROM next_fares JOIN holds ON {AT_PICKUP} JOIN zones ON cartodb_id = zone_id
        JOIN advised USING (request_id, name))""",
    """SELECT CASE WHEN name IS NULL THEN 'no_advice' WHEN wait IS NULL THEN 'no_fare'
            WHEN request_id IN (FROM followed) THEN 'followed' ELSE 'elsewhere' END AS outcome,
        count(*) AS requests, count(wait) AS with_fare, avg(wait) AS mean_wait_minutes,
        avg(trip_total) AS mean_next_total, avg(coalesce(hour_total, 0)) AS mean_hour_total
    FROM requests LEFT JOIN advised USING (request_id) LEFT JOIN next_fares USING (request_id) GROUP BY outcome""",
)
