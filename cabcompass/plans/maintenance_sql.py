"""SQL equivalents of the `maintenance` plans, computed as full rebuilds."""

from cabcompass.plans.shared_sql import (
    AT_PICKUP,
    CLEAN,
    CLEAN_LIST,
    COMPLETE_UPDATES,
    pickup_containment,
    build_query,
)

_VERSIONS = f"""{CLEAN}, {COMPLETE_UPDATES}, versions AS (
    SELECT {CLEAN_LIST}, NULL::BIGINT AS update_id FROM clean
    UNION ALL SELECT {CLEAN_LIST}, update_id FROM complete_updates)"""

_LATEST_VERSIONS = """newest AS (
    SELECT *, CASE WHEN update_id IS NULL THEN 'kept'
        WHEN bool_or(update_id IS NULL) OVER (PARTITION BY unique_key) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM versions QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY update_id DESC NULLS LAST) = 1)"""

APPEND_NEW_TRIPS = build_query(
    _VERSIONS,
    "SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY update_id NULLS FIRST) = 1",
)

UPSERT_TRIP_CORRECTIONS = build_query(
    _VERSIONS, _LATEST_VERSIONS, "SELECT * FROM newest"
)

REFRESH_DAILY_ZONE_TOTALS = build_query(
    _VERSIONS,
    _LATEST_VERSIONS,
    pickup_containment("newest"),
    f"""SELECT trip_start_timestamp::DATE AS start_date, zone_id AS cartodb_id, count(*) AS trips,
        sum(trip_total) AS total_paid, sum(trip_seconds) AS total_seconds
    FROM newest JOIN holds ON {AT_PICKUP} GROUP BY ALL""",
)
