"""SQL equivalents of the `prepare` plans."""

from cabcompass.plans.ingest_sql import CSV_RECORDS, FEATURES
from cabcompass.plans.shared_sql import (
    ARCHIVE,
    ARCHIVED_TRIPS,
    AT_PICKUP,
    CLEAN,
    CLEAN_LIST,
    IS_COMPLETE,
    pickup_containment,
    build_query,
)

PREPARE_TRIPS = build_query(
    CLEAN,
    pickup_containment("clean"),
    f"SELECT clean.*, cartodb_id, name FROM clean JOIN holds ON {AT_PICKUP} JOIN zones ON cartodb_id = zone_id",
)

PREPARE_TRIPS_FROM_FILES = build_query(
    CSV_RECORDS,
    FEATURES,
    f"""kept AS (
        SELECT line_no, {CLEAN_LIST} FROM records WHERE {IS_COMPLETE}
        QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY line_no) = 1)""",
    pickup_containment("kept", "usable", "feature_id"),
    f"""SELECT kept.*, file_name, feature_no, name
    FROM kept JOIN holds ON {AT_PICKUP} JOIN usable ON feature_id = zone_id""",
)

PUBLISH_TRIPS = build_query(
    ARCHIVE,
    """SELECT coalesce(year(trip_start_timestamp), 0)::INT AS start_year,
        coalesce(month(trip_start_timestamp), 0)::INT AS start_month,
        count(*) AS row_count, count(DISTINCT unique_key) AS trip_count, sum(trip_total) AS total_paid
    FROM archive GROUP BY ALL""",
)

LOAD_TRIPS = build_query(
    ARCHIVE,
    f"SELECT {CLEAN_LIST}, name, (dayofweek(trip_start_timestamp) + 1)::INT AS day_of_week FROM archive",
)

REZONE_TRIPS = build_query(
    ARCHIVED_TRIPS,
    pickup_containment("archived_trips"),
    f"""SELECT unique_key, zones.cartodb_id, zones.name, trip.name AS old_name,
        zones.name IS DISTINCT FROM trip.name AS moved
    FROM archived_trips AS trip LEFT JOIN holds ON {AT_PICKUP} LEFT JOIN zones ON zones.cartodb_id = zone_id""",
)
