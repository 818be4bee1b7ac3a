"""Plain SQL equivalents of the `extract` queries."""

from cabcompass.plans.shared_sql import IN_EXTRACT_RANGE, TRIP_COLUMNS, value_or_null

EXPORTED_COLUMNS = ", ".join(
    f"{value_or_null(name)} AS {name}" for name in TRIP_COLUMNS
)

TRIPS_IN_EXTRACT_RANGE = f"SELECT * FROM taxi_trips WHERE {IN_EXTRACT_RANGE}"

EXTRACT_TRIPS = f"SELECT ingest_seq, {EXPORTED_COLUMNS} FROM ({TRIPS_IN_EXTRACT_RANGE})"

EXTRACT_TRIPS_RESUMABLE = f"""
    SELECT date_trunc('month', trip_start_timestamp)::DATE AS start_month, count(*) AS row_count,
        count(DISTINCT ingest_seq) AS distinct_rows, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
    FROM taxi_trips WHERE {IN_EXTRACT_RANGE} GROUP BY ALL"""

ORDERED_TRIP_PAGES = f"""
    SELECT ingest_seq, unique_key, trip_start_timestamp,
        row_number() OVER (ORDER BY trip_start_timestamp, ingest_seq) - 1 AS row_offset, row_offset // 100000 AS page_no
    FROM taxi_trips WHERE {IN_EXTRACT_RANGE}"""

TRIP_PAGE = f"{TRIPS_IN_EXTRACT_RANGE} ORDER BY trip_start_timestamp, ingest_seq LIMIT 500 OFFSET 500"

FIRST_TRIPS = "SELECT * FROM taxi_trips ORDER BY ingest_seq LIMIT 100"
