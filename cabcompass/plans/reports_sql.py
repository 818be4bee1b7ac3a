"""Reference SQL for the `reports` queries."""

from cabcompass.plans.shared_sql import (
    ARCHIVED_TRIPS,
    CLEAN,
    PAID_RATE,
    PICKUPS,
    RIDE_RATE,
    build_query,
)

ROLLING_RECENT_RATES = build_query(
    PICKUPS,
    "slots AS (SELECT DISTINCT name, began::DATE AS start_date, hour(began)::INT AS start_hour FROM pickups)",
    f"""SELECT name, start_date, start_hour, count(*) AS trips,
        {PAID_RATE} AS avg_paid_per_minute, {RIDE_RATE} AS avg_rides_per_minute
    FROM slots JOIN pickups USING (name)
    WHERE hour(began) = start_hour AND began::DATE BETWEEN start_date - 70 AND start_date GROUP BY ALL""",
)

ZONE_WEEK_PROFILE = build_query(
    PICKUPS,
    """dates AS (
        SELECT unnest(generate_series(min(began::DATE), max(began::DATE), INTERVAL 1 DAY)) AS day FROM pickups)""",
    "weekdays AS (SELECT dayofweek(day) + 1 AS day_of_week, count(*) AS dates FROM dates GROUP BY ALL)",
    """filled AS (
        SELECT name, dayofweek(began) + 1 AS day_of_week, hour(began) AS start_hour,
            count(*) AS rides, sum(trip_total) AS paid
        FROM pickups GROUP BY ALL)""",
    """slots AS (
        FROM (SELECT DISTINCT name FROM pickups), range(1, 8) AS d(day_of_week), range(24) AS h(start_hour))""",
    """SELECT name, day_of_week::INT AS day_of_week, start_hour::INT AS start_hour, coalesce(rides, 0) AS trips,
        coalesce(rides / dates, 0) AS trips_per_hour, coalesce(paid / dates, 0) AS paid_per_hour
    FROM slots LEFT JOIN filled USING (name, day_of_week, start_hour) LEFT JOIN weekdays USING (day_of_week)""",
)

ZONE_RATES_ROLLUP = build_query(
    PICKUPS,
    " UNION ALL ".join(
        f"""SELECT '{level}' AS level, {name}::VARCHAR AS name, {year}::INT AS start_year, {month}::INT AS start_month,
            count(*) AS row_count, count(DISTINCT unique_key) AS trip_count, count(DISTINCT taxi_id) AS taxi_count,
            sum(trip_total) AS total_paid, {PAID_RATE} AS avg_paid_per_minute
        FROM pickups GROUP BY 2, 3, 4"""
        for level, name, year, month in (
            ("month", "name", "year(began)", "month(began)"),
            ("year", "name", "year(began)", "NULL"),
            ("zone", "name", "NULL", "NULL"),
            ("all", "NULL", "NULL", "NULL"),
        )
    ),
)

ZONE_YEAR_OVER_YEAR = build_query(
    PICKUPS,
    f"""months AS (
        SELECT name, date_trunc('month', began)::DATE AS start_month, count(*) AS trips,
            {PAID_RATE} AS avg_paid_per_minute
        FROM pickups GROUP BY ALL)""",
    """SELECT later.*, coalesce(earlier.trips, 0) AS prior_trips, earlier.avg_paid_per_minute AS prior_paid_per_minute,
        later.trips / earlier.trips AS trips_ratio
    FROM months AS later LEFT JOIN months AS earlier
        ON earlier.name = later.name AND earlier.start_month = later.start_month - INTERVAL 1 YEAR""",
)

TAXI_SHIFTS = build_query(
    CLEAN,
    """marked AS (
        SELECT *, coalesce(trip_start_timestamp > INTERVAL 120 MINUTE + max(trip_end_timestamp) OVER (
            PARTITION BY taxi_id ORDER BY trip_start_timestamp, ingest_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
        FROM clean WHERE trip_end_timestamp >= trip_start_timestamp)""",
    """numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY taxi_id ORDER BY trip_start_timestamp, ingest_seq) AS shift
        FROM marked)""",
    """SELECT taxi_id, min(trip_start_timestamp) AS shift_start, max(trip_end_timestamp) AS shift_end,
        count(*) AS trips, sum(trip_total) AS total_paid, sum(trip_seconds) AS busy_seconds,
        total_paid / nullif(epoch(shift_end - shift_start) / 3600, 0) AS paid_per_hour
    FROM numbered GROUP BY taxi_id, shift""",
)

WAIT_FOR_NEXT_FARE = build_query(
    ARCHIVED_TRIPS,
    """gaps AS (
        SELECT name, hour(trip_start_timestamp)::INT AS start_hour,
            epoch(trip_start_timestamp - lag(trip_end_timestamp) OVER (
                PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_end_timestamp, unique_key)) / 60 AS minutes
        FROM archived_trips WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL)""",
    """SELECT name, start_hour, count(*) AS waits, avg(minutes) AS mean_wait_minutes,
        median(minutes) AS median_wait_minutes
    FROM gaps WHERE name IS NOT NULL AND minutes BETWEEN 0 AND 120 GROUP BY ALL""",
)
