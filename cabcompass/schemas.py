"""Schema definitions for the trip data."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
ID = LongType()
TIME = TimestampNTZType()


def fields(**types: DataType) -> list[StructField]:
    """Build nullable struct fields in the given order."""
    return [StructField(name, data_type) for name, data_type in types.items()]


TRIP_SCHEMA = StructType(
    fields(
        unique_key=TEXT,
        taxi_id=TEXT,
        trip_start_timestamp=TIME,
        trip_end_timestamp=TIME,
        trip_seconds=NUMBER,
        trip_miles=NUMBER,
        pickup_census_tract=NUMBER,
        dropoff_census_tract=NUMBER,
        pickup_community_area=NUMBER,
        dropoff_community_area=NUMBER,
        fare=NUMBER,
        tips=NUMBER,
        extras=NUMBER,
        trip_total=NUMBER,
        payment_type=TEXT,
        company=TEXT,
        pickup_latitude=NUMBER,
        pickup_longitude=NUMBER,
        dropoff_latitude=NUMBER,
        dropoff_longitude=NUMBER,
        dropoff_location=TEXT,
    )
)

START_TIME_COLUMN = "trip_start_timestamp"
END = "trip_end_timestamp"
PICKUP_COORDINATE_COLUMNS = ("pickup_longitude", "pickup_latitude")
DROPOFF_COORDINATE_COLUMNS = ("dropoff_longitude", "dropoff_latitude")

# These codes are redacted for so many trips that cleaning drops the columns instead of the rows.
AREA_COLUMNS = (
    "pickup_census_tract",
    "dropoff_census_tract",
    "pickup_community_area",
    "dropoff_community_area",
)

# Columns added by zone tagging that are not needed for analysis.
LEFTOVER_COLUMNS = (
    "geometry",
    "index_right",
    "cartodb_id",
    "created_at",
    "updated_at",
    "__index_level_0__",
)

# Partition columns for datasets published by UTC start month.
MONTH_PARTITIONS = ("start_year", "start_month")

CLEAN_TRIP_SCHEMA = StructType(
    [field for field in TRIP_SCHEMA if field.name not in AREA_COLUMNS]
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
CLEAN_TRIP_COLUMNS = tuple(CLEAN_TRIP_SCHEMA.names)

RAW_TRIP_SCHEMA = StructType(fields(ingest_seq=ID) + TRIP_SCHEMA.fields)
TRIP_UPDATE_SCHEMA = StructType(
    fields(update_id=ID, arrived_at=TIME) + TRIP_SCHEMA.fields
)
CSV_LINE_SCHEMA = StructType(fields(line_no=ID, line=TEXT))
ROUTE_CALL_SCHEMA = StructType(
    fields(call_id=ID, called_at=TIME, origin=TEXT, destination=TEXT, response=TEXT)
)
REQUEST_SCHEMA = StructType(
    fields(
        request_id=ID,
        taxi_id=TEXT,
        as_of=TIME,
        origin=TEXT,
        latitude=NUMBER,
        longitude=NUMBER,
    )
)


def zoned_pickup_schema(start_time_type: DataType) -> StructType:
    """Return the subset of the zoned trip schema needed to compute rates and centroids.

    The start timestamp is `TEXT` in the archive and `TIME` after preparation.
    """
    return StructType(
        fields(
            name=TEXT,
            trip_start_timestamp=start_time_type,
            trip_seconds=NUMBER,
            trip_total=NUMBER,
            pickup_latitude=NUMBER,
            pickup_longitude=NUMBER,
        )
    )
