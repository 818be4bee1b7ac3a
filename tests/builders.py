"""Builders for small test inputs. All trips, zones and responses are synthetic."""

import json
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabcompass.functions.polygons import GEOMETRY_TYPE
from cabcompass.schemas import RAW_TRIP_SCHEMA

ZONE_SCHEMA = f"cartodb_id bigint, name string, geometry {GEOMETRY_TYPE}"
PICKUP_SCHEMA = "name string, trip_start_timestamp timestamp_ntz, trip_total double, trip_seconds double"
RESPONSE_SCHEMA = (
    "response_id bigint, origin string, destination string, response string"
)

NAN = float("nan")
at = datetime.fromisoformat


def make_arrow_table(schema: StructType | str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sort_rows(map(tuple, rows))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def apply_column_function(
    spark: SparkSession, data_type: str, values: list, function
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"position int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(df.select("position", function(df.value)))
    ]


def make_trip(unique_key: str = "a", **overrides) -> dict:
    """Build a complete trip record, by default with pickup at (1, 1) and dropoff at (3, 3)."""
    return {
        "unique_key": unique_key,
        "taxi_id": "taxi",
        "trip_start_timestamp": at("2023-01-01 10:00"),
        "trip_end_timestamp": at("2023-01-01 10:15"),
        "trip_seconds": 600.0,
        "trip_miles": 2.0,
        "fare": 8.0,
        "tips": 1.5,
        "extras": 0.5,
        "trip_total": 10.0,
        "payment_type": "Cash",
        "company": "Cabs",
        "pickup_latitude": 1.0,
        "pickup_longitude": 1.0,
        "dropoff_latitude": 3.0,
        "dropoff_longitude": 3.0,
        "dropoff_location": "POINT (3 3)",
        **overrides,
    }


def update(update_id: int, unique_key: str = "a", **overrides) -> dict:
    return {
        "update_id": update_id,
        "arrived_at": at("2023-01-01 11:00"),
        **make_trip(unique_key, **overrides),
    }


def make_raw_trips(spark: SparkSession, *trips: dict) -> DataFrame:
    """Build a raw trips DataFrame, numbering `ingest_seq` from 1 to simulate file order."""
    return make_df(
        spark,
        RAW_TRIP_SCHEMA,
        [{"ingest_seq": seq, **row} for seq, row in enumerate(trips, 1)],
    )


def box(west: float, south: float, east: float, north: float) -> list:
    """Return a bounding box as a closed polygon ring."""
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_two_zones(spark: SparkSession) -> DataFrame:
    """Build two zones: West contains the default `make_trip` pickup, and East contains (3, 1)."""
    return make_df(
        spark,
        ZONE_SCHEMA,
        [(1, "West", [[box(0, 0, 2, 4)]]), (2, "East", [[box(2, 0, 4, 4)]])],
    )


def response(duration: str) -> str:
    return json.dumps(
        {"rows": [{"elements": [{"duration": {"text": duration}}]}], "status": "OK"}
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
