"""Models trained on trip data: duration, revenue, demand, waiting-point clusters and meter anomalies."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cabcompass.models import forecast, trip_models, waiting_points
from cabcompass.models.unusual_trips import score_trips
from cabcompass.operators.cleaning import clean_trips
from cabcompass.operators.trips import (
    deduplicate_zoned_trips,
    cast_and_filter_timestamps,
    zone_pickups,
)
from cabcompass.plans.defaults import SEED
from cabcompass.schemas import PICKUP_COORDINATE_COLUMNS
from cabcompass.scratch import create_scratch_dir, stage
from cabcompass.sources.parquet import sink_parquet
from cabcompass.sources.tables import read_table

TRAIN_BEFORE = datetime(2023, 5, 1)
FORECAST_DAYS = (date(2023, 10, 1), date(2023, 10, 31))
WAITING_POINTS = 20


def store_waiting_points(
    trips: DataFrame, num_clusters: int, seed: int, output_path: str
) -> DataFrame:
    """Cluster pickups into waiting points, write each trip's assignment, and return the centres with their totals."""
    pickups = stage(trips.select("unique_key", *PICKUP_COORDINATE_COLUMNS), "pickups")
    centres = waiting_points.fit_centres(
        pickups, *PICKUP_COORDINATE_COLUMNS, num_clusters, seed
    )
    assignments = sink_parquet(
        waiting_points.assign_clusters(pickups, *PICKUP_COORDINATE_COLUMNS, centres),
        output_path,
    )
    return assignments.groupBy("cluster_no", "longitude", "latitude").agg(
        count("*").alias("trips"), F.sum("squared_distance").alias("squared_distance")
    )


def _held_out_predictions(model: trip_models.TripModel, trips: DataFrame) -> DataFrame:
    model_dir = f"{create_scratch_dir(trips.sparkSession, 'models')}/{model.target}"
    return trip_models.train_and_test(model, trips, TRAIN_BEFORE, model_dir).predictions


def predict_trip_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of held-out trips from their start time and pickup and dropoff locations."""
    return _held_out_predictions(
        trip_models.TripDurationModel(),
        clean_trips(read_table(spark, data_dir, "taxi_trips")),
    )


def predict_trip_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the total paid for held-out trips from their pickup location and start time."""
    trips = cast_and_filter_timestamps(
        deduplicate_zoned_trips(read_table(spark, data_dir, "zoned_trips"))
    )
    return _held_out_predictions(trip_models.TripTotalModel(), trips)


def forecast_zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one month of daily pickups per zone from the preceding history."""
    pickups = zone_pickups(read_table(spark, data_dir, "zoned_trips"))
    return forecast.forecast_pickups(pickups, *FORECAST_DAYS).predictions


def cluster_waiting_points(
    spark: SparkSession, data_dir: str, num_clusters: int = WAITING_POINTS
) -> DataFrame:
    """Cluster pickup locations into waiting points, as an alternative to fixed neighbourhoods."""
    trips = deduplicate_zoned_trips(read_table(spark, data_dir, "zoned_trips"))
    return store_waiting_points(
        trips, num_clusters, SEED, create_scratch_dir(spark, "clusters")
    )


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each clean trip from its meter readings."""
    return score_trips(clean_trips(read_table(spark, data_dir, "taxi_trips")))
