"""Geospatial analysis of pickups and requests: reverse geocoding, zone matching, density and proximity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    count_if,
    lit,
    radians,
    try_divide,
    when,
)

from cabcompass.functions import polygons
from cabcompass.functions.times import HOUR
from cabcompass.models.geometric_median import geometric_medians
from cabcompass.operators.cleaning import clean_trips
from cabcompass.operators.geocoding import reverse_geocode
from cabcompass.operators.hotspots import find_hotspots
from cabcompass.operators.joins import broadcast_if_small
from cabcompass.operators.nearby import recent_pickups_nearby
from cabcompass.operators.nearest_zone import nearest_zone
from cabcompass.operators.spatial import ZoneIndex
from cabcompass.operators.travel import centroid_aggregates
from cabcompass.operators.trips import filter_named_zones, deduplicate_zoned_trips
from cabcompass.schemas import PICKUP_COORDINATE_COLUMNS
from cabcompass.sources.tables import read_table

ADDRESS_RANGE_KM = 0.5
NEARBY_KM = 2.0
HOTSPOT_CELLS_PER_DEGREE = 256

# Length of one degree of latitude, used to convert areas to square kilometres.
KM_PER_MAP_DEGREE = 111.195


def audit_zone_matches(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup points that match zero or multiple zones, with their trip counts and revenue."""
    zone_index = ZoneIndex(zones.select("geometry"))
    points = trips.groupBy(*PICKUP_COORDINATE_COLUMNS).agg(
        count("*").alias("trips"), F.sum("trip_total").alias("total_paid")
    )
    match_counts = (
        zone_index.candidates(points, *PICKUP_COORDINATE_COLUMNS, "left")
        .groupBy(points.columns)
        .agg(
            count_if(zone_index.strictly_inside(*PICKUP_COORDINATE_COLUMNS))
            .cast("int")
            .alias("zone_count"),
            F.max(zone_index.on_border(*PICKUP_COORDINATE_COLUMNS)).alias("on_border"),
        )
    )
    status = (
        when(col("zone_count") > 1, "overlap")
        .when(col("on_border"), "border")
        .otherwise("outside")
    )
    mismatched = match_counts.filter(col("zone_count") != 1)
    return mismatched.select(
        *PICKUP_COORDINATE_COLUMNS,
        status.alias("status"),
        "zone_count",
        "trips",
        "total_paid"
    )


def compute_pickup_density(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's pickups per square kilometre and flag whether it contains its pickup centroid."""
    zoned_trips = ZoneIndex(zones.select("cartodb_id", "geometry")).join(
        trips, *PICKUP_COORDINATE_COLUMNS
    )
    geometry = col("geometry")
    centroid = (col("average_longitude"), col("average_latitude"))
    bbox = polygons.bounding_box(geometry)
    longitude_scale = cos(radians((bbox["min_latitude"] + bbox["max_latitude"]) / 2))
    is_inside = polygons.contains_point(col("edges"), *centroid) & ~polygons.on_border(
        col("edges"), *centroid
    )
    return (
        zones.join(
            zoned_trips.groupBy("cartodb_id").agg(*centroid_aggregates()),
            "cartodb_id",
            "left",
        )
        .withColumns(
            {
                "trips": coalesce("trips", lit(0)),
                "area_km2": coalesce(
                    polygons.area(geometry) * KM_PER_MAP_DEGREE**2 * longitude_scale,
                    lit(0.0),
                ),
                "edges": polygons.edges(geometry),
            }
        )
        .select(
            "cartodb_id",
            "name",
            "trips",
            "area_km2",
            try_divide("trips", "area_km2").alias("trips_per_km2"),
            when(col("trips") > 0, is_inside).alias("centroid_inside"),
        )
    )


def assign_origin_zones(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Assign each request to its nearest named zone and flag whether it matches the user-entered origin."""
    distinct_requests = requests.select(
        "request_id", "origin", "longitude", "latitude"
    ).distinct()
    candidates = zones.filter(col("name").isNotNull())
    nearest = nearest_zone(
        distinct_requests,
        candidates,
        "request_id",
        "cartodb_id",
        "longitude",
        "latitude",
    )
    nearest_with_names = nearest.join(
        broadcast_if_small(candidates.select("cartodb_id", "name")), "cartodb_id"
    )
    matches_origin = coalesce(col("name") == col("origin"), lit(False))
    return distinct_requests.join(nearest_with_names, "request_id", "left").select(
        "request_id",
        "cartodb_id",
        "name",
        "distance_degrees",
        matches_origin.alias("matches_origin"),
    )


def _load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(read_table(spark, data_dir, "taxi_trips"))


def reverse_geocode_pickups(
    spark: SparkSession, data_dir: str, max_km: float = ADDRESS_RANGE_KM
) -> DataFrame:
    """Look up the address of the nearest known place for each raw pickup."""
    pickups = read_table(spark, data_dir, "taxi_trips").select(
        "ingest_seq", *PICKUP_COORDINATE_COLUMNS
    )
    return reverse_geocode(
        pickups,
        read_table(spark, data_dir, "places"),
        *PICKUP_COORDINATE_COLUMNS,
        max_km
    ).drop(*PICKUP_COORDINATE_COLUMNS)


def zone_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pickup points that the spatial join to zones drops or duplicates."""
    return audit_zone_matches(
        _load_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def zone_pickup_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's pickups per square kilometre and whether it contains the centroid used for routing."""
    return compute_pickup_density(
        _load_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def locate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's coordinates to the containing zone, falling back to the nearest zone."""
    return assign_origin_zones(
        read_table(spark, data_dir, "driver_requests"),
        read_table(spark, data_dir, "zones"),
    )


def pickups_near_requests(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = NEARBY_KM,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Aggregate the trips that started within `radius_km` of each request during the lookback window."""
    requests = read_table(spark, data_dir, "driver_requests")
    return recent_pickups_nearby(
        requests, _load_clean_trips(spark, data_dir), radius_km, lookback
    )


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas of high pickup density, regardless of zone boundaries."""
    return find_hotspots(
        deduplicate_zoned_trips(read_table(spark, data_dir, "zoned_trips")),
        *PICKUP_COORDINATE_COLUMNS,
        HOTSPOT_CELLS_PER_DEGREE
    )


def zone_median_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each zone's pickups, which is more robust to outliers than the mean."""
    medians = geometric_medians(
        filter_named_zones(read_table(spark, data_dir, "zoned_trips")),
        "name",
        *PICKUP_COORDINATE_COLUMNS
    )
    return medians.toDF(
        "name", "trips", "median_longitude", "median_latitude", "mean_distance_degrees"
    )
