"""Reverse geocoding as a nearest-neighbour join with a list of addresses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_list,
    element_at,
    inline,
    sort_array,
    struct,
    transform,
    when,
)

from cabcompass.functions.evaluation import let
from cabcompass.functions.geo import (
    cos_degrees,
    great_circle_km,
    haversine,
    haversine_to_km,
)
from cabcompass.operators.globe_grid import CELL_COLUMNS, GlobeGrid
from cabcompass.operators.joins import broadcast_if_small, spread

_CELLS_PER_RADIUS = 2


def _candidate_places_by_cell(
    places: DataFrame, grid: GlobeGrid, max_km: float
) -> DataFrame:
    """Return the nearest-neighbour candidates for each grid cell, sorted by `place_id`.

    By the triangle inequality, a place can be pruned if its distance to the cell's centre exceeds
    that of the centre's nearest place by more than one cell diagonal.
    """
    unique_places = spread(
        places.groupBy("longitude", "latitude").agg(
            F.min("place_id").alias("place_id")
        ),
        "place_id",
    )
    distance_km = col("km")
    place = struct(
        "place_id",
        "longitude",
        "latitude",
        cos_degrees(col("latitude")).alias("cosine"),
    )
    return (
        grid.with_cells_in_reach(unique_places, "longitude", "latitude", max_km)
        .withColumn(
            "km", great_circle_km(col("longitude"), col("latitude"), *grid.centre())
        )
        .filter(distance_km <= max_km + grid.diagonal_km / 2)
        .withColumn(
            "least_km", F.min(distance_km).over(Window.partitionBy(CELL_COLUMNS))
        )
        .filter(distance_km <= col("least_km") + grid.diagonal_km)
        .groupBy(CELL_COLUMNS)
        .agg(sort_array(collect_list(place)).alias("places"))
    )


def reverse_geocode(
    points: DataFrame,
    places: DataFrame,
    longitude_col: str,
    latitude_col: str,
    max_km: float,
) -> DataFrame:
    """Add `place_id`, `address` and `distance_km` of the nearest place within `max_km`, or nulls.

    Ties are broken by the lowest `place_id`. Points are joined by grid cell to a spatial index of
    the places, so they are not shuffled as long as the index is small enough to broadcast.
    """
    grid = GlobeGrid(max_km / _CELLS_PER_RADIUS)
    x, y = col(longitude_col), col(latitude_col)

    def compute_haversines(cos_latitude: Column) -> Column:
        return transform(
            "places",
            lambda place: haversine(
                place.longitude - x, place.latitude - y, place.cosine * cos_latitude
            ),
        )

    def select_nearest_place(haversines: Column) -> Column:
        min_haversine = array_min(haversines)
        place = element_at(
            "places", array_position(haversines, min_haversine).cast("int")
        )
        distance_km = haversine_to_km(min_haversine)
        return when(
            distance_km <= max_km,
            struct(place.place_id.alias("place_id"), distance_km.alias("distance_km")),
        )

    return (
        grid.with_own_cell(points, longitude_col, latitude_col)
        .join(
            broadcast_if_small(_candidate_places_by_cell(places, grid, max_km)),
            CELL_COLUMNS,
            "left",
        )
        .select(
            *points.columns,
            inline(
                array(
                    let(let(cos_degrees(y), compute_haversines), select_nearest_place)
                )
            )
        )
        .join(
            broadcast_if_small(places.select("place_id", "address")), "place_id", "left"
        )
        .select(*points.columns, "place_id", "address", "distance_km")
    )
