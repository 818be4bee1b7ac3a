"""Nearest-zone search with no distance limit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    percentile_approx,
    size,
    struct,
    transform,
)

from cabcompass.functions import polygons
from cabcompass.functions.missing import is_finite
from cabcompass.operators.dedup import dedup_keep_first
from cabcompass.operators.joins import broadcast_if_small
from cabcompass.operators.spatial import ZoneIndex
from cabcompass.scratch import checkpoint

# Zones whose distances from a point differ by no more than this many degrees are treated as tied.
ZONE_TIE_DEGREES = 1e-9

_TILES_PER_SIDE = 8


def _bounding_box(box_id_col: str) -> Column:
    """Build an aggregate expression for the bounding box of a group of edges, with one vertex known to lie in it."""
    edge = col("_edge")
    return struct(
        col(box_id_col).alias("id"),
        F.min(polygons.edge_min_x(edge)).alias("west"),
        F.max(polygons.edge_max_x(edge)).alias("east"),
        F.min(edge.y1).alias("south"),
        F.max(edge.y2).alias("north"),
        F.min(edge).alias("vertex"),
    ).alias("box")


def _explode_candidate_boxes(
    points: DataFrame, x: Column, y: Column, box_id_col: str
) -> DataFrame:
    """Explode each point's `_boxes` into one row per bounding box that may contain its nearest edge.

    The distance to the nearest known vertex is an upper bound, so boxes beyond it are pruned.
    """

    def distance_to_box(box: Column) -> Column:
        zero = lit(0.0)
        return hypot(
            greatest(box.west - x, x - box.east, zero),
            greatest(box.south - y, y - box.north, zero),
        )

    min_vertex_distance = array_min(
        transform("_boxes", lambda box: hypot(box.vertex.x1 - x, box.vertex.y1 - y))
    )
    candidate_boxes = F.filter(
        "_boxes",
        lambda box: distance_to_box(box) <= col("_to_vertex") + 2 * ZONE_TIE_DEGREES,
    )
    exploded = points.withColumn("_to_vertex", min_vertex_distance).withColumn(
        box_id_col, explode(candidate_boxes["id"])
    )
    return exploded.drop("_boxes", "_to_vertex")


def distances_to_borders(
    points: DataFrame, zones: DataFrame, zone_id_col: str, x: Column, y: Column
) -> DataFrame:
    """Return the `_distance` from each point to candidate zone edges, including its nearest edge and all ties.

    Edges are indexed in a two-level grid with a fixed number of tiles and of patches per tile. Grid
    boundaries follow the quantiles of the edge coordinates, so an outlier zone does not coarsen the grid.
    Each point searches only the tiles, then the patches, whose bounding box may contain its nearest edge.
    """
    edge = col("_edge")
    patches_per_side = _TILES_PER_SIDE**2
    edges = checkpoint(
        zones.select(
            zone_id_col, explode(polygons.edges(col("geometry"))).alias("_edge")
        )
    )
    quantiles = [i / patches_per_side for i in range(1, patches_per_side)]
    x_splits, y_splits = edges.agg(
        percentile_approx(edge.x1, quantiles), percentile_approx(edge.y1, quantiles)
    ).first()

    def bucketize(coordinate: Column, splits: list[float] | None) -> Column:
        return size(
            F.filter(
                lit(splits).cast("array<double>"), lambda split: split < coordinate
            )
        )

    grid_column = col("_column")
    grid_row = col("_row")
    tile_id = floor(grid_row / _TILES_PER_SIDE) * _TILES_PER_SIDE + floor(
        grid_column / _TILES_PER_SIDE
    )
    patch_id = grid_row * patches_per_side + grid_column
    bucketed_edges = edges.withColumns(
        {"_column": bucketize(edge.x1, x_splits), "_row": bucketize(edge.y1, y_splits)}
    )
    edges = checkpoint(
        bucketed_edges.select(
            zone_id_col, edge, tile_id.alias("_tile"), patch_id.alias("_patch")
        )
    )
    tiles = edges.groupBy("_tile").agg(_bounding_box("_tile")).agg(collect_list("box"))
    patches = edges.groupBy("_tile", "_patch").agg(_bounding_box("_patch"))
    patches = patches.groupBy("_tile").agg(collect_list("box").alias("_boxes"))

    candidate_tiles = _explode_candidate_boxes(
        points.withColumn("_boxes", tiles.scalar()), x, y, "_tile"
    )
    candidate_patches = _explode_candidate_boxes(
        candidate_tiles.join(broadcast_if_small(patches), "_tile"), x, y, "_patch"
    )
    candidate_edges = candidate_patches.join(
        broadcast_if_small(edges.drop("_tile")), "_patch"
    )
    return candidate_edges.select(
        *points.columns,
        zone_id_col,
        polygons.distance_to_edge(edge, x, y).alias("_distance")
    )


def nearest_zone(
    points: DataFrame,
    zones: DataFrame,
    point_id_col: str,
    zone_id_col: str,
    x_col: str,
    y_col: str,
) -> DataFrame:
    """Return the point id, zone id and `distance_degrees` of each point's nearest zone, with no distance limit.

    The distance is 0 inside a zone or on its border. Ties are broken by the lowest zone id.
    Points without finite coordinates are dropped.
    """
    geometries = zones.select(zone_id_col, "geometry")
    valid_points = points.select(point_id_col, x_col, y_col).filter(
        is_finite(col(x_col)) & is_finite(col(y_col))
    )
    index = ZoneIndex(geometries)
    distance = index.distance(x_col, y_col)
    candidate_distances = index.candidates(valid_points, x_col, y_col).select(
        *valid_points.columns, zone_id_col, distance.alias("_distance")
    )
    unmatched_points = index.candidates(
        valid_points, x_col, y_col, "left_anti", where=distance == 0
    )
    distances = (
        candidate_distances.unionByName(
            distances_to_borders(
                unmatched_points, geometries, zone_id_col, col(x_col), col(y_col)
            )
        )
        .groupBy(point_id_col, zone_id_col)
        .agg(F.min("_distance").alias("distance_degrees"))
        .withColumn(
            "_least", F.min("distance_degrees").over(Window.partitionBy(point_id_col))
        )
    )
    tied_zones = distances.filter(
        col("distance_degrees") <= col("_least") + ZONE_TIE_DEGREES
    )
    return dedup_keep_first(tied_zones, [point_id_col], [zone_id_col]).drop("_least")
