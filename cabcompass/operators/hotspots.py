"""Hotspot detection using connected components of dense grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, floor, struct

from cabcompass.operators.graph import connected_components
from cabcompass.scratch import checkpoint_and_measure

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_hotspots(
    points: DataFrame, x_col: str, y_col: str, cells_per_degree: int
) -> DataFrame:
    """Return the grid cells whose point count is at least the mean of non-empty cells, grouped into hotspots.

    Cells that share a side or a corner belong to the same hotspot, which is identified by its minimum cell.
    """
    cell_x, cell_y = col("cell_x"), col("cell_y")
    cell_counts = points.groupBy(
        floor(col(x_col) * cells_per_degree).alias("cell_x"),
        floor(col(y_col) * cells_per_degree).alias("cell_y"),
    ).agg(count("*").alias("trips"))
    cell_counts, metrics = checkpoint_and_measure(
        cell_counts, trips=F.sum("trips"), cells=count("*")
    )
    mean_rounded_up = (
        (metrics["trips"] + metrics["cells"] - 1) // metrics["cells"]
        if metrics["cells"]
        else 0
    )
    dense_cells = cell_counts.filter(col("trips") >= mean_rounded_up).withColumn(
        "node", struct(cell_x, cell_y)
    )

    neighbours = array(
        [
            struct((cell_x + dx).alias("cell_x"), (cell_y + dy).alias("cell_y"))
            for dx, dy in _NEIGHBOUR_OFFSETS
        ]
    )
    edges = dense_cells.select(
        col("node").alias("source"), explode(neighbours).alias("target")
    ).join(dense_cells.select(col("node").alias("target")), "target", "left_semi")
    labelled_cells = dense_cells.join(connected_components(edges), "node", "left")
    hotspot_cells = labelled_cells.withColumn("hotspot", coalesce("component", "node"))
    aggregates = count("*").alias("hotspot_cells"), F.sum("trips").alias(
        "hotspot_trips"
    )
    hotspots = hotspot_cells.groupBy("hotspot").agg(*aggregates)
    return hotspot_cells.join(hotspots, "hotspot").select(
        cell_x,
        cell_y,
        "trips",
        col("hotspot.cell_x").alias("hotspot_x"),
        col("hotspot.cell_y").alias("hotspot_y"),
        "hotspot_cells",
        "hotspot_trips",
    )
