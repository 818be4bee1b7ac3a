"""Point-in-polygon join for assigning points to zones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from cabcompass.functions import polygons
from cabcompass.functions.evaluation import evaluate_once
from cabcompass.functions.missing import named
from cabcompass.operators.joins import broadcast_if_small

# Tolerance in degrees: a boundary segment also includes the edges that pass within this distance.
MARGIN = 1e-8

_BANDS_PER_TYPICAL_ZONE = 48
_MAX_BANDS_PER_ZONE = 1024


def _choose_grid_size(zones: DataFrame) -> tuple[float, float]:
    """Choose a cell width and band height based on the typical zone size.

    Both grow with unusually large zones just enough to keep the index linear in the number of
    zones, so one outlier vertex neither inflates the index nor makes it unselective for other zones.
    """
    bbox = polygons.bounding_box(col("geometry"))
    sides = (
        bbox["max_longitude"] - bbox["min_longitude"],
        bbox["max_latitude"] - bbox["min_latitude"],
    )
    extent = col("extent")
    extents = zones.select(evaluate_once(greatest(*sides)).alias("extent")).filter(
        extent > MARGIN
    )
    median_extent = percentile_approx(extent, 0.5)
    width, height = extents.agg(
        F.sum(extent * extent) / F.sum(extent) / 2,
        greatest(
            median_extent / _BANDS_PER_TYPICAL_ZONE, avg(extent) / _MAX_BANDS_PER_ZONE
        ),
    ).first()
    return width or 1.0, height or 1.0


class ZoneIndex:
    """A grid index over zones that turns the spatial join into an equi-join.

    Each zone is split into thin latitude bands, and each band into segments from west to east.
    Most points fall in an interior segment and match without a geometry test. A boundary segment
    stores the few edges that pass through it, and whether the zone continues to its east.
    Points are not shuffled as long as the index can be broadcast, so skew from a taxi stand with a
    large share of all pickups adds no cost.

    `zones` must have a `geometry` column; its other columns are added to matching points. Results do
    not depend on `cell_size`, which by default is derived from the zone sizes.
    """

    def __init__(self, zones: DataFrame, cell_size: float | None = None):
        grid_size = (
            (cell_size, cell_size / _BANDS_PER_TYPICAL_ZONE)
            if cell_size
            else _choose_grid_size(zones)
        )
        self._cell_width, self._band_height = grid_size
        self._stretches = broadcast_if_small(self._cut(zones))

    def join(
        self,
        points: DataFrame,
        x: str,
        y: str,
        how: str = "inner",
        only: Column | None = None,
    ) -> DataFrame:
        """Join each point to every zone that strictly contains it, excluding boundaries and holes.

        `how` is the join type. Rows for which `only` is false match no zone.
        """
        is_inside = self.strictly_inside(x, y)
        matched = self.candidates(
            points, x, y, how, is_inside if only is None else only & is_inside
        )
        return matched.drop("_edges", "_continues")

    def candidates(
        self,
        points: DataFrame,
        x: str,
        y: str,
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Join each point to the zones with a segment covering it, as candidates for the predicates below."""
        in_segment = (
            (self._band(col(y)) == col("_band"))
            & (self._cell(col(x)) == col("_cell"))
            & (col("_west") <= col(x))
            & (col(x) < col("_east"))
        )
        joined = points.join(
            self._stretches, in_segment if where is None else in_segment & where, how
        )
        return joined.drop("_band", "_cell", "_west", "_east")

    @staticmethod
    def strictly_inside(x: str, y: str) -> Column:
        edges = col("_edges")
        continues_east = col("_continues")
        point = (col(x), col(y))
        is_inside = (
            polygons.contains_point(edges, *point) != continues_east
        ) & ~polygons.on_border(edges, *point)
        return when(edges.isNull(), continues_east).otherwise(is_inside)

    @staticmethod
    def on_border(x: str, y: str) -> Column:
        return polygons.on_border(col("_edges"), col(x), col(y))

    @classmethod
    def distance(cls, x: str, y: str) -> Column:
        """Return the distance to the zone, 0 inside or on the boundary. Exact up to `MARGIN`, an upper bound beyond."""
        edge_distances = transform(
            "_edges", lambda edge: polygons.distance_to_edge(edge, col(x), col(y))
        )
        return when(cls.strictly_inside(x, y) | cls.on_border(x, y), 0.0).otherwise(
            array_min(edge_distances)
        )

    def _cell(self, x: Column) -> Column:
        return floor(x / self._cell_width)

    def _band(self, y: Column) -> Column:
        return floor(y / self._band_height)

    def _cut(self, zones: DataFrame) -> DataFrame:
        """Split zones into one row per segment and overlapping cell; `_edges` is null for interior segments."""
        edge, band, west, east = map(col, ("edge", "_band", "_west", "_east"))
        properties = [named(name) for name in zones.columns if name != "geometry"]
        # The ID only distinguishes identical zones within a band, so it can safely change on a task retry.
        zone = struct(monotonically_increasing_id().alias("_serial"), *properties)
        band_edges = (
            zones.select(zone.alias("zone"), "geometry")
            .select("zone", explode(polygons.edges(col("geometry"))).alias("edge"))
            .select(
                "zone",
                edge,
                (polygons.edge_min_x(edge) - MARGIN).alias("_west"),
                (polygons.edge_max_x(edge) + MARGIN).alias("_east"),
                explode(
                    sequence(self._band(edge.y1 - MARGIN), self._band(edge.y2 + MARGIN))
                ).alias("_band"),
            )
            .repartition(zones.sparkSession.sparkContext.defaultParallelism, band)
        )

        # Edges that overlap in longitude form a boundary segment. No edge crosses the band between two
        # such segments, so the crossing parity along its midline determines whether the whole gap is inside.
        band_window = Window.partitionBy(band, "zone").orderBy(west)
        midline = (band + 0.5) * self._band_height
        prev_max_east = F.max(east).over(
            band_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        boundary_segments = (
            band_edges.withColumn("after_gap", (west > prev_max_east).cast("int"))
            .withColumn(
                "stretch", F.sum(coalesce("after_gap", lit(0))).over(band_window)
            )
            .groupBy(band, "zone", "stretch")
            .agg(
                F.min(west).alias("_west"),
                F.max(east).alias("_east"),
                collect_list(edge).alias("_edges"),
                F.sum(((edge.y1 <= midline) & (midline < edge.y2)).cast("int")).alias(
                    "crossings"
                ),
            )
            .select(
                "*",
                (F.sum("crossings").over(band_window) % 2 == 1).alias("_continues"),
                lead(west).over(band_window).alias("next"),
            )
        )
        interior = struct(
            east.alias("_west"), col("next").alias("_east"), lit(None).alias("_edges")
        )
        segments = inline(
            array(struct(west, east, "_edges"), when(col("_continues"), interior))
        )
        return (
            boundary_segments.select("zone.*", band, "_continues", segments)
            .withColumn("_cell", explode(sequence(self._cell(west), self._cell(east))))
            .drop("_serial")
        )


def join_point_in_polygon(
    points: DataFrame,
    zones: DataFrame,
    x: str,
    y: str,
    how: str = "inner",
    cell_size: float | None = None,
) -> DataFrame:
    """Join each point to the properties of every zone that strictly contains it."""
    return ZoneIndex(zones, cell_size).join(points, x, y, how)


def find_self_intersecting_zones(zones: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys of zones in which two edges of the same ring cross.

    Each ring gets a grid of about as many cells as it has edges, and only edges that share a cell
    are compared.
    """
    rings = zones.select(
        *keys, posexplode(flatten("geometry")).alias("ring_no", "ring")
    )
    bbox = polygons.bounding_box(array(array("ring")))
    extent = greatest(
        bbox["max_longitude"] - bbox["min_longitude"],
        bbox["max_latitude"] - bbox["min_latitude"],
    )
    gridded = rings.withColumn("cell_size", extent / sqrt(size("ring"))).filter(
        col("cell_size") > 0
    )

    def explode_cells(low: Column, high: Column) -> Column:
        return explode(
            sequence(floor(low / col("cell_size")), floor(high / col("cell_size")))
        )

    edge = col("edge")
    cell_edges = (
        gridded.select(
            *keys,
            "ring_no",
            "cell_size",
            explode(polygons.ring_edges(col("ring"))).alias("edge")
        )
        .withColumn(
            "cell_x",
            explode_cells(polygons.edge_min_x(edge), polygons.edge_max_x(edge)),
        )
        .withColumn("cell_y", explode_cells(edge.y1, edge.y2))
        .select(
            *keys, struct(*keys, "ring_no", "cell_x", "cell_y").alias("cell"), "edge"
        )
    )
    other_edges = cell_edges.select(
        col("cell").alias("other_cell"), edge.alias("other_edge")
    )
    join_condition = (col("cell") == col("other_cell")) & polygons.edges_cross(
        edge, col("other_edge")
    )
    return (
        cell_edges.join(other_edges.hint("shuffle_hash"), join_condition, "left_semi")
        .select(keys)
        .distinct()
    )
