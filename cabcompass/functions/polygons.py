"""Planar geometry for zone boundaries, with longitude as x and latitude as y.

A geometry is an array of polygons, a polygon is an array of rings (its shell, then its holes), and a
ring is a closed array of `[x, y]` vertices. An edge is a struct `(x1, y1, x2, y2)` normalized to
`y1 <= y2`, so adjacent polygons evaluate a shared edge with identical arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    exists,
    flatten,
    get,
    greatest,
    hypot,
    least,
    lit,
    signum,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

GEOMETRY_TYPE = "array<array<array<array<double>>>>"


def vertices(geometry: Column) -> Column:
    """Return the vertices of all rings, including closing vertices."""
    return flatten(flatten(geometry))


def bounding_box(geometry: Column) -> dict[str, Column]:
    """Return the min and max coordinates keyed by column name. Values are null for an empty geometry."""
    longitudes = transform(vertices(geometry), lambda vertex: get(vertex, 0))
    latitudes = transform(vertices(geometry), lambda vertex: get(vertex, 1))
    return {
        "min_longitude": array_min(longitudes),
        "max_longitude": array_max(longitudes),
        "min_latitude": array_min(latitudes),
        "max_latitude": array_max(latitudes),
    }


def _edge(lower: Column, upper: Column) -> Column:
    return struct(
        lower[0].alias("x1"),
        lower[1].alias("y1"),
        upper[0].alias("x2"),
        upper[1].alias("y2"),
    )


def _vertex_pairs(ring: Column) -> tuple[Column, Column]:
    edge_count = greatest(size(ring) - 1, lit(0))
    return F.slice(ring, 1, edge_count), F.slice(ring, 2, edge_count)


def ring_edges(ring: Column) -> Column:
    """Return the edges of a ring."""
    return zip_with(
        *_vertex_pairs(ring),
        lambda a, b: when(a[1] <= b[1], _edge(a, b)).otherwise(_edge(b, a))
    )


def edges(geometry: Column) -> Column:
    """Return the edges of all rings."""
    return flatten(transform(flatten(geometry), ring_edges))


def edge_min_x(edge: Column) -> Column:
    return least(edge.x1, edge.x2)


def edge_max_x(edge: Column) -> Column:
    return greatest(edge.x1, edge.x2)


def _side_of_edge(edge: Column, x: Column, y: Column) -> Column:
    """Compute the cross product: positive if the point is west of the edge's line, negative if east, zero if on it."""
    return (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (x - edge.x1)


def on_border(edge_list: Column, x: Column, y: Column) -> Column:
    """Check whether the point lies exactly on one of the edges."""
    return exists(
        edge_list,
        lambda edge: y.between(edge.y1, edge.y2)
        & x.between(edge_min_x(edge), edge_max_x(edge))
        & (_side_of_edge(edge, x, y) == 0),
    )


def contains_point(edge_list: Column, x: Column, y: Column) -> Column:
    """Run a point-in-polygon test by casting a ray east and applying the even-odd rule.

    Handles holes, multipolygons and self-intersecting rings, but the result is unreliable for
    points on the boundary. Edges that the ray cannot intersect may be omitted.
    """
    crossed_edges = F.filter(
        edge_list,
        lambda edge: (edge.y1 <= y) & (y < edge.y2) & (_side_of_edge(edge, x, y) > 0),
    )
    return size(crossed_edges) % 2 == 1


def edges_cross(a: Column, b: Column) -> Column:
    """Check whether two edges intersect at a single point that is not an endpoint of either."""

    def separates_endpoints(line: Column, other: Column) -> Column:
        return (
            signum(_side_of_edge(line, other.x1, other.y1))
            * signum(_side_of_edge(line, other.x2, other.y2))
            < 0
        )

    return separates_endpoints(a, b) & separates_endpoints(b, a)


def distance_to_edge(edge: Column, x: Column, y: Column) -> Column:
    """Compute the shortest distance from the point to the edge."""
    dx, dy = edge.x2 - edge.x1, edge.y2 - edge.y1
    projection = try_divide((x - edge.x1) * dx + (y - edge.y1) * dy, dx * dx + dy * dy)
    projection = least(greatest(projection, lit(0.0)), lit(1.0))
    return hypot(x - edge.x1 - projection * dx, y - edge.y1 - projection * dy)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def _ring_area(ring: Column) -> Column:
    # Measure heights from the first vertex to avoid catastrophic cancellation with large coordinates.
    base_y = get(ring, 0)[1]
    trapezoids = zip_with(
        *_vertex_pairs(ring),
        lambda a, b: (b[0] - a[0]) * ((a[1] - base_y) + (b[1] - base_y))
    )
    return F.abs(_array_sum(trapezoids)) / 2


def area(geometry: Column) -> Column:
    """Compute the area in square degrees, excluding holes and regardless of winding order."""

    def polygon_area(polygon: Column) -> Column:
        return _array_sum(
            transform(
                polygon,
                lambda ring, index: when(index == 0, 1).otherwise(-1)
                * _ring_area(ring),
            )
        )

    return _array_sum(transform(geometry, polygon_area))
