import math
import random
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cabcompass.operators.geocoding import reverse_geocode
from cabcompass.operators.nearby import aggregate_nearby_pickups, recent_pickups_nearby
from cabcompass.operators.nearest_zone import distances_to_borders, nearest_zone
from cabcompass.operators.spatial import join_point_in_polygon
from cabcompass.plans.geography import audit_zone_matches, compute_pickup_density
from cabcompass.schemas import REQUEST_SCHEMA
from cabcompass.sources.tables import read_table
from tests.builders import (
    NAN,
    ZONE_SCHEMA,
    at,
    box,
    make_df,
    get_physical_plan,
    make_raw_trips,
    collect_sorted_rows,
    make_trip,
)

POINT_SCHEMA = "id int, x double, y double"
PLACE_SCHEMA = "place_id bigint, address string, longitude double, latitude double"
SQUARE_WITH_HOLE = [[box(0, 0, 4, 4), box(1, 1, 2, 2)]]


def numbered(spark, points):
    return make_df(spark, POINT_SCHEMA, [(i, *point) for i, point in enumerate(points)])


def sides(geometry):
    return [edge for polygon in geometry for ring in polygon for edge in pairwise(ring)]


def distance_to_border(geometry, x, y):
    def distance_to_edge(a, b):
        start = complex(*a)
        edge_vector = complex(*b) - complex(*a)
        projection = (
            min(1, max(0, ((complex(x, y) - start) / edge_vector).real))
            if edge_vector
            else 0
        )
        return abs(complex(x, y) - start - projection * edge_vector)

    return min(distance_to_edge(a, b) for a, b in sides(geometry))


def holds(geometry, x, y):
    """Return whether the point is strictly inside the geometry, using northward ray casting in exact arithmetic."""
    x, y, crossings = Fraction(x), Fraction(y), 0
    for a, b in sides(geometry):
        (x1, y1), (x2, y2) = sorted(tuple(map(Fraction, vertex)) for vertex in (a, b))
        if x1 == x == x2 and y1 <= y <= y2:
            return False
        if x1 <= x <= x2 and x1 < x2:
            edge_y = y1 + (x - x1) * (y2 - y1) / (x2 - x1)
            if edge_y == y:
                return False
            crossings += x < x2 and edge_y > y
    return crossings % 2 == 1


def haversine_km(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = (map(math.radians, point) for point in (a, b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1, haversine)))


def random_edge_case_positions(rng, points_per_region, jitter_degrees):
    """Generate random coordinates in a town, on both sides of the antimeridian, and around the North Pole."""

    def jitter(centre):
        return centre + rng.uniform(-jitter_degrees, jitter_degrees)

    return (
        [(jitter(-140.2), jitter(43.3)) for _ in range(points_per_region)]
        + [
            ((jitter(180) + 180) % 360 - 180, jitter(0))
            for _ in range(points_per_region)
        ]
        + [
            (rng.uniform(-180, 180), 90 - rng.uniform(0, jitter_degrees))
            for _ in range(points_per_region)
        ]
    )


def test_point_in_polygon_excludes_borders_holes_and_invalid_coordinates(spark):
    points = [
        (3, 3),
        (0, 2),
        (4, 4),
        (2, 0),
        (1.5, 1.5),
        (1, 1.5),
        (1.5, 2),
        (5, 5),
        (None, 3),
        (NAN, 3),
        (3, NAN),
    ]
    zones = make_df(
        spark,
        ZONE_SCHEMA,
        [(1, "A", SQUARE_WITH_HOLE), (2, "B", None), (3, "C", []), (4, "D", [[[]]])],
    )
    joined = join_point_in_polygon(
        numbered(spark, [*points, (math.inf, 3), (1e300, -1e300)]), zones, "x", "y"
    )
    assert collect_sorted_rows(joined) == [(0, 3.0, 3.0, 1, "A")]
    assert "BroadcastHashJoin" in get_physical_plan(
        joined
    ) and "Python" not in get_physical_plan(joined)


def test_overlapping_and_duplicate_zones_each_produce_one_row(spark):
    zones = make_df(
        spark,
        ZONE_SCHEMA,
        [(1, "A", SQUARE_WITH_HOLE)] * 2 + [(2, None, [[box(2, 2, 6, 6)]])],
    )
    joined = join_point_in_polygon(
        numbered(spark, [(3, 3), (9, 9)]), zones, "x", "y", how="left"
    )
    assert collect_sorted_rows(joined, "id", "cartodb_id") == [
        (0, 1),
        (0, 1),
        (0, 2),
        (1, None),
    ]


def check_against_exact_arithmetic(spark, seed, cell_size):
    """Check the join on random lattice rings with self-intersections, both winding orders and many boundary points."""
    rng = random.Random(seed)

    def random_ring():
        vertices = [
            [rng.randint(-6, 6), rng.randint(-6, 6)] for _ in range(rng.randint(3, 9))
        ]
        return [*vertices, vertices[0]]

    zones = [
        (zone_id, None, [[random_ring() for _ in range(rng.randint(1, 2))]])
        for zone_id in range(8)
    ]
    points = list(product([step / 2 for step in range(-13, 14)], repeat=2))
    zones_df = make_df(spark, ZONE_SCHEMA, zones)
    joined = join_point_in_polygon(
        numbered(spark, points), zones_df, "x", "y", cell_size=cell_size
    )
    expected = [
        (*point, zone_id)
        for point in points
        for zone_id, _, geometry in zones
        if holds(geometry, *point)
    ]
    assert collect_sorted_rows(joined, "x", "y", "cartodb_id") == expected
    return joined


@given(seed=st.integers(0, 1000), cell_size=st.sampled_from([None, 0.7, 16.0, 1000.0]))
def test_containment_is_exact_for_any_cell_size(spark, seed, cell_size):
    check_against_exact_arithmetic(spark, seed, cell_size)


def test_zones_too_large_to_broadcast_use_shuffle_join(spark, as_if_large):
    assert "Broadcast" not in get_physical_plan(
        check_against_exact_arithmetic(spark, 7, 3.0)
    )


def test_outlier_vertex_does_not_inflate_spatial_index(spark):
    small_zones = [
        (x, None, [[box(x / 100, 0, (x + 1) / 100, 0.01)]]) for x in range(20)
    ]
    outlier_zone = (99, None, [[[[0, 1], [170, 80], [0, 2], [0, 1]]]])
    joined = join_point_in_polygon(
        numbered(spark, [(0.055, 0.005), (85, 40.75)]),
        make_df(spark, ZONE_SCHEMA, [*small_zones, outlier_zone]),
        "x",
        "y",
    )
    assert collect_sorted_rows(joined, "id", "cartodb_id") == [(0, 5), (1, 99)]
    assert "BroadcastHashJoin" in get_physical_plan(joined)


def test_zone_audit_distinguishes_borders_gaps_and_overlaps(spark):
    zones = make_df(
        spark, ZONE_SCHEMA, [(1, "A", SQUARE_WITH_HOLE), (2, "B", [[box(3, 3, 6, 6)]])]
    )
    points = [(0.5, 0.5), (3.5, 3.5), (1, 1.5), (1.5, 1.5), (3, 3.5)]
    trips = make_raw_trips(
        spark, *(make_trip(pickup_longitude=x, pickup_latitude=y) for x, y in points)
    )
    assert collect_sorted_rows(
        audit_zone_matches(trips, zones), "pickup_longitude", "status", "zone_count"
    ) == [
        (1.0, "border", 0),
        (1.5, "outside", 0),
        (3.5, "overlap", 2),
    ]


def test_pickup_centroid_can_lie_in_polygon_hole(spark):
    zones = make_df(
        spark,
        ZONE_SCHEMA,
        [(1, "A", [[box(0, 0, 4, 4)[::-1], box(1, 1, 2, 2)]]), (2, "B", None)],
    )
    trips = make_raw_trips(
        spark, *(make_trip(pickup_longitude=x, pickup_latitude=1.5) for x in (0.5, 2.5))
    )
    area = 15 * 111.195**2 * math.cos(math.radians(2))
    assert collect_sorted_rows(compute_pickup_density(trips, zones)) == [
        (1, "A", 2, pytest.approx(area), pytest.approx(2 / area), False),
        (2, "B", 0, 0.0, None, None),
    ]


def test_nearest_zone_is_found_at_any_distance(spark, as_if_large):
    rng = random.Random(1)
    triangle = [[[[9, 9], [30, 12], [10, 14], [9, 9]]]]
    zones = [
        (1, None, [[box(4, 0, 6, 4)]]),
        (2, None, SQUARE_WITH_HOLE),
        (3, None, triangle),
    ]
    points = [
        (4, 2),
        (4 - 5e-10, 2),
        (4 - 5e-9, 2),
        (1.5, 1.25),
        (4, -3),
        (0, 0),
        (-170, 80),
        (1e6, 0),
    ]
    points += [(rng.uniform(-5, 35), rng.uniform(-5, 20)) for _ in range(200)]

    def find_nearest_zone(point):
        distances = [
            (
                zone_id,
                0 if holds(geometry, *point) else distance_to_border(geometry, *point),
            )
            for zone_id, _, geometry in zones
        ]
        min_distance = min(distance for _, distance in distances)
        zone_id, distance = min(
            pair for pair in distances if pair[1] <= min_distance + 1e-9
        )
        return zone_id, pytest.approx(distance, abs=1e-12)

    zones_df = make_df(spark, ZONE_SCHEMA, [*zones, (0, None, []), (-1, None, None)])
    result = nearest_zone(
        numbered(spark, [*points, (None, 1), (NAN, 1)]),
        zones_df,
        "id",
        "cartodb_id",
        "x",
        "y",
    )
    assert collect_sorted_rows(result) == [
        (i, *find_nearest_zone(point)) for i, point in enumerate(points)
    ]


def test_reverse_geocode_matches_brute_force_including_antimeridian_and_pole(
    spark, as_if_large
):
    rng = random.Random(2)
    locations = random_edge_case_positions(rng, 40, 0.012)
    points = random_edge_case_positions(rng, 100, 0.02)
    places = [
        (i, f"No. {i}", *location)
        for i, location in enumerate(locations + locations[:30])
    ]

    def find_nearest_place(point):
        km, place_id, address = min(
            (haversine_km(point, location), place_id, address)
            for place_id, address, *location in places
        )
        return (
            (place_id, address, pytest.approx(km)) if km <= 0.5 else (None, None, None)
        )

    places_df = make_df(
        spark,
        PLACE_SCHEMA,
        [*places, (-1, "nowhere", None, 43.3), (-2, "nowhere", NAN, NAN)],
    )
    invalid_points = [(None, 43.3), (NAN, 43.3), (219.8, 43.3), (43.3, -140.2)]
    geocoded = reverse_geocode(
        numbered(spark, points + invalid_points), places_df, "x", "y", 0.5
    )
    expected = [
        *map(find_nearest_place, points),
        *[(None, None, None)] * len(invalid_points),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            geocoded, "id", "place_id", "address", "distance_km"
        )
    ] == expected


def test_reverse_geocode_breaks_ties_by_lowest_place_id(spark):
    places = make_df(
        spark,
        PLACE_SCHEMA,
        [(2, "west", 10 - 2**-10, 50.0), (1, None, 10 + 2**-10, 50.0)],
    )
    geocoded = reverse_geocode(numbered(spark, [(10, 50)]), places, "x", "y", 0.5)
    assert collect_sorted_rows(geocoded, "place_id", "address") == [(1, None)]
    assert "Exchange hashpartitioning" not in get_physical_plan(geocoded)


def test_nearby_pickups_match_brute_force(spark):
    rng = random.Random(3)
    noon = at("2023-01-01 12:00")
    quarter_hour = timedelta(minutes=15)
    points = random_edge_case_positions(rng, 90, 0.03)
    pickups = [
        (point, noon + quarter_hour * rng.randrange(12), f"t{rng.randrange(9)}")
        for point in points
    ]
    requests = [
        (point, noon + quarter_hour * rng.randrange(14))
        for point in random_edge_case_positions(rng, 25, 0.03)
    ]
    pickups, requests = pickups + pickups[:20], requests + requests[:5]

    def compute_nearby_stats(point, as_of):
        recent_pickups = [
            (location, taxi_id)
            for location, start, taxi_id in pickups
            if as_of - 4 * quarter_hour < start <= as_of
        ]
        taxi_ids = [
            taxi_id
            for location, taxi_id in recent_pickups
            if haversine_km(point, location) <= 2
        ]
        return len(taxi_ids), len(set(taxi_ids)), 10.0 * len(taxi_ids)

    trips = [
        make_trip(
            pickup_longitude=x,
            pickup_latitude=y,
            trip_start_timestamp=start,
            taxi_id=taxi_id,
        )
        for (x, y), start, taxi_id in pickups
    ]
    request_rows = [
        (i, None, as_of, None, y, x)
        for i, ((x, y), as_of) in enumerate([*requests, ((None, NAN), noon)])
    ]
    result = recent_pickups_nearby(
        make_df(spark, REQUEST_SCHEMA, request_rows * 2),
        make_raw_trips(spark, *trips),
        2.0,
        4 * quarter_hour,
    )
    assert [row[1:] for row in collect_sorted_rows(result)] == [
        *(compute_nearby_stats(*request) for request in requests),
        (0, 0, 0.0),
    ]


def test_pickup_hotspot_has_bounded_join_fanout(spark):
    rng = random.Random(4)
    noon = at("2023-01-01 12:00")

    def random_hotspot_point():
        return 1 + rng.uniform(0, 1e-3), 1 + rng.uniform(0, 1e-3)

    start_times = [noon - timedelta(minutes=15 * (i % 4)) for i in range(4000)]
    trip_rows = [
        (start, *random_hotspot_point(), f"t{i % 250}", 1.0)
        for i, start in enumerate(start_times)
    ]
    schema = "trip_start_timestamp timestamp_ntz, pickup_longitude double, pickup_latitude double"
    trips = make_df(spark, f"{schema}, taxi_id string, trip_total double", trip_rows)
    request_rows = [
        (i, None, noon + timedelta(seconds=i), None, *random_hotspot_point())
        for i in range(500)
    ]
    requests = make_df(spark, REQUEST_SCHEMA, request_rows)
    lookback = timedelta(hours=1)
    assert (
        aggregate_nearby_pickups(
            requests.select("as_of", "longitude", "latitude"), trips, 2.0, lookback
        ).count()
        <= 500 * 64
    )
    assert {
        row[1:]
        for row in collect_sorted_rows(
            recent_pickups_nearby(requests, trips, 2.0, lookback)
        )
    } == {(4000, 250, 4000.0)}


def test_distant_zone_at_most_doubles_candidate_edges(spark, tiny_data_dir):
    rng = random.Random(5)
    local_zones = read_table(spark, tiny_data_dir, "zones").select(
        "cartodb_id", "name", "geometry"
    )
    points = numbered(
        spark, [(rng.gauss(-140.2, 0.3), rng.gauss(43.3, 0.3)) for _ in range(200)]
    )
    distant_zone = make_df(
        spark, ZONE_SCHEMA, [(-1, None, [[box(0, 0, 0.001, 0.001)]])]
    )
    baseline_count, count_with_distant_zone = (
        distances_to_borders(points, zones, "cartodb_id", col("x"), col("y")).count()
        for zones in (local_zones, local_zones.union(distant_zone))
    )
    assert count_with_distant_zone <= 2 * baseline_count <= 2 * 200 * 200
