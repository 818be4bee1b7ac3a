import pytest

from cabcompass.plans import routes
from cabcompass.plans.live import RouteResponseStore, LiveRecommender
from cabcompass.schemas import ROUTE_CALL_SCHEMA, TIME, zoned_pickup_schema
from tests.builders import RESPONSE_SCHEMA, at, make_df, response, collect_sorted_rows


def test_route_requests_cover_all_zone_pairs_with_parseable_coordinates(
    spark, tiny_data_dir
):
    zones = routes.zone_centroids(spark, tiny_data_dir).collect()
    centroids = {
        zone.name: (zone.average_latitude, zone.average_longitude) for zone in zones
    }
    requests = routes.route_requests(spark, tiny_data_dir).collect()
    assert (
        len(requests)
        == len({(row.origin, row.destination) for row in requests})
        == len(centroids) ** 2
    )
    for row in requests:
        for endpoint in ("origin", "destination"):
            coordinates = tuple(map(float, row[f"{endpoint}_text"].split(",")))
            assert coordinates == (
                row[f"{endpoint}_latitude"],
                row[f"{endpoint}_longitude"],
            )
            assert coordinates == pytest.approx(centroids[row[endpoint]])


def test_travel_matrix_uses_latest_response_and_writes_unrouted_pairs(spark, tmp_path):
    zones = make_df(
        spark,
        "name string, average_longitude double, average_latitude double",
        [("A", 1, 0), ("B", 2, 0)],
    )
    rows = [(1, "A", "B", response("1 min")), (2, "A", "B", response("1 hour 5 mins"))]
    rows += [
        (3, "A", "A", response("1 min")),
        (4, "A", "A", response("unknown")),
        (5, "A", "Z", response("1 min")),
    ]
    matrix = routes.store_travel_matrix(
        zones, make_df(spark, RESPONSE_SCHEMA, rows), str(tmp_path)
    )
    assert collect_sorted_rows(matrix) == [("A", "B", 65, 2)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "unrouted"))) == [
        ("A", "A"),
        ("B", "A"),
        ("B", "B"),
    ]


def test_live_responses_are_cached_and_refreshed_when_stale(spark, tmp_path):
    trips = make_df(
        spark,
        zoned_pickup_schema(TIME),
        [(zone, at("2022-10-18"), 600, 10, 0, 0) for zone in "AB"],
    )
    calls = [(1, "11:45", "A", "1 min"), (2, "11:45", "A", "2 mins")]
    calls += [(3, "11:59", "A", ""), (4, "11:44", "B", "4 mins")]
    rows = [
        (call_id, at(f"2023-10-18 {time}"), "A", zone, response(text))
        for call_id, time, zone, text in calls
    ]
    RouteResponseStore(spark, str(tmp_path)).append(
        make_df(spark, ROUTE_CALL_SCHEMA, rows * 2)
    )

    def get_travel_times(time, duration, origin="A", **options):
        stub_response = response(duration)
        recommender = LiveRecommender(
            trips,
            lambda *_: stub_response,
            RouteResponseStore(spark, str(tmp_path)),
            **options,
        )
        ranking = recommender.recommend(origin, at(f"2023-10-18 {time}")).ranking
        return [
            (row.travel_minutes, f"{row.called_at:%H:%M}")
            for row in ranking.orderBy("name").collect()
        ]

    assert (
        get_travel_times("12:00", "5 mins")
        == get_travel_times("12:00", "6 mins")
        == [(2, "11:45"), (5, "12:00")]
    )
    assert get_travel_times("12:10", "7 mins") == [(7, "12:10"), (5, "12:00")]
    assert get_travel_times("12:10", "8 mins", max_age=None) == [(8, "12:10")] * 2
    assert get_travel_times("12:10", "9 mins", origin="Nowhere") == []
