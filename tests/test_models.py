import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, to_date, when

from cabcompass.models import trip_models
from cabcompass.models.bootstrap import paid_rate_intervals
from cabcompass.models.cohort_weights import fit_weights, hourly_observations
from cabcompass.models.forecast import forecast_pickups
from cabcompass.models.geometric_median import geometric_medians
from cabcompass.models.regression import fit_linear, with_prediction
from cabcompass.models.unusual_trips import score_trips
from cabcompass.operators.cleaning import clean_trips
from cabcompass.operators.trips import (
    deduplicate_zoned_trips,
    cast_and_filter_timestamps,
    zone_pickups,
)
from cabcompass.plans import evaluation, learning
from cabcompass.plans import shared_sql as shared
from cabcompass.plans.learning import FORECAST_DAYS, TRAIN_BEFORE, store_waiting_points
from cabcompass.schemas import PICKUP_COORDINATE_COLUMNS, START_TIME_COLUMN
from cabcompass.sources.tables import read_table
from tests.builders import (
    PICKUP_SCHEMA,
    at,
    make_df,
    make_raw_trips,
    collect_sorted_rows,
    make_trip,
)
from tests.comparison import assert_matches_sql, connect_duckdb


def overwrite_holdout_values(trips, columns):
    is_holdout = col(START_TIME_COLUMN) >= lit(str(TRAIN_BEFORE)).cast("timestamp_ntz")
    return trips.withColumns(
        {name: when(is_holdout, 7.0).otherwise(col(name)) for name in columns}
    )


def check_model(model_spec, trips, leakage_columns, max_error_ratio, model_dir):
    result = trip_models.train_and_test(
        model_spec, trips, TRAIN_BEFORE, str(model_dir / "model")
    )
    trips_pdf = trips.toPandas()
    predictions_pdf = result.predictions.orderBy("unique_key").toPandas()
    assert list(predictions_pdf.unique_key) == sorted(
        trips_pdf.unique_key[trips_pdf[START_TIME_COLUMN] >= TRAIN_BEFORE]
    )
    assert (
        np.isfinite(predictions_pdf[model_spec.output]).all()
        and (predictions_pdf[model_spec.output] >= 0).all()
    )

    average = (
        np.median if isinstance(model_spec, trip_models.TripDurationModel) else np.mean
    )
    baseline = trips_pdf[model_spec.target][
        trips_pdf[START_TIME_COLUMN] < TRAIN_BEFORE
    ].median()
    errors = [
        average(abs(predictions_pdf[model_spec.target] - pred))
        for pred in (predictions_pdf[model_spec.output], baseline)
    ]
    assert errors[0] <= max_error_ratio * errors[1]
    assert [result.model_error, result.baseline_error] == pytest.approx(
        errors, rel=0.01
    )

    masked_trips = overwrite_holdout_values(trips, leakage_columns)
    rerun = trip_models.train_and_test(
        model_spec, masked_trips, TRAIN_BEFORE, str(model_dir / "again")
    ).predictions
    assert list(
        rerun.orderBy("unique_key").toPandas()[model_spec.output]
    ) == pytest.approx(list(predictions_pdf[model_spec.output]))


def test_duration_model_beats_baseline_without_leakage(spark, data_dir, tmp_path):
    trips = clean_trips(read_table(spark, data_dir, "taxi_trips"))
    check_model(
        trip_models.TripDurationModel(),
        trips,
        ["trip_seconds", "trip_miles", "trip_total"],
        0.5,
        tmp_path,
    )


def test_total_model_beats_baseline_without_leakage_and_handles_unseen_zones(
    spark, data_dir, tmp_path
):
    model_spec = trip_models.TripTotalModel()
    trips = cast_and_filter_timestamps(
        deduplicate_zoned_trips(read_table(spark, data_dir, "zoned_trips"))
    )
    check_model(
        model_spec,
        trips,
        ["trip_seconds", "trip_total", "dropoff_latitude"],
        0.9,
        tmp_path,
    )
    unseen = make_raw_trips(spark, make_trip()).withColumn(
        "name", explode(lit([None, "Nowhere"]))
    )
    predictions = trip_models.predict(model_spec, str(tmp_path / "model"), unseen)
    assert all(1 < row.predicted_total < 200 for row in predictions.collect())


@pytest.mark.parametrize(
    ("history", "predicted"),
    [
        ([], 0.0),
        ([make_trip()], 600.0),
        ([make_trip(dropoff_latitude=1.0, dropoff_longitude=1.1)], 600.0),
    ],
)
def test_model_handles_empty_or_single_row_training_set(
    spark, tmp_path, history, predicted
):
    trips = make_raw_trips(
        spark, *history, make_trip("later", trip_start_timestamp=TRAIN_BEFORE)
    )
    result = trip_models.train_and_test(
        trip_models.TripDurationModel(), trips, TRAIN_BEFORE, str(tmp_path / "model")
    )
    assert collect_sorted_rows(result.predictions) == [
        ("later", 600.0, pytest.approx(predicted))
    ]


def test_forecast_beats_daily_mean_without_leakage(spark, data_dir):
    pickups = zone_pickups(read_table(spark, data_dir, "zoned_trips"))
    result = forecast_pickups(pickups, *FORECAST_DAYS)
    train_only = forecast_pickups(
        pickups.where(to_date(START_TIME_COLUMN) < FORECAST_DAYS[0]), *FORECAST_DAYS
    )
    values, train_only_values = (
        np.array([row[2:] for row in collect_sorted_rows(run.predictions)])
        for run in (result, train_only)
    )
    assert (
        values[:, 1] == pytest.approx(train_only_values[:, 1])
        and (values[:, 1] >= 0).all()
    )
    assert result.model_error == pytest.approx(
        np.mean((values[:, 0] - values[:, 1]) ** 2)
    )
    assert result.model_error <= 0.9 * result.baseline_error


def test_forecast_from_short_history_matches_historical_mean(spark):
    starts = [at("2023-09-28") + timedelta(hours=hour) for hour in range(72)]
    rows = [
        *(("A", start, 1.0, 1.0) for start in starts),
        ("New", at("2023-10-01"), 1.0, 1.0),
    ]
    forecast = forecast_pickups(
        make_df(spark, PICKUP_SCHEMA, rows), date(2023, 10, 1), date(2023, 10, 7)
    ).predictions
    assert (
        collect_sorted_rows(forecast, "name", "predicted_trips")
        == [("A", pytest.approx(24))] * 7
    )


def test_waiting_point_clusters_converge_with_correct_counts_and_inertia(
    spark, data_dir, tmp_path
):
    trips = deduplicate_zoned_trips(read_table(spark, data_dir, "zoned_trips"))
    clusters = np.array(
        collect_sorted_rows(store_waiting_points(trips, 20, 42, str(tmp_path)))
    )
    points = np.array(collect_sorted_rows(trips, *PICKUP_COORDINATE_COLUMNS))
    centroids = clusters[:, 1:3]
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    inertia = squared_distances.min(axis=1).sum()
    assert list(clusters[:, 0]) == list(range(20)) and centroids.tolist() == sorted(
        centroids.tolist()
    )
    assert list(clusters[:, 3]) == list(np.bincount(labels)) and clusters[
        :, 4
    ].sum() == pytest.approx(inertia)
    assert (
        sum(
            points[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in range(20)
        )
        >= 0.99 * inertia
    )
    assert inertia <= 0.1 * points.var(axis=0).sum() * len(points)
    assert spark.read.parquet(str(tmp_path)).count() == len(points)


@pytest.mark.parametrize("spots", [0, 2, 4])
def test_waiting_point_count_is_capped_by_distinct_pickup_points(
    spark, tmp_path, spots
):
    trips = make_raw_trips(
        spark,
        *(
            make_trip(pickup_longitude=float(x))
            for x in range(spots)
            for _ in range(1 + 50 * (x == 0))
        ),
    )
    assert store_waiting_points(trips, 3, 42, str(tmp_path)).count() == min(spots, 3)


def grid_search_min_mean_distance(points):
    """Find the minimum mean distance by coarse-to-fine grid search; it is convex, so any local minimum is global."""
    centre = points.mean()
    radius = np.abs(points - points.mean()).max()
    steps = np.linspace(-1, 1, 21)
    for _ in range(40):
        grid = (centre + radius * (steps[:, None] + 1j * steps)).ravel()
        mean_distances = np.abs(grid[:, None] - points).mean(axis=1)
        centre = grid[mean_distances.argmin()]
        radius = radius / 2
    return mean_distances.min()


def test_geometric_medians_are_within_tolerance_of_optimum(spark):
    rng = np.random.default_rng(0)
    centre = -140.2 + 43.3j

    def sample_points(count, std_dev):
        return centre + std_dev * (rng.normal(size=count) + 1j * rng.normal(size=count))

    groups = {
        "cloud": sample_points(1500, 0.01),
        "busy stand": np.r_[sample_points(300, 0.01), [centre + 0.004] * 200],
        "barely a stand": np.r_[sample_points(99, 1e-4) + 0.1, [centre] * 100],
        "strays": np.r_[sample_points(200, 1e-4), [0, 43.3 - 140.2j]],
        "line": centre + np.arange(6) ** 2 * 0.01,
        "pair": np.array([centre, centre + 0.1j]),
        "single": np.array([centre] * 3),
    }
    rows = [
        (name, point.real, point.imag)
        for name, points in groups.items()
        for point in points
    ]
    df = make_df(spark, "name string, lon double, lat double", rows)
    medians = geometric_medians(df, "name", "lon", "lat").collect()
    assert len(medians) == len(groups)
    for name, count, x, y, mean_distance in medians:
        assert count == len(groups[name])
        assert mean_distance == pytest.approx(
            np.abs(groups[name] - complex(x, y)).mean(), abs=1e-12
        )
        assert (
            mean_distance <= grid_search_min_mean_distance(groups[name]) * 1.001 + 1e-7
        )


def test_rate_intervals_match_bootstrap_distribution(spark):
    rng = np.random.default_rng(1)
    sizes = (1, 2, 3, 4, 9, 60, 2500, 20_000)
    groups = {
        size: np.c_[rng.lognormal(3, 1, size), rng.uniform(60, 3000, size)]
        for size in sizes
    }
    rows = [
        (size, trip_id, *values)
        for size, trips in groups.items()
        for trip_id, values in enumerate(trips.tolist())
    ]
    df = make_df(
        spark, "size int, id int, trip_total double, trip_seconds double", rows
    )
    intervals = collect_sorted_rows(paid_rate_intervals(df, ["size"], ["id"], 42))
    rerun = collect_sorted_rows(
        paid_rate_intervals(df.repartition(5), ["size"], ["id"], 42)
    )
    assert np.array(rerun) == pytest.approx(np.array(intervals), rel=1e-12)
    for size, trip_count, rate, low, high in intervals:
        sums = np.array(
            [
                np.bincount(rng.integers(size, size=size), None, size) @ groups[size]
                for _ in range(4000)
            ]
        )
        rounding_margin = 1 + np.array([-1, 1, -1, 1]) * 1e-12
        bounds = (
            np.quantile(60 * sums[:, 0] / sums[:, 1], [0.01, 0.12, 0.88, 0.99])
            * rounding_margin
        )
        assert trip_count == size and rate == pytest.approx(
            60 * groups[size][:, 0].sum() / groups[size][:, 1].sum()
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_hourly_observation_features_use_only_prior_data(spark):
    rng = random.Random(2)
    starts = [
        at(f"{year}-01-01 08:00") + timedelta(days=day, minutes=rng.randrange(120))
        for year in (2021, 2023)
        for day in range(-80, 20)
    ]
    trips = [
        (rng.choice("AB"), start, rng.uniform(5, 50), rng.choice([0.0, 300.0, 900.0]))
        for start in starts * 3
    ]

    def paid_rate(zone, in_cohort):
        cohort_trips = [
            (total, seconds)
            for name, start, total, seconds in trips
            if name == zone and in_cohort(start)
        ]
        minutes = sum(seconds for _, seconds in cohort_trips) / 60
        return sum(total for total, _ in cohort_trips) / minutes if minutes else 0.0

    def build_observation(zone, day, hour):
        def is_same_month_in_prior_years(start):
            return start.year < 2023 and start.month == day.month

        return (
            paid_rate(zone, lambda start: start.date() == day and start.hour == hour),
            paid_rate(
                zone,
                lambda start: 1 <= (day - start.date()).days <= 70
                and start.hour == hour,
            ),
            paid_rate(
                zone,
                lambda start: is_same_month_in_prior_years(start)
                and start.weekday() == day.weekday(),
            ),
            paid_rate(
                zone,
                lambda start: is_same_month_in_prior_years(start)
                and start.day == day.day,
            ),
        )

    zone_hours = {
        (name, start.date(), start.hour)
        for name, start, _, seconds in trips
        if start.year == 2023 and seconds
    }
    actual = collect_sorted_rows(
        hourly_observations(make_df(spark, PICKUP_SCHEMA, trips), 2023)
    )
    assert np.array(actual) == pytest.approx(
        np.array(sorted(build_observation(*key) for key in zone_hours))
    )


@pytest.mark.parametrize(
    ("mixture", "used"),
    [((0.1, 0.3, 0.6), 3), ((0.9, 0.5, -0.4), 3), ((3, -1, -1), 3), ((0.5, 0, 0), 1)],
)
def test_fitted_weights_are_no_worse_than_grid_search(spark, mixture, used):
    rng = np.random.default_rng(3)
    rates = rng.uniform(0, 3, (200, 3)) * (np.arange(3) < used)
    target = rates @ mixture + rng.normal(0, 0.1, 200)
    schema = "target double, recent double, weekday double, date double"
    observations = make_df(spark, schema, np.c_[target, rates].tolist())
    [(count, *weights, fitted_mse, default_mse)] = fit_weights(observations).collect()

    def mse(candidate):
        return np.mean((rates @ candidate - target) ** 2)

    assert count == 200 and min(weights) >= 0 and sum(weights) == pytest.approx(1)
    assert (fitted_mse, default_mse) == pytest.approx(
        (mse(weights), mse([0.2, 0.4, 0.4]))
    )
    assert (
        fitted_mse
        <= min(
            mse(np.array([a, b, 100 - a - b]) / 100)
            for a in range(101)
            for b in range(101 - a)
        )
        + 1e-12
    )


def test_only_injected_meter_faults_are_flagged_as_unusual(spark):
    rng = random.Random(4)

    def make_metered_trip(key, **overrides):
        miles = rng.uniform(1, 15)
        seconds = miles * 180 * rng.uniform(0.8, 1.25)
        fare = overrides.pop("fare", round(3 + 2 * miles + seconds / 300, 2))
        return (
            make_trip(
                key,
                trip_miles=miles,
                trip_seconds=seconds,
                fare=fare,
                trip_total=fare + 2,
            )
            | overrides
        )

    anomalies = [
        make_metered_trip("fare", fare=999.99),
        make_metered_trip("duration", trip_seconds=0.0),
        make_metered_trip("total", trip_total=-20.0),
    ]
    scored = score_trips(
        make_raw_trips(
            spark, *(make_metered_trip(str(i)) for i in range(400)), *anomalies
        )
    )
    trips_by_flag = defaultdict(list)
    for row in scored.collect():
        trips_by_flag[row.is_unusual].append((row.unique_key, row.suspect))
    assert sorted(trips_by_flag[True]) == [
        ("duration", "duration"),
        ("fare", "fare"),
        ("total", "total"),
    ]
    assert len(trips_by_flag[False]) == 400


def test_regression_fits_one_coefficient_per_category_and_is_robust_to_outliers(spark):
    rows = [(f"zone {zone}", float(zone)) for zone in range(600) for _ in range(9)]
    rows += [(f"zone {zone}", zone + 40.0) for zone in range(600)]
    trips = make_df(spark, "zone string, level double", rows)
    fitted = with_prediction(
        fit_linear(trips, "level", [], ["zone"]),
        trips.select("zone").distinct(),
        "fitted",
    )
    assert dict(fitted.collect()) == {
        f"zone {zone}": pytest.approx(zone, abs=0.05) for zone in range(600)
    }


@pytest.mark.parametrize(
    ("query", "trips", "target", "average", "best_ratio"),
    [
        (
            learning.predict_trip_seconds,
            (shared.CLEAN, "FROM clean"),
            "trip_seconds",
            np.median,
            0.5,
        ),
        (
            learning.predict_trip_total,
            (shared.ARCHIVED_TRIPS, "FROM archived_trips"),
            "trip_total",
            np.mean,
            0.9,
        ),
    ],
    ids=["seconds", "total"],
)
def test_prediction_queries_cover_holdout_and_beat_baseline(
    spark, data_dir, query, trips, target, average, best_ratio
):
    predictions = query(spark, data_dir)
    filter_prefix = f"FROM ({shared.build_query(*trips)}) WHERE trip_start_timestamp"
    holdout_sql = f"SELECT unique_key, {target} {filter_prefix} >= '2023-05-01'"
    assert_matches_sql(predictions.select("unique_key", target), holdout_sql, data_dir)
    with connect_duckdb(data_dir) as connection:
        [(median,)] = connection.sql(
            f"SELECT median({target}) {filter_prefix} < '2023-05-01'"
        ).fetchall()
    actual, predicted = np.array([row[1:] for row in predictions.collect()]).T
    assert average(abs(actual - predicted)) <= best_ratio * average(
        abs(actual - median)
    )


def test_rate_intervals_query_uses_only_positive_duration_trips(spark, data_dir):
    intervals = evaluation.cohort_rate_intervals(spark, data_dir)
    cohorts_sql = " UNION ALL ".join(
        f"""SELECT '{cohort}' AS cohort, name, count(*) AS trips, {shared.PAID_RATE} AS avg_paid_per_minute
        FROM (SELECT *, {shared.AS_OF} AS as_of FROM pickups) WHERE trip_seconds > 0 AND {predicate} GROUP BY name"""
        for cohort, predicate in shared.cohort_predicates().items()
    )
    within_bounds = intervals.where(
        "low - 1e-9 <= avg_paid_per_minute AND avg_paid_per_minute <= high + 1e-9"
    )
    assert_matches_sql(
        within_bounds.drop("low", "high"),
        shared.build_query(shared.PICKUPS, cohorts_sql),
        data_dir,
    )


def test_unusual_trips_query_scores_all_trips_and_flags_total_mismatches(
    spark, data_dir
):
    scored = learning.score_unusual_trips(spark, data_dir)
    clean_keys_sql = shared.build_query(shared.CLEAN, "SELECT unique_key FROM clean")
    assert_matches_sql(scored.select("unique_key"), clean_keys_sql, data_dir)
    has_total_mismatch = (
        F.abs(col("trip_total") - col("fare") - col("tips") - col("extras")) > 1
    )
    flag_rates = dict(
        scored.groupBy(has_total_mismatch)
        .agg(avg(col("is_unusual").cast("int")))
        .collect()
    )
    assert flag_rates[True] == 1 and flag_rates[False] < 0.1


def test_forecast_query_covers_every_zone_and_day_and_beats_daily_mean(spark, data_dir):
    expected_sql = shared.build_query(
        shared.PICKUPS,
        """SELECT name, day::DATE AS forecast_date,
            count(*) FILTER (began::DATE = day) AS actual_trips,
            count(*) FILTER (began < '2023-10-01')
                / (DATE '2023-10-01' - min(min(began::DATE)) OVER ()) AS daily_mean
        FROM pickups, generate_series(DATE '2023-10-01', DATE '2023-10-31', INTERVAL 1 DAY) AS days(day)
        GROUP BY name, day HAVING min(began) < '2023-10-01'""",
    )
    with connect_duckdb(data_dir) as connection:
        expected = sorted(connection.sql(expected_sql).fetchall())
    actual = collect_sorted_rows(learning.forecast_zone_pickups(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    model_error, baseline_error = (
        np.mean([(row[2] - row[3]) ** 2 for row in rows]) for rows in (actual, expected)
    )
    assert model_error <= 0.9 * baseline_error


def test_waiting_points_query_counts_each_trip_once(spark, data_dir):
    points_sql = shared.build_query(
        shared.ARCHIVED_TRIPS,
        "SELECT pickup_longitude, pickup_latitude FROM archived_trips",
    )
    with connect_duckdb(data_dir) as connection:
        points = np.array(connection.sql(points_sql).fetchall())
        [(trip_count,)] = connection.sql(
            "SELECT count(DISTINCT unique_key) FROM zoned_trips"
        ).fetchall()
    clusters = np.array(
        collect_sorted_rows(learning.cluster_waiting_points(spark, data_dir))
    )
    inertia = ((points[:, None] - clusters[:, 1:3]) ** 2).sum(axis=2).min(axis=1).sum()
    assert (
        len(clusters) == 20
        and clusters[:, 3].sum() == trip_count
        and clusters[:, 4].sum() == pytest.approx(inertia)
    )
    assert inertia <= 0.1 * points.var(axis=0).sum() * trip_count


def test_cohort_weights_query_minimizes_mse_over_hourly_observations(spark, data_dir):
    pickups_sql = "SELECT name, began, trip_total, trip_seconds FROM pickups"
    totals_by_zone = defaultdict(lambda: defaultdict(lambda: np.zeros(2)))
    with connect_duckdb(data_dir) as connection:
        for name, start, *amounts in connection.sql(
            shared.build_query(shared.PICKUPS, pickups_sql)
        ).fetchall():
            totals_by_zone[name][
                start.replace(minute=0, second=0, microsecond=0)
            ] += amounts

    def compute_rates(hourly_totals, as_of):
        same_month = [
            hour
            for hour in hourly_totals
            if hour.year < as_of.year and hour.month == as_of.month
        ]
        recent = [
            hour
            for hour in hourly_totals
            if hour.hour == as_of.hour and 1 <= (as_of - hour).days <= 70
        ]
        same_weekday = [
            hour for hour in same_month if hour.weekday() == as_of.weekday()
        ]
        cohorts = [
            [as_of],
            recent,
            same_weekday,
            [hour for hour in same_month if hour.day == as_of.day],
        ]
        sums = (
            sum((hourly_totals[hour] for hour in cohort), np.zeros(2))
            for cohort in cohorts
        )
        return [60 * paid / seconds if seconds else 0.0 for paid, seconds in sums]

    observations = [
        compute_rates(totals, as_of)
        for totals in totals_by_zone.values()
        for as_of in totals
        if as_of.year == 2023 and totals[as_of][1]
    ]
    targets = np.array(observations)[:, 0]
    predictors = np.array(observations)[:, 1:]

    def mse(candidate):
        return np.mean((predictors @ candidate - targets) ** 2)

    [(count, *weights, fitted_mse, default_mse)] = evaluation.fit_cohort_weights(
        spark, data_dir
    ).collect()
    assert count == len(observations) and (fitted_mse, default_mse) == pytest.approx(
        (mse(weights), mse([0.2, 0.4, 0.4]))
    )
    assert (
        fitted_mse
        <= min(
            mse(np.array([a, b, 50 - a - b]) / 50)
            for a in range(51)
            for b in range(51 - a)
        )
        + 1e-9
    )
