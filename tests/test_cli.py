import sys
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from cabcompass.cli import main
from cabcompass.plans import prepare_sql, recommend_sql
from cabcompass.plans.trip_window import TripWindow
from cabcompass.streaming.live_tables import ZoneHourRates
from tests.builders import response, collect_sorted_rows
from tests.comparison import assert_matches_sql, connect_duckdb


def test_recommend_prints_top_zone(spark, tiny_data_dir, capsys):
    table_args = [
        "--trips",
        f"{tiny_data_dir}/zoned_trips.parquet",
        "--routes",
        f"{tiny_data_dir}/route_responses.parquet",
    ]
    legacy_args = [
        "--weekday-mode",
        "legacy",
        "--duration-mode",
        "first_token",
        "--open-ended",
    ]
    main(
        [
            "recommend",
            *table_args,
            "--origin",
            "Gallery Green",
            "--as-of",
            "2023-10-18T16:30+02:00",
            *legacy_args,
        ]
    )
    with connect_duckdb(tiny_data_dir) as connection:
        [(_, name, _, _, score)] = (
            connection.sql(recommend_sql.RECOMMEND_ZONE_LEGACY)
            .filter("rank = 1")
            .fetchall()
        )
    message = capsys.readouterr().out.splitlines()[-1]
    assert name in message and f"${score:.2f}" in message


def test_prepare_files_output_matches_reference_sql(spark, tiny_data_dir, tmp_path):
    lines = (
        pq.read_table(f"{tiny_data_dir}/trip_csv_lines.parquet")
        .sort_by("line_no")["line"]
        .to_pylist()
    )
    (tmp_path / "csv").write_text("\n".join(line or "" for line in lines))
    (tmp_path / "geojson").mkdir()
    for file in pq.read_table(f"{tiny_data_dir}/zone_files.parquet").to_pylist():
        (tmp_path / "geojson" / file["file_name"]).write_text(file["body"] or "")
    main(
        [
            "prepare-files",
            *(
                f"--{name}={tmp_path / name}"
                for name in ("csv", "geojson", "work", "output")
            ),
        ]
    )
    published = spark.read.parquet(str(tmp_path / "output")).drop(
        "line_no", "cartodb_id", "created_at", "updated_at"
    )
    published = published.drop("start_year", "start_month")
    expected_sql = (
        f"SELECT * EXCLUDE (line_no) FROM ({prepare_sql.PREPARE_TRIPS_FROM_FILES})"
    )
    assert_matches_sql(published, expected_sql, tiny_data_dir)


def test_extract_prepare_stream_end_to_end(spark, tiny_data_dir, tmp_path):
    export_dir, prepared_dir, live_dir = (
        str(tmp_path / name) for name in ("export", "prepared", "live")
    )
    date_args = ["--start", "2020-11-01", "--end", "2023-11-01"]
    main(
        [
            "extract",
            "--source",
            f"{tiny_data_dir}/taxi_trips.parquet",
            *date_args,
            "--output",
            export_dir,
        ]
    )
    zones_path = f"{tiny_data_dir}/zones.parquet"
    main(
        [
            "prepare",
            "--trips",
            export_dir,
            "--format",
            "csv",
            "--zones",
            zones_path,
            "--output",
            prepared_dir,
        ]
    )
    main(
        [
            "stream",
            "zone-hour-rates",
            "--typed-starts",
            "--inbox",
            prepared_dir,
            "--folder",
            live_dir,
        ]
    )

    expected = (
        spark.read.parquet(prepared_dir)
        .filter("name IS NOT NULL")
        .groupBy("name")
        .count()
    )
    assert (
        collect_sorted_rows(
            ZoneHourRates(spark, live_dir).result().groupBy("name").sum("trips")
        )
        == collect_sorted_rows(expected)
        != []
    )


def test_recommend_live_uses_configured_router(
    spark, tiny_data_dir, tmp_path, monkeypatch, capsys
):
    stub_response = response("59 mins")
    monkeypatch.setitem(
        sys.modules, "service", SimpleNamespace(ask=lambda *_: stub_response)
    )
    args = [
        "--trips",
        f"{tiny_data_dir}/zoned_trips.parquet",
        "--answers",
        str(tmp_path),
        "--router",
        "service:ask",
    ]
    main(
        [
            "recommend-live",
            *args,
            "--origin",
            "Gallery Green",
            "--as-of",
            "2023-10-18T14:30",
        ]
    )
    stdout = capsys.readouterr().out
    assert "|59 " in stdout and "Head for" in stdout


def test_initial_window_matches_prepare_source_output(spark, tiny_data_dir, tmp_path):
    source_path, zones_path = (
        f"{tiny_data_dir}/{table}.parquet" for table in ("taxi_trips", "zones")
    )
    args = [
        "--source",
        source_path,
        "--zones",
        zones_path,
        "--start",
        "2023-01-01",
        "--end",
        "2023-04-01",
    ]
    main(["prepare-source", *args, "--work", str(tmp_path / "work")])
    main(["advance", *args, "--store", str(tmp_path / "store")])
    stored = TripWindow(
        spark.read.parquet(source_path),
        spark.read.parquet(zones_path),
        str(tmp_path / "store"),
    ).read()
    assert (
        collect_sorted_rows(stored)
        == collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "work/prepared")), *stored.columns
        )
        != []
    )


def test_named_query_writes_output(spark, tiny_data_dir, tmp_path):
    main(
        [
            "query",
            "plans.extract.first_trips",
            "--data",
            tiny_data_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 100


def test_rejects_output_path_containing_input(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "publish",
                "--trips",
                "/data/trips/part-0.parquet",
                "--output",
                "/data/trips/",
            ]
        )
    assert "must not hold an input" in capsys.readouterr().err
