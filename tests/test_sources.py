import json
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, xxhash64
from cabcompass.files import Folder
from cabcompass.scratch import Workspace, create_scratch_dir, get_checkpoint_dir
from cabcompass.sources.batches import BatchLog, UpsertTable
from cabcompass.sources.parquet import sink_parquet
from cabcompass.sources.tables import read_table, scan_time_range
from tests.builders import at, make_df, get_physical_plan, collect_sorted_rows


def test_time_range_filter_is_half_open_and_pushed_down(spark, tiny_data_dir):
    start = at("2023-03-12 02:30")
    end = at("2023-04-01")
    times = make_df(
        spark,
        "time timestamp_ntz",
        [(at("2023-03-12 02:29"),), (start,), (end,), (None,)],
    )
    assert collect_sorted_rows(scan_time_range(times, "time", start, end)) == [(start,)]
    scan = scan_time_range(
        read_table(spark, tiny_data_dir, "taxi_trips"),
        "trip_start_timestamp",
        start,
        end,
    )
    assert "GreaterThanOrEqual(trip_start_timestamp" in get_physical_plan(scan)


def make_feature_collection(*geometries, **properties):
    features = [
        {"type": "Feature", "properties": properties, "geometry": geometry}
        for geometry in geometries
    ]
    return json.dumps({"type": "FeatureCollection", "features": features}, indent=1)


def make_polygon(*rings):
    return {"coordinates": list(rings), "type": "Polygon"}


@pytest.mark.parametrize("sink", [sink_parquet])
def test_sink_does_not_overwrite_non_dataset_path(spark, tmp_path, sink):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            sink(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_upsert_table_ignores_uncommitted_and_replayed_batches(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_after=3)
    assert table.read().isEmpty() and table.last_batch_no() is None
    table.initialize(make_df(spark, schema, [("a", 0), ("a", 1), ("b", 0)]))
    table.append(make_df(spark, schema, [("a", 2), ("c", 2), ("c", 3)]))
    table.write(1, make_df(spark, schema, [("a", 99)]))

    table.write(2, make_df(spark, schema, [("b", 99)]))
    (tmp_path / "batch-0000000002" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 0), ("c", 2), ("c", 3)]

    for rows in ([("c", 4)], [("d", 5)], [("a", 6)]):
        table.append(make_df(spark, schema, rows))
    assert collect_sorted_rows(table.read()) == [("a", 6), ("b", 0), ("c", 4), ("d", 5)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "snapshot-0000000003",
        "batch-0000000004",
    }
    assert collect_sorted_rows(
        table.lookup(spark.range(2).select(lit("a").alias("key")))
    ) == [("a", 6)]


def test_tracked_rows_stay_current_through_batches_and_compaction(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_after=2)
    table.initialize(make_df(spark, schema, [("a", 0), ("a", 1), ("b", 0), (None, 0)]))
    get_current_rows = table.track(
        make_df(spark, "key string", [("a",), ("a",), ("c",), (None,)])
    )
    assert collect_sorted_rows(get_current_rows()) == [("a", 0), ("a", 1)]
    table.append(make_df(spark, schema, [("a", 2)]))
    assert collect_sorted_rows(get_current_rows()) == [("a", 2)]
    table.append(make_df(spark, schema, [("c", 3)]))
    assert collect_sorted_rows(get_current_rows()) == [("a", 2), ("c", 3)]


def test_small_upserts_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, value bigint", ["id"], compact_after=2
    )
    table.initialize(spark.range(20_000).withColumn("value", xxhash64("id")))
    for value in range(5):
        table.append(make_df(spark, "id bigint, value bigint", [(value % 3, value)]))
    assert (
        collect_sorted_rows(table.read(col("id") < 3)) == [(0, 3), (1, 4), (2, 2)]
        and table.read().count() == 20_000
    )
    input_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert input_dirs == {
        "snapshot-0000000000",
        "merged-0000000004",
        "batch-0000000005",
    }


def test_batch_log_reads_compacted_batches_and_recovers_from_interrupted_compaction(
    spark, tmp_path
):
    log = BatchLog(spark, str(tmp_path), "id bigint", compact_after=2)
    spark.range(99, 100).write.parquet(str(tmp_path / "merged-0000000001"))
    (tmp_path / "merged-0000000001" / "_SUCCESS").unlink()
    assert log.read().isEmpty()
    for batch_no in (0, 1, 1, 2, 3, 4):
        log.write(batch_no, spark.range(batch_no, batch_no + 2))
    assert collect_sorted_rows(log.read()) == sorted(
        (row_id,) for batch_no in range(5) for row_id in (batch_no, batch_no + 1)
    )
    input_dirs = {path.split("/")[-2] for path in log.read().inputFiles()}
    assert input_dirs == {"merged-0000000001", "merged-0000000003", "batch-0000000004"}


@pytest.mark.parametrize(("kind", "keys"), [(BatchLog, ()), (UpsertTable, (["id"],))])
def test_table_accepts_appends_after_compacted_batches_expire(
    spark, tmp_path, kind, keys
):
    table = kind(spark, str(tmp_path / "all"), "id bigint", *keys, compact_after=2)
    (table.initialize if keys else table.append)(spark.range(3, 20_000))
    for row_id in range(2):
        table.append(spark.range(row_id, row_id + 1))
    last_merged = max(path.name for path in (tmp_path / "all").glob("merged-*"))
    expired_batches = [
        f"batch-{batch_no:010d}" for batch_no in range(int(last_merged[-1]) + 1)
    ]
    shutil.copytree(
        tmp_path / "all",
        tmp_path / "retained",
        ignore=shutil.ignore_patterns(*expired_batches),
    )

    retained_table = kind(spark, str(tmp_path / "retained"), "id bigint", *keys)
    retained_table.append(spark.range(2, 3))
    assert collect_sorted_rows(retained_table.read()) == [
        (row_id,) for row_id in range(20_000)
    ]


def test_workspace_deletes_staged_data_and_keeps_result(spark):
    with Workspace(spark, "test") as workspace:
        staged_df = workspace.stage(spark.range(5))
        result, [staged_file, *_] = (
            workspace.keep(staged_df.distinct()),
            staged_df.inputFiles(),
        )
    assert result.count() == 5 and not Folder(spark, staged_file).exists()


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(get_checkpoint_dir(spark))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
