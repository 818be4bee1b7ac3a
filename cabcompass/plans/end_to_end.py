"""Run the extract, prepare and recommend stages as a single resumable pipeline."""

import hashlib
import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabcompass.files import CompletionLog
from cabcompass.operators.cohorts import DEFAULT_SCORING, ScoringConfig
from cabcompass.operators.routing import TimeAwareRouter
from cabcompass.plans.defaults import AS_OF, EXTRACT_END, EXTRACT_START, ORIGIN
from cabcompass.plans.extract import export_time_range, range_label
from cabcompass.plans.live import MAX_RESPONSE_AGE, RouteResponseStore, LiveRecommender
from cabcompass.plans.prepare import PREPARATION_NEEDS, Prepared, run_preparation
from cabcompass.plans.recommend import recommend
from cabcompass.schemas import START_TIME_COLUMN
from cabcompass.scratch import create_scratch_dir
from cabcompass.session import run_concurrently
from cabcompass.sources.csv import read_export, read_export_by_header
from cabcompass.sources.parquet import sink_parquet
from cabcompass.sources.tables import (
    fingerprint,
    read_table,
    require_column_names,
    scan_time_range,
)

log = logging.getLogger(__name__)


def extract_and_prepare(
    source: DataFrame, zones: DataFrame, start: datetime, end: datetime, work_dir: str
) -> Prepared:
    """Overwrite `work_dir/extract` with a CSV export of the time range and `work_dir/prepared` with its zoned trips.

    The source does not need row numbers, and unrecognised columns keep their data types.
    """
    require_column_names(source, PREPARATION_NEEDS)
    export_time_range(source, start, end, f"{work_dir}/extract")
    raw_trips = read_export_by_header(
        source.sparkSession, f"{work_dir}/extract", source.schema
    )
    return run_preparation(raw_trips, zones, f"{work_dir}/prepared")


def run_all_stages(
    source: DataFrame,
    zones: DataFrame,
    responses: DataFrame | None,
    start: datetime,
    end: datetime,
    origin: str,
    as_of: datetime,
    work_dir: str,
    scoring: ScoringConfig = DEFAULT_SCORING,
    router: TimeAwareRouter | None = None,
    max_age: timedelta | None = MAX_RESPONSE_AGE,
) -> DataFrame:
    """Rank zones from the raw source, writing intermediate stage outputs to `work_dir`.

    A stage is marked complete once its output is fully written, and only completed output is read.
    A rerun resumes at the first incomplete stage. Stages are keyed by their settings and input
    fingerprints: a new origin, time or route reuses the prepared trips, new zones reuse the extract,
    and changed trips rerun every stage. Detecting changes costs one scan of the time range.

    With a `router`, live travel times replace `responses`, and the router's responses are cached in `work_dir`.
    """
    require_column_names(source, PREPARATION_NEEDS)
    spark = source.sparkSession
    completion_log = CompletionLog(spark, f"{work_dir}/finished")

    def run_stage(name: str, write_output: Callable[[str], object]) -> str:
        output_dir = f"{work_dir}/{name}"
        if name in completion_log.entries():
            log.info("stage %s is finished already", name)
        else:
            write_output(output_dir)
            completion_log.record(name)
        return output_dir

    def extract(output_dir: str) -> None:
        export_time_range(source, start, end, output_dir)

    def prepare(output_dir: str) -> None:
        run_preparation(
            read_export(spark, extract_dir, source.schema), zones, output_dir
        )

    def rank(output_dir: str) -> None:
        sink_parquet(
            recommend(
                spark.read.parquet(prepared_dir), responses, origin, as_of, scoring
            ).ranking,
            output_dir,
        )

    inputs = scan_time_range(source, START_TIME_COLUMN, start, end), zones
    trips_fingerprint, zones_fingerprint = run_concurrently(
        spark, *(partial(fingerprint, table) for table in inputs)
    )
    extract_key = f"{range_label(start, end)}-{trips_fingerprint}"
    extract_dir = run_stage(f"extract-{extract_key}", extract)
    prepared_dir = run_stage(f"prepared-{extract_key}-{zones_fingerprint}", prepare)
    if router:
        response_store = RouteResponseStore(spark, f"{work_dir}/answers")
        recommender = LiveRecommender(
            spark.read.parquet(prepared_dir), router, response_store, max_age, scoring
        )
        return recommender.recommend(origin, as_of).ranking
    ranking_key = repr(
        (extract_key, zones_fingerprint, fingerprint(responses), origin, as_of, scoring)
    )
    return spark.read.parquet(
        run_stage(
            f"ranking-{hashlib.sha256(ranking_key.encode()).hexdigest()[:16]}", rank
        )
    )


def extract_to_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw trips and return the ranked zones."""
    tables = (
        read_table(spark, data_dir, table)
        for table in ("taxi_trips", "zones", "route_responses")
    )
    return run_all_stages(
        *tables,
        EXTRACT_START,
        EXTRACT_END,
        ORIGIN,
        AS_OF,
        create_scratch_dir(spark, "stages"),
    )
