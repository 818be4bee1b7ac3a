"""Command-line interface: `python -m cabcompass COMMAND ...`."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cabcompass.errors import ReconciliationError, SchemaMismatch
from cabcompass.functions.durations import DURATION_MODES
from cabcompass.operators.cohorts import (
    DEFAULT_SCORING,
    WEEKDAY_MODES,
    ScoringConfig,
    CohortWeights,
)
from cabcompass.operators.routing import TimeAwareRouter
from cabcompass.plans.defaults import AS_OF
from cabcompass.plans.end_to_end import extract_and_prepare, run_all_stages
from cabcompass.plans.extract import ResumableExport, export_time_range
from cabcompass.plans.live import MAX_RESPONSE_AGE, RouteResponseStore, LiveRecommender
from cabcompass.plans.maintenance import PERIODS, DailyZoneTotals, TripStore
from cabcompass.plans.prepare import (
    prepare_from_files,
    publish_by_month,
    run_preparation,
)
from cabcompass.plans.recommend import Recommendation, build_recommender, recommend
from cabcompass.plans.trip_window import TripWindow
from cabcompass.schemas import RAW_TRIP_SCHEMA, TEXT, TIME
from cabcompass.session import build_session
from cabcompass.sources.csv import read_export_by_header
from cabcompass.sources.csv_lines import header_schema, read_numbered_lines
from cabcompass.sources.geojson import read_documents
from cabcompass.sources.parquet import sink_parquet
from cabcompass.sources.tables import read_table
from cabcompass.streaming import live_tables, requests, trip_feed
from cabcompass.streaming.job import StreamJob

Arguments = argparse.Namespace

_INPUT_PATH_ARGS = ("source", "trips", "zones", "csv", "geojson", "data")
_STREAM_JOBS = {
    "csv-ingest": trip_feed.CsvIngest,
    "trip-preparation": trip_feed.TripPreparation,
    "late-deliveries": trip_feed.LateDeliveryMonitor,
    "zone-hour-rates": live_tables.ZoneHourRates,
    "scoreboard": live_tables.ZoneScoreboard,
    "latest-routes": live_tables.LatestRoutes,
    "recommendations": requests.Recommendations,
    "request-pickups": requests.RequestPickups,
}


def _source(spark: SparkSession, args: Arguments) -> DataFrame:
    options = dict(option.split("=", 1) for option in args.option)
    return spark.read.format(args.format).options(**options).load(args.source)


def _build_scoring_config(args: Arguments) -> ScoringConfig:
    return ScoringConfig(
        lookback_weeks=args.lookback_weeks,
        weights=CohortWeights(*args.weights),
        horizon_minutes=args.horizon_minutes,
        weekday_mode=args.weekday_mode,
        cap_at_as_of=not args.open_ended,
        duration_mode=args.duration_mode,
    )


def _load_router(name: str) -> TimeAwareRouter:
    module_name, _, function_name = name.partition(":")
    return getattr(importlib.import_module(module_name), function_name)


def _get_max_age(args: Arguments) -> timedelta | None:
    return None if args.always_ask else timedelta(minutes=args.max_age_minutes)


def _print_recommendation(recommendation: Recommendation, args: Arguments) -> None:
    recommendation.ranking.orderBy("rank").show(args.rows, truncate=False)
    print(recommendation.message or f"No zone can be recommended from {args.origin}.")


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Export a time range of trips to a CSV folder."""
    if args.batch_days:
        export = ResumableExport(
            _source(spark, args), args.start, args.end, args.output
        )
        export.run(timedelta(days=args.batch_days), fresh=args.fresh)
    else:
        export_time_range(_source(spark, args), args.start, args.end, args.output)


def _prepare(spark: SparkSession, args: Arguments) -> None:
    """Clean, deduplicate and zone raw trips: a Parquet table, or the CSV folder of an extract."""
    if args.format == "csv":
        raw_trips = read_export_by_header(spark, args.trips, RAW_TRIP_SCHEMA)
    else:
        raw_trips = spark.read.parquet(args.trips)
    run_preparation(raw_trips, spark.read.parquet(args.zones), args.output)


def _prepare_source(spark: SparkSession, args: Arguments) -> None:
    """Extract a time range from any source and prepare it, replacing what the working folder held."""
    extract_and_prepare(
        _source(spark, args),
        spark.read.parquet(args.zones),
        args.start,
        args.end,
        args.work,
    )


def _advance_window(spark: SparkSession, args: Arguments) -> None:
    """Move the stored window of prepared trips forward to the given months."""
    window = TripWindow(
        _source(spark, args), spark.read.parquet(args.zones), args.store
    )
    window.advance(args.start.date(), args.end.date())
    for folder in window.retired_folders():
        print(f"retired: {folder}")


def _prepare_files(spark: SparkSession, args: Arguments) -> None:
    """Prepare and publish the trips of CSV files with one record per line, zoned by GeoJSON files."""
    lines = read_numbered_lines(spark, args.csv)
    boundaries = read_documents(spark, args.geojson)
    prepare_from_files(lines, boundaries, args.work, args.output, header_schema(lines))


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Copy prepared trips to a folder per month, and print the manifest."""
    publish_by_month(spark.read.parquet(args.trips), args.output).orderBy(
        "start_year", "start_month"
    ).show(args.rows)


def _recommend(spark: SparkSession, args: Arguments) -> None:
    """Rank the zones to drive to."""
    trips = spark.read.parquet(args.trips)
    responses = spark.read.parquet(args.routes)
    _print_recommendation(
        recommend(
            trips,
            responses,
            args.origin,
            args.as_of,
            _build_scoring_config(args),
            args.database,
        ),
        args,
    )


def _recommend_live(spark: SparkSession, args: Arguments) -> None:
    """Rank the zones to drive to, asking a routing function where the stored answers are too old."""
    response_store = RouteResponseStore(spark, args.answers)
    recommender = LiveRecommender(
        spark.read.parquet(args.trips),
        args.router,
        response_store,
        _get_max_age(args),
        _build_scoring_config(args),
    )
    _print_recommendation(recommender.recommend(args.origin, args.as_of), args)


def _run_all(spark: SparkSession, args: Arguments) -> None:
    """Extract, prepare and recommend, resuming at the first unfinished stage."""
    tables = (
        _source(spark, args),
        spark.read.parquet(args.zones),
        args.routes and spark.read.parquet(args.routes),
    )
    query_params = args.start, args.end, args.origin, args.as_of
    ranking = run_all_stages(
        *tables,
        *query_params,
        args.work,
        _build_scoring_config(args),
        args.router,
        _get_max_age(args),
    )
    ranking.orderBy("rank").show(args.rows, truncate=False)


def _update(spark: SparkSession, args: Arguments) -> None:
    """Merge the feed's outstanding updates into the stored trips, and refresh the daily totals."""
    store = TripStore(spark, args.store, args.period)
    store.initialize(spark.read.parquet(args.trips))
    store.follow(
        spark.read.parquet(args.feed),
        store.insert_new if args.insert_only else store.upsert,
    )
    DailyZoneTotals(
        store, spark.read.parquet(args.zones), f"{args.store}/daily_totals"
    ).refresh()


def _create_stream_job(spark: SparkSession, args: Arguments) -> StreamJob:
    job_class = _STREAM_JOBS[args.job]
    start_type = TIME if args.typed_starts else TEXT
    if job_class is trip_feed.TripPreparation:
        return job_class(spark, args.folder, read_table(spark, args.data, "zones"))
    if job_class is live_tables.ZoneHourRates:
        return job_class(spark, args.folder, start_type)
    if job_class is live_tables.ZoneScoreboard:
        return job_class(spark, args.folder, args.as_of, start_type=start_type)
    if job_class is requests.Recommendations:
        tables = (
            read_table(spark, args.data, table)
            for table in ("zoned_trips", "route_responses")
        )
        return job_class(spark, args.folder, build_recommender(*tables))
    return job_class(spark, args.folder)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on arriving Parquet files, resuming where it last stopped."""
    _create_stream_job(spark, args).start(
        *args.inbox, interval=args.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query, such as plans.reports.taxi_shifts, on a data folder."""
    module_name, _, function_name = args.name.rpartition(".")
    result = getattr(
        importlib.import_module(f"cabcompass.{module_name}"), function_name
    )(spark, args.data)
    if args.output:
        sink_parquet(result, args.output)
    else:
        result.show(args.rows, truncate=False)


def _add_source_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--source", help="path or URI of the raw trips, unless the format takes none"
    )
    subparser.add_argument(
        "--format", default="parquet", help="any Spark data source, such as jdbc"
    )
    subparser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="option of the source",
    )
    subparser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        required=True,
        help="first start time, UTC",
    )
    subparser.add_argument(
        "--end",
        type=datetime.fromisoformat,
        required=True,
        help="first start time left out",
    )


def _add_scoring_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--origin", required=True, help="the zone that the taxi is in"
    )
    subparser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="UTC; default now",
    )
    subparser.add_argument(
        "--lookback-weeks", type=int, default=DEFAULT_SCORING.lookback_weeks
    )
    subparser.add_argument(
        "--weights",
        type=float,
        nargs=3,
        default=DEFAULT_SCORING.weights,
        metavar=CohortWeights._fields,
    )
    subparser.add_argument(
        "--horizon-minutes", type=int, default=DEFAULT_SCORING.horizon_minutes
    )
    subparser.add_argument(
        "--weekday-mode", choices=WEEKDAY_MODES, default=DEFAULT_SCORING.weekday_mode
    )
    subparser.add_argument(
        "--duration-mode", choices=DURATION_MODES, default=DEFAULT_SCORING.duration_mode
    )
    subparser.add_argument(
        "--open-ended",
        action="store_true",
        help="let the recent cohort run on past --as-of",
    )


def _add_freshness_options(subparser: argparse.ArgumentParser) -> None:
    minutes = MAX_RESPONSE_AGE / timedelta(minutes=1)
    subparser.add_argument(
        "--max-age-minutes",
        type=float,
        default=minutes,
        help="how long a routing answer is used",
    )
    subparser.add_argument(
        "--always-ask", action="store_true", help="use no stored routing answer"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cabcompass", description="Taxi trip analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; by default spark-submit's")
    parser.add_argument("--rows", type=int, default=50, help="most rows to print")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(f"--{path_arg}", required=True, metavar="URI")
        return subparser

    extract_parser = add_command("extract", _extract, "output")
    _add_source_options(extract_parser)
    extract_parser.add_argument(
        "--batch-days", type=int, help="export in batches that survive a stop"
    )
    extract_parser.add_argument(
        "--fresh", action="store_true", help="start a batched export over"
    )

    prepare_parser = add_command("prepare", _prepare, "trips", "zones", "output")
    prepare_parser.add_argument(
        "--format", choices=("parquet", "csv"), default="parquet"
    )

    _add_source_options(add_command("prepare-source", _prepare_source, "zones", "work"))
    _add_source_options(add_command("advance", _advance_window, "zones", "store"))
    add_command("prepare-files", _prepare_files, "csv", "geojson", "work", "output")
    add_command("publish", _publish, "trips", "output")

    recommend_parser = add_command("recommend", _recommend, "trips", "routes")
    _add_scoring_options(recommend_parser)
    recommend_parser.add_argument(
        "--database", help="also store the centroids, cohorts and rates as tables here"
    )

    router_kwargs = {
        "type": _load_router,
        "metavar": "MODULE:FUNCTION",
        "help": "takes two positions and a time, returns JSON",
    }
    live_parser = add_command("recommend-live", _recommend_live, "trips", "answers")
    live_parser.add_argument("--router", required=True, **router_kwargs)
    _add_scoring_options(live_parser)
    _add_freshness_options(live_parser)

    run_all_parser = add_command("run-all", _run_all, "zones", "work")
    routing_group = run_all_parser.add_mutually_exclusive_group(required=True)
    routing_group.add_argument(
        "--routes", metavar="URI", help="saved routing responses"
    )
    routing_group.add_argument("--router", **router_kwargs)
    _add_freshness_options(run_all_parser)
    _add_source_options(run_all_parser)
    _add_scoring_options(run_all_parser)

    update_parser = add_command("update", _update, "trips", "feed", "zones", "store")
    update_parser.add_argument(
        "--insert-only", action="store_true", help="take no corrections, only new trips"
    )
    update_parser.add_argument(
        "--period",
        choices=PERIODS,
        default="month",
        help="what one folder of the store holds",
    )

    stream_parser = add_command("stream", _stream, "folder")
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument(
        "--inbox",
        action="append",
        required=True,
        metavar="URI",
        help="one per input of the job",
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, the job stops when it has caught up",
    )
    stream_parser.add_argument(
        "--data",
        default=".",
        metavar="URI",
        help="data folder with the tables that do not change",
    )
    stream_parser.add_argument(
        "--typed-starts",
        action="store_true",
        help="zoned trips come from prepare, not the archive",
    )
    stream_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=AS_OF,
        help="the scoreboard's fixed time",
    )

    query_parser = add_command("query", _run_query, "data")
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--output", metavar="URI", help="write Parquet instead of printing"
    )
    return parser


def _overwrites_an_input(args: Arguments) -> bool:
    paths = {
        name: f"{uri.rstrip('/')}/"
        for name, uri in vars(args).items()
        if isinstance(uri, str)
    }
    return "output" in paths and any(
        paths.get(name, "").startswith(paths["output"]) for name in _INPUT_PATH_ARGS
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if _overwrites_an_input(args):
        parser.error("--output is replaced, so it must not hold an input")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cabcompass").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (
        AnalysisException,
        FileExistsError,
        ReconciliationError,
        SchemaMismatch,
    ) as error:
        parser.exit(1, f"cabcompass: {error}\n")
