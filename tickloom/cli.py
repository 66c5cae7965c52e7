"""Command-line interface. Each job is a subcommand; ``tickloom COMMAND --help`` lists its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import SECOND
from tickloom.functions.prices import ALERT_THRESHOLD
from tickloom.jobs import housekeeping, publish, rebuild, recovery
from tickloom.jobs.candle_history import CandleHistory
from tickloom.operators.watchlists import single_watchlist
from tickloom.queries import catalog
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.session import build_session
from tickloom.sources.answers import DatabaseAnswers, Depths, TableAnswers, dashboard
from tickloom.sources.database import DatabaseSettings, MarketDatabase
from tickloom.sources.logs import AppendLog
from tickloom.sources.store import MarketStore
from tickloom.sources.tables import read_responses
from tickloom.sources.topics import open_topic
from tickloom.sources.versioned import totals_table
from tickloom.streaming.derived import DERIVED_TABLES
from tickloom.streaming.following import follow_logs
from tickloom.streaming.market import run_market_job
from tickloom.streaming.panels import DashboardPanels
from tickloom.streaming.runner import StreamSettings, run_job
from tickloom.streaming.vendor import candle_publisher_output
from tickloom.streaming.windows import ALLOWED_LATENESS

Command = Callable[[SparkSession, argparse.Namespace], None]
AddCommand = Callable[[str, Command], argparse.ArgumentParser]

_TOPIC_HELP = (
    "kafka://HOST:PORT[,HOST:PORT]/NAME, or a folder that stands in for a topic"
)
_STORE_HELP = "the folder of the market store"
_TABLE_HELP = "the folder of the table"
_READABLE_TABLES = {
    **DERIVED_TABLES,
    "candles": CandleHistory,
    "compacted_metrics": rebuild.current_metrics_table,
    "repaired_totals": totals_table,
    "metrics_history": housekeeping.metrics_history,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    args.run(spark or build_session(f"tickloom {args.command}", dict(args.conf)), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market tick analytics on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_pipeline_commands(add_command)
    _add_reading_commands(add_command)
    _add_maintenance_commands(add_command)
    return parser


def _add_pipeline_commands(add_command: AddCommand) -> None:
    ingest = add_command("publish", _run_publish)
    _add_response_arguments(ingest)
    ingest.add_argument(
        "--report", required=True, help="the folder that lists the unusable responses"
    )
    watchlist_group = ingest.add_mutually_exclusive_group()
    watchlist_group.add_argument(
        "--watchlists",
        help="a table of watchlists; without any, all symbols are published",
    )
    watchlist_group.add_argument("--symbols", help="one comma-separated watchlist")
    _add_topic_arguments(ingest)
    _add_stream_arguments(ingest, required=False)

    stream = add_command("stream", _run_stream)
    stream.add_argument("--store", required=True, help=_STORE_HELP)
    stream.add_argument(
        "--database", action="store_true", help="also append to spark.tickloom.jdbc.url"
    )
    stream.add_argument(
        "--from-newest",
        action="store_true",
        help="on the first start, skip the retained records",
    )
    stream.add_argument(
        "--lateness", type=int, default=ALLOWED_LATENESS // SECOND, metavar="SECONDS"
    )
    stream.add_argument("--threshold", type=float, default=ALERT_THRESHOLD)
    _add_topic_arguments(stream)
    _add_stream_arguments(stream, required=True)

    panels = add_command("panels", _run_panels)
    panels.add_argument("--store", required=True, help=_STORE_HELP)
    panels.add_argument(
        "--panels", required=True, help="the folder of the panel tables"
    )
    depth_metavars = tuple(name.upper() for name in Depths._fields)
    panels.add_argument(
        "--depths",
        type=int,
        nargs=3,
        metavar=depth_metavars,
        help="how many of each to keep",
    )
    _add_stream_arguments(panels, required=True)

    derive = add_command("derive", _run_derive)
    derive.add_argument("kind", choices=DERIVED_TABLES)
    derive.add_argument("--store", required=True, help=_STORE_HELP)
    derive.add_argument("--table", required=True, help=_TABLE_HELP)
    _add_stream_arguments(derive, required=True)


def _add_reading_commands(add_command: AddCommand) -> None:
    query = add_command("query", _run_query)
    query.add_argument("name", choices=catalog(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="the folder that holds the market tables"
    )
    query.add_argument(
        "--param",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    _add_result_arguments(query)

    read = add_command("read", _read)
    read.add_argument("kind", choices=_READABLE_TABLES)
    read.add_argument("--table", required=True, help=_TABLE_HELP)
    _add_result_arguments(read)

    show = add_command("show", _run_show)
    show.add_argument(
        "view",
        choices=["dashboard", "ticks", "metrics", "history", "alerts", "symbols"],
    )
    source_group = show.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help=_STORE_HELP)
    source_group.add_argument(
        "--panels",
        help="the folder of the panel tables, which refuse a limit beyond their depth",
    )
    source_group.add_argument(
        "--database", action="store_true", help="read from spark.tickloom.jdbc.url"
    )
    show.add_argument(
        "--symbol", help="the symbol of the history, or of the dashboard's chart"
    )
    show.add_argument(
        "--limit", type=int, help="the number of ticks, history rows or alerts"
    )
    _add_result_arguments(show)


def _add_maintenance_commands(add_command: AddCommand) -> None:
    candles = add_command("candles", _candles)
    candles.add_argument("--table", required=True, help=_TABLE_HELP)
    _add_response_arguments(candles)

    for metrics_parser in (
        add_command("compact", _run_compact),
        add_command("repair", _run_repair),
    ):
        metrics_parser.add_argument("--store", required=True, help=_STORE_HELP)
        metrics_parser.add_argument("--table", required=True, help=_TABLE_HELP)

    compact_log, expire, recover = map(
        add_command,
        ("compact-log", "expire", "recover"),
        (_run_compact_log, _run_expire, _run_recover),
    )
    for subparser in (compact_log, expire, recover):
        subparser.add_argument("--store", required=True, help=_STORE_HELP)
    compact_log.add_argument(
        "--keep-from",
        type=date.fromisoformat,
        required=True,
        help="the first date to leave as is",
    )
    expire.add_argument(
        "--before",
        type=datetime.fromisoformat,
        required=True,
        help="a whole UTC minute",
    )
    expire.add_argument(
        "--table", required=True, help="the folder of the metrics history"
    )

    backfill = add_command("backfill", _run_backfill)
    backfill.add_argument("--store", required=True, help=_STORE_HELP)
    backfill.add_argument("--threshold", type=float, default=ALERT_THRESHOLD)
    _add_topic_arguments(backfill)

    archive = add_command("archive", _run_archive)
    archive.add_argument("--store", required=True, help=_STORE_HELP)
    archive.add_argument(
        "--archive", required=True, help="the folder that gets one sub-folder per date"
    )
    archive.add_argument(
        "--date", type=date.fromisoformat, action="append", help="by default, all dates"
    )

    republish = add_command("republish", _run_republish)
    republish.add_argument("--store", required=True, help=_STORE_HELP)
    _add_topic_arguments(republish)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of market tables."""
    query = catalog()[args.name]
    options = {
        name: p.default
        for name, p in inspect.signature(query).parameters.items()
        if p.default is not p.empty
    }
    if unknown_params := dict(args.param).keys() - options:
        raise SystemExit(
            f"{args.name} has no parameter {min(unknown_params)!r}; it takes: {', '.join(options) or 'none'}"
        )
    _output_result(
        query(
            spark,
            args.data,
            **{name: type(options[name])(value) for name, value in args.param},
        ),
        args,
    )


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the latest candle of each usable vendor response. With checkpoints, process only new responses."""
    if args.interval and not args.checkpoints:
        raise SystemExit("--interval needs --checkpoints")
    watchlists = None
    if args.watchlists is not None:
        watchlists = spark.read.schema(TABLE_SCHEMAS["watchlists"]).parquet(
            args.watchlists
        )
    elif args.symbols is not None:
        watchlists = single_watchlist(spark, args.symbols)
    topic = open_topic(spark, args.topic, dict(args.topic_option))
    error_log = publish.unusable_response_log(spark, args.report)
    responses = read_responses(
        spark, args.responses, args.format, streaming=args.checkpoints is not None
    )
    if responses.isStreaming:
        run_job(
            _stream_settings(args),
            candle_publisher_output(responses, topic, error_log, watchlists),
        )
    else:
        publish.publish_candle_ticks(responses, watchlists, topic, error_log)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume the tick topic and store ticks, one-minute metrics and price alerts."""
    database = (
        MarketDatabase(spark, DatabaseSettings.from_session(spark))
        if args.database
        else None
    )
    if database is not None:
        database.create_missing_tables()
    run_market_job(
        open_topic(spark, args.topic, dict(args.topic_option)),
        MarketStore(spark, args.store, database),
        _stream_settings(args),
        from_newest=args.from_newest,
        lateness=timedelta(seconds=args.lateness),
        threshold=args.threshold,
    )


def _run_panels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the dashboard panel tables from the store."""
    store = MarketStore.open(spark, args.store)
    panels = DashboardPanels(spark, args.panels, args.depths and Depths(*args.depths))
    follow_logs(
        _stream_settings(args),
        panels=lambda scan: panels.outputs(*store.serving_tables(scan)),
    )


def _run_derive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a derived table from the store's ticks."""
    store = MarketStore.open(spark, args.store)
    table = DERIVED_TABLES[args.kind](spark, args.table)
    stage = {
        args.kind: lambda scan: [
            table.output(store.all_ticks(scan).drop("created_at", "batch_id"))
        ]
    }
    follow_logs(_stream_settings(args), **stage)


def _read(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print or export the current rows of a table maintained by another command."""
    _output_result(_READABLE_TABLES[args.kind](spark, args.table).read(), args)


def _run_show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print or export a dashboard view."""
    if args.view in ("dashboard", "history") and args.symbol is None:
        raise SystemExit(f"The {args.view} needs --symbol")
    if args.database:
        source = DatabaseAnswers(
            MarketDatabase(spark, DatabaseSettings.from_session(spark))
        )
    elif args.panels:
        source = DashboardPanels(spark, args.panels).answers()
    else:
        source = TableAnswers(*MarketStore.open(spark, args.store).serving_tables())
    limit_kwargs = {} if args.limit is None else {"limit": args.limit}
    views = {
        "dashboard": lambda: dashboard(source, args.symbol),
        "ticks": lambda: source.latest_ticks(**limit_kwargs),
        "metrics": source.latest_metrics,
        "history": lambda: source.symbol_metrics(args.symbol, **limit_kwargs),
        "alerts": lambda: source.latest_anomalies(**limit_kwargs),
        "symbols": lambda: source.latest_metrics().select("row_no", "symbol"),
    }
    try:
        result = views[args.view]()
    except ValueError as exc:
        raise SystemExit(str(exc)) from None
    _output_result(
        result.orderBy(
            *(name for name in ("panel", "row_no") if name in result.columns)
        ),
        args,
    )


def _candles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert all bars of the landed vendor responses into a candle history."""
    CandleHistory(spark, args.table).load(
        read_responses(spark, args.responses, args.format)
    )


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table with the current revision of each of the store's windows."""
    _, metrics_log, _ = MarketStore.open(spark, args.store).serving_tables()
    rebuild.compact_metrics(metrics_log, args.table)


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table of the store's window totals, including late-arriving ticks."""
    store = MarketStore.open(spark, args.store)
    repaired_windows = recovery.repair_late_windows(
        recovery.write_latest_revisions(store, args.table), store.all_ticks()
    )
    print(f"Repaired {repaired_windows.count()} windows")


def _run_compact_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the tick log's older batch files into a few files per date."""
    log = MarketStore.open(spark, args.store).ticks
    housekeeping.compact_log(log, args.keep_from)
    _print_superseded(log)


def _run_expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll up expired ticks into one-minute metrics, then remove those ticks from the store."""
    log = MarketStore.open(spark, args.store).ticks
    housekeeping.expire_ticks(
        log, housekeeping.metrics_history(spark, args.table), args.before
    )
    _print_superseded(log)


def _run_recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair quarantined records that have an unambiguous fix, and add their ticks to the store."""
    store = MarketStore.open(spark, args.store)
    housekeeping.recover_quarantine(store)
    _print_superseded(store.rejected_records)


def _print_superseded(log: AppendLog) -> None:
    """Print one superseded path per line for a retention job to delete. Commands never delete earlier runs' files."""
    for path in log.superseded_paths():
        print(path)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a store from the topic's retained records, including late-arriving ticks."""
    records = open_topic(spark, args.topic, dict(args.topic_option)).read()
    rebuild.backfill_market_store(records, args.store, args.threshold)


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the store's distinct ticks by trading date."""
    ticks, _, _ = MarketStore.open(spark, args.store).serving_tables()
    rebuild.archive_ticks(ticks, args.archive, args.date)


def _run_republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Republish the store's ticks to a topic."""
    ticks, _, _ = MarketStore.open(spark, args.store).serving_tables()
    publish.republish_ticks(
        ticks, open_topic(spark, args.topic, dict(args.topic_option))
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.format(args.output_format).save(args.output)
    else:
        result.show(args.rows, truncate=False)


def _stream_settings(args: argparse.Namespace) -> StreamSettings:
    return StreamSettings(args.checkpoints, args.interval)


def _add_result_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; without one, its start is printed",
    )
    parser.add_argument(
        "--output-format", choices=["parquet", "json"], default="parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=200, help="the number of rows to print"
    )


def _add_response_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--responses", required=True, help="the landed vendor responses"
    )
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")


def _add_topic_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--topic", required=True, help=_TOPIC_HELP)
    parser.add_argument(
        "--topic-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Kafka connector option",
    )


def _add_stream_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--checkpoints",
        required=required,
        help="a shared folder for read positions and state",
    )
    parser.add_argument(
        "--interval",
        help='such as "10 seconds", to run until stopped; else the backlog is worked off',
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
