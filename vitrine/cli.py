"""Command-line jobs and reports for one installation of the shop's analytics."""

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.clock import SECOND
from vitrine.jobs import daily, raw_upkeep, serving
from vitrine.jobs.installation import Installation
from vitrine.operators.sliding import ALLOWED_LATENESS, SlidingWindows
from vitrine.plans import sketches
from vitrine.session import build_session
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.dataset import list_arrival_days, read_table
from vitrine.sources.logs import ParquetLogSource, TextLogSource, LogSource
from vitrine.sources.raw_files import RawFiles
from vitrine.streaming import cart_timers, carts, landing, orders, realtime
from vitrine.streaming.live_marts import CART_ALERTS, LIVE_MARTS, TRENDING, LiveMart
from vitrine.streaming.runner import StreamRun, await_queries

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 50

# Stream name -> the function that transforms topic messages into the rows to append.
APPEND_STREAMS = {
    "typed_events": realtime.typed_events,
    "revenue_per_minute": orders.revenue_per_minute,
}
CONVERSIONS_STREAM = "converted_additions"

# Stream name -> the functions that open its keyed table and start its query.
KEYED_STREAMS = {
    "session_alerts": (carts.session_alert_table, carts.start_session_alerts),
    "timer_alerts": (cart_timers.timer_alert_table, cart_timers.start_timer_alerts),
    "order_tracker": (orders.tracker_table, orders.start_order_tracker),
    "stalled_orders": (orders.stall_table, orders.start_stall_alerts),
}


def day(text: str) -> str:
    """Parse an ISO date and return it as yyyy-MM-dd."""
    return date.fromisoformat(text).isoformat()


def seconds(text: str) -> int:
    """A number of seconds, as milliseconds."""
    return round(float(text) * SECOND)


def windows(text: str) -> SlidingWindows:
    """Parse a sliding window spec, ``LENGTH/SLIDE`` in seconds."""
    length, slide = map(seconds, text.split("/"))
    return SlidingWindows(length, slide)


def offsets(text: str) -> dict[int, int]:
    """Parse a JSON object that maps partitions to offsets."""
    return {
        int(partition): int(offset)
        for partition, offset in dict(json.loads(text)).items()
    }


def setting(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` pair."""
    name, value = text.split("=", 1)
    return name, value


def query(text: str) -> Callable[..., DataFrame]:
    """Import a query function by its dotted path, relative to ``vitrine``."""
    module_name, _, function_name = f"vitrine.{text}".rpartition(".")
    try:
        return getattr(importlib.import_module(module_name), function_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


OPTIONS = {
    "--root": {
        "required": True,
        "help": "folder of the installation, on storage that all executors share",
    },
    "--topic": {"help": "kafka://HOST:PORT/NAME or a folder (default: ROOT/topic)"},
    "--topic-option": {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "option of the Kafka connector, like minPartitions=64 or kafka.acks=1; may be repeated",
    },
    "--raw": {"help": "folder of the raw day folders (default: ROOT/raw)"},
    "--warehouse": {"help": "folder of the warehouse tables (default: ROOT/warehouse)"},
    "--database": {
        "default": Warehouse.database,
        "help": "name of the warehouse in the catalog",
    },
    "--metastore": {
        "help": "URI of a Hive metastore (default: the session's own catalog)"
    },
    "--logs": {
        "required": True,
        "help": "folder of growing text logs, or collected lines in NAME.parquet",
    },
    "--pattern": {"default": TextLogSource.pattern, "help": "names of the text logs"},
    "--day": {
        "type": day,
        "nargs": "+",
        "dest": "days",
        "help": "arrival days (default: yesterday in UTC)",
    },
    "--once": {"action": "store_true", "help": "work off the backlog and end"},
    "--interval": {"type": seconds, "help": "seconds between micro-batches"},
    "--roll": {
        "type": seconds,
        "default": landing.ROLL_INTERVAL,
        "help": "seconds between new raw files",
    },
    "--lateness": {
        "type": seconds,
        "default": ALLOWED_LATENESS,
        "help": "seconds to wait for stragglers",
    },
    "--from-latest": {
        "action": "store_true",
        "help": "at the first start, skip what the topic already holds",
    },
    "--trend-windows": {
        "type": windows,
        "default": TRENDING.windows,
        "metavar": "LENGTH/SLIDE",
    },
    "--cart-windows": {
        "type": windows,
        "default": CART_ALERTS.windows,
        "metavar": "LENGTH/SLIDE",
    },
    "--start": {"type": offsets, "help": 'first offsets, like {"0": 120}'},
    "--end": {"type": offsets, "help": "last offsets"},
    "--file-mb": {
        "type": int,
        "default": raw_upkeep.TARGET_FILE_BYTES // 2**20,
        "help": "size of the merged files",
    },
    "--data": {
        "required": True,
        "help": "dataset folder with tables named NAME.parquet",
    },
    "--output": {
        "help": "new Parquet folder for the result (default: print its first rows)"
    },
    "--model-dir": {
        "help": "for models only: new folder in which to keep the model and its quality report"
    },
    "stream": {"choices": [*APPEND_STREAMS, CONVERSIONS_STREAM, *KEYED_STREAMS]},
    "user_id": {"help": "the user, spelt exactly"},
    "target": {"help": "new folder for the day folders"},
    "query": {
        "type": query,
        "help": "a query by its module, like plans.journeys.session_summary",
    },
}
LOCATION_OPTIONS = (
    "--root",
    "--topic",
    "--topic-option",
    "--raw",
    "--warehouse",
    "--database",
)
TRIGGER_OPTIONS = ("--once", "--interval")
WINDOW_OPTIONS = ("--lateness", "--trend-windows", "--cart-windows")


def _build_installation(spark: SparkSession, args: Arguments) -> Installation:
    locations = (args.root, args.topic, args.raw, args.warehouse, args.database)
    return Installation.under(spark, *locations, topic_options=dict(args.topic_option))


def _build_log_source(spark: SparkSession, args: Arguments) -> LogSource:
    is_parquet = args.logs.rstrip("/").endswith(".parquet")
    return (
        ParquetLogSource(spark, args.logs)
        if is_parquet
        else TextLogSource(spark, args.logs, args.pattern)
    )


def _resolve_days(args: Arguments) -> list[str]:
    return args.days or [daily.yesterday()]


def _resolve_trigger_interval(
    args: Arguments, default: int = realtime.PROGRESS_INTERVAL
) -> int | None:
    return None if args.once else args.interval or default


def _build_live_marts(args: Arguments) -> list[LiveMart]:
    return [
        replace(TRENDING, windows=args.trend_windows),
        replace(CART_ALERTS, windows=args.cart_windows),
    ]


def land_logs(spark: SparkSession, args: Arguments) -> None:
    """Ingest every log line into the topic and the raw files."""
    installation = _build_installation(spark, args)
    logs = _build_log_source(spark, args)
    publish_ms = _resolve_trigger_interval(args, landing.PUBLISH_INTERVAL)
    roll_ms = None if args.once else args.roll
    await_queries(
        *landing.start_landing(
            logs,
            installation.topic,
            installation.raw,
            installation.checkpoint("landing"),
            publish_ms,
            roll_ms,
        )
    )


def keep_live_marts(spark: SparkSession, args: Arguments) -> None:
    """Run the streaming queries that update the trending products and cart alerts."""
    installation = _build_installation(spark, args)
    installation.topic.create()
    checkpoint = installation.checkpoint("realtime")
    start_offsets = installation.topic.latest(checkpoint) if args.from_latest else None
    interval = _resolve_trigger_interval(
        args,
        (
            realtime.LIVE_TRIGGER_INTERVAL
            if args.from_latest
            else realtime.PROGRESS_INTERVAL
        ),
    )
    queries = realtime.start_realtime(
        installation.topic,
        installation.tables,
        checkpoint,
        args.lateness,
        interval,
        start_offsets,
        _build_live_marts(args),
    )
    await_queries(*queries)


def replay_offsets(spark: SparkSession, args: Arguments) -> None:
    """Replay a range of topic offsets into the trending products and cart alerts."""
    installation = _build_installation(spark, args)
    for mart in _build_live_marts(args):
        realtime.replay(
            installation.topic,
            mart,
            mart.table(spark, installation.tables),
            args.start,
            args.end,
        )


def backfill_live_marts(spark: SparkSession, args: Arguments) -> None:
    """Backfill the trending products and cart alerts from the whole topic, using stateless batch jobs."""
    installation = _build_installation(spark, args)
    for mart in _build_live_marts(args):
        mart.backfill(
            installation.topic.read(),
            mart.table(spark, installation.tables),
            args.lateness,
        )


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run one of the additional streams from the topic into its table."""
    installation = _build_installation(spark, args)
    messages = installation.topic.stream(args.start, args.end)
    path = f"{installation.tables}/{args.stream}"
    run = StreamRun(
        installation.checkpoint(args.stream), _resolve_trigger_interval(args)
    )
    if args.stream in APPEND_STREAMS:
        await_queries(run.append(APPEND_STREAMS[args.stream](messages), path))
    elif args.stream == CONVERSIONS_STREAM:
        await_queries(*carts.start_conversions(messages, path, run))
    else:
        open_table, start_query = KEYED_STREAMS[args.stream]
        await_queries(start_query(messages, open_table(spark, path), run))


def enrich_additions(spark: SparkSession, args: Arguments) -> None:
    """Stream cart additions into a table, enriched with the dataset's products and shoppers."""
    installation = _build_installation(spark, args)
    stream_name = "enriched_additions"
    products, shoppers = (
        read_table(spark, args.data, table) for table in ("products", "shoppers")
    )
    run = StreamRun(
        installation.checkpoint(stream_name), _resolve_trigger_interval(args)
    )
    await_queries(
        carts.start_enrichment(
            installation.topic.stream(),
            products,
            shoppers,
            f"{installation.tables}/{stream_name}",
            run,
        )
    )


def load_days(spark: SparkSession, args: Arguments) -> None:
    """Load the raw files for the given days into the five warehouse tables."""
    installation = _build_installation(spark, args)
    days = _resolve_days(args)
    daily.run_daily(installation.raw, installation.warehouse, days).orderBy("dt").show(
        len(days)
    )
    daily.show_marts(installation.warehouse, days)


def reload_changed(spark: SparkSession, args: Arguments) -> None:
    """Load every day that is new or has had a raw file finalized since its last load."""
    installation = _build_installation(spark, args)
    print(
        "loaded:",
        ", ".join(daily.load_changed_days(installation.raw, installation.warehouse))
        or "nothing",
    )


def follow_up_days(spark: SparkSession, args: Arguments) -> None:
    """Propagate loaded days to the order table, the event-day table and the visitor sketches."""
    _build_installation(spark, args).follow_up(_resolve_days(args))


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Quarantine the raw lines that the daily job discards, with the rejection reason."""
    installation = _build_installation(spark, args)
    days = _resolve_days(args)
    raw_upkeep.quarantine_days(
        installation.raw.numbered_lines(days), installation.warehouse, days
    )
    installation.warehouse.read(raw_upkeep.QUARANTINE_TABLE, days).groupBy(
        "reason"
    ).count().show()


def compact_raw(spark: SparkSession, args: Arguments) -> None:
    """Compact the raw files for the given days into a few large files under ROOT/compacted, which later loads read."""
    raw = _build_installation(spark, args).raw
    raw_upkeep.compact_lines(
        raw.lines(_resolve_days(args)),
        RawFiles(spark, raw.compacted_path),
        args.file_mb * 2**20,
    ).show()


def compact_tables(spark: SparkSession, args: Arguments) -> None:
    """Compact the keyed tables and print the unused directories that can then be expired."""
    installation = _build_installation(spark, args)
    tables = [
        *(mart.table(spark, installation.tables) for mart in LIVE_MARTS),
        *(
            open_table(spark, f"{installation.tables}/{name}")
            for name, (open_table, _) in KEYED_STREAMS.items()
        ),
        installation.orders,
    ]
    for table in tables:
        table.compact()
        for unused_dir in table.unused_folders():
            print(unused_dir)


def show_alerts(spark: SparkSession, args: Arguments) -> None:
    """Print all cart alerts for one user as JSON lines."""
    alerts = serving.user_alerts(
        CART_ALERTS.table(spark, _build_installation(spark, args).tables), args.user_id
    )
    for alert in alerts.orderBy("rowkey").toLocalIterator():
        print(json.dumps(alert.asDict(), ensure_ascii=False))


def show_visitors(spark: SparkSession, args: Arguments) -> None:
    """Print the estimated distinct viewers across the given days, from the sketches stored by follow-up."""
    estimates = sketches.estimate_visitors(
        _build_installation(spark, args).warehouse, _resolve_days(args)
    )
    estimates.filter("dt IS NULL").drop("dt").orderBy("views", ascending=False).show(
        MAX_DISPLAY_ROWS, truncate=40
    )


def export_history(spark: SparkSession, args: Arguments) -> None:
    """Export a dataset's event history as raw JSON lines, partitioned by day."""
    history = read_table(spark, args.data, "shop_events")
    raw_upkeep.export_events(
        history, RawFiles(spark, args.target), list_arrival_days(history)
    )


def check_layers(spark: SparkSession, args: Arguments) -> None:
    """Print a sample and the row count of every layer."""
    installation = _build_installation(spark, args)
    installation.set_up()
    installation.show()
    installation.layer_counts(_build_log_source(spark, args)).show(truncate=False)


def catch_up(spark: SparkSession, args: Arguments) -> None:
    """Run the landing, streaming and daily jobs once, then check every layer."""
    _build_installation(spark, args).catch_up(_build_log_source(spark, args))
    check_layers(spark, args)


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run an analysis or a model on a dataset directory."""
    options = {"model_dir": args.model_dir} if args.model_dir else {}
    result = args.query(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], Sequence[str]]] = {
    "land": (
        land_logs,
        [*LOCATION_OPTIONS, "--logs", "--pattern", *TRIGGER_OPTIONS, "--roll"],
    ),
    "realtime": (
        keep_live_marts,
        [*LOCATION_OPTIONS, *TRIGGER_OPTIONS, *WINDOW_OPTIONS, "--from-latest"],
    ),
    "daily": (load_days, [*LOCATION_OPTIONS, "--day"]),
    "reload": (reload_changed, LOCATION_OPTIONS),
    "catch-up": (catch_up, [*LOCATION_OPTIONS, "--logs", "--pattern"]),
    "check": (check_layers, [*LOCATION_OPTIONS, "--logs", "--pattern"]),
    "alerts": (show_alerts, ["user_id", *LOCATION_OPTIONS]),
    "replay": (
        replay_offsets,
        [*LOCATION_OPTIONS, "--start", "--end", "--trend-windows", "--cart-windows"],
    ),
    "backfill": (backfill_live_marts, [*LOCATION_OPTIONS, *WINDOW_OPTIONS]),
    "stream": (
        run_stream,
        ["stream", *LOCATION_OPTIONS, *TRIGGER_OPTIONS, "--start", "--end"],
    ),
    "enrich": (enrich_additions, [*LOCATION_OPTIONS, *TRIGGER_OPTIONS, "--data"]),
    "follow-up": (follow_up_days, [*LOCATION_OPTIONS, "--day"]),
    "quarantine": (quarantine, [*LOCATION_OPTIONS, "--day"]),
    "compact-raw": (compact_raw, [*LOCATION_OPTIONS, "--day", "--file-mb"]),
    "compact-tables": (compact_tables, LOCATION_OPTIONS),
    "visitors": (show_visitors, [*LOCATION_OPTIONS, "--day"]),
    "export": (export_history, ["target", "--data"]),
    "query": (run_query, ["query", "--data", "--output", "--model-dir"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in (*options, "--metastore"):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, building one if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vitrine").setLevel(logging.INFO)
    args.handler(
        spark or build_session(f"vitrine {args.command}", args.metastore), args
    )
