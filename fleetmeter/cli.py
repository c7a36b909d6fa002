"""Usage tables and dashboards for fleets of serverless clusters."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.times import DAY, MINUTE, TimeRange
from fleetmeter.jobs import exchange, maintain, retention
from fleetmeter.jobs.backfill import backfill_all_clusters, backfill_gaps
from fleetmeter.jobs.collect import collect_all_clusters
from fleetmeter.jobs.ingest import SampleStore, ingest_samples
from fleetmeter.models.anomalies import train_anomaly_profiles
from fleetmeter.models.forecast import train_forecast
from fleetmeter.models.power import train_power_model
from fleetmeter.models.workloads import train_workload_classes
from fleetmeter.operators.grid import Grid
from fleetmeter.plans import long_range, reports
from fleetmeter.plans.dashboard import (
    DEFAULT_RANGE_SECONDS,
    View,
    memory_episodes,
    refresh,
    refresh_functions,
)
from fleetmeter.queries.catalog import QUERIES
from fleetmeter.schemas import FUNCTIONS, INFRASTRUCTURE, UsageLayout
from fleetmeter.session import build_session
from fleetmeter.sinks.tables import DatedTable
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sinks.warehouse import Warehouse
from fleetmeter.sources.line_protocol import read_dump
from fleetmeter.sources.responses import POLL_PERIOD_SECONDS, POLL_WINDOW_SECONDS
from fleetmeter.sources.tables import Landing, Registry, read_table
from fleetmeter.streaming.backlog import Backlog
from fleetmeter.streaming.clock import advance_clock, list_late_rows_tables
from fleetmeter.streaming.collection import open_response_archive
from fleetmeter.streaming.feeds import FEEDS, SELF_COMPACTING_FEEDS
from fleetmeter.streaming.forwarding import (
    CYCLE_ORDER_COLUMNS,
    POLL_ORDER_COLUMNS,
    Export,
    start_cycle_export,
    start_poll_forwarding,
    get_write_journals,
)
from fleetmeter.streaming.replay import replay
from fleetmeter.streaming.runtime import (
    MAX_OUT_OF_ORDER_SECONDS,
    RETENTION_SECONDS,
    StreamOptions,
    request_stop,
    run_until_stopped,
)


def collect(spark: SparkSession, args: Namespace) -> None:
    """Merge the landed poll responses of all platforms into the usage tables."""
    collect_all_clusters(
        spark, args.input, Warehouse.under(spark, args.warehouse), _get_time_range(args)
    )


def start(spark: SparkSession, args: Namespace) -> None:
    """Run a stream over incoming files until stopped. The default feed updates the usage tables from polls."""
    feed = FEEDS[args.feed]
    landing = Landing(spark, args.input, files_per_batch=args.files_per_batch)
    options = StreamOptions(
        args.checkpoint,
        _get_trigger_interval(args),
        args.horizon,
        args.disorder,
        args.keep_polls * DAY,
    )
    run_until_stopped(
        spark,
        args.checkpoint,
        lambda: feed.start(landing, feed.output(spark, args.warehouse), options),
    )


def stop(spark: SparkSession, args: Namespace) -> None:
    """Stop the stream that was started with this checkpoint."""
    request_stop(spark, args.checkpoint)


def heartbeat(spark: SparkSession, args: Namespace) -> None:
    """Advance the event time of an idle stream so that it can finalize its open one-minute windows."""
    advance_clock(spark, StreamOptions(args.checkpoint), args.until)


def register(spark: SparkSession, args: Namespace) -> None:
    """Replace the cluster registry as of a given time (default: now). Running streams pick it up without a restart."""
    Registry(spark, args.input).publish(
        spark.read.parquet(args.configs), args.start or datetime.now(UTC)
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Replay stored tables through a stream into a new warehouse directory."""
    replay(spark, args.input, FEEDS[args.feed], args.warehouse)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Compute the usage tables for a time range from raw telemetry."""
    backfill_all_clusters(
        spark, args.input, Warehouse.under(spark, args.warehouse), _build_grid(args)
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill polling gaps from raw telemetry without overwriting collected points."""
    backfill_gaps(
        spark, args.input, Warehouse.under(spark, args.warehouse), _build_grid(args)
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Apply the agents' historical write logs to the usage tables."""
    warehouse = Warehouse.under(spark, args.warehouse)
    maintain.apply_write_log(
        read_table(spark, args.input, "function_writes"), warehouse.functions
    )
    maintain.apply_write_log(
        read_table(spark, args.input, "system_writes"), warehouse.infrastructure
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load raw scrapes into a clean sample table."""
    scrapes_df = read_table(spark, args.input, "metric_samples")
    ingest_samples(
        scrapes_df, SampleStore(spark, args.output), args.first_day, args.last_day
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact completed date partitions of the usage tables to reduce the file count and avoid merge-on-read."""
    if args.into:
        target = Warehouse.under(spark, args.into)
        for table, target_table in zip(
            _get_usage_tables(spark, args), (target.functions, target.infrastructure)
        ):
            table.compact_into(target_table, _get_time_range(args))
    else:
        for table in _get_usage_tables(spark, args):
            table.compact(_get_time_range(args))


def expire(spark: SparkSession, args: Namespace) -> None:
    """Remove points older than the retention period from the usage tables, keeping their hourly rollups."""
    retention.expire_points(
        _get_usage_tables(spark, args), args.keep_days * DAY, now=datetime.now(UTC)
    )


def leftovers(spark: SparkSession, args: Namespace) -> None:
    """Print the obsolete directories left by earlier runs, in a safe deletion order."""
    warehouse = Warehouse.under(spark, args.warehouse)
    stores = [warehouse.functions, warehouse.infrastructure, warehouse.quarantine]
    stores += [feed.output(spark, args.warehouse) for feed in SELF_COMPACTING_FEEDS]
    stores += [
        Export(spark, path, CYCLE_ORDER_COLUMNS, _get_layouts(args))
        for path in args.export or ()
    ]
    for checkpoint in args.stream or ():
        journals = (
            journal.retired
            for journal in get_write_journals(spark, checkpoint).values()
        )
        stores += [
            open_response_archive(spark, checkpoint),
            *journals,
            *list_late_rows_tables(spark, checkpoint),
        ]
        stores.append(Backlog(spark, checkpoint))
    for store in stores:
        for path in store.leftovers():
            print(path)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Write both usage tables as plain Parquet with one row per point, for downstream consumers."""
    for table in _get_usage_tables(spark, args):
        maintain.publish_points(
            table,
            f"{args.output}/{table.layout.measurement}",
            args.first_day,
            args.last_day,
        )


def rollup(spark: SparkSession, args: Namespace) -> None:
    """Downsample both usage tables to hourly statistics."""
    for table in _get_usage_tables(spark, args):
        maintain.roll_up_table(
            table, _hourly(table, args.output), _get_time_range(args)
        )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export both usage tables as line protocol."""
    usage_dfs = (
        table.read(_get_time_range(args)) for table in _get_usage_tables(spark, args)
    )
    exchange.export_line_protocol(dict(zip(_get_layouts(args), usage_dfs)), args.output)


def forward(spark: SparkSession, args: Namespace) -> None:
    """Stream agent writes, or the rows of every poll, to a line-protocol export as files arrive."""
    cycle_export = partial(start_cycle_export, cycle_seconds=args.cycle)
    job, order_cols = (
        (start_poll_forwarding, POLL_ORDER_COLUMNS)
        if args.polls
        else (cycle_export, CYCLE_ORDER_COLUMNS)
    )
    landing = Landing(spark, args.input, files_per_batch=args.files_per_batch)
    target = Export(spark, args.output, order_cols, _get_layouts(args))
    options = StreamOptions(
        args.checkpoint,
        _get_trigger_interval(args),
        retention_seconds=args.keep_polls * DAY,
    )
    run_until_stopped(spark, args.checkpoint, lambda: job(landing, target, options))


def restore(spark: SparkSession, args: Namespace) -> None:
    """Load a line-protocol dump from a time-series database into the usage tables, quarantining malformed lines."""
    tables = [
        UsageTable(spark, table.path, layout)
        for table, layout in zip(_get_usage_tables(spark, args), _get_layouts(args))
    ]
    exchange.import_line_protocol(
        read_dump(spark, args.dump), tables, f"{args.warehouse}/rejected_lines"
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute all panels of a dashboard. Defaults to the infrastructure dashboard over the last hour of data."""
    warehouse = Warehouse.under(spark, args.warehouse)
    table, refresh_fn = (
        (warehouse.functions, refresh_functions)
        if args.function
        else (warehouse.infrastructure, refresh)
    )
    end = args.end or table.newest_time()
    time_range = (
        TimeRange(args.start, end)
        if args.start
        else TimeRange.trailing(end, DEFAULT_RANGE_SECONDS)
    )
    view = View(
        time_range,
        args.bucket or long_range.choose_bucket_width(time_range),
        _get_tag_filters(args),
    )
    _save_or_show(refresh_fn(table.read(time_range), view), args)


def history(spark: SparkSession, args: Namespace) -> None:
    """Compute the dashboard over a long time range (default: the last week) from the hourly rollups."""
    tables = _get_usage_tables(spark, args)
    field_sets = (long_range.FUNCTION_FIELDS, long_range.INFRASTRUCTURE_FIELDS)
    end = args.end or max(table.newest_time() for table in tables)
    time_range = (
        TimeRange(args.start, end) if args.start else TimeRange.trailing(end, 7 * DAY)
    )
    sources = [
        long_range.History(fields, table.read, _hourly(table, args.hourly).read)
        for table, fields in zip(tables, field_sets)
    ]
    _save_or_show(
        long_range.long_range_panels(
            sources, time_range, args.budget, _get_tag_filters(args)
        ),
        args,
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Compute a report from the usage tables."""
    report_fn, *table_names = _REPORTS[args.report]
    _save_or_show(report_fn(*_read_points(spark, args, table_names)), args)


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on the usage tables, save it and apply it to their points."""
    train_fn, *table_names = _MODELS[args.model]
    _save_or_show(train_fn(*_read_points(spark, args, table_names), args.output), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query from the catalog."""
    _save_or_show(QUERIES[args.name](spark, args.input), args)


# Map each report or model name to its function and the warehouse tables it reads.
_REPORTS = {
    "error-rates": (reports.error_rates, "functions"),
    "cpu-sizing": (reports.cpu_rightsizing, "functions"),
    "energy": (reports.energy_per_invocation, "functions"),
    "cold-starts": (reports.cold_start_impact, "functions"),
    "latency-under-load": (reports.latency_under_load, "functions", "infrastructure"),
    "power-lines": (reports.power_lines, "infrastructure"),
    "memory-episodes": (memory_episodes, "infrastructure"),
}
_MODELS = {
    "workloads": (train_workload_classes, "functions"),
    "power": (train_power_model, "infrastructure"),
    "forecast": (train_forecast, "functions"),
    "anomalies": (train_anomaly_profiles, "functions", "infrastructure"),
}
_ARGUMENTS = {
    "report": {"choices": list(_REPORTS)},
    "model": {"choices": list(_MODELS)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--input": {"required": True, "help": "folder of the input tables"},
    "--warehouse": {
        "required": True,
        "help": "folder of the usage tables and the quarantine",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--save": {
        "help": "new folder for the whole result as Parquet; without it the first rows are printed"
    },
    "--checkpoint": {
        "required": True,
        "help": "the stream's own folder on shared storage",
    },
    "--feed": {
        "choices": list(FEEDS),
        "default": "polls",
        "help": "which stream to run",
    },
    "--period": {
        "type": float,
        "help": "seconds between batches; by default 30, and 10 for the dashboard",
    },
    "--disorder": {
        "type": int,
        "default": MAX_OUT_OF_ORDER_SECONDS,
        "help": "seconds by which files may land out of order",
    },
    "--step": {"type": float, "default": MINUTE, "help": "seconds between points"},
    "--range": {
        "type": float,
        "default": MINUTE,
        "help": "seconds over which rates are taken",
    },
    "--cycle": {
        "type": float,
        "default": POLL_PERIOD_SECONDS,
        "help": "seconds of arrivals per exported cycle",
    },
    "--polls": {
        "action": "store_true",
        "help": "send the rows of landed polls instead of the agents' writes",
    },
    "--keep-polls": {
        "type": float,
        "default": RETENTION_SECONDS / DAY,
        "help": "days that a response may be late",
    },
    "--keep-days": {
        "type": float,
        "required": True,
        "help": "days for which points stay",
    },
    "--stream": {
        "action": "append",
        "help": "checkpoint of a stream to look at too; may be repeated",
    },
    "--export": {
        "action": "append",
        "help": "folder of a forwarded export to look at too; may be repeated",
    },
    "--configs": {
        "required": True,
        "help": "Parquet table of all clusters, with the columns of cluster_configs",
    },
    "--dump": {
        "required": True,
        "help": "line-protocol text files, with times in milliseconds",
    },
    "--hourly": {"required": True, "help": "folder that rollup wrote to"},
    "--budget": {
        "type": int,
        "default": long_range.MAX_BUCKETS,
        "help": "how many buckets a series should have",
    },
    "--into": {
        "help": "another warehouse that gets a copy without the superseded values instead"
    },
    "--functions-measurement": {
        "default": FUNCTIONS.measurement,
        "help": "the functions table's name in the store",
    },
    "--infra-measurement": {
        "default": INFRASTRUCTURE.measurement,
        "help": "likewise for the infrastructure table",
    },
    "--horizon": {
        "type": float,
        "default": POLL_WINDOW_SECONDS,
        "help": "seconds that raw telemetry may be late",
    },
    "--files-per-batch": {
        "type": int,
        "help": "files of each table that one batch takes; the rest wait",
    },
    "--once": {"action": "store_true", "help": "handle what has landed, then end"},
    "--start": {
        "type": datetime.fromisoformat,
        "help": "first time included, ISO 8601; UTC unless it names a zone",
    },
    "--end": {"type": datetime.fromisoformat, "help": "last time included"},
    "--until": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "time up to which all input has been read",
    },
    "--first-day": {"type": date.fromisoformat, "help": "first UTC date to rebuild"},
    "--last-day": {"type": date.fromisoformat, "help": "last UTC date to rebuild"},
    "--bucket": {
        "type": float,
        "help": "bucket width in seconds; by default it follows from the range",
    },
    "--cluster": {
        "action": "append",
        "help": "pattern for whole cluster names; may be repeated",
    },
    "--function": {
        "action": "append",
        "help": "likewise for function names; selects the functions dashboard",
    },
}
_STREAM_OPTIONS = (
    "--checkpoint",
    "--period",
    "--keep-polls",
    "--files-per-batch",
    "--once",
)
_MEASUREMENTS = ("--functions-measurement", "--infra-measurement")
_COMMANDS = {
    collect: ("--input", "--warehouse", "--start", "--end"),
    start: (
        "--input",
        "--warehouse",
        "--feed",
        "--horizon",
        "--disorder",
        *_STREAM_OPTIONS,
    ),
    stop: ("--checkpoint",),
    heartbeat: ("--checkpoint", "--until"),
    register: ("--input", "--configs", "--start"),
    rebuild: ("--input", "--warehouse", "--feed"),
    backfill: ("--input", "--warehouse", "--start", "--end", "--step", "--range"),
    repair: ("--input", "--warehouse", "--start", "--end", "--step", "--range"),
    load: ("--input", "--warehouse"),
    ingest: ("--input", "--output", "--first-day", "--last-day"),
    compact: ("--warehouse", "--into", "--start", "--end"),
    expire: ("--warehouse", "--keep-days"),
    leftovers: ("--warehouse", "--stream", "--export", *_MEASUREMENTS),
    publish: ("--warehouse", "--output", "--first-day", "--last-day"),
    rollup: ("--warehouse", "--output", "--start", "--end"),
    export: ("--warehouse", "--output", "--start", "--end", *_MEASUREMENTS),
    forward: (
        "--input",
        "--output",
        "--polls",
        "--cycle",
        *_STREAM_OPTIONS,
        *_MEASUREMENTS,
    ),
    restore: ("--dump", "--warehouse", *_MEASUREMENTS),
    dashboard: (
        "--warehouse",
        "--start",
        "--end",
        "--bucket",
        "--cluster",
        "--function",
        "--save",
    ),
    history: (
        "--warehouse",
        "--hourly",
        "--start",
        "--end",
        "--budget",
        "--cluster",
        "--function",
        "--save",
    ),
    report: ("report", "--warehouse", "--start", "--end", "--save"),
    train: ("model", "--warehouse", "--output", "--start", "--end", "--save"),
    query: ("name", "--input", "--save"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command line. Call ``args.run(spark, args)`` on the result to execute the selected command."""
    parser = ArgumentParser(prog="fleetmeter", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    if args.run in (start, forward) and args.period is None:
        args.period = (
            FEEDS[args.feed].period_seconds if args.run is start else args.cycle
        )
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetmeter").setLevel(logging.INFO)
    with build_session() as spark:
        args.run(spark, args)


def _get_time_range(args: Namespace) -> TimeRange:
    return TimeRange(args.start, args.end)


def _get_trigger_interval(args: Namespace) -> float | None:
    return None if args.once else args.period


def _build_grid(args: Namespace) -> Grid:
    return Grid(args.step, args.range, span=_get_time_range(args))


def _get_tag_filters(args: Namespace) -> dict[str, list[str]]:
    patterns_by_tag = {"cluster_name": args.cluster, "function_name": args.function}
    return {tag: patterns for tag, patterns in patterns_by_tag.items() if patterns}


def _get_layouts(args: Namespace) -> list[UsageLayout]:
    return [
        FUNCTIONS.named(args.functions_measurement),
        INFRASTRUCTURE.named(args.infra_measurement),
    ]


def _get_usage_tables(spark: SparkSession, args: Namespace) -> list[UsageTable]:
    warehouse = Warehouse.under(spark, args.warehouse)
    return [warehouse.functions, warehouse.infrastructure]


def _hourly(table: UsageTable, base_path: str) -> DatedTable:
    return maintain.get_hourly_table(
        table.spark, f"{base_path}/{table.layout.measurement}", table.layout
    )


def _read_points(
    spark: SparkSession, args: Namespace, table_names: Sequence[str]
) -> list[DataFrame]:
    warehouse = Warehouse.under(spark, args.warehouse)
    return [
        getattr(warehouse, table_name).read(_get_time_range(args))
        for table_name in table_names
    ]


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=False)
