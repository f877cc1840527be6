"""The command line: one subcommand per job. The exit code is 0 on success and 1 on failure."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coinassay import schemas
from coinassay.functions.tiers import TIERS
from coinassay.functions.times import utc_now
from coinassay.jobs import (
    audit,
    backfill,
    classify,
    compact,
    dashboard,
    ingest,
    refresh,
)
from coinassay.jobs.drilldown import DrilldownRequest, drill_down
from coinassay.jobs.publish import publish_database
from coinassay.operators.classify import build_regulated_df
from coinassay.plans.directory import named_queries
from coinassay.session import build_session
from coinassay.sources import catalog, landing
from coinassay.sources.store import Store
from coinassay.sources.tables import Tables
from coinassay.streaming import analytics, dedup, feed, stablecoins
from coinassay.streaming.ingest import start_ingest
from coinassay.streaming.sinks import StreamRunner, list_superseded_output

logger = logging.getLogger(__name__)

_SHOW_NUM_ROWS = 30
_SHOW_TRUNCATE_WIDTH = 40
_FEED_STREAMS = {
    "hourly-quotes": dedup.start_hourly_dedup,
    "quality": feed.start_feed_quality,
    "sessions": feed.start_listing_sessions,
}
_TIER_NAMES = dict(zip("1S234", (tier.display for tier in TIERS)))
_ARGUMENTS = {
    "store": {"help": "the store's folder"},
    "payloads": {"help": "a folder of raw responses"},
    "records": {"help": "a folder of unpacked records"},
    "tables": {"help": "a store, or a folder that holds each table as <name>.parquet"},
    "statement": {"help": "a Spark SQL statement"},
    "out": {"help": "the folder to write to"},
    "checkpoint": {"help": "a shared folder for the stream's progress"},
    "--out": {
        "help": "write the result to this new folder instead of showing its first rows"
    },
    "--export": {"help": "a folder of existing tables to continue; it is only read"},
    "--files": {
        "action": "store_true",
        "help": "read .response files instead of Parquet rows",
    },
    "--batches": {"type": int, "default": 1, "help": "how many batches to load it in"},
    "--regulated": {
        "help": "a table of regulated ids to use instead of the built-in list"
    },
    "--report": {"help": "also write a verification report to this folder"},
    "--database": {
        "default": "coinassay",
        "help": "the database to register the tables in",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the clock, in UTC; by default now",
    },
    "--pattern": {
        "help": "only coins whose name or symbol matches this regular expression"
    },
    "--tier": {"choices": list(_TIER_NAMES), "help": "only the coins of this tier"},
    "--coin": {"help": "only the coin with this id"},
    "--again": {
        "action": "store_true",
        "help": "also take, and log again, runs that are logged",
    },
    "--outputs": {
        "nargs": "+",
        "default": [],
        "help": "folders of stream tables and releases",
    },
    "--keep": {
        "type": int,
        "default": 2,
        "help": "how many versions of each table to keep",
    },
    "--every": {"help": "keep running at this interval, such as '1 hour'"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        return options.run(spark, options) or 0
    except Exception:
        logger.exception("The %s job failed.", options.command)
        return 1


def _init(spark: SparkSession, options: Namespace) -> None:
    """Create a store, empty or as the continuation of exported tables."""
    if options.export:
        Store.from_export(Tables(spark, options.export), options.store)
    store = Store(spark, options.store)
    store.create_missing_tables()
    store.snapshot_table.note_seed_end()


def _bootstrap(spark: SparkSession, options: Namespace) -> None:
    """Build a whole store from archived responses."""
    inputs = _read_payloads(spark, options), _load_regulated_coins(spark, options)
    _show_datasets(
        {
            "runs": refresh.bootstrap(
                Store(spark, options.store), *inputs, options.as_of
            ).runs
        }
    )


def _ingest(spark: SparkSession, options: Namespace) -> int:
    """Load the raw responses of runs that are not logged yet. Fails if one has none to use."""
    ingest_fn = ingest.ingest if options.again else ingest.ingest_new_runs
    report = ingest_fn(_open_store(spark, options), _read_payloads(spark, options))
    _show_datasets({"runs": report.runs})
    return 0 if report.succeeded else 1


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Load the kept responses of runs that were logged as failed."""
    store = _open_store(spark, options)
    _show_datasets(
        {"replays": ingest.replay_failed_runs(store, _read_payloads(spark, options))}
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load a backlog of unpacked records. After a stop, run it again to resume."""
    backfill.backfill_in_batches(
        _open_store(spark, options), _read_records(spark, options), options.batches
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Load unpacked records, refresh the labels and score every coin."""
    inputs = _read_records(spark, options), _load_regulated_coins(spark, options)
    _write_or_show(
        refresh.load_and_score(_open_store(spark, options), *inputs, options.as_of),
        options.out,
    )


def _stats(spark: SparkSession, options: Namespace) -> None:
    """Count unpacked records into the store's summary of each coin's history."""
    stats_df = refresh.update_coin_stats(
        _open_store(spark, options), _read_records(spark, options)
    )
    _write_or_show(stats_df, options.out)


def _classify(spark: SparkSession, options: Namespace) -> None:
    """Refresh the labels from the regulated list and from price stability."""
    result = classify.classify(
        _open_store(spark, options),
        _load_regulated_coins(spark, options),
        options.as_of,
    )
    if options.report:
        _show_datasets(classify.write_classification_report(result, options.report))


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Write a release of all dashboard datasets."""
    release = dashboard.refresh_dashboard(
        _open_store(spark, options), options.out, options.as_of
    )
    release["headline"].show(vertical=True, truncate=False)


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Write and show the store's inventory and the screens of its latest hour."""
    _show_datasets(audit.audit_store(_open_store(spark, options), options.out))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the snapshot files of the days that gained rows. The first time, import the export."""
    logger.info("Rewrote %d days.", len(compact.compact(_open_store(spark, options))))


def _superseded(spark: SparkSession, options: Namespace) -> None:
    """Print the folders of old versions and merged loads that can go. It removes nothing itself."""
    paths = _open_store(spark, options).superseded_versions(options.keep)
    for folder in (*options.outputs, *map(analytics.summary_folder, options.outputs)):
        paths += list_superseded_output(spark, folder, options.keep)
    for path in paths:
        print(path)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement on the store's tables and the view v_coin_analytics."""
    publish_database(_open_store(spark, options), options.database, options.as_of)
    spark.catalog.dropTempView(catalog.ANALYTICS_VIEW)
    spark.catalog.setCurrentDatabase(options.database)
    _write_or_show(spark.sql(options.statement), options.out)


def _find(spark: SparkSession, options: Namespace) -> None:
    """Find coins by pattern, tier or id, and show each one's flags and last week."""
    request = DrilldownRequest(**_get_coin_filters(options), as_of=options.as_of)
    result_df = drill_down(_open_store(spark, options), request)
    _write_or_show(result_df.orderBy("coin_id", "position"), options.out)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a store or on a folder of exported tables."""
    query = named_queries()[options.name]
    kwargs = _get_coin_filters(options)
    parameters = inspect.signature(query).parameters
    if "pattern" in kwargs and "patterns" in parameters:
        kwargs["patterns"] = [kwargs.pop("pattern")]
    if unsupported_filters := kwargs.keys() - parameters.keys():
        raise ValueError(
            f"{options.name} cannot select by {', '.join(sorted(unsupported_filters))}."
        )
    if "as_of" in parameters:
        kwargs["as_of"] = options.as_of or utc_now()
    _write_or_show(query(spark, options.tables, **kwargs), options.out)


def _stream_ingest(spark: SparkSession, options: Namespace) -> None:
    """Load raw responses as they land."""
    if options.files:
        payloads = landing.read_response_files(spark, options.payloads, streaming=True)
    else:
        payloads = landing.read_landing_stream(
            spark, options.payloads, schemas.FEED_PAYLOADS
        )
    store_path = _open_store(spark, options).root.path
    start_ingest(payloads, store_path, _build_stream_run(options)).awaitTermination()


def _watch_store(spark: SparkSession, options: Namespace) -> None:
    """Keep the analytics or the stablecoin verdicts current as the store gains snapshots."""
    store = _open_store(spark, options)
    runner = _build_stream_run(options)
    snapshots = store.snapshot_table.stream(runner.checkpoint)
    if options.table == "analytics":
        analytics.start_analytics(
            snapshots, store, options.out, runner
        ).awaitTermination()
    else:
        stablecoins.start_stablecoin_watch(
            snapshots, options.out, runner
        ).awaitTermination()


def _watch_feed(spark: SparkSession, options: Namespace) -> None:
    """Keep a table about the live feed current as unpacked records land."""
    records = landing.read_landing_stream(spark, options.records, schemas.FEED_RECORDS)
    _FEED_STREAMS[options.table](
        records, options.out, _build_stream_run(options)
    ).awaitTermination()


def _watch_pegs(spark: SparkSession, options: Namespace) -> None:
    """Keep a table of alerts on the store's stablecoins current as unpacked records land."""
    records = landing.read_landing_stream(spark, options.records, schemas.FEED_RECORDS)
    labels = _open_store(spark, options).labels()
    runner = _build_stream_run(options)
    stablecoins.start_depeg_alerts(
        records, labels, options.out, runner
    ).awaitTermination()


def _open_store(spark: SparkSession, options: Namespace) -> Store:
    return Store.existing(spark, options.store)


def _read_payloads(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.files:
        return landing.read_response_files(spark, options.payloads)
    return spark.read.schema(schemas.FEED_PAYLOADS).parquet(options.payloads)


def _read_records(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(schemas.FEED_RECORDS).parquet(options.records)


def _load_regulated_coins(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.regulated:
        return spark.read.schema(schemas.REGULATED_COINS).parquet(options.regulated)
    return build_regulated_df(spark)


def _get_coin_filters(options: Namespace) -> dict[str, str]:
    tier = _TIER_NAMES.get(options.tier)
    filters = {
        "pattern": options.pattern,
        "tier_display": tier,
        "coin_id": options.coin,
    }
    return {name: value for name, value in filters.items() if value is not None}


def _build_stream_run(options: Namespace) -> StreamRunner:
    return StreamRunner(options.checkpoint, options.every)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_SHOW_NUM_ROWS, _SHOW_TRUNCATE_WIDTH)


def _show_datasets(datasets: Mapping[str, DataFrame]) -> None:
    for name, df in datasets.items():
        print(name)
        df.show(_SHOW_NUM_ROWS, _SHOW_TRUNCATE_WIDTH)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="coinassay", description=__doc__)
    parser.add_argument("--master", help="a Spark master, such as local[8]")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        command: str, handler: Callable, *arg_names: str, **choices: Sequence[str]
    ) -> None:
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name, allowed in choices.items():
            subparser.add_argument(
                name, choices=allowed, metavar=name, help=", ".join(allowed)
            )
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])

    stream_args = ("out", "checkpoint", "--every")
    query_args = ("--pattern", "--tier", "--coin", "--as-of", "--out")
    add_command("init", _init, "store", "--export")
    add_command(
        "bootstrap",
        _bootstrap,
        "store",
        "payloads",
        "--files",
        "--regulated",
        "--as-of",
    )
    add_command("ingest", _ingest, "store", "payloads", "--files", "--again")
    add_command("replay", _replay, "store", "payloads", "--files")
    add_command("backfill", _backfill, "store", "records", "--batches")
    add_command(
        "refresh", _refresh, "store", "records", "--regulated", "--as-of", "--out"
    )
    add_command("stats", _stats, "store", "records", "--out")
    add_command("classify", _classify, "store", "--regulated", "--report", "--as-of")
    add_command("dashboard", _dashboard, "store", "out", "--as-of")
    add_command("audit", _audit, "store", "out")
    add_command("compact", _compact, "store")
    add_command("superseded", _superseded, "store", "--outputs", "--keep")
    add_command("sql", _sql, "store", "statement", "--database", "--as-of", "--out")
    add_command("find", _find, "store", *query_args)
    add_command("query", _query, "tables", *query_args, name=list(named_queries()))
    add_command(
        "stream-ingest",
        _stream_ingest,
        "store",
        "payloads",
        "checkpoint",
        "--every",
        "--files",
    )
    add_command(
        "watch-store",
        _watch_store,
        "store",
        *stream_args,
        table=["analytics", "stablecoins"],
    )
    add_command(
        "watch-feed", _watch_feed, "records", *stream_args, table=list(_FEED_STREAMS)
    )
    add_command("watch-pegs", _watch_pegs, "store", "records", *stream_args)
    return parser
