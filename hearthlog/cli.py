"""Load, watch, publish and query the telemetry of household appliances."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthlog import schemas
from hearthlog.jobs import ingest, publish
from hearthlog.operators.registry import program_catalog
from hearthlog.queries.index import all_queries
from hearthlog.session import build_session, configure
from hearthlog.sources.capture import Capture
from hearthlog.sources.landing import read_landing
from hearthlog.storage.database import DatabaseTable
from hearthlog.storage.quarantine import Quarantine
from hearthlog.storage.store import Store
from hearthlog.streaming.boards import (
    EventCounters,
    EventFloods,
    LatestState,
    OpenAlerts,
)
from hearthlog.streaming.export import DatabaseSink, LogSink, TableSink, stream_export
from hearthlog.streaming.fleet import FleetRequests
from hearthlog.streaming.follow_ups import FollowUpRequests
from hearthlog.streaming.runner import Sink
from hearthlog.streaming.sessions import ClosedSessions, RunningNow
from hearthlog.streaming.silences import FeedSilences
from hearthlog.streaming.watch import watch_feeds
from hearthlog.vocabulary import FLUSH_SECONDS, REFRESH_SECONDS

_MAX_FILES = 10_000

# The live tables, each with the schema of the stream that it follows.
_STREAMING_TABLES = {
    "event-counts": (EventCounters, schemas.ENVELOPES_SCHEMA),
    "feed-silences": (FeedSilences, schemas.FRAMES_SCHEMA),
    "open-alerts": (OpenAlerts, schemas.EVENTS_SCHEMA),
    "latest-state": (LatestState, schemas.EVENTS_SCHEMA),
    "running-now": (RunningNow, schemas.EVENTS_SCHEMA),
    "closed-sessions": (ClosedSessions, schemas.EVENTS_SCHEMA),
    "event-floods": (EventFloods, schemas.EVENTS_SCHEMA),
}


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the event table from an archive of daily logs."""
    store = _store(spark, args)
    report = ingest.load_archive(args.archive, store, args.clean)
    if args.database:
        publish.publish_views(store)
    print(f"Read {report.n_read} events, of which {report.n_added} were new.")


def views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Define the five SQL views over the event table."""
    publish.publish_views(_store(spark, args), args.drop)
    if (
        not args.database
        or spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        print(
            f"No metastore keeps these views. Query them with: hearthlog sql --store {args.store} QUERY"
        )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the stored session snapshot up to date."""
    store = _store(spark, args)
    if args.incremental:
        print(f"{publish.update_snapshot(store).count()} sessions changed.")
    else:
        publish.refresh_sessions(store)


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the table of which value each key had during which period."""
    publish.refresh_state_history(_store(spark, args))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the event table into well-sized files, while no other job writes to it."""
    ingest.compact_events(_store(spark, args))


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a Parquet table of envelopes to a table in a relational database."""
    envelopes = spark.read.schema(schemas.ENVELOPES_SCHEMA).parquet(args.envelopes)
    ingest.export_database(
        envelopes, args.jdbc_url, Quarantine(spark, args.quarantine), args.jdbc_table
    )


def mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the event table's rows to a table in a relational database."""
    _get_database_table(spark, args).append(
        _store(spark, args).events.read_loads(), "load_no"
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode frames and responses as they land, and log, store and count them."""
    watch_feeds(
        read_landing(spark, args.frames, schemas.FRAMES_SCHEMA, args.max_files),
        read_landing(spark, args.responses, schemas.RESPONSES_SCHEMA, args.max_files),
        args.state,
        store=_store(spark, args) if args.store else None,
        sinks=_build_extra_sinks(spark, args),
        appliance_id=args.appliance,
        flush_seconds=args.flush_seconds,
        refresh_seconds=args.refresh_seconds,
    ).awaitTermination()


def relay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send already decoded envelopes, as they land, to logs and tables."""
    table = TableSink(_store(spark, args), args.refresh_seconds) if args.store else None
    sinks = _build_extra_sinks(spark, args) + ([table] if table else [])
    envelopes = read_landing(
        spark, args.envelopes, schemas.ENVELOPES_SCHEMA, args.max_files
    )
    stream_export(
        envelopes, sinks, f"{args.state}/checkpoint", args.flush_seconds
    ).awaitTermination()
    if table:
        table.finish()


def follow_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the table of follow-up requests that landing frames make due."""
    listings = Capture(spark, args.listings)
    registry = ingest.load_registry(
        listings.appliance_listings, Quarantine(spark, f"{args.state}/quarantine")
    )
    if args.appliance is not None:
        registry = registry.filter(registry["appliance_id"] == args.appliance)
    job = FollowUpRequests(
        spark, args.state, registry, program_catalog(listings.program_listings)
    )
    job.start(
        read_landing(spark, args.frames, schemas.FRAMES_SCHEMA, args.max_files),
        args.flush_seconds,
    ).awaitTermination()


def follow_fleet(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the table of follow-up requests while new listings and program answers change the fleet."""
    FleetRequests(spark, args.state).watch(
        read_landing(spark, args.events, schemas.EVENTS_SCHEMA, args.max_files),
        read_landing(
            spark, args.listings, schemas.APPLIANCE_LISTINGS_SCHEMA, args.max_files
        ),
        read_landing(
            spark, args.answers, schemas.PROGRAM_LISTINGS_SCHEMA, args.max_files
        ),
        args.flush_seconds,
    ).awaitTermination()


def track(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table current, such as the open alerts or the running programs."""
    job, schema = _STREAMING_TABLES[args.table]
    stream = read_landing(spark, args.landing, schema, args.max_files)
    job(spark, args.state).start(stream, args.flush_seconds).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of captured tables."""
    _write_or_show(all_queries()[args.name](spark, args.capture), args)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a SQL query over the five views of a store."""
    try:
        _write_or_show(publish.query_store(spark, args.store, args.query), args)
    except FileNotFoundError as missing:
        raise SystemExit(str(missing)) from missing


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.store, args.database)


def _get_database_table(spark: SparkSession, args: argparse.Namespace) -> DatabaseTable:
    return DatabaseTable(spark, args.jdbc_url, args.jdbc_table)


def _build_extra_sinks(spark: SparkSession, args: argparse.Namespace) -> list[Sink]:
    sinks: list[Sink] = []
    if args.logs:
        sinks.append(LogSink(args.logs))
    if args.jdbc_url:
        sinks.append(
            DatabaseSink(
                _get_database_table(spark, args),
                Quarantine(spark, f"{args.state}/quarantine"),
            )
        )
    return sinks


def _add_store_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--store",
        required=required,
        help="folder of the event table and what is kept beside it",
    )
    parser.add_argument(
        "--database",
        help="catalog database for permanent views; without it they are temporary",
    )


def _add_jdbc_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--jdbc-url", required=required, help="address of a relational database"
    )
    parser.add_argument(
        "--jdbc-table", default="events", help="its event table (default: %(default)s)"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--state",
        required=True,
        help="folder for the job's checkpoint, tables and quarantine",
    )
    parser.add_argument(
        "--max-files",
        type=int,
        default=_MAX_FILES,
        help="most new files per micro-batch (default: %(default)s)",
    )
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--flush-seconds",
        type=float,
        help=f"time between micro-batches (default: {FLUSH_SECONDS})",
    )
    pace.add_argument(
        "--once",
        action="store_const",
        const=None,
        dest="flush_seconds",
        help="catch up, then stop",
    )
    parser.set_defaults(flush_seconds=FLUSH_SECONDS)


def _add_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )


def _add_sink_options(parser: argparse.ArgumentParser) -> None:
    _add_store_options(parser, required=False)
    _add_jdbc_options(parser, required=False)
    parser.add_argument("--logs", help="folder for daily JSON-lines logs")
    parser.add_argument(
        "--refresh-seconds",
        type=float,
        default=REFRESH_SECONDS,
        help="time between session refreshes",
    )


def build_parser() -> argparse.ArgumentParser:
    """The command line, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="hearthlog", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--log-level",
        default="info",
        help="how much the jobs report (default: %(default)s)",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, *option_sets: Callable, **folders: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name, meaning in folders.items():
            command.add_argument(f"--{name}", required=True, help=f"folder {meaning}")
        for add_options in option_sets:
            add_options(command)
        return command

    command = add(load, _add_store_options, archive="below which the *.jsonl logs lie")
    command.add_argument(
        "--clean",
        action="store_true",
        help="replace the table's content instead of adding to it",
    )
    command = add(views, _add_store_options)
    command.add_argument(
        "--drop",
        action="store_true",
        help="drop the views and recompute the snapshot first",
    )
    command = add(refresh, _add_store_options)
    command.add_argument(
        "--incremental",
        action="store_true",
        help="recompute only appliances with new events",
    )
    add(history, _add_store_options)
    add(compact, _add_store_options)
    add(mirror, _add_store_options, _add_jdbc_options)
    add(
        export,
        _add_jdbc_options,
        envelopes="of the envelopes",
        quarantine="for refused envelopes",
    )
    command = add(
        watch,
        _add_stream_options,
        _add_sink_options,
        frames="where frames land",
        responses="where answers land",
    )
    command.add_argument("--appliance", help="watch only this appliance")
    add(relay, _add_stream_options, _add_sink_options, envelopes="where envelopes land")
    command = add(
        follow_up,
        _add_stream_options,
        frames="where frames land",
        listings="of the two listing tables",
    )
    command.add_argument("--appliance", help="follow only this appliance")
    landings = {
        "events": "where events land",
        "listings": "where listings land",
        "answers": "where programs land",
    }
    add(follow_fleet, _add_stream_options, **landings)
    command = add(sql, _add_output_option, store="of the store")
    command.add_argument("query", help="any SQL query, which may name the five views")
    command = add(track, _add_stream_options, landing="where the table's input lands")
    command.add_argument("table", choices=_STREAMING_TABLES)
    command = add(query, _add_output_option, capture="of the captured tables")
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name:28} {run.__doc__.splitlines()[0]}"
        for name, run in all_queries().items()
    )
    command.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of those listed below",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hearthlog").setLevel(args.log_level.upper())
    args.run(
        configure(SparkSession.getActiveSession() or build_session(args.master)), args
    )
