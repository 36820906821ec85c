"""Command-line interface for batch loads, streaming jobs, exports and reports on a lake."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from examlake.functions.dates import as_utc
from examlake.lake import Lake
from examlake.plans import (
    compact,
    curate,
    events,
    export,
    extend,
    history,
    load,
    patients,
    repair,
    rollback,
    runs,
    serve,
    text_load,
    withdraw,
)
from examlake.queries import inputs
from examlake.queries.catalog import discover_queries
from examlake.records import EXAMS, RECORD_KINDS, PATIENTS
from examlake.reports import integrity, volumes, zones
from examlake.schemas import (
    ARRIVAL_EVENTS_SCHEMA,
    NOTIFICATIONS_SCHEMA,
    RAW_EXAMS_SCHEMA,
    RAW_PATIENTS_SCHEMA,
    TEXT_LINES_SCHEMA,
)
from examlake.session import build_session
from examlake.sources.scratch import materialize
from examlake.streaming import lines, loads, monitors, service
from examlake.streaming.common import read_stream

_KINDS_BY_ROLE = {kind.role: kind for kind in RECORD_KINDS}

_OPTIONS = {
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless said; or now",
    },
    "--stop-after": {
        "choices": runs.STEPS,
        "help": "give up once this zone is written",
    },
    "--strict": {
        "action": "store_true",
        "help": "load nothing that has a malformed line",
    },
    "--every": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--earliest": {
        "type": date.fromisoformat,
        "help": "also apply the exam plausibility rules",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--target-mib": {
        "type": int,
        "default": compact.TARGET_FILE_BYTES >> 20,
        "help": "file size",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "ISO upload time, UTC unless said",
    },
    "bucket": {"help": "the name by which events know the landing folder"},
    "feed": {"help": "a folder of Parquet files"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "kind": {"choices": _KINDS_BY_ROLE},
    "format": {"choices": ("csv", "parquet", "json")},
}


def _load(lake: Lake, args: Namespace) -> None:
    """Load the archives in ROOT/landing/input and the text files in ROOT/landing/text."""
    load.load_landing(
        lake.spark, lake.root, args.load_time, args.strict, args.stop_after
    )


def _load_text(lake: Lake, args: Namespace) -> None:
    """Load unzipped files from a patient folder and an exam folder."""
    text_load.load_folders(
        lake, args.patient_folder, args.exam_folder, args.load_time, args.strict
    )


def _load_events(lake: Lake, args: Namespace) -> None:
    """Load the archives referenced by a table of storage events."""
    arrival_events = lake.spark.read.parquet(args.feed)
    events.handle_events(
        lake, arrival_events, partial(lake.read_landing, args.bucket), args.load_time
    )


def _import_history(lake: Lake, args: Namespace) -> None:
    """Bootstrap a new lake from the raw tables of a snapshot."""
    history.import_history(
        lake, inputs.read_raw_zones(lake.spark, args.snapshot), args.load_time
    )


def _recurate(lake: Lake, args: Namespace) -> None:
    """Rerun curation for one stored delivery and refresh its hospital's service rows."""
    rules = curate.plausibility_rules(args.earliest) if args.earliest else None
    curate.recurate_delivery(
        lake, _KINDS_BY_ROLE[args.kind], args.hospital, args.delivery, rules
    )
    extend.update_service_tables(lake, as_utc(args.load_time).year)


def _serve(lake: Lake, args: Namespace) -> None:
    """Rebuild both service tables from the hot zones."""
    serve.rebuild_service_tables(lake, as_utc(args.load_time).year)


def _compact(lake: Lake, args: Namespace) -> None:
    """Compact the small files in every zone."""
    compact.compact_lake(lake.spark, lake.root, args.target_mib << 20)


def _withdraw(lake: Lake, args: Namespace) -> None:
    """Delete the patients listed in a table of requests and block them from future loads."""
    streaming_tables = [service.live_service(lake)]
    for kind in RECORD_KINDS:
        streaming_tables += [
            service.seen_rows_table(lake, kind),
            lines.curated_lines_table(lake, kind),
        ]
    requests = lake.spark.read.parquet(args.feed)
    withdraw.withdraw_patients(
        lake.spark, lake.root, requests, streaming_tables, bar_later_loads=True
    )


def _roll_back(lake: Lake, args: Namespace) -> None:
    """Roll back the loads of files uploaded since the given time."""
    rollback.roll_back(lake.spark, lake.root, args.since, args.load_time).show(
        truncate=False
    )


def _recover(lake: Lake, args: Namespace) -> None:
    """Repair and load quarantined lines where possible."""
    repair.recover_quarantine(lake.spark, lake.root, args.load_time).groupBy(
        "zone"
    ).count().show()


def _patients(lake: Lake, _: Namespace) -> None:
    """Upsert the patient master table and rebuild the patient history."""
    hot_patients = lake.hot(PATIENTS).read()
    patients.upsert_patients(lake, hot_patients)
    lake.patient_history.overwrite(
        lake.patient_history.clustered(patients.build_patient_history(hot_patients))
    )


def _dashboard(lake: Lake, _: Namespace) -> None:
    """Write the dashboard metrics and show the totals."""
    metrics = lake.store(
        "reports/dashboard", volumes.dashboard(serve.read_service(lake))
    )
    metrics.filter("panel = 'total'").show()


def _export(lake: Lake, args: Namespace) -> None:
    """Export the service rows as CSV or as Parquet by location, or the rejected exams as JSON."""
    if args.format == "json":
        print(export.export_rejected_exams(lake, lake.rejected(EXAMS).read()))
    else:
        export_fn = (
            export.service_as_csv if args.format == "csv" else export.service_by_place
        )
        print(export_fn(lake, serve.read_service(lake)))


def _status(lake: Lake, _: Namespace) -> None:
    """Show the row count of each zone and the uploads that failed to load."""
    zones.row_counts(lake).groupBy("table_name").sum("row_count").orderBy(
        "table_name"
    ).show()
    lake.bad_uploads.read().show(truncate=False)


def _verify(lake: Lake, _: Namespace) -> None:
    """Reconcile each zone with its upstream zone and fail on any mismatch."""
    failed_checks = materialize(integrity.check_lake(lake).filter("NOT agrees"))
    if failure_count := failed_checks.count():
        failed_checks.show(truncate=False)
        raise SystemExit(f"{lake.root} fails {failure_count} of its checks")
    print("All zones agree.")


def _watch_landing(lake: Lake, args: Namespace) -> None:
    """Stream: load uploads as they arrive in the landing folder."""
    loads.watch_landing(lake, args.load_time, args.every).awaitTermination()


def _watch_queue(lake: Lake, args: Namespace) -> None:
    """Stream: load the archives referenced by queue messages."""
    messages = read_stream(lake.spark, args.feed, NOTIFICATIONS_SCHEMA)
    read_bucket = partial(lake.read_landing, args.bucket)
    query = loads.load_on_notification(
        lake, messages, read_bucket, args.load_time, args.every
    )
    query.awaitTermination()


def _watch_requests(lake: Lake, args: Namespace) -> None:
    """Stream: convert storage events into run requests."""
    arrival_events = read_stream(lake.spark, args.feed, ARRIVAL_EVENTS_SCHEMA)
    loads.request_runs(lake, arrival_events, args.every).awaitTermination()


def _watch_arrivals(lake: Lake, args: Namespace) -> None:
    """Stream: aggregate storage events by hour and folder."""
    arrival_events = read_stream(lake.spark, args.feed, ARRIVAL_EVENTS_SCHEMA)
    monitors.watch_arrivals(lake, arrival_events, args.every).awaitTermination()


def _watch_rejects(lake: Lake, args: Namespace) -> None:
    """Stream: monitor the reject rate of raw exams."""
    exams = read_stream(lake.spark, args.feed, RAW_EXAMS_SCHEMA)
    monitors.watch_rejects(lake, exams, args.every).awaitTermination()


def _watch_positivity(lake: Lake, args: Namespace) -> None:
    """Stream: monitor the seven-day positivity rate of raw exams."""
    exams = read_stream(lake.spark, args.feed, RAW_EXAMS_SCHEMA)
    monitors.watch_positivity(lake, exams, args.every).awaitTermination()


def _watch_lines(lake: Lake, args: Namespace) -> None:
    """Stream: parse and curate numbered text lines."""
    text_lines = read_stream(lake.spark, args.feed, TEXT_LINES_SCHEMA)
    lines.curate_lines(
        lake, _KINDS_BY_ROLE[args.kind], text_lines, args.every
    ).awaitTermination()


def _watch_service(lake: Lake, args: Namespace) -> None:
    """Stream: maintain the service tables by joining raw patients and raw exams."""
    raw_patients = read_stream(lake.spark, args.patient_folder, RAW_PATIENTS_SCHEMA)
    raw_exams = read_stream(lake.spark, args.exam_folder, RAW_EXAMS_SCHEMA)
    query = service.join_streams(
        lake, raw_patients, raw_exams, args.load_time, args.every
    )
    query.awaitTermination()


def _query(lake: Lake, args: Namespace) -> None:
    """Run a named query. ROOT is a snapshot, or a lake if the query reads only the raw zones."""
    result = discover_queries()[args.name](lake.spark, lake.root)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


_COMMANDS: dict[Callable[[Lake, Namespace], None], list[str]] = {
    _load: ["--load-time", "--strict", "--stop-after"],
    _load_text: ["patient_folder", "exam_folder", "--load-time", "--strict"],
    _load_events: ["feed", "bucket", "--load-time"],
    _import_history: ["snapshot", "--load-time"],
    _recurate: ["kind", "hospital", "delivery", "--earliest", "--load-time"],
    _serve: ["--load-time"],
    _compact: ["--target-mib"],
    _withdraw: ["feed"],
    _roll_back: ["since", "--load-time"],
    _recover: ["--load-time"],
    _patients: [],
    _dashboard: [],
    _export: ["format"],
    _status: [],
    _verify: [],
    _watch_landing: ["--load-time", "--every"],
    _watch_queue: ["feed", "bucket", "--load-time", "--every"],
    _watch_requests: ["feed", "--every"],
    _watch_arrivals: ["feed", "--every"],
    _watch_rejects: ["feed", "--every"],
    _watch_positivity: ["feed", "--every"],
    _watch_lines: ["kind", "feed", "--every"],
    _watch_service: ["patient_folder", "exam_folder", "--load-time", "--every"],
    _query: ["name", "--output"],
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Every subcommand takes the root folder as its first argument."""
    parser = argparse.ArgumentParser(prog="examlake", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("root", metavar="ROOT", help="the lake's folder or URI")
        for argument in arguments:
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler can retry on a non-zero exit."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("examlake").setLevel(logging.INFO)
    args.run(Lake(build_session(args.local), args.root.rstrip("/")), args)
