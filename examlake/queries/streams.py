"""Streaming jobs backfilled from a snapshot.

Each job's input is replayed in two periods. The job stops after the first and restarts from its
checkpoint for the second.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from examlake.plans import serve
from examlake.queries import inputs
from examlake.queries.inputs import LOAD_TIME
from examlake.records import EXAMS, RECORD_KINDS
from examlake.sources.uploads import restore_uploads
from examlake.streaming import lines, loads, monitors, service
from examlake.streaming.replay import split_into_periods, replay


def stream_load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archives as they arrive in the landing directory, and return both service tables."""
    lake = inputs.create_empty_lake(spark)
    for batch in split_into_periods(inputs.uploads(spark, data_dir), "modified_at"):
        restore_uploads(batch, lake.landing)
        loads.watch_landing(lake, LOAD_TIME).awaitTermination()
    return serve.read_service(lake)


def stream_load_on_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archive referenced by a queue notification once, and list the resulting loads."""
    lake = inputs.create_landed_lake(spark, data_dir)
    job = partial(loads.load_on_notification, lake, read_bucket=lake.read_landing)
    replay(
        partial(job, load_time=LOAD_TIME),
        "published_at",
        inputs.read_queue_messages(spark, data_dir),
    )
    return loads.read_announced_loads(lake)


def stream_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events and their retries into one run request per upload version."""
    lake = inputs.create_empty_lake(spark)
    replay(
        partial(loads.request_runs, lake),
        "received_at",
        inputs.read_arrival_events(spark, data_dir),
    )
    return loads.run_requests(lake).read().drop("batch_id")


def stream_arrivals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly totals of the objects and bytes that arrive in each folder."""
    lake = inputs.create_empty_lake(spark)
    replay(
        partial(monitors.watch_arrivals, lake),
        "received_at",
        inputs.read_arrival_events(spark, data_dir),
    )
    return monitors.hourly_arrivals(lake).read().drop("batch_id", "day")


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the reject rate of each hospital's loads and alert on high rates."""
    lake = inputs.create_empty_lake(spark)
    exams = inputs.raw(spark, data_dir, EXAMS)
    replay(partial(monitors.watch_rejects, lake), "data_carga", exams)
    return monitors.reject_rates(lake).read().drop("batch_id")


def stream_rolling_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track seven-day positivity per hospital, handling duplicate exams and those months late."""
    lake = inputs.create_empty_lake(spark)
    exams = inputs.raw(spark, data_dir, EXAMS)
    replay(partial(monitors.watch_positivity, lake), "data_carga", exams)
    return monitors.rolling_positivity(lake).read().drop("batch_id")


def stream_text_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each incoming exam line to the hot, rejected or malformed table; return all three."""
    lake = inputs.create_empty_lake(spark)
    exam_lines = inputs.read_text_lines(spark, data_dir, EXAMS)
    replay(partial(lines.curate_lines, lake, EXAMS), "line_no", exam_lines)
    return lines.curated_lines_table(lake, EXAMS).read().drop("line_text", "batch_id")


def stream_patient_exam_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the patient and exam streams to keep the service tables up to date."""
    lake = inputs.create_empty_lake(spark)
    patients, exams = (inputs.raw(spark, data_dir, kind) for kind in RECORD_KINDS)
    replay(
        partial(service.join_streams, lake, load_time=LOAD_TIME),
        "data_carga",
        patients,
        exams,
    )
    return service.read_live_service(lake)
