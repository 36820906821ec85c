"""Load archives by polling the landing folder or consuming queue notifications."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlake.lake import Lake
from examlake.plans import events, ledger
from examlake.plans.load import load_landing
from examlake.schemas import (
    HOSPITAL_COLUMN,
    LONG,
    NOTIFICATIONS_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from examlake.sources.scratch import Workspace
from examlake.sources.tables import Table
from examlake.streaming.common import append_batch, deduplicate_stream, start


def dead_letter_table(lake: Lake) -> Table:
    """Return the table of undecodable queue messages and their payloads."""
    schema = build_schema(*NOTIFICATIONS_SCHEMA, status=STRING, batch_id=LONG)
    return lake.table("quarantine/messages", schema, "batch_id")


def announcements_table(lake: Lake) -> Table:
    """Return the table of queue messages that reference a delivery."""
    schema = build_schema(
        message_id=LONG,
        published_at=TIMESTAMP,
        bucket_name=STRING,
        object_path=STRING,
        batch_id=LONG,
    )
    return lake.table("events/announcements", schema, "batch_id")


def run_requests(lake: Lake) -> Table:
    """Return the table of scheduler run requests, one per uploaded version of a delivery."""
    schema = build_schema(
        bucket_name=STRING, object_path=STRING, object_version=STRING, batch_id=LONG
    )
    return lake.table("events/run_requests", schema, "batch_id")


def watch_landing(
    lake: Lake, load_time: datetime | None = None, every: str | None = None
) -> StreamingQuery:
    """Run the full load pipeline on newly landed files at each trigger.

    Spark's file source processes each path only once, so it would miss a correction uploaded
    under an existing name. Instead, a rate source acts as a timer and each batch lists the folder.
    The ledger makes retries idempotent. If ``load_time`` is omitted, each batch uses its run time.
    """
    timer_stream = (
        lake.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )

    def process_batch(*_: object) -> None:
        load_landing(lake.spark, lake.root, load_time)

    return start(timer_stream, process_batch, lake.progress("landing"), every)


def load_on_notification(
    lake: Lake,
    messages: DataFrame,
    read_bucket: events.BucketReader,
    load_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Decode a stream of queue messages and load each referenced archive once."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with Workspace(lake.spark) as workspace:
            decoded = workspace.keep(
                events.classify_events(events.decode_messages(batch))
            )
            quarantine_messages(lake, decoded, batch_id)
            accepted = decoded.filter("accepted")
            append_batch(announcements_table(lake), accepted, batch_id)
            events.load_notified_objects(
                lake, accepted, read_bucket, load_time, workspace
            )

    return start(
        deduplicate_stream(messages),
        process_batch,
        lake.progress("notifications"),
        every,
    )


def quarantine_messages(lake: Lake, decoded: DataFrame, batch_id: int) -> None:
    """Write a batch's undecodable messages to the dead-letter table."""
    undecodable = decoded.filter(F.col("status") != events.STATUS_OK)
    append_batch(dead_letter_table(lake), undecodable, batch_id)


def read_announced_loads(lake: Lake) -> DataFrame:
    """Return message count, first publish time and hot row counts per notified, loaded archive."""
    message_stats = (
        announcements_table(lake)
        .read()
        .groupBy(
            F.col("bucket_name").alias("zip_bucket"),
            F.col("object_path").alias("zip_path"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("published_at").alias("first_published"),
        )
    )
    return (
        ledger.read_ledger(lake)
        .join(message_stats, ["zip_bucket", "zip_path"])
        .select(
            "zip_path",
            HOSPITAL_COLUMN,
            "messages",
            "first_published",
            "hot_patients",
            "hot_exams",
        )
    )


def request_runs(
    lake: Lake, arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append one run request per uploaded delivery version, deduplicating even late retries."""
    versions = (
        events.classify_events(arrivals)
        .filter("accepted")
        .select(*events.OBJECT_KEY, "object_version")
    )
    return start(
        deduplicate_stream(versions),
        lambda batch, batch_id: append_batch(run_requests(lake), batch, batch_id),
        lake.progress("run_requests"),
        every,
    )
