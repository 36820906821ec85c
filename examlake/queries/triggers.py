"""Queries on the storage events and queue messages that trigger loads."""

from pyspark.sql import DataFrame, SparkSession

from examlake.plans import events
from examlake.queries import inputs
from examlake.streaming.loads import quarantine_messages


def arrival_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the storage events that refer to a delivery, and derive the object names a run needs."""
    return events.classify_events(inputs.read_arrival_events(spark, data_dir)).select(
        "event_id",
        "received_at",
        "bucket_name",
        "rooted_name",
        "object_path",
        "stem",
        "accepted",
    )


def decode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and decode queue messages, quarantining undecodable ones with their payload."""
    lake = inputs.create_empty_lake(spark)
    distinct_messages = inputs.read_queue_messages(spark, data_dir).distinct()
    decoded = lake.store("events/messages", events.decode_messages(distinct_messages))
    quarantine_messages(lake, decoded, batch_id=0)
    return decoded.drop("payload")


def load_on_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads referenced by storage events, and return each event's outcome."""
    lake = inputs.create_landed_lake(spark, data_dir)
    arrival_events = inputs.read_arrival_events(spark, data_dir)
    events.handle_events(lake, arrival_events, lake.read_landing, inputs.LOAD_TIME)
    return lake.event_outcomes.read().drop("bucket_name", "modified_at")
