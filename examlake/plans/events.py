"""Decode storage events and queue messages, and load the archives they reference."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions import names
from examlake.functions.payloads import decode_base64, parse_json_string_fields
from examlake.functions.text import is_present
from examlake.lake import Lake
from examlake.operators.columns import with_column_no_pushdown
from examlake.plans import ledger, runs
from examlake.plans.load import load_uploads
from examlake.sources.scratch import Workspace

OBJECT_KEY = ["bucket_name", "object_path"]

STATUS_OK = "ok"

# Lists the uploads that are in the bucket at call time.
BucketReader = Callable[[], DataFrame]

# Maps storage notification fields to event column names.
MESSAGE_FIELDS = {
    "bucket": "bucket_name",
    "name": "object_name",
    "timeCreated": "time_created",
    "selfLink": "self_link",
}


def classify_events(events_df: DataFrame) -> DataFrame:
    """Derive the path columns a run needs from ``object_name``, and flag deliveries as ``accepted``."""
    object_name = F.col("object_name")
    return events_df.withColumns(
        {
            "rooted_name": names.ensure_leading_slash(object_name),
            "object_path": names.strip_leading_slash(object_name),
            "stem": names.archive_stem(object_name),
            "accepted": names.names_a_delivery(object_name),
        }
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Decode each ``payload`` (base64-encoded UTF-8 JSON) into event columns and a ``status``.

    The status is ``ok`` or the first decoding step that failed. On failure, all event columns
    are null.
    """
    payload_text = F.col("_text")
    event = F.when(
        F.is_valid_utf8(payload_text),
        parse_json_string_fields(payload_text, MESSAGE_FIELDS),
    )
    status = (
        F.when(~is_present(F.col("payload")), "no_payload")
        .when(payload_text.isNull(), "bad_base64")
        .when(~F.is_valid_utf8(payload_text), "bad_utf8")
        .when(F.isnull("_event"), "bad_json")
        .otherwise(STATUS_OK)
    )
    decoded_df = with_column_no_pushdown(
        messages_df, "_text", decode_base64(F.col("payload")).cast("string")
    )
    return with_column_no_pushdown(decoded_df, "_event", event).select(
        *messages_df.columns,
        status.alias("status"),
        *(F.col("_event")[key].alias(name) for key, name in MESSAGE_FIELDS.items()),
    )


def load_notified_objects(
    lake: Lake,
    objects_df: DataFrame,
    read_bucket: BucketReader,
    load_time: datetime | None,
    work: Workspace,
) -> DataFrame:
    """Load the given objects that exist in the bucket and are not yet consumed.

    No other objects are opened. Returns the given objects that exist, whether or not they
    loaded successfully.
    """
    runs.resume_pending_run(lake)
    object_keys_df = (
        objects_df.select(*OBJECT_KEY).distinct().toDF("zip_bucket", "zip_path")
    )
    existing_df = work.keep(
        read_bucket().join(object_keys_df, object_keys_df.columns, "left_semi")
    )
    load_uploads(lake, existing_df, load_time)
    return existing_df


def handle_events(
    lake: Lake,
    events_df: DataFrame,
    read_bucket: BucketReader,
    load_time: datetime | None = None,
) -> None:
    """Load the archives referenced by storage events in one run, and record each event's outcome.

    The outcome is ``ignored``, ``missing``, ``failed`` (validation), ``loaded`` or
    ``already_loaded`` (by an earlier event). Retrying a recorded event is a no-op. Outcomes are
    derived from the ledger, so they stay the same if the handler fails and is rerun.
    """
    with Workspace(lake.spark) as work:
        outcomes_df = lake.event_outcomes.read()
        new_events_df = work.keep(
            classify_events(_deduplicate_events(events_df)).join(
                outcomes_df, "event_id", "left_anti"
            )
        )
        accepted_df = new_events_df.filter("accepted")
        existing_df = load_notified_objects(
            lake, accepted_df, read_bucket, load_time, work
        )
        objects_df = (
            accepted_df.groupBy(*OBJECT_KEY)
            .agg(
                F.min(F.struct("received_at", "event_id"))["event_id"].alias(
                    "first_event"
                )
            )
            .join(_get_latest_versions(lake, existing_df), OBJECT_KEY)
            .join(
                _get_loading_events(outcomes_df), [*OBJECT_KEY, "modified_at"], "left"
            )
        )
        lake.event_outcomes.append(
            _compute_outcomes(new_events_df, work.keep(objects_df))
        )


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    earliest_receipt = F.min(
        F.struct("received_at", "bucket_name", "object_name")
    ).alias("receipt")
    return (
        events_df.groupBy("event_id")
        .agg(earliest_receipt)
        .select("event_id", "receipt.*")
    )


def _get_latest_versions(lake: Lake, existing_df: DataFrame) -> DataFrame:
    """Return the latest known version of each object, with null row counts if its load failed."""
    latest_version = F.max(F.struct("modified_at", "patient_rows", "exam_rows")).alias(
        "version"
    )
    return (
        ledger.read_ledger(lake)
        .unionByName(existing_df, allowMissingColumns=True)
        .groupBy(
            F.col("zip_bucket").alias("bucket_name"),
            F.col("zip_path").alias("object_path"),
        )
        .agg(latest_version)
        .select(*OBJECT_KEY, "version.*")
    )


def _get_loading_events(outcomes_df: DataFrame) -> DataFrame:
    """Return the event that triggered the load of each object version."""
    loaded_df = outcomes_df.filter(F.col("outcome") == "loaded")
    return loaded_df.select(
        *OBJECT_KEY, "modified_at", F.col("event_id").alias("claimed_by")
    )


def _compute_outcomes(events_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    outcome = (
        F.when(~F.col("accepted"), "ignored")
        .when(F.isnull("modified_at"), "missing")
        .when(F.isnull("patient_rows"), "failed")
        .when(
            F.coalesce("claimed_by", "first_event") != F.col("event_id"),
            "already_loaded",
        )
        .otherwise("loaded")
    )
    is_loaded = F.col("outcome") == "loaded"
    return (
        events_df.join(objects_df, OBJECT_KEY, "left")
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: F.when(is_loaded, F.col(name))
                for name in ("patient_rows", "exam_rows")
            }
        )
    )
