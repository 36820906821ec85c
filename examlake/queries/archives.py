"""Queries that inspect zipped deliveries without loading them."""

from pyspark.sql import DataFrame, SparkSession

from examlake.lake import Lake
from examlake.plans import ingest, triage
from examlake.queries import inputs
from examlake.records import EXAMS
from examlake.reports import deliveries, uploads
from examlake.schemas import DELIVERY_KEY
from examlake.sources.scratch import Workspace, materialize


def zip_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each readable archive, with their roles and file name metadata."""
    return uploads.build_manifest(inputs.uploads(spark, data_dir))


def zip_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all archives into a staging table of lines, excluding data dictionaries."""
    lake = inputs.create_landed_lake(spark, data_dir)
    return lake.store("unpacked", uploads.extract_lines(lake.read_landing()))


def validate_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every delivered data file is valid UTF-8 and locate any invalid lines."""
    return uploads.build_encoding_report(inputs.uploads(spark, data_dir))


def verify_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded object's size and checksum against the storage events."""
    return uploads.build_integrity_report(
        inputs.uploads(spark, data_dir), inputs.read_arrival_events(spark, data_dir)
    )


def delivery_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploads can be loaded and which contain the latest version of a delivery."""
    return triage.build_triage_report(
        materialize(triage.inspect_uploads(inputs.uploads(spark, data_dir)))
    )


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from the latest files, with their source and failure reason."""
    lake = inputs.create_landed_lake(spark, data_dir)
    with Workspace(spark) as workspace:
        files = workspace.keep(triage.get_latest_files(_get_pending_files(lake)))
        malformed = ingest.get_malformed_lines(
            ingest.classify_lines(ingest.archive_lines(files))
        )
        columns = [
            "zip_path",
            "file_role",
            "member_name",
            "line_no",
            "reason",
            "line_bytes",
        ]
        return lake.store("quarantine/lines", malformed.select(*columns))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each accepted archive by outcome: empty, malformed, rejected or hot."""
    files = materialize(_get_pending_files(inputs.create_landed_lake(spark, data_dir)))
    count_columns = [
        "data_lines",
        "empty_lines",
        "malformed_count",
        "rejected_rows",
        "hot_rows",
    ]
    line_counts = ingest.count_lines_by_outcome(
        ingest.classify_lines(ingest.archive_lines(files)), files
    )
    return line_counts.select("zip_path", "file_role", *DELIVERY_KEY, *count_columns)


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exam records that pending corrections would add or remove."""
    latest_files = triage.get_latest_files(
        _get_pending_files(inputs.create_landed_lake(spark, data_dir))
    )
    exam_files = materialize(ingest.filter_by_kind(latest_files, EXAMS))
    return deliveries.diff_corrections(
        inputs.raw(spark, data_dir, EXAMS),
        ingest.build_raw_rows(
            ingest.archive_lines(exam_files), EXAMS, inputs.LOAD_TIME.date()
        ),
        ingest.get_delivery_keys(exam_files, EXAMS),
    )


def _get_pending_files(lake: Lake) -> DataFrame:
    return triage.data_files(triage.inspect_uploads(lake.read_landing()))
