"""Read snapshots: folders containing one Parquet table per data lake input."""

from pyspark.sql import DataFrame, SparkSession

from examlake import schemas
from examlake.sources import folders
from examlake.sources.tables import Table

TABLES = {
    "delivery_zips": schemas.UPLOADS_SCHEMA,
    "patient_lines": schemas.TEXT_LINES_SCHEMA,
    "exam_lines": schemas.TEXT_LINES_SCHEMA,
    "raw_patients": schemas.RAW_PATIENTS_SCHEMA,
    "raw_exams": schemas.RAW_EXAMS_SCHEMA,
    "arrival_events": schemas.ARRIVAL_EVENTS_SCHEMA,
    "notifications": schemas.NOTIFICATIONS_SCHEMA,
    "withdrawal_requests": schemas.WITHDRAWAL_REQUESTS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, validating every file against the declared schema."""
    path = f"{data_dir}/{name}.parquet"
    schemas.require_fields(
        spark.read.parquet(folders.literal(path)).schema, TABLES[name], path
    )
    if folders.is_folder(spark, path):
        Table(spark, folders.resolve_path(spark, path), TABLES[name]).verify()
    return spark.read.schema(TABLES[name]).parquet(folders.literal(path))
