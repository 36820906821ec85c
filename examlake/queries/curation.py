"""Queries that curate the raw zones and maintain the derived patient tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from examlake.plans import curate, export, patients
from examlake.plans.history import store_curated, store_raw
from examlake.queries import inputs
from examlake.records import EXAMS, PATIENTS, RecordKind
from examlake.sources import exports
from examlake.streaming.replay import split_into_periods


def curate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask withheld locations, then write and return the hot and rejected patients."""
    return _run_curation(spark, data_dir, PATIENTS)


def curate_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise result text, then write and return the hot and rejected exams."""
    return _run_curation(spark, data_dir, EXAMS)


def recurate_one_delivery(
    spark: SparkSession,
    data_dir: str,
    hospital: str = "HOSPA",
    delivery: str = "Exames_2",
) -> DataFrame:
    """Curate one delivery from the stored raw zone without reading or overwriting the others."""
    lake = inputs.create_empty_lake(spark)
    store_raw(lake, {EXAMS: inputs.raw(spark, data_dir, EXAMS)})
    return curate.recurate_delivery(lake, EXAMS, hospital, delivery)


def exams_rejected_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rejected exams, excluding those with a blank result."""
    curated = curate.curate_records(inputs.raw(spark, data_dir, EXAMS), EXAMS)
    rejected = curate.get_rejected_exams_with_result(curated)
    return inputs.create_empty_lake(spark).store("reports/rejected_exams", rejected)


def custom_quality_rules(
    spark: SparkSession, data_dir: str, earliest: date = date(2020, 1, 1)
) -> DataFrame:
    """List the exams that fail the standard rules or the optional plausibility rules."""
    raw_exams = inputs.raw(spark, data_dir, EXAMS)
    return curate.get_rejected_rows(
        curate.curate_records(raw_exams, EXAMS, curate.plausibility_rules(earliest))
    )


def export_rejected_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rejected exams as JSON for the hospitals, and read the files back."""
    rejected = curate.get_rejected_rows(
        curate.curate_records(inputs.raw(spark, data_dir, EXAMS), EXAMS)
    )
    export_dir = export.export_rejected_exams(inputs.create_empty_lake(spark), rejected)
    return exports.read_json(spark, export_dir, rejected.schema)


def upsert_current_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert patients into the master table one load period at a time, and return the table."""
    lake = inputs.create_empty_lake(spark)
    for batch in split_into_periods(inputs.hot_patients(spark, data_dir), "data_carga"):
        patients.upsert_patients(lake, batch)
    return lake.patient_master.read()


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each patient record, with its validity period."""
    table = inputs.create_empty_lake(spark).patient_history
    versions = patients.build_patient_history(inputs.hot_patients(spark, data_dir))
    table.overwrite(table.clustered(versions))
    return table.read()


def _run_curation(spark: SparkSession, data_dir: str, kind: RecordKind) -> DataFrame:
    lake = inputs.create_empty_lake(spark)
    store_curated(lake, {kind: inputs.raw(spark, data_dir, kind)})
    return lake.curated(kind).read()
