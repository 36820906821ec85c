"""Maintain the patient master table and build the patient change history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.lake import Lake
from examlake.schemas import PATIENT_HISTORY_SCHEMA, PATIENT_KEY, PATIENT_MASTER_SCHEMA

ATTRIBUTE_COLUMNS = [
    "ic_sexo",
    "aa_nascimento",
    "cd_pais",
    "cd_uf",
    "cd_municipio",
    "cd_cepreduzido",
]


def get_current_patients(hot_patients: DataFrame) -> DataFrame:
    """Return each patient's full latest record, with their earliest load date as ``first_loaded``."""
    return _merge_records(hot_patients.withColumn("first_loaded", F.col("data_carga")))


def upsert_patients(lake: Lake, hot_patients: DataFrame) -> None:
    """Upsert a batch of patients into the master table.

    Only the batch's hospitals are rewritten. The latest record is the maximum over both stored
    and incoming records, so the upsert is idempotent and batches may arrive in any order.
    """
    updates = hot_patients.withColumn("first_loaded", F.col("data_carga"))
    updates = updates.select(*PATIENT_MASTER_SCHEMA.names)
    lake.patient_master.upsert(
        updates, lambda existing: _merge_records(existing.union(updates))
    )


def build_patient_history(hot_patients: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of patient attributes, versioned by load date.

    Records are first deduplicated to one per patient and load date, so each window partition has
    at most one row per day, however often the patient was resent.
    """
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("valid_from")
    attributes = F.struct(*ATTRIBUTE_COLUMNS)
    return (
        hot_patients.groupBy(*PATIENT_KEY, F.col("data_carga").alias("valid_from"))
        .agg(_latest_record_agg())
        .select(*PATIENT_KEY, "valid_from", "winner.*")
        .withColumn(
            "changed", ~attributes.eqNullSafe(F.lag(attributes).over(patient_window))
        )
        .filter("changed")
        .withColumn("version_no", F.row_number().over(patient_window))
        .withColumn("valid_to", F.lead("valid_from").over(patient_window))
        .select(*PATIENT_HISTORY_SCHEMA.names)
    )


def _latest_record_agg() -> Column:
    """Return an aggregate that selects the latest record.

    Within a load date, ``Pacientes_10`` sorts after ``Pacientes_9``. Attribute values break ties.
    """
    record = F.struct(
        "data_carga",
        F.length("delivery").alias("digits"),
        "delivery",
        *ATTRIBUTE_COLUMNS
    )
    return F.max(record).alias("winner")


def _merge_records(records: DataFrame) -> DataFrame:
    return (
        records.groupBy(*PATIENT_KEY)
        .agg(_latest_record_agg(), F.min("first_loaded").alias("first_loaded"))
        .select(*PATIENT_KEY, "winner.*", "first_loaded")
        .select(*PATIENT_MASTER_SCHEMA.names)
    )
