"""Patient reports: field quality, privacy, and the integrity of the patient-exam join.

Exams are aggregated to one row per patient before any join, so frequent ids cannot cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.text import is_present
from examlake.operators.columns import all_of, weighted_mode
from examlake.operators.joins import merge_join
from examlake.operators.quality import HOT
from examlake.plans.serve import is_home_state
from examlake.records import HIDDEN, PATIENTS, WITHHELD_CODES
from examlake.schemas import HOSPITAL_COLUMN, PATIENT_KEY
from examlake.sources.scratch import materialize

# None of these is a direct identifier, but in combination they can re-identify a person.
QUASI_IDENTIFIERS = [
    "ic_sexo",
    "aa_nascimento",
    "cd_uf",
    "cd_municipio",
    "cd_cepreduzido",
]
MIN_GROUP_SIZE = 5


def profile_fields(raw_patients: DataFrame) -> DataFrame:
    """Profile each field per hospital: missing, withheld and distinct value counts and the mode."""
    value = F.col("value")
    withheld_code = F.coalesce(
        *(
            F.when(F.col("field_name") == name, code)
            for name, code in WITHHELD_CODES.items()
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        raw_patients.unpivot(
            HOSPITAL_COLUMN, list(PATIENTS.layout.fields), "field_name", "value"
        )
        .groupBy(HOSPITAL_COLUMN, "field_name", "value")
        .count()
        .groupBy(HOSPITAL_COLUMN, "field_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value == "").alias("empty_rows"),
            count_rows_where(value == withheld_code).alias("hidden_rows"),
            F.count_if(is_present(value)).alias("distinct_values"),
            weighted_mode(F.when(is_present(value), value), F.col("count")).alias(
                "top_value"
            ),
        )
    )


def find_small_groups(
    hot_patients: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Find quasi-identifier groups that violate k-anonymity and have an unsuppressed location."""
    is_fully_suppressed = all_of(
        F.col(name).eqNullSafe(HIDDEN) for name in WITHHELD_CODES
    )
    return (
        hot_patients.filter(~is_fully_suppressed)
        .groupBy(*QUASI_IDENTIFIERS)
        .agg(F.count_distinct(*PATIENT_KEY).alias("patients"))
        .filter(F.col("patients") < min_group_size)
    )


def suppress_locations(
    patients: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Suppress locations in current patient records until ``find_small_groups`` finds no groups.

    For a group that is too small, the postcode is suppressed first. The municipality is suppressed
    only if the group is still too small after regrouping with the other suppressed postcodes.
    """
    columns = patients.columns
    for location_col in ("cd_cepreduzido", "cd_municipio"):
        patients = materialize(patients)
        group_sizes_df = patients.groupBy(*QUASI_IDENTIFIERS).count()
        masked_location = F.when(F.col("count") < min_group_size, HIDDEN).otherwise(
            F.col(location_col)
        )
        joined_df = merge_join(patients, group_sizes_df, QUASI_IDENTIFIERS)
        patients = joined_df.withColumn(location_col, masked_location).select(*columns)
    return patients


def summarize_exams(hot_patients: DataFrame, hot_exams: DataFrame) -> DataFrame:
    """Count each patient's exams, exam types and collection days, with zeros if there are none."""
    summaries_df = (
        hot_exams.groupBy(*PATIENT_KEY, "de_exame", "dt_coleta")
        .count()
        .groupBy(*PATIENT_KEY)
        .agg(
            F.sum("count").alias("exam_rows"),
            F.count_distinct("de_exame").alias("exam_kinds"),
            F.count_distinct("dt_coleta").alias("collection_days"),
            *_collection_date_range_aggs(),
        )
    )
    patient_keys_df = hot_patients.select(*PATIENT_KEY).distinct()
    return patient_keys_df.join(summaries_df, PATIENT_KEY, "left").fillna(0)


def find_orphan_exams(curated_patients: DataFrame, hot_exams: DataFrame) -> DataFrame:
    """Find ids whose exams are in no service table because the patient is rejected or unknown."""
    patient_status_df = curated_patients.groupBy(*PATIENT_KEY).agg(
        F.bool_or(F.col("zone") == HOT).alias("hot")
    )
    cause = F.when(F.isnull("hot"), "patient_unknown").when(
        ~F.col("hot"), "patient_rejected"
    )
    return (
        hot_exams.groupBy(*PATIENT_KEY)
        .agg(F.count("*").alias("exam_rows"), *_collection_date_range_aggs())
        .join(patient_status_df, PATIENT_KEY, "left")
        .withColumn("cause", cause)
        .filter(F.isnotnull("cause"))
        .select(*PATIENT_KEY, "cause", "exam_rows", "first_collected", "last_collected")
    )


def find_join_fanout(hot_patients: DataFrame, hot_exams: DataFrame) -> DataFrame:
    """Find patients whose duplicate records fan out their service rows or span both routes."""
    duplicates_df = (
        hot_patients.groupBy(*PATIENT_KEY)
        .agg(
            F.count("*").alias("patient_rows"),
            F.count_distinct("delivery").alias("deliveries"),
            (F.bool_or(is_home_state()) & F.bool_or(~is_home_state())).alias(
                "both_routes"
            ),
        )
        .filter(F.col("patient_rows") > 1)
    )
    exam_counts_df = hot_exams.groupBy(*PATIENT_KEY).agg(
        F.count("*").alias("exam_rows")
    )
    surplus_rows = (F.col("patient_rows") - 1) * F.greatest("exam_rows", F.lit(1))
    return (
        duplicates_df.join(exam_counts_df, PATIENT_KEY, "left")
        .fillna(0, "exam_rows")
        .select(
            *PATIENT_KEY,
            "patient_rows",
            "deliveries",
            "exam_rows",
            surplus_rows.alias("surplus_rows"),
            "both_routes",
        )
    )


def find_shared_ids(hot_patients: DataFrame, hot_exams: DataFrame) -> DataFrame:
    """Find ids used by multiple hospitals and count the false matches of a join on the id alone.

    False matches are all patient-exam pairs minus the same-hospital pairs. They are derived from
    row counts, without running the join.
    """
    tagged_df = hot_patients.select(
        *PATIENT_KEY, F.lit(True).alias("is_patient")
    ).union(hot_exams.select(*PATIENT_KEY, F.lit(False)))
    patient_count = F.col("patients")
    exam_count = F.col("exams")
    return (
        tagged_df.groupBy(*PATIENT_KEY)
        .agg(
            F.count_if("is_patient").alias("patients"),
            F.count_if(~F.col("is_patient")).alias("exams"),
        )
        .groupBy("id_paciente")
        .agg(
            F.count("*").alias("hospitals"),
            F.sum(patient_count).alias("patient_rows"),
            F.sum(exam_count).alias("exam_rows"),
            (
                F.sum(patient_count) * F.sum(exam_count)
                - F.sum(patient_count * exam_count)
            ).alias("false_pairs"),
        )
        .filter(F.col("hospitals") > 1)
    )


def _collection_date_range_aggs() -> list[Column]:
    return [
        F.min("dt_coleta").alias("first_collected"),
        F.max("dt_coleta").alias("last_collected"),
    ]
