"""Exam volume reports: rollups, rankings, duplicates and the service dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.dates import month_start
from examlake.functions.numbers import age_band
from examlake.functions.text import matches_fully
from examlake.operators.columns import alias_columns
from examlake.operators.skew import aggregate_by_keys
from examlake.reports.epidemiology import is_virus_detected
from examlake.schemas import EXAM_FIELDS_SCHEMA, HOSPITAL_COLUMN, PATIENT_KEY, VISIT_KEY

# A sketch keeps up to 2**13 hashes: it is exact below that and has about 1% error above.
SKETCH_SIZE_LOG2 = 13

# Input partitions per intermediate merge, so that no single task has to merge every sketch.
SKETCHES_PER_MERGE = 1000


def rollup(hot_exams: DataFrame) -> DataFrame:
    """Count exam rows and exact distinct patients by hospital, origin and month, with subtotals.

    Rows are pre-aggregated per patient, so the four grouping sets expand far fewer rows.
    """
    rollup_cols = [HOSPITAL_COLUMN, "de_origem", "month_start"]
    return (
        hot_exams.withColumn("month_start", month_start("dt_coleta"))
        .groupBy(*rollup_cols, "id_paciente")
        .count()
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("count").alias("exam_rows"),
            F.count_distinct(*PATIENT_KEY).alias("patients"),
        )
        .select("depth", *rollup_cols, "exam_rows", "patients")
    )


def rank_top_exams(
    hot_patients: DataFrame, hot_exams: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each state's most ordered exams. An order is a distinct patient, day and exam."""
    orders_df = hot_exams.select(*VISIT_KEY, "de_exame").distinct()
    patient_states_df = hot_patients.select(*PATIENT_KEY, "cd_uf").distinct()
    rank_window = Window.partitionBy("cd_uf").orderBy(F.desc("order_count"), "de_exame")
    return (
        orders_df.groupBy(*PATIENT_KEY, "de_exame")
        .count()
        .join(patient_states_df, PATIENT_KEY)
        .groupBy("cd_uf", "de_exame")
        .agg(F.sum("count").alias("order_count"))
        .select(
            "cd_uf",
            F.row_number().over(rank_window).alias("exam_rank"),
            "de_exame",
            "order_count",
        )
        .filter(F.col("exam_rank") <= top_n)
    )


def estimate_distinct_patients(hot_exams: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct patients per exam.

    Theta sketches merge across months without another scan. They depend only on the set of
    patients, not on row order or duplicates.
    """
    patient_sketch = F.theta_sketch_agg(F.xxhash64(*PATIENT_KEY), SKETCH_SIZE_LOG2)
    cumulative_window = Window.partitionBy("de_exame").orderBy("month_start")
    merged_sketch = F.theta_union_agg("sketch", SKETCH_SIZE_LOG2)
    return (
        hot_exams.filter(F.isnotnull("dt_coleta"))
        .withColumn("merge_no", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("de_exame", month_start("dt_coleta").alias("month_start"), "merge_no")
        .agg(patient_sketch.alias("sketch"))
        .groupBy("de_exame", "month_start")
        .agg(merged_sketch.alias("sketch"))
        .select(
            "de_exame",
            "month_start",
            F.theta_sketch_estimate("sketch").alias("month_patients"),
            F.theta_sketch_estimate(merged_sketch.over(cumulative_window)).alias(
                "patients_to_date"
            ),
        )
    )


def find_duplicate_exams(hot_exams: DataFrame) -> DataFrame:
    """Find exam records that are duplicated within a delivery or across deliveries."""

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(HOSPITAL_COLUMN, *EXAM_FIELDS_SCHEMA.names).agg(
            F.count("*").alias("copies"),
            F.count_distinct("delivery").alias("deliveries"),
            F.min("data_carga").alias("first_loaded"),
            F.max("data_carga").alias("last_loaded"),
        )

    return aggregate_by_keys(hot_exams, PATIENT_KEY, count_occurrences).filter(
        F.col("copies") > 1
    )


def count_by_location(service_df: DataFrame) -> DataFrame:
    """Count service rows, rows without an exam and distinct patients by country and state."""
    return service_df.groupBy("cd_pais", "cd_uf").agg(
        F.count("*").alias("service_rows"),
        F.count_if(F.isnull("de_exame")).alias("rows_without_exam"),
        F.count_distinct(*PATIENT_KEY).alias("patients"),
    )


def dashboard(service_df: DataFrame) -> DataFrame:
    """Compute dashboard metrics from the service tables, with one row per route, panel and label.

    The ``total`` panel has one row per route, and every other panel has one per dimension value.
    A null label means the value is unknown. Patient counts are exact distinct counts per output
    row. A patient counts as tested if that row's exams include a conclusive virus test for them.
    """
    age = F.col("vl_idade")
    dimensions = {
        "total": F.lit("all"),
        "state": F.col("cd_uf"),
        "hospital": F.col(HOSPITAL_COLUMN),
        "sex": F.col("ic_sexo"),
        "age_band": age_band(F.when(matches_fully(age, "[0-9]+"), age.try_cast("int"))),
        "month": month_start("dt_coleta"),
        "exam": F.col("de_exame"),
    }
    sum_aggs = [F.sum(name).alias(name) for name in ("service_rows", "exam_rows")]
    panels = [
        F.struct(F.lit(name).alias("panel"), F.col(name).cast("string").alias("label"))
        for name in dimensions
    ]

    def aggregate_per_patient(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("route", *PATIENT_KEY, *dimensions)
            .agg(
                F.count("*").alias("service_rows"),
                F.count("exam").alias("exam_rows"),
                F.bool_or("positive").alias("positive"),
            )
            .select("*", F.inline(F.array(*panels)))
            .groupBy("route", "panel", "label", *PATIENT_KEY)
            .agg(*sum_aggs, F.bool_or("positive").alias("positive"))
        )

    facts_df = service_df.select(
        "route",
        *PATIENT_KEY,
        *alias_columns(dimensions),
        is_virus_detected().alias("positive"),
    )
    return (
        aggregate_by_keys(facts_df, PATIENT_KEY, aggregate_per_patient)
        .groupBy("route", "panel", "label")
        .agg(
            *sum_aggs,
            F.count("*").alias("patients"),
            F.count("positive").alias("tested_patients"),
            F.count_if("positive").alias("positive_patients"),
        )
        .withColumn("positivity", F.try_divide("positive_patients", "tested_patients"))
    )
