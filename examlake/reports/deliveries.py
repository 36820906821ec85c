"""Hospital delivery reports: inventory, reject reasons, corrections, delays and missing months."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.dates import month_start
from examlake.functions.text import is_present
from examlake.operators.ranking import histogram, preceding_weight_sum
from examlake.records import EXAMS, PATIENTS, TablesByKind
from examlake.schemas import DELIVERY_KEY, EXAM_FIELDS_SCHEMA, HOSPITAL_COLUMN
from examlake.sources.scratch import materialize

LATE_THRESHOLD_DAYS = 60

# The only raw zone columns that the inventory reads.
INVENTORY_COLUMNS = (*DELIVERY_KEY, "id_paciente", "data_carga")


def build_inventory(raw_tables: TablesByKind) -> DataFrame:
    """Return the row count, distinct patient id count and load date range of each delivery."""
    patient_id = F.col("id_paciente")
    return (
        _union_tables(raw_tables, *INVENTORY_COLUMNS)
        .groupBy("table_name", *DELIVERY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.when(is_present(patient_id), patient_id)).alias(
                "patient_ids"
            ),
            F.min("data_carga").alias("first_loaded"),
            F.max("data_carga").alias("last_loaded"),
        )
    )


def reject_reasons(curated_tables: TablesByKind) -> DataFrame:
    """Count the rows failing each rule per delivery, with its rejected and total row counts."""
    group_cols = ["table_name", *DELIVERY_KEY]
    delivery_window = Window.partitionBy(*group_cols)
    rejected_count = F.when(F.size("reject_reasons") > 0, F.col("count"))
    return (
        _union_tables(curated_tables, *DELIVERY_KEY, "reject_reasons")
        .groupBy(*group_cols, "reject_reasons")
        .count()
        .withColumn("rejected_rows", F.sum(rejected_count).over(delivery_window))
        .withColumn("delivery_rows", F.sum("count").over(delivery_window))
        .withColumn("reason", F.explode("reject_reasons"))
        .groupBy(*group_cols, "reason")
        .agg(
            F.sum("count").alias("failing_rows"),
            F.max("rejected_rows").alias("rejected_rows"),
            F.max("delivery_rows").alias("delivery_rows"),
        )
        .withColumn("failing_share", F.col("failing_rows") / F.col("delivery_rows"))
    )


def diff_corrections(
    stored: DataFrame, corrected: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the exam records whose occurrence count a correction would change.

    ``deliveries`` lists the incoming delivery keys explicitly, since a correction may have no
    rows. Deliveries that are not stored yet are new and are excluded from the diff.
    """
    record_cols = [*DELIVERY_KEY, *EXAM_FIELDS_SCHEMA.names]
    old_df = stored.join(deliveries, DELIVERY_KEY, "left_semi")
    existing_keys_df = materialize(old_df.select(*DELIVERY_KEY).distinct())
    new_df = corrected.join(existing_keys_df, DELIVERY_KEY, "left_semi")
    return (
        old_df.select(*record_cols, F.lit(True).alias("is_old"))
        .union(new_df.select(*record_cols, F.lit(False)))
        .groupBy(*record_cols)
        .agg(
            F.count_if("is_old").alias("old_copies"),
            F.count_if(~F.col("is_old")).alias("new_copies"),
        )
        .filter(F.col("old_copies") != F.col("new_copies"))
    )


def compute_reporting_delays(raw_exams: DataFrame) -> DataFrame:
    """Summarize collection-to-load delays per hospital: future-dated and late rows, median and p95.

    The percentiles are exact. They are computed from a histogram of delays in days, which
    stays small even for the largest hospital.
    """
    dated_df = raw_exams.filter(F.isnotnull("dt_coleta"))
    delay, row_count = F.col("value"), F.col("copies")

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, row_count).otherwise(0)

    def percentile(percent: int) -> Column:
        is_within_percentile = F.col("before") * 100 < F.col("usable") * percent
        return F.max(F.when((delay >= 0) & is_within_percentile, delay))

    return (
        histogram(dated_df, [HOSPITAL_COLUMN], F.datediff("data_carga", "dt_coleta"))
        .withColumn(
            "before",
            preceding_weight_sum(row_count_if(delay >= 0), [HOSPITAL_COLUMN], [delay]),
        )
        .withColumn(
            "usable",
            F.sum(row_count_if(delay >= 0)).over(Window.partitionBy(HOSPITAL_COLUMN)),
        )
        .groupBy(HOSPITAL_COLUMN)
        .agg(
            F.sum(row_count).alias("dated_rows"),
            F.sum(row_count_if(delay < 0)).alias("future_rows"),
            F.sum(row_count_if(delay > LATE_THRESHOLD_DAYS)).alias("late_rows"),
            percentile(50).alias("median_days"),
            percentile(95).alias("p95_days"),
        )
    )


def find_missing_months(raw_tables: TablesByKind) -> DataFrame:
    """Return the months in which a hospital's patient or exam data is missing.

    Data is expected every month from the hospital's first load through the latest load of any
    hospital.
    """
    monthly_loads_df = materialize(
        _union_tables(raw_tables, HOSPITAL_COLUMN, "data_carga")
        .groupBy(HOSPITAL_COLUMN, month_start("data_carga").alias("month_start"))
        .agg(
            F.bool_or(F.col("table_name") == PATIENTS.role).alias("has_patients"),
            F.bool_or(F.col("table_name") == EXAMS.role).alias("has_exams"),
            F.max("data_carga").alias("last_load"),
        )
    )
    months = F.sequence(
        "first_month", "last_month", F.make_ym_interval(months=F.lit(1))
    )
    expected_months_df = (
        monthly_loads_df.groupBy(HOSPITAL_COLUMN)
        .agg(F.min("month_start").alias("first_month"))
        .withColumn("last_month", monthly_loads_df.agg(F.max("month_start")).scalar())
        .select(HOSPITAL_COLUMN, F.explode(months).alias("month_start"))
    )
    preceding_window = (
        Window.partitionBy(HOSPITAL_COLUMN)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        expected_months_df.join(
            monthly_loads_df, [HOSPITAL_COLUMN, "month_start"], "left"
        )
        .fillna(False)
        .withColumn("previous_load", F.max("last_load").over(preceding_window))
        .filter(~(F.col("has_patients") & F.col("has_exams")))
        .drop("last_load")
    )


def _union_tables(tables: TablesByKind, *columns: str) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(kind.role).alias("table_name"), *columns)
        for kind, df in tables.items()
    )
    return reduce(DataFrame.union, tagged_dfs)
