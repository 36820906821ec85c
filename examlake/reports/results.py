"""Lab result reports: analytes, units and value distributions."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.dates import month_start
from examlake.functions.numbers import (
    is_comma_decimal,
    is_numeric_text,
    parse_number,
    parse_range,
)
from examlake.functions.text import (
    DIGEST_LENGTH,
    is_present,
    normalize_text,
    hash_long_key,
    strip_accents,
)
from examlake.operators.columns import weighted_mode, with_column_no_pushdown
from examlake.operators.joins import skew_aware_lookup
from examlake.operators.ranking import MEDIAN_RANKS, histogram, order_statistics
from examlake.operators.skew import null_safe_lookup
from examlake.operators.trimming import trim_outliers
from examlake.records import PLACEHOLDER_IDS
from examlake.schemas import HOSPITAL_COLUMN, MEASURE_KEY, PATIENT_KEY, VISIT_KEY
from examlake.sources.scratch import materialize

# The blood count exam name, and its analytes in lower case and without accents.
BLOOD_COUNT_EXAM = "Hemograma"
BLOOD_ANALYTES = [
    "hemoglobina",
    "hematocrito",
    "leucocitos",
    "neutrofilos",
    "linfocitos",
    "monocitos",
    "eosinofilos",
    "plaquetas",
]

PERCENTILES = {"p025": 0.025, "p500": 0.5, "p975": 0.975}

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def get_numeric_results(hot_exams: DataFrame) -> DataFrame:
    """Return the exams whose entire result is a number, parsed into ``result_value``."""
    parsed_df = with_column_no_pushdown(
        hot_exams, "result_value", parse_number(F.col("de_resultado"))
    )
    return parsed_df.filter(F.isnotnull("result_value"))


def count_number_formats(hot_exams: DataFrame) -> DataFrame:
    """Count plain numeric, decimal-comma and other results per hospital and exam."""
    result = F.col("de_resultado")
    number_format = F.when(is_numeric_text(result), "numeric").when(
        is_comma_decimal(result), "comma"
    )
    count_aggs = (
        F.count_if(F.col("form") == name).alias(f"{name}_rows")
        for name in ("numeric", "comma", "other")
    )
    classified_df = hot_exams.withColumn("form", number_format.otherwise("other"))
    return classified_df.groupBy(HOSPITAL_COLUMN, "de_exame").agg(*count_aggs)


def build_analyte_catalog(hot_exams: DataFrame) -> DataFrame:
    """List each exam, analyte and unit with its most common range and a unit conflict flag."""
    reference_range = F.col("de_valor_referencia")
    unit = F.col("cd_unidade")
    counts_df = materialize(
        hot_exams.groupBy(*MEASURE_KEY, HOSPITAL_COLUMN, reference_range).count()
    )
    totals_df = counts_df.groupBy(*MEASURE_KEY).agg(
        F.sum("count").alias("exam_rows"),
        F.count_distinct(HOSPITAL_COLUMN).alias("hospitals"),
    )
    ranges_df = (
        counts_df.filter(is_present(reference_range))
        .groupBy(*MEASURE_KEY, reference_range)
        .agg(F.sum("count").alias("count"))
        .groupBy(*MEASURE_KEY)
        .agg(weighted_mode(reference_range, F.col("count")).alias("usual_range"))
    )
    analyte_key = ["de_exame", "de_analito"]
    conflicts_df = counts_df.groupBy(*analyte_key).agg(
        (F.count_distinct(F.when(is_present(unit), unit)) > 1).alias("unit_conflict")
    )
    return null_safe_lookup(
        null_safe_lookup(totals_df, ranges_df, MEASURE_KEY, "left"),
        conflicts_df,
        analyte_key,
    )


def find_frequent_results(hot_exams: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find the exam and result text pairs that account for at least ``1 / one_in`` of all exams.

    The counts are exact. Frequent texts are partially aggregated before the shuffle, and long
    ones are shuffled as digests. Unlike a sketch, this needs no final merge of every task's
    summary.
    """
    result_key = hash_long_key(F.col("de_resultado")).alias("result_key")
    counts_df = hot_exams.groupBy("de_exame", result_key).agg(
        F.count("*").alias("estimated_rows")
    )
    total_rows = counts_df.agg(F.sum("estimated_rows")).scalar()
    frequent_df = materialize(
        counts_df.filter(F.col("estimated_rows") * one_in >= total_rows)
    )
    restored_df = restore_result_text(frequent_df, "result_key", hot_exams)
    return restored_df.select(
        "de_exame", F.col("result_key").alias("de_resultado"), "estimated_rows"
    )


def restore_result_text(df: DataFrame, key_col: str, hot_exams: DataFrame) -> DataFrame:
    """Replace the ``hash_long_key`` digests in ``key_col`` with the original result text.

    ``df`` should be materialized. The exams are rescanned only if at least one key is a digest.
    """
    digests_df = (
        df.filter(F.octet_length(key_col) == DIGEST_LENGTH).select(key_col).distinct()
    )
    if digests_df.isEmpty():
        return df
    result = F.col("de_resultado")
    texts_df = hot_exams.select(
        hash_long_key(result).alias(key_col), result.alias("_text")
    )
    joined_df = df.join(
        skew_aware_lookup(texts_df, digests_df, [key_col]).distinct(), key_col, "left"
    )
    return joined_df.withColumn(key_col, F.coalesce("_text", key_col)).select(
        *df.columns
    )


def find_out_of_range_results(hot_exams: DataFrame) -> DataFrame:
    """Return numeric results outside their reported reference range, flagged low or high."""
    results_df = get_numeric_results(hot_exams).withColumn(
        "range_text", normalize_text(F.col("de_valor_referencia"))
    )
    value = F.col("result_value")
    low = F.col("range.low")
    high = F.col("range.high")
    too_low = (value < low) | (F.col("range.strict") & (value == low))
    too_high = (value > high) | (F.col("range.strict") & (value == high))
    return (
        with_column_no_pushdown(results_df, "range", parse_range(F.col("range_text")))
        .filter(too_low | too_high)
        .select(
            *VISIT_KEY,
            *MEASURE_KEY,
            value,
            low.alias("range_low"),
            high.alias("range_high"),
            F.when(too_low, "low").otherwise("high").alias("flag"),
        )
    )


def pivot_blood_counts(hot_exams: DataFrame) -> DataFrame:
    """Pivot blood counts to one row per patient and day, with each analyte's mean or null."""
    blood_counts_df = hot_exams.filter(
        (F.col("de_exame") == BLOOD_COUNT_EXAM) & F.isnotnull("dt_coleta")
    )
    mean_aggs = (
        F.avg(F.when(F.col("analyte") == name, F.col("result_value"))).alias(name)
        for name in BLOOD_ANALYTES
    )
    return (
        with_column_no_pushdown(
            get_numeric_results(blood_counts_df),
            "analyte",
            strip_accents(F.lower("de_analito")),
        )
        .filter(F.col("analyte").isin(BLOOD_ANALYTES))
        .groupBy(*VISIT_KEY)
        .agg(*mean_aggs)
    )


def get_latest_results(hot_exams: DataFrame) -> DataFrame:
    """Return each patient's latest result per analyte and that of the previous collection day.

    Only the most recently loaded result of each day is kept, so the window sees one row per day.
    """
    series_key = [*PATIENT_KEY, "de_exame", "de_analito"]
    date_window = Window.partitionBy(*series_key).orderBy("last_date")
    last_loaded_result = F.max(F.struct("data_carga", "de_resultado"))["de_resultado"]
    return (
        hot_exams.filter(F.isnotnull("dt_coleta"))
        .groupBy(*series_key, F.col("dt_coleta").alias("last_date"))
        .agg(last_loaded_result.alias("last_result"))
        .select(
            "*",
            F.lag("last_date").over(date_window).alias("previous_date"),
            F.lag("last_result").over(date_window).alias("previous_result"),
            F.row_number().over(date_window).cast("bigint").alias("collection_days"),
            F.lead("last_date").over(date_window).alias("next_date"),
        )
        .filter(F.isnull("next_date"))
        .drop("next_date")
    )


def find_conflicting_results(
    hot_exams: DataFrame, placeholder_ids: Collection[str] = PLACEHOLDER_IDS
) -> DataFrame:
    """Find analytes with different results for the same patient, day and unit.

    Numbers are compared by value, so a resend with another decimal separator is not a conflict.
    ``one_result`` and ``other_result`` are two of the conflicting results. ``is_placeholder`` flags
    ids shared by many people, whose results are expected to differ.
    """
    result = F.col("de_resultado")
    number = F.col("number")
    normalized_result = F.struct(number, F.when(number.isNull(), result).alias("words"))
    dated_df = hot_exams.filter(
        F.isnotnull("dt_coleta") & is_present(F.col("de_analito"))
    )
    return (
        with_column_no_pushdown(dated_df, "number", parse_number(result) + 0.0)
        .groupBy(*VISIT_KEY, *MEASURE_KEY)
        .agg(
            F.count_distinct(normalized_result).alias("different_results"),
            F.count("*").alias("exam_rows"),
            F.min(F.struct(number, result))["de_resultado"].alias("one_result"),
            F.max(F.struct(number, result))["de_resultado"].alias("other_result"),
        )
        .filter(F.col("different_results") > 1)
        .withColumn("is_placeholder", F.col("id_paciente").isin(*placeholder_ids))
    )


def find_delta_check_failures(
    hot_exams: DataFrame,
    within_days: int = 7,
    max_ratio: float = 3.0,
    placeholder_ids: Collection[str] = PLACEHOLDER_IDS,
) -> DataFrame:
    """Find positive values that changed by more than ``max_ratio`` times since a recent sample.

    Such a change usually indicates a specimen or unit mix-up, unless the id is shared by many
    people, which ``is_placeholder`` flags. The most recently loaded value of each day is used.
    """
    date_window = Window.partitionBy(*PATIENT_KEY, *MEASURE_KEY).orderBy("dt_coleta")
    value = F.col("result_value")
    previous_value = F.col("previous_value")
    return (
        get_numeric_results(
            hot_exams.filter(F.isnotnull("dt_coleta") & is_present(F.col("de_analito")))
        )
        .filter(value > 0)
        .groupBy(*VISIT_KEY, *MEASURE_KEY)
        .agg(F.max(F.struct("data_carga", value))["result_value"].alias("result_value"))
        .withColumn("previous_date", F.lag("dt_coleta").over(date_window))
        .withColumn("previous_value", F.lag(value).over(date_window))
        .filter(F.datediff("dt_coleta", "previous_date") <= within_days)
        .filter(
            F.greatest(value, previous_value)
            > max_ratio * F.least(value, previous_value)
        )
        .withColumn("is_placeholder", F.col("id_paciente").isin(*placeholder_ids))
    )


def estimate_percentiles(hot_exams: DataFrame) -> DataFrame:
    """Estimate the median and central 95% range per analyte and unit using quantile sketches."""
    estimates = F.percentile_approx(
        "result_value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        get_numeric_results(hot_exams)
        .groupBy(*MEASURE_KEY)
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def compute_monthly_drift(hot_exams: DataFrame, min_values: int = 10) -> DataFrame:
    """Compare the exact monthly median per hospital and analyte with the previous month's."""
    series_key = [HOSPITAL_COLUMN, *MEASURE_KEY]
    group_cols = [*series_key, "month_start"]
    dated_df = get_numeric_results(hot_exams.filter(F.isnotnull("dt_coleta")))
    dated_df = dated_df.withColumn("month_start", month_start("dt_coleta"))
    histogram_df = materialize(histogram(dated_df, group_cols, F.col("result_value")))
    month_window = Window.partitionBy(*series_key).orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(month_window), 1) == F.col(
        "month_start"
    )
    return (
        order_statistics(histogram_df, group_cols, MEDIAN_RANKS)
        .filter(F.col("value_count") >= min_values)
        .select(
            *group_cols,
            "value_count",
            ((F.col("lower") + F.col("upper")) / 2).alias("median_value"),
        )
        .withColumn(
            "previous_median",
            F.when(is_consecutive, F.lag("median_value").over(month_window)),
        )
        .filter(F.isnotnull("previous_median"))
        .withColumn("ratio", F.try_divide("median_value", "previous_median"))
    )


def estimate_reference_intervals(
    hot_exams: DataFrame,
    min_values: int = 30,
    max_deviations: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Estimate each analyte's typical value and spread from its results after trimming outliers."""
    histogram_df = materialize(
        histogram(get_numeric_results(hot_exams), MEASURE_KEY, F.col("result_value"))
    )
    trimmed_df = trim_outliers(histogram_df, MEASURE_KEY, max_deviations, max_passes)
    return trimmed_df.filter(F.col("value_count") >= min_values)
