"""Epidemiological reports based on virus and antibody tests.

``patients`` arguments hold one current record per patient. Tests are aggregated to one row per
patient and day before any window or array is built, so the number of days bounds their size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.dates import week_start
from examlake.functions.numbers import age_band, age_in_year
from examlake.operators.columns import with_column_no_pushdown
from examlake.plans.serve import route
from examlake.schemas import HOSPITAL_COLUMN, PATIENT_KEY, VISIT_KEY

# The virus test and antibody analyte names, each with its two normalised conclusive results.
VIRUS_TEST = "RT-PCR"
DETECTED = "detectado"
NOT_DETECTED = "não detectado"
ANTIBODY = "igg"
REACTIVE = "reagente"
NOT_REACTIVE = "não reagente"

REINFECTION_GAP_DAYS = 90


def is_virus_detected() -> Column:
    """Return true for a positive virus test, false for a negative one and null otherwise."""
    return F.when(
        F.col("de_exame") == VIRUS_TEST, _result_to_boolean(DETECTED, NOT_DETECTED)
    )


def get_virus_tests(hot_exams: DataFrame) -> DataFrame:
    """Return the patient key, ``dt_coleta`` and ``positive`` of dated, conclusive virus tests."""
    tests_df = hot_exams.filter(
        (F.col("de_exame") == VIRUS_TEST) & F.isnotnull("dt_coleta")
    )
    return (
        with_column_no_pushdown(tests_df, "positive", is_virus_detected())
        .filter(F.isnotnull("positive"))
        .select(*VISIT_KEY, "positive")
    )


def compute_weekly_positivity(patients: DataFrame, hot_exams: DataFrame) -> DataFrame:
    """Compute the share of tested patients who were positive, by state and week."""
    return (
        get_virus_tests(hot_exams)
        .groupBy(*PATIENT_KEY, week_start("dt_coleta").alias("week_start"))
        .agg(F.bool_or("positive").alias("positive"))
        .join(patients, PATIENT_KEY)
        .groupBy("cd_uf", "week_start")
        .agg(*_test_count_aggs())
        .withColumn("positivity", F.col("positive_patients") / F.col("tested_patients"))
    )


def compute_epidemic_curve(patients: DataFrame, hot_exams: DataFrame) -> DataFrame:
    """Compute daily new cases per municipality, with a seven-day average and a running total."""
    location_cols = ["cd_uf", "cd_municipio"]
    date_window = Window.partitionBy(*location_cols).orderBy(F.unix_date("case_date"))
    return (
        get_virus_tests(hot_exams)
        .filter("positive")
        .groupBy(*PATIENT_KEY)
        .agg(F.min("dt_coleta").alias("case_date"))
        .join(patients, PATIENT_KEY)
        .groupBy(*location_cols, "case_date")
        .agg(F.count("*").alias("new_cases"))
        .select(
            "*",
            (F.sum("new_cases").over(date_window.rangeBetween(-6, 0)) / 7).alias(
                "average_7d"
            ),
            F.sum("new_cases").over(date_window).alias("total_cases"),
        )
    )


def count_by_age_and_sex(
    patients: DataFrame, hot_exams: DataFrame, year: int
) -> DataFrame:
    """Count total, tested and positive patients by route, ten-year age band and sex."""
    tested_df = (
        get_virus_tests(hot_exams)
        .groupBy(*PATIENT_KEY)
        .agg(F.bool_or("positive").alias("positive"))
    )
    band = age_band(age_in_year(year, F.col("aa_nascimento")))
    return (
        patients.join(tested_df, PATIENT_KEY, "left")
        .groupBy(route(), band.alias("age_band"), "ic_sexo")
        .agg(F.count("*").alias("patients"), *_test_count_aggs())
    )


def compute_clearance_times(hot_exams: DataFrame) -> DataFrame:
    """Compute the days from each patient's first positive test to the next all-negative day."""
    test_date = F.col("dt_coleta")
    first_positive = F.min(F.when(F.col("positive"), test_date)).over(
        Window.partitionBy(*PATIENT_KEY)
    )
    first_negative = F.min(
        F.when(~F.col("positive") & (test_date > F.col("first_positive")), test_date)
    )
    return (
        get_virus_tests(hot_exams)
        .groupBy(*VISIT_KEY)
        .agg(F.bool_or("positive").alias("positive"))
        .withColumn("first_positive", first_positive)
        .filter(F.isnotnull("first_positive"))
        .groupBy(*PATIENT_KEY, "first_positive")
        .agg(
            first_negative.alias("first_negative"),
            F.datediff(first_negative, "first_positive").alias("days_to_negative"),
            F.max(test_date).alias("last_tested"),
        )
    )


def compute_clearance_curve(hot_exams: DataFrame) -> DataFrame:
    """Estimate the share of cases still positive, by hospital and days since the first positive.

    Uses the Kaplan-Meier estimator. A case that never tested negative is at risk until its last
    test and is then censored; excluding such cases would underestimate the time to clearance.
    """
    days_window = Window.partitionBy(HOSPITAL_COLUMN).orderBy("days")
    at_risk_window = days_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    follow_up_days = F.coalesce(
        "days_to_negative", F.datediff("last_tested", "first_positive")
    )
    conditional_survival = 1 - F.col("cleared") / F.col("at_risk")
    return (
        compute_clearance_times(hot_exams)
        .groupBy(HOSPITAL_COLUMN, follow_up_days.alias("days"))
        .agg(
            F.count("first_negative").alias("cleared"),
            F.count_if(F.isnull("first_negative")).alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(F.col("cleared") + F.col("censored")).over(at_risk_window)
        )
        .withColumn("still_positive", F.product(conditional_survival).over(days_window))
    )


def match_antibodies_to_positive_tests(hot_exams: DataFrame) -> DataFrame:
    """Match each daily antibody result to the patient's latest positive test as of that day.

    A single window covers both result types, so this as-of match needs no join.
    """
    is_antibody = F.lower("de_analito") == ANTIBODY
    cumulative_window = Window.partitionBy(*PATIENT_KEY).orderBy("dt_coleta")
    last_positive = F.max(F.when(F.col("positive"), F.col("dt_coleta"))).over(
        cumulative_window
    )
    return (
        hot_exams.filter(F.isnotnull("dt_coleta"))
        .filter((F.col("de_exame") == VIRUS_TEST) | is_antibody)
        .groupBy(*VISIT_KEY)
        .agg(
            F.bool_or(
                F.when(is_antibody, _result_to_boolean(REACTIVE, NOT_REACTIVE))
            ).alias("reactive"),
            F.bool_or(is_virus_detected()).alias("positive"),
        )
        .select(*VISIT_KEY, "reactive", last_positive.alias("last_positive"))
        .filter(F.isnotnull("reactive"))
        .withColumn("days_since_positive", F.datediff("dt_coleta", "last_positive"))
    )


def find_infection_episodes(
    hot_exams: DataFrame, gap_days: int = REINFECTION_GAP_DAYS
) -> DataFrame:
    """Group each patient's positive tests into episodes that start at least ``gap_days`` apart.

    Each start date depends on the previous one, which a window function cannot express, so the
    start dates are computed by a fold over the patient's distinct positive test dates.
    """

    def append_episode_start(acc: Column, day: Column) -> Column:
        is_new_episode = F.datediff(day, F.element_at(acc, -1)) >= gap_days
        return F.when(is_new_episode, F.array_append(acc, day)).otherwise(acc)

    start_dates = F.aggregate("days", F.slice("days", 1, 1), append_episode_start)
    episode_days = F.filter(
        "days", lambda day: F.datediff(day, "start_date").between(0, gap_days - 1)
    )
    return (
        get_virus_tests(hot_exams)
        .filter("positive")
        .groupBy(*PATIENT_KEY)
        .agg(F.sort_array(F.collect_set("dt_coleta")).alias("days"))
        .select("*", F.posexplode(start_dates).alias("index", "start_date"))
        .select(
            *PATIENT_KEY,
            (F.col("index") + 1).alias("episode_no"),
            "start_date",
            F.array_max(episode_days).alias("last_positive"),
            F.size(episode_days).cast("bigint").alias("positive_days"),
        )
    )


def _result_to_boolean(true_value: str, false_value: str) -> Column:
    result = F.col("de_resultado")
    return F.when(result.isin(true_value, false_value), result == true_value)


def _test_count_aggs() -> list[Column]:
    return [
        F.count("positive").alias("tested_patients"),
        F.count_if("positive").alias("positive_patients"),
    ]
