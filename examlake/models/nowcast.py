"""Adjust recent weekly case counts for late-arriving exams.

Each hospital has its own reporting lag. Days that a hospital has covered keep their reported
cases. Its remaining days are imputed from its baseline patient volume and the case rate of the
hospitals that have covered that week. The estimate therefore tracks a rising or falling
epidemic without extrapolating.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.dates import week_start
from examlake.plans.curate import get_hot_rows
from examlake.records import EXAMS
from examlake.reports.epidemiology import is_virus_detected
from examlake.schemas import HOSPITAL_COLUMN, PATIENT_KEY
from examlake.sources.scratch import materialize

# Lookback window, in weeks, for a hospital's baseline patient volume.
HISTORY_WEEKS = 26

# Weekly rates are shrunk towards the overall rate, weighted as this share of baseline volume.
PRIOR_SHARE = 0.02

_WEEK_KEY = [HOSPITAL_COLUMN, "week_start"]


def backtest(raw_exams: DataFrame, as_of: date, num_weeks: int = 8) -> DataFrame:
    """Compare the ``nowcast`` from rows loaded by ``as_of`` with ``final_cases`` from all rows."""
    estimates_df = nowcast(
        raw_exams.filter(F.col("data_carga") <= as_of), as_of, num_weeks
    )
    comparison_df = estimates_df.join(
        _count_weekly_cases(raw_exams, "final_cases"), _WEEK_KEY, "left"
    )
    return comparison_df.select(
        *_WEEK_KEY, "reported_cases", "final_cases", "nowcast"
    ).fillna(0)


def nowcast(raw_exams: DataFrame, as_of: date, num_weeks: int = 8) -> DataFrame:
    """Return ``reported_cases`` and ``nowcast`` per hospital for the last full weeks before ``as_of``."""
    last_week_start = as_of - timedelta(as_of.weekday() + 7)
    week_starts = F.explode(
        F.lit([last_week_start - timedelta(weeks=lag) for lag in range(num_weeks)])
    )
    coverage_df = materialize(
        _compute_weekly_coverage(
            raw_exams, last_week_start - timedelta(weeks=HISTORY_WEEKS)
        )
    )
    baseline = F.sum("patients") / F.sum("covered")
    hospital_weeks_df = materialize(
        raw_exams.select(HOSPITAL_COLUMN)
        .distinct()
        .join(
            coverage_df.groupBy(HOSPITAL_COLUMN).agg(baseline.alias("usual")),
            HOSPITAL_COLUMN,
            "left",
        )
        .withColumn("week_start", week_starts)
        .join(coverage_df.drop("patients"), _WEEK_KEY, "left")
        .join(_count_weekly_cases(raw_exams, "reported_cases"), _WEEK_KEY, "left")
        .fillna(0)
    )
    cases = F.sum("reported_cases")
    exposure = F.sum(F.col("usual") * F.col("covered"))
    overall_rate = hospital_weeks_df.agg(F.try_divide(cases, exposure)).scalar()
    prior_weight = PRIOR_SHARE * F.sum("usual")
    rates_df = hospital_weeks_df.groupBy("week_start").agg(
        F.try_divide(
            cases + prior_weight * overall_rate, exposure + prior_weight
        ).alias("rate")
    )
    imputed_cases = F.coalesce(
        (1 - F.col("covered")) * F.col("usual") * F.col("rate"), F.lit(0.0)
    )
    return hospital_weeks_df.join(rates_df, "week_start").select(
        *_WEEK_KEY,
        "reported_cases",
        (F.col("reported_cases") + imputed_cases).alias("nowcast")
    )


def _count_weekly_cases(raw_exams: DataFrame, output_col: str) -> DataFrame:
    """Count patients per hospital by the week of their first positive test."""
    return (
        get_hot_rows(raw_exams, EXAMS)
        .filter(is_virus_detected())
        .groupBy(*PATIENT_KEY)
        .agg(week_start(F.min("dt_coleta")).alias("week_start"))
        .groupBy(*_WEEK_KEY)
        .agg(F.count("*").alias(output_col))
    )


def _compute_weekly_coverage(raw_exams: DataFrame, start_date: date) -> DataFrame:
    """Return the patient count and coverage for each hospital and week with exams.

    Coverage is the fraction of the week up to and including the hospital's latest sample date.
    """
    recent_df = raw_exams.filter(
        F.col("dt_coleta").between(start_date, F.col("data_carga"))
    )
    weekly_df = recent_df.groupBy(
        HOSPITAL_COLUMN, week_start("dt_coleta").alias("week_start")
    ).agg(
        F.count_distinct("id_paciente").alias("patients"),
        F.max("dt_coleta").alias("latest"),
    )
    covered_days = (
        F.datediff(
            F.max("latest").over(Window.partitionBy(HOSPITAL_COLUMN)), "week_start"
        )
        + 1
    )
    return weekly_df.select(
        *_WEEK_KEY, "patients", F.least(covered_days / 7, F.lit(1.0)).alias("covered")
    )
