"""Forecast the number of patients each hospital will sample per day.

A forecast is the product of three components, each a simple aggregate of the daily counts:

- level: an exponentially weighted average of the hospital's past weeks, shifted towards the
  latest week when that differs significantly, as when a hospital stops or resumes reporting;
- trend: the weekly growth rate across all hospitals that have reported consistently;
- seasonality: the weekday's share of the hospital's week, shrunk towards the pooled share.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.schemas import HOSPITAL_COLUMN
from examlake.sources.scratch import materialize

# Weight of each week relative to the following week.
DECAY_FACTOR = 0.7
# Standard deviations by which the latest week must differ to count as a level shift.
OUTLIER_THRESHOLD = 2.0
# Growth compares two windows of TREND_WEEKS weeks and is damped by the exponent TREND_DAMPING.
TREND_WEEKS, TREND_DAMPING = 3, 0.5
# Prior strength: the patient count at which observed data and the pooled estimate weigh equally.
PRIOR_PATIENTS = 300


def count_daily_patients(
    hot_exams: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count distinct ``patients`` per hospital and ``day``, omitting days with none."""
    return (
        hot_exams.filter(F.col("dt_coleta").between(first_day, last_day))
        .groupBy(HOSPITAL_COLUMN, F.col("dt_coleta").alias("day"))
        .agg(F.count_distinct("id_paciente").alias("patients"))
    )


def forecast(history_df: DataFrame, last_day: date, horizon_days: int) -> DataFrame:
    """Return a daily ``forecast`` after ``last_day`` per hospital in ``count_daily_patients``."""
    hospital_stats_df = _summarize_history(history_df, last_day)
    network_stats = hospital_stats_df.agg(
        F.struct(_damped_growth_rate(), _pooled_shares())
    ).scalar()
    forecast_dates = F.sequence(
        F.lit(last_day + timedelta(1)), F.lit(last_day + timedelta(horizon_days))
    )

    growth = F.col("network.growth")
    weekday = F.weekday("forecast_date")
    expected = F.col("usual_week") * F.pow(growth, DECAY_FACTOR / (1 - DECAY_FACTOR))
    residual = F.col("latest_week") - expected
    shift_weight = F.greatest(
        1 - F.try_divide(OUTLIER_THRESHOLD**2 * expected, residual * residual),
        F.lit(0.0),
    )
    weekday_share = (
        F.get("by_weekday", weekday) + PRIOR_PATIENTS * F.get("network.shares", weekday)
    ) / (F.col("total") + PRIOR_PATIENTS)
    weeks_ahead = (F.datediff("forecast_date", F.lit(last_day)) + 3) / 7
    return (
        hospital_stats_df.withColumn("network", network_stats)
        .withColumn("forecast_date", F.explode(forecast_dates))
        .select(
            HOSPITAL_COLUMN,
            "forecast_date",
            (
                (expected + shift_weight * residual)
                * F.pow(growth, weeks_ahead)
                * weekday_share
            ).alias("forecast"),
        )
    )


def backtest(
    hot_exams: DataFrame, first_day: date, last_day: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast from the given date range and join the ``actual`` counts that followed it."""
    counts_df = materialize(
        count_daily_patients(hot_exams, first_day, last_day + timedelta(horizon_days))
    )
    in_history = F.col("day") <= last_day
    actual_df = counts_df.filter(~in_history).toDF(
        HOSPITAL_COLUMN, "forecast_date", "actual"
    )
    return (
        forecast(counts_df.filter(in_history), last_day, horizon_days)
        .join(actual_df, [HOSPITAL_COLUMN, "forecast_date"], "left")
        .fillna(0, "actual")
        .select(*actual_df.columns, "forecast")
    )


def _summarize_history(history_df: DataFrame, last_day: date) -> DataFrame:
    """Aggregate to one row per hospital. Weeks count back from ``last_day``, starting at 0."""
    weeks_ago = F.floor(F.datediff(F.lit(last_day), "day") / 7)

    def sum_patients_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("patients")).otherwise(0))

    total_weight = (1 - F.pow(DECAY_FACTOR, F.max(weeks_ago) + 1)) / (1 - DECAY_FACTOR)
    weekly_totals = [
        sum_patients_if(weeks_ago == lag) for lag in range(2 * TREND_WEEKS)
    ]
    has_all_weeks = F.least(*weekly_totals) > 0
    return history_df.groupBy(HOSPITAL_COLUMN).agg(
        (
            F.sum(F.col("patients") * F.pow(DECAY_FACTOR, weeks_ago)) / total_weight
        ).alias("usual_week"),
        weekly_totals[0].alias("latest_week"),
        F.when(has_all_weeks, sum(weekly_totals[:TREND_WEEKS]))
        .otherwise(0)
        .alias("later_span"),
        F.when(has_all_weeks, sum(weekly_totals[TREND_WEEKS:]))
        .otherwise(0)
        .alias("earlier_span"),
        F.array(*(sum_patients_if(F.weekday("day") == day) for day in range(7))).alias(
            "by_weekday"
        ),
        F.sum("patients").alias("total"),
    )


def _damped_growth_rate() -> Column:
    ratio = (F.sum("later_span") + PRIOR_PATIENTS) / (
        F.sum("earlier_span") + PRIOR_PATIENTS
    )
    return F.pow(ratio, TREND_DAMPING / TREND_WEEKS).alias("growth")


def _pooled_shares() -> Column:
    shares = (F.sum(F.get("by_weekday", day)) / F.sum("total") for day in range(7))
    return F.array(*shares).alias("shares")
