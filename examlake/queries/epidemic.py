"""Epidemiology queries."""

from pyspark.sql import DataFrame, SparkSession

from examlake.queries.inputs import LOAD_TIME, hot_exams, read_current_patients
from examlake.reports import epidemiology


def weekly_positivity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly positivity rate among tested patients, by state."""
    return epidemiology.compute_weekly_positivity(
        read_current_patients(spark, data_dir), hot_exams(spark, data_dir)
    )


def daily_cases_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily new cases, the seven-day moving average and running total per municipality."""
    return epidemiology.compute_epidemic_curve(
        read_current_patients(spark, data_dir), hot_exams(spark, data_dir)
    )


def age_sex_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients, tested patients and positive patients by route, age band and sex."""
    exams = hot_exams(spark, data_dir)
    return epidemiology.count_by_age_and_sex(
        read_current_patients(spark, data_dir), exams, LOAD_TIME.year
    )


def time_to_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days from each patient's first positive test to the next negative one."""
    return epidemiology.compute_clearance_times(hot_exams(spark, data_dir))


def clearance_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hospital's survival curve: the share of cases still positive by elapsed days."""
    return epidemiology.compute_clearance_curve(hot_exams(spark, data_dir))


def antibody_after_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each antibody result to the patient's most recent positive test."""
    return epidemiology.match_antibodies_to_positive_tests(hot_exams(spark, data_dir))


def infection_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's positive tests into infection episodes to count reinfections."""
    return epidemiology.find_infection_episodes(hot_exams(spark, data_dir))
