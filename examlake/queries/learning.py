"""Queries that train and apply machine learning models."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from examlake.models import blood, demand, identity, nowcast, vocabulary
from examlake.queries.inputs import hot_exams, create_empty_lake, raw
from examlake.records import EXAMS
from examlake.reports.results import pivot_blood_counts
from examlake.sources import folders

TEST_START_DATE = date(2021, 2, 1)
FORECAST_HISTORY_RANGE = (date(2020, 3, 1), date(2021, 3, 14))
NOWCAST_DATE = date(2021, 3, 4)

log = logging.getLogger(__name__)


def link_reissued_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link patient IDs that refer to the same person within a hospital."""
    return identity.link_patient_ids(hot_exams(spark, data_dir))


def predict_positive_from_blood_count(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Train and evaluate a model that predicts positive tests from blood counts; score all rows.

    Metrics are logged and written to ``report_folder`` (must not exist yet; default: a new lake).
    """
    scored = blood.score_positivity(
        blood.build_labelled_blood_counts(hot_exams(spark, data_dir), TEST_START_DATE)
    )
    report_folder = (
        report_folder or f"{create_empty_lake(spark).root}/reports/positivity_model"
    )
    blood.evaluate_on_test_set(scored).write.parquet(report_folder)
    metrics = spark.read.parquet(folders.literal(report_folder)).first().asDict()
    log.info(
        "positivity model on the test rows, as written to %s: %s",
        report_folder,
        metrics,
    )
    return scored


def cluster_blood_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the complete blood counts into five profiles."""
    return blood.cluster_profiles(pivot_blood_counts(hot_exams(spark, data_dir)))


def forecast_daily_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a two-week forecast of each hospital's daily patient count against actuals."""
    return demand.backtest(hot_exams(spark, data_dir), *FORECAST_HISTORY_RANGE)


def nowcast_recent_cases(
    spark: SparkSession, data_dir: str, as_of: date = NOWCAST_DATE
) -> DataFrame:
    """Adjust the last eight weeks' case counts for reporting delay and compare with actuals."""
    return nowcast.backtest(raw(spark, data_dir, EXAMS), as_of)


def harmonise_lab_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn canonical names, units and result terms, and map every accepted exam to them."""
    exams = hot_exams(spark, data_dir)
    return vocabulary.apply_vocabulary(exams, vocabulary.learn_vocabulary(exams))


def lab_vocabulary_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learned mapping of each hospital's names and units, for review by a lab."""
    return vocabulary.learn_measures(hot_exams(spark, data_dir))
