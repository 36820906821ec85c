"""Queries on exam volumes and lab results."""

from pyspark.sql import DataFrame, SparkSession

from examlake.queries.inputs import hot_exams, hot_patients
from examlake.reports import markers, results, volumes


def exam_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exams and patients by hospital, origin and month, with subtotals and a grand total."""
    return volumes.rollup(hot_exams(spark, data_dir))


def top_exams_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most ordered exams in each state."""
    return volumes.rank_top_exams(
        hot_patients(spark, data_dir), hot_exams(spark, data_dir)
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct patient counts for each exam."""
    return volumes.estimate_distinct_patients(hot_exams(spark, data_dir))


def numeric_result_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results that are plain numbers or use a decimal comma, by hospital and exam."""
    return results.count_number_formats(hot_exams(spark, data_dir))


def analyte_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exams, analytes and units in use, and flag analytes reported in multiple units."""
    return results.build_analyte_catalog(hot_exams(spark, data_dir))


def approx_frequent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find result values that occur in at least 0.1% of exams."""
    return results.find_frequent_results(hot_exams(spark, data_dir))


def out_of_range_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List numeric results that fall outside their reported reference range."""
    return results.find_out_of_range_results(hot_exams(spark, data_dir))


def blood_count_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot blood counts from one row per analyte to one row per patient and day."""
    return results.pivot_blood_counts(hot_exams(spark, data_dir))


def latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous results for each patient and analyte."""
    return results.get_latest_results(hot_exams(spark, data_dir))


def contradictory_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find analytes with conflicting results for the same patient and day."""
    return results.find_conflicting_results(hot_exams(spark, data_dir))


def result_delta_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that changed more than threefold within a week, a possible specimen mix-up."""
    return results.find_delta_check_failures(hot_exams(spark, data_dir))


def approx_result_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the central 95% range of every analyte."""
    return results.estimate_percentiles(hot_exams(spark, data_dir))


def analyte_monthly_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's analyte medians month over month to detect drift."""
    return results.compute_monthly_drift(hot_exams(spark, data_dir))


def trimmed_reference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each analyte's reference interval by iteratively trimming outliers."""
    return results.estimate_reference_intervals(hot_exams(spark, data_dir))


def analytes_by_test_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each analyte's values between days with a positive and a negative virus test."""
    return markers.compare_analytes_by_test_result(hot_exams(spark, data_dir))
