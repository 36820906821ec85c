"""Comparison of lab values between patients with positive and negative virus tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.operators.joins import merge_join
from examlake.operators.ranking import (
    MEDIAN_RANKS,
    order_statistics,
    with_skew_aware_prefix_sum,
)
from examlake.operators.skew import SKEW_THRESHOLD_ROWS, null_safe_lookup
from examlake.reports.epidemiology import get_virus_tests
from examlake.reports.results import get_numeric_results
from examlake.schemas import MEASURE_KEY, VISIT_KEY
from examlake.sources.scratch import materialize


def compare_analytes_by_test_result(
    hot_exams: DataFrame, heavy_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Compare each analyte's values between days with a positive virus test and all-negative days.

    ``share_higher`` is the area under the ROC curve: the share of positive-negative pairs in which
    the positive day's value is greater, with ties counting half. It is computed from the running
    count of negative-day values over each histogram, which avoids generating the pairs. Values
    are deduplicated per patient and day.
    """
    test_days_df = (
        get_virus_tests(hot_exams)
        .groupBy(*VISIT_KEY)
        .agg(F.bool_or("positive").alias("positive"))
    )
    # Adding zero normalises -0.0 to 0.0.
    value = (F.col("result_value") + 0.0).alias("value")
    dated_df = get_numeric_results(hot_exams.filter(F.isnotnull("dt_coleta")))
    values_df = materialize(dated_df.select(*VISIT_KEY, *MEASURE_KEY, value).distinct())
    counts_df = materialize(
        merge_join(
            materialize(test_days_df), values_df, VISIT_KEY, heavy_rows=heavy_rows
        )
        .groupBy(*MEASURE_KEY, "value")
        .agg(
            F.count_if("positive").alias("positive"),
            F.count_if(~F.col("positive")).alias("negative"),
        )
    )

    ranked_df = with_skew_aware_prefix_sum(
        counts_df, F.col("negative"), MEASURE_KEY, ["value"], heavy_rows
    )
    u_statistic = F.sum(F.col("positive") * (F.col("position") + F.col("negative") / 2))
    auc = F.try_divide(F.try_divide(u_statistic, F.sum("positive")), F.sum("negative"))
    auc_df = ranked_df.groupBy(*MEASURE_KEY).agg(auc.alias("share_higher"))

    outcomes = ["positive", "negative"]
    histograms_df = counts_df.unpivot(
        [*MEASURE_KEY, "value"], outcomes, "side", "copies"
    )
    median_bounds_df = order_statistics(
        histograms_df.filter(F.col("copies") > 0),
        [*MEASURE_KEY, "side"],
        MEDIAN_RANKS,
        heavy_rows,
    )
    metrics = {
        "values": F.col("value_count"),
        "median": (F.col("lower") + F.col("upper")) / 2,
    }
    summary_df = median_bounds_df.groupBy(*MEASURE_KEY).agg(
        *(
            F.max(F.when(F.col("side") == outcome, metric)).alias(f"{outcome}_{name}")
            for name, metric in metrics.items()
            for outcome in outcomes
        )
    )
    return null_safe_lookup(
        summary_df, auc_df.filter(F.isnotnull("share_higher")), MEASURE_KEY
    )
