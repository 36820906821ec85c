"""Blood count models: virus test positivity prediction and profile clustering."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.operators.columns import all_of
from examlake.reports.epidemiology import get_virus_tests
from examlake.reports.results import BLOOD_ANALYTES, pivot_blood_counts
from examlake.schemas import VISIT_KEY
from examlake.sources.scratch import materialize

TRAIN, TEST = "train", "test"

# Clip z-scores to this limit: more extreme values are more likely typos than real findings.
FEATURE_LIMIT = 4.0

# Mean and standard deviation per analyte; None if the analyte was never measured.
Scaling = Mapping[str, tuple[float | None, float | None]]


@dataclass(frozen=True)
class PositivityModel:
    """A logistic regression on log-transformed, standardized blood count values.

    Holds only plain numbers, so it can be serialized to JSON and used to score new blood counts.
    """

    scaling: Scaling
    weights: Mapping[str, float]
    intercept: float

    def probability(self) -> Column:
        """Return the probability of a positive test for each row of ``pivot_blood_counts``."""
        terms = (
            self.weights[name] * feature
            for name, feature in _build_features(self.scaling).items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def build_labelled_blood_counts(
    hot_exams: DataFrame, test_start_date: date
) -> DataFrame:
    """Add the same-day virus test ``label`` and a date-based train/test ``subset`` to blood counts."""
    labels_df = (
        get_virus_tests(hot_exams)
        .groupBy(*VISIT_KEY)
        .agg(F.bool_or("positive").cast("int").alias("label"))
    )
    subset = F.when(F.col("dt_coleta") < test_start_date, TRAIN).otherwise(TEST)
    return (
        pivot_blood_counts(hot_exams)
        .join(labels_df, VISIT_KEY)
        .withColumn("subset", subset)
    )


def fit_positivity(train_df: DataFrame) -> PositivityModel:
    """Fit a ``PositivityModel`` on materialized blood counts with a ``label`` column.

    Iteratively reweighted least squares with light L2 regularization needs only a few passes.
    Falls back to the smoothed base rate unless both classes are present.
    """
    scaling = _fit_scaling(train_df, _log_transform_analytes())
    positives, total = train_df.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    if positives in (0, total):
        odds = (positives + 1) / (total - positives + 1)
        return PositivityModel(
            scaling, dict.fromkeys(BLOOD_ANALYTES, 0.0), math.log(odds)
        )
    features = array_to_vector(F.array(*_build_features(scaling).values()))
    regression = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4)
    model = regression.fit(train_df.withColumn("features", features))
    weights = dict(zip(BLOOD_ANALYTES, model.coefficients.toArray().tolist()))
    return PositivityModel(scaling, weights, model.intercept)


def score_positivity(labelled_df: DataFrame) -> DataFrame:
    """Fit on the training subset and predict a ``probability`` for every labelled blood count."""
    labelled_df = materialize(labelled_df)
    model = fit_positivity(labelled_df.filter(F.col("subset") == TRAIN))
    return labelled_df.select(
        *VISIT_KEY, "subset", "label", model.probability().alias("probability")
    )


def evaluate_on_test_set(scored_df: DataFrame) -> DataFrame:
    """Return one row of test set metrics: row count, positive count, Brier score and ROC AUC."""
    test_df = scored_df.filter(F.col("subset") == TEST)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        test_df
    )
    has_both_labels = F.min("label") < F.max("label")
    return test_df.agg(
        F.count("*").alias("test_rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg(F.pow(F.col("probability") - F.col("label"), 2)).alias("brier_score"),
        F.when(has_both_labels, auc).alias("area_under_roc"),
    )


def cluster_profiles(
    blood_counts_df: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each complete blood count's ``cluster_id`` and ``distance`` to its centroid.

    Runs k-means on log-transformed, standardized values. The model's centers predate the final
    assignment, so centroids are recomputed; at only ``num_clusters`` rows, they are broadcast.
    """
    analyte_cols = [F.col(name) for name in BLOOD_ANALYTES]
    complete_df = blood_counts_df.filter(
        all_of((col > 0) & _is_finite(col) for col in analyte_cols)
    )
    log_df = materialize(
        complete_df.withColumns({name: F.log(name) for name in BLOOD_ANALYTES})
    )
    if log_df.isEmpty():
        return log_df.select(
            *VISIT_KEY, F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")
        )
    cols_by_name = dict(zip(BLOOD_ANALYTES, analyte_cols))
    features_df = log_df.withColumns(
        _standardize(cols_by_name, _fit_scaling(log_df, cols_by_name))
    )
    features_df = features_df.withColumn(
        "features", array_to_vector(F.array(*analyte_cols))
    )
    model = KMeans(k=num_clusters, seed=seed, tol=0.02, predictionCol="cluster_id").fit(
        features_df
    )
    clustered_df = model.transform(features_df)
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        F.array(*map(F.avg, analyte_cols)).alias("mean")
    )
    squared_diffs = (
        F.pow(col - F.col("mean")[index], 2) for index, col in enumerate(analyte_cols)
    )
    return clustered_df.join(F.broadcast(centroids_df), "cluster_id").select(
        *VISIT_KEY, "cluster_id", F.sqrt(sum(squared_diffs)).alias("distance")
    )


def _is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def _log_transform_analytes() -> dict[str, Column]:
    return {
        name: F.when(_is_finite(F.col(name)), F.log1p(F.greatest(name, F.lit(0.0))))
        for name in BLOOD_ANALYTES
    }


def _fit_scaling(df: DataFrame, columns: Mapping[str, Column]) -> Scaling:
    moments = (F.struct(F.avg(col), F.stddev_pop(col)) for col in columns.values())
    return dict(zip(columns, map(tuple, df.agg(*moments).first())))


def _standardize(columns: Mapping[str, Column], scaling: Scaling) -> dict[str, Column]:
    """Convert each column to a z-score, or to 0 if it has no variance."""
    return {
        name: (columns[name] - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in scaling.items()
    }


def _build_features(scaling: Scaling) -> dict[str, Column]:
    """Build clipped z-score features, imputing missing analytes with the mean."""
    limit = F.lit(FEATURE_LIMIT)
    return {
        name: F.greatest(-limit, F.least(F.coalesce(z_score, F.lit(0.0)), limit))
        for name, z_score in _standardize(_log_transform_analytes(), scaling).items()
    }
