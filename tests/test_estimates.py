"""Test sketches against exact results, and models against held-out or synthetic ground truth."""

import json
import math
import random
from collections import defaultdict
from dataclasses import asdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from examlake.models import blood, demand, identity, nowcast, vocabulary
from examlake.queries import inputs, laboratory, learning
from examlake.queries.sql import build_statement
from examlake.records import EXAMS
from examlake.reports import markers, results, volumes
from examlake.reports.results import BLOOD_ANALYTES, pivot_blood_counts
from examlake.schemas import MEASURE_KEY, RAW_EXAMS_SCHEMA, VISIT_KEY
from tests.support.builders import day, exam, make_df
from tests.support.compare import (
    assert_same_rows,
    collect_records,
    run_sql,
    run_reference_sql,
)


def select_columns(row, columns):
    return tuple(row[name] for name in columns)


def test_distinct_patient_estimates_are_exact_below_sketch_capacity(spark, data_dir):
    expected = run_sql(
        f"""
        WITH visits AS (
            SELECT DISTINCT de_exame, date_trunc('month', dt_coleta)::DATE AS month,
                   (id_entidade, id_paciente) AS patient
            FROM ({build_statement("hot_exams")}) WHERE dt_coleta IS NOT NULL)
        SELECT de_exame, m.month AS month_start,
               count(*) FILTER (v.month = m.month) AS month_patients,
               count(DISTINCT patient) AS patients_to_date
        FROM (SELECT DISTINCT de_exame, month FROM visits) m JOIN visits v USING (de_exame)
        WHERE v.month <= m.month GROUP BY ALL
        """,
        data_dir,
    )
    assert_same_rows(laboratory.approx_distinct_patients(spark, data_dir), expected)


def test_distinct_patient_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, monkeypatch
):
    def make_monthly_exams(first_id, month_start):
        return spark.range(first_id, first_id + 200_000).select(
            F.lit("A").alias("id_entidade"),
            F.col("id").cast("string").alias("id_paciente"),
            F.lit("RT-PCR").alias("de_exame"),
            F.lit(month_start).alias("dt_coleta"),
        )

    exams_df = make_monthly_exams(0, day(0)).union(make_monthly_exams(100_000, day(31)))
    estimates = (
        volumes.estimate_distinct_patients(exams_df).orderBy("month_start").collect()
    )
    actual = [count for row in estimates for count in row[2:]]
    assert actual == pytest.approx([200_000, 200_000, 200_000, 300_000], rel=0.05)
    monkeypatch.setattr(volumes, "SKETCHES_PER_MERGE", 2)
    assert_same_rows(
        volumes.estimate_distinct_patients(exams_df.union(exams_df).repartition(5)),
        estimates,
    )


def test_percentile_estimates_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    groups = defaultdict(list)
    for row in run_reference_sql("measurements", data_dir):
        groups[select_columns(row, MEASURE_KEY)].append(row["result_value"])
    estimates = collect_records(laboratory.approx_result_percentiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = np.array(groups[select_columns(row, MEASURE_KEY)])
        assert row["value_count"] == len(values)
        for column, quantile in (("p025", 0.025), ("p500", 0.5), ("p975", 0.975)):
            assert row[column] in values
            assert (values < row[column]).mean() <= quantile + 0.005
            assert (values <= row[column]).mean() >= quantile - 0.005


def test_positivity_model_meets_auc_threshold_without_test_label_leakage(
    spark, large_dir
):
    examples_df = blood.build_labelled_blood_counts(
        inputs.hot_exams(spark, large_dir), learning.TEST_START_DATE
    )
    scored_df = blood.score_positivity(examples_df)
    test_pdf = scored_df.where("subset = 'test'").toPandas()
    negatives, positives = (
        test_pdf.probability[test_pdf.label == label].to_numpy() for label in (0, 1)
    )
    auc = (positives[:, None] > negatives).mean()
    assert auc >= 0.7
    assert blood.evaluate_on_test_set(scored_df).first()[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)

    flipped_label = F.when(F.col("subset") == "test", 1 - F.col("label")).otherwise(
        F.col("label")
    )
    rescored_df = blood.score_positivity(examples_df.withColumn("label", flipped_label))
    assert_same_rows(rescored_df.drop("label"), scored_df.drop("label"))


def test_deserialized_positivity_model_scores_unlabelled_blood_counts(
    spark, sample_dir
):
    exams_df = inputs.hot_exams(spark, sample_dir)
    train_df = blood.build_labelled_blood_counts(
        exams_df, learning.TEST_START_DATE
    ).where("subset = 'train'")
    model_json = json.dumps(asdict(blood.fit_positivity(train_df)))
    probability = blood.PositivityModel(**json.loads(model_json)).probability()
    expected_df = learning.predict_positive_from_blood_count(spark, sample_dir)
    blood_counts_df = pivot_blood_counts(exams_df).join(
        expected_df, VISIT_KEY, "left_semi"
    )
    scored_df = blood_counts_df.select(*VISIT_KEY, probability.alias("probability"))
    assert_same_rows(scored_df, expected_df.drop("subset", "label"))


@pytest.mark.parametrize("train_labels", [[], [1], [0, 1], [0, 0, 1, 1]])
def test_positivity_model_scores_all_rows_with_degenerate_training_data(
    spark, train_labels
):
    values = [1.0, None, -5.0, math.inf, 1e300, 0.0]
    subsets = [("train", label) for label in train_labels] + [("test", 1)] * 6
    rows = [
        ("A", f"p{n}", day(0), *subset, values[n % 6], 7.0, *[None] * 6)
        for n, subset in enumerate(subsets)
    ]
    columns = "id_entidade string, id_paciente string, dt_coleta date, subset string, label int"
    schema = ", ".join([columns, *(f"{name} double" for name in BLOOD_ANALYTES)])
    scored_rows = blood.score_positivity(spark.createDataFrame(rows, schema)).collect()
    assert len(scored_rows) == len(rows)
    assert all(0 <= row["probability"] <= 1 for row in scored_rows)


def test_clustering_reduces_variance_and_reports_centroid_distances(spark, sample_dir):
    blood_counts = {
        select_columns(row, VISIT_KEY): select_columns(row, BLOOD_ANALYTES)
        for row in run_reference_sql("blood_count_wide", sample_dir)
        if all(value and value > 0 for value in select_columns(row, BLOOD_ANALYTES))
    }
    rows = collect_records(learning.cluster_blood_profiles(spark, sample_dir))
    assert sorted(select_columns(row, VISIT_KEY) for row in rows) == sorted(
        blood_counts
    )
    log_counts = np.log([blood_counts[select_columns(row, VISIT_KEY)] for row in rows])
    points = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    cluster_ids = np.array([row["cluster_id"] for row in rows])
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(points - centroids[cluster_ids], axis=1)
    assert [row["distance"] for row in rows] == pytest.approx(distances)
    assert (distances**2).sum() <= 0.85 * (points**2).sum()


def test_clustering_handles_fewer_points_than_clusters(spark, awkward_dir):
    rows = learning.cluster_blood_profiles(spark, awkward_dir).collect()
    assert rows
    assert [row["distance"] for row in rows] == pytest.approx([0] * len(rows), abs=1e-9)


@pytest.mark.parametrize("weeks_earlier", [0, 9, 26])
def test_forecasts_beat_seasonal_naive_baseline(spark, large_dir, weeks_earlier):
    first_day, last_day = learning.FORECAST_HISTORY_RANGE
    last_day -= timedelta(weeks=weeks_earlier)
    daily_counts_sql = "SELECT id_entidade, dt_coleta, count(DISTINCT id_paciente) AS n FROM ({}) GROUP BY ALL"
    counts = defaultdict(int)
    for row in run_sql(
        daily_counts_sql.format(build_statement("hot_exams")), large_dir
    ):
        counts[row["id_entidade"], row["dt_coleta"]] = row["n"]
    hospitals = {
        hospital
        for hospital, exam_date in counts
        if exam_date and first_day <= exam_date <= last_day
    }

    rows = demand.backtest(
        inputs.hot_exams(spark, large_dir), first_day, last_day
    ).collect()

    assert len(rows) == 14 * len(hospitals)
    error = naive_error = 0
    for hospital, forecast_date, actual, forecast in rows:
        assert actual == counts[hospital, forecast_date]
        assert 0 <= forecast < math.inf
        same_weekday = forecast_date - timedelta(
            weeks=math.ceil((forecast_date - last_day).days / 7)
        )
        error += abs(actual - forecast)
        naive_error += abs(actual - counts[hospital, same_weekday])
    assert error <= 0.95 * naive_error


def test_forecasts_ignore_exams_after_history_range(spark, data_dir):
    exams_df = inputs.hot_exams(spark, data_dir)
    history_df = exams_df.where(
        F.col("dt_coleta") <= learning.FORECAST_HISTORY_RANGE[1]
    )
    assert_same_rows(
        learning.forecast_daily_patients(spark, data_dir).drop("actual"),
        demand.backtest(history_df, *learning.FORECAST_HISTORY_RANGE).drop("actual"),
    )


def test_id_linkage_requires_identical_full_panels_from_same_hospital_and_day(spark):
    def make_panel(patient_id, values, **overrides):
        return [
            exam(
                patient_id,
                de_exame="Hemograma",
                de_analito=f"a{n}",
                de_resultado=value,
                **overrides,
            )
            for n, value in enumerate(values)
        ]

    rows = (
        make_panel("a", "12345678")
        + make_panel("b", "12345678") * 2
        + make_panel("swapped", "21345678")
    )
    rows += (
        make_panel("longer", "123456789")
        + make_panel("short", "1234567")
        + make_panel("short too", "1234567")
    )
    rows += make_panel("later", "12345678", dt_coleta=day(9)) + make_panel(
        "c", "12345678", id_entidade="B"
    )
    linked_df = identity.link_patient_ids(make_df(spark, rows, RAW_EXAMS_SCHEMA))
    assert_same_rows(linked_df, [("HOSPA", "a", "a", 2), ("HOSPA", "b", "a", 2)])


def test_learns_expected_vocabulary_from_synthetic_exams(spark):
    rng = random.Random(9)

    def make_assay_rows(hospital, analyte, unit, scale, count):
        common_fields = {
            "id_entidade": hospital,
            "de_exame": "PCR",
            "de_analito": analyte,
        }
        values = (f"{scale * rng.uniform(3, 5):.3f}" for _ in range(count))
        return [
            exam(**common_fields, cd_unidade=unit, de_resultado=value)
            for value in values
        ]

    rows = make_assay_rows("A", "Proteína C", "mg/L", 1, 30) + make_assay_rows(
        "B", "Proteína C", "mg/L", 1, 30
    )
    rows += make_assay_rows("large", "PROTEINA  C", "mg/dL", 0.1, 300)
    rows += make_assay_rows("molar", "proteína c", "nmol/L", 4, 30)
    rows += [
        exam(id_entidade=hospital, de_resultado="não detectado") for hospital in "AB"
    ]
    rows += [exam(de_exame="Sorologia", de_resultado="não reagente")] * 2
    test_rows = [
        rows[60] | {"id_paciente": "limit", "de_resultado": "< 0,5"},
        rows[60]
        | {"id_paciente": "no unit", "de_resultado": "0,4", "cd_unidade": None},
        rows[360] | {"id_paciente": "molar", "de_resultado": "16"},
        exam("accent", de_resultado="nao detectado"),
        exam("synonym", de_resultado="negativo"),
        exam("other exam", de_exame="Sorologia", de_resultado="negativo"),
        exam("opposite", de_resultado="detectado"),
    ]
    learned_vocabulary = vocabulary.learn_vocabulary(
        make_df(spark, rows + test_rows, RAW_EXAMS_SCHEMA)
    )
    test_rows.append(
        exam(
            "unseen", de_exame="Novo", de_analito="X", cd_unidade="u", de_resultado="2"
        )
    )

    recoded_df = vocabulary.apply_vocabulary(
        make_df(spark, test_rows, RAW_EXAMS_SCHEMA), learned_vocabulary
    )

    output_columns = [
        "id_paciente",
        "analyte",
        "unit",
        "comparator",
        "result_value",
        "result_text",
    ]
    assert_same_rows(
        recoded_df.select(*output_columns),
        [
            ("limit", "Proteína C", "mg/L", "<", 5.0, None),
            ("no unit", "Proteína C", "mg/L", None, 4.0, None),
            ("molar", "Proteína C", "nmol/L", None, 16.0, None),
            ("accent", "RNA viral", None, None, None, "não detectado"),
            ("synonym", "RNA viral", None, None, None, "não detectado"),
            ("other exam", "RNA viral", None, None, None, "não reagente"),
            ("opposite", "RNA viral", None, None, None, "detectado"),
            ("unseen", "X", "u", None, 2.0, None),
        ],
    )


def test_units_are_converted_by_prefix_or_flagged_for_review(spark):
    cases = {
        "creatinine": (("mg/dL", "1.0"), ("umol/L", "88.4"), ("umol/L", 1.0, True)),
        "free T4": (("ng/dL", "1.0"), ("pmol/L", "12.87"), ("pmol/L", 1.0, True)),
        "CRP": (("mg/L", "10"), ("mg/dL", "2"), ("mg/L", 10.0, False)),
        "ferritin": (("ng/mL", "90"), ("µg/L", "100"), ("ng/mL", 1.0, False)),
        "platelets": (("/mm³", "200000"), ("mil/mm³", "210"), ("/mm³", 1000.0, False)),
        "mislabelled": (("g/dL", "14"), ("g/L", "14"), ("g/L", 1.0, True)),
    }
    rows = [
        exam(
            id_entidade=hospital,
            de_analito=analyte,
            cd_unidade=unit,
            de_resultado=value,
        )
        for analyte, (majority, variant, _) in cases.items()
        for hospital, (unit, value) in zip("ABC", (majority, majority, variant))
    ]
    measures_df = vocabulary.learn_measures(make_df(spark, rows * 20, RAW_EXAMS_SCHEMA))
    assert_same_rows(
        measures_df.where("id_entidade = 'C'").select(
            "analyte", "unit", "factor", "needs_review"
        ),
        [(analyte, *expected) for analyte, (*_, expected) in cases.items()],
    )


def test_long_results_are_counted_by_digest_and_returned_as_text(spark):
    canonical = "laudo sem alterações " * 9
    unaccented = "laudo sem alteracoes " * 9
    texts = zip("ABC", (canonical, canonical, unaccented))
    rows = [exam(id_entidade=hospital, de_resultado=text) for hospital, text in texts]
    exams_df = make_df(spark, rows, RAW_EXAMS_SCHEMA)
    assert_same_rows(
        results.find_frequent_results(exams_df, one_in=2), [("RT-PCR", canonical, 2)]
    )
    recoded_df = vocabulary.apply_vocabulary(
        exams_df, vocabulary.learn_vocabulary(exams_df)
    )
    assert_same_rows(recoded_df.select("result_text"), [(canonical,)] * 3)


def test_markers_match_reference_when_all_groups_are_treated_as_skewed(
    spark, awkward_dir
):
    actual_df = markers.compare_analytes_by_test_result(
        inputs.hot_exams(spark, awkward_dir), heavy_rows=1
    )
    expected = run_reference_sql("analytes_by_test_result", awkward_dir)
    assert expected
    assert_same_rows(actual_df, expected)


def test_nowcast_beats_reported_counts_without_lookahead(spark, large_dir):
    rows = collect_records(learning.nowcast_recent_cases(spark, large_dir))
    for column, load_cutoff in (
        ("reported_cases", "2021-03-04"),
        ("final_cases", "9999-01-01"),
    ):
        cases_sql = f"""
            SELECT id_entidade, date_trunc('week', first_day)::DATE AS week_start,
                   count(*) AS {column}
            FROM (SELECT id_entidade, id_paciente, min(dt_coleta) AS first_day
                  FROM ({build_statement("hot_exams")})
                  WHERE de_exame = 'RT-PCR' AND de_resultado = 'detectado'
                    AND data_carga <= '{load_cutoff}'
                  GROUP BY ALL)
            WHERE first_day BETWEEN '2021-01-04' AND '2021-02-28' GROUP BY ALL
        """
        actual = [
            select_columns(row, ["id_entidade", "week_start", column])
            for row in rows
            if row[column]
        ]
        assert_same_rows(actual, run_sql(cases_sql, large_dir))

    def total_absolute_error(column, group_key):
        errors = defaultdict(float)
        for row in rows:
            errors[select_columns(row, group_key)] += row[column] - row["final_cases"]
        return sum(map(abs, errors.values()))

    for group_key, max_ratio in (
        (["id_entidade", "week_start"], 0.9),
        (["week_start"], 0.5),
    ):
        assert total_absolute_error(
            "nowcast", group_key
        ) <= max_ratio * total_absolute_error("reported_cases", group_key)
    assert all(row["nowcast"] >= row["reported_cases"] for row in rows)
    as_of_df = inputs.raw(spark, large_dir, EXAMS).where(
        F.col("data_carga") <= learning.NOWCAST_DATE
    )
    recomputed_df = nowcast.nowcast(as_of_df.union(as_of_df), learning.NOWCAST_DATE)
    assert_same_rows(
        recomputed_df, [select_columns(row, recomputed_df.columns) for row in rows]
    )


def test_recoding_preserves_all_hot_exam_rows_and_source_values(spark, data_dir):
    source_columns = [*VISIT_KEY, *MEASURE_KEY, "de_resultado"]
    hot_exams = run_reference_sql("hot_exams", data_dir)
    recoded_df = learning.harmonise_lab_vocabulary(spark, data_dir)
    assert_same_rows(
        recoded_df.select(*source_columns),
        [select_columns(row, source_columns) for row in hot_exams],
    )
    mapping_df = learning.lab_vocabulary_mapping(spark, data_dir)
    assert mapping_df.agg(F.sum("exam_rows")).first()[0] == len(hot_exams)
