"""Tests for the toxicity classifier: smoothing, held-out accuracy and data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from examlake.llm import queries
from examlake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    kneser_ney_probabilities,
    toxicity_probability,
)
from tests.llm.support import (
    assert_input_preserved,
    documents,
    insulting,
    prose,
    read_snapshot_rows,
    table,
    with_conflicting_columns,
    write_snapshot,
)
from tests.support.compare import assert_same_rows, collect_records


def test_smoothed_probabilities_sum_to_one_for_each_class():
    counts = np.array(
        [[[5, 1, 0], [2, 0, 0], [0, 0, 0]], [[1, 0, 4], [0, 0, 0], [3, 0, 0]]]
    )
    clean_probs, toxic_probs = kneser_ney_probabilities(counts)
    assert np.allclose([clean_probs.sum(axis=1), toxic_probs.sum(axis=1)], 1)
    shared_backoff_prob = 0.25 / 5 + 2.25 / 5 / 3
    assert clean_probs[0, 2] == pytest.approx(1.5 / 6 * 1.5 / 3 * shared_backoff_prob)
    assert toxic_probs[0, 2] > 0.65


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_snapshot_rows(large_dir, "labels")
    }
    scored = collect_records(queries.toxicity_scores(spark, large_dir))
    test_rows = [row for row in scored if row["held_out"] and row["doc_id"] in labels]
    toxic_preds, clean_preds = (
        [r["predicted"] for r in test_rows if labels[r["doc_id"]] == label]
        for label in (1, 0)
    )
    assert np.mean(toxic_preds) > 0.9
    assert np.mean(clean_preds) < 0.01


def test_scores_are_independent_of_held_out_labels_and_other_columns(
    spark, odd_corpus_dir, tmp_path
):
    scored = collect_records(queries.toxicity_scores(spark, odd_corpus_dir))
    assert len(scored) == len(read_snapshot_rows(odd_corpus_dir))
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored
    )
    held_out_ids = {row["doc_id"] for row in scored if row["held_out"]}
    labels = [
        tuple(row.values()) for row in read_snapshot_rows(odd_corpus_dir, "labels")
    ]
    modified_dir = write_snapshot(
        tmp_path,
        documents=[
            (row["doc_id"], row["text"]) for row in read_snapshot_rows(odd_corpus_dir)
        ][::-1],
        labels=[
            (doc_id, 1 if doc_id in held_out_ids else toxic) for doc_id, toxic in labels
        ],
    )
    assert_same_rows(queries.toxicity_scores(spark, modified_dir), scored)


def test_filter_drops_unseen_inflections_and_preserves_clean_rows(spark):
    texts = [*map(prose, range(80)), *map(insulting, range(80, 120))]
    labels = [
        *((n, int(n >= 80)) for n in range(120)),
        (None, 1),
        (3, None),
        (100, 0),
        (100, 1),
    ]
    model = fit_toxicity(
        with_conflicting_columns(documents(spark, enumerate(texts))),
        spark.createDataFrame(table("labels", labels)),
    )
    clean_rows = [
        (1, prose(200)),
        (1, prose(200)),
        (None, prose(201)),
        (2, None),
        (3, ""),
    ]
    inflected_text = (
        f"{prose(202, 60)} BLOCKHEADS! {prose(203, 40)} numbskulled w1 nincompoopery."
    )
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (4, insulting(204)), (5, inflected_text)])
    )
    result = drop_toxic(docs, model)
    assert_same_rows(result.select("doc_id", "text"), clean_rows)
    assert_input_preserved(result, docs)


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)]])
def test_probability_is_zero_without_toxic_training_examples(spark, marks):
    docs = documents(spark, enumerate([prose(1), insulting(2)]))
    model = fit_toxicity(docs, spark.createDataFrame(table("labels", marks)))
    assert_same_rows(
        docs.select(toxicity_probability(F.col("text"), model)), [(0.0,), (0.0,)]
    )
