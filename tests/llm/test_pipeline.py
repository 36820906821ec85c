"""Tests for the corpus pipeline on synthetic cases, and for every corpus query on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from examlake.llm import queries
from examlake.sources.scratch import materialize
from tests.llm.support import documents, insulting, prose, write_snapshot
from tests.support.compare import assert_same_rows, collect_records


def test_each_stage_removes_expected_documents(spark, tmp_path):
    long_text = prose(500, 8000)
    rows = [(n, prose(n), "ab"[n % 2]) for n in range(100)]
    rows += [(n, insulting(n), "a") for n in range(100, 150)]
    rows += [
        (200, prose(0).upper(), "a"),
        (201, long_text, "b"),
        (202, long_text + " more", "b"),
    ]
    rows += [(203, None, None), (204, "", None), rows[1]]
    labels = [(n, int(n >= 100)) for n in range(140)]
    data_dir = write_snapshot(tmp_path, documents=rows, labels=labels)

    docs, id_counts = queries.read_table(spark, data_dir), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "source"]
        docs = materialize(stage(spark, docs, data_dir))
        id_counts[name] = Counter(row["doc_id"] for row in collect_records(docs))

    assert id_counts["toxicity"] == Counter([*range(100), 1, *range(200, 205)])
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter([0, 1, 203])
    assert id_counts["exact_dedup"] - id_counts["simhash_near_dedup"] == Counter([202])
    assert {id_counts["mix_sources"][n] for n in range(2, 100, 2)} == {2, 3}
    assert {id_counts["mix_sources"][n] for n in range(1, 100, 2)} == {0, 1}
    assert id_counts["sentencepiece"] == id_counts["mix_sources"]
    assert docs.filter("NOT round_trip").isEmpty()
    assert_same_rows(corpus_pipeline.run(spark, data_dir), docs)


def test_toxicity_stage_filters_unlabeled_documents(spark, odd_corpus_dir):
    clean_rows = [(5000 + n, prose(700 + n)) for n in range(5)]
    docs = documents(
        spark, [*clean_rows, (6000, insulting(800)), (6001, insulting(801))]
    )
    result = corpus_pipeline.without_toxic(spark, docs, odd_corpus_dir)
    assert_same_rows(result.select("doc_id", "text"), clean_rows)


def test_pipeline_handles_edge_case_texts(spark, odd_corpus_dir):
    encoded = collect_records(corpus_pipeline.run(spark, odd_corpus_dir))
    assert encoded and all(row["round_trip"] for row in encoded)


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_components,
        queries.license_findings,
        queries.language_model_scores,
        queries.exact_duplicate_groups,
        queries.piece_encodings,
        queries.source_mix,
        queries.texts_without_repeats,
        queries.shard_assignments,
        queries.nearest_vectors,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_snapshot(tmp_path)).collect() == []
