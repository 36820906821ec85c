"""Tests for the Bloom filter language model, using exact counts as the reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from examlake.llm import bloom, lm_scoring, queries, sql
from examlake.llm.batches import factorize_keys
from examlake.llm.lm_scoring import score_documents, train_language_model
from examlake.llm.ngrams import build_key_space
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    run_sql,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_records


def ngrams(text, order):
    """Yield each token's n-grams, shortest first. Start and end share one boundary token."""
    tokens = [b" ", *(text or "").encode().lower().split(), b" "]
    for stop in range(2, len(tokens) + 1):
        yield [
            (size, *tokens[max(0, stop - size) : stop]) for size in range(1, order + 1)
        ]


def reference_scores(training_texts, texts, order):
    counts = Counter(
        gram
        for text in training_texts
        for grams in ngrams(text, order)
        for gram in grams
    )
    unigram_counts = [count for gram, count in counts.items() if gram[0] == 1]

    def quantized_count(gram):
        lower_bound = 2 ** counts[gram].bit_length() // 2
        return lower_bound and (3 * lower_bound - 1) / 2

    def token_probability(grams):
        prob = min(
            1,
            (quantized_count(grams[0]) + 0.1)
            / (sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)),
        )
        for size, *tokens in grams[1:]:
            context_count = quantized_count(
                (1, b" ") if tokens[-2] == b" " else (size - 1, *tokens[:-1])
            )
            backoff_weight = 4 * max(context_count, 1) ** (2 / 3)
            prob = (quantized_count((size, *tokens)) + backoff_weight * prob) / (
                context_count + backoff_weight
            )
        return prob

    return [
        sum(math.log10(token_probability(grams)) for grams in ngrams(text, order))
        for text in texts
    ]


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = np.concatenate([rng.zipf(2, 20_000), np.zeros(20_000, np.int64)])
    cells = bloom.build_filter(keys, counts, bloom.BITS_PER_ENTRY)
    estimates = bloom.probe(
        cells, np.zeros(len(keys), int), np.full(len(keys), len(cells)), keys
    )
    assert (estimates >= bloom.quantize_counts(counts)).all()
    assert (estimates > bloom.quantize_counts(counts)).mean() < 0.025


def test_unigram_scores_match_sql(spark, corpus_dir):
    ids = [row["doc_id"] for row in read_snapshot_rows(corpus_dir)]
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % n) % 10 == 0 for n in ids]}
    )
    actual = queries.language_model_scores(spark, corpus_dir)
    assert_same_rows(
        actual.drop("score"), run_sql(sql.UNIGRAM_SCORES, corpus_dir, folds=folds)
    )
    assert all(-math.inf < row["score"] < 0 for row in collect_records(actual))


@pytest.mark.parametrize("order", [1, 3])
@pytest.mark.parametrize("limit", [1 << 30, 0], ids=["broadcast", "asking the shards"])
def test_large_filter_scores_match_exact_quantized_counts(spark, order, limit):
    training_texts = [*map(prose, range(20)), *EDGE_CASE_TEXTS[:-1], prose(0)]
    texts = [*training_texts[15:], *map(prose, range(20, 25))]
    model = train_language_model(
        documents(spark, enumerate(training_texts)), order, 2000, 20_000
    )
    assert model.summary.shards > 1
    actual = score_documents(
        with_conflicting_columns(documents(spark, enumerate(texts))), model, limit
    )
    expected = enumerate(reference_scores(training_texts, texts, order))
    assert_same_rows(actual.select("doc_id", "score"), expected)


def test_broadcast_and_sharded_lookups_have_same_false_positives(spark):
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *[(None, EDGE_CASE_TEXTS[-1] + " more")] * 2],
    )
    model = train_language_model(docs.filter("doc_id > 3"), shard_text_bytes=1 << 20)
    assert_same_rows(score_documents(docs, model, 0), score_documents(docs, model))


def test_multi_stage_shuffle_builds_same_model_as_single_stage(spark):
    docs = documents(spark, enumerate([*map(prose, range(30)), *EDGE_CASE_TEXTS[:-2]]))
    single_stage, multi_stage = (
        train_language_model(docs, shard_text_bytes=3000, fan_out=fan_out)
        for fan_out in (99, 3)
    )
    assert 9 < single_stage.summary.shards < 99
    assert multi_stage.summary == single_stage.summary
    assert_same_rows(multi_stage.table, single_stage.table)


@pytest.mark.parametrize(
    "part_bytes", [1 << 20, 10_000], ids=["wide parts", "copied parts"]
)
def test_sharded_scoring_matches_broadcast_for_small_model_and_many_blocks(
    spark, part_bytes
):
    training_docs = documents(spark, enumerate(map(prose, range(40))))
    model = train_language_model(training_docs, shard_text_bytes=2000)
    assert model.summary.shards > 16
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, EDGE_CASE_TEXTS[-1])] * 4]
    )
    sharded_scores = score_documents(docs, model, 0, part_bytes=part_bytes)
    assert_same_rows(sharded_scores, score_documents(docs, model))
    assert score_documents(docs.limit(0), model, 0).collect() == []


def test_higher_order_ngram_keys_rarely_collide():
    words = np.random.default_rng(5).integers(0, 10**5, 10**6)
    text = " ".join(map(str, words)).encode()
    keys, _ = build_key_space(2, len(text), 1 << 20).ngrams(
        pa.record_batch({"text": [text]})
    )
    assert len(np.unique(keys[0])) == len(np.unique(words)) + 1
    assert len(np.unique(keys[1])) > 0.999 * len(
        np.unique(words[1:] * 10**5 + words[:-1])
    )


def test_held_out_text_scores_higher_than_reversed_text(spark):
    def make_sequence(start):
        return [str(number % 50) for number in range(start, start + 30)]

    model = train_language_model(
        documents(spark, [(n, " ".join(make_sequence(n))) for n in range(40)])
    )
    held_out_rows = [
        (0, " ".join(make_sequence(45))),
        (1, " ".join(make_sequence(45)[::-1])),
    ]
    forward, backward = collect_records(
        score_documents(documents(spark, held_out_rows), model).orderBy("doc_id")
    )
    assert forward["unigram_score"] == pytest.approx(backward["unigram_score"])
    assert forward["score"] > forward["unigram_score"] > backward["score"]


def test_empty_model_treats_all_tokens_as_unknown(spark):
    model = train_language_model(documents(spark, []))
    assert_same_rows(
        score_documents(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)]
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("bits", [8, 64], ids=["only low bits differ", "hashes"])
def test_factorize_keys_matches_numpy_unique(size, bits):
    keys = np.tile(np.random.default_rng(2).integers(0, 2**bits, size, np.uint64), 2)
    for actual, expected in zip(
        factorize_keys(keys), np.unique(keys, return_inverse=True)
    ):
        assert np.array_equal(actual, expected)


def test_ngram_requested_by_many_blocks_is_probed_once(monkeypatch):
    key_space = build_key_space(2, 1000, 1 << 20)
    keys, _, _ = key_space.distinct_ngrams(
        pa.record_batch({"text": [prose(1).encode()]})
    )
    shard = lm_scoring._build_shard(
        pa.scalar(0), keys, np.ones(len(keys), np.int64), 10
    )
    lookup = key_space.by_part(1, keys).to_pylist()[0]
    lookups = pa.Table.from_pylist([lookup | {"block": block} for block in range(20)])
    rows = pa.concat_tables([pa.table(shard), lookups], promote_options="default")
    rows = rows.append_column("task", pa.repeat(0, len(rows))).combine_chunks()
    probe_sizes, original_probe = [], bloom.probe
    monkeypatch.setattr(
        bloom,
        "probe",
        lambda *args: probe_sizes.append(len(args[-1])) or original_probe(*args),
    )
    responses = pa.Table.from_batches(
        lm_scoring._serve_lookups(rows.to_batches(), key_space)
    )
    assert responses["block"].to_pylist() == list(range(20))
    assert sum(probe_sizes) == len(keys)
