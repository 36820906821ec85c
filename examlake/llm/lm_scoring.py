"""Document scoring with an n-gram language model stored in a log-frequency Bloom filter.

Every n-gram in the training data is counted by hash, with no pruning. The hash space is split
into equal shards, and each shard's filter is built in the task that aggregates its counts. Each
shard also stores its exact unigram counts.

A model within the size limit is broadcast, so scoring is a single pass with no shuffle. For a
larger model, lookup requests are shuffled to the shards instead. Both paths give the same scores.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm import bloom, ngrams
from examlake.llm.batches import split_batches_by_size, factorize_keys
from examlake.llm.corpus import select_texts, encode_utf8
from examlake.llm.ngrams import KeySpace
from examlake.llm.packing import (
    pack,
    pack_rows,
    find_run_bounds,
    unpack,
    unpack_rows,
    unpack_sorted,
)
from examlake.operators.columns import column
from examlake.sources.scratch import Workspace, materialize

NGRAM_ORDER = 2
MAX_BROADCAST_BYTES = 256 << 20

# Bytes of training text per shard, for each n-gram order: about a million n-grams.
SHARD_TEXT_BYTES = 16 << 20

# When the model is not broadcast, each task loads a part of this size and serves lookups for up
# to TEXT_PER_PART times as much text. Beyond that, the part is replicated to more tasks.
PART_BYTES, TEXT_PER_PART = 128 << 20, 16

# For sharded lookups, texts are compressed in bundles and grouped into blocks, so an n-gram that
# repeats within a block is requested only once.
BUNDLE_BYTES, BLOCK_BYTES = 32 << 10, 4 << 20

# Additive smoothing constant, applied to every word and to the single unknown-word token.
PSEUDO_COUNT = 0.1

# A context seen c times gives NOVELTY * c ** NOVELTY_POWER pseudo-counts to the next lower order.
# This is Witten-Bell smoothing with the number of distinct successors estimated by Heaps' law.
NOVELTY, NOVELTY_POWER = 4.0, 2 / 3

_SHARD_SCHEMA = "shard int, cells binary, words binary, counts binary, n_cells long, n_words long, n long"
_SHARD_SIZE_COLUMNS = ["shard", "n_cells", "n_words", "n"]
_LOOKUP_RESULT_SCHEMA = "block long, part int, levels binary, exact binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


class ModelSummary(NamedTuple):
    """A model's key space, total and distinct training token counts, and filter size."""

    space: KeySpace
    tokens: int
    distinct_tokens: int
    filter_cells: int

    @property
    def shards(self) -> int:
        """The number of shards."""
        return self.space.shards

    @property
    def size_bytes(self) -> int:
        """An upper bound on the in-memory size of the full model."""
        return 8 * self.filter_cells + 16 * self.distinct_tokens


class LanguageModel(NamedTuple):
    """A materialized table with one row per shard, and its summary."""

    table: DataFrame
    summary: ModelSummary


class _ShardRange(NamedTuple):
    """Consecutive shards from ``first``. The i-th filter is ``cells[bounds[i]:bounds[i + 1]]``."""

    first: int
    cells: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def look_up(
        self, keys: np.ndarray, space: KeySpace
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's quantized frequency level and, for unigrams, its exact count."""
        shard_indices = space.shard_of(keys) - self.first
        levels = bloom.probe(
            self.cells,
            self.bounds[shard_indices],
            np.diff(self.bounds)[shard_indices],
            keys,
        )
        exact_counts = np.zeros(len(keys), np.int64)
        if len(self.words):
            unigram_indices = np.flatnonzero(keys & 1)
            positions = np.searchsorted(self.words, keys[unigram_indices]) % len(
                self.words
            )
            exact_counts[unigram_indices] = np.where(
                self.words[positions] == keys[unigram_indices],
                self.counts[positions],
                0,
            )
        return levels, exact_counts


def train_language_model(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    bits_per_entry: int = bloom.BITS_PER_ENTRY,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    text_col: str = "text",
    fan_out: int = ngrams.FAN_OUT,
) -> LanguageModel:
    """Count all n-grams up to ``order`` and store the counts in a sharded Bloom filter.

    Texts are split on ASCII whitespace, with A-Z lowercased, and one end token is appended. Null
    text is treated as empty, and duplicate rows are all counted. Empty input produces a model
    with an empty vocabulary that assigns probability 1 to every text. ``fan_out`` only affects
    how counts are shuffled to their shards, not the resulting model.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("order must be at least 1, and fan_out at least 2")
    texts_df = docs.select(encode_utf8(column(text_col)).alias("text"))
    bytes_with_end_token = F.octet_length("text").cast("long") + 8
    text_bytes = texts_df.agg(F.sum(bytes_with_end_token)).first()[0] or 0
    space = ngrams.build_key_space(order, text_bytes, shard_text_bytes)

    def build_shard_row(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_shard(key[0], *ngrams.merge_counts(batches), bits_per_entry)

    shards_df = materialize(
        ngrams.count_ngrams_by_shard(texts_df, space, fan_out).applyInArrow(
            build_shard_row, _SHARD_SCHEMA
        )
    )
    totals = shards_df.agg(F.sum("n"), F.sum("n_words"), F.sum("n_cells")).first()
    return LanguageModel(shards_df, ModelSummary(space, *totals))


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per input row, with the log10 probability of the full text as ``score``.

    ``n_tokens`` is the token count, and ``n_known`` counts the tokens seen in training.
    ``unigram_score`` is the log10 probability from exact unigram counts alone, smoothed by
    ``PSEUDO_COUNT``. Null and empty texts contain only the end token. Null ids and duplicate rows
    pass through unchanged. Other columns are ignored; empty input produces empty output.
    """
    texts_df = select_texts(docs, id_col, text_col).drop("text_hash")
    summary = model.summary
    if summary.size_bytes > max_broadcast_bytes:
        return _score_with_sharded_lookup(texts_df, model, part_bytes)
    shard_sizes = model.table.select(*_SHARD_SIZE_COLUMNS).toArrow()
    all_shards = _assemble_shards(
        shard_sizes, model.table.toLocalIterator(prefetchPartitions=True)
    )
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(tuple(all_shards))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, ngrams.TEXT_STEP_BYTES):
            keys, key_indices, doc_offsets = summary.space.distinct_ngrams(batch)
            lookup_results = _ShardRange(*broadcast_shards.value).look_up(
                keys, summary.space
            )
            yield _compute_scores(
                batch["doc_id"], *lookup_results, key_indices, doc_offsets, summary
            )

    return texts_df.mapInArrow(score_batches, _SCORE_SCHEMA)


def _build_shard(
    shard: pa.Scalar, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> pa.RecordBatch:
    cells = bloom.build_filter(keys, counts, bits_per_entry)
    is_unigram = keys & 1 == 1
    return pa.record_batch(
        {
            "shard": pa.array([shard]),
            "cells": [cells.tobytes()],
            "words": [keys[is_unigram].tobytes()],
            "counts": [counts[is_unigram].tobytes()],
            "n_cells": [len(cells)],
            "n_words": [is_unigram.sum()],
            "n": [counts[is_unigram].sum()],
        }
    )


def _assemble_shards(shard_sizes: pa.Table, rows: Iterable[Mapping]) -> _ShardRange:
    """Stream consecutive shards into preallocated arrays, one row at a time."""
    shard_sizes = shard_sizes.sort_by("shard").to_pydict()
    bounds, word_bounds = (
        np.cumsum([0, *shard_sizes[name]]) for name in ("n_cells", "n_words")
    )
    shard_range = _ShardRange(
        first=shard_sizes["shard"][0],
        cells=np.empty(bounds[-1], np.uint64),
        bounds=bounds,
        words=np.empty(word_bounds[-1], np.uint64),
        counts=np.empty(word_bounds[-1], np.min_scalar_type(max(shard_sizes["n"]))),
    )
    for row in rows:
        for name, offsets in (
            ("cells", bounds),
            ("words", word_bounds),
            ("counts", word_bounds),
        ):
            start, end = offsets[row["shard"] - shard_range.first :][:2]
            getattr(shard_range, name)[start:end] = np.frombuffer(row[name], np.uint64)
    return shard_range


def _compute_scores(
    doc_ids: pa.Array,
    levels: np.ndarray,
    exact_counts: np.ndarray,
    key_indices: np.ndarray,
    doc_offsets: np.ndarray,
    summary: ModelSummary,
) -> pa.RecordBatch:
    """Compute per-document scores from the lookup results for a batch's distinct n-grams."""
    smoothed_total = summary.tokens + PSEUDO_COUNT * (summary.distinct_tokens + 1)
    counts = exact_counts[key_indices[0]]
    level = levels[key_indices[0]]
    end_token_level = level[-1]
    probability = np.minimum(
        (bloom.dequantize_levels(level) + PSEUDO_COUNT) / smoothed_total, 1
    )
    for ngram_indices in key_indices[1:]:
        context_level = np.roll(level, 1)
        context_level[doc_offsets] = end_token_level
        # An n-gram is never more frequent than its sub-grams, which removes many false positives.
        level = np.minimum(levels[ngram_indices], np.minimum(context_level, level))
        context_count = bloom.dequantize_levels(context_level)
        backoff_mass = NOVELTY * np.maximum(context_count, 1) ** NOVELTY_POWER
        probability = (bloom.dequantize_levels(level) + backoff_mass * probability) / (
            context_count + backoff_mass
        )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(doc_offsets, append=len(counts)),
            "n_known": np.add.reduceat(counts > 0, doc_offsets, dtype=np.int64),
            "unigram_score": np.add.reduceat(
                np.log10((counts + PSEUDO_COUNT) / smoothed_total), doc_offsets
            ),
            "score": np.add.reduceat(np.log10(probability), doc_offsets),
        }
    )


def _score_with_sharded_lookup(
    texts_df: DataFrame, model: LanguageModel, part_bytes: int
) -> DataFrame:
    """Score each block of texts by looking up its distinct n-grams in the model's shards.

    Bundle ids are materialized, so a block recomputed after a failure contains the same texts.
    The request and scoring stages read the blocks from the same shuffle.
    """
    spark = texts_df.sparkSession
    summary = model.summary
    space = model.summary.space
    parallelism = spark.sparkContext.defaultParallelism
    width = max(
        1,
        min(
            space.shards * part_bytes // summary.size_bytes, space.shards // parallelism
        ),
    )

    def build_requests(block: pa.Table) -> pa.Table:
        keys, _ = ngrams.count_buffered_keys(
            [space.ngrams(unpack_rows(block["bundle"]))[0]]
        )
        requests = pa.table(space.by_part(width, keys))
        return requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows = unpack_rows(block["bundle"])
        responses = responses.sort_by("part")
        lookup_results = (
            unpack(responses["levels"], np.uint8)[0],
            unpack(responses["exact"], np.int64)[0],
        )
        _, key_indices, doc_offsets = space.distinct_ngrams(rows)
        return pa.table(
            _compute_scores(
                rows["doc_id"].combine_chunks(),
                *lookup_results,
                key_indices,
                doc_offsets,
                summary
            )
        )

    with Workspace(spark) as work:
        bundles_df = texts_df.mapInArrow(_bundle_texts, "bundle binary, size long")
        numbered_df = work.keep(
            bundles_df.withColumn("number", F.monotonically_increasing_id())
        )
        text_bytes = numbered_df.agg(F.sum("size")).first()[0] or 1
        num_blocks = math.ceil(text_bytes / BLOCK_BYTES)
        num_partitions = max(parallelism, math.ceil(text_bytes / (8 * BLOCK_BYTES)))
        block_id = F.pmod(F.xxhash64("number"), F.lit(num_blocks)).alias("block")
        blocks = (
            numbered_df.select(block_id, "bundle")
            .repartition(num_partitions, "block")
            .groupBy("block")
        )
        requests_df = blocks.applyInArrow(
            build_requests, "part int, keys binary, block long"
        )
        min_tasks = math.ceil(text_bytes / (TEXT_PER_PART * part_bytes))
        responses_df = _lookup_ngrams(requests_df, model, width, min_tasks).repartition(
            num_partitions, "block"
        )
        return materialize(
            blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
                score_block, _SCORE_SCHEMA
            )
        )


def _bundle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        bundles = list(split_batches_by_size([batch], BUNDLE_BYTES))
        sizes = [bundle.nbytes for bundle in bundles]
        yield pa.record_batch({"bundle": list(map(pack_rows, bundles)), "size": sizes})


def _lookup_ngrams(
    requests_df: DataFrame, model: LanguageModel, width: int, min_tasks: int
) -> DataFrame:
    """Serve requests from co-partitioned model parts, replicated to fill ``min_tasks`` tasks."""
    num_parts = math.ceil(model.summary.shards / width)
    num_replicas = math.ceil(min_tasks / num_parts)
    first_task = F.floor(F.col("shard") / width) * num_replicas
    replicated_df = model.table.withColumn(
        "task", F.explode(F.sequence(first_task, first_task + num_replicas - 1))
    )
    routed_requests_df = requests_df.withColumn(
        "task", F.col("part") * num_replicas + F.col("block") % num_replicas
    )
    return (
        replicated_df.unionByName(routed_requests_df, allowMissingColumns=True)
        .repartitionById(num_parts * num_replicas, F.col("task").cast("int"))
        .sortWithinPartitions("task", F.isnotnull("block"))
        .mapInArrow(
            partial(_serve_lookups, space=model.summary.space), _LOOKUP_RESULT_SCHEMA
        )
    )


def _serve_lookups(
    batches: Iterator[pa.RecordBatch], space: KeySpace
) -> Iterator[pa.RecordBatch]:
    """Load a model part's shards, then serve its lookup requests in small batches.

    Every block requests the frequent n-grams, whose probe cost grows with the corpus. Keys are
    deduplicated across the blocks in a batch, so each is probed only once per batch.
    """
    for phase, runs in groupby(_split_into_phases(batches), itemgetter(0)):
        if phase % 2 == 0:
            model_part = _load_model_part(
                pa.Table.from_batches([batch for _, batch in runs])
            )
            continue
        for _, requests in runs:
            keys, bounds = unpack_sorted(requests["keys"])
            keys, key_indices = factorize_keys(keys)
            levels, exact_counts = (
                pack(values[key_indices], bounds)
                for values in model_part.look_up(keys, space)
            )
            responses = requests.select(["block", "part"])
            yield responses.append_column("levels", levels).append_column(
                "exact", exact_counts
            )


def _load_model_part(shards: pa.Table) -> _ShardRange:
    rows = (batch.to_pylist()[0] for batch in shards.to_batches(max_chunksize=1))
    return _assemble_shards(shards.select(_SHARD_SIZE_COLUMNS), rows)


def _split_into_phases(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (phase, rows) pairs: ``2 * task`` for shard rows and ``2 * task + 1`` for requests."""
    for batch in split_batches_by_size(batches, ngrams.KEY_STEP_BYTES, "keys"):
        is_request = batch["block"].is_valid().to_numpy(zero_copy_only=False)
        phases = 2 * batch["task"].to_numpy() + is_request
        for start, end in pairwise(find_run_bounds(phases)):
            yield phases[start], batch.slice(start, end - start)
