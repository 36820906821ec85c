"""Hash n-grams and count them into evenly sized shards.

N-grams are shuffled as packed runs of sorted keys, one row per destination partition. Each task
writes to at most ``FAN_OUT`` destinations, so runs stay long regardless of the shard count. Larger
shard counts use a multi-stage shuffle, where each stage narrows the key range and re-aggregates.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from examlake.llm.batches import (
    WHITESPACE_TRANSLATION,
    split_batches_by_size,
    iter_cache_slices,
    factorize_keys,
    splitmix64_finalize,
    split_words,
    append_end_markers,
    hash_words,
)
from examlake.llm.packing import (
    pack,
    pack_sorted,
    find_run_bounds,
    unpack,
    unpack_sorted,
)

FAN_OUT = 4096

# Batch sizes, in bytes, for processing texts and packed keys.
TEXT_STEP_BYTES = 512 << 10
KEY_STEP_BYTES = 4 << 20

# A task aggregates and flushes its buffer once it holds this many n-gram keys.
MAX_BUFFERED_KEYS = 3 << 20

# Extra key bits for higher-order n-grams, beyond those needed to index every byte of the training
# texts. On prose, this gives a hash collision rate of about one n-gram in a thousand.
SPARE_BITS = 6

# Hash of the end-of-text token, which is also the context for the first token of the next text.
_END_TOKEN_HASH = xxhash.xxh3_64_intdigest(b" ") | 1

_COUNTS_SCHEMA = "part int, keys binary, counts binary"


class KeySpace(NamedTuple):
    """Hash n-grams up to ``order`` into keys, range-partitioned into ``shards`` by their high bits.

    Unigram keys are odd 64-bit hashes. Higher-order keys are even and keep only their top
    ``key_bits`` bits.
    """

    order: int
    shards: int
    key_bits: int

    def ngrams(self, batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram key matrix and the start offset of each text.

        Row n - 1 holds the key of the n-gram ending at each token.
        """
        words = split_words(batch["text"].to_pylist(), WHITESPACE_TRANSLATION)
        tokens, starts = append_end_markers(
            hash_words(words) | 1, words.per_text, _END_TOKEN_HASH
        )
        keys = np.tile(tokens, (self.order, 1))
        for context_len in range(1, self.order):
            context = np.roll(keys[context_len - 1], 1)
            context[starts] = _END_TOKEN_HASH
            for chunk in iter_cache_slices(len(tokens)):
                context_hash = splitmix64_finalize(
                    context[chunk] + np.uint64(context_len)
                )
                keys[context_len, chunk] = splitmix64_finalize(
                    context_hash + tokens[chunk]
                )
        keys[1:] &= np.uint64(2**64 - 2 ** (64 - self.key_bits))
        return keys, starts

    def distinct_ngrams(
        self, batch: pa.RecordBatch | pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the sorted distinct n-gram keys, their inverse indices and text start offsets."""
        keys, starts = self.ngrams(batch)
        distinct_keys, inverse = factorize_keys(keys.ravel())
        return distinct_keys, inverse.reshape(keys.shape), starts

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key. The mapping is monotonically non-decreasing."""
        return (((keys >> 32) * np.uint64(self.shards)) >> 32).view(np.int64)

    def by_part(
        self, width: int, keys: np.ndarray, **arrays: np.ndarray
    ) -> pa.RecordBatch:
        """Pack sorted keys and aligned arrays into one row per partition of ``width`` shards."""
        part_ids = (self.shard_of(keys) // width).astype(np.int32)
        bounds = find_run_bounds(part_ids)
        key_cols = {"part": part_ids[bounds[:-1]], "keys": pack_sorted(keys, bounds)}
        return pa.record_batch(
            key_cols | {name: pack(arr, bounds) for name, arr in arrays.items()}
        )


def build_key_space(order: int, text_bytes: int, shard_text_bytes: int) -> KeySpace:
    """Size a key space for the corpus, with one shard per ``shard_text_bytes`` per n-gram order."""
    total_bytes = order * text_bytes
    key_bits = min(max(total_bytes.bit_length() + SPARE_BITS, 32), 63)
    return KeySpace(order, max(1, math.ceil(total_bytes / shard_text_bytes)), key_bits)


def count_ngrams_by_shard(
    texts: DataFrame, space: KeySpace, fan_out: int = FAN_OUT
) -> GroupedData:
    """Return packed partial counts grouped by shard, to be aggregated with ``merge_counts``.

    Every shard gets a group, including empty shards.
    """
    widths = [1]
    while widths[0] * fan_out < space.shards:
        widths.insert(0, widths[0] * fan_out)
    counts = texts.mapInArrow(
        partial(_count_ngrams, space=space, width=widths[0]), _COUNTS_SCHEMA
    )
    for input_width, output_width in pairwise(widths):
        counts = _split_parts(counts, space, input_width, output_width)
    shard_ids = texts.sparkSession.range(space.shards)
    null_binary = F.lit(None).cast("binary")
    placeholders = shard_ids.select(F.col("id").cast("int"), null_binary, null_binary)
    return counts.union(placeholders).repartition(space.shards, "part").groupBy("part")


def merge_counts(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts into sorted distinct keys and their total counts.

    Aggregation is incremental, so a frequent n-gram uses no more memory than a rare one.
    """
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in split_batches_by_size(batches, KEY_STEP_BYTES, "keys"):
        new_keys, _ = unpack_sorted(batch["keys"].drop_null())
        new_counts, _ = unpack(batch["counts"].drop_null(), np.int64)
        keys, codes = factorize_keys(np.concatenate([keys, new_keys]))
        counts = np.bincount(
            codes, np.concatenate([counts, new_counts]), len(keys)
        ).astype(np.int64)
    return keys, counts


def count_buffered_keys(buffer: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts. Clears ``buffer`` to free memory."""
    keys = np.concatenate(buffer, axis=None)
    buffer.clear()
    keys.sort()
    bounds = find_run_bounds(keys)
    return keys[bounds[:-1]], np.diff(bounds)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], space: KeySpace, width: int
) -> Iterator[pa.RecordBatch]:
    def flush_buffer() -> pa.RecordBatch:
        keys, counts = count_buffered_keys(buffer)
        return space.by_part(width, keys, counts=counts)

    buffer: list[np.ndarray] = []
    for batch in split_batches_by_size(batches, TEXT_STEP_BYTES):
        buffer.append(space.ngrams(batch)[0])
        if sum(keys.size for keys in buffer) >= MAX_BUFFERED_KEYS:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _split_parts(
    counts: DataFrame, space: KeySpace, in_width: int, out_width: int
) -> DataFrame:
    """Split partitions into narrower ones, salting each across as many tasks as it has shards."""

    def merge_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, totals = merge_counts(batches)
        yield space.by_part(out_width, keys, counts=totals)

    salted = counts.withColumn("salt", F.spark_partition_id() % in_width)
    groups = salted.repartition(space.shards, "part", "salt").groupBy("part", "salt")
    return groups.applyInArrow(merge_and_split, _COUNTS_SCHEMA)
