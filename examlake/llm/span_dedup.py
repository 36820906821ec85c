"""Passage-level deduplication using a sliding window of sentences.

A span is a sequence of consecutive sentences. Spans are hashed and grouped across the corpus, and
every sentence covered by a span's second or later occurrence is removed. Only hashes and positions
go through that shuffle. To limit skew, each block of texts resolves its own duplicates first, so
even a passage found in a third of all documents sends only one row per block to its hash key.

Unpunctuated text, such as a transcript, is split into clauses that are treated as sentences.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.window import Window

from examlake.llm.batches import (
    to_record_batch,
    split_batches_by_size,
    splitmix64_finalize,
)
from examlake.llm.corpus import select_texts
from examlake.schemas import BINARY, INT, LONG, build_schema

BLOCK_BYTES = 16 << 20

# Sentences longer than RUN_ON_WORDS words are split into clauses of at most CLAUSE_WORDS words.
RUN_ON_WORDS, CLAUSE_WORDS = 50, 10

# A sentence ends at a newline, at . ! or ? followed by optional closing quotes and whitespace, or
# at a full-width terminator. Trailing whitespace is part of the sentence.
_SENTENCE_END = re.compile(r"""(?:[.!?]["')\]]*\s|\n|。|！|？)\s*""".encode())
_WORD_SEPARATOR = re.compile(rb"\s+")

_SPAN_SCHEMA = "high long, low long, position long, text_hash long, start int, end int, settled boolean"
_CLEANED_SCHEMA = build_schema(
    doc_id=LONG,
    text=BINARY,
    removed_sentences=LONG,
    removed_words=LONG,
    removed_spans=ArrayType(build_schema(start=INT, end=INT)),
)


class SpanRule(NamedTuple):
    """Minimum size of a span: at least ``sentences`` sentences and ``min_words`` words.

    Shorter sequences repeat by chance. To avoid missing passages made of long sentences, a
    sequence of at least ``long_words`` words qualifies regardless of its sentence count.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate spans from each text, keeping the first occurrence in the corpus.

    Occurrences are ordered by id, then by offset within the text. Sentences are compared by
    128-bit hash after lowercasing A-Z and collapsing whitespace. Returns one row per input row:
    ``doc_id``, the remaining ``text``, ``removed_sentences``, ``removed_words``, and
    ``removed_spans`` as half-open UTF-8 byte ranges in the original text. With the default rule,
    an unpunctuated passage of over 50 words is removed to within ten words of either end.

    Null texts stay null, and fully removed texts become empty. Null ids sort last, and ties on id
    are broken by text hash. Rows with the same id and text are treated as one document and get
    the same result. Other columns are ignored; empty input gives empty output.
    """
    if min(rule) < 1:
        raise ValueError("a span needs at least one sentence and one word")
    texts = select_texts(docs, id_col, text_col).withColumn(
        "position", F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max))
    )
    spans = texts.drop("doc_id").mapInArrow(
        partial(_hash_spans, rule=rule), _SPAN_SCHEMA
    )
    span_hash_window = Window.partitionBy("high", "low").orderBy(
        "position", "text_hash", "start"
    )
    duplicate_ranges = (
        spans.withColumn("occurrence", F.rank().over(span_hash_window))
        .filter(F.col("settled") | (F.col("occurrence") > 1))
        .select("position", "text_hash", "start", "end")
        .groupBy("position", "text_hash")
        .agg(F.sort_array(F.collect_set(F.array("start", "end"))).alias("cuts"))
    )
    was_null = F.col("text_hash") == F.xxhash64(F.lit(None).cast("string"))
    texts_with_ranges = texts.join(
        duplicate_ranges, ["position", "text_hash"], "left"
    ).select("doc_id", F.when(~was_null, F.col("text")).alias("text"), "cuts")
    return texts_with_ranges.mapInArrow(
        _remove_spans_from_batches, _CLEANED_SCHEMA
    ).withColumn("text", F.col("text").cast("string"))


def find_sentence_bounds(text: bytes) -> list[int]:
    """Return the byte offsets delimiting sentences and clauses, each of at least one word."""
    first_offset = len(text) - len(text.lstrip())
    bounds = [
        first_offset,
        *(match.end() for match in _SENTENCE_END.finditer(text, first_offset)),
    ]
    if bounds[-1] != len(text):
        bounds.append(len(text))
    long_sentences = [
        (start, end)
        for start, end in pairwise(bounds)
        if end - start > 2 * RUN_ON_WORDS
    ]
    breaks = [
        start + offset
        for start, end in long_sentences
        for offset in _find_clause_breaks(text[start:end])
    ]
    return sorted(bounds + breaks)


def _find_clause_breaks(sentence: bytes) -> list[int]:
    """Find split offsets in a run-on sentence by winnowing (Schleimer, Wilkerson and Aiken, 2003).

    In each window of ``CLAUSE_WORDS`` word gaps, the gap with the smallest bigram hash is a break.
    Breaks depend only on nearby words, so a passage is split the same way wherever it appears.
    """
    words = sentence.lower().split()
    if len(words) <= RUN_ON_WORDS:
        return []
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(b" ".join, pairwise(words))), np.uint64
    )
    min_offsets = sliding_window_view(hashes, CLAUSE_WORDS).argmin(axis=1)
    gap_ends = np.fromiter(
        map(re.Match.end, _WORD_SEPARATOR.finditer(sentence)), np.int64
    )
    return gap_ends[np.unique(min_offsets + np.arange(len(min_offsets)))].tolist()


def _split_and_hash_sentences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each sentence's (text index, start, end, word count) and its hash as two uint64s."""
    metadata, digests = [], []
    for index, text in enumerate(texts):
        bounds, lowercased = find_sentence_bounds(text), text.lower()
        words = [lowercased[start:end].split() for start, end in pairwise(bounds)]
        columns = [[index] * len(words), bounds[:-1], bounds[1:], list(map(len, words))]
        metadata.append(np.array(columns, np.int32))
        digests.append(b"".join(map(xxhash.xxh3_128_digest, map(b" ".join, words))))
    return np.hstack(metadata), np.frombuffer(b"".join(digests), np.uint64).reshape(
        -1, 2
    )


def _find_shortest_spans(
    owners: np.ndarray, word_counts: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Find the shortest spans starting and ending at each sentence, as half-open index ranges.

    ``owners`` holds each sentence's text index. Together these spans cover every longer span, so
    longer ones do not need to be hashed.
    """
    word_offsets = np.concatenate([[0], np.cumsum(word_counts)])
    index = np.arange(len(word_counts))
    min_words_bound, long_words_bound = (
        np.searchsorted(word_offsets, word_offsets[:-1] + size)
        for size in (rule.min_words, rule.long_words)
    )
    span_stops = np.minimum(
        np.maximum(index + rule.sentences, min_words_bound), long_words_bound
    )
    min_words_bound, long_words_bound = (
        np.searchsorted(word_offsets, word_offsets[1:] - size, "right") - 1
        for size in (rule.min_words, rule.long_words)
    )
    span_starts = np.maximum(
        np.minimum(index + 1 - rule.sentences, min_words_bound), long_words_bound
    )
    is_new = (span_starts >= 0) & (span_stops[span_starts] != index + 1)
    spans = np.hstack(
        [
            np.stack([index, span_stops])[:, span_stops <= len(word_counts)],
            np.stack([span_starts, index + 1])[:, is_new],
        ]
    )
    return spans[:, owners[spans[0]] == owners[spans[1] - 1]]


def _hash_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Hash each block's spans, marking in-block duplicates ``settled`` and salting their keys."""
    for batch in split_batches_by_size(batches, BLOCK_BYTES):
        keys = np.column_stack(
            [batch["position"].to_numpy(), batch["text_hash"].to_numpy()]
        )
        keys, unique_indices = np.unique(keys, axis=0, return_index=True)
        (owners, byte_starts, byte_ends, word_counts), digests = (
            _split_and_hash_sentences(batch["text"].take(unique_indices).to_pylist())
        )
        span_starts, span_stops = _find_shortest_spans(owners, word_counts, rule)
        hashes = np.zeros((len(span_starts), 2), np.uint64)
        for step in range((span_stops - span_starts).max(initial=0)):
            active = np.flatnonzero(span_starts + step < span_stops)
            hashes[active] = splitmix64_finalize(
                hashes[active] + digests[span_starts[active] + step]
            )

        order = np.lexsort((span_starts, hashes[:, 0]))
        is_duplicate = np.zeros(len(span_starts), bool)
        is_duplicate[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]).all(axis=1)
        position, text_hash = keys[owners[span_starts]].T
        hashes[is_duplicate, 0] = splitmix64_finalize(
            (position ^ text_hash ^ span_starts)[is_duplicate].view(np.uint64)
        )
        high, low = hashes.view(np.int64).T
        yield pa.record_batch(
            [
                high,
                low,
                position,
                text_hash,
                byte_starts[span_starts],
                byte_ends[span_stops - 1],
                is_duplicate,
            ],
            names=["high", "low", "position", "text_hash", "start", "end", "settled"],
        )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        rows = zip(*(values.to_pylist() for values in batch.columns))
        yield to_record_batch(
            [
                (doc_id, *_remove_byte_ranges(text, ranges))
                for doc_id, text, ranges in rows
            ],
            _CLEANED_SCHEMA,
        )


def _remove_byte_ranges(text: bytes | None, ranges: list[list[int]] | None) -> tuple:
    """Remove sorted byte ranges from a text.

    Returns the remaining text, the number of sentences and words removed, and the merged ranges.
    """
    if not ranges:
        return text, 0, 0, []
    merged: list[tuple[int, int]] = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    offsets = [
        0,
        *(offset for byte_range in merged for offset in byte_range),
        len(text),
    ]
    parts = [text[start:end] for start, end in pairwise(offsets)]
    bounds = find_sentence_bounds(text)
    removed_sentences = sum(
        bisect_left(bounds, end) - bisect_left(bounds, start) for start, end in merged
    )
    return (
        b"".join(parts[::2]),
        removed_sentences,
        sum(len(part.split()) for part in parts[1::2]),
        merged,
    )
