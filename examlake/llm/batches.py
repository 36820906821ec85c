"""Executor-side helpers for size-bounded Arrow batches, word tokenization and hashing."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Processing text allocates arrays about 30 times the input size, so batches are limited to this.
BATCH_BYTES = 2 << 20

CACHE_CHUNK_KEYS = 1 << 15


def _build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    return bytes(32 if byte in separators else byte for byte in range(256)).lower()


# Split words on ASCII whitespace, or on any non-alphanumeric ASCII character, respectively.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of consecutive texts: ``codes`` are indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, offsets, row_counts = np.unique(
            (sizes.cumsum() - sizes) // max_bytes, return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, row_counts)


def to_record_batch(rows: Sequence[tuple], schema: StructType) -> pa.RecordBatch:
    """Convert tuples to an Arrow record batch with the given Spark schema."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, to_arrow_type(schema)))


def split_words(texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
    """Tokenize texts into lowercase words without creating a Python object per word."""
    joined = b" ".join([b"", *texts, b""]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined.translate(None, b" "))]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), word_counts)


def append_end_markers(
    values: np.ndarray, counts_per_text: np.ndarray, end_marker: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``end_marker`` after each text; return the new values and each text's start offset."""
    lengths = counts_per_text + 1
    return (
        np.insert(values, counts_per_text.cumsum(), end_marker),
        lengths.cumsum() - lengths,
    )


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Return the 64-bit hash of each word, in order."""
    hashes = map(
        xxhash.xxh3_64_intdigest, words.distinct.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(words.distinct))[words.codes]


def splitmix64_finalize(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit keys."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def iter_cache_slices(length: int) -> Iterator[slice]:
    """Yield slices that split an array of keys into chunks small enough for the CPU cache."""
    return (
        slice(start, start + CACHE_CHUNK_KEYS)
        for start in range(0, length, CACHE_CHUNK_KEYS)
    )


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit hashes and the index of each input key among them.

    Sorting values is much faster than ``argsort``, so each key's index is packed into its low
    bits before sorting. The few keys that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~index_mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        corrected_order = keys.argsort(kind="stable")
        keys = keys[corrected_order]
        order = order[corrected_order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    inverse_indices = np.empty(len(keys), np.int64)
    inverse_indices[order] = is_first.cumsum() - 1
    return keys.compress(is_first), inverse_indices
