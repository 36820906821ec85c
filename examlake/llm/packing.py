"""Serialize arrays and small tables to compressed binary values to reduce shuffle size."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

_CODEC = "zstd"
_LENGTH_BYTES = 4


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of each run of consecutive equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1], True])


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compress the integers between each pair of adjacent bounds into one binary value.

    Bytes are grouped by significance (byte shuffling), so mostly-zero byte planes compress well.
    """
    codec = pa.Codec(_CODEC)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    packed = [
        (end - start).to_bytes(_LENGTH_BYTES, "little")
        + codec.compress(planes[:, start:end].tobytes(), asbytes=True)
        for start, end in pairwise(bounds.tolist())
    ]
    return pa.array(packed, pa.binary())


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the output of ``pack`` into the original values and bounds."""
    codec, runs = pa.Codec(_CODEC), packed.to_pylist()
    bounds = np.cumsum(
        [0, *(int.from_bytes(run[:_LENGTH_BYTES], "little") for run in runs)]
    )
    values = np.empty(bounds[-1], dtype)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    for run, (start, end) in zip(runs, pairwise(bounds.tolist())):
        run_planes = planes[:, start:end]
        decompressed = codec.decompress(run[_LENGTH_BYTES:], run_planes.size)
        run_planes[:] = np.frombuffer(decompressed, np.uint8).reshape(run_planes.shape)
    return values, bounds


def pack_sorted(keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack sorted 64-bit keys, delta-encoding their upper 32 bits. Runs must be non-empty."""
    deltas = keys.copy()
    deltas[1:] -= keys[:-1] >> 32 << 32
    deltas[bounds[:-1]] = keys[bounds[:-1]]
    return pack(deltas, bounds)


def unpack_sorted(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_sorted`` into the original keys and bounds."""
    keys, bounds = unpack(packed, np.uint64)
    for run in np.split(keys, bounds[1:-1]):
        run[1:] += np.cumsum(run[:-1] >> 32) << 32
    return keys, bounds


def pack_rows(rows: pa.RecordBatch) -> bytes:
    """Serialize a record batch to a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=_CODEC)
    options.use_threads = False
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpack_rows(packed: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more ``pack_rows`` values into a single table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = (pa.ipc.open_stream(value.as_py(), options=options) for value in packed)
    return pa.concat_tables(reader.read_all() for reader in readers)
