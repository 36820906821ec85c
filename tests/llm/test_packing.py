"""Round-trip tests for packing and unpacking arrays and rows."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from examlake.llm import packing


def flatten_with_offsets(arrays, dtype):
    values = np.array([value for array in arrays for value in array], dtype)
    return values, np.cumsum([0, *map(len, arrays)])


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_integer_arrays_round_trip(arrays):
    flattened = flatten_with_offsets(arrays, np.int64)
    np.testing.assert_equal(
        packing.unpack(packing.pack(*flattened), np.int64), flattened
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
def test_sorted_key_arrays_round_trip(arrays):
    flattened = flatten_with_offsets(arrays, np.uint64)
    np.testing.assert_equal(
        packing.unpack_sorted(packing.pack_sorted(*flattened)), flattened
    )


def test_pack_rows_excludes_data_outside_the_slice():
    texts = [np.random.default_rng(1).bytes(100_000), None, b"", b"\xff"]
    batch = pa.record_batch({"doc_id": [1, 2, None, 4], "text": texts})
    packed = [packing.pack_rows(batch.slice(1, 2)), packing.pack_rows(batch.slice(3))]
    assert sum(map(len, packed)) < 2000
    assert (
        packing.unpack_rows(pa.array(packed)).to_pylist() == batch.slice(1).to_pylist()
    )
