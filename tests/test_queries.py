"""Tests for every deterministic query, checked against SQL or a brute-force implementation."""

import pytest
from pyspark.sql import functions as F

from examlake.queries.catalog import discover_queries
from examlake.queries.sql import has_statement
from examlake.reports.patients import QUASI_IDENTIFIERS, find_small_groups
from examlake.schemas import PATIENT_KEY
from tests.support.awkward import write_snapshot
from tests.support.brute_force import ReferenceSnapshot
from tests.support.compare import assert_same_rows, run_reference_sql

QUERIES = discover_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_reference_sql(name, data_dir)
    assert expected, "the snapshot should give this query something to return"
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(ReferenceSnapshot, name)]
)
def test_query_matches_brute_force(spark, data_dir, name):
    expected = list(getattr(ReferenceSnapshot(data_dir), name)())
    assert expected, "the snapshot should give this query something to return"
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_snapshot(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "other",
    [
        [],
        [("a", 1.0)] * 2,
        [("", 1.0)],
        [(None, 1.0)],
        [("a", 1.000001)],
        [{"x": "a", "n": 1.0}],
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(other, [{"text": "a", "n": 1.0}])


def test_publishable_patients_satisfy_k_anonymity(spark, data_dir):
    published_df = QUERIES["publishable_patients"](spark, data_dir)
    assert published_df.columns == QUASI_IDENTIFIERS
    keyed_df = published_df.withColumns(
        dict.fromkeys(PATIENT_KEY, F.monotonically_increasing_id())
    )
    assert find_small_groups(keyed_df).isEmpty()
