"""Helpers for comparing query results as multisets of rows."""

import math
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from examlake.lake import Lake
from examlake.plans import serve
from examlake.queries.sql import build_statement
from examlake.records import RECORD_KINDS
from examlake.sources.snapshot import TABLES


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, preserving the time zone of timestamps."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def run_sql(text: str, data_dir: str, **table_overrides: pa.Table) -> list[dict]:
    """Run SQL against a snapshot in DuckDB, optionally overriding some of its tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in TABLES.keys() - table_overrides.keys():
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        for table_name, arrow_table in table_overrides.items():
            conn.register(table_name, arrow_table)
        return collect_records(conn.sql(text).to_arrow_table())


def run_reference_sql(
    name: str, data_dir: str, **table_overrides: pa.Table
) -> list[dict]:
    """Run the library's named SQL statement against a snapshot and return its rows."""
    return run_sql(build_statement(name), data_dir, **table_overrides)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both sides have the same rows, including duplicates, in any order.

    Floats are compared to nine significant digits. Rows may be tuples or dictionaries; if both
    sides have column names, those must match too.
    """
    actual, expected = (
        collect_records(side) if isinstance(side, DataFrame) else list(side)
        for side in (actual, expected)
    )
    if (
        actual
        and expected
        and isinstance(actual[0], dict)
        and isinstance(expected[0], dict)
    ):
        assert list(actual[0]) == list(expected[0])
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    rows_match = len(unexpected) == len(missing) and all(
        map(_rows_close, unexpected, missing)
    )
    assert rows_match, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:3]!r:.900}\n"
        f"{len(missing)} missing rows, such as {missing[:3]!r:.900}"
    )


def assert_service_matches_rebuild(lake: Lake) -> None:
    """Assert that the service tables match a full rebuild from the hot zones as of 2021."""
    rebuilt_df = serve.build_service_rows(
        *(lake.hot(kind).read() for kind in RECORD_KINDS), 2021
    )
    assert_same_rows(serve.read_service(lake), rebuilt_df)


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _rows_close(one: tuple, other: tuple) -> bool:
    return len(one) == len(other) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(one, other)
    )
