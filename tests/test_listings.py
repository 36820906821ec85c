"""Tests for distributed listing and reading of tables with many partition directories."""

from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from examlake.plans import serve
from examlake.plans.history import store_curated, store_raw
from examlake.queries.audits import zone_inventory
from examlake.records import EXAMS, PATIENTS
from examlake.schemas import (
    BINARY,
    DATE,
    LONG,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    SchemaMismatchError,
    build_schema,
)
from examlake.sources import listings
from examlake.sources.tables import SOURCE_FILE, Table
from tests.support.builders import day, exam, make_df, patient
from tests.support.compare import assert_same_rows

PARTITION_VALUES = [
    "A",
    "A_2",
    "007",
    "",
    "a/b=c",
    "{x,y}",
    "[1]*?",
    "%41+ ",
    "São",
    "a:b\\c",
]
ROWS = [(1, name, inner) for name in PARTITION_VALUES for inner in ("x", "")]


@pytest.fixture(autouse=True)
def few_folders_are_many(monkeypatch):
    monkeypatch.setattr(listings, "MANY_FOLDERS", 2)


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(
        spark,
        str(tmp_path / "t %20"),
        build_schema(n=LONG, a=STRING, b=STRING),
        ("a", "b"),
    )
    partitioned_table.overwrite(spark.createDataFrame(ROWS, partitioned_table.schema))
    return partitioned_table


@pytest.fixture
def history(spark):
    """Return synthetic records for patients 1 and 2 of hospitals A and B, with one exam each."""
    patient_keys = [
        {"id_entidade": hospital, "id_paciente": n} for hospital in "AB" for n in "12"
    ]
    return {
        kind: make_df(
            spark, [{**make_record(), **key} for key in patient_keys], kind.raw_schema
        )
        for kind, make_record in ((PATIENTS, patient), (EXAMS, exam))
    }


@pytest.fixture
def decoded(monkeypatch):
    """Record the columns requested by each small-file read."""
    columns_per_read = []

    def spy_read(listing, file_schema, copied_columns, original=listings.read_if_small):
        columns_per_read.append(tuple(file_schema.names))
        return original(listing, file_schema, copied_columns)

    monkeypatch.setattr(listings, "read_if_small", spy_read)
    return columns_per_read


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("small_bytes", [1 << 20, 0])
def test_only_large_files_use_spark_file_scan(spark, table, small_bytes, monkeypatch):
    monkeypatch.setattr(listings, "SMALL_FILE_BYTES", small_bytes)
    partitions_df = spark.createDataFrame(
        [("", "x"), ("São", ""), ("new", "x")], "a string, b string"
    )
    assert_same_rows(table.read(), ROWS)
    assert_same_rows(
        table.read(partitions_df, verify=True), [(1, "", "x"), (1, "São", "")]
    )
    assert_same_rows(table.read(columns=["b"]), [row[2:] for row in ROWS])
    assert table.read(partitions_df.limit(0)).isEmpty()
    assert table.read(columns=[SOURCE_FILE]).distinct().count() == len(ROWS)
    assert ("FileScan" in get_executed_plan(table.read())) == (small_bytes == 0)


def test_small_file_reader_matches_spark_parquet_reader(spark, tmp_path):
    schema = build_schema(
        text=STRING, raw=BINARY, on=DATE, at=TIMESTAMP, tags=STRING_ARRAY, k=LONG
    )
    timestamp = datetime(2021, 6, 12, 13, 45, 10, 7, timezone.utc)
    rows = [
        ("é", b"\xe3", day(1), timestamp, ["a", None], k % 3) for k in range(30_000)
    ]
    rows += [(None, None, None, None, None, 3), ("", b"", None, None, [], 3)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
        f"{tmp_path}/t", partitionBy="k"
    )
    extended_schema = build_schema(*schema, extra=STRING)
    expected_df = (
        spark.read.schema(extended_schema)
        .parquet(f"{tmp_path}/t")
        .select(*extended_schema.names)
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/t", extended_schema, ("k",)).read(), expected_df
    )


def test_schema_mismatch_error_includes_file_name(table):
    pq.write_table(pa.table({"n": ["1"]}), Path(table.path, "a=A/b=x/zz.parquet"))
    with pytest.raises(SchemaMismatchError, match="zz.parquet: n should be"):
        table.read(verify=True)
    with pytest.raises(PythonException, match="zz.parquet: n should be"):
        table.read().collect()


def test_large_table_with_few_files_is_not_broadcast(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "64k")
    table = Table(spark, str(tmp_path / "t"), build_schema(id=LONG, k=LONG), ("k",))
    table.overwrite(spark.range(100_000).selectExpr("id", "id % 20 AS k"))
    assert "Broadcast" not in get_executed_plan(
        table.read().join(table.read(), "id").groupBy().count()
    )


def test_replacing_listed_partitions_keeps_new_rows(spark, table):
    partitions_df = spark.createDataFrame([("A",), ("",), ("new",)], "a string")
    new_rows = [(2, "A", "x"), (2, "new", "x")]
    for _ in range(2):
        table.replace(spark.createDataFrame(new_rows, table.schema), partitions_df)
        assert_same_rows(
            table.read(), new_rows + [row for row in ROWS if row[1] not in ("A", "")]
        )


def test_unfinished_partition_rewrite_is_visible_to_reads(spark, table, monkeypatch):
    monkeypatch.setattr(Table, "finish_rewrite", lambda *_: None)
    table.rewrite(
        spark.createDataFrame([("A",)], "a string"), lambda df: df.filter("b = 'x'")
    )
    assert_same_rows(table.read(), [row for row in ROWS if row != (1, "A", "")])
    assert_same_rows(table.partition("A").read(columns=["n"]), [(1,)])


def test_directory_is_bulk_cleared_only_when_fully_overwritten(spark, table):
    unrelated_file = Path(table.path, "a=007/_notes")
    unrelated_file.write_text("keep")
    preserved_paths = set(Path(table.path, "a=A_2/b=x").iterdir()) | {unrelated_file}
    new_rows = [(2, a, b) for _, a, b in ROWS if (a, b) != ("A_2", "x")]
    for _ in range(2):
        table.overwrite_partitions(spark.createDataFrame(new_rows, table.schema))
        assert_same_rows(table.read(), [*new_rows, (1, "A_2", "x")])
        assert all(path.exists() for path in preserved_paths)
        assert [
            path.parent.name for path in Path(table.path, "a=A").rglob("*_emptied*")
        ] == ["a=A"]


def test_service_rebuild_reads_only_ids_to_count_patients(lake, history, decoded):
    store_curated(lake, history)
    serve.rebuild_service_tables(lake, 2021)
    assert decoded.count(("id_paciente",)) == 2
    matched_df = (
        serve.read_service(lake)
        .dropna(subset="de_exame")
        .select("id_entidade", "id_paciente")
    )
    assert_same_rows(matched_df, [(hospital, n) for hospital in "AB" for n in "12"])


def test_zone_inventory_reads_only_id_and_load_date_columns(
    spark, lake, history, decoded
):
    store_raw(lake, history)
    counts_df = zone_inventory(spark, lake.root).select("row_count", "patient_ids")
    assert_same_rows(counts_df, [(2, 2)] * 4)
    assert decoded[-2:] == [("id_paciente", "data_carga")] * 2
