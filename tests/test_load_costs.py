"""Tests that loads avoid unnecessary per-row and per-file work. All deliveries are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from examlake.operators.quality import apply_rules
from examlake.plans import extend
from examlake.plans.curate import curate_records
from examlake.plans.history import import_history
from examlake.plans.load import ingest_uploads, load_landing
from examlake.plans.repair import recover_quarantine
from examlake.plans.runs import LoadStoppedError
from examlake.records import EXAMS, RECORD_KINDS, PATIENTS
from examlake.schemas import LONG, STRING, build_schema
from examlake.sources import listings, task_io
from examlake.sources.tables import Table
from examlake.streaming.common import read_stream
from examlake.streaming.service import join_streams, live_service
from tests.support.builders import (
    EXAM_HEADER,
    PATIENT_HEADER,
    exam,
    exam_line,
    make_df,
    land_file,
    patient,
    patient_line,
    make_text_file,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_records

LOAD_TIME = datetime(2021, 6, 12)


@pytest.fixture
def sorted_columns(spark, monkeypatch):
    """Record the columns of every DataFrame on which sortWithinPartitions is called."""
    columns = set()
    dataframe_cls = type(spark.range(0))

    def spy_sort(df, *keys, original=dataframe_cls.sortWithinPartitions):
        columns.update(df.columns)
        return original(df, *keys)

    monkeypatch.setattr(dataframe_cls, "sortWithinPartitions", spy_sort)
    return columns


def land_delivery(lake, *exam_lines):
    patients = "HOSPA_Pacientes_1", make_text_file(PATIENT_HEADER, [patient_line("p1")])
    exams = "HOSPA_Exames_1", make_text_file(
        EXAM_HEADER, [exam_line("p1"), *exam_lines]
    )
    land_file(lake, "input/aMaio.zip", make_zip(patients, exams))


def test_staging_does_not_sort(spark, lake, sorted_columns):
    land_delivery(lake)
    with pytest.raises(LoadStoppedError):
        load_landing(spark, lake.root, LOAD_TIME, stop_after="stage")
    assert_same_rows(lake.stage.read(columns=["fate"]), [("header",), ("hot",)] * 2)
    assert not sorted_columns


def test_unsorted_interleaved_rows_write_one_file_per_partition(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "t"),
        build_schema(id=LONG, a=STRING, b=STRING),
        ("a", "b"),
    )
    partition_exprs = "repeat('x', id % 3) AS a", "repeat('x', id % 2) AS b"
    df = spark.range(0, 25_000, 1, 1).selectExpr("id", *partition_exprs)
    table.in_runs().overwrite(df)
    assert_same_rows(table.read(), df)
    assert table.files().count() == 6


def test_ingest_uploads_does_not_sort(lake, sorted_columns):
    land_delivery(lake, "short")
    ingest_uploads(lake, lake.read_landing(), LOAD_TIME)
    assert lake.raw(EXAMS).read().count() == lake.malformed(EXAMS).read().count() == 1
    assert not sorted_columns


def test_nested_partitions_are_listed_on_executors(spark, tmp_path, monkeypatch):
    def spy_partition_folders(*args, original=listings.partition_folders):
        listed_folders.extend(folders := original(*args))
        return folders

    table = Table(
        spark, str(tmp_path / "t"), build_schema(id=LONG, a=LONG, b=LONG), ("a", "b")
    )
    df = spark.range(200).selectExpr("id", "id % 20 AS a", "id DIV 20 AS b")
    listed_folders = []
    table.overwrite(df)
    monkeypatch.setattr(listings, "MANY_FOLDERS", 30)
    monkeypatch.setattr(listings, "partition_folders", spy_partition_folders)
    assert_same_rows(table.read(), df)
    assert len(listed_folders) == 20 + 30
    subset_df = df.filter("id % 7 = 0")
    assert_same_rows(table.read(subset_df.select("a", "b")), subset_df)


def test_small_archive_members_are_extracted_in_one_batch():
    content = make_zip(("a", "1\n2\n"), ("b", ""), ("c", "3"))
    archives = [
        {
            "content": content,
            "file_stamp": None,
            "members": [{"ordinal": n} for n in ordinals],
        }
        for ordinals in ([1], [2, 0], [1, 2])
    ]
    batches = [pa.RecordBatch.from_pylist(archives).slice(1)]
    (blocks,) = task_io.inflate(batches, task_io.FileSystemCache({}), 1 << 20)
    assert blocks["member"].field("ordinal").to_pylist() == [2, 0, 1, 2]
    assert blocks["lines"].to_pylist() == [[b"3"], [b"1", b"2"], [], [b"3"]]


def test_small_archive_is_inspected_with_one_read(tmp_path, monkeypatch):
    def spy_readinto(file, buffer, original=task_io._RangeReader.readinto):
        read_sizes.append(original(file, buffer))
        return read_sizes[-1]

    content = make_zip(("a", "1\n"), ("b", "23\n"))
    read_sizes = []
    (tmp_path / "a.zip").write_bytes(content)
    monkeypatch.setattr(task_io._RangeReader, "readinto", spy_readinto)
    members = task_io.list_intact(
        pa.scalar(f"file:{tmp_path}/a.zip"), task_io.FileSystemCache({}), 100
    )
    assert members == [(0, "a", 2), (1, "b", 3)]
    assert read_sizes == [len(content)]


def test_recovery_does_not_rewrite_existing_delivery_files(spark, lake):
    land_delivery(lake, "short", *[exam_line("p1").replace("|", ";")] * 2)
    load_landing(spark, lake.root, LOAD_TIME)
    zones = lake.raw(EXAMS), lake.hot(EXAMS)
    snapshots = [
        (collect_records(zone.read()), list(Path(zone.path).rglob("*.parquet")))
        for zone in zones
    ]
    for _ in range(2):
        recover_quarantine(spark, lake.root, datetime(2021, 7, 1))
    for zone, (rows, files) in zip(zones, snapshots):
        assert_same_rows(zone.read(), rows * 3)
        assert all(file.exists() for file in files)
    assert lake.service.read().count() == 3
    assert_same_rows(lake.malformed(EXAMS).read(columns=["line_bytes"]), [(b"short",)])


def test_service_update_reads_new_deliveries_once(spark, lake, monkeypatch):
    def spy_with_growth(
        unmatched_df, patients, exams, *args, original=extend.with_growth
    ):
        input_files.extend(exams.new.inputFiles())
        return original(unmatched_df, patients, exams, *args)

    def make_exams_df(delivery):
        return make_df(spark, [{**exam(), "delivery": delivery}], EXAMS.raw_schema)

    patients_df = make_df(spark, [patient()], PATIENTS.raw_schema)
    input_files = []
    import_history(
        lake, {PATIENTS: patients_df, EXAMS: make_exams_df("Exames_1")}, LOAD_TIME
    )
    lake.curated(EXAMS).add_to_partitions(
        curate_records(make_exams_df("Exames_2"), EXAMS)
    )
    monkeypatch.setattr(extend, "with_growth", spy_with_growth)
    extend.update_service_tables(lake, LOAD_TIME.year)
    assert lake.service.read().count() == 2
    assert input_files and not any(lake.hot(EXAMS).path in file for file in input_files)


def test_curation_does_not_sort(spark, lake, sorted_columns):
    land_delivery(lake, *[exam_line("p1", " "), exam_line("p1")] * 2)
    with pytest.raises(LoadStoppedError):
        load_landing(spark, lake.root, LOAD_TIME, stop_after="curated")
    curated_table = lake.curated(EXAMS)
    assert_same_rows(
        curated_table.read(columns=["zone"]), [("hot",)] * 3 + [("rejected",)] * 2
    )
    assert curated_table.files().count() == 2
    assert not sorted_columns


def test_stream_join_recovers_from_failed_batch_without_rewrite_log(
    spark, lake, tmp_path, monkeypatch
):
    def append_to_source(kind, *rows):
        make_df(spark, rows, kind.raw_schema).write.parquet(
            f"{tmp_path}/{kind.role}", "append"
        )

    def run_stream_join():
        streams = (
            read_stream(spark, f"{tmp_path}/{kind.role}", kind.raw_schema)
            for kind in RECORD_KINDS
        )
        join_streams(lake, *streams, LOAD_TIME).awaitTermination()

    def fail_after_clearing(table, df, partitions_df, original=Table._replace):
        original(table, df.limit(0), partitions_df)
        raise OSError("the process died")

    append_to_source(PATIENTS, patient("p1"), patient("p2"))
    append_to_source(EXAMS, exam("unknown"))
    run_stream_join()
    append_to_source(EXAMS, exam("p1"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="died"
    ):
        patch.setattr(Table, "_replace", fail_after_clearing)
        run_stream_join()
    run_stream_join()
    service_df = live_service(lake).read().selectExpr("id_paciente", "de_exame IS NULL")
    assert_same_rows(service_df, [("p1", False), ("p2", True)])
    assert not list(Path(lake.root).rglob("_rewrite"))


def test_reject_reasons_are_computed_only_for_failing_rows(spark):
    df = spark.range(3).selectExpr("nullif(id, 0) AS n")
    validated_df = apply_rules(df, {"small": df["n"] > 1, "negative": df["n"] > 0})
    actual_df = validated_df.selectExpr("n", "zone", "array_join(reject_reasons, ' ')")
    expected = [
        (None, "rejected", "small negative"),
        (1, "rejected", "small"),
        (2, "hot", ""),
    ]
    assert_same_rows(actual_df, expected)
    assert (
        "ELSE concat(" in validated_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_only_large_files_have_dictionary_encoding_and_statistics(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "t"), build_schema(n=LONG, size=STRING), ("size",)
    )
    df = spark.range(0, 999, 1, 1).selectExpr(
        "id % 5 AS n", "if(id < 9, 'few', 'many') AS size"
    )
    table.overwrite(df)
    assert_same_rows(table.read().filter("n = 1"), df.filter("n = 1"))
    for size in ("few", "many"):
        (file,) = Path(table.path, f"size={size}").iterdir()
        column = pq.read_metadata(file).row_group(0).column(0)
        assert column.has_dictionary_page == column.is_stats_set == (size == "many")
