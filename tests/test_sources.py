"""Tests for archives, uploads, text files, tables, exports and the scratch workspace."""

import csv
import json
import random
import shutil
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from examlake.schemas import (
    DATE,
    LONG,
    RAW_EXAMS_SCHEMA,
    STRING,
    TEXT_LINES_SCHEMA,
    UPLOADS_SCHEMA,
    SchemaMismatchError,
    build_schema,
)
from examlake.sources import archives, exports, files, tables
from examlake.sources.scratch import Workspace, get_checkpoint_folder
from examlake.sources.snapshot import read_table
from examlake.sources.tables import Table
from examlake.sources.textfiles import read_text_files, write_text_files
from examlake.sources.uploads import (
    move_uploads,
    read_uploads,
    restore_uploads,
    sanitize_path,
)
from tests.support.brute_force import split_lines
from tests.support.builders import (
    make_arrow_table,
    day,
    exam,
    make_df,
    make_upload,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_records

EDGE_CASE_NAMES = [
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


def random_text(seed: int, size: int) -> bytes:
    """Generate random bytes with mixed line endings and invalid UTF-8."""
    tokens = [b"a", b"bcd|", b"\n", b"\r\n", b"\r", b"\xc3\xa3", b"\xe3", b"x" * 40]
    return b"".join(random.Random(seed).choices(tokens, k=size))


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_LZMA]
)
def test_archive_lines_are_independent_of_block_boundaries(spark, method):
    contents = [random_text(seed, 400) for seed in range(3)] + [
        b"\n",
        b"\r",
        b"a\r\r\n",
    ]
    zip_bytes = make_zip(
        *((f"m{n}", text) for n, text in enumerate(contents)), method=method
    )
    df = spark.createDataFrame([(zip_bytes,)], "zip_bytes binary")
    archives_df = archives.with_members(df)
    lines_df = archives.read_lines(
        archives_df, F.col("members"), tasks=8, block_bytes=7
    )
    assert_same_rows(
        lines_df.select("ordinal", "line_no", "line_bytes"),
        [
            (n, *line)
            for n, text in enumerate(contents)
            for line in enumerate(split_lines(text))
        ],
    )
    assert (
        lines_df.filter("ordinal = 0").select(F.spark_partition_id()).distinct().count()
        > 1
    )


@pytest.mark.parametrize("as_files", [False, True])
def test_corrupt_archives_do_not_fail_job(spark, tmp_path, as_files):
    # Corrupt each byte of a synthetic archive in turn, and truncate it at every length.
    intact = make_zip(("A_Exames_1.csv", "abc\n" * 50))
    corrupt = [
        intact[:n] + bytes([intact[n] ^ 0xFF]) + intact[n + 1 :]
        for n in range(len(intact))
    ]
    rows = [make_upload(f"flipped{n}", content) for n, content in enumerate(corrupt)]
    rows += [make_upload(f"cut{n}", intact[:n]) for n in range(len(intact))]
    uploads_df = make_df(spark, rows, UPLOADS_SCHEMA)
    if as_files:
        restore_uploads(uploads_df, str(tmp_path))
        uploads_df = read_uploads(spark, str(tmp_path))
    archives_df = archives.with_members(uploads_df)
    assert archives_df.filter("zip_path LIKE 'cut%' AND members IS NOT NULL").isEmpty()
    lines_df = archives.read_lines(archives_df, F.col("members"))
    assert_same_rows(lines_df.select("line_bytes").distinct(), [(b"abc",)])


def test_restore_uploads_preserves_paths_and_exact_timestamps(spark, tmp_path):
    names = [
        "input/a.zip",
        "/input/a.zip",
        "input/a.zip/b",
        "input/",
        "../up",
        "_a/.b",
        "x@@1us",
    ]
    names += ["é/" * 200, "." * 400]
    uploads = [
        make_upload(name, b"x" * n, n / 7)
        for n, name in enumerate(names + EDGE_CASE_NAMES)
    ]
    df = make_df(spark, uploads, UPLOADS_SCHEMA)
    folder = tmp_path / "land ing%20"
    restore_uploads(df, str(folder))
    columns = ["zip_path", "zip_bucket", "modified_at", "size_bytes"]
    expected_df = df.withColumn("size_bytes", F.length("zip_bytes")).select(*columns)
    assert_same_rows(read_uploads(spark, str(folder)).select(*columns), expected_df)
    assert list(tmp_path.iterdir()) == [folder]


def test_move_uploads_is_idempotent_and_prevents_overwrite_and_path_traversal(
    spark, tmp_path
):
    def create_and_move(name, target):
        (tmp_path / name).write_text(name)
        files_df = files.list_files(spark, str(tmp_path)).filter(F.col("name") == name)
        target_uri = F.concat(F.lit(f"file:{tmp_path}/"), sanitize_path(F.lit(target)))
        moves_df = spark.createDataFrame(
            files_df.withColumn("kept_uri", target_uri).toArrow()
        )
        for _ in range(2):
            move_uploads(moves_df)

    create_and_move("a", "processed/x.zip")
    create_and_move("c", "processed/../../c.zip")
    assert [path.name for path in tmp_path.iterdir()] == ["processed"]
    with pytest.raises(PythonException, match="is in the way"):
        create_and_move("bb", "processed/x.zip")
    assert sorted(path.read_text() for path in tmp_path.rglob("*.zip")) == ["a", "c"]


def test_executor_storage_inherits_session_s3_config(spark):
    session = spark.newSession()
    # The endpoint and access key are dummy values.
    session.conf.set("fs.s3a.endpoint", "storage.example")
    session.conf.set("fs.s3a.access.key", "made-up")
    options = files.get_executor_storage(session).s3_options
    assert options == {"endpoint_override": "storage.example", "access_key": "made-up"}


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "700")
    set_conf("spark.sql.files.openCostInBytes", "0")
    contents = {
        f"A {seed}%.csv": random_text(seed, 100 * seed**3) for seed in (1, 2, 3)
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    with Workspace(spark) as workspace:
        lines_df = read_text_files(spark, str(tmp_path), workspace)
        assert_same_rows(
            lines_df.withColumn("line_text", F.col("line_text").cast("binary")),
            [
                (k, *line)
                for k, text in contents.items()
                for line in enumerate(split_lines(text))
            ],
        )


def test_text_files_round_trip_with_multiple_parts(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (name, n, f"\ufeff{n}\r" * (n % 3))
        for name in EDGE_CASE_NAMES
        for n in range(40)
    ]
    random.Random(8).shuffle(rows)
    write_text_files(
        spark.createDataFrame(rows, TEXT_LINES_SCHEMA),
        str(tmp_path / "text"),
        part_lines=7,
    )
    with Workspace(spark) as workspace:
        assert_same_rows(
            read_text_files(spark, str(tmp_path / "text"), workspace), rows
        )


@pytest.fixture
def table(spark, tmp_path):
    sample = Table(
        spark, str(tmp_path / "t"), build_schema(n=LONG, a=STRING, b=STRING), ("a", "b")
    )
    rows = [
        (1, name, subpartition)
        for name in EDGE_CASE_NAMES
        for subpartition in ("x", "")
    ]
    sample.overwrite(spark.createDataFrame(rows, sample.schema))
    return sample


@pytest.mark.parametrize("literal_keys", [100, 0], ids=["as a filter", "as a join"])
def test_replace_changes_only_selected_partitions(
    spark, table, literal_keys, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LITERAL_KEYS", literal_keys)
    cleared_keys = [(name, "") for name in EDGE_CASE_NAMES if name != "A_2"]
    keys_df = spark.createDataFrame(
        [*cleared_keys, ("A", "x"), ("new", "x")], "a string, b string"
    )
    new_rows = [(2, "A", "x"), (2, "new", "x")]
    unchanged_rows = [(1, name, "x") for name in EDGE_CASE_NAMES if name != "A"] + [
        (1, "A_2", "")
    ]
    for _ in range(2):
        table.replace(spark.createDataFrame(new_rows, table.schema), keys_df)
        assert_same_rows(table.read(), new_rows + unchanged_rows)
    assert_same_rows(table.read(keys_df), new_rows)


def test_cleared_partition_can_be_repopulated(spark, table):
    keys_df = spark.createDataFrame([("007",)], "a string")
    for rows in ([], [], [(2, "007", "y")]):
        table.replace(spark.createDataFrame(rows, table.schema), keys_df)
        assert_same_rows(table.read(keys_df), rows)
        assert_same_rows(
            table.files(keys_df).select("a", "b"), [row[1:] for row in rows]
        )
    assert table.files(keys_df.limit(0)).isEmpty()


def test_job_count_does_not_grow_with_cleared_partitions(spark, tmp_path):
    def count_jobs_to_clear(num_partitions):
        table = Table(
            spark,
            str(tmp_path / str(num_partitions)),
            build_schema(n=LONG, id=LONG),
            ("id",),
        )
        df = spark.range(num_partitions).withColumn("n", F.col("id"))
        table.overwrite(df)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", table.path)
        table.replace(df.limit(0), df.select("id"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert table.read().isEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(table.path))

    assert count_jobs_to_clear(200) <= count_jobs_to_clear(2)


@pytest.mark.parametrize("committed", [False, True])
def test_rewrite_is_atomic_on_failure(spark, table, committed, monkeypatch):
    def add_ten(df):
        return df.withColumn("n", F.col("n") + 10)

    def fail_during_swap(*_):
        shutil.rmtree(Path(table.path, "a=A/b=x"))
        raise OSError("the process died")

    def fail_after_log_write(*args, overwrite=Table.overwrite):
        overwrite(*args)
        raise OSError("the process died")

    keys_df = spark.createDataFrame([("A",)], "a string")
    other_df = table.read().filter("a != 'A'")
    unchanged_rows = collect_records(other_df)
    fault = (
        ("_replace", fail_during_swap)
        if committed
        else ("overwrite", fail_after_log_write)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="died"):
        patch.setattr(Table, *fault)
        table.rewrite(keys_df, add_ten)
    for actual_df in (table.read(keys_df), table.partition("A").read()):
        assert_same_rows(actual_df.select("n"), [(11 if committed else 1,)] * 2)

    table.rewrite(keys_df, add_ten)
    assert_same_rows(table.read(keys_df).select("n"), [(21 if committed else 11,)] * 2)
    assert_same_rows(table.read().filter("a != 'A'"), unchanged_rows)


def test_schema_error_identifies_later_file_with_missing_column(spark, table, tmp_path):
    pq.write_table(pa.table({"other": [1]}), Path(table.path, "a=A_2/b=x/zz.parquet"))
    with pytest.raises(SchemaMismatchError, match="zz.parquet: n should be bigint"):
        table.read(verify=True)
    exams = make_arrow_table([exam()], RAW_EXAMS_SCHEMA)
    (folder := tmp_path / "raw_exams.parquet").mkdir()
    pq.write_table(exams, folder / "1.parquet")
    pq.write_table(exams.drop_columns("dt_coleta"), folder / "2.parquet")
    with pytest.raises(SchemaMismatchError, match="2.parquet: dt_coleta"):
        read_table(spark, str(tmp_path), "raw_exams")


def test_replace_preserves_unrelated_file_in_partition_folder(spark, table):
    unrelated_file = Path(table.path, "a=A/notes.txt")
    unrelated_file.write_text("keep")
    df = spark.createDataFrame([(2, "A", "x")], table.schema)
    table.replace(df, df.select("a"))
    assert unrelated_file.exists()
    assert [path.parent.name for path in unrelated_file.parent.rglob("*.parquet")] == [
        "b=x"
    ]


def test_read_prunes_unselected_partitions(spark, table):
    # Other partitions are deliberately corrupted, so that reading them would fail.
    for path in Path(table.path).rglob("*.parquet"):
        if "/a=A/b=x/" not in str(path):
            path.write_bytes(b"not parquet")
    keys_df = spark.createDataFrame([("A", "x")], "a string, b string")
    assert_same_rows(table.read(keys_df, verify=True), [(1, "A", "x")])


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, table, tmp_path):
    wider_table = Table(
        spark, table.path, build_schema(*table.schema, extra=STRING), table.partition_by
    )
    with pytest.raises(SchemaMismatchError, match="extra"):
        wider_table.read(verify=True)
    with pytest.raises(SchemaMismatchError, match="extra"):
        wider_table.append(table.read())
    exams_df = make_df(spark, [exam()], RAW_EXAMS_SCHEMA).withColumn(
        "dt_coleta", F.lit("text")
    )
    exams_df.drop("de_origem").write.parquet(str(tmp_path / "raw_exams.parquet"))
    with pytest.raises(SchemaMismatchError, match="dt_coleta.*de_origem"):
        read_table(spark, str(tmp_path), "raw_exams")


def test_csv_export_is_compatible_with_standard_reader(spark, tmp_path):
    values = [
        " outer ",
        "007",
        "13,5",
        '"',
        '""',
        'a"b',
        "a\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\r",
    ]
    values += ["#x", "\x00", "\ufeffé", "\t", "long " * 20_000]
    rows = [(value, value) for value in values]
    folder = str(tmp_path / "csv")
    exports.write_csv(spark.createDataFrame([("old", "old")], ["a", "b"]), folder)
    exports.write_csv(spark.createDataFrame([*rows, ("", None)], ["a", "b"]), folder)
    actual_rows = []
    for path in Path(folder).glob("part-*"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *lines = csv.reader(file)
        assert header == ["a", "b"]
        actual_rows += lines
    assert_same_rows(actual_rows, [*rows, ("", "")])
    assert_same_rows(exports.read_csv(spark, folder, ["a", "b"]), [*rows, (None, None)])


def test_json_export_includes_null_and_empty_fields(spark, tmp_path):
    schema = build_schema(a=STRING, b=STRING, c=STRING, d=DATE)
    exports.write_json(
        spark.createDataFrame([(None, "", "007", day(4))], schema), str(tmp_path)
    )
    documents = "".join(path.read_text() for path in tmp_path.glob("part-*"))
    assert json.loads(documents) == {"a": None, "b": "", "c": "007", "d": "2020-03-05"}


def test_partitioned_export_uses_snappy_and_preserves_values(spark, tmp_path):
    schema = build_schema(state=STRING)
    rows = [("SP",), ("sp",), (" SP",), ("",), (None,)]
    states_df = spark.createDataFrame(rows, schema)
    exports.write_partitioned(states_df, str(tmp_path), schema, {"uf": "state"})
    (file,) = tmp_path.glob("uf=SP/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
    assert_same_rows(exports.read_partitioned(spark, str(tmp_path), schema), rows)


def test_export_refuses_to_overwrite_unrelated_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        exports.write_json(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_workspace_uses_checkpoint_folder_and_removes_only_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with Workspace(spark) as workspace:
        assert all(
            str(checkpoint_dir) in file
            for file in workspace.keep(spark.range(3)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_checkpoint_folder_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_arrow_writer_matches_spark_partition_layout(spark, tmp_path):
    names = EDGE_CASE_NAMES + [f"x{chr(code)}" for code in range(1, 128)]
    schema = build_schema(n=LONG, a=STRING)
    df = spark.createDataFrame([(n, name) for name in names for n in range(3)], schema)
    arrow_dir = tmp_path / "own"
    spark_dir = tmp_path / "plain"
    table = Table(spark, str(arrow_dir), schema, ("a",), max_file_rows=2)
    table.overwrite(df.coalesce(1))
    df.write.partitionBy("a").parquet(str(spark_dir))
    assert {path.name for path in arrow_dir.glob("[!.]*")} == {
        path.name for path in spark_dir.glob("[!.]*")
    }
    assert_same_rows(table.read(), df)
    footers = [pq.read_metadata(path) for path in arrow_dir.glob("a=A/*")]
    assert sorted(footer.num_rows for footer in footers) == [1, 2]
    assert all("arrow" in footer.created_by for footer in footers)


def test_failed_write_task_leaves_table_files_unchanged(spark, table):
    paths_before = set(Path(table.path).rglob("*"))
    failing_col = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("bad row")
    )
    df = (
        spark.range(0, 8, 1, 1)
        .select(failing_col, F.lit("A"), F.lit("x"))
        .toDF("n", "a", "b")
    )
    with pytest.raises(Exception, match="bad row"):
        table.overwrite_partitions(df)
    assert set(Path(table.path).rglob("*")) == paths_before


def test_file_listing_filtered_by_join_is_not_coalesced(
    spark, table, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "MAX_LITERAL_KEYS", 0)
    files_df = table.files(spark.createDataFrame([("A", "x")], "a string, b string"))
    files_df.explain()
    assert "Coalesce" not in capsys.readouterr().out
    assert_same_rows(files_df.select("a", "b"), [("A", "x")])
