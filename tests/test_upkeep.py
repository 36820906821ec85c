"""On-disk tests for compaction, patient erasure, rollback and recovery, with failures and reruns."""

import zipfile
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from examlake.plans import curate, extend, ledger, serve
from examlake.plans.history import import_history
from examlake.plans.load import load_landing
from examlake.plans.repair import recover_quarantine
from examlake.records import EXAMS, PATIENTS
from examlake.schemas import RAW_EXAMS_SCHEMA, RAW_PATIENTS_SCHEMA
from examlake.sources.tables import Table
from tests.support.builders import (
    EXAM_HEADER,
    PATIENT_HEADER,
    timestamp_at,
    delivery,
    exam_line,
    make_df,
    land_file,
    patient_line,
    make_text_file,
    make_zip,
)
from tests.support.compare import assert_same_rows

LOAD_TIME = datetime(2021, 6, 12)


def make_raw_history(spark, patients, exams):
    return {
        PATIENTS: make_df(spark, patients, RAW_PATIENTS_SCHEMA),
        EXAMS: make_df(spark, exams, RAW_EXAMS_SCHEMA),
    }


def files(lake):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(lake.root).rglob("*")
        if path.is_file()
    }


def fail(*_):
    raise OSError("the process died")


def find_files_with_patient(lake):
    for path in files(lake):
        if path.suffix == ".parquet":
            content = repr(pq.ParquetFile(path).read().to_pylist()).encode()
        elif zipfile.is_zipfile(path):
            with zipfile.ZipFile(path) as archive:
                content = b"".join(map(archive.read, archive.infolist()))
        else:
            content = path.read_bytes()
        if b"leaver" in content:
            yield path.relative_to(lake.root).parts[0]


def land_patient_to_erase(lake):
    patients = make_text_file(
        PATIENT_HEADER, map(patient_line, ["leaver", "p1"]), "\r\n"
    )
    exams = make_text_file(
        EXAM_HEADER, [exam_line("leaver", " "), "leaver;bad", exam_line("p1")]
    )
    names = "HOSPA_Pacientes_1", "HOSPA_Pacientes_2", "HOSPA_Exames_2"
    land_file(
        lake,
        "input/aMaio.zip",
        make_zip(*zip(names, (patients, patients, exams + "leaver"))),
    )
    land_file(lake, "text/pacientes/HOSPA_Pacientes_3", patients.encode())
    land_file(lake, "text/exames/HOSPA_Exames_3", exams.encode())


def test_recover_quarantine_merges_lines_into_delivery_exactly_once(
    spark, lake, monkeypatch
):
    exams = [
        exam_line("p1", "kept"),
        *[exam_line("p1", "mended", "2020-03-05")] * 2,
        "não",
    ]
    members = {"A_Pacientes_1": ["p1;F;1980;SP;SANTOS;11010;BR"], "A_Exames_1": exams}
    contents = (
        make_text_file("header", lines).encode("latin-1") for lines in members.values()
    )
    land_file(lake, "input/aMaio.zip", make_zip(*zip(members, contents)))
    land_file(lake, "input/bMaio.zip", delivery("A", 2, [], exams[:2]))
    load_landing(spark, lake.root, LOAD_TIME)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="died"):
        patch.setattr(Table, "rewrite", fail)
        recover_quarantine(spark, lake.root, LOAD_TIME)
    for quarantined_count in (6, 1):
        assert (
            recover_quarantine(spark, lake.root, LOAD_TIME).count() == quarantined_count
        )
        results_df = serve.read_service(lake).select("de_resultado")
        assert_same_rows(results_df, [("kept",)] * 2 + [("mended",)] * 3)
        assert_same_rows(
            lake.malformed(EXAMS).read().select("line_bytes"), [(b"n\xe3o",)]
        )
