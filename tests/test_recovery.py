"""Tests for service table updates after quarantine recovery. All deliveries are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from examlake.plans import extend, serve
from examlake.plans.load import load_landing
from examlake.plans.repair import recover_quarantine
from examlake.records import RECORD_KINDS
from tests.support.builders import delivery, exam_line, land_file, patient_line
from tests.support.compare import assert_same_rows

LOAD_TIME = datetime(2021, 6, 12)


def corrupt_with_semicolons(*lines):
    """Replace pipe delimiters with semicolons to produce malformed but repairable lines."""
    return [line.replace("|", ";") for line in lines]


def assert_service_complete(lake, expected_count):
    rebuilt_df = serve.build_service_rows(
        *(lake.hot(kind).read() for kind in RECORD_KINDS), LOAD_TIME.year
    )
    assert_same_rows(serve.read_service(lake), rebuilt_df)
    assert lake.service.read().count() == expected_count


def test_recovery_appends_joined_rows_without_rewriting_existing_ones(spark, lake):
    patients = [patient_line(name) for name in ("paired", "waits", "stays")]
    patients += corrupt_with_semicolons(
        *(patient_line(name, "RJ") for name in ("paired", "new", "new"))
    )
    patients += corrupt_with_semicolons(patient_line("alone"), patient_line(""))
    exams = [exam_line("paired"), exam_line("new")]
    exams += corrupt_with_semicolons(
        *map(exam_line, ("paired", "waits", "waits", "new", "unknown", ""))
    )
    exams += corrupt_with_semicolons(
        exam_line("stays", " "), exam_line("waits", collected="")
    )
    land_file(lake, "input/aMaio.zip", delivery("A", 1, patients, exams))
    all_malformed = corrupt_with_semicolons(
        patient_line("paired")
    ), corrupt_with_semicolons(exam_line("paired"))
    land_file(lake, "input/bMaio.zip", delivery("B", 1, *all_malformed))
    load_landing(spark, lake.root, LOAD_TIME)
    (base_file,) = Path(lake.service.path).rglob("part=base/*.parquet")

    recover_quarantine(spark, lake.root, LOAD_TIME)
    extend.update_service_tables(lake, LOAD_TIME.year)

    assert_service_complete(lake, 14)
    assert base_file.exists()


def test_update_after_failed_recovery_does_not_duplicate_rows(spark, lake, monkeypatch):
    def simulate_crash(*_):
        raise OSError("the process died")

    exams = corrupt_with_semicolons(exam_line("p1"))
    land_file(lake, "input/aMaio.zip", delivery("A", 1, [patient_line("p1")], exams))
    load_landing(spark, lake.root, LOAD_TIME)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="died"):
        patch.setattr(serve, "record_served", simulate_crash)
        recover_quarantine(spark, lake.root, LOAD_TIME)
    extend.update_service_tables(lake, LOAD_TIME.year)
    assert_service_complete(lake, 1)
