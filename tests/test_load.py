"""Tests for batch loads on the local filesystem: zones, corrections, failures and restarts."""

import io
import itertools
import os
import zipfile
from contextlib import nullcontext
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from examlake.plans import curate, ledger, serve
from examlake.plans.history import import_history
from examlake.plans.load import load_landing, load_uploads
from examlake.plans.patients import get_current_patients, upsert_patients
from examlake.plans.runs import STEPS, LoadStoppedError, LoadRun, UploadChangedError
from examlake.records import EXAMS, PATIENTS
from examlake.schemas import (
    ARRIVAL_EVENTS_SCHEMA,
    RAW_EXAMS_SCHEMA,
    RAW_PATIENTS_SCHEMA,
)
from examlake.sources.tables import Table
from examlake.sources.uploads import read_uploads
from tests.support.builders import (
    PATIENT_HEADER,
    day,
    delivery,
    exam,
    exam_line,
    make_df,
    land_file,
    patient,
    patient_line,
    make_text_file,
)
from tests.support.compare import assert_same_rows, assert_service_matches_rebuild

LOAD_TIME = datetime(2021, 6, 12, 13, 45, 10)

FIRST_DELIVERY = delivery(
    "HOSPA",
    2,
    [
        "p1|F|1980|SP|SAO PAULO|01310|BR",
        "p2|M|AAAA|SP|MMMM|CCCC|BR",
        'p3|F|1970.0|sp|"SANTOS|11010|BR|extra',
        "p4|F||SP|SANTOS|11010|BR",
        "p5|F|1985",
    ],
    [
        exam_line("p1", "  NÃO   Detectado "),
        exam_line("p2", collected=""),
        exam_line("p4"),
        exam_line("p1", "   "),
        exam_line("p1", collected="31/02/2020"),
    ],
)
FIRST_DELIVERY_COUNTS = {
    "raw_patients": 4,
    "hot_patients": 3,
    "rejected_patients": 1,
    "raw_exams": 4,
    "hot_exams": 3,
    "rejected_exams": 1,
    "service_sp": 2,
    "service_other": 1,
    "ledger": 1,
}


def load(lake, load_time=LOAD_TIME, **options):
    load_landing(lake.spark, lake.root, load_time, **options)


def files(lake, substring=""):
    relative_paths = (
        str(path.relative_to(lake.root)) for path in Path(lake.root).rglob("*")
    )
    return {
        name
        for name in relative_paths
        if substring in name and os.path.isfile(f"{lake.root}/{name}")
    }


def test_external_archive_is_loaded_but_not_moved(spark, lake, tmp_path):
    archive = tmp_path / "elsewhere/input/aMaio.zip"
    archive.parent.mkdir(parents=True)
    archive.write_bytes(FIRST_DELIVERY)
    for _ in range(2):
        load_uploads(lake, read_uploads(spark, str(tmp_path / "elsewhere")), LOAD_TIME)
    assert archive.exists()
    assert_same_rows(
        ledger.read_ledger(lake).select("processed_path", "exam_rows"), [(None, 4)]
    )


def test_hidden_and_empty_files_are_detected_and_processed_paths_do_not_collide(lake):
    names = [
        "input/_aMaio.zip",
        "input/_aMaio.zip.zip",
        "input/.b/cMaio.zip",
        "input/_aMaio.zip",
    ]
    contents = {
        f"Exames_{n}": delivery("A", n, [patient_line("p1")], []) for n in range(4)
    }
    land_file(lake, "input/emptyMaio.zip", b"")
    for index, (name, content) in enumerate(zip(names, contents.values())):
        land_file(lake, name, content)
        if index >= 2:
            load(lake)
    entries = ledger.read_ledger(lake).collect()
    processed_contents = {
        row.exam_delivery: Path(lake.root, row.processed_path).read_bytes()
        for row in entries
    }
    assert processed_contents == contents
    assert_same_rows(lake.bad_uploads.read().select("status"), [("unreadable",)])


def test_hospital_loads_incrementally_until_correction_or_retry_forces_rebuild(lake):
    clock = itertools.count()

    def land_delivery(hospital, number, patient_ids, exam_patient_ids):
        lines = map(patient_line, patient_ids), map(exam_line, exam_patient_ids)
        land_file(
            lake,
            f"input/{hospital}Maio.zip",
            delivery(hospital, number, *lines),
            next(clock),
        )

    def load_and_get_parts():
        load(lake)
        assert_service_matches_rebuild(lake)
        return {
            row.part for row in lake.service.files().filter("hospital = 'A'").collect()
        }

    land_delivery("A", 1, "abc", "ad")
    land_delivery("B", 1, "a", "a")
    assert load_and_get_parts() == {"base", "waiting"}
    base_files = files(lake, "hospital=A/part=base")

    land_delivery("A", 2, "ade", "abcdz")
    land_delivery("B", 1, "b", "b")
    assert load_and_get_parts() == {"base", "run-2", "waiting"}
    land_delivery("A", 3, "z", "e")
    assert load_and_get_parts() == {"base", "run-2", "run-3"}
    assert files(lake, "hospital=A/part=base") == base_files

    land_delivery("A", 2, "a", "a")
    assert load_and_get_parts() == {"base", "waiting"}

    land_delivery("A", 4, "b", "bcz")
    with pytest.raises(LoadStoppedError):
        load(lake, stop_after="service")
    assert load_and_get_parts() == {"base"}


def test_load_propagates_recurated_deliveries_to_service_table(lake):
    lines = [patient_line("p1")], [exam_line("p1", collected="")]
    rules = curate.plausibility_rules(day(0))
    for hospital in "AB":
        land_file(lake, f"input/{hospital}Maio.zip", delivery(hospital, 1, *lines))
    load(lake)
    for hospital in "AB":
        curate.recurate_delivery(lake, EXAMS, hospital, "Exames_1", rules)
    land_file(lake, "input/AJunho.zip", delivery("A", 2, [patient_line("p2")], []))
    load(lake)
    service_df = serve.read_service(lake).select(
        "id_entidade", "id_paciente", "de_exame"
    )
    assert_same_rows(
        service_df, [("A", "p1", None), ("A", "p2", None), ("B", "p1", None)]
    )


def test_stopped_run_resumes_even_if_upload_was_replaced(lake):
    land_file(lake, "input/aMaio.zip", delivery("A", 1, [patient_line("first")], []))
    with pytest.raises(LoadStoppedError):
        load(lake, stop_after="curated")
    land_file(
        lake, "input/aMaio.zip", delivery("A", 2, [patient_line("second")], []), 1
    )
    load(lake)
    ledger_df = ledger.read_ledger(lake).select("patient_delivery")
    assert_same_rows(ledger_df, [("Pacientes_1",), ("Pacientes_2",)])
    assert_same_rows(
        serve.read_service(lake).select("id_paciente"), [("first",), ("second",)]
    )


def test_latest_version_takes_precedence_across_zip_and_text_uploads(lake):
    def load_and_get_patient_ids():
        load(lake)
        return [row["id_paciente"] for row in serve.read_service(lake).collect()]

    patient_bytes = make_text_file(
        PATIENT_HEADER, [patient_line("text"), "short"]
    ).encode()
    land_file(lake, "text/pacientes/A_Pacientes_1.csv", patient_bytes, 10)
    land_file(lake, "text/exames/A_Exames_1.csv", b"", 9)
    land_file(lake, "text/exames/A_Exames_2.csv", b"no partner")
    land_file(
        lake, "input/olderMaio.zip", delivery("A", 1, [patient_line("older")], []), 5
    )
    assert load_and_get_patient_ids() == ["text"]
    assert files(lake, "landing") == {"landing/text/exames/A_Exames_2.csv"}
    entry = ledger.read_ledger(lake).filter("upload_form = 'text'").first()
    processed_file = Path(
        lake.root, entry.processed_path, "pacientes/A_Pacientes_1.csv"
    )
    assert (processed_file.read_bytes(), entry.patient_line_count) == (patient_bytes, 3)
    assert lake.malformed(PATIENTS).read().count() == 1

    land_file(
        lake, "input/newerMaio.zip", delivery("A", 1, [patient_line("newer")], []), 15
    )
    assert load_and_get_patient_ids() == ["newer"]


def test_first_load_of_year_refreshes_ages_for_all_hospitals(lake):
    land_file(lake, "input/aMaio.zip", delivery("HOSPA", 1, [patient_line("p1")], []))
    load(lake)
    land_file(lake, "input/bMaio.zip", delivery("HOSPB", 1, [patient_line("p1")], []))
    load(lake, datetime(2022, 1, 2))
    assert_same_rows(serve.read_service(lake).select("vl_idade"), [("42",), ("42",)])


@pytest.mark.parametrize("step", ["write_stage", "write_raw"])
def test_archive_reuploaded_during_load_is_not_lost(lake, step, monkeypatch):
    def reupload_then_run_step(*args):
        monkeypatch.undo()
        land_file(
            lake, "input/aMaio.zip", delivery("HOSPA", 2, [patient_line("new")], []), 1
        )
        return getattr(LoadRun, step)(*args)

    land_file(lake, "input/aMaio.zip", FIRST_DELIVERY)
    monkeypatch.setattr(LoadRun, step, reupload_then_run_step)
    with pytest.raises(UploadChangedError) if step == "write_stage" else nullcontext():
        load(lake)
    load(lake)
    assert_same_rows(serve.read_service(lake).select("id_paciente"), [("new",)])


def test_recurate_delivery_leaves_other_deliveries_unchanged(spark, lake):
    undated_exam = partial(exam, dt_coleta=None)
    exams = [
        undated_exam(),
        undated_exam(delivery="Exames_20"),
        undated_exam(id_entidade="HOSPB"),
    ]
    raw_dfs = {
        PATIENTS: make_df(spark, [], RAW_PATIENTS_SCHEMA),
        EXAMS: make_df(spark, exams, RAW_EXAMS_SCHEMA),
    }
    import_history(lake, raw_dfs, LOAD_TIME)
    other_files = files(lake, "HOSPB") | files(lake, "_20/")

    rules = curate.plausibility_rules(day(0))
    recurated_df = curate.recurate_delivery(lake, EXAMS, "HOSPA", "Exames_2", rules)

    assert_same_rows(
        recurated_df.select("zone", "reject_reasons"), [("rejected", ["undated"])]
    )
    assert files(lake, "HOSPB") | files(lake, "_20/") == other_files
    assert curate.recurate_delivery(lake, EXAMS, "HOSPA", "Exames_3").isEmpty()


def test_upsert_patients_is_order_independent_and_idempotent(spark, lake):
    rows = [
        patient(data_carga=day(9), delivery="Pacientes_10", ic_sexo=None),
        patient(data_carga=day(9), delivery="Pacientes_9"),
        patient(data_carga=day(1), cd_uf="RJ"),
        patient(id_entidade="HOSPB"),
    ]
    for row in [*rows, rows[0]]:
        upsert_patients(lake, make_df(spark, [row], RAW_PATIENTS_SCHEMA))
    master_df = lake.patient_master.read()
    assert_same_rows(
        master_df, get_current_patients(make_df(spark, rows, RAW_PATIENTS_SCHEMA))
    )
    assert_same_rows(
        master_df.filter("id_entidade = 'HOSPA'"), [rows[0] | {"first_loaded": day(1)}]
    )
