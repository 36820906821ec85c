"""End-to-end CLI tests, from upload to export."""

from pathlib import Path

import pytest

from examlake.cli import main
from examlake.plans import serve
from examlake.records import EXAMS
from examlake.schemas import (
    ARRIVAL_EVENTS_SCHEMA,
    NOTIFICATIONS_SCHEMA,
    RAW_EXAMS_SCHEMA,
    RAW_PATIENTS_SCHEMA,
    TEXT_LINES_SCHEMA,
)
from tests.support.awkward import write_snapshot
from tests.support.builders import (
    delivery,
    make_event,
    exam,
    exam_line,
    make_df,
    land_file,
    make_message,
    patient,
    patient_line,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("examlake.cli.build_session", lambda local_cores: spark)


def test_batch_commands_end_to_end(spark, lake, tmp_path, capsys):
    def run(command, *args):
        main([command, lake.root, *args])

    load_time_args = "--load-time", "2021-06-12T13:45:10"
    run(
        "import-history",
        write_snapshot(tmp_path, raw_patients=[patient("p1")]),
        *load_time_args,
    )
    exam_lines = [exam_line("p1"), exam_line("p1", collected="")]
    land_file(
        lake,
        "input/HOSPAMaio.zip",
        delivery("HOSPA", 3, [patient_line("p2", "RJ")], exam_lines),
    )
    run("load", *load_time_args)
    assert serve.read_service(lake).count() == 3
    run(
        "recurate",
        "exams",
        "HOSPA",
        "Exames_3",
        "--earliest",
        "2020-01-01",
        *load_time_args,
    )
    assert serve.read_service(lake).count() == 2
    assert lake.rejected(EXAMS).read().count() == 1

    for command in ("patients", "dashboard", "status"):
        run(command)
    assert (
        lake.patient_master.read().count() == lake.patient_history.read().count() == 2
    )
    assert "rejected_exams" in capsys.readouterr().out
    for extension in ("csv", "json", "parquet"):
        run("export", extension)
        assert list(Path(capsys.readouterr().out.strip()).rglob(f"*.{extension}"))

    run("query", "stream_reject_rates", "--output", str(tmp_path / "out"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("exam_rows"), [(2,)]
    )
    with pytest.raises(FileExistsError):
        run("import-history", str(tmp_path))

    make_df(spark, [patient("p1")], RAW_PATIENTS_SCHEMA).write.parquet(
        str(tmp_path / "requests")
    )
    run("withdraw", str(tmp_path / "requests"))
    assert (
        lake.patient_master.read().count() == lake.patient_history.read().count() == 1
    )
    run("recover", *load_time_args)
    run("compact", "--target-mib", "1")
    assert_same_rows(serve.read_service(lake).select("id_paciente"), [("p2",)])
    run("roll-back", "2021-01-01", *load_time_args)
    assert serve.read_service(lake).isEmpty()


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("load-events {events} bucket", "events/outcomes"),
        ("watch-queue {messages} bucket", "events/announcements"),
        ("watch-requests {events}", "events/run_requests"),
        ("watch-arrivals {events}", "monitors/hourly_arrivals"),
        ("watch-rejects {exams}", "monitors/reject_rates"),
        ("watch-positivity {exams}", "monitors/rolling_positivity"),
        ("watch-lines exams {lines}", "live/lines"),
        ("watch-service {patients} {exams}", "live/exames_por_paciente"),
    ],
)
def test_feed_commands_write_parquet_output(spark, lake, tmp_path, command, written):
    feeds = {
        "{events}": (make_event(1, "input/aMaio.zip"), ARRIVAL_EVENTS_SCHEMA),
        "{messages}": (make_message(1, "input/aMaio.zip"), NOTIFICATIONS_SCHEMA),
        "{patients}": (patient(), RAW_PATIENTS_SCHEMA),
        "{exams}": (exam(), RAW_EXAMS_SCHEMA),
        "{lines}": (
            {"file_name": "A_E", "line_no": 1, "line_text": "short"},
            TEXT_LINES_SCHEMA,
        ),
    }
    subcommand, *args = command.split()
    for index, arg in enumerate(args):
        if arg in feeds:
            row, schema = feeds[arg]
            args[index] = str(tmp_path / f"feed{index}")
            make_df(spark, [row], schema).write.parquet(args[index])
    main([subcommand, lake.root, *args])
    assert list(Path(lake.root, written).rglob("*.parquet"))
