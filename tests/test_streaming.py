"""Streaming tests for late, duplicate and out-of-order input, restarts and batch replays."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from examlake.plans import ledger, serve
from examlake.plans.history import store_raw
from examlake.records import EXAMS, PATIENTS
from examlake.schemas import (
    ARRIVAL_EVENTS_SCHEMA,
    NOTIFICATIONS_SCHEMA,
    RAW_EXAMS_SCHEMA,
    RAW_PATIENTS_SCHEMA,
    TEXT_LINES_SCHEMA,
)
from examlake.streaming import common, lines, loads, monitors, service
from examlake.streaming.replay import split_into_periods
from tests.support.builders import (
    BUCKET,
    timestamp_at,
    day,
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

LOAD_TIME = datetime(2021, 6, 12)


@pytest.fixture
def catch_up(monkeypatch):
    """Return a runner that fails a query's next batch after its writes, then restarts to replay it."""
    batch_ids = []

    def start_with_failure(stream_df, batch_handler, checkpoint_path, trigger_interval):
        def process_then_fail_once(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            batch_ids.append(batch_id)
            if len(batch_ids) == 1:
                raise OSError("lost before its progress was saved")

        return common.start(
            stream_df, process_then_fail_once, checkpoint_path, trigger_interval
        )

    for module in (lines, loads, monitors, service):
        monkeypatch.setattr(module, "start", start_with_failure)

    def run_with_replay(start_query):
        batch_ids.clear()
        with pytest.raises(StreamingQueryException, match="lost before its progress"):
            start_query().awaitTermination()
        start_query().awaitTermination()
        assert batch_ids[0] == batch_ids[1]

    return run_with_replay


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends rows to a per-schema folder and reads it as a stream."""

    def append_and_read_stream(schema, *rows):
        folder = str(tmp_path / schema.names[1])
        make_df(spark, rows, schema).write.mode("append").parquet(folder)
        return common.read_stream(spark, folder, schema)

    return append_and_read_stream


def test_watch_landing_handles_out_of_order_archives(lake, catch_up):
    start_query = partial(loads.watch_landing, lake, LOAD_TIME)
    land_file(
        lake,
        "input/newMaio.zip",
        delivery("A", 1, [], [exam_line("p1", "new")]),
        100_000,
    )
    catch_up(start_query)
    assert serve.read_service(lake).isEmpty()

    land_file(
        lake, "input/oldMaio.zip", delivery("A", 1, [], [exam_line("p1", "old")]), 1
    )
    land_file(lake, "input/nextMaio.zip", delivery("A", 2, [patient_line("p1")], []), 2)
    catch_up(start_query)

    assert_same_rows(serve.read_service(lake).select("de_resultado"), [("new",)])
    assert ledger.read_ledger(lake).count() == 3
    assert lake.read_landing().isEmpty()


def test_notifications_load_archive_once_and_dead_letter_invalid_payloads(
    lake, feed, catch_up
):
    land_file(
        lake,
        "input/aMaio.zip",
        delivery("A", 1, [patient_line("p1")], [exam_line("p1")]),
    )
    later = make_message(1, "input/aMaio.zip", 9)
    earlier = make_message(2, "/input/aMaio.zip", 3)
    invalid = make_message(3, "") | {"payload": "not base64"}
    read_bucket = partial(lake.read_landing, BUCKET)
    for batch in ([later, invalid], [later, invalid, earlier]):
        messages_df = feed(NOTIFICATIONS_SCHEMA, *batch)
        catch_up(
            partial(
                loads.load_on_notification, lake, messages_df, read_bucket, LOAD_TIME
            )
        )
    assert_same_rows(
        loads.read_announced_loads(lake),
        [("input/aMaio.zip", "A", 2, timestamp_at(3), 1, 1)],
    )
    dead_letter_df = loads.dead_letter_table(lake).read().select("payload", "status")
    assert_same_rows(dead_letter_df, [("not base64", "bad_base64")])
    assert serve.read_service(lake).count() == 1


def test_run_requests_deduplicate_late_retries(lake, feed, catch_up):
    first = make_event(1, "input/aMaio.zip", object_version=None)
    retry = make_event(1, "/input/aMaio.zip", 1_000_000, object_version=None)
    for batch in ([first, first], [retry, make_event(2, "input/aMaio.zip")]):
        catch_up(partial(loads.request_runs, lake, feed(ARRIVAL_EVENTS_SCHEMA, *batch)))
    requests_df = loads.run_requests(lake).read().select("object_version", "batch_id")
    assert_same_rows(requests_df, [(None, 0), ("1", 1)])
    assert "RocksDB" in Path(lake.progress("run_requests"), "offsets/1").read_text()


def test_hourly_totals_deduplicate_retried_events(lake, feed, catch_up):
    for batch in (
        [make_event(1, "a/x"), make_event(2, "x")],
        [make_event(1, "a/x", 500), make_event(3, "A/y")],
    ):
        catch_up(
            partial(monitors.watch_arrivals, lake, feed(ARRIVAL_EVENTS_SCHEMA, *batch))
        )
    totals_df = (
        monitors.hourly_arrivals(lake)
        .read()
        .select("folder", "event_count", "total_bytes")
    )
    assert_same_rows(totals_df, [("a", 2, 20), ("", 1, 10)])


def test_alert_clears_when_reject_rate_drops_to_ten_percent(lake, feed, catch_up):
    def read_rates():
        return (
            monitors.reject_rates(lake)
            .read()
            .select("exam_rows", "reject_rate", "alert")
        )

    catch_up(
        partial(
            monitors.watch_rejects, lake, feed(RAW_EXAMS_SCHEMA, exam(), exam(None))
        )
    )
    assert_same_rows(read_rates(), [(2, 0.5, True)])
    catch_up(
        partial(monitors.watch_rejects, lake, feed(RAW_EXAMS_SCHEMA, *[exam()] * 8))
    )
    assert_same_rows(read_rates(), [(10, 0.1, False)])


def test_monitor_streams_from_partitioned_raw_zone(spark, lake):
    exams = [exam(id_entidade="007"), exam(id_entidade="")]
    store_raw(lake, {EXAMS: make_df(spark, exams, RAW_EXAMS_SCHEMA)})
    stream_df = common.read_stream(
        spark, lake.raw(EXAMS).path, RAW_EXAMS_SCHEMA, files_per_batch=1
    )
    monitors.watch_rejects(lake, stream_df).awaitTermination()
    rates_df = monitors.reject_rates(lake).read().select("id_entidade", "exam_rows")
    assert_same_rows(rates_df, [("007", 1), ("", 1)])


def test_late_exam_updates_stored_positivity_windows(lake, feed, catch_up):
    positive = exam(dt_coleta=day(6))
    far_future = exam(dt_coleta=day(3000))
    late_negative = exam("p2", dt_coleta=day(0), de_resultado="Não detectado")
    for batch in ([positive, far_future], [positive, late_negative]):
        catch_up(
            partial(monitors.watch_positivity, lake, feed(RAW_EXAMS_SCHEMA, *batch))
        )
    expected = [(day(n), 1, 0.0) for n in range(6)] + [(day(6), 2, 0.5)]
    expected += [(day(n), 1, 1.0) for n in [*range(7, 13), *range(3000, 3007)]]
    windows_df = (
        monitors.rolling_positivity(lake)
        .read()
        .select("window_end", "tests", "positivity")
    )
    assert_same_rows(windows_df, expected)


def test_curate_lines_writes_exactly_once_and_preserves_malformed_text(
    lake, feed, catch_up
):
    texts = ["header", patient_line("p1"), "short", patient_line("")]
    rows = [
        {"file_name": "A_P.csv", "line_no": n, "line_text": t}
        for n, t in enumerate(texts)
    ]
    for batch in (rows[2:], rows[:2]):
        catch_up(
            partial(lines.curate_lines, lake, PATIENTS, feed(TEXT_LINES_SCHEMA, *batch))
        )
    curated_df = (
        lines.curated_lines_table(lake, PATIENTS)
        .read()
        .select("line_no", "zone", "line_text")
    )
    assert_same_rows(
        curated_df, [(1, "hot", None), (2, "malformed", "short"), (3, "rejected", None)]
    )


def test_unmatched_patient_row_is_replaced_when_first_exam_arrives(
    lake, feed, catch_up
):
    def ingest_and_read_service(patients, exams):
        streams = feed(RAW_PATIENTS_SCHEMA, *patients), feed(RAW_EXAMS_SCHEMA, *exams)
        catch_up(partial(service.join_streams, lake, *streams, LOAD_TIME))
        return service.read_live_service(lake).select(
            "id_paciente", "de_exame", "route"
        )

    assert_same_rows(
        ingest_and_read_service([patient("p1")], [exam("p2")]), [("p1", None, "sp")]
    )
    assert_same_rows(
        ingest_and_read_service([patient("p2", cd_uf="RJ")], [exam("p1"), exam("p2")]),
        [("p1", "RT-PCR", "sp"), ("p2", "RT-PCR", "other"), ("p2", "RT-PCR", "other")],
    )


def test_split_into_periods_is_chronological_and_complete(spark):
    df = spark.createDataFrame([(day(n),) for n in (9, 0, 4, 9)] + [(None,)], "d date")
    actual = [
        {row["d"] for row in period_df.collect()}
        for period_df in split_into_periods(df, "d", 3)
    ]
    assert actual == [{None, day(0)}, {day(4)}, {day(9)}]
