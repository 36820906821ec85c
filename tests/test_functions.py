"""Tests for column expressions, mostly checked against Python's string and date handling."""

import base64
import itertools
import random
import sys
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from examlake.functions import dates, names, numbers, text
from examlake.plans.events import decode_messages
from tests.support import brute_force
from tests.support.awkward import MALFORMED_DOCUMENTS
from tests.support.compare import assert_same_rows, collect_records


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(function, values):
        df = spark.createDataFrame([(value,) for value in values], "value string")
        results = collect_records(df.withColumn("result", function(F.col("value"))))
        return {row["value"]: row["result"] for row in results}

    return evaluate_expression


def test_normalize_whitespace_matches_unicode_whitespace(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    df = spark.createDataFrame([("x".join(characters),)], "value string")
    (normalized,) = df.select(text.normalize_whitespace(F.col("value"))).first()
    assert normalized == "x".join(
        " " if char.isspace() else char for char in characters
    )


def test_normalize_text_matches_python_and_is_idempotent(evaluate):
    values = [
        "  NÃO \t Detectado\u00a0",
        "İ ΟΔΟΣ Σ",
        "\x1c\x85\u2028",
        "a\u200bb",
        "\x00 A",
        "",
    ]
    expected = {value: " ".join(value.lower().split()) for value in values} | {
        None: None
    }
    assert evaluate(text.normalize_text, expected) == expected
    assert (
        evaluate(lambda v: text.normalize_text(text.normalize_text(v)), expected)
        == expected
    )
    assert evaluate(text.has_text, expected) == {
        k: bool(v) for k, v in expected.items()
    }


def test_presence_checks_never_return_null(evaluate):
    assert evaluate(text.is_present, [None, "", " "]) == {
        None: False,
        "": False,
        " ": True,
    }
    assert evaluate(text.is_not_empty, [None, "", " "]) == {
        None: True,
        "": False,
        " ": True,
    }


def test_fold_ignores_case_whitespace_and_accents(evaluate):
    spellings = ["SATURAÇÃO  de O2", "Saturac\u0327a\u0303o de O2 ", "saturacao de o2"]
    assert set(evaluate(text.fold, spellings).values()) == {"saturacao de o2"}


def test_is_numeric_text(evaluate):
    invalid = ["", "-1", "+1", "1,5", "1.", ".5", "1e3", " 1", "1\n", "１"]
    expected = dict.fromkeys(invalid, False) | {"007": True, "1970.0": True}
    assert evaluate(numbers.is_numeric_text, expected) == expected


def test_parse_number(evaluate):
    expected = {"13,5": 13.5, "13.5": 13.5, "-007": -7.0}
    expected |= dict.fromkeys(["1.250,5", "1e3", "nan", "< 5", "5,", "1d", "", None])
    assert evaluate(numbers.parse_number, expected) == expected


def test_parse_range(evaluate):
    expected = {
        "-3,0 a 3": (-3.0, 3.0, False),
        "até 0.6": (None, 0.6, False),
        "< 43": (None, 43.0, True),
        "> 93,0": (93.0, None, True),
        "1 a 2 a 3": (None, None, False),
        "ate 5": (None, None, False),
    }
    actual = evaluate(numbers.parse_range, expected)
    assert {key: tuple(bounds.values()) for key, bounds in actual.items()} == expected


def test_age_text_passes_through_non_integer_values(evaluate):
    unchanged = [
        "AAAA",
        "1970.0",
        "-1",
        " 1980",
        "１９８０",
        "9223372036854775808",
        None,
    ]
    expected = {"1980": "41", "01980": "41", "2030": "-9"} | {
        value: value for value in unchanged
    }
    assert evaluate(lambda year: numbers.age_text(2021, year), expected) == expected


def test_date_parsing_requires_valid_date_and_strict_format(evaluate):
    days = ["0", "1", "01", "001", "29", "30", "31", "32"]
    months = ["0", "2", "04", "12", "13"]
    years = [
        "0000",
        "0001",
        "20",
        "1500",
        "1900",
        "2000",
        "2021",
        "20210",
        "2020\n",
        "2020 10:00",
    ]
    values = ["/".join(parts) for parts in itertools.product(days, months, years)]
    expected = {value: brute_force.parse_date(value) for value in values}
    assert evaluate(dates.parse_day_month_year, values) == expected


def test_utc_hour_ignores_session_time_zone(evaluate):
    expected_hour = datetime(2021, 5, 11, 10, tzinfo=timezone.utc)
    expected = dict.fromkeys(
        ["2021-05-11T10:59:59.9999999Z", "2021-05-11T15:30:00+05:30"], expected_hour
    )
    invalid = ["2021-02-30T10:00:00Z", "2021-05-11T24:00:00Z", "2021-05-11T10:00:00"]
    expected |= dict.fromkeys(invalid)
    assert (
        evaluate(
            lambda value: dates.utc_hour(dates.parse_rfc3339_timestamp(value)), expected
        )
        == expected
    )


def test_load_times_are_converted_to_utc():
    local_time = datetime(2020, 12, 31, 22, tzinfo=timezone(timedelta(hours=-3)))
    assert dates.as_utc(local_time).year == 2021
    assert dates.as_utc(datetime(2021, 1, 1, 1)) == local_time


def test_delivery_name_validation(evaluate):
    valid = [
        "/input/AMaio.zip",
        "input/AMaio.zip",
        "/INPUT/aMAIO.ZIP",
        "/input/marcos.zip.bak",
    ]
    invalid = [
        "/input/Março.zip",
        "/input/A.zip",
        "/input/Maio",
        "//input/Maio.zip",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(names.names_a_delivery, expected) == expected


def test_processed_path_includes_load_time_with_microseconds(evaluate):
    load_time = datetime(2021, 6, 12, 13, 45, 10, 42)
    actual = evaluate(
        lambda name: names.processed_path(name, load_time), ["input/AMaio.zip.bak"]
    )
    assert list(actual.values()) == [
        "processed/AMaio.bak_2021_06_12_13_45_10_000042.zip"
    ]


def test_file_name_parsing(evaluate):
    expected = {
        "HOSPA_Pacientes_2.v2.csv": ["HOSPA", "Pacientes_2", "pacientes"],
        "a.b_Exames": ["a.b", "Exames", "exames"],
        "Exames.csv": ["Exames.csv", "", ""],
    }
    extractors = names.file_sender, names.file_delivery, names.file_subject
    assert (
        evaluate(
            lambda name: F.array(*(extract(name) for extract in extractors)), expected
        )
        == expected
    )


def test_decode_messages_matches_python_on_malformed_input(spark):
    # Fuzz the decoder with randomly corrupted synthetic messages.
    rng, payloads = random.Random(2), set()
    for _ in range(6000):
        document = bytearray(rng.choice(MALFORMED_DOCUMENTS))
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(document) + 1)
            insertion = rng.choices(b'{}[],:"\\ \n\x0c01e.-+', k=rng.randrange(2))
            document[offset : offset + rng.randrange(2)] = insertion
        if b"\\ud" not in document:
            payloads.add(base64.b64encode(document).decode())
    messages_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "payload string"
    )
    expected = [(payload, *brute_force.decode(payload)) for payload in payloads]
    assert_same_rows(decode_messages(messages_df), expected)
