"""Build a small snapshot of edge-case and malformed input.

All data is synthetic, including the deliberately corrupted archives, text and messages.
"""

import base64
import hashlib
import json
import random
import zipfile
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from examlake.sources.snapshot import TABLES
from tests.support.builders import (
    BUCKET,
    EXAM_HEADER,
    PATIENT_HEADER,
    make_arrow_table,
    timestamp_at,
    day,
    delivery,
    make_event,
    exam,
    exam_line,
    patient,
    patient_line,
    make_text_file,
    make_upload,
    make_zip,
)

HOSPITALS = ["HOSPA", "007", "7", "", "a/b=c %41+{x}[y]*:", "São José "]
IDS = ["p1", "p2", "p3", "p4", "p5", " p1", "P1", "\U0001f600", "\uffff", " ", "", None]
BIRTH_YEARS = [
    "1980",
    "01969",
    "2021",
    "2030",
    "1902",
    "1901",
    "AAAA",
    "1970.0",
    "+1998",
    "１９８０",
]
BIRTH_YEARS += ["1972\n", "9223372036854775807", "9223372036854775808", "", None]
PLACES = [
    "SANTOS",
    "MMMM",
    "mmmm",
    "CCCC",
    ' a,"b"\\ ',
    "x\ny\r\nz\r",
    '""',
    "#1",
    "",
    None,
]
RESULTS = [
    "Detectado",
    " DETECTADO\t",
    "Não\u00a0 detectado",
    "NÃO DETECTADO",
    "Reagente",
]
RESULTS += [
    "não\x1freagente",
    "inconclusivo",
    "\u2003\x85",
    "\u200b",
    "a\x00b\x01",
    "",
    None,
]
NUMBERS = [
    "13,5",
    "13.5",
    " 12 ",
    "16,5",
    "-3",
    "-0",
    "0",
    "43",
    "93,0",
    "1e3",
    "1.250,5",
    "< 5",
]
RANGES = [
    "12,0 a 16,5",
    "ATÉ  43",
    "< 43",
    "> 93,0",
    "-3 a 0",
    "20 a 1",
    "<43",
    "1 a 2x",
    "",
    None,
]
BLOOD_ANALYTES = [
    "Hemoglobina",
    "HEMATÓCRITO",
    "Leuco\u0301citos",
    "Neutrofilos",
    "Linfócitos",
]
BLOOD_ANALYTES += ["Monócitos", "Eosinófilos", "Plaquetas"]
DATES = [
    "5/3/2020",
    "05/03/2020",
    "29/2/2020",
    "29/2/2021",
    "1/1/0001",
    "1/1/0000",
    "10/10/1582",
]
DATES += [
    "31/12/9999",
    "5/3/20",
    " 5/3/2020",
    "5/3/2020 ",
    "005/3/2020",
    "５/3/2020",
    "0/1/2020",
]
DATES += [""]

PATIENT_LINES = [
    patient_line("p1"),
    patient_line("p1"),
    patient_line("p2", "sp") + "|extra|",
    'p3|M|AAAA|RJ|"MMMM|CCCC|BR',
    "p4|M|2000||MMMM||BR\r",
    "|M|1990|SP|SANTOS|11010|BR",
    "||||||",
    "p9|F|1985",
    "",
    "   ",
    PATIENT_HEADER,
]
EXAM_LINES = [
    *(exam_line("p1", collected=collection_date) for collection_date in DATES),
    *(exam_line("p2", result) for result in RESULTS if result is not None),
    exam_line("p3", "a\rb\u2028c\x0bd\ufffd"),
    exam_line("p3", "laudo " * 9000),
    exam_line("nobody") + "|extra",
    "p1|5/3/2020||RT-PCR|x|1||",
    "p1|31/2/2020|short",
    "",
    EXAM_HEADER,
]
REPAIRABLE_CONTENT = b"\n".join(
    [
        b"p1;is a header",
        "p1;2020-03-05;HOSP;RT-PCR;x;não;;".encode("latin-1"),
        b"p2;5/3/2020;HOSP;RT-PCR;x;one semicolon too many;;;",
        b"p2|2020-03-05|short",
        *(
            exam_line("p2", result, collection_date).encode()
            for collection_date in (
                "2020-02-30",
                "2020-3-05",
                "5/3/2020 10:30",
                "31/2/2020 10:30",
            )
            for result in ("a;b", " ")
        ),
    ]
)


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write every snapshot table as Parquet, leaving any table not provided empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_snapshot(folder: Path) -> str:
    rng, uploads = random.Random(1), _make_uploads()
    return write_snapshot(
        folder,
        delivery_zips=uploads,
        raw_patients=_make_patients(rng),
        raw_exams=_make_exams(rng),
        arrival_events=_make_events(rng, uploads),
        notifications=_make_messages(rng, uploads),
        withdrawal_requests=_make_requests(),
        **_make_text_tables(),
    )


def _make_uploads() -> list[dict]:
    patients = make_text_file(PATIENT_HEADER, PATIENT_LINES)
    exams = make_text_file(EXAM_HEADER, EXAM_LINES)
    full_zip = delivery("HOSPB", 1, PATIENT_LINES, EXAM_LINES)
    uncompressed_zip = make_zip(
        ("X_Pacientes_1", patients), ("X_Exames_1", exams), method=zipfile.ZIP_STORED
    )
    invalid_utf8 = b"\xef\xbb\xbfh\np1|F|1|SP|S\xc3O|1|BR\n"
    invalid_utf8 += b"\xed\xa0\x80\n\xc0\xaf\n\xf4\x90\x80\x80\r\n\r"

    def make_small_zip(hospital: str, delivery_number: int, result: str) -> bytes:
        return delivery(
            hospital, delivery_number, [patient_line("p1")], [exam_line("p1", result)]
        )

    return [
        make_upload("input/HOSPBMaio.zip", full_zip, content_type=None),
        make_upload("/input/HOSPBMaio.zip", make_small_zip("HOSPB", 2, "rooted")),
        make_upload(
            "INPUT/crlfJUNHO.ZIP",
            delivery("007", 2, PATIENT_LINES, EXAM_LINES, "\r\n"),
            900,
        ),
        make_upload("input/emptiesAbril.zip", delivery("HOSPA", 2, [], []), 5),
        make_upload(
            "input/olderAbril.zip", make_small_zip("HOSPA", 2, "superseded"), 4
        ),
        make_upload(
            "input/tie_a_maio.zip", make_small_zip("7", 20, "loses the tie"), 7
        ),
        make_upload("input/tie_b_maio.zip", make_small_zip("7", 20, "wins the tie"), 7),
        make_upload(
            "input/zMaio.zip", make_small_zip("7", 3, "a microsecond older"), 8
        ),
        make_upload(
            "input/aMaio.zip",
            make_small_zip("7", 3, "a microsecond newer"),
            8 + 1 / 60e6,
        ),
        make_upload(
            "input/earlyMaio.zip",
            make_small_zip("HOSPC", 1, "replaced in a later batch"),
            1,
        ),
        make_upload(
            "input/lateMaio.zip",
            delivery("HOSPC", 1, [patient_line("p2", "RJ")], []),
            1000,
        ),
        make_upload(
            "input/_old/input/Maio (2)+%20é*[1]{a}#?:.zip.zip",
            make_small_zip(HOSPITALS[4], 2, "x"),
            9,
        ),
        make_upload("input/../.maio.zip.bak", make_small_zip("", 2, "nameless"), 800),
        make_upload(
            "input/.maio.zip",
            make_small_zip(HOSPITALS[5], 9, "accented"),
            9,
            zip_bucket="other",
        ),
        make_upload(
            "input/bareMaio.zip",
            make_zip(("Pacientes.csv", patients), ("Exames.csv", exams)),
        ),
        make_upload(
            "input/bothMaio.zip",
            make_zip(("D_Pacientes_Exames.csv", exams.rstrip("\n"))),
        ),
        make_upload(
            "input/manyMaio.zip",
            make_zip(
                ("E_Pacientes_1.csv", patients),
                ("E_Pacientes_1.csv", invalid_utf8),
                ("LAB_Exames_1_lab.v2.txt", ""),
                ("E_Dicionario_Exames.csv", exams),
                ("notes/", ""),
                ("notes/LEIAME", "\n\n"),
            ),
        ),
        make_upload(
            "input/caseMaio.zip",
            make_zip(("F_pacientes_1", patients), ("F_Exames_1", exams)),
        ),
        make_upload("input/noMembersMaio.zip", make_zip()),
        make_upload("input/zeroMaio.zip", b""),
        make_upload("input/cutMaio.zip", full_zip[: len(full_zip) // 2]),
        make_upload(
            "input/checksumMaio.zip", uncompressed_zip.replace(b"SANTOS", b"SANTAS", 1)
        ),
        make_upload("input/Março.zip", full_zip),
        make_upload("drafts/Maio.zip", full_zip),
        make_upload("backup/" + "pasta com acentuação/" * 12 + "x" * 300, full_zip),
        make_upload(
            "input/" + "longo" * 60 + "Maio.zip", make_small_zip("7", 4, "long name")
        ),
        make_upload("input/aMaio.zip.zip", make_small_zip("7", 5, "same stem")),
        make_upload(
            "input/fixMaio.zip", make_small_zip("7", 6, "before the rollback"), -30_000
        ),
        make_upload("input/fixMaio_v2.zip", b"", 20),
        make_upload(
            "input/fixMaio_v3.zip", make_small_zip("7", 6, "same time as a bad one"), 20
        ),
        make_upload(
            "input/fix_v1Maio_v4.zip",
            make_zip(("7_Pacientes_6", ""), ("7_Exames_6", exams)),
            20,
        ),
        make_upload(
            "input/mendMaio.zip",
            make_zip(
                ("7_Pacientes_7", invalid_utf8), ("7_Exames_7", REPAIRABLE_CONTENT)
            ),
        ),
    ]


def _make_requests() -> list[dict]:
    patient_keys = [
        (hospital, "p1")
        for hospital in ("HOSPA", "7", "", None, HOSPITALS[4], "unknown")
    ]
    patient_keys += [
        ("007", patient_id) for patient_id in (" p1", "p9", "ID_PACIENTE", "", None)
    ]
    columns = "request_id", "requested_at", "id_entidade", "id_paciente"
    return [
        dict(zip(columns, (n, timestamp_at(n), *key)))
        for n, key in enumerate(patient_keys + patient_keys[:2])
    ]


def _make_lineage(rng: random.Random, file_type: str) -> dict:
    return {
        "id_entidade": rng.choice(HOSPITALS),
        "delivery": rng.choice(
            [f"{file_type}_2", f"{file_type}_20", f"{file_type}_9", ""]
        ),
        "data_carga": day(rng.choice([10, 40, 41, 200, 420])),
    }


def _make_patients(rng: random.Random) -> list[dict]:
    rows = [
        patient(
            rng.choice(IDS),
            ic_sexo=rng.choice(["F", "M", "", None]),
            aa_nascimento=rng.choice(BIRTH_YEARS),
            cd_pais=rng.choice(["BR"] * 6 + [" ", "", None]),
            cd_uf=rng.choice(["SP", "SP", "sp", "SP ", "RJ", "", None]),
            cd_municipio=rng.choice(PLACES),
            cd_cepreduzido=rng.choice(["01310", "CCCC", "MMMM", "", None]),
            **_make_lineage(rng, "Pacientes"),
        )
        for _ in range(180)
    ]
    state_changes = [
        patient("m", cd_uf=state, data_carga=day(n)) for n, state in enumerate("AABA")
    ]
    return (
        rows
        + rows[:10]
        + state_changes
        + [patient("busy"), *(patient(f"idle{n}") for n in range(5))]
    )


def _make_exams(rng: random.Random) -> list[dict]:
    collection_dates = [
        *map(day, [0, 1, 6, 7, 30, 89, 90, 179, 180, 181, 340, 385]),
        date(1900, 1, 1),
        None,
    ]
    rows = [
        exam(
            rng.choice([*IDS, "unsent"]),
            dt_coleta=rng.choice(collection_dates),
            de_origem=rng.choice(["HOSP"] * 8 + ["LAB", " ", "", None]),
            de_exame=rng.choice(["RT-PCR"] * 6 + ["Sorologia", "rt-pcr", "", None]),
            de_analito=rng.choice(["RNA viral", "IgG", "IGG", "IgG ", "", None]),
            de_resultado=rng.choice(RESULTS),
            **_make_lineage(rng, "Exames"),
        )
        for _ in range(1200)
    ]
    rows += [
        exam(
            "busy",
            dt_coleta=rng.choice([*map(day, [0, 31, 62, 130]), None]),
            de_exame="Hemograma",
            de_analito=rng.choice([*BLOOD_ANALYTES[:3], " Plaquetas", None]),
            de_resultado=rng.choice(NUMBERS),
            cd_unidade=rng.choice(["g/dL"] * 4 + ["%", "", None]),
            de_valor_referencia=rng.choice(RANGES),
            delivery="Exames_20",
        )
        for _ in range(2100)
    ]
    virus_tests = zip(
        [*map(day, [0, 0, 31, 62]), None], ["Detectado", *["Não detectado"] * 2] * 2
    )
    rows += [
        exam("busy", dt_coleta=collection_date, de_resultado=result)
        for collection_date, result in virus_tests
    ]
    shared_panel_patients = [
        ("c", "b"),
        ("b", "p1"),
        ("p1", "a"),
        ("x", "y", "z"),
        ("alone",),
    ]
    rows += [
        exam(
            patient_id,
            dt_coleta=day(n),
            de_exame="Hemograma",
            de_analito=analyte,
            de_resultado=f"{n + 1}",
        )
        for n, patient_ids in enumerate(shared_panel_patients)
        for patient_id in patient_ids
        for analyte in BLOOD_ANALYTES
    ]
    spike_results = {0: "1", 7: "3,1", 8: "1", 9: "3", 17: "100"}
    rows += [
        exam(de_exame="Salto", dt_coleta=day(n), de_resultado=r)
        for n, r in spike_results.items()
    ]
    boundary_results = ["0,1"] * 27 + ["0,7"] * 3
    rows += [
        exam(de_exame="Limite", de_resultado=result) for result in boundary_results
    ]
    rows += [
        exam(de_exame="Zero", de_resultado="0", dt_coleta=day(n)) for n in range(50)
    ]
    rows += [
        exam(de_exame=f"Raro {n}", de_resultado="Laudo " * 500 * n + "fim")
        for n in range(12)
    ]
    return rows + rows[:50]


def _make_text_tables() -> dict[str, list[dict]]:
    def make_line_rows(file_name: str, lines: list[str], start: int = 0) -> list[dict]:
        numbered_lines = enumerate(lines, start)
        return [
            {"file_name": file_name, "line_no": n, "line_text": text}
            for n, text in numbered_lines
        ]

    def make_table_rows(
        file_type: str, header: str, dirty_lines: list[str], valid_line: str
    ) -> list[dict]:
        return [
            *make_line_rows(f"HOSPA_{file_type}_5.csv", [header, *dirty_lines]),
            *make_line_rows(
                f"HOSPA_{file_type}_5.v2.txt",
                ["\ufeff" + header.lower(), valid_line, "", valid_line],
            ),
            *make_line_rows(
                f"007_{file_type}_1.csv", [valid_line, valid_line], start=1
            ),
            *make_line_rows(f"_{file_type} a/b%41+:.csv", ["", valid_line]),
            *make_line_rows(f"{file_type}.csv", [header + "|"]),
            *make_line_rows("same", [valid_line, valid_line]),
            *make_line_rows("", [header, valid_line]),
            *make_line_rows(
                f"ALONE{file_type[0]}_{file_type}_1.csv", [header, valid_line, "short"]
            ),
        ]

    return {
        "patient_lines": make_table_rows(
            "Pacientes", PATIENT_HEADER, PATIENT_LINES, patient_line("p1")
        ),
        "exam_lines": make_table_rows(
            "Exames", EXAM_HEADER, EXAM_LINES, exam_line("p1")
        ),
    }


def _make_events(rng: random.Random, uploads: list[dict]) -> list[dict]:
    timestamps = [
        "2021-05-11T10:11:37.588Z",
        "2021-05-11T07:59:59-03:00",
        "2021-05-11T16:15:00+05:30",
    ]
    timestamps += [
        "2021-02-30T10:00:00Z",
        "2021-05-11T10:11:37",
        "2021-05-11",
        "ontem",
        "",
        None,
    ]
    unmatched_paths = [
        None,
        "",
        "/",
        "top",
        "/a/b/c",
        "//input/maio.zip",
        "/inputs/maio.zip",
        "Á %/x",
    ]
    unmatched_paths += ["input/goneMaio.zip", "/input/maiores.zip.bak"]
    events = []
    for event_id in range(200):
        upload = rng.choice(uploads)
        size = str(len(upload["zip_bytes"]))
        path = upload["zip_path"]
        digest = base64.b64encode(hashlib.md5(upload["zip_bytes"]).digest()).decode()
        events.append(
            make_event(
                event_id,
                rng.choice([path, f"/{path}", rng.choice(unmatched_paths)]),
                minutes=rng.randrange(20),
                bucket_name=rng.choice([upload["zip_bucket"]] * 5 + ["mirror", None]),
                object_version=rng.choice(["1", "2", "", None]),
                object_size=rng.choice(
                    [size] * 3 + [f"0{size}", "1" * 16, "-1", "", None]
                ),
                md5_hash=rng.choice([digest, "wrong", None]),
                time_created=rng.choice(timestamps),
            )
        )
    retries = [row | {"received_at": timestamp_at(5000)} for row in events[:30]]
    renamed = [
        row | {"received_at": timestamp_at(6000), "object_name": "input/x.zip"}
        for row in events[:5]
    ]
    return retries + renamed + events + events[:10]


def _make_messages(rng: random.Random, uploads: list[dict]) -> list[dict]:
    documents = [
        json.dumps({"bucket": BUCKET, "name": prefix + upload["zip_path"]}).encode()
        for upload in uploads
        for prefix in ("", "/")
        if rng.random() < 0.8
    ]
    payloads = [
        base64.b64encode(document).decode()
        for document in documents + MALFORMED_DOCUMENTS
    ]
    messages = [
        {
            "message_id": n,
            "published_at": timestamp_at(rng.randrange(100)),
            "payload": payload,
        }
        for n, payload in enumerate(payloads + MALFORMED_PAYLOADS)
    ]
    return messages + messages[::3]


MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "e30",
    "e30=\n",
    "e3 0=",
    "e30==",
    "====",
    "e30=e30=",
    "e-_=",
]
MALFORMED_DOCUMENTS = [
    b"{}",
    b' \n{"name": "a", "name": "b", "bucket": "x", "bucket": null, "Name": "c"}\t',
    b'{"name": 5, "bucket": {"a": 1}, "timeCreated": true, "selfLink": ["x"]}',
    b'{"name": "", "bucket": "\\u00e9\\n\\"\\/\\ud83d\\ude00", "more": {"name": "inner"}}',
    b'{"name": {"a": 1, "a": 2}, "bucket": "after"}',
    b'{"name": 1e999, "selfLink": 1234567890123456789012345678901234567890123, "bucket": "b"}',
    b'{"end": true, "corrupt": [1], "name": "null", "bucket": [1], "selfLink": "a:"}',
    b'{"name": {"x": {"a": 1, "a": 2}, "y": 1}, "\\u0062ucket": "escaped name"}',
    b'{},{"end": true}]}',
    b'{}],"items":[{}',
    b'{"name": "a"} trailing',
    b'{"name": "a"}{"name": "b"}',
    b'{"name": "a"},{"name": "b"}',
    b'{"name": "a"},{"name": "b"}]',
    b'{"name": "a"}]',
    b'{"name": "a",}',
    b'{"name": "a", "n": NaN}',
    b'{"name": "a", "n": 01}',
    b'{"name": "a", "s": "raw\ttab"}',
    b'{"name": "a", "s": "\\x"}',
    b'{"name": "a" /* note */}',
    b"{'name': 'a'}",
    b"{name: 1}",
    b'{"name": "cut',
    b'{"name": "a"',
    b'[{"name": "a"}]',
    b'\xef\xbb\xbf{"name": "a"}',
    b'{"name": "\xe7"}',
    b"null",
    b'""',
    b"1",
    b" ",
]
