"""Pure Python reference implementations, independent of the library, for jobs SQL can't express."""

import base64
import io
import json
import re
import statistics
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from fractions import Fraction
from functools import cached_property

import pyarrow.parquet as pq

from examlake.schemas import RAW_EXAMS_SCHEMA, RAW_PATIENTS_SCHEMA, TEXT_LINES_SCHEMA
from tests.support.builders import EXAM_HEADER, PATIENT_HEADER, make_arrow_table
from tests.support.compare import run_reference_sql

MONTH_PATTERN = "janeiro|fevereiro|marco|abril|maio|junho|julho|agosto|setembro|outubro|novembro|dezembro"
FILE_NAME_MARKERS = {"patients": "Pacientes", "exams": "Exames"}
FIELDS = {
    "patients": PATIENT_HEADER.lower().split("|"),
    "exams": EXAM_HEADER.lower().split("|"),
}
SCHEMAS = {"patients": RAW_PATIENTS_SCHEMA, "exams": RAW_EXAMS_SCHEMA}
LOADED_AT = datetime(2021, 6, 12, 13, 45, 10, tzinfo=timezone.utc)
ROLLBACK_TIME = datetime(2021, 5, 22, tzinfo=timezone.utc)


def unzip(content: bytes) -> list[tuple[str, bytes]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error, ValueError, RuntimeError):
        return None


def split_lines(content: bytes) -> list[bytes]:
    *terminated, remainder = content.split(b"\n")
    return [line.removesuffix(b"\r") for line in terminated] + (
        [remainder] if remainder else []
    )


def is_utf8(content: bytes) -> bool:
    return content.decode(errors="replace").encode() == content


def parse_delivery_name(name: str) -> tuple[str, str]:
    sender, _, rest = name.partition("_")
    return sender, rest.partition(".")[0]


def is_delivery(name: str | None) -> bool:
    name = (name or "").lower().removeprefix("/")
    return (
        name.startswith("input/")
        and ".zip" in name
        and bool(re.search(MONTH_PATTERN, name))
    )


def parse_date(text: str) -> date | None:
    match = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text, re.ASCII)
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def parse_line(line: bytes, role: str) -> dict | str:
    """Parse a line into a record, or return an error code if it is malformed."""
    if not is_utf8(line):
        return "bad_utf8"
    values = line.decode().split("|")
    if len(values) < len(FIELDS[role]):
        return "short_line"
    record = dict(zip(FIELDS[role], values))
    if role == "exams":
        if values[1] and not parse_date(values[1]):
            return "bad_date"
        record["dt_coleta"] = parse_date(values[1])
    return record


def is_hot(record: dict) -> bool:
    if "de_exame" in record:
        required = [record["id_paciente"], record["de_origem"], record["de_exame"]]
        return all([*required, (record["de_resultado"] or "").split()])
    required = (record[name] for name in ("id_paciente", "cd_municipio", "cd_pais"))
    return all(required) and record["aa_nascimento"] != ""


def repair_line(line: bytes, role: str) -> tuple[list[str], str]:
    repairs = [] if is_utf8(line) else ["latin1"]
    text = line.decode("latin-1" if repairs else "utf-8")
    if "|" not in text and text.count(";") == len(FIELDS[role]) - 1:
        repairs = [*repairs, "semicolons"]
        text = text.replace(";", "|")
    fields = text.split("|")
    if role == "exams" and len(fields) >= 8:
        if re.fullmatch(r"\d{4}-\d\d-\d\d", fields[1], re.ASCII):
            fields[1] = "/".join(reversed(fields[1].split("-")))
        elif re.fullmatch(r".* \d\d:\d\d", fields[1], re.ASCII) and parse_date(
            fields[1][:-6]
        ):
            fields[1] = fields[1][:-6]
    return repairs + ["date"] * ("|".join(fields) != text), "|".join(fields)


def extract_patient_id(line: bytes, line_no: int) -> str | None:
    return (
        re.split(b"[|;]", line)[0].decode(errors="surrogateescape") if line_no else None
    )


def decode(payload: str | None) -> tuple:
    """Decode a message payload into (status, bucket, name, timeCreated, selfLink)."""
    null_fields = (None,) * 4
    if not payload:
        return "no_payload", *null_fields
    if not re.fullmatch(
        "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", payload
    ):
        return "bad_base64", *null_fields
    content = base64.b64decode(payload)
    if not is_utf8(content):
        return "bad_utf8", *null_fields
    try:
        document = json.loads(content.decode(), parse_constant=int)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "bad_json", *null_fields
    values = map(document.get, ("bucket", "name", "timeCreated", "selfLink"))
    return "ok", *(value if isinstance(value, str) else None for value in values)


def sigma_clip(values: list[float], num_stddevs: int = 3, passes: int = 10) -> tuple:
    """Sigma-clip the values in exact arithmetic and return counts and summary statistics."""
    retained = list(map(Fraction, values))
    for _ in range(passes):
        mean, variance = statistics.mean(retained), statistics.pvariance(retained)
        inliers = [
            value
            for value in retained
            if (value - mean) ** 2 <= num_stddevs**2 * variance
        ]
        if len(inliers) == len(retained):
            break
        retained = inliers
    stats = (
        statistics.mean(retained),
        statistics.pstdev(retained),
        min(retained),
        max(retained),
    )
    return len(values), len(retained), *map(float, stats)


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


class DataFile:
    """A parsed patients or exams file selected from an accepted archive."""

    def __init__(
        self, upload: dict, role: str, name: str, content: bytes, hospital: str
    ) -> None:
        self.path = upload["zip_path"]
        self.role = role
        self.name = name
        self.version = upload["modified_at"], upload["zip_path"]
        self.key = hospital, parse_delivery_name(name)[1]
        self.lines = split_lines(content)
        self.parsed = {
            n: parse_line(line, role) for n, line in enumerate(self.lines) if n and line
        }
        metadata = {
            "data_carga": LOADED_AT.date(),
            "id_entidade": hospital,
            "delivery": self.key[1],
        }
        self.rows = [
            {name: (record | metadata)[name] for name in SCHEMAS[role].names}
            for record in self.parsed.values()
            if isinstance(record, dict)
        ]
        self.hot = sum(map(is_hot, self.rows))


class ReferenceSnapshot:
    """Compute expected query results for a snapshot, with one method named after each query."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.uploads = {row["zip_path"]: row for row in self.table("delivery_zips")}
        self.members = {
            path: unzip(row["zip_bytes"]) for path, row in self.uploads.items()
        }

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def entries(self) -> list[tuple[str, int, str, bytes]]:
        return [
            (path, ordinal, name, content)
            for path, members in self.members.items()
            for ordinal, (name, content) in enumerate(members or [])
        ]

    def chosen(self, path: str) -> dict[str, int]:
        return {
            role: ordinal
            for role, marker in FILE_NAME_MARKERS.items()
            for ordinal, (name, _) in enumerate(self.members[path] or [])
            if marker in name and "Dicionario" not in name
        }

    def status(self, path: str) -> str:
        if not is_delivery(path):
            return "refused"
        if self.members[path] is None:
            return "unreadable"
        return "accepted" if len(self.chosen(path)) == 2 else "incomplete"

    @cached_property
    def accepted(self) -> dict[str, list[DataFile]]:
        files_by_path = {}
        for path, upload in self.uploads.items():
            if self.status(path) == "accepted":
                selected = {
                    role: self.members[path][n] for role, n in self.chosen(path).items()
                }
                hospital = parse_delivery_name(selected["patients"][0])[0]
                files_by_path[path] = [
                    DataFile(upload, role, *selected[role], hospital)
                    for role in FILE_NAME_MARKERS
                ]
        return files_by_path

    def current(self, role: str) -> list[DataFile]:
        files = [
            file
            for pair in self.accepted.values()
            for file in pair
            if file.role == role
        ]
        return list(
            {f.key: f for f in sorted(files, key=lambda file: file.version)}.values()
        )

    def ingested(self, role: str) -> list[dict]:
        return [row for file in self.current(role) for row in file.rows]

    def merged(self, role: str) -> list[dict]:
        replaced_keys = {file.key for file in self.current(role)}
        existing = self.table(f"raw_{role}")
        retained = [
            row
            for row in existing
            if (row["id_entidade"], row["delivery"]) not in replaced_keys
        ]
        return retained + self.ingested(role)

    def served(self, get_raw_rows) -> list[dict]:
        raw_tables = {
            f"raw_{role}": make_arrow_table(get_raw_rows(role), SCHEMAS[role])
            for role in FILE_NAME_MARKERS
        }
        return run_reference_sql("serve_exams_per_patient", self.data_dir, **raw_tables)

    def zip_manifest(self):
        for path, ordinal, name, content in self.entries():
            selected_flags = (
                self.chosen(path).get(role) == ordinal for role in FILE_NAME_MARKERS
            )
            sender, prefix = parse_delivery_name(name)
            name_parts = sender, prefix, prefix.partition("_")[0].lower()
            yield path, ordinal, name, len(
                content
            ), "Dicionario" in name, *selected_flags, *name_parts

    def zip_expand(self):
        for path, ordinal, name, content in self.entries():
            if "Dicionario" not in name:
                for line_no, line in enumerate(split_lines(content)):
                    yield path, ordinal, name, line_no, line

    def validate_utf8(self):
        for path, ordinal, name, content in self.entries():
            if re.search("Pacientes|Exames", name) and "Dicionario" not in name:
                lines = split_lines(content)
                invalid_line_nos = [
                    line_no for line_no, line in enumerate(lines) if not is_utf8(line)
                ]
                has_bom = content.startswith(b"\xef\xbb\xbf")
                yield path, ordinal, name, len(lines), len(invalid_line_nos), min(
                    invalid_line_nos, default=None
                ), has_bom

    def delivery_triage(self):
        current_files = self.current("patients") + self.current("exams")
        for path in self.uploads:
            details = (None,) * 7
            if path in self.accepted:
                patients_file, exams_file = self.accepted[path]
                names = (
                    patients_file.name,
                    exams_file.name,
                    *patients_file.key,
                    exams_file.key[1],
                )
                details = (
                    *names,
                    patients_file in current_files,
                    exams_file in current_files,
                )
            yield path, self.status(path), *details

    def malformed_lines(self):
        for file in self.current("patients") + self.current("exams"):
            for line_no, reason in file.parsed.items():
                if isinstance(reason, str):
                    yield file.path, file.role, file.name, line_no, reason, file.lines[
                        line_no
                    ]

    def load_reconciliation(self):
        for pair in self.accepted.values():
            for file in pair:
                data_lines = file.lines[1:]
                row_count = len(file.rows)
                counts = (
                    len(data_lines),
                    data_lines.count(b""),
                    len(file.parsed) - row_count,
                    row_count - file.hot,
                )
                yield file.path, file.role, *file.key, *counts, file.hot

    def redelivery_diff(self):
        columns = ["id_entidade", "delivery", *FIELDS["exams"]]
        old_counts, new_counts = (
            Counter(tuple(map(row.get, columns)) for row in rows)
            for rows in (self.table("raw_exams"), self.ingested("exams"))
        )
        redelivered_keys = {file.key for file in self.current("exams")} & {
            record[:2] for record in old_counts
        }
        for record in old_counts | new_counts:
            if (
                record[:2] in redelivered_keys
                and old_counts[record] != new_counts[record]
            ):
                yield *record, old_counts[record], new_counts[record]

    def delivery_ledger(self):
        stem_counts = Counter()
        for path, (patients_file, exams_file) in sorted(self.accepted.items()):
            stem = (
                ("/" + path.removeprefix("/"))
                .replace("/input/", "")
                .replace(".zip", "")
            )
            stem_counts[stem] += 1
            processed_path = f"processed/{stem}_2021_06_12_13_45_10_000000.zip"
            processed_path += f".{stem_counts[stem]}" if stem_counts[stem] > 1 else ""
            sizes = (
                len(self.uploads[path]["zip_bytes"]),
                len(patients_file.lines),
                len(exams_file.lines),
            )
            yield path, *patients_file.key, exams_file.key[
                1
            ], processed_path, *sizes, LOADED_AT

    def ingest_patients(self):
        return self.ingested("patients")

    def ingest_exams(self):
        return self.ingested("exams")

    def merge_redeliveries(self):
        return self.merged("exams")

    def load_deliveries(self):
        return self.served(self.ingested)

    def stream_load_deliveries(self):
        return self.served(self.ingested)

    def refresh_service(self):
        return self.served(self.merged)

    def resume_stopped_load(self):
        row_keys = [(pair[0].key[0], "ledger") for pair in self.accepted.values()]
        for row in self.load_deliveries():
            row_keys.append((row["id_entidade"], f"service_{row['route']}"))
        for role in FILE_NAME_MARKERS:
            for row in self.ingested(role):
                zones = ("raw", "hot" if is_hot(row) else "rejected")
                row_keys += [(row["id_entidade"], f"{zone}_{role}") for zone in zones]
        return [(*key, row_count) for key, row_count in Counter(row_keys).items()]

    def stored_after_refresh(self):
        """Yield (table, hospital, patient ID) for every row stored after a refresh."""
        for row in self.refresh_service():
            yield f"service_{row['route']}", row["id_entidade"], row["id_paciente"]
        for role in FILE_NAME_MARKERS:
            for row in self.merged(role):
                for zone in ("raw", "hot" if is_hot(row) else "rejected"):
                    yield f"{zone}_{role}", row["id_entidade"], row["id_paciente"]
        for path, *_, line_no, _, line in self.malformed_lines():
            yield "quarantine", self.accepted[path][0].key[0], extract_patient_id(
                line, line_no
            )
        for pair in self.accepted.values():
            yield "ledger", pair[0].key[0], None
            for file in pair:
                for line_no, line in enumerate(file.lines):
                    yield "stage", file.key[0], extract_patient_id(line, line_no)

    def withdraw_patient(self):
        requests = self.table("withdrawal_requests")
        withdrawn_keys = set(
            filter(all, ((row["id_entidade"], row["id_paciente"]) for row in requests))
        )
        patient_ids = defaultdict(list)
        for table, hospital, patient_id in self.stored_after_refresh():
            patient_ids[table, hospital].append(patient_id)
        for (table, hospital), ids in patient_ids.items():
            deleted_ids = [
                patient_id
                for patient_id in ids
                if (hospital, patient_id) in withdrawn_keys
            ]
            yield table, hospital, len(ids), len(ids) - len(deleted_ids), len(
                set(deleted_ids)
            ), 0

    def load_without_withdrawn(self):
        for table, hospital, _, remaining, *_ in self.withdraw_patient():
            if remaining:
                yield table, hospital, remaining, 0

    def rollback_loads(self):
        previous = ReferenceSnapshot(self.data_dir)
        previous.uploads = {
            path: row
            for path, row in self.uploads.items()
            if row["modified_at"] < ROLLBACK_TIME
        }
        service_counts = Counter(
            row["id_entidade"] for row in previous.refresh_service()
        )
        for role in FILE_NAME_MARKERS:
            restored_paths = {file.key: file.path for file in previous.current(role)}
            restored_rows = defaultdict(list)
            for row in previous.merged(role):
                restored_rows[row["id_entidade"], row["delivery"]].append(row)
            for file in self.current(role):
                if file.path not in previous.uploads:
                    rows = restored_rows[file.key]
                    source = restored_paths.get(file.key)
                    outcome = (
                        "earlier_archive"
                        if source
                        else "history" if rows else "removed"
                    )
                    counts = (
                        len(file.rows),
                        len(rows),
                        sum(map(is_hot, rows)),
                        service_counts[file.key[0]],
                    )
                    yield role, *file.key, outcome, source, *counts

    def recover_quarantined_lines(self):
        for path, role, _, line_no, _, line in self.malformed_lines():
            repairs, text = repair_line(line, role)
            record = parse_line(text.encode(), role)
            zone = (
                "malformed"
                if isinstance(record, str)
                else ("rejected", "hot")[is_hot(record)]
            )
            yield path, role, line_no, repairs, text, zone

    def load_text_files(self):
        lines = {
            "patients": self.table("patient_lines"),
            "exams": self.table("exam_lines"),
        }
        for line in lines["patients"]:
            line["pair"] = line["file_name"].replace("Pacientes", "Exames")
        pair_keys = {line["pair"] for line in lines["patients"]}
        pair_keys &= {line["file_name"] for line in lines["exams"]}

        def ingest_paired_lines(role: str) -> list[dict]:
            paired_lines = [
                line
                for line in lines[role]
                if line.get("pair", line["file_name"]) in pair_keys
            ]
            table_overrides = {
                f"{role[:-1]}_lines": make_arrow_table(paired_lines, TEXT_LINES_SCHEMA)
            }
            return run_reference_sql(
                f"ingest_text_{role}", self.data_dir, **table_overrides
            )

        return self.served(ingest_paired_lines)

    def decode_notifications(self):
        for message in {
            row["message_id"]: row for row in self.table("notifications")
        }.values():
            yield message["message_id"], message["published_at"], *decode(
                message["payload"]
            )

    def is_stored(self, bucket: str | None, path: str) -> bool:
        return path in self.uploads and self.uploads[path]["zip_bucket"] == bucket

    def load_on_event(self):
        seen_event_ids, loaded_paths = set(), set()
        events = self.table("arrival_events")
        for event in sorted(
            events, key=lambda row: (row["received_at"], row["event_id"])
        ):
            if event["event_id"] in seen_event_ids:
                continue
            seen_event_ids.add(event["event_id"])
            path = event["object_name"] and event["object_name"].removeprefix("/")
            if not is_delivery(event["object_name"]):
                outcome = "ignored", None, None
            elif not self.is_stored(event["bucket_name"], path):
                outcome = "missing", None, None
            elif path not in self.accepted:
                outcome = "failed", None, None
            elif path in loaded_paths:
                outcome = "already_loaded", None, None
            else:
                loaded_paths.add(path)
                outcome = "loaded", *(len(file.rows) for file in self.accepted[path])
            yield event["event_id"], path, *outcome

    def stream_load_on_notification(self):
        publish_times = defaultdict(list)
        for _, published_at, _, bucket, name, *_ in self.decode_notifications():
            if is_delivery(name) and self.is_stored(bucket, name.removeprefix("/")):
                publish_times[name.removeprefix("/")].append(published_at)
        for path in publish_times.keys() & self.accepted.keys():
            patients_file, exams_file = self.accepted[path]
            yield path, patients_file.key[0], len(publish_times[path]), min(
                publish_times[path]
            ), patients_file.hot, exams_file.hot

    def cogroup_patient_exams(self):
        groups = defaultdict(lambda: {role: [] for role in FILE_NAME_MARKERS})
        for role, schema in SCHEMAS.items():
            columns = ["data_carga", "delivery", *schema.names[1:-3]]
            for row in self.table(f"raw_{role}"):
                key = row["id_entidade"], row["id_paciente"]
                groups[key][role].append(tuple(map(row.get, columns)))
        for key, rows_by_role in groups.items():
            sorted_groups = [
                sorted(rows, key=nulls_first) for rows in rows_by_role.values()
            ]
            for start in range(0, max(map(len, sorted_groups)), 1000):
                yield *key, start // 1000, *(
                    rows[start : start + 1000] for rows in sorted_groups
                )

    def trimmed_reference_intervals(self):
        groups = defaultdict(list)
        for row in run_reference_sql("measurements", self.data_dir):
            key = row["de_exame"], row["de_analito"], row["cd_unidade"]
            groups[key].append(row["result_value"])
        return [
            (*key, *sigma_clip(values))
            for key, values in groups.items()
            if len(values) >= 30
        ]
