"""Test data builders. All patients, results and hospitals in the tests are synthetic."""

import base64
import io
import json
import os
import warnings
import zipfile
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from examlake.lake import Lake

PATIENT_HEADER = (
    "ID_PACIENTE|IC_SEXO|AA_NASCIMENTO|CD_UF|CD_MUNICIPIO|CD_CEPREDUZIDO|CD_PAIS"
)
EXAM_HEADER = (
    "ID_PACIENTE|DT_COLETA|DE_ORIGEM|DE_EXAME|DE_ANALITO|DE_RESULTADO|CD_UNIDADE|"
    "DE_VALOR_REFERENCIA"
)
BUCKET = "entregas"


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after 2021-06-01 00:00 UTC."""
    return datetime(2021, 6, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def day(number: int) -> date:
    """Return the date ``number`` days after 2020-03-01."""
    return date(2020, 3, 1) + timedelta(number)


def make_zip(
    *members: tuple[str, bytes | str], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive with the members in the given order. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w", method) as archive:
        warnings.simplefilter("ignore")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_text_file(header: str, lines: Iterable[str], line_ending: str = "\n") -> str:
    """Build the contents of a data file from a header and data lines."""
    return "".join(line + line_ending for line in (header, *lines))


def delivery(
    hospital: str,
    number: int,
    patient_lines: Iterable[str],
    exam_lines: Iterable[str],
    line_ending: str = "\n",
) -> bytes:
    """Build a well-formed delivery archive with patients, data dictionary and exams files."""
    return make_zip(
        (
            f"{hospital}_Pacientes_{number}.csv",
            make_text_file(PATIENT_HEADER, patient_lines, line_ending),
        ),
        (f"{hospital}_Dicionario_{number}.xlsx", b"\x00\xff"),
        (
            f"{hospital}_Exames_{number}.csv",
            make_text_file(EXAM_HEADER, exam_lines, line_ending),
        ),
    )


def patient_line(patient_id: str, state: str = "SP") -> str:
    """Build a patient line that passes all validation rules."""
    return f"{patient_id}|F|1980|{state}|SANTOS|11010|BR"


def exam_line(
    patient_id: str, result: str = "Detectado", collected: str = "5/3/2020"
) -> str:
    """Build an exam line that passes all validation rules by default."""
    return f"{patient_id}|{collected}|HOSP|RT-PCR|RNA viral|{result}||Não detectado"


def make_upload(
    path: str, content: bytes, minutes: float = 0, **overrides: object
) -> dict:
    """Build a row for the uploads table."""
    return {
        "zip_path": path,
        "zip_bucket": BUCKET,
        "modified_at": timestamp_at(minutes),
        "content_type": "application/zip",
        "zip_bytes": content,
    } | overrides


def land_file(lake: Lake, name: str, content: bytes, minutes: float = 0) -> Path:
    """Write a file to the lake's landing directory to simulate a hospital upload."""
    path = Path(lake.landing, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (timestamp_at(minutes).timestamp(),) * 2)
    return path


def make_event(
    event_id: int, object_name: str | None, minutes: float = 0, **overrides: object
) -> dict:
    """Build a storage event for an uploaded object."""
    return {
        "event_id": event_id,
        "received_at": timestamp_at(minutes),
        "bucket_name": BUCKET,
        "object_name": object_name,
        "object_version": "1",
        "content_type": "application/zip",
        "object_size": "10",
        "md5_hash": None,
        "time_created": "2021-06-01T00:10:00Z",
        "self_link": None,
    } | overrides


def make_message(message_id: int, object_name: str, minutes: float = 0) -> dict:
    """Build a queue notification message for an uploaded object."""
    payload = base64.b64encode(
        json.dumps({"bucket": BUCKET, "name": object_name}).encode()
    ).decode()
    return {
        "message_id": message_id,
        "published_at": timestamp_at(minutes),
        "payload": payload,
    }


def patient(patient_id: str | None = "p1", **overrides: object) -> dict:
    """Build a raw patient record that passes all validation rules by default."""
    return {
        "id_paciente": patient_id,
        "ic_sexo": "F",
        "aa_nascimento": "1980",
        "cd_pais": "BR",
        "cd_uf": "SP",
        "cd_municipio": "SANTOS",
        "cd_cepreduzido": "11010",
        "data_carga": date(2021, 1, 5),
        "id_entidade": "HOSPA",
        "delivery": "Pacientes_2",
    } | overrides


def exam(patient_id: str | None = "p1", **overrides: object) -> dict:
    """Build a raw exam record that passes all validation rules by default."""
    return {
        "id_paciente": patient_id,
        "dt_coleta": day(4),
        "de_origem": "HOSP",
        "de_exame": "RT-PCR",
        "de_analito": "RNA viral",
        "de_resultado": "detectado",
        "cd_unidade": "",
        "de_valor_referencia": "Não detectado",
        "data_carga": date(2021, 1, 5),
        "id_entidade": "HOSPA",
        "delivery": "Exames_2",
    } | overrides


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame from rows and a schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)
