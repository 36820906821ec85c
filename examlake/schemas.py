"""Schemas for the input datasets and storage zones, plus schema validation helpers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
STRING_ARRAY = ArrayType(STRING)

# Patient and delivery IDs are only unique within a hospital, so their keys include the hospital.
HOSPITAL_COLUMN = "id_entidade"
PATIENT_KEY = [HOSPITAL_COLUMN, "id_paciente"]
DELIVERY_KEY = [HOSPITAL_COLUMN, "delivery"]
VISIT_KEY = [*PATIENT_KEY, "dt_coleta"]
MEASURE_KEY = ["de_exame", "de_analito", "cd_unidade"]


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by the keyword-defined columns."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def require_fields(actual: StructType, expected: StructType, label: str) -> None:
    """Raise ``SchemaMismatchError`` if an expected field is missing or has the wrong type.

    Without this check, Spark would silently fill missing columns with nulls.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{label}: {'; '.join(mismatches)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, label: str = "rows"
) -> DataFrame:
    """Validate ``df`` against ``schema`` and select only its columns, in schema order."""
    require_fields(df.schema, schema, label)
    return df.select(*schema.names)


RAW_PATIENTS_SCHEMA = build_schema(
    id_paciente=STRING,
    ic_sexo=STRING,
    aa_nascimento=STRING,
    cd_pais=STRING,
    cd_uf=STRING,
    cd_municipio=STRING,
    cd_cepreduzido=STRING,
    data_carga=DATE,
    id_entidade=STRING,
    delivery=STRING,
)

EXAM_FIELDS_SCHEMA = build_schema(
    id_paciente=STRING,
    dt_coleta=DATE,
    de_origem=STRING,
    de_exame=STRING,
    de_analito=STRING,
    de_resultado=STRING,
    cd_unidade=STRING,
    de_valor_referencia=STRING,
)

RAW_EXAMS_SCHEMA = build_schema(
    *EXAM_FIELDS_SCHEMA, data_carga=DATE, id_entidade=STRING, delivery=STRING
)

SERVICE_SCHEMA = build_schema(
    id_paciente=STRING,
    ic_sexo=STRING,
    cd_pais=STRING,
    cd_uf=STRING,
    cd_municipio=STRING,
    cd_cepreduzido=STRING,
    vl_idade=STRING,
    id_entidade=STRING,
    dt_coleta=DATE,
    de_origem=STRING,
    de_exame=STRING,
    de_analito=STRING,
    de_resultado=STRING,
    cd_unidade=STRING,
    de_valor_referencia=STRING,
)

# The service schema plus a service table's partition columns. ``hospital`` duplicates
# ``id_entidade`` so that each data file still contains every service column.
SERVICE_PARTITION_COLUMNS = ("route", "hospital", "part")
PARTITIONED_SERVICE_SCHEMA = build_schema(
    *SERVICE_SCHEMA, **dict.fromkeys(SERVICE_PARTITION_COLUMNS, STRING)
)

# A source line with its lineage. ``zip_path`` identifies the upload, even if it is not a ZIP.
SOURCE_LINES_SCHEMA = build_schema(
    zip_path=STRING,
    file_role=STRING,
    member_name=STRING,
    id_entidade=STRING,
    delivery=STRING,
    line_no=LONG,
    line_bytes=BINARY,
)

# ``is_current`` is true if the source file was the latest version of its delivery on arrival.
STAGED_LINES_SCHEMA = build_schema(
    *SOURCE_LINES_SCHEMA,
    modified_at=TIMESTAMP,
    is_current=BOOLEAN,
    fate=STRING,
    load_stamp=STRING,
)

MALFORMED_LINES_SCHEMA = build_schema(*SOURCE_LINES_SCHEMA, reason=STRING)

# ``run_no`` is the next run number at the time the upload was reported.
BAD_UPLOADS_SCHEMA = build_schema(
    zip_path=STRING,
    modified_at=TIMESTAMP,
    size_bytes=LONG,
    status=STRING,
    file_uri=STRING,
    file_stamp=STRING,
    run_no=LONG,
    reported_at=TIMESTAMP,
)

# ``files`` lists an upload's two data files; ``moves`` maps each landed file to its destination.
LEDGER_SCHEMA = build_schema(
    zip_path=STRING,
    id_entidade=STRING,
    patient_delivery=STRING,
    exam_delivery=STRING,
    processed_path=STRING,
    size_bytes=LONG,
    patient_line_count=LONG,
    exam_line_count=LONG,
    loaded_at=TIMESTAMP,
    zip_bucket=STRING,
    modified_at=TIMESTAMP,
    upload_form=STRING,
    patient_rows=LONG,
    exam_rows=LONG,
    hot_patients=LONG,
    hot_exams=LONG,
    files=ArrayType(
        build_schema(
            file_role=STRING, id_entidade=STRING, delivery=STRING, is_current=BOOLEAN
        )
    ),
    moves=ArrayType(build_schema(file_uri=STRING, file_stamp=STRING, kept_uri=STRING)),
)

BLOCKED_PATIENTS_SCHEMA = build_schema(id_entidade=STRING, id_sha256=STRING)

# The ``version`` of each hot delivery in the service tables, and the reference year for its ages.
SERVED_DELIVERIES_SCHEMA = build_schema(
    file_role=STRING, id_entidade=STRING, delivery=STRING, version=LONG, year=INT
)

EVENT_OUTCOMES_SCHEMA = build_schema(
    event_id=LONG,
    object_path=STRING,
    outcome=STRING,
    patient_rows=LONG,
    exam_rows=LONG,
    bucket_name=STRING,
    modified_at=TIMESTAMP,
)

PATIENT_MASTER_SCHEMA = build_schema(*RAW_PATIENTS_SCHEMA, first_loaded=DATE)

PATIENT_HISTORY_SCHEMA = build_schema(
    id_entidade=STRING,
    id_paciente=STRING,
    version_no=INT,
    ic_sexo=STRING,
    aa_nascimento=STRING,
    cd_pais=STRING,
    cd_uf=STRING,
    cd_municipio=STRING,
    cd_cepreduzido=STRING,
    valid_from=DATE,
    valid_to=DATE,
)

# Schema of Spark's ``binaryFile`` data source.
BINARY_FILE_SCHEMA = build_schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)

UPLOADS_SCHEMA = build_schema(
    zip_path=STRING,
    zip_bucket=STRING,
    modified_at=TIMESTAMP,
    content_type=STRING,
    zip_bytes=BINARY,
)

TEXT_LINES_SCHEMA = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)

ARRIVAL_EVENTS_SCHEMA = build_schema(
    event_id=LONG,
    received_at=TIMESTAMP,
    bucket_name=STRING,
    object_name=STRING,
    object_version=STRING,
    content_type=STRING,
    object_size=STRING,
    md5_hash=STRING,
    time_created=STRING,
    self_link=STRING,
)

NOTIFICATIONS_SCHEMA = build_schema(
    message_id=LONG, published_at=TIMESTAMP, payload=STRING
)

WITHDRAWAL_REQUESTS_SCHEMA = build_schema(
    request_id=LONG, requested_at=TIMESTAMP, id_entidade=STRING, id_paciente=STRING
)
