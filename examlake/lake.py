"""Data lake layout: all zones and tables under one root folder."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from examlake import schemas
from examlake.operators.quality import HOT, REJECTED
from examlake.records import RECORD_KINDS, RecordKind
from examlake.schemas import (
    DELIVERY_KEY,
    PARTITIONED_SERVICE_SCHEMA,
    HOSPITAL_COLUMN,
    LONG,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    build_schema,
)
from examlake.sources import folders
from examlake.sources.tables import Table
from examlake.sources.uploads import read_uploads


@dataclass(frozen=True)
class Lake:
    """The tables under ``root``, which can be any Spark-writable URI. Assumes a single writer."""

    spark: SparkSession
    root: str

    @property
    def landing(self) -> str:
        """The folder that hospitals upload to; deliveries belong in its ``input`` subfolder."""
        return f"{self.root}/landing"

    def text_landing(self, kind: RecordKind) -> str:
        """Return the landing subfolder for unzipped files of the given record kind."""
        return f"{self.landing}/text/{kind.folder}"

    def read_landing(self, bucket: str | None = None) -> DataFrame:
        """Read the pending uploads in the landing folder, excluding the text subfolders.

        ``bucket`` is the name that storage events use for the landing folder.
        """
        uploads = read_uploads(self.spark, self.landing, bucket)
        for kind in RECORD_KINDS:
            text_folder = folders.qualify_path(self.spark, self.text_landing(kind))
            uploads = uploads.filter(~uploads["file_uri"].startswith(f"{text_folder}/"))
        return uploads

    def has_landed(self, file_uri: Column) -> Column:
        """Check whether a file is in this lake's landing folder. Other files are never moved."""
        return file_uri.startswith(f"{folders.qualify_path(self.spark, self.landing)}/")

    @property
    def stage(self) -> Table:
        """Source lines of every processed upload, partitioned by run, load time and file role."""
        schema = build_schema(*schemas.STAGED_LINES_SCHEMA, run_no=LONG)
        return self.table("stage", schema, "run_no", "load_stamp", "file_role")

    def raw(self, kind: RecordKind) -> Table:
        """Return the table of parsed, uncleaned records for each delivery's latest version."""
        return self.table(f"raw/{kind.folder}", kind.raw_schema, *DELIVERY_KEY)

    def replaced_history(self, kind: RecordKind) -> Table:
        """Return the table of imported raw records superseded by an upload, kept for rollback."""
        return self.table(f"replaced/{kind.folder}", kind.raw_schema, *DELIVERY_KEY)

    def malformed(self, kind: RecordKind) -> Table:
        """Return the quarantine table of delivery lines that failed to parse."""
        return self.table(
            f"quarantine/{kind.folder}", schemas.MALFORMED_LINES_SCHEMA, *DELIVERY_KEY
        )

    def curated(self, kind: RecordKind) -> Table:
        """Return the parent table of the hot and rejected partitions, so one pass writes both."""
        schema = build_schema(
            *kind.raw_schema, zone=STRING, reject_reasons=STRING_ARRAY
        )
        return self.table(f"curated/{kind.folder}", schema, "zone", *DELIVERY_KEY)

    def hot(self, kind: RecordKind) -> Table:
        """Return the partition of cleaned records that passed every quality rule."""
        return self.curated(kind).partition(HOT)

    def rejected(self, kind: RecordKind) -> Table:
        """Return the partition of cleaned records that failed a rule, with reject reasons."""
        return self.curated(kind).partition(REJECTED)

    @property
    def service(self) -> Table:
        """Both service tables, one per ``route``."""
        return self.table(
            "service/exames_por_paciente",
            PARTITIONED_SERVICE_SCHEMA,
            *schemas.SERVICE_PARTITION_COLUMNS,
        )

    @property
    def served(self) -> Table:
        """The version of each hot delivery currently in the service tables."""
        return self.table("service/deliveries", schemas.SERVED_DELIVERIES_SCHEMA)

    @property
    def journal(self) -> Table:
        """Write-ahead log of ledger entries for staged runs, written before any other zone."""
        return self.table(
            "journal", build_schema(*schemas.LEDGER_SCHEMA, run_no=LONG), "run_no"
        )

    @property
    def ledger(self) -> Table:
        """One row per processed upload."""
        return self.table(
            "ledger", build_schema(*schemas.LEDGER_SCHEMA, run_no=LONG), "run_no"
        )

    @property
    def taken_back(self) -> Table:
        """Processed uploads that have been rolled back."""
        schema = build_schema(
            zip_path=STRING, modified_at=TIMESTAMP, run_no=LONG, taken_back_at=TIMESTAMP
        )
        return self.table("taken_back", schema)

    @property
    def barred(self) -> Table:
        """Blocklist of withdrawn patients. Short ids can be brute-forced from their digests."""
        return self.table("patients/barred", schemas.BLOCKED_PATIENTS_SCHEMA)

    @property
    def recovering(self) -> Table:
        """Deliveries that an unfinished quarantine recovery has started appending to."""
        return self.table(
            "recovering",
            build_schema(file_role=STRING, id_entidade=STRING, delivery=STRING),
        )

    @property
    def bad_uploads(self) -> Table:
        """Uploads that were rejected, unreadable or incomplete."""
        return self.table("quarantine/uploads", schemas.BAD_UPLOADS_SCHEMA)

    @property
    def event_outcomes(self) -> Table:
        """The processing outcome of each storage event."""
        return self.table("events/outcomes", schemas.EVENT_OUTCOMES_SCHEMA)

    @property
    def patient_master(self) -> Table:
        """The current record of each patient."""
        return self.table(
            "patients/current", schemas.PATIENT_MASTER_SCHEMA, HOSPITAL_COLUMN
        )

    @property
    def patient_history(self) -> Table:
        """Every version of each patient's record."""
        return self.table(
            "patients/history", schemas.PATIENT_HISTORY_SCHEMA, HOSPITAL_COLUMN
        )

    @property
    def zones(self) -> list[Table]:
        """All tables in which a load stores delivered lines or records."""
        table_getters = (self.raw, self.replaced_history, self.malformed, self.curated)
        return [
            self.stage,
            *(get_table(kind) for get_table in table_getters for kind in RECORD_KINDS),
            self.service,
        ]

    def export(self, name: str) -> str:
        """Return the output folder of an export for downstream tools."""
        return f"{self.root}/exports/{name}"

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return f"{self.root}/progress/{stream_name}"

    def table(self, folder: str, schema: StructType, *partition_by: str) -> Table:
        """Return the table stored in ``folder``, relative to the lake root."""
        return Table(self.spark, f"{self.root}/{folder}", schema, partition_by)

    def store(self, folder: str, df: DataFrame) -> DataFrame:
        """Overwrite the unpartitioned table in ``folder`` with ``df`` and read it back."""
        table = self.table(folder, df.schema)
        table.overwrite(df)
        return table.read()
