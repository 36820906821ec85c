"""Layouts, cleaning steps and data quality rules for patient and exam records."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from examlake.functions.text import (
    has_text,
    is_not_empty,
    is_present,
    normalize_text,
    replace_sentinel,
)
from examlake.operators.parsing import LineLayout
from examlake.operators.quality import Rules
from examlake.schemas import EXAM_FIELDS_SCHEMA, RAW_EXAMS_SCHEMA, RAW_PATIENTS_SCHEMA

# Sentinel values that hospitals send for a withheld location. Both are replaced with HIDDEN.
WITHHELD_CODES = {"cd_municipio": "MMMM", "cd_cepreduzido": "CCCC"}
HIDDEN = "HIDDEN"

# Placeholder IDs that hospitals use for the exams of unregistered patients.
PLACEHOLDER_IDS = ("SEMCADASTRO",)

# Archive members whose name contains this marker are data dictionaries and are never loaded.
DICTIONARY_MARKER = "Dicionario"


@dataclass(frozen=True)
class RecordKind:
    """Processing configuration for one kind of record (patients or exams).

    The rules give the same result before and after ``clean``, so they can filter raw rows.
    """

    noun: str
    marker: str
    layout: LineLayout
    raw_schema: StructType
    clean: Callable[[DataFrame], DataFrame]
    rules: Callable[[], Rules]

    @property
    def role(self) -> str:
        """The label for this record kind in reports."""
        return f"{self.noun}s"

    @property
    def folder(self) -> str:
        """The directory name for this record kind in the lake zones."""
        return self.marker.lower()


def _mask_withheld_locations(patients: DataFrame) -> DataFrame:
    return patients.withColumns(
        {
            name: replace_sentinel(F.col(name), code, HIDDEN)
            for name, code in WITHHELD_CODES.items()
        }
    )


def _patient_rules() -> Rules:
    return {
        "id_paciente": is_present(F.col("id_paciente")),
        "aa_nascimento": is_not_empty(F.col("aa_nascimento")),
        "cd_municipio": is_present(F.col("cd_municipio")),
        "cd_pais": is_present(F.col("cd_pais")),
    }


def _normalize_results(exams: DataFrame) -> DataFrame:
    return exams.withColumn("de_resultado", normalize_text(F.col("de_resultado")))


def _exam_rules() -> Rules:
    return {
        "id_paciente": is_present(F.col("id_paciente")),
        "de_origem": is_present(F.col("de_origem")),
        "de_exame": is_present(F.col("de_exame")),
        "de_resultado": has_text(F.col("de_resultado")),
    }


PATIENTS = RecordKind(
    noun="patient",
    marker="Pacientes",
    layout=LineLayout(
        (
            "id_paciente",
            "ic_sexo",
            "aa_nascimento",
            "cd_uf",
            "cd_municipio",
            "cd_cepreduzido",
            "cd_pais",
        )
    ),
    raw_schema=RAW_PATIENTS_SCHEMA,
    clean=_mask_withheld_locations,
    rules=_patient_rules,
)

EXAMS = RecordKind(
    noun="exam",
    marker="Exames",
    layout=LineLayout(tuple(EXAM_FIELDS_SCHEMA.names), dates=("dt_coleta",)),
    raw_schema=RAW_EXAMS_SCHEMA,
    clean=_normalize_results,
    rules=_exam_rules,
)

RECORD_KINDS = (PATIENTS, EXAMS)

# DataFrames keyed by record kind; not every kind has to be present.
TablesByKind = Mapping[RecordKind, DataFrame]
