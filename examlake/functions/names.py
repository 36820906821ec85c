"""Parse and validate the names of uploaded objects and their data files."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upload naming convention: a ZIP under the input folder, named after a month (without accents).
INPUT_FOLDER = "/input/"
ZIP_SUFFIX = ".zip"
MONTHS = (
    "janeiro",
    "fevereiro",
    "marco",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)

# Destination folder for processed archives, and the format of the load time in their names.
PROCESSED_FOLDER = "processed/"
TIMESTAMP_FORMAT = "%Y_%m_%d_%H_%M_%S_%f"


def strip_leading_slash(name: Column) -> Column:
    """Remove the leading slash that some events include in the object name."""
    return F.when(name.startswith("/"), F.substr(name, F.lit(2))).otherwise(name)


def ensure_leading_slash(name: Column) -> Column:
    """Add a leading slash to an object name if it is missing."""
    return F.concat(F.lit("/"), strip_leading_slash(name))


def top_folder(name: Column) -> Column:
    """Return the lowercased top-level folder of an object name, or an empty string if none."""
    return F.coalesce(
        F.lower(F.regexp_extract(strip_leading_slash(name), r"\A([^/]*)/", 1)),
        F.lit(""),
    )


def names_a_delivery(name: Column) -> Column:
    """Check the upload naming convention with case-insensitive substring tests; never null."""
    lowercase_name = F.lower(ensure_leading_slash(name))
    return (
        name.isNotNull()
        & lowercase_name.startswith(INPUT_FOLDER)
        & lowercase_name.contains(ZIP_SUFFIX)
        & lowercase_name.rlike("|".join(MONTHS))
    )


def archive_stem(name: Column) -> Column:
    """``input/HOSPAMaio.zip`` gives ``HOSPAMaio``. Every occurrence goes, by exact case."""
    return F.replace(
        F.replace(ensure_leading_slash(name), F.lit(INPUT_FOLDER)), F.lit(ZIP_SUFFIX)
    )


def processed_path(name: Column, load_time: datetime) -> Column:
    """Build the destination path of a loaded archive, relative to the lake root."""
    suffix = f"_{load_time.strftime(TIMESTAMP_FORMAT)}{ZIP_SUFFIX}"
    return F.concat(F.lit(PROCESSED_FOLDER), archive_stem(name), F.lit(suffix))


def file_sender(name: Column) -> Column:
    """Extract ``HOSPA`` from ``HOSPA_Pacientes_2.csv``; the whole name if it has no ``_``."""
    return F.substring_index(name, "_", 1)


def file_delivery(name: Column) -> Column:
    """Extract ``Pacientes_2`` from ``HOSPA_Pacientes_2.csv``; empty if the name has no ``_``."""
    return F.regexp_extract(name, r"\A[^_]*_([^.]*)", 1)


def file_subject(name: Column) -> Column:
    """Extract the lowercased subject, e.g. ``pacientes`` from ``HOSPA_Pacientes_2.csv``."""
    return F.lower(F.substring_index(file_delivery(name), "_", 1))
