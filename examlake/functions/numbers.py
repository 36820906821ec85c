"""Parse numeric strings: results, reference ranges and birth years. Digits are ASCII only."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from examlake.functions.text import matches_fully

# A measured value: optional minus sign, digits, and optional decimals after a comma or a point.
NUMBER_PATTERN = r"-?[0-9]+(?:[.,][0-9]+)?"


def is_numeric_text(text: Column) -> Column:
    """Check for digits with optional decimals after a point; no signs, commas or exponents."""
    return matches_fully(text, r"[0-9]+(?:\.[0-9]+)?")


def is_comma_decimal(text: Column) -> Column:
    """Check for an unsigned number with a decimal comma, such as ``1,5``."""
    return matches_fully(text, "[0-9]+,[0-9]+")


def parse_number(text: Column) -> Column:
    """Parse a string as a double; null unless the whole string is a single number."""
    normalized = F.replace(text, F.lit(","), F.lit("."))
    return F.when(matches_fully(text, NUMBER_PATTERN), normalized.try_cast("double"))


def parse_range(text: Column) -> Column:
    """Parse a normalized reference range into ``(low, high, strict)``; missing bounds are null.

    Supported formats are ``A a B`` and ``até B`` (inclusive), and ``< B`` and ``> A``
    (strict). Both bounds are null for any other input.
    """
    is_valid_range = matches_fully(
        text, f"(?:{NUMBER_PATTERN} a|até|<|>) {NUMBER_PATTERN}"
    )
    first_number = parse_number(F.substring_index(text, " ", 1))
    last_number = parse_number(F.substring_index(text, " ", -1))
    is_greater_than = text.startswith(">")
    return F.struct(
        F.when(
            is_valid_range, F.when(is_greater_than, last_number).otherwise(first_number)
        ).alias("low"),
        F.when(is_valid_range & ~is_greater_than, last_number).alias("high"),
        (is_greater_than | text.startswith("<")).alias("strict"),
    )


def age_in_year(year: int, birth_year: Column) -> Column:
    """Return the age reached in ``year``; null unless the birth year is a digits-only bigint."""
    return F.when(
        matches_fully(birth_year, "[0-9]+"), year - birth_year.try_cast("bigint")
    )


def age_text(year: int, birth_year: Column) -> Column:
    """Return the age as a string. Unparseable birth years, such as redacted ones, pass through."""
    return F.coalesce(age_in_year(year, birth_year).cast("string"), birth_year)


def age_band(age: Column) -> Column:
    """Bucket an age by decade (0 to 110); null for ages outside the plausible range of 0-119."""
    return F.when(age.between(0, 119), (F.floor(age / 10) * 10).try_cast("int"))
