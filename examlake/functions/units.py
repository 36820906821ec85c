"""Parse lab result units into a dimension and a power-of-ten exponent."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from examlake.functions.text import matches_fully

# SI prefixes and their powers of ten. Labs write micro in four ways.
PREFIX_EXPONENTS = {
    "k": 3,
    "": 0,
    "d": -1,
    "c": -2,
    "m": -3,
    "µ": -6,
    "μ": -6,
    "u": -6,
    "mc": -6,
    "n": -9,
    "p": -12,
    "f": -15,
}

# Gram, mole, equivalent, enzyme unit, international unit in both spellings, and litre.
BASE_UNITS = {
    "g": "g",
    "mol": "mol",
    "eq": "eq",
    "u": "u",
    "ui": "iu",
    "iu": "iu",
    "l": "l",
}

# Valid numerator and denominator terms, in lowercase: counts, cubic lengths and prefixed units.
_UNIT_TERMS = {
    "": ("", 0),
    "mil": ("", 3),
    "milhões": ("", 6),
    **{f"10^{exponent}": ("", exponent) for exponent in (3, 6, 9, 12)},
    "mm³": ("l", -6),
    "mm3": ("l", -6),
    **{
        prefix + base: (dimension, exponent)
        for prefix, exponent in PREFIX_EXPONENTS.items()
        for base, dimension in BASE_UNITS.items()
    },
}


def conversion_exponent(source_unit: Column, target_unit: Column) -> Column:
    """Return the power of ten that converts between two units, e.g. 1 from mg/dL to mg/L.

    The result is null unless both units are recognized and have the same dimension. Moles are
    never converted to grams, since that would require the substance's molar mass.
    """
    (source_dimension, source_exponent), (target_dimension, target_exponent) = (
        _parse_unit(source_unit),
        _parse_unit(target_unit),
    )
    return F.when(
        source_dimension == target_dimension, source_exponent - target_exponent
    )


def _parse_unit(unit: Column) -> tuple[Column, Column]:
    terms = {
        name: {"of": dimension, "power": exponent}
        for name, (dimension, exponent) in _UNIT_TERMS.items()
    }
    term_lookup = F.from_json(
        F.lit(json.dumps(terms)), "map<string, struct<of: string, power: int>>"
    )
    normalized = F.lower(F.replace(unit, F.lit(" ")))
    parts = F.split(
        F.when(
            matches_fully(normalized, "[^/]+|[^/]*/[^/]+"),
            F.concat(normalized, F.lit("/")),
        ),
        "/",
    )
    numerator, denominator = (
        F.try_element_at(term_lookup, F.get(parts, index)) for index in (0, 1)
    )
    return (
        F.concat(numerator["of"], F.lit("/"), denominator["of"]),
        numerator["power"] - denominator["power"],
    )
