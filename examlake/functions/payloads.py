"""Strict base64 and JSON decoding for cases where Spark's built-in decoders are too lenient."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from examlake.functions.text import matches_fully
from examlake.schemas import BOOLEAN, STRING, build_schema

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def decode_base64(text: Column) -> Column:
    """Decode standard padded base64 to bytes; null for any other input."""
    is_valid = matches_fully(text, "[A-Za-z0-9+/]*+={0,2}") & (
        F.octet_length(text) % 4 == 0
    )
    return F.when(is_valid, F.unbase64(text))


def parse_json_string_fields(text: Column, fields: Collection[str]) -> Column:
    """Parse the given top-level fields into a struct; null unless the text is one JSON object.

    Missing and non-string fields are null. For duplicate keys, the last value is used.

    ``from_json`` coerces any value to a string and ignores trailing content. To distinguish
    strings from other types, every string in the input, including keys, is first tagged with the
    prefix ``s``. To detect trailing content, the input is then wrapped in an array and followed
    by an ``end`` sentinel. Tagged input cannot forge the sentinel, which is the second element
    only if the input was exactly one complete value.
    """
    tagged_json = F.regexp_replace(text, _JSON_STRING_PATTERN, '"s$1"')
    wrapped_json = F.concat(F.lit('{"items":['), tagged_json, F.lit(',{"end":true}]}'))
    item_schema = build_schema(**{f"s{name}": STRING for name in fields}, end=BOOLEAN)
    parsed = F.from_json(
        wrapped_json,
        build_schema(items=ArrayType(item_schema), corrupt=STRING),
        _STRICT_JSON_OPTIONS,
    )

    def extract_fields(document: Column) -> Column:
        payload, sentinel = (F.get(document["items"], index) for index in (0, 1))
        is_valid = document["corrupt"].isNull() & payload.isNotNull() & sentinel["end"]
        return F.when(
            is_valid,
            F.struct(
                *(
                    _extract_tagged_string(payload[f"s{key}"]).alias(key)
                    for key in fields
                )
            ),
        )

    return F.transform(F.array(parsed), extract_fields)[0]


def _extract_tagged_string(tagged_value: Column) -> Column:
    return F.when(tagged_value.startswith("s"), F.substr(tagged_value, F.lit(2)))
