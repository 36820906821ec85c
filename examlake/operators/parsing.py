"""Parse delimited lines by field position, with no quoting, escaping or trimming."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.dates import parse_day_month_year
from examlake.operators.columns import all_of, with_column_no_pushdown

BAD_UTF8 = "bad_utf8"
SHORT_LINE = "short_line"
BAD_DATE = "bad_date"
PARSE_ERRORS = (BAD_UTF8, SHORT_LINE, BAD_DATE)


@dataclass(frozen=True)
class LineLayout:
    """The schema of a delimited line: its ordered fields and which are day/month/year dates."""

    fields: tuple[str, ...]
    dates: tuple[str, ...] = ()
    delimiter: str = "|"

    @property
    def header(self) -> str:
        """The header line that matches this layout."""
        return self.delimiter.join(self.fields)

    def split(self, line: Column) -> Column:
        """Split a line on the delimiter, keeping empty fields."""
        return F.split(line, re.escape(self.delimiter), -1)


def parse_lines(lines_df: DataFrame, line: Column, layout: LineLayout) -> DataFrame:
    """Parse ``line`` (string or binary) into one column per field, plus a ``reason`` column.

    For a malformed line, ``reason`` is the first parse error and all fields are null. For a valid
    line, ``reason`` is null. Extra fields are ignored. Empty dates become null; other empty
    fields remain empty strings.
    """
    text = line.cast("string")
    raw_fields = {
        name: F.get("_fields", index) for index, name in enumerate(layout.fields)
    }
    parsed_dates = F.array(
        *(parse_day_month_year(raw_fields[name]) for name in layout.dates)
    )
    typed_fields = raw_fields | {
        name: F.get("_dates", index) for index, name in enumerate(layout.dates)
    }
    has_valid_dates = all_of(
        (raw_fields[name] == "") | typed_fields[name].isNotNull()
        for name in layout.dates
    )
    reason = (
        F.when(~F.is_valid_utf8(text), BAD_UTF8)
        .when(F.size("_fields") < len(layout.fields), SHORT_LINE)
        .when(~has_valid_dates, BAD_DATE)
    )
    parsed_df = with_column_no_pushdown(lines_df, "_fields", layout.split(text))
    parsed_df = with_column_no_pushdown(
        parsed_df, "_dates", parsed_dates.cast("array<date>")
    )
    parsed_df = with_column_no_pushdown(parsed_df, "reason", reason)
    is_valid = F.col("reason").isNull()
    field_cols = (
        F.when(is_valid, value).alias(name) for name, value in typed_fields.items()
    )
    return parsed_df.select(*lines_df.columns, *field_cols, "reason")
