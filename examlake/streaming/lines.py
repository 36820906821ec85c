"""Parse and curate a stream of text lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlake.lake import Lake
from examlake.operators.quality import MALFORMED
from examlake.plans.curate import curate_records
from examlake.plans.ingest import parse_records
from examlake.plans.text_load import to_source_lines
from examlake.records import RecordKind
from examlake.schemas import LONG, STRING, STRING_ARRAY, build_schema
from examlake.sources.tables import Table
from examlake.streaming.common import append_batch, start


def curated_lines_table(lake: Lake, kind: RecordKind) -> Table:
    """Return the output table, with hot, rejected and malformed lines partitioned by ``zone``."""
    lineage_schema = build_schema(
        file_name=STRING, line_no=LONG, id_entidade=STRING, delivery=STRING
    )
    fields = (kind.raw_schema[name] for name in kind.layout.fields)
    schema = build_schema(
        *lineage_schema,
        *fields,
        zone=STRING,
        reject_reasons=STRING_ARRAY,
        line_text=STRING,
        batch_id=LONG,
    )
    return lake.table(f"live/lines/{kind.folder}", schema, "zone", "batch_id")


def classify_lines(text_lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Assign each data line a zone and reject reasons. Malformed lines keep their raw text."""
    is_malformed = F.isnotnull("reason")
    reasons = F.when(is_malformed, F.array("reason")).otherwise(F.col("reject_reasons"))
    return curate_records(
        parse_records(to_source_lines(text_lines, kind), kind), kind
    ).withColumns(
        {
            "file_name": F.col("member_name"),
            "zone": F.when(is_malformed, MALFORMED).otherwise(F.col("zone")),
            "reject_reasons": reasons,
            "line_text": F.when(is_malformed, F.col("line_bytes").cast("string")),
        }
    )


def curate_lines(
    lake: Lake, kind: RecordKind, text_lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each incoming line to exactly one of the three zones, with no shuffle or state."""
    return start(
        classify_lines(text_lines, kind),
        lambda batch, batch_id: append_batch(
            curated_lines_table(lake, kind), batch, batch_id
        ),
        lake.progress(f"{kind.noun}_lines"),
        every,
    )
