"""Named data quality rules that split rows into the hot (accepted) and rejected zones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.operators.columns import all_of

HOT = "hot"
REJECTED = "rejected"

# Zone for lines that failed to parse.
MALFORMED = "malformed"

# Maps each rule name to the condition a valid row must meet. A null result counts as a failure.
Rules = Mapping[str, Column]


def passes_all_rules(rules: Rules) -> Column:
    """Return a predicate for rows that pass every rule, simple enough to push down to the scan."""
    return all_of(rules.values())


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``zone`` and ``reject_reasons``, the names of the failed rules in rule order.

    Existing reject reasons are preserved, so applying more rules can only reject more rows.
    """
    empty_array = F.array().cast("array<string>")
    existing_reasons = (
        F.col("reject_reasons") if "reject_reasons" in df.columns else empty_array
    )
    failures = [
        F.when(condition, empty_array).otherwise(F.array(F.lit(name)))
        for name, condition in rules.items()
    ]
    # Most rows pass, so short-circuit to avoid building an array per rule.
    reasons = F.when(passes_all_rules(rules), existing_reasons).otherwise(
        F.concat(existing_reasons, *failures)
    )
    zone = F.when(F.size("reject_reasons") == 0, HOT).otherwise(REJECTED)
    return df.withColumn("reject_reasons", reasons).select(
        *df.drop("zone", "reject_reasons").columns, zone.alias("zone"), "reject_reasons"
    )
