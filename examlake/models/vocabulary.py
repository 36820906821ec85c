"""Normalize the hospitals' names, units and text results to a canonical vocabulary.

The vocabulary is learned from distinct spellings and their counts, not individual exam rows. It
has two mapping tables, which can be reviewed and corrected before calling ``apply_vocabulary``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.numbers import parse_number
from examlake.functions.text import (
    DIGEST_LENGTH,
    fold,
    matches_fully,
    hash_long_key,
    normalize_whitespace,
)
from examlake.functions.units import conversion_exponent
from examlake.operators.columns import weighted_mode, with_column_no_pushdown
from examlake.operators.joins import skew_aware_lookup
from examlake.operators.skew import null_safe_lookup
from examlake.reports.results import restore_result_text
from examlake.schemas import HOSPITAL_COLUMN, MEASURE_KEY, VISIT_KEY
from examlake.session import run_concurrently
from examlake.sources.scratch import materialize

# Unaccented Portuguese terms that labs use for positive, negative and inconclusive results.
# The canonical term for each exam is learned from the data.
POSITIVE_PATTERN = "positivo|detectado|detectavel|reagente|reativo|presente"
RESULT_CATEGORY_PATTERNS = {
    "positive": POSITIVE_PATTERN,
    "negative": f"negativo|ausente|indetectavel|nao[ -](?:{POSITIVE_PATTERN})",
    "inconclusive": "inconclusivo|indeterminado",
}

# A conversion is flagged for review if both units have at least MIN_VALUES values and the ratio
# of their medians differs from the expected factor by more than SCALE_TOLERANCE on a log10 scale.
MIN_VALUES, SCALE_TOLERANCE = 20, 0.5

SOURCE_KEY = [HOSPITAL_COLUMN, *MEASURE_KEY]
_ANALYTE_KEY = ["exam", "analyte"]


@dataclass(frozen=True)
class Vocabulary:
    """``measures`` maps each hospital's exam, analyte and unit to the canonical ``exam``,
    ``analyte`` and ``unit``, with the ``factor`` that converts values to that unit. ``wordings``
    maps the variants of each exam's text results to the canonical ``wording``.
    """

    measures: DataFrame
    wordings: DataFrame


def learn_vocabulary(hot_exams: DataFrame) -> Vocabulary:
    """Learn canonical names, units and wordings from the most common usage across hospitals."""
    tasks = (
        partial(learn_fn, hot_exams) for learn_fn in (learn_measures, learn_wordings)
    )
    return Vocabulary(*run_concurrently(hot_exams.sparkSession, *tasks))


def learn_measures(hot_exams: DataFrame) -> DataFrame:
    """Build the ``measures`` mapping table of a vocabulary.

    Names that differ only in case, whitespace or accents map to the spelling most hospitals use,
    and each analyte's unit is chosen the same way. A missing unit defaults to the hospital's most
    common one. Conversion factors come from unit prefixes, never from the values. A unit that is
    incompatible, or inconsistent with its values, is left unchanged and flagged ``needs_review``.
    """
    positive_value = F.when(F.col("number") > 0, F.col("number"))
    usage_df = materialize(
        with_column_no_pushdown(
            hot_exams, "number", parse_number(F.col("de_resultado"))
        )
        .groupBy(*SOURCE_KEY)
        .agg(
            F.count("*").alias("exam_rows"),
            F.count(positive_value).alias("values"),
            F.log10(F.percentile_approx(positive_value, 0.5, 200)).alias("level"),
        )
    )
    names_df = _add_weighted_vote(
        usage_df,
        normalize_whitespace(F.col("de_exame")),
        [fold(F.col("de_exame"))],
        "exam",
    )
    analyte = F.col("de_analito")
    names_df = materialize(
        _add_weighted_vote(
            names_df, normalize_whitespace(analyte), ["exam", fold(analyte)], "analyte"
        )
    )

    source_unit = F.nullif(normalize_whitespace(F.col("cd_unidade")), F.lit(""))
    imputed_df = _add_weighted_vote(
        names_df, source_unit, [HOSPITAL_COLUMN, *_ANALYTE_KEY], "own_unit"
    )
    imputed_df = materialize(
        imputed_df.withColumn("own_unit", F.coalesce(source_unit, "own_unit"))
    )
    magnitudes_df = imputed_df.groupBy(*_ANALYTE_KEY, "own_unit").agg(
        _pooled_log_magnitude().alias("own_level")
    )
    units_df = _add_weighted_vote(imputed_df, F.col("own_unit"), _ANALYTE_KEY, "unit")
    units_df = null_safe_lookup(units_df, magnitudes_df, [*_ANALYTE_KEY, "own_unit"])
    units_df = null_safe_lookup(
        units_df,
        magnitudes_df.toDF(*_ANALYTE_KEY, "unit", "unit_level"),
        [*_ANALYTE_KEY, "unit"],
    )

    factor = _conversion_factor()
    return materialize(
        units_df.select(
            *SOURCE_KEY,
            *_ANALYTE_KEY,
            F.when(factor.isNull(), F.col("own_unit"))
            .otherwise(F.col("unit"))
            .alias("unit"),
            F.coalesce(factor, F.lit(1.0)).alias("factor"),
            factor.isNull().alias("needs_review"),
            "exam_rows",
        )
    )


def learn_wordings(hot_exams: DataFrame) -> DataFrame:
    """Build the ``wordings`` mapping table of a vocabulary.

    Within an exam, results that share a ``RESULT_CATEGORY_PATTERNS`` category or differ only in
    accents map to the wording most hospitals use. Long results are hashed before voting.
    """
    result = F.col("de_resultado")
    folded = F.col("folded")
    text_results_df = with_column_no_pushdown(
        hot_exams, "number", parse_number(result)
    ).filter(F.isnull("number"))
    is_long = F.octet_length(result) >= DIGEST_LENGTH
    usage_df = materialize(
        text_results_df.groupBy(
            HOSPITAL_COLUMN,
            "de_exame",
            hash_long_key(result).alias("result_key"),
            F.when(is_long, hash_long_key(fold(result))).alias("folded"),
        )
        .agg(F.count("*").alias("exam_rows"))
        .withColumn("folded", F.coalesce(folded, fold(F.col("result_key"))))
        .withColumn("meaning", _classify_result(folded))
    )
    group_by = [fold(F.col("de_exame")), "meaning", F.when(F.isnull("meaning"), folded)]
    wordings_df = materialize(
        _add_weighted_vote(usage_df, F.col("result_key"), group_by, "wording")
        .filter((F.col("wording") != F.col("result_key")) | F.isnotnull("meaning"))
        .select("de_exame", "result_key", "wording", "meaning")
        .distinct()
    )
    return materialize(restore_result_text(wordings_df, "wording", hot_exams))


def apply_vocabulary(hot_exams: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each hot exam's source columns followed by their normalized equivalents.

    A numeric result, optionally prefixed by ``<`` or ``>``, becomes a ``result_value`` in the
    canonical unit with that ``comparator``. Other results become a ``result_text``, with a
    ``meaning`` where one applies. Values missing from the vocabulary pass through unchanged.
    """
    result = F.col("de_resultado")
    keyed_df = hot_exams.withColumn("result_key", hash_long_key(result))
    enriched_df = skew_aware_lookup(keyed_df, vocabulary.measures, SOURCE_KEY, "left")
    enriched_df = skew_aware_lookup(
        enriched_df, vocabulary.wordings, ["de_exame", "result_key"], "left"
    )
    enriched_df = enriched_df.withColumn(
        "number", parse_number(F.regexp_replace(result, r"\A[<>]=? ?", ""))
    )
    is_number = F.isnotnull("number")
    return enriched_df.select(
        *VISIT_KEY,
        *MEASURE_KEY,
        result,
        F.coalesce("exam", "de_exame").alias("exam"),
        F.coalesce("analyte", "de_analito").alias("analyte"),
        F.when(F.isnull("factor"), F.col("cd_unidade"))
        .otherwise(F.col("unit"))
        .alias("unit"),
        F.when(is_number, F.regexp_substr(result, F.lit(r"\A[<>]=?"))).alias(
            "comparator"
        ),
        (F.col("number") * F.coalesce("factor", F.lit(1.0))).alias("result_value"),
        F.when(~is_number, F.coalesce("wording", result)).alias("result_text"),
        "meaning",
    )


def _add_weighted_vote(
    usage_df: DataFrame,
    candidate: Column,
    group_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``candidate`` value that wins a weighted vote in each group.

    Each hospital has one vote per group, split in proportion to its ``exam_rows``. This prevents
    one large hospital's convention, or an occasional typo seen at every hospital, from winning.
    """
    group_cols = [f"_group_{index}" for index in range(len(group_by))]
    keyed_df = usage_df.select("*", *group_by).toDF(*usage_df.columns, *group_cols)
    hospital_totals_df = keyed_df.groupBy(*group_cols, HOSPITAL_COLUMN).agg(
        F.sum("exam_rows").alias("_rows")
    )
    winners_df = (
        null_safe_lookup(keyed_df, hospital_totals_df, [*group_cols, HOSPITAL_COLUMN])
        .groupBy(*group_cols, candidate.alias(output_col))
        .agg(
            F.sum((F.col("exam_rows") / F.col("_rows")).cast("decimal(18,9)")).alias(
                "votes"
            )
        )
        .groupBy(*group_cols)
        .agg(weighted_mode(F.col(output_col), F.col("votes")).alias(output_col))
    )
    return null_safe_lookup(keyed_df, winners_df, group_cols).drop(*group_cols)


def _pooled_log_magnitude() -> Column:
    """Return the weighted mean of a unit's log10 medians, or null below ``MIN_VALUES`` values."""
    value_count = F.sum("values")
    return F.when(
        value_count >= MIN_VALUES, F.sum(F.col("level") * F.col("values")) / value_count
    )


def _conversion_factor() -> Column:
    """Return the factor that converts ``own_unit`` to ``unit``, or null if it is unknown."""
    exponent = conversion_exponent(F.col("own_unit"), F.col("unit"))
    log_error = F.abs(F.col("unit_level") - F.col("own_level") - exponent)
    return F.when(F.col("own_unit").eqNullSafe(F.col("unit")), 1.0).when(
        F.coalesce(log_error, F.lit(0.0)) <= SCALE_TOLERANCE, F.pow(10.0, exponent)
    )


def _classify_result(folded: Column) -> Column:
    return F.coalesce(
        *(
            F.when(matches_fully(folded, pattern), category)
            for category, pattern in RESULT_CATEGORY_PATTERNS.items()
        )
    )
