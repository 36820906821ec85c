"""Entity resolution: link patient ids that share an identical blood count panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.text import is_present
from examlake.operators.components import connected_components
from examlake.operators.joins import merge_join
from examlake.reports.results import BLOOD_COUNT_EXAM
from examlake.schemas import HOSPITAL_COLUMN, PATIENT_KEY, VISIT_KEY
from examlake.sources.scratch import Workspace

PANEL_KEY = [HOSPITAL_COLUMN, "dt_coleta", "pairs", "digest_1", "digest_2"]


def fingerprint_panels(hot_exams: DataFrame, min_pairs: int) -> DataFrame:
    """Hash each patient's blood count per day into a 128-bit digest of analytes and results.

    The digest XORs the hashes of the distinct pairs, so it is order-independent, supports partial
    aggregation before the shuffle, and stays small even for placeholder ids with many pairs.
    """
    pair_cols = ["de_analito", "de_resultado"]
    digests = (
        F.bit_xor(F.xxhash64(F.lit(seed), *pair_cols)).alias(f"digest_{seed}")
        for seed in (1, 2)
    )
    return (
        hot_exams.filter(
            (F.col("de_exame") == BLOOD_COUNT_EXAM) & F.isnotnull("dt_coleta")
        )
        .filter(is_present(F.col("de_analito")))
        .select(*VISIT_KEY, *pair_cols)
        .distinct()
        .groupBy(*VISIT_KEY)
        .agg(F.count("*").alias("pairs"), *digests)
        .filter(F.col("pairs") >= min_pairs)
    )


def link_patient_ids(hot_exams: DataFrame, min_pairs: int = 8) -> DataFrame:
    """Return each linked id with its group's minimum id (``person_id``) and ``group_size``.

    Ids within a hospital are linked transitively by identical panels on the same day. Ids that
    share a panel are each linked to the minimum id, which avoids generating every pair.
    """
    with Workspace(hot_exams.sparkSession) as workspace:
        fingerprints_df = workspace.keep(fingerprint_panels(hot_exams, min_pairs))
        shared_panels_df = (
            fingerprints_df.groupBy(*PANEL_KEY)
            .agg(F.min("id_paciente").alias("least_id"), F.count("*").alias("ids"))
            .filter(F.col("ids") > 1)
        )
        edges_df = merge_join(fingerprints_df, shared_panels_df, PANEL_KEY).select(
            F.struct(*PATIENT_KEY).alias("one"),
            F.struct(HOSPITAL_COLUMN, F.col("least_id").alias("id_paciente")).alias(
                "other"
            ),
        )
        components_df = connected_components(edges_df)
    group_sizes_df = components_df.groupBy("root").agg(F.count("*").alias("group_size"))
    return merge_join(components_df, group_sizes_df, ["root"]).select(
        "node.*", F.col("root.id_paciente").alias("person_id"), "group_size"
    )
