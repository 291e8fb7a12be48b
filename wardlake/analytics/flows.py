"""Graph analysis of patient transitions between hospitals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.page_rank import page_rank
from wardlake.operators.rows import first_per_group
from wardlake.schema import NORMALIZED_NAME, PATIENTS
from wardlake.silver.cleaning import with_normalized_name
from wardlake.sources.scratch import materialize


def count_hospital_transitions(records_df: DataFrame) -> DataFrame:
    """Count patient transitions from a `source` hospital to a different `target` as `weight`.

    A transition links consecutive admissions, after deduplicating to one per patient and date.
    """
    normalized_df = with_normalized_name(
        records_df.select(*PATIENTS.up_to("hospital").attributes)
    )
    visits_df = first_per_group(normalized_df, [NORMALIZED_NAME, "admission_date"])
    previous_hospital = F.lag("hospital").over(
        Window.partitionBy(NORMALIZED_NAME).orderBy("admission_date")
    )
    return (
        visits_df.select(
            previous_hospital.alias("source"), F.col("hospital").alias("target")
        )
        .where("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def compute_hospital_page_rank(records_df: DataFrame) -> DataFrame:
    """Compute each hospital's PageRank and inbound/outbound transitions, ignoring duplicate records."""
    edges_df = materialize(count_hospital_transitions(records_df))
    nodes_df = (
        edges_df.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, ins, outs)"
        )
        .union(records_df.selectExpr("hospital", "0L", "0L"))
        .groupBy("node")
        .agg(F.sum("ins").alias("moves_in"), F.sum("outs").alias("moves_out"))
    )
    return page_rank(nodes_df, edges_df).withColumnRenamed("node", "hospital")
