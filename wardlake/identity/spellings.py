"""Fuzzy matching of names in cleaned admissions at edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.components import connected_components
from wardlake.operators.joins import skew_join
from wardlake.operators.rows import descending_key
from wardlake.operators.similarity import one_edit_pairs
from wardlake.schema import NORMALIZED_NAME
from wardlake.silver.cleaning import with_normalized_name
from wardlake.sources.scratch import materialize

MUST_AGREE = ("gender", "blood_type")


def near_matches(admissions: DataFrame) -> DataFrame:
    """Return all name pairs at edit distance 1 with records that match on gender and blood type."""
    counts, pairs = _counts_and_pairs(admissions)
    return (
        pairs.toDF("name_a", "name_b")
        .join(counts.toDF("name_a", "records_a"), "name_a")
        .join(counts.toDF("name_b", "records_b"), "name_b")
        .select("name_a", "name_b", "records_a", "records_b")
    )


def spelling_clusters(admissions: DataFrame) -> DataFrame:
    """Assign each name to a cluster: its connected component in the graph of near matches.

    The canonical name (`leading_name`) has the most records. Ties are broken by code point order.
    """
    counts, pairs = _counts_and_pairs(admissions)
    components = connected_components(pairs.toDF("source", "target"))
    names = materialize(
        counts.join(
            components.toDF(NORMALIZED_NAME, "cluster"), NORMALIZED_NAME, "left"
        )
    )
    matched = names.where("cluster IS NOT NULL")
    most_records_first = F.struct(descending_key("records"), NORMALIZED_NAME)
    clusters = matched.groupBy("cluster").agg(
        F.min_by(NORMALIZED_NAME, most_records_first).alias("leading_name"),
        F.count("*").alias("cluster_names"),
        F.sum("records").alias("cluster_records"),
    )
    singletons = names.where("cluster IS NULL").selectExpr(
        NORMALIZED_NAME,
        f"{NORMALIZED_NAME} AS leading_name",
        "1L AS cluster_names",
        "records AS cluster_records",
    )
    return (
        skew_join(matched, clusters, ["cluster"])
        .drop("cluster", "records")
        .unionByName(singletons)
    )


def _counts_and_pairs(admissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the record count per name and the distinct pairs of matching names."""
    name_attributes = materialize(
        with_normalized_name(admissions).groupBy(NORMALIZED_NAME, *MUST_AGREE).count()
    )
    counts = name_attributes.groupBy(NORMALIZED_NAME).agg(
        F.sum("count").alias("records")
    )
    pairs = one_edit_pairs(name_attributes, NORMALIZED_NAME, MUST_AGREE)
    return counts, pairs.select("text_a", "text_b").distinct()
