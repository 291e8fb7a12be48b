"""Named queries on patient identity over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.identity import spellings
from wardlake.lake import Lake
from wardlake.silver.inputs import clean_admissions
from wardlake.sources.inputs import read_input
from wardlake.sources.scratch import materialize


def patient_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name pairs at edit distance 1, which a name-based key treats as two patients."""
    return spellings.near_matches(_names_and_traits(spark, data_dir))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants by transitive near matches, with one canonical name per cluster."""
    return spellings.spelling_clusters(_names_and_traits(spark, data_dir))


def _names_and_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_admissions(spark, data_dir, "name", *spellings.MUST_AGREE)
