"""IQR-based detection of high billing outliers among comparable admissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import skew_join
from wardlake.operators.quantiles import exact_quantiles
from wardlake.operators.rows import distinct_rows

PEER_GROUP_COLUMNS = ("medical_condition", "admission_type")


def compute_upper_fences(
    admissions_df: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Compute `upper_fence` per peer group of cleaned admissions: Q3 + `iqr_multiplier` * (Q3 - Q1)."""
    quartiles_df = exact_quantiles(
        admissions_df, PEER_GROUP_COLUMNS, "billing_amount", {"q1": 0.25, "q3": 0.75}
    )
    upper_fence = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    return quartiles_df.select(*PEER_GROUP_COLUMNS, upper_fence.alias("upper_fence"))


def find_outliers(records_df: DataFrame, fences_df: DataFrame) -> DataFrame:
    """Return distinct records billed above their group's upper fence. Only outliers are shuffled."""
    outliers_df = skew_join(records_df, fences_df, PEER_GROUP_COLUMNS).where(
        "billing_amount > upper_fence"
    )
    return distinct_rows(outliers_df.select(*records_df.columns, "upper_fence"))
