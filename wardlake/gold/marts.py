"""Definitions of the seven marts, all built from the current rows of the patient table.

The marts count patients, not admissions: a patient admitted three times is counted once, under the
hospital and month of the latest admission. Null grouping keys form their own group.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.months import month_label
from wardlake.gold import totals
from wardlake.operators.ranking import dense_rank_by_count
from wardlake.schema import PATIENT_KEY, RECORD_COLUMNS
from wardlake.sources.scratch import materialize

PATIENT_SUMMARY = "patient_summary"

_BILLING_METRICS = ("total_billing", "average_billing")


def patient_summary(current: DataFrame) -> DataFrame:
    """Return each patient's current record without the `doctor` column."""
    return current.select(PATIENT_KEY, *RECORD_COLUMNS).drop("doctor")


def grouped_totals(current: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate current rows by `group_keys`, which may be record columns or `admission_month`."""
    with_month = current.withColumn("admission_month", month_label("admission_date"))
    return totals.aggregate_totals(with_month, *group_keys)


@dataclass(frozen=True)
class GroupedMart:
    """An aggregate mart with one row per `key`: a patient `count`, then the metrics in `figures`.

    If `rank` is set, a dense rank by patient count is added as the first column under that name.
    """

    name: str
    key: str
    figures: tuple[str, ...]
    count: str = "total_patients"
    rank: str | None = None
    largest_first: bool = True

    def of(self, current: DataFrame) -> DataFrame:
        """Build the sorted mart. Totals are materialized for ranking, which reads them twice."""
        group_totals = grouped_totals(current, self.key)
        return self.in_order(
            self.from_totals(materialize(group_totals) if self.rank else group_totals)
        )

    def from_totals(self, group_totals: DataFrame) -> DataFrame:
        """Build the mart from totals already aggregated by `key`."""
        columns = [self.key, F.col("total_patients").alias(self.count), *self.figures]
        if self.rank:
            group_totals = dense_rank_by_count(
                group_totals, "total_patients", self.rank
            )
            columns.insert(0, self.rank)
        return totals.with_metrics(group_totals).select(*columns)

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort the mart for display. Stored tables do not preserve row order."""
        count_order = [F.desc(self.count)] if self.largest_first else []
        return df.orderBy(*count_order, self.key)


HOSPITAL_ANALYTICS = GroupedMart(
    "hospital_analytics", "hospital", ("average_age", *_BILLING_METRICS)
)
HOSPITAL_RANKING = GroupedMart(
    "hospital_ranking",
    "hospital",
    (*_BILLING_METRICS, "average_age"),
    rank="hospital_rank",
)
CONDITION_ANALYTICS = GroupedMart(
    "condition_analytics", "medical_condition", ("average_age", *_BILLING_METRICS)
)
INSURANCE_ANALYTICS = GroupedMart(
    "insurance_analytics", "insurance_provider", _BILLING_METRICS
)
ADMISSION_TYPE = GroupedMart("admission_type", "admission_type", _BILLING_METRICS)
MONTHLY_ADMISSION = GroupedMart(
    "monthly_admission",
    "admission_month",
    _BILLING_METRICS,
    count="total_admissions",
    largest_first=False,
)

# Marts in a family share one scan. Their grouping keys have low combined cardinality.
MART_FAMILIES = (
    (HOSPITAL_ANALYTICS, HOSPITAL_RANKING),
    (CONDITION_ANALYTICS, INSURANCE_ANALYTICS, MONTHLY_ADMISSION, ADMISSION_TYPE),
)
GROUPED_MARTS = tuple(mart for family in MART_FAMILIES for mart in family)
MART_NAMES = (PATIENT_SUMMARY, *[mart.name for mart in GROUPED_MARTS])
