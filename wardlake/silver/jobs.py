"""Jobs that write clean admissions, rejected records and the patient key registry."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.hashing import fingerprint
from wardlake.lake import Lake, new_key_generation
from wardlake.operators.rows import deduplicate_with_counts, count_by_label
from wardlake.schema import RECORD_COLUMNS, RECORD_SCHEMA, REGISTRY_SCHEMA
from wardlake.session import run_concurrently
from wardlake.silver import cleaning, keys, quality
from wardlake.sources.scratch import compute_metrics, observe_metrics
from wardlake.sources.table import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Data quality metrics collected during cleaning. See `quality` for their definitions."""

    stages: dict[str, int]
    nulls: dict[str, int]
    ranges: dict[str, float | None]
    invalid_dates: int
    negative_billing: int
    stored: int


def clean(
    lake: Lake,
    bronze: DataFrame,
    strict: bool = False,
    enforce_dates: bool = False,
    into: VersionedTable | None = None,
) -> CleaningReport:
    """Overwrite the silver table, or `into` if provided, with the clean admissions.

    Negatively billed records are written to a separate table. `strict` fails on unparseable values
    instead of dropping their records. `enforce_dates` also drops records with a discharge before
    admission, which are otherwise only counted.
    """
    should_keep = (
        F.col("is_valid") & cleaning.has_valid_stay_dates()
        if enforce_dates
        else F.col("is_valid")
    )
    observed_df, get_metrics = observe_metrics(
        cleaning.with_validity_flags(
            deduplicate_with_counts(cleaning.conform(bronze, strict))
        ),
        stored=F.count_if(should_keep),
        stages=F.struct(*quality.stage_metrics()),
        nulls=F.struct(*quality.null_metrics()),
        ranges=F.struct(*quality.range_metrics()),
        invalid_dates=quality.invalid_dates_metric(),
    )
    target_table = into or lake.silver_admissions
    _, negative_billing_count = run_concurrently(
        lake.spark,
        lambda: target_table.overwrite(
            observed_df.where(should_keep).select(*RECORD_COLUMNS)
        ),
        lambda: lake.negative_billing.overwrite(
            cleaning.negative_billing(bronze)
        ).count(),
    )
    metrics = get_metrics()
    report = CleaningReport(
        stages=metrics["stages"].asDict(),
        nulls=metrics["nulls"].asDict(),
        ranges=metrics["ranges"].asDict(),
        invalid_dates=metrics["invalid_dates"],
        negative_billing=negative_billing_count,
        stored=metrics["stored"],
    )
    log.info("%s", report)
    return report


def quarantine(lake: Lake, bronze: DataFrame) -> dict[str, int]:
    """Overwrite the quarantine table with the rejected rows and return counts by reason."""
    rejected_df = lake.quarantine.overwrite(cleaning.rejected_records(bronze))
    counts = compute_metrics(
        rejected_df, **count_by_label("reason", cleaning.REJECTION_REASONS)
    )
    log.info("quarantined records by reason: %s", counts)
    return counts


def accumulate(lake: Lake, records: DataFrame) -> int:
    """Append the clean, deduplicated `records` not yet in silver and return the number added."""
    added_count = lake.silver_admissions.append(find_new_records(lake, records)).count()
    log.info("added %d new clean admissions", added_count)
    return added_count


def find_new_records(lake: Lake, records: DataFrame) -> DataFrame:
    """Return the rows of the materialized DataFrame `records` that are not in the silver table.

    Only silver rows in the same admission date range are read, and they are shuffled as row hashes.
    """
    lake.silver_admissions.create_if_missing(RECORD_SCHEMA)
    admission_date = F.col("admission_date")
    row_hash = fingerprint(RECORD_COLUMNS).alias("_record")
    date_range = compute_metrics(
        records, first=F.min(admission_date), last=F.max(admission_date)
    )
    existing_df = lake.silver_admissions.read().where(
        admission_date.between(date_range["first"], date_range["last"])
    )
    new_df = records.select("*", row_hash).join(
        existing_df.select(row_hash), "_record", "left_anti"
    )
    return new_df.drop("_record")


def renumber_patients(lake: Lake, records: DataFrame) -> int:
    """Overwrite the registry with new keys for the patients in `records` and return their count.

    A patient table that still uses the old keys rejects merges until it is reloaded.
    """
    registry_df = keys.assign_sequence_keys(keys.distinct_names(records))
    patient_count = lake.patient_registry.overwrite(
        registry_df, new_key_generation()
    ).count()
    log.info("numbered %d distinct patient keys", patient_count)
    return patient_count


def register_patients(lake: Lake, records: DataFrame) -> DataFrame:
    """Register and return keys for the new names in `records`. Existing keys never change."""
    lake.require_one_numbering()
    registry = lake.patient_registry
    registry.create_if_missing(REGISTRY_SCHEMA)
    new_keys_df = registry.append(keys.assign_new_keys(registry.read(), records))
    log.info("issued %d new patient keys", new_keys_df.count())
    return new_keys_df
