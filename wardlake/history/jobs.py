"""Jobs that write the patient table. Each updates it in a single atomic commit.

A merge reads and rewrites only the buckets that contain its keys.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.names import sequence_key
from wardlake.history.changes import (
    PATIENTS_BY_NAME,
    normalize_change_feed,
    latest_by_name,
    materialize_merge_actions,
)
from wardlake.lake import Lake, new_key_generation
from wardlake.operators import scd2
from wardlake.operators.compact import apply_with_packed_strings
from wardlake.operators.joins import (
    apply_bloom_filter,
    skew_join,
    apply_per_key,
    split_hot_keys,
)
from wardlake.operators.ranking import with_row_number
from wardlake.operators.rows import count_by_label, first_per_group
from wardlake.operators.scd2 import ACTION, CHANGE_ID, Action
from wardlake.schema import NORMALIZED_NAME, PATIENT_KEY, PATIENTS, VERSION_SCHEMA
from wardlake.session import run_concurrently
from wardlake.silver.cleaning import with_normalized_name
from wardlake.silver.keys import distinct_names, assign_sequence_keys
from wardlake.sources.scratch import compute_metrics

log = logging.getLogger(__name__)

_COUNTED_ACTIONS = (*Action.REJECTED, Action.UNCHANGED, *Action.APPLIED)


@dataclass(frozen=True)
class MergeResult:
    """The outcome of a merge: change counts per action and the new current rows.

    `current_before` holds the pre-merge current rows of the rewritten buckets.
    """

    actions: dict[str, int]
    current_before: DataFrame
    opened: DataFrame

    def closed(self) -> DataFrame:
        """Return the rows that the merge expired, with their pre-merge values."""
        opened_keys = self.opened.select(PATIENT_KEY)
        applied_count = sum(map(self.actions.get, Action.APPLIED))
        return skew_join(
            self.current_before,
            opened_keys,
            [PATIENT_KEY],
            "left_semi",
            at_most=applied_count,
        )


def import_history(lake: Lake, history: DataFrame, registry: DataFrame) -> None:
    """Overwrite the patient table and the key registry, e.g. with data from another system.

    Both are tagged with the same new key generation. If only one write succeeds, the generations
    differ, which blocks key assignment and merges until the import is rerun.
    """
    key_generation = new_key_generation()
    registry = registry.select(NORMALIZED_NAME, PATIENT_KEY)
    run_concurrently(
        lake.spark,
        lambda: lake.patient_scd.overwrite(
            history.select(*PATIENTS.columns), key_generation
        ),
        lambda: lake.patient_registry.overwrite(registry, key_generation),
    )


def load_latest(lake: Lake, records: DataFrame) -> int:
    """Reassign all patient keys and overwrite the table with each patient's latest valid record.

    `records` should be cheap to scan; duplicates do not affect the result. Deduplication and key
    assignment share one range shuffle on name, and hot keys are deduplicated beforehand. Returns
    the number of versions written.
    """
    normalized = with_normalized_name(records.select(*PATIENTS.attributes))
    regular_rows, hot_key_rows = split_hot_keys(normalized, [NORMALIZED_NAME])
    range_partitioned = apply_with_packed_strings(
        regular_rows.unionByName(
            latest_by_name(hot_key_rows).select(*normalized.columns)
        ),
        [NORMALIZED_NAME],
        lambda packed: packed.repartitionByRange(NORMALIZED_NAME),
    )
    latest = scd2.initial_versions(
        range_partitioned, PATIENTS_BY_NAME, "admission_date"
    )
    numbered = with_row_number(latest, [NORMALIZED_NAME], "number")
    versions = numbered.withColumn(PATIENT_KEY, sequence_key("number"))
    return _load_versions(lake, versions, registry=versions)


def load_full_history(lake: Lake, records: DataFrame) -> int:
    """Like `load_latest`, but write one version per patient and admission date."""
    registry = assign_sequence_keys(distinct_names(records))

    def build_keyed_versions(normalized: DataFrame) -> DataFrame:
        return scd2.full_history(normalized, PATIENTS_BY_NAME, "admission_date").join(
            registry, NORMALIZED_NAME
        )

    versions = apply_per_key(
        with_normalized_name(records), NORMALIZED_NAME, build_keyed_versions
    )
    return _load_versions(lake, versions, registry)


def merge_changes(lake: Lake, changes: DataFrame) -> MergeResult:
    """Merge a change feed with the same checks as `scd2.merge`. The table update is idempotent.

    Classified changes are first appended to the change ledger, then applied to the table from there.
    Use `read_rejected_changes` to list invalid and late-arriving changes with their reason.
    """
    lake.require_one_numbering()
    changes = normalize_change_feed(changes)
    table = lake.patient_scd
    affected = table.touched_by(changes)
    history = apply_bloom_filter(
        table.read(affected.partitions), changes.select(PATIENT_KEY)
    )
    valid_changes = scd2.decide_feed(history, changes, PATIENTS)
    invalid_changes = scd2.unusable_changes(changes, PATIENTS)
    classified = lake.change_ledger.append(valid_changes.unionByName(invalid_changes))
    return _apply_merge_actions(
        lake, classified, scd2.versions_to_add(classified, PATIENTS)
    )


def merge_export(lake: Lake, records: DataFrame) -> MergeResult:
    """Merge each registered patient's latest record if it is newer than the stored version.

    This yields one open version per key, so no version chaining is needed.
    """
    lake.require_one_numbering()
    lake.patient_scd.create_if_missing(VERSION_SCHEMA)
    classified = materialize_merge_actions(
        lake.patient_scd.read(), records, lake.patient_registry.read()
    )
    return _apply_merge_actions(
        lake, classified, scd2.applied_changes(classified).select(*PATIENTS.columns)
    )


def merge_changes_unguarded(lake: Lake, changes: DataFrame) -> None:
    """Merge a feed with `scd2.merge_unguarded`. Not idempotent: reruns corrupt the table further."""
    lake.require_one_numbering()
    valid_changes = scd2.usable_changes(normalize_change_feed(changes), PATIENTS)
    table = lake.patient_scd
    partitions = table.current_partitions_of(valid_changes)
    merged = scd2.merge_unguarded(table.read(partitions), valid_changes, PATIENTS)
    table.replace_partitions(partitions, merged)


def backfill_changes(lake: Lake, changes: DataFrame) -> None:
    """Merge a feed, inserting late-arriving changes by effective date. Invalid ones go to the ledger."""
    lake.require_one_numbering()
    changes = normalize_change_feed(changes)
    valid_changes = scd2.usable_changes(changes, PATIENTS)
    affected = lake.patient_scd.touched_by(valid_changes)
    run_concurrently(
        lake.spark,
        lambda: lake.change_ledger.append(scd2.unusable_changes(changes, PATIENTS)),
        lambda: affected.replace_with(
            scd2.rebuild_timelines(affected.rows(), valid_changes, PATIENTS)
        ),
    )


def repair(lake: Lake) -> None:
    """Rewrite the table with one consistent timeline per patient."""
    lake.patient_scd.overwrite(scd2.repair(lake.patient_scd.read(), PATIENTS))


def read_rejected_changes(lake: Lake) -> DataFrame:
    """Return rejected changes, deduplicated by change ID, with the reason in `action`.

    Changes accepted by any merge are excluded, even though a rerun classifies them as late.
    """
    is_rejected = F.col(ACTION).isin(*Action.REJECTED)
    return first_per_group(lake.change_ledger.read(), [CHANGE_ID], is_rejected).where(
        is_rejected
    )


def _load_versions(lake: Lake, versions: DataFrame, registry: DataFrame) -> int:
    import_history(lake, versions, registry)
    metrics = compute_metrics(
        lake.patient_scd.read(), versions=F.count("*"), keys=F.count_if(scd2.CURRENT)
    )
    log.info("loaded %(versions)d records for %(keys)d distinct keys", metrics)
    return metrics["versions"]


def _apply_merge_actions(
    lake: Lake, classified: DataFrame, new_versions: DataFrame
) -> MergeResult:
    """Apply materialized merge actions. Closed versions never change, so they are not read."""
    table = lake.patient_scd
    action_counts, partitions = run_concurrently(
        lake.spark,
        lambda: compute_metrics(classified, **count_by_label(ACTION, _COUNTED_ACTIONS)),
        lambda: table.current_partitions_of(scd2.applied_changes(classified)),
    )
    current = table.read(partitions)
    if partitions:
        merged = scd2.add_versions(
            current, new_versions, PATIENTS, at_most=sum(partitions.values())
        )
        table.replace_partitions(partitions, merged)
    log.info("merged changes: %s", action_counts)
    return MergeResult(action_counts, current, scd2.current_versions(new_versions))
