"""Full and incremental loads. Both resume where they stopped when given the same run log."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.bronze.jobs import ingest_exports
from wardlake.gold.jobs import write_marts, validate_marts
from wardlake.gold.marts import MART_NAMES
from wardlake.history import jobs as history
from wardlake.history.lookups import FIRST_KEY
from wardlake.lake import Lake
from wardlake.operators.joins import apply_bloom_filter
from wardlake.operators.scd2 import CURRENT
from wardlake.plans.run_log import RunLog
from wardlake.schema import NORMALIZED_NAME, PATIENT_KEY, ValidationError
from wardlake.silver import jobs as silver
from wardlake.silver.cleaning import with_normalized_name
from wardlake.silver.keys import with_keys
from wardlake.sources.csv_files import ESCAPE
from wardlake.sources.scratch import materialize, release

log = logging.getLogger(__name__)

# Stages tracked in the run log. Each mart is also a separate stage.
INGEST = "ingest"
CLEAN = "clean"
ACCUMULATE = "accumulate"
LOAD = "load"
REGISTER = "register"
MERGE = "merge"
STAGES = (INGEST, CLEAN, ACCUMULATE, LOAD, REGISTER, MERGE, *MART_NAMES)


@dataclass(frozen=True)
class LoadOptions:
    """Options for reading and cleaning exports. See `ingest_exports` and `silver.clean`."""

    escape: str = ESCAPE
    strict: bool = False
    enforce_dates: bool = False


def full_load(
    lake: Lake,
    landing_dir: str,
    changes: DataFrame | None = None,
    run_log: RunLog | None = None,
    options: LoadOptions = LoadOptions(),
) -> dict[str, int]:
    """Rebuild every layer from the CSV files under `landing_dir` and return row counts per mart.

    Patient keys are regenerated. Use `incremental_load` once downstream systems depend on them.
    """
    run_log = run_log or RunLog(lake)
    rebuild_silver(
        lake,
        load_bronze(lake, landing_dir, run_log, options),
        changes,
        run_log,
        options,
    )
    return publish_gold(lake, run_log)


def incremental_load(
    lake: Lake,
    bronze_df: DataFrame,
    run_log: RunLog | None = None,
    options: LoadOptions = LoadOptions(),
) -> dict[str, int]:
    """Merge a new export into the patient table, refresh gold, and return row counts per mart.

    New clean admissions are appended to those from earlier loads. Existing keys are preserved, and
    reloading the same export is idempotent.
    """
    lake.require_one_numbering()
    run_log = run_log or RunLog(lake)
    staging_table = lake.export_admissions
    run_log.stage(
        CLEAN,
        silver.clean,
        lake,
        bronze_df,
        options.strict,
        options.enforce_dates,
        staging_table,
    )
    run_log.stage(ACCUMULATE, silver.accumulate, lake, staging_table.read())
    run_log.stage(REGISTER, silver.register_patients, lake, staging_table.read())
    run_log.stage(MERGE, history.merge_export, lake, staging_table.read())
    return publish_gold(lake, run_log)


def load_bronze(
    lake: Lake, landing_dir: str, run_log: RunLog, options: LoadOptions
) -> DataFrame:
    """Ingest the CSV files under `landing_dir` into the bronze table and return its rows."""
    run_log.stage(INGEST, ingest_exports, lake, landing_dir, options.escape)
    return lake.bronze_admissions.read()


def rebuild_silver(
    lake: Lake,
    bronze_df: DataFrame,
    changes: DataFrame | None = None,
    run_log: RunLog | None = None,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Clean `bronze_df`, write the initial patient table, and merge in `changes` if provided.

    The change feed's keys come from an earlier key generation, so changes are matched by name.
    """
    run_log = run_log or RunLog(lake)
    run_log.stage(
        CLEAN, silver.clean, lake, bronze_df, options.strict, options.enforce_dates
    )
    run_log.stage(LOAD, history.load_latest, lake, lake.silver_admissions.read())
    if changes is not None:
        run_log.stage(MERGE, _merge_by_name, lake, changes)


def publish_gold(lake: Lake, run_log: RunLog) -> dict[str, int]:
    """Publish this run's pending marts concurrently, then validate all marts."""
    pending_marts = set(MART_NAMES) - run_log.finished()
    write_marts(
        lake, lake.patient_scd.current(), pending_marts, on_stored=run_log.record
    )
    return validate_marts(lake, lake.patient_scd.read())


def _merge_by_name(lake: Lake, changes: DataFrame) -> None:
    names_df = with_normalized_name(changes).select(NORMALIZED_NAME)
    keyed_df = materialize(
        with_keys(changes, apply_bloom_filter(lake.patient_registry.read(), names_df))
    )
    history.merge_changes(lake, keyed_df)
    release(keyed_df)
    _verify_single_current_version(lake, FIRST_KEY)


def _verify_single_current_version(lake: Lake, key: str) -> None:
    """Spot-check that `key`, if present, has exactly one current version after the merge."""
    versions_df = lake.patient_scd.read().where(F.col(PATIENT_KEY) == key)
    version_count, current_count = versions_df.agg(
        F.count("*"), F.count_if(CURRENT)
    ).first()
    log.info(
        "%s has %d versions, %d of them current", key, version_count, current_count
    )
    if version_count and current_count != 1:
        raise ValidationError(
            f"{key} has {current_count} current versions after the merge"
        )
