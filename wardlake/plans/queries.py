"""Named queries that run multiple pipeline layers against a data folder."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from wardlake.gold.marts import HOSPITAL_RANKING, MART_NAMES
from wardlake.history.inputs import patient_changes, patient_history
from wardlake.history.jobs import import_history
from wardlake.lake import Lake
from wardlake.operators.rows import count_rows
from wardlake.plans import runs
from wardlake.plans.accumulation import list_landed_exports, load_new_exports
from wardlake.plans.run_log import RunLog, RunStopped
from wardlake.silver.inputs import raw_admissions
from wardlake.sources.csv_files import unpack_lines
from wardlake.sources.inputs import read_input


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process landed exports through bronze, silver and gold and return the hospital ranking."""
    lake = Lake.temporary(spark)
    landing_dir = str(lake.root / "landing")
    unpack_lines(read_input(spark, data_dir, "export_lines"), landing_dir)
    runs.full_load(lake, landing_dir)
    return HOSPITAL_RANKING.in_order(lake.mart(HOSPITAL_RANKING.name).read())


def silver_load_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient table from raw admissions, merge the change feed, and return the table."""
    lake = Lake.temporary(spark)
    runs.rebuild_silver(
        lake, raw_admissions(spark, data_dir), patient_changes(spark, data_dir)
    )
    return lake.patient_scd.read()


def silver_accumulate_loads(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Load the exports into silver over several incremental runs and return the export ledger."""
    lake = Lake.temporary(spark)
    landing_dir = lake.root / "landing"
    unpack_lines(read_input(spark, data_dir, "export_lines"), str(landing_dir))
    exports_per_run = len(list_landed_exports(landing_dir)) // loads + 1
    for _ in range(loads):
        load_new_exports(lake, str(landing_dir), most_exports=exports_per_run)
    return lake.export_ledger.read()


def medallion_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw admissions into the existing patient table, refresh gold, and return the table."""
    lake = Lake.temporary(spark)
    import_history(
        lake,
        patient_history(spark, data_dir),
        read_input(spark, data_dir, "patient_registry"),
    )
    runs.incremental_load(lake, raw_admissions(spark, data_dir))
    return lake.patient_scd.read()


def medallion_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a silver-to-gold run after the merge, resume it, and return row counts per table."""
    lake = Lake.temporary(spark)
    bronze_df = raw_admissions(spark, data_dir)
    changes_df = patient_changes(spark, data_dir)

    def run_silver_to_gold(run_log: RunLog) -> None:
        runs.rebuild_silver(lake, bronze_df, changes_df, run_log)
        runs.publish_gold(lake, run_log)

    first_attempt = RunLog(lake, stop_after=runs.MERGE)
    with suppress(RunStopped):
        run_silver_to_gold(first_attempt)
    run_silver_to_gold(RunLog(lake, first_attempt.run_id))

    tables = {
        "silver_admissions": lake.silver_admissions,
        "patient_scd": lake.patient_scd,
    }
    tables |= {name: lake.mart(name) for name in MART_NAMES}
    counts_df = count_rows({name: table.read() for name, table in tables.items()})
    return counts_df.selectExpr("name AS table_name", "rows AS records")
