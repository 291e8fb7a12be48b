"""CLI command handlers. Each function's docstring is used as its help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from wardlake.bronze.exports import audit_files
from wardlake.catalog import QUERIES
from wardlake.gold.jobs import publish_marts
from wardlake.gold.refresh import merge_and_refresh
from wardlake.gold.star import publish_star
from wardlake.history import jobs as history
from wardlake.history.changes import normalize_change_feed
from wardlake.history.lookups import billing_history
from wardlake.history.registry import rebuild_registry
from wardlake.identity.linkage import link_records
from wardlake.lake import Lake
from wardlake.models import jobs as models
from wardlake.models.tasks import TASKS
from wardlake.operators import scd2
from wardlake.plans import runs
from wardlake.plans.accumulation import load_new_exports
from wardlake.plans.run_log import RunLog
from wardlake.schema import PATIENTS
from wardlake.silver import jobs as silver
from wardlake.sources.csv_files import read_lines, unpack_lines
from wardlake.streaming import feeds
from wardlake.streaming.health import FeedHealthJob
from wardlake.streaming.landing import BronzeJob, SilverJob
from wardlake.streaming.patients import CurrentPatientsJob, HistoryJob, HospitalMartJob
from wardlake.streaming.scoring import ScoringJob

MERGE_STRATEGIES = {
    "safe": history.merge_changes,
    "safe-and-refresh": merge_and_refresh,
    "backfill": history.backfill_changes,
    "unguarded": history.merge_changes_unguarded,
}
STREAM_JOBS = {
    "bronze": BronzeJob,
    "silver": SilverJob,
    "patients": CurrentPatientsJob,
    "hospitals": HospitalMartJob,
    "health": FeedHealthJob,
    "history": HistoryJob,
    "predictions": ScoringJob,
}


def unpack(spark: SparkSession, args: Namespace) -> None:
    """Restore archived exports to a new folder of CSV files for reloading."""
    unpack_lines(spark.read.load(args.archive, args.format), args.exports)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit landed CSV files without loading them, listing rejected files first."""
    _write_or_show(
        audit_files(read_lines(spark, args.exports)).orderBy("accepted", "file_id"),
        args,
    )


def full_load(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bronze, silver and gold from CSV files, regenerating all patient keys."""
    lake = Lake(spark, args.lake)
    changes = spark.read.load(args.changes, args.format) if args.changes else None
    run_log = RunLog(lake, args.run_id, args.stop_after)
    runs.full_load(lake, args.exports, changes, run_log, _load_options(args))


def incremental_load(spark: SparkSession, args: Namespace) -> None:
    """Merge new CSV files into the patient table, preserving existing keys, and republish."""
    lake = Lake(spark, args.lake)
    run_log = RunLog(lake, args.run_id, args.stop_after)
    options = _load_options(args)
    runs.incremental_load(
        lake, runs.load_bronze(lake, args.exports, run_log, options), run_log, options
    )


def accumulate(spark: SparkSession, args: Namespace) -> None:
    """Load new exports from the `file_id=NUMBER` partition folders into the clean admissions."""
    load_new_exports(Lake(spark, args.lake), args.exports, args.escape)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the bronze rows rejected during cleaning, each with its rejection reason."""
    lake = Lake(spark, args.lake)
    silver.quarantine(lake, lake.bronze_admissions.read())


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a change feed into the patient table."""
    MERGE_STRATEGIES[args.mode](
        Lake(spark, args.lake), spark.read.load(args.changes, args.format)
    )


def dry_run(spark: SparkSession, args: Namespace) -> None:
    """Preview the action the safe merge would take for each record in a change feed."""
    patient_scd = Lake(spark, args.lake).patient_scd.read()
    changes = normalize_change_feed(spark.read.load(args.changes, args.format))
    _write_or_show(scd2.explain_changes(patient_scd, changes, PATIENTS), args)


def check(spark: SparkSession, args: Namespace) -> None:
    """List the patients whose history violates the SCD Type 2 integrity rules."""
    _write_or_show(
        scd2.integrity_faults(Lake(spark, args.lake).patient_scd.read(), PATIENTS), args
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the patient table so that each patient has a consistent SCD Type 2 history."""
    history.repair(Lake(spark, args.lake))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish and validate the seven marts from the patient table."""
    publish_marts(Lake(spark, args.lake))


def star(spark: SparkSession, args: Namespace) -> None:
    """Publish and validate the clean admissions as a fact table with six dimensions."""
    lake = Lake(spark, args.lake)
    publish_star(lake, lake.silver_admissions.read())


def link(spark: SparkSession, args: Namespace) -> None:
    """Assign stable person keys to clean admissions, resolving shared names and spelling variants."""
    lake = Lake(spark, args.lake)
    _write_or_show(
        link_records(lake, lake.silver_admissions.read(), lake.patient_registry.read()),
        args,
    )


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Import an SCD Type 2 patient table from another system, preserving its keys."""
    external_scd = spark.read.load(args.history, args.format)
    registry = (
        spark.read.load(args.registry, args.format)
        if args.registry
        else rebuild_registry(external_scd)
    )
    history.import_history(Lake(spark, args.lake), external_scd, registry)


def compare(spark: SparkSession, args: Namespace) -> None:
    """List the patients that differ between the lake (left) and another SCD Type 2 table (right)."""
    patient_scd = Lake(spark, args.lake).patient_scd.read()
    _write_or_show(
        scd2.differences(
            patient_scd, spark.read.load(args.history, args.format), PATIENTS
        ),
        args,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream Parquet files from a folder: change records for `history`, messages for other jobs."""
    lake = Lake(spark, args.lake)
    job = STREAM_JOBS[args.job](lake)
    input_stream = feeds.read_feed(
        spark, args.feed, job.feed_schema, args.files_per_batch
    )
    checkpoint = str(lake.root / "checkpoints" / args.job)
    feeds.start(job, input_stream, checkpoint, args.every).awaitTermination()


def replay(spark: SparkSession, args: Namespace) -> None:
    """Backfill a streaming job's tables from an archived feed before it consumes the live feed."""
    job = STREAM_JOBS[args.job](Lake(spark, args.lake))
    feeds.replay_feed(job, spark.read.load(args.archive, args.format), args.batches)


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Train a candidate for each model on the silver table and promote those that perform better."""
    lake = Lake(spark, args.lake)
    for task in TASKS:
        examples = task.examples(lake.silver_admissions.read())
        models.retrain_and_promote(models.ModelStore(lake, task), examples, args.today)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score recent silver admissions with the deployed models and store the predictions."""
    lake = Lake(spark, args.lake)
    for task in TASKS:
        store = models.ModelStore(lake, task)
        examples = task.examples(lake.silver_admissions.read())
        models.score(
            store, store.deployed(), examples.where(examples.scored_on >= args.since)
        )


def tables(spark: SparkSession, args: Namespace) -> None:
    """List the stored tables with their version, row count and schema."""
    for name, table in Lake(spark, args.lake).tables().items():
        df = table.read()
        print(f"{name}: version {table.version()}, {df.count()} rows")
        print(
            "  " + ", ".join(f"{column} {sql_type}" for column, sql_type in df.dtypes)
        )


def patient(spark: SparkSession, args: Namespace) -> None:
    """Show the stored versions of one patient."""
    _write_or_show(
        billing_history(Lake(spark, args.lake).patient_scd.read(), args.key), args
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the stored tables, using the names listed by `tables`."""
    Lake(spark, args.lake).create_views()
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries."""
    for name, function in QUERIES.items():
        print(f"{name}: {function.__doc__}")


def _load_options(args: Namespace) -> runs.LoadOptions:
    return runs.LoadOptions(args.escape, args.strict, args.enforce_dates)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.save(args.output, args.format, header=True)
    else:
        result.show(args.rows, truncate=False)
