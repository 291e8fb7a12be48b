"""Streaming upsert jobs for the latest patient records, the hospital mart and patient history.

Each micro-batch reads and rewrites only the buckets that contain its patients.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.gold import totals
from wardlake.lake import Lake
from wardlake.operators import scd2
from wardlake.operators.rows import first_per_group, latest
from wardlake.schema import PATIENT_KEY, PATIENTS, RECORD_SCHEMA, VERSION_SCHEMA
from wardlake.silver.cleaning import valid_records
from wardlake.silver.keys import with_hash_keys
from wardlake.sources.scratch import cached
from wardlake.sources.table import SourceProgress
from wardlake.streaming.feeds import CHANGE_SCHEMA, StreamJob
from wardlake.streaming.messages import parse_messages


class CurrentPatientsJob(StreamJob):
    """Upserts each patient's latest admission into `lake.live_patients`, in any arrival order.

    The table uses hash keys, which avoids coordinating a sequence across batches.
    """

    def __init__(self, lake: Lake):
        self._patients = lake.live_patients
        self._patients.create_if_missing(f"{PATIENT_KEY} string, {RECORD_SCHEMA}")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_hash_keys(valid_records(parse_messages(stream_df)))

    def apply(self, batch_df: DataFrame, progress: SourceProgress) -> None:
        if not self._patients.has_reached(progress):
            affected = self._patients.touched_by(batch_df)
            affected.replace_with(_latest(affected.rows(), batch_df), progress)


class HospitalMartJob(CurrentPatientsJob):
    """Upserts patients and applies the per-hospital deltas to `lake.live_hospital_analytics`.

    Run this instead of `CurrentPatientsJob`, not alongside it. The mart is committed before the
    patient table. If the job fails between the two commits, the retried batch skips the mart and
    updates only the patient table.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._mart = lake.live_hospital_analytics
        if not self._mart.exists():
            totals_df = totals.aggregate_totals(self._patients.read(), "hospital")
            self._mart.overwrite(totals.with_metrics(totals_df))

    def apply(self, batch_df: DataFrame, progress: SourceProgress) -> None:
        if self._patients.has_reached(progress):
            return
        affected = self._patients.touched_by(batch_df)
        with cached(affected.rows()) as existing_df:
            updated_df = _latest(existing_df, batch_df)
            if not self._mart.has_reached(progress):
                deltas_df = totals.compute_deltas(
                    "hospital", joining=updated_df, leaving=existing_df
                )
                totals_df = totals.apply_deltas(
                    self._mart.read(), "hospital", deltas_df
                )
                self._mart.overwrite(totals.with_metrics(totals_df), progress)
            affected.replace_with(updated_df, progress)


class HistoryJob(StreamJob):
    """Maintains the SCD Type 2 table `lake.live_patient_scd` from changes arriving in any order.

    Each row stores its source `change_id`, so a superseded change arriving in a later batch cannot
    overwrite a newer one. A new table is seeded from `history`, falling back to `lake.patient_scd`
    if that exists.
    """

    feed_schema = CHANGE_SCHEMA

    def __init__(self, lake: Lake, history: DataFrame | None = None):
        self._versions = lake.live_patient_scd
        if history is None and lake.patient_scd.exists():
            history = lake.patient_scd.read()
        if history is not None and not self._versions.exists():
            null_change_id = F.lit(None).cast("bigint").alias(scd2.CHANGE_ID)
            self._versions.overwrite(history.select(*PATIENTS.columns, null_change_id))
        self._versions.create_if_missing(f"{VERSION_SCHEMA}, {scd2.CHANGE_ID} bigint")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return scd2.usable_changes(stream_df, PATIENTS)

    def apply(self, batch_df: DataFrame, progress: SourceProgress) -> None:
        if not self._versions.has_reached(progress):
            affected = self._versions.touched_by(batch_df)
            affected.replace_with(
                scd2.rebuild_timelines(affected.rows(), batch_df, PATIENTS), progress
            )


def _latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return first_per_group(
        existing_df.unionByName(incoming_df), [PATIENT_KEY], latest("admission_date")
    )
