"""Catalog of a deployment's tables and their storage locations."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

from wardlake.schema import PATIENT_KEY, ValidationError
from wardlake.sources.buckets import BucketedTable, HistoryTable
from wardlake.sources.location import Location
from wardlake.sources.scratch import create_scratch_folder
from wardlake.sources.table import SourceProgress, VersionedTable

_KEY_GENERATION = "numbering"

# Partition expressions. A redelivered message is an exact copy, so it lands in the same partition.
_RECEIVED_DAY_EXPR = "unix_seconds(received_at) div 86400"
_RECEIVED_WEEK_EXPR = f"{_RECEIVED_DAY_EXPR} div 7"
_ADMISSION_MONTH_EXPR = "date_format(admission_date, 'yyyy-MM')"


def new_key_generation() -> SourceProgress:
    """Create a generation ID for a registry with new keys and the patient table that uses them."""
    return SourceProgress(_KEY_GENERATION, uuid4().int)


class Lake:
    """The tables under one root directory. Jobs take a `Lake` and exchange data through it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        bronze = self.root / "bronze"
        silver = self.root / "silver"

        # Written by batch jobs.
        self.bronze_admissions = VersionedTable(bronze / "admissions")
        self.rejected_files = VersionedTable(bronze / "rejected_files")
        self.landed_admissions = VersionedTable(bronze / "landed_admissions")
        self.export_batch = VersionedTable(bronze / "export_batch")
        self.export_ledger = VersionedTable(silver / "export_ledger")
        self.silver_admissions = VersionedTable(silver / "admissions")
        self.export_admissions = VersionedTable(silver / "export_admissions")
        self.negative_billing = VersionedTable(silver / "negative_billing")
        self.quarantine = VersionedTable(silver / "quarantine")
        self.patient_registry = VersionedTable(silver / "patient_registry")
        self.patient_scd = HistoryTable(silver / "patient_scd", PATIENT_KEY)
        self.change_ledger = VersionedTable(silver / "change_ledger")
        self.person_keys = VersionedTable(silver / "person_keys")
        self.hospital_totals = self.mart("hospital_totals")
        self.patient_sketches = self.mart("patient_sketches")

        # Written by streaming jobs.
        self.messages = VersionedTable(bronze / "messages", _RECEIVED_DAY_EXPR)
        self.seen_messages = VersionedTable(
            bronze / "seen_messages", _RECEIVED_DAY_EXPR
        )
        self.rejected_messages = VersionedTable(
            silver / "rejected_messages", _RECEIVED_WEEK_EXPR
        )
        self.live_admissions = VersionedTable(
            silver / "live_admissions", _ADMISSION_MONTH_EXPR
        )
        self.live_patients = BucketedTable(silver / "live_patients", PATIENT_KEY)
        self.live_patient_scd = BucketedTable(silver / "live_patient_scd", PATIENT_KEY)
        self.live_hospital_analytics = self.mart("live_hospital_analytics")
        self.live_predictions = VersionedTable(
            self.root / "gold" / "live_predictions", _RECEIVED_DAY_EXPR
        )
        self.feed_health = self.mart("feed_health")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in shared scratch space that lasts until the application ends."""
        return cls(spark, str(create_scratch_folder(spark, "lake")))

    def mart(self, name: str) -> VersionedTable:
        """Return the gold table with the given name."""
        return VersionedTable(self.root / "gold" / name)

    def require_one_numbering(self) -> None:
        """Raise `ValidationError` unless the registry and patient table share a key generation."""
        if self.patient_registry.position(_KEY_GENERATION) != self.patient_scd.position(
            _KEY_GENERATION
        ):
            raise ValidationError(
                "the key registry and the patient table come from different numberings;"
                " finish or repeat the full load or adoption that stopped"
            )

    def tables(self) -> dict[str, VersionedTable]:
        """Return the tables that exist in storage, keyed by attribute or mart name."""
        tables_by_name = {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, VersionedTable)
        }
        tables_by_name |= {
            name: self.mart(name) for name in (self.root / "gold").names()
        }
        return {name: table for name, table in tables_by_name.items() if table.exists()}

    def create_views(self) -> None:
        """Register the latest version of each existing table as a Spark SQL temporary view."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
