"""Builders for test rows. All people, hospitals and values in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.scd2 import CURRENT, END, OPEN_END, START
from wardlake.schema import FIELDS, HEADERS, RAW_COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RECORD_FIELDS = {field.name: _ARROW_TYPES[field.type] for field in FIELDS}
_VALIDITY_FIELDS = {START: pa.date32(), END: pa.date32(), CURRENT: pa.bool_()}
_VERSION_FIELDS = {"patient_key": pa.string(), **_RECORD_FIELDS, **_VALIDITY_FIELDS}

INPUT_SCHEMAS = {
    "admissions_raw": pa.schema(dict.fromkeys(RAW_COLUMNS, pa.string())),
    "export_lines": pa.schema(
        {"file_id": pa.int64(), "line_no": pa.int32(), "line": pa.string()}
    ),
    "admission_messages": pa.schema(
        {
            "message_id": pa.int64(),
            "sent_at": _TIMESTAMP_TYPE,
            "received_at": _TIMESTAMP_TYPE,
            "payload": pa.string(),
        }
    ),
    "patient_registry": pa.schema(
        {"normalized_name": pa.string(), "patient_key": pa.string()}
    ),
    "patient_history": pa.schema(_VERSION_FIELDS),
    "patient_changes": pa.schema(
        {"change_id": pa.int64(), "received_at": _TIMESTAMP_TYPE, **_VERSION_FIELDS}
    ),
}
HEADER_LINE = ",".join(HEADERS)
NOON = datetime(2025, 11, 3, 12, tzinfo=timezone.utc)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def record(
    name: str | None = "Ann Test", admitted: int = 1, nights: int = 2, **values
) -> dict:
    return {
        "name": name,
        "age": 40,
        "gender": "Female",
        "blood_type": "A+",
        "medical_condition": "Fracture",
        "admission_date": day(admitted),
        "doctor": "Doc Test",
        "hospital": "North",
        "insurance_provider": "Acme",
        "billing_amount": 100.0,
        "room_number": 7,
        "admission_type": "Planned",
        "discharge_date": day(admitted + nights),
        "medication": "Placebo",
        "test_results": "Clear",
    } | values


def to_raw_row(typed_row: dict) -> dict:
    return {field.raw_name: str(typed_row[field.name]) for field in FIELDS}


def raw(name: str | None = "Ann Test", admitted: int = 1, **values) -> dict:
    return to_raw_row(record(admitted=admitted)) | {"name": name} | values


def version(key: str | None, start: int, end: int | None = None, **values) -> dict:
    """Build an SCD2 history row, open-ended and current unless `end` is given."""
    validity = {
        START: day(start),
        END: OPEN_END if end is None else day(end),
        CURRENT: end is None,
    }
    return {"patient_key": key, **record(), **validity} | values


def make_change(change_id: int, key: str | None, start: int, **values) -> dict:
    received_at = NOON + timedelta(minutes=change_id)
    return {"change_id": change_id, "received_at": received_at} | version(
        key, start, **values
    )


def to_json_payload(raw_row: dict) -> str:
    return json.dumps({field.header: raw_row[field.raw_name] for field in FIELDS})


def make_message(message_id: int, body: dict | str | None, **values) -> dict:
    payload = to_json_payload(body) if isinstance(body, dict) else body
    timestamps = {"sent_at": NOON, "received_at": NOON}
    return {"message_id": message_id, **timestamps, "payload": payload} | values


def to_csv_line(values: Iterable[str | None]) -> str:
    def quote_field(value: str) -> str:
        return (
            '"' + value.replace('"', '\\"') + '"'
            if "," in value or '"' in value
            else value
        )

    return ",".join(quote_field(value or "") for value in values)


def write_export(path: Path, *raw_rows: dict) -> str:
    """Write one CSV export and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        HEADER_LINE,
        *[to_csv_line(row[name] for name in RAW_COLUMNS) for row in raw_rows],
    ]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path.parent)


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), INPUT_SCHEMAS[table_name]), path)
    return str(path)


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write every input table to `data_dir` as Parquet; omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, rows.get(table_name, ())
        )
    return str(data_dir)


def make_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with an input table's schema, or the typed record schema for `"records"`."""
    schema = (
        pa.schema(_RECORD_FIELDS)
        if table_name == "records"
        else INPUT_SCHEMAS[table_name]
    )
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def columns(spark: SparkSession, **values: Iterable) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def tuples(rows: DataFrame, *names: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = map(tuple, rows.select(*(names or rows.columns)).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
