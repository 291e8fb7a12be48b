"""Small synthetic input tables with frequent edge cases and deliberately malformed data.

Values have low cardinality, which produces many ties, duplicates, overlaps and near matches. The
data is skewed so that one patient accounts for a third of the rows.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tests import records
from wardlake.operators.scd2 import CURRENT, START
from wardlake.schema import FIELDS, HEADERS, RAW_COLUMNS

NAMES = (
    *(
        "ann lee",
        "Ann Lee",
        "  ANN LEE ",
        "\tann lee",
        "ann lee",
        "ann le",
        "an le",
        "ann lea",
    ),
    *(
        "lee, ann",
        "Øyvind Ås",
        "øyvind ås",
        "Иван",
        "иваны",
        "a",
        "b",
        "aa",
        "😀",
        "😀a",
        "～",
    ),
    *("", "   ", 'Bo "Jo" Ray', "x" * 400, "x" * 401, "x" * 399 + "y"),
)
HOSPITALS = (
    "North",
    "north",
    "North ",
    "South, Wing 2",
    'St "Nowhere"',
    "",
    "h" * 3_100,
)
EDGE_CASE_AMOUNTS = (
    0.0,
    0.004,
    0.005,
    1.005,
    12.1,
    99.995,
    100.0,
    250.123456,
    2_000_000.5,
    -0.005,
    -40.0,
)
BAD_NUMBERS = (
    "47.5",
    "+47",
    " 047 ",
    "99999999999",
    "-3",
    "",
    "4 7",
    "1e2",
    "1_0",
    "0x1F",
    "٤٧",
)
BAD_AMOUNTS = (
    "NaN",
    "nan",
    "Infinity",
    "12f",
    "1.21e1",
    "12.10",
    ".5",
    "5.",
    "$1,200.00",
    "1e999",
)
BAD_DATES = (
    "2024-02-30",
    "2024-1-5",
    "2024",
    " 2024-01-05",
    "2024-01-05 10:00:00",
    "0000-01-01",
)
BAD_PAYLOADS = (
    *(None, "", "{}", " {} ", "ping", "null", "[{}]", "5"),
    *("{} x", "{},{}", "{'Name':'a'}"),
)
PATIENT_KEYS = tuple(f"P{number:05d}" for number in range(2, 40))


def write_edge_case_tables(output_dir: Path, seed: int = 1, num_rows: int = 400) -> str:
    rng = Random(seed)
    registered_names = [
        "unknown patient",
        "ann lee",
        "Ann Lee",
        "a",
        "b",
        "иван",
        "",
        "gone",
    ]
    patient_keys = [
        "P00001",
        "P00007",
        "P00003",
        "P00005",
        "P00005",
        "P99998",
        "Q999999",
        "P00020",
    ]
    return records.write_tables(
        output_dir,
        admissions_raw=_add_duplicates(
            rng, [_random_raw_admission(rng) for _ in range(num_rows)]
        ),
        export_lines=_random_export_lines(rng, num_rows // 8),
        admission_messages=_add_duplicates(
            rng, [_random_message(rng, i) for i in range(num_rows)]
        ),
        patient_registry=[
            {"normalized_name": name, "patient_key": key}
            for name, key in zip(registered_names, patient_keys)
        ],
        patient_history=_add_duplicates(
            rng, [_random_version(rng) for _ in range(num_rows // 2)]
        ),
        patient_changes=_add_duplicates(
            rng, [_random_change(rng, i) for i in range(num_rows)]
        ),
    )


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_raw_admission(rng: Random) -> dict:
    row = records.to_raw_row(
        records.record(
            "Unknown Patient" if rng.random() < 1 / 3 else rng.choice(NAMES),
            admitted=rng.choice((-400, 0, 30, 60, 360, 430)) + rng.randrange(8),
            nights=rng.choice((-2, 0, 0, 1, 3, 29, 70)),
            age=rng.choice((-1, 40, 40, 41, 150)),
            gender=rng.choice(("Female", "Female", "female ", "Male")),
            medical_condition=rng.choice(
                ("Fracture", "Fracture", "Sepsis", "sepsis", "")
            ),
            hospital=rng.choice(HOSPITALS),
            insurance_provider=rng.choice(("Acme", "ACME", "Zenith")),
            billing_amount=rng.choice(EDGE_CASE_AMOUNTS),
            admission_type=rng.choice(("Planned", "Emergency")),
            test_results=rng.choice(("Clear", "Flagged")),
        )
    )
    bad_values_by_column = {
        "age": BAD_NUMBERS,
        "room_number": BAD_NUMBERS,
        "billing_amount": BAD_AMOUNTS,
        "date_of_admission": BAD_DATES,
        "discharge_date": BAD_DATES,
        rng.choice(RAW_COLUMNS): (None,),
    }
    corrupted_fields = {
        name: rng.choice(values)
        for name, values in bad_values_by_column.items()
        if rng.random() < 0.07
    }
    return row | corrupted_fields


def _random_export_lines(rng: Random, lines_per_file: int) -> list[dict]:
    raw_name_by_header = {field.header: field.raw_name for field in FIELDS}
    headers = [
        HEADERS,
        HEADERS[::-1],
        ("Ward, old", *HEADERS[:5], "name", "", *HEADERS[5:]),
        HEADERS[1:],
        (*HEADERS, "Age"),
        (" Name", *HEADERS[1:]),
        ("",),
    ]
    files = [[records.HEADER_LINE]]
    for header in headers:
        lines = [
            records.to_csv_line(header),
            "",
            "   ",
            "\t",
            ",",
            '""',
            records.to_csv_line(header),
        ]
        for row in (_random_raw_admission(rng) for _ in range(lines_per_file)):
            values = [row.get(raw_name_by_header.get(name), "extra") for name in header]
            lines.append(
                records.to_csv_line(
                    rng.choice([values] * 8 + [values[:-3], values * 2])
                )
            )
        files.append(lines)
    rows = [
        {
            "file_id": 10**10 * (file_index - 1),
            "line_no": 3 * line_index - 5,
            "line": line,
        }
        for file_index, lines in enumerate([*files, files[1]])
        for line_index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _random_message(rng: Random, message_id: int) -> dict:
    full_payload = records.to_json_payload(_random_raw_admission(rng))
    numeric_payload = json.dumps(
        json.loads(full_payload) | {"Age": 41, "name": "other", "Sender": {"desk": 1}}
    )
    truncated_payload = full_payload[: rng.randrange(len(full_payload))]
    payload = rng.choice(
        [full_payload] * 5
        + [numeric_payload, truncated_payload, rng.choice(BAD_PAYLOADS)]
    )
    received_at = records.NOON + timedelta(minutes=30 * rng.randrange(200))
    delay = timedelta(seconds=rng.choice((0, 3_600, 3_600.001, -100, 250_000)))
    sent_at = None if rng.random() < 0.1 else received_at - delay
    return records.make_message(
        message_id, payload, sent_at=sent_at, received_at=received_at
    )


def _random_tracked_values(rng: Random) -> dict:
    if rng.random() < 0.5:
        return {"doctor": None}
    return {
        "age": rng.choice((None, 40, 41, -1)),
        "hospital": rng.choice((None, *HOSPITALS, f"Clinic {rng.randrange(40)}")),
        "insurance_provider": rng.choice((None, "Acme", " acme", "Zenith")),
        "admission_date": rng.choice((None, records.day(1), records.day(40))),
        "billing_amount": rng.choice((None, *EDGE_CASE_AMOUNTS)),
    }


def _random_version(rng: Random) -> dict:
    key = "P00001" if rng.random() < 1 / 3 else rng.choice(PATIENT_KEYS[:30])
    start = rng.choice((-60, -5, 25, 55, 360)) + rng.randrange(8)
    end = rng.choice((None, start - 3, start, start + 4, start + 31, start + 400))
    current_override = {CURRENT: rng.random() < 0.5} if rng.random() < 0.2 else {}
    return records.version(
        key, start, end, **_random_tracked_values(rng), **current_override
    )


def _random_change(rng: Random, change_id: int) -> dict:
    key = "P00001" if rng.random() < 1 / 3 else rng.choice((None, *PATIENT_KEYS[8:]))
    values = _random_tracked_values(rng) | {
        "received_at": records.NOON + timedelta(hours=rng.randrange(100)),
        CURRENT: rng.random() < 0.9,
    }
    start_override = {START: None} if rng.random() < 0.05 else {}
    start = rng.choice((55, 360, 364, 370)) + rng.randrange(8)
    return records.make_change(change_id - 20, key, start, **values, **start_override)
