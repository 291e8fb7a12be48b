"""Tests for column expressions, using synthetic and deliberately malformed input."""

import hashlib
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.records import columns
from wardlake.functions import money, months, names, payloads
from wardlake.functions.parsing import parse_column


def evaluate(spark, expression, values) -> dict:
    return dict(columns(spark, x=list(values)).select("x", expression).collect())


@pytest.fixture(params=["spark", "spread_spark"])
def session(request):
    """Return a Spark session, parametrized with ANSI mode on and off."""
    return request.getfixturevalue(request.param)


def test_parses_integers(session):
    expected = {"47": 47, "+47": 47, "047": 47, " 5\t": 5, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["47.5", "47.", "47 yrs", "2147483648", "1e2", "", "-", "\x015"]
    )
    assert evaluate(session, parse_column("x", "int"), expected) == expected


def test_parses_doubles(session):
    expected = {"12.10": 12.1, " -1.5e2 ": -150.0, ".5": 0.5, "5.": 5.0, "+0": 0.0}
    expected |= dict.fromkeys(
        ["$1,200.00", "12,50", "12f", "1d", "Infinity", "nan", "0x1p3", "."]
    )
    assert evaluate(session, parse_column("x", "double"), expected) == expected
    assert math.isnan(evaluate(session, parse_column("x", "double"), ["NaN"])["NaN"])


def test_parses_dates(session):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    expected |= dict.fromkeys(
        ["2023-02-29", "2024-13-01", "2024-1-5", "2024", "0000-01-01"]
    )
    expected |= dict.fromkeys(
        ["2024-01-05 ", "2024-01-05\n", "2024-01-05T10:00", "01/05/2024"]
    )
    assert evaluate(session, parse_column("x", "date"), expected) == expected


def test_strict_parsing_raises_on_malformed_text_but_allows_null(session):
    assert evaluate(session, parse_column("x", "int", strict=True), ["1", None]) == {
        "1": 1,
        None: None,
    }
    with pytest.raises(PySparkException, match="column x holds text that is no int"):
        evaluate(session, parse_column("x", "int", strict=True), ["1", "one"])


def test_normalize_text_trims_only_leading_and_trailing_spaces(spark):
    expected = {
        " Bob ": "bob",
        "\tBOB": "\tbob",
        "B  Ö ": "b  ö ",
        "ИВАН": "иван",
        "  ": "",
    }
    assert evaluate(spark, names.normalize_text("x"), expected) == expected


def test_surrogate_key_formats(spark):
    numbers = [1, 99_999, 100_009]
    sequence_keys = evaluate(spark, names.sequence_key("x"), numbers)
    fixed_width_keys = evaluate(spark, names.fixed_width_key(F.col("x")), numbers)
    assert list(sequence_keys.values()) == ["P00001", "P99999", "P100009"]
    assert list(fixed_width_keys.values()) == ["P00001", "P99999", "P10000"]
    digests = {text: hashlib.sha256(text.encode()).hexdigest() for text in ("", "øy")}
    assert evaluate(spark, names.hash_key("x"), digests) == digests


def test_extracts_sequence_number_from_key(spark):
    expected = {"P00042": 42, "P" + "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(["P" + "1" * 19, "p1", "P", "P1 ", "P1\n", "XP1"])
    assert evaluate(spark, names.key_number("x"), expected) == expected


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("201", 200, 1.01),
        ("-201", 200, -1.01),
        ("1009865.89", 22, 45903.0),
        ("4.99999999", 1_000, 0.0),
        ("-4.99999999", 1_000, 0.0),
        ("1e25", 4, 2.5e24),
        ("5", 0, None),
    ],
)
def test_mean_is_exact_and_rounds_half_away_from_zero(spark, total, count, mean):
    df = spark.range(1).select(
        F.lit(Decimal(total)).alias("total"), F.lit(count).alias("count")
    )
    assert df.select(money.mean_to_cents("total", "count")).first()[0] == mean


def test_total_and_mean_exclude_only_non_finite_amounts(session):
    rng = Random(1)
    cases = [
        [0.1, 0.2, math.nan, math.inf, -math.inf],
        [1e30, 5],
        [9e29, 9e29],
        [-1e30, 5],
    ]
    cases += [[1e300, -1e300, 5], [1e17, -9.9e16, -0.005], [1e42, -9e41, -1e41, 0.015]]
    cases += [[1.7e308, -1e200, -1.7e308], [1e17, *[-1e16] * 10]]
    cases += [
        [rng.uniform(-9, 9) * 10.0**power for _ in range(3)]
        for power in range(0, 300, 3)
    ]
    rows = [(case, float(x)) for case, amounts in enumerate(cases) for x in amounts]
    parts = money.with_sum_parts(
        columns(session, **dict(zip(("case", "x"), zip(*rows)))), "x"
    )
    sums = parts.groupBy("case").agg(
        *[F.sum(name).alias(name) for name in money.SUM_PART_COLUMNS]
    )
    results = money.with_total_and_mean(sums, "total", "mean").orderBy("case").collect()

    for amounts, row in zip(cases, results, strict=True):
        with localcontext(prec=400, rounding=ROUND_HALF_UP):
            finite = [round(Decimal(repr(x)), 8) for x in amounts if math.isfinite(x)]
            expected = [
                float(round(sum(finite) / count, 2)) for count in (1, len(finite))
            ]
        assert [row.total, row.mean] == pytest.approx(
            expected, rel=0 if row.case < 9 else 1e-13
        )


def test_month_number_round_trips_to_month_start(spark):
    days = [date.min, date(1969, 12, 31), date(2024, 2, 29), date.max]
    month_starts = evaluate(spark, months.month_start(months.month_number("x")), days)
    assert month_starts == {day: day.replace(day=1) for day in days}


def test_parses_and_counts_csv_fields(spark):
    expected = {
        "": [""],
        ",a,": ["", "a", ""],
        '"x, y", b ,""': ["x, y", " b ", ""],
        r'"say \"a,b\"",c': ['say "a,b"', "c"],
        '"' + r"\"," * 20_000 + '"': ['",' * 20_000],
    }
    assert evaluate(spark, payloads.parse_csv_fields("x"), expected) == expected
    field_counts = evaluate(spark, payloads.csv_field_count("x"), expected)
    assert field_counts == {line: len(fields) for line, fields in expected.items()}


def test_parses_only_well_formed_json_objects(spark):
    expected = {
        "{}": (None, None),
        ' {"B b": 47, "A": "\\u00f8\\"", "a": "x", "more": {"A": 1}}\n': ('ø"', "47"),
        '{"A": "", "B b": null}': ("", None),
        '{"A": 123456789012345678901234567890}': (
            "123456789012345678901234567890",
            None,
        ),
    }
    expected |= dict.fromkeys(
        [None, "", "ping", "null", "5", '"text"', "[]", "[{}]", '{"A": "x"']
    )
    expected |= dict.fromkeys(
        ["{} x", "{}{}", "{},{}", "{}]}", "{'A': 'x'}", '{"A": "x",}']
    )
    expected |= dict.fromkeys(
        ['{"A": tru, "B b": "1"}', '{"A": NaN}', '{"x": [}, "A": "1"}']
    )
    expected |= dict.fromkeys(
        ['{"A": "x"},{"A": "<end of payload>"}', '{"A": "x"},{"A": ""}]}']
    )
    assert (
        evaluate(spark, payloads.parse_json_object("x", ["A", "B b"]), expected)
        == expected
    )
