"""Edge case tests for parsing, rounding and market time. Malformed inputs are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import collect_column, records
from tickloom.functions import clock, json, numbers


def evaluate(spark, function, cases: dict, input_type: str = "STRING") -> dict:
    input_df = spark.createDataFrame(
        list(enumerate(cases)), f"seq INT, given {input_type}"
    )
    results = collect_column(
        input_df.withColumn("result", function(F.col("given"))), "result"
    )
    return dict(zip(cases, results, strict=True))


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_parse_double_accepts_only_plain_finite_numbers(spark):
    cases = {"12.5": 12.5, "+.5": 0.5, "-3.": -3.0, "41e2": 4100.0, "1E-2": 0.01}
    cases |= dict.fromkeys(["", "-", ".", "NaN", "inf", "1,5", "1d", "1e999", "١"])
    cases |= dict.fromkeys([" 1", "1\n", None])
    assert evaluate(spark, numbers.parse_double, cases) == cases


def test_parse_money_rounds_exact_decimal_half_up(spark):
    cases = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        "2.67499999999999999999": "2.67",
        "5e-3": "0.01",
    }
    cases |= {"99999999.994": "99999999.99", "1e-999999999": "0.00", "0e999": "0.00"}
    cases = {text: Decimal(value) for text, value in cases.items()}
    cases |= dict.fromkeys(["99999999.995", "1e999999999", "NaN"])
    assert evaluate(spark, numbers.parse_money, cases) == cases


def test_volumes_are_truncated_toward_zero(spark):
    cases = {
        "4100.75": 4100,
        "41e2": 4100,
        "-7.9": -7,
        ".9": 0,
        "+5": 5,
        "4.1007e3": 4100,
    }
    cases |= {
        "9223372036854775807.9": 2**63 - 1,
        "4100." + "9" * 30: 4100,
        "4.35e2": 435,
    }
    cases |= dict.fromkeys(["9223372036854775808", "1e19", "many"])
    assert evaluate(spark, numbers.parse_truncated, cases) == cases


def test_quotients_round_half_to_even(spark):
    cases = {"0.15": 0.0, "0.45": 0.02, "0.75": 0.02, "-0.45": -0.02, "30.45": 1.02}
    cases |= {"0.750000000000000001": 0.03, "9e19": 3e18}
    cases = {Decimal(total): quotient for total, quotient in cases.items()}
    actual = evaluate(
        spark,
        lambda n: numbers.divide_to_cents(n, F.lit(30)),
        cases,
        numbers.EXACT_DECIMAL_TYPE,
    )
    assert actual == cases


def test_parse_instant_requires_full_iso_format(spark):
    cases = {
        "2025-11-28T02:15:00": utc(2025, 11, 28, 2, 15),
        "2025-11-28T02:15:00.1234569Z": utc(2025, 11, 28, 2, 15, 0, 123456),
        "2025-11-28T09:15:00.5+07:00": utc(2025, 11, 28, 2, 15, 0, 500000),
    }
    invalid = [
        "2025-11-28",
        "2025-11-28 02:15:00",
        "2025-02-30T00:00:00",
        "2025-11-28T24:00:00",
    ]
    cases |= dict.fromkeys(
        [*invalid, "2025-11-28T02:15:00+07", "2025-11-28T02:15:00\n", "now"]
    )
    assert evaluate(spark, clock.parse_instant, cases) == cases


def test_trading_hours_include_open_and_exclude_close(spark):
    cases = {
        utc(2025, 11, 28, 1, 59): False,
        utc(2025, 11, 28, 2, 0): True,
        utc(2025, 11, 28, 7, 59, 59): True,
        utc(2025, 11, 28, 8, 0): False,
        utc(2025, 11, 29, 3, 0): False,
    }
    assert evaluate(spark, clock.in_trading_hours, cases, "TIMESTAMP") == cases


def test_trading_hours_respect_daylight_saving_time(spark):
    cases = {utc(2025, 7, 1, 13, 30): True, utc(2025, 12, 1, 13, 30): False}
    actual = evaluate(
        spark, lambda t: clock.in_trading_hours(t, "US/Eastern"), cases, "TIMESTAMP"
    )
    assert actual == cases


def test_weeks_start_on_sunday_or_january_first(spark):
    cases = {
        date(2024, 12, 28): date(2024, 12, 22),
        date(2024, 12, 29): date(2024, 12, 29),
        date(2025, 1, 2): date(2025, 1, 1),
    }
    assert evaluate(spark, clock.week_start, cases, "DATE") == cases


FIELDS = {"name": "STRING", "price": "DOUBLE", "size": "BIGINT", "time": "TIMESTAMP"}


def decode(spark, payloads) -> list[dict]:
    messages_df = spark.createDataFrame(
        list(enumerate(payloads)), "seq INT, payload STRING"
    )
    return records(
        json.decode(messages_df, FIELDS).orderBy("seq").drop("seq", "payload")
    )


def test_payload_is_malformed_unless_single_json_object(spark):
    valid = '{"size": 1}'
    payloads = [None, "", "42", "null", '"x"', f"[{valid}]", valid[:-1]]
    payloads += [
        "{'size': 1}",
        '{"size": 01}',
        '{"marker": true}]',
        f'{valid},{{"marker":true}}]',
    ]
    payloads += [valid + suffix for suffix in (" x", "]", "}", valid, f",{valid}")]
    payloads += [
        '{"size": 1,}',
        '{"price": NaN}',
        '{"size": 1, "other": [1,}',
        '{"name": "a\nb"}',
    ]
    malformed_row = {"malformed": True, **dict.fromkeys(FIELDS)}
    assert decode(spark, payloads) == [malformed_row] * len(payloads)


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            "name",
            {
                '"Đô\\n"': "Đô\n",
                "-12": "-12",
                "9" * 25: "9" * 25,
                "1.5": None,
                "1.0": None,
            },
        ),
        (
            "name",
            {"true": None, "[1]": None, '{"a": 1, "a": 2}': None, '"true"': "true"},
        ),
        ("price", {"19": 19.0, "1e2": 100.0, "0.1": 0.1, '"1.5"': None, '"NaN"': None}),
        (
            "size",
            {str(2**63 - 1): 2**63 - 1, str(2**63): None, "100.0": None, '"100"': None},
        ),
        (
            "time",
            {'"2025-11-28T02:15:00"': utc(2025, 11, 28, 2, 15), "1764296100": None},
        ),
    ],
)
def test_decode_nulls_type_mismatches_and_keeps_last_duplicate_key(spark, field, cases):
    payloads = [
        f' {{"{field}": 7, "extra": {{}}, "{field}": {value}}}\n' for value in cases
    ]
    decoded = decode(spark, payloads)
    assert [row[field] for row in decoded] == list(cases.values())
    assert not any(row["malformed"] for row in decoded)


def test_encode_preserves_nulls_and_round_trips(spark):
    rows = [
        ('"Đô"\n\\😀', 0.1 + 0.2, 2**63 - 1, utc(2025, 1, 1, 0, 0, 0, 1)),
        (None,) * 4,
    ]
    df = spark.createDataFrame(
        rows, "name STRING, price DOUBLE, size BIGINT, time TIMESTAMP"
    )
    payloads = [
        row["payload"] for row in records(df.select(json.encode("*").alias("payload")))
    ]
    assert payloads[1] == '{"name":null,"price":null,"size":null,"time":null}'
    assert [
        tuple(row[name] for name in FIELDS) for row in decode(spark, payloads)
    ] == rows
