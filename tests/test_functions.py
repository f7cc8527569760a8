"""Tests for column expressions, using Python's arithmetic and formatting as the reference."""

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from runledger.functions import json_values, numbers, text, times
from tests.support import evaluate, utc

# All JSON in this module is synthetic test data, and much of it is intentionally malformed.


def test_rounded_mean_rounds_half_up_without_double_rounding(spark):
    cases = [
        ("2.01", 2),
        ("-2.01", 2),
        ("100.00", 20001),
        ("0.01", 3),
        ("0", 5),
        ("99999999999900.00", 10_000),
    ]
    inputs = [{"total": Decimal(total), "count": count} for total, count in cases]
    expected = [
        (row["total"] / row["count"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for row in inputs
    ]
    mean = numbers.rounded_mean(F.col("x.total"), F.col("x.count"))
    inputs.append({"total": None, "count": 0})
    assert evaluate(
        spark, mean, "STRUCT<total: DECIMAL(22,2), count: BIGINT>", inputs
    ) == [*expected, None]


def test_format_percentage_matches_python(spark):
    rates = [
        count / total * 100 for total in range(1, 130) for count in range(total + 1)
    ] + [0.05, 0.15, 99.95]
    formatted = evaluate(spark, numbers.format_percentage(F.col("x")), "DOUBLE", rates)
    assert formatted == [f"{rate:.1f}%" for rate in rates]


def test_floor_div_rounds_toward_negative_infinity(spark):
    values = [-7, -6, -1, 0, 5, 2**62 + 1]
    assert evaluate(spark, numbers.floor_div(F.col("x"), 3), "BIGINT", values) == [
        value // 3 for value in values
    ]


def test_format_time_matches_python(spark):
    # 02:30 on March 10 falls in the session time zone's DST gap.
    inputs = [
        *map(
            utc,
            [
                "2024-01-30 04:05:06",
                "2024-03-10 02:30:00.12",
                "1969-12-31 23:59:59.000001",
                "0900-01-01",
            ],
        )
    ]
    assert evaluate(spark, times.format_time("x"), "TIMESTAMP", [*inputs, None]) == [
        *map(str, inputs),
        None,
    ]


def test_next_report_date_rolls_over_at_report_time(spark):
    inputs = [utc("2024-01-30 06:59:59.999999"), utc("2024-01-30 07:00")]
    assert evaluate(spark, times.next_report_date("x"), "TIMESTAMP", inputs) == [
        date(2024, 1, 30),
        date(2024, 1, 31),
    ]


def test_add_duration_ignores_daylight_saving(spark):
    week_before = times.add_duration("x", timedelta(days=-7))
    assert evaluate(spark, week_before, "TIMESTAMP", [utc("2024-03-12 07:00")]) == [
        utc("2024-03-05 07:00")
    ]


def test_naive_datetime_is_treated_as_utc():
    assert times.as_utc(datetime(2024, 1, 30, 7)) == utc("2024-01-30 07:00")
    assert times.as_utc(
        datetime.fromisoformat("2024-01-30T01:00+02:00")
    ).date() == date(2024, 1, 29)


def test_parse_iso_time_requires_date_and_time(spark):
    cases = {
        "2024-01-30T10:00:00": utc("2024-01-30 10:00"),
        "2024-01-30 10:00:00.5Z": utc("2024-01-30 10:00:00.5"),
        "2024-01-30T10:00:00+02:00": utc("2024-01-30 08:00"),
        "2024-01-30T10:00:00.123456789-0530": utc("2024-01-30 15:30:00.123456"),
        "2024-01-30T10:00": utc("2024-01-30 10:00"),
        "2024-01-30T10:00+01": utc("2024-01-30 09:00"),
    }
    invalid = [
        "2024",
        "2024-01-30",
        "10:00:00",
        "2024-02-30T10:00:00",
        "2024-01-30T10:00:00\n",
        "now",
        "",
        None,
    ]
    cases |= dict.fromkeys(invalid)
    assert evaluate(spark, times.parse_iso_time(F.col("x")), "STRING", cases) == list(
        cases.values()
    )


def test_csv_field_quoting_matches_python(spark):
    values = [
        "plain",
        " spaced ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\r",
        "back\\slash",
        "#é",
        "",
        None,
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    assert (
        ",".join(evaluate(spark, text.csv_field(F.col("x")), "STRING", values)) + "\r\n"
        == buffer.getvalue()
    )


def test_parse_object_requires_single_well_formed_object(spark):
    valid = {
        '{"a":"x"}': "x",
        ' {"A":1} ': None,
        '{"a":1,"a":2}': "2",
        '{"is_marker":true, "a" : "b\\":"}': 'b":',
    }
    invalid = [
        '{"a":"x"',
        '{"a":"x"} junk',
        '{"a":"x"}]',
        "{},{}",
        '[{"a":"x"}]',
        "{'a':'x'}",
        "null",
        "7",
        "",
        None,
    ]
    invalid += [
        '{"id":"a"}],"x":[1',
        '{"id":"b"}],"closed":true} junk',
        '{},{"is_marker":true}]} junk',
        "{1:2}",
    ]
    invalid += [
        '{}],"items":[{"is_marker":true},{}',
        '{"a":01}',
        '{"a":1.}',
        '{"a":truetrue}',
    ]
    invalid += ['{"a":NaN}', '{"a":"\n"}']
    parsed = json_values.parse_object(F.col("x"), "a STRING")
    assert evaluate(spark, parsed.isNull(), "STRING", [*valid, *invalid]) == [
        False
    ] * len(valid) + [True] * len(invalid)
    assert evaluate(spark, json_values.to_text(parsed["a"]), "STRING", valid) == list(
        valid.values()
    )


def test_parse_object_matches_python_on_fuzzed_json(spark):
    def parse_with_python(payload):
        try:
            document = json.loads(payload)
        except ValueError:
            return None
        return [document.get("a")] if isinstance(document, dict) else None

    rng = Random(1)
    payloads = ['{"a":"' + "\\n" * 50_000 + '"}']
    for _ in range(4000):
        chars = list(
            '{"b": -1.5e3, "a": [true, {"k" : "v:\\"", "1": null}, 20, ":"], "c": ""}'
        )
        for _ in range(rng.randint(1, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(
                [*'{}[]",:\\0.e- ', "", '"a":']
            )
        payloads.append("".join(chars))
    parsed = json_values.parse_object(F.col("x"), "a STRING")
    value = F.when(
        parsed.isNotNull(),
        F.coalesce(json_values.to_json_text(parsed["a"]), F.lit("null")),
    )
    actual = [
        json_text and [json.loads(json_text)]
        for json_text in evaluate(spark, value, "STRING", payloads)
    ]
    assert (
        actual == list(map(parse_with_python, payloads))
        and 300 < sum(map(bool, actual)) < 1000
    )


@pytest.mark.parametrize(
    ("coerce", "cases"),
    [
        (json_values.to_text, {'" a "': " a ", '""': "", "42": "42", "null": None}),
        (
            json_values.to_text,
            {
                value: value
                for value in ["12345678901234567890.5", "1.50", '[-0,"a:",{"b":1E2}]']
            },
        ),
        (
            json_values.to_double,
            {
                "2.675": 2.675,
                '" 12.5 "': 12.5,
                '"1.5e2"': 150.0,
                "5e-05": 5e-05,
                "true": 1.0,
                "false": 0.0,
            }
            | dict.fromkeys(
                [
                    '"1d"',
                    '"NaN"',
                    '"Infinity"',
                    '"1,200"',
                    '"true"',
                    '""',
                    "[1]",
                    "1e400",
                    "null",
                ]
            )
            | {'{"k":1,"k":2}': None},
        ),
        (
            json_values.to_bigint,
            {
                "3.7": 3,
                "-3.7": -3,
                '" 7 "': 7,
                '"+7"': 7,
                "true": 1,
                "1e3": 1000,
                str(2**63 - 1): 2**63 - 1,
                "1e-30": 0,
            }
            | dict.fromkeys(
                ['"3.7"', '"1e3"', '"ten"', '{"min":2}', str(2**63), "1e30", "null"]
            ),
        ),
        (
            json_values.json_type,
            {
                '"1"': "string",
                "1.5": "number",
                "1e400": "number",
                "true": "boolean",
                "null": "null",
                "[]": "array",
            },
        ),
    ],
)
def test_coerces_untyped_json_values(spark, coerce, cases):
    parsed = json_values.parse_object(F.format_string('{"a":%s}', "x"), "a STRING")
    assert all(evaluate(spark, parsed.isNotNull(), "STRING", cases))
    assert evaluate(spark, coerce(parsed["a"]), "STRING", cases) == list(cases.values())
