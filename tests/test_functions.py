"""Edge-case tests for column functions. All malformed inputs are synthetic."""

import base64
import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, isnotnull

from changeflow.functions import json_text, numbers, text, times
from changeflow.runtime.settings import overridden
from changeflow.schemas import DOUBLE, INT, LONG, MONEY, TEXT, build_schema
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Yield a helper that checks a column function against ``{input: expected}`` cases."""

    def assert_cases(function, cases: dict, input_type: str = "string") -> None:
        input_df = make_df(
            spark, f"number int, value {input_type}", list(enumerate(cases))
        )
        results = collect_sorted_rows(
            input_df.select("number", function(col("value")).alias("result"))
        )
        assert dict(zip(cases, (result for _, result in results))) == cases

    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_timestamps_default_to_utc_unless_offset_is_given(check):
    timestamp_strings = [
        "2025-03-09T02:30:00Z",
        "2025-03-09 02:30:00",
        "2025-03-09T02:30",
        "2025-03-09T02:30Z",
        "2025-03-09T04:30:00+02:00",
        "2025-03-09T04:30:00+0200",
        "2025-03-08T21:30-05",
    ]
    cases = dict.fromkeys(timestamp_strings, utc(2025, 3, 9, 2, 30))
    cases |= {"2025-03-09": utc(2025, 3, 9)}
    cases |= {"2025-03-09T00:00:00.25Z": utc(2025, 3, 9, 0, 0, 0, 250_000)}
    check(times.parse_instant, cases)


def test_invalid_timestamps_parse_to_null(check):
    invalid = [
        None,
        "",
        "now",
        "2025",
        "10:15:00",
        "2025-02-30T00:00:00Z",
        "2025-03-09T25:00:00Z",
    ]
    check(
        times.parse_instant,
        dict.fromkeys([*invalid, "2025-03-09T02:30:00 Europe/Paris"]),
    )


def test_days_weeks_and_formatted_timestamps_use_utc(check):
    sunday_night = utc(2025, 3, 9, 23, 59, 59, 999_999)
    monday = utc(2025, 3, 10)
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 500_000)
    check(
        times.utc_day,
        {monday: date(2025, 3, 10), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    check(
        times.utc_week,
        {utc(2025, 3, 3): 2879, sunday_night: 2879, monday: 2880},
        "timestamp",
    )
    format_cases = {
        sunday_night: "2025-03-09T23:59:59Z",
        before_epoch: "1969-12-31T23:59:59Z",
        utc(2025, 3, 9, 2, 30): "2025-03-09T02:30:00Z",
    }
    check(times.utc_text, format_cases, "timestamp")


def test_naive_datetime_is_rejected():
    with pytest.raises(ValueError, match="no time zone"):
        times.instant(datetime(2025, 3, 9))


def test_parse_number_accepts_only_in_range_numeric_literals(check):
    integers = {"7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1}
    invalid_integers = dict.fromkeys([str(2**63), "1.0", "1e3", " 7", "7\n", "", "٧"])
    check(lambda value: numbers.parse_number(value, LONG), integers | invalid_integers)
    check(lambda value: numbers.parse_number(value, INT), {str(2**31): None})
    doubles = {"-1.5E2": -150.0, "3": 3.0}
    invalid_doubles = dict.fromkeys(["NaN", "Infinity", "12d", "0x1p3", "Opg="])
    check(lambda value: numbers.parse_number(value, DOUBLE), doubles | invalid_doubles)


def test_floor_division_is_exact_for_large_and_negative_numbers(check):
    cases = {value: value // 7 for value in (0, 6, 7, -1, -7, -8, 2**63 - 1, -(2**63))}
    check(lambda value: numbers.floor_div(value, 7), cases, "bigint")


def test_base64_decimals_round_trip_exactly(check):
    def encode_cents(cents: int, width: int) -> str:
        return base64.b64encode(cents.to_bytes(width, "big", signed=True)).decode()

    cases = {
        encode_cents(cents, width): (
            Decimal(cents).scaleb(-2) if abs(cents) < 10**10 else None
        )
        for width in range(1, 9)
        for cents in (
            0,
            -1,
            127,
            -128,
            15_000,
            10**10 - 1,
            1 - 10**10,
            10**10,
            -(2**63),
        )
        if -(2 ** (8 * width - 1)) <= cents < 2 ** (8 * width - 1)
    }
    invalid = dict.fromkeys(
        ["", "Opg", "Op g=", "-_8=", "====", encode_cents(1, 9), encode_cents(1, 10)]
    )
    check(lambda value: numbers.parse_base64_decimal(value, MONEY), cases | invalid)


def test_text_normalization(check):
    check(text.folded, {" Zoë É ": "zoë é", "\tA": "\ta", "  ": None})
    check(text.digits_only, {"+999 (0) 12": "999012", "٧": None})
    check(text.as_code, {"\t pending ": "PENDING", "pendıng": "PENDıNG"})


def test_json_must_be_exactly_one_value(check):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', "7", "null", '"x"', '{"a": 1, "a": 2}']
    malformed = [
        None,
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        "[1,]",
        "NaN",
        "01",
    ]
    check(
        json_text.is_json, dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    )


def test_field_type_mismatch_does_not_affect_other_fields(check):
    schema = build_schema(inner=build_schema(a=TEXT), b=TEXT)
    cases = {
        '{"inner": {"a": [1]}, "b": 2}': {"inner": {"a": "[1]"}, "b": "2"},
        '{"inner": [{"a": 1}], "b": 2}': {"inner": None, "b": "2"},
        '{"inner": 1, "b": 2} x': None,
        '[{"b": 2}]': None,
    }
    check(lambda value: json_text.parse_object(value, schema), cases)


def test_json_validation_matches_standard_library(spark):
    fragments = [
        '{"a":"1"}',
        '[{"a":2}]',
        *"{}[],: ",
        '],"x":[',
        '"a":',
        "1",
        "null",
        '"',
        "]}",
        "\\",
    ]
    rng = random.Random(0)
    candidates = {
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(30_000)
    }

    def classify_json(candidate: str) -> tuple[bool, bool, bool]:
        try:
            value = json.loads(candidate)
        except ValueError:
            return False, False, False
        items = value if isinstance(value, list) else [value]
        return (
            True,
            isinstance(value, dict),
            all(isinstance(item, dict) for item in items),
        )

    value = col("value")
    schema = build_schema(a=TEXT)
    actual_df = make_df(spark, "value string", list(zip(candidates))).select(
        value,
        json_text.is_json(value).alias("is_json"),
        isnotnull(json_text.parse_object(value, schema)).alias("is_object"),
        isnotnull(json_text.parse_objects(value, schema)).alias("is_objects"),
    )
    assert set(collect_sorted_rows(actual_df)) == {
        (candidate, *classify_json(candidate)) for candidate in candidates
    }
