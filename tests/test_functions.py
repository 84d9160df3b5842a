"""Tests for value parsing functions. The malformed inputs are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.types import ArrayType

from tests.support import START_MS, frame, timestamp_at
from tillflow.functions import documents, numbers, pages, times
from tillflow.operators.records import decode_records
from tillflow.schemas import ROW_IMAGE, LONG, MONEY, TEXT, build_schema


def assert_cases(spark, column_fn, cases, input_type="string"):
    df = frame(spark, f"given {input_type}", [(value,) for value in cases]).select(
        "given", column_fn(col("given"))
    )
    assert dict(df.collect()) == cases


def test_to_integer_requires_plain_ascii_digits(spark):
    invalid = dict.fromkeys([None, "", "+1", " 1", "1\n", "1.0", "１", "1e3", "1" * 19])
    assert_cases(
        spark,
        numbers.to_integer,
        {"007": 7, "-3": -3, "9" * 18: int("9" * 18), **invalid},
    )


def test_to_amount_preserves_precision(spark):
    largest = "99999999999999.99"
    invalid = dict.fromkeys([None, "NA", ".5", "5.", "1.234", "1" * 15])
    assert_cases(
        spark,
        numbers.to_amount,
        {
            "5": Decimal(5),
            "-0.5": Decimal("-0.50"),
            largest: Decimal(largest),
            **invalid,
        },
    )


@pytest.mark.parametrize("zone", ["+08:00", "Asia/Shanghai"])
def test_to_epoch_ms_requires_exact_format_and_valid_datetime(spark, zone):
    invalid = [
        None,
        "",
        "0000-00-00 00:00:00",
        "2024-02-30 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 00:00:60",
    ]
    invalid += [
        "2024/03/01 00:00:00",
        "2024-3-1 0:00:00",
        "2024-03-01T00:00:00",
        "2024-03-01 00:00:00\n",
    ]
    cases = {
        "2024-03-01 00:00:00": START_MS,
        "2024-02-29 23:59:59": START_MS - 1000,
        **dict.fromkeys(invalid),
    }
    assert_cases(spark, lambda text: times.to_epoch_ms(text, zone), cases)


@pytest.mark.parametrize("zone", ["+08:00", "Asia/Shanghai", "-03:30"])
def test_timestamp_round_trips_in_session_time_zone_dst_gap(spark, zone):
    texts = ["2024-03-10 02:30:00", "1969-12-31 23:59:59"]
    assert_cases(
        spark,
        lambda text: times.format_time(times.to_epoch_ms(text, zone), zone),
        dict(zip(texts, texts)),
    )


@pytest.mark.parametrize("zone", ["+08:00", "Asia/Shanghai"])
def test_date_rolls_over_at_local_midnight(spark, zone):
    cases = {
        START_MS - 1: "2024-02-29",
        START_MS: "2024-03-01",
        -28_800_001: "1969-12-31",
        10**18: None,
    }
    assert_cases(spark, lambda ms: times.format_local_date(ms, zone), cases, "bigint")


def test_floor_ms_aligns_windows_before_and_after_epoch(spark):
    assert_cases(
        spark,
        lambda ms: times.floor_ms(ms, 10_000),
        {9_999: 0, 10_000: 10_000, -1: -10_000},
        "bigint",
    )


def test_invalid_event_time_uses_fallback_timestamp(spark):
    def to_event_ms(text):
        return unix_millis(
            times.event_time_or_fallback(text, lit(timestamp_at(1.5)), "+08:00")
        )

    assert_cases(
        spark, to_event_ms, {"2024-03-01 00:00:00": START_MS, "": START_MS + 1500}
    )


def test_age_uses_365_day_years_and_truncates_toward_zero(spark):
    cases = {
        "2000-01-01": 24,
        "2000-01-02 00:00:00": 23,
        "2024-06-01": 0,
        "2025-06-01": -1,
    }
    cases |= dict.fromkeys([None, "", "2000-02-30", "2000-1-1"])
    assert_cases(
        spark,
        lambda birthday: times.age_years(birthday, lit(date(2023, 12, 26))),
        cases,
    )


def test_processing_time_has_second_precision_unless_overridden(spark):
    now, fixed = (
        spark.range(1)
        .select(times.processing_time_ms(None), times.processing_time_ms(5))
        .first()
    )
    assert now > START_MS and now % 1000 == 0 and fixed == 5


def test_keywords_are_lowercase_alphanumeric_tokens(spark):
    cases = {
        "USB-C  Größe,usb": ["usb", "c", "größe", "usb"],
        "新款耳机　4K🎁": ["新款耳机", "4k"],
        "!": [],
        None: None,
    }
    assert_cases(spark, pages.keywords, cases)


def test_parse_json_object_requires_single_well_formed_object(spark):
    valid = [
        "{}",
        ' \n{"a": 1}\n',
        '{"a": 1, "a": 2}',
        '{"a": [1], "b": {"c": null}}',
        '{"mismatch": 1, "end": 1}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"b": [1,]}',
    ]
    invalid += ['{"a": 1} tail', '{"a": 1}{"a": 2}', '{"a": 1}}', '{"a": 01}']
    suffixes = [
        ',"x":1',
        ',"end":0} prose',
        ",{}",
        "]} prose",
        ',{}],"x":[1',
        '],"parts":[{},{}',
        ',{"_seal":"0"}]}',
    ]
    invalid += [
        '{"common":{"mid":"m"},"ts":1,"page":{}}' + suffix for suffix in suffixes
    ]
    valid += ['{"_seal": 1, "parts": []}']
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert_cases(
        spark,
        lambda text: documents.parse_json_object(
            text, build_schema(a=LONG)
        ).isNotNull(),
        cases,
    )
    assert_cases(
        spark,
        lambda text: documents.parse_json_object(text, ROW_IMAGE).isNotNull(),
        cases,
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    schema = build_schema(
        first=build_schema(x=TEXT), items=ArrayType(build_schema(x=TEXT)), last=TEXT
    )
    cases = {
        '{"first": [1], "items": [7, {"x": 2}], "last": "kept"}': (
            None,
            [None, ("2",)],
            "kept",
        )
    }
    assert_cases(spark, lambda text: documents.parse_json_object(text, schema), cases)


def test_decode_records_accepts_quoted_and_unquoted_numbers(spark):
    payloads = [
        '{"n": 999999999999999999, "m": 99999999999999.99, "t": 5}',
        '{"n": "7", "m": "1.5", "T": "x"}',
    ]
    payloads += ['{"n": 1.0, "m": "dear", "t": ""}', "broken"]
    df = decode_records(
        frame(spark, "seq int, payload string", enumerate(payloads)),
        build_schema(n=LONG, m=MONEY, t=TEXT),
    )
    assert sorted(df.collect()) == [
        (0, 999999999999999999, Decimal("99999999999999.99"), "5"),
        (1, 7, Decimal("1.50"), None),
        (2, None, None, ""),
    ]


def test_replace_nested_field_preserves_other_fields(spark):
    payloads = [
        '{"common":{"is_new":"1"},"extra":[1.25,null]}',
        '{"common": {"is_new": 1, "gone": null}, "other": {"is_new":"1"}}',
        '{"common":{"is_\\u006eew":"1"},"is_new":"1"}',
    ]
    replaced = documents.replace_nested_field(col("text"), "common", "is_new", "1", "0")
    for before, after in (
        frame(spark, "text string", zip(payloads)).select("text", replaced).collect()
    ):
        expected = json.loads(before)
        expected["common"]["is_new"] = "0"
        assert json.loads(after) == expected


_ROW_IMAGE_STRATEGY = st.dictionaries(
    st.text(max_size=4),
    st.none() | st.text(max_size=6) | st.integers(-(10**17), 10**17),
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(images=st.lists(_ROW_IMAGE_STRATEGY, min_size=15, max_size=15))
def test_format_row_image_sorts_fields_and_omits_nulls(spark, images):
    cases = {
        json.dumps(image): "|".join(
            f"{name}={image[name]}" for name in sorted(image) if image[name] is not None
        )
        for image in images
    }
    assert_cases(
        spark,
        lambda text: documents.format_row_image(documents.parse_row_image(text)),
        cases,
    )
