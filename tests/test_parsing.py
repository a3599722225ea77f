"""Tests for parsing numbers, flags, timestamps, missing values, whitespace and CSV lines."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unix_seconds

from tillwatch.frames import create_local_df
from tillwatch.functions import parsing
from tillwatch.functions.csv_line import split_fields
from tillwatch.functions.times import utc_date, utc_hour
from tillwatch.session import temporary_settings


def make_text_df(spark, values):
    return create_local_df(
        spark, [(value, value) for value in values], "given string, text string"
    )


def parse_values(spark, values, dtype, **options):
    return parsing.parse_columns(
        make_text_df(spark, values), {"text": dtype}, **options
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "double",
            {"5.": 5, ".5": 0.5, " -1.5E2 ": -150, "+3": 3, "1e-999": 0},
            [
                "12,50",
                "3d",
                "2f",
                "1_000",
                "0x1p3",
                "inf",
                "NaN",
                "1e999",
                "\t1",
                "1\n",
                "１２",
                ".",
            ],
        ),
        (
            "int",
            {"1.0": 1, "2": 2, "-2147483648": -(2**31)},
            ["0.5", "yes", "2147483648", " ", None],
        ),
        ("string", {"Null": "Null", " NA": " NA", " ": " "}, parsing.MISSING_TOKENS),
    ],
)
def test_valid_values_parse_and_invalid_values_become_null(
    spark, ansi, kind, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(parse_values(spark, expected, kind).collect()) == expected


def test_timestamps_are_parsed_strictly_as_utc(spark):
    valid = {"1970-01-01 00:00:07": 7, "0001-01-01 00:00:00": -62_135_596_800}
    invalid = [
        "2024",
        "10:00:00",
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00+02:00",
        "2024-1-1 10:00:00",
        "0000-01-01 00:00:00",
    ]
    expected = valid | dict.fromkeys(invalid)
    parsed = parse_values(spark, expected, "timestamp").select(
        "given", unix_seconds("text")
    )
    assert dict(parsed.collect()) == expected


def test_custom_pattern_parses_pre_epoch_timestamp(spark):
    parsed = parse_values(
        spark, ["31.12.1969 23:59"], "timestamp", time_pattern="dd.MM.yyyy HH:mm"
    )
    hour, day = parsed.select(utc_hour(col("text")), utc_date(col("text"))).first()
    assert (hour, str(day)) == (23, "1969-12-31")


def test_pattern_with_offset_converts_to_utc(spark):
    pattern = "yyyy-MM-dd'T'HH:mmXXX"
    parsed = parse_values(
        spark, ["2024-01-01T10:00+02:00"], "timestamp", time_pattern=pattern
    )
    assert parsed.select(utc_hour(col("text"))).first()[0] == 8


def test_normalize_text_strips_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {"　ÄB C\t\n": "äb c", " ": "", "​X": "​x", None: None}
    actual = make_text_df(spark, expected).select(
        "given", parsing.normalize_text("text")
    )
    assert dict(actual.collect()) == expected


def test_split_fields_returns_null_for_malformed_quoting(spark):
    note = 'a ""long"" note, ' * 20_000
    expected = {
        'a,"b,""c""",': ["a", 'b,"c"', ""],
        'a"b, "c",\\': ['a"b', ' "c"', "\\"],
        '"",""""': ["", '"'],
        f'"{note}"': [note.replace('""', '"')],
        'a,"open': None,
        '"a""': None,
        '"closed" ,b': None,
    }
    actual = make_text_df(spark, expected).select("given", split_fields(col("text")))
    assert dict(actual.collect()) == expected


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é😀'), min_size=1, max_size=5), min_size=1, max_size=20
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = make_text_df(spark, buffer.getvalue().splitlines())
    assert [
        row[0] for row in lines.select(split_fields(col("text"))).collect()
    ] == records
