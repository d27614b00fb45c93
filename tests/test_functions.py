"""Tests for column expressions: parsing, time arithmetic, interval overlap and CSV splitting."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql.functions import array, col

from crosspaths.functions.csv_fields import split_fields
from crosspaths.functions.intervals import intervals_overlap
from crosspaths.functions.parsing import parse_kind, parse_time
from crosspaths.functions.times import (
    DAY,
    MIN_TS,
    HOUR,
    MAX_TS,
    day_number,
    night_seconds,
    seconds_between,
    shift_timestamp,
)
from tests.support import make_df

# The malformed values below are synthetic test data.
PARSEABLE_INPUTS = {
    "1": 1,
    "01": 1,
    "+1": 1,
    " 1": 1,
    "\t2\r\n": 2,
    "1.": 1,
    "1.9": 1,
    "-1.9": -1,
    ".5": 0,
    "-.5": 0,
    "0" * 40 + "7": 7,
    "3." + "9" * 40: 3,
    "2147483647": 2**31 - 1,
}
UNPARSEABLE_INPUTS = [
    None,
    "",
    " ",
    "+",
    ".",
    "n/a",
    "1e3",
    "2022-03-07",
    "1 2",
    "1.2.3",
    "--1",
    "0x1F",
]
NON_ASCII_INPUTS = ["１", "٣", " 1", "1\x00", "\x1f1"]


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, rows, schema).select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", [parse_time, parse_kind])
def test_parses_numbers_leniently_and_returns_null_for_invalid_input(
    spark, parse, ansi
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    texts = [*PARSEABLE_INPUTS, *UNPARSEABLE_INPUTS, *NON_ASCII_INPUTS]

    parsed = evaluate(session, "text string", zip(texts), parse(col("text")))

    assert parsed == [PARSEABLE_INPUTS.get(text) for text in texts]


@pytest.mark.parametrize(("parse", "bits"), [(parse_time, 63), (parse_kind, 31)])
def test_numbers_out_of_range_are_null(spark, parse, bits):
    texts = [f"{2**bits - 1}.9", str(-(2**bits)), str(2**bits), str(-(2**bits) - 1)]

    parsed = evaluate(spark, "text string", zip(texts), parse(col("text")))

    assert parsed == [2**bits - 1, -(2**bits), None, None]


def test_floor_division_is_exact_over_full_timestamp_range(spark):
    values = [MIN_TS, -DAY - 1, -DAY, -1, 0, DAY - 1, DAY, 2**53 + 1, MAX_TS]

    days = evaluate(spark, "ts bigint", zip(values), day_number(col("ts")))

    assert days == [value // DAY for value in values]


def test_time_arithmetic_saturates_on_overflow(spark):
    low, high = col("low"), col("high")
    results = array(
        shift_timestamp(low, -60), shift_timestamp(high, 60), seconds_between(low, high)
    )

    assert evaluate(
        spark, "low bigint, high bigint", [(MIN_TS, MAX_TS), (0, 5)], results
    ) == [
        [MIN_TS, MAX_TS, MAX_TS],
        [-60, 65, 5],
    ]


def test_night_seconds_matches_brute_force_hour_count(spark):
    hours = [-50, -2, 0, 5, 6, 21, 22, 23, 30, 200]
    spans = [(start, end) for start, end in product(hours, hours) if start <= end]
    night_seconds_col = night_seconds(col("start") * HOUR, col("end") * HOUR)

    assert evaluate(spark, "start bigint, end bigint", spans, night_seconds_col) == [
        HOUR * sum(not 6 <= hour % 24 < 22 for hour in range(start, end))
        for start, end in spans
    ]


def test_overlap_is_inclusive_and_handles_open_ended_and_reversed_intervals(spark):
    cases = [
        c
        for c in product(range(4), [*range(4), None], range(4), range(4))
        if c[2] <= c[3]
    ]

    def brute_force_overlap(start, end, entry_ts, exit_ts):
        low, high = sorted([start, 99 if end is None else end])
        return any(low <= ts <= high for ts in range(entry_ts, exit_ts + 1))

    overlap_col = intervals_overlap(*map(col, "abcd"))
    actual = evaluate(
        spark, "a bigint, b bigint, c bigint, d bigint", cases, overlap_col
    )

    assert actual == [brute_force_overlap(*case) for case in cases]


def test_lines_split_at_commas_outside_quotes(spark):
    long_field = "x," * 20_000
    expected_by_line = {
        "a,b,,": ["a", "b", "", ""],
        '"a,b",c': ["a,b", "c"],
        '"",", ",': ["", ", ", ""],
        "a;b": ["a;b"],
        f'"{long_field}",y': [long_field, "y"],
    }

    fields = evaluate(
        spark, "line string", zip(expected_by_line), split_fields(col("line"))
    )

    assert fields == list(expected_by_line.values())
