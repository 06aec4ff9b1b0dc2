"""Column expressions on small hand-made inputs, including the odd cases."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamkeep.functions import (
    int32_bytes,
    int32_from_bytes,
    int32_text,
    split_spaces,
    trim_controls,
    utf8_bytes,
)

TOKEN_CASES = [
    ("a b a", ["a", "b", "a"], ["a", "b", "a"]),
    ("a  b", ["a", "", "b"], ["a", "", "b"]),
    (" a", ["", "a"], ["a"]),
    ("a  ", ["a"], ["a"]),
    ("", [""], [""]),
    ("   ", [], [""]),
    ("a\tb", ["a\tb"], ["a\tb"]),
    ("\ta b\r\n", ["\ta", "b\r\n"], ["a", "b"]),
    ("A a,", ["A", "a,"], ["A", "a,"]),
    ("广州 ü", ["广州", "ü"], ["广州", "ü"]),
]


def test_split_and_trim_follow_the_token_table(spark):
    df = spark.createDataFrame([(c[0],) for c in TOKEN_CASES], "v string")
    rows = df.select("v", split_spaces(F.col("v")).alias("line"), split_spaces(trim_controls("v")).alias("msg")).collect()
    got = {r["v"]: (r["line"], r["msg"]) for r in rows}
    for text, line, msg in TOKEN_CASES:
        assert got[text] == (line, msg), text


def java_split(s: str) -> list[str]:
    """Brute-force statement of String.split(" "): split, then drop trailing empty strings."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\r\n,", max_size=12), min_size=1, max_size=30))
def test_split_matches_a_brute_force_splitter(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, v string")
    got = {r["i"]: r["t"] for r in df.select("i", split_spaces(F.col("v")).alias("t")).collect()}
    assert [got[i] for i in range(len(lines))] == [java_split(s) for s in lines]


@pytest.mark.parametrize(
    "value,expected",
    [(1, "00000001"), (22, "00000016"), (-2, "FFFFFFFE"), (-2147483648, "80000000"), (2147483647, "7FFFFFFF")],
)
def test_int32_bytes_big_endian_twos_complement(spark, value, expected):
    row = spark.range(1).select(int32_bytes(F.lit(value)).alias("b")).first()
    assert bytes(row["b"]).hex().upper() == expected
    back = spark.range(1).select(int32_from_bytes(int32_bytes(F.lit(value))).alias("i")).first()
    assert back["i"] == value


def test_utf8_bytes_and_short_keys(spark):
    row = spark.range(1).select(utf8_bytes(F.lit("广州")).alias("b"), int32_from_bytes(F.unhex(F.lit("0102"))).alias("short")).first()
    assert bytes(row["b"]).hex().upper() == "E5B9BFE5B79E"
    assert row["short"] is None


def test_int32_text_accepts_only_whole_32_bit_numbers(spark):
    cases = {"007": 7, "+5": 5, "-12": -12, "2147483648": None, "n/a": None, " 5": None, "1.0": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["i"] for r in df.select("v", int32_text(F.col("v")).alias("i")).collect()}
    assert got == cases


def test_kafka_options_cap_and_start():
    from streamkeep.sources.streams import kafka_stream_options

    opts = kafka_stream_options(
        "broker:9092", ["chat_words"], starting={"chat_words": {"0": 5, "1": -2}},
        max_records_per_second_per_partition=2_000, batch_seconds=5, n_partitions=4,
    )
    assert opts["maxOffsetsPerTrigger"] == "40000"
    assert opts["startingOffsets"] == '{"chat_words": {"0": 5, "1": -2}}'
    assert opts["failOnDataLoss"] == "true"
