"""Only text that is exactly one JSON object is decoded, and only whole numbers are integers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamkeep.functions.json import parse_record
from streamkeep.functions.text import int32_text
from streamkeep.operators.cdc import parse_messages
from streamkeep.operators.records import USER_TEXT, classify_lines

# Made-up lines: text, and whether it is one JSON object.
LINES = [
    ('{"id":"1"}', True), ('{"id":1,"name":"a } { b"}', True), ("{}", True), ('{"id":{"x":[1]}}', True),
    ('{"id":"1"} {"id":"2"}', False), ('{"id":"1"},{"id":"2"}', False), ('{"id":1} x}', False), ("{'id':1}", False),
    ('{"id":NaN}', False), ('{"id":1}]', False), ('[{"id":1}]', False), ('{"id":1', False), ("1", False), ('"{}"', False),
]


def test_exactly_one_object(spark):
    table = spark.createDataFrame([(t,) for t, _ in LINES], "t string")
    found = {r.t: r.one for r in table.select("t", parse_record(F.col("t"), USER_TEXT).isNotNull().alias("one")).collect()}
    assert found == dict(LINES)


@pytest.mark.parametrize(("text", "number"), [("12", 12), ("+7", 7), ("-03", -3), ("12\n", None), ("1 2", None), ("", None), ("2147483648", None)])
def test_whole_numbers(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(int32_text("t")).first()[0] == number


def test_a_second_object_is_rejected_with_its_line(spark):
    line = (1, 0, dt.datetime(2026, 3, 2), '{"id":"1"} {"id":"2"}')
    table = spark.createDataFrame([line], "line_id long, batch_id long, arrived_at timestamp, value string")
    assert [r.reason for r in classify_lines(table).collect()] == ["malformed"]


def test_an_envelope_whose_rows_are_no_array_is_an_envelope_without_rows(spark):
    # Made-up envelopes.
    texts = ['{"id":1,"data":{"id":"1"},"old":[{"a":1}]}', '{"id":2,"data":"x"}', '{"id":3,"data":[{"id":"1"}],"old":7}', '{"id":4} {"id":5}']
    log = spark.createDataFrame([("shop_binlog", 0, i, t.encode(), 0) for i, t in enumerate(texts)], "topic string, part_id int, msg_offset bigint, value binary, batch_id bigint")
    found = [(r.reason, r.env and r.env.data, r.env and r.env.old) for r in parse_messages(log).orderBy("msg_offset").collect()]
    assert found == [(None, None, ['{"a":1}']), (None, None, None), (None, ['{"id":"1"}'], None), ("malformed", None, None)]
