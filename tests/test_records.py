"""Record decoding and rejects on made-up lines covering each rule."""

from __future__ import annotations

import datetime as dt

from streamkeep.operators import records

# Made-up record lines for the test; each exercises one decoding rule.
LINES = [
    (1, '{"id":"1","age":"22"}'),
    (2, '{"id":1,"age":22,"z":0}'),
    (3, '{"id":"5","age":""}'),
    (4, "{}"),
    (5, ""),
    (6, "null"),
    (7, "{bad"),
    (8, '[{"id":"1"}]'),
    (9, '{"id":"4","age":"x"}'),
    (10, '{"id":"2147483648"}'),
    (11, '  {"id":"007","name":"o\'neil  x","address":"广州"}\r\n'),
    (12, '{"id":"1"} trailing'),
    (13, '{"ID":"9"}'),
]


def _classified(spark):
    t = dt.datetime(2026, 3, 2)
    rows = [(i, 0, t, v) for i, v in LINES] + [(1, 0, t, LINES[0][1])]  # line 1 arrives twice
    df = spark.createDataFrame(rows, "line_id bigint, batch_id bigint, arrived_at timestamp, value string")
    return records.classify_lines(df)


def test_reasons(spark):
    got = {r["line_id"]: r["reason"] for r in _classified(spark).collect()}
    assert got == {
        1: None, 2: None, 3: None, 4: "missing_key", 5: "blank", 6: "blank", 7: "malformed", 8: "malformed",
        9: "bad_type", 10: "bad_type", 11: None, 12: "malformed", 13: "missing_key",
    }


def test_decoded_values(spark):
    rows = {r["line_id"]: r for r in records.decoded_records(_classified(spark)).collect()}
    assert (rows[1]["id"], rows[1]["age"], rows[1]["name"]) == (1, 22, None)
    assert (rows[2]["id"], rows[2]["age"]) == (1, 22)
    assert (rows[3]["id"], rows[3]["age"]) == (5, None)
    assert rows[4]["id"] is None
    assert (rows[11]["id"], rows[11]["name"], rows[11]["address"]) == (7, "o'neil  x", "广州")
    assert len(rows) == 6


def test_every_line_is_written_or_rejected_once(spark):
    classified = _classified(spark)
    written = records.keyed_records(classified).distinct().select("line_id")
    rejected = records.rejects(classified).distinct().select("line_id")
    both = [r[0] for r in written.union(rejected).collect()]
    assert sorted(both) == list(range(1, 14))


def test_cells_skip_null_fields(spark):
    cells = records.to_cells(records.keyed_records(_classified(spark))).collect()
    by_line = {}
    for c in cells:
        by_line.setdefault(c["line_id"], {})[c["qualifier"]] = bytes(c["value"])
    assert by_line[1] == {"age": bytes.fromhex("00000016")}
    assert by_line[11] == {"name": "o'neil  x".encode(), "address": "广州".encode()}
    assert all(bytes(c["row_key"]) == bytes.fromhex("00000007") for c in cells if c["line_id"] == 11)
