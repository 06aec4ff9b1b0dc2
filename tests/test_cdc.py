"""Change-feed rules on made-up envelopes: ordering, ties, deletes, keys and batches."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from streamkeep.operators import cdc

T0 = dt.datetime(2026, 3, 2)


def envelope(seq, rows, table="user", op="UPDATE", db="shop"):
    return json.dumps({"id": seq, "database": db, "table": table, "type": op, "isDdl": False, "sql": "",
                       "es": 1, "ts": 2, "data": rows, "old": None})


def user(pk, name="n", age="30"):
    return {"id": pk, "name": name, "age": age, "address": "a"}


# Made-up change feed: (batch_id, part_id, msg_offset, payload).
FEED = [
    (0, 0, 1, envelope(9, [user("7", "nine")])),
    (0, 0, 2, envelope(10, [user("7", "ten")])),
    (0, 0, 3, envelope(40, [user("8", "first"), user("8", "second")])),
    (0, 1, 1, envelope(20, [user("9", "upd")])),
    (0, 1, 2, envelope(21, [user("9", "del")], op="DELETE")),
    (0, 1, 3, envelope(50, [user("10", "a")], db="shop")),
    (0, 1, 4, envelope(50, [user("10", "b")], db="archive")),
    (0, 2, 1, envelope(60, [user("3", "plain"), user("03", "padded")])),
    (0, 2, 2, envelope(61, [user("11")], table="audit")),
    (0, 2, 3, envelope(62, [user("11")], table="User")),
    (0, 2, 4, envelope(63, [])),
    (0, 2, 5, json.dumps({"id": 64, "table": "user", "type": "ALTER", "isDdl": True, "data": None, "sql": "ALTER"})),
    (0, 2, 6, envelope(65, [{"name": "no id"}, user("12", age="n/a")])),
    (0, 2, 7, "\t" + envelope(66, [user("13")]) + "\r\n"),
    (0, 2, 8, "[1, 2]"),
    (0, 2, 9, "null"),
    (0, 2, 10, None),
    (0, 3, 1, envelope(30, [user("14", "early")])),
    (1, 3, 2, envelope(25, [user("14", "late")])),
]


def _log(spark):
    rows = [("shop_binlog", p, o, None, None if v is None else v.encode(), T0, b) for b, p, o, v in FEED]
    rows.append(rows[0])  # a stored copy of the first message
    schema = "topic string, part_id int, msg_offset bigint, msg_key binary, value binary, log_time timestamp, batch_id bigint"
    return spark.createDataFrame(rows, schema)


def _latest(spark, order_by="seq"):
    changes = cdc.change_rows(cdc.envelopes(cdc.parse_messages(_log(spark))))
    return {(r["batch_id"], r["pk"]): r for r in cdc.latest_changes(changes, order_by=order_by).collect()}


def test_numeric_and_text_order(spark):
    assert _latest(spark)[(0, "7")]["name"] == "ten"
    assert _latest(spark, "seq_text")[(0, "7")]["name"] == "nine"


def test_same_key_twice_in_one_envelope_takes_the_later_element(spark):
    assert _latest(spark)[(0, "8")]["name"] == "second"


def test_delete_wins_as_a_row(spark):
    row = _latest(spark)[(0, "9")]
    assert (row["op"], row["name"]) == ("DELETE", "del")


def test_keys(spark):
    latest = _latest(spark)
    assert latest[(0, "10")]["db"] == "archive"  # equal seq: the greater msg_offset wins; databases merge
    assert latest[(0, "3")]["name"] == "plain" and latest[(0, "03")]["name"] == "padded"
    assert latest[(0, "03")]["id"] == 3
    assert (0, "11") not in latest
    assert latest[(0, "13")]["seq"] == 66
    assert latest[(0, "14")]["name"] == "early" and latest[(1, "14")]["name"] == "late"


def test_rejects(spark):
    rejects = {(r["part_id"], r["msg_offset"], r["row_pos"]): r["reason"]
               for r in cdc.envelope_rejects(cdc.parse_messages(_log(spark))).collect()}
    assert rejects == {(2, 6, 0): "missing_key", (2, 6, 1): "bad_type", (2, 8, -1): "malformed",
                       (2, 9, -1): "blank", (2, 10, -1): "tombstone"}


def test_envelope_fields(spark):
    envs = {(r["part_id"], r["msg_offset"]): r for r in cdc.envelopes(cdc.parse_messages(_log(spark))).collect()}
    assert envs[(2, 4)]["n_rows"] == 0
    assert envs[(2, 5)]["n_rows"] is None and envs[(2, 5)]["is_ddl"] is True
    assert envs[(0, 1)]["seq"] == 9 and envs[(0, 1)]["es"] == 1
    assert len(envs) == 16


def test_quality_report_adds_up(spark):
    msgs = cdc.parse_messages(_log(spark))
    rows = {r["batch_id"]: r for r in cdc.quality_report(msgs).collect()}
    r0 = rows[0]
    assert r0["n_messages"] == r0["n_tombstone"] + r0["n_blank"] + r0["n_malformed"] + r0["n_envelopes"]
    assert (r0["n_missing_key"], r0["n_bad_type"]) == (1, 1)
    changes = cdc.change_rows(cdc.envelopes(msgs)).where(F.col("batch_id") == 0).distinct().count()
    assert r0["n_changes"] == changes


def test_out_of_order(spark):
    changes = cdc.change_rows(cdc.envelopes(cdc.parse_messages(_log(spark))))
    rows = cdc.out_of_order(changes).collect()
    assert [(r["pk"], r["seq"], r["newer_seq"], r["batches_late"]) for r in rows] == [("14", 25, 30, 1)]
