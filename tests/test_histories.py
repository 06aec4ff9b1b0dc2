"""Jobs on the past of a change feed, against their SQL and on small feeds made up for each case."""

from __future__ import annotations

import json

import pytest

from streamkeep.operators import cdc, feed_checks
from streamkeep.operators.erasure import erase_users

LOG = "topic string, part_id int, msg_offset bigint, msg_key binary, value binary, log_time timestamp, batch_id bigint"


def _message(offset: int, seq: int | None, op: str, data: list | None, table: str = "user", key: str | None = None, **more) -> tuple:
    """A made-up change message."""
    value = json.dumps({"id": seq, "database": "d", "table": table, "type": op, "data": data, **more}).encode()
    return ("shop_binlog", 0, offset, key and key.encode(), value, None, offset)


def _deliver(spark, job, *messages: tuple) -> None:
    spark.createDataFrame([*messages, messages[0]], LOG).coalesce(1).write.mode("append").parquet(job.log_path)
    job.run()


def _login(offset: int, minute: float, ok: int, login: str | None = None, user: int = 7) -> tuple:
    row = {"id": login or str(offset), "user_id": str(user), "ok": ok}
    return _message(offset, offset, "INSERT", [row], "user_login", es=int(minute * 60_000))


def test_lost_changes_of_each_kind(spark):
    a, b = {"id": "1", "name": "a", "age": "1"}, {"id": "1", "name": "b", "age": "1"}
    feed = [
        _message(0, 1, "INSERT", [a]),
        _message(1, 2, "UPDATE", [b], old=[{"name": "a"}]),
        _message(2, 3, "UPDATE", [a], old=[{"name": "c", "age": None}]),  # another update came before
        _message(3, 4, "INSERT", [a]),  # a delete came before
        _message(4, 5, "TRUNCATE", None),
        _message(5, 6, "DELETE", [a]),  # an insert came after the truncation
        _message(6, 7, "INSERT", [b]),
    ]
    log = spark.createDataFrame([*feed, *feed], LOG)
    found = feed_checks.lost_changes(cdc.envelopes(cdc.parse_messages(log)))
    lost = {r.msg_offset: (r.reason, r.diff_cols) for r in found.collect()}
    assert lost == {2: ("update", ["name", "age"]), 3: ("delete", []), 5: ("insert", [])}


def test_lost_changes_around_truncations_and_odd_rows(spark):
    a, b = {"id": "1", "name": "a", "age": "1"}, {"id": "1", "name": "b", "age": "1"}
    feed = [
        _message(0, None, "INSERT", [a, None, {"name": "no key"}, {"id": "x"}]),
        _message(1, None, "TRUNCATE", [a]),  # the rows that a truncation names are not changes
        _message(2, 2, "INSERT", [b]),
        _message(3, 3, "TRUNCATE", None),
        _message(4, 3, "UPDATE", [a], old=[{"name": "c"}]),  # differs too, but no row was left to update
        _message(5, 4, "TRUNCATE", None, "other"),
        _message(6, 5, "DELETE", [b]),
        _message(7, 6, "TRUNCATE", None),
        _message(8, 7, "INSERT", []),
        _message(9, 8, None, [a]),
        _message(10, 9, "DELETE", [a, a]),
    ]
    found = feed_checks.lost_changes(cdc.envelopes(cdc.parse_messages(spark.createDataFrame([*feed, *feed], LOG))))
    lost = {(r.msg_offset, r.row_pos): (r.id, r.reason, r.diff_cols) for r in found.collect()}
    assert lost == {(4, 0): (1, "insert", []), (6, 0): (1, "update", ["name"]), (10, 0): (1, "insert", []), (10, 1): (1, "insert", [])}


def test_erasure_cuts_rows_and_keeps_all_other_bytes(spark):
    text = b'\t{"x":1.10, "data" : [ {"id":"07"} , {"id":8,"n":"\xc3\xa9]"}], "old":[{"n":"a"},{"n":[1]}],"table":"USER","type":"UPDATE"}\r\n'
    log = [
        ("shop_binlog", 0, 0, b"7", text, None, 0),
        _message(1, 1, "INSERT", [{"id": 1, "user_id": 7}], "user_login"),
        _message(2, 1, "INSERT", [{"id": 7, "user_id": 1}], "user_login", key="1"),
        ("shop_binlog", 0, 3, b"7", None, None, 0),
        ("shop_binlog", 0, 4, b"7", b'{"data": [{"id": 7', None, 0),
    ]
    erased = spark.createDataFrame([(7,)], "id int")
    rows = {r.msg_offset: r for r in erase_users(spark.createDataFrame([*log, *log], LOG), erased).collect()}
    assert sorted(rows) == [0, 2, 3, 4]
    assert bytes(rows[0].value) == text.replace(b' {"id":"07"} , ', b"").replace(b'{"n":"a"},', b"")
    assert (rows[0].msg_key, rows[0].n_removed, rows[3].msg_key, rows[3].value) == (None, 1, None, None)
    assert bytes(rows[2].value) == log[2][4] and bytes(rows[2].msg_key) == b"1"
    assert [k for k, r in rows.items() if r.malformed] == [4]
