"""Upserts of record streams: late records after a snapshot, chunks, other stores, other records, failing on rejects."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException

from streamkeep.operators.records import to_cells, with_cells
from streamkeep.streaming.jobs import ChangeMirror, RecordUpsert
from streamkeep.streaming.sinks import send_chunks

T0 = dt.datetime(2026, 3, 2)
LINES = "line_id bigint, batch_id bigint, arrived_at timestamp, value string"
LOG = "topic string, part_id int, msg_offset bigint, msg_key binary, value binary, log_time timestamp, batch_id bigint"


def _receive(spark, folder, *lines):
    """Add made-up lines ``(line_id, batch_id, record)`` to a feed."""
    rows = [(i, b, T0 + dt.timedelta(seconds=b), r if isinstance(r, str) else json.dumps(r)) for i, b, r in lines]
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_an_older_record_after_the_snapshot_changes_nothing(spark, tmp_path):
    base = spark.createDataFrame([(1, "stored", 1, "a"), (3, "stored", 3, "c")], "id bigint, name string, age int, address string")
    feed = str(tmp_path / "feed")
    _receive(spark, feed, (90, 9, {"id": 1, "name": "nine", "age": 9, "address": "x"}))
    job = RecordUpsert(spark, feed, str(tmp_path / "rows"), table=base, compact_every=1)
    cells = RecordUpsert(spark, feed, str(tmp_path / "cells"), target="cells")
    no_cells = to_cells(base.limit(0).selectExpr("*", "0L AS line_id", "0L AS batch_id"))
    job.run()
    cells.run()
    cells.compact(no_cells)
    _receive(spark, feed, (50, 5, {"id": 1, "name": "five", "age": 5}), (51, 5, {"id": 2, "name": "two"}))
    job.run()
    cells.run()
    assert _rows(job.rows_after(base)) == [(1, "nine", 9, "x"), (2, "two", None, None), (3, "stored", 3, "c")]
    names = {(bytes(r.row_key)[-1], r.qualifier): bytes(r.value) for r in cells.cells_after(no_cells).collect()}
    assert names == {(1, "name"): b"nine", (1, "age"): b"\0\0\0\t", (1, "address"): b"x", (2, "name"): b"two"}


def test_a_deleted_row_stays_deleted_when_an_older_change_follows(spark, tmp_path):
    base = spark.createDataFrame([(1, "stored", 1, "a"), (2, "stored", 2, "b")], "id bigint, name string, age int, address string")
    feed = str(tmp_path / "log")

    def receive(offset, seq, op):
        # A made-up change of user 1.
        change = {"data": [{"id": "1", "name": op}], "table": "user", "type": op, "id": seq}
        row = ("shop_binlog", 0, offset, None, json.dumps(change).encode(), T0, offset)
        spark.createDataFrame([row], LOG).write.mode("append").parquet(feed)

    job = ChangeMirror(spark, feed, str(tmp_path / "job"), base=base, compact_every=1)
    receive(1, 20, "DELETE")
    job.run()
    receive(2, 10, "UPDATE")
    job.run()
    assert _rows(job.rows_after(base)) == [(2, "stored", 2, "b")]
    receive(3, 30, "INSERT")
    job.run()
    assert _rows(job.rows_after(base)) == [(1, "INSERT", None, None), (2, "stored", 2, "b")]


def test_chunked_files_hold_at_most_their_number_of_records(spark, tmp_path):
    for n, files in [(10_000, 1), (10_001, 2)]:
        feed = str(tmp_path / f"feed{n}")
        spark.range(n).selectExpr(
            "id AS line_id", "0L AS batch_id", "timestamp'2026-03-02' AS arrived_at", """concat('{"id":', id, ',"name":"n"}') AS value"""
        ).coalesce(1).write.parquet(feed)
        out = []

        def keep(records, epoch_id):
            out.append(send_chunks(records.coalesce(1), lambda table: None))

        RecordUpsert(spark, feed, f"{feed}-hook", target="cells_chunked", writer=keep).run()
        job = RecordUpsert(spark, feed, f"{feed}-job", target="cells_chunked")
        job.run()
        written = spark.read.parquet(f"{job.written_dir}/epoch=0")
        sizes = [r["count"] for r in written.selectExpr("_metadata.file_path AS f").groupBy("f").count().collect()]
        assert sum(sizes) == n and max(sizes) <= 10_000
        assert out == [files]


def test_records_of_another_schema_go_to_the_callers_store(spark, tmp_path):
    feed, own = str(tmp_path / "feed"), str(tmp_path / "own")
    _receive(spark, feed, (1, 0, {"sku": "a", "stock": "7"}), (2, 0, {"sku": "a", "stock": 8}), (3, 0, {"sku": "b", "stock": "many"}), (4, 0, {"stock": 1}))

    def store(batch, epoch_id):
        batch.select("sku", "stock").write.mode("overwrite").parquet(f"{own}/{epoch_id}")

    job = RecordUpsert(spark, feed, str(tmp_path / "job"), fields={"sku": "STRING", "stock": "INT"}, key="sku", writer=store)
    job.run()
    assert _rows(spark.read.parquet(f"{own}/0")) == [("a", 8)]
    assert {r.line_id: r.reason for r in job.rejects().collect()} == {3: "bad_type", 4: "missing_key"}
    cells = with_cells(spark.createDataFrame([("a", 7)], "sku string, stock int"), [], {"sku": "STRING", "stock": "INT"}, "sku")
    assert [(bytes(c.row_key), c.qualifier, bytes(c.value)) for c in cells.first().cells] == [(b"a", "stock", b"\0\0\0\x07")]


def test_a_rejected_line_ends_a_job_that_must_be_clean(spark, tmp_path):
    feed = str(tmp_path / "feed")
    _receive(spark, feed, (1, 0, {"id": 1}), (2, 0, '{"id": 2'))
    with pytest.raises(StreamingQueryException, match="malformed"):
        RecordUpsert(spark, feed, str(tmp_path / "job"), on_error="fail").run()
