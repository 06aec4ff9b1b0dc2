"""Cells, keyed rows and consumer progress on made-up tables."""

from __future__ import annotations

import datetime as dt

from streamkeep.operators import cells, progress

T0 = dt.datetime(2026, 3, 2)
LOG_SCHEMA = "topic string, part_id int, msg_offset bigint, msg_key binary, value binary, log_time timestamp, batch_id bigint"
PROGRESS_SCHEMA = "group_id string, topic string, part_id int, until_offset bigint, saved_at timestamp, batch_id bigint"


def test_stored_cells_read_back_as_rows(spark):
    stored = spark.createDataFrame(
        [(bytes.fromhex("00000007"), "info", "age", bytes.fromhex("00000029"), 1)],
        "row_key binary, family string, qualifier string, value binary, version bigint",
    )
    rows = cells.cells_to_rows(cells.current_cells(stored)).collect()
    assert [(r["id"], r["age"]) for r in rows] == [(7, 41)]


def _log(spark, rows):
    return spark.createDataFrame([("t", p, o, None, b"x", T0, b) for p, o, b in rows], LOG_SCHEMA)


def test_high_water_marks_and_resume(spark):
    log = _log(spark, [(0, o, 0) for o in range(5)] + [(0, o, 1) for o in range(5, 8)] + [(1, 3, 0)])
    marks = {(r["batch_id"], r["part_id"]): r["until_offset"] for r in progress.high_water_marks(log).collect()}
    assert marks == {(0, 0): 5, (1, 0): 8, (0, 1): 4}
    saved = spark.createDataFrame([("g", "t", 0, 5, T0, 0), (None, "t", 0, 7, T0, 0), ("g", "other", 1, 9, T0, 0)], PROGRESS_SCHEMA)
    unread = sorted((r["part_id"], r["msg_offset"]) for r in progress.unread(log, saved, "g", "t").collect())
    assert unread == [(0, 5), (0, 6), (0, 7), (1, 3)]
    unread_null = sorted(r["msg_offset"] for r in progress.unread(log, saved, None, "t").where("part_id = 0").collect())
    assert unread_null == [7]


def test_progress_keeps_idle_partitions_and_separates_groups(spark):
    history = spark.createDataFrame(
        [("g", "t", 0, 5, T0, 0), ("g", "t", 1, 3, T0, 0), ("g", "t", 0, 9, T0 + dt.timedelta(seconds=5), 1),
         (None, "t", 0, 2, T0, 0), ("g", "u", 0, 4, T0, 0), ("g", "t", 0, 9, T0 + dt.timedelta(seconds=5), 1)],
        PROGRESS_SCHEMA,
    )
    current = {(r["group_id"], r["topic"], r["part_id"]): r["until_offset"] for r in progress.current_progress(history).collect()}
    assert current == {("g", "t", 0): 9, ("g", "t", 1): 3, (None, "t", 0): 2, ("g", "u", 0): 4}


def test_regressions_flag_backward_saves(spark):
    # Made-up progress history: the save of batch 2 moves partition 0 back from 9 to 7.
    history = spark.createDataFrame(
        [("g", "t", 0, 5, T0, 0), ("g", "t", 0, 9, T0, 1), ("g", "t", 0, 7, T0, 2), ("g", "t", 1, 3, T0, 0),
         (None, "t", 0, 2, T0, 3), ("g", "t", 0, 9, T0, 1)],
        PROGRESS_SCHEMA,
    )
    rows = [(r["group_id"], r["part_id"], r["batch_id"], r["until_offset"], r["prior_max"]) for r in progress.regressions(history).collect()]
    assert rows == [("g", 0, 2, 7, 9)]


def test_kafka_start_offsets_from_saved_progress(spark):
    history = spark.createDataFrame(
        [("g", "t", 0, 5, T0, 0), ("g", "t", 0, 9, T0, 1), ("g", "t", 2, 4, T0, 0), ("other", "t", 1, 7, T0, 0)],
        PROGRESS_SCHEMA,
    )
    starts = progress.starting_offsets(progress.positions(history, "g", "t"), "t", [0, 1, 2])
    assert starts == {"t": {"0": 9, "1": -2, "2": 4}}
