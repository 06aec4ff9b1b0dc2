"""Jobs that keep state between runs, against recounts of everything that had arrived."""

from __future__ import annotations

import json

import pytest

from streamkeep.operators import cells
from streamkeep.plans import cdc_jobs, cell_jobs, stream_jobs, text_jobs
from streamkeep.sources.tables import read_feed
from tests.conftest import assert_same_rows, duckdb_rows, spark_rows

LOG = "topic string, part_id int, msg_offset bigint, msg_key binary, value binary, log_time timestamp, batch_id bigint"


def _recount(changes: list[dict]) -> list[tuple]:
    """(batch, age, users) wherever the number of users of an age differs from the one before the batch."""
    best, counts, found = {}, {}, []
    by_batch = {}
    for c in changes:
        by_batch.setdefault(c["batch_id"], []).append(c)
    for batch in sorted(by_batch):
        for c in by_batch[batch]:
            order = (c["seq"] is not None, c["seq"] or 0, c["part_id"], c["msg_offset"], c["row_pos"])
            if c["id"] not in best or order > best[c["id"]][0]:
                best[c["id"]] = (order, c["op"], c["age"])
        now = {}
        for _, op, age in best.values():
            if op != "DELETE":
                now[age] = now.get(age, 0) + 1
        found += [(batch, age, now.get(age, 0)) for age in {*now, *counts} if now.get(age, 0) != counts.get(age, 0)]
        counts = now
    return found


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_live_age_counts_equal_a_recount_after_every_batch(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    changes = cdc_jobs.cdc_change_rows(spark, tables_dir).where("id is not null")
    expected = _recount([r.asDict() for r in changes.collect()])
    assert_same_rows(spark_rows(stream_jobs.cdc_live_age_counts(spark, tables_dir)), expected, "live counts")


def _change(offset: int, batch: int, seq: int, op: str, *rows: tuple) -> tuple:
    """A made-up change of table user."""
    data = [{"id": str(k), "name": "n", "age": age} for k, age in rows]
    value = json.dumps({"id": seq, "database": "d", "table": "user", "type": op, "data": data}).encode()
    return ("shop_binlog", 0, offset, None, value, None, batch)


JOBS = {
    "words total": (stream_jobs.word_count_running_total, stream_jobs.WORD_COUNT_RUNNING_TOTAL_SQL),
    "words first seen": (stream_jobs.word_first_seen, stream_jobs.WORD_FIRST_SEEN_SQL),
    "kiosks": (stream_jobs.kiosk_records_upsert, stream_jobs.KIOSK_RECORDS_UPSERT_SQL),
    "profiles": (cdc_jobs.cdc_user_profiles, cdc_jobs.CDC_USER_PROFILES_SQL),
    "state": (cdc_jobs.cdc_state_at_seq, cdc_jobs.CDC_STATE_AT_SEQ_SQL),
    "trends": (text_jobs.trending_words, text_jobs.TRENDING_WORDS_SQL),
    "repair": (cell_jobs.cells_sync_from_rows, cell_jobs.CELLS_SYNC_FROM_ROWS_SQL),
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_equals_its_sql(spark, name, tables, request):
    tables_dir = request.getfixturevalue(tables)
    job, sql = JOBS[name]
    assert_same_rows(spark_rows(job(spark, tables_dir)), duckdb_rows(tables_dir, sql), name)


def test_a_repaired_store_needs_no_repair(spark, sf001):
    rows, stored = read_feed(spark, sf001, "user_rows"), read_feed(spark, sf001, "user_cells")
    actions = cells.repair_actions(rows, stored)
    repaired = cells.apply_actions(stored, actions, 1 << 50)
    assert {r.action for r in actions.select("action").distinct().collect()} == {"put", "delete"}
    assert cells.repair_actions(rows, repaired).count() == 0
    assert repaired.where("family <> 'info'").count() == stored.where("family <> 'info'").count()
