"""Streams equal tables, and restarts neither lose nor repeat work."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from streamkeep.operators import text
from streamkeep.operators.progress import current_progress
from streamkeep.plans import cdc_jobs, stream_jobs
from streamkeep.session import new_run_dir
from streamkeep.sources.tables import read_feed
from streamkeep.streaming.jobs import LatestChanges, LineWordCount, RecordUpsert, ResumableWordCount
from streamkeep.streaming.sinks import write_distinct_lines, write_distinct_log
from tests.conftest import assert_same_rows, spark_rows


def test_line_word_count_stream_equals_table_for_any_trigger_size(spark, sf001):
    lines = read_feed(spark, sf001, "text_lines")
    table = spark_rows(text.word_counts(text.line_tokens(lines)))
    root = new_run_dir(spark, "test-lines")
    staged = write_distinct_lines(lines, f"{root}/lines", 5)
    for files in (1, 3):
        job = LineWordCount(spark, staged, f"{root}/run-{files}", max_files_per_trigger=files)
        job.run()
        assert_same_rows(spark_rows(job.counts()), table, f"{files} file(s) per trigger")


def _resumable(spark, sf001, root, log_path):
    history = read_feed(spark, sf001, "consumer_progress")
    return ResumableWordCount(spark, log_path, history, "wc-main", "chat_words", root)


def test_word_count_restart_after_failure_equals_one_run(spark, sf001):
    root = new_run_dir(spark, "test-restart")
    log_path = write_distinct_log(read_feed(spark, sf001, "topic_log"), f"{root}/log", 4)
    once = _resumable(spark, sf001, f"{root}/once", log_path)
    once.run()
    broken = _resumable(spark, sf001, f"{root}/broken", log_path)
    try:
        broken.run(fail_at=2)
        raise AssertionError("the injected failure did not stop the job")
    except Exception as err:
        assert "InjectedFailure" in str(err)
    broken.run()
    assert_same_rows(spark_rows(broken.counts()), spark_rows(once.counts()), "counts")
    cols = ["group_id", "topic", "part_id", "until_offset", "batch_id"]
    assert_same_rows(spark_rows(broken.progress().select(*cols)), spark_rows(once.progress().select(*cols)), "progress")


def test_progress_never_moves_backwards(spark, sf001):
    job = stream_jobs._resumable(spark, sf001, "test-progress")
    job.run()
    history = current_progress(read_feed(spark, sf001, "consumer_progress")).alias("h")
    after = job.progress().alias("a")
    joined = after.join(history, ["group_id", "topic", "part_id"])
    assert joined.where(F.col("a.until_offset") < F.col("h.until_offset")).count() == 0


def test_latest_changes_run_again_changes_nothing(spark, sf001):
    root = new_run_dir(spark, "test-latest")
    log_path = write_distinct_log(read_feed(spark, sf001, "topic_log"), f"{root}/log", 3)
    job = LatestChanges(spark, log_path, f"{root}/job")
    job.run()
    first = spark_rows(job.latest())
    job.run()
    assert_same_rows(spark_rows(job.latest()), first, "rerun on the same checkpoint")


def test_row_upsert_is_idempotent(spark, sf001):
    root = new_run_dir(spark, "test-upsert")
    lines = f"{sf001}/record_lines.parque[t]"
    job = RecordUpsert(spark, lines, f"{root}/once")
    job.run()
    base = read_feed(spark, sf001, "user_rows")
    once = job.rows_after(base)
    twice = RecordUpsert(spark, lines, f"{root}/again")
    twice.run()
    assert_same_rows(spark_rows(twice.rows_after(once)), spark_rows(once), "upsert applied twice")


def test_buffered_and_dataset_cell_upserts_agree(spark, sf001):
    assert_same_rows(
        spark_rows(stream_jobs.json_cells_upsert_buffered(spark, sf001)),
        spark_rows(stream_jobs.json_cells_upsert_dataset(spark, sf001)),
        "buffered vs dataset",
    )


def test_topic_subscription_from_latest_sees_only_new_files(spark, sf001, tmp_path):
    from streamkeep.streaming.jobs import TopicCopy

    log = read_feed(spark, sf001, "topic_log")
    archive = str(tmp_path / "log")
    log.where("batch_id < 100").write.mode("append").parquet(archive)
    job = TopicCopy(spark, archive, "chat_words", str(tmp_path / "job"), starting="latest", max_files_per_trigger=None)
    with pytest.raises(StreamingQueryException, match="injected"):
        job.run(fail_at=0)
    job.run()
    assert job.messages().count() == 0
    log.where("batch_id >= 100").write.mode("append").parquet(archive)
    job.run()
    expected = log.where("batch_id >= 100 AND topic = 'chat_words'").select("part_id", "msg_offset").distinct().count()
    assert job.messages().count() == expected


def test_kafka_shaped_source_gives_the_same_latest_changes(spark, sf001, tmp_path):
    """Rows in the columns of a Kafka source run through the same job as the archive."""
    from streamkeep.sources.streams import file_stream, kafka_as_log
    from streamkeep.schemas import flat_schema

    log = read_feed(spark, sf001, "topic_log").where("topic = 'shop_binlog'").distinct()
    kafka_rows = log.select(
        F.col("msg_key").alias("key"), "value", "topic", F.col("part_id").alias("partition"),
        F.col("msg_offset").alias("offset"), F.col("log_time").alias("timestamp"), "batch_id",
    )
    path = str(tmp_path / "kafka")
    kafka_rows.write.parquet(path)
    schema = flat_schema(
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, batch_id BIGINT"
    )
    stream = file_stream(spark, path, schema)
    source = kafka_as_log(stream, keep=("batch_id",))
    job = LatestChanges(spark, "", str(tmp_path / "job"), source=source)
    job.run()
    expected = cdc_jobs.cdc_latest_per_key_table(spark, sf001)
    assert_same_rows(spark_rows(job.latest().select(*expected.columns)), spark_rows(expected), "kafka-shaped")


def test_live_lines_without_ids_count_every_line(spark, tmp_path):
    from streamkeep.sources.streams import file_stream
    from streamkeep.schemas import flat_schema

    path = str(tmp_path / "socket")
    # Made-up socket lines: a repeated line must count twice, since live lines carry no id.
    spark.createDataFrame([("a b",), ("a b",), ("",)], "value string").coalesce(1).write.parquet(path)
    job = LineWordCount(spark, "", str(tmp_path / "job"), source=file_stream(spark, path, flat_schema("value STRING")))
    job.run()
    got = {(r["word"], r["count"]) for r in job.counts().collect()}
    assert got == {("a", 2), ("b", 2), ("", 1)}


def test_compacted_store_reads_the_same(spark, sf001, tmp_path):
    lines = read_feed(spark, sf001, "record_lines")
    staged = write_distinct_lines(lines, str(tmp_path / "lines"), 4)
    base = read_feed(spark, sf001, "user_rows")
    job = RecordUpsert(spark, staged, str(tmp_path / "job"), max_files_per_trigger=2)
    job.run()
    before = spark_rows(job.rows_after(base))
    job.compact(base)
    assert_same_rows(spark_rows(job.rows_after(base)), before, "after compaction")
    cells = RecordUpsert(spark, staged, str(tmp_path / "cells"), target="cells", max_files_per_trigger=2)
    cells.run()
    from streamkeep.operators.cells import current_cells

    stored = current_cells(read_feed(spark, sf001, "user_cells"))
    before_cells = spark_rows(cells.cells_after(stored))
    cells.compact(stored)
    assert_same_rows(spark_rows(cells.cells_after(stored)), before_cells, "cells after compaction")


def test_graceful_stop_drains_and_restart_continues(spark, sf001, tmp_path):
    log_path = write_distinct_log(read_feed(spark, sf001, "topic_log"), str(tmp_path / "log"), 4)
    once = _resumable(spark, sf001, str(tmp_path / "once"), log_path)
    once.run()
    stopped = _resumable(spark, sf001, str(tmp_path / "stopped"), log_path)
    stopped.run(stop_after=1)
    written = {r.epoch for r in spark.read.parquet(stopped.progress_dir).select("epoch").distinct().collect()}
    assert written - {-1} == {0}
    stopped.run()
    assert_same_rows(spark_rows(stopped.counts()), spark_rows(once.counts()), "counts after a graceful stop")


def test_clean_base_keeps_each_message_once_under_heavy_copies(spark, tmp_path):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2)
    # Made-up log: one message stored 20,000 times next to 50 single messages.
    rows = [("t", 0, 7, None, b"hot", t0, 1)] * 20_000 + [("t", 1, o, None, b"x", t0, o % 5) for o in range(50)]
    schema = "topic string, part_id int, msg_offset bigint, msg_key binary, value binary, log_time timestamp, batch_id bigint"
    log = spark.createDataFrame(rows, schema).repartition(4)
    path = write_distinct_log(log, str(tmp_path / "clean"), 4)
    written = spark.read.parquet(path)
    assert written.count() == 51
    assert written.where("part_id = 0 AND msg_offset = 7").count() == 1
