"""Stateful streams over batches arriving in order equal the table jobs over the same batches."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from streamkeep.operators import text
from streamkeep.operators.log import distinct_messages
from streamkeep.sources.streams import log_stream
from streamkeep.sources.tables import read_feed
from streamkeep.streaming.stateful import EventWindowWordCount
from tests.conftest import assert_same_rows, spark_rows

N_BATCHES = 40


@pytest.fixture(scope="module")
def ordered_replay(spark, sf001, tmp_path_factory):
    """The first batches of chat_words, one file per batch, written in batch order."""
    folder = str(tmp_path_factory.mktemp("replay"))
    log = read_feed(spark, sf001, "topic_log").where(F.col("topic") == "chat_words")
    msgs = distinct_messages(log).where(F.col("batch_id") < N_BATCHES).cache()
    for b in sorted(r[0] for r in msgs.select("batch_id").distinct().collect()):
        msgs.where(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.02)
    return folder, msgs


def _stream(spark, folder):
    return log_stream(spark, folder, "chat_words", max_files_per_trigger=1)


def test_event_windows_stream_equals_table(spark, ordered_replay, tmp_path):
    folder, msgs = ordered_replay
    job = EventWindowWordCount(spark, _stream(spark, folder), str(tmp_path / "job"))
    job.run()
    payloads = msgs.select("batch_id", "log_time", F.btrim(F.col("value").cast("string"), F.lit("".join(map(chr, range(33))))).alias("payload"))
    expected, _late = text.event_window_counts(payloads, 60, 600)
    assert_same_rows(spark_rows(job.counts()), spark_rows(expected), "event windows")
