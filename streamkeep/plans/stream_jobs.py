"""Streaming jobs replayed over the archived feeds.

The archive is the replayable stand-in for the socket and the topic: a job first writes
the feed once without stored copies (the clean base), then streams it with a capped
number of files per micro-batch, so the job runs batch after batch with a checkpoint
exactly as it would against a live source. Jobs whose outputs are idempotent upserts
(record upserts) or keep each row once (stream reads) stream the raw table directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamkeep.operators.cells import current_cells
from streamkeep.operators.records import USER_TYPES
from streamkeep.plans import cdc_jobs, text_jobs
from streamkeep.plans.cdc_jobs import CDC_TOPIC, LATEST_COLUMNS, USER_TABLE
from streamkeep.plans.sql_fragments import (
    CURRENT_CELLS_CTE,
    PROGRESS_CURRENT_CTE,
    RECORDS_CTE,
    RESUME_CTE,
    be32_sql,
    tokens_sql,
    trim_sql,
)
from streamkeep.schemas import flat_schema
from streamkeep.session import new_run_dir
from streamkeep.sources.tables import FEED_SCHEMAS, read_feed, stream_path
from streamkeep.streaming.batches import InjectedFailure, init_epochs, write_epoch
from streamkeep.streaming.jobs import (
    ORDER_SCHEMA,
    RECORD_ORDER,
    ChangeMirror,
    LatestChanges,
    LineCopy,
    LineWordCount,
    RecordUpsert,
    ResumableWordCount,
    TopicCopy,
)
from streamkeep.streaming.kept_table import KeptTable
from streamkeep.streaming.live import LiveCounts, WordTotals, replay_in_order
from streamkeep.streaming.sinks import write_distinct_lines, write_distinct_log

WORD_COUNT_GROUP = "wc-main"
CHAT_TOPIC = "chat_words"
# The archive is rewritten in files of about this many rows, and a replay takes a file per core and
# micro-batch, so micro-batches fill the cluster and their number grows with the data.
# The restart jobs take one file each time and have a few files at least, so that the stop and the
# failure fall between batches of one run.
ROWS_PER_FILE = 1_000_000
RESTART_FILES = 1
LEAST_FILES = 4


def _files_per_batch(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _replay_files(rows: int, rows_per_file: int | None = None) -> int:
    return max(LEAST_FILES, -(-rows // (rows_per_file or ROWS_PER_FILE)))


def _clean_log(spark: SparkSession, tables_dir: str, run_dir: str) -> str:
    log = read_feed(spark, tables_dir, "topic_log")
    return write_distinct_log(log, f"{run_dir}/clean_log", _replay_files(log.count()))


def _clean_lines(spark: SparkSession, tables_dir: str, name: str, run_dir: str) -> str:
    lines = read_feed(spark, tables_dir, name)
    return write_distinct_lines(lines, f"{run_dir}/clean_lines", _replay_files(lines.count()))


def _run_through_stops(run) -> None:
    """Run a job three times on one checkpoint: stopped gracefully after its first
    micro-batch, restarted and failed after the outputs of its next micro-batch (before
    its progress), then restarted to the end."""
    run(stop_after=1)
    try:
        run(fail_at=2)
    except Exception as err:  # the streaming query reports the injected failure wrapped
        if InjectedFailure.__name__ not in str(err):
            raise
    else:
        raise RuntimeError("the run ended before the micro-batch that was to fail")
    run()


def socket_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count per 15-second batch of the line feed, read as a stream with a preview per batch."""
    run_dir = new_run_dir(spark, "socket_word_count")
    lines = _clean_lines(spark, tables_dir, "text_lines", run_dir)
    job = LineWordCount(spark, lines, run_dir, max_files_per_trigger=_files_per_batch(spark))
    job.run()
    return job.counts()


def line_stream_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line feed read as a stream from its start, each line once."""
    job = LineCopy(spark, stream_path(tables_dir, "text_lines"), new_run_dir(spark, "line_stream_read"))
    job.run()
    return job.lines()


def log_topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic chat_words subscribed from the earliest position, each message once."""
    job = TopicCopy(spark, stream_path(tables_dir, "topic_log"), CHAT_TOPIC, new_run_dir(spark, "log_topic_read"))
    job.run()
    return job.messages().select("topic", "part_id", "msg_offset", "batch_id", "msg_key", "value", "log_time")


def _resumable(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    group: str = WORD_COUNT_GROUP,
    history: DataFrame | None = None,
    files: int | None = None,
    track_outputs: bool = False,
) -> ResumableWordCount:
    run_dir = new_run_dir(spark, name)
    if history is None:
        history = read_feed(spark, tables_dir, "consumer_progress")
    log_path = _clean_log(spark, tables_dir, run_dir)
    return ResumableWordCount(
        spark,
        log_path,
        history,
        group,
        CHAT_TOPIC,
        run_dir,
        max_files_per_trigger=files or _files_per_batch(spark),
        track_outputs=track_outputs,
    )


def message_word_count_resumable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch chat_words word count for group wc-main, resuming from and saving progress."""
    job = _resumable(spark, tables_dir, "message_word_count_resumable")
    job.run()
    return job.counts()


def word_count_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resumable word count, failed after writing a batch's counts and restarted."""
    job = _resumable(spark, tables_dir, "word_count_restart", files=RESTART_FILES)
    _run_through_stops(job.run)
    return job.counts()


def progress_after_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The progress table after the resumable word count consumed all of chat_words."""
    job = _resumable(spark, tables_dir, "progress_after_run")
    job.run()
    return job.progress().select("group_id", "topic", "part_id", "until_offset", "batch_id")


def stream_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per batch seen by the word count and by the progress output of one stream."""
    empty = spark.createDataFrame([], FEED_SCHEMAS["consumer_progress"])
    job = _resumable(spark, tables_dir, "stream_fan_out", group="fan-out", history=empty, track_outputs=True)
    job.run()
    return job.fan_out_counts()


def _latest(spark: SparkSession, tables_dir: str, name: str, files: int | None = None) -> LatestChanges:
    run_dir = new_run_dir(spark, name)
    log_path = _clean_log(spark, tables_dir, run_dir)
    return LatestChanges(
        spark,
        log_path,
        run_dir,
        USER_TABLE,
        CDC_TOPIC,
        max_files_per_trigger=files or _files_per_batch(spark),
    )


def cdc_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest change per batch and key of table user, streamed from topic shop_binlog of the archived log."""
    archive = stream_path(tables_dir, "topic_log")
    job = LatestChanges(
        spark,
        archive,
        new_run_dir(spark, "cdc_latest_per_key"),
        USER_TABLE,
        CDC_TOPIC,
        max_files_per_trigger=_files_per_batch(spark),
        by_topic=False,
    )
    job.run()
    return job.latest().select(*LATEST_COLUMNS)


def cdc_latest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-change job, failed mid-run and restarted on its checkpoint."""
    job = _latest(spark, tables_dir, "cdc_latest_restart", files=RESTART_FILES)
    _run_through_stops(job.run)
    return job.latest().select(*LATEST_COLUMNS)


def cdc_mirror_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table user_rows after the change feed of table user was applied as a stream,
    inserts, updates and deletes merged in one step per micro-batch."""
    archive = stream_path(tables_dir, "topic_log")
    base = read_feed(spark, tables_dir, "user_rows")
    job = ChangeMirror(
        spark,
        archive,
        new_run_dir(spark, "cdc_mirror_rows"),
        USER_TABLE,
        CDC_TOPIC,
        max_files_per_trigger=_files_per_batch(spark),
        base=base,
    )
    job.run()
    return job.rows_after(base)


def _upsert(spark: SparkSession, tables_dir: str, name: str, target: str, staged: bool = False) -> RecordUpsert:
    run_dir = new_run_dir(spark, name)
    path = _clean_lines(spark, tables_dir, "record_lines", run_dir) if staged else stream_path(tables_dir, "record_lines")
    if target == "rows":
        table = read_feed(spark, tables_dir, "user_rows")
    else:
        table = current_cells(read_feed(spark, tables_dir, "user_cells"))
    return RecordUpsert(spark, path, run_dir, target=target, max_files_per_trigger=_files_per_batch(spark), table=table)


def json_rows_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table user_rows after upserting the decoded record stream by id."""
    job = _upsert(spark, tables_dir, "json_rows_upsert", "rows")
    job.run()
    return job.rows_after(job.table)


def upsert_stream_equals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed-row upsert replayed from several files, one micro-batch each."""
    job = _upsert(spark, tables_dir, "upsert_stream_equals_table", "rows", staged=True)
    job.run()
    return job.rows_after(job.table)


KIOSK_FIELDS = {"source": "STRING", **USER_TYPES}
KIOSK_KEY = ["source", "id"]


def kiosk_records_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest record that each kiosk sent for each user, in a store that the job's caller writes.

    The store keeps every micro-batch under its number, so writing one again replaces what it wrote before.
    """
    run_dir = new_run_dir(spark, "kiosk_records_upsert")
    columns = ", ".join(f"{name} {kind}" for name, kind in KIOSK_FIELDS.items())
    schema = StructType(flat_schema(columns).fields + ORDER_SCHEMA.fields)
    store = KeptTable(spark, f"{run_dir}/store", f"{run_dir}/store/written", schema, KIOSK_KEY, RECORD_ORDER)
    init_epochs(spark, store.written_dir, schema)
    job = RecordUpsert(
        spark,
        stream_path(tables_dir, "record_lines"),
        run_dir,
        max_files_per_trigger=_files_per_batch(spark),
        fields=KIOSK_FIELDS,
        key=KIOSK_KEY,
        writer=lambda batch, epoch_id: write_epoch(batch, store.written_dir, epoch_id),
    )
    job.run()
    return store.merged(spark.createDataFrame([], flat_schema(columns))).drop(*RECORD_ORDER)


def _replayed(spark: SparkSession, tables_dir: str, topic: str, job: type) -> LiveCounts | WordTotals:
    """A job that keeps state, run on the archived log as it arrived, in deliveries that keep all cores busy."""
    run_dir = new_run_dir(spark, job.__name__)
    log = read_feed(spark, tables_dir, "topic_log").where(F.col("topic") == topic)
    live = job(spark, f"{run_dir}/feed", run_dir)
    replay_in_order(log, live.log_path, live.run, ROWS_PER_FILE * spark.sparkContext.defaultParallelism)
    return live


def cdc_live_age_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of current users of an age after each batch that changed it."""
    return _replayed(spark, tables_dir, CDC_TOPIC, LiveCounts).counts()


def word_count_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chat_words word's running total after every batch it occurs in, from state kept between runs."""
    return _replayed(spark, tables_dir, CHAT_TOPIC, WordTotals).totals()


def word_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first batch of every chat_words word and its count there, from state kept between runs."""
    return _replayed(spark, tables_dir, CHAT_TOPIC, WordTotals).first_seen()


def json_cells_upsert_buffered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell store after chunked per-partition writes of the decoded record stream."""
    job = _upsert(spark, tables_dir, "json_cells_upsert_buffered", "cells_chunked")
    job.run()
    return job.cells_after(job.table)


def json_cells_upsert_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell store after one dataset write of cells per micro-batch."""
    job = _upsert(spark, tables_dir, "json_cells_upsert_dataset", "cells")
    job.run()
    return job.cells_after(job.table)



# DuckDB queries stating the same results, over the tables registered as views under their names.

SOCKET_WORD_COUNT_SQL = text_jobs.SOCKET_WORD_COUNT_SQL

LINE_STREAM_READ_SQL = "SELECT DISTINCT line_id, batch_id, value FROM text_lines"

LOG_TOPIC_READ_SQL = """
SELECT DISTINCT topic, part_id, msg_offset, batch_id, msg_key, value, log_time FROM topic_log WHERE topic = 'chat_words'
"""

MESSAGE_WORD_COUNT_RESUMABLE_SQL = f"""
WITH {PROGRESS_CURRENT_CTE}, {RESUME_CTE},
toks AS (SELECT batch_id, {tokens_sql(trim_sql('decode(value)'))} AS toks FROM wc_unread WHERE value IS NOT NULL)
SELECT batch_id, word, count(*) AS count FROM (SELECT batch_id, unnest(toks) AS word FROM toks) GROUP BY batch_id, word
"""

WORD_COUNT_RESTART_SQL = MESSAGE_WORD_COUNT_RESUMABLE_SQL

PROGRESS_AFTER_RUN_SQL = f"""
WITH {PROGRESS_CURRENT_CTE}, {RESUME_CTE},
moved AS (SELECT part_id, max(msg_offset) + 1 AS until_offset, max(batch_id) AS batch_id FROM wc_unread GROUP BY part_id)
SELECT group_id, topic, part_id, until_offset, batch_id FROM progress_current
WHERE NOT (coalesce(group_id = 'wc-main', false) AND topic = 'chat_words' AND part_id IN (SELECT part_id FROM moved))
UNION ALL
SELECT 'wc-main', 'chat_words', part_id, until_offset, batch_id FROM moved
"""

STREAM_FAN_OUT_SQL = """
SELECT batch_id, count(*) AS n_counted, count(*) AS n_marked
FROM (SELECT DISTINCT part_id, msg_offset, batch_id FROM topic_log WHERE topic = 'chat_words') GROUP BY batch_id
"""

CDC_LATEST_PER_KEY_SQL = cdc_jobs.CDC_LATEST_PER_KEY_SQL

CDC_LATEST_RESTART_SQL = cdc_jobs.CDC_LATEST_PER_KEY_SQL

JSON_ROWS_UPSERT_SQL = f"""
WITH {RECORDS_CTE},
w AS (
  SELECT CAST(id AS BIGINT) AS id, name, age, address FROM records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, arrived_at DESC, line_id DESC) = 1
)
SELECT * FROM w
UNION ALL
SELECT id, name, age, address FROM user_rows WHERE id NOT IN (SELECT id FROM w)
"""

UPSERT_STREAM_EQUALS_TABLE_SQL = JSON_ROWS_UPSERT_SQL

JSON_CELLS_UPSERT_BUFFERED_SQL = f"""
WITH {RECORDS_CTE}, {CURRENT_CELLS_CTE},
k AS (SELECT * FROM records WHERE id IS NOT NULL),
written AS (
  SELECT {be32_sql('id')} AS row_key, 'info' AS family, q.qualifier, q.value, batch_id, arrived_at, line_id
  FROM k, (SELECT 'name' AS qualifier, encode(k.name) AS value
           UNION ALL SELECT 'age', {be32_sql('k.age')}
           UNION ALL SELECT 'address', encode(k.address)) q
  WHERE q.value IS NOT NULL
),
fresh AS (
  SELECT row_key, family, qualifier, value FROM written
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY batch_id DESC, arrived_at DESC, line_id DESC) = 1
)
SELECT * FROM fresh
UNION ALL
SELECT c.row_key, c.family, c.qualifier, c.value FROM cells_now c
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.row_key = c.row_key AND f.family = c.family AND f.qualifier = c.qualifier)
"""

JSON_CELLS_UPSERT_DATASET_SQL = JSON_CELLS_UPSERT_BUFFERED_SQL

CDC_MIRROR_ROWS_SQL = cdc_jobs.CDC_APPLY_TO_ROWS_SQL

KIOSK_RECORDS_UPSERT_SQL = f"""
WITH {RECORDS_CTE},
k AS (SELECT json_extract_string(t, '$.source') AS source, * FROM rec_class WHERE reason IS NULL)
SELECT source, id, name, age, address FROM k WHERE source IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY batch_id DESC, arrived_at DESC, line_id DESC) = 1
"""

WORD_COUNT_RUNNING_TOTAL_SQL = text_jobs.WORD_COUNT_RUNNING_TOTAL_SQL

WORD_FIRST_SEEN_SQL = text_jobs.WORD_FIRST_SEEN_SQL
