"""Jobs over consumer progress: current offsets, lag, range checks and resume sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamkeep.operators import progress
from streamkeep.plans.sql_fragments import PROGRESS_CURRENT_CTE, RESUME_CTE
from streamkeep.sources.tables import read_feed

WORD_COUNT_GROUP = "wc-main"
CHAT_TOPIC = "chat_words"


def progress_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current saved offset per group, topic and partition."""
    return progress.current_progress(read_feed(spark, tables_dir, "consumer_progress"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group is behind the end of each log partition."""
    return progress.consumer_lag(
        read_feed(spark, tables_dir, "topic_log"), read_feed(spark, tables_dir, "consumer_progress")
    )


def progress_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved offsets a resume cannot use as they are."""
    return progress.out_of_range(
        read_feed(spark, tables_dir, "topic_log"), read_feed(spark, tables_dir, "consumer_progress")
    )


def resume_from_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages group wc-main still has to read from chat_words."""
    return progress.unread(
        read_feed(spark, tables_dir, "topic_log"),
        read_feed(spark, tables_dir, "consumer_progress"),
        WORD_COUNT_GROUP,
        CHAT_TOPIC,
    ).select("part_id", "msg_offset", "batch_id")


def progress_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved offsets that moved backwards against an earlier save of the same partition."""
    return progress.regressions(read_feed(spark, tables_dir, "consumer_progress"))


def consumer_lag_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old, in producer time, the next unread message of each group and partition is."""
    return progress.lag_seconds(
        read_feed(spark, tables_dir, "topic_log"), read_feed(spark, tables_dir, "consumer_progress")
    )


# DuckDB queries stating the same results, over the tables registered as views under their names.

PROGRESS_CURRENT_SQL = f"WITH {PROGRESS_CURRENT_CTE} SELECT * FROM progress_current"

RESUME_FROM_PROGRESS_SQL = f"WITH {PROGRESS_CURRENT_CTE}, {RESUME_CTE} SELECT part_id, msg_offset, batch_id FROM wc_unread"

PROGRESS_OUT_OF_RANGE_SQL = f"""
WITH {PROGRESS_CURRENT_CTE},
b AS (SELECT topic, part_id, min(msg_offset) AS lo, max(msg_offset) AS hi FROM topic_log GROUP BY topic, part_id),
c AS (
  SELECT p.group_id, p.topic, p.part_id, p.until_offset,
    CASE WHEN p.topic NOT IN (SELECT DISTINCT topic FROM topic_log) THEN 'no_topic'
         WHEN b.lo IS NULL THEN 'no_partition'
         WHEN p.until_offset < b.lo THEN 'before_start'
         WHEN p.until_offset > b.hi + 1 THEN 'after_end' END AS reason
  FROM progress_current p LEFT JOIN b ON b.topic = p.topic AND b.part_id = p.part_id
)
SELECT * FROM c WHERE reason IS NOT NULL
"""

CONSUMER_LAG_SQL = f"""
WITH {PROGRESS_CURRENT_CTE},
b AS (SELECT topic, part_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS log_end FROM topic_log GROUP BY topic, part_id),
g AS (SELECT DISTINCT group_id, topic FROM progress_current WHERE topic IN (SELECT topic FROM b)),
r AS (
  SELECT g.group_id, g.topic, b.part_id, c.until_offset IS NOT NULL AS has_progress,
         coalesce(c.until_offset, b.first_offset) AS committed, b.log_end
  FROM g JOIN b ON g.topic = b.topic
  LEFT JOIN progress_current c ON c.topic = g.topic AND c.part_id = b.part_id AND c.group_id IS NOT DISTINCT FROM g.group_id
),
m AS (SELECT DISTINCT topic, part_id, msg_offset FROM topic_log)
SELECT r.group_id, r.topic, r.part_id, has_progress, committed, log_end,
       greatest(log_end - committed, 0) AS lag_offsets,
       (SELECT count(*) FROM m WHERE m.topic = r.topic AND m.part_id = r.part_id AND m.msg_offset >= r.committed) AS lag_messages
FROM r
"""

PROGRESS_REGRESSIONS_SQL = """
WITH s AS (SELECT DISTINCT group_id, topic, part_id, until_offset, saved_at, batch_id FROM consumer_progress),
w AS (
  SELECT *, max(until_offset) OVER (PARTITION BY group_id, topic, part_id ORDER BY batch_id, saved_at, until_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM s
)
SELECT group_id, topic, part_id, batch_id, saved_at, until_offset, prior_max FROM w WHERE until_offset < prior_max
"""

CONSUMER_LAG_SECONDS_SQL = f"""
WITH lag AS ({CONSUMER_LAG_SQL}),
m AS (SELECT DISTINCT topic, part_id, msg_offset, log_time FROM topic_log),
head AS (SELECT topic, part_id, max(log_time) AS head_time FROM m GROUP BY topic, part_id),
u AS (
  SELECT l.group_id, l.topic, l.part_id, min(m.msg_offset) AS next_offset,
         arg_min(m.log_time, m.msg_offset) AS next_time, count(*) AS unread
  FROM lag l JOIN m ON m.topic = l.topic AND m.part_id = l.part_id AND m.msg_offset >= l.committed
  GROUP BY l.group_id, l.topic, l.part_id
)
SELECT u.group_id, u.topic, u.part_id, next_offset, next_time, head_time, unread,
       greatest((epoch_us(head_time) - epoch_us(next_time)) // 1000000, 0) AS lag_seconds
FROM u JOIN head h ON h.topic = u.topic AND h.part_id = u.part_id
"""
