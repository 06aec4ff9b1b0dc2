"""Jobs over the archived message log: payloads, copies, gaps, lateness and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.operators import log as log_ops
from streamkeep.operators import sketches
from streamkeep.operators.progress import high_water_marks
from streamkeep.operators.reuse import reuse
from streamkeep.plans.sql_fragments import trim_sql
from streamkeep.session import new_run_dir
from streamkeep.sources.tables import read_feed
from streamkeep.streaming.sinks import write_distinct_log

# Ingest cap of the resumable word count: 2,000 records per second per partition over 5-second batches.
RECORDS_PER_SECOND_PER_PARTITION = 2_000
BATCH_SECONDS = 5
CAP_PER_BATCH = RECORDS_PER_SECOND_PER_PARTITION * BATCH_SECONDS
# Messages of the first batch over all partitions: 5,000 a second for 5 seconds.
FIRST_BATCH = 25_000


def message_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message once with its trimmed text payload."""
    return log_ops.payloads(read_feed(spark, tables_dir, "topic_log"))


def log_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stored more than once and their number of copies."""
    return log_ops.duplicates(read_feed(spark, tables_dir, "topic_log")).select(
        "topic", "part_id", "msg_offset", "batch_id", "copies"
    )


def log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log with each message once, partitioned by topic, and read it back."""
    path = f"{new_run_dir(spark, 'log_dedup')}/log"
    write_distinct_log(read_feed(spark, tables_dir, "topic_log"), path)
    return spark.read.parquet(path).select(*log_ops.LOG_COLUMNS)


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges inside each log partition."""
    return log_ops.offset_gaps(read_feed(spark, tables_dir, "topic_log"))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages more than a minute older than an earlier message of their partition."""
    return log_ops.late_messages(read_feed(spark, tables_dir, "topic_log"))


def batch_partition_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, bytes and null values per batch, topic and partition, against the ingest cap."""
    return log_ops.batch_partition_volume(read_feed(spark, tables_dir, "topic_log"), CAP_PER_BATCH)


def key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five hottest message keys of each topic."""
    return log_ops.key_skew(read_feed(spark, tables_dir, "topic_log"))


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, messages, copies, batches and producer times per topic partition."""
    return log_ops.partition_summary(read_feed(spark, tables_dir, "topic_log"))


def batch_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches more than three standard deviations above their topic's mean volume."""
    return log_ops.batch_volume_anomalies(read_feed(spark, tables_dir, "topic_log"))


def rate_capped_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chat_words backlog split into triggers of at most 10,000 messages per partition, the first of 25,000 over all."""
    return log_ops.capped_batches(read_feed(spark, tables_dir, "topic_log"), "chat_words", CAP_PER_BATCH, FIRST_BATCH).select(
        "trigger_no", "part_id", "n_messages", "first_offset", "last_offset"
    )


def approx_message_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate payload-size percentiles and exact maximum per topic."""
    log = read_feed(spark, tables_dir, "topic_log").where(F.col("value").isNotNull())
    sizes = log_ops.distinct_messages(log.withColumn("size", F.octet_length("value")), ["size"])
    return sketches.size_quantiles(sizes, ["topic"], "size")


def offset_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive end offset per batch and partition; every stored message counts."""
    return high_water_marks(read_feed(spark, tables_dir, "topic_log")).select(
        "batch_id", "topic", "part_id", "until_offset"
    )


def cdc_rate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-topic message-rate forecast for the next twelve batches, with a burst-aware cap."""
    log = read_feed(spark, tables_dir, "topic_log")
    partitions = reuse(log.groupBy("topic").agg(F.count_distinct("part_id").alias("n_partitions")))
    return log_ops.forecast_volume(reuse(log_ops.batch_counts(log)), partitions)


# DuckDB queries stating the same results, over the tables registered as views under their names.

MESSAGE_PAYLOADS_SQL = f"""
SELECT DISTINCT topic, part_id, msg_offset, batch_id, {trim_sql('decode(value)')} AS payload FROM topic_log
"""

LOG_DUPLICATES_SQL = """
SELECT topic, part_id, msg_offset, any_value(batch_id) AS batch_id, count(*) AS copies
FROM topic_log GROUP BY topic, part_id, msg_offset HAVING count(*) > 1
"""

LOG_DEDUP_SQL = """
SELECT DISTINCT topic, part_id, msg_offset, msg_key, value, log_time, batch_id FROM topic_log
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, part_id, msg_offset FROM topic_log),
l AS (SELECT *, lag(msg_offset) OVER (PARTITION BY topic, part_id ORDER BY msg_offset) AS prev FROM o)
SELECT topic, part_id, prev + 1 AS gap_start, msg_offset - 1 AS gap_end, msg_offset - prev - 1 AS missing
FROM l WHERE msg_offset > prev + 1
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, batch_id, log_time FROM topic_log),
w AS (
  SELECT *, max(log_time) OVER (PARTITION BY topic, part_id ORDER BY msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m
)
SELECT topic, part_id, msg_offset, batch_id, log_time, prior_max,
       (epoch_us(prior_max) - epoch_us(log_time)) // 1000 AS lateness_ms
FROM w WHERE epoch_us(prior_max) - epoch_us(log_time) > 60000000
"""

BATCH_PARTITION_VOLUME_SQL = """
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, batch_id, value FROM topic_log)
SELECT batch_id, topic, part_id, count(*) AS n_messages,
       coalesce(sum(octet_length(value)), 0) AS n_bytes,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       count(*) > 10000 AS over_cap
FROM m GROUP BY batch_id, topic, part_id
"""

KEY_SKEW_SQL = """
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_key FROM topic_log),
t AS (SELECT topic, count(*) AS n_topic FROM m GROUP BY topic),
k AS (
  SELECT topic, msg_key, count(*) AS n_messages, count(DISTINCT part_id) AS n_partitions
  FROM m WHERE msg_key IS NOT NULL GROUP BY topic, msg_key
),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n_messages DESC, msg_key ASC) AS rnk FROM k)
SELECT r.topic, CAST(rnk AS INTEGER) AS rank, msg_key, n_messages, n_messages / n_topic AS share, n_partitions
FROM r JOIN t ON r.topic = t.topic WHERE rnk <= 5
"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, part_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS n_messages, count(*) AS n_rows,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       min(log_time) AS min_log_time, max(log_time) AS max_log_time
FROM topic_log GROUP BY topic, part_id
"""

BATCH_VOLUME_ANOMALIES_SQL = """
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, batch_id FROM topic_log),
c AS (SELECT topic, batch_id, count(*) AS n FROM m GROUP BY topic, batch_id),
s AS (SELECT topic, avg(n) AS mean, stddev_pop(n) AS sd FROM c GROUP BY topic)
SELECT c.topic, batch_id, n, mean, sd, (n - mean) / sd AS z
FROM c JOIN s ON c.topic = s.topic WHERE sd > 0 AND (n - mean) / sd > 3
"""

RATE_CAPPED_BATCHES_SQL = """
WITH o AS (SELECT DISTINCT part_id, msg_offset FROM topic_log WHERE topic = 'chat_words'),
n AS (SELECT part_id, count(*) AS n, least(greatest(25000 * count(*) // (SELECT count(*) FROM o), 1), 10000, count(*)) AS f FROM o GROUP BY part_id),
p AS (SELECT *, row_number() OVER (PARTITION BY part_id ORDER BY msg_offset) AS pos FROM o JOIN n USING (part_id)),
r AS (SELECT *, CASE WHEN pos <= f THEN 0 ELSE (pos - f - 1) // 10000 + 1 END AS trigger_no FROM p)
SELECT CAST(trigger_no AS BIGINT) AS trigger_no, part_id, count(*) AS n_messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM r GROUP BY trigger_no, part_id
"""

OFFSET_HIGH_WATER_SQL = """
SELECT batch_id, topic, part_id, max(msg_offset) + 1 AS until_offset FROM topic_log GROUP BY batch_id, topic, part_id
"""
