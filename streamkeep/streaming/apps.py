"""The streaming jobs wired to live sources.

Each function builds a job from a socket or Kafka source, runs it batch after batch
with a processing-time trigger and blocks until the query stops. They are the live
counterparts of the archive replays in ``streamkeep.plans.stream_jobs``; the handlers
are the same, only the source differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.operators.progress import positions, starting_offsets
from streamkeep.sources.streams import kafka_as_log, kafka_stream_options, socket_stream
from streamkeep.streaming.jobs import LatestChanges, LineWordCount, RecordUpsert, ResumableWordCount
from streamkeep.streaming.live import WordTotals
from streamkeep.streaming.stateful import EventWindowWordCount

# Ingest settings of the resumable word count: 2,000 records per second per partition over
# 5-second batches; the change feed and the record upserts also use 5-second batches, the
# socket word count and the SQL upsert 15-second batches.
RECORDS_PER_SECOND_PER_PARTITION = 2_000
WORD_COUNT_BATCH_SECONDS = 5
SOCKET_BATCH_SECONDS = 15
CHANGE_FEED_BATCH_SECONDS = 5


def _every(seconds: int) -> dict:
    return {"processingTime": f"{seconds} seconds"}


def socket_word_count(
    spark: SparkSession, host: str, port: int, root: str, batch_seconds: int = SOCKET_BATCH_SECONDS
) -> LineWordCount:
    """Count words of each batch of lines from a socket, previewing every batch."""
    job = LineWordCount(spark, "", root, source=socket_stream(spark, host, port))
    job.run(trigger=_every(batch_seconds))
    return job


def kafka_word_count(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    group: str,
    progress_history: DataFrame,
    partitions: list[int],
    root: str,
    batch_seconds: int = WORD_COUNT_BATCH_SECONDS,
) -> ResumableWordCount:
    """Count words per batch of a topic, resuming each partition from the group's saved offset
    and saving progress after the counts of every batch."""
    starts = starting_offsets(positions(progress_history, group, topic), topic, partitions)
    options = kafka_stream_options(
        bootstrap_servers,
        [topic],
        starting=starts,
        max_records_per_second_per_partition=RECORDS_PER_SECOND_PER_PARTITION,
        batch_seconds=batch_seconds,
        n_partitions=len(partitions),
    )
    source = kafka_as_log(spark.readStream.format("kafka").options(**options).load())
    job = ResumableWordCount(spark, "", progress_history, group, topic, root, source=source)
    job.run(trigger=_every(batch_seconds))
    return job


def change_feed_latest(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    root: str,
    table: str = "user",
    batch_seconds: int = CHANGE_FEED_BATCH_SECONDS,
) -> LatestChanges:
    """Keep the latest change per key of one table in each batch of a change-feed topic."""
    options = kafka_stream_options(bootstrap_servers, [topic], starting="latest")
    source = kafka_as_log(spark.readStream.format("kafka").options(**options).load())
    job = LatestChanges(spark, "", root, table=table, topic=topic, source=source)
    job.run(trigger=_every(batch_seconds))
    return job


def record_upsert(
    spark: SparkSession,
    host: str,
    port: int,
    root: str,
    target: str = "rows",
    batch_seconds: int | None = None,
) -> RecordUpsert:
    """Decode JSON records from a socket and upsert them each batch: rows every 15 seconds, cells every 5."""
    if batch_seconds is None:
        batch_seconds = SOCKET_BATCH_SECONDS if target == "rows" else CHANGE_FEED_BATCH_SECONDS
    source = socket_stream(spark, host, port).select(F.col("value"))
    job = RecordUpsert(spark, "", root, target=target, source=source)
    job.run(trigger=_every(batch_seconds))
    return job


def word_statistics(spark: SparkSession, bootstrap_servers: str, topic: str, root: str) -> None:
    """Keep running totals, first-seen words and event-time window counts of a topic.

    Totals and first-seen words share a query and its state; the windows have their own.
    """
    trigger = _every(WORD_COUNT_BATCH_SECONDS)
    options = kafka_stream_options(bootstrap_servers, [topic], starting="earliest")

    def messages() -> DataFrame:
        return kafka_as_log(spark.readStream.format("kafka").options(**options).load())

    WordTotals(spark, "", f"{root}/totals", topic=topic, source=messages()).start(trigger)
    EventWindowWordCount(spark, messages(), f"{root}/windows").start(trigger)
    spark.streams.awaitAnyTermination()
