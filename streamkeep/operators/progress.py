"""Consumer progress: high-water marks, saved offsets, resume positions and lag.

Progress rows are ``(group_id, topic, part_id, until_offset)``: the first offset a
group has not consumed. A null group is a group of its own, so group columns are
compared null-safely. Progress tables hold one row per group and partition, a size set
by the number of partitions and groups, not by the log; they are broadcast only after a
row count confirms that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeep.operators.log import distinct_messages
from streamkeep.operators.ordering import latest_per_key
from streamkeep.operators.reuse import broadcast_if_small, reuse

PROGRESS_KEY = ["group_id", "topic", "part_id"]


def high_water_marks(log: DataFrame, scope: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Exclusive end offset reached per scope, topic and partition; every message counts."""
    return log.groupBy(*scope, "topic", "part_id").agg((F.max("msg_offset") + 1).alias("until_offset"))


def current_progress(progress: DataFrame) -> DataFrame:
    """The current saved offset per group, topic and partition: greatest batch, then later save, then greater offset."""
    distinct = progress.select("group_id", "topic", "part_id", "until_offset", "saved_at", "batch_id").distinct()
    latest = latest_per_key(
        distinct,
        PROGRESS_KEY,
        [F.col("batch_id").desc(), F.col("saved_at").desc(), F.col("until_offset").desc()],
    )
    return latest.select(*PROGRESS_KEY, "until_offset", "batch_id", "saved_at")


def positions(progress: DataFrame, group: str | None, topic: str) -> DataFrame:
    """Saved start offset per partition of one group and topic: ``part_id, until_offset``."""
    current = current_progress(progress)
    return current.where(F.col("group_id").eqNullSafe(F.lit(group)) & (F.col("topic") == topic)).select(
        "part_id", "until_offset"
    )


def unread(
    log: DataFrame,
    progress: DataFrame,
    group: str | None,
    topic: str,
    columns: tuple[str, ...] = ("batch_id",),
) -> DataFrame:
    """Messages of ``topic`` at or after the group's saved offset, each once.

    A partition without saved progress is read from its first message.
    """
    msgs = distinct_messages(log.where(F.col("topic") == topic), list(columns))
    starts = broadcast_if_small(positions(progress, group, topic))
    return (
        msgs.join(starts, "part_id", "left")
        .where(F.col("until_offset").isNull() | (F.col("msg_offset") >= F.col("until_offset")))
        .drop("until_offset")
    )


def starting_offsets(starts: DataFrame, topic: str, partitions: list[int]) -> dict[str, dict[str, int]]:
    """Kafka ``startingOffsets`` for one topic: saved offsets, earliest (-2) for partitions without one.

    ``starts`` is the small per-partition table from :func:`positions`.
    """
    saved = {int(r["part_id"]): int(r["until_offset"]) for r in starts.collect()}
    return {topic: {str(p): saved.get(p, -2) for p in partitions}}


def partition_bounds(log: DataFrame) -> DataFrame:
    """First offset and end offset (last + 1) of every topic partition in the log."""
    return log.groupBy("topic", "part_id").agg(
        F.min("msg_offset").alias("first_offset"), (F.max("msg_offset") + 1).alias("log_end")
    )


def committed_offsets(log: DataFrame, progress: DataFrame) -> DataFrame:
    """Per group, topic and log partition: the committed offset and the log end.

    Every (group, topic) with saved progress, whose topic is in the log, gets one row per
    partition of that topic; a partition without a saved offset is committed at its first
    offset (``has_progress`` false). The result has one row per group and partition, and
    is computed once and broadcast after a size check.
    """
    current = broadcast_if_small(current_progress(progress).select(*PROGRESS_KEY, "until_offset"))
    groups = current.select("group_id", "topic").distinct()
    rows = groups.join(partition_bounds(log), "topic")
    rows = rows.join(
        current.withColumnRenamed("group_id", "_g"),
        (rows["topic"] == current["topic"])
        & (rows["part_id"] == current["part_id"])
        & rows["group_id"].eqNullSafe(F.col("_g")),
        "left",
    ).select(
        "group_id",
        rows["topic"],
        rows["part_id"],
        F.col("until_offset").isNotNull().alias("has_progress"),
        F.coalesce("until_offset", "first_offset").alias("committed"),
        "log_end",
    )
    return broadcast_if_small(rows)


def _next_and_unread(log: DataFrame, rows: DataFrame, width: int = 1 << 16) -> DataFrame:
    """Per group, topic and log partition: number of unread messages, and offset and time of the first of them.

    Messages are summed up once per chunk of ``width`` offsets, whatever the number of groups. A
    group adds up the chunks after its committed offset and looks at single messages only in the
    chunk that holds this offset.
    """
    chunk = F.floor(F.col("msg_offset") / width)
    msgs = reuse(distinct_messages(log, ["log_time"]).withColumn("_chunk", chunk))
    first = [F.min_by("log_time", "msg_offset").alias("next_time"), F.min("msg_offset").alias("next_offset")]
    chunks = msgs.groupBy("topic", "part_id", "_chunk").agg(F.count(F.lit(1)).alias("unread"), *first)
    starts = rows.select("group_id", "topic", "part_id", "committed", F.floor(F.col("committed") / width).alias("_from"))
    whole = chunks.join(starts, ["topic", "part_id"]).where(F.col("_chunk") > F.col("_from"))
    within = msgs.join(starts.withColumn("_chunk", F.col("_from")), ["topic", "part_id", "_chunk"])
    within = within.where(F.col("msg_offset") >= F.col("committed")).select(
        "group_id", "topic", "part_id", F.lit(1).cast("bigint").alias("unread"), F.col("log_time").alias("next_time"), F.col("msg_offset").alias("next_offset")
    )
    return whole.select(*within.columns).unionByName(within).groupBy(*PROGRESS_KEY).agg(
        F.sum("unread").alias("unread"), F.min_by("next_time", "next_offset").alias("next_time"), F.min("next_offset").alias("next_offset")
    )


def consumer_lag(log: DataFrame, progress: DataFrame) -> DataFrame:
    """Per group, topic and log partition: committed offset, log end, offset lag and unread messages."""
    rows = committed_offsets(log, progress)
    behind = _next_and_unread(log, rows).select(
        F.col("group_id").alias("_g"), F.col("topic").alias("_t"), F.col("part_id").alias("_p"), F.col("unread").alias("lag_messages")
    )
    out = rows.join(
        behind,
        (F.col("topic") == F.col("_t")) & (F.col("part_id") == F.col("_p")) & F.col("group_id").eqNullSafe(F.col("_g")),
        "left",
    )
    return out.select(
        "group_id",
        "topic",
        "part_id",
        "has_progress",
        "committed",
        "log_end",
        F.greatest(F.col("log_end") - F.col("committed"), F.lit(0)).alias("lag_offsets"),
        F.coalesce("lag_messages", F.lit(0)).cast("bigint").alias("lag_messages"),
    )


def out_of_range(log: DataFrame, progress: DataFrame) -> DataFrame:
    """Saved offsets a resume cannot use as they are, with the reason."""
    current = current_progress(progress).select(*PROGRESS_KEY, "until_offset")
    bounds = partition_bounds(log)
    topics = log.select("topic").distinct().withColumn("_topic_present", F.lit(True))
    checked = current.join(topics, "topic", "left").join(bounds, ["topic", "part_id"], "left")
    reason = (
        F.when(F.col("_topic_present").isNull(), "no_topic")
        .when(F.col("first_offset").isNull(), "no_partition")
        .when(F.col("until_offset") < F.col("first_offset"), "before_start")
        .when(F.col("until_offset") > F.col("log_end"), "after_end")
    )
    return checked.select(*PROGRESS_KEY, "until_offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def regressions(progress: DataFrame) -> DataFrame:
    """Saves whose offset is below an earlier save of the same group, topic and partition.

    Saves are ordered by batch, then save time, then offset; ``prior_max`` is the greatest
    offset saved before. A partition's window holds one row per save, so its size follows
    the number of batches, not the log.
    """
    from pyspark.sql import Window

    saves = progress.select("group_id", "topic", "part_id", "until_offset", "saved_at", "batch_id").distinct()
    earlier = (
        Window.partitionBy(*PROGRESS_KEY)
        .orderBy("batch_id", "saved_at", "until_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        saves.withColumn("prior_max", F.max("until_offset").over(earlier))
        .where(F.col("until_offset") < F.col("prior_max"))
        .select(*PROGRESS_KEY, "batch_id", "saved_at", "until_offset", "prior_max")
    )


def lag_seconds(log: DataFrame, progress: DataFrame) -> DataFrame:
    """Per group, topic and log partition with unread messages: how old the next unread message is.

    The next unread message is the one at the smallest unread offset (offsets as in
    ``consumer_lag``); its age is the partition's newest producer time minus its own, in
    whole seconds, never below 0. Producer times are not monotone in offset, so the first
    unread offset, not the earliest time, marks where the group stands.
    """
    newest = log.groupBy("topic", "part_id").agg(F.max("log_time").alias("head_time"))
    unread = _next_and_unread(log, committed_offsets(log, progress))
    age = F.unix_micros("head_time") - F.unix_micros("next_time")
    return unread.join(newest, ["topic", "part_id"]).select(
        "group_id",
        "topic",
        "part_id",
        "next_offset",
        "next_time",
        "head_time",
        "unread",
        F.greatest(F.floor(age / 1_000_000), F.lit(0)).cast("bigint").alias("lag_seconds"),
    )
