"""Operators on the archived message log.

A message is identified by ``(topic, part_id, msg_offset)``; rows equal in those three
columns are stored copies of one message and equal in every column, so distinct
messages are a hash ``distinct`` over the needed columns (combined map-side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeep.functions.text import trim_controls, utf8_text
from streamkeep.operators.ordering import prior_max, previous_value, running_row_number, top_n_per_key
from streamkeep.operators.reuse import broadcast_if_small, reuse

MESSAGE_KEY = ["topic", "part_id", "msg_offset"]
LOG_COLUMNS = ["topic", "part_id", "msg_offset", "msg_key", "value", "log_time", "batch_id"]


def _without_copies(log: DataFrame, columns: Sequence[str]) -> DataFrame | None:
    """``columns`` of each stored message once, found without moving them; None if rows have no place in a file.

    Keys that occur more than once, and the file and row of their first copy, come from a scan of the keys alone.
    The messages themselves are filtered where they are read, as long as those keys are few enough to send around.
    """
    try:
        placed = log.select(*columns, F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    except AnalysisException:
        return None
    repeated = broadcast_if_small(log.groupBy(*MESSAGE_KEY).count().where("count > 1").select(*MESSAGE_KEY))
    first = placed.select(*MESSAGE_KEY, "_place").join(repeated, MESSAGE_KEY).groupBy(*MESSAGE_KEY).agg(F.min("_place").alias("_first"))
    found = placed.join(broadcast_if_small(first), MESSAGE_KEY, "left")
    return found.where(F.col("_first").isNull() | (F.col("_place") == F.col("_first"))).select(*columns)


def distinct_messages(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each message once, with ``columns`` (all log columns by default) besides its key.

    Copies are equal in every column, so a hash distinct over the projected columns is exact. Payloads are
    not shuffled for it: with them, surplus rows are found by their keys and dropped by their place in the files.
    """
    wanted = list(dict.fromkeys(MESSAGE_KEY + list(columns if columns is not None else LOG_COLUMNS)))
    found = _without_copies(log, wanted) if "value" in wanted else None
    return log.select(*wanted).distinct() if found is None else found


def payloads(log: DataFrame) -> DataFrame:
    """Each message's value as UTF-8 text with characters up to U+0020 stripped from both ends."""
    return distinct_messages(log, ["batch_id", "value"]).select(
        "topic", "part_id", "msg_offset", "batch_id", trim_controls(utf8_text("value")).alias("payload")
    )


def duplicates(log: DataFrame) -> DataFrame:
    """Messages stored more than once, with their number of copies."""
    return (
        log.groupBy(*MESSAGE_KEY, "batch_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Ranges of offsets missing between consecutive stored offsets of each partition."""
    offsets = reuse(distinct_messages(log, []))
    with_prev = previous_value(offsets, ["topic", "part_id"], "msg_offset", "prev_offset")
    return with_prev.where(F.col("msg_offset") > F.col("prev_offset") + 1).select(
        "topic",
        "part_id",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("msg_offset") - 1).alias("gap_end"),
        (F.col("msg_offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def late_messages(log: DataFrame, max_delay_seconds: int = 60) -> DataFrame:
    """Messages whose producer time is more than ``max_delay_seconds`` before the
    latest producer time of an earlier offset in the same partition."""
    msgs = reuse(distinct_messages(log, ["batch_id", "log_time"]))
    msgs = prior_max(msgs, ["topic", "part_id"], "msg_offset", "log_time", "prior_max")
    lateness_us = F.unix_micros("prior_max") - F.unix_micros("log_time")
    return msgs.where(lateness_us > max_delay_seconds * 1_000_000).select(
        "topic",
        "part_id",
        "msg_offset",
        "batch_id",
        "log_time",
        "prior_max",
        F.floor(lateness_us / 1000).cast("bigint").alias("lateness_ms"),
    )


def partition_summary(log: DataFrame) -> DataFrame:
    """Offset range, messages, stored rows, batches and producer-time range per topic partition."""
    return log.groupBy("topic", "part_id").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_distinct("msg_offset").alias("n_messages"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.min("log_time").alias("min_log_time"),
        F.max("log_time").alias("max_log_time"),
    )


def batch_partition_volume(log: DataFrame, cap_per_batch: int = 10_000) -> DataFrame:
    """Messages, payload bytes and null values per batch, topic and partition."""
    msgs = distinct_messages(log.withColumn("_bytes", F.octet_length("value")), ["batch_id", "_bytes"])
    return (
        msgs.groupBy("batch_id", "topic", "part_id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
            F.count_if(F.col("_bytes").isNull()).alias("n_null_values"),
        )
        .withColumn("over_cap", F.col("n_messages") > cap_per_batch)
    )


def key_skew(log: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` message keys of each topic by message count, with their share of the topic."""
    per_key = reuse(
        distinct_messages(log, ["msg_key"])
        .groupBy("topic", "msg_key")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.count_distinct("part_id").alias("n_partitions"))
    )
    per_topic = per_key.groupBy("topic").agg(F.sum("n_messages").alias("n_topic"))
    per_key = per_key.where(F.col("msg_key").isNotNull())
    ranked = top_n_per_key(per_key, ["topic"], [F.col("n_messages").desc(), F.col("msg_key").asc()], top)
    return ranked.join(per_topic, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "msg_key",
        "n_messages",
        (F.col("n_messages") / F.col("n_topic")).alias("share"),
        "n_partitions",
    )


def batch_volume_anomalies(log: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Batches whose message count is more than ``z_limit`` standard deviations above the topic's mean."""
    counts = distinct_messages(log, ["batch_id"]).groupBy("topic", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    stats = counts.groupBy("topic").agg(F.avg("n").alias("mean"), F.stddev_pop("n").alias("sd"))
    return (
        counts.join(stats, "topic")
        .where(F.col("sd") > 0)
        .withColumn("z", (F.col("n") - F.col("mean")) / F.col("sd"))
        .where(F.col("z") > z_limit)
        .select("topic", "batch_id", "n", "mean", "sd", "z")
    )


def capped_batches(log: DataFrame, topic: str, per_partition_cap: int, first_total: int | None = None) -> DataFrame:
    """Split a topic's backlog into triggers of at most ``per_partition_cap`` messages per partition,
    in offset order from each partition's first offset.

    With ``first_total`` the first trigger takes about that many messages over all partitions, each its
    share of the backlog, one at least.
    """
    offsets = reuse(distinct_messages(log.where(F.col("topic") == topic), []))
    ranked = running_row_number(offsets, ["topic", "part_id"], "msg_offset", "_position")
    if first_total is None:
        ranked = ranked.withColumn("_first", F.lit(per_partition_cap))
    else:
        sizes = reuse(offsets.groupBy("part_id").agg(F.count(F.lit(1)).alias("_size")))
        share = F.floor(F.lit(first_total).cast("decimal(20,0)") * F.col("_size") / F.lit(offsets.count()).cast("decimal(20,0)"))
        first = F.least(F.greatest(share.cast("bigint"), F.lit(1)), F.lit(per_partition_cap), "_size")
        ranked = ranked.join(sizes.select("part_id", first.alias("_first")), "part_id")
    later = F.floor((F.col("_position") - F.col("_first") - 1) / per_partition_cap) + 1
    return (
        ranked.withColumn("trigger_no", F.greatest(later, F.lit(0)).cast("bigint"))
        .groupBy("trigger_no", "part_id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def batch_counts(log: DataFrame, scope: Sequence[str] = ("topic",)) -> DataFrame:
    """Distinct messages per scope and batch, with a 0 row for every batch of the scope's
    range that has none, so rates see idle batches."""
    counts = distinct_messages(log, ["batch_id"]).groupBy(*scope, "batch_id").agg(F.count(F.lit(1)).alias("n"))
    ranges = counts.groupBy(*scope).agg(F.min("batch_id").alias("_lo"), F.max("batch_id").alias("_hi"))
    every = ranges.select(*scope, F.explode(F.sequence("_lo", "_hi")).alias("batch_id"))
    return every.join(counts, [*scope, "batch_id"], "left").select(
        *scope, "batch_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def forecast_volume(
    counts: DataFrame,
    partitions: DataFrame,
    horizon: int = 12,
    recent: int | None = None,
    z: float = 3.0,
    batch_seconds: int = 5,
) -> DataFrame:
    """Forecast each topic's messages for the next ``horizon`` batches.

    A least-squares line is fitted to all batches of each topic, or its last ``recent`` ones
    (``regr_slope``/``regr_intercept``, one aggregation per topic); the upper bound adds
    ``z`` residual standard deviations so a burst-sized cap can be set ahead. Rates are
    per second, and the cap is split evenly over the topic's partitions.
    ``counts`` is ``topic, batch_id, n`` with idle batches as 0; ``partitions`` is ``topic, n_partitions``.
    """
    last = counts.groupBy("topic").agg(F.max("batch_id").alias("last_batch"))
    window = counts.join(last, "topic")
    if recent is not None:
        window = window.where(F.col("batch_id") > F.col("last_batch") - recent)
    fit = window.groupBy("topic", "last_batch").agg(
        F.regr_slope("n", "batch_id").alias("slope"),
        F.regr_intercept("n", "batch_id").alias("intercept"),
        F.avg("n").alias("mean"),
    )
    resid = (
        window.join(fit, ["topic", "last_batch"])
        .withColumn("_fit", F.coalesce("intercept", "mean") + F.coalesce("slope", F.lit(0.0)) * F.col("batch_id"))
        .withColumn("_r", F.col("n") - F.col("_fit"))
        .groupBy("topic")
        .agg(F.stddev_pop("_r").alias("resid_sd"))
    )
    future = fit.join(resid, "topic").join(partitions, "topic").select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h")
    )
    batch = F.col("last_batch") + F.col("_h")
    point = F.greatest(F.coalesce("intercept", "mean") + F.coalesce("slope", F.lit(0.0)) * batch, F.lit(0.0))
    upper = point + F.lit(z) * F.coalesce("resid_sd", F.lit(0.0))
    return future.select(
        "topic",
        batch.alias("batch_id"),
        point.alias("forecast_messages"),
        upper.alias("upper_messages"),
        (point / batch_seconds).alias("forecast_per_second"),
        F.ceil(upper / batch_seconds / F.col("n_partitions")).cast("bigint").alias("cap_per_second_per_partition"),
    )
