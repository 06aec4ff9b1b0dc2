"""Tokens and word counts over text lines and message payloads.

Every count is scoped: give ``scope=["batch_id"]`` for per-batch counts on a table, or
``scope=[]`` inside ``foreachBatch`` or for totals. Counting is a hash aggregate with a
map-side partial step, so a hot word costs one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeep.functions.text import split_spaces, trim_controls
from streamkeep.operators.log import distinct_messages
from streamkeep.operators.ordering import latest_per_key, prior_max, running_sum, top_n_per_key
from streamkeep.operators.reuse import reuse


def distinct_lines(lines: DataFrame, columns: Sequence[str] = ("batch_id", "value")) -> DataFrame:
    """Each received line once; copies share their ``line_id`` and every other column."""
    return lines.select(*dict.fromkeys(["line_id", *columns])).distinct()


def tokens(df: DataFrame, text: Column | str, keep: Sequence[str]) -> DataFrame:
    """One row per token of ``text`` split on single spaces, numbered from 0 in ``pos``."""
    text_col = F.col(text) if isinstance(text, str) else text
    return df.select(*keep, F.posexplode(split_spaces(text_col)).alias("pos", "token"))


def line_tokens(lines: DataFrame, clean: bool = False) -> DataFrame:
    """Tokens of every distinct received line, untrimmed. ``clean`` lines have no copies to remove."""
    return tokens(lines if clean else distinct_lines(lines), "value", ["line_id", "batch_id"])


def message_tokens(log: DataFrame, topic: str, extra: Sequence[str] = (), clean: bool = False) -> DataFrame:
    """Tokens of the trimmed payloads of one topic; null values give no tokens. A ``clean`` log has no copies to remove."""
    msgs = log.where(F.col("topic") == topic)
    if not clean:
        msgs = distinct_messages(msgs, ["batch_id", "value", *extra])
    payload = trim_controls(F.col("value").cast("string"))
    return tokens(msgs, payload, ["part_id", "msg_offset", "batch_id", *extra])


def word_counts(toks: DataFrame, scope: Sequence[str] = ("batch_id",)) -> DataFrame:
    """``count`` of each token per ``scope`` (per batch by default)."""
    return toks.groupBy(*scope, F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int = 10, scope: Sequence[str] = ("batch_id",)) -> DataFrame:
    """The ``n`` most frequent words per scope; ties go to the smaller word."""
    ranked = top_n_per_key(counts, list(scope), [F.col("count").desc(), F.col("word").asc()], n)
    return ranked.select(*scope, F.col("rank").cast("int").alias("rank"), "word", "count")


def line_stats(lines: DataFrame) -> DataFrame:
    """Lines, blank lines, tokens, empty tokens, distinct words and the longest line per batch."""
    distinct = distinct_lines(lines)
    toks = split_spaces(F.col("value"))
    per_batch = distinct.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(trim_controls(F.col("value")) == "").alias("n_blank"),
        F.sum(F.size(toks)).cast("bigint").alias("n_tokens"),
        F.sum(F.size(F.filter(toks, lambda t: t == ""))).cast("bigint").alias("n_empty_tokens"),
        F.max(F.char_length("value")).cast("bigint").alias("max_chars"),
    )
    words = (
        tokens(distinct, "value", ["batch_id"])
        .select("batch_id", "token")
        .distinct()
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n_words"))
    )
    return per_batch.join(words, "batch_id", "left").select(
        "batch_id",
        "n_lines",
        "n_blank",
        "n_tokens",
        "n_empty_tokens",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        "max_chars",
    )


def running_totals(counts: DataFrame, width: int = 1 << 10) -> DataFrame:
    """Each word's total over all batches up to and including each batch it occurs in.

    ``counts`` holds one row per ``(batch_id, word)``. The running sum is computed in
    chunks of ``width`` batches, so even a word present in every batch is spread over many
    tasks.
    """
    totals = running_sum(counts, ["word"], "batch_id", "count", "total", width)
    return totals.select("batch_id", "word", F.col("count").alias("in_batch"), "total")


def trending_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words of each period whose share of all its words rose most against the period before.

    ``counts`` holds ``period, word, count``. Only rises count; equal ones go to the smaller word. A period
    whose previous one has no words has nothing to compare with and gives no rows.
    """
    counts = reuse(counts)
    totals = counts.groupBy("period").agg(F.sum("count").alias("_all"))
    shares = counts.join(totals, "period").select("period", "word", "count", (F.col("count") / F.col("_all")).alias("share"))
    before = shares.select((F.col("period") + 1).alias("period"), "word", F.col("share").alias("_before"))
    followed = totals.select((F.col("period") + 1).alias("period"))
    rises = shares.join(followed, "period", "left_semi").join(before, ["period", "word"], "left")
    rises = rises.withColumn("rise", F.col("share") - F.coalesce("_before", F.lit(0.0))).where("rise > 0")
    return top_n_per_key(rises, ["period"], [F.col("rise").desc(), F.col("word").asc()], n).select(
        "period", F.col("rank").cast("int").alias("rank"), "word", "count", "share", "rise"
    )


def first_seen(counts: DataFrame) -> DataFrame:
    """The first batch of every word and its count there."""
    first = latest_per_key(counts, ["word"], [F.col("batch_id").asc()])
    return first.select("word", F.col("batch_id").alias("first_batch"), F.col("count").alias("first_count"))


def event_window_counts(
    messages: DataFrame,
    window_seconds: int = 60,
    delay_seconds: int = 600,
) -> tuple[DataFrame, DataFrame]:
    """Word counts per event-time window, dropping messages behind the watermark.

    ``messages`` has ``batch_id, log_time`` and the trimmed ``payload``, one row per
    message. The watermark after batch k is the greatest ``log_time`` of batches up to k
    minus the delay; a message of batch k is late when its window ends at or before the
    watermark after the previous batch. Lateness is decided per message against a
    one-row-per-batch watermark table, so only kept messages are tokenized. Returns the
    counts and the number of late messages per batch.
    """
    from streamkeep.operators.reuse import broadcast_if_small

    per_batch = messages.groupBy("batch_id").agg(F.max("log_time").alias("_batch_max"))
    per_batch = prior_max(per_batch, [], "batch_id", "_batch_max", "prior_batch_max", width=1 << 16)
    watermarks = broadcast_if_small(
        per_batch.select(
            "batch_id", (F.col("prior_batch_max") - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("watermark")
        )
    )
    start = F.timestamp_seconds(F.floor(F.unix_seconds("log_time") / window_seconds) * window_seconds)
    flagged = messages.join(watermarks, "batch_id").select(
        "batch_id",
        "payload",
        start.alias("window_start"),
        (
            F.col("watermark").isNotNull()
            & (start + F.expr(f"INTERVAL {window_seconds} SECONDS") <= F.col("watermark"))
        ).alias("late"),
    )
    kept = tokens(flagged.where(~F.col("late")), "payload", ["window_start"])
    counts = kept.groupBy("window_start", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    late = flagged.where(F.col("late")).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_late"))
    return counts, late


def compare_counts(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Outer-join two ``(word, count)`` tables; a missing side counts 0."""
    return left.withColumnRenamed("count", left_name).join(
        right.withColumnRenamed("count", right_name), "word", "full_outer"
    ).select(
        "word",
        F.coalesce(left_name, F.lit(0)).cast("bigint").alias(left_name),
        F.coalesce(right_name, F.lit(0)).cast("bigint").alias(right_name),
    )
