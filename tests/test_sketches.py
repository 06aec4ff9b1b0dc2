"""Approximate results stay within their stated bounds of brute-force exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from streamkeep.operators import text
from streamkeep.plans import cdc_jobs, log_jobs, text_jobs
from streamkeep.operators.log import batch_counts, forecast_volume
from streamkeep.sources.tables import read_feed


def _tokens(spark, sf):
    return text.message_tokens(read_feed(spark, sf, "topic_log"), "chat_words")


def test_approx_distinct_words(spark, sf001):
    exact = {r["batch_id"]: (r["n"], r["d"]) for r in _tokens(spark, sf001).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("token").alias("d")).collect()}
    approx = text_jobs.approx_distinct_words(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        n, d = exact[r["batch_id"]]
        assert r["n_tokens"] == n
        if d < 100:
            assert r["approx_distinct"] == d
        else:
            assert abs(r["approx_distinct"] - d) <= 0.05 * d


def test_heavy_hitters(spark, sf001):
    toks = _tokens(spark, sf001)
    n = toks.count()
    exact = {r["token"]: r["count"] for r in toks.groupBy("token").count().collect()}
    got = {r["word"]: r for r in text_jobs.approx_heavy_hitter_words(spark, sf001).collect()}
    for word, c in exact.items():
        if c >= 0.01 * n:
            assert word in got
        if c < 0.009 * n:
            assert word not in got
    for word, r in got.items():
        assert exact[word] <= r["est_count"] <= exact[word] + 0.001 * n
        assert math.isclose(r["share"], r["est_count"] / n)


def _rank_ok(values: list[int], q: float, got: int) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(rank - target) <= slack for rank in ranks)


def test_message_size_quantiles(spark, sf001):
    msgs = read_feed(spark, sf001, "topic_log").select("topic", "part_id", "msg_offset", "value").distinct()
    sizes = {}
    for r in msgs.where(F.col("value").isNotNull()).select("topic", F.octet_length("value").alias("s")).collect():
        sizes.setdefault(r["topic"], []).append(r["s"])
    for r in log_jobs.approx_message_size_quantiles(spark, sf001).collect():
        values = sizes[r["topic"]]
        assert r["n"] == len(values) and r["max_bytes"] == max(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(values, q, r[col]), (r["topic"], col)


def test_replication_lag_quantiles(spark, sf001):
    envs = cdc_jobs._envelopes(spark, sf001).where("es IS NOT NULL AND ts IS NOT NULL")
    lags = {}
    once = envs.select("part_id", "msg_offset", "batch_id", (F.col("ts") - F.col("es")).alias("lag")).distinct()
    for r in once.collect():
        lags.setdefault(r["batch_id"], []).append(r["lag"])
    for r in cdc_jobs.cdc_replication_lag(spark, sf001).collect():
        values = lags[r["batch_id"]]
        assert r["n"] == len(values) and r["max_lag_ms"] == max(values)
        assert _rank_ok(values, 0.5, r["p50_ms"]) and _rank_ok(values, 0.95, r["p95_ms"])


def test_forecast_bound_covers_held_out_batches(spark, sf001):
    log = read_feed(spark, sf001, "topic_log")
    counts = batch_counts(log)
    cut = counts.agg(F.max("batch_id")).first()[0] - 12
    partitions = log.groupBy("topic").agg(F.count_distinct("part_id").alias("n_partitions"))
    forecast = forecast_volume(counts.where(F.col("batch_id") <= cut), partitions, horizon=12)
    held = counts.where(F.col("batch_id") > cut)
    joined = forecast.join(held, ["topic", "batch_id"]).collect()
    assert joined
    covered = sum(1 for r in joined if r["n"] <= r["upper_messages"])
    assert covered >= 0.75 * len(joined)
