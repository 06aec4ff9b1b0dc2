"""Approximate summaries with stated error bounds.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): each map task builds a
fixed-size sketch per group, so memory does not grow with the data and per-batch
sketches can be unioned later. Quantiles use ``percentile_approx``, whose result is a
value of the input within ``1/accuracy`` of the requested rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# lgConfigK 14: relative standard error about 0.8%, so a 5% bound is over six standard errors.
HLL_LG_K = 14


def approx_distinct(toks: DataFrame, scope: Sequence[str] = ("batch_id",), value: str = "token") -> DataFrame:
    """Exact token count and HLL estimate of distinct tokens per scope.

    The sketch ignores empty strings, but the empty token is a word, so each token enters
    the sketch as its 64-bit hash.
    """
    return toks.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(value), HLL_LG_K)).alias("approx_distinct"),
    )


def heavy_hitters(toks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Words making up at least ``min_share`` of all tokens, with their counts and shares.

    The counts are exact: a hash aggregate with map-side combining ships one row per
    word and map task, and the total is a scalar subquery, so no row passes through
    the driver.
    """
    counts = toks.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("est_count"))
    total = toks.agg(F.count(F.lit(1)).alias("n")).scalar()
    return counts.where(F.col("est_count") >= F.lit(min_share) * total).select(
        "word", "est_count", (F.col("est_count") / total).alias("share")
    )


def size_quantiles(sizes: DataFrame, scope: Sequence[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Count, approximate 50th/90th/99th percentiles and exact maximum of ``value`` per scope."""
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return (
        sizes.groupBy(*scope)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max(value).alias("max_bytes"))
        .select(
            *scope,
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
            F.col("max_bytes").cast("bigint").alias("max_bytes"),
        )
    )
