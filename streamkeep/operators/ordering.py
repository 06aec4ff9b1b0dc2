"""Top-1 per key and chunked scans over an ordered column.

``latest_per_key`` is the reduce step of every upsert and change-feed job. It is a
ranking window filtered to rank 1, which Spark plans as a partial ``WindowGroupLimit``
before the shuffle: each map task keeps one row per key, so a hot key is reduced
before it reaches its reducer.

The scans (running maximum, previous value, running row number) would need one
window over a whole log partition, and a single partition may hold a large share of
the log. They are split into fixed-width chunks of the ordering column: a window
inside each chunk, plus a small per-chunk summary scanned across chunks and joined
back. No task ever holds more than one chunk, or a group with no more rows than a chunk is wide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from streamkeep.operators.reuse import broadcast_if_small

DEFAULT_CHUNK = 1 << 20


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (give descending columns for "latest")."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows per ``keys`` under ``order``, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def _over_chunks(groups: Sequence[str]) -> WindowSpec:
    """Window over the per-chunk summary of each group, in chunk order.

    Without group columns the summary is one small table (one row per chunk); it is given
    a constant partition key so that its single partition is explicit.
    """
    return Window.partitionBy(*(groups or [F.lit(0)])).orderBy("_chunk")


def _chunk(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def prior_max(
    df: DataFrame,
    groups: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    width: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among rows of the group with a smaller ``order_col``.

    ``order_col`` must be unique within a group (a log offset).
    """
    groups = list(groups)
    d = df.withColumn("_chunk", _chunk(order_col, width))
    inside = Window.partitionBy(*groups, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_max_inside", F.max(value_col).over(inside))
    before = _over_chunks(groups).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        df.withColumn("_chunk", _chunk(order_col, width))
        .groupBy(*groups, "_chunk")
        .agg(F.max(value_col).alias("_chunk_max"))
        .withColumn("_max_before", F.max("_chunk_max").over(before))
        .select(*groups, "_chunk", "_max_before")
    )
    return (
        d.join(chunks, [*groups, "_chunk"], "left")
        .withColumn(out_col, F.greatest("_max_inside", "_max_before"))
        .drop("_chunk", "_max_inside", "_max_before")
    )


def previous_value(
    df: DataFrame,
    groups: Sequence[str],
    order_col: str,
    out_col: str,
    width: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out_col``: the previous ``order_col`` value of the group (null for the first row)."""
    groups = list(groups)
    d = df.withColumn("_chunk", _chunk(order_col, width))
    inside = Window.partitionBy(*groups, "_chunk").orderBy(order_col)
    d = d.withColumn("_prev_inside", F.lag(order_col).over(inside))
    across = _over_chunks(groups)
    chunks = (
        df.withColumn("_chunk", _chunk(order_col, width))
        .groupBy(*groups, "_chunk")
        .agg(F.max(order_col).alias("_chunk_last"))
        .withColumn("_prev_chunk_last", F.lag("_chunk_last").over(across))
        .select(*groups, "_chunk", "_prev_chunk_last")
    )
    return (
        d.join(chunks, [*groups, "_chunk"], "left")
        .withColumn(out_col, F.coalesce("_prev_inside", "_prev_chunk_last"))
        .drop("_chunk", "_prev_inside", "_prev_chunk_last")
    )


def running_row_number(
    df: DataFrame,
    groups: Sequence[str],
    order_col: str,
    out_col: str,
    width: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of the row in ``order_col`` order within its group."""
    groups = list(groups)
    d = df.withColumn("_chunk", _chunk(order_col, width))
    inside = Window.partitionBy(*groups, "_chunk").orderBy(order_col)
    d = d.withColumn("_rn_inside", F.row_number().over(inside))
    before = _over_chunks(groups).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        df.withColumn("_chunk", _chunk(order_col, width))
        .groupBy(*groups, "_chunk")
        .agg(F.count(F.lit(1)).alias("_chunk_rows"))
        .withColumn("_rows_before", F.coalesce(F.sum("_chunk_rows").over(before), F.lit(0)))
        .select(*groups, "_chunk", "_rows_before")
    )
    return (
        d.join(chunks, [*groups, "_chunk"], "left")
        .withColumn(out_col, (F.col("_rows_before") + F.col("_rn_inside")).cast("bigint"))
        .drop("_chunk", "_rn_inside", "_rows_before")
    )


def next_in_order(
    df: DataFrame,
    groups: Sequence[str],
    order_cols: Sequence[str],
    out_col: str,
    width: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out_col``: a struct of ``order_cols`` of the next row of the group, null for the last.

    The first order column must be numeric and not null. Most groups are small and are ordered in one
    piece. Those of more than ``width`` rows are cut into chunks of the first order column, ``width`` wide:
    the last row of a chunk takes the first row of the next non-empty chunk from a one-row-per-chunk summary.
    ``df`` is read for each of these steps, so it should be cheap to read.
    """
    groups = list(groups)
    large = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > width)
    d = df.join(broadcast_if_small(large), groups, "left")
    d = d.withColumn("_chunk", F.when(F.col("_rows").isNotNull(), _chunk(order_cols[0], width))).drop("_rows")
    inside = Window.partitionBy(*groups, "_chunk").orderBy(*order_cols)
    # column by column, since a struct of them would travel beside them
    following = F.struct(*[F.lead(c).over(inside).alias(c) for c in order_cols])
    chunks = (
        d.where(F.col("_chunk").isNotNull())
        .groupBy(*groups, "_chunk")
        .agg(F.min(F.struct(*order_cols)).alias("_first"))
        .withColumn("_next_chunk_first", F.lead("_first").over(_over_chunks(groups)))
        .select(*groups, "_chunk", "_next_chunk_first")
    )
    return (
        d.withColumn("_next_inside", F.when(F.lead(order_cols[0]).over(inside).isNotNull(), following))
        .join(chunks, [*groups, "_chunk"], "left")
        .withColumn(out_col, F.coalesce("_next_inside", "_next_chunk_first"))
        .drop("_chunk", "_next_inside", "_next_chunk_first")
    )


def running_sum(
    df: DataFrame,
    groups: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    width: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows of the group up to and including this one.

    ``order_col`` must be unique within a group (one row per batch).
    """
    groups = list(groups)
    d = df.withColumn("_chunk", _chunk(order_col, width))
    inside = Window.partitionBy(*groups, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_sum_inside", F.sum(value_col).over(inside))
    before = _over_chunks(groups).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        df.withColumn("_chunk", _chunk(order_col, width))
        .groupBy(*groups, "_chunk")
        .agg(F.sum(value_col).alias("_chunk_sum"))
        .withColumn("_sum_before", F.coalesce(F.sum("_chunk_sum").over(before), F.lit(0)))
        .select(*groups, "_chunk", "_sum_before")
    )
    return (
        d.join(chunks, [*groups, "_chunk"], "left")
        .withColumn(out_col, (F.col("_sum_before") + F.col("_sum_inside")).cast("bigint"))
        .drop("_chunk", "_sum_inside", "_sum_before")
    )
