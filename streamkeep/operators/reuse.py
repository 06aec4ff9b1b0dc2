"""Computing a DataFrame once when a plan refers to it several times.

A DataFrame used by several branches of one plan is recomputed per branch unless Spark
happens to reuse an identical exchange. Where the shared part is expensive (a parse of
the log) or tiny (a per-partition table), it is written once with a reliable checkpoint
to the session's shared checkpoint folder: the later branches read those files, the
lineage is cut, and a lost executor does not force the parse to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeep.session import shared_root

BROADCAST_ROW_LIMIT = 1_000_000


def reuse(df: DataFrame) -> DataFrame:
    """``df`` computed now and read back from the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` computed once, and marked for broadcast when its row count proves it small.

    Above the bound the join is left to the planner (a shuffle join, or a broadcast chosen
    by adaptive execution from the measured size).
    """
    kept = reuse(df)
    return F.broadcast(kept) if kept.count() <= max_rows else kept


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when a scan yields fewer tasks than cores.

    A small Parquet file with one row group cannot be split, so its rows would be parsed
    in a single task. Large inputs have at least as many splits as cores and pass
    through unchanged, with no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # a session without direct access to the JVM plan (Spark Connect)
        return df
    return df.repartition(cores) if splits < cores else df
