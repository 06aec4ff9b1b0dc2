"""Ending a job at the first rejected row, for feeds that must be clean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fail_on_rejects(classified: DataFrame, reasons: Sequence[str] | None = None) -> DataFrame:
    """``classified`` itself, which raises ``reason`` and ``value`` when computed if a row has one of ``reasons``, by default any."""
    raised = F.raise_error(F.concat_ws(": ", F.lit("rejected"), F.col("reason"), F.col("value").cast("string")))
    bad = F.col("reason").isNotNull() if reasons is None else F.col("reason").isin(*reasons)
    return classified.withColumn("reason", F.when(bad, raised.cast("string")).otherwise(F.col("reason")))
