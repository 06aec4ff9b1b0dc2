"""Running a transformation per micro-batch, with outputs that survive replays.

A job is ``readStream`` -> ``foreachBatch(handler)`` with a checkpoint. Every output of a
micro-batch is written to its own ``epoch=<id>`` folder in overwrite mode, so a batch
replayed after a failure replaces its earlier write instead of adding to it. Results
are read back by merging all epoch folders, which also makes them independent of how
the source happened to split the input into micro-batches.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

log = logging.getLogger("streamkeep.preview")

Handler = Callable[[DataFrame, int], None]


class InjectedFailure(RuntimeError):
    """Raised on purpose inside a micro-batch to exercise recovery."""


class StoppedEarly(RuntimeError):
    """Raised when a micro-batch begins after the last one that a run was to process."""


def start_batches(
    stream: DataFrame,
    handler: Handler,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start running ``handler`` on every micro-batch of ``stream``; see :func:`run_batches`."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_batches(
    stream: DataFrame,
    handler: Handler,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    name: str | None = None,
    output_mode: str = "append",
    stop_after: int | None = None,
) -> None:
    """Run ``handler`` on every micro-batch of ``stream`` until the source is drained.

    The default trigger, ``availableNow``, processes everything present at start in
    capped micro-batches and stops; pass ``{"processingTime": "5 seconds"}`` for a job
    that keeps running batch after batch until stopped. ``output_mode`` is ``"update"`` for
    stateful operators that emit changed rows.

    ``stop_after`` ends the run after that many micro-batches: the next one is cut off before its
    handler does anything, and is processed when the job restarts on its checkpoint.
    """
    if stop_after is None:
        start_batches(stream, handler, checkpoint, trigger=trigger, name=name, output_mode=output_mode).awaitTermination()
        return
    completed = [0]

    def counted(df: DataFrame, epoch_id: int) -> None:
        if completed[0] >= stop_after:
            raise StoppedEarly(f"stopped after {stop_after} micro-batches")
        handler(df, epoch_id)
        completed[0] += 1

    query = start_batches(stream, counted, checkpoint, trigger=trigger, name=name, output_mode=output_mode)
    try:
        query.awaitTermination()
    except StreamingQueryException as err:
        if StoppedEarly.__name__ not in str(err):
            raise


def write_epoch(df: DataFrame, folder: str, epoch_id: int, rows_per_file: int | None = None) -> None:
    """Write one micro-batch's output, replacing any earlier write of the same batch."""
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file or 0).parquet(f"{folder}/epoch={epoch_id}")


def init_epochs(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Give a new output folder a schema-only part, so reading it works before any batch.

    A folder that already has it (a restarted job) is left as it is.
    """
    marker = f"{folder}/epoch=-1"
    try:
        spark.read.schema(schema).parquet(marker).limit(0).collect()
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(marker)


def read_epochs(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All epoch outputs of a folder, without the ``epoch`` column."""
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


def preview(df: DataFrame, n: int, label: str, emit: Callable[[str], None] | None = None) -> None:
    """Show at most ``n`` rows of a batch; only those rows reach the driver."""
    rows = df.limit(n).collect()
    emit = emit or log.info
    emit(f"{label}: {len(rows)} row(s)")
    for row in rows:
        emit(f"  {row}")
