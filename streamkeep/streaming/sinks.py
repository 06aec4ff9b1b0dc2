"""Sinks: feeds written once without copies, and chunks of rows for a client of another store."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from streamkeep.operators.log import distinct_messages

CHUNK_RECORDS = 10_000
#: Tasks share a file by its row groups. With Spark's usual 128 MB a file of a million messages is a single one,
#: and whoever streams that file reads and parses it in one task.
ROW_GROUP_BYTES = 2 << 20


def write_distinct_log(log: DataFrame, path: str, n_files: int | None = None) -> str:
    """Write the log with each message exactly once, partitioned by topic.

    Copies are dropped first, where they are read (``distinct_messages``), so even a message stored a huge
    number of times is one row of the shuffle. The distinct rows are then range-partitioned on ``(batch_id, part_id,
    msg_offset)`` into ``n_files`` files: each covers a slice of batches, so a replay reads
    batches roughly in order, and a burst batch or a hot partition is split over several
    files by its offsets.
    """
    n = n_files or int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    msgs = distinct_messages(log).repartitionByRange(n, "batch_id", "part_id", "msg_offset")
    msgs.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("topic").parquet(path)
    return path


def write_distinct_lines(lines: DataFrame, path: str, n_files: int | None = None) -> str:
    """Write received lines with each ``line_id`` once, in files covering slices of batches.

    As for the log, copies are collapsed map-side by ``distinct`` before the range exchange
    that places the files.
    """
    n = n_files or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = (
        lines.select("line_id", "batch_id", "arrived_at", "value").distinct().repartitionByRange(n, "batch_id", "line_id")
    )
    distinct.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return path


def send_chunks(rows: DataFrame, write_chunk: Callable, chunk_rows: int = CHUNK_RECORDS) -> int:
    """Hand every partition's rows to ``write_chunk`` in chunks of at most ``chunk_rows``; returns their number.

    ``write_chunk(table)`` runs on the executors and gets a pyarrow Table, for example to pass it to
    the client of a wide-column store. A task that is repeated sends its chunks again, so writes
    should replace earlier ones of the same key.
    """

    def send(batches: Iterator) -> Iterator:
        import pyarrow as pa

        pending: list = []
        held = 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, chunk_rows - held)
                batch = batch.slice(part.num_rows)
                pending.append(part)
                held += part.num_rows
                if held == chunk_rows:
                    write_chunk(pa.Table.from_batches(pending))
                    yield pa.RecordBatch.from_pydict({"rows": pa.array([held], pa.int64())})
                    pending, held = [], 0
        if held:
            write_chunk(pa.Table.from_batches(pending))
            yield pa.RecordBatch.from_pydict({"rows": pa.array([held], pa.int64())})

    return rows.mapInArrow(send, "rows long").count()
