"""Restartable micro-batch jobs.

Each job owns one folder: its checkpoint, its outputs (one ``epoch=<id>`` folder per
micro-batch) and, where it has one, its progress table. Running a job again on the same
folder resumes from the checkpoint; a micro-batch that failed is replayed with the same
id and the same input and overwrites its earlier output. ``fail_at`` injects a failure
after the outputs of that micro-batch were written and before its progress is saved, the
window in which an at-least-once job repeats work.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from streamkeep.operators import cdc, records, text
from streamkeep.operators.cells import CELL_KEY
from streamkeep.operators.ordering import latest_per_key
from streamkeep.operators.progress import PROGRESS_KEY, current_progress, positions
from streamkeep.operators.rejects import fail_on_rejects
from streamkeep.operators.reuse import broadcast_if_small
from streamkeep.schemas import flat_schema
from streamkeep.sources.streams import file_stream, line_stream, log_stream, with_batch_columns
from streamkeep.sources.tables import FEED_SCHEMAS
from streamkeep.streaming.batches import InjectedFailure, init_epochs, preview, read_epochs, run_batches, write_epoch
from streamkeep.streaming.kept_table import KeptTable
from streamkeep.streaming.sinks import CHUNK_RECORDS

COUNT_SCHEMA = flat_schema("batch_id BIGINT, word STRING, count BIGINT")
MESSAGES_SCHEMA = flat_schema("batch_id BIGINT, n_messages BIGINT")
MARKS_SCHEMA = flat_schema("batch_id BIGINT, topic STRING, part_id INT, until_offset BIGINT, n_messages BIGINT")
PROGRESS_SCHEMA = FEED_SCHEMAS["consumer_progress"]
LATEST_SCHEMA = flat_schema(
    "batch_id BIGINT, pk STRING, seq BIGINT, seq_text STRING, op STRING, db STRING, id INT, name STRING, "
    "age INT, address STRING, part_id INT, msg_offset BIGINT, row_pos INT"
)
REJECT_SCHEMA = flat_schema(
    "part_id INT, msg_offset BIGINT, row_pos INT, batch_id BIGINT, reason STRING, raw STRING"
)
LINE_REJECT_SCHEMA = flat_schema("line_id BIGINT, batch_id BIGINT, value STRING, reason STRING")
ORDER_SCHEMA = flat_schema("batch_id BIGINT, arrived_at TIMESTAMP, line_id BIGINT")
CELL_SCHEMA = flat_schema("row_key BINARY, family STRING, qualifier STRING, value BINARY")
LINES_OUT_SCHEMA = flat_schema("line_id BIGINT, batch_id BIGINT, value STRING")
LOG_OUT_SCHEMA = FEED_SCHEMAS["topic_log"]

Emit = Callable[[str], None]


def _maybe_fail(fail_at: int | None, epoch_id: int) -> None:
    if fail_at is not None and epoch_id == fail_at:
        raise InjectedFailure(f"failure injected in micro-batch {epoch_id}")


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict | None, stop_after: int | None = None) -> None:
    run_batches(stream, handler, checkpoint, trigger=trigger, stop_after=stop_after)


def _preview_written(spark: SparkSession, folder: str, epoch_id: int, n: int, label: str, emit: Emit | None) -> None:
    preview(spark.read.parquet(f"{folder}/epoch={epoch_id}"), n, label, emit)


@dataclass
class LineWordCount:
    """Word count per arrival batch of a line feed (the socket word-count job).

    The feed has each line once, as ``write_distinct_lines`` writes it or a live source delivers it.
    """

    spark: SparkSession
    lines_path: str
    root: str
    preview_rows: int = 10
    max_files_per_trigger: int | None = 1
    emit: Emit | None = None
    source: DataFrame | None = None

    @property
    def counts_dir(self) -> str:
        return f"{self.root}/counts"

    def run(self, trigger: dict | None = None, fail_at: int | None = None, stop_after: int | None = None) -> None:
        init_epochs(self.spark, self.counts_dir, COUNT_SCHEMA)
        stream = self.source if self.source is not None else line_stream(
            self.spark, self.lines_path, max_files_per_trigger=self.max_files_per_trigger
        )

        def handle(df: DataFrame, epoch_id: int) -> None:
            df = with_batch_columns(df, epoch_id)
            counts = text.word_counts(text.line_tokens(df, clean=True))
            write_epoch(counts, self.counts_dir, epoch_id)
            label = f"word counts, micro-batch {epoch_id}"
            _preview_written(self.spark, self.counts_dir, epoch_id, self.preview_rows, label, self.emit)
            _maybe_fail(fail_at, epoch_id)

        _run(stream, handle, f"{self.root}/checkpoint", trigger, stop_after)

    def counts(self) -> DataFrame:
        """Counts per ``(batch_id, word)``, summed over micro-batches that split a batch."""
        written = read_epochs(self.spark, self.counts_dir, COUNT_SCHEMA)
        return written.groupBy("batch_id", "word").agg(F.sum("count").cast("bigint").alias("count"))


@dataclass
class LineCopy:
    """Read a line feed as a stream and keep each line once (a replayable line source)."""

    spark: SparkSession
    lines_path: str
    root: str
    max_files_per_trigger: int | None = 1

    def run(self, trigger: dict | None = None) -> None:
        out = f"{self.root}/lines"
        init_epochs(self.spark, out, LINES_OUT_SCHEMA)
        stream = line_stream(self.spark, self.lines_path, max_files_per_trigger=self.max_files_per_trigger)
        def handle(df: DataFrame, epoch_id: int) -> None:
            write_epoch(df.select("line_id", "batch_id", "value").distinct(), out, epoch_id)

        _run(stream, handle, f"{self.root}/checkpoint", trigger)

    def lines(self) -> DataFrame:
        return read_epochs(self.spark, f"{self.root}/lines", LINES_OUT_SCHEMA).distinct()


@dataclass
class TopicCopy:
    """Subscribe to one topic of a log and deliver its messages, each once.

    ``starting="earliest"`` reads what is archived; ``"latest"`` only what arrives after
    the subscription starts. Offsets live in the checkpoint, nothing is committed elsewhere.
    """

    spark: SparkSession
    log_path: str
    topic: str
    root: str
    starting: str = "earliest"
    max_files_per_trigger: int | None = 1

    def run(self, trigger: dict | None = None, fail_at: int | None = None) -> None:
        out = f"{self.root}/messages"
        checkpoint = f"{self.root}/checkpoint"
        init_epochs(self.spark, out, LOG_OUT_SCHEMA)
        stream = log_stream(self.spark, self.log_path, self.topic, max_files_per_trigger=self.max_files_per_trigger)
        if self.starting == "latest":
            stream = stream.withColumn("_file", F.col("_metadata.file_path")).join(broadcast_if_small(self._backlog()), "_file", "left_anti")
        cols = LOG_OUT_SCHEMA.fieldNames()

        def handle(df: DataFrame, epoch_id: int) -> None:
            _maybe_fail(fail_at, epoch_id)
            write_epoch(df.select(*cols).distinct(), out, epoch_id)

        _run(stream, handle, checkpoint, trigger)

    def _backlog(self) -> DataFrame:
        """The files that were there when the subscription first started; listed once, so that every start skips the same."""
        listing = f"{self.root}/backlog"
        try:
            return self.spark.read.schema("_file STRING").parquet(listing)
        except AnalysisException:
            present = self.spark.read.schema(LOG_OUT_SCHEMA).parquet(self.log_path).select(F.col("_metadata.file_path").alias("_file"))
            present.distinct().write.mode("errorifexists").parquet(listing)
            return self.spark.read.schema("_file STRING").parquet(listing)

    def messages(self) -> DataFrame:
        return read_epochs(self.spark, f"{self.root}/messages", LOG_OUT_SCHEMA).distinct()


@dataclass
class ResumableWordCount:
    """Word count per batch of one topic for a consumer group, resuming from saved progress.

    ``log_path`` is a log folder partitioned by topic, as ``write_distinct_log`` writes it.
    With ``track_outputs`` each output also records how many messages it used per batch
    (the high-water marks per batch and partition for the second output).
    Start positions are taken from the progress history once, when the job first starts,
    and kept beside the checkpoint; afterwards the checkpoint decides where to continue.
    Each micro-batch is read once for both outputs: counts first, then progress, which is
    saved only after the counts were written.
    """

    spark: SparkSession
    log_path: str
    progress_history: DataFrame
    group: str
    topic: str
    root: str
    preview_rows: int = 10
    max_files_per_trigger: int | None = 1
    emit: Emit | None = None
    source: DataFrame | None = None
    track_outputs: bool = False

    @property
    def counts_dir(self) -> str:
        return f"{self.root}/counts"

    @property
    def progress_dir(self) -> str:
        return f"{self.root}/progress"

    @property
    def messages_dir(self) -> str:
        return f"{self.root}/messages_counted"

    @property
    def marks_dir(self) -> str:
        return f"{self.root}/marks"

    def _starts(self) -> DataFrame:
        snapshot = f"{self.root}/start_positions"
        try:
            return self.spark.read.parquet(snapshot)
        except AnalysisException:
            positions(self.progress_history, self.group, self.topic).write.mode("errorifexists").parquet(snapshot)
            return self.spark.read.parquet(snapshot)

    def run(self, trigger: dict | None = None, fail_at: int | None = None, stop_after: int | None = None) -> None:
        spark = self.spark
        for folder, schema in [
            (self.counts_dir, COUNT_SCHEMA),
            (self.progress_dir, PROGRESS_SCHEMA),
            (self.messages_dir, MESSAGES_SCHEMA),
            (self.marks_dir, MARKS_SCHEMA),
        ]:
            init_epochs(spark, folder, schema)
        starts = broadcast_if_small(self._starts())
        stream = self.source if self.source is not None else log_stream(
            spark, self.log_path, self.topic, max_files_per_trigger=self.max_files_per_trigger, by_topic=True
        )
        unread = stream.join(starts, "part_id", "left").where(
            F.col("until_offset").isNull() | (F.col("msg_offset") >= F.col("until_offset"))
        ).drop("until_offset")

        def handle(df: DataFrame, epoch_id: int) -> None:
            df = with_batch_columns(df, epoch_id)
            msgs = df.select("topic", "part_id", "msg_offset", "batch_id", "value").persist()
            try:
                counts = text.word_counts(text.message_tokens(msgs, self.topic, clean=True))
                write_epoch(counts, self.counts_dir, epoch_id)
                if self.track_outputs:
                    per_batch = msgs.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_messages"))
                    write_epoch(per_batch, self.messages_dir, epoch_id)
                label = f"word counts, micro-batch {epoch_id}"
                _preview_written(spark, self.counts_dir, epoch_id, self.preview_rows, label, self.emit)
                _maybe_fail(fail_at, epoch_id)
                if self.track_outputs:
                    marks = msgs.groupBy("batch_id", "topic", "part_id").agg(
                        (F.max("msg_offset") + 1).alias("until_offset"), F.count(F.lit(1)).alias("n_messages")
                    )
                    write_epoch(marks, self.marks_dir, epoch_id)
                saved = msgs.groupBy("topic", "part_id").agg(
                    (F.max("msg_offset") + 1).alias("until_offset"), F.max("batch_id").alias("batch_id")
                ).select(
                    F.lit(self.group).alias("group_id"),
                    "topic",
                    "part_id",
                    "until_offset",
                    F.current_timestamp().alias("saved_at"),
                    "batch_id",
                )
                write_epoch(saved, self.progress_dir, epoch_id)
            finally:
                msgs.unpersist()

        _run(unread, handle, f"{self.root}/checkpoint", trigger, stop_after)

    def counts(self) -> DataFrame:
        written = read_epochs(self.spark, self.counts_dir, COUNT_SCHEMA)
        return written.groupBy("batch_id", "word").agg(F.sum("count").cast("bigint").alias("count"))

    def progress(self) -> DataFrame:
        """The progress table: the history's current rows, each replaced by this job's save unless that is behind it.

        The job's save of a partition is its greatest offset, in whatever order files arrived and
        whatever numbers its batches have.
        """
        saved = read_epochs(self.spark, self.progress_dir, PROGRESS_SCHEMA)
        current = current_progress(self.progress_history)
        furthest = F.struct("until_offset", "ours", "batch_id", "saved_at")
        both = current.withColumn("ours", F.lit(False)).unionByName(saved.select(*current.columns).withColumn("ours", F.lit(True)))
        return both.groupBy(*PROGRESS_KEY).agg(F.max(furthest).alias("s")).select(*PROGRESS_KEY, "s.until_offset", "s.batch_id", "s.saved_at")

    def fan_out_counts(self) -> DataFrame:
        """Messages seen by each output per batch: ``batch_id, n_counted, n_marked``."""
        counted = read_epochs(self.spark, self.messages_dir, MESSAGES_SCHEMA).groupBy("batch_id").agg(
            F.sum("n_messages").alias("n_counted")
        )
        marked = read_epochs(self.spark, self.marks_dir, MARKS_SCHEMA).groupBy("batch_id").agg(
            F.sum("n_messages").alias("n_marked")
        )
        return counted.join(marked, "batch_id", "full_outer").select(
            "batch_id",
            F.coalesce("n_counted", F.lit(0)).cast("bigint").alias("n_counted"),
            F.coalesce("n_marked", F.lit(0)).cast("bigint").alias("n_marked"),
        )


@dataclass
class LatestChanges:
    """Latest change per batch and key of one source table, with rejects as a side table.

    ``log_path`` is a log folder partitioned by topic, as ``write_distinct_log`` writes it,
    or (with ``by_topic=False``) any log with a topic column. Stored copies of a message
    need no removal first: they are identical rows with identical order, so the merge on
    read keeps one, and rejects are made distinct on read. ``on_error="fail"`` ends the job at the
    first message that is not an envelope.
    """

    spark: SparkSession
    log_path: str
    root: str
    table: str = "user"
    topic: str = "shop_binlog"
    order_by: str = "seq"
    preview_rows: int = 10
    max_files_per_trigger: int | None = 1
    emit: Emit | None = None
    source: DataFrame | None = None
    by_topic: bool = True
    on_error: str = "reject"

    @property
    def latest_dir(self) -> str:
        return f"{self.root}/latest"

    @property
    def rejects_dir(self) -> str:
        return f"{self.root}/rejects"

    def run(self, trigger: dict | None = None, fail_at: int | None = None, stop_after: int | None = None) -> None:
        init_epochs(self.spark, self.latest_dir, LATEST_SCHEMA)
        init_epochs(self.spark, self.rejects_dir, REJECT_SCHEMA)
        stream = self.source if self.source is not None else log_stream(
            self.spark, self.log_path, self.topic, max_files_per_trigger=self.max_files_per_trigger, by_topic=self.by_topic
        )

        def handle(df: DataFrame, epoch_id: int) -> None:
            df = with_batch_columns(df, epoch_id)
            msgs = cdc.parse_messages(df, self.topic)
            if self.on_error == "fail":
                msgs = fail_on_rejects(msgs)
            msgs = msgs.persist()
            try:
                write_epoch(cdc.envelope_rejects(msgs, self.table), self.rejects_dir, epoch_id)
                changes = cdc.change_rows(cdc.envelopes(msgs), self.table)
                latest = cdc.latest_changes(changes, order_by=self.order_by)
                write_epoch(latest.select(*LATEST_SCHEMA.fieldNames()), self.latest_dir, epoch_id)
                label = f"latest changes, micro-batch {epoch_id}"
                _preview_written(self.spark, self.latest_dir, epoch_id, self.preview_rows, label, self.emit)
                _maybe_fail(fail_at, epoch_id)
            finally:
                msgs.unpersist()

        _run(stream, handle, f"{self.root}/checkpoint", trigger, stop_after)

    def latest(self) -> DataFrame:
        """Latest per ``(batch_id, pk)`` over every written micro-batch."""
        written = read_epochs(self.spark, self.latest_dir, LATEST_SCHEMA)
        return cdc.latest_changes(written, order_by=self.order_by)

    def rejects(self) -> DataFrame:
        return read_epochs(self.spark, self.rejects_dir, REJECT_SCHEMA).distinct()


RECORD_ORDER = ("batch_id", "arrived_at", "line_id")


@dataclass
class RecordUpsert:
    """Decode JSON records per micro-batch and upsert them into a keyed table or a cell store.

    ``target`` is ``"rows"`` (whole rows replaced by key), ``"cells"`` (one dataset write of
    cells per micro-batch) or ``"cells_chunked"`` (every record with its cells, in files of at
    most ``chunk_records`` records). Rejected lines go to a side table; with ``on_error="fail"`` a
    malformed or mistyped one ends the job. ``fields`` and ``key``, one column or several, describe the records; cells need a
    single key column.

    ``writer(batch, epoch_id)`` replaces the job's own files by a store of the caller's: it gets
    each micro-batch's rows, cells or records, and again the same ones after a failure. A client
    that takes chunks can use :func:`streamkeep.streaming.sinks.send_chunks` in it.

    With ``table``, the stored table that the job updates, the merged table is written every
    ``compact_every`` micro-batches, so reading it does not slow down as batches pass.
    """

    spark: SparkSession
    lines_path: str
    root: str
    target: str = "rows"
    preview_rows: int = 3
    max_files_per_trigger: int | None = 1
    chunk_records: int = CHUNK_RECORDS
    emit: Emit | None = None
    source: DataFrame | None = None
    fields: Mapping[str, str] = field(default_factory=lambda: records.USER_TYPES)
    key: str | Sequence[str] = "id"
    on_error: str = "reject"
    writer: Callable[[DataFrame, int], None] | None = None
    table: DataFrame | None = None
    compact_every: int = 16

    @property
    def written_dir(self) -> str:
        return f"{self.root}/written"

    @property
    def rejects_dir(self) -> str:
        return f"{self.root}/rejects"

    def _kept(self) -> KeptTable:
        where = (self.spark, self.root, self.written_dir)
        if self.target == "rows":
            columns = ", ".join(f"{name} {kind}" for name, kind in self.fields.items())
            schema = StructType(flat_schema(columns).fields + ORDER_SCHEMA.fields)
            return KeptTable(*where, schema, records.key_columns(self.key), RECORD_ORDER)
        if self.target == "cells":
            return KeptTable(*where, StructType(CELL_SCHEMA.fields + ORDER_SCHEMA.fields), CELL_KEY, RECORD_ORDER)
        packed = StructType([StructField("cells", ArrayType(CELL_SCHEMA)), *ORDER_SCHEMA.fields])
        return KeptTable(*where, packed, CELL_KEY, RECORD_ORDER, lambda df: df.select(*RECORD_ORDER, F.inline("cells")))

    def _writes(self, keyed: DataFrame) -> DataFrame:
        """What one micro-batch writes for its decoded records."""
        order = [F.col(c).desc() for c in RECORD_ORDER]
        if self.target == "rows":
            return latest_per_key(keyed, records.key_columns(self.key), order)
        packed = records.with_cells(keyed, RECORD_ORDER, self.fields, self.key)
        if self.target == "cells":
            return latest_per_key(packed.select(*RECORD_ORDER, F.inline("cells")), CELL_KEY, order)
        return packed

    def run(self, trigger: dict | None = None, fail_at: int | None = None, stop_after: int | None = None) -> None:
        spark = self.spark
        columns = self._kept().schema.fieldNames()
        init_epochs(spark, self.rejects_dir, LINE_REJECT_SCHEMA)
        init_epochs(spark, self.written_dir, self._kept().schema)
        stream = self.source if self.source is not None else file_stream(
            spark, self.lines_path, FEED_SCHEMAS["record_lines"], max_files_per_trigger=self.max_files_per_trigger
        )

        def handle(df: DataFrame, epoch_id: int) -> None:
            df = with_batch_columns(df, epoch_id)
            classified = records.classify_lines(df, fields=self.fields, key=self.key)
            if self.on_error == "fail":
                classified = fail_on_rejects(classified, ("malformed", "bad_type"))
            classified = classified.persist()
            try:
                write_epoch(records.rejects(classified), self.rejects_dir, epoch_id)
                decoded = records.decoded_records(classified)
                label = f"records, micro-batch {epoch_id}"
                preview(decoded.orderBy("batch_id", "line_id"), self.preview_rows, label, self.emit)
                writes = self._writes(records.keyed_records(classified, self.key)).select(*columns)
                if self.writer is not None:
                    self.writer(writes, epoch_id)
                else:
                    most = self.chunk_records if self.target == "cells_chunked" else None
                    write_epoch(writes, self.written_dir, epoch_id, most)
                _maybe_fail(fail_at, epoch_id)
            finally:
                classified.unpersist()
            if self.table is not None and (epoch_id + 1) % self.compact_every == 0:
                self.compact(self.table)

        _run(stream, handle, f"{self.root}/checkpoint", trigger, stop_after)

    def _stored(self, base: DataFrame) -> DataFrame:
        return base.select(*(self.fields if self.target == "rows" else [*CELL_KEY, "value"]))

    def compact(self, base: DataFrame) -> None:
        """Write the table after every batch so far; ``base`` is the table the job started from."""
        self._kept().compact(self._stored(base))

    def rejects(self) -> DataFrame:
        return read_epochs(self.spark, self.rejects_dir, LINE_REJECT_SCHEMA).distinct()

    def rows_after(self, base: DataFrame) -> DataFrame:
        """The keyed table after every written batch: the latest record per key replaces the whole row."""
        return self._kept().merged(self._stored(base)).drop(*RECORD_ORDER)

    def cells_after(self, current: DataFrame) -> DataFrame:
        """The cell store after every written batch; ``current`` holds the current version of each cell."""
        return self._kept().merged(self._stored(current)).drop(*RECORD_ORDER)


MIRROR_SCHEMA = flat_schema(
    "id BIGINT, name STRING, age INT, address STRING, op STRING, seq BIGINT, part_id INT, msg_offset BIGINT, "
    "row_pos INT"
)


@dataclass
class ChangeMirror:
    """Apply a change feed to a keyed table, one merge step per micro-batch.

    Each micro-batch reduces its changes of ``table`` to the latest per id (inserts,
    updates and deletes alike) and writes them as that batch's step. The table afterwards
    is the stored table with every id replaced by its latest change over all steps, or
    removed when that change is a DELETE. Changes are ordered by sequence number, then
    partition, offset and position, so the result does not depend on the order in which
    steps were written, and copies of a message collapse in the latest-per-id step.

    With ``base``, the stored table, the merged table is written every ``compact_every``
    micro-batches. It keeps deleted ids, so that an older change that arrives late stays without effect.
    """

    spark: SparkSession
    log_path: str
    root: str
    table: str = "user"
    topic: str = "shop_binlog"
    max_files_per_trigger: int | None = 1
    by_topic: bool = False
    source: DataFrame | None = None
    base: DataFrame | None = None
    compact_every: int = 16

    @property
    def steps_dir(self) -> str:
        return f"{self.root}/steps"

    def _kept(self) -> KeptTable:
        return KeptTable(self.spark, self.root, self.steps_dir, MIRROR_SCHEMA, ["id"], cdc.CHANGE_ORDER)

    @staticmethod
    def _stored(base: DataFrame) -> DataFrame:
        return base.select("id", "name", "age", "address", F.lit(None).cast("string").alias("op"))

    def run(self, trigger: dict | None = None, fail_at: int | None = None, stop_after: int | None = None) -> None:
        init_epochs(self.spark, self.steps_dir, MIRROR_SCHEMA)
        stream = self.source if self.source is not None else log_stream(
            self.spark, self.log_path, self.topic, max_files_per_trigger=self.max_files_per_trigger, by_topic=self.by_topic
        )

        def handle(df: DataFrame, epoch_id: int) -> None:
            df = with_batch_columns(df, epoch_id)
            changes = cdc.change_rows(cdc.envelopes(cdc.parse_messages(df, self.topic)), self.table)
            step = cdc.latest_changes(changes.where(F.col("id").isNotNull()), keys=("id",))
            step = step.withColumn("id", F.col("id").cast("bigint"))
            write_epoch(step.select(*MIRROR_SCHEMA.fieldNames()), self.steps_dir, epoch_id)
            _maybe_fail(fail_at, epoch_id)
            if self.base is not None and (epoch_id + 1) % self.compact_every == 0:
                self.compact(self.base)

        _run(stream, handle, f"{self.root}/checkpoint", trigger, stop_after)

    def compact(self, base: DataFrame) -> None:
        """Write the table after every step so far; ``base`` is the table the job started from."""
        self._kept().compact(self._stored(base))

    def rows_after(self, base: DataFrame) -> DataFrame:
        """The keyed table after every written step."""
        merged = self._kept().merged(self._stored(base))
        return merged.where(F.col("op").isNull() | (F.col("op") != "DELETE")).select("id", "name", "age", "address")
