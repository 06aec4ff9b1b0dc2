"""Stream sources.

The archived feeds are replayable file streams with a fixed schema. Live sockets and
Kafka topics use Spark's own sources; their options are built here so that the rate
cap and starting position are stated in one place.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamkeep.sources.tables import FEED_SCHEMAS


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A replayable stream over Parquet files with a declared schema.

    ``max_files_per_trigger`` is the file-source form of an ingest cap: each micro-batch
    takes at most that many new files, oldest first.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def line_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archived socket lines (``line_id, batch_id, arrived_at, value``) as a stream."""
    return file_stream(spark, path, FEED_SCHEMAS["text_lines"], max_files_per_trigger=max_files_per_trigger)


def log_stream(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
    by_topic: bool = False,
) -> DataFrame:
    """An archived message log as a stream, optionally subscribed to one topic.

    With ``by_topic`` the log is a folder partitioned by topic and the stream watches only
    the topic's own folder: a file stream does not prune partitions, so reading the whole
    folder would turn every file of every other topic into a micro-batch.
    """
    schema = FEED_SCHEMAS["topic_log"]
    if topic is not None and by_topic:
        folder = f"{path.rstrip('/')}/topic={topic}"
        stored = StructType([f for f in schema.fields if f.name != "topic"])
        stream = file_stream(spark, folder, stored, max_files_per_trigger=max_files_per_trigger)
        return stream.select(F.lit(topic).alias("topic"), *stored.fieldNames())
    stream = file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    if topic is not None:
        stream = stream.where(F.col("topic") == topic)
    return stream


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as ``value STRING``; not replayable, for demos only."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def kafka_stream_options(
    bootstrap_servers: str,
    topics: list[str],
    *,
    starting: str | dict[str, dict[str, int]] = "latest",
    max_records_per_second_per_partition: int | None = None,
    batch_seconds: int = 5,
    n_partitions: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``.

    Offsets are tracked by the query checkpoint, never committed to the broker
    automatically. ``starting`` is ``"earliest"``, ``"latest"`` or a per-topic,
    per-partition offset map such as :func:`streamkeep.operators.progress.starting_offsets`
    builds. A per-partition rate cap becomes ``maxOffsetsPerTrigger``, a total per
    trigger, so it needs the partition count. A query fails when offsets it still has to
    read were deleted by retention, unless ``fail_on_data_loss`` is turned off.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting if isinstance(starting, str) else json.dumps(starting),
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_records_per_second_per_partition is not None:
        if not n_partitions:
            raise ValueError("a per-partition rate cap needs n_partitions")
        options["maxOffsetsPerTrigger"] = str(max_records_per_second_per_partition * batch_seconds * n_partitions)
    return options


def kafka_as_log(stream: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kafka source rows in the columns of the archived log, plus any ``keep`` columns.

    Without a ``batch_id`` column, the micro-batch id is used as the batch.
    """
    return stream.select(
        "topic",
        F.col("partition").alias("part_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        "value",
        F.col("timestamp").alias("log_time"),
        *keep,
    )


def with_batch_columns(df: DataFrame, batch_id: int) -> DataFrame:
    """Fill in what a live source lacks inside ``foreachBatch``.

    The micro-batch id becomes ``batch_id``; a line without ``line_id`` gets a unique one
    and a receipt time, so every received line counts.
    """
    if "batch_id" not in df.columns:
        df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if "value" in df.columns and "msg_offset" not in df.columns:
        if "line_id" not in df.columns:
            df = df.withColumn("line_id", F.monotonically_increasing_id())
        if "arrived_at" not in df.columns:
            df = df.withColumn("arrived_at", F.current_timestamp())
    return df
