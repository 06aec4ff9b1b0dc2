"""Archived feed tables and their fixed schemas.

Every feed is read with a declared schema, so a stream over the same files needs no
inference and a table read and a stream read see the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streamkeep.schemas import flat_schema

FEED_SCHEMAS: dict[str, StructType] = {
    "topic_log": flat_schema(
        "topic STRING, part_id INT, msg_offset BIGINT, msg_key BINARY, value BINARY, "
        "log_time TIMESTAMP, batch_id BIGINT"
    ),
    "text_lines": flat_schema("line_id BIGINT, batch_id BIGINT, arrived_at TIMESTAMP, value STRING"),
    "record_lines": flat_schema("line_id BIGINT, batch_id BIGINT, arrived_at TIMESTAMP, value STRING"),
    "consumer_progress": flat_schema(
        "group_id STRING, topic STRING, part_id INT, until_offset BIGINT, saved_at TIMESTAMP, batch_id BIGINT"
    ),
    "user_rows": flat_schema("id BIGINT, name STRING, age INT, address STRING"),
    "user_cells": flat_schema(
        "row_key BINARY, family STRING, qualifier STRING, value BINARY, version BIGINT"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed table with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_path(base_dir: str, name: str) -> str:
    """Path a file stream can watch for table ``name``.

    The file source needs a directory or a glob; ``name.parque[t]`` is a glob that matches
    exactly ``name.parquet``, whether that is one file or a folder of part files.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"
