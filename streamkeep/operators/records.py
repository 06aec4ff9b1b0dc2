"""Decoding JSON user records from text lines, with rejects kept beside the rows.

A line is classified once; the first reason that applies wins: ``blank`` (empty, white
space only, or ``null``), ``malformed`` (not exactly one JSON object), ``bad_type`` (id or
age present but not a 32-bit whole number) and ``missing_key`` (decodes, but no id). Lines
with ``missing_key`` still decode, with a null id; the sinks do not write them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamkeep.functions.binary import int32_bytes, utf8_bytes
from streamkeep.functions.json import corrupt_or_not_object, parse_once, parse_record
from streamkeep.functions.text import bad_int32_text, int32_text, is_blank_payload, trim_controls
from streamkeep.operators.ordering import top_n_per_key
from streamkeep.operators.reuse import spread
from streamkeep.schemas import flat_schema

# The user record: STRING or INT fields. All are read as text, so quoted and bare numbers both arrive as digits.
USER_TYPES = {"id": "INT", "name": "STRING", "age": "INT", "address": "STRING"}


def _as_text(fields: Iterable[str]) -> StructType:
    return flat_schema(", ".join(f"{name} STRING" for name in fields))


USER_TEXT = _as_text(USER_TYPES)


def key_columns(key: str | Sequence[str]) -> list[str]:
    """The columns of a key that is given as one name or several."""
    return [key] if isinstance(key, str) else list(key)


def classify_lines(lines: DataFrame, fields: Mapping[str, str] = USER_TYPES, key: str | Sequence[str] = "id") -> DataFrame:
    """Lines with ``reason`` (null when written) and the typed ``fields``, of which ``key`` names the key's.

    Stored copies of a line stay. Upserts keep one of them, as they carry the same order; elsewhere
    they are removed once the columns were chosen, so whole lines are not shuffled for it.
    """
    rows = spread(lines.select("line_id", "batch_id", "arrived_at", "value"))
    trimmed = trim_controls(F.col("value"))
    parsed = rows.select("*", parse_once(trimmed, parse_record(trimmed, _as_text(fields)), "_trimmed", "_rec"))
    rec = F.col("_rec")
    typed = {name: int32_text(rec[name]) if kind == "INT" else rec[name] for name, kind in fields.items()}
    bad = reduce(or_, [bad_int32_text(rec[name]) for name, kind in fields.items() if kind == "INT"], F.lit(False))
    reason = (
        F.when(F.col("value").isNull() | is_blank_payload(F.col("_trimmed")), "blank")
        .when(corrupt_or_not_object(F.col("_trimmed"), rec), "malformed")
        .when(bad, "bad_type")
        .when(reduce(or_, [typed[name].isNull() for name in key_columns(key)]), "missing_key")
    )
    return parsed.select(
        "line_id",
        "batch_id",
        "arrived_at",
        "value",
        reason.alias("reason"),
        *[value.alias(name) for name, value in typed.items()],
    )


def decoded_records(classified: DataFrame) -> DataFrame:
    """Lines that decode (null keys included): ``line_id, batch_id, arrived_at`` and the record's fields."""
    return classified.where(F.col("reason").isNull() | (F.col("reason") == "missing_key")).drop("value", "reason")


def keyed_records(classified: DataFrame, key: str | Sequence[str] = "id") -> DataFrame:
    """Decoded records with a whole key: the rows the sinks write."""
    return decoded_records(classified).dropna(subset=key_columns(key))


def rejects(classified: DataFrame) -> DataFrame:
    """Lines the sinks do not write, with the raw value and the reason."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "batch_id", "value", "reason")


def quality_report(classified: DataFrame) -> DataFrame:
    """Per batch: lines, rejects by reason and lines written."""
    reason = F.col("reason")
    return classified.select("line_id", "batch_id", "reason").distinct().groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(reason == "blank").alias("n_blank"),
        F.count_if(reason == "malformed").alias("n_malformed"),
        F.count_if(reason == "bad_type").alias("n_bad_type"),
        F.count_if(reason == "missing_key").alias("n_missing_key"),
        F.count_if(reason.isNull()).alias("n_written"),
    )


def field_drift(lines: DataFrame, known: Sequence[str] = tuple(USER_TYPES)) -> DataFrame:
    """Top-level field names outside ``known`` per batch, with the number of lines holding each."""
    trimmed = trim_controls(F.col("value"))
    objects = (
        lines.select(
            "line_id", "batch_id", parse_once(trimmed, parse_record(trimmed, USER_TEXT), "_trimmed", "_rec")
        )
        .where(~is_blank_payload(F.col("_trimmed")) & ~corrupt_or_not_object(F.col("_trimmed"), F.col("_rec")))
    )
    fields = objects.select(
        "line_id", "batch_id", F.explode(F.array_distinct(F.json_object_keys("_trimmed"))).alias("field")
    )
    return (
        fields.where(~F.col("field").isin(list(known)))
        .distinct()
        .groupBy("batch_id", "field")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def latest_per_id(records: DataFrame) -> DataFrame:
    """One record per ``(batch_id, id)``: the latest to arrive, with the number of records of that id.

    One aggregate with a partial step before the shuffle, so a frequent id costs a row per map task.
    """
    latest = F.max_by(F.struct("line_id", "name", "age", "address"), F.struct("arrived_at", "line_id"))
    grouped = records.groupBy("batch_id", "id").agg(latest.alias("_latest"), F.count(F.lit(1)).alias("n_in_batch"))
    return grouped.select("batch_id", "id", "_latest.*", "n_in_batch")


def preview_per_batch(records: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` records of each batch by ``line_id``."""
    ranked = top_n_per_key(records, ["batch_id"], [F.col("line_id").asc()], n)
    return ranked.select(
        "batch_id", F.col("rank").cast("int").alias("rank"), "line_id", "id", "name", "age", "address"
    )


def with_cells(
    records: DataFrame,
    keep: Sequence[str],
    fields: Mapping[str, str] = USER_TYPES,
    key: str = "id",
    family: str = "info",
) -> DataFrame:
    """Each record as one row: the columns ``keep`` and ``cells``, an array with a binary cell per non-null field.

    Text becomes UTF-8 bytes, an integer 4 big-endian bytes; the key gives the row key.
    """

    def binary(name: str) -> Column:
        return int32_bytes(F.col(name)) if fields[name] == "INT" else utf8_bytes(F.col(name))

    cells = F.array(
        *[
            F.struct(
                binary(key).alias("row_key"),
                F.lit(family).alias("family"),
                F.lit(name).alias("qualifier"),
                binary(name).alias("value"),
            )
            for name in fields
            if name != key
        ]
    )
    return records.select(*keep, F.filter(cells, lambda cell: cell["value"].isNotNull()).alias("cells"))


def to_cells(records: DataFrame, keep: Sequence[str] = ("line_id", "batch_id")) -> DataFrame:
    """One row per binary cell of each user record."""
    return with_cells(records, keep).select(*keep, F.inline("cells"))
