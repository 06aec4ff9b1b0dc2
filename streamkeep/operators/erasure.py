"""Removing the rows of deleted users from an archived change log."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeep.functions.text import int32_text, utf8_text
from streamkeep.operators import cdc
from streamkeep.operators.log import distinct_messages
from streamkeep.operators.reuse import broadcast_if_small, reuse
from streamkeep.schemas import flat_schema

_OWNER_TEXT = flat_schema("id STRING, user_id STRING")
_KEY, _MALFORMED = -1, -2  # marks beside the positions of row images


def _without_elements(value: Column, positions: Column) -> Column:
    """An envelope's bytes without the elements of ``data`` and ``old`` at ``positions``; all others stay as they are.

    Spark's JSON functions would write every number and text of the envelope anew. Only envelopes that lose
    an element are sent to Python; the others pass as nulls.
    """

    def cut(text: str, dropped: set) -> str:
        import json
        import re

        decode, blanks = json.JSONDecoder(strict=False).raw_decode, re.compile(r"[\x00-\x20]*")

        def skip(at: int) -> int:
            return blanks.match(text, at).end()

        def next_item(at: int) -> int:
            at = skip(at)
            return skip(at + 1) if text[at] == "," else at

        parts, copied = [], 0
        at = skip(text.index("{") + 1)
        while text[at] != "}":
            name, at = decode(text, at)
            at = skip(skip(at) + 1)
            if name in ("data", "old") and text[at] == "[":
                parts.append(text[copied : at + 1])
                elements, at = [], skip(at + 1)
                while text[at] != "]":
                    end = decode(text, at)[1]
                    elements.append(text[at:end])
                    at = next_item(end)
                parts.append(",".join(e for i, e in enumerate(elements) if i not in dropped))
                copied, at = at, at + 1
            else:
                at = decode(text, at)[1]
            at = next_item(at)
        return "".join(parts) + text[copied:]

    def cut_all(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for values, dropped in batches:
            yield pd.Series(
                [
                    None if v is None else cut(bytes(v).decode("utf-8", "surrogateescape"), set(d)).encode("utf-8", "surrogateescape")
                    for v, d in zip(values, dropped, strict=True)
                ],
                dtype=object,
            )

    return F.pandas_udf(cut_all, "binary")(value, positions)


def erase_users(log: DataFrame, erased: DataFrame, topic: str = "shop_binlog", user_table: str = "user") -> DataFrame:
    """The messages of ``topic``, each once, without the row images of the users in ``erased`` (column ``id``).

    A row image belongs to the user whose number is its ``id`` in the user table, in any letter case, and its
    ``user_id`` in other tables. Envelopes that lose every row image are dropped, and message keys that name an
    erased user become null. ``n_removed`` counts removed row images. ``malformed`` marks messages that could
    not be searched, for the caller to keep apart.
    """
    env = F.col("env")
    owner_column = F.lower(env["table"]) == user_table

    def owner(element: Column, position: Column) -> Column:
        row = F.from_json(element, _OWNER_TEXT)
        return F.struct(position.alias("mark"), int32_text(F.when(owner_column, row["id"]).otherwise(row["user_id"])).alias("id"))

    place = ["part_id", "msg_offset"]
    whole = F.array(F.struct(F.lit(_MALFORMED).alias("mark"), F.lit(None).cast("int").alias("id")))
    images = cdc.parse_messages(log, topic).select(
        *place,
        F.size(env["data"]).alias("n_rows"),
        F.inline(F.when(F.col("reason") == "malformed", whole).otherwise(F.transform(env["data"], owner))),
    )
    messages = log.where(F.col("topic") == topic)
    keys = messages.select(*place, F.lit(None).cast("int").alias("n_rows"), F.lit(_KEY).alias("mark"), int32_text(utf8_text("msg_key")).alias("id"))
    owned = reuse(images.unionByName(keys).where(F.col("id").isNotNull() | (F.col("mark") == _MALFORMED)))
    marks = owned.join(broadcast_if_small(erased.select("id")), "id", "left_semi").unionByName(owned.where(F.col("mark") == _MALFORMED).select("id", *place, "n_rows", "mark"))
    per_message = marks.groupBy(*place).agg(F.collect_set("mark").alias("marks"), F.max("n_rows").alias("n_rows"))

    joined = distinct_messages(messages).join(broadcast_if_small(per_message), place, "left")
    held = F.coalesce("marks", F.array().cast("array<int>"))
    found = joined.withColumn("_gone", F.filter(held, lambda m: m >= 0)).withColumn("n_removed", F.size("_gone"))
    found = found.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_rows")))
    edited = _without_elements(F.when(F.col("n_removed") > 0, F.col("value")), F.col("_gone"))
    return found.select(
        *place,
        "batch_id",
        "log_time",
        F.when(~F.array_contains(held, _KEY), F.col("msg_key")).alias("msg_key"),
        F.coalesce(edited, "value").alias("value"),
        "n_removed",
        F.array_contains(held, _MALFORMED).alias("malformed"),
    )
