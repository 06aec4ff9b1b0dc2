"""Change-data-capture operators over a log of JSON change envelopes.

An envelope is one JSON object per message: ``data`` (row images), ``old`` (changed
columns before an update), ``database``, ``table``, ``type``, ``isDdl``, ``sql``, ``es``,
``ts``, ``id`` (the sequence number), and the type maps ``mysqlType`` and ``sqlType``.

Messages are parsed once with ``from_json`` against an all-text schema, so quoted and
bare numbers both arrive as digits and nested values as their JSON text; nothing is
parsed in Python. Rejected messages and row images are rows with a reason, never errors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from streamkeep.functions.json import corrupt_or_not_object, parse_once, parse_record
from streamkeep.functions.text import bad_int32_text, int32_text, is_blank_payload, trim_controls, utf8_text
from streamkeep.operators.ordering import latest_per_key, next_in_order, prior_max
from streamkeep.operators.reuse import reuse, spread
from streamkeep.schemas import flat_schema

ENVELOPE_TEXT = flat_schema(
    "data ARRAY<STRING>, old ARRAY<STRING>, database STRING, table STRING, type STRING, "
    "isDdl STRING, sql STRING, es STRING, ts STRING, id STRING, mysqlType STRING, sqlType STRING"
)
ROW_TEXT = flat_schema("id STRING, name STRING, age STRING, address STRING")
TEXT_MAP = "MAP<STRING, STRING>"

_BIGINT_TEXT = r"\A[+-]?[0-9]+\z"


def bigint_text(c: Column) -> Column:
    """Text of an optionally signed whole number within 64 bits as BIGINT, else null."""
    return F.when(c.rlike(_BIGINT_TEXT), c.try_cast("bigint"))


def _parse_envelope(trimmed: Column) -> Column:
    """The envelope, whose ``data`` and ``old`` are null where they are not arrays.

    A field of another type makes the parser reject the object, so such a text, and no other, is read
    again with both fields as text.
    """
    arrays = [f.name for f in ENVELOPE_TEXT if isinstance(f.dataType, ArrayType)]
    as_text = StructType([StructField(f.name, StringType()) for f in ENVELOPE_TEXT])

    def with_arrays(env: Column) -> Column:
        for name in arrays:
            is_array = env[name].startswith("[")
            env = env.withField(name, F.when(is_array, F.from_json(env[name], ArrayType(StringType()))))
        return env

    read_again = F.transform(F.array(parse_record(trimmed, as_text)), with_arrays)
    return F.coalesce(parse_record(trimmed, ENVELOPE_TEXT), F.get(read_again, F.lit(0)))


def parse_messages(log: DataFrame, topic: str = "shop_binlog") -> DataFrame:
    """The messages of ``topic``, with ``reason`` for whole-message rejects and the envelope.

    Columns: ``part_id, msg_offset, batch_id, value, reason, env`` where ``reason`` is
    ``tombstone`` (null value), ``blank`` (empty after trimming, or ``null``),
    ``malformed`` (not exactly one JSON object) or null for an envelope.

    Stored copies stay, so that payloads are never shuffled to remove them. Steps that keep the
    latest change per key keep one copy anyway; steps that count take each message once by the few
    columns they need, and lists are made distinct after their columns were chosen.
    """
    msgs = spread(log.where(F.col("topic") == topic).select("part_id", "msg_offset", "batch_id", "value"))
    trimmed = trim_controls(utf8_text("value"))
    parsed = msgs.select(
        "part_id", "msg_offset", "batch_id", "value", parse_once(trimmed, _parse_envelope(trimmed), "_trimmed", "env")
    )
    reason = (
        F.when(F.col("value").isNull(), "tombstone")
        .when(is_blank_payload(F.col("_trimmed")), "blank")
        .when(corrupt_or_not_object(F.col("_trimmed"), F.col("env")), "malformed")
    )
    return parsed.select("part_id", "msg_offset", "batch_id", "value", reason.alias("reason"), "env")


def _once(rows: DataFrame, *columns: str) -> DataFrame:
    """Each message's row once, by its position and ``columns``."""
    return rows.select("part_id", "msg_offset", *columns).distinct()


def envelopes(messages: DataFrame) -> DataFrame:
    """Envelope metadata of every parsed message, keeping the raw parts later steps need.

    Columns: ``part_id, msg_offset, batch_id, seq, seq_text, db, tbl, op, is_ddl, es, ts,
    n_rows, sql, data, old, mysql_type, sql_type``.
    """
    env = F.col("env")
    return messages.where(F.col("reason").isNull()).select(
        "part_id",
        "msg_offset",
        "batch_id",
        bigint_text(env["id"]).alias("seq"),
        env["id"].alias("seq_text"),
        env["database"].alias("db"),
        env["table"].alias("tbl"),
        env["type"].alias("op"),
        env["isDdl"].try_cast("boolean").alias("is_ddl"),
        bigint_text(env["es"]).alias("es"),
        bigint_text(env["ts"]).alias("ts"),
        F.when(env["data"].isNotNull(), F.size(env["data"])).cast("int").alias("n_rows"),
        env["sql"].alias("sql"),
        env["data"].alias("data"),
        env["old"].alias("old"),
        env["mysqlType"].alias("mysql_type"),
        env["sqlType"].alias("sql_type"),
    )


ENVELOPE_COLUMNS = ["part_id", "msg_offset", "batch_id", "seq", "db", "tbl", "op", "is_ddl", "es", "ts", "n_rows"]


def for_table(envs: DataFrame, table: str) -> DataFrame:
    """Envelopes of one source table, by exact, case-sensitive name, in any database."""
    return envs.where(F.col("tbl") == table)


def _row_reason(row: Column) -> Column:
    return F.when(row["id"].isNull(), "missing_key").when(bad_int32_text(row["age"]), "bad_type")


def _parsed_elements(data: Column) -> Column:
    """``posexplode`` of the elements with their parse: ``row_pos`` and a struct of ``row_json`` and ``row``.

    Parsing inside the generator evaluates ``from_json`` once per element, however many
    of its fields later filters test.
    """
    parsed = F.transform(data, lambda e: F.struct(e.alias("row_json"), F.from_json(e, ROW_TEXT).alias("row")))
    return F.posexplode(parsed).alias("row_pos", "_element")


def row_images(envs: DataFrame) -> DataFrame:
    """One row per element of ``data``, with its 0-based ``row_pos``, raw text and parsed fields."""
    return envs.select(
        "part_id",
        "msg_offset",
        "batch_id",
        "seq",
        "seq_text",
        "es",
        "op",
        "db",
        "tbl",
        _parsed_elements(F.col("data")),
    ).select("*", F.col("_element.row_json").alias("row_json"), F.col("_element.row").alias("row")).drop("_element")


def change_rows(envs: DataFrame, table: str = "user") -> DataFrame:
    """Keyed, typed change rows of one table; rejected elements left out.

    ``pk`` is the element's id as text (a bare number as its digits), ``id`` that text as
    INT when it is a 32-bit whole number; ``age`` is an INT or null.
    """
    rows = row_images(for_table(envs, table))
    row = F.col("row")
    return rows.where(_row_reason(row).isNull()).select(
        "part_id",
        "msg_offset",
        F.col("row_pos").cast("int").alias("row_pos"),
        "batch_id",
        "seq",
        "seq_text",
        "es",
        "op",
        "db",
        row["id"].alias("pk"),
        int32_text(row["id"]).alias("id"),
        row["name"].alias("name"),
        int32_text(row["age"]).alias("age"),
        row["address"].alias("address"),
        "row_json",
    )


_REJECT_LIST = "array<struct<row_pos:int,reason:string>>"


def envelope_rejects(messages: DataFrame, table: str = "user") -> DataFrame:
    """Whole-message rejects (``row_pos`` -1) and rejected row images of ``table``, in one pass.

    Each message yields an array of its rejects, built with higher-order functions over
    its parsed row images, and the array is exploded; messages without rejects yield none.
    """
    env = F.col("env")
    rows = F.transform(
        F.coalesce(env["data"], F.array().cast("array<string>")),
        lambda e, i: F.struct(i.alias("row_pos"), _row_reason(F.from_json(e, ROW_TEXT)).alias("reason")),
    )
    row_rejects = F.filter(rows, lambda r: r["reason"].isNotNull())
    whole = F.array(F.struct(F.lit(-1).alias("row_pos"), F.col("reason").alias("reason")))
    per_message = (
        F.when(F.col("reason").isNotNull(), whole)
        .when(env["table"] == table, row_rejects)
        .otherwise(F.array().cast(_REJECT_LIST))
    )
    return messages.select(
        "part_id", "msg_offset", "batch_id", utf8_text("value").alias("raw"), F.inline(per_message)
    ).select("part_id", "msg_offset", F.col("row_pos").cast("int").alias("row_pos"), "batch_id", "reason", "raw")


def quality_report(messages: DataFrame, table: str = "user") -> DataFrame:
    """Per batch: messages, whole-message rejects, envelopes, row images of ``table`` and their rejects.

    Row images are checked inside each message with higher-order functions, so the report
    is one aggregation over messages with no explode and no join.
    """
    env = F.col("env")
    is_env = F.col("reason").isNull()
    of_table = is_env & (env["table"] == table) & env["data"].isNotNull()
    rows = F.transform(env["data"], lambda e: F.from_json(e, ROW_TEXT))
    n_rows = F.when(of_table, F.size(env["data"])).otherwise(0)
    n_missing = F.when(of_table, F.size(F.filter(rows, lambda r: r["id"].isNull()))).otherwise(0)
    n_bad = F.when(
        of_table, F.size(F.filter(rows, lambda r: r["id"].isNotNull() & bad_int32_text(r["age"])))
    ).otherwise(0)
    counted = messages.select(
        "part_id", "msg_offset", "batch_id", "reason", n_rows.alias("_rows"), n_missing.alias("_missing"), n_bad.alias("_bad")
    ).distinct()
    report = counted.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("reason") == "tombstone").alias("n_tombstone"),
        F.count_if(F.col("reason") == "blank").alias("n_blank"),
        F.count_if(F.col("reason") == "malformed").alias("n_malformed"),
        F.count_if(is_env).alias("n_envelopes"),
        F.sum("_rows").cast("bigint").alias("n_user_rows"),
        F.sum("_missing").cast("bigint").alias("n_missing_key"),
        F.sum("_bad").cast("bigint").alias("n_bad_type"),
    )
    return report.withColumn("n_changes", F.col("n_user_rows") - F.col("n_missing_key") - F.col("n_bad_type"))


CHANGE_ORDER = ("seq", "part_id", "msg_offset", "row_pos")


def change_order(first: str = "seq") -> list[Column]:
    """Latest first: greatest sequence (``seq`` or ``seq_text``), then partition, offset, position."""
    return [
        F.col(first).desc_nulls_last(),
        F.col("part_id").desc(),
        F.col("msg_offset").desc(),
        F.col("row_pos").desc(),
    ]


def latest_changes(changes: DataFrame, keys: Sequence[str] = ("batch_id", "pk"), order_by: str = "seq") -> DataFrame:
    """The latest change per key; ``order_by="seq_text"`` compares sequence numbers as text."""
    return latest_per_key(changes, list(keys), change_order(order_by))


def counts_per_table_type(envs: DataFrame) -> DataFrame:
    """Envelopes and row images per batch, database, table and change type."""
    return _once(envs, "batch_id", "db", "tbl", "op", "n_rows").groupBy("batch_id", "db", "tbl", "op").agg(
        F.count(F.lit(1)).alias("n_envelopes"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def ddl_events(envs: DataFrame) -> DataFrame:
    """Schema-change envelopes with their statement."""
    return envs.where(F.col("is_ddl")).select("part_id", "msg_offset", "batch_id", "db", "tbl", "op", "es", "sql")


def changed_columns(envs: DataFrame, table: str = "user") -> DataFrame:
    """For updated rows of ``table``: every column of the aligned ``old`` element, before and after.

    Element i of ``old`` belongs to element i of ``data``; both come from the same envelope
    row, so no join is needed.
    """
    updates = for_table(envs, table).where((F.col("op") == "UPDATE") & F.col("old").isNotNull())
    rows = updates.select(
        "part_id", "msg_offset", "old", _parsed_elements(F.col("data"))
    ).select(
        "part_id",
        "msg_offset",
        F.col("row_pos").cast("int").alias("row_pos"),
        F.col("_element.row_json").alias("row_json"),
        F.col("_element.row").alias("row"),
        F.try_element_at("old", F.col("row_pos") + 1).alias("old_json"),
    )
    kept = rows.where(_row_reason(F.col("row")).isNull() & F.col("old_json").isNotNull())
    return kept.select(
        "part_id",
        "msg_offset",
        "row_pos",
        F.col("row")["id"].alias("pk"),
        F.explode(F.from_json("old_json", TEXT_MAP)).alias("col", "before"),
        F.from_json("row_json", TEXT_MAP).alias("_after"),
    ).select("part_id", "msg_offset", "row_pos", "pk", "col", "before", F.col("_after")[F.col("col")].alias("after"))


def table_schemas(envs: DataFrame) -> DataFrame:
    """Latest declared column types per database and table, from the envelopes' type maps."""
    typed = envs.where(F.from_json("mysql_type", TEXT_MAP).isNotNull())
    latest = latest_per_key(
        typed, ["db", "tbl"], [F.col("seq").desc_nulls_last(), F.col("part_id").desc(), F.col("msg_offset").desc()]
    )
    return latest.select(
        "db",
        "tbl",
        F.explode(F.from_json("mysql_type", TEXT_MAP)).alias("col", "mysql_type"),
        F.from_json("sql_type", TEXT_MAP).alias("_sql_types"),
    ).select("db", "tbl", "col", "mysql_type", int32_text(F.col("_sql_types")[F.col("col")]).alias("sql_type"))


def replication_lag(envs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile and exact maximum of ``ts - es`` per batch."""
    lagged = _once(envs, "batch_id", "es", "ts").where(F.col("es").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "lag_ms", F.col("ts") - F.col("es")
    )
    q = F.percentile_approx("lag_ms", [0.5, 0.95], accuracy)
    return (
        lagged.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("lag_ms").alias("max_lag_ms"))
        .select("batch_id", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), "max_lag_ms")
    )


def hot_keys(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most changes; ties go to the smaller key."""
    from pyspark.sql import Window

    top = _once(changes, "row_pos", "pk").groupBy("pk").agg(F.count(F.lit(1)).alias("n_changes")).orderBy(
        F.col("n_changes").desc(), F.col("pk").asc()
    ).limit(n)
    # The ranking runs over the ten rows kept by the limit; a constant key makes that one partition explicit.
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("n_changes").desc(), F.col("pk").asc()))
    return top.select(rank.cast("int").alias("rank"), "pk", "n_changes")


def key_conflicts(changes: DataFrame) -> DataFrame:
    """Ids written under more than one key text, such as ``03`` and ``3``."""
    return (
        _once(changes.where(F.col("id").isNotNull()), "row_pos", "id", "pk")
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("pk")).alias("pks"), F.count(F.lit(1)).alias("n_changes"))
        .where(F.size("pks") > 1)
    )


def out_of_order(changes: DataFrame) -> DataFrame:
    """Changes that arrive after a newer change of the same key was delivered in an earlier batch.

    ``newer_seq`` is the key's greatest sequence over earlier batches (a prefix maximum
    over the per-batch maxima). ``batches_late`` needs the earliest earlier batch holding
    a greater sequence; the batches that raise the running maximum are increasing in both
    batch and sequence, so that batch is the first such record above the change's sequence,
    found by a second prefix scan over records and changes ordered by descending sequence.
    """
    changes = reuse(_once(changes, "row_pos", "batch_id", "pk", "seq"))
    per_batch = changes.groupBy("pk", "batch_id").agg(F.max("seq").alias("batch_max"))
    scanned = reuse(prior_max(per_batch, ["pk"], "batch_id", "batch_max", "max_before", width=1 << 16))
    late = changes.join(scanned.select("pk", "batch_id", "max_before"), ["pk", "batch_id"]).where(
        F.col("seq") < F.col("max_before")
    )
    records = scanned.where(F.col("max_before").isNull() | (F.col("batch_max") > F.col("max_before"))).select(
        "pk", F.col("batch_max").alias("_value"), F.col("batch_id").alias("_record_batch")
    )
    # Order key: records at -2v, changes at -2s-1, so a record precedes a change exactly when v > s.
    probe = late.select(
        "pk",
        "part_id",
        "msg_offset",
        "row_pos",
        (-2 * F.col("seq") - 1).alias("_key"),
        F.lit(None).cast("bigint").alias("_neg_batch"),
    )
    marks = records.select(
        "pk",
        F.lit(None).cast("int").alias("part_id"),
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.lit(None).cast("int").alias("row_pos"),
        (-2 * F.col("_value")).alias("_key"),
        (-F.col("_record_batch")).alias("_neg_batch"),
    )
    first_record = prior_max(probe.unionByName(marks), ["pk"], "_key", "_neg_batch", "_first_neg", width=1 << 13)
    first_record = first_record.where(F.col("part_id").isNotNull()).select(
        "part_id", "msg_offset", "row_pos", (-F.col("_first_neg")).alias("first_batch")
    )
    return late.join(first_record, ["part_id", "msg_offset", "row_pos"]).select(
        "part_id",
        "msg_offset",
        "row_pos",
        "batch_id",
        "pk",
        "seq",
        F.col("max_before").alias("newer_seq"),
        (F.col("batch_id") - F.col("first_batch")).alias("batches_late"),
    )


def latest_all_tables(envs: DataFrame) -> DataFrame:
    """Per batch, database, table and key: the latest row image of every source table."""
    rows = row_images(envs.where(F.col("n_rows") > 0))
    keyed = rows.where(F.col("row")["id"].isNotNull()).withColumn("pk", F.col("row")["id"])
    latest = latest_per_key(keyed, ["batch_id", "db", "tbl", "pk"], change_order())
    return latest.select("batch_id", "db", "tbl", "pk", "seq", "op", "row_json")


def is_delete(op: Column | str = "op") -> Column:
    """Whether a change removes its row; a change without a type does not."""
    return F.coalesce((F.col(op) if isinstance(op, str) else op) == "DELETE", F.lit(False))


def state_at(changes: DataFrame, seq: int) -> DataFrame:
    """The rows as they stood at a sequence number: each key's latest change up to it, unless that is a DELETE.

    Changes without a sequence number can't be placed and are left out; when a change arrived doesn't matter.
    """
    latest = latest_changes(changes.where(F.col("seq") <= seq), keys=("pk",))
    return latest.where(~is_delete()).select("pk", "seq", "id", "name", "age", "address")


@dataclass(frozen=True)
class SourceTable:
    """A table that a change feed reports: its name, its columns, each STRING or INT, and its key column."""

    name: str
    columns: Mapping[str, str]
    key: str = "id"


def mirror_tables(envs: DataFrame, tables: Sequence[SourceTable]) -> dict[str, DataFrame]:
    """The current rows of several source tables, by name: the latest change per key, deleted rows left out.

    The feed is read and its row images are parsed once for all tables, and one shuffle finds the latest
    changes. Rows without a key, or with an INT column that holds other text, are left out.
    """
    names = list(dict.fromkeys(name for table in tables for name in table.columns))
    as_text = flat_schema(", ".join(f"{name} STRING" for name in names))
    images = envs.where(F.col("tbl").isin([table.name for table in tables])).select(
        "tbl", "op", "seq", "part_id", "msg_offset", F.posexplode(F.transform("data", lambda e: F.from_json(e, as_text))).alias("row_pos", "row")
    )

    def typed(name: str, kind: str) -> Column:
        return int32_text(F.col("row")[name]) if kind == "INT" else F.col("row")[name]

    key, bad = F.lit(None).cast("string"), F.lit(False)
    for table in tables:
        mine = F.col("tbl") == table.name
        key = F.when(mine, typed(table.key, table.columns[table.key]).cast("string")).otherwise(key)
        for name, kind in table.columns.items():
            if kind == "INT":
                bad = bad | (mine & F.coalesce(bad_int32_text(F.col("row")[name]), F.lit(False)))
    keyed = images.withColumn("_key", key).where(F.col("_key").isNotNull() & ~bad)
    latest = reuse(latest_per_key(keyed, ["tbl", "_key"], change_order()).where(~is_delete()).select("tbl", "row"))
    return {
        table.name: latest.where(F.col("tbl") == table.name).select(*[typed(name, kind).alias(name) for name, kind in table.columns.items()])
        for table in tables
    }


def row_history(changes: DataFrame, width: int = 1 << 12) -> DataFrame:
    """Validity of every change of a key: from its sequence number to the next change's.

    Changes of a key are ordered by sequence number, then partition, offset and position;
    ``valid_to_seq`` is the next change's sequence number (null for the current version)
    and ``is_current`` marks the last one. Changes without a sequence number cannot be
    placed and are left out.
    """
    columns = ("row_pos", "batch_id", "pk", "seq", "op", "id", "name", "age", "address")
    ordered = reuse(_once(changes.where(F.col("seq").isNotNull()), *columns))
    with_next = next_in_order(ordered, ["pk"], ["seq", "part_id", "msg_offset", "row_pos"], "_next", width)
    return with_next.select(
        "pk",
        "seq",
        "part_id",
        "msg_offset",
        "row_pos",
        "batch_id",
        "op",
        "id",
        "name",
        "age",
        "address",
        F.col("_next.seq").alias("valid_to_seq"),
        F.col("_next").isNull().alias("is_current"),
    )
