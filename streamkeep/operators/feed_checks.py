"""Checks of a change feed against itself and against the records that caused it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeep.functions.text import int32_text
from streamkeep.operators import cdc
from streamkeep.operators.asof import latest_at
from streamkeep.operators.ordering import next_in_order
from streamkeep.operators.reuse import reuse

DELIVERY_LIMIT_MS = 600_000
_COMPARED = ("name", "age", "address")
_BEFORE_ALL = -(1 << 63)  # changes without a sequence number come first


def lost_changes(envs: DataFrame, table: str = "user") -> DataFrame:
    """Changes whose row before them isn't the row that the previous change of their key left behind.

    An update names the old values of the columns it changed, a delete shows the row it removed, and an insert
    needs that there was none. A truncated table has no rows left. ``reason`` says what kind of change is
    missing, and ``diff_cols`` which columns a lost update changed. The first change of a key isn't checked.
    """
    mine = cdc.for_table(envs, table).where("db is not null").withColumn("_seq", F.coalesce("seq", F.lit(_BEFORE_ALL)))
    place = ["_seq", "part_id", "msg_offset"]
    parsed = F.when(F.col("op") != "TRUNCATE", F.transform("data", lambda e: F.from_json(e, cdc.ROW_TEXT)))
    images = mine.where(F.col("op").isin("INSERT", "UPDATE", "DELETE", "TRUNCATE")).select(
        "db", "op", *place, "old", F.posexplode_outer(parsed).alias("row_pos", "row")
    )
    was = F.col("_old")
    row = F.struct(*[F.col("row")[c].alias(c) for c in _COMPARED])
    put_back = F.struct(*[F.when(F.map_contains_key(was, c), was[c]).otherwise(F.col("row")[c]).alias(c) for c in _COMPARED])
    old = F.coalesce(F.from_json(F.try_element_at("old", F.col("row_pos") + 1), cdc.TEXT_MAP), F.create_map().cast(cdc.TEXT_MAP))
    found = images.withColumn("_old", old).select(
        "db",
        int32_text(F.col("row.id")).alias("id"),
        *place,
        "row_pos",
        F.when(F.col("op") == "UPDATE", put_back).when(F.col("op") == "DELETE", row).alias("before"),
        F.when(F.col("op") != "DELETE", row).alias("after"),
    )
    # of the rows without an id only truncations stay
    found = reuse(found.where("id is not null or op = 'TRUNCATE'").distinct())
    truncated, changes = found.where("id is null").select("db", *place), found.where("id is not null")
    follow = next_in_order(changes, ["db", "id"], [*place, "row_pos", "before"], "next", 1 << 12).where("next is not null")

    # rows are compared before truncations are looked up, so that their texts are not moved again for those
    shown, left = F.col("next.before").isNotNull(), F.col("after").isNotNull()
    differing = F.array(*[F.when(~F.col(f"next.before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in _COMPARED])
    none = F.array().cast("array<string>")
    pairs = follow.select(
        "db",
        "id",
        *[F.col(f"next.{c}") for c in [*place, "row_pos"]],
        F.struct(*place).alias("previous"),
        shown.alias("shown"),
        left.alias("left"),
        F.when(shown & left, F.array_compact(differing)).otherwise(none).alias("diff_cols"),
    ).where("shown or left")
    cut = latest_at(pairs, truncated, ["db"], place, "cut")
    still_left = F.col("left") & ~(F.struct(*[F.col(f"cut.{c}") for c in place]) > F.col("previous"))
    reason = (
        F.when(~F.col("shown") & still_left, "delete")
        .when(F.col("shown") & ~still_left, "insert")
        .when(F.size("diff_cols") > 0, "update")
    )
    lost = cut.withColumn("reason", reason).where("reason is not null")
    diff_cols = F.when(F.col("reason") == "update", F.col("diff_cols")).otherwise(none).alias("diff_cols")
    return lost.select("part_id", "msg_offset", F.col("row_pos").cast("int").alias("row_pos"), "db", "id", "reason", diff_cols)


def deliveries(records: DataFrame, changes: DataFrame, limit_ms: int = DELIVERY_LIMIT_MS) -> DataFrame:
    """Each record with the first change of its id at most ``limit_ms`` after it; nulls if there is none.

    ``records`` has ``line_id, id, at_ms`` and ``changes`` has ``id, es, part_id, msg_offset, row_pos``.
    """
    place = ["part_id", "msg_offset", "row_pos"]
    # the first change after a record is the last one before it when time runs backwards
    backwards = changes.select("id", (-F.col("es")).alias("_at"), *place, *[(-F.col(c)).alias(f"_{c}") for c in place])
    asked = records.withColumn("_at", -F.col("at_ms"))
    joined = latest_at(asked, backwards, ["id"], ["_at"], "_change", ties=[f"_{c}" for c in place], width=1 << 20)
    delay = -F.col("_change._at") - F.col("at_ms")
    columns = [F.when(delay <= limit_ms, F.col(f"_change.{c}")).alias(c) for c in place]
    return joined.select("line_id", "id", *columns, F.when(delay <= limit_ms, delay).alias("delay_ms"))
