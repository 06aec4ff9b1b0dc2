"""Wide-column cells: current values, read-back as rows, version audit and reconciliation.

A cell is ``(row_key, family, qualifier, value)`` with an ordering that says which write
is current. Stored cells carry a ``version``; cells written by this library carry the
order of the record that wrote them and always rank after every stored cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeep.functions.binary import int32_bytes, int32_from_bytes, utf8_bytes
from streamkeep.operators.keyed import upsert
from streamkeep.operators.ordering import latest_per_key

CELL_KEY = ["row_key", "family", "qualifier"]


def current_cells(cells: DataFrame) -> DataFrame:
    """The cell with the greatest ``version`` per ``(row_key, family, qualifier)``."""
    latest = latest_per_key(cells, CELL_KEY, [F.col("version").desc()])
    return latest.select(*CELL_KEY, "value", "version")


def cells_to_rows(cells: DataFrame, family: str = "info") -> DataFrame:
    """Cells of ``family`` read back as keyed rows ``id, name, age, address``.

    ``cells`` may hold every stored version: one aggregation per row key takes, for each
    qualifier, the value of its greatest version, so the current cells need no separate
    pass and the store is shuffled once, by row key.
    """
    info = cells.where(F.col("family") == family)

    def cell(q: str) -> Column:
        return F.max_by(F.col("value"), F.when(F.col("qualifier") == q, F.col("version")))

    rows = info.groupBy("row_key").agg(
        cell("name").alias("_name"), cell("age").alias("_age"), cell("address").alias("_address")
    )
    return rows.select(
        int32_from_bytes("row_key").alias("id"),
        F.col("_name").cast("string").alias("name"),
        int32_from_bytes("_age").alias("age"),
        F.col("_address").cast("string").alias("address"),
    )


def version_history(cells: DataFrame) -> DataFrame:
    """Versions kept per cell: how many, oldest, newest and distinct values."""
    return cells.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.count_distinct("value").alias("n_values"),
    )


def rows_cells_diff(rows: DataFrame, cell_rows: DataFrame) -> DataFrame:
    """Users missing from one side or differing, with the differing columns in order."""
    fields = ("name", "age", "address")
    left = rows.select(
        F.col("id").cast("bigint").alias("id"), *[F.col(c).alias(f"r_{c}") for c in fields], F.lit(True).alias("_in_rows")
    )
    right = cell_rows.where(F.col("id").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"), *[F.col(c).alias(f"c_{c}") for c in fields], F.lit(True).alias("_in_cells")
    )
    joined = left.join(right, "id", "full_outer")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"r_{c}").eqNullSafe(F.col(f"c_{c}")), F.lit(c)) for c in ("name", "age", "address")]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("_in_cells").isNull(), "only_rows")
        .when(F.col("_in_rows").isNull(), "only_cells")
        .when(F.size(differing) > 0, "differs")
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        "id",
        status.alias("status"),
        F.when(status == "differs", differing).otherwise(empty).alias("diff_cols"),
    ).where(F.col("status").isNotNull())


def repair_actions(rows: DataFrame, cells: DataFrame, family: str = "info") -> DataFrame:
    """What makes ``family`` of a cell store agree with a keyed table: ``row_key, qualifier, action, value``.

    ``rows`` stand for one cell per non-null field. A cell that is missing or has other bytes is put, one that
    no row stands for is deleted, whatever its qualifier. Only current values are compared.
    """
    wanted = change_cells(rows, family).select("row_key", "qualifier", F.col("value").alias("_wanted"))
    held = current_cells(cells.where(F.col("family") == family)).select("row_key", "qualifier", F.col("value").alias("_held"))
    both = wanted.join(held, ["row_key", "qualifier"], "full_outer").where(~F.col("_wanted").eqNullSafe(F.col("_held")))
    action = F.when(F.col("_wanted").isNull(), "delete").otherwise("put")
    return both.select("row_key", "qualifier", action.alias("action"), F.col("_wanted").alias("value"))


def apply_actions(cells: DataFrame, actions: DataFrame, version: int, family: str = "info") -> DataFrame:
    """The store with all its versions after ``actions``: a put adds a version, a delete removes every one.

    ``version`` has to be greater than those of the store, so that puts are current.
    """
    here = actions.withColumn("family", F.lit(family))
    kept = cells.join(here.where(F.col("action") == "delete").select(*CELL_KEY), CELL_KEY, "left_anti")
    puts = here.where(F.col("action") == "put").select(*CELL_KEY, "value", F.lit(version).cast("bigint").alias("version"))
    return kept.select(*puts.columns).unionByName(puts)


def change_cells(latest: DataFrame, family: str = "info") -> DataFrame:
    """Cells written by the latest non-delete change per id: one per non-null field."""
    fields = F.array(
        F.struct(F.lit("name").alias("qualifier"), utf8_bytes("name").alias("value")),
        F.struct(F.lit("age").alias("qualifier"), int32_bytes("age").alias("value")),
        F.struct(F.lit("address").alias("qualifier"), utf8_bytes("address").alias("value")),
    )
    return (
        latest.select(int32_bytes("id").alias("row_key"), F.inline(fields))
        .where(F.col("value").isNotNull())
        .select("row_key", F.lit(family).alias("family"), "qualifier", "value")
    )


def apply_changes_to_cells(current: DataFrame, latest: DataFrame, family: str = "info") -> DataFrame:
    """Apply the latest change per id to current cells.

    A DELETE removes every cell of the row key; other changes replace the cells of their
    non-null fields and leave the rest. ``latest`` has ``id, op, name, age, address``.
    """
    written = change_cells(latest.where(F.col("op").isNull() | (F.col("op") != "DELETE")), family)
    deletes = latest.where(F.col("op") == "DELETE").select(
        int32_bytes("id").alias("row_key"),
        F.lit(None).cast("string").alias("family"),
        F.lit(None).cast("string").alias("qualifier"),
        F.lit(None).cast("binary").alias("value"),
        F.lit(True).alias("_delete"),
    )
    delta = written.withColumn("_delete", F.lit(False)).unionByName(deletes)
    return upsert(current.select(*CELL_KEY, "value"), delta, CELL_KEY, deleted=F.col("_delete"), delete_keys=["row_key"])
