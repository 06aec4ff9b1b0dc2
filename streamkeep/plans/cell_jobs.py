"""Jobs over the wide-column store and the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.operators import cells
from streamkeep.operators.reuse import reuse
from streamkeep.plans.sql_fragments import CURRENT_CELLS_CTE, be32_sql, from_be32_sql
from streamkeep.session import new_run_dir
from streamkeep.sources.tables import read_feed


def cells_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current value of every cell."""
    return cells.current_cells(read_feed(spark, tables_dir, "user_cells"))


def cells_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store read back as keyed user rows."""
    return cells.cells_to_rows(read_feed(spark, tables_dir, "user_cells"))


def cell_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions kept per cell."""
    return cells.version_history(read_feed(spark, tables_dir, "user_cells"))


def rows_cells_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users missing from the keyed table or the store, or differing between them."""
    as_rows = cells.cells_to_rows(read_feed(spark, tables_dir, "user_cells"))
    return cells.rows_cells_diff(read_feed(spark, tables_dir, "user_rows"), as_rows)


def cells_sync_from_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts and deletes that repair the wide-column store after the keyed table; the repaired store is written beside them."""
    stored = read_feed(spark, tables_dir, "user_cells")
    actions = reuse(cells.repair_actions(read_feed(spark, tables_dir, "user_rows"), stored))
    newest = stored.agg(F.max("version")).first()[0] or 0
    repaired = cells.apply_actions(stored, actions, newest + 1)
    repaired.write.parquet(f"{new_run_dir(spark, 'cells_sync_from_rows')}/user_cells")
    return actions


# DuckDB queries stating the same results, over the tables registered as views under their names.

CELLS_CURRENT_SQL = f"WITH {CURRENT_CELLS_CTE} SELECT * FROM cells_now"

CELLS_TO_ROWS_SQL = f"""
WITH {CURRENT_CELLS_CTE},
info AS (SELECT * FROM cells_now WHERE family = 'info')
SELECT {from_be32_sql('row_key')} AS id,
       decode(max(value) FILTER (WHERE qualifier = 'name')) AS name,
       {from_be32_sql("max(value) FILTER (WHERE qualifier = 'age')")} AS age,
       decode(max(value) FILTER (WHERE qualifier = 'address')) AS address
FROM info GROUP BY row_key
"""

CELL_VERSION_HISTORY_SQL = """
SELECT row_key, family, qualifier, count(*) AS n_versions, min(version) AS first_version,
       max(version) AS last_version, count(DISTINCT value) AS n_values
FROM user_cells GROUP BY row_key, family, qualifier
"""

ROWS_CELLS_DIFF_SQL = f"""
WITH c AS ({CELLS_TO_ROWS_SQL}),
j AS (
  SELECT coalesce(r.id, CAST(c.id AS BIGINT)) AS id, r.id IS NOT NULL AS in_rows, c.id IS NOT NULL AS in_cells,
         list_filter([CASE WHEN r.name IS DISTINCT FROM c.name THEN 'name' END,
                      CASE WHEN r.age IS DISTINCT FROM c.age THEN 'age' END,
                      CASE WHEN r.address IS DISTINCT FROM c.address THEN 'address' END], lambda x: x IS NOT NULL) AS d
  FROM user_rows r FULL OUTER JOIN (SELECT * FROM c WHERE id IS NOT NULL) c ON r.id = c.id
)
SELECT id,
       CASE WHEN NOT in_cells THEN 'only_rows' WHEN NOT in_rows THEN 'only_cells' ELSE 'differs' END AS status,
       CASE WHEN in_rows AND in_cells THEN d ELSE []::VARCHAR[] END AS diff_cols
FROM j WHERE NOT in_rows OR NOT in_cells OR len(d) > 0
"""

CELLS_SYNC_FROM_ROWS_SQL = f"""
WITH {CURRENT_CELLS_CTE},
w AS (
  SELECT {be32_sql('id')} AS row_key, q.qualifier, q.value
  FROM user_rows r, (SELECT 'name' AS qualifier, encode(r.name) AS value
                     UNION ALL SELECT 'age', {be32_sql('r.age')}
                     UNION ALL SELECT 'address', encode(r.address)) q
  WHERE q.value IS NOT NULL
),
h AS (SELECT * FROM cells_now WHERE family = 'info')
SELECT coalesce(w.row_key, h.row_key), coalesce(w.qualifier, h.qualifier), CASE WHEN w.value IS NULL THEN 'delete' ELSE 'put' END, w.value
FROM w FULL OUTER JOIN h ON w.row_key = h.row_key AND w.qualifier = h.qualifier WHERE w.value IS DISTINCT FROM h.value
"""
