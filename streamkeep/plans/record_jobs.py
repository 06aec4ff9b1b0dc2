"""Jobs over the JSON record feed: decoding, rejects, quality, drift and cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamkeep.operators import records
from streamkeep.plans.sql_fragments import RECORDS_CTE, be32_sql
from streamkeep.sources.tables import read_feed


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.classify_lines(read_feed(spark, tables_dir, "record_lines"))


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed user records of every line that decodes, null ids included."""
    return records.decoded_records(_classified(spark, tables_dir)).distinct()


def json_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the sinks do not write, with their reason."""
    return records.rejects(_classified(spark, tables_dir)).distinct()


def json_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines written and rejected per reason, per batch."""
    return records.quality_report(_classified(spark, tables_dir))


def json_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names outside the record schema, per batch."""
    return records.field_drift(read_feed(spark, tables_dir, "record_lines"))


def record_latest_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest record per batch and id, with the id's number of records in the batch."""
    return records.latest_per_id(records.keyed_records(_classified(spark, tables_dir)).distinct())


def batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three decoded records of each batch by line_id."""
    return records.preview_per_batch(records.decoded_records(_classified(spark, tables_dir)).distinct(), 3)


def record_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary wide-column cells of every decoded record with an id."""
    return records.to_cells(records.keyed_records(_classified(spark, tables_dir)).distinct())


# DuckDB queries stating the same results, over the tables registered as views under their names.

JSON_RECORDS_SQL = f"WITH {RECORDS_CTE} SELECT * FROM records"

JSON_REJECTS_SQL = f"WITH {RECORDS_CTE} SELECT line_id, batch_id, value, reason FROM rec_class WHERE reason IS NOT NULL"

JSON_QUALITY_REPORT_SQL = f"""
WITH {RECORDS_CTE}
SELECT batch_id, count(*) AS n_lines,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE reason = 'bad_type') AS n_bad_type,
       count(*) FILTER (WHERE reason = 'missing_key') AS n_missing_key,
       count(*) FILTER (WHERE reason IS NULL) AS n_written
FROM rec_class GROUP BY batch_id
"""

JSON_FIELD_DRIFT_SQL = f"""
WITH {RECORDS_CTE},
objs AS (SELECT line_id, batch_id, t FROM rec_class WHERE reason IS NULL OR reason IN ('bad_type', 'missing_key')),
f AS (SELECT line_id, batch_id, unnest(list_distinct(json_keys(t))) AS field FROM objs)
SELECT batch_id, field, count(*) AS n_lines FROM f
WHERE field NOT IN ('id', 'name', 'age', 'address') GROUP BY batch_id, field
"""

RECORD_LATEST_PER_ID_SQL = f"""
WITH {RECORDS_CTE}
SELECT batch_id, id, line_id, name, age, address, n_in_batch FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, id ORDER BY arrived_at DESC, line_id DESC) AS rn,
         count(*) OVER (PARTITION BY batch_id, id) AS n_in_batch
  FROM records WHERE id IS NOT NULL
) WHERE rn = 1
"""

BATCH_PREVIEW_SQL = f"""
WITH {RECORDS_CTE}
SELECT batch_id, CAST(rn AS INTEGER) AS rank, line_id, id, name, age, address FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY line_id) AS rn FROM records
) WHERE rn <= 3
"""

RECORD_CELLS_SQL = f"""
WITH {RECORDS_CTE},
k AS (SELECT * FROM records WHERE id IS NOT NULL)
SELECT line_id, batch_id, {be32_sql('id')} AS row_key, 'info' AS family, 'name' AS qualifier, encode(name) AS value FROM k WHERE name IS NOT NULL
UNION ALL
SELECT line_id, batch_id, {be32_sql('id')}, 'info', 'age', {be32_sql('age')} FROM k WHERE age IS NOT NULL
UNION ALL
SELECT line_id, batch_id, {be32_sql('id')}, 'info', 'address', encode(address) FROM k WHERE address IS NOT NULL
"""
