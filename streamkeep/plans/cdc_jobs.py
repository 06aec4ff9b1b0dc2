"""Jobs over the change feed: envelopes, change rows, latest state and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.functions.text import int32_text
from streamkeep.operators import cdc
from streamkeep.operators.cells import apply_changes_to_cells, current_cells
from streamkeep.operators.keyed import upsert
from streamkeep.operators.reuse import reuse
from streamkeep.plans.sql_fragments import CDC_CTE, CURRENT_CELLS_CTE, be32_sql, int32_sql
from streamkeep.sources.tables import read_feed

CDC_TOPIC = "shop_binlog"
USER_TABLE = "user"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.parse_messages(read_feed(spark, tables_dir, "topic_log"), CDC_TOPIC)


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.envelopes(_messages(spark, tables_dir))


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows of table user."""
    return cdc.change_rows(_envelopes(spark, tables_dir), USER_TABLE)


def cdc_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata of every change envelope."""
    return _envelopes(spark, tables_dir).select(*cdc.ENVELOPE_COLUMNS).distinct()


def cdc_envelope_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are not envelopes, and row images of table user that cannot be keyed or typed."""
    return cdc.envelope_rejects(_messages(spark, tables_dir), USER_TABLE).distinct()


def cdc_table_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of table user, in any database."""
    return cdc.for_table(_envelopes(spark, tables_dir), USER_TABLE).select(*cdc.ENVELOPE_COLUMNS).distinct()


CHANGE_COLUMNS = ["part_id", "msg_offset", "row_pos", "batch_id", "seq", "op", "db", "pk", "id", "name", "age", "address"]
LATEST_COLUMNS = ["batch_id", "pk", "seq", "op", "db", "id", "name", "age", "address"]


def cdc_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed, typed change rows of table user."""
    return _changes(spark, tables_dir).select(*CHANGE_COLUMNS).distinct()


def cdc_latest_per_key_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest change per batch and key of table user, by numeric sequence, as one table job."""
    return cdc.latest_changes(_changes(spark, tables_dir)).select(*LATEST_COLUMNS)


def cdc_latest_per_key_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest change per batch and key, comparing sequence numbers as text."""
    latest = cdc.latest_changes(_changes(spark, tables_dir), order_by="seq_text")
    return latest.select("batch_id", "pk", "seq_text", "op", "db", "id", "name", "age", "address")


def cdc_counts_per_table_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes and row images per batch, database, table and change type."""
    return cdc.counts_per_table_type(_envelopes(spark, tables_dir))


def cdc_ddl_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema-change statements of the feed."""
    return cdc.ddl_events(_envelopes(spark, tables_dir)).distinct()


def cdc_changed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each changed column of every updated user row, before and after."""
    return cdc.changed_columns(_envelopes(spark, tables_dir), USER_TABLE).distinct()


def cdc_table_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest declared column types per source table."""
    return cdc.table_schemas(_envelopes(spark, tables_dir))


def cdc_replication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture lag (ts - es) per batch: approximate median and 95th percentile, exact maximum."""
    return cdc.replication_lag(_envelopes(spark, tables_dir))


def cdc_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys of table user with the most changes."""
    return cdc.hot_keys(_changes(spark, tables_dir))


def cdc_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable and rejected messages and row images per batch."""
    return cdc.quality_report(_messages(spark, tables_dir), USER_TABLE)


def cdc_latest_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest change per batch, database, table and key, for every source table."""
    return cdc.latest_all_tables(_envelopes(spark, tables_dir))


def cdc_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of table user written under more than one key text."""
    return cdc.key_conflicts(_changes(spark, tables_dir))


def cdc_out_of_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that arrive after a newer change of their key was delivered in an earlier batch."""
    return cdc.out_of_order(_changes(spark, tables_dir))


def cdc_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror of table user: the latest change per key over the whole feed, deletes removed."""
    latest = cdc.latest_changes(_changes(spark, tables_dir), keys=("pk",))
    return latest.where(F.col("op").isNull() | (F.col("op") != "DELETE")).select(
        "pk", "seq", "id", "name", "age", "address"
    )


def cdc_state_at_seq(spark: SparkSession, tables_dir: str, seq: int = 1_000_000) -> DataFrame:
    """Table user as it stood at one sequence number of the feed."""
    return cdc.state_at(_changes(spark, tables_dir), seq)


USERS = cdc.SourceTable(USER_TABLE, {"id": "INT", "name": "STRING", "age": "INT", "address": "STRING"})
ADDRESSES = cdc.SourceTable("address_book", {"id": "STRING", "user_id": "STRING"})
LOGINS = cdc.SourceTable("user_login", {"id": "STRING", "user_id": "STRING", "ok": "STRING"})


def cdc_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current user with the number of addresses, logins and failed logins, from one read of the feed."""
    tables = cdc.mirror_tables(_envelopes(spark, tables_dir), [USERS, ADDRESSES, LOGINS])
    user = int32_text(F.col("user_id")).alias("id")
    addresses = tables[ADDRESSES.name].groupBy(user).agg(F.count(F.lit(1)).alias("n_addresses"))
    failed = F.count_if(int32_text(F.col("ok")) == 0)
    logins = tables[LOGINS.name].groupBy(user).agg(F.count(F.lit(1)).alias("n_logins"), failed.alias("n_failed"))
    found = tables[USERS.name].join(addresses, "id", "left").join(logins, "id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_addresses", "n_logins", "n_failed")]
    return found.select("id", "name", "age", "address", *counts)


def cdc_row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every key of table user with the sequence range it was valid for."""
    return cdc.row_history(_changes(spark, tables_dir))


def latest_change_per_id(changes: DataFrame) -> DataFrame:
    """The latest change per integer id over the whole feed (keys '03' and '3' address id 3)."""
    return cdc.latest_changes(changes.where(F.col("id").isNotNull()), keys=("id",))


def cdc_apply_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table user_rows after merging the change feed: upserts and deletes in one step."""
    latest = latest_change_per_id(_changes(spark, tables_dir)).select(
        F.col("id").cast("bigint").alias("id"), "name", "age", "address", "op"
    )
    base = read_feed(spark, tables_dir, "user_rows").select("id", "name", "age", "address")
    return upsert(base, latest, ["id"], deleted=F.col("op") == "DELETE")


def cdc_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide-column store after applying the change feed of table user."""
    current = current_cells(read_feed(spark, tables_dir, "user_cells"))
    latest = reuse(latest_change_per_id(_changes(spark, tables_dir)).select("id", "op", "name", "age", "address"))
    return apply_changes_to_cells(current, latest)


# DuckDB queries stating the same results, over the tables registered as views under their names.

_ENVELOPE_SELECT = "SELECT part_id, msg_offset, batch_id, seq, db, tbl, op, is_ddl, es, ts, n_rows FROM env"
_CHANGE_SELECT = "SELECT part_id, msg_offset, row_pos, batch_id, seq, op, db, pk, id, name, age, address FROM changes"
_LATEST_ORDER = "seq DESC NULLS LAST, part_id DESC, msg_offset DESC, row_pos DESC"

CDC_ENVELOPES_SQL = f"WITH {CDC_CTE} {_ENVELOPE_SELECT}"

CDC_TABLE_FILTER_SQL = f"WITH {CDC_CTE} {_ENVELOPE_SELECT} WHERE tbl = 'user'"

CDC_ENVELOPE_REJECTS_SQL = f"""
WITH {CDC_CTE}
SELECT part_id, msg_offset, -1 AS row_pos, batch_id, reason, decode(value) AS raw FROM cdc_class WHERE reason IS NOT NULL
UNION ALL
SELECT part_id, msg_offset, row_pos, batch_id, row_reason, decode(value) FROM user_checked WHERE row_reason IS NOT NULL
"""

CDC_CHANGE_ROWS_SQL = f"WITH {CDC_CTE} {_CHANGE_SELECT}"

CDC_LATEST_PER_KEY_SQL = f"""
WITH {CDC_CTE}
SELECT batch_id, pk, seq, op, db, id, name, age, address FROM changes
QUALIFY row_number() OVER (PARTITION BY batch_id, pk ORDER BY {_LATEST_ORDER}) = 1
"""

CDC_LATEST_PER_KEY_TEXT_ORDER_SQL = f"""
WITH {CDC_CTE}
SELECT batch_id, pk, seq_text, op, db, id, name, age, address FROM changes
QUALIFY row_number() OVER (PARTITION BY batch_id, pk
                           ORDER BY seq_text DESC NULLS LAST, part_id DESC, msg_offset DESC, row_pos DESC) = 1
"""

CDC_COUNTS_PER_TABLE_TYPE_SQL = f"""
WITH {CDC_CTE}
SELECT batch_id, db, tbl, op, count(*) AS n_envelopes, CAST(coalesce(sum(n_rows), 0) AS BIGINT) AS n_rows
FROM env GROUP BY batch_id, db, tbl, op
"""

CDC_DDL_EVENTS_SQL = f"WITH {CDC_CTE} SELECT part_id, msg_offset, batch_id, db, tbl, op, es, sql FROM env WHERE is_ddl"

CDC_HOT_KEYS_SQL = f"""
WITH {CDC_CTE},
c AS (SELECT pk, count(*) AS n_changes FROM changes GROUP BY pk)
SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, pk ASC) AS INTEGER) AS rank, pk, n_changes
FROM c ORDER BY n_changes DESC, pk ASC LIMIT 10
"""

CDC_KEY_CONFLICTS_SQL = f"""
WITH {CDC_CTE}
SELECT id, list_sort(list_distinct(list(pk))) AS pks, count(*) AS n_changes
FROM changes WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT pk) > 1
"""

CDC_CURRENT_STATE_SQL = f"""
WITH {CDC_CTE},
l AS (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY pk ORDER BY {_LATEST_ORDER}) = 1)
SELECT pk, seq, id, name, age, address FROM l WHERE op IS DISTINCT FROM 'DELETE'
"""

CDC_STATE_AT_SEQ_SQL = f"""
WITH {CDC_CTE},
l AS (SELECT * FROM changes WHERE seq <= 1000000 QUALIFY row_number() OVER (PARTITION BY pk ORDER BY {_LATEST_ORDER}) = 1)
SELECT pk, seq, id, name, age, address FROM l WHERE op IS DISTINCT FROM 'DELETE'
"""

CDC_USER_PROFILES_SQL = f"""
WITH {CDC_CTE},
u AS (
  SELECT * FROM (SELECT * FROM changes WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_LATEST_ORDER}) = 1)
  WHERE op IS DISTINCT FROM 'DELETE'
),
o AS (
  SELECT tbl, op, {int32_sql("json_extract_string(elem, '$.user_id')")} AS user_id, {int32_sql("json_extract_string(elem, '$.ok')")} AS ok
  FROM elems WHERE tbl IN ('address_book', 'user_login') AND json_extract_string(elem, '$.id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tbl, json_extract_string(elem, '$.id') ORDER BY {_LATEST_ORDER}) = 1
),
n AS (
  SELECT user_id, count(*) FILTER (WHERE tbl = 'address_book') AS n_addresses, count(*) FILTER (WHERE tbl = 'user_login') AS n_logins,
         count(*) FILTER (WHERE tbl = 'user_login' AND ok = 0) AS n_failed
  FROM o WHERE op IS DISTINCT FROM 'DELETE' GROUP BY user_id
)
SELECT u.id, u.name, u.age, u.address, coalesce(n_addresses, 0), coalesce(n_logins, 0), coalesce(n_failed, 0)
FROM u LEFT JOIN n ON u.id = n.user_id
"""

CDC_QUALITY_REPORT_SQL = f"""
WITH {CDC_CTE},
m AS (
  SELECT batch_id, count(*) AS n_messages,
         count(*) FILTER (WHERE reason = 'tombstone') AS n_tombstone,
         count(*) FILTER (WHERE reason = 'blank') AS n_blank,
         count(*) FILTER (WHERE reason = 'malformed') AS n_malformed,
         count(*) FILTER (WHERE reason IS NULL) AS n_envelopes
  FROM cdc_class GROUP BY batch_id
),
r AS (
  SELECT batch_id, count(*) AS n_user_rows,
         count(*) FILTER (WHERE row_reason = 'missing_key') AS n_missing_key,
         count(*) FILTER (WHERE row_reason = 'bad_type') AS n_bad_type
  FROM user_checked GROUP BY batch_id
)
SELECT m.batch_id, n_messages, n_tombstone, n_blank, n_malformed, n_envelopes,
       coalesce(n_user_rows, 0) AS n_user_rows, coalesce(n_missing_key, 0) AS n_missing_key,
       coalesce(n_bad_type, 0) AS n_bad_type,
       coalesce(n_user_rows, 0) - coalesce(n_missing_key, 0) - coalesce(n_bad_type, 0) AS n_changes
FROM m LEFT JOIN r ON m.batch_id = r.batch_id
"""

CDC_LATEST_ALL_TABLES_SQL = f"""
WITH {CDC_CTE},
e AS (SELECT *, json_extract_string(elem, '$.id') AS pk FROM elems WHERE n_rows > 0)
SELECT batch_id, db, tbl, pk, seq, op, CAST(elem AS VARCHAR) AS row_json FROM e WHERE pk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_id, db, tbl, pk ORDER BY {_LATEST_ORDER}) = 1
"""

CDC_OUT_OF_ORDER_SQL = f"""
WITH {CDC_CTE},
o AS (
  SELECT c.*,
    (SELECT max(d.seq) FROM changes d WHERE d.pk = c.pk AND d.batch_id < c.batch_id) AS newer_seq,
    (SELECT min(d.batch_id) FROM changes d WHERE d.pk = c.pk AND d.batch_id < c.batch_id AND d.seq > c.seq) AS first_batch
  FROM changes c
)
SELECT part_id, msg_offset, row_pos, batch_id, pk, seq, newer_seq, batch_id - first_batch AS batches_late
FROM o WHERE newer_seq > seq
"""

CDC_CHANGED_COLUMNS_SQL = f"""
WITH {CDC_CTE},
u AS (SELECT *, json_extract(t, concat('$.old[', row_pos, ']')) AS old_elem FROM changes WHERE op = 'UPDATE'),
k AS (SELECT *, unnest(list_distinct(json_keys(old_elem))) AS col FROM u WHERE json_type(old_elem) = 'OBJECT')
SELECT part_id, msg_offset, row_pos, pk, col,
       json_extract_string(old_elem, concat('$."', col, '"')) AS before,
       json_extract_string(elem, concat('$."', col, '"')) AS after
FROM k
"""

CDC_TABLE_SCHEMAS_SQL = f"""
WITH {CDC_CTE},
typed AS (SELECT * FROM env WHERE json_type(t, '$.mysqlType') = 'OBJECT'
          QUALIFY row_number() OVER (PARTITION BY db, tbl ORDER BY seq DESC NULLS LAST, part_id DESC, msg_offset DESC) = 1),
cols AS (SELECT db, tbl, t, unnest(json_keys(t, '$.mysqlType')) AS col FROM typed)
SELECT db, tbl, col, json_extract_string(t, concat('$.mysqlType."', col, '"')) AS mysql_type,
       {int32_sql("json_extract_string(t, concat('$.sqlType.\"', col, '\"'))")} AS sql_type
FROM cols
"""

_LATEST_PER_ID_CTE = f"""
latest_id AS (
  SELECT * FROM changes WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_LATEST_ORDER}) = 1
)"""

CDC_APPLY_TO_ROWS_SQL = f"""
WITH {CDC_CTE}, {_LATEST_PER_ID_CTE}
SELECT CAST(id AS BIGINT) AS id, name, age, address FROM latest_id WHERE op IS DISTINCT FROM 'DELETE'
UNION ALL
SELECT id, name, age, address FROM user_rows WHERE id NOT IN (SELECT id FROM latest_id)
"""

CDC_TO_CELLS_SQL = f"""
WITH {CDC_CTE}, {_LATEST_PER_ID_CTE}, {CURRENT_CELLS_CTE},
keys AS (SELECT {be32_sql('id')} AS row_key, op, name, age, address FROM latest_id),
fresh AS (
  SELECT row_key, 'info' AS family, 'name' AS qualifier, encode(name) AS value FROM keys WHERE op IS DISTINCT FROM 'DELETE' AND name IS NOT NULL
  UNION ALL SELECT row_key, 'info', 'age', {be32_sql('age')} FROM keys WHERE op IS DISTINCT FROM 'DELETE' AND age IS NOT NULL
  UNION ALL SELECT row_key, 'info', 'address', encode(address) FROM keys WHERE op IS DISTINCT FROM 'DELETE' AND address IS NOT NULL
)
SELECT * FROM fresh
UNION ALL
SELECT c.row_key, c.family, c.qualifier, c.value FROM cells_now c
WHERE c.row_key NOT IN (SELECT row_key FROM keys WHERE op = 'DELETE')
  AND NOT EXISTS (SELECT 1 FROM fresh f WHERE f.row_key = c.row_key AND f.family = c.family AND f.qualifier = c.qualifier)
"""

CDC_ROW_HISTORY_SQL = f"""
WITH {CDC_CTE}
SELECT pk, seq, part_id, msg_offset, row_pos, batch_id, op, id, name, age, address,
       lead(seq) OVER w AS valid_to_seq, lead(seq) OVER w IS NULL AND row_number() OVER w = count(*) OVER (PARTITION BY pk) AS is_current
FROM changes WHERE seq IS NOT NULL
WINDOW w AS (PARTITION BY pk ORDER BY seq, part_id, msg_offset, row_pos)
"""
