"""DuckDB SQL fragments shared by the queries that restate each job's result in SQL.

Each job module keeps, beside the job, a DuckDB query stating the same result over the
tables registered as views under their names. The queries re-derive every rule in SQL
(JSON validity, trimming, splitting, ordering) so that they share no parser or
expression with the Spark code they check.
"""

from __future__ import annotations


def trim_sql(expr: str) -> str:
    """Strip code points U+0000 to U+0020 from both ends."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def tokens_sql(expr: str) -> str:
    """Split on U+0020, keeping leading and inner empties and dropping trailing ones."""
    return (
        f"CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, ' '), ' ') END"
    )


def int32_sql(expr: str) -> str:
    """An optionally signed whole number within 32 bits, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


def bad_int32_sql(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {expr} <> '' AND {int32_sql(expr)} IS NULL)"


def be32_sql(expr: str) -> str:
    """A 32-bit integer as 4 bytes, big-endian two's complement."""
    return f"unhex(printf('%08x', CAST({expr} AS BIGINT) & 4294967295))"


def from_be32_sql(expr: str) -> str:
    """4 bytes, big-endian two's complement, as INTEGER; NULL unless exactly 4 bytes."""
    unsigned = f"CAST(('0x' || hex({expr})) AS BIGINT)"
    return (
        f"(CASE WHEN octet_length({expr}) = 4 THEN CAST(CASE WHEN {unsigned} >= 2147483648 "
        f"THEN {unsigned} - 4294967296 ELSE {unsigned} END AS INTEGER) END)"
    )


# Each chat_words message once, with its trimmed payload split into tokens.
CHAT_TOKENS_CTE = f"""
chat_msgs AS (
  SELECT DISTINCT part_id, msg_offset, batch_id, log_time, value FROM topic_log WHERE topic = 'chat_words'
),
chat_toks AS (
  SELECT part_id, msg_offset, batch_id, log_time, {tokens_sql(trim_sql('decode(value)'))} AS toks
  FROM chat_msgs WHERE value IS NOT NULL
),
chat_tokens AS (
  SELECT part_id, msg_offset, batch_id, log_time, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
  FROM chat_toks, unnest(generate_series(1, len(toks))) AS u(i)
)"""

# Each text line once, split into tokens without trimming.
LINE_TOKENS_CTE = f"""
lines AS (SELECT DISTINCT line_id, batch_id, value FROM text_lines),
line_toks AS (SELECT line_id, batch_id, value, {tokens_sql('value')} AS toks FROM lines),
line_tokens AS (
  SELECT line_id, batch_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
  FROM line_toks, unnest(generate_series(1, len(toks))) AS u(i)
)"""

# Current saved progress per group, topic and partition.
PROGRESS_CURRENT_CTE = """
progress_current AS (
  SELECT group_id, topic, part_id, until_offset, batch_id, saved_at
  FROM (SELECT DISTINCT * FROM consumer_progress)
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, part_id
                             ORDER BY batch_id DESC, saved_at DESC, until_offset DESC) = 1
)"""

# Messages of chat_words group wc-main has not read, from its saved offsets.
RESUME_CTE = """
wc_start AS (
  SELECT part_id, until_offset FROM progress_current WHERE group_id = 'wc-main' AND topic = 'chat_words'
),
wc_unread AS (
  SELECT m.part_id, m.msg_offset, m.batch_id, m.value
  FROM (SELECT DISTINCT part_id, msg_offset, batch_id, value FROM topic_log WHERE topic = 'chat_words') m
  LEFT JOIN wc_start s ON s.part_id = m.part_id
  WHERE s.until_offset IS NULL OR m.msg_offset >= s.until_offset
)"""

# Record lines once each, classified; fields as text.
RECORDS_CTE = f"""
rec_lines AS (SELECT DISTINCT line_id, batch_id, arrived_at, value FROM record_lines),
rec_trim AS (SELECT *, {trim_sql('value')} AS t FROM rec_lines),
rec_valid AS (SELECT *, coalesce(json_valid(t), false) AS ok FROM rec_trim),
rec_fields AS (
  SELECT *,
    CASE WHEN ok THEN json_type(t) END AS jt,
    CASE WHEN ok THEN json_extract_string(t, '$.id') END AS id_s,
    CASE WHEN ok THEN json_extract_string(t, '$.name') END AS name_s,
    CASE WHEN ok THEN json_extract_string(t, '$.age') END AS age_s,
    CASE WHEN ok THEN json_extract_string(t, '$.address') END AS address_s
  FROM rec_valid
),
rec_class AS (
  SELECT *,
    CASE WHEN t = '' OR t = 'null' THEN 'blank'
         WHEN NOT ok OR jt <> 'OBJECT' THEN 'malformed'
         WHEN {bad_int32_sql('id_s')} OR {bad_int32_sql('age_s')} THEN 'bad_type'
         WHEN {int32_sql('id_s')} IS NULL THEN 'missing_key' END AS reason,
    {int32_sql('id_s')} AS id, name_s AS name, {int32_sql('age_s')} AS age, address_s AS address
  FROM rec_fields
),
records AS (
  SELECT line_id, batch_id, arrived_at, id, name, age, address FROM rec_class
  WHERE reason IS NULL OR reason = 'missing_key'
)"""

# Change-feed messages once each, classified, with envelope fields and user row images.
CDC_CTE = f"""
cdc_msgs AS (SELECT DISTINCT part_id, msg_offset, batch_id, value FROM topic_log WHERE topic = 'shop_binlog'),
cdc_trim AS (SELECT *, {trim_sql('decode(value)')} AS t FROM cdc_msgs),
cdc_valid AS (SELECT *, coalesce(json_valid(t), false) AS ok FROM cdc_trim),
cdc_typed AS (SELECT *, CASE WHEN ok THEN json_type(t) END AS jt FROM cdc_valid),
cdc_class AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN t = '' OR t = 'null' THEN 'blank'
         WHEN NOT ok OR jt <> 'OBJECT' THEN 'malformed' END AS reason
  FROM cdc_typed
),
env AS (
  SELECT part_id, msg_offset, batch_id, value, t,
    json_extract_string(t, '$.id') AS seq_text,
    CASE WHEN regexp_full_match(json_extract_string(t, '$.id'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(t, '$.id') AS BIGINT) END AS seq,
    json_extract_string(t, '$.database') AS db,
    json_extract_string(t, '$.table') AS tbl,
    json_extract_string(t, '$.type') AS op,
    TRY_CAST(json_extract_string(t, '$.isDdl') AS BOOLEAN) AS is_ddl,
    TRY_CAST(json_extract_string(t, '$.es') AS BIGINT) AS es,
    TRY_CAST(json_extract_string(t, '$.ts') AS BIGINT) AS ts,
    CASE WHEN json_type(t, '$.data') = 'ARRAY' THEN CAST(json_array_length(t, '$.data') AS INTEGER) END AS n_rows,
    json_extract_string(t, '$.sql') AS sql
  FROM cdc_class WHERE reason IS NULL
),
elems AS (
  SELECT env.*, CAST(u.row_pos AS INTEGER) AS row_pos,
         json_extract(t, concat('$.data[', u.row_pos, ']')) AS elem
  FROM env, unnest(range(CAST(coalesce(n_rows, 0) AS BIGINT))) AS u(row_pos)
),
user_elems AS (
  SELECT *,
    json_extract_string(elem, '$.id') AS pk,
    json_extract_string(elem, '$.name') AS name,
    json_extract_string(elem, '$.age') AS age_s,
    json_extract_string(elem, '$.address') AS address
  FROM elems WHERE tbl = 'user'
),
user_checked AS (
  SELECT *, CASE WHEN pk IS NULL THEN 'missing_key' WHEN {bad_int32_sql('age_s')} THEN 'bad_type' END AS row_reason
  FROM user_elems
),
changes AS (
  SELECT part_id, msg_offset, row_pos, batch_id, seq, seq_text, op, db, pk, {int32_sql('pk')} AS id,
         name, {int32_sql('age_s')} AS age, address, elem, t
  FROM user_checked WHERE row_reason IS NULL
)"""

CURRENT_CELLS_CTE = """
cells_now AS (
  SELECT row_key, family, qualifier, value, version FROM user_cells
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1
)"""
