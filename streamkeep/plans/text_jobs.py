"""Jobs over text: tokens, word counts, vocabulary and approximate word statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.functions.text import trim_controls
from streamkeep.operators import sketches, text
from streamkeep.operators.log import distinct_messages
from streamkeep.plans.sql_fragments import CHAT_TOKENS_CTE, LINE_TOKENS_CTE, trim_sql
from streamkeep.sources.tables import read_feed

CHAT_TOPIC = "chat_words"


def _message_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.message_tokens(read_feed(spark, tables_dir, "topic_log"), CHAT_TOPIC)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every received line, split on single spaces, untrimmed."""
    return text.line_tokens(read_feed(spark, tables_dir, "text_lines")).select(
        "line_id", "batch_id", F.col("pos").cast("int").alias("pos"), "token"
    )


def message_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the trimmed chat_words payloads."""
    return _message_tokens(spark, tables_dir).select(
        "part_id", "msg_offset", "batch_id", F.col("pos").cast("int").alias("pos"), "token"
    )


def word_totals_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the line feed counted over all batches."""
    return text.word_counts(text.line_tokens(read_feed(spark, tables_dir, "text_lines")), scope=())


def line_stats_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, blank lines, tokens, empty tokens, distinct words and longest line per batch."""
    return text.line_stats(read_feed(spark, tables_dir, "text_lines"))


def top_words_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent chat_words words of each batch."""
    return text.top_words(text.word_counts(_message_tokens(spark, tables_dir)), 10)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tokens and sketch-estimated distinct words per chat_words batch."""
    return sketches.approx_distinct(_message_tokens(spark, tables_dir))


def approx_heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least one percent of all chat_words tokens."""
    return sketches.heavy_hitters(_message_tokens(spark, tables_dir), 0.01)


def word_count_lines_vs_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, its count in the line feed and in chat_words."""
    lines = text.word_counts(text.line_tokens(read_feed(spark, tables_dir, "text_lines")), scope=())
    msgs = text.word_counts(_message_tokens(spark, tables_dir), scope=())
    return text.compare_counts(lines, msgs, "in_lines", "in_messages")


def word_count_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chat_words word's running total after every batch it occurs in."""
    return text.running_totals(text.word_counts(_message_tokens(spark, tables_dir)))


BATCHES_PER_HOUR = 720


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten chat_words words of each hour of arrival whose share of all words rose most."""
    hour = F.floor(F.col("batch_id") / BATCHES_PER_HOUR).alias("period")
    toks = _message_tokens(spark, tables_dir).select(hour, "token")
    return text.trending_words(text.word_counts(toks, ["period"])).withColumnRenamed("period", "hour")


def word_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first batch of every chat_words word and its count there."""
    return text.first_seen(text.word_counts(_message_tokens(spark, tables_dir)))


def _event_windows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    log = read_feed(spark, tables_dir, "topic_log").where(F.col("topic") == CHAT_TOPIC)
    msgs = distinct_messages(log, ["batch_id", "log_time", "value"]).select(
        "batch_id", "log_time", trim_controls(F.col("value").cast("string")).alias("payload")
    )
    return text.event_window_counts(msgs, 60, 600)


def word_count_event_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """chat_words counts per one-minute event-time window behind a ten-minute watermark."""
    counts, _late = _event_windows(spark, tables_dir)
    return counts


def event_window_late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per batch that the event-window word count drops as later than its watermark."""
    _counts, late = _event_windows(spark, tables_dir)
    return late


# DuckDB queries stating the same results, over the tables registered as views under their names.

LINE_TOKENS_SQL = f"WITH {LINE_TOKENS_CTE} SELECT line_id, batch_id, pos, token FROM line_tokens"

MESSAGE_TOKENS_SQL = f"WITH {CHAT_TOKENS_CTE} SELECT part_id, msg_offset, batch_id, pos, token FROM chat_tokens"

WORD_TOTALS_LINES_SQL = f"WITH {LINE_TOKENS_CTE} SELECT token AS word, count(*) AS count FROM line_tokens GROUP BY token"

SOCKET_WORD_COUNT_SQL = f"""
WITH {LINE_TOKENS_CTE}
SELECT batch_id, token AS word, count(*) AS count FROM line_tokens GROUP BY batch_id, token
"""

LINE_STATS_PER_BATCH_SQL = f"""
WITH {LINE_TOKENS_CTE},
b AS (
  SELECT batch_id, count(*) AS n_lines,
         count(*) FILTER (WHERE {trim_sql('value')} = '') AS n_blank,
         sum(len(toks)) AS n_tokens,
         sum(len(list_filter(toks, lambda x: x = ''))) AS n_empty_tokens,
         max(length(value)) AS max_chars
  FROM line_toks GROUP BY batch_id
),
w AS (SELECT batch_id, count(DISTINCT token) AS n_words FROM line_tokens GROUP BY batch_id)
SELECT b.batch_id, n_lines, n_blank, CAST(n_tokens AS BIGINT) AS n_tokens,
       CAST(n_empty_tokens AS BIGINT) AS n_empty_tokens, coalesce(n_words, 0) AS n_words,
       CAST(max_chars AS BIGINT) AS max_chars
FROM b LEFT JOIN w ON b.batch_id = w.batch_id
"""

TOP_WORDS_PER_BATCH_SQL = f"""
WITH {CHAT_TOKENS_CTE},
c AS (SELECT batch_id, token AS word, count(*) AS count FROM chat_tokens GROUP BY batch_id, token)
SELECT batch_id, CAST(rnk AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY count DESC, word ASC) AS rnk FROM c
) WHERE rnk <= 10
"""

WORD_COUNT_LINES_VS_MESSAGES_SQL = f"""
WITH {LINE_TOKENS_CTE}, {CHAT_TOKENS_CTE},
a AS (SELECT token AS word, count(*) AS n FROM line_tokens GROUP BY token),
b AS (SELECT token AS word, count(*) AS n FROM chat_tokens GROUP BY token)
SELECT coalesce(a.word, b.word) AS word, coalesce(a.n, 0) AS in_lines, coalesce(b.n, 0) AS in_messages
FROM a FULL OUTER JOIN b ON a.word = b.word
"""

WORD_COUNT_RUNNING_TOTAL_SQL = f"""
WITH {CHAT_TOKENS_CTE},
c AS (SELECT batch_id, token AS word, count(*) AS in_batch FROM chat_tokens GROUP BY batch_id, token)
SELECT batch_id, word, in_batch,
       CAST(sum(in_batch) OVER (PARTITION BY word ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM c
"""

TRENDING_WORDS_SQL = f"""
WITH {CHAT_TOKENS_CTE},
c AS (SELECT batch_id // 720 AS hour, token AS word, count(*) AS count FROM chat_tokens GROUP BY ALL),
s AS (SELECT *, count / sum(count) OVER (PARTITION BY hour) AS share FROM c),
r AS (
  SELECT s.hour, s.word, s.count, s.share, s.share - coalesce(b.share, 0) AS rise
  FROM s LEFT JOIN s b ON b.hour = s.hour - 1 AND b.word = s.word WHERE s.hour - 1 IN (SELECT hour FROM c)
)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY rise DESC, word) AS INTEGER) AS rank, word, count, share, rise
FROM r WHERE rise > 0 QUALIFY rank <= 10
"""

WORD_FIRST_SEEN_SQL = f"""
WITH {CHAT_TOKENS_CTE},
c AS (SELECT batch_id, token AS word, count(*) AS n FROM chat_tokens GROUP BY batch_id, token)
SELECT word, min(batch_id) AS first_batch, arg_min(n, batch_id) AS first_count FROM c GROUP BY word
"""

WORD_COUNT_EVENT_WINDOWS_SQL = f"""
WITH {CHAT_TOKENS_CTE},
b AS (SELECT batch_id, max(log_time) AS mx FROM chat_msgs GROUP BY batch_id),
wm AS (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL 10 MINUTE AS wm
  FROM b
),
f AS (
  SELECT t.token, date_trunc('minute', t.log_time) AS window_start, wm.wm
  FROM chat_tokens t JOIN wm ON t.batch_id = wm.batch_id
)
SELECT window_start, token AS word, count(*) AS count FROM f
WHERE wm IS NULL OR window_start + INTERVAL 1 MINUTE > wm
GROUP BY window_start, token
"""

EVENT_WINDOW_LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT part_id, msg_offset, batch_id, log_time FROM topic_log WHERE topic = 'chat_words'),
b AS (SELECT batch_id, max(log_time) AS mx FROM m GROUP BY batch_id),
wm AS (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL 10 MINUTE AS wm
  FROM b
)
SELECT m.batch_id, count(*) AS n_late FROM m JOIN wm ON m.batch_id = wm.batch_id
WHERE date_trunc('minute', m.log_time) + INTERVAL 1 MINUTE <= wm.wm
GROUP BY m.batch_id
"""
