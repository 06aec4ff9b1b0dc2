"""Every job with a DuckDB query stating its result returns the same rows as that query.

The SQL queries re-derive each rule, so agreement checks the Spark
operators against an independent statement of the result. Both run on the sf0.01
tables and on the odd-rows tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import json

import pytest

from streamkeep.plans import cdc_jobs, cell_jobs, log_jobs, progress_jobs, record_jobs, stream_jobs, text_jobs
from tests.conftest import assert_same_rows, duckdb_rows, spark_rows

TABLE_JOBS = [
    (log_jobs.message_payloads, log_jobs.MESSAGE_PAYLOADS_SQL),
    (log_jobs.log_duplicates, log_jobs.LOG_DUPLICATES_SQL),
    (log_jobs.log_dedup, log_jobs.LOG_DEDUP_SQL),
    (log_jobs.offset_gaps, log_jobs.OFFSET_GAPS_SQL),
    (log_jobs.late_messages, log_jobs.LATE_MESSAGES_SQL),
    (log_jobs.batch_partition_volume, log_jobs.BATCH_PARTITION_VOLUME_SQL),
    (log_jobs.key_skew, log_jobs.KEY_SKEW_SQL),
    (log_jobs.topic_partition_summary, log_jobs.TOPIC_PARTITION_SUMMARY_SQL),
    (log_jobs.batch_volume_anomalies, log_jobs.BATCH_VOLUME_ANOMALIES_SQL),
    (log_jobs.rate_capped_batches, log_jobs.RATE_CAPPED_BATCHES_SQL),
    (log_jobs.offset_high_water, log_jobs.OFFSET_HIGH_WATER_SQL),
    (text_jobs.line_tokens, text_jobs.LINE_TOKENS_SQL),
    (text_jobs.message_tokens, text_jobs.MESSAGE_TOKENS_SQL),
    (text_jobs.word_totals_lines, text_jobs.WORD_TOTALS_LINES_SQL),
    (text_jobs.line_stats_per_batch, text_jobs.LINE_STATS_PER_BATCH_SQL),
    (text_jobs.top_words_per_batch, text_jobs.TOP_WORDS_PER_BATCH_SQL),
    (text_jobs.word_count_lines_vs_messages, text_jobs.WORD_COUNT_LINES_VS_MESSAGES_SQL),
    (text_jobs.word_count_running_total, text_jobs.WORD_COUNT_RUNNING_TOTAL_SQL),
    (text_jobs.word_first_seen, text_jobs.WORD_FIRST_SEEN_SQL),
    (text_jobs.word_count_event_windows, text_jobs.WORD_COUNT_EVENT_WINDOWS_SQL),
    (text_jobs.event_window_late_messages, text_jobs.EVENT_WINDOW_LATE_MESSAGES_SQL),
    (record_jobs.json_records, record_jobs.JSON_RECORDS_SQL),
    (record_jobs.json_rejects, record_jobs.JSON_REJECTS_SQL),
    (record_jobs.json_quality_report, record_jobs.JSON_QUALITY_REPORT_SQL),
    (record_jobs.json_field_drift, record_jobs.JSON_FIELD_DRIFT_SQL),
    (record_jobs.record_latest_per_id, record_jobs.RECORD_LATEST_PER_ID_SQL),
    (record_jobs.batch_preview, record_jobs.BATCH_PREVIEW_SQL),
    (record_jobs.record_cells, record_jobs.RECORD_CELLS_SQL),
    (cell_jobs.cells_current, cell_jobs.CELLS_CURRENT_SQL),
    (cell_jobs.cells_to_rows, cell_jobs.CELLS_TO_ROWS_SQL),
    (cell_jobs.cell_version_history, cell_jobs.CELL_VERSION_HISTORY_SQL),
    (cell_jobs.rows_cells_diff, cell_jobs.ROWS_CELLS_DIFF_SQL),
    (progress_jobs.progress_current, progress_jobs.PROGRESS_CURRENT_SQL),
    (progress_jobs.resume_from_progress, progress_jobs.RESUME_FROM_PROGRESS_SQL),
    (progress_jobs.progress_out_of_range, progress_jobs.PROGRESS_OUT_OF_RANGE_SQL),
    (progress_jobs.consumer_lag, progress_jobs.CONSUMER_LAG_SQL),
    (progress_jobs.consumer_lag_seconds, progress_jobs.CONSUMER_LAG_SECONDS_SQL),
    (progress_jobs.progress_regressions, progress_jobs.PROGRESS_REGRESSIONS_SQL),
    (cdc_jobs.cdc_envelopes, cdc_jobs.CDC_ENVELOPES_SQL),
    (cdc_jobs.cdc_table_filter, cdc_jobs.CDC_TABLE_FILTER_SQL),
    (cdc_jobs.cdc_envelope_rejects, cdc_jobs.CDC_ENVELOPE_REJECTS_SQL),
    (cdc_jobs.cdc_change_rows, cdc_jobs.CDC_CHANGE_ROWS_SQL),
    (cdc_jobs.cdc_latest_per_key_table, cdc_jobs.CDC_LATEST_PER_KEY_SQL),
    (cdc_jobs.cdc_latest_per_key_text_order, cdc_jobs.CDC_LATEST_PER_KEY_TEXT_ORDER_SQL),
    (cdc_jobs.cdc_counts_per_table_type, cdc_jobs.CDC_COUNTS_PER_TABLE_TYPE_SQL),
    (cdc_jobs.cdc_ddl_events, cdc_jobs.CDC_DDL_EVENTS_SQL),
    (cdc_jobs.cdc_hot_keys, cdc_jobs.CDC_HOT_KEYS_SQL),
    (cdc_jobs.cdc_key_conflicts, cdc_jobs.CDC_KEY_CONFLICTS_SQL),
    (cdc_jobs.cdc_current_state, cdc_jobs.CDC_CURRENT_STATE_SQL),
    (cdc_jobs.cdc_quality_report, cdc_jobs.CDC_QUALITY_REPORT_SQL),
    (cdc_jobs.cdc_out_of_order, cdc_jobs.CDC_OUT_OF_ORDER_SQL),
    (cdc_jobs.cdc_changed_columns, cdc_jobs.CDC_CHANGED_COLUMNS_SQL),
    (cdc_jobs.cdc_table_schemas, cdc_jobs.CDC_TABLE_SCHEMAS_SQL),
    (cdc_jobs.cdc_apply_to_rows, cdc_jobs.CDC_APPLY_TO_ROWS_SQL),
    (cdc_jobs.cdc_to_cells, cdc_jobs.CDC_TO_CELLS_SQL),
    (cdc_jobs.cdc_row_history, cdc_jobs.CDC_ROW_HISTORY_SQL),
]

STREAM_JOBS = [
    (stream_jobs.socket_word_count, stream_jobs.SOCKET_WORD_COUNT_SQL),
    (stream_jobs.line_stream_read, stream_jobs.LINE_STREAM_READ_SQL),
    (stream_jobs.log_topic_read, stream_jobs.LOG_TOPIC_READ_SQL),
    (stream_jobs.message_word_count_resumable, stream_jobs.MESSAGE_WORD_COUNT_RESUMABLE_SQL),
    (stream_jobs.word_count_restart, stream_jobs.WORD_COUNT_RESTART_SQL),
    (stream_jobs.progress_after_run, stream_jobs.PROGRESS_AFTER_RUN_SQL),
    (stream_jobs.stream_fan_out, stream_jobs.STREAM_FAN_OUT_SQL),
    (stream_jobs.cdc_latest_per_key, stream_jobs.CDC_LATEST_PER_KEY_SQL),
    (stream_jobs.cdc_latest_restart, stream_jobs.CDC_LATEST_RESTART_SQL),
    (stream_jobs.json_rows_upsert, stream_jobs.JSON_ROWS_UPSERT_SQL),
    (stream_jobs.upsert_stream_equals_table, stream_jobs.UPSERT_STREAM_EQUALS_TABLE_SQL),
    (stream_jobs.json_cells_upsert_buffered, stream_jobs.JSON_CELLS_UPSERT_BUFFERED_SQL),
    (stream_jobs.json_cells_upsert_dataset, stream_jobs.JSON_CELLS_UPSERT_DATASET_SQL),
    (stream_jobs.cdc_mirror_rows, stream_jobs.CDC_MIRROR_ROWS_SQL),
]


def _ids(pairs):
    return [job.__name__ for job, _ in pairs]


@pytest.mark.parametrize("job,sql", TABLE_JOBS, ids=_ids(TABLE_JOBS))
def test_table_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sf001, sql), job.__name__)


@pytest.mark.parametrize("job,sql", TABLE_JOBS, ids=_ids(TABLE_JOBS))
def test_table_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duckdb_rows(odd, sql), job.__name__)


@pytest.mark.parametrize("job,sql", STREAM_JOBS, ids=_ids(STREAM_JOBS))
def test_stream_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sf001, sql), job.__name__)


def _json_rows(rows):
    return [r[:-1] + (json.dumps(json.loads(r[-1]), sort_keys=True),) for r in rows]


def test_latest_all_tables_matches_sql(spark, sf001):
    actual = _json_rows(spark_rows(cdc_jobs.cdc_latest_all_tables(spark, sf001)))
    expected = _json_rows(duckdb_rows(sf001, cdc_jobs.CDC_LATEST_ALL_TABLES_SQL))
    assert_same_rows(actual, expected, "cdc_latest_all_tables")


ODD_STREAM_JOBS = [
    (stream_jobs.cdc_latest_per_key, stream_jobs.CDC_LATEST_PER_KEY_SQL),
    (stream_jobs.socket_word_count, stream_jobs.SOCKET_WORD_COUNT_SQL),
    (stream_jobs.json_rows_upsert, stream_jobs.JSON_ROWS_UPSERT_SQL),
    (stream_jobs.message_word_count_resumable, stream_jobs.MESSAGE_WORD_COUNT_RESUMABLE_SQL),
    (stream_jobs.cdc_mirror_rows, stream_jobs.CDC_MIRROR_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_STREAM_JOBS, ids=_ids(ODD_STREAM_JOBS))
def test_stream_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duckdb_rows(odd, sql), job.__name__)
