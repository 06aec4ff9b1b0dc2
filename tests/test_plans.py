"""Physical plans: no Python evaluation in the operators, partial top-1, pushed filters, checked broadcast."""

from __future__ import annotations

from streamkeep.operators import cdc, progress, records, text
from streamkeep.operators import log as log_ops
from streamkeep.plans import cdc_jobs, progress_jobs, record_jobs, text_jobs
from streamkeep.sources.tables import read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_operators_run_without_python(spark, sf001):
    for df in [
        cdc_jobs.cdc_latest_per_key_table(spark, sf001),
        cdc_jobs.cdc_quality_report(spark, sf001),
        record_jobs.json_records(spark, sf001),
        text_jobs.top_words_per_batch(spark, sf001),
        progress_jobs.consumer_lag(spark, sf001),
    ]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_latest_per_key_limits_each_map_task(spark, sf001):
    plan = _plan(cdc_jobs.cdc_latest_per_key_table(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_topic_filter_reaches_the_scan(spark, sf001):
    df = cdc.parse_messages(read_feed(spark, sf001, "topic_log"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,shop_binlog)]" in plan


def test_progress_is_broadcast_after_a_size_check(spark, sf001):
    df = progress.unread(read_feed(spark, sf001, "topic_log"), read_feed(spark, sf001, "consumer_progress"), "wc-main", "chat_words")
    assert "BroadcastHashJoin" in _plan(df)


def test_counts_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(text.word_counts(text.line_tokens(read_feed(spark, sf001, "text_lines"))))
    assert plan.count("HashAggregate") >= 2


def test_record_decoding_parses_each_line_once(spark, sf001):
    df = records.classify_lines(read_feed(spark, sf001, "record_lines"))
    assert _plan(df.where("id > 3 AND age > 3")).count("from_json(") == 1


def test_payloads_are_not_shuffled_to_remove_copies(spark, sf001):
    log = read_feed(spark, sf001, "topic_log").coalesce(1000)  # a scan with fewer tasks than cores is spread first
    messages = cdc.parse_messages(log)
    envs = cdc.envelopes(messages)
    for df in [
        cdc.quality_report(messages),
        cdc.counts_per_table_type(envs),
        cdc.replication_lag(envs),
        cdc.ddl_events(envs).distinct(),
        log_ops.batch_partition_volume(log),
    ]:
        keys = [line for line in _plan(df).splitlines() if "Exchange hashpartitioning(" in line]
        assert keys and not any("value#" in line for line in keys)
