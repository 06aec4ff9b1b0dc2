"""Stored copies of messages, and backlogs split into capped batches, on logs made up for the tests."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from streamkeep.operators import log as log_ops
from streamkeep.streaming.sinks import write_distinct_log
from tests.conftest import assert_same_rows, spark_rows


def _log(spark, sizes):
    rows = None
    for part, n in enumerate(sizes):
        one = spark.range(n).select(F.lit("t").alias("topic"), F.lit(part).alias("part_id"), (F.col("id") * 2 + 7).alias("msg_offset"))
        rows = one if rows is None else rows.unionByName(one)
    return rows


def test_payloads_are_not_shuffled_to_find_copies(spark, tmp_path):
    rows = _log(spark, [50, 3]).withColumns({"batch_id": F.lit(1).cast("bigint"), "value": F.concat(F.lit(" text "), "msg_offset").cast("binary")})
    copies = rows.where("msg_offset % 5 = 0")
    for part in (rows, copies, copies.union(copies)):
        part.write.mode("append").parquet(str(tmp_path / "log"))
    found = log_ops.payloads(spark.read.parquet(str(tmp_path / "log")))
    assert_same_rows(spark_rows(found), spark_rows(log_ops.payloads(rows)), "each message once")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan


def test_first_capped_batch_shares_the_initial_rate_by_backlog(spark):
    found = spark_rows(log_ops.capped_batches(_log(spark, [40_000, 9_999, 1]), "t", 10_000, 25_000))
    taken = {(r[0], r[1]): r[2] for r in found}
    assert taken == {(0, 0): 10_000, (1, 0): 10_000, (2, 0): 10_000, (3, 0): 10_000, (0, 1): 4_999, (1, 1): 5_000, (0, 2): 1}
    assert {r[3:] for r in found if r[:2] == (1, 1)} == {(7 + 2 * 4_999, 7 + 2 * 9_998)}


def test_tasks_can_share_a_file_of_the_clean_log(spark, tmp_path):
    # long random payloads made up for the test
    value = F.concat(*[F.sha2(F.concat("msg_offset", F.lit(f":{k}")), 512) for k in range(8)]).cast("binary")
    key_and_time = {"msg_key": F.lit(None).cast("binary"), "log_time": F.timestamp_seconds("msg_offset")}
    rows = _log(spark, [20_000]).withColumns({"batch_id": F.lit(1).cast("bigint"), "value": value, **key_and_time})
    path = write_distinct_log(rows, str(tmp_path / "clean"), 1)
    (file,) = (tmp_path / "clean").glob("topic=t/*.parquet")
    groups = pq.ParquetFile(file).metadata
    sizes = [groups.row_group(k).num_rows for k in range(groups.num_row_groups)]
    assert spark.read.parquet(path).count() == sum(sizes) == 20_000 and max(sizes) < 10_000
