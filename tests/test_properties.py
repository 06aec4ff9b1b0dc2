"""Properties on generated inputs: chunked scans equal brute force, results ignore partitioning,
and consumed plus unread messages make up the whole topic."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from streamkeep.operators import progress
from streamkeep.operators.ordering import prior_max, previous_value, running_row_number
from streamkeep.operators.text import tokens, word_counts

ROWS = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 60), st.integers(-50, 50)),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=8, deadline=None)
@given(ROWS, st.sampled_from([1, 4, 16, 1 << 20]))
def test_chunked_scans_equal_brute_force(spark, rows, width):
    df = spark.createDataFrame(rows, "g int, o bigint, v bigint")
    got_max = {(r["g"], r["o"]): r["m"] for r in prior_max(df, ["g"], "o", "v", "m", width).collect()}
    got_prev = {(r["g"], r["o"]): r["p"] for r in previous_value(df, ["g"], "o", "p", width).collect()}
    got_rank = {(r["g"], r["o"]): r["n"] for r in running_row_number(df, ["g"], "o", "n", width).collect()}
    for g, o, _ in rows:
        earlier = sorted((oo, vv) for gg, oo, vv in rows if gg == g and oo < o)
        assert got_max[(g, o)] == (max(v for _, v in earlier) if earlier else None)
        assert got_prev[(g, o)] == (earlier[-1][0] if earlier else None)
        assert got_rank[(g, o)] == len(earlier) + 1


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab  ", max_size=8), min_size=1, max_size=30), st.integers(1, 7))
def test_word_counts_ignore_partitioning(spark, lines, n):
    df = spark.createDataFrame([(i % 3, s) for i, s in enumerate(lines)], "batch_id bigint, value string")
    one = sorted(tuple(r) for r in word_counts(tokens(df.coalesce(1), "value", ["batch_id"])).collect())
    many = sorted(tuple(r) for r in word_counts(tokens(df.repartition(n), "value", ["batch_id"])).collect())
    assert one == many


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30)), min_size=1, max_size=40, unique=True),
    st.dictionaries(st.integers(0, 4), st.integers(0, 35), max_size=4),
)
def test_unread_and_consumed_make_up_the_topic(spark, offsets, saved):
    t0 = dt.datetime(2026, 3, 2)
    log = spark.createDataFrame(
        [("t", p, o, None, b"x", t0, 0) for p, o in offsets] + [("t", p, o, None, b"x", t0, 0) for p, o in offsets[:3]],
        "topic string, part_id int, msg_offset bigint, msg_key binary, value binary, log_time timestamp, batch_id bigint",
    )
    history = spark.createDataFrame(
        [("g", "t", p, u, t0, 0) for p, u in saved.items()],
        "group_id string, topic string, part_id int, until_offset bigint, saved_at timestamp, batch_id bigint",
    )
    unread = {(r["part_id"], r["msg_offset"]) for r in progress.unread(log, history, "g", "t").collect()}
    consumed = {(p, o) for p, o in offsets if p in saved and o < saved[p]}
    assert unread | consumed == set(offsets)
    assert not unread & consumed


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(0, 1), st.integers(0, 3)), min_size=1, max_size=40, unique=True),
    st.sampled_from([1, 8, 1 << 20]),
)
def test_next_in_order_equals_brute_force(spark, rows, width):
    from streamkeep.operators.ordering import next_in_order

    df = spark.createDataFrame(rows, "g int, s bigint, p int, o int")
    got = {(r["g"], r["s"], r["p"], r["o"]): (tuple(r["n"]) if r["n"] else None)
           for r in next_in_order(df, ["g"], ["s", "p", "o"], "n", width).collect()}
    for g, s, p, o in rows:
        later = sorted((ss, pp, oo) for gg, ss, pp, oo in rows if gg == g and (ss, pp, oo) > (s, p, o))
        assert got[(g, s, p, o)] == (later[0] if later else None)


def _rows_shuffled(df) -> int:
    df.collect()
    nodes, rows = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            if kind == "ShuffleExchangeExec":
                rows += node.metrics().apply("shuffleRecordsWritten").value()
            nodes += [node.children().apply(k) for k in range(node.children().size())]
    return rows


def test_next_in_order_moves_rows_of_small_groups_once(spark):
    from streamkeep.operators.ordering import next_in_order

    df = spark.range(2000).selectExpr("id % 500 as g", "id as s", "cast(id as string) as text").checkpoint()
    found = next_in_order(df, ["g"], ["s", "text"], "n", 10)
    assert _rows_shuffled(found) == 2000
    assert found.where("n is null").count() == 500 and found.where("n.s = s + 500 and n.text = n.s").count() == 1500


@settings(max_examples=6, deadline=None)
@given(ROWS, st.sampled_from([1, 4, 1 << 20]))
def test_running_sum_equals_brute_force(spark, rows, width):
    from streamkeep.operators.ordering import running_sum

    df = spark.createDataFrame(rows, "g int, o bigint, v bigint")
    got = {(r["g"], r["o"]): r["s"] for r in running_sum(df, ["g"], "o", "v", "s", width).collect()}
    for g, o, _ in rows:
        assert got[(g, o)] == sum(v for gg, oo, v in rows if gg == g and oo <= o)
