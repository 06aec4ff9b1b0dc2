"""Vector operators and index structures against brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamkeep.llm import embeddings, topk
from streamkeep.llm.fm_index import FMIndex
from streamkeep.llm.suffixes import byte_suffix_array, common_prefixes

SCHEMA = "vec_id long, embedding array<float>, label int, cell int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(120, 8)).astype(np.float32)
    x[60:100] = x[:40] + draw.normal(size=(40, 8)).astype(np.float32) * 0.1
    x[100:] = x[5]
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None, 1, 0), (950, [0.0] * 8, 1, 0), (1000, [float("nan")] + [1.0] * 7, 1, 0), (1050, [None] + [1.0] * 7, 1, 0), (1100, [float("inf")] * 8, None, 0)]
    return spark.createDataFrame([(k, x.tolist(), k % 3 % 2, 0) for k, x in enumerate(vectors)] + odd, SCHEMA)


def test_vector_groups(table, vectors):
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.arange(len(x)) % 3 % 2
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    group = np.arange(len(x))
    for _ in x:
        group = np.array([group[row].min() for row in near])
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(table).collect()}
    expected = {k: (int(near[k].sum()) - 1, int(group[k]), bool(group[k] == k)) for k in range(len(x))}
    assert found == expected | {k: (0, k, True) for k in (900, 950, 1000, 1050, 1100)}
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_vector_groups_across_many_cells(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 20)
    draw = np.random.default_rng(6)
    # near copies differ along the directions in which the vectors spread most
    spread = 1 / np.arange(1, 65)
    x = draw.normal(size=(400, 64)) * spread
    x = np.vstack([x, x + draw.normal(size=x.shape) * spread * 0.3])
    table = spark.createDataFrame([(k, row.tolist(), 1) for k, row in enumerate(x)], "vec_id long, embedding array<double>, label int")
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.97
    group = np.arange(len(x))
    for _ in x:
        group = np.array([group[row].min() for row in near])
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(table, 0.97).collect()}
    assert found == {k: (int(near[k].sum()) - 1, int(group[k])) for k in range(len(x))}


@pytest.mark.parametrize("blocks", [1, 5])
def test_vectors_are_sent_once_for_each_block_of_their_label(spark, monkeypatch, blocks):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 50)
    monkeypatch.setattr(embeddings, "BLOCK_BYTES", -(-2000 // blocks) * 16 * 4)
    sent, compare = spark.sparkContext.accumulator(0), embeddings._close

    def counted(rows, *args):
        sent.add(len(rows))
        return compare(rows, *args)

    monkeypatch.setattr(embeddings, "_close", counted)
    x = np.random.default_rng(8).normal(size=(2000, 16)).astype(np.float32)
    x[1000:1500] = x[:500] + x[500:1000] * np.float32(0.3)
    x[1500:1700] = x[7]
    table = spark.createDataFrame([(k, row.tolist(), 1) for k, row in enumerate(x)], "vec_id long, embedding array<float>, label int")
    x = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = x @ x.T >= 0.93
    group = np.arange(len(x))
    for _ in range(20):
        group = np.where(near, group, len(x)).min(axis=1)
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(table).collect()}
    assert found == {k: (int(near[k].sum()) - 1, int(group[k])) for k in range(len(x))}
    assert sent.value == blocks * len(x)


def test_top_products(table, vectors, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 25)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 4)
    monkeypatch.setattr(topk, "PART", 3)
    x = np.vstack([np.floor(vectors.astype(float) * 256), np.zeros((1, 8))]).astype(int)
    ids = np.append(np.arange(len(vectors)), 950)
    expected = set()
    for k in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[k]
        best = [j for j in np.lexsort((ids, -scores)) if j != k][:5]
        expected |= {(int(ids[k]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)}
    asked = F.col("vec_id") % 10 == 0
    assert {tuple(r) for r in topk.top_products(table, asked, 5).collect()} == expected
    assert topk.top_products(table.limit(0), asked, 5).count() == 0
    assert topk.top_products(table.where("vec_id in (0, 1)"), asked, 5).count() == 1


def test_components_with_few_zeros_are_added_whole(monkeypatch):
    x = np.random.default_rng(5).integers(-300, 300, (90, 8)).astype(float)
    x[np.arange(8), np.arange(8)] = 0

    def picked(*_):
        raise AssertionError("scores were picked out one by one")

    monkeypatch.setattr(np, "ix_", picked)
    scores = topk._scores(*topk._by_component(x[:20], x))
    assert scores.dtype == np.int32 and (scores == x[:20] @ x.T).all()


@pytest.mark.parametrize("largest", [300, 1 << 26])
def test_scores_of_sparse_and_large_components(largest):
    draw = np.random.default_rng(7)
    x = draw.integers(-largest, largest, (200, 8)) * (draw.random((200, 8)) < [0, 0.01, 0.05, 0.1, 0.2, 0.5, 0.9, 1])
    assert (topk._scores(*topk._by_component(x[:70].astype(float), x.astype(float))) == x[:70] @ x.T).all()


def test_top_products_with_repeated_and_missing_keys(spark):
    # two components of 2^16 give scores beyond 32 bits
    rows = [(0, [65536.0, 1.0]), (0, [65536.0, 65536.0]), (1, [65536.0, 0.0]), (1, [65536.0, 0.0]), (2, [-1.0, 0.001]), (None, [9e9, 9e9]), (3, [])]
    found = topk.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 3)
    one = 256 * 65536 * 256 * 65536
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1, one), (0, 2, 1, one), (0, 3, 1, one)]
    assert topk.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(None).cast("boolean"), 3).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 50, 3000])
def test_suffix_arrays(n):
    data = np.random.default_rng(n).integers(97, 99, n).astype(np.uint8)
    data[n // 2 : n // 2 + n // 4] = data[: n // 4]
    order, text = byte_suffix_array(data), data.tobytes()
    suffixes = [text[k:] for k in order]
    assert suffixes == sorted(suffixes) and len(suffixes) == n
    expected = [next((k for k in range(40) if a[k : k + 1] != b[k : k + 1] or k >= len(a)), 40) for a, b in zip(suffixes, suffixes[1:], strict=False)]
    assert common_prefixes(data, order, 40).tolist()[1:] == expected


def test_common_prefixes_end_at_bytes_that_differ_in_one_bit():
    before, after = np.random.default_rng(4).integers(97, 123, (2, 60)).astype(np.uint8)
    data = np.concatenate([before, [100], after, [0], before, [101], after]).astype(np.uint8)
    order = byte_suffix_array(data)
    place, lengths = np.argsort(order), common_prefixes(data, order, 200)
    assert [lengths[max(place[k], place[k + 122])] for k in range(60)] == list(range(60, 0, -1))


def test_matching_lengths():
    draw = np.random.default_rng(2)
    indexed, streamed = draw.integers(0, 4, 500), draw.integers(0, 5, 80)
    index = FMIndex(indexed)
    lengths, low, high = index.matching_lengths(streamed, np.arange(len(streamed) + 1), 6)
    text = indexed.astype(np.uint8).tobytes()
    for end, (length, a, b) in enumerate(zip(lengths, low, high, strict=True)):
        fits = [k for k in range(7) if k <= end and 0 not in streamed[end - k : end] and streamed[end - k : end].astype(np.uint8).tobytes() in text]
        assert length == max(fits)
        pattern = streamed[end - length : end].astype(np.uint8).tobytes()
        if length:
            assert b - a == sum(text.startswith(pattern, k) for k in range(len(text)))
