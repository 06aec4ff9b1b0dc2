"""Exact copies against a brute-force version, on small tables with odd rows made for the tests."""

from __future__ import annotations

import collections
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamkeep.llm import exact_copies

SCHEMA = "doc_id long, text string, digest int, keep string, held int, shard int"


def _expected(rows: list[tuple]) -> list[tuple]:
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows]
    groups = collections.defaultdict(list)
    for r, text in zip(rows, plain, strict=True):
        groups[text].append(r[0])
    found = []
    for r, text in zip(rows, plain, strict=True):
        keep = min((k for k in groups[text] if k is not None), default=None)
        found.append((r[0], keep, len(groups[text]), r[0] == keep, hashlib.sha256(text.encode()).hexdigest()))
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = ["a b", "a  b", "a\t\r\nb", " a b", "a b", "A b", None, "", " ", "\n\n", "x" * 200_000, "x" * 200_000 + " ", "only one"]
    texts += [f"text {k % 37}" for k in range(300)] + ["copied"] * 200
    rows = [(1000 - 3 * k, text) for k, text in enumerate(texts)]
    rows += [(None, "a b"), (None, "no key"), (None, "no key"), (7, "row twice"), (7, "row twice")]
    return [(*r, 1, "k", 0, 5) for r in rows]


@pytest.mark.parametrize("held", ["doc_id < 500", "doc_id % 2 = 0", "true", "false", "cast(null as boolean)"])
def test_exact_copies(spark, rows, held, monkeypatch):
    monkeypatch.setattr(exact_copies, "SHARD_DIGESTS", 20)
    monkeypatch.setattr(exact_copies, "HOT_PART", 1 / 20)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(r) for r in exact_copies.exact_copies(docs, F.expr(held)).collect()]
    assert collections.Counter(found) == collections.Counter(_expected(rows))


def test_no_documents(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_text_keys_and_loads_one_after_the_other(spark):
    loads = [[("b", "x"), ("c", "y")], [("a", "x"), ("d", "z"), ("e", "z")], []]
    index = exact_copies.build_index(spark.createDataFrame([], "digest binary, keep string, copies long"))
    for load in loads:
        docs = spark.createDataFrame(load, "doc_id string, text string").withColumn("digest", exact_copies.text_digest(F.col("text")))
        groups = exact_copies.merge_groups(exact_copies.text_groups(docs), index)
        index = exact_copies.build_index(groups.drop("held"), shards=2)
    assert {(r.keep, r.copies) for r in groups.collect()} == {("a", 2), ("c", 1), ("d", 2)}


def test_perfect_hash_numbers_digests_without_gaps():
    draw = np.random.default_rng(2)
    digests = draw.integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    digests[2500:, :3] = digests[:2500, :3]  # pairs that differ in one word only
    numbered = exact_copies.PerfectHash.over(digests)
    assert sorted(numbered.slots(digests).tolist()) == list(range(5000))
    others = numbered.slots(draw.integers(0, 1 << 63, (5000, 4), dtype=np.uint64))
    assert others.min() >= -1 and others.max() < 5000


def test_every_document_of_the_table(spark, sf001):
    found = [tuple(r) for r in exact_copies.document_copies(spark, sf001).collect()]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(found) == sorted(_expected([tuple(r) for r in docs]))
