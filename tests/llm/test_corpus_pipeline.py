"""The corpus stages one after the other, on documents made up for the test."""

from __future__ import annotations

import collections
import random

import corpus_pipeline


def test_one_row_of_each_document_passes_all_stages(spark, tmp_path):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(2000)]
    a, b, c, d, e, f = (" ".join(draw.choices(words, k=150)) for _ in range(6))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (None, d), (5, e), (5, f), (6, a)]
    docs = spark.createDataFrame([(k, text, "s") for k, text in rows], "doc_id long, text string, source string")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    expected = {(1, a), (2, b), (None, c), (None, d), (5, e), (5, f)}
    docs, tables = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = tables[name] = spark.read.parquet(f"{tmp_path}/{name}")
    for name in ("near_copies", "repeated_strings"):
        assert collections.Counter((r.doc_id, r.text) for r in tables[name].collect()) == collections.Counter(expected)
    mixed = [(r.doc_id, r.text) for r in tables["source_mix"].collect()]
    assert set(mixed) == expected
    packed = tables["packing"].collect()
    assert collections.Counter(r.doc_id for r in packed) == collections.Counter(k for k, _ in mixed)
    assert min(r.length for r in packed) > 150


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"text {k}", "s") for k in range(200)], "doc_id long, text string, source string")
    taken = collections.Counter(r.text for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert set(taken.values()) == {1, 2} and 280 <= taken.total() <= 320


def test_passages_of_51_words_that_documents_share_are_cut(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(3000)]
    shared = " ".join(draw.choices(words, k=51))
    own = [" ".join(draw.choices(words, k=100)) for _ in range(8)]
    docs = spark.createDataFrame([(k, f"{a} {shared} {b}", "s") for k, (a, b) in enumerate(zip(own[::2], own[1::2], strict=True))], "doc_id long, text string, source string")
    for r in corpus_pipeline.cut_repeats(spark, docs, "").collect():
        assert shared not in r.text and own[2 * r.doc_id] in r.text and own[2 * r.doc_id + 1] in r.text
