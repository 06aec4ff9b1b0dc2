"""Document operators against brute-force versions, on small tables with odd rows made for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from streamkeep.llm import language_model, mixing, packing, passages, repeats, simhash, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, block int, plan string"


def _texts() -> list[str | None]:
    """Random texts with copies, near copies, shared passages, and odd ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 40, 200, 900]))) for _ in range(30)]
    shared = " ".join(draw.choices(words, k=120))
    texts += [f"{texts[k][:150]} {shared} {texts[k + 1][-200:]}" for k in range(6)]
    texts += [texts[0], texts[1], texts[1] + " more", texts[5].replace(words[3], "x"), "ab " * 400, "ab " * 200]
    return [*texts, None, "", "  \n ", "One", "ONE", "日本 \t語\n\n  x ", "a" * 5000]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Columns block and plan clash with names that operators use themselves."""
    return [(3 * k + 1, text, None if k % 7 == 0 else f"s{k % 4}", 1, "p") for k, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups(docs, rows, empty):
    def fingerprint(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        grams = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    group = [r[0] for r in rows]
    for _ in rows:
        group = [min(g for g, q in zip(group, prints, strict=True) if (p ^ q).bit_count() <= 3) for p in prints]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, 3, 3).collect()}
    assert found == {r[0]: (f"{p:016x}", g) for r, p, g in zip(rows, prints, group, strict=True)}
    assert simhash.near_duplicates(empty, 3, 3).count() == 0


def test_near_copies_with_columns_that_have_no_order(spark):
    rows = [(1, "one two three four", {"a": 1}), (1, "one two three four", {"a": 2}), (2, "one two three four", None), (3, "something else here now", {})]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tags map<string, int>")
    assert sorted(r.doc_id for r in simhash.without_near_copies(docs, 3, 3).collect()) == [1, 3]


def test_large_buckets_join_the_same_groups():
    draw = np.random.default_rng(1)
    values = np.unique(draw.integers(0, 1 << 12, 400).astype(np.uint64))
    a, b = simhash._grown(values, 2)
    group = np.arange(len(values))
    for x, y in zip(a, b, strict=True):
        group[group == group[y]] = group[x]
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    assert (group[:, None] == group)[near].all()
    assert (np.bitwise_count(values[a] ^ values[b]) <= 2).all()


@pytest.mark.parametrize("block_bytes", [1 << 23, 5000])
def test_repeated_strings(docs, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    texts, length = [(r[1] or "").encode() for r in rows], 80
    seen = collections.Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    expected = {}
    for row, text in zip(rows, texts, strict=True):
        marks = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                marks[k : k + length] = b"\1" * length
        kept = bytes(c for c, m in zip(text, marks, strict=True) if not m)
        expected[row[0]] = (len(text), sum(marks), len(re.findall(b"\1+", bytes(marks))), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeats.repeated_spans(docs, length).collect()} == expected
    left = {r.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
    assert left.keys() == expected.keys()
    assert all(hashlib.sha256((left[k].text or "").encode()).hexdigest() == v[3] for k, v in expected.items() if v[1] == 0)


def test_shared_strings_are_cut_from_their_full_length_on(spark):
    draw = random.Random(3)

    def own():
        return "".join(draw.choices("abcdefgh ", k=700))

    short, full = own()[:399], own()[:400]
    texts = [f"{own()}\n{part}\t{own()}" for part in (short, full) for _ in range(2)]
    texts[1::2] = [text.replace("\n", "\r").replace("\t", "\f") for text in texts[1::2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.n_removed, r.n_spans) for r in repeats.repeated_spans(docs).collect()} == {0: (0, 0), 1: (0, 0), 2: (400, 1), 3: (400, 1)}


@pytest.mark.parametrize("block_bytes", [1 << 23, 5000])
def test_repeated_passages(docs, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    first, expected = {}, {}
    for key, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), key) < key:
                gone[k : k + 13] = [True] * 13
        expected[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    assert {r[0]: tuple(r[1:]) for r in passages.repeated_passages(docs).collect()} == expected


def test_empty_tables(empty):
    for result in (repeats.remove_repeats(empty), repeats.repeated_spans(empty), passages.repeated_passages(empty), mixing.mix(empty), language_model.log_probabilities(empty, F.lit(True))):
        assert result.collect() == []


def test_corpus_counts_beyond_32_bits():
    keys, counts = np.array([7, 9], np.uint64), np.array([3_000_000_000, 1], np.uint32)
    row = [keys.tobytes()], [language_model._squeeze(counts)]
    bucket = pa.table({"block": [0, 1], "bucket": [0, 0], "keys": row[0] * 2, "counts": row[1] * 2})
    for found in language_model._answer(bucket)["counts"].to_pylist():
        assert language_model._expand(found, 2, np.uint64).tolist() == [6_000_000_000, 2]


def test_log_probabilities(docs, rows):
    trains = {r[0]: r[0] % 2 == 0 for r in rows}
    tokens = {r[0]: [*(w.lower() if w.isascii() else w for w in WORD.findall(r[1] or "")), None] for r in rows}
    words, pairs = collections.Counter(), collections.Counter()
    for key, sequence in tokens.items():
        if trains[key]:
            words.update(sequence)
            pairs.update(zip(sequence, sequence[1:], strict=False))
    n, k = words.total(), language_model.SMOOTHING
    unknown = (sum(c == 1 for c in words.values()) + 1) / (n + 2)

    def single(w):
        return words[w] / n * (1 - unknown) if words[w] else unknown

    for row in language_model.log_probabilities(docs, F.col("doc_id") % 2 == 0).collect():
        t = tokens[row.doc_id]
        score = math.log10(single(t[0])) + sum(math.log10((k * single(w) + pairs[v, w]) / (k + words[v])) for v, w in zip(t, t[1:], strict=False))
        base = sum(math.log10((words[w] + 1) / (n + len(words) + 1)) for w in t)
        assert row[1:4] == (len(t), sum(words[w] > 0 for w in t), n)
        assert row.score == pytest.approx(score) and row.base_score == pytest.approx(base)


def test_mixing_meets_targets_and_repeats_itself(spark, docs, rows):
    sized = spark.createDataFrame([(k, f"s{k % 5}" if k % 5 else None, 1 + k % 9) for k in range(4000)] + [(-1, "zero", 0)], "doc_id long, source string, size long")
    plan = {r.source: r for r in mixing.mixing_plan(sized).collect()}
    total = sum(r.source_size for r in plan.values())
    assert sum(r.target for r in plan.values()) == pytest.approx(1.5 * total)
    order = [*sorted(s for s in plan if s), None]
    share = {s: plan[s].target / w for s, w in zip(order, [5, 2, 1, 5, 2, 1], strict=True)}
    free = [s for s in order if plan[s].target < 2 * plan[s].source_size - 1e-6]
    assert len({round(share[s], 6) for s in free}) == 1 and all(share[s] <= share[free[0]] + 1e-6 for s in order)
    first = sorted(map(str, mixing.mix(docs).collect()))
    assert first == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    assert max(collections.Counter(first).values()) <= 2


def test_packing(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encode = tokenizers.Tokenizer.from_file(path), packing.IdEncoder(packing.read_tokenizer())
    odd = ["a  b", "  x", "x  ", "a \n b", "foo\t bar", "a   \nb", "x <|endoftext|> z", "it's  'll", "  a   b"]
    for text in [*(r[1] or "" for r in rows), *odd, *odd]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    placed = packing.pack(packing.token_pieces(docs, packing.read_tokenizer(), 100), 100).toPandas()
    tokens = {r[0]: len(encode(r[1] or "")) // 4 + 1 for r in rows}
    assert placed.groupby("doc_id").length.sum().to_dict() == tokens
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 100
    assert placed.sequence_id.nunique() <= -(-sum(tokens.values()) // 100) + 1


def test_two_documents_replace_the_smallest():
    sequence, offset = packing.best_two_fit(np.array([7, 2, 5, 4, 4, 1, 9]), 10)
    assert len(set(sequence)) == 4 and sorted(offset[sequence == sequence[6]]) == [0, 9]


def test_token_counts(spark, docs, rows, sf001):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = token_counts.read_vocabulary()
    expected = {r[0]: len(model.encode(r[1] or "")) for r in rows}
    assert {r[0]: r[1] for r in token_counts.count_tokens(docs, vocabulary).collect()} == expected
    count = token_counts.PieceCounter(vocabulary)
    prose = [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").limit(100).collect()]
    for text in [*prose, "a  b", "   x     y ", " " * 37, "\n\t x\r\n", "ｆ e\u0301 日本", "▁a b"]:
        assert count(text) == len(model.encode(text))


def test_toxicity_on_held_out_texts(spark, sf001, empty):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.train(docs, labels.where(~toxicity.held_out()))
    scores = toxicity.score(docs, model).join(labels, "doc_id").where(toxicity.held_out()).toPandas()
    clean, toxic = scores[scores.toxic == 0].score, scores[scores.toxic == 1].score
    assert (clean < 0.5).mean() >= 0.95 and (toxic >= 0.5).mean() >= 0.6
    # insults with inserted letters, made up for the test
    told = spark.createDataFrame([(1, "such a stuupid id-iot and a moroon"), (2, "on the way to the river"), (3, None), (4, "")], "doc_id long, text string")
    found = {r[0]: r[1] for r in toxicity.score(told, model).collect()}
    assert found[1] >= 0.5 > found[2] and found[3] == found[4] < 0.5
    assert toxicity.score(empty, model).count() == 0 and toxicity.without_toxic(told, model).count() == 3
    untrained = toxicity.train(empty, labels.limit(0))
    assert {r.score < 0.5 for r in toxicity.score(told, untrained).collect()} == {True}


def test_insults_that_share_their_beginning_with_ordinary_words(spark):
    # all words are made up for the test; "zorbaxed" and the like are its insults
    draw = random.Random(2)
    plain = ["".join(draw.choices("aeilnrst", k=6)) for _ in range(200)]

    def told(word):
        return " ".join([*draw.choices(plain, k=12), word])

    texts = [(k, told(draw.choice(["zorbaxed", "zorbaxin", "zorbaxo"]) if k % 4 == 0 else draw.choice(["zorbil", "zorbiny", "zorbeta"])), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int").repartition(3)
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    found = {r[0]: r[1] >= 0.5 for r in toxicity.score(docs.where("doc_id >= 300"), model).collect()}
    assert found == {k: bool(toxic) for k, _, toxic in texts if k >= 300}
