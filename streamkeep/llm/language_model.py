"""Log-probabilities of texts under a smoothed word-pair model, run as a weighted backoff automaton.

The automaton's states are the contexts: the root, and each word that training texts continue. A state
has an arc for every word that followed it there, and a failure arc to the root whose weight is the
probability left for other words. Reading a text from left to right carries the state and adds up the
weights of the arcs taken.

Pair counts grow with the corpus, so no task holds them all. Documents are dealt to blocks. A block
asks once for every word and pair it contains, the askers' own training counts are summed by key,
and each block builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.llm.text import as_texts, block_of, blocks_for, find_words, gram_hashes, slices, word_hashes

BLOCK_BYTES = 8 << 20
#: Weight of the word's own frequency against a context's counts.
SMOOTHING = 4.0
_END = np.uint64(1)


def _tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by the end token, and where each text begins.

    Hashes of words are odd, so that they never equal those of pairs.
    """
    hashes, bounds, total = [], [np.zeros(1, np.int64)], 0
    for a, b in slices(column):
        texts = as_texts(column.slice(a, b - a), lower=True)
        words = find_words(texts)
        sizes = np.diff(words.bounds)
        out = np.full(len(words.starts) + len(sizes), _END)
        out[np.arange(len(words.starts)) + words.text] = word_hashes(texts, words) | np.uint64(1)
        hashes.append(out)
        bounds.append(total + np.cumsum(sizes + 1))
        total += len(out)
    return np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.concatenate(bounds)


def _pairs(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of every pair's second token, and the pairs' hashes; no pair spans two texts."""
    second = np.ones(len(tokens), dtype=bool)
    second[bounds[:-1]] = False
    at = np.flatnonzero(second)
    return at, gram_hashes(tokens, 2)[at - 1] & ~np.uint64(1)


def _cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where sorted keys pass from one bucket of equal hash ranges to the next."""
    return np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(buckets)] , dtype=np.uint64)).tolist() + [len(keys)]


def _squeeze(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _expand(data: bytes, count: int, kind: type = np.uint32) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, decompressed_size=np.dtype(kind).itemsize * count, codec="zstd", asbytes=True), dtype=kind)


def _by_bucket(keys: np.ndarray, counts: np.ndarray, buckets: int) -> dict[str, pa.Array]:
    """Sorted keys and their counts, a row for each bucket that has any."""
    cuts = _cuts(keys, buckets)
    parts = [(b, x, y) for b, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)) if x < y]
    return {
        "bucket": pa.array([b for b, _, _ in parts], pa.int32()), "keys": pa.array([keys[x:y].tobytes() for _, x, y in parts], pa.binary()),
        "counts": pa.array([_squeeze(counts[x:y].astype(np.uint32)) for _, x, y in parts], pa.binary()),
    }


def _summed(bucket: pa.Table) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The number of keys in each row of a bucket, the place of each key's sum, and the sums."""
    keys = [np.frombuffer(k.as_py(), dtype=np.uint64) for k in bucket["keys"]]
    counts = [_expand(c.as_py(), len(k)) for c, k in zip(bucket["counts"], keys, strict=True)]
    place = np.unique(np.concatenate(keys), return_inverse=True)[1]
    return [len(k) for k in keys], place, np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)


def _answer(bucket: pa.Table) -> pa.Table:
    """The corpus counts of a bucket's keys, for each block that asked for some of them."""
    sizes, place, sums = _summed(bucket)
    back = [_squeeze(sums[p].astype(np.uint64)) for p in np.split(place, np.cumsum(sizes)[:-1])]
    return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "counts": pa.array(back, pa.binary())})


def _word_totals(texts: DataFrame, buckets: int) -> tuple[int, int, int]:
    """How many tokens the texts have, how many distinct ones, and how many that occur once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(_by_bucket(*np.unique(_tokens(batch.column(0))[0], return_counts=True), buckets))

    def total(bucket: pa.Table) -> pa.Table:
        sums = _summed(bucket)[2]
        return pa.table({"tokens": [int(sums.sum())], "types": [len(sums)], "once": [int((sums == 1).sum())]})

    found = texts.mapInArrow(count, "bucket int, keys binary, counts binary").groupBy("bucket").applyInArrow(total, "tokens long, types long, once long")
    return tuple(x or 0 for x in found.agg(F.sum("tokens"), F.sum("types"), F.sum("once")).first())


def _counts(dealt: DataFrame, buckets: int) -> DataFrame:
    """(block, bucket, counts): corpus counts of each block's sorted keys."""

    def ask(block: pa.Table) -> pa.Table:
        tokens, bounds = _tokens(block["text"])
        at, pairs = _pairs(tokens, bounds)
        trains = np.repeat(block["train"].to_numpy(), np.diff(bounds))
        keys, place = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
        asked = _by_bucket(keys, np.bincount(place, weights=np.concatenate([trains, trains[at]]), minlength=len(keys)), buckets)
        return pa.table({"block": pa.array([block["block"][0].as_py()] * len(asked["bucket"]), pa.int32()), **asked})

    asked = dealt.groupBy("block").applyInArrow(ask, "block int, bucket int, keys binary, counts binary")
    return asked.groupBy("bucket").applyInArrow(_answer, "block int, bucket int, counts binary")


class BackoffAutomaton:
    """States, arcs and failure arcs with log10 weights; state 0 is the root, state w + 1 follows word w."""

    def __init__(self, unigram: np.ndarray, context: np.ndarray, pairs: np.ndarray, counts: np.ndarray):
        """Word probabilities, how often each word is continued, and (context, word) pairs with counts."""
        of, word = pairs
        seen = (SMOOTHING * unigram[word] + counts) / (SMOOTHING + context[of])
        self.root = np.log10(unigram).tolist()
        self.failure = [0.0, *np.log10(SMOOTHING / (SMOOTHING + context)).tolist()]
        self.arcs = dict(zip((((of + 1) << 32) | word).tolist(), np.log10(seen).tolist(), strict=True))

    def score(self, words: list[int]) -> float:
        """log10 probability of a word sequence."""
        total, state, arcs, root, failure = 0.0, 0, self.arcs, self.root, self.failure
        for word in words:
            weight = arcs.get(state << 32 | word)
            total += failure[state] + root[word] if weight is None else weight
            state = word + 1
        return total


def log_probabilities(docs: DataFrame, trains: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of each text.

    Learns from the rows where ``trains`` is true. Words are lower-cased (A-Z), and each text ends with
    an end token, the only token of a null or empty text. Words that training texts lack share the
    probability of words seen once. n_known counts tokens that training texts have, base_score is the
    log10 probability under add-one word frequencies. Without training texts both scores are 0.
    Repeated rows and null keys are kept.
    """
    blocks = blocks_for(docs, BLOCK_BYTES, text)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(trains, F.lit(False)).cast("double").alias("train"))
    dealt = rows.withColumn("block", block_of("id", blocks))
    n, types, once = _word_totals(rows.where("train = 1").select("text"), blocks)
    unknown = (once + 1) / (n + 2) if n else 1.0

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, bounds = _tokens(block["text"])
        at, pairs = _pairs(tokens, bounds)
        keys, place = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
        cuts = _cuts(keys, blocks)
        totals = np.zeros(len(keys))
        for bucket, found in zip(answers["bucket"].to_pylist(), answers["counts"].to_pylist(), strict=True):
            totals[cuts[bucket] : cuts[bucket + 1]] = _expand(found, cuts[bucket + 1] - cuts[bucket], np.uint64)
        is_word = (keys & np.uint64(1)) == 1
        number = np.cumsum(is_word) - 1
        words, known = number[place[: len(tokens)]], totals[is_word]
        unigram = np.where(known > 0, known / max(n, 1) * (1 - unknown), unknown)
        arc, first = np.unique(place[len(tokens) :], return_index=True)
        arc, first = arc[totals[arc] > 0], first[totals[arc] > 0]
        automaton = BackoffAutomaton(unigram, known, (words[at[first] - 1], words[at[first]]), totals[arc])
        sequence, ends = words.tolist(), bounds.tolist()
        base = np.log10((known + 1) / (n + types + 1))
        return pa.table({
            key: block["id"], "n_tokens": np.diff(bounds), "n_known": np.add.reduceat((known > 0)[words].astype(np.int64), bounds[:-1]),
            "train_tokens": pa.array([n] * len(block), pa.int64()), "base_score": np.add.reduceat(base[words], bounds[:-1]),
            "score": pa.array([automaton.score(sequence[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.float64()),
        })

    kind = docs.schema[key].dataType.simpleString()
    # asking and scoring are one plan, so that the texts are dealt once for both
    answers = _counts(dealt, blocks).withColumnRenamed("block", "of")
    return dealt.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(
        run, f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def held_out(key: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """Whether a row is kept from training: one fold of its key's checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability, by a model that has not seen the held-out seventh."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = log_probabilities(docs, ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
