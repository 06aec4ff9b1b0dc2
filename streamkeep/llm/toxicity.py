"""Toxicity of texts by a support vector machine on a subsequence string kernel.

The kernel compares words by the subsequences of four letters they share, each weighted down for
every letter it skips. An insult with inserted or exchanged letters still shares most of them.
Landmark words (Nyström) stand for the kernel's feature space, in which a linear machine is trained.
As both steps are linear in the shared subsequences, the machine folds into one weight per
subsequence, and scoring a word is a sum of weights. A text is as toxic as its two worst words.

Labels are known for whole texts. Words, and word beginnings of several lengths, that occur in toxic
texts far more often than chance allows tell which words of a toxic training text are its insults: an
ordinary word that shares a short beginning leaves the longer ones telling. The other words of clean
texts are the other class, and those that the machine confuses are added to it in further passes.
What only toxic texts hold and nothing tells apart belongs to neither.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.llm.text import as_texts, find_words, slices
from streamkeep.operators.reuse import reuse

#: Most labelled texts that the machine learns from, and most clean words and insults taken from them.
TRAINING_TEXTS, TRAINING_WORDS, TRAINING_INSULTS = 10_000, 20_000, 2_500
LANDMARKS = 192
DECAY, MOST_SPAN = 0.5, 6
TABLE_BITS = 20
#: Lengths of the word beginnings that are judged beside whole words; shorter words are not learned from.
STEM_LETTERS = range(4, 9)
PASSES = 3

_PATTERNS = [(a, b, c) for c in range(3, MOST_SPAN) for b in range(2, c) for a in range(1, b)]


def _letters() -> np.ndarray:
    """What a byte counts as: letters lower-cased, digits and signs as the letter they imitate, else 0."""
    out = np.arange(256, dtype=np.uint8)
    out[:128] = 0
    out[65:91] = out[97:123] = np.arange(97, 123)
    for sign, letter in zip(b"013457@$!", b"oieastasi", strict=True):
        out[sign] = letter
    return out


_LETTERS = _letters()


class Letters(NamedTuple):
    """Words written as 0, letters, 0, letters, ..., 0; word i begins at the 0 at starts[i]."""

    data: np.ndarray
    starts: np.ndarray


def _spell(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[Letters, np.ndarray]:
    """The letters of words, and which word each came from. Runs of one-letter words count as one word."""
    single = ends - starts == 1
    joins = np.concatenate([[False], single[1:] & single[:-1]]) if len(starts) else single
    letters = _LETTERS[data]
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    inside[starts] += 1
    inside[ends] -= 1
    kept = np.flatnonzero((np.cumsum(inside[:-1]) > 0) & (letters > 0))
    word = np.searchsorted(starts, kept, side="right") - 1
    group = np.cumsum(~joins) - 1
    first = np.flatnonzero(~joins)
    found, per = np.unique(group[word], return_counts=True)
    out = np.zeros(len(kept) + len(found) + 1, dtype=np.uint8)
    out[np.arange(len(kept)) + np.repeat(np.arange(len(found)), per) + 1] = letters[kept]
    return Letters(out, np.cumsum(per + 1) - per - 1), first[found]


def _word_of(words: Letters) -> np.ndarray:
    """The word at each place."""
    first = np.zeros(len(words.data), dtype=np.int64)
    first[words.starts] = 1
    return np.cumsum(first) - 1


def _subsequences(words: Letters) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to skip letters: where it fits into a word, each place's subsequence slot, the weight."""
    data = words.data.astype(np.uint32)
    room = np.repeat(np.append(words.starts[1:], len(data) - 1), np.diff(np.append(words.starts, len(data)))) - np.arange(len(data)) if len(words.starts) else np.zeros(0, int)
    for a, b, c in _PATTERNS:
        n = max(0, len(data) - c)
        code = data[:n] | data[a : n + a] << np.uint32(8) | data[b : n + b] << np.uint32(16) | data[c : n + c] << np.uint32(24)
        yield room[:n] >= c, (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS), DECAY ** (c - 3)


def _norms(words: Letters) -> np.ndarray:
    """Length of each word's feature vector, which follows from its number of letters."""
    places = np.diff(np.append(words.starts, len(words.data) - 1)) + 1
    return np.sqrt(sum(DECAY ** (2 * c - 6) * np.maximum(places - c, 0) for _, _, c in _PATTERNS) + 1e-12)


def _margins(words: Letters, table: np.ndarray) -> np.ndarray:
    """The machine's value of each word, without its offset."""
    total = np.zeros(len(words.data), dtype=np.float32)
    for fits, slot, weight in _subsequences(words):
        total[: len(slot)] += table[slot] * (fits * np.float32(weight))
    return np.add.reduceat(total, words.starts, dtype=np.float64) / _norms(words)


def _worst_two(texts, table: np.ndarray) -> np.ndarray:
    """The two highest word values of each text; texts with fewer words repeat -1."""
    words = find_words(texts)
    out = np.full((len(texts.offsets) - 1, 2), -1.0)
    spelled, source = _spell(texts.data, words.starts, words.ends)
    if len(source):
        values, text = _margins(spelled, table), words.text[source]
        order = np.lexsort((-values, text))
        first = np.flatnonzero(np.diff(text[order], prepend=-1))
        out[text[order[first]], 0] = values[order[first]]
        second = first + 1
        second = second[(second < np.append(first[1:], len(order)))]
        out[text[order[second]], 1] = values[order[second]]
    return out


def _joined(words: list[str]) -> Letters:
    texts = as_texts(pa.array(words, pa.string()))
    return _spell(texts.data, texts.offsets[:-1], texts.offsets[1:])[0]


def _features(words: Letters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(slot, word, weight) of every subsequence."""
    of, rows = _word_of(words), []
    for fits, slot, weight in _subsequences(words):
        at = np.flatnonzero(fits)
        rows.append((slot[at], of[at], np.full(len(at), weight)))
    return tuple(np.concatenate([r[k] for r in rows]) for k in range(3))


def _kernel(words: Letters, landmarks: Letters) -> np.ndarray:
    """Normalized kernel values between words and landmarks."""
    slots, of, weight = _features(landmarks)
    used, place = np.unique(slots, return_inverse=True)
    features = np.zeros((len(used), len(landmarks.starts)))
    np.add.at(features, (place, of), weight)
    slots, of, weight = _features(words)
    found = np.minimum(np.searchsorted(used, slots), len(used) - 1)
    hit = np.flatnonzero(used[found] == slots)
    hit = hit[np.argsort(of[hit], kind="stable")]
    out = np.zeros((len(words.starts), len(landmarks.starts)))
    for at in range(0, len(hit), 1 << 16):
        part = hit[at : at + (1 << 16)]
        first = np.flatnonzero(np.diff(of[part], prepend=-1))
        out[of[part[first]]] += np.add.reduceat(features[found[part]] * weight[part, None], first, axis=0)
    return out / _norms(words)[:, None] / _norms(landmarks)


def _linear_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights and offset that minimize the squared hinge loss, by Newton steps; both classes weigh alike."""
    x = np.hstack([x, np.ones((len(x), 1))])
    balance = weight * np.where(y > 0, 0.5 / weight[y > 0].sum(), 0.5 / weight[y < 0].sum()) * len(y) * cost
    w = np.zeros(x.shape[1])
    for _ in range(30):
        wrong = y * (x @ w) < 1
        a, s = x[wrong], balance[wrong]
        new = np.linalg.solve(a.T @ (a * s[:, None]) + np.eye(len(w)), a.T @ (s * y[wrong]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


class ToxicityModel(NamedTuple):
    """A weight per subsequence slot, and the logistic fit from a text's two worst words to its label."""

    table: np.ndarray
    fit: np.ndarray


def _train_words(toxic: list[str], counts: list[int], clean: list[str]) -> np.ndarray:
    """Weights of the machine that tells two classes of words apart; the toxic ones weigh by their counts, most frequent first."""
    if not toxic or not clean:
        return np.zeros(1 << TABLE_BITS)
    bad, good = _joined(toxic), _joined(clean)
    table, hard = np.zeros(1 << TABLE_BITS), np.arange(0, len(good.starts), max(1, len(good.starts) // 4000))
    for _ in range(PASSES):
        chosen = [clean[i] for i in hard]
        half = LANDMARKS // 2
        landmarks = _joined([*toxic[:half], *chosen[-half:]])
        values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks))
        keep = values > 1e-6 * values.max()
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        x = np.vstack([_kernel(bad, landmarks), _kernel(_joined(chosen), landmarks)]) @ whiten
        weight = np.append(np.sqrt(counts), np.ones(len(chosen)))
        w = _linear_machine(x, np.repeat([1.0, -1.0], [len(toxic), len(chosen)]), weight)
        beta = whiten @ w[:-1] / _norms(landmarks)
        table = np.zeros(1 << TABLE_BITS)
        slots, of, weight = _features(landmarks)
        np.add.at(table, slots, weight * beta[of])
        worst = np.argsort(_margins(good, table), kind="stable")[-2000:]
        hard = np.concatenate([np.setdiff1d(hard, worst), worst])
    return table


def _scores(docs: DataFrame, table: np.ndarray, key: str, text: str) -> DataFrame:
    """(key, first, second): the values of each text's two worst words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            found = np.concatenate([*(_worst_two(as_texts(column[a:b]), table) for a, b in slices(column)), np.zeros((0, 2))])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, np.ascontiguousarray(found.T))], names=[key, "first", "second"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, first double, second double")


def _stems(word: Column) -> Column:
    """A word's beginnings, and the whole word with a space after it, which no beginning holds."""
    return F.array(F.concat(word, F.lit(" ")), *(F.substring(word, 1, k) for k in STEM_LETTERS))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """A model from the texts whose key has a label 0 or 1, at most ``TRAINING_TEXTS`` of them.

    Which ones is decided by a hash of the key. Without texts of both classes every text scores
    the share of toxic ones, or 0 if no text has a label.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("toxic_label"))
    chosen = known.orderBy(F.xxhash64(key), key).limit(TRAINING_TEXTS)
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(chosen.withColumnRenamed(key, "k")), "k").cache()
    n, bad = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic_label"), F.lit(0))).first()
    prior = (bad + 0.5) / (n + 1)
    plain = F.split(F.regexp_replace(F.lower("t"), r"[^\p{L}0-9@$!\s]", ""), r"\s+")
    long = F.filter(F.array_distinct(plain), lambda w: F.length(w) >= STEM_LETTERS[0])
    held = reuse(texts.select("toxic_label", long.alias("words")))
    stem = F.array_distinct(F.flatten(F.transform("words", _stems)))
    stems = held.select("toxic_label", F.explode(stem).alias("stem")).groupBy("stem").agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic_label").alias("bad"))
    # log-odds of so many toxic texts by chance, against one chance find among all stems
    expected = F.col("texts") * F.lit(float(prior))
    surprise = F.col("bad") * F.log((F.col("bad") + 1e-9) / expected) - (F.col("bad") - expected)
    telling = stems.where((surprise > 14) & (F.col("bad") > 0.9 * F.col("texts"))).orderBy(F.desc("bad"), "stem").limit(TRAINING_WORDS).select("stem")
    words = held.select("toxic_label", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic_label").alias("bad"))
    insults = words.where("bad > 0").select("word", F.explode(_stems(F.col("word"))).alias("stem")).join(F.broadcast(telling), "stem", "left_semi").select("word").distinct()
    by_class = reuse(words.join(insults.withColumn("telling", F.lit(True)), "word", "left"))
    toxic = by_class.where("telling").orderBy(F.desc("n"), F.xxhash64("word")).limit(TRAINING_INSULTS).select("word", "n").collect()
    clean = [r[0] for r in by_class.where("telling is null and n > bad").orderBy(F.xxhash64("word")).limit(TRAINING_WORDS).select("word").collect()]
    table = _train_words([r[0] for r in toxic], [r[1] for r in toxic], clean)
    rows = _scores(texts.select(F.col("k").alias(key), F.col("t").alias(text)), table, key, text).join(F.broadcast(chosen), key).select("first", "second", "toxic_label").toPandas()
    texts.unpersist()
    fit = np.zeros(3)
    if 0 < bad < n:
        x, y = np.column_stack([np.ones(len(rows)), rows["first"], rows["second"]]), rows["toxic_label"].to_numpy()
        for _ in range(50):  # logistic regression by Newton steps
            p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            fit = fit + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(3), x.T @ (y - p) - 0.01 * fit)
    else:
        fit[0] = 30.0 if n and bad == n else -30.0
    return ToxicityModel(table.astype(np.float32), fit)


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every row, 0 to 1; a text without words, null or empty, has the lowest evidence."""
    a, b, c = map(float, model.fit)
    found = _scores(docs, model.table, key, text)
    return found.select(key, (1 / (1 + F.exp(-(a + b * F.col("first") + c * F.col("second"))))).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``; they are not shuffled."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            worst = np.concatenate([*(_worst_two(as_texts(column[a:b]), model.table) for a, b in slices(column)), np.zeros((0, 2))])
            evidence = model.fit[0] + worst @ model.fit[1:]
            yield batch.filter(pa.array(1 / (1 + np.exp(-evidence)) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is kept from training: one in ``folds``, by the checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the held-out fifth."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = train(docs, labels.where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
