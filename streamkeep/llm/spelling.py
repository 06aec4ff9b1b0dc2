"""Spelling variants: each word with the much more frequent word that it differs from by one letter.

A word is treated as the set of its letters with their number of occurrence, a binary vector. One edit
changes at most two of its components. The components are dealt to a few partitions, so two words that
are one edit apart agree outside some pair of partitions. A word's signatures enumerate those pairs: each
is a hash of all components outside one pair. Words with an equal signature are candidates.

Letters say nothing about their order, and words made of the same syllables share them. An edit also leaves
the first or the last half of the shorter word as it was, so a signature carries one of the halves too.
Candidates meet in a join on the signature and are then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeep.llm.text import mix, prefix_hashes, span_hashes
from streamkeep.operators.reuse import reuse

LETTERS = r"[A-Za-zÀ-ÿ]"
PARTITIONS = 4


def _lower(word: Column) -> Column:
    """``word`` with A-Z in lower case and every other letter as it is."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))


def letter_runs(docs: DataFrame, least: int = 7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, word) for every maximal run of at least ``least`` letters of every text, in lower case.

    Null and empty texts have none. Rows with a null key and repeated rows give their runs like others.
    """
    runs = docs.select(F.col(key).alias("key"), F.explode(F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))).alias("run"))
    return runs.select(F.col("key").alias(key), _lower(F.col("run")).alias("word"))


def _signatures(words: pa.Array) -> Iterator[tuple[bool, np.ndarray]]:
    """A hash for each word, for each kind of signature, and whether it is for meeting words a letter shorter."""
    texts = words.to_pylist()
    sizes = np.array([len(w) for w in texts])
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    ends = np.cumsum(sizes)
    starts, owner = ends - sizes, np.repeat(np.arange(len(texts)), sizes)
    order = np.lexsort((letters, owner))
    letter, of = letters[order], owner[order]
    place = np.arange(len(letter))
    first = np.ones(len(letter), dtype=bool)
    first[1:] = (letter[1:] != letter[:-1]) | (of[1:] != of[:-1])
    nth = place - np.maximum.accumulate(np.where(first, place, 0))
    component = mix(letter << np.uint64(32) | nth.astype(np.uint64))
    part = (component % np.uint64(PARTITIONS)).astype(np.int64)
    within = np.zeros((len(texts), PARTITIONS), dtype=np.uint64)
    np.add.at(within, (of, part), mix(component))
    halves = prefix_hashes(mix(letters + np.uint64(1)))
    for longer in (False, True):
        shorter = sizes - longer
        half = shorter // 2
        for side, (a, b) in enumerate(((starts, starts + half), (ends - half, ends))):
            kept = span_hashes(halves, a, b) + mix((2 * shorter + side).astype(np.uint64))
            for pair in combinations(range(PARTITIONS), 2):
                outside = np.delete(within, pair, axis=1).sum(axis=1, dtype=np.uint64)
                number = np.uint64(pair[0] * PARTITIONS + pair[1])
                yield longer, mix(mix(outside + number) ^ kept)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words of ``words`` (word, n) that are one edit apart, both ways.

    An edit inserts, deletes or replaces one letter. Words are distinct and have at least two letters.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for longer, signature in _signatures(batch.column("word")):
                yield pa.RecordBatch.from_pydict({
                    "signature": signature.view(np.int64), "longer": pa.array(np.full(len(batch), longer)),
                    "word": batch.column("word"), "n": batch.column("n"),
                })

    signed = words.select("word", "n").mapInArrow(sign, "signature long, longer boolean, word string, n long")
    one = signed.where("not longer").select("signature", F.col("word").alias("a"), F.col("n").alias("a_n"))
    other = signed.select("signature", "longer", F.col("word").alias("b"), F.col("n").alias("b_n"))
    met = one.join(other, "signature").where((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    pairs = met.select("a", "a_n", "b", "b_n").distinct()
    ways = [F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*ways)))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends; frequencies rise on the way, so it does end."""
    roots = reuse(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = reuse(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_forms(occurrences: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every distinct ``word`` with enough letters and occurrences.

    ``n`` counts its rows and ``n_near`` the words one edit away. ``form`` is the most frequent of those, the
    first in code-point order among equals, if it is at least ``ratio`` times as frequent; ``root`` is where
    following forms ends. Null words are left out; without words there are no rows.
    """
    long = occurrences.where(F.length("word") >= max(2, least_letters))
    words = reuse(long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    form_n = -F.col("best.rank")
    is_form = form_n >= F.lit(ratio) * F.col("n")
    found = reuse(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, form_n).alias("form_n")
    ))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
