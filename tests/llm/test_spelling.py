"""Spelling variants against brute-force versions, on words and texts made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import pytest

from streamkeep.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int, key string"


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :])


def _forms(words: list[str], least_letters: int, least_count: int, ratio: int) -> set[tuple]:
    counts = {w: n for w, n in collections.Counter(words).items() if len(w) >= least_letters and n >= least_count}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root] is not None:
            root = forms[root]
        rows.add((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return rows


@pytest.fixture(scope="module")
def words() -> list[str]:
    """Words of few letters, so that anagrams, chains of variants, ties and doubled letters abound."""
    draw = random.Random(11)
    stems = ["".join(draw.choices("abcé", k=draw.randint(6, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        for _ in range(12):
            at, letter = draw.randrange(len(stem)), draw.choice("abcéß")
            variant = draw.choice([stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1 :]])
            words += [variant] * draw.choice([1, 2, 2, 3, 30])
        words += [stem] * draw.choice([20, 300])
    words += ["abcéabcé"] * 2 + ["abcéabcéß"] * 20 + ["abcéabcéßß"] * 200  # a variant of a variant
    return [*words, *["z" * 5000] * 2, *["z" * 5001] * 40]


def test_forms_equal_brute_force(spark, words):
    rows = spark.createDataFrame([(w,) for w in [*words, None, ""]], "word string").repartition(3)
    found = [tuple(r) for r in spelling.spelling_forms(rows).collect()]
    expected = _forms(words, 7, 2, 10)
    assert len(found) == len(set(found)) and set(found) == expected
    assert any(r[1] and r[1] != r[2] for r in expected)


def test_letter_runs(spark):
    texts = ["Straßen ÀÉÎÕÜÿ× ABCDEFG-hijklmn_opqrstuv", None, "", "short words only", "x" * 300_000, "日本語abcdefg日本語", "Iabcdef İabcdefgh"]
    rows = [(None if k == 1 else k, text, "w", 1, "k") for k, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    expected = [(r[0], run.translate(lower)) for r in rows for run in re.findall("[A-Za-zÀ-ÿ]+", r[1] or "") if len(run) >= 7]
    assert collections.Counter(tuple(r) for r in spelling.letter_runs(docs).collect()) == collections.Counter(expected)


def test_no_words(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert spelling.spelling_forms(spelling.letter_runs(docs)).collect() == []
