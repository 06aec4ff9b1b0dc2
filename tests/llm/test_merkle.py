"""The Merkle manifest against a plain recursive one, on small tables made up for the tests."""

from __future__ import annotations

import itertools
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamkeep.llm import merkle


def _h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some nodes, and for each node the siblings before and after it, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at, strict=True):
            run = k - k % 16
            path.append(("".join(nodes[run:k]), "".join(nodes[k + 1 : run + 16])))
        at = [k // 16 for k in at]
        nodes = [_h(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def _expected(rows: list[tuple]) -> list[tuple]:
    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, _h(*map(part, r[:3]))))
    groups = [list(g) for _, g in itertools.groupby(order, key=lambda r: r[1])]
    trees = [_climb([_h(*map(part, r[:3])) for r in g]) for g in groups]
    root, upper = _climb([t[0] for t in trees])
    found = []
    for group, (subroot, paths), above in zip(groups, trees, upper, strict=True):
        for r, path in zip(group, paths, strict=True):
            folded = _h(part(r[0]), part(r[1]), part(r[3]))
            for before, after in path + above:
                folded = _h(before, folded, after)
            proof = _h(*(a + b for a, b in path + above))
            found.append((r[0], _h(*map(part, r[:3])), subroot, root, proof, folded, folded == root))
    return found


def _found(spark, rows: list[tuple]) -> list[tuple]:
    """Columns tree, total and key clash with names that the operator uses itself."""
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, source string, text string, now string, tree int, total int, key int").repartition(3)
    names = [F.col("doc_id"), F.col("source")]
    digests = docs.withColumns({"leaf": merkle.row_digest(*names, F.col("text")), "received": merkle.row_digest(*names, F.col("now"))})
    placed = merkle.place_leaves(digests, "source", "doc_id", "leaf")
    return [tuple(r) for r in merkle.prove(placed, merkle.build_manifest(placed, "leaf"), "doc_id", "received").collect()]


@pytest.mark.parametrize("levels", [2, 3, 4])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    draw = random.Random(levels)
    sizes = {None: 3, "": 1, "a": 700, "b": 16, "é": 17, "日": 257, "z": 2}
    sizes |= {f"s{k}": 1 for k in range(20)}
    rows = []
    for source, n in sizes.items():
        for k in range(n):
            text = draw.choice([None, "", "Some Text", "lower", "é" * 50, "X" * 20_000 if k == 1 else "Y"])
            rows.append((draw.randrange(10**6) * 1000 + len(rows), source, text, text and text.lower()))
    rows += [(None, "a", "no key", "no key"), (None, "a", None, None), (5, "b", "same", "same"), (5, "b", "same", "same")]
    found = _found(spark, rows)
    assert sorted(found, key=str) == sorted(_expected(rows), key=str)
    assert {r[-1] for r in found} == {True, False}


def test_one_row_and_no_rows(spark):
    one = [(4, None, "Text", "Text")]
    assert _found(spark, one) == _expected(one)
    assert _found(spark, []) == []


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_every_node_has_its_own_address(levels):
    places = np.concatenate([merkle.addresses(depth, np.arange(16**depth), levels) for depth in range(levels)])
    assert sorted(places.tolist()) == list(range(merkle.nodes_in(levels)))
