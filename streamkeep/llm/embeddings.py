"""Near-duplicate vectors: spherical k-means cells, blocked cosines within cells, one kept row per group.

Vectors are compared within a label. Tasks get blocks of a label's vectors, as large as memory allows, so
that a vector is sent to few of them: once if its label fits into one block, else once for each block.

Inside a task, cells save comparisons. Centroids are learned on a bounded sample, and every vector is
assigned to its nearest one. A linked pair is at most sqrt(2 - 2 cosine) apart. If a border runs between
the two, one of them is no farther from it than half of that, so a vector also visits every cell whose
border is that near: no linked pair is missed. A pair that meets in both cells counts in one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.llm.components import connected_components
from streamkeep.llm.vectors import matrix, usable
from streamkeep.operators.reuse import broadcast_if_small, reuse

COSINE = 0.93
#: Rows k-means learns from, rows aimed at per cell, and most cells.
SAMPLE_ROWS, CELL_ROWS, MOST_CELLS = 20_000, 4096, 1024
ROUNDS = 8
#: Size of a block's vectors. A task holds two blocks, and a few times that while it works.
BLOCK_BYTES = 64 << 20
#: Vectors whose cosines are computed at once, on either side.
TILE = (512, 4096)


def spherical_kmeans(sample: np.ndarray, k: int, rounds: int = ROUNDS) -> np.ndarray:
    """k unit centroids of unit rows, from evenly spaced first ones."""
    centroids = sample[np.linspace(0, len(sample) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        cells = np.argmax(sample @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, cells, sample)
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def _unit(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaled by their largest component first, so that squares stay finite."""
    values = values / np.abs(values).max(axis=1, keepdims=True, initial=0.0)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _visits(unit: np.ndarray, centroids: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell that each vector belongs to, and marks of all cells that it visits, its own included."""
    # half of the largest distance of a linked pair, and a little more for rounding
    margin = np.sqrt(max(0.0, 2 - 2 * cosine)) / 2 + 1e-6
    apart = np.linalg.norm(centroids[:, None] - centroids, axis=2)
    near = unit @ centroids.T
    own = np.argmax(near, axis=1)
    # the difference of two inner products is the distance from the border times that of the centroids
    visits = near.max(axis=1, keepdims=True) - near <= margin * apart[own] + 1e-12
    visits[np.arange(len(own)), own] = True
    return own, visits


class _Groups:
    """Groups of vectors joined so far, and one link for every join: fewer links than vectors."""

    def __init__(self, n: int):
        self.of, self.links = np.arange(n), [np.zeros((0, 2), np.int64)]

    def _roots(self, rows: np.ndarray) -> np.ndarray:
        found = self.of[rows]
        while (self.of[found] != found).any():
            found = self.of[found]
        self.of[rows] = found
        return found

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self._roots(i), self._roots(j)
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            # each group joins the smallest one that it is linked with, if that is smaller
            high, low = np.maximum(a, b), np.minimum(a, b)
            order = np.lexsort((low, high))
            first = order[np.append(True, np.diff(high[order]) != 0)]
            self.links.append(np.stack([i[first], j[first]], axis=1))
            self.of[high[first]] = low[first]


def _close(rows: pa.Table, centroids: np.ndarray, cosine: float) -> pa.Table:
    """How many close partners each vector has found here, and links to join them.

    The rows are one block of a label, or two blocks that are compared with each other only.
    """
    ids, block = rows["id"].to_numpy(), rows["block"].to_numpy()
    vectors = rows["v"].combine_chunks()
    own, visits, single = np.zeros(len(ids), np.int32), np.zeros((len(ids), len(centroids)), bool), []
    for at in range(0, len(ids), TILE[1]):
        unit = _unit(matrix(vectors[at : at + TILE[1]]))
        own[at : at + TILE[1]], visits[at : at + TILE[1]] = _visits(unit, centroids, cosine)
        single.append(unit.astype(np.float32))
    single = np.concatenate(single)
    # single precision decides all but the cosines this near to the limit
    doubt = (single.shape[1] + 8) * float(np.finfo(np.float32).eps)
    counts, groups = np.zeros(len(ids), np.int64), _Groups(len(ids))
    one, other = rows["r"][0].as_py(), rows["c"][0].as_py()
    for cell in np.unique(own):
        for mine, theirs in {(one, other), (other, one)}:
            residents, members = np.flatnonzero((own == cell) & (block == mine)), np.flatnonzero(visits[:, cell] & (block == theirs))
            for a in range(0, len(residents), TILE[0]):
                left = residents[a : a + TILE[0]]
                for b in range(0, len(members), TILE[1]):
                    right = members[b : b + TILE[1]]
                    near = single[left] @ single[right].T
                    i, j = np.divmod(np.flatnonzero(near >= cosine - doubt), len(right))
                    if not len(i):
                        continue
                    good = ids[left[i]] != ids[right[j]]
                    unsure = np.flatnonzero(near[i, j] < cosine + doubt)
                    for at in range(0, len(unsure), TILE[1]):
                        k = unsure[at : at + TILE[1]]
                        x, y = (_unit(matrix(vectors.take(pa.array(side)))) for side in (left[i[k]], right[j[k]]))
                        good[k] &= (x * y).sum(axis=1) >= cosine
                    i, j = i[good], j[good]
                    counts[left] += np.bincount(i, minlength=len(left))
                    # the other one finds this pair in its own cell, if both meet there too
                    counts[right] += np.bincount(j[~visits[left[i], own[right[j]]]], minlength=len(right))
                    groups.join(left[i], right[j])
    links, found = ids[np.concatenate(groups.links)], counts > 0
    return pa.table({
        "a": np.concatenate([ids[found], links[:, 0]]),
        "b": pa.array(np.concatenate([np.zeros(found.sum(), np.int64), links[:, 1]]), mask=np.arange(found.sum() + len(links)) < found.sum()),
        "n": np.concatenate([counts[found], np.zeros(len(links), np.int64)]),
    })


def near_duplicates(vectors: DataFrame, cosine: float = COSINE, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) of every vector.

    Vectors are linked if their labels are equal and not null and their cosine, in double precision,
    is at least ``cosine``. component_id is the smallest key reachable by links and kept marks that
    row. Vectors that are null, zero or hold null or non-finite components link with nothing, and so
    do rows with a null label; each is a group of its own. Rows with a null key have no
    group; vectors have equal lengths. Rows of one label meet in blocks, so no task holds a large label.
    """
    kind = "array<float>" if vectors.select(vector).schema[0].dataType.simpleString() == "array<float>" else "array<double>"
    everyone = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast(kind).alias("v"))
    rows = everyone.where(usable("v") & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull())
    sizes = reuse(rows.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")))
    n, total, width = (x or 1 for x in sizes.agg(F.max("n"), F.sum("n"), F.max("width")).first())
    block_rows = max(1, BLOCK_BYTES // (width * (4 if kind == "array<float>" else 8)))
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(total)) < SAMPLE_ROWS)
    sample = drawn.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("v").toArrow()
    k = min(MOST_CELLS, max(1, min(n, 2 * block_rows) // CELL_ROWS), len(sample))
    centroids = spherical_kmeans(_unit(matrix(sample["v"])), k) if k else np.ones((1, width))

    blocks = broadcast_if_small(sizes.select("label", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = rows.join(blocks, "label").select("id", "v", "label", block.alias("block"), every.alias("with"))
    pair = [F.least("block", "with").alias("r"), F.greatest("block", "with").alias("c")]

    def compare(block: pa.Table) -> pa.Table:
        return _close(block, centroids, cosine)

    found = reuse(dealt.select("id", "v", "label", "block", *pair).groupBy("label", "r", "c").applyInArrow(compare, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.where("b is not null"), "a", "b").withColumnRenamed("node", "id")
    out = everyone.select("id").join(counts, "id", "left").join(groups, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its group."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
