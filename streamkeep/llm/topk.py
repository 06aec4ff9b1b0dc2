"""Exact search for the highest inner products between query and candidate vectors.

Search is exhaustive and goes term at a time, a term being a vector component. For every component
its postings, the candidates with a value other than 0, are weighted by the queries' values and
added to dense score arrays. Each block of candidates keeps its best per query, and the blocks' lists
are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkeep.llm.vectors import matrix, usable

#: Rows of a task. A candidate is sent once for each block of queries, so those are large; they are scored in parts
#: whose scores stay in a core's cache while one component after the other is added.
QUERY_BLOCK, CANDIDATE_BLOCK, PART = 8192, 4096, 32
_SCALE = 256
#: Picking out single scores costs about as much as adding this many in a row, so zeros are passed over only where few others are left.
_SPARSE = 32


def _by_component(queries: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with a row per component, in 32-bit integers where every possible score fits, else in 64."""
    highest = queries.shape[1] * np.abs(queries).max() * np.abs(candidates).max()
    kind = np.int32 if highest < 1 << 30 else np.int64
    return np.ascontiguousarray(queries.T, dtype=kind), np.ascontiguousarray(candidates.T, dtype=kind)


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, one component's postings after the other; a row of each matrix is a component."""
    scores = np.zeros((queries.shape[1], candidates.shape[1]), dtype=candidates.dtype)
    for weights, terms in zip(queries, candidates, strict=True):
        asking, postings = np.flatnonzero(weights), np.flatnonzero(terms)
        if len(asking) * len(postings) * _SPARSE < scores.size:
            scores[np.ix_(asking, postings)] += weights[asking, None] * terms[postings]
        else:
            scores += weights[:, None] * terms
    return scores


def _best(scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query row, candidate column) of each query's k highest scores; ids ascend, smaller ones win ties."""
    others = query_ids[:, None] != ids
    k = min(k, len(ids))
    # the k-th highest score, by partition; all above it and the first of those equal to it
    ranked = np.where(others, scores, np.iinfo(scores.dtype).min // 2)
    least = -np.partition(-ranked, k - 1, axis=1)[:, k - 1 : k]
    above, equal = ranked > least, ranked == least
    equal &= np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)
    return np.nonzero((above | equal) & others)


def top_products(vectors: DataFrame, is_query: F.Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): each query's k highest scores over all other rows.

    Components x count as floor(256 x). Score is the exact integer inner product while it fits in 63
    bits; ties go to the smaller key. Vectors that are null or empty or hold null or non-finite
    components, and rows with a null key, take no part; queries and candidates have equal lengths.
    Rows that repeat a query's key are not candidates for it. Queries and candidates meet in
    blocks, so no task holds more than a block of either.
    """
    rows = vectors.where(usable(vector) & F.col(key).isNotNull())
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * _SCALE))
    rows = rows.select(F.col(key).cast("long").alias("id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    row_blocks, query_blocks = (max(1, -(-count // size)) for count, size in ((n, CANDIDATE_BLOCK), (asked, QUERY_BLOCK)))

    def block(blocks: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def each(blocks: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    # every block of queries goes to every block of candidates
    candidates = rows.select("id", "v", block(row_blocks).alias("r"), each(query_blocks).alias("c"))
    queries = rows.where("q").select("id", "v", each(row_blocks).alias("r"), block(query_blocks).alias("c"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by("id")
        ids, query_ids = left["id"].to_numpy(), right["id"].to_numpy()
        found: list[list[np.ndarray]] = [[], [], []]
        if len(ids) and len(query_ids):
            asked, values = _by_component(matrix(right["v"]), matrix(left["v"]))
            for at in range(0, len(query_ids), PART):
                part = slice(at, at + PART)
                scores = _scores(asked[:, part], values)
                row, column = _best(scores, query_ids[part], ids, k)
                for out, more in zip(found, (query_ids[part][row], ids[column], scores[row, column]), strict=True):
                    out.append(more)
        arrays = [np.concatenate([*f, np.zeros(0, np.int64)]).astype(np.int64) for f in found]
        return pa.table(dict(zip(("query_id", "id", "score"), arrays, strict=True)))

    lists = candidates.groupBy("r", "c").cogroup(queries.groupBy("r", "c")).applyInArrow(compare, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-scoring other vectors for every fiftieth vector id."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_products(vectors, F.col("vec_id") % 50 == 0, k=5)
