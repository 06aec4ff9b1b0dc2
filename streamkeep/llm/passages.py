"""Removal of word passages that an earlier document has, by compressed full-text indexes over shards.

As comparing every document with every shard would cost the corpus's square, documents first agree on
anchors: in each window of words the shorter word sequence with the smallest hash. A window that occurs in
two documents has the same anchor in both. Where an anchor's whole surroundings occur in an earlier
document, its windows are repeats. Only the borders of repeated passages are left. Each shard indexes
its borders and streams its documents' border windows through backward search; the matches above the
threshold, with the earliest document of each, are merged across shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.llm.fm_index import FMIndex
from streamkeep.llm.repeats import Anchors, _packed, _ranges, _unpacked
from streamkeep.llm.text import Texts, as_texts, block_of, blocks_for, find_words, prefix_hashes, slices, span_hashes, word_hashes
from streamkeep.operators.reuse import reuse

WINDOW = 13
ANCHOR_WORDS = 5
BLOCK_BYTES = 8 << 20


def _words(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Texts as sequences of word hashes."""
    found, bounds, total = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for a, b in slices(column):
        texts = as_texts(column.slice(a, b - a))
        words = find_words(texts)
        found.append(word_hashes(texts, words))
        bounds.append(total + words.bounds[1:])
        total += len(words.starts)
    return Texts(np.concatenate(found), np.concatenate(bounds))


def _shared_anchors(dealt: DataFrame, window: int, buckets: int) -> DataFrame:
    """For each block its anchors that several documents have: the earliest document with the same
    surroundings, and whether the anchor has others."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, blocks = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            texts = _words(batch.column(1))
            found = Anchors(texts, window, min(window, ANCHOR_WORDS))
            row = np.searchsorted(texts.offsets, found.at, side="right") - 1
            order = np.argsort(found.hashes, kind="stable")
            cuts = _ranges(found.hashes[order], buckets)
            parts = [(k, order[x:y]) for k, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)) if x < y]
            yield pa.RecordBatch.from_arrays([
                pa.array([k for k, _ in parts], pa.int32()), pa.array([found.hashes[p].tobytes() for _, p in parts], pa.binary()),
                pa.array([found.around[p].tobytes() for _, p in parts], pa.binary()),
                pa.array([_packed(np.concatenate([ids[row[p]], blocks[row[p]]]).astype(np.int64)) for _, p in parts], pa.binary()),
            ], names=["bucket", "anchors", "around", "owners"])

    def decide(bucket: pa.Table) -> pa.Table:
        anchors, around = (np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in bucket[c]]) for c in ("anchors", "around"))
        owners = [_unpacked(x.as_py(), len(a.as_py()) // 4, np.int64).reshape(2, -1) for x, a in zip(bucket["owners"], bucket["anchors"], strict=True)]
        ids, blocks = np.concatenate(owners, axis=1)
        order = np.lexsort((ids, around, anchors))
        anchors, around, ids, blocks = anchors[order], around[order], ids[order], blocks[order]
        new_anchor = np.append(True, anchors[1:] != anchors[:-1])
        new_around = new_anchor | np.append(True, around[1:] != around[:-1])
        earliest = ids[np.flatnonzero(new_around)][np.cumsum(new_around) - 1]
        at = np.flatnonzero(new_anchor)
        of = np.cumsum(new_anchor) - 1
        shared = (np.minimum.reduceat(ids, at) < np.maximum.reduceat(ids, at))[of]
        others = np.bincount(of, weights=new_around)[of] > 1
        keys = anchors ^ around
        kept = np.flatnonzero(shared)
        kept = kept[np.lexsort((keys[kept], blocks[kept]))]
        kept = kept[np.append(True, (keys[kept][1:] != keys[kept][:-1]) | (blocks[kept][1:] != blocks[kept][:-1]))[: len(kept)]]
        cuts = np.flatnonzero(np.append(np.diff(blocks[kept], prepend=-1) != 0, True)).tolist()
        parts = [kept[x:y] for x, y in zip(cuts, cuts[1:], strict=False)]
        return pa.table({
            "block": pa.array([int(blocks[p[0]]) for p in parts], pa.int32()), "keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
            "found": pa.array([_packed(np.concatenate([earliest[p], others[p]]).astype(np.int64)) for p in parts], pa.binary()),
        })

    sent = dealt.select("key", "text", "block").mapInArrow(send, "bucket int, anchors binary, around binary, owners binary")
    return sent.groupBy("bucket").applyInArrow(decide, "block int, keys binary, found binary")


def _border_matches(texts: Texts, ids: np.ndarray, chosen: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each chosen window a number that equal windows share, and the earliest document that has it here."""
    if not len(chosen):
        return chosen, chosen
    change = np.zeros(len(texts.data) + 1, dtype=np.int32)
    np.add.at(change, chosen, 1)
    np.subtract.at(change, chosen + window, 1)
    inside = np.cumsum(change[:-1]) > 0
    breaks = inside.copy()
    breaks[1:] &= ~inside[:-1]
    edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    breaks[edges] = inside[edges]
    # a separator before each stretch of border words
    kept = np.flatnonzero(inside)
    place = np.arange(len(kept)) + np.cumsum(breaks[kept])
    symbols = np.zeros(len(kept) + int(breaks.sum()), dtype=np.int64)
    symbols[place] = np.unique(texts.data[kept], return_inverse=True)[1] + 1
    owner = np.full(len(symbols) + 1, np.iinfo(np.int64).max)
    owner[place] = np.repeat(ids, np.diff(texts.offsets))[kept]
    index = FMIndex(symbols)
    lengths, low, high = index.matching_lengths(symbols, place[np.searchsorted(kept, chosen)] + window, window)
    assert (lengths == window).all(), "an indexed window is always found"
    number, first, which = np.unique(low, return_index=True, return_inverse=True)
    owners = np.append(owner[index.suffixes], np.iinfo(np.int64).max)
    earliest = np.minimum.reduceat(owners, np.stack([number, high[first]], axis=1).ravel())[::2]
    return which, earliest


def _shards(dealt: DataFrame, shared: DataFrame, window: int, buckets: int) -> DataFrame:
    """Windows that are repeats for sure (bucket -1), and each block's distinct border windows by range."""

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        at = block["block"][0].as_py()
        block = block.sort_by([("key", "ascending"), ("text", "ascending")])
        ids, texts = block["key"].to_numpy(), _words(block["text"])
        anchors = Anchors(texts, window, min(window, ANCHOR_WORDS))
        known = np.concatenate([*(np.frombuffer(k.as_py(), np.uint64) for k in answers["keys"]), np.zeros(0, np.uint64)])
        found = np.concatenate([*(_unpacked(f.as_py(), len(k.as_py()) // 4, np.int64).reshape(2, -1) for f, k in zip(answers["found"], answers["keys"], strict=True)), np.zeros((2, 0), np.int64)], axis=1)
        order = np.argsort(known)
        known, (earliest, others) = np.append(known[order], np.uint64(0)), np.append(found[:, order], [[0], [0]], axis=1)
        keys = anchors.hashes ^ anchors.around
        place = np.searchsorted(known[:-1], keys)
        owner = ids[np.searchsorted(texts.offsets, anchors.at, side="right") - 1]
        hit = known[place] == keys
        later = hit & (earliest[place] < owner)
        open_ones = hit & ~later & (others[place] > 0)
        sure = np.flatnonzero(anchors.starts(later))
        near = np.flatnonzero(anchors.starts(open_ones))
        chosen = near[np.isin(anchors.least[near], anchors.hashes[open_ones])]
        which, first_owner = _border_matches(texts, ids, chosen, window)
        sample = np.zeros(len(first_owner), dtype=np.int64)
        sample[which] = chosen
        prints = span_hashes(prefix_hashes(texts.data), sample, sample + window)
        order = np.argsort(prints)
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        cuts = _ranges(prints[order], buckets)
        parts = [(k, order[x:y]) for k, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)) if x < y]
        own = np.concatenate([[len(sure), len(chosen)], np.diff(sure, prepend=0), np.diff(chosen, prepend=0), place[which]]).astype(np.int64)
        return pa.table({
            "block": pa.array([at] * (len(parts) + 1), pa.int32()), "bucket": pa.array([-1, *(k for k, _ in parts)], pa.int32()),
            "keys": pa.array([None, *(prints[p].tobytes() for _, p in parts)], pa.binary()),
            "more": pa.array([_packed(own), *(_packed(first_owner[p]) for _, p in parts)], pa.binary()), "size": pa.array([len(own), *(len(p) for _, p in parts)], pa.int64()),
        })

    answers = shared.withColumnRenamed("block", "of")
    return dealt.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(run, "block int, bucket int, keys binary, more binary, size long")


def _merged(shards: DataFrame) -> DataFrame:
    """The earliest document of each border window over all shards."""

    def merge(bucket: pa.Table) -> pa.Table:
        sizes = bucket["size"].to_pylist()
        keys = np.concatenate([np.frombuffer(k.as_py(), np.uint64) for k in bucket["keys"]])
        owners = np.concatenate([_unpacked(m.as_py(), n, np.int64) for m, n in zip(bucket["more"], sizes, strict=True)])
        order = np.lexsort((owners, keys))
        new = np.append(True, keys[order][1:] != keys[order][:-1])
        earliest = np.empty(len(keys), dtype=np.int64)
        earliest[order] = owners[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        parts = np.split(earliest, np.cumsum(sizes)[:-1])
        return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "more": pa.array([_packed(p) for p in parts], pa.binary()), "size": bucket["size"]})

    return shards.where("bucket >= 0").groupBy("bucket").applyInArrow(merge, "block int, bucket int, more binary, size long")


def _covered(texts: Texts, ids: np.ndarray, answers: pa.Table, window: int) -> np.ndarray:
    """Marks every word inside a window that an earlier document has."""
    answers = answers.sort_by("bucket")
    sizes = answers["size"].to_pylist()
    own = _unpacked(answers["more"][0].as_py(), sizes[0], np.int64)
    sure, chosen = own[:2]
    earliest = np.concatenate([*(_unpacked(m.as_py(), n, np.int64) for m, n in zip(answers["more"][1:], sizes[1:], strict=True)), np.zeros(0, np.int64)])
    starts, borders = np.cumsum(own[2 : 2 + sure]), np.cumsum(own[2 + sure : 2 + sure + chosen])
    owner = ids[np.searchsorted(texts.offsets, borders, side="right") - 1]
    starts = np.concatenate([starts, borders[earliest[own[2 + sure + chosen :]] < owner]]).astype(np.int64)
    change = np.zeros(len(texts.data) + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + window, 1)
    return np.cumsum(change[:-1]) > 0


def repeated_passages(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_removed, kept) of every row: its text without passages that an earlier document has.

    A passage is a run of at least ``window`` words; earlier is a smaller integer key. Words are kept as
    written and joined by one space. A null or blank text has no words. Repeated rows have one key, so they
    are one document and don't count as copies of each other. Rows with a null key are dropped.
    """
    blocks = blocks_for(docs, BLOCK_BYTES, text)
    dealt = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).withColumn("block", block_of("key", blocks))
    shards = reuse(_shards(dealt, _shared_anchors(dealt, window, blocks), window, blocks))
    answers = shards.where("bucket < 0").select("block", "bucket", "more", "size").unionByName(_merged(shards)).withColumnRenamed("block", "of")

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        block = block.sort_by([("key", "ascending"), ("text", "ascending")])
        texts = _words(block["text"])
        covered = _covered(texts, block["key"].to_numpy(), found, window)
        kept, at = [], 0
        for a, b in slices(block["text"]):
            part = as_texts(block["text"].slice(a, b - a))
            words = find_words(part)
            stays = ~covered[at : at + len(words.starts)]
            at += len(words.starts)
            data, spans = part.data.tobytes(), list(zip(words.starts.tolist(), words.ends.tolist(), stays.tolist(), strict=True))
            bounds = words.bounds.tolist()
            kept += [b" ".join([data[s:e] for s, e, stay in spans[x:y] if stay]) for x, y in zip(bounds, bounds[1:], strict=False)]
        removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[texts.offsets])
        return pa.table({key: block["key"], "n_words": np.diff(texts.offsets), "n_removed": removed, "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return dealt.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(run, f"`{key}` long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing passages of 13 words or more that earlier documents have leaves of every document."""
    found = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
