"""Removal of byte strings that occur more than once, by suffix arrays over shards of the corpus.

Comparing whole shards with each other would cost their square, so three steps narrow the work down.

1. Every string of the wanted length holds an anchor: the shorter string with the smallest hash among
   those inside it. Copies hold equal anchors. Anchors are counted by hash; most occur once.
2. An anchor whose surroundings occur elsewhere as a whole is repeated for sure. What is left lies at
   the borders of repeats. Each shard builds a suffix array of its borders, and common prefixes of
   neighbours tell which strings are equal.
3. Shards are merged: each sends the sorted fingerprints of its distinct strings, dealt by range, and
   binary search finds those that several shards hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.llm.suffixes import byte_suffix_array, common_prefixes
from streamkeep.llm.text import Texts, as_texts, block_of, blocks_for, mix, powers, prefix_hashes, slices, span_hashes, string_hashes
from streamkeep.operators.reuse import reuse

LENGTH = 400
BLOCK_BYTES = 8 << 20
_PART_BYTES = 1 << 17
_ANCHORED = "block int, bucket int, keys binary, codes binary"
RESOLVED, OPEN, SENDS = 1, 2, 3


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over the ``width`` values from each place on; shorter at the end."""
    out, reach = values.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        out[: len(out) - step] = best(out[: len(out) - step], out[step:])
        reach += step
    return out


class Anchors:
    """The anchors of some texts, with the string starts each stands for.

    Texts are made of bytes, or of words given by their hashes; ``size`` is the length of an anchor.
    """

    def __init__(self, texts: Texts, length: int, size: int):
        #: for each byte the hash of the anchor of the string that starts there, 0 for none
        self.least = np.zeros(len(texts.data), dtype=np.uint64)
        parts, at = [], 0
        while at < len(texts.offsets) - 1:  # in parts that fit into a processor's cache
            end = max(at + 1, int(np.searchsorted(texts.offsets, texts.offsets[at] + _PART_BYTES, side="right")) - 1)
            begin, stop = texts.offsets[at], texts.offsets[end]
            self.least[begin:stop], *found = _anchors(texts.data[begin:stop], texts.offsets[at : end + 1] - begin, length, size, begin)
            parts.append(found)
            at = end
        self.at, self.first, self.last = (np.concatenate([*(p[k] for p in parts), np.zeros(0, np.int64)]) for k in (0, 1, 2))
        self.hashes, self.around = (np.concatenate([*(p[k] for p in parts), np.zeros(0, np.uint64)]) for k in (3, 4))

    def starts(self, chosen: np.ndarray) -> np.ndarray:
        """Marks the string starts that lie around the chosen anchors."""
        change = np.zeros(len(self.least) + 1, dtype=np.int32)
        np.add.at(change, self.first[chosen], 1)
        np.add.at(change, self.last[chosen] + 1, -1)
        return (np.cumsum(change[:-1], dtype=np.int32) > 0) & (self.least > 0)


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int, size: int, begin: int) -> tuple[np.ndarray, ...]:
    span, n = length - size + 1, len(data)
    if n < length:
        return np.zeros(n, np.uint64), *[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2
    sums = prefix_hashes(data)
    hashes = np.full(n, np.iinfo(np.uint64).max)
    hashes[: n - size + 1] = mix((sums[size:] - sums[:-size]) * powers(n)[1][: n - size + 1])
    valid = np.ones(n, dtype=bool)
    for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
        hashes[max(a, b - size + 1) : b] = np.iinfo(np.uint64).max
        valid[max(a, b - length + 1) : b] = False
    least = np.where(valid, _sliding(hashes, span, np.minimum), np.uint64(0))
    at = np.flatnonzero(_sliding(least[::-1], span, np.maximum)[::-1] == hashes)
    text = np.searchsorted(offsets, at, side="right") - 1
    first, end = np.maximum(at - span + 1, offsets[text]), offsets[text + 1]
    around = mix(span_hashes(sums, first, np.minimum(at + length, end)) + (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return least, at + begin, first + begin, np.minimum(at, end - length) + begin, hashes[at], around


def _ranges(keys: np.ndarray, buckets: int) -> list[int]:
    """Where sorted hashes pass from one of ``buckets`` equal ranges to the next."""
    return [*np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(buckets)], dtype=np.uint64)).tolist(), len(keys)]


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, decompressed_size=count * np.dtype(kind).itemsize, codec="zstd", asbytes=True), dtype=kind)


def _anchor_codes(dealt: DataFrame, length: int, buckets: int) -> DataFrame:
    """For each block the anchors that occur elsewhere too: keys of anchor and surroundings, and what to do."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(1).to_numpy()
            for a, b in slices(batch.column(0), 4 << 20):
                texts = as_texts(batch.column(0)[a:b])
                found = Anchors(texts, length, 3 * length // 4)
                of = blocks[a:b][np.searchsorted(texts.offsets, found.at, side="right") - 1]
                order = np.argsort(found.hashes, kind="stable")
                cuts = _ranges(found.hashes[order], buckets)
                rows = [(k, order[x:y]) for k, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)) if x < y]
                yield pa.RecordBatch.from_arrays([
                    pa.array([k for k, _ in rows], pa.int32()), pa.array([found.hashes[r].tobytes() for _, r in rows], pa.binary()),
                    pa.array([found.around[r].tobytes() for _, r in rows], pa.binary()), pa.array([_packed(of[r].astype(np.int32)) for _, r in rows], pa.binary()),
                ], names=["bucket", "anchors", "around", "blocks"])

    def decide(bucket: pa.Table) -> pa.Table:
        anchors, around = (np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in bucket[c]]) for c in ("anchors", "around"))
        blocks = np.concatenate([_unpacked(x.as_py(), len(a.as_py()) // 8, np.int32) for x, a in zip(bucket["blocks"], bucket["anchors"], strict=True)])
        order = np.lexsort((blocks, around, anchors))
        anchors, around, blocks = anchors[order], around[order], blocks[order]
        new_anchor = np.append(True, anchors[1:] != anchors[:-1])
        new_around = new_anchor | np.append(True, around[1:] != around[:-1])
        number = np.cumsum(new_around) - 1
        alike = np.bincount(number)[number]
        of = np.cumsum(new_anchor) - 1
        several = np.bincount(of, weights=new_around)[of] > 1
        codes = np.select([(alike > 1) & several & new_around, alike > 1, several], [SENDS, RESOLVED, OPEN], 0).astype(np.uint8)
        kept = np.flatnonzero(codes)
        kept = kept[np.argsort(blocks[kept], kind="stable")]
        cuts = np.flatnonzero(np.append(np.diff(blocks[kept], prepend=-1) != 0, True)).tolist()
        parts = [kept[x:y] for x, y in zip(cuts, cuts[1:], strict=False)]
        keys = anchors ^ around
        return pa.table({
            "block": pa.array([int(blocks[p[0]]) for p in parts], pa.int32()), "bucket": pa.array([bucket["bucket"][0].as_py()] * len(parts), pa.int32()),
            "keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()), "codes": pa.array([_packed(codes[p]) for p in parts], pa.binary()),
        })

    sent = dealt.select("text", "block").mapInArrow(send, "bucket int, anchors binary, around binary, blocks binary")
    return sent.groupBy("bucket").applyInArrow(decide, _ANCHORED)


def _borders(texts: Texts, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Chosen string starts and a number for each that only equal strings share, by a suffix array."""
    change = np.zeros(len(texts.data) + 1, dtype=np.int32)
    change[chosen] += 1
    np.subtract.at(change, chosen + length, 1)
    kept = np.flatnonzero(np.cumsum(change[:-1], dtype=np.int32) > 0)
    # strings never cross from one kept stretch to the next, as each lies inside its own
    data = texts.data[kept]
    order = byte_suffix_array(data)
    number = np.empty(len(data), dtype=np.int64)
    number[order] = np.cumsum(common_prefixes(data, order, length) < length)
    return chosen, number[np.searchsorted(kept, chosen)]


def _sorted_block(block: pa.Table) -> pa.Table:
    """Rows in an order that a rerun repeats."""
    return block.sort_by([("key", "ascending"), ("text", "ascending")])


def _shards(dealt: DataFrame, codes: DataFrame, length: int, buckets: int) -> DataFrame:
    """What each block knows for sure (bucket -1), and the fingerprints of its open strings by range."""

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        texts = as_texts(_sorted_block(block)["text"])
        anchors = Anchors(texts, length, 3 * length // 4)
        known = np.concatenate([*(np.frombuffer(k.as_py(), np.uint64) for k in answers["keys"]), np.zeros(0, np.uint64)])
        code = np.concatenate([*(_unpacked(c.as_py(), len(k.as_py()) // 8, np.uint8) for c, k in zip(answers["codes"], answers["keys"], strict=True)), np.zeros(0, np.uint8)])
        order = np.lexsort((code, known))
        known, code = np.append(known[order], np.uint64(0)), np.append(code[order], np.uint8(0))
        keys = anchors.hashes ^ anchors.around
        place = np.maximum(np.searchsorted(known[:-1], keys, side="right") - 1, 0)
        mine = np.where(known[place] == keys, code[place], 0)
        # where runs of repeated strings' starts begin and end, in turn
        sure = np.flatnonzero(np.diff(anchors.starts((mine == RESOLVED) | (mine == SENDS)).view(np.int8), prepend=0, append=0))
        # a string is sent under its own anchor only
        near = np.flatnonzero(anchors.starts(mine >= OPEN))
        chosen, number = _borders(texts, near[np.isin(anchors.least[near], anchors.hashes[mine >= OPEN])], length)
        _, first, index, count = np.unique(number, return_index=True, return_inverse=True, return_counts=True)
        prints = string_hashes(texts.data, chosen[first], length)
        order = np.argsort(prints)
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        cuts = _ranges(prints[order], buckets)
        parts = [(k, order[x:y]) for k, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)) if x < y]
        at = block["block"][0].as_py()
        steps = [np.diff(x, prepend=0).astype(np.int64) for x in (sure, chosen)]
        return pa.table({
            "block": pa.array([at] * (len(parts) + 1), pa.int32()), "bucket": pa.array([-1, *(k for k, _ in parts)], pa.int32()),
            "keys": pa.array([None, *(prints[p].tobytes() for _, p in parts)], pa.binary()),
            "more": pa.array([_packed(np.concatenate([[len(sure), len(chosen), len(prints)], *steps, place[index]]).astype(np.int64)), *(_packed((count[p] > 1)) for _, p in parts)], pa.binary()),
            "size": pa.array([3 + len(sure) + 2 * len(chosen), *(len(p) for _, p in parts)], pa.int64()),
        })

    answers = codes.select(F.col("block").alias("of"), "keys", "codes")
    return dealt.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(run, "block int, bucket int, keys binary, more binary, size long")


def _merged(shards: DataFrame) -> DataFrame:
    """Which of each block's distinct strings occur more than once, in any shard."""

    def merge(bucket: pa.Table) -> pa.Table:
        lists = [np.frombuffer(k.as_py(), np.uint64) for k in bucket["keys"]]
        every = np.sort(np.concatenate(lists))
        again = [_unpacked(m.as_py(), len(k), np.bool_) for m, k in zip(bucket["more"], lists, strict=True)]
        found = [r | (np.searchsorted(every, k, "right") - np.searchsorted(every, k, "left") > 1) for k, r in zip(lists, again, strict=True)]
        return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "more": pa.array([_packed(f) for f in found], pa.binary()), "size": bucket["size"]})

    return shards.where("bucket >= 0").groupBy("bucket").applyInArrow(merge, "block int, bucket int, more binary, size long")


def _covered(texts: Texts, answers: pa.Table, length: int) -> np.ndarray:
    """Marks every byte inside a repeated string."""
    answers = answers.sort_by("bucket")
    sizes = answers["size"].to_pylist()
    own = _unpacked(answers["more"][0].as_py(), sizes[0], np.int64)
    sure, chosen, _ = own[:3]
    again = np.concatenate([*(_unpacked(m.as_py(), n, np.bool_) for m, n in zip(answers["more"][1:], sizes[1:], strict=True)), np.zeros(0, bool)])
    runs = np.cumsum(own[3 : 3 + sure])
    open_starts = np.cumsum(own[3 + sure : 3 + sure + chosen])
    found = open_starts[again[own[3 + sure + chosen :]]]
    change = np.zeros(len(texts.data) + 1, dtype=np.int32)
    for first, last in ((runs[::2], runs[1::2] - 1), (found, found)):
        np.add.at(change, first, 1)
        np.subtract.at(change, last + length, 1)
    return np.cumsum(change[:-1], dtype=np.int32) > 0


def _without_repeats(docs: DataFrame, finish: Callable[[pa.Table, Texts, np.ndarray], pa.Table], schema: str, length: int, key: str, text: str) -> DataFrame:
    """``finish`` applied to every block of rows, with its texts and the marks of repeated bytes."""
    blocks = blocks_for(docs, BLOCK_BYTES, text)
    dealt = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    dealt = dealt.withColumn("block", block_of("key", blocks, "text"))
    shards = reuse(_shards(dealt, _anchor_codes(dealt, length, blocks), length, blocks))
    answers = shards.where("bucket < 0").select("block", "bucket", "more", "size").unionByName(_merged(shards)).withColumnRenamed("block", "of")

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        block = _sorted_block(block)
        texts = as_texts(block["text"])
        return finish(block, texts, _covered(texts, found, length))

    return dealt.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(run, schema)


def remove_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the bytes of any string of ``length`` bytes that occurs more than once.

    All occurrences go, in the same text or in others, judged on the input; overlapping ones count. A
    character that is cut goes whole. Rows stay, even with nothing left; null texts stay null. Repeated
    rows are copies of each other, so long ones lose their text.
    """
    schema = docs.schema
    names = [c for c in schema.names if c != text]

    def finish(block: pa.Table, texts: Texts, covered: np.ndarray) -> pa.Table:
        bounds = texts.offsets.tolist()
        left = [None if t is None else texts.data[a:b][~covered[a:b]].tobytes().decode("utf-8", "ignore") for t, a, b in zip(block["text"].to_pylist(), bounds, bounds[1:], strict=False)]
        row = block["row"].combine_chunks()
        columns = {c: row.field(names.index(c)) if c != text else pa.array(left, pa.string()) for c in schema.names}
        return pa.table(columns)

    return _without_repeats(docs, finish, schema, length, key, text)


def repeated_spans(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256) of every row: what ``remove_repeats`` does to it."""

    def finish(block: pa.Table, texts: Texts, covered: np.ndarray) -> pa.Table:
        bounds = texts.offsets
        begins = covered.copy()
        begins[1:] &= ~covered[:-1]
        edges = bounds[:-1][np.diff(bounds) > 0]
        begins[edges] = covered[edges]
        sums = [np.concatenate([[0], np.cumsum(x)])[bounds] for x in (covered, begins)]
        digests = [hashlib.sha256(texts.data[a:b][~covered[a:b]]).hexdigest() for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False)]
        return pa.table({key: block["key"], "n_bytes": np.diff(bounds), "n_removed": np.diff(sums[0]), "n_spans": np.diff(sums[1]), "kept_sha256": digests})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, text)
    return _without_repeats(rows, finish, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string", length, key, text)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings of 400 bytes takes from every document."""
    return repeated_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))
