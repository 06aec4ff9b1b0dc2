"""Near-duplicate documents by SimHash fingerprints of word shingles.

The bits of a document's 64-bit fingerprint are the majority bits of its shingles' hashes. Two
documents are linked when their fingerprints differ in few bits, and a linked group is one
component. Documents with one fingerprint are linked by it, so only distinct fingerprints are
compared.

Candidates come from the pigeonring principle. A fingerprint is a ring of four 16-bit segments. If
two fingerprints differ in at most D < 4 bits, the ring has a segment from which every chain of
1, 2, 3 and 4 segments differs in at most D/4, 2D/4, 3D/4 and D bits. The first two budgets make
the key: one segment equal, and the next equal but for one of its four-bit groups. Only fingerprints
that share a key meet, and a pair must keep the longer chains' budgets before all bits are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkeep.llm.components import connected_components
from streamkeep.llm.text import Texts, as_texts, find_words, slices
from streamkeep.operators.reuse import reuse

SEED = 42
SEGMENTS, SEGMENT_BITS, GROUP_BITS = 4, 16, 4
#: Buckets up to this size compare their fingerprints by shifts, larger ones by growing groups.
SMALL_BUCKET = 32

_LANES = (((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.uint8)).view(np.uint64).ravel()


def _majority(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each range of hashes the value whose bits are set in over half of them; 0 for no hash."""
    out = np.zeros(len(bounds) - 1, dtype=np.uint64)
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    # eight one-byte counters in a 64-bit lane hold the sums of up to 255 hashes
    parts = -(-sizes[full] // 255)
    first = np.repeat(np.cumsum(parts) - parts, parts)
    cuts = np.repeat(bounds[full], parts) + 255 * (np.arange(parts.sum()) - first)
    lanes = _LANES[hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.ascontiguousarray(np.add.reduceat(lanes, cuts, axis=0)).view(np.uint8).astype(np.int64)
    counts = np.add.reduceat(sums, np.cumsum(parts) - parts, axis=0)
    bits = (2 * counts > sizes[full][:, None]).astype(np.uint8)
    out[full] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def _fingerprints(texts: Texts, shingle: int) -> np.ndarray:
    words = find_words(texts)
    # the words joined by single spaces: each word's bytes and one byte after it
    kept = np.zeros(len(texts.data) + 1, dtype=np.int64)
    kept[words.starts] += 1
    kept[words.ends] -= 1
    inside = np.cumsum(kept)[:-1].astype(bool)
    starts = np.cumsum(words.ends - words.starts + 1) - (words.ends - words.starts + 1)
    ends = starts + (words.ends - words.starts)
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, dtype=np.uint8)
    places = np.ones(len(joined), dtype=bool)
    places[ends] = False
    joined[places] = texts.data[inside]

    sizes = np.diff(words.bounds)
    shingles = np.where(sizes >= shingle, sizes - shingle + 1, np.minimum(sizes, 1))
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], shingles) + np.arange(bounds[-1])
    last = first + np.repeat(np.minimum(sizes, shingle), shingles) - 1
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    hashes = [digest(view[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)]
    return _majority(np.array(hashes, dtype=np.uint64), bounds)


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) of each document, over A-Z lower-cased words.

    A text with fewer words than a shingle is one shingle; one without words (or null) has
    fingerprint 0. Repeated rows and null keys are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            found = [_fingerprints(as_texts(column[a:b], lower=True), shingle) for a, b in slices(column)]
            values = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, fingerprint long")


def _keys(value: str) -> F.Column:
    """The ring keys of a fingerprint: (segment, masked group) and the bits that must agree."""
    out = []
    for k in range(SEGMENTS):
        for group in range(SEGMENT_BITS // GROUP_BITS):
            following = ((1 << SEGMENT_BITS) - 1) ^ (((1 << GROUP_BITS) - 1) << (GROUP_BITS * group))
            mask = ((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * k) | following << (SEGMENT_BITS * ((k + 1) % SEGMENTS))
            mask -= (mask >> 63) << 64
            out.append(F.struct(F.lit(k).alias("segment"), F.lit(group).alias("group"), F.col(value).bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*out)


def _within_chains(x: np.ndarray, segment: np.ndarray, most: int) -> np.ndarray:
    """Whether differences x keep the budget of every chain that begins at the segment."""
    total, fits = np.zeros(len(x), dtype=np.int64), np.ones(len(x), dtype=bool)
    for length in range(1, SEGMENTS + 1):
        shift = ((segment + length - 1) % SEGMENTS * SEGMENT_BITS).astype(np.uint64)
        total += np.bitwise_count((x >> shift) & np.uint64((1 << SEGMENT_BITS) - 1))
        fits &= total * SEGMENTS <= length * most
    return fits


def _grown(values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join a large bucket's groups: each new member is linked to the one that found it.

    Members are compared with what no group holds yet, so near copies of one text cost one pass.
    """
    left, right, rest = [], [], np.arange(len(values))
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count(values[rest] ^ values[at]) <= most
            found, rest = rest[near], rest[~near]
            left.append(np.full(len(found), at))
            right.append(found)
            front.extend(found.tolist())
    return np.concatenate([*left, np.zeros(0, int)]).astype(int), np.concatenate([*right, np.zeros(0, int)]).astype(int)


def _bucket_links(table: pa.Table, most: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of a table that is sorted by bucket."""
    segment, group, bits, values = (table[c].to_numpy() for c in ("segment", "group", "bits", "fingerprint"))
    values = values.view(np.uint64)
    new = np.concatenate([[True], (segment[1:] != segment[:-1]) | (group[1:] != group[:-1]) | (bits[1:] != bits[:-1])])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(values)))
    bucket = np.repeat(np.arange(len(starts)), sizes)
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    pairs = []
    for shift in range(1, min(SMALL_BUCKET, int(sizes.max(initial=1)))):
        at = np.flatnonzero((bucket[shift:] == bucket[:-shift]) & small[shift:])
        x = values[at] ^ values[at + shift]
        at = at[_within_chains(x, segment[at], most)]
        pairs.append((at, at + shift))
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        a, b = _grown(values[starts[k] : starts[k] + sizes[k]], most)
        pairs.append((starts[k] + a, starts[k] + b))
    a, b = (np.concatenate([*(p[k] for p in pairs), np.zeros(0, int)]).astype(int) for k in (0, 1))
    a, b = a[near := np.bitwise_count(values[a] ^ values[b]) <= most], b[near]
    yield pa.RecordBatch.from_arrays([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64))], names=["a", "b"])


def near_fingerprints(prints: DataFrame, most: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join every pair within ``most`` bits.

    Small buckets give each close pair; a bucket of many close fingerprints gives links that join
    the same groups without listing all pairs.
    """
    if not 0 <= most < SEGMENTS:
        raise ValueError(f"the ring of {SEGMENTS} segments finds differences of up to {SEGMENTS - 1} bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # whole buckets are handled as soon as the next one begins
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < 1 << 20:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            last = table.slice(table.num_rows - 1)
            key = [table[c].to_numpy() == last[c][0].as_py() for c in ("segment", "group", "bits")]
            cut = int(np.argmax(key[0] & key[1] & key[2]))
            if cut:
                yield from _bucket_links(table.slice(0, cut), most)
                held, rows = table.slice(cut).to_batches(), table.num_rows - cut
        if rows:
            yield from _bucket_links(pa.Table.from_batches(held).combine_chunks(), most)

    keyed = prints.select("fingerprint", F.inline(_keys("fingerprint")))
    return (
        keyed.repartition("segment", "group", "bits")
        .sortWithinPartitions("segment", "group", "bits", "fingerprint")
        .mapInArrow(run, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id): the fingerprint in hex and the smallest key of the group.

    Documents whose fingerprints differ in at most ``most`` bits are linked. Documents without
    words share fingerprint 0 and are linked like others. Rows with a null key are dropped, since
    nothing could refer to them; repeated rows stay. Other columns are not read.
    """
    found = reuse(fingerprints(docs.where(F.col(key).isNotNull()), shingle, key, text))
    first = reuse(found.groupBy("fingerprint").agg(F.min(key).alias("first")))
    links = near_fingerprints(first.select("fingerprint"), most)
    joined = connected_components(links, "a", "b").withColumnsRenamed({"node": "fingerprint"})
    named = first.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = named.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(classes, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, shingle: int, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near copies, with the columns of ``docs``.

    It is the one with the smallest key, then the smallest digest of its text; rows with a null key
    come last. Rows that share key and text are one document, of which one row stays.
    """
    document = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.md5(F.col(text).cast("binary")).alias("digest"))
    groups = near_duplicates(docs.select(document.alias("document"), text), shingle, most, "document", text)
    chosen = groups.where("document = component_id").select("document").distinct()
    # maps have no order, so their entries are compared as text
    others = [F.to_json(F.struct(F.col(f"row.`{f.name}`").alias("v"))) if "map<" in f.dataType.simpleString() else F.col(f"row.`{f.name}`") for f in docs.schema if f.name not in (key, text)]
    copies = Window.partitionBy("document").orderBy("document", *others)
    rows = docs.select(document.alias("document"), F.struct("*").alias("row")).withColumn("place", F.row_number().over(copies))
    return rows.where("place = 1").join(chosen, "document", "left_semi").select("row.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint over three-word shingles and its group at three bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=3, most=3)
