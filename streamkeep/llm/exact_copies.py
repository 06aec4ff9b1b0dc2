"""Documents whose text another document already has, found through a minimal perfect hash index.

Texts are named by the SHA-256 digest of their normalised form. The digests of the texts already held
are dealt to shards, and each shard numbers its own without gaps by a minimal perfect hash: slot k
holds the full digest, the document that stays and the number of copies. The hash sends a digest that
it was not built from to some slot too, or to none, so every lookup compares all 32 bytes. Digests
that are found are repeats of a held text; the others form groups of their own. Held and new groups
together are what the next load's index is built from.

Only digests are shuffled, one row per distinct text and map task, never texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.llm.text import mix
from streamkeep.operators.reuse import reuse

DIGEST_BYTES = 32
#: Digests a shard holds on average; with keys and counts about 12 MB.
SHARD_DIGESTS = 250_000
#: Groups with more than this part of all rows are joined by broadcast; there are at most as many as its inverse.
HOT_PART = 1 / 10_000
#: Bits of a level for each digest that reaches it.
_SPARE = 1.5


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of white space replaced by one space; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


class PerfectHash:
    """Numbers n distinct digests from 0 to n - 1 with about three bits for each.

    Each level has a bit array. A digest whose place in it no other one shares sets the bit and is
    done, the rest go on to the next level. A digest's number is the count of bits set before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._before = np.cumsum(bits) - bits

    @classmethod
    def over(cls, digests: np.ndarray) -> PerfectHash:
        """The hash of distinct digests, given as rows of four 64-bit words."""
        sizes, levels = [], [np.zeros(0, dtype=bool)]
        while len(digests):
            sizes.append(int(len(digests) * _SPARE) + 8)
            place = cls._places(digests, len(sizes) - 1, sizes[-1])
            takers = np.bincount(place, minlength=sizes[-1])
            levels.append(takers == 1)
            digests = digests[takers[place] > 1]
        return cls(sizes, np.concatenate(levels))

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        """Every level reads other words of the digest, so that any two distinct ones part in the end."""
        word, other = digests[:, level % 4], digests[:, (level + 1) % 4]
        return (mix(word + mix(other + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for one that no level has a bit for."""
        found, left, start = np.full(len(digests), -1), np.arange(len(digests)), 0
        for level, size in enumerate(self.sizes):
            place = start + self._places(digests[left], level, size)
            hit = self.bits[place]
            found[left[hit]] = self._before[place[hit]]
            left, start = left[~hit], start + size
        return found


def _as_words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, dtype=np.uint64).reshape(-1, DIGEST_BYTES // 8)


def _joined(column: pa.ChunkedArray) -> bytes:
    return b"".join(column.to_pylist())


def text_groups(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(digest, keep, copies) of every distinct ``digest``: the smallest key and the number of rows."""
    return docs.groupBy("digest").agg(F.min(key).alias("keep"), F.count(F.lit(1)).alias("copies"))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def build_index(groups: DataFrame, shards: int | None = None) -> DataFrame:
    """The index of distinct texts, a row for each shard that has any; ``groups`` as ``text_groups`` returns them.

    ``sizes`` and ``bits`` are the shard's perfect hash; ``digests``, ``keep`` and ``copies`` are in slot order.
    """
    n = shards or max(1, -(-groups.count() // SHARD_DIGESTS))

    def build(shard: pa.Table) -> pa.Table:
        digests = _as_words(_joined(shard["digest"]))
        numbered = PerfectHash.over(digests)
        order = np.argsort(numbered.slots(digests))
        return pa.table({
            "shard": shard["shard"].slice(0, 1), "sizes": pa.array([numbered.sizes], pa.list_(pa.int32())),
            "bits": pa.array([np.packbits(numbered.bits).tobytes()], pa.binary()), "digests": pa.array([digests[order].tobytes()], pa.binary()),
            "keep": pa.array([shard["keep"].take(order).to_pylist()], pa.list_(shard.schema.field("keep").type)),
            "copies": pa.array([shard["copies"].take(order).to_pylist()], pa.list_(pa.int64())),
        })

    key = groups.schema["keep"].dataType.simpleString()
    found = groups.withColumn("shard", _shard(n)).groupBy("shard").applyInArrow(
        build, f"shard int, sizes array<int>, bits binary, digests binary, keep array<{key}>, copies array<bigint>"
    )
    return found.withColumn("shards", F.lit(n))


def merge_groups(arrived: DataFrame, index: DataFrame) -> DataFrame:
    """All groups after a load: those of the index, with the copies that arrived, and the new ones.

    ``arrived`` are the load's own groups. ``held`` tells whether the index has the text. An empty
    index holds nothing, and an empty load changes nothing.
    """
    first = index.select("shards").first()
    if first is None:
        return arrived.withColumn("held", F.lit(False))

    def look_up(load: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(shard):
            return load.select(["digest", "keep", "copies"]).append_column("held", pa.array([False] * len(load)))
        row = {name: shard[name][0] for name in ("sizes", "bits", "digests", "keep", "copies")}
        sizes = row["sizes"].as_py()
        bits = np.unpackbits(np.frombuffer(row["bits"].as_py(), np.uint8), count=sum(sizes)).astype(bool)
        held, asked = _as_words(row["digests"].as_py()), _as_words(_joined(load["digest"]))
        slot = PerfectHash(sizes, bits).slots(asked)
        member = (slot >= 0) & (held[slot] == asked).all(axis=1)
        keep, copies = row["keep"].values.to_pylist(), row["copies"].values.to_numpy().copy()
        known = load.filter(pa.array(member))
        for k, key, more in zip(slot[member].tolist(), known["keep"].to_pylist(), known["copies"].to_pylist(), strict=True):
            copies[k] += more
            keep[k] = key if keep[k] is None else keep[k] if key is None else min(keep[k], key)
        new = load.filter(pa.array(~member))
        digests = [held[k].tobytes() for k in range(len(held))]
        return pa.table({
            "digest": pa.array(digests + new["digest"].to_pylist(), pa.binary()),
            "keep": pa.array(keep + new["keep"].to_pylist(), row["keep"].type.value_type),
            "copies": np.concatenate([copies, new["copies"].to_numpy()]),
            "held": np.arange(len(held) + len(new)) < len(held),
        })

    key = arrived.schema["keep"].dataType.simpleString()
    load = arrived.withColumn("shard", _shard(first[0])).groupBy("shard")
    return load.cogroup(index.drop("shards").groupBy("shard")).applyInArrow(
        look_up, f"digest binary, keep {key}, copies bigint, held boolean"
    )


def exact_copies(docs: DataFrame, held: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) of every row, dropped ones too.

    Texts are equal if they are after normalisation, see ``text_digest``; null and empty ones are. The
    smallest key of a group stays. Rows for which ``held`` is true make up the index, the others are
    looked up in it; which ones they are doesn't change the result. Rows repeated with their key count
    each and share one fate. A null key stays only if its group has no other, where keep_id is null.
    """
    rows = reuse(docs.select(F.col(key).alias("key"), F.coalesce(held, F.lit(False)).alias("held"), text_digest(F.col(text)).alias("digest")))
    index = build_index(reuse(text_groups(rows.where("held"), "key")))
    groups = reuse(merge_groups(text_groups(rows.where("not held"), "key"), index)).drop("held")
    total = groups.agg(F.sum("copies")).first()[0] or 0
    is_hot = F.col("copies") > max(1, total * HOT_PART)
    hot = F.broadcast(groups.where(is_hot))
    others = groups.where(~is_hot & (F.col("copies") > 1))
    found = rows.join(hot, "digest").unionByName(rows.join(hot, "digest", "left_anti").join(others, "digest", "left"), allowMissingColumns=True)
    keep = F.when(F.col("copies").isNull(), F.col("key")).otherwise(F.col("keep"))
    return found.select(
        F.col("key").alias(key), keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("key").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one of its text that stays; those up to the median id count as held before the rest came."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    return exact_copies(docs, F.col("doc_id") <= F.lit(middle))
