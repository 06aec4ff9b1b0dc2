"""Best-fit packing of tokenized documents into training sequences of a fixed length.

A sequence is filled greedily with the longest document that fits. Then its smallest document gives
way to the two unpacked documents that fill the widened gap best, if they fill it better. Documents
are packed in blocks of many thousand pieces, so a block's last, partly filled sequence weighs little.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.operators.reuse import reuse

SEQUENCE_TOKENS = 2048
END_ID = 0
BLOCK_PIECES = 20_000
#: Number of text parts whose ids a task remembers.
REMEMBERED_PARTS = 1_000_000

_PIECES = "piece int, start long, length long, ids_crc32 long"


#: How byte-level tokenizers split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter a byte-level vocabulary writes for each byte: itself if visible, else the next from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


class IdEncoder:
    """Token ids of whole texts as bytes, four little-endian bytes an id.

    Reads the JSON of a byte-level BPE tokenizer whose ids follow the order of its merges. Such a
    tokenizer always starts a token at a space that a visible character follows. Texts are cut
    there, each distinct part is encoded once, and new parts of a text together.
    """

    def __init__(self, tokenizer_json: str):
        described = json.loads(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.begins = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.begins[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self.known: dict[str, bytes] = {}
        self.cut = re.compile(r" (?=\S)")

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4")

    def learn(self, parts: list[str]) -> bool:
        """Remember the ids of a space and each part; not if a part has white space at an end."""
        if any(not p or p[0].isspace() or p[-1].isspace() for p in parts):
            return False
        ids = np.array(self.encoding.encode_ordinary(" " + " ".join(parts)), dtype="<u4")
        starts = np.flatnonzero(self.begins[ids])
        if len(starts) != len(parts):
            return False
        data, bounds = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        if len(self.known) + len(parts) > REMEMBERED_PARTS:
            self.known.clear()
            return False
        self.known.update(zip(parts, [data[a:b] for a, b in zip(bounds, bounds[1:], strict=False)], strict=True))
        return True

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.whole(text).tobytes()
        first, *rest = text.split(" ")
        known = self.known
        new = [p for p in rest if p not in known]
        if new and not self.learn(list(dict.fromkeys(new))):
            first, *rest = self.cut.split(text)
            return b"".join([self.whole(first).tobytes(), *(known[p] if p in known else self.whole(" " + p).tobytes() for p in rest)])
        return self.whole(first).tobytes() + b"".join([known[p] for p in rest])


def token_pieces(docs: DataFrame, tokenizer_json: str, most: int = SEQUENCE_TOKENS, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's tokens in pieces of at most ``most``: (key, piece, start, length, ids_crc32).

    A document is its text's ids and then the end id, so a null or empty text has one token. Longer
    ones are cut so that only the first piece may be shorter. Repeated rows and null keys are kept.
    ``with_ids`` adds the ids of each piece as an array.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = IdEncoder(tokenizer_json)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows, kept = [], []
            for row, value in enumerate(batch.column(1)):
                ids = memoryview(encode(value.as_py() or "") + end)
                total = len(ids) // 4
                cuts = [0, *range(total % most or most, total + 1, most)] if total > most else [0, total]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((row, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
                    if with_ids:
                        kept.append(np.frombuffer(ids[4 * a : 4 * b], dtype="<i4"))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            arrays = [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[2:])]
            names = [key, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays, names = [*arrays, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, {_PIECES}" + ", ids array<int>" * with_ids)


def best_two_fit(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each length, 1 to ``most``, after best-two-fit packing."""
    counts = np.bincount(lengths, minlength=most + 1)
    sizes = np.arange(most + 1)
    placed, number = [], 0
    # the longest unpacked length up to each length
    longest = np.maximum.accumulate(np.where(counts > 0, sizes, 0))

    def take(length: int) -> None:
        counts[length] -= 1
        if not counts[length]:
            stop = length + int(np.searchsorted(longest[length:], length, side="right"))
            longest[length:stop] = longest[length - 1]

    def put_back(length: int) -> None:
        counts[length] += 1
        np.maximum(longest[length:], length, out=longest[length:])

    while longest[most]:
        filled, gap = [], most
        while length := int(longest[gap]):
            take(length)
            filled.append(length)
            gap -= length
        if gap and len(filled) > 1 and longest[most]:
            smallest = filled[-1]
            room = gap + smallest
            first = np.flatnonzero(counts[: room + 1])
            second = longest[room - first]
            again = (second == first) & (counts[first] < 2)
            second[again] = longest[first[again] - 1]
            both = np.where(second > 0, first + second, 0)
            best = int(np.argmax(both)) if len(both) else 0
            if len(both) and both[best] > smallest:
                pair = [int(first[best]), int(second[best])]
                for length in pair:
                    take(length)
                put_back(smallest)
                filled = [*filled[:-1], *pair]
        placed.append(np.array(filled))
        number += 1
    packed = np.concatenate([*placed, np.zeros(0, int)]).astype(np.int64)
    per = np.array([len(p) for p in placed], dtype=np.int64)
    sequence = np.repeat(np.arange(number), per)
    ends = np.cumsum(packed)
    offset = ends - packed - np.repeat(ends[np.cumsum(per) - 1] - np.add.reduceat(packed, np.cumsum(per) - per), per) if number else packed
    # places are interchangeable among equal lengths
    rows, places = np.argsort(lengths, kind="stable"), np.argsort(packed, kind="stable")
    out = np.empty((2, len(lengths)), dtype=np.int64)
    out[:, rows] = sequence[places], offset[places]
    return out[0], out[1]


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``pieces`` with the sequence_id each piece goes to and its offset there, gapless from 0.

    Needs a column ``length`` from 1 to ``most``. Pieces are dealt to blocks by a hash of their
    row, or in turn where rows repeat, so neither copies nor a hot source fill one block.
    """
    pieces = reuse(pieces)
    blocks = max(1, -(-pieces.count() // block_pieces))

    def run(block: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(block["length"].to_numpy(), most)
        return block.drop(columns="block").assign(sequence_id=(block["block"].to_numpy() << 32) + sequence, offset=offset)

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("block").applyInPandas(run, f"{schema}, sequence_id long, offset long")


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a byte-level tokenizer, by default byte_bpe_50k.json of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(token_pieces(docs, read_tokenizer()))
