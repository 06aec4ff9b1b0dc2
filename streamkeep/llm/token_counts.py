"""Token counts under a byte-pair vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at a character. Going through the
ends from left to right, a prefix's last piece and its number of pieces are all that is kept. A piece
can be the last one only if merging it and the piece before it, from single characters on, gives these
two again; exactly one piece per prefix does.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
#: The score of two pieces that do not merge.
NEVER = float("-inf")
#: Longest part of a text, in characters, and number of parts whose counts a task remembers.
REMEMBERED_LENGTH, REMEMBERED_PARTS = 40, 1_000_000


def read_vocabulary(path: str | None = None) -> list[tuple[str, float]]:
    """(piece, score) of a sentencepiece model's ordinary pieces, by default piece_bpe_32k.model of TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    skipped = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model)) if not any(f(i) for f in skipped)]


class PieceCounter:
    """Number of pieces that merging a text's characters gives, the pair with the best score first.

    A space is written as part of the word after it, and the text begins with one. A character that
    no piece covers counts as its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.scores = dict(vocabulary)
        equal = Counter(self.scores.values())
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (piece, len(piece) > 1 and equal[score] > 1))
        self.automaton.make_automaton()
        # without pieces that go on after a later space, words are independent
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece, _ in vocabulary)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, int] = {}
        self.fitting: dict[tuple[str, str], bool] = {}

    def merged(self, part: str) -> list[str]:
        """The pieces of a text by merging neighbours; of equal scores the leftmost pair comes first."""
        pieces, scores = list(part), self.scores
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        pairs = [(-scores[p], k, p) for k in range(len(part) - 1) if (p := part[k : k + 2]) in scores]
        heapq.heapify(pairs)
        while pairs:
            _, k, piece = heapq.heappop(pairs)
            other = after[k]
            if not pieces[k] or other >= len(part) or len(pieces[k]) + len(pieces[other]) != len(piece):
                continue  # one of the two was merged since
            pieces[k], pieces[other] = piece, ""
            after[k] = after[other]
            if after[k] < len(part):
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < len(part) and (p := pieces[left] + pieces[after[left]]) in scores:
                    heapq.heappush(pairs, (-scores[p], left, p))
        return [p for p in pieces if p]

    def merged_short(self, part: str) -> list[str]:
        """``merged`` without a heap, which costs more than it saves on two pieces."""
        pieces, scores = list(part), self.scores
        found = [scores.get(a + b, NEVER) for a, b in zip(pieces, pieces[1:], strict=False)]
        while found and (best := max(found)) > NEVER:
            k = found.index(best)
            pieces[k : k + 2] = [pieces[k] + pieces[k + 1]]
            del found[k]
            if k:
                found[k - 1] = scores.get(pieces[k - 1] + pieces[k], NEVER)
            if k < len(found):
                found[k] = scores.get(pieces[k] + pieces[k + 1], NEVER)
        return pieces

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow the piece ``before``, or begin a text if that is empty."""
        pair = before, piece
        if pair not in self.fitting:
            if len(self.fitting) >= REMEMBERED_PARTS:
                self.fitting.clear()
            self.fitting[pair] = self.merged_short(before + piece) == [p for p in pair if p]
        return self.fitting[pair]

    def size(self, piece: str) -> int:
        return 1 if piece in self.scores else len(piece.encode("utf-8", "replace"))

    def pieces(self, part: str) -> int:
        last, count = ["", *[None] * len(part)], [0] * (len(part) + 1)
        # places of characters that are no piece themselves
        unknown = [k for k, c in enumerate(part) if c not in self.scores][::-1]

        def cover(k: int) -> None:
            if last[k + 1] is None and last[k] is not None and self.fits(last[k], part[k]):
                last[k + 1], count[k + 1] = part[k], count[k] + self.size(part[k])

        fitting = self.fitting
        for at, (piece, tied) in self.automaton.iter(part):
            if tied:  # the order of merges then depends on more than two pieces
                return sum(map(self.size, self.merged(part)))
            while unknown and unknown[-1] < at:
                cover(unknown.pop())
            end = at + 1
            start = end - len(piece)
            if last[end] is None and (before := last[start]) is not None:
                fits = fitting.get((before, piece))
                if self.fits(before, piece) if fits is None else fits:
                    last[end], count[end] = piece, count[start] + 1
        for k in reversed(unknown):
            cover(k)
        return count[-1]

    def part(self, part: str) -> int:
        found = self.pieces(part)
        if len(part) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED_PARTS:
                self.known.clear()
            self.known[part] = found
        return found

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return self.pieces(text)
        known = self.known
        return sum([known[p] if p in known else self.part(p) for p in self.parts.findall(text)])


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens) of each document. A null or empty text has none; repeated rows are kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = PieceCounter(vocabulary)
        for batch in batches:
            found = [count(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=[key, "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_vocabulary())
