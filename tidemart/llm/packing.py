"""Packing of tokenised documents into sequences of a fixed capacity.

Only lengths matter for packing, and a length is at most the capacity. So the plan is made on the
counts of the lengths, a table that does not grow with the documents: the longest piece left takes
the one, two or three lengths that together fill its gap exactly, found in an index of their sums;
where no such lengths are left, the best fitting piece goes in and the search repeats for the rest
of the gap. Each such sequence is planned as many times as its lengths are available. Pieces then
find their place from their rank among the pieces of equal length.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.frames import read_table, releasing, stored

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"

PIECES = "doc_id long, piece int, start long, length long, ids binary, task int, ordinal long"
_RANK_BITS = 48


class WordIds(dict):
    """The ids of each word as little-endian 32-bit integers, encoded when first asked for.

    Words of letters go straight to a byte-pair engine that holds the same merges and is several
    times as fast; all other words take the tokenizer's own way.
    """

    def __init__(self, vocabulary: str, most: int = 200_000):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer, self.most, self.merge = Tokenizer.from_str(vocabulary), most, _merger(json.loads(vocabulary))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        small = word.lower()
        if self.merge and len(small) > 1 and word[-1] in ".," and small[-2].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif self.merge and small.isalpha() and "Σ" not in word and unicodedata.is_normalized("NFC", word):
            ids = np.array(self.merge(small.encode() + _WORD_END), "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. The vocabulary never joins characters across a blank, so words are
        encoded apart; a long text is split part by part."""
        parts, at = [], 0
        while at < len(text):
            end = text.find(" ", at + (1 << 20))
            end = len(text) if end < 0 else end
            parts.append(b"".join(map(self.__getitem__, text[at:end].replace("\n", " ").split(" "))))
            at = end
        return b"".join(parts)


# Stands for the end of a word; no UTF-8 text holds this byte.
_WORD_END = b"\xff"


def _merger(vocabulary: dict) -> Callable[[bytes], list[int]] | None:
    """A function from the bytes of a lower-case word to its ids, or None for other kinds of vocabulary.

    It merges by id, which is right only where ids follow the order of the merges and words end in a mark.
    """
    import tiktoken
    model, end = vocabulary["model"], vocabulary["model"].get("end_of_word_suffix")
    merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    made = [model["vocab"][m.replace(" ", "")] for m in merges]
    lower = '"Lowercase"' in json.dumps(vocabulary["normalizer"])
    if not end or not lower or made != sorted(made):
        return None
    # Byte-level vocabularies write a printable byte as its own character and the others from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {t["content"] for t in vocabulary["added_tokens"]}
    ranks = {bytes(byte[c] for c in token.removesuffix(end)) + _WORD_END * token.endswith(end): i
             for token, i in model["vocab"].items() if token not in added}
    ranks.setdefault(_WORD_END, max(ranks.values()) + 1)
    engine = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    return engine._core_bpe.encode_single_piece


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The ids of each document and ``end_id``, cut into pieces of ``capacity`` ids.

    ``ids`` holds little-endian 32-bit integers. ``task`` and ``ordinal`` number the pieces of equal
    length. A null text is encoded as an empty one. Every row is a document, repeated rows too.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    width, end = 4 * capacity, end_id.to_bytes(4, "little")

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, task = WordIds(vocabulary), Counter(), TaskContext.get().partitionId()
        columns, held = [[] for _ in range(7)], 0

        def batch_of() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              [x.split()[0] for x in PIECES.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = words.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    length = len(part) // 4
                    for column, value in zip(columns, (doc_id.as_py(), piece, at // 4, length, part, task,
                                                       seen[length]), strict=True):
                        column.append(value)
                    seen[length] += 1
                    held += len(part)
                if held > 8 << 20:
                    yield batch_of()
                    columns, held = [[] for _ in range(7)], 0
        yield batch_of()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(releasing(tokenised), PIECES)


class _Stock:
    """Available pieces by length, with an index of the sums of two lengths."""

    def __init__(self, counts: np.ndarray):
        self.counts, self.capacity = counts.copy(), len(counts) - 1
        self.present = counts > 0
        self.sums = np.zeros(2 * self.capacity + 1, np.int64)
        for length in np.flatnonzero(self.present):
            self.sums[length:length + len(counts)] += self.present

    def take(self, uses: Counter, times: int) -> None:
        for length, n in uses.items():
            self.counts[length] -= n * times
            if not self.counts[length]:
                self.sums[length:length + len(self.counts)] -= 2 * self.present
                self.sums[2 * length] += 1
                self.present[length] = False

    def enough(self, uses: Counter) -> bool:
        return all(self.counts[length] >= n for length, n in uses.items())

    def filling(self, gap: int, uses: Counter) -> list[int] | None:
        """One, two or three lengths that add up to ``gap`` and are there besides ``uses``."""
        if self.present[gap] and self.enough(uses + Counter([gap])):
            return [gap]
        below = self.present[1:gap]
        for first in np.flatnonzero(below & below[::-1])[::-1] + 1 if self.sums[gap] else []:
            if 2 * first < gap:
                break
            if self.enough(uses + Counter([first, gap - first])):
                return [int(first), int(gap - first)]
        for first in np.flatnonzero(below & (self.sums[gap - 1:0:-1] > 0))[::-1] + 1:
            if 3 * first < gap:
                break
            rest = int(gap - first)
            below_rest = self.present[1:rest]
            for second in np.flatnonzero(below_rest & below_rest[::-1])[::-1] + 1:
                if 2 * second < rest:
                    break
                if self.enough(uses + Counter([first, second, rest - second])):
                    return [int(first), int(second), int(rest - second)]
        return None

    def best_fit(self, gap: int, uses: Counter) -> int | None:
        for length in np.flatnonzero(self.present[:gap + 1])[::-1]:
            if self.enough(uses + Counter([length])):
                return int(length)
        return None


def packing_plan(counts: np.ndarray) -> np.ndarray:
    """Where pieces go, from ``counts[length]`` for lengths up to the capacity.

    Rows of ``length, rank, sequence, each, offset``, sorted: from ``rank`` on among the pieces of
    ``length``, every ``each`` pieces share a sequence, the first ones ``sequence`` at ``offset``.
    """
    stock, capacity = _Stock(counts), len(counts) - 1
    ranks, rows, sequence = defaultdict(int), [], 0
    for longest in range(capacity, 0, -1):
        while stock.counts[longest]:
            uses, gap = Counter([longest]), capacity - longest
            while gap:
                found = stock.filling(gap, uses)
                if found is None:
                    found = [x for x in [stock.best_fit(gap, uses)] if x]
                if not found:
                    break
                uses.update(found)
                gap -= sum(found)
            times = int(min(stock.counts[length] // n for length, n in uses.items()))
            offset = 0
            for length, n in uses.items():
                rows.append((length, ranks[length], sequence, n, offset))
                ranks[length] += n * times
                offset += n * length
            stock.take(uses, times)
            sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def placed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces``, a stored table, with ``sequence_id`` and ``offset`` instead of ``task`` and ``ordinal``."""
    spread = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in spread.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row a length
        counts[row.length] = row.n
    plan = packing_plan(counts)
    steps = (plan[:, 0] << _RANK_BITS) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, order = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = np.searchsorted(steps, (size << _RANK_BITS) + order, "right") - 1
        _, first, sequence, each, offset = plan[at].T
        return pd.DataFrame({"sequence_id": sequence + (order - first) // each,
                             "offset": offset + size * ((order - first) % each)})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = spread.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    kept = [c for c in pieces.columns if c not in ("task", "ordinal")]
    return (pieces.join(firsts, ["length", "task"])
            .select(*kept, place("length", F.col("first") + F.col("ordinal")).alias("place"))
            .select(*kept, "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its ``ids`` and its place.

    Columns ``doc_id, piece, start, length, ids, sequence_id, offset``; the pieces of a sequence lie
    next to each other from offset 0 on. An empty table gives an empty result.
    """
    return placed(stored(token_pieces(docs, vocabulary_file, capacity, end_id), "pieces"), capacity)


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, folder, "documents"), vocabulary_path())
    sums = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "task", "ordinal")
    return placed(stored(sums, "pieces"))
