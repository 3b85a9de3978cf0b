"""Conversations as token ids with a loss mask.

Every turn is put together from tokens: the role and the text are encoded apart and joined by
reserved ids that no text can produce. The loss mask covers the text of the trained role and comes
from the running lengths of these parts. In the printed form the reserved ids appear as control
strings; the same strings inside a role or text get a backslash, as does a backslash, so both forms
lead back to the exact turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Control strings, in the order of their reserved ids, which follow the vocabulary's own.
CONTROLS = ("<turn>", "<text>", "</turn>")
TRAINED_ROLE = "assistant"
VOCABULARY = "byte_bpe_50k.json"

TURNS = "conv_id long, turn long, role string, ids array<int>, loss array<boolean>, n_chars long"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")

_CONTROL = "|".join(map(re.escape, CONTROLS))
_TO_ESCAPE, _ESCAPED = re.compile(rf"\\|{_CONTROL}"), re.compile(rf"\\(\\|{_CONTROL})")


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Codec:
    """Encodes and decodes texts; ids from ``first_reserved`` on stand for the control strings."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, decoders
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.decoder = decoders.ByteLevel()
        self.first_reserved = self.tokenizer.get_vocab_size()

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(escape(text), add_special_tokens=False).ids

    def decode(self, ids: np.ndarray) -> str:
        return unescape(self.tokenizer.decode(ids.tolist(), skip_special_tokens=False))

    def turn(self, role: str, text: str, trained: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids and loss mask of one turn."""
        parts = [[self.first_reserved], self.encode(role), [self.first_reserved + 1], self.encode(text),
                 [self.first_reserved + 2]]
        ends = np.cumsum([len(part) for part in parts])
        loss = np.zeros(ends[-1], bool)
        loss[ends[2]:ends[3]] = trained
        return np.concatenate([np.array(part, np.int32) for part in parts]), loss

    def split(self, ids: np.ndarray) -> tuple[str, str]:
        """Role and text of one turn."""
        start, middle, end = np.flatnonzero(ids >= self.first_reserved)
        return self.decode(ids[start + 1:middle]), self.decode(ids[middle + 1:end])


def _read(vocabulary_file: str) -> str:
    with open(vocabulary_file, encoding="utf-8") as file:
        return file.read()


def formatted_turns(turns: DataFrame, vocabulary_file: str, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """``conv_id, turn, role, ids, loss, n_chars`` for each row of ``turns``.

    A conversation is its rows in the order of ``turn``, their ids strung together. ``n_chars`` is the
    length of the printed form. Null roles and texts are empty; repeated rows are turns of their own.
    Rows are encoded where they lie, so a very long conversation is spread over many tasks.
    """
    vocabulary, marks = _read(vocabulary_file), sum(map(len, CONTROLS))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch, ids, loss, chars = whole.slice(at, 500), [], [], []
                for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    found = codec.turn(role or "", text or "", role == trained_role)
                    ids.append(found[0])
                    loss.append(found[1])
                    chars.append(marks + len(escape(role or "")) + len(escape(text or "")))
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"], batch["turn"], batch["role"], pa.array(ids, pa.list_(pa.int32())),
                     pa.array(loss, pa.list_(pa.bool_())), pa.array(chars, pa.int64())],
                    ["conv_id", "turn", "role", "ids", "loss", "n_chars"])

    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         "role", "text").mapInArrow(formatted, TURNS))


def conversation_digests(formatted: DataFrame, vocabulary_file: str) -> DataFrame:
    """Conversations read back from ``formatted_turns``: one row of counts and checksums each.

    ``turns_sha256`` covers role, line feed, text, line feed of all turns in order, ``loss_sha256`` and
    ``loss_chars`` the text under the loss mask. Turns stream through in order, so that memory does
    not grow with a conversation. Rows without a ``conv_id`` form one conversation; equal ``turn``
    values are ordered by role and ids, null ones come first.
    """
    vocabulary = _read(vocabulary_file)
    names = [x.split()[0] for x in DIGESTS.split(", ")]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, done, now = Codec(vocabulary), [], None

        def closed() -> dict:
            return now | {k: now[k].hexdigest() for k in ("turns_sha256", "loss_sha256")}

        for batch in batches:
            flags = batch["loss"]
            for i, (conv_id, chars) in enumerate(zip(batch["conv_id"].to_pylist(), batch["n_chars"].to_pylist(),
                                                     strict=True)):
                if now is None or now["conv_id"] != conv_id:
                    if now is not None:
                        done.append(closed())
                    now = dict.fromkeys(names, 0) | {"conv_id": conv_id, "turns_sha256": hashlib.sha256(),
                                                     "loss_sha256": hashlib.sha256()}
                ids = batch["ids"][i].values.to_numpy()
                role, text = codec.split(ids)
                trained = codec.decode(ids[flags[i].values.to_numpy(zero_copy_only=False)])
                now["turns_sha256"].update(f"{role}\n{text}\n".encode())
                now["loss_sha256"].update(trained.encode())
                now["n_turns"] += 1
                now["loss_chars"] += len(trained)
                now["formatted_chars"] += chars
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if now is not None:
            yield pa.RecordBatch.from_pylist([closed()], schema)

    schema = pa.schema([(n, pa.string() if "sha256" in n else pa.int64()) for n in names])
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "ids")
            .drop("turn", "role").mapInArrow(digests, DIGESTS))
