"""Language identification with a small recurrent network over bytes.

A bidirectional gated recurrent network reads the UTF-8 bytes of a text and gives each position
language probabilities; their mean over all positions is that of the document. The network is
trained here in numpy by backpropagation through time on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.frames import read_table
from tidemart.llm.hashing import text_bytes

UNKNOWN = "und"
HIDDEN = 8
# Texts are read in segments of this many bytes, many at a time.
SEGMENT, BATCH = 128, 2048
# At most this many documents of each language train the network, with four windows each.
TRAINING_ROWS, WINDOW_BYTES, WINDOWS = 800, 64, 4
STEPS, STEP_ROWS, RATE = 200, 128, 0.02


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """One reading direction: ``inputs`` (256, 3H) by byte, ``state`` (H, 3H); gates: update, reset, new."""

    inputs: np.ndarray
    state: np.ndarray

    def read(self, codes: np.ndarray, valid: np.ndarray, saved: list | None = None) -> np.ndarray:
        """States (T, B, H) after each of the codes (T, B); where ``valid`` is 0 the state stays zero.

        ``saved`` receives what the way back needs.
        """
        size = len(self.state)
        h = np.zeros((codes.shape[1], size), np.float32)
        states = np.empty((*codes.shape, size), np.float32)
        for t in range(len(codes)):
            given, own = self.inputs[codes[t]], h @ self.state
            gates = _sigmoid(given[:, :2 * size] + own[:, :2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size:] + reset * own[:, 2 * size:])
            if saved is not None:
                saved.append((h, update, reset, new, own[:, 2 * size:]))
            h = (new + update * (h - new)) * valid[t][:, None]
            states[t] = h
        return states

    def back(self, codes: np.ndarray, valid: np.ndarray, saved: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``state`` from the ``slope`` of the loss in the states."""
        size = len(self.state)
        inputs, state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        after = np.zeros_like(slope[0])
        for t in range(len(codes) - 1, -1, -1):
            before, update, reset, new, own = saved[t]
            d = (after + slope[t]) * valid[t][:, None]
            d_new = d * (1 - update) * (1 - new * new)
            d_gates = np.concatenate([d * (before - new) * update * (1 - update),
                                      d_new * own * reset * (1 - reset), d_new], axis=1)
            np.add.at(inputs, codes[t], d_gates)
            d_own = np.concatenate([d_gates[:, :2 * size], d_new * reset], axis=1)
            state += before.T @ d_own
            after = d * update + d_own @ self.state.T
        return inputs, state


@dataclass
class LanguageModel:
    """Two directions and the output layer; ``names`` are the languages."""

    names: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray

    def positions(self, codes: np.ndarray, valid: np.ndarray,
                  saved: tuple[list, list] | tuple[None, None] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (T, B, languages) and states of every position."""
        ahead = self.forward.read(codes, valid, saved[0])
        behind = self.backward.read(codes[::-1], valid[::-1], saved[1])
        states = np.concatenate([ahead, behind[::-1]], axis=2)
        logits = states @ self.output + self.bias
        chances = np.exp(logits - logits.max(axis=2, keepdims=True))
        chances /= chances.sum(axis=2, keepdims=True)
        return chances, states

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities (rows, languages) over all bytes of each text; 0 for an empty one."""
        lengths = np.diff(offsets)
        parts = -(-lengths // SEGMENT)
        owner = np.repeat(np.arange(len(lengths)), parts)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        start = offsets[owner] + at * SEGMENT
        size = np.minimum(SEGMENT, offsets[owner + 1] - start)
        total = np.zeros((len(lengths), len(self.names)))
        order = np.argsort(size, kind="stable")  # segments of one length go together
        for i in range(0, len(order), BATCH):
            chosen = order[i:i + BATCH]
            steps = np.arange(size[chosen].max())[:, None]
            valid = (steps < size[chosen]).astype(np.float32)
            codes = data[np.minimum(start[chosen] + steps, len(data) - 1)]
            chances, _ = self.positions(codes, valid)
            np.add.at(total, owner[chosen], np.einsum("tbk,tb->bk", chances, valid))
        return total / np.maximum(lengths, 1)[:, None]


def train(texts: list[bytes], labels: list[str], seed: int = 0) -> LanguageModel:
    """A network fitted to byte windows and their languages by Adam over all positions."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    answer = np.array([names.index(x) for x in labels])
    by_name = [np.flatnonzero(answer == k) for k in range(len(names))]

    def normal(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    model = LanguageModel(names, *(Direction(normal(256, 3 * HIDDEN, scale=0.3),
                                             normal(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5)) for _ in range(2)),
                          normal(2 * HIDDEN, len(names), scale=0.1), np.zeros(len(names), np.float32))
    weights = [model.forward.inputs, model.forward.state, model.backward.inputs, model.backward.state,
               model.output, model.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        # Every language has the same share of a step, however rare it is.
        rows = np.array([rng.choice(by_name[k]) for k in rng.integers(0, len(names), STEP_ROWS)])
        size = np.array([len(texts[r]) for r in rows])
        codes = np.zeros((size.max(), len(rows)), np.uint8)
        for j, r in enumerate(rows):
            codes[:size[j], j] = np.frombuffer(texts[r], np.uint8)
        valid = (np.arange(len(codes))[:, None] < size).astype(np.float32)
        saved = [], []
        chances, states = model.positions(codes, valid, saved)
        chances[:, np.arange(len(rows)), answer[rows]] -= 1
        slope = chances * (valid / valid.sum())[:, :, None]
        through = slope @ model.output.T
        grads = [*model.forward.back(codes, valid, saved[0], through[:, :, :HIDDEN]),
                 *model.backward.back(codes[::-1], valid[::-1], saved[1], through[::-1, :, HIDDEN:]),
                 np.einsum("tbh,tbk->hk", states, slope), slope.sum(axis=(0, 1))]
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for w, g, m, v in zip(weights, grads, first, second, strict=True):
            g = g / max(1, norm)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def training_windows(docs: DataFrame, usable: Column | None, rows: int) -> pd.DataFrame:
    """``lang`` and ``bytes``: windows from all over up to ``rows`` documents of each language."""
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for lang, text, seed in zip(batch["lang"], batch["text"], batch["seed"], strict=True):
                data = text.encode()
                starts = np.random.default_rng(seed).integers(0, max(1, len(data) - WINDOW_BYTES + 1), WINDOWS)
                out += [(lang, data[s:s + WINDOW_BYTES]) for s in starts]
            yield pd.DataFrame(out, columns=["lang", "bytes"])

    known = docs.where("lang is not null and text is not null and length(text) > 0 and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = ((known.where(usable) if usable is not None else known).select("doc_id", "lang").distinct()
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows).select("doc_id", "lang"))
    return (known.join(chosen, ["doc_id", "lang"])
            .select("lang", "text", F.abs(F.hash("doc_id").cast("long")).alias("seed"))
            .mapInPandas(windows, "lang string, bytes binary").toPandas().sort_values(["lang", "bytes"]))


def with_language(docs: DataFrame, usable: Column | None = None, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs`` (``doc_id, text, lang``).

    The network learns from documents with a ``lang``; ``usable``, a condition on ``doc_id``, limits
    them. Predictions rest on the text alone, all of it. A null text or one without a letter is
    ``und`` with score 0, as is every text when no document has a language.
    """
    sample = training_windows(docs, usable, rows)
    if sample.empty:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = train([bytes(x) for x in sample["bytes"]], sample["lang"].tolist())

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        chances = model.documents(*text_bytes(pa.array(texts, pa.large_string(), from_pandas=True)))
        best = chances.argmax(axis=1)
        return pd.DataFrame({"lang_pred": np.array(model.names, object)[best],
                             "score": np.clip(chances[np.arange(len(best)), best], 0, 1)})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select("doc_id", lettered.alias("lettered"), predicted("text").alias("found"))
            .select("doc_id", F.when(F.col("lettered"), F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training to measure the network: one in three."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document and whether it was held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = with_language(docs, usable=~held_out(F.col("doc_id")))
    return found.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        "lang_pred", "score")
