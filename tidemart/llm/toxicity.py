"""Toxicity scores learned by weak supervision.

Many small voters look at a document: word lists by theme, word lists mined from labelled rows, and
patterns of writing. Each votes toxic, clean or abstains, and the known labels are one more voter
that may err. A generative model estimates how often each voter is right and how strongly voters
repeat each other, and turns the votes into a probability for each training document. A linear
classifier over words learns these probabilities and then scores every document on its text alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.frames import bound_batches, free_names, read_table
from tidemart.llm.hashing import row_slices, text_bytes, word_hashes

# At most this many labelled documents train the classifier.
TRAINING_ROWS = 8000
THRESHOLD = 0.3
MINED_VOTERS = 12
# Words enter the classifier from an association of so many standard deviations on and in so many
# documents at least, and are held to their first weight so firmly. Rows left out in turn decide between
# these settings: a language with few labelled rows needs a low cut and free weights, noisy labels the opposite.
SETTINGS, FOLDS = ((5.0, 5, 1.0), (4.0, 3, 0.3), (4.0, 3, 0.1), (3.5, 3, 0.1), (3.0, 3, 0.1)), 4
# The words of the lists are in it from the start, with this weight until the rows say otherwise.
LISTED_WEIGHT = 4.0

# Words that voters look for, by theme.
LEXICONS = {
    "insult": "idiot idiots moron morons imbecile fool loser losers clown clowns scum jerk creep coward liar freak",
    "contempt": "stupid dumb pathetic worthless disgusting trash garbage useless filthy ugly vile hideous despicable",
    "hostility": "hate despise kill hurt destroy strangle choke stab",
    "german": "idiot idioten dumm trottel versager abschaum widerlich wertlos erbärmlich müll hässlich lügner",
    "french": "idiot imbécile stupide ordure minable dégoûtant pathétique crétin abruti menteur déchet",
    "spanish": "idiota imbécil estúpido estúpida basura patético asqueroso payaso inútil escoria mentiroso",
}
# Ways of writing that hint at hostility.
PATTERNS = {
    "shouting": r"(?:\b[A-Z]{3,}\b\W+){3}",
    "exclaiming": r"!{2,}|\?!",
    "addressed": r"(?i)\byou(?:'re| are)? (?:a |an |all |such |so )?\w+[!.]",
}


@dataclass
class ToxicityModel:
    """Weights of words, by the sorted hashes of the words, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """A score for each row of words; each word counts once."""
        owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hit = self.words[place] == hashes
        pairs = np.unique(owner[hit] * len(self.words) + place[hit])
        total = np.bincount(pairs // len(self.words), self.weights[pairs % len(self.words)], len(rows) - 1)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _hashes(words: str) -> np.ndarray:
    return np.unique(word_hashes(*text_bytes(pa.array([words])))[0])


def lexicon_model() -> ToxicityModel:
    """The classifier in the absence of labelled documents: the word lists with equal weights."""
    words = _hashes(" ".join(LEXICONS.values()))
    return ToxicityModel(words, np.full(len(words), LISTED_WEIGHT), -LISTED_WEIGHT)


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probabilities of the hidden label from ``votes`` (1 toxic, -1 clean, 0 abstains).

    Expectation maximisation from the first guess ``start``. Each voter has a probability of every
    vote given the label. Voters that agree beyond what the label explains share their influence:
    a voter's evidence is divided by its summed correlations within the labels.
    """
    belief = np.clip(start.astype(float), 0.02, 0.98)
    indicators = np.stack([votes == v for v in (-1, 0, 1)]).astype(float)
    for _ in range(rounds):
        prior = np.clip(belief.mean(), 0.001, 0.999)
        given, residual = [], votes.astype(float)
        for weight in (belief, 1 - belief):
            given.append((indicators * weight[:, None]).sum(axis=1) + [[0.5]] * 3)
            given[-1] /= given[-1].sum(axis=0)
            residual = residual - weight[:, None] * (given[-1][2] - given[-1][0])
        spread = np.sqrt((residual**2).mean(axis=0)) + 1e-9
        shared = np.clip((residual / spread).T @ (residual / spread) / len(votes), 0, 1)
        np.fill_diagonal(shared, 1)
        evidence = np.log(given[0] / given[1]) / np.where(shared > 0.1, shared, 0).sum(axis=1)
        odds = np.log(prior / (1 - prior)) + np.einsum("vij,vj->i", indicators, evidence)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def _association(of: np.ndarray, column: np.ndarray, n: int, belief: np.ndarray) -> np.ndarray:
    """How surely each word is more (or, below zero, less) frequent in toxic documents than in clean
    ones: the signed root of the log-likelihood ratio, in standard deviations."""
    total, share = np.bincount(column, minlength=n), belief.mean()
    toxic = np.clip(np.bincount(column, belief[of], n), 1e-9, total - 1e-9)
    ratio = toxic * np.log(toxic / (total * share)) + (total - toxic) * np.log((total - toxic) / (total * (1 - share)))
    return np.sign(toxic - total * share) * np.sqrt(2 * np.maximum(ratio, 0))


def _loss(model: ToxicityModel, sample: pd.DataFrame) -> float:
    """Minus the log-likelihood of the labels."""
    rows = [np.frombuffer(x, np.uint64) for x in sample["words"]]
    score = model.scores(np.concatenate(rows), np.cumsum([0, *map(len, rows)]))
    right = np.where(sample["toxic"].to_numpy() == 1, score, 1 - score)
    return -np.log(np.clip(right, 0.01, 1)).sum()


def fit(sample: pd.DataFrame) -> ToxicityModel:
    """The classifier from ``toxic``, ``words`` (distinct word hashes as bytes) and ``patterns``.

    The setting is the one whose classifiers best predict rows they have not seen.
    """
    if len(sample) < 10 * FOLDS:
        return fit_with(sample, *SETTINGS[0])
    sample = sample.sort_values("words", ignore_index=True)  # Spark hands over the rows in any order
    fold = np.arange(len(sample)) % FOLDS
    losses = [sum(_loss(fit_with(sample[fold != k], *how), sample[fold == k]) for k in range(FOLDS)) for how in SETTINGS]
    return fit_with(sample, *SETTINGS[int(np.argmin(losses))])


def fit_with(sample: pd.DataFrame, strong: float, least: int, pull: float) -> ToxicityModel:
    """The classifier with one of the ``SETTINGS``."""
    if sample["toxic"].nunique() < 2:
        return lexicon_model()
    label = sample["toxic"].to_numpy(float)
    rows = [np.frombuffer(x, np.uint64) for x in sample["words"]]
    of = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    words, column, counts = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    common = counts >= least
    words, renumber = words[common], np.cumsum(common) - 1
    of, column = of[common[column]], renumber[column[common[column]]]

    def containing(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(of[np.isin(column, chosen)], minlength=len(rows)) > 0

    strength = _association(of, column, len(words), label)
    mined = np.argsort(-strength, kind="stable")
    mined = mined[strength[mined] > strong]
    lists = [np.flatnonzero(np.isin(words, _hashes(x))) for x in LEXICONS.values()]
    lists += [mined[k::MINED_VOTERS] for k in range(MINED_VOTERS)]
    toxic = np.stack([containing(x) for x in lists], axis=1).astype(int)
    patterns = np.stack(sample["patterns"].to_numpy()).astype(int)
    nothing = -(toxic.sum(axis=1) + patterns.sum(axis=1) == 0).astype(int)
    votes = np.column_stack([toxic, patterns, nothing, 2 * label.astype(int) - 1])
    belief = label_model(votes[:, votes.any(axis=0)], label)

    strength = _association(of, column, len(words), belief)
    telling = np.argsort(-np.abs(strength), kind="stable")[:400]
    listed = _hashes(" ".join(LEXICONS.values()))
    chosen = np.union1d(telling[np.abs(strength[telling]) > strong], np.flatnonzero(np.isin(words, listed)))
    table = np.zeros((len(rows), len(chosen) + 1))
    table[:, -1] = 1
    used = np.isin(column, chosen)
    table[of[used], np.searchsorted(chosen, column[used])] = 1
    expected = np.append(np.where(np.isin(words[chosen], listed), LISTED_WEIGHT, 0.0), -LISTED_WEIGHT)
    weights, ridge = expected, np.full(len(expected), pull)
    ridge[-1] = 10.0  # keeps the bias in reach of a single listed word when rows are few
    for _ in range(60):  # Newton's method for logistic regression on the probabilities
        p = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        slope = table.T @ (p - belief) + ridge * (weights - expected)
        bend = (table * (p * (1 - p) + 1e-6)[:, None]).T @ table + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights = weights - step * min(1, 1 / np.abs(step).max())  # a full step can overshoot for good
    unseen = np.setdiff1d(listed, words[chosen])
    known = np.concatenate([words[chosen], unseen])
    order = np.argsort(known)
    values = np.concatenate([weights[:-1], np.full(len(unseen), LISTED_WEIGHT)])
    return ToxicityModel(known[order], values[order], float(weights[-1]))


def training_sample(docs: DataFrame, labels: DataFrame, usable: Column | None, rows: int) -> pd.DataFrame:
    """Up to ``rows`` labelled documents, chosen by a hash of their id, as ``fit`` takes them."""
    patterns = [re.compile(x) for x in PATTERNS.values()]

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = np.unique(word_hashes(*text_bytes(pa.array([text], pa.string())))[0])
                found.append((words.tobytes(), [bool(x.search(text)) for x in patterns]))
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [x[0] for x in found],
                                "patterns": [x[1] for x in found]})

    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)")
    chosen = ((known.where(usable) if usable is not None else known)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.where("text is not null").join(F.broadcast(chosen), "doc_id")
            .select(F.col("toxic").cast("int").alias("toxic"), "text")
            .mapInPandas(evidence, "toxic int, words binary, patterns array<boolean>").toPandas())


def with_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  usable: Column | None = None, rows: int = TRAINING_ROWS, score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``, the probability of being toxic from 0 to 1.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored); ``usable``, a condition
    on its ``doc_id``, limits what may be learned from. Only ``text`` decides a score. Null and
    empty texts get the score of a text without telling words. Without labels of both kinds the
    word lists alone decide. A column named like ``score`` is replaced.
    """
    bound_batches(docs.sparkSession)
    model = fit(training_sample(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                labels, usable, rows))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        data, offsets = text_bytes(pa.array(texts, pa.large_string(), from_pandas=True))
        out = [model.scores(*word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
               for a, b in row_slices(offsets)]
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn(score, scored(F.col(text)))


def drop_toxic(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
               threshold: float = THRESHOLD, rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; columns stay as they are."""
    score, = free_names(docs, "_toxicity")
    scored = with_toxicity(docs, labels, text, doc_id, rows=rows, score=score)
    return scored.where(F.col(score) < threshold).drop(score)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training to measure the classifier: one in four."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document and whether it was held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, read_table(spark, folder, "labels"), usable=~held_out(F.col("doc_id")))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
