"""Toxicity categories by a chain of linear classifiers.

The categories are predicted in order. Each later classifier also sees the
probabilities of the earlier ones; in training those are out-of-fold predictions,
so that it learns how far they can be trusted on texts they were not fitted to.
The last category, ``toxic``, is the verdict.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import join_verdicts, map_rows, materialise, text_key

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that count as features beside whole words: stems of inflected languages.
BEGINNINGS = (4, 5, 6)
#: Seed words of the categories that come before the verdict. A toxic text holding one belongs to the category.
SEEDS = {
    "insult": ["clown", "dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "stupid"],
    "contempt": ["disgusting", "filth", "garbage", "pathetic", "scum", "trash", "useless", "vermin", "worthless"],
}
VERDICT = "toxic"


def features_of(token: str) -> list[int]:
    """Hashes of the words in a token and of their beginnings."""
    names = {part for word in LETTERS.findall(token.lower())
             for part in ("=" + word, *(word[:n] for n in BEGINNINGS if len(word) >= n))}
    return [xxhash.xxh64_intdigest(name) >> 1 for name in names]


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.5, steps: int = 12) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    keep = np.full(x.shape[1], penalty)
    keep[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (y - p) - keep * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(keep)
        weights = weights + np.linalg.solve(curve, slope)
    return weights


@dataclass
class Chain:
    """A fitted chain: features, per category their weights, and the threshold of the verdict."""

    features: np.ndarray
    weights: list[np.ndarray]
    threshold: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities, a column per category, for rows of 0/1 features."""
        for weights in self.weights:
            x = np.hstack([x, sigmoid(x @ weights[:-1] + weights[-1])[:, None]])
        return x[:, len(self.features):]


def fit_chain(features: np.ndarray, x: np.ndarray, labels: np.ndarray, folds: int = 4) -> Chain:
    """Fit to rows of 0/1 ``features`` and their 0/1 labels, a column per category in order."""
    fold = np.arange(len(x)) % folds
    weights = []
    for y in labels.T.astype(float):
        unseen = np.zeros(len(y))
        for k in range(folds):
            if (fold != k).any():
                own = fit_logistic(x[fold != k], y[fold != k])
                unseen[fold == k] = sigmoid(x[fold == k] @ own[:-1] + own[-1])
        weights.append(fit_logistic(x, y))
        x = np.hstack([x, unseen[:, None]])
    return Chain(features, weights, best_threshold(x[:, -1], labels[:, -1]))


def best_threshold(scores: np.ndarray, truth: np.ndarray) -> float:
    """The threshold with the best F1 score, midway to the next lower score; above 1 if nothing is true."""
    order = np.argsort(-scores, kind="stable")
    scores, truth = scores[order], truth[order]
    hits = np.cumsum(truth)
    if not len(hits) or not hits[-1]:
        return 1.1
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])
    f1[:-1][scores[:-1] == scores[1:]] = 0
    best = int(f1.argmax())
    return float((scores[best] + (scores[best + 1] if best + 1 < len(scores) else 0)) / 2)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 12_000, size: int = 300,
        seeds: dict[str, list[str]] = SEEDS) -> Chain:
    """Fit the chain to at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``toxic`` (0/1; rows with a null are left out). The
    ``size`` features are used that differ most between toxic and other texts; only
    these and the labels of the sample reach the driver.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select(docs["doc_id"], docs["text"]).join(F.broadcast(chosen), "doc_id")
    seed_features = [{f for word in words for f in features_of(word) if f == xxhash.xxh64_intdigest("=" + word) >> 1}
                     for words in seeds.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, marks = [], []
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {f for token in set((text or "").split()) for f in features_of(token)}
                found.append(sorted(own))
                marks.append([int(bool(toxic) and not own.isdisjoint(seed)) for seed in seed_features] + [int(bool(toxic))])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int32()))],
                                             names=["features", "labels"])

    rows = materialise(map_rows(texts, {"text": F.col("text"), "toxic": F.col("toxic")},
                                "features array<bigint>, labels array<int>", run), "labelled")
    toxic = F.element_at("labels", -1)
    share = rows.agg(F.coalesce(F.avg(toxic), F.lit(0.0))).first()[0]
    unusual = F.pow(F.sum("toxic") - share * F.count("*"), F.lit(2)) / (F.count("*") + 1)
    top = (rows.select(F.explode("features").alias("feature"), toxic.alias("toxic")).groupBy("feature")
           .agg(unusual.alias("unusual")).orderBy(F.desc("unusual"), "feature").limit(size).collect())
    features = np.array(sorted(row["feature"] for row in top), np.int64)
    own = F.array_intersect("features", F.array(*map(F.lit, features.tolist())).cast("array<bigint>"))
    found = rows.select(own.alias("features"), "labels").collect()
    x = np.zeros((len(found), len(features)))
    for line, row in zip(x, found):
        line[np.searchsorted(features, np.array(row["features"], np.int64))] = 1
    return fit_chain(features, x, np.array([row["labels"] for row in found], int).reshape(-1, len(seeds) + 1))


class TokenFeatures(dict):
    """Places of a chain's features in tokens, remembered for up to ``size`` distinct ones."""

    def __init__(self, features: np.ndarray, size: int = 300_000):
        super().__init__()
        self.places, self.size = {int(f): k for k, f in enumerate(features)}, size

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) >= self.size:
            self.clear()
        value = self[token] = tuple(self.places[f] for f in features_of(token) if f in self.places)
        return value


def score(docs: DataFrame, chain: Chain, seeds: dict[str, list[str]] = SEEDS) -> DataFrame:
    """``doc_id, text_key, toxic`` and a probability ``p_<category>`` for every row of ``docs``.

    Whole texts are scored. Null and empty texts have no features and are judged by
    the intercepts alone.
    """
    model = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{name}" for name in (*seeds, VERDICT)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = model.value
        places = TokenFeatures(chain.features)
        for batch in batches:
            x = np.zeros((len(batch), len(chain.features)), np.float32)
            for row, text in zip(x, batch.column(2)):
                found = set(map(places.__getitem__, set((text.as_py() or "").split())))
                row[[k for own in found for k in own]] = 1
            p = chain.predict(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(p[:, -1] >= chain.threshold), *map(pa.array, p.T.astype(float))],
                names=["doc_id", "text_key", "toxic", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs, {"doc_id": docs["doc_id"], "text_key": text_key(docs["text"]), "text": docs["text"]},
                    f"doc_id {kind}, text_key bigint, toxic boolean, " + ", ".join(f"{name} double" for name in names), run)


def keep_clean(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` without the toxic ones; all columns and repeated rows are kept."""
    toxic = score(docs, chain).where("toxic").select("doc_id", "text_key").distinct()
    return join_verdicts(docs, text_key(docs["text"]), toxic, "left_anti").select("doc.*")
