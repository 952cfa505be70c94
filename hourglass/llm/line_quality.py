"""Text quality by a linear-chain conditional random field over lines.

Each line is good or bad.  The field scores a line by what it and its
neighbours look like, and a pair of lines by whether they are of one kind;
forward-backward gives the probability that a line is good.  A document's
quality is the mean of these, weighted by length, brought to the scale of the
labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import hash_fraction, ship_with_tasks
from hourglass.sources.tables import read_table

#: Labelled documents of each quality that the field learns from, at most, and the parts that learn on their own.
LEARN_PER_LABEL, LEARNERS = 1500, 4
PREDICT_FROM = 0.3

#: Kinds of bytes: 0 lower case and beyond ASCII, 1 upper case, 2 digit, 3 white space, 4 usual punctuation, 5 other.
KINDS = np.full(256, 5, dtype=np.uint8)
KINDS[list(range(97, 123)) + list(range(128, 256))] = 0
KINDS[65:91], KINDS[48:58], KINDS[[9, 10, 11, 12, 13, 32]] = 1, 2, 3
KINDS[list(b".,;:'\"-()?")] = 4


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line that isn't blank, with its neighbours' features, and the lines' lengths."""
    lines = [line for line in text.split("\n") if line.strip()] or [""]
    own, seen, length = [], set(), []
    for line in lines:
        data = np.frombuffer(line.encode("utf-8", "replace"), dtype=np.uint8)
        share = np.bincount(KINDS[data], minlength=6) / max(1, len(data))
        words = line.split()
        n = max(1, len(words))
        own.append([
            share[1] > 0.3, min(1.0, 2 * share[1]), min(1.0, 5 * share[2]), min(1.0, 10 * share[4]),
            min(1.0, 10 * share[5]), share[5] > 0.05, share[5] > 0.01,
            1 - len(set(words)) / n, n > 8 and len(set(words)) < n / 2, n < 4, min(1.0, np.log1p(n) / 6),
            line in seen, not line.rstrip().endswith((".", "!", "?", ":", "\"")), min(1.0, len(line) / n / 20), not words,
        ])
        seen.add(line)
        length.append(len(line) + 1)
    own = np.asarray(own, dtype=np.float64)
    edge = np.zeros((1, own.shape[1]))
    first, last = np.zeros((len(own), 1)), np.zeros((len(own), 1))
    first[0], last[-1] = 1, 1
    neighbours = [np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]
    return np.hstack([np.ones((len(own), 1)), own, *neighbours, first, last]), np.asarray(length, dtype=np.float64)


def marginals(scores: np.ndarray, same: float) -> tuple[np.ndarray, float]:
    """P(line is good) for each line by forward-backward, and the expected number of equal neighbours.

    ``scores`` are the log-odds of good; two neighbours of one kind add ``same``.
    """
    n, stay = len(scores), np.exp(same)
    good = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    ahead, back = np.empty(n), np.empty(n)
    ahead[0], back[-1] = good[0], 0.5
    for i in range(1, n):
        a = ahead[i - 1]
        g, b = good[i] * (a * stay + 1 - a), (1 - good[i]) * ((1 - a) * stay + a)
        ahead[i] = g / (g + b)
    for i in range(n - 2, -1, -1):
        g, b = good[i + 1] * back[i + 1], (1 - good[i + 1]) * (1 - back[i + 1])
        up, down = g * stay + b, b * stay + g
        back[i] = up / (up + down)
    found = ahead * back / (ahead * back + (1 - ahead) * (1 - back))
    if n == 1:
        return found, 0.0
    a, g = ahead[:-1], good[1:] * back[1:]
    b = (1 - good[1:]) * (1 - back[1:])
    equal, other = stay * (a * g + (1 - a) * b), a * b + (1 - a) * g
    return found, float((equal / (equal + other)).sum())


def fit_field(texts: list[str], labels: list[int], rounds: int = 3, steps: int = 40, penalty: float = 1e-3) -> np.ndarray:
    """Weights of the line features and, last, of equal neighbours.

    Lines start with their document's label.  After each round the lines of a
    bad document that look good become good, but for the worst of them.
    """
    docs = [line_features(t)[0] for t in texts]
    kinds = [np.full(len(x), float(y)) for x, y in zip(docs, labels)]
    weights = np.zeros(docs[0].shape[1] + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    step = 0
    for round_ in range(rounds):
        for _ in range(steps):
            step += 1
            slope = penalty * weights * len(docs)
            for x, y in zip(docs, kinds):
                p, equal = marginals(x @ weights[:-1], weights[-1])
                slope[:-1] += x.T @ (p - y) / len(x)
                slope[-1] += (equal - (y[1:] == y[:-1]).sum()) / len(x)
            slope /= len(docs)
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            weights = weights - 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        for i, (x, y) in enumerate(zip(docs, labels)):
            if y == 0:
                p = marginals(x @ weights[:-1], weights[-1])[0]
                kinds[i] = ((p > 0.5) & (p > p.min())).astype(float)
    return weights


def goodness(text: str | None, weights: np.ndarray) -> float:
    """Log-odds of the length-weighted mean probability that a line is good."""
    x, length = line_features(text or "")
    good = float(np.average(marginals(x @ weights[:-1], weights[-1])[0], weights=length))
    return float(np.log((good + 1e-4) / (1 - good + 1e-4)))


def fit_scale(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn log-odds of goodness into the label's log-odds (logistic regression by Newton steps)."""
    x, w = np.column_stack([values, np.ones(len(values))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - labels) + 1e-2 * (w - [1, 0]))
    return max(float(w[0]), 1e-3), float(w[1])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the field, and slope and offset of the document score."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        """The chance, from 0 to 1, that the text is labelled good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * goodness(text, self.weights) + self.offset, -30, 30))))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Takes about LEARN_PER_LABEL labelled documents of each quality.  Groups of
    them are fitted side by side and their weights averaged.  Labels other
    than 0 and 1 are ignored; without documents of both kinds, every text
    scores 0.5.
    """
    ship_with_tasks(__name__)
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    there = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    rate = F.lit(0.0)
    for quality, count in there.items():
        rate = F.when(F.col("quality") == quality, min(1.0, LEARN_PER_LABEL / count)).otherwise(rate)
    # About 2 * LEARN_PER_LABEL short rows, whatever the size of the tables.
    some = F.broadcast(labels.where(hash_fraction(F.col("doc_id"), F.lit("learn")) < rate))
    learn = docs.select("doc_id", "text").join(some, "doc_id").select("text", "quality", F.pmod(F.xxhash64("doc_id"), F.lit(LEARNERS)).alias("part"))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("text", na_position="first")
        if part["quality"].nunique() < 2:
            return pd.DataFrame({"weights": []})
        return pd.DataFrame({"weights": [fit_field([t or "" for t in part["text"]], part["quality"].tolist())]})

    fitted = [np.array(r.weights) for r in learn.groupBy("part").applyInPandas(fit, "weights array<double>").collect()]
    if not fitted:
        return QualityModel(np.zeros(len(line_features("")[0][0]) + 1), 0.0, 0.0)
    weights = np.mean(sorted(fitted, key=tuple), axis=0)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"value": [goodness(t, weights) for t in batch["text"]], "quality": batch["quality"]})

    measured = learn.select("text", "quality").mapInPandas(measure, "value double, quality int").toPandas().sort_values(["value", "quality"])
    slope, offset = fit_scale(measured["value"].to_numpy(), measured["quality"].to_numpy())
    good = measured["quality"].sum()
    # The two kinds were drawn at different rates.
    return QualityModel(weights, slope, offset + float(np.log(there[1] / there[0]) - np.log(good / (len(measured) - good))))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every text: one row per row of ``docs`` (doc_id, text) with doc_id, score, predicted.

    ``predicted`` is 1 from a score of PREDICT_FROM.  A null text counts as
    empty, which is one blank line; other columns are ignored.
    """
    ship_with_tasks(__name__)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(t) for t in batch["text"]]})

    scored = docs.select("doc_id", "text").mapInPandas(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int"))


def line_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the stored documents, learned from four fifths of their labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
