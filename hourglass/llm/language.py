"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams.  A multinomial
logistic regression learns with the follow-the-regularised-leader rule, whose
elastic-net penalty leaves most weights at zero, and a temperature then brings
its confidence in line with how often it is right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import hash_fraction, ship_with_tasks
from hourglass.sources.tables import read_table

UNKNOWN = "und"
#: N-grams of 1 to 3 characters fall into so many features; one more feature is constant.
N_GRAMS, FEATURES = 3, 1 << 15
#: Texts of each language to learn from, at most; one in CALIBRATE_EVERY sets the temperature. Groups of LEARNERS learn on their own.
LEARN_PER_LANGUAGE, CALIBRATE_EVERY, LEARNERS, EPOCHS = 1200, 6, 4, 4
#: Learning rate and its smoothing, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1

LETTERS = np.fromiter((chr(i).isalpha() for i in range(1 << 16)), dtype=bool)


def n_gram_counts(text: str | None) -> np.ndarray:
    """How often each feature occurs in the whole text: letters in lower case, anything else as one space."""
    codes = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = LETTERS[np.minimum(codes, len(LETTERS) - 1)] | (codes >= len(LETTERS))
    codes = np.where(letter, codes, 32)[letter | np.concatenate([[True], letter[:-1]])].astype(np.uint64)
    counts, grams = np.zeros(FEATURES, dtype=np.int64), np.zeros(len(codes), dtype=np.uint64)
    for n in range(min(N_GRAMS, len(codes))):
        grams = (grams[:len(codes) - n] if n == 0 else grams[:-1]) * np.uint64(0x100000001B3) + codes[n:] + np.uint64(1)
        slots = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)
        counts += np.bincount(slots.astype(np.int64), minlength=FEATURES)
    return counts


def tf_idf(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of the text and their values, as a vector of length 1, and the constant feature."""
    counts = n_gram_counts(text)
    found = np.flatnonzero(counts)
    values = (1 + np.log(counts[found])) * idf[found]
    return np.append(found, FEATURES), np.append(values / max(float(np.sqrt(values @ values)), 1e-12), 1.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities from scores, along the last axis."""
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def leader_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that follow from the summed gradients: zero where they don't outweigh the penalty L1."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def fit_leader(texts: list[str], labels: list[int], classes: int, idf: np.ndarray) -> np.ndarray:
    """Weights (features x classes) after EPOCHS passes over the texts."""
    docs = [tf_idf(t, idf) for t in texts]
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))
    order = np.random.default_rng(3)
    for _ in range(EPOCHS):
        for i in order.permutation(len(docs)):
            at, x = docs[i]
            weights = leader_weights(z[at], n[at])
            miss = softmax(x @ weights)
            miss[labels[i]] -= 1
            slope = x[:, None] * miss
            grown = n[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * weights
            n[at] = grown
    return leader_weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    def loss(temperature: float) -> float:
        return -np.log(softmax(scores / temperature)[np.arange(len(labels)), labels] + 1e-12).mean()
    return min(np.geomspace(0.05, 20, 121), key=loss) if len(labels) else 1.0


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, IDF by feature, weights and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str | None) -> np.ndarray:
        """A score for each language, before the temperature."""
        at, x = tf_idf(text, self.idf)
        return x @ self.weights[at]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; UNKNOWN and 0 for a text without a letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        chances = softmax(self.scores(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed IDF of every feature over all ``texts``; each task adds up its own before the shuffle."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(FEATURES + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                found[:-1] += n_gram_counts(text) > 0
            found[-1] += len(batch)
        at = np.flatnonzero(found)
        yield pd.DataFrame({"feature": at, "docs": found[at]})

    total = np.zeros(FEATURES + 1)
    counted = texts.select("text").mapInPandas(count, "feature int, docs long").groupBy("feature").agg(F.sum("docs").alias("docs")).toPandas()
    total[counted["feature"]] = counted["docs"]
    return np.log((1 + total[-1]) / (1 + total[:-1])) + 1


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows with a null text or lang are ignored.

    The IDF covers all the rows.  The weights come from about
    LEARN_PER_LANGUAGE texts of each language, dealt to LEARNERS groups that
    are fitted side by side and averaged.  Without any row, the model knows
    no language and every prediction is UNKNOWN.
    """
    ship_with_tasks(__name__)
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    there = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(there)
    idf = _inverse_frequencies(labelled)
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES + 1, 0)))
    rates = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, LEARN_PER_LANGUAGE / there[lang]))])
    part = F.pmod(F.xxhash64("doc_id", "text", F.lit("part")), F.lit(LEARNERS * CALIBRATE_EVERY))
    sample = labelled.where(hash_fraction(F.col("doc_id"), F.col("text"), F.lit("learn")) < rates[F.col("lang")]).withColumn("part", part)
    calibrate = F.col("part") < LEARNERS
    codes = {lang: i for i, lang in enumerate(languages)}

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["text", "lang"])
        weights = fit_leader(group["text"].tolist(), [codes[x] for x in group["lang"]], len(codes), idf)
        feature, language = np.nonzero(weights)
        return pd.DataFrame({"feature": feature, "language": language, "weight": weights[feature, language]})

    fitted = sample.where(~calibrate).groupBy(F.pmod("part", F.lit(LEARNERS)).alias("learner")) \
        .applyInPandas(lambda group: fit(group), "feature int, language int, weight double")
    found = fitted.groupBy("feature", "language").agg((F.sum("weight") / LEARNERS).alias("weight")).toPandas()
    weights = np.zeros((FEATURES + 1, len(languages)))
    weights[found["feature"], found["language"]] = found["weight"]
    model = LanguageModel(languages, idf, weights)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"scores": [model.scores(t) for t in batch["text"]], "label": [codes[x] for x in batch["lang"]]})

    seen = sample.where(calibrate).select("text", "lang").mapInPandas(measure, "scores array<double>, label int").toPandas()
    temperature = fit_temperature(np.array(seen["scores"].tolist()).reshape(len(seen), -1), seen["label"].to_numpy())
    return LanguageModel(languages, idf, weights, float(temperature))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to the columns of ``docs``, from the whole ``text`` alone.

    A null text or one without a letter is UNKNOWN with score 0.  Columns of
    these names that ``docs`` has already are replaced.
    """
    ship_with_tasks(__name__)
    docs = docs.drop("lang_pred", "score")

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang_pred", "score"])

    predicted = F.pandas_udf(predict, "lang_pred string, score double")(F.col("text"))
    return docs.withColumn("_language", predicted).select(*docs.columns, "_language.lang_pred", "_language.score")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure the model: one in four."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the stored documents, learned from the three quarters that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
