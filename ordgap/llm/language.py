"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Features are hashed n-grams of 1 to 3 characters of the lower-cased text, everything but letters
read as a space. Term frequency is the share of the text's n-grams, so a text's score is the mean
weight of its n-grams and long texts need no feature table. Document frequencies come from all
training texts. The weights are fitted on a bounded sample of them with follow-the-regularised-
leader and an elastic-net penalty, which leaves most weights at zero; a temperature fitted on a
part of the sample kept out of training makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordgap.llm.kept import release
from ordgap.llm.tokens import small_batches

BUCKETS = 1 << 16
SAMPLE_DOCUMENTS = 2_000  # labelled texts that the weights are fitted on, spread over the languages
SCALE = 100.0  # term frequencies count per hundred n-grams
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Code point -> itself for letters, a space for all others."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], "u4")


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of all n-grams of a whole text; empty for null and for texts without a letter."""
    if not text:
        return np.zeros(0, "u4")
    codes = _letter_codes()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")]
    if codes.max() == 32:
        return np.zeros(0, "u4")
    one = codes * np.uint32(2654435761)
    two = (one[:-1] ^ codes[1:]) * np.uint32(2246822519)
    three = (two[:-1] ^ codes[2:]) * np.uint32(3266489917)
    return np.concatenate([one, two, three]) >> np.uint32(16)


@dataclass
class LanguageModel:
    """weights[bucket, language] hold inverse document frequency and temperature already.

    `usual` marks the buckets that at least one training text in a thousand holds.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    usual: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """(language, probability, share of the text's n-grams that are usual in the training texts).

        (und, 0, 0) for null, for texts without a letter and without languages. The probability compares
        the learned languages only; a text in another language shows by its unusual n-grams.
        """
        buckets = ngram_buckets(text)
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0, 0.0
        logits = self.weights.take(buckets, axis=0).mean(axis=0, dtype="f8") + self.bias
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum()), float(self.usual[buckets].mean())


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """Number of texts that hold each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        total = np.zeros(BUCKETS, "i8")
        for batch in batches:
            for text in batch.column(0):
                held = np.zeros(BUCKETS, bool)
                held[ngram_buckets(text.as_py())] = True
                total += held
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = (texts.select("text").mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(BUCKETS)
    total[counts["bucket"].to_numpy("i8")] = counts["n"]
    return total


def _sample_features(sample: DataFrame) -> pd.DataFrame:
    """(lang, buckets, shares) of the sampled texts."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                found = [np.unique(ngram_buckets(t), return_counts=True) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([b.astype("<u4").tobytes() for b, _ in found], pa.binary()),
                     pa.array([(SCALE * n / max(1, n.sum())).astype("<f4").tobytes() for _, n in found], pa.binary())],
                    names=["lang", "buckets", "shares"])

    return sample.select("lang", "text").mapInArrow(features, "lang string, buckets binary, shares binary").toPandas()


class FtrlClassifier:
    """Multinomial logistic regression by FTRL-proximal steps with L1 and L2 penalties."""

    def __init__(self, classes: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((BUCKETS + 1, classes))  # the last row is the bias
        self.n = np.zeros((BUCKETS + 1, classes))

    def weights(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[rows], self.n[rows]
        step = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / step)

    def learn(self, rows: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(rows)
        slope = _softmax(values @ w)
        slope[label] -= 1
        g = values[:, None] * slope
        n = self.n[rows]
        self.z[rows] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[rows] = n + g * g


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on texts that took no part in training."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    own = np.arange(len(labels))
    loss = [-np.log(_softmax(logits / t)[own, labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def fit_language_model(labelled: DataFrame, epochs: int = 3, sample_documents: int = SAMPLE_DOCUMENTS,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model from labelled texts. Rows with a null language are left out; null texts teach nothing.

    The sample holds about `sample_documents` rows, as many for each language as there are.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), "f4"), np.zeros(0), np.zeros(BUCKETS, bool))
    held, texts = _document_frequencies(rows), sum(counts.values())
    idf = np.log((1 + texts) / (1 + held)) + 1
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in
                                        (lang, sample_documents / len(languages) / counts[lang])]), F.col("lang"))
    chance = F.pmod(F.xxhash64(F.lit("sample"), "id", "text"), F.lit(1 << 30)) / (1 << 30)
    sample = _sample_features(rows.where(chance < share))

    examples = [(np.append(b, BUCKETS), np.append(v * idf[b], 1.0), languages.index(lang))
                for lang, b, v in zip(sample["lang"], (np.frombuffer(x, "<u4") for x in sample["buckets"]),
                                      (np.frombuffer(x, "<f4") for x in sample["shares"]))]
    rng = np.random.default_rng(1)
    order = rng.permutation(len(examples))
    kept_out, training = order[:len(order) // 5], order[len(order) // 5:]
    model = FtrlClassifier(len(languages))
    for _ in range(epochs):
        for i in rng.permutation(training):
            model.learn(*examples[i])
    weights = model.weights()
    logits = np.array([v @ weights[rows] for rows, v, _ in (examples[i] for i in kept_out)])
    temperature = _temperature(logits, np.array([examples[i][2] for i in kept_out], int))
    return LanguageModel(languages, (weights[:-1] * idf[:, None] * SCALE / temperature).astype("f4"),
                         weights[-1] / temperature, held > texts / 1_000)


def language_of(text_col: str, model: LanguageModel) -> Column:
    """Struct (lang_pred, score, usual) of a whole text, from the text alone."""
    @F.pandas_udf("lang_pred string, score double, usual double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        release()
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "usual"])

    return predict(F.col(text_col))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every document row; other columns are left out."""
    return docs.select(id_col, language_of(text_col, model).alias("found")).select(id_col, "found.lang_pred", "found.score")
