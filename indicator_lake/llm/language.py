"""Language of a text: sparse multinomial logistic regression on character n-grams.

Runs of one to three letters are hashed, weighed by TF-IDF with document
frequencies over the whole table, and scored by a model trained with
follow-the-regularised-leader, whose L1 penalty keeps most weights at zero and
whose L2 penalty holds the rest down. A temperature fitted on examples that
training has not seen turns the scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicator_lake.llm.tables import read_table, summed_counts

FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
EXAMPLES_PER_LANGUAGE = 1500
SLICES = 256
UNKNOWN = "und"

_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    if not _LETTERS:
        _LETTERS.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _LETTERS[0]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of one to three characters of the lower-cased text and how often each occurs.

    Anything between words counts as one space. Without a letter there are none.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.where(letter, codes, 32).astype(np.uint64)
    codes = np.concatenate([[32], codes[np.concatenate([[True], letter[1:] | letter[:-1]])], [32]]).astype(np.uint64)
    total, runs = np.zeros(len(codes), np.uint64), []
    for n in range(3):
        total = total[:len(codes) - n] * np.uint64(0x100000001B3) + codes[n:] + np.uint64(n + 1)
        runs.append((total * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS))
    counts = np.bincount(np.concatenate(runs).astype(np.int64), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class Model:
    """Languages, inverse document frequencies, weights (feature by language) and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def values(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[found]
        return x / max(np.sqrt(x @ x), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        found, counts = features(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax(self.values(found, counts) @ self.weights[found] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(examples: list[tuple[np.ndarray, np.ndarray, str]], idf: np.ndarray, epochs: int = 4, rate: float = 1.0,
          l1: float = 0.02, l2: float = 0.02) -> Model:
    """Fit a model to (features, counts, language); every fifth example only sets the temperature."""
    languages = sorted({language for *_, language in examples})
    model = Model(languages, idf, np.zeros((FEATURES, max(1, len(languages)))))
    if len(languages) < 2:
        return model
    data = [(found, model.values(found, counts), languages.index(language)) for found, counts, language in examples]
    held, data = data[::5], [x for i, x in enumerate(data) if i % 5] or data
    pull, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(data)):
            found, x, language = data[i]
            z, n = pull[found], squares[found]
            w = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / (l2 + (1 + np.sqrt(n)) / rate)
            error = softmax(x @ w)
            error[language] -= 1
            gradient = x[:, None] * error
            squares[found] = n + gradient ** 2
            pull[found] = z + gradient - (np.sqrt(squares[found]) - np.sqrt(n)) / rate * w
    model.weights = -np.sign(pull) * np.maximum(np.abs(pull) - l1, 0) / (l2 + (1 + np.sqrt(squares)) / rate)
    scores = np.array([x @ model.weights[found] for found, x, _ in held])
    right = np.array([language for *_, language in held])
    losses = {t: -np.log(np.maximum(softmax(scores / t)[np.arange(len(right)), right], 1e-12)).mean() for t in np.geomspace(0.05, 20, 60)}
    model.temperature = float(min(losses, key=losses.get))
    return model


def fit_languages(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  per_language: int = EXAMPLES_PER_LANGUAGE) -> Model:
    """A model of the languages that rows where ``learn`` holds name.

    It is trained on at most ``per_language`` rows of each, the first by a hash
    of the key; document frequencies come from all of them, and nothing from
    rows without a language or outside ``learn``.
    """
    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for t in batch.column(0).to_pylist():
            total[features(t)[0]] += 1

    rows = docs.where(learn & F.col(lang).isNotNull() & F.col(text).isNotNull())
    frequency = summed_counts(rows.select(text), count, FEATURES)
    idf = np.log((1 + frequency.max()) / (1 + frequency)) + 1

    order = F.xxhash64(F.col(key), F.lit(5))
    # The first of each slice of a language hold the first of the language, so no task orders all its rows.
    firsts = rows.select(F.col(lang).alias("_lang"), order.alias("_order"), F.pmod(order, F.lit(SLICES)).alias("_slice"))
    for group in (["_lang", "_slice"], ["_lang"]):
        firsts = firsts.withColumn("_n", F.row_number().over(Window.partitionBy(*group).orderBy("_order"))).where(F.col("_n") <= per_language)
    last = firsts.groupBy("_lang").agg(F.max("_order").alias("_last"))
    chosen = rows.select(F.col(lang).alias("lang"), F.col(text).alias("text"), order.alias("order")).join(
        F.broadcast(last), (F.col("lang") == F.col("_lang")) & (F.col("order") <= F.col("_last")))

    def example(batches):
        for batch in batches:
            found = [features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("order"), batch.column("lang"), pa.array([f.astype(np.uint16).tobytes() for f, _ in found], pa.binary()),
                 pa.array([c.astype(np.uint32).tobytes() for _, c in found], pa.binary())], names=["order", "lang", "found", "counts"])

    examples = chosen.select("order", "lang", "text").mapInArrow(example, "order long, lang string, found binary, counts binary").toLocalIterator()
    examples = sorted(((r["order"], r["lang"], r["found"], r["counts"]) for r in examples if r["found"]))
    return train([(np.frombuffer(f, np.uint16).astype(np.int64), np.frombuffer(c, np.uint32), name) for _, name, f, c in examples], idf)


def identify(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) for every row.

    A null text, one without letters, or a model without languages gives
    ``und`` and 0. Only the text decides. Rows that repeat a key are scored one
    by one; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            done = [shared.value.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([x[0] for x in done], pa.string()), pa.array([x[1] for x in done], pa.float64())],
                                             names=["key", "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(score, f"key {docs.schema[key].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs, ~held_out)
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
