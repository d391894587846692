"""Text quality from a regularised quadratic discriminant over statistics of the text.

Good and bad texts are each described by the mean and covariance of a dozen
transformed statistics: how long words and lines are, how much of a text is
capitals, digits, marks or repetition. A text is scored by the difference of its
log densities under both, taken from Mahalanobis distances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_lake.llm.tables import read_table, stored
from indicator_lake.llm.words import hash_words, mix, slices, word_starts

# Share of the covariance that comes from both classes together, and of it the share of its diagonal alone.
POOLED, DIAGONAL = 0.1, 0.2

NAMES = ("words", "word_length", "capitals", "digits", "stops", "marks", "beyond_ascii", "distinct_words", "repeated_words", "words_a_line", "marked_words", "capital_words")

_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 1  # between words
_KIND[65:91] = 2
_KIND[97:123] = 3
_KIND[48:58] = 4
_KIND[list(b".,")] = 5
_KIND[192:] = 6  # first byte of a character beyond ASCII
_KIND[128:192] = 7
_MARK = 0  # any other byte


def _log_odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.log((part + 0.5) / (whole - part + 0.5))


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``NAMES`` for each text; counts as logarithms and shares as log odds. A null text counts as empty."""
    found = [np.zeros((0, len(NAMES)))]
    for _, raw, offsets in slices(texts):
        kind = _KIND[raw]

        def count(inside: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(inside)])[offsets])

        kinds = [count(kind == k) for k in range(7)]
        letters = kinds[2] + kinds[3] + kinds[6]
        chars = letters + kinds[_MARK] + kinds[4] + kinds[5]
        words, starts = hash_words(raw, offsets)
        n, first = np.diff(starts), word_starts(raw, offsets)
        text = np.repeat(np.arange(len(n)), n)
        distinct = np.bincount(text[np.unique(words + mix(text.astype(np.uint64)), return_index=True)[1]], minlength=len(n))
        again = np.bincount(text[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])], minlength=len(n))
        # The last byte of each word: back from the next word over what stands between them.
        inside = np.maximum.accumulate(np.where(kind != 1, np.arange(len(raw)), 0))
        last = inside[np.append(first[1:], len(raw))[:len(first)] - 1]
        marked = np.bincount(text[kind[last] == _MARK], minlength=len(n))
        capital = np.bincount(text[kind[first] == 2], minlength=len(n))
        lines = count(raw == 10) + 1
        found.append(np.stack([
            np.log1p(n), np.log((chars + 1) / (n + 1)), _log_odds(kinds[2], letters), _log_odds(kinds[4], chars), _log_odds(kinds[5], chars),
            _log_odds(kinds[_MARK], chars), _log_odds(kinds[6], chars), _log_odds(distinct, n), _log_odds(again, n), np.log((n + 1) / lines),
            _log_odds(marked, n), _log_odds(capital, n)], axis=1))
    return np.concatenate(found)


@dataclass
class Model:
    """Scale of the statistics, and for both classes (bad, good) the log prior, mean and Cholesky factor of the covariance."""

    scale: np.ndarray
    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance that each row of statistics is of a good text."""
        logs = []
        for prior, mean, factor in zip(self.priors, self.means, self.factors):
            away = np.linalg.solve(factor, (rows / self.scale - mean).T)
            logs.append(prior - np.log(np.diag(factor)).sum() - (away ** 2).sum(axis=0) / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, pooled: float = POOLED, diagonal: float = DIAGONAL) -> Model:
    """A model from how many rows each class has, their sums, and the sums of their outer products.

    Each covariance is drawn towards the one of both classes together, and that
    one towards its diagonal. One more row of both classes together is counted
    to each, so that a class without rows is no likelier anywhere.
    """
    total = max(1.0, counts.sum())
    middle = sums.sum(axis=0) / total
    spread = products.sum(axis=0) / total - np.outer(middle, middle)
    scale = np.sqrt(np.maximum(np.diag(spread), 1e-6))
    spread = spread / np.outer(scale, scale)
    shared = (1 - diagonal) * spread + diagonal * np.diag(np.maximum(np.diag(spread), 1e-3)) + 1e-6 * np.eye(len(scale))
    means, factors = [], []
    for n, s, p in zip(counts, sums, products):
        mean = (s + middle) / (n + 1)
        own = (p + np.outer(middle, middle)) / (n + 1) - np.outer(mean, mean)
        share = max(pooled, min(1.0, 2 * len(scale) / (n + 1)))
        means.append(mean / scale)
        factors.append(np.linalg.cholesky((1 - share) * own / np.outer(scale, scale) + share * shared))
    return Model(scale, np.log((counts + 1) / (counts.sum() + 2)), np.array(means), np.array(factors))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``statistics`` (see ``NAMES``) for every row; other columns are not read."""
    def measure(batches):
        for batch in batches:
            rows = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(list(rows), pa.list_(pa.float64()))], names=["key", "statistics"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(measure, f"key {docs.schema[key].dataType.simpleString()}, statistics array<double>").withColumnRenamed("key", key)


def fit_quality(measured: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> Model:
    """A model from the measured rows that ``labels`` marks 1 (good) or 0 (bad).

    All labelled rows count. They are summed up on the executors; the driver
    gets one row for each class. Rows with a null key or label are left out; a
    row counts once for each of its labels. Without labels every score is 0.5.
    """
    labels = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).where("_key is not null and _label in (0, 1)")
    rows = measured.join(labels, F.col(key) == F.col("_key"))
    size = len(NAMES)
    x = lambda i: F.col("statistics")[i]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = rows.groupBy("_label").agg(F.count("*"), F.array(*[F.sum(x(i)) for i in range(size)]), F.array(*[F.sum(x(i) * x(j)) for i, j in pairs])).collect()
    counts, sums, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for mark, n, total, crossed in found:
        counts[mark], sums[mark] = n, total
        for (i, j), value in zip(pairs, crossed):
            products[mark, i, j] = products[mark, j, i] = value
    return discriminant(counts, sums, products)


def score_quality(measured: DataFrame, model: Model) -> DataFrame:
    """The measured rows with ``quality``, the chance from 0 to 1 that the text is good."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality(rows: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(rows.flatten().to_numpy().reshape(len(rows), -1)))

    return measured.withColumn("quality", quality("statistics"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    measured = stored(text_statistics(read_table(spark, folder, "documents")), "text-statistics")
    scored = score_quality(measured, fit_quality(measured, read_table(spark, folder, "labels").where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))
