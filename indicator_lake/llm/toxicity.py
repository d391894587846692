"""Toxic texts, learned from confirmed toxic ones and unlabelled text alone.

The classifier minimises the non-negative positive-unlabelled risk: unlabelled
texts count as clean, less the share of toxic ones that the class prior says is
among them, and that difference is never let below zero. Features are the runs
of five bytes that toxic texts hold much more often than text at large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_lake.llm.tables import blocks_for, cell_of, filter_of_cells, read_table, stored, summed_counts, tested
from indicator_lake.llm.words import mix, slices

RUN_BYTES = 5
FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
# Bytes of text whose runs are hashed at a time; a dozen arrays of numbers go with each.
SLICE_BYTES = 128 << 10

# Bounds of the training rows; the first by a hash of the key are taken.
TOXIC_EXAMPLES = 4000
UNLABELLED_EXAMPLES = 16000

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]
_BYTES[0x09:0x0E] = _BYTES[0x20]


def runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(First row, offsets of the texts, hashed runs of bytes by their start); runs across texts are -1."""
    for at, raw, offsets in slices(texts, SLICE_BYTES):
        total = np.zeros(max(0, len(raw) - RUN_BYTES + 1), np.uint64)
        for k in range(RUN_BYTES):
            total = total * np.uint64(0x100000001B3) + _BYTES[raw[k:k + len(total)]]
        found = np.full(len(raw), -1, np.int64)
        found[:len(total)] = (total * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        for k in range(1, RUN_BYTES):
            found[offsets[1:][offsets[1:] - k >= offsets[:-1]] - k] = -1
        yield at, offsets, found


def _count_texts(batch: pa.RecordBatch, total: np.ndarray) -> None:
    """Add 1 for each text to the features it holds."""
    last = np.zeros(FEATURES, np.int32)
    for _, offsets, found in runs(batch.column("text")):
        for i in range(len(offsets) - 1):
            own = found[offsets[i]:offsets[i + 1]]
            own = own[own >= 0]
            place = np.arange(len(own), dtype=np.int32)
            last[own] = place
            total[own[last[own] == place]] += 1


@dataclass
class Model:
    """Weight of each chosen feature, its place in the table of all features, and the bias."""

    column: np.ndarray
    weights: np.ndarray
    bias: float

    def found(self, texts: pa.Array) -> list[np.ndarray]:
        """The chosen features that each text holds."""
        out = []
        for _, offsets, found in runs(texts):
            chosen = np.where(found >= 0, self.column[found], -1)
            places = np.flatnonzero(chosen >= 0)
            edges = np.searchsorted(places, offsets)
            out += [np.unique(chosen[places[a:b]]) for a, b in zip(edges[:-1], edges[1:])]
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return np.array([1 / (1 + np.exp(-np.clip(self.weights[f].sum() + self.bias, -30, 30))) for f in self.found(texts)])


def choose_features(toxic: np.ndarray, texts: np.ndarray, n_toxic: int, n_texts: int, most: int = 4000) -> np.ndarray:
    """Features held by several toxic texts and at least three times as often there as in all texts."""
    share = (toxic / max(1, n_toxic)) / np.maximum((texts + 1) / max(1, n_texts), 1e-12)
    good = np.flatnonzero((toxic >= max(3, 0.002 * n_toxic)) & (share >= 3))
    return np.sort(good[np.argsort(-(toxic[good] * np.log(share[good])), kind="stable")[:most]])


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, size: int, steps: int = 600, rate: float = 0.05,
          l2: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk with the logistic loss."""
    rows = [*toxic, *unlabelled]
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
    positive = np.arange(len(rows)) < len(toxic)
    share = np.where(positive, prior / max(1, len(toxic)), 1 / max(1, len(unlabelled)))
    w, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        scores = np.bincount(at, w[column], len(rows)) + w[-1]
        chance = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        as_clean = np.logaddexp(0, scores) * share
        clean_risk = as_clean[~positive].sum() - as_clean[positive].sum()
        # Below zero the clean part is overfitted: step back along it alone.
        pull = np.where(positive, share * -1.0, share * chance) if clean_risk >= 0 else np.where(positive, share * chance, -share * chance)
        gradient = np.append(np.bincount(column, pull[at], size), pull.sum()) + l2 * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """A model from the texts of rows that ``labels`` marks 1 and from unlabelled texts.

    The class prior is the share of 1 in ``labels``. Features are chosen by
    counts over all texts; the weights are fitted to at most ``TOXIC_EXAMPLES``
    and ``UNLABELLED_EXAMPLES`` texts. Without a toxic text every score is the bias.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).where("text is not null")
    labels = labels.select(F.col(key).alias("label_id"), F.col(label).alias("label")).where("label_id is not null and label is not null")
    marked, seen = labels.where("label = 1").select("label_id").distinct(), labels.agg(F.count("*"), F.avg((F.col("label") == 1).cast("int"))).first()
    prior = min(0.9, max(1e-4, seen[1] or 0.0))
    n = marked.count()
    blocks = blocks_for(n)
    rows = tested(docs, cell_of(F.col("id"), blocks), filter_of_cells(marked.select(cell_of(F.col("label_id"), blocks).alias("cell")).distinct()))
    toxic = stored(rows.where("_maybe").join(marked, F.col("id") == F.col("label_id")).select("id", "text"), "toxic-texts")

    n_toxic, n_texts = toxic.count(), docs.count()
    column = np.full(FEATURES, -1, np.int64)
    if not n_toxic:
        return Model(column, np.zeros(1), float(np.log(prior / (1 - prior))))
    chosen = choose_features(summed_counts(toxic.select("text"), _count_texts, FEATURES),
                             summed_counts(docs.select("text"), _count_texts, FEATURES), n_toxic, n_texts)
    column[chosen] = np.arange(len(chosen))
    model = Model(column, np.zeros(len(chosen)), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def held(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("order"), pa.array([f.astype(np.int32).tobytes() for f in shared.value.found(batch.column("text"))], pa.binary())],
                                             names=["order", "found"])

    def examples(rows: DataFrame, most: int) -> list[np.ndarray]:
        order = F.xxhash64(F.col("id"), F.lit(11))
        last = rows.select(order.alias("order")).orderBy("order").limit(most).agg(F.max("order")).first()[0]
        some = rows.select(order.alias("order"), "text").where(F.col("order") <= F.lit(last)).mapInArrow(held, "order long, found binary")
        return [np.frombuffer(f, np.int32) for _, f in sorted((r["order"], bytes(r["found"])) for r in some.toLocalIterator())]

    model.weights, model.bias = train(examples(toxic, TOXIC_EXAMPLES), examples(docs, UNLABELLED_EXAMPLES), prior, len(chosen))
    return model


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """All rows as a column ``row`` of structs, with ``toxicity`` from 0 to 1; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts), pa.float64())

    return docs.select(F.struct("*").alias("row"), toxicity(F.col(text).cast("string")).alias("toxicity"))


def fit_on_folds(spark: SparkSession, folder: str, docs: DataFrame) -> Model:
    """A model from the labels of two thirds of the documents of ``folder``."""
    labels = read_table(spark, folder, "labels").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1)
    return fit_toxicity(docs, labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_toxicity(docs, fit_on_folds(spark, folder, docs))
    return scored.select("row.doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
