"""Training corpus from raw documents: clean, without copies, mixed and tokenised.

Each stage takes the session, the documents that the stage before kept, and the
folder of the corpus tables. ``run`` writes each stage's documents to the shared
scratch folder and reads them again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_lake.llm import byte_pairs, exact_copies, mixture, similar_sets, toxicity
from indicator_lake.llm.tables import read_table, small_side, stored, without_keys

TOXIC_FROM = 0.7


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, does not reject."""
    scored = toxicity.score_toxicity(docs, toxicity.fit_on_folds(spark, folder, docs))
    return scored.where(F.col("toxicity") < TOXIC_FROM).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_copies.drop_copies(docs)


def own_keys(docs: DataFrame) -> DataFrame:
    """All rows as a column ``row``, with a ``key`` that different texts never share.

    It is the id, unless other texts repeat it or it is null: then all texts but
    one of that id get a hash above all ids.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_text"))
    several = rows.groupBy("_id").agg(F.min("_text").alias("_first"), F.max("_text").alias("_last")).where("_id is null or _first != _last")
    several = small_side(several.select(F.col("_id").alias("_same"), "_first"), "repeated-ids")
    hashed = F.xxhash64("_id", "_text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    other = F.col("_id").isNull() | F.coalesce(F.col("_text") != F.col("_first"), F.lit(False))
    return rows.join(several, F.col("_id") == F.col("_same"), "left").select("row", F.when(other, hashed).otherwise(F.col("_id")).alias("key"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    rows = own_keys(docs)
    found = similar_sets.similar_documents(rows.select("key", "row.text"), key="key")
    gone = stored(found.where("key != component_id").select("key").distinct(), "near-copies")
    return without_keys(rows, "key", gone, gone.count()).select("row.*")


def to_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of weighted sources takes them."""
    return mixture.mixed(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    keyed = docs.select(F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha")).alias("doc"), "text")
    coded = byte_pairs.recode_texts(keyed, ranks, key="doc")
    return coded.select("doc.doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                        (F.sha2("decoded", 256) == F.col("doc.sha")).alias("round_trip"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixture", to_mixture),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
