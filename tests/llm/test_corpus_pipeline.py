"""Every stage of the corpus pipeline on a small folder of tables made up here."""

import random

import pytest

import corpus_pipeline


def text_of(rng, n=60):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(8)
    rows = [(i, text_of(rng), "en", f"s{i % 3}", 1) for i in range(300)]
    rows = [(i, t + " blockhead" * (i % 6 == 0), *rest) for i, t, *rest in rows]
    rows += [(1000 + i, rows[i][1], "en", None, 1) for i in range(1, 40, 7)]
    rows += [(2000, None, None, "s1", 1), (2001, "", "en", "s1", 1), (None, text_of(rng), "en", "s2", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_follow_each_other(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, folder)
    kept = {r["doc_id"] for r in clean.collect()}
    assert len(kept & set(range(0, 300, 6))) < 5 and len(kept & {i for i in range(300) if i % 6}) > 240
    single = stages["exact copies"](spark, docs, folder)
    assert single.columns == docs.columns and single.count() == docs.selectExpr("coalesce(text, '')").distinct().count()
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert len(tokens) > 200 and all(r["round_trip"] for r in tokens)


def test_near_copies_are_dropped_by_row(spark):
    rng = random.Random(9)
    near, other = text_of(rng, 90), text_of(rng, 90)
    rows = [(3, near), (5, near + " more"), (5, other), (None, text_of(rng)), (None, near + " again"), (7, None), (8, "")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, key string")
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if (r["doc_id"], r["text"]) not in (rows[1], rows[4]))
    assert corpus_pipeline.without_near_copies(spark, docs.where("false"), "").count() == 0
