"""The quality classifier on held-out texts, and its statistics on odd ones, all made up here."""

import random

import numpy as np
import pyarrow as pa

from indicator_lake.llm import text_quality


def sentence(rng, n):
    return " ".join("".join(rng.choice("aeioubdglmnprst") for _ in range(rng.randrange(2, 9))) for _ in range(n)).capitalize() + ". "


def bad(rng, n):
    text = sentence(rng, n)
    return rng.choice([text.upper() + "!!", " ".join([text.split()[0]] * n), text.replace(" ", " | "), text.replace(" ", "### ")])


def test_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, (bad if i % 4 == 0 else sentence)(rng, rng.randrange(15, 200)), int(i % 4 != 0)) for i in range(800)]
    odd = [(900, None), (901, ""), (902, " \n\t"), (903, "x"), (None, "a text"), (5, "a key that repeats"), (904, "é " * 50000)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in [*((i, t) for i, t, _ in rows), *odd]], "doc_id long, text string, statistics string").repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(None, 1), (7, None)], "doc_id long, quality int")
    measured = text_quality.text_statistics(docs)
    got = text_quality.score_quality(measured, text_quality.fit_quality(measured, labels)).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r["quality"] <= 1 for r in got)
    score = {r["doc_id"]: r["quality"] for r in got}
    assert np.mean([(score[i] >= 0.5) == bool(y) for i, _, y in rows if i % 3 == 0]) > 0.97
    unknown = text_quality.fit_quality(measured, labels.where("false"))
    assert {round(r["quality"], 6) for r in text_quality.score_quality(measured, unknown).collect()} == {0.5}
    assert text_quality.text_statistics(docs.where("false")).count() == 0


def test_statistics_count_what_they_name():
    rows = text_quality.statistics(pa.array(["Ab ab! AB\nab ab", None, "é1, x"]))
    log_odds = lambda part, whole: np.log((part + 0.5) / (whole - part + 0.5))
    got = dict(zip(text_quality.NAMES, rows[0]))
    assert np.allclose([got["words"], got["capitals"], got["distinct_words"], got["repeated_words"], got["marked_words"], got["capital_words"], got["words_a_line"]],
                       [np.log(6), log_odds(3, 10), log_odds(4, 5), log_odds(1, 5), log_odds(1, 5), log_odds(2, 5), np.log(6 / 2)])
    assert np.allclose(rows[2][[3, 4, 6]], [log_odds(1, 4), log_odds(1, 4), log_odds(1, 4)]) and rows[1][0] == 0


def test_scores_are_differences_of_log_densities():
    rng = np.random.default_rng(0)
    classes = [rng.normal(0, 1, (500, 12)) * np.arange(1, 13), rng.normal(1, 2, (900, 12))]
    model = text_quality.discriminant(np.array([500.0, 900.0]), np.array([x.sum(0) for x in classes]), np.array([x.T @ x for x in classes]))
    x = rng.normal(0, 2, (20, 12))
    logs = []
    for prior, mean, factor in zip(model.priors, model.means, model.factors):
        covariance, away = factor @ factor.T, x / model.scale - mean
        logs.append(prior - np.linalg.slogdet(covariance)[1] / 2 - np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away) / 2)
    assert np.allclose(model.score(x), 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30))))
