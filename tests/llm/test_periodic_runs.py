"""Periodic runs against a search of every stretch, on texts made up here."""

import random

import numpy as np
import pytest

from indicator_lake.llm import periodic_runs
from indicator_lake.llm.words import hash_words


def runs_of(words, times, length):
    """Every run, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(length, times * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng):
    """A text with stretches that repeat, inside each other too."""
    words = []
    for _ in range(rng.randrange(6)):
        part = [rng.choice("abcd") for _ in range(rng.randrange(1, 9))]
        if rng.random() < 0.3:
            part = part[:3] * rng.randrange(2, 7) + part[3:]
        words += (part * rng.randrange(1, 9))[:rng.randrange(1, 60)]
    return words


@pytest.mark.parametrize(("times", "length"), [(4, 6), (3, 1), (5, 20)])
def test_runs_equal_a_search_of_every_stretch(times, length):
    rng = random.Random(times)
    for _ in range(150):
        texts = [made_up(rng) for _ in range(rng.randrange(1, 8))]
        raw = " ".join(" ".join(t) + " " for t in texts).encode()
        offsets = np.cumsum([0] + [len(" ".join(t)) + 2 for t in texts])
        offsets[-1] = len(raw)
        got = periodic_runs.find_runs(*hash_words(np.frombuffer(raw, np.uint8), offsets), times, length)
        assert got == {i: r for i, t in enumerate(texts) if (r := runs_of(t, times, length))}


def test_rows_of_every_kind(spark):
    rng = random.Random(1)
    texts = [None, "", "  \t ", "one", "x " * 5000, "é  " * 7, "a b " * 3 + "a", "a b " * 4, " ".join(made_up(rng)), " ".join(f"w{rng.randrange(50)}" for _ in range(20000))]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(4, texts[4], "again", 1), (None, "a a a a a a", "no key", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, key int").repartition(3)
    got = periodic_runs.collapse_runs(docs).withColumn("best", periodic_runs.strongest_run(periodic_runs.F.col("runs"))).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (dict(enumerate(texts)) | {None: "a a a a a a"})[r["doc_id"]]
        words = (words or "").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = runs_of(words, 4, 6) if len(words) < 15000 else [tuple(x) for x in r["runs"]]
        assert (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) == (len(words), runs, collapsed(words, runs))
        assert (tuple(r["best"]) if r["best"] else None) == (max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2])) if runs else None)
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0
