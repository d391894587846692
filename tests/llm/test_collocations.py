"""Phrases against counts of every phrase in Python, on texts made up here."""

import random
import re
from collections import Counter, defaultdict

import pytest

from indicator_lake.llm import collocations


def expected(rows, least, covered, most, longest):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in frequent.items()):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    phrases = ["new york", "New York city", "rio de janeiro", "é ü", "of the", "the the the the", "a.b", "x\ty", "united states of america"]
    texts = [" ".join(rng.choice([*phrases, *"abcdefgh", "end.", "so,\n", "日本 語"]) for _ in range(rng.randrange(1, 80))) for _ in range(150)]
    odd = [(None, None), ("aa", ""), ("aa", " \n. "), ("", "new york " * 40), ("aa", "one"), ("aa", "Hot " * 3000)]
    return [(rng.choice(["aa", "bb", None]), t) for t in texts] + odd


@pytest.mark.parametrize(("least", "covered", "most", "longest"), [(30, 80, 2000, 4), (3, 50, 40, 4), (5, 80, 10, 2), (2, 100, 2000, 3)])
def test_phrases_equal_counts_of_every_phrase(spark, rows, least, covered, most, longest):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    got = collocations.collocations(docs, least=least, covered=covered, most=most, longest=longest).collect()
    assert {tuple(r) for r in got} == expected(rows, least, covered, most, longest) and len(got) > 5


def test_no_text(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations.collocations(spark.createDataFrame([(None, None)], "lang string, text string")).count() == 0


def test_longer_phrases_are_only_counted_where_shorter_ones_are_frequent(spark, monkeypatch):
    rng = random.Random(6)
    text = " ".join(rng.choice("abcdef") for _ in range(2500))  # all pairs of words are frequent, no three words are
    sent, build = [], collocations.stripes
    monkeypatch.setattr(collocations, "stripes", lambda *args: sent.append(build(*args)) or sent[-1])
    phrases, _ = collocations.frequent_phrases(spark.createDataFrame([("en", text)], "lang string, text string"))
    assert {r["length"]: r["count"] for r in phrases.groupBy("length").count().collect()} == {1: 6, 2: 36}
    assert [r["prefix"] for found in sent for r in found.collect() if r["prefix"].count(" ") == 2] == []
