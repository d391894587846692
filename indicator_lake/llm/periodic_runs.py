"""Periodic runs: stretches of a text that say the same words over and over.

A run is a maximal stretch of words that repeats with some period. It is found
as a maximal pair: two equal stretches, one period apart, that neither the word
before nor the word after would extend. The pairs come from the tree of common
prefixes of all suffixes, walked from the leaves up: every node knows where its
common prefix stands and which word stands to the left of each place.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_lake.llm.words import hash_words, mix, slices

# A run holds its period at least so many times, and so many words.
TIMES = 4
LENGTH = 6

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _spans(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the stretches that start at ``first``, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - lengths), lengths)


def _stretches(words: np.ndarray, starts: np.ndarray, times: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(First words, lengths) of the stretches outside which no run can lie.

    After its first period, every word of a run stood at most a period before,
    and at least ``times - 1`` periods of such words follow each other. So a
    word that last stood too far back for the stretch around it parts it.
    """
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    own = words + mix(text.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    again = np.flatnonzero(own[order[1:]] == own[order[:-1]])
    back = np.zeros(len(words), np.int64)
    back[order[again + 1]] = order[again + 1] - order[again]
    at = np.flatnonzero(back)
    while True:
        edges = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1, [True]])) if len(at) else np.zeros(1, np.int64)
        sizes = np.diff(edges)
        longest = sizes // (times - 1)
        stays = (back[at] <= np.repeat(longest, sizes)) & np.repeat(longest + sizes >= length, sizes)
        if stays.all():
            break
        at = at[stays]
    if not len(at):
        return at, at
    first = np.maximum(at[edges[:-1]] - longest, starts[text[at[edges[:-1]]]])
    first = np.minimum.accumulate(first[::-1])[::-1]  # a long stretch may reach back over short ones
    last = at[edges[1:] - 1] + 1
    apart = np.flatnonzero(np.concatenate([[True], first[1:] >= np.maximum.accumulate(last)[:-1]]))
    return first[apart], np.maximum.reduceat(last, apart) - first[apart]


def _suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(Suffixes in order, words that each shares with the one before it), by doubling the compared length."""
    n = len(codes)
    ranks, width = [codes], 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - width)] = ranks[-1][width:] + 1
        distinct, rank = np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)
        ranks.append(rank)
        width *= 2
        if len(distinct) == n:
            break
    order = np.argsort(ranks[-1])
    one, two = order[:-1].copy(), order[1:].copy()
    for k in reversed(range(len(ranks) - 1)):
        inside = np.maximum(one, two) < n
        same = inside & (ranks[k][np.minimum(one, n - 1)] == ranks[k][np.minimum(two, n - 1)])
        one += same << k
        two += same << k
    return order, np.concatenate([[0], one - order[:-1]])


def _maximal_pairs(places: list[int], shared: list[int], left: dict[int, int], times: int, length: int) -> list[tuple[int, int, int]]:
    """(Start, length, period) of the runs among suffixes in order that share at least one word.

    ``shared[i]`` words begin both suffix i and the one before. A node of the
    tree is a common prefix with its places in the text. Where two nodes meet,
    each place is held against the next one on either side: no place of the
    same prefix lies within a run's period.
    """
    found = []

    def meet(one: list[int], two: list[int], common: int) -> list[int]:
        few, many = (one, two) if len(one) < len(two) else (two, one)
        for place in few:
            i = bisect_left(many, place)
            for other in many[max(0, i - 1):i + 1]:
                period = abs(place - other)
                if (times - 1) * period <= common and period + common >= length and left[place] != left[other]:
                    found.append((min(place, other), period + common, period))
        for place in few:
            insort(many, place)
        return many

    nodes: list[tuple[int, list[int]]] = []
    for place, common in zip(places, [*shared[1:], 0]):
        held = [place]
        while nodes and nodes[-1][0] >= common:
            depth, before = nodes.pop()
            held = meet(before, held, depth)
        nodes.append((common, held))
    return found


def find_runs(words: np.ndarray, starts: np.ndarray, times: int = TIMES, length: int = LENGTH) -> dict[int, list[tuple[int, int, int]]]:
    """Runs (start, length, smallest period) of every text that has any, by start, then period.

    ``words`` are the hashed words of all texts and ``starts`` the first word of
    each text, with one more at the end.
    """
    first, sizes = _stretches(words, starts, times, length)
    if not len(first):
        return {}
    at = _spans(first, sizes)
    part = np.repeat(np.arange(len(first)), sizes)
    # Words of different stretches differ, so nothing is shared across their edges.
    codes = np.unique(np.unique(words[at], return_inverse=True)[1] + part * len(at), return_inverse=True)[1]
    left = np.empty(len(at), np.int64)
    left[1:] = codes[:-1]
    edges = np.cumsum(sizes) - sizes
    left[edges] = -1 - np.arange(len(edges))

    order, shared = _suffixes(codes)
    shortest = next(n for n in range(1, length + 1) if n + n // (times - 1) >= length)
    heads = np.flatnonzero(shared < shortest)
    group = np.cumsum(shared < shortest) - 1
    # A group without two left words, or without two places close enough, has no run.
    mixed = np.zeros(len(heads), bool)
    mixed[group[left[order] != left[order[heads[group]]]]] = True
    by_place = np.lexsort((order, group))
    gaps = np.diff(order[by_place])
    inside = np.flatnonzero(np.diff(group) == 0)
    deepest = np.maximum.reduceat(shared, heads)
    near = np.zeros(len(heads), bool)
    near[group[inside[gaps[inside] * (times - 1) <= deepest[group[inside]]]]] = True

    found: dict[tuple[int, int], int] = {}
    ends = np.append(heads[1:], len(order))
    for g in np.flatnonzero(mixed & near):
        places = order[heads[g]:ends[g]]
        for start, size, period in _maximal_pairs(places.tolist(), shared[heads[g]:ends[g]].tolist(), dict(zip(places.tolist(), left[places].tolist())),
                                                  times, length):
            found[start, size] = min(period, found.get((start, size), period))
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for (start, size), period in found.items():
        text = int(np.searchsorted(starts, at[start], side="right")) - 1
        runs.setdefault(text, []).append((int(at[start] - starts[text]), size, period))
    return {text: sorted(own, key=lambda run: (run[0], run[2])) for text, own in runs.items()}


def _collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text joined by single spaces, every run cut down to its first period."""
    words = text.split()
    if not runs:
        return b" ".join(words)
    gone = np.zeros(len(words) + 1, np.int64)
    for start, size, period in runs:
        gone[start + period] += 1
        gone[start + size] -= 1
    return b" ".join(np.array(words, object)[np.cumsum(gone)[:-1] == 0].tolist())


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", times: int = TIMES, length: int = LENGTH) -> DataFrame:
    """For every row ``key``, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists the text's runs as structs of ``start`` (word number from 0),
    ``length`` and ``period`` in words, by start, then period: all maximal
    stretches of at least ``length`` words that hold their smallest period at
    least ``times`` times (3 or more). ``collapsed`` is the text with single
    spaces, without the words that stand in a run after its first period. A null
    or empty text has no words and no runs and collapses to the empty text.
    Every row is judged by itself, repeated ones too; other columns are not read.
    """
    def collapse(batches):
        for batch in batches:
            keys, texts = batch.column("key"), batch.column("text").cast(pa.large_binary()).fill_null(b"")
            for at, raw, offsets in slices(batch.column("text")):
                words, starts = hash_words(raw, offsets)
                runs, n = find_runs(words, starts, times, length), len(offsets) - 1
                done = [_collapse(t, runs.get(i, [])) for i, t in enumerate(texts.slice(at, n).to_pylist())]
                lists = [[dict(zip(("start", "length", "period"), run)) for run in runs.get(i, [])] for i in range(n)]
                yield pa.RecordBatch.from_arrays([keys.slice(at, n), pa.array(np.diff(starts)), pa.array(lists, pa.list_(RUN)), pa.array(done, pa.binary()).cast(pa.string())],
                                                 names=["key", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {docs.schema[key].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(collapse, schema).withColumnRenamed("key", key)


def strongest_run(runs: Column) -> Column:
    """The run that repeats most often (length over period, exactly); of equals the first. Null without runs."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)
