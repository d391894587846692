"""Near-duplicate texts: all pairs of word-shingle sets above a Jaccard similarity, by groups.

Similar documents are put into groups, and each group keeps the union of its
members' shingles with the members that hold each (a token-group matrix). A
query document can overlap no member by more than it overlaps the union, so a
group whose union shares too little with the query is never opened.

Groups and queries meet through rare shingles. Shingles are ordered from rare
to frequent, and a pair above the threshold must share one of the first few of
each set; how few follows from the threshold, so no pair is lost. In a first
round every document is compared with one likely partner. The groups of the
second round are the components found so far; only documents that share a rare
shingle with a group they do not belong to are compared with it. Copies of one
text can resemble the first partner too little, so rounds in which each
document asks only the group that holds most of its rare shingles come between,
for as long as they find partners. Thousands of near copies thus cost a few
comparisons each instead of one for every pair.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicator_lake.llm.links import components
from indicator_lake.llm.tables import blocks_for, cell_of, filter_of_cells, meetings, read_table, stored, summed_counts, tested
from indicator_lake.llm.words import hash_runs, hash_words, slices

# Shingle frequencies are counted in this many cells, so the counts have a fixed size.
COUNT_BITS = 20

# Similar documents are asked to share so many rare shingles. One would do, but many
# documents share one by chance; each more that is asked for makes the lists one longer.
SHARED = 4

# Rounds with one group for each document go on while one in so many finds a partner.
GOING_ON = 10

GROUP_MEMBERS = 128
GROUP_QUERIES = 2000


def _shingles(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(Row, sorted distinct shingle hashes) of every text; a shorter text is one shingle, an empty one has none."""
    for at, raw, offsets in slices(texts):
        hashes, starts = hash_words(raw, offsets, lower=True)
        runs = hash_runs(hashes, words)
        for i in range(len(offsets) - 1):
            first, last = starts[i], starts[i + 1]
            if last - first >= words:
                yield at + i, np.unique(runs[first:last - words + 1])
            else:
                yield at + i, hash_runs(hashes[first:last], last - first) if last > first else np.zeros(0, np.uint64)


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents hold the shingles of each cell; ``2 ** COUNT_BITS`` numbers."""
    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for _, shingles in _shingles(batch.column("text"), words):
            np.add.at(total, (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)

    return summed_counts(docs.select("text"), count, 1 << COUNT_BITS)


def _rare_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every document's set size and the shingles of which a similar document must hold ``SHARED``, rarest first.

    A set with fewer shingles than that in common with its likes lists them all.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, words))

    def rare(batches):
        for batch in batches:
            sizes, tokens = [], []
            for _, shingles in _shingles(batch.column("text"), words):
                n = len(shingles)
                order = np.lexsort((shingles, frequency.value[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]))
                sizes.append(n)
                tokens.append(shingles[order[:n - -(-percent * n // 100) + SHARED]].view(np.int64) if n else shingles.view(np.int64))
            ends = np.cumsum([0, *map(len, tokens)])
            flat = np.concatenate([np.zeros(0, np.int64), *tokens])
            lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(flat)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), lists], names=["id", "size", "tokens"])

    return docs.mapInArrow(rare, "id long, size long, tokens array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """The whole shingle set of every document, sorted, as binary."""
    def sets(batches):
        for batch in batches:
            ids, found, size = batch.column("id"), [], 0
            start = 0
            for i, shingles in _shingles(batch.column("text"), words):
                found.append(shingles.tobytes())
                size += shingles.nbytes
                if size > 16 << 20 or i == len(ids) - 1:
                    yield pa.RecordBatch.from_arrays([ids.slice(start, len(found)), pa.array(found, pa.binary())], names=["id", "shingles"])
                    start, found, size = i + 1, [], 0

    return docs.mapInArrow(sets, "id long, shingles binary")


class _Group:
    """Members of one group, and the union of their shingles with the members that hold each."""

    def __init__(self):
        self.ids, self.sets, self.union = [], [], None

    def add(self, doc: int, shingles: np.ndarray) -> None:
        self.ids.append(doc)
        self.sets.append(shingles)

    def partner(self, shingles: np.ndarray, percent: int) -> int | None:
        """A member similar enough to a query; None without opening the group if its union shows there is none."""
        if self.union is None:
            flat = np.concatenate(self.sets)
            holder = np.repeat(np.arange(len(self.sets)), [len(s) for s in self.sets])
            order = np.argsort(flat, kind="stable")
            self.holders, flat = holder[order], flat[order]
            first = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
            self.union, self.edges = flat[first], np.append(first, len(flat))
            self.sizes = np.array([len(s) for s in self.sets])
        at = np.searchsorted(self.union, shingles)
        at = at[(at < len(self.union)) & (self.union[np.minimum(at, len(self.union) - 1)] == shingles)]
        if 100 * len(at) < percent * len(shingles):
            return None
        counts = self.edges[at + 1] - self.edges[at]
        inside = np.repeat(self.edges[at + 1] - np.cumsum(counts), counts) + np.arange(counts.sum())
        common = np.bincount(self.holders[inside], minlength=len(self.sizes))
        similar = np.flatnonzero(100 * common >= percent * (self.sizes + len(shingles) - common))
        return self.ids[similar[0]] if len(similar) else None


def _open_groups(queries: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between queries and members: one for each query and part of a group in which it has a partner.

    ``queries`` and ``members`` have ``group`` and ``id``.
    """
    def compare(batches):
        now, group = None, _Group()
        for batch in batches:
            links = []
            columns = [batch.column(c).to_pylist() for c in ("group", "block", "copy", "role", "id", "shingles")]
            for place, role, doc, packed in zip(zip(*columns[:3]), *columns[3:]):
                if place != now:
                    now, group = place, _Group()
                shingles = np.frombuffer(packed, np.uint64)
                if not role:
                    group.add(doc, shingles)
                elif group.ids and (partner := group.partner(shingles, percent)) is not None:
                    links.append((doc, partner))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    rows = meetings(queries, members, sets, GROUP_MEMBERS, GROUP_QUERIES)
    return rows.mapInArrow(compare, "a long, b long")


def _may_fit(place: Column, size: Column, other_place: Column, other_size: Column, percent: int) -> Column:
    """Whether two sets that first meet at these places of their orders can share enough shingles."""
    left = F.least(size - place, other_size - other_place)
    return left * (100 + percent) >= (size + other_size) * percent


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """For every row ``key``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their distinct shingles of ``words`` words
    (A to Z lower-cased) have a Jaccard similarity of ``percent`` or more. The
    component is the smallest key reachable by links, the own one included. A
    text with fewer words is one shingle; an empty or null text has none and no
    links. Keys are whole numbers; a null key stays null and is not linked,
    and rows that repeat a key share its links. Other columns are not read.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    rare = stored(_rare_shingles(docs, words, percent), "rare-shingles")

    # The shingles that a pair must share stand early enough in the order of its smaller set.
    early = (F.col("size") - F.col("place") + SHARED - 1) * (100 + percent) >= 2 * percent * F.col("size")
    rows = (rare.where("id is not null").select("id", "size", F.posexplode("tokens").alias("place", "token"))
            .withColumn("early", early.cast("int")))
    token = Window.partitionBy("token")
    shared = stored(
        rows.withColumns({"_n": F.count("*").over(token), "_early": F.max("early").over(token),
                          "hub": F.min(F.struct("id", "place", "size")).over(token)})
        .where("_n > 1 and _early = 1").drop("_n", "_early", "early"), "shared-shingles")
    enough = F.least(F.lit(SHARED), F.ceil(F.col("size") * percent / 100))
    candidates = stored(shared.groupBy("id").agg(F.countDistinct("token").alias("n"), F.first("size").alias("size"))
                        .where(F.col("n") >= enough).select("id"), "candidates")
    shared = shared.join(candidates, "id", "left_semi")
    def sets_of(*ids: DataFrame) -> DataFrame:
        """Shingle sets of the documents that a round compares; the filter may let a few more through."""
        wanted = stored(functools.reduce(DataFrame.unionByName, [rows.select("id") for rows in ids]).distinct(), "compared")
        blocks = blocks_for(wanted.count())
        bitmaps = filter_of_cells(wanted.select(cell_of(F.col("id"), blocks).alias("cell")).distinct())
        some = tested(docs.where("id is not null"), cell_of(F.col("id"), blocks), bitmaps).where("_maybe")
        return stored(_sets(some.select("id", "text"), words), "shingle-sets")

    # First round: each document against the hub with which it shares most rare shingles.
    near = shared.where(F.col("id") != F.col("hub.id")).where(
        _may_fit(F.col("place"), F.col("size"), F.col("hub.place"), F.col("hub.size"), percent))
    near = near.groupBy("id", F.col("hub.id").alias("group")).agg(F.count("*").alias("n"), F.first("size").alias("size")).where(
        F.col("n") >= enough)
    near = near.groupBy("id").agg(F.max_by("group", F.struct("n", -F.col("group"))).alias("group"))
    near = stored(near, "first-queries")
    hubs = near.select("group", F.col("group").alias("id")).distinct()
    links = stored(_open_groups(near, hubs, sets_of(near, hubs), percent), "first-links")
    groups = stored(components(links), "first-groups")

    def placed_in(groups: DataFrame) -> DataFrame:
        return stored(shared.join(groups, F.col("id") == F.col("node"), "left").select(
            "token", "id", "place", "size", F.coalesce("component", "id").alias("group")), "placed-shingles")

    def members_of(placed: DataFrame, queries: DataFrame) -> DataFrame:
        return placed.select("group", "id").distinct().join(queries.select("group").distinct(), "group", "left_semi")

    # Rounds between: each document against the one other group that holds most of its rare shingles.
    placed, asked, answered = placed_in(groups), 1, 1
    while answered * GOING_ON >= asked:
        most = placed.groupBy("token", "group").agg(F.count("*").alias("n")).groupBy("token").agg(
            F.max_by("group", F.struct("n", -F.col("group"))).alias("other"))
        near = (placed.join(most, "token").where(F.col("group") != F.col("other")).groupBy("id", "other")
                .agg(F.count("*").alias("n"), F.first("size").alias("size")).where(F.col("n") >= enough)
                .groupBy("id").agg(F.max_by("other", F.struct("n", -F.col("other"))).alias("group")))
        near = stored(near, "next-queries")
        asked = near.count()
        if not asked:
            break
        members = members_of(placed, near)
        more = stored(_open_groups(near, members, sets_of(near, members), percent), "next-links")
        answered = more.select("a").distinct().count()
        links = links.unionByName(more)
        placed = placed_in(stored(components(links), "next-groups"))

    # Last round: the groups found so far against all documents outside them that share rare shingles.
    held = placed.groupBy("token", "group").agg(F.max(F.col("size") - F.col("place")).alias("rest"), F.min("size").alias("least"))
    several = held.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    held = held.join(several, "token").withColumnsRenamed({"group": "other"})
    open_ = placed.join(several, "token", "left_semi").join(held, "token").where(F.col("group") > F.col("other")).where(
        (F.least(F.col("size") - F.col("place"), F.col("rest")) + SHARED - 1) * (100 + percent) >= (F.col("size") + F.col("least")) * percent)
    queries = stored(open_.groupBy(F.col("other").alias("group"), "id").agg(F.countDistinct("token").alias("n"), F.first("size").alias("size"))
                     .where(F.col("n") >= enough).select("group", "id"), "second-queries")
    members = members_of(placed, queries)
    more = _open_groups(queries, members, sets_of(queries, members), percent)
    found = components(links.unionByName(more))

    return rare.select("id", "size").join(found, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: shingles of four words, similarity 0.85 or more."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)
