"""Phrases whose words keep company: counted in stripes, scored by how seldom their parts stand alone.

A stripe is an associative array: for one prefix of words, how often each word
comes next. Tasks build the stripes of their texts, and equal prefixes are
merged word by word. The stripe of the empty prefix counts single words; it
tells which words can be part of a frequent phrase. Phrases grow word by word:
each length is only followed where the phrases one word shorter are frequent. The
merged stripes give the frequent phrases, the counts of their parts, and the
most frequent longer phrase around each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicator_lake.llm.tables import BLOCK_BITS, blocks_for, filter_of_cells, read_table, stored
from indicator_lake.llm.words import LARGE_SLICE_BYTES, hash_runs, hash_words, slices, word_starts

LONGEST = 4
LEAST_COUNT = 30
COVERED_PERCENT = 80
MOST_PHRASES = 2000
NO_LANGUAGE = "und"

# A prefix with more than one in HOT of all words has its stripe split by the next word into STRIPE_PARTS,
# so there are at most HOT such prefixes of each length and no task gets a whole long stripe.
HOT = 1000
STRIPE_PARTS = 256
# Bytes of text for each partition in which stripes are merged.
BYTES_PER_PARTITION = 16 << 20
# A frequent phrase has so many bits of the filter, so about one in as many others passes by chance.
BITS_PER_PHRASE = 64

_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_INSIDE = ~_STOPS
_INSIDE[list(b" \t")] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = _LOWER[97:123]


@dataclass
class Known:
    """What earlier stripes tell: a filter of the frequent phrases of ``length`` words, and the hashes of hot phrases.

    The filter may let a few others through, which only costs their counting.
    It has at most 32 MiB, and at most ``HOT`` phrases of each length are hot.
    """

    length: int
    bits: np.ndarray
    hot: np.ndarray

    def has(self, phrases: np.ndarray) -> np.ndarray:
        cells = (phrases % np.uint64(8 * len(self.bits))).astype(np.int64)
        return (self.bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1


def _phrase_hashes(phrases: pa.Array, length: int) -> np.ndarray:
    """Hash of each phrase of ``length`` words joined by spaces."""
    found = [np.zeros(0, np.uint64)]
    for _, raw, offsets in slices(phrases):
        words, starts = hash_words(raw, offsets)
        found.append(hash_runs(words, length)[starts[:-1]])
    return np.concatenate(found)


def _slice_stripes(raw: np.ndarray, offsets: np.ndarray, languages: np.ndarray, length: int, known: Known | None) -> tuple | None:
    """Stripes of the prefixes of ``length`` words in some texts: (language, prefix, part, ends of the stripes, next words, counts)."""
    inside = _INSIDE[raw]
    first = word_starts(raw, offsets, inside)
    if len(first) <= length:
        return None
    ends = np.append((np.cumsum(inside) - 1)[first], inside.sum())
    words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(_LOWER[raw[inside]])).dictionary_encode()
    codes, words = words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.string())
    text = np.searchsorted(offsets, first, side="right") - 1
    piece = np.cumsum(_STOPS[raw])[first] + text

    n = len(first) - length
    follow = piece[:n] == piece[length:]
    hashes = np.concatenate([hash_words(*part)[0] for _, *part in slices(words)])
    if known:
        frequent = known.has(hash_runs(hashes[codes], known.length))
        for i in range(length + 2 - known.length):
            follow &= frequent[i:i + n]
    at = np.flatnonzero(follow)
    if not len(at):
        return None

    # Prefixes are numbered word by word, so they are told apart exactly.
    prefix, some = np.zeros(len(at), np.int64), at[:1]
    for i in range(length):
        _, some, prefix = np.unique(prefix * len(words) + codes[at + i], return_index=True, return_inverse=True)
        some = at[some]
    keys, counts = np.unique((languages[text[at]] * len(some) + prefix) * len(words) + codes[at + length], return_counts=True)
    owner, following = np.divmod(keys, len(words))
    part = np.zeros(len(keys), np.int64)
    hot = np.ones(1, bool) if not length else np.isin(hash_runs(hashes[codes], length)[some], known.hot)
    if hot.any():
        part = np.where(hot[owner % len(some)], hashes[following] % np.uint64(STRIPE_PARTS), 0).astype(np.int64)
        order = np.lexsort((part, owner))
        owner, following, part, counts = owner[order], following[order], part[order], counts[order]
    edges = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])]))
    places = some[owner[edges] % len(some)]
    prefixes = pc.binary_join_element_wise(*(words.take(pa.array(codes[places + i])) for i in range(length)), " ") if length else pa.array([""] * len(edges))
    return owner[edges] // len(some), prefixes, part[edges], np.append(edges, len(keys)), words.take(pa.array(following)), counts


def stripes(docs: DataFrame, length: int, known: Known | None = None) -> DataFrame:
    """Stripes of the prefixes of ``length`` words in each slice of ``docs`` (lang, text): ``lang``, ``prefix``, ``part``, ``next`` and ``count``.

    ``next`` holds the next words joined by spaces, which takes a third of the
    room of an array, and ``count`` the array of their counts. With ``known``, only for phrases all of whose parts of that length are frequent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def build(batches):
        for batch in batches:
            languages = batch.column("lang").dictionary_encode()
            codes, names = languages.indices.to_numpy().astype(np.int64), languages.dictionary
            for at, raw, offsets in slices(batch.column("text"), LARGE_SLICE_BYTES):
                found = _slice_stripes(raw, offsets, codes[at:at + len(offsets) - 1], length, shared.value)
                if found:
                    language, prefixes, part, ends, following, counts = found
                    following, counts = (pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), x) for x in (following, pa.array(counts.astype(np.int32))))
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(language)), prefixes, pa.array(part.astype(np.int32)), pc.binary_join(following, " "), counts],
                                                     names=["lang", "prefix", "part", "next", "count"])

    return docs.mapInArrow(build, "lang string, prefix string, part int, next string, count array<int>")


def merged(found: DataFrame, partitions: int) -> DataFrame:
    """Stripes merged word by word: ``lang``, ``prefix``, ``next`` and ``count``, one row for each entry."""
    keys = ["lang", "prefix", "part"]
    entries = found.repartition(partitions, *keys).select(*keys, F.inline(F.arrays_zip(F.split("next", " ").alias("next"), "count")))
    return entries.groupBy(*keys, "next").agg(F.sum("count").alias("count")).drop("part")


def _known(phrases: DataFrame, length: int, total: int, before: np.ndarray) -> Known:
    """What phrases of ``length`` words (phrase, count) tell to longer stripes."""
    blocks = blocks_for(phrases.count(), BITS_PER_PHRASE)

    @F.arrow_udf("long")
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array(_phrase_hashes(column, length).view(np.int64))

    def cells(batches):
        for batch in batches:
            found = np.unique(_phrase_hashes(batch.column("phrase"), length) % np.uint64(blocks * BLOCK_BITS))
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], names=["cell"])

    bits = np.zeros((blocks, BLOCK_BITS // 8), np.uint8)
    for row in filter_of_cells(phrases.select("phrase").mapInArrow(cells, "cell long")).toLocalIterator():
        bits[row["_block"]] = np.frombuffer(row["_bits"], np.uint8)
    hot = phrases.where(F.col("count") * HOT > total).select(hashed("phrase").alias("hash")).distinct().collect()
    return Known(length, bits.ravel(), np.concatenate([before, np.array([r["hash"] for r in hot], np.int64).view(np.uint64)]))


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """(Phrases of 1 to ``longest`` words with ``least`` occurrences or more, number of words of each language).

    The first has ``lang``, ``phrase``, ``length`` and ``count``; the second ``lang`` and ``n``.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).cast("string").alias("text")).where("text is not null")
    partitions = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_PARTITION
    words = stored(merged(stripes(docs, 0), partitions).select("lang", F.col("next").alias("phrase"), "count"), "words")
    sizes = stored(words.groupBy("lang").agg(F.sum("count").alias("n")), "language-sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    found = [words.where(F.col("count") >= least).withColumn("length", F.lit(1))]
    hot = np.zeros(0, np.uint64)
    for length in range(1, longest):
        known = _known(found[-1], length, total, hot)
        phrases = merged(stripes(docs, length, known), partitions).where(F.col("count") >= least)
        phrases = phrases.select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "count", F.lit(length + 1).alias("length"))
        found.append(stored(phrases, "phrases"))
        hot = known.hot
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases, sizes


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST_COUNT,
                 covered: int = COVERED_PERCENT, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` phrases of each language whose parts most seldom stand without each other.

    Words are lower-cased (A to Z) and parted by spaces and tabs; phrases of 2 to
    ``longest`` words lie between stops (``.,;:!?`` and line ends) and occur
    ``least`` times or more. A phrase (``a`` occurrences) is cut in two where that
    scores lowest: ``score`` is 2,000,000 ``a`` over the occurrences ``l`` and
    ``r`` of the two parts, rounded down. Phrases that stand within a longer one
    in ``covered`` percent of their occurrences or more are left out. ``n`` is
    the number of words of the language; rows without one belong to ``und``. A
    null or empty text has no words, and repeated rows count each time.
    """
    phrases, sizes = frequent_phrases(docs, text, lang, longest, least)
    words = F.split("phrase", " ")

    # A phrase within a much longer one is also within one that is longer by a word, at least as often.
    parts = F.array(F.array_join(F.slice(words, F.lit(1), F.size(words) - 1), " "), F.array_join(F.slice(words, F.lit(2), F.size(words) - 1), " "))
    around = phrases.where("length > 2").select("lang", F.explode(parts).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("_around"))
    left = phrases.where("length > 1").join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("_around") < covered * F.col("count"), F.lit(True)))

    cuts = left.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("_cut"))
    cuts = cuts.withColumns({"_first": F.array_join(F.slice(words, F.lit(1), F.col("_cut")), " "),
                             "_rest": F.array_join(F.slice(words, F.col("_cut") + 1, F.size(words)), " ")})
    for side, name in (("_first", "l"), ("_rest", "r")):
        cuts = cuts.join(phrases.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("count").alias(name)),
                         (F.col("lang") == F.col("_lang")) & (F.col(side) == F.col("_part"))).drop("_lang", "_part")
    score = F.expr("cast(2000000 as decimal(38,0)) * a div (l + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "_cut", "l", "r")).alias("_best"))
    scored = lowest.select("lang", "phrase", "a", "_best.l", "_best.r", "_best.score")

    # The first of each slice of a language hold the first of the language, so no task orders all its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    scored = scored.withColumn("_slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for group in (["lang", "_slice"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return scored.join(F.broadcast(sizes) if sizes.count() <= 100_000 else sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
