"""Passages that repeat: remove every later copy of a run of words, wherever it stands.

A window is a run of consecutive words. A first pass fills count-min sketches,
merges them, and keeps which cells were hit more than once. It does not count
every window but the rarest-looking short run inside each (the one with the
smallest hash), which neighbouring windows mostly share; equal windows hold
equal runs, so a repeated window is never missed. A second pass compares only
the windows whose run is estimated to repeat, exactly and by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicator_lake.llm.tables import blocks_for, cell_of, filter_of_cells, read_table, stored, tested
from indicator_lake.llm.words import LARGE_SLICE_BYTES, hash_runs, hash_words, slices

WINDOW = 20
PART_BITS = 20

# A sketch has two rows of 2 ** bits cells, of which one bit each is broadcast: 64 MiB at most.
MIN_BITS, MAX_BITS = 20, 28
# Bytes of text for each cell of a row; one short run is counted for every 40 bytes or so.
BYTES_PER_CELL = 12


def _extreme(pick, values: np.ndarray, length: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``length`` values."""
    width = 1
    while 2 * width <= length:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:width - length], values[length - width:]) if length > width else values


def _windows(raw: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(Word hashes, first word of each text, start of every window, its lowest short run, all such runs)."""
    words, starts = hash_words(raw, offsets)
    short = max(1, window * 2 // 5)
    ends = np.repeat(starts[1:], np.diff(starts))
    place = np.arange(len(words))
    at = np.flatnonzero(place + window <= ends)
    if not len(at):
        return words, starts, at, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    runs = hash_runs(words, short)
    span = window - short + 1
    lowest = np.zeros(len(runs) + span - 1, np.uint64)
    lowest[at + span - 1] = _extreme(np.minimum, runs, span)[at]
    # A run is counted where it is the lowest of some window that holds it, ties included.
    counted = runs[_extreme(np.maximum, lowest, span) == runs]
    return words, starts, at, lowest[at + span - 1], counted


def _cells(runs: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells of a run in the two rows of a sketch."""
    shift = np.uint64(64 - bits)
    return (((runs * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64),
            ((runs * np.uint64(0xC2B2AE3D27D4EB4F)) >> shift).astype(np.int64) + (1 << bits))


def _repeated_cells(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """One bit for each cell of both rows: whether anything was counted there twice.

    Tasks send the cells they hit (twice at most), by part of the sketch; a
    part has a fixed size however many tasks add to it.
    """
    def hit(batches):
        for batch in batches:
            for _, raw, offsets in slices(batch.column("text"), LARGE_SLICE_BYTES):
                cells = np.sort(np.concatenate(_cells(_windows(raw, offsets, window)[-1], bits)))
                cells = cells[np.concatenate([np.ones(min(2, len(cells)), bool), cells[2:] != cells[:-2]])]
                parts = cells >> PART_BITS
                edges = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])) if len(cells) else cells
                inside = np.split((cells & ((1 << PART_BITS) - 1)).astype(np.uint32), edges[1:])
                yield pa.RecordBatch.from_arrays([pa.array(parts[edges].astype(np.int32)),
                                                  pa.array([x.tobytes() for x in inside][:len(edges)], pa.binary())], names=["part", "cells"])

    def merge(batches):
        now, counts = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())],
                                                  names=["part", "cells"])
        for batch in batches:
            for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
                if part != now:
                    if now is not None:
                        yield done()
                    now, counts = part, np.zeros(1 << PART_BITS, np.uint8)
                cells, times = np.unique(np.frombuffer(cells, np.uint32), return_counts=True)
                counts[cells] = np.minimum(counts[cells] + times, 2)
        if now is not None:
            yield done()

    schema = "part int, cells binary"
    merged = docs.select("text").mapInArrow(hit, schema).repartition("part").sortWithinPartitions("part").mapInArrow(merge, schema)
    out = np.zeros((2 << bits >> PART_BITS, (1 << PART_BITS) // 8), np.uint8)
    for row in merged.toLocalIterator():
        out[row["part"]] = np.frombuffer(row["cells"], np.uint8)
    return out.ravel()


def _has(cells: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    return (sketch[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1


def _possible_repeats(docs: DataFrame, window: int, bits: int, sketch) -> DataFrame:
    """Windows that may repeat: the first of its kind in a slice of texts with its hash, later ones as ``starts``.

    Later ones are known to repeat there and then, so a passage that very many
    documents share leaves one row a slice.
    """
    def compare(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for at, raw, offsets in slices(batch.column("text"), LARGE_SLICE_BYTES):
                words, starts, place, lowest, _ = _windows(raw, offsets, window)
                one, two = _cells(lowest, bits)
                maybe = _has(one, sketch.value) & _has(two, sketch.value)
                place, lowest = place[maybe], lowest[maybe]
                if not len(place):
                    continue
                hashes = hash_runs(words, window)[place]
                row = np.searchsorted(starts, place, side="right") - 1
                doc, start = ids[at + row], place - starts[row]
                order = np.lexsort((start, doc, lowest, hashes))
                hashes, lowest, doc, start = hashes[order], lowest[order], doc[order], start[order]
                first = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (lowest[1:] != lowest[:-1])])
                n = int(first.sum())
                # The same place can come again, in a repeated row; it is not later than itself.
                head = np.flatnonzero(first)[np.cumsum(first) - 1]
                later = (doc != doc[head]) | (start != start[head])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[first].view(np.int64)), pa.array(lowest[first].view(np.int64)), pa.array(doc[first]),
                     pa.array(start[first].astype(np.int32)), pa.nulls(n, pa.list_(pa.int32()))], names=["hash", "run", "id", "start", "starts"])
                doc, start = doc[later], start[later].astype(np.int32)
                order = np.lexsort((start, doc))
                doc, start = doc[order], start[order]
                edges = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else doc
                lists = pa.ListArray.from_arrays(pa.array(np.append(edges, len(doc)).astype(np.int32)), pa.array(start))
                none = pa.nulls(len(edges), pa.int64())
                yield pa.RecordBatch.from_arrays([none, none, pa.array(doc[edges]), pa.nulls(len(edges), pa.int32()), lists],
                                                 names=["hash", "run", "id", "start", "starts"])

    return docs.mapInArrow(compare, "hash long, run long, id long, start int, starts array<int>")


def _cut(text: str | None, lists: list[list[int] | None], window: int) -> tuple[int, int, bytes]:
    """(Words, words removed, the words that stay joined by single spaces)."""
    words = (text or "").encode().split()
    if not any(lists):
        return len(words), 0, b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for starts in filter(None, lists):
        starts = np.array(starts)
        starts = starts[starts + window <= len(words)]
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + window, -1)
    stays = np.cumsum(edges)[:-1] == 0
    return len(words), int(len(words) - stays.sum()), b" ".join(np.array(words, object)[stays].tolist())


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """For every row ``key``, ``n_words``, ``n_removed`` and ``kept``, the text's words that stay (binary, UTF-8).

    A word goes if any window that covers it also starts earlier: in a row with
    a smaller key, or earlier in the same text. Windows are judged on the
    input. Shorter texts stay whole; an empty or null text has no words. Keys
    are whole numbers. Rows with a null key take no part and stay whole; rows
    that repeat a key count as one place, so they must hold the same text to be
    cut rightly. Other columns are not read.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    named = docs.where("id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_BITS, max(MIN_BITS, (size // BYTES_PER_CELL).bit_length()))
    sketch = docs.sparkSession.sparkContext.broadcast(_repeated_cells(named, window, bits))
    found = stored(_possible_repeats(named, window, bits, sketch), "windows")

    order = Window.partitionBy("hash", "run").orderBy("id", "start")
    later = (found.where("hash is not null").select("hash", "run", "id", "start").withColumn("n", F.rank().over(order))
             .where("n > 1").groupBy("id").agg(F.collect_list("start").alias("afar")))
    local = found.where("hash is null").groupBy("id").agg(F.flatten(F.collect_list("starts")).alias("near"))
    cuts = stored(later.join(local, "id", "full"), "cuts").withColumnRenamed("id", "cut")

    blocks = blocks_for(cuts.count())
    rows = tested(docs, cell_of(F.col("id"), blocks), filter_of_cells(cuts.select(cell_of(F.col("cut"), blocks).alias("cell")).distinct()))
    nothing = F.lit(None).cast("array<int>")
    whole = rows.where("not _maybe").select("id", "text", nothing.alias("afar"), nothing.alias("near"))
    some = rows.where("_maybe").join(cuts, F.col("id") == F.col("cut"), "left").select("id", "text", "afar", "near")

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                done = [_cut(t, lists, window) for t, *lists in zip(*(part.column(c).to_pylist() for c in ("text", "afar", "near")))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array([x[k] for x in done], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary())))],
                    names=["id", "n_words", "n_removed", "kept"])

    return whole.unionByName(some).mapInArrow(cut, "id long, n_words long, n_removed long, kept binary").withColumnRenamed("id", key)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that stand elsewhere before."""
    docs = read_table(spark, folder, "documents")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
