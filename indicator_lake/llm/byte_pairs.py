"""Byte-level BPE as a tree of joins, and back.

Encoding is a monoid: the tokens of two neighbouring parts of a text determine
the tokens of the whole. A text is halved until its parts are short, each part
is encoded as if it stood alone, and neighbours are joined. A join encodes a
window around the seam again and grows it until both its edges are places where
every text is split, whatever surrounds it. Tokens outside such a window cannot
change. Decoding joins the bytes of the tokens up the same kind of tree.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from indicator_lake.llm.tables import read_table

# Splits a text before merging; no token crosses the edge of a match.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Where the pattern always splits: after a letter or digit that the next character
# does not continue, and before white space that follows something else.
ALWAYS_SPLIT = r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=\S)(?=\s)"

LEAF_CHARS = 1024
LEAF_TOKENS = 1 << 16
# Texts are coded about so many bytes at a time: their ids and decoded bytes take several times the room, in Python and
# in the executor that receives them.
BATCH_BYTES = 1 << 20


class Codec:
    """Encoder and decoder for one file of ranks (a base64 token and its id on each line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self.part = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.splits = regex.compile(ALWAYS_SPLIT)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelled = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def encode_part(self, text: str) -> np.ndarray:
        """Ids of a short text that stands alone."""
        return np.array(self.part.encode_ordinary(text), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; no special tokens."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= LEAF_CHARS:
            return self.encode_part(text[start:end])
        seam = (start + end) // 2
        return self._join(text, start, seam, end, self._encode(text, start, seam), self._encode(text, seam, end))

    def _join(self, text: str, start: int, seam: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of ``text[start:end]`` from those of its parts before and after ``seam``."""
        first, width = None, 32
        while first is None:
            low = max(start, seam - width)
            cuts = [m.start() for m in self.splits.finditer(text, max(low, start + 1), seam) if m.start() < seam]
            first = cuts[-1] if cuts else start if low == start else None
            width *= 2
        # A place inside the right part, so that the part was split there as well.
        after = self.splits.search(text, seam + 1, end)
        last = after.start() if after else end
        window = self.encode_part(text[first:last])
        before = len(left) - self._tokens_in(left[::-1], len(text[first:seam].encode()))
        return np.concatenate([left[:before], window, right[self._tokens_in(right, len(text[seam:last].encode())):]])

    def _tokens_in(self, ids: np.ndarray, size: int) -> int:
        """How many of the first ids make up ``size`` bytes."""
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:size]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the ids, joined from the bytes of their halves."""
        if len(ids) > LEAF_TOKENS:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[ids] - (ends - lengths), lengths)
        return self.spelled[places + np.arange(len(places))].tobytes()


@functools.lru_cache(2)
def _codec(path: str) -> Codec:
    return Codec(path)


def _pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in parts with at most ``BATCH_BYTES`` of ``column``, one row at least."""
    rows, start, size = batch.column(column), 0, 0
    lengths = pa.compute.binary_length(rows).fill_null(0).to_numpy(zero_copy_only=False)
    for i, length in enumerate(lengths):
        if i > start and size + length > BATCH_BYTES:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if start < batch.num_rows:
        yield batch.slice(start)


def encode_texts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``token_ids`` of every row, the ids as little-endian unsigned 32-bit numbers.

    ``ranks`` is a path that every executor can read. A null or empty text has
    no ids. Every row gives one row, also when keys repeat or are null.
    """
    def encoded(batches):
        codec = _codec(ranks)
        for whole in batches:
            for batch in _pieces(whole, "text"):
                ids = [codec.encode(t or "").astype("<u4").tobytes() for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(ids, pa.binary())], names=[key, "token_ids"])

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(encoded, f"`{key}` {docs.schema[key].dataType.simpleString()}, token_ids binary")


def decode_tokens(encoded: DataFrame, ranks: str, key: str = "doc_id") -> DataFrame:
    """``encoded`` (from ``encode_texts``) with ``decoded``, the bytes of each row's text."""
    def decoded(batches):
        codec = _codec(ranks)
        for whole in batches:
            for batch in _pieces(whole, "token_ids"):
                texts = [codec.decode(np.frombuffer(ids or b"", "<u4")) for ids in batch.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[key, "token_ids", "decoded"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "token_ids").mapInArrow(decoded, f"`{key}` {kind}, token_ids binary, decoded binary")


def recode_texts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``encode_texts`` and ``decode_tokens`` in one pass, so that a task needs one Python worker and one codec."""
    def recoded(batches):
        pa.default_memory_pool().release_unused()  # what earlier tasks left in this worker
        codec = _codec(ranks)
        for whole in batches:
            for batch in _pieces(whole, "text"):
                ids = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
                columns = [pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), pa.array(map(codec.decode, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], names=[key, "token_ids", "decoded"])

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(recoded, f"`{key}` {docs.schema[key].dataType.simpleString()}, token_ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Number of tokens and SHA-256 of the ids and of the text decoded from them, for every document."""
    return recode_texts(docs, ranks).selectExpr(
        "doc_id", "cast(octet_length(token_ids) div 4 as long) as n_tokens", "sha2(token_ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded; ``tokenizers`` is a folder, by default the one in TOKENIZER_DIR."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(read_table(spark, folder, "documents"), ranks)
