"""Pack documents into training sequences along a space-filling curve, so that neighbours are alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import shuffle_partitions, stored
from airshed.llm.tokens import token_ids, vocabulary_path

BUCKETS = 1024  # dimensions of a hashed document vector
DIMENSIONS = 4  # of the projection
BITS = 15  # of each coordinate on the curve


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates, ``bits`` bits each."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns and reflections of the curve's cells, from large to small
        low = bit - 1
        for i in range(n):
            set_ = (x[i] & bit) != 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def curve_places(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert key of each document's token ids: hashed counts, projected to a few dimensions."""
    fixed = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS)) / np.sqrt(BUCKETS)
    counts = np.stack([np.bincount((ids * np.uint32(0x9E3779B1)) >> np.uint32(22), minlength=BUCKETS)
                       for ids in documents])
    damped = np.log1p(counts)
    damped /= np.linalg.norm(damped, axis=1, keepdims=True)
    spread = np.tanh(np.sqrt(BUCKETS) * damped @ fixed)
    return hilbert_keys(((spread + 1) / 2 * (2**BITS - 1)).astype(np.int64), BITS)


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 1024,
         tokenizer_dir: str | None = None, stretch_col: str | None = None) -> DataFrame:
    """Pieces of documents laid end to end in sequences of ``length`` tokens.

    Each row is a piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence, and ``ids`` (its token ids as
    little-endian unsigned 32-bit numbers). A document's tokens end with id 0; a null or empty
    text is that id alone, so no row is lost. Documents follow the Hilbert curve, ties by id. Each
    range of the curve is packed by one task and ends with the only sequence there that may be
    short. Many copies of one text share a place on the curve, and are dealt out by their ids.
    With ``stretch_col``, a whole number, documents follow the curve only within each of its
    values, and sequences are numbered in order of those.
    """
    path = vocabulary_path(tokenizer_dir)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids = [token_ids(text, path) for text in part.column(1).to_pylist()]
                places = curve_places([np.frombuffer(x, np.uint16).astype(np.uint32) for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(places), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "stretch", "place", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        filled = 0
        for batch in batches:
            rows = []
            for doc_id, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.frombuffer(ids, np.uint16).astype("<u4")
                start = 0
                while start < len(ids):
                    piece = ids[start:start + length - filled % length]
                    rows.append((doc_id, start, len(piece), len(ids), first + filled // length, filled % length,
                                 piece.tobytes()))
                    start += len(piece)
                    filled += len(piece)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), [pa.int64()] * 6 + [pa.binary()],
                                                          strict=True)],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    stretch = F.col(stretch_col) if stretch_col else F.lit(0)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       stretch.cast("long").alias("stretch"))
    tokenised = stored(rows.mapInArrow(tokenise, "doc_id long, stretch long, place long, ids binary"), "tokens")
    along = (tokenised.repartitionByRange(shuffle_partitions(docs), "stretch", "place", "doc_id")
             .sortWithinPartitions("stretch", "place", "doc_id").select("doc_id", "ids"))
    return along.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                                 "offset long, ids binary")
