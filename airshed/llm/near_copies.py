"""Near-duplicate documents by SimHash, searched through a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.bits import majority_bits
from airshed.llm.components import Groups, connected_components
from airshed.llm.tables import stored

FAN = 16  # children of an index node
BLOCK = 1024  # fingerprints searched at a time


def simhashes(texts: list[bytes | None], shingle_words: int = 3) -> np.ndarray:
    """SimHash of each UTF-8 text over its word shingles, repeats counted.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; a null text or one without words has fingerprint zero.
    """
    sizes, hashes = [], []
    for text in texts:
        words = text.lower().split() if text else []
        if len(words) > shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
            sizes.append(len(words) - shingle_words + 1)
        else:
            shingles = [b" ".join(words)] if words else []
            sizes.append(len(shingles))
        hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, sizes[-1]))
    return majority_bits(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.array(sizes, np.int64))


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Columns ``id``, ``text_hash`` and ``code`` (the SimHash as a signed long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = simhashes(batch.column(2).cast(pa.binary()).to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes.view(np.int64))],
                                                 ["id", "text_hash", "code"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, text_hash long, code long")


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit code in Gray order, shifted so that signed order is that order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(2**63)))


class GrayIndex:
    """Hierarchical index over codes in Gray order, for search within a few differing bits.

    Neighbours in Gray order share most bits. Each node holds the bits that all codes below
    it share and that its parent doesn't hold yet, as a pattern and a mask. A search adds up
    the differences on its way down and leaves a whole group as soon as they exceed the limit.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        levels = []
        every, some = codes, codes
        while len(every) > 1 or not levels:
            cuts = np.arange(0, len(every), FAN)
            every, some = np.bitwise_and.reduceat(every, cuts), np.bitwise_or.reduceat(some, cuts)
            levels.append((every, ~(every ^ some)))
        self.levels = []  # from the root down: patterns, and the masks of the bits not held above
        above = np.zeros(1, np.uint64)
        for pattern, mask in reversed(levels):
            self.levels.append((pattern, mask & ~above[np.arange(len(mask)) // FAN]))
            above = mask
        self.levels.append((codes, ~above[np.arange(len(codes)) // FAN]))

    def search(self, queries: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, code), as positions, that differ in at most ``most`` bits."""
        for start in range(0, len(queries), BLOCK):
            query = np.arange(start, min(start + BLOCK, len(queries)))
            node, apart = np.zeros(len(query), np.int64), np.zeros(len(query), np.uint8)
            for depth, (pattern, mask) in enumerate(self.levels):
                if depth:
                    node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                    query, apart = np.repeat(query, FAN), np.repeat(apart, FAN)
                    there = node < len(pattern)
                    node, query, apart = node[there], query[there], apart[there]
                apart = apart + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
                near = apart <= most
                node, query, apart = node[near], query[near], apart[near]
            yield query, node


def links_between(codes: DataFrame, max_distance: int, shard_rows: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct codes within ``max_distance`` bits.

    Codes are put in Gray order once for each of ``max_distance + 1`` rotations, which bring one
    stretch of bits after another to the front. Near codes agree on one of those stretches, and then
    stand in the same range of that order. So each code is sent a fixed number of times, however
    many ranges there are. Ranges hold about ``shard_rows`` codes and never part codes with
    the same leading stretch. In a range, pairs are merged to groups at once, and only links from
    each code to its group leave the task: a dense group of g codes gives g links, not g * g.
    """
    turns = max_distance + 1
    width = 64 // turns
    lead = F.shiftright("rank", 64 - width)
    turned = F.array(*(F.struct(
        F.lit(i).alias("turn"),
        (F.shiftleft("code", i * width).bitwiseOR(F.shiftrightunsigned("code", 64 - i * width)) if i else F.col("code"))
        .alias("turned")) for i in range(turns)))
    ranges = max(1, -(-codes.count() * turns // shard_rows))
    ordered = (codes.select("code", F.inline(turned)).withColumn("rank", gray_rank(F.col("turned")))
               .select("turn", lead.alias("lead"), "rank", "turned", "code")
               .repartitionByRange(ranges, "turn", "lead").sortWithinPartitions("turn", "rank")
               .select("turn", "lead", "turned", "code"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turned_codes, own in stretches(batches, shard_rows, keys=2):
            if not len(own):
                continue
            groups = Groups(len(own))
            for query, found in GrayIndex(turned_codes.view(np.uint64)).search(turned_codes.view(np.uint64), max_distance):
                groups.merge(query, found)
            moved = np.flatnonzero(groups.root != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[groups.root[moved]])], ["a", "b"])

    return ordered.mapInArrow(connect, "a long, b long")


def stretches(batches: Iterator[pa.RecordBatch], rows: int, keys: int) -> Iterator[np.ndarray]:
    """Sorted ``batches`` in parts of about ``rows``, cut only where the first ``keys`` columns change.

    Gives the last two columns of each part, without the rows whose keys no other row has.
    """
    held = None
    for batch in batches:
        more = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
        held = more if held is None else np.concatenate([held, more], axis=1)
        if held.shape[1] > rows:
            cuts = np.flatnonzero((held[:keys, 1:] != held[:keys, :-1]).any(axis=0)) + 1
            start = 0
            for end in cuts:
                if end - start >= rows or end == cuts[-1]:
                    yield _shared(held[:, start:end], keys)
                    start = end
            held = held[:, start:]
    if held is not None and held.shape[1]:
        yield _shared(held, keys)


def _shared(rows: np.ndarray, keys: int) -> np.ndarray:
    same = (rows[:keys, 1:] == rows[:keys, :-1]).all(axis=0)
    return rows[-2:, np.append(same, False) | np.append(False, same)]


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                     max_distance: int = 2, shard_rows: int = 8192) -> DataFrame:
    """Columns ``doc_id``, ``code`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their SimHashes differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id reachable over links. Equal fingerprints are one node
    of the graph, however many documents share them. A null text counts as one without words:
    fingerprint zero, linked like any other. Rows with a null id are grouped too, but never
    name a group unless no other row is in it. An empty table gives an empty result.
    """
    rows = _grouped(docs, id_col, text_col, shingle_words, max_distance, shard_rows)
    return rows.select(F.col("id").alias("doc_id"), "code", "component_id")


def _grouped(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
             max_distance: int = 2, shard_rows: int = 8192) -> DataFrame:
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhashes")
    nodes = stored(rows.groupBy("code").agg(F.min("id").alias("first")), "simhash-nodes")
    found = connected_components(links_between(nodes, max_distance, shard_rows))
    placed = (nodes.join(found.withColumnRenamed("node", "code"), "code", "left")
              .select("code", "first", F.coalesce("component", "code").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select("code", "component_id")
    return rows.join(named, "code")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Rows with a null id stay, since no id tells them apart. Of rows that repeat both id and text, one
    stays. If the smallest id of a group stands at several different texts in it, all of those stay.
    """
    groups = _grouped(docs, shingle_words=shingle_words, max_distance=max_distance)
    gone = groups.where("id != component_id").select("id", "text_hash").distinct()
    kept = docs.join(gone, (docs["doc_id"] == gone["id"]) & (F.xxhash64(docs["text"]) == gone["text_hash"]), "left_anti")
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"]).union(kept.where("doc_id IS NULL"))
