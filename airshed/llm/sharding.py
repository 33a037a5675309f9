"""Shards of near-equal size from groups that must stay whole, by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import running_totals, stored

LARGE = 1000  # a group over one part in this many of a shard is placed first


def difference(sizes: list[int], room: list[float]) -> list[int]:
    """A shard for each of ``sizes`` so that the shards' sums, with ``room`` already in them, are near equal.

    Each size starts as a partial partition with one filled shard, and ``room`` is one more.
    The two with the largest spread are combined, the fullest shard of one with the emptiest
    of the other, until one partition is left. Its shards get their numbers from ``room``.
    """
    k = len(room)
    start = sorted(((filled, ("shard", i)) for i, filled in enumerate(room)), key=lambda x: -x[0])
    low = start[-1][0]
    heap = [(low - start[0][0], -1, [(s - low, what) for s, what in start])]
    heap += [(-size, i, [(size, i), *[(0, None)] * (k - 1)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, order, b = heap[0]
        both = [(x + y, p if q is None else q if p is None else ("both", p, q))
                for (x, p), (y, q) in zip(a, reversed(b), strict=True)]
        both.sort(key=lambda x: -x[0])
        low = both[-1][0]
        if low:
            both = [(s - low, what) for s, what in both]
        heapq.heapreplace(heap, (-both[0][0], order, both))
    shards = [0] * len(sizes)
    for _, what in heap[0][2]:
        waiting, found, number = [what], [], 0
        while waiting:
            x = waiting.pop()
            if isinstance(x, int):
                found.append(x)
            elif x[0] == "shard":
                number = x[1]
            else:
                waiting += x[1:]
        for i in found:
            shards[i] = number
    return shards


def shard_groups(groups: DataFrame, shards: int, task_groups: int = 20_000) -> DataFrame:
    """``groups`` (keys ``h1`` and ``h2``, ``size``) with column ``shard``.

    The groups that are large beside a shard, at most ``shards * LARGE`` of them however many
    there are in all, are placed first. The others are dealt to tasks of about
    ``task_groups``, and each task evens out its part of what the large ones leave uneven.
    """
    count, total = groups.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    limit = total // (shards * LARGE)
    large = groups.where(F.col("size") > limit).orderBy(F.desc("size"), "h1", "h2").collect()
    first = difference([r["size"] for r in large], [0.0] * shards)
    room = [0] * shards
    for r, shard in zip(large, first, strict=True):
        room[shard] += r["size"]
    rest = max(1, total - sum(room))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("h1", "ascending"), ("h2", "ascending")])
        sizes = table.column("size").to_pylist()
        share = sum(sizes) / rest
        found = difference(sizes, [filled * share for filled in room])
        return table.select(["h1", "h2"]).append_column("shard", pa.array(found, pa.int32()))

    parts = max(1, -(-count // task_groups))
    small = (groups.where(F.col("size") <= limit)
             .withColumn("part", F.pmod("h1", F.lit(parts))).select("part", "h1", "h2", "size")
             .groupBy("part").applyInArrow(place, "h1 long, h2 long, shard int"))
    placed = groups.sparkSession.createDataFrame(
        [(r["h1"], r["h2"], s) for r, s in zip(large, first, strict=True)], "h1 long, h2 long, shard int")
    return small.union(placed)


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Columns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8. Shards are near equal in size, and equal texts
    share a shard; null counts as the empty text. ``slot`` numbers a shard's rows from 0 without gaps. A group of copies larger
    than a shard's fair share makes its shard that much larger, since it can't be cut.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                              (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                              F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")), "shard-sizes")
    placed = stored(shard_groups(rows.groupBy("h1", "h2").agg(F.sum("size").alias("size")), shards), "shard-groups")
    dealt = stored(rows.join(placed, ["h1", "h2"]).select("doc_id", "size", "text_crc32", "shard"), "shards")
    return running_totals(dealt, ["shard"], [F.col("doc_id"), F.col("size"), F.col("text_crc32")],
                          F.struct("doc_id", "size"), F.lit(1), "slot")
