"""Interleave sources so that each keeps its target weight all along the stream."""

from __future__ import annotations

import heapq
import json
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import running_totals, shuffle_partitions, stored

SLOTS = 300_000  # in the periods of all sources together
DENOMINATOR = 1_000_000  # weights that are fractions up to this one are taken as such


def period(shares: Mapping[str, int]) -> Iterator[str]:
    """One period of a Pfair schedule: source ``s`` gets ``shares[s]`` of the slots.

    A source's i-th block is released when its ideal share reaches i blocks and is due when that
    share reaches i + 1. Of the released blocks, the one due first goes next. So each source is
    always less than one block ahead of or behind its weight.
    """
    slots = sum(shares.values())
    coming = [(0, s, 0) for s in shares]
    heapq.heapify(coming)
    ready: list[tuple[int, str, int]] = []
    for now in range(slots):
        while coming and coming[0][0] <= now:
            _, s, i = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(i + 1) * slots // shares[s]), s, i))
        _, s, i = heapq.heappop(ready)
        yield s
        if i + 1 < shares[s]:
            heapq.heappush(coming, ((i + 1) * slots // shares[s], s, i + 1))


def shares_of(weights: Mapping[str, float], slots: int) -> dict[str, int]:
    """A period's slots for each source, in whole numbers.

    Weights such as 1 : 1 : 1 or 0.7 : 0.2999 : 0.0001 are met exactly, by the shortest period
    that does so. If that is longer than ``slots``, or a weight is no such fraction, ``slots`` are
    dealt out by weight, one at least for each source.
    """
    slots = max(slots, 10 * len(weights))
    parts = {s: Fraction(w).limit_denominator(DENOMINATOR) for s, w in weights.items()}
    if all(float(parts[s]) == w for s, w in weights.items()):
        unit = Fraction(math.gcd(*(p.numerator for p in parts.values())), math.lcm(*(p.denominator for p in parts.values())))
        if sum(parts.values()) / unit <= slots:
            return {s: int(p / unit) for s, p in parts.items()}
    total = sum(weights.values())
    exact = {s: w / total * (slots - len(weights)) for s, w in weights.items()}
    shares = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[:slots - sum(shares.values())]:
        shares[s] += 1
    return shares


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> list[dict]:
    """Where each source's blocks go: for stretches of blocks, the first slot and the pattern.

    Sources stay within a block of weights that a period meets exactly (see :func:`shares_of`), however
    long the stream, and within two blocks of a few sources' rounded ones for 100,000 blocks. When a source has no block left, the others go on at their weights relative to each other.
    Sources without a positive weight follow at the end, equally mixed.
    """
    left, done, base, plan = {s: n for s, n in blocks.items() if n > 0}, dict.fromkeys(blocks, 0), 0, []
    while left:
        active = {s: weights[s] for s in left if weights.get(s, 0) > 0} or dict.fromkeys(left, 1.0)
        shares = shares_of(active, SLOTS // len(active))
        whole = min(left[s] // n for s, n in shares.items())
        spare, cut, at = {s: left[s] - whole * n for s, n in shares.items()}, None, defaultdict(list)
        for slot, s in enumerate(period(shares)):
            if cut is None and not spare[s]:
                cut = slot  # the last period ends here, as a source has no block left
                if not whole:
                    break
            if cut is None:
                spare[s] -= 1
            at[s].append(slot)
        for s, n in shares.items():
            used = left[s] - spare[s]
            if used:
                plan.append({"source": s, "first": done[s], "until": done[s] + used, "base": base,
                             "share": n, "slots": sum(shares.values()), "at": at[s]})
            done[s] += used
            left[s] = spare[s]
        base += whole * sum(shares.values()) + cut
        left = {s: n for s, n in left.items() if n}
    return plan


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, evenness: float = 0.5,
        block_chars: int = 32_768) -> DataFrame:
    """Columns ``doc_id``, ``source``, ``n_chars``, ``block``, ``slot`` and ``within`` for every row of ``docs``.

    Reading in order of (``slot``, ``within``) mixes the sources to their target ``weights``, measured
    in characters and counted in blocks of ``block_chars``. Without ``weights``, a source's weight is its number of
    characters to the power ``evenness`` (1: as they are, 0: all equal). A text longer than a
    block takes the place of several. Null and empty texts take no room but keep their place; a
    null source is a source of its own. The Spark driver plans with one row for each source, and a hot
    source is summed by many tasks.
    """
    rows = stored(docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("source"),
                              F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")), "mix-sizes")
    sizes = {r[0]: r[1] for r in rows.groupBy("source").agg(F.sum("n_chars")).collect()}
    targets = ({s: max(n, 1) ** evenness for s, n in sizes.items()} if weights is None
               else {f"={s}" if s is not None else "null": w for s, w in weights.items()})
    plan = schedule({s: n // block_chars + 1 for s, n in sizes.items()}, targets)
    by_source: dict[str, list] = {s: [] for s in sizes}
    for stretch in plan:
        by_source[stretch.pop("source")].append(stretch)
    kind = ("array<struct<source:string,plan:array<struct<first:long,until:long,base:long,share:int,slots:int,"
            "at:array<int>>>>>")
    plans = docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps([{"source": s, "plan": p} for s, p in by_source.items()])), kind)))
    placed = (running_totals(rows, ["source"], [F.col("doc_id"), F.col("n_chars")], F.struct("doc_id", "n_chars"),
                             F.col("n_chars"), "before")
              .withColumn("block", F.floor(F.col("before") / block_chars)))
    held = (placed.join(F.broadcast(plans), "source")
            .withColumn("stretch", F.get(F.filter("plan", lambda p: p.until > F.col("block")), F.lit(0))))
    step = F.col("block") - F.col("stretch.first")
    slot = (F.col("stretch.base") + F.floor(step / F.col("stretch.share")) * F.col("stretch.slots")
            + F.get(F.col("stretch.at"), (step % F.col("stretch.share")).cast("int")))
    return held.select("doc_id", F.when(F.col("source") != "null", F.substring("source", 2, 2**31 - 1)).alias("source"),
                       "n_chars", "block", slot.alias("slot"), F.col("before").alias("within"))


def with_places(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``place`` (``slot``, ``within``) in the stream of :func:`mix`.

    Rows that repeat an id stand together, at the first one's place.
    """
    places = mix(docs, weights).groupBy("doc_id").agg(F.min(F.struct("slot", "within")).alias("place"))
    whole = docs.select("doc_id", F.struct("*").alias("row"))
    return whole.join(places, whole["doc_id"].eqNullSafe(places["doc_id"])).select("row", "place")


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """``docs`` sorted so that its sources are mixed to their target weights; see :func:`with_places`."""
    return (with_places(docs, weights).repartitionByRange(shuffle_partitions(docs), "place").sortWithinPartitions("place")
            .select("row.*"))
