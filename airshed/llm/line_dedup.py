"""Remove lines that occur again, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.bits import majority_bits
from airshed.llm.components import Groups, connected_components
from airshed.llm.tables import shuffle_partitions, stored
from airshed.operators.joins import broadcast_if_small

MIN_WORDS = 5  # shorter lines (lone brackets, headings, list marks) always stay
BLOCKS = 4  # SimHashes of three neighbouring words that stand for a line in the search for near ones
NEIGHBOURS = 2  # lines before it that a line is compared with at first in each block
CELL = 16_384  # lines of a larger block that a task compares with as many others at a time
CELL_CHARS = 64_000_000  # and the length of their texts
PAIRS_AT_ONCE = 50_000  # of near lines, whose edit distances a task works out together
MAX_DISTANCE = 18  # differing bits of candidates in the SimHash of their words
MAX_PAIR_DISTANCE = 22  # and in that of their pairs of neighbouring words
MIN_SIMILARITY = 0.8  # of lines that count as the same, by edit distance
BATCH_CHARS = 1_000_000  # text sketched at a time, or one longer text
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, ``0`` for any digit, and zero for what parts words."""
    return np.array([48 if c.isdigit() else ord(c.lower()[0]) if c.isalnum() else 0
                     for c in map(chr, range(sys.maxunicode + 1))], np.uint32)


def _hashes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each run of ``sizes[i]`` values, one or more, that depends on their order."""
    if not len(sizes):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(sizes) - sizes
    powers = np.multiply.accumulate(np.full(sizes.max(), _ODD))
    return _mixed(np.add.reduceat(values * powers[np.arange(len(values)) - np.repeat(starts, sizes)], starts))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _lowest(values: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` lowest distinct values of each run of ``sizes[i]``, rising; rows of shorter runs end in ``_NONE``."""
    result = np.full((len(sizes), count), _NONE)
    full = np.flatnonzero(sizes)
    if len(full):
        values, n = values.copy(), sizes[full]
        for i in range(count):
            result[full, i] = np.minimum.reduceat(values, np.cumsum(n) - n)
            values[values == np.repeat(result[full, i], n)] = _NONE
    return result


def line_sketches(texts: list[str | None], min_words: int) -> tuple[np.ndarray, ...]:
    """Text number, position, hash, SimHashes and blocks of each line with ``min_words`` words or more (at least one).

    The hash is that of the lower-cased line. The first SimHash is over the line's words, the
    second over its pairs of neighbouring words. The blocks are the lowest of the SimHashes of
    three neighbouring words. In all of them, case, punctuation and spacing don't count, and any
    digit counts as 0.
    """
    points = np.frombuffer("\n".join(t or "" for t in texts).encode("utf-32-le"), "<u4")
    letters = _letters()[points]
    inside = letters != 0
    starts, ends = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2).T
    lengths = ends - starts
    words = _hashes(letters[inside], lengths)

    sizes = np.diff(np.searchsorted(starts, np.flatnonzero(points == 10)), prepend=0, append=len(starts))
    enough = sizes >= max(min_words, 1)
    kept = np.repeat(enough, sizes)
    words, sizes = words[kept], sizes[enough]
    pairs = np.delete(_mixed(words[:-1] * _ODD + words[1:]), np.cumsum(sizes)[:-1] - 1)
    a, b, c = words[:-2], words[1:-1], words[2:]
    line = np.repeat(np.arange(len(sizes)), sizes)
    threes = ((a & b) | (a & c) | (b & c))[line[:-2] == line[2:]]
    blocks = _lowest(threes, np.maximum(sizes - 2, 0), BLOCKS)

    lines = np.array([t.count("\n") + 1 if t else 1 for t in texts])
    text = np.repeat(np.arange(len(texts)), lines)[enough]
    position = np.flatnonzero(enough) - (np.cumsum(lines) - lines)[text]
    whole = [line for t in texts for line in (t or "").lower().split("\n")]
    hashes = np.array([xxhash.xxh64_intdigest(whole[i]) for i in np.flatnonzero(enough)], np.uint64)
    return text, position, hashes, majority_bits(words, sizes), majority_bits(pairs, sizes - 1), blocks


def sketched_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """A row for each line: its document (``doc_id``, ``text_hash``), ``line``, ``hash``, ``simhash``, ``pairs`` and ``blocks``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = np.cumsum([len(t) for t in batch.column(2).cast(pa.binary()).fill_null(b"").to_pylist()]) // BATCH_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(batch)]
            for start, end in pairwise(cuts):
                part = batch.slice(start, end - start)
                if len(part):
                    text, line, *codes, blocks = line_sketches(part.column(2).to_pylist(), min_words)
                    there = blocks != _NONE
                    ends = np.append(0, np.cumsum(there.sum(axis=1))).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)),
                         pa.array(line.astype(np.int32)), *(pa.array(c.view(np.int64)) for c in codes),
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(blocks[there].view(np.int64)))],
                        ["doc_id", "text_hash", "line", "hash", "simhash", "pairs", "blocks"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, line int, hash long, simhash long, pairs long, blocks array<long>")


def _near_neighbours(met: DataFrame, max_distance: int, max_pair_distance: int) -> DataFrame:
    """Near lines ``hash`` and ``other`` that stand side by side in a block of the sorted rows ``met``.

    The outermost rows of each task come too, without ``other``: their neighbours may be in the next task.
    So do, without ``hash``, the blocks with more lines than neighbours can compare.
    """
    kept = NEIGHBOURS + 1

    def edges(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.nulls(rows.shape[1], pa.int64())],
                                          ["block", "hash", "simhash", "pairs", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((4, 0), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if not last.shape[1]:
                yield edges(rows[:, :kept])
            rows = np.concatenate([last, rows], axis=1)
            crowded = np.unique(rows[0, kept:][rows[0, kept:] == rows[0, :-kept]])
            yield pa.RecordBatch.from_arrays([pa.array(crowded), *[pa.nulls(len(crowded), pa.int64())] * 4],
                                             ["block", "hash", "simhash", "pairs", "other"])
            for step in range(1, NEIGHBOURS + 1):
                one, two = rows[:, :-step], rows[:, step:]
                apart, pairs_apart = np.bitwise_count((one[2:] ^ two[2:]).view(np.uint64))
                near = (one[0] == two[0]) & (apart <= max_distance) & (pairs_apart <= max_pair_distance)
                yield pa.RecordBatch.from_arrays([*map(pa.array, one[:, near]), pa.array(two[1, near])],
                                                 ["block", "hash", "simhash", "pairs", "other"])
            last = rows[:, -kept:]
        if last.shape[1]:
            yield edges(last)

    return met.mapInArrow(run, "block long, hash long, simhash long, pairs long, other long")


def _met(kinds: DataFrame) -> DataFrame:
    """Each of ``kinds`` in every ``block`` where it meets others."""
    every = F.concat("blocks", F.zip_with(F.slice("blocks", 1, F.greatest(F.size("blocks") - 1, F.lit(0))),
                                          F.slice("blocks", 2, BLOCKS), lambda x, y: F.xxhash64(x, y)))
    return kinds.select(F.explode(every).alias("block"), "hash", "simhash", "pairs")


def _crowded_lines(kinds: DataFrame, crowded: DataFrame) -> DataFrame:
    """Each of ``kinds`` in every one of its blocks that is among the ``crowded`` ones."""
    return _met(kinds).join(broadcast_if_small(crowded), "block", "left_semi")


def candidates(kinds: DataFrame, max_distance: int, max_pair_distance: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a``, ``b`` of lines that may be alike, as each ``hash`` of ``kinds``, and each ``block`` that may hold more.

    A changed word alters three of a line's SimHashes of three words, so near lines agree in others.
    Lines meet in a block for each of their ``blocks`` and for each two that follow each other,
    which keeps apart what shares only a common phrase. Within a block, a line is compared with the two
    before it, and both SimHashes of the whole lines must be near. That links most copies in work that grows
    with the number of lines; :func:`other_candidates` finds what it leaves in larger blocks.
    """
    met = _met(kinds).repartitionByRange(shuffle_partitions(kinds), "block", "hash").sortWithinPartitions("block", "hash")
    found = stored(_near_neighbours(met, max_distance, max_pair_distance), "line-neighbours")
    edges = (found.where("other IS NULL AND hash IS NOT NULL").drop("other").distinct()
             .repartition("block").sortWithinPartitions("block", "hash"))
    both = stored(found.where("other IS NOT NULL OR hash IS NULL")
                  .union(_near_neighbours(edges, max_distance, max_pair_distance).where("other IS NOT NULL OR hash IS NULL"))
                  .select("block", F.col("hash").alias("a"), F.col("other").alias("b")), "line-candidates")
    return both.where("b IS NOT NULL").select("a", "b").distinct(), both.where("b IS NULL").select("block").distinct()


def other_candidates(kinds: DataFrame, crowded: DataFrame, groups: DataFrame, max_distance: int, max_pair_distance: int,
                     docs: DataFrame | None = None, least: float = MIN_SIMILARITY, contents: DataFrame | None = None) -> DataFrame:
    """Every pair ``a``, ``b`` of near lines that share one of the ``crowded`` blocks and aren't in one of the ``groups`` yet.

    All lines of a block are compared with each other. A block of more than ``CELL`` lines is dealt into parts,
    and each two parts are compared by a task of their own. With ``docs``, or the lines' ``contents`` taken from them, that
    task has the lines' texts too, and only pairs that are at least ``least`` alike leave it: in large blocks, hardly any
    are. Lines that such pairs have linked already aren't compared again, so a group of copies gives about as many pairs
    as it has lines.
    """
    members = _crowded_lines(kinds, crowded)
    if docs is not None and contents is None:
        contents = _contents(docs, kinds, members.select("hash", F.lit(False).alias("paired")))
    members = members.join(groups, "hash", "left").select(*members.columns, F.coalesce("component", "hash").alias("component"))
    if contents is None:
        members = members.withColumn("chars", F.lit(0))
    else:
        members = members.join(contents.select("hash", F.length("content").alias("chars")), "hash")
    members = stored(members, "crowded-lines")
    mixed = members.groupBy("block").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.ceil(F.greatest(F.count("*") / CELL, F.sum("chars") / CELL_CHARS)).cast("long").alias("parts")).where("least < most")
    dealt = members.join(mixed, "block").withColumn("part", F.pmod(F.xxhash64("hash"), "parts"))
    cells = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        F.xxhash64("block", F.least("part", "with"), F.greatest("part", "with")).alias("cell"),
        "hash", "simhash", "pairs", "component",
        F.when(F.col("part") != F.col("with"), F.col("part")).otherwise(-1).alias("part"))
    if contents is not None:
        cells = cells.join(contents, "hash").select(*cells.columns, "content")

    def compared(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Near lines of the whole cells ``rows``, from those one row apart to those furthest apart."""
        cell, line, *codes, group, part = (c.to_numpy() for c in rows.columns[:6])
        texts = rows.column(6).to_pylist() if rows.num_columns > 6 else []
        letters, lengths = letter_counts(texts), np.array([len(t) for t in texts])
        simhash, pairs = (c.view(np.uint64) for c in codes)
        # A line may be in several cells, whose links are kept apart.
        _, group = np.unique(np.stack([cell, group]), axis=1, return_inverse=True)
        linked = Groups(int(group.max()) + 1)

        def links(x: np.ndarray, y: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.minimum(line[x], line[y])), pa.array(np.maximum(line[x], line[y]))], ["a", "b"])

        def measured(x: np.ndarray, y: np.ndarray) -> Iterator[pa.RecordBatch]:
            allowed = np.maximum(lengths[x], lengths[y]) * (1 - least) + 1e-9
            near = ~far_apart(texts, x, y, allowed)
            x, y, allowed = x[near], y[near], allowed[near]
            while len(x):
                new = linked.root[group[x]] != linked.root[group[y]]
                x, y, allowed = x[new], y[new], allowed[new]
                kept = np.array([edit_distance(texts[i], texts[j], most) <= most for i, j, most in zip(x[:100], y[:100], allowed)], bool)
                if kept.any():
                    yield links(x[:100][kept], y[:100][kept])
                    linked.merge(group[x[:100][kept]], group[y[:100][kept]])
                x, y, allowed = x[100:], y[100:], allowed[100:]

        at, step, waiting, held = np.arange(len(cell) - 1), 1, [], 0
        while len(at):
            at = at[cell[at] == cell[at + step]]
            x, y = at, at + step
            for near in (lambda: np.bitwise_count(simhash[x] ^ simhash[y]) <= max_distance,
                         lambda: np.bitwise_count(pairs[x] ^ pairs[y]) <= max_pair_distance,
                         lambda: (linked.root[group[x]] != linked.root[group[y]]) & ((part[x] != part[y]) | (part[x] == -1))):
                kept = near()
                x, y = x[kept], y[kept]
            if texts and len(x):
                allowed = np.maximum(lengths[x], lengths[y]) * (1 - least) + 1e-9
                kept = np.abs(lengths[x] - lengths[y]) <= allowed
                x, y, allowed = x[kept], y[kept], allowed[kept]
                more = letters[x] - letters[y]
                kept = np.maximum(np.maximum(more, 0).sum(axis=1), np.maximum(-more, 0).sum(axis=1)) <= allowed
                x, y, allowed = x[kept], y[kept], allowed[kept]
                kept = np.array([edits_by_word(texts[i], texts[j]) <= most for i, j, most in zip(x, y, allowed)], bool)
                waiting.append((x[~kept], y[~kept]))
                held += len(x) - int(kept.sum())
                x, y = x[kept], y[kept]
                linked.merge(group[x], group[y])
            if len(x):
                yield links(x, y)
            if held >= PAIRS_AT_ONCE:
                yield from measured(*map(np.concatenate, zip(*waiting)))
                waiting, held = [], 0
            step += 1
            at = at[at + step < len(cell)]
        if held:
            yield from measured(*map(np.concatenate, zip(*waiting)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            cell = batch.column(0).to_numpy()
            end = int(np.searchsorted(cell, cell[-1]))
            if held and (end or held[-1].column(0)[-1].as_py() != cell[0]):
                yield from compared(pa.concat_batches([*held, batch.slice(0, end)]))
                held = []
            elif end:
                yield from compared(batch.slice(0, end))
            held.append(batch.slice(end))
        if held:
            yield from compared(pa.concat_batches(held))

    # Cells are small but take long to compare, so they aren't gathered in few tasks by their size.
    return cells.repartition(shuffle_partitions(kinds), "cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long").distinct()


def letter_counts(texts: list[str]) -> np.ndarray:
    """How often each text has each letter, in 64 columns that letters share. An edit takes one off a column, adds one to another, or both."""
    counts = [np.bincount(np.frombuffer(t.encode("utf-32-le"), "<u4") % 64, minlength=64) for t in texts]
    return np.array(counts, np.int32).reshape(-1, 64)


def edit_distance(a: str, b: str, most: float = math.inf) -> int:
    """Levenshtein distance, a whole column of the table at a time in the bits of one number.

    Once it is sure to be above ``most``, the result is some number above ``most``.
    """
    start = _shared(a, b)
    a, b = a[start:], b[start:]
    end = _shared(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every, last, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    up, down = every, 0
    for left_over, c in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same
        right, left = down | (every & ~(level | up)), up & level
        distance += bool(right & last) - bool(left & last)
        if distance - left_over > most:  # each letter to come takes off one at most
            return distance
        right, left = (right << 1 | 1) & every, (left << 1) & every
        up, down = left | (every & ~(same | down | right)), right & (same | down)
    return distance


def far_apart(texts: list[str], x: np.ndarray, y: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which pairs of ``texts``, by their numbers ``x`` and ``y``, are sure to be more than ``most`` edits apart.

    Works out the :func:`edit_distance` of many pairs at once, on letters that share 64 codes: that never gives more edits.
    Pairs are taken together by length. Where few are alike in that, they aren't looked at and count as near.
    """
    far = np.zeros(len(x), bool)
    codes = {i: np.frombuffer(texts[i].encode("utf-32-le"), "<u4").astype(np.uint8) % 64 for i in np.union1d(x, y).tolist()}
    words = np.array([(len(codes[i]) + 63) // 64 for i in x.tolist()], np.int64)
    for count in np.unique(words[words > 0]).tolist():
        same = np.flatnonzero(words == count)
        for part in np.array_split(same, -(-len(same) * count // 40_000)):
            if len(part) >= 50:
                far[part] = _far_apart([codes[i] for i in x[part].tolist()], [codes[i] for i in y[part].tolist()], most[part], count)
    return far


def _far_apart(a: list[np.ndarray], b: list[np.ndarray], most: np.ndarray, words: int) -> np.ndarray:
    """:func:`far_apart` for pairs whose first text fills ``words`` numbers of 64 bits: a column of each table at a time, as in :func:`edit_distance`."""
    count, one, top = len(a), np.uint64(1), np.uint64(63)
    every = np.arange(count)
    first, second = (np.full((max(map(len, side)), count), 64, np.uint8) for side in (a, b))
    for i, (x, y) in enumerate(zip(a, b)):
        first[:len(x), i], second[:len(y), i] = x, y
    places = np.zeros((words, 65, count), np.uint64)
    for i, letters in enumerate(first):
        places[i // 64, letters, every] |= one << np.uint64(i % 64)
    places = places.reshape(words, -1)
    distance, left = np.array([len(x) for x in a]), np.array([len(y) for y in b])
    last = one << ((distance - 1) % 64).astype(np.uint64)
    up, down = np.full((words, count), ~np.uint64(0)), np.zeros((words, count), np.uint64)
    far, pair = np.zeros(count, bool), every
    for step, letters in enumerate(second):
        found = letters[pair].astype(np.int64) * count + pair
        more, less = np.ones(len(pair), np.uint64), np.zeros(len(pair), np.uint64)
        for w in range(words):
            same = places[w].take(found)
            level = same | down[w]
            same |= less
            across = (((same & up[w]) + up[w]) ^ up[w]) | same
            right, back = down[w] | ~(across | up[w]), up[w] & across
            if w == words - 1:
                distance = distance + ((right & last) != 0) - ((back & last) != 0)
            right, more = right << one | more, right >> top
            back, less = back << one | less, back >> top
            up[w], down[w] = back | ~(level | right), right & level
        left = left - 1
        far[pair[(left >= 0) & (distance - left > most)]] = True
        if step % 16 == 15:
            kept = (left > 0) & ~far[pair]
            pair, distance, left, most, last = (v[kept] for v in (pair, distance, left, most, last))
            up, down = up[:, kept], down[:, kept]
            if not len(pair):
                break
    return far


def _shared(a: str, b: str) -> int:
    """Length of the beginning that two texts share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def edits_by_word(a: str, b: str) -> int:
    """Edits that turn one text into the other word for word: never fewer than :func:`edit_distance`, and found sooner."""
    x, y = [*a.split(" "), None], [*b.split(" "), None]
    i = j = edits = 0
    while (one := x[i]) is not None and (two := y[j]) is not None:
        if one == two:
            i, j = i + 1, j + 1
        elif x[i + 1] == y[j + 1] or (x[i + 1] != two and one != y[j + 1]):
            edits += max(len(one), len(two))
            i, j = i + 1, j + 1
        elif x[i + 1] == two:
            edits += len(one) + 1
            i += 1
        else:
            edits += len(two) + 1
            j += 1
    return edits + sum(len(word) + 1 for word in x[i:-1] + y[j:-1])


def may_be_alike(a: str, b: str, edits: float) -> bool:
    """False only if more than ``edits`` edits part the texts: one edit changes three of the runs of three letters at most."""
    a, b = (a, b) if len(a) > len(b) else (b, a)
    return sum(map(set(zip(b, b[1:], b[2:])).__contains__, zip(a, a[1:], a[2:]))) >= len(a) - 2 - 3 * edits


def alike(a: str, b: str, least: float) -> bool:
    """Whether edits leave two texts at least ``least`` alike, as a share of the longer one."""
    longer = max(len(a), len(b))
    allowed = longer * (1 - least) + 1e-9
    return abs(len(a) - len(b)) <= allowed and (
        edits_by_word(a, b) <= allowed or may_be_alike(a, b, allowed) and edit_distance(a, b, allowed) <= allowed)


def line_links(pairs: DataFrame, contents: DataFrame, least: float) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose ``content`` is alike; ``contents`` has it by ``hash``."""
    one, two = (contents.select(F.col("hash").alias(side), F.col("content").alias(f"{side}_text")) for side in ("a", "b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch["a_text"].to_pylist(), batch["b_text"].to_pylist(), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([alike(x, y, least) for x, y in texts], pa.bool_()))

    return pairs.join(one, "a").join(two, "b").mapInArrow(check, "a long, b long")


def _contents(docs: DataFrame, kinds: DataFrame, hashes: DataFrame) -> DataFrame:
    """The lower-cased line ``content`` in ``docs`` of each ``hash`` of ``kinds`` that is among ``hashes``, and whether it is ``paired`` there."""
    once = hashes.groupBy("hash").agg(F.max("paired").alias("paired"))
    wanted = (kinds.join(once, "hash").groupBy("first.doc_id", "first.text_hash")
              .agg(F.collect_list(F.struct("first.line", "hash", "paired")).alias("wanted")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    held = (texts.join(wanted.hint("shuffle_hash"), [texts[c].eqNullSafe(wanted[c]) for c in ("doc_id", "text_hash")])
            .select(F.explode(_once(F.split(F.lower("text"), "\n"), lambda every: F.transform("wanted", lambda w: F.struct(
                w.hash.alias("hash"), w.paired.alias("paired"), F.get(every, w.line).alias("content"))))).alias("w"))
            .select("w.*").dropDuplicates(["hash"]))
    return stored(held, "near-texts")


def _joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``hash``, ``component``) after ``links`` (``a``, ``b``) between lines of different groups, or of none."""
    links = stored(links, "other-links")
    ends = links.select(F.explode(F.array("a", "b")).alias("hash")).distinct()
    every = groups.union(ends.join(groups, "hash", "left_anti").select("hash", F.col("hash").alias("component")))
    one, two = (every.select(F.col("hash").alias(side), F.col("component").alias(f"{side}_group")) for side in ("a", "b"))
    joined = connected_components(links.join(one, "a").join(two, "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b")))
    joined = joined.toDF("component", "whole")
    return every.join(joined, "component", "left").select("hash", F.coalesce("whole", "component").alias("component"))


def repeated_lines(docs: DataFrame, max_distance: int = MAX_DISTANCE, max_pair_distance: int = MAX_PAIR_DISTANCE,
                   min_similarity: float = MIN_SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to remove: ``doc_id``, ``text_hash`` and sorted positions ``lines`` (from 0).

    Lines that are equal but for case, or near by SimHash and alike by edit distance, are linked.
    Of each connected group, the occurrence with the smallest (doc_id, line) stays.
    """
    lines = stored(sketched_lines(docs, min_words), "lines")
    kinds = stored(lines.groupBy("hash").agg(
        F.min(F.struct("doc_id", "text_hash", "line")).alias("first"), F.count("*").alias("times"),
        *(F.first(c).alias(c) for c in ("simhash", "pairs", "blocks"))), "line-kinds")
    near, crowded = candidates(kinds, max_distance, max_pair_distance)
    near = stored(near, "near-lines")
    # Whole documents are shuffled for their lines' texts, so both comparisons take them from one table.
    contents = _contents(docs, kinds, near.select(F.explode(F.array("a", "b")).alias("hash"), F.lit(True).alias("paired")).union(
        _crowded_lines(kinds, crowded).select("hash", F.lit(False))))
    links = line_links(near, contents.where("paired"), min_similarity)
    groups = stored(connected_components(links).withColumnRenamed("node", "hash"), "line-groups")
    others = other_candidates(kinds, crowded, groups, max_distance, max_pair_distance, least=min_similarity, contents=contents)
    groups = stored(_joined_groups(groups, others), "joined-line-groups")
    grouped = kinds.join(groups, "hash").select("hash", "component", "first")
    firsts = stored(grouped.groupBy("component").agg(F.min("first").alias("kept")), "group-firsts")
    alone = kinds.where("times > 1").join(groups, "hash", "left_anti").select("hash", F.col("first").alias("kept"))
    repeated = grouped.join(firsts, "component").select("hash", "kept").union(alone)
    return (lines.join(repeated, "hash")
            .where(~F.struct("doc_id", "text_hash", "line").eqNullSafe(F.col("kept")))
            .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` needs it for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _cut(text: str, lines: str) -> Column:
    """``text`` without the lines at the sorted positions ``lines``.

    The stretches between those positions are sliced out, so the work follows the text's length.
    """
    def kept(every: Column) -> Column:
        starts, ends = F.concat(F.array(F.lit(-1)), lines), F.concat(lines, F.array(F.size(every)))
        return F.array_join(F.flatten(F.zip_with(
            starts, ends, lambda start, end: F.slice(every, start + 2, end - start - 1))), "\n")

    return _once(F.split(text, "\n"), kept)


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with repeated lines cut from ``text`` and ``n_chars`` (if there) brought up to date.

    See :func:`repeated_lines`. No row is dropped: a text whose lines all stand elsewhere becomes
    empty. Lines under ``min_words`` words, null texts and other columns are unchanged. Rows
    equal in id and text count as one document.
    """
    gone = repeated_lines(docs, **options).toDF("gone_id", "gone_hash", "gone_lines")
    whole = docs.select(F.struct("*").alias("row"))
    kept = whole.join(gone.hint("shuffle_hash"), F.col("row.doc_id").cast("long").eqNullSafe(F.col("gone_id"))
                      & F.xxhash64("row.text").eqNullSafe(F.col("gone_hash")), "left")

    text = F.when(F.col("gone_lines").isNull(), F.col("row.text")).otherwise(_cut("row.text", "gone_lines"))
    kept = kept.select("row", "gone_lines", text.alias("kept_text"))
    changed = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("gone_lines").isNull(), F.col("row.n_chars")).otherwise(
            F.length("kept_text")).cast(docs.schema["n_chars"].dataType)
    return kept.select([changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
