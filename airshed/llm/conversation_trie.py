"""The openings that conversations share, as a trie with a node for each distinct run of first turns.

Conversations are sorted by their turns and cut into ranges, so that those with a common opening
stand together. Each range builds a tree of its own. Only nodes on its first and last conversation can
go on in another range. They are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.tables import shuffle_partitions, stored
from airshed.operators.joins import broadcast_if_small

RANGE_TURNS = 200_000  # turns that a range should hold
BEFORE, OWN, AFTER = 0, 1, 2  # a range's own conversations stand between its neighbours' nearest ones
_SUMS = "depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_NODE = f"shared binary, parent binary, parent_conv_id long, {_SUMS}, ends_sha256 string"
_NAMES = [field.split()[0] for field in _NODE.split(", ")]


class PrefixTree:
    """A ternary search tree of sequences of small integers. Node 0 is the empty sequence.

    ``down`` leads to the search tree of a node's children, in which ``low`` and ``high`` lead on.
    """

    def __init__(self) -> None:
        self.turn, self.parent = [-1], [-1]
        self.low, self.high, self.down = [-1], [-1], [-1]

    def _add(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.low, -1), (self.high, -1), (self.down, -1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, sequence: list[int]) -> int:
        """The node of ``sequence``, made if it isn't there."""
        node = 0
        for turn in sequence:
            links, at = self.down, node
            while (child := links[at]) >= 0 and self.turn[child] != turn:
                links, at = self.low if turn < self.turn[child] else self.high, child
            if child < 0:
                child = links[at] = self._add(turn, node)
            node = child
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        nodes = [node]
        while nodes[-1]:
            nodes.append(self.parent[nodes[-1]])
        return nodes[::-1]


def balanced_tree(sequences: list[list[int]]) -> tuple[PrefixTree, list[int]]:
    """A tree of sorted, distinct ``sequences`` and the node of each.

    The median goes in first, then the medians of both halves, and so on. So no search tree degenerates.
    """
    tree, nodes, waiting = PrefixTree(), [0] * len(sequences), deque([(0, len(sequences))])
    while waiting:
        start, end = waiting.popleft()
        if start < end:
            middle = (start + end) // 2
            nodes[middle] = tree.insert(sequences[middle])
            waiting += [(start, middle), (middle + 1, end)]
    return tree, nodes


def _common(a: list, b: list) -> int:
    """How many first items two lists share."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _names(turns: list[bytes]) -> list[bytes]:
    """A name for each opening of ``turns``, the empty one first; equal openings have equal names in every range."""
    names = [b"root"]
    for turn in turns:
        names.append(hashlib.blake2b(names[-1] + turn, digest_size=16).digest())
    return names


def range_nodes(own: list[tuple[list[bytes], list[int], int]], before: list[bytes] | None,
                after: list[bytes] | None) -> Iterator[tuple]:
    """Rows of ``_NODE`` for a range of conversations (turns, sizes, id), sorted by turns and id.

    ``before`` and ``after`` are the turns of the nearest conversations of other ranges. Nodes that
    those share get a name in ``shared``, and their figures add up over the ranges: a node counts as
    a child, and its size is taken off the savings, in its first range; it can be a leaf in its last.
    Their ``ends_sha256`` holds the ids themselves.
    """
    code = {turn: i for i, turn in enumerate(sorted({turn for turns, _, _ in own for turn in turns}))}
    groups = [(turns, list(same)) for turns, same in groupby(own, key=lambda row: row[0])]
    tree, nodes = balanced_tree([[code[turn] for turn in turns] for turns, _ in groups])
    count = len(tree.turn)
    size, members, first, ends = [0] * count, [0] * count, [2**63 - 1] * count, [""] * count
    for node, (_, same) in zip(nodes, groups, strict=True):
        members[node], first[node] = len(same), same[0][2]
        ends[node] = ",".join(str(conv_id) for _, _, conv_id in same)
        for at, turn_size in zip(tree.path(node)[1:], same[0][1], strict=True):
            size[at] = turn_size

    shared: dict[int, bytes] = {}
    known, open_nodes = set(), set()
    for turns, node, other, found in ((groups[0][0], nodes[0], before, known), (groups[-1][0], nodes[-1], after, open_nodes)):
        if other is not None:
            path = tree.path(node)[:_common(turns, other) + 1]
            found.update(path)
            shared.update(zip(path, _names(turns), strict=False))

    depth, children, leaves, saved = [0] * count, [0] * count, [0] * count, [0] * count
    for node in range(1, count):
        depth[node] = depth[tree.parent[node]] + 1
    for node in reversed(range(count)):  # a node is made after its parent
        leaves[node] += tree.down[node] < 0 and node not in open_nodes
        saved[node] += members[node] * size[node] - (0 if node in known else size[node])
        if node:
            parent = tree.parent[node]
            members[parent] += members[node]
            first[parent] = min(first[parent], first[node])
            children[parent] += node not in known
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    for node in range(count):
        parent = tree.parent[node]
        yield (shared.get(node), shared.get(parent), first[parent] if node and parent not in shared else None, depth[node],
               first[node], members[node], children[node], leaves[node], saved[node],
               ends[node] if node in shared else hashlib.sha256(ends[node].encode()).hexdigest())


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "int": pa.int32()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])
    while held := list(islice(rows, 10_000)):
        columns = zip(*held, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))


def _range_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``range`` and ``_NODE`` from rows sorted by range, side, turns and id."""

    def nodes() -> Iterator[tuple]:
        for number, rows in groupby(_rows(batches), key=lambda row: row[0]):
            sides: dict[int, list] = {BEFORE: [], OWN: [], AFTER: []}
            for _, side, turns, sizes, conv_id in rows:
                sides[side].append((turns, sizes, conv_id))
            before, after = (sides[side][0][0] if sides[side] else None for side in (BEFORE, AFTER))
            yield from ((number, *node) for node in range_nodes(sides[OWN], before, after))

    return _batches(nodes(), f"range int, {_NODE}")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shared node, from rows sorted by its name and range. Ids are hashed as they come."""

    def nodes() -> Iterator[tuple]:
        for name, parts in groupby(_rows(batches), key=lambda row: row[0]):
            digest, some, sums, first, parent, depth = hashlib.sha256(), False, [0] * 4, 2**63 - 1, None, 0
            for _, parent, _, depth, conv_id, *figures, ends in parts:
                first, sums = min(first, conv_id), [x + y for x, y in zip(sums, figures, strict=True)]
                if ends:
                    digest.update(f",{ends}".encode() if some else ends.encode())
                    some = True
            yield name, parent, None, depth, first, *sums, digest.hexdigest()

    return _batches(nodes(), _NODE)


def in_turn_order(turns: DataFrame) -> DataFrame:
    """A row for each ``conv_id`` of ``turns`` with its ``turns`` (role, text), ordered by ``turn``, nulls first.

    Ties go by role and text; null roles and texts become empty.
    """
    row = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list(row)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def shared_openings(conversations: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """A row for each distinct sequence of first turns of ``conversations`` (``conv_id``, ``turns`` of role and text).

    ``conv_id`` is the smallest id of a conversation that opens so, ``depth`` the number of turns and
    ``parent_conv_id`` the ``conv_id`` of the opening with one turn less (null for the empty one).
    ``n_convs`` counts the conversations, ``n_children`` the openings with one more turn, ``n_leaves``
    the openings below (itself included) that no conversation goes on from. ``saved_tokens`` is what storing
    each opening once saves, in bytes of text, over all of those. ``ends_sha256`` is the SHA-256 of the ids
    of conversations that end here, rising and joined by commas.

    A null ``turns`` has no turn. Conversations without an id are left out; repeated rows count each
    time. An empty table gives no rows. A range, or one longer conversation, must fit in a task.
    """
    turn = F.col("turns")
    keyed = stored(conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.transform(turn, lambda t: F.unhex(F.md5(F.concat(
            F.length(t.role).cast("string"), F.lit(":"), t.role, t.text)))), F.array().cast("array<binary>")).alias("turns"),
        F.coalesce(F.transform(turn, lambda t: F.octet_length(t.text).cast("long")), F.array().cast("array<long>")).alias("sizes")),
        "conversation-keys")
    total = keyed.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranges = max(shuffle_partitions(keyed), -(-total // range_turns))
    own = stored(keyed.repartitionByRange(ranges, "turns", "conv_id").withColumn("range", F.spark_partition_id()), "conversation-ranges")

    edges = own.groupBy("range").agg(F.min("turns").alias("least"), F.max("turns").alias("most"))
    order = Window.orderBy("range")  # one row for each range
    sides = [edges.select("range", F.lit(side).alias("side"), turns.over(order).alias("turns"),
                          F.array().cast("array<long>").alias("sizes"), F.lit(0).cast("long").alias("conv_id")).where("turns IS NOT NULL")
             for side, turns in ((BEFORE, F.lag("most")), (AFTER, F.lead("least")))]
    rows = own.select("range", F.lit(OWN).alias("side"), "turns", "sizes", "conv_id").union(sides[0]).union(sides[1])
    nodes = stored(rows.repartition(ranges, "range").sortWithinPartitions("range", "side", "turns", "conv_id")
                   .mapInArrow(_range_trees, f"range int, {_NODE}"), "range-openings")

    shared = stored(nodes.where("shared IS NOT NULL").repartition("shared").sortWithinPartitions("shared", "range")
                    .select(_NAMES).mapInArrow(_merged, _NODE), "shared-openings")
    parents = broadcast_if_small(shared.select(F.col("shared").alias("parent"), F.col("conv_id").alias("above")))
    return (nodes.where("shared IS NULL").select(_NAMES).union(shared).join(parents, "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved_tokens", "ends_sha256"))
