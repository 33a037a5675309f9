import hashlib
import random

import pytest

from airshed.llm.conversation_trie import PrefixTree, balanced_tree, in_turn_order, shared_openings


def brute(conversations):
    nodes = {}
    for conv_id, turns in conversations:
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append((conv_id, len(turns) == d))
    rows = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(map(str, sorted(i for i, last in members if last)))
        rows.add((min(members)[0], len(path), min(nodes[path[:-1]])[0] if path else None, len(members), len(children),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed):
    rng = random.Random(seed)
    # Made-up turns of few kinds, so that many conversations open alike, end early or are equal.
    kinds = [("user", "hi"), ("user", "hié"), ("assistant", "yes"), ("", ""), ("user", "a much longer question")]
    rows = [(i, [rng.choice(kinds) for _ in range(rng.choice([0, 1, 2, 3, 6]))]) for i in range(160)]
    rows += [(200 + i, kinds[:3]) for i in range(150)] + [(400, [kinds[0]] * 300), (401, [kinds[0]] * 280)]
    return rows


@pytest.mark.parametrize("range_turns", [40, 100_000])
def test_equals_brute_force(spark, range_turns):
    rows = made_up(range_turns)
    data = spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>")
    found = shared_openings(data, range_turns).collect()
    assert {tuple(r) for r in found} == brute(rows) and len(found) == len(brute(rows))


def test_turn_order_and_odd_rows(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, "a"), (1, 1, "assistant", None), (None, 0, "user", "x"), (2, 0, None, "a")]
    turns = in_turn_order(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    ordered = [("", "a"), ("assistant", ""), ("user", "b")]
    assert {(r.conv_id, tuple(map(tuple, r.turns))) for r in turns.where("conv_id > 0").collect()} == {
        (1, tuple(ordered)), (2, (ordered[0],))}
    assert {tuple(r) for r in shared_openings(turns).collect()} == brute([(1, ordered), (2, ordered[:1])])
    none = spark.createDataFrame([(3, None)], "conv_id long, turns array<struct<role string, text string>>")
    assert {tuple(r) for r in shared_openings(none).collect()} == brute([(3, [])])
    assert shared_openings(none.where("false")).collect() == []


def test_median_insertion_keeps_search_trees_low():
    tree, nodes = balanced_tree([[i] for i in range(1023)])
    assert len(set(nodes)) == 1023 and isinstance(tree, PrefixTree)
    depth, level = 0, [tree.down[0]]
    while level:
        depth, level = depth + 1, [c for n in level for c in (tree.low[n], tree.high[n]) if c >= 0]
    assert depth == 10
