from collections import defaultdict
from itertools import product

import numpy as np

from airshed.llm.sharding import difference, shard_documents


def spread(sizes, shards, k):
    sums = np.bincount(shards, sizes, k)
    return sums.max() - sums.min()


def test_near_the_best_split():
    rng = np.random.default_rng(4)
    for _ in range(20):
        sizes = rng.integers(1, 100, 9).tolist()
        best = min(spread(sizes, s, 3) for s in product(range(3), repeat=9))
        assert spread(sizes, difference(sizes, [0.0] * 3), 3) <= best + 25
    many = rng.integers(1, 10_000, 3000).tolist()
    assert spread(many, difference(many, [0.0] * 24), 24) < 100
    room = [50_000.0, 0.0, 0.0]
    placed = difference([1000] * 130, room)
    assert np.ptp(np.bincount(placed, minlength=3) * 1000 + np.array(room)) <= 1000


def test_shards_are_even_and_keep_copies_together(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    rows = shard_documents(docs, 24).collect()
    text = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == len(text)
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r.size == len((text[r.doc_id] or "").encode()) + 8
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[text[r.doc_id]].add(r.shard)
    assert max(map(len, homes.values())) == 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) < 0.001 * max(sizes.values())
