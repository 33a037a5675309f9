import numpy as np
import xxhash

from airshed.llm.near_copies import GrayIndex, drop_near_copies, near_copy_groups, simhashes


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_count():
    texts = ["", None, "A b", "a B c d", "Ä b c\x0bd e " * 400, "x " * 3]
    found = simhashes([t.encode() if t else t for t in texts])
    assert [int(x) for x in found] == [plain_simhash(t) for t in texts]


def test_index_finds_every_near_code():
    rng = np.random.default_rng(1)
    codes = np.unique(rng.integers(0, 2**63, 700, dtype=np.uint64))
    codes = np.unique(np.concatenate([codes, codes[:300] ^ np.uint64(1 << 40), codes[:99] ^ np.uint64(5), [0]]).astype(np.uint64))
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    codes = codes[np.argsort(rank)]
    found = {(int(a), int(b)) for q, n in GrayIndex(codes).search(codes, 2) for a, b in zip(q, n, strict=True)}
    apart = np.bitwise_count(codes[:, None] ^ codes)
    assert found == {(int(a), int(b)) for a, b in zip(*np.nonzero(apart <= 2), strict=True)}


def reachable(codes):
    group = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_equal_those_of_all_pairs(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = near_copy_groups(docs, shard_rows=64).collect()  # many ranges, so that links cross them
    code = {r.doc_id: r.code % 2**64 for r in rows}
    group = reachable(sorted(set(code.values())))
    smallest = {}
    for doc_id, c in code.items():
        smallest[group[c]] = min(doc_id, smallest.get(group[c], doc_id))
    assert {r.doc_id: r.component_id for r in rows} == {d: smallest[group[c]] for d, c in code.items()}
    assert {r[0] for r in drop_near_copies(docs).select("doc_id").collect()} == set(smallest.values())


def test_only_the_copies_go_where_ids_repeat(spark):
    # Made-up rows: id 2 stands at a copy and at a text of its own, id 3 twice at one text.
    rows = [(1, "the first text of these"), (2, "the first text of these"), (2, "nothing like it stands anywhere"),
            (3, "a row that is there twice"), (3, "a row that is there twice"), (None, "the first text of these")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS id", "'y' AS text_hash")
    found = [(r.doc_id, r.text) for r in drop_near_copies(docs).collect()]
    assert sorted(found, key=str) == sorted([rows[0], rows[2], rows[3], rows[5]], key=str)
