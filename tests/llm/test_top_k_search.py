import numpy as np
from pyspark.sql import functions as F

from airshed.llm.top_k_search import quantised, search


def brute(vectors, queries, k):
    found = set()
    for q in queries:
        scores = []
        for i, v in vectors:
            n = min(len(v), len(q[1]))
            if i != q[0]:
                scores.append((-int(np.dot(np.floor(256 * np.array(v[:n])), np.floor(256 * np.array(q[1][:n])))), i))
        found |= {(q[0], rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(0, 0.1, 16).tolist()) for i in range(900)]
    rows += [(900 + i, rows[i % 3][1]) for i in range(60)] + [(960, [0.0] * 16), (961, [0.5, -0.25]), (962, [])]
    bad = [(970, None), (971, [0.1, None]), (972, [float("nan")] * 16), (973, [float("inf")] * 16), (None, [0.1] * 16)]
    table = (spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
             .select("vec_id", quantised(F.col("embedding")).alias("weights"), F.lit(1).alias("score")))
    found = search(table, table.where("vec_id % 20 = 0"), k=5, rows_per_block=100, queries_per_block=20)
    assert {tuple(r) for r in found.collect()} == brute(rows, [r for r in rows if r[0] % 20 == 0], 5)


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, weights array<double>")
    assert [tuple(r) for r in search(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 2)]
    assert search(table.where("false"), table).collect() == []
