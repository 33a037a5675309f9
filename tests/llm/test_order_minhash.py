import random

from pyspark.sql import functions as F

from airshed.llm.order_minhash import _numbered_kmers, fingerprint, likeness, sketch


def alike(a, b):
    return sum(a[i:i + 4] == b[i:i + 4] for i in range(0, len(a), 4)) / (len(a) / 4)


def test_likeness_follows_edits_and_order():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(600)]
    text = " ".join(words)
    edited = words.copy()
    for i in range(0, 600, 60):
        edited[i] = "changed"
    moved = " ".join(words[300:] + words[:300])
    other = " ".join("".join(rng.choices("klmnopqrst", k=6)) for _ in range(600))
    base = sketch(text)
    assert base == sketch(text)
    assert alike(base, sketch(" ".join(edited))) > 0.5
    assert alike(base, sketch(moved)) < 0.8 < alike(base, sketch(text + " end"))
    assert alike(base, sketch(other)) < 0.05


def test_repeated_kmers_count_by_occurrence():
    assert len(set(_numbered_kmers("a" * 50, 8).tolist())) == 43
    assert set(_numbered_kmers("a" * 20, 8)) < set(_numbered_kmers("a" * 50, 8))
    assert len(_numbered_kmers("abc", 8)) == 1 and len(_numbered_kmers("", 8)) == 0


def test_long_texts_need_no_more_than_blocks(monkeypatch):
    text = " ".join(str(i * i) for i in range(9000))
    whole = sketch(text)
    monkeypatch.setattr("airshed.llm.order_minhash.BLOCK", 1000)
    assert sketch(text) == whole


def test_columns_agree_with_the_function(spark):
    rows = spark.createDataFrame([("some text of words",), ("",), (None,)], "text string")
    found = rows.select(fingerprint("text").alias("f")).select("f", likeness(F.col("f"), F.col("f")).alias("same")).collect()
    assert [(r.f, r.same) for r in found] == [(sketch(t), 1.0) for t in ("some text of words", "", None)]
