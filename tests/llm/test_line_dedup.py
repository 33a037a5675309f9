import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import line_dedup
from airshed.llm.line_dedup import alike, drop_repeated_lines, edit_distance, edits_by_word, may_be_alike


def test_one_occurrence_stays(spark):
    rng = random.Random(8)
    # Made-up lines: long ones with one changed word are near copies, the others have nothing in common.
    own = [" ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(9)) for _ in range(6)]
    long_line = " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(400))
    near = long_line.replace(long_line.split()[200], "another", 1)
    shared = "Copyright 2019, all rights are reserved here."
    docs = [
        (3, f"{shared}\n{own[0]}\n{{"), (1, f"{own[1]}\n{shared.upper().replace('2019', '2024')}\n{{"),
        (2, f"{own[2]}\n{near}\n\n{own[2]}"), (0, f"{long_line}\n{own[3]}"), (4, shared), (5, None), (6, ""),
    ]
    frame = spark.createDataFrame([(i, t, len(t or "")) for i, t in docs], "doc_id long, text string, n_chars int")
    found = {r.doc_id: (r.text, r.n_chars) for r in drop_repeated_lines(frame).collect()}
    expected = {0: docs[3][1], 1: docs[1][1], 2: f"{own[2]}\n", 3: f"{own[0]}\n{{", 4: "", 5: None, 6: ""}
    assert {i: t for i, (t, _) in found.items()} == expected
    assert all(n == len(t or "") for i, (t, n) in found.items())


def edited(words, edits, rng):
    words = words.copy()
    for _ in range(edits):
        at, kind = rng.randrange(len(words)), rng.choice(["other", "gone", "new"])
        words[at:at + (kind != "new")] = [] if kind == "gone" else ["".join(rng.choices("abcdefghijklmnop", k=5))]
    return words


@pytest.mark.parametrize("least,most,edits", [(6, 9, 1), (10, 19, 2), (20, 39, 3), (40, 160, 8)])
def test_near_copies_are_found_at_any_length(spark, least, most, edits):
    rng = random.Random(most)
    # Made-up lines of common and rare words in which words were changed, added or left out.
    common = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 5))) for _ in range(40)]
    docs = []
    for i in range(400):
        words = [rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(4, 10)))
                 for _ in range(rng.randrange(least, most + 1))]
        docs += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(edited(words, rng.randrange(1, edits + 1), rng)))]
    near = [i for i in range(0, 800, 2) if len(docs[i + 1][1].split()) >= 5 and alike(docs[i][1], docs[i + 1][1], 0.8)]
    found = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(near) > 250 and sum(not found[i + 1] for i in near) >= 0.9 * len(near)
    assert all(found[i] == docs[i][1] for i in range(0, 800, 2))


def test_variants_of_one_line_are_one_group_over_many_tasks(spark):
    # Made-up variants of a log line; only the name and a word at its end differ.
    rng = random.Random(12)
    rows = [(i, f"the nightly job of the northern region copied all of its tables without any error for "
                f"{''.join(rng.choices('abcdef', k=6))} {''.join(rng.choices('ghijkl', k=4))}") for i in range(3000)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert [r.doc_id for r in found if r.text] == [0]


@pytest.mark.parametrize("cell", [16_384, 50])
def test_near_lines_meet_among_many_that_share_their_phrases(spark, monkeypatch, cell):
    # Made-up lines that all hold one phrase twice, so that they meet only in blocks of unrelated lines.
    monkeypatch.setattr(line_dedup, "CELL", cell)
    monkeypatch.setattr(line_dedup, "BLOCKS", 1)
    rng = random.Random(5)
    lines = [f"a a a a a {' '.join(''.join(rng.choices('abcdefghijklmnop', k=9)) for _ in range(12))}" for _ in range(300)]
    rows = list(enumerate(lines + [f"{line[:-4]}wxyz" for line in lines]))
    kinds = [(i, *line_dedup.line_sketches([t], 5)[2:5]) for i, t in rows]
    kinds = [(i, *(int(c.view("int64")[0]) for c in codes), [7]) for i, *codes in kinds]
    frame = spark.createDataFrame(kinds, "line int, hash long, simhash long, pairs long, blocks array<long>").repartition(8)
    near, crowded = line_dedup.candidates(frame, 18, 22)
    none = spark.createDataFrame([], "hash long, component long")
    found = {(r.a, r.b) for r in line_dedup.other_candidates(frame, crowded, none, 18, 22).collect()}
    every = {tuple(sorted((x[1], y[1]))) for i, x in enumerate(kinds) for y in kinds[:i]
             if ((x[2] ^ y[2]) % 2**64).bit_count() <= 18 and ((x[3] ^ y[3]) % 2**64).bit_count() <= 22}
    assert found == every and len(every) > 2 * near.count()


@pytest.mark.parametrize("cell,chars", [(16_384, 64_000_000), (16_384, 5_000), (50, 64_000_000)])
def test_only_alike_lines_leave_a_large_block(spark, monkeypatch, cell, chars):
    # Made-up lines that all meet in one block; each has one that is alike.
    monkeypatch.setattr(line_dedup, "CELL", cell)
    monkeypatch.setattr(line_dedup, "CELL_CHARS", chars)
    monkeypatch.setattr(line_dedup, "BLOCKS", 1)
    rng = random.Random(6)
    lines = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randrange(8, 14))) for _ in range(80)]
    rows = list(enumerate(lines + [f"{line[4:]}wxyz" for line in lines]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    kinds = line_dedup.sketched_lines(docs, 5).select("hash", F.struct("doc_id", "text_hash", "line").alias("first"), "simhash", "pairs",
                                                      F.array(F.lit(7).cast("long")).alias("blocks"))
    crowded = spark.createDataFrame([(7,)], "block long")
    none = spark.createDataFrame([], "hash long, component long")
    text = {r.hash: dict(rows)[r.first.doc_id] for r in kinds.collect()}
    found = line_dedup.other_candidates(kinds, crowded, none, 64, 64, docs, 0.8).collect()
    assert {(r.a, r.b) for r in found} == {(a, b) for a in text for b in text if a < b and alike(text[a], text[b], 0.8)} and len(found) >= 70


def test_a_group_of_copies_gives_no_more_links_than_lines(spark, monkeypatch):
    # Made-up lines in one block: 60 copies of one line, each with another end, among 60 unlike ones.
    monkeypatch.setattr(line_dedup, "BLOCKS", 1)
    rng = random.Random(8)
    line, *others = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12)) for _ in range(61))
    docs = spark.createDataFrame(list(enumerate([f"{line} {chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)] + others)), "doc_id long, text string")
    kinds = line_dedup.sketched_lines(docs, 5).select("hash", F.struct("doc_id", "text_hash", "line").alias("first"), "simhash", "pairs",
                         F.array(F.lit(7).cast("long")).alias("blocks"))
    ids = {r.hash: r.first.doc_id for r in kinds.collect()}
    found = line_dedup.other_candidates(kinds, spark.createDataFrame([(7,)], "block long"),
                                        spark.createDataFrame([], "hash long, component long"), 64, 64, docs, 0.8).collect()
    pairs = {(ids[r.a], ids[r.b]) for r in found}
    reached = {0}
    for _ in ids:
        reached |= {i for pair in pairs if reached & set(pair) for i in pair}
    assert reached == set(range(60)) and all(max(pair) < 60 for pair in pairs)
    assert len(pairs) <= 2 * 60


def test_documents_are_searched_for_the_texts_of_lines_once(spark, monkeypatch):
    # Made-up lines: copies of one with other ends, which fill their blocks, and unlike ones.
    searched, contents = [], line_dedup._contents
    monkeypatch.setattr(line_dedup, "_contents", lambda docs, *rest: searched.append(docs) or contents(docs, *rest))
    rng = random.Random(10)
    line, *others = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12)) for _ in range(11))
    docs = spark.createDataFrame(list(enumerate([f"{line} {chr(97 + i)}" for i in range(10)] + others)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert found == {0: f"{line} a", **dict.fromkeys(range(1, 10), ""), **dict(enumerate(others, 10))}
    assert len(searched) == 1


def test_many_edit_distances_at_once_equal_single_ones():
    rng = random.Random(9)
    texts = []
    for size in (5, 63, 64, 65, 130, 300):  # made-up texts, every other one an edited copy
        for edits in range(60):
            text = rng.choices("abcdef ", k=size)
            texts += ["".join(text), "".join(rng.choice(["", "a", "bc"]) if rng.random() < edits / 120 else c for c in text)]
    x = np.arange(0, len(texts), 2)
    most = np.array([0.2 * max(len(texts[i]), len(texts[i + 1])) for i in x])
    far = line_dedup.far_apart(texts, x, x + 1, most)
    assert far.tolist() == [edit_distance(texts[i], texts[i + 1]) > m for i, m in zip(x, most)]
    assert 0 < far.sum() < len(x)


def test_lines_of_other_figures_stay(spark):
    # Made-up rows of a table; only the last one repeats another.
    rows = ["12 34 56 78 90", "98 76 54 31 21", "| 40 | 17 | 83 | 65 | 29 |", "12 34 56 78 91"]
    frame = spark.createDataFrame([(1, "\n".join(rows)), (2, rows[1])], "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(frame).collect()}
    assert found == {1: "\n".join(rows[:3]), 2: ""}


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_edit_distance_equals_the_whole_table():
    rng = random.Random(9)
    for _ in range(400):
        a, b = ("".join(rng.choices("abc ", k=rng.randrange(12))) for _ in range(2))
        assert edit_distance(a, b) == plain_distance(a, b) <= edits_by_word(a, b)
        assert may_be_alike(a, b, edit_distance(a, b))
        assert all((edit_distance(a, b, most) <= most) == (plain_distance(a, b) <= most) for most in range(12))
    assert edits_by_word("one two three", "one three") == edits_by_word("one three", "one two three") == 4
