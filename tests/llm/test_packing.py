import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from airshed.llm.curve_packing import hilbert_keys, pack
from airshed.llm.tokens import token_ids, vocabulary_path


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_names_of_added_tokens_give_their_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts that hold the name of a control token.
    for text in ("one  <|endoftext|> two", "<|endoftext|><|endoftext|>\n", "a <|endoftext| > b", "it's<|endoftext|>'s"):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert list(token_ids(text, vocabulary_path())) == [*expected, 0]
        assert (50256 in expected) == ("<|endoftext|>" in text)


def test_pieces_give_back_every_document(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc in docs.collect():
        mine = sorted(by_doc[doc.doc_id], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in mine]).tolist()
        assert ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in mine] == np.cumsum([0, *(p.length for p in mine)])[:-1].tolist()
        assert {p.doc_tokens for p in mine} == {len(ids)}
    for mine in by_sequence.values():
        mine.sort(key=lambda p: p.offset)
        assert [p.offset for p in mine] == np.cumsum([0, *(p.length for p in mine)])[:-1].tolist()
        assert sum(p.length for p in mine) <= 1024
    assert sum(p.length for p in pieces) > 0.98 * 1024 * len(by_sequence)
