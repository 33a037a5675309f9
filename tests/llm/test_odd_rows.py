"""Every operator and pipeline stage on odd rows and on empty tables."""

import pytest
from airshed.llm import curve_packing, language_id, line_dedup, near_copies, sharding, source_mixing, toxicity
from tests.llm.odd_rows import ROWS, no_documents, odd_documents


def toxic_scores(docs):
    labels = docs.sparkSession.createDataFrame([(1, 1, 0), (5, 0, 1), (6, None, None), (None, 0, 1)],
                                               "doc_id long, quality int, toxic int")
    return toxicity.score(docs, toxicity.fit(docs, labels))


PER_ROW = {
    "groups": near_copies.near_copy_groups, "lines": line_dedup.drop_repeated_lines, "mix": source_mixing.mix,
    "mixed": source_mixing.in_mixed_order, "shards": sharding.shard_documents, "toxicity": toxic_scores,
    "languages": lambda docs: language_id.identify(docs, language_id.fit(docs)),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_a_row_for_each_row(spark, name):
    docs = odd_documents(spark)
    result = PER_ROW[name](docs)
    ids = sorted((r[0] for r in result.select("doc_id").collect()), key=str)
    assert ids == sorted((r[0] for r in ROWS), key=str)
    assert PER_ROW[name](no_documents(spark)).collect() == []


def test_packing_keeps_every_row(spark):
    pieces = curve_packing.pack(odd_documents(spark)).collect()
    assert sum(p.start == 0 for p in pieces) == len(ROWS)
    assert curve_packing.pack(no_documents(spark)).collect() == []
