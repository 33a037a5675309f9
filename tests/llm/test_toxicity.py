from pyspark.sql import functions as F

from airshed.llm import toxicity


def test_held_out_texts_are_told_apart(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scores = toxicity.score(docs, toxicity.fit(docs, labels))
    rows = (scores.join(labels, "doc_id").where(toxicity.held_out(F.col("doc_id"), 5, 0))
            .select("score", "toxic").collect())
    toxic, clean = ([r.score for r in rows if r.toxic == kind] for kind in (1, 0))
    # One toxic label in twenty is on text without any insult, which no score can find.
    assert sum(s >= 0.5 for s in toxic) > 0.92 * len(toxic)
    assert sum(s >= 0.5 for s in clean) < 0.02 * len(clean)
    above = sum((t > c) + (t == c) / 2 for t in toxic for c in clean)
    assert above > 0.94 * len(toxic) * len(clean)
