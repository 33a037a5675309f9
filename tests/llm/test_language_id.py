import numpy as np
from pyspark.sql import functions as F

from airshed.llm import language_id
from airshed.llm.toxicity import held_out


def test_chain_probabilities_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(2)
    emission, moves = rng.normal(size=(4, 2, 3)), rng.normal(size=(3, 3))
    sizes = np.array([4, 2])
    chance, _, total = language_id.forward_backward(emission, sizes, moves)
    log_weight = 0
    for c, n in enumerate(sizes):
        weight, by_label = 0, np.zeros((n, 3))
        for path in np.ndindex(*[3] * n):
            w = np.exp(sum(emission[i, c, y] for i, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:], strict=False)))
            weight += w
            for i, y in enumerate(path):
                by_label[i, y] += w
        np.testing.assert_allclose(chance[:n, c], by_label / weight)
        log_weight += np.log(weight)
    np.testing.assert_allclose(total, log_weight)


def test_held_out_texts_and_switches(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.fit(docs)
    rows = (language_id.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id")
            .where(held_out(F.col("doc_id"), 4, 2)).collect())
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    texts = {r.lang: r.text for r in docs.where("lang in ('de', 'fr') and n_chars > 1500").collect()}
    first, second = (language_id.WORD.findall(texts[x])[:60] for x in ("de", "fr"))
    chance = language_id.WordLabeller(model).label([" ".join(first + second)])[0]
    said = [model.languages[i] for i in chance.argmax(axis=1)]
    assert said[:60].count("de") > 50 and said[60:].count("fr") > 50


def test_a_language_found_only_in_long_texts_is_learned(spark):
    # Made-up languages: one of short texts, one of texts far longer than a fit reads.
    rows = [(i, "la lune ronde " * 20, "short") for i in range(40)] + [(i, "goth weald hrim " * 4000, "long") for i in range(40, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.fit(docs)).collect()
    assert {(r.doc_id >= 40, r.lang_pred) for r in found} == {(False, "short"), (True, "long")}
