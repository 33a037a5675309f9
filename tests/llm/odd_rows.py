"""Small made-up documents with nulls, ties, repeated rows and clashing column names."""

from pyspark.sql import functions as F

LONG = " ".join(f"word{i % 997} stands here" for i in range(40_000))
LINES = "a line that many documents share\nanother line of five words\n}"
ROWS = [
    (1, "one short text", "en", "a", 14), (2, None, None, None, None), (3, "", "de", "a", 0), (4, LONG, "en", "b", len(LONG)),
    (5, LINES, "en", "b", len(LINES)), (6, LINES, None, None, 1), (6, LINES, None, None, 1), (None, LINES, "en", "a", None),
    (None, None, None, None, None), (7, " \t\n ", "fr", "a", 4), (8, "3.14 あい \U0001f600 <|im_end|>", "fr", "", 9),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["hash", "code", "row", "component", "slot", "shard", "id", "block", "line", "gone_id", "place", "score", "_bucket"]


def odd_documents(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    return docs.select("*", *(F.lit("x").alias(c) for c in CLASHING))


def no_documents(spark):
    return odd_documents(spark).where("false")
