"""Toxicity scores from confirmed examples and unlabelled text (non-negative PU learning)."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 2**19  # hashes of words and word beginnings
BEGINNINGS = (4, 5, 6, 8)  # letters
DENSE = 200  # a beginning is dense if one word in this many, or more, has it
MAX_EXAMPLES = 2000  # toxic texts that a fit reads, and as many unlabelled ones twice over
MIN_ERRORS = 4  # standard errors between a feature's shares of toxic and of unlabelled texts before it gets a weight
CACHE = 400_000  # words that a task remembers
BATCH = 1000  # texts read at a time


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to fold ``fold`` of ``folds``, by the CRC-32 of its id as text. Null ids never do."""
    return F.coalesce(F.crc32(id_col.cast("string")) % folds == fold, F.lit(False))


class TextFeatures:
    """Features of texts: the words and word beginnings that occur, and which of them are dense.

    Words built on the same stem thus share weight, and a stem that a long text holds by chance
    counts less than one that it keeps using.
    """

    def __init__(self, wanted: np.ndarray | None = None) -> None:
        """``wanted`` tells for each feature whether it matters; by default all do."""
        self.wanted = wanted if wanted is not None else np.ones(2 * BUCKETS, bool)
        self.place: dict[str, int] = {}
        self.buckets: list[np.ndarray] = []

    def _learn(self, words: list[str]) -> None:
        """Remember the buckets of ``words``, at place -1 if none is wanted."""
        names = [x for w in words for x in (f"{w} ", *(w[:n] if len(w) >= n else "" for n in BEGINNINGS))]
        hashes = np.reshape([zlib.crc32(x.encode("utf-8", "surrogatepass")) % BUCKETS if x else -1 for x in names],
                            (len(words), -1))
        matters = ((self.wanted[hashes] | self.wanted[hashes + BUCKETS]) & (hashes >= 0)).any(axis=1)
        first = sum(map(len, self.buckets))
        places = np.where(matters, first + np.cumsum(matters) - 1, -1)
        self.place.update(zip(words, places.tolist(), strict=True))
        self.buckets.append(hashes[matters].astype(np.int32))

    def __call__(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        every = [WORD.findall(text.lower()) if text else [] for text in texts]
        distinct = set().union(*every)
        if len(self.place) + len(distinct) > CACHE:
            self.place, self.buckets = {}, []
        new = [w for w in distinct if w not in self.place]
        if new:
            self._learn(new)
            self.buckets = [np.concatenate(self.buckets)]
        return [self._of(words) for words in every]

    def _of(self, words: list[str]) -> np.ndarray:
        rows = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        rows = rows[rows >= 0]
        if not len(rows):
            return np.zeros(0, np.int32)
        found, times = np.unique(self.buckets[0][rows], return_counts=True)
        dense = found[(times * DENSE >= len(words)) & (found >= 0)]
        return np.concatenate([found[found >= 0], dense + BUCKETS]).astype(np.int32)


@dataclass
class ToxicityModel:
    """A weight for each feature; a text's score is the logistic of bias plus its features' weights."""

    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[list[str | None]], np.ndarray]:
        features = TextFeatures(self.weights != 0)

        def score(texts: list[str | None]) -> np.ndarray:
            z = np.array([self.weights[found].sum(dtype=np.float64) for found in features(texts)]) + self.bias
            return 1 / (1 + np.exp(-np.clip(z, -500, 500)))

        return score


def fit_pu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 150,
           rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Fit weights from the feature sets of positive and unlabelled texts.

    The risk of calling unlabelled text toxic is corrected by the positives' share ``prior`` in
    it. Where that estimate turns negative, the fit has begun to learn the examples by heart, so
    that round steps back instead.
    """
    texts = positive + unlabelled
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(2 * BUCKETS, np.float32), float(np.log(prior / (1 - prior))))
    sizes = np.array([len(x) for x in texts])
    toxic_share, share = (np.bincount(np.concatenate(x), minlength=2 * BUCKETS) / len(x) for x in (positive, unlabelled))
    error = np.sqrt(np.maximum(share, 1 / len(unlabelled)) / len(positive))
    kept = np.flatnonzero(np.abs(toxic_share - share) > MIN_ERRORS * error)
    place = np.full(2 * BUCKETS, len(kept), np.int32)
    place[kept] = np.arange(len(kept))
    word, text = place[np.concatenate(texts)], np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    known = word < len(kept)
    word, text = word[known], text[known]
    p = np.arange(len(texts)) < len(positive)
    share = np.where(p, prior / len(positive), 1 / len(unlabelled))
    w = np.zeros(len(kept) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        z = w[-1] + np.bincount(text, w[word], len(texts))
        toxic = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        as_clean = np.logaddexp(0, z) * share
        if as_clean[~p].sum() >= as_clean[p].sum():
            slope = np.where(p, -share, share * toxic)  # log loss: (toxic - 1) - toxic for positives
        else:
            slope = np.where(p, share * toxic, -share * toxic)
        g = np.append(np.bincount(word, slope[text], len(kept)) + decay * w[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(2 * BUCKETS, np.float32)
    weights[kept] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn from toxic examples in ``labels`` and from unlabelled ``docs``, without the held-out fold.

    At most ``max_examples`` toxic texts and twice as many others are read, picked by a hash of
    their ids over all rows. The class prior is the labelled rows' share of toxic ones. With no
    examples, every text gets the prior as its score.
    """
    rated = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), 5, 0))
    prior = rated.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    by_hash = F.xxhash64("doc_id")
    toxic = rated.where("toxic = 1").select("doc_id").distinct().orderBy(by_hash, "doc_id").limit(max_examples)
    others = (docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), 5, 0)).select("doc_id")
              .orderBy(by_hash, "doc_id").limit(2 * max_examples))
    picked = (toxic.withColumn("confirmed", F.lit(True)).union(others.withColumn("confirmed", F.lit(False)))
              .withColumnRenamed("doc_id", "picked_id"))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures()
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                sets = [found.tobytes() for found in features(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["confirmed", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("picked_id"))
            .select("confirmed", "text").mapInArrow(featured, "confirmed boolean, features binary").collect())
    sets = {kind: [np.frombuffer(r["features"], np.int32) for r in rows if r["confirmed"] == kind] for kind in (True, False)}
    return fit_pu(sets[True], sets[False], min(max(prior, 0.001), 0.999))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Columns ``doc_id`` and ``score`` (0 to 1) for every row; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer()
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                scores = pa.array(scorer(part.column(1).to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column(0), scores], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, score double"))


def keep_clean(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    scorers: list[Callable] = []

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        if not scorers:
            scorers.append(shared.value.scorer())
        parts = [scorers[0](texts.iloc[at:at + BATCH].tolist()) for at in range(0, len(texts), BATCH)]
        return pd.Series(np.concatenate([*parts, np.zeros(0)]) < threshold, texts.index)

    return docs.where(clean("text"))
