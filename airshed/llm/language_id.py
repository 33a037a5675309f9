"""Language of every word, and of whole texts, by a linear-chain conditional random field."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.toxicity import held_out

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 2**16  # feature hashes
WINDOW = 256  # words labelled in one chain
CACHE = 400_000  # words whose features a task remembers
MAX_TEXTS = 200  # of each language that a fit reads
MAX_CHARS = 20_000  # that a fit reads of a text, from a place picked by hash where it is longer
LEXICON = 500  # commonest words of each language


class Buckets(dict):
    """Hash of each feature's name, remembered, since most words are made of the same few n-grams."""

    def __missing__(self, name: str) -> int:
        if len(self) > CACHE:
            self.clear()
        self[name] = found = _hash(name)
        return found


def _hash(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % BUCKETS


def word_features(word: str, lexicon: dict[str, list[int]], buckets: Buckets) -> list[int]:
    """Hashed features of a word: its affixes, inner n-grams and itself, and the lexicons that list it."""
    ended = f"<{word}>"
    found = [buckets[ended[i:i + 3]] for i in range(len(ended) - 2)]
    found += (buckets[ended[:4]], buckets[ended[-4:]], _hash(ended))
    if word in lexicon:
        found += [buckets[f"lexicon {i}"] for i in lexicon[word]]
    return found


def chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts of ``lengths`` words into windows: where each begins, and its words."""
    pieces = -(-lengths // WINDOW)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(np.cumsum(lengths) - lengths, pieces) + nth * WINDOW
    return begin, np.minimum(WINDOW, np.repeat(lengths, pieces) - nth * WINDOW)


def forward_backward(emission: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Label probabilities for chains (steps, chains, labels), expected moves, and the log of their weight."""
    steps, count, labels = emission.shape
    top = emission.max(axis=2, keepdims=True)
    e, t = np.exp(emission - top), np.exp(moves)
    there = np.arange(steps)[:, None] < sizes
    forward, backward, scale = np.empty_like(e), np.ones_like(e), np.ones((steps, count), e.dtype)
    now = e[0]
    for i in range(steps):
        if i:
            now = np.where(there[i][:, None], (forward[i - 1] @ t) * e[i], forward[i - 1])
        scale[i] = now.sum(axis=1)
        forward[i] = now / scale[i][:, None]
    expected = np.zeros((labels, labels))
    for i in range(steps - 1, 0, -1):
        ahead = e[i] * backward[i] / scale[i][:, None] * there[i][:, None]
        expected += (forward[i - 1].T @ ahead) * t
        backward[i - 1] = np.where(there[i][:, None], ahead @ t.T, 1.0)
    return forward * backward, expected, float((np.log(scale) + top[:, :, 0])[there].sum())


@dataclass
class LanguageModel:
    """Learned feature and transition weights; ``languages`` names the labels."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    lexicon: dict[str, list[int]]


class WordLabeller:
    """Labels texts in one task, remembering words that it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.place: dict[str, int] = {}
        self.buckets = Buckets()
        self.emission = np.zeros((0, len(model.languages)), np.float32)

    def _learn(self, words: set[str]) -> None:
        """Remember what each of ``words`` says for every language."""
        if len(self.place) + len(words) > CACHE:
            self.place, self.emission = {}, self.emission[:0]
        new = [w for w in words if w not in self.place]
        if new:
            features = [word_features(w, self.model.lexicon, self.buckets) for w in new]
            sizes = np.array([len(f) for f in features])
            flat = np.array([x for f in features for x in f])
            sums = np.add.reduceat(self.model.weights[flat], np.cumsum(sizes) - sizes, axis=0)
            self.place.update(zip(new, range(len(self.emission), len(self.emission) + len(new)), strict=True))
            self.emission = np.concatenate([self.emission, sums.astype(np.float32)])

    def label(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text, the probability of every language (columns) for every word (rows)."""
        words = [WORD.findall(text.lower()) if text else [] for text in texts]
        every = set().union(*words)
        self._learn(every)
        lengths = np.array([len(w) for w in words], np.int64)
        places = np.fromiter(map(self.place.__getitem__, chain.from_iterable(words)), np.int64, lengths.sum())
        result = np.empty((len(places), len(self.model.languages)), np.float32)
        begin, sizes = chains(lengths)
        order = np.argsort(-sizes, kind="stable")
        for at in range(0, len(order), 4096):
            some = order[at:at + 4096]
            steps = np.arange(sizes[some].max())
            word = begin[some] + np.minimum(steps[:, None], sizes[some] - 1)
            chance, _, _ = forward_backward(self.emission[places[word]], sizes[some], self.model.moves)
            there = steps[:, None] < sizes[some]
            result[word[there]] = chance[there]
        return np.split(result, np.cumsum(lengths)[:-1])


def fit_crf(texts: list[str], languages: list[str], rounds: int = 25, rate: float = 0.2, decay: float = 1e-4) -> LanguageModel:
    """Learn weights from texts of known language.

    Words of the texts are spliced to chains of short spans in changing languages, so that the transitions learn to
    switch. The log-likelihood's gradient is observed less expected counts.
    """
    names = sorted(set(languages))
    split = [WORD.findall(text.lower()) for text in texts]
    counts = [Counter() for _ in names]
    for words, language in zip(split, languages, strict=True):
        counts[names.index(language)].update(words)
    lexicon: dict[str, list[int]] = {}
    for i, count in enumerate(counts):
        for word, _ in count.most_common(LEXICON):
            lexicon.setdefault(word, []).append(i)
    model = LanguageModel(names, np.zeros((BUCKETS, len(names)), np.float32), np.zeros((len(names), len(names))), lexicon)
    rng = np.random.default_rng(11)
    spans = []
    for words, language in zip(split, languages, strict=True):
        cuts = np.cumsum(rng.integers(8, 80, size=len(words) // 8 + 1))
        spans += [(words[a:b], names.index(language)) for a, b in zip([0, *cuts], cuts, strict=False) if a < len(words)]
    spans = [spans[i] for i in rng.permutation(len(spans))]
    words = [w for span, _ in spans for w in span]
    if not words:
        return model
    label = np.repeat([i for _, i in spans], [len(s) for s, _ in spans])
    kinds = {w: i for i, w in enumerate(dict.fromkeys(words))}
    kind = np.fromiter(map(kinds.__getitem__, words), np.int64, len(words))
    buckets = Buckets()
    features = [word_features(w, lexicon, buckets) for w in kinds]
    sizes = np.array([len(f) for f in features])
    flat, owner = np.array([x for f in features for x in f]), np.repeat(np.arange(len(kinds)), sizes)
    starts = np.cumsum(sizes) - sizes
    begin, length = chains(np.array([len(words)]))
    word = begin + np.minimum(np.arange(length.max())[:, None], length - 1)
    there = np.arange(length.max())[:, None] < length
    observed = np.zeros((len(kinds), len(names)))
    np.add.at(observed, (kind, label), 1)
    follows = np.zeros_like(model.moves)
    inner = there[1:]
    np.add.at(follows, (label[word[:-1]][inner], label[word[1:]][inner]), 1)
    w, moves = np.zeros((BUCKETS, len(names))), model.moves
    gw, gm = np.full_like(w, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(rounds):
        emission = np.add.reduceat(w[flat], starts, axis=0)
        chance, expected, _ = forward_backward(emission[kind[word]], length, moves)
        off = observed - np.stack([np.bincount(kind[word[there]], chance[there][:, i], len(kinds))
                                   for i in range(len(names))], axis=1)
        slope = np.stack([np.bincount(flat, off[owner, i], BUCKETS) for i in range(len(names))], axis=1) / len(words)
        slope -= decay * w
        steer = (follows - expected) / len(words) - decay * moves
        gw, gm = gw + slope**2, gm + steer**2
        w, moves = w + rate * slope / np.sqrt(gw), moves + rate * steer / np.sqrt(gm)
    return LanguageModel(names, w.astype(np.float32), moves.astype(np.float32), lexicon)


def fit(docs: DataFrame, max_texts: int = MAX_TEXTS) -> LanguageModel | None:
    """Learn from about ``max_texts`` texts of each ``lang``, picked by a hash of their ids, without the held-out fold.

    Of a very long text, a stretch of ``MAX_CHARS`` is read. None if no text has a language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"), 4, 2))
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return None
    share = F.create_map(*(x for r in counts for x in (F.lit(r["lang"]), F.lit(min(1.0, max_texts / r["count"])))))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - MAX_CHARS, F.lit(0)) + 1).cast("int")
    picked = (known.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
              .select(F.substring("text", F.lit(1) + start, F.lit(MAX_CHARS)).alias("text"), "lang").orderBy(F.xxhash64("text")).limit(2 * max_texts * len(counts)).collect())
    return fit_crf([r["text"] for r in picked], [r["lang"] for r in picked])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Columns ``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    ``score`` is the mean probability of that language over the text's words. A text that is null
    or has no letter gets ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = WordLabeller(shared.value) if shared.value else None
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                found = []
                for text, chance in zip(texts, labeller.label(texts) if labeller else texts, strict=True):
                    if labeller and len(chance) and any(map(str.isalpha, text)):
                        mean = chance.mean(axis=0, dtype=np.float64)
                        found.append((labeller.model.languages[mean.argmax()], min(1.0, float(mean.max()))))
                    else:
                        found.append(("und", 0.0))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found])],
                    ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))
