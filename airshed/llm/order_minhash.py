"""Document fingerprints by Order MinHash, which follow edit distance and not only shared content."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KMER = 8  # code points
FUNCTIONS = 64  # hash functions, one part of the fingerprint each
BLOCK = 2048  # k-mers hashed at a time, so that all functions' hashes stay in the processor cache
_MIX = np.uint32(0x9E3779B1)
_TOP = np.uint32(0xFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def _numbered_kmers(text: str, k: int) -> np.ndarray:
    """A 32-bit hash of each k-mer with its occurrence number, in text order."""
    hashes = _mixed(np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint32) + _MIX)
    if not len(hashes):
        return hashes
    points = hashes
    for i in range(1, min(k, len(points))):
        hashes = hashes[:-1] * _MIX + points[i:]
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    runs = np.diff(np.append(first, len(ranked)))
    number = np.empty(len(hashes), np.uint32)
    number[order] = np.arange(len(hashes)) - np.repeat(first, runs)
    return _mixed(_mixed(hashes) + number * _MIX)


@lru_cache(maxsize=4)
def _functions(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Constants of ``count`` hash functions, and their numbers."""
    seeds = _mixed(np.arange(1, count + 1, dtype=np.uint32) * _MIX)[:, None]
    return seeds, _mixed(seeds) | np.uint32(1), np.arange(count)


def sketch(text: str | None, k: int = KMER, functions: int = FUNCTIONS) -> str:
    """Order MinHash fingerprint: for each hash function, four hex digits.

    Each function picks the two k-mers of least hash, counting repeated k-mers as different
    ones, and hashes that pair in text order. Reordered text thus changes it, though its k-mers
    stay. A text shorter than ``k`` is one k-mer; null counts as empty. Long texts are hashed
    in blocks, so memory is bounded by the text itself.
    """
    kmers = _numbered_kmers(text or "", k)
    if not len(kmers):
        return "0" * 4 * functions
    seeds, odd, rows = _functions(functions)
    places = []
    work = np.empty((functions, min(BLOCK, len(kmers))), np.uint32)
    for start in range(0, len(kmers), BLOCK):
        block = kmers[start:start + BLOCK]
        hashed = np.bitwise_xor(block, seeds, out=work[:, :len(block)])
        np.multiply(hashed, odd, out=hashed)
        for _ in range(min(2, len(block))):
            least = hashed.argmin(axis=1)
            places.append((start + least, hashed[rows, least]))
            hashed[rows, least] = _TOP
    where = np.stack([p for p, _ in places], axis=1)
    least = np.argsort(np.stack([h for _, h in places], axis=1), axis=1, kind="stable")[:, :2]
    pair = kmers[np.sort(np.take_along_axis(where, least, axis=1), axis=1)]
    tuples = _mixed(pair[:, 0] * _MIX + _mixed(pair[:, -1] + seeds[:, 0]))
    return (tuples >> np.uint32(16)).astype(">u2").tobytes().hex()


def _sketches(texts: pd.Series) -> pd.Series:
    return texts.map(sketch)


def fingerprint(text: str) -> Column:
    """Order MinHash fingerprint of a text column; see :func:`sketch`."""
    return F.pandas_udf(_sketches, "string")(text)


def likeness(a: Column, b: Column, functions: int = FUNCTIONS) -> Column:
    """Share of the hash functions on which two fingerprints agree, 0 to 1."""
    def part(c: Column, i: int) -> Column:
        return F.substring(c, 4 * i + 1, 4)

    same = [F.when(part(a, i) == part(b, i), 1).otherwise(0) for i in range(functions)]
    return sum(same[1:], same[0]) / F.lit(float(functions))
