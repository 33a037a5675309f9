"""Token ids of whole texts from a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
from array import array
from functools import lru_cache

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the 50k byte-level BPE ranks in ``folder``, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder for a rank file and the added tokens of the JSON file beside it, loaded once in each Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as whole:
        added = {token["content"]: token["id"] for token in json.load(whole)["added_tokens"]}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_ids(text: str | None, path: str) -> array:
    """Ids of ``text`` (null: none), then id 0, which ends a document. An added token's name gives its id."""
    ids = array("H", encoder(path).encode(text, allowed_special="all") if text else ())
    ids.append(0)
    return ids
