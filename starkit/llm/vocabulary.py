"""Byte-level vocabularies read from tokenizer files."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

# The split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """Path of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_pieces(content: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """(pieces as bytes, special tokens) with their ids, from the content of a tokenizer file.

    Such files write bytes as characters: printable Latin-1 as itself, the others from U+0100 on.
    """
    spec = json.loads(content)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    return {bytes(byte_of[c] for c in piece): number for piece, number in spec["model"]["vocab"].items()
            if piece not in special}, special


@lru_cache(maxsize=1)
def load_encoding(content: str) -> tiktoken.Encoding:
    """An encoder that gives the same ids as the tokenizer file itself, only faster."""
    pieces, special = byte_pieces(content)
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=pieces, special_tokens=special)
