"""Token ids of the byte-level vocabulary, and the pieces it encodes one by one."""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: How the byte-level vocabulary splits a text into pieces before merging bytes.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.json"

_pieces = regex.compile(PIECES)
_beyond_greek = regex.compile(r"[^\u0000-ͷ]")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write bytes as printable characters: those that are none start at U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE vocabulary file; ids rank the merges.

    Ids equal those of the ``tokenizers`` library for the same file, at about
    five times its speed.  Kept for each Python process.
    """
    with open(path, encoding="utf-8") as file:
        parsed = json.load(file)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    byte = _byte_of_character()
    ranks = {bytes(byte[c] for c in token): i
             for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks,
                             special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a whole text; special strings inside it become their own ids."""
    return encoding.encode_to_numpy(text or "", allowed_special="all")


def split_pieces(encoding: tiktoken.Encoding, text: str) -> list[str] | None:
    """The pieces that are encoded independently, or None if only the whole text can be encoded.

    That is so for texts with special strings, and for characters too new for this
    Python's Unicode tables, about whose class the libraries may disagree.
    """
    if any(s in text for s in encoding.special_tokens_set):
        return None
    if _beyond_greek.search(text) and any(unicodedata.category(c) == "Cn" for c in set(text)):
        return None
    return _pieces.findall(text)
