"""Byte-level tokens: fast encoding of texts of any length, and the bytes of every token."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np

#: How byte-level vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between other characters: a token may begin there, none reaches across.
CUT = re.compile(r"(?<=\S) (?=\S)")
LONG_GAP = re.compile(r"\s{10000}")


def stretches(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Parts of about ``size`` characters that can be tokenized apart."""
    at = 0
    while len(text) - at > size and (cut := CUT.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """The vocabulary of a ``tokenizers`` file with byte-level tokens."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        self.path = path
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in self.special}
        self.size = 1 + max(*ranks.values(), *self.special.values())
        self.bytes = [b""] * self.size
        for token, i in ranks.items():
            self.bytes[i] = token
        self.encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def _slow(self, text: str, special: bool) -> list[int]:
        """For long runs of white space, which the fast encoder's pattern can't take."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = not special
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of ``text``; with ``special``, special tokens' strings in it are those tokens."""
        parts = []
        for part in stretches(text):
            if len(part) > 10000 and LONG_GAP.search(part):
                ids = self._slow(part, special)
            elif special and any(token in part for token in self.special):
                ids = self.encoding.encode(part, allowed_special="all")
            else:
                ids = self.encoding.encode_ordinary(part)
            parts.append(np.array(ids, np.uint32))
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


_known: dict[str, ByteTokens] = {}


def byte_tokens(path: str) -> ByteTokens:
    """The vocabulary in ``path``, read once per Python process."""
    if path not in _known:
        _known[path] = ByteTokens(path)
    return _known[path]
