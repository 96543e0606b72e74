"""Byte-level BPE split into words, as a tokenizer file describes it.

A byte-level BPE tokenizer first cuts a text into words and then encodes each word by itself, so
a word's ids never depend on its neighbours.  The operators of this package build on that.
"""

from __future__ import annotations

import json
import os
import sys
from functools import lru_cache

import regex
from tokenizers import Tokenizer, pre_tokenizers

DEFAULT_TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"
#: The published split pattern of this family of tokenizers: letters, numbers, other symbols, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?{S}+|\s+(?!\S)|\s+"


def _newer_characters() -> frozenset[str]:
    """Letters and numbers of later Unicode versions than the tokenizer library knows; it has them as symbols."""
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])))
    text = "!" + "!".join(known)
    pieces = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return frozenset(c for _, (start, end) in pieces if end - start > 1 for c in text[start:end]) - {"!"}


class _Split:
    """The split pattern as the tokenizer library applies it."""

    def __init__(self):
        self.newer = _newer_characters()
        self.usual = regex.compile(SPLIT_PATTERN.format(L=r"\p{L}", N=r"\p{N}", S=r"[^\s\p{L}\p{N}]")).findall
        others = "".join(map(regex.escape, sorted(self.newer))) or "!"
        self.exact = regex.compile(SPLIT_PATTERN.format(
            L=rf"(?:(?![{others}])\p{{L}})", N=rf"(?:(?![{others}])\p{{N}})",
            S=rf"(?:[{others}]|[^\s\p{{L}}\p{{N}}])")).findall

    def __call__(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")  # a quick test that holds for most texts
        except UnicodeEncodeError:
            if not self.newer.isdisjoint(text):
                return self.exact(text)
        return self.usual(text)


@lru_cache(maxsize=1)
def _split() -> _Split:
    return _Split()


def byte_alphabet() -> list[str]:
    """The printable stand-in for each byte: printable Latin-1 stays, the rest follow from code point 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + other.index(b)) for b in range(256)]


class WordSplitter:
    """Cuts texts into special tokens and BPE words."""

    def __init__(self, path: str):
        path = os.path.expandvars(path)
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            added = json.load(file)["added_tokens"]
        self.special = {token["content"]: token["id"] for token in added}
        names = sorted(self.special, key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.split = _split()

    def parts(self, text: str) -> list[tuple[str, str | None]]:
        """(text, special token after it or None), in order."""
        found, start = [], 0
        for match in self._special.finditer(text) if self._special else ():
            found.append((text[start:match.start()], match[0]))
            start = match.end()
        return [*found, (text[start:], None)]


@lru_cache(maxsize=2)
def splitter(path: str) -> WordSplitter:
    return WordSplitter(path)
