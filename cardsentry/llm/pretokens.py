"""Byte-level BPE through its pre-tokens.

A byte-level tokenizer first splits text into pre-tokens and encodes each on
its own, so the ids of a text are the ids of its pre-tokens one after the
other.  Knowing the pre-tokens lets a count encode each distinct one once.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from functools import lru_cache

VOCABULARY = "byte_bpe_50k.json"
#: Below this code point, letters, digits and spaces are the same in every Unicode version.
SETTLED = 0x250
#: White space below ``SETTLED``, for a character class.
SPACES = r"\t-\r \x85\xa0"
#: The faster library fails on runs of about a million white-space characters; from this length on they avoid it.
LONG_SPACE = 1 << 18


def tokenizer_json(path: str | None = None) -> str:
    """Contents of a tokenizer file, by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def settled(kind: str) -> str:
    """Characters below ``SETTLED`` of a major category, escaped for a character class."""
    return "".join(re.escape(chr(c)) for c in range(SETTLED) if unicodedata.category(chr(c))[0] == kind)


def _split_pattern() -> re.Pattern:
    """The byte-level split rule: contractions, then runs of letters, digits, other marks and spaces."""
    letters, digits, spaces = settled("L"), settled("N"), SPACES
    return re.compile(
        rf"'(?:s|t|re|ve|m|ll|d)| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+"
        rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


class PreTokenizer:
    """Splits texts into pre-tokens and encodes those, as the library does with the same file."""

    def __init__(self, source: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        parts = json.loads(source)
        kind = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or not kind.get("use_regex"):
            raise ValueError("only byte-level tokenizers without a normalizer encode pre-tokens on their own")
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [t["content"] for t in parts["added_tokens"]]
        self._added = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})")
        self._runs = _split_pattern()
        self._unsettled = re.compile(f"[^\x00-{chr(SETTLED - 1)}]")
        self._long_space = re.compile(f"(?<![{SPACES}])[{SPACES}]{{{LONG_SPACE}}}")
        self._merges = self._fast_merges(parts["model"]["vocab"], set(added))

    def _fast_merges(self, vocabulary: dict[str, int], added: set[str]):
        """The same vocabulary in a faster library.

        Ids of a byte-level vocabulary rise with the order of its merges, so
        they serve as ranks, and the same merges follow.
        """
        import tiktoken

        # The vocabulary writes a printable byte as that character and the others as those from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, word)): i for word, i in vocabulary.items() if word not in added}
        return tiktoken.Encoding("merges", pat_str=self._runs.pattern, mergeable_ranks=ranks, special_tokens={})

    def split(self, text: str) -> list[str]:
        """The text's pre-tokens in order; added tokens of the vocabulary stand alone."""
        found = []
        for i, part in enumerate(self._added.split(text)):
            if i % 2:
                found.append(part)
            elif self._unsettled.search(part):
                found += [part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
            else:
                found += self._runs.findall(part)
        return found

    def lengths(self, pretokens: list[str]) -> list[int]:
        """Ids in each pre-token."""
        return [len(e) for e in self.tokenizer.encode_batch_fast(pretokens, add_special_tokens=False)]

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        found = array("I")
        for i, part in enumerate(self._added.split(text)):
            if i % 2 or self._unsettled.search(part) or len(part) >= LONG_SPACE and self._long_space.search(part):
                found.extend(self.tokenizer.encode(part, add_special_tokens=False).ids)
            else:
                found.extend(self._merges.encode_ordinary(part))
        if sys.byteorder == "big":
            found.byteswap()
        return found.tobytes()


@lru_cache(maxsize=2)
def pre_tokenizer(source: str) -> PreTokenizer:
    """One per Python process and file, so that later tasks find its memory filled."""
    return PreTokenizer(source)
