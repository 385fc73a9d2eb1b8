"""Exact token ids for whole texts, with each distinct word encoded once per worker.

A byte-level BPE splits a text into pieces before it merges bytes, and never
across a change from a visible character to white space, or from a letter or
digit to ASCII punctuation. Cutting a text there and encoding the parts on
their own therefore gives the same ids as encoding it whole. Words repeat, so a
worker looks most parts up instead of encoding them again; and a very long text
is worked through in blocks, so that it never needs memory in proportion.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator

import numpy as np

# The characters with the Unicode property White_Space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Latin letters and ASCII digits: all are letters or numbers to the tokenizer.
_PLAIN = r"A-Za-z0-9\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PART = re.compile(f"[{_SPACE}]?[{_PLAIN}]+(?=[{re.escape(string.punctuation)}{_SPACE}]|$)"
                   f"|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_CUT = re.compile(f"(?<=[^{_SPACE}])[{_SPACE}]")

BLOCK_CHARS = 1_000_000
# Parts kept per worker process; about 150 bytes each.
KNOWN_PARTS = 700_000
LONGEST_KNOWN = 32

_encoders: dict[str, "Encoder"] = {}


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters that can be encoded on their own."""
    at = 0
    while at < len(text):
        cut = _CUT.search(text, at + size) if at + size < len(text) else None
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


class Encoder:
    """Encodes texts with one tokenizer file; ids come as 2-byte or 4-byte unsigned integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> "Encoder":
        """This process's encoder for a file."""
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def _encode_parts(self, parts: list[str]) -> dict[str, bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return {p: np.array(e.ids, self.dtype).tobytes() for p, e in zip(parts, found)}

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, without special tokens around it."""
        out = []
        for block in blocks(text):
            parts = _PART.findall(block)
            ids = list(map(self.known.get, parts))
            if None in ids:
                new = self._encode_parts(list({p for p, i in zip(parts, ids) if i is None}))
                ids = [new[p] if i is None else i for p, i in zip(parts, ids)]
                if len(self.known) > KNOWN_PARTS:
                    self.known.clear()
                self.known.update((p, i) for p, i in new.items() if len(p) <= LONGEST_KNOWN)
            out += ids
        return np.frombuffer(b"".join(out), self.dtype)
