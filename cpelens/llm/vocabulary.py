"""Fast encoding with a byte-level BPE tokenizer file.

A word together with the space before it is encoded the same way wherever it stands, so
the pieces of a text are looked up in a bounded cache, and only new ones are encoded.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

#: Pieces that a worker remembers, some 20 MB.
CACHED = 100_000

#: The public split pattern of byte-level BPE vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes in turn for the
    characters from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level BPE tokenizer file. Files that change the text first, or split it in another way, are refused."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
        if spec["model"].get("type") != "BPE" or spec.get("normalizer") or not usual:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_of, self._added = _byte_of(), {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._add = re.compile("|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or "(?!)")
        ranks = {bytes(byte_of[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in self._added}
        self._encode = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._begun = {k: sum((b & 0xC0) != 0x80 for b in token) for token, k in ranks.items()}
        self._known_ids: dict[str, bytes] = {}
        self._known_widths: dict[str, bytes] = {}

    @staticmethod
    def _pieces(text: str) -> list[str]:
        """The text cut before each single space that follows a visible character; each piece lacks that space."""
        return re.split(r"(?<=\S) ", text) if re.search(r"\s ", text) else text.split(" ")

    def _ids_of(self, piece: str) -> bytes:
        return array("I", self._encode(piece)).tobytes()

    def _widths_of(self, piece: str) -> bytes:
        """For each token, the bytes in it that begin a character."""
        return array("I", [self._begun[k] for k in self._encode(piece)]).tobytes()

    def _joined(self, text: str, known: dict[str, bytes], of: Callable[[str], bytes]) -> bytes:
        """``of`` each piece of the text in turn, looked up in ``known`` where it can be.

        The cache takes no more pieces once it is full: frequent ones come early.
        """

        def new(piece: str) -> bytes:
            found = of(" " + piece)
            if len(known) < CACHED and len(piece) < 64:
                known[piece] = found
            return found

        first, *rest = self._pieces(text)
        get = known.get
        return of(first) + b"".join([get(piece) or new(piece) for piece in rest])

    def _encoded(self, text: str, known: dict[str, bytes], of: Callable[[str], bytes], added: Callable[[str], int]) -> bytes:
        """The text between added tokens ``_joined``, each part for itself, and what ``added`` gives for each of these tokens."""
        out, at = [], 0
        for m in self._add.finditer(text):
            out += [self._joined(text[at : m.start()], known, of), array("I", [added(m[0])]).tobytes()]
            at = m.end()
        return b"".join([*out, self._joined(text[at:], known, of)])

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers; the file's added tokens have their own."""
        return self._encoded(text, self._known_ids, self._ids_of, self._added.__getitem__)

    def widths(self, text: str) -> np.ndarray:
        """How many characters begin in each token; 0 for one that only continues a character."""
        return np.frombuffer(self._encoded(text, self._known_widths, self._widths_of, len), np.uint32)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once for each worker process."""
    return Vocabulary(path)
