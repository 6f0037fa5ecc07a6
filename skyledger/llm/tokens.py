"""Fast encoding of whole texts with a tokenizer file of the ``tokenizers`` library.

A byte-level BPE vocabulary encodes each match of its split pattern on its own, so a text's ids are
those of its matches in order. numpy cuts the bytes of many texts at places where a match surely starts
and looks the pieces up in a table of the pieces that the process has met; the library encodes each new
one. Other kinds of tokenizer encode text by text.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from skyledger.llm.workers import span_hashes, text_blocks

#: The split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces that the table holds before it starts anew; it has twice as many slots.
TABLE_PIECES = 1 << 20


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Kinds of bytes: 0 others (parts of longer characters, digits, the apostrophe), 1 letters, 2 marks,
# 3 the space, 4 other white space.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 2
_KIND[48:58] = _KIND[39] = 0
_KIND[65:91] = _KIND[97:123] = 1
_KIND[[9, 10, 11, 12, 13, 28, 29, 30, 31]] = 4
_KIND[32] = 3


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places in a block of texts where a match of the split pattern starts for sure: the texts' starts,
    a space before a letter or mark, the end of a run of letters or marks, and a letter after a single
    white space other than the space."""
    kind = _KIND[data]
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        before, here = kind[:-1], kind[1:]
        word = (here == 1) | (here == 2)
        cut[:-1] = (before == 3) & word
        cut[1:] |= (before == 1) & (here >= 2)
        cut[1:] |= (before == 2) & ((here == 1) | (here >= 3))
        cut[2:] |= (kind[2:] == 1) & (kind[1:-1] == 4) & ((kind[:-2] == 1) | (kind[:-2] == 2))
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: bytes that print in Latin-1
    stand for themselves, the others take the characters from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class TextEncoder:
    """Encodes blocks of texts. The tokenizer is given as the text of its file."""

    splits = True
    find = staticmethod(regex.compile(SPLIT_PATTERN).findall)

    def __init__(self, tokenizer: str):
        # Spark runs one task per core; the library's own threads would compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        spec = json.loads(tokenizer)
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        steps = spec.get("pre_tokenizer") or {}
        self.splits = (
            spec["model"]["type"] == "BPE" and steps.get("type") == "ByteLevel" and steps.get("use_regex", True)
            and not steps.get("add_prefix_space") and not spec.get("normalizer")
        )
        self.model = self.tokenizer.model
        self.letters = {b: c for b, c in enumerate(byte_letters())}
        self.clear()

    def clear(self, pieces: int = 0) -> None:
        """An empty table that has room for a block of so many pieces."""
        slots = 1 << (2 * max(TABLE_PIECES, pieces) - 1).bit_length()
        self.keys = np.zeros(slots, np.uint64)
        self.entry = np.zeros(slots, np.int32)
        self.first = np.zeros(1, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def plain(self, text: str) -> list[int]:
        """The ids of a text straight from the library."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def piece_ids(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of new pieces, each a run of matches of the split pattern."""
        return [[i for match in self.find(piece.decode("utf-8", "surrogatepass")) for i in self._match_ids(match)] for piece in pieces]

    def _match_ids(self, match: str) -> list[int]:
        letters = match.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)
        return [t.id for t in self.model.tokenize(letters)]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's slot in the table, or that of the free place where it belongs."""
        mask = np.uint64(len(self.keys) - 1)
        slot = hashes & mask
        open_ = np.flatnonzero((self.keys[slot] != hashes) & (self.keys[slot] != 0))
        while len(open_):
            slot[open_] = (slot[open_] + np.uint64(1)) & mask
            found = self.keys[slot[open_]]
            open_ = open_[(found != hashes[open_]) & (found != 0)]
        return slot

    def _learn(self, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        hashes, where = np.unique(hashes, return_index=True)
        raw = data.tobytes()
        ids = self.piece_ids([raw[a:b] for a, b in zip(start[where].tolist(), end[where].tolist(), strict=True)])
        entries = np.arange(len(ids), dtype=np.int32) + np.int32(len(self.first) - 1)
        self.first = np.r_[self.first, self.first[-1] + np.cumsum([len(i) for i in ids])]
        self.pool = np.r_[self.pool, np.array([x for i in ids for x in i], np.uint32)]
        while len(hashes):
            slot = self._slots(hashes)
            self.keys[slot] = hashes
            placed = self.keys[slot] == hashes
            self.entry[slot[placed]] = entries[placed]
            hashes, entries = hashes[~placed], entries[~placed]

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block of UTF-8 texts, one after another, and the offsets of each text's ids."""
        if not self.splits:
            raw = data.tobytes()
            ids = [self.plain(raw[a:b].decode("utf-8", "surrogatepass")) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            return np.fromiter((x for i in ids for x in i), np.uint32), np.r_[0, np.cumsum([len(i) for i in ids])].astype(np.int64)
        start = piece_starts(data, offsets)
        end = np.r_[start[1:], len(data)] if len(start) else start
        hashes = np.maximum(span_hashes(data, start, end), np.uint64(1))
        slot = self._slots(hashes)
        new = np.flatnonzero(self.keys[slot] == 0)
        if len(new):
            if len(self.first) + len(new) > TABLE_PIECES:
                self.clear(len(hashes))
                new = np.arange(len(hashes))
            self._learn(data, hashes[new], start[new], end[new])
            slot = self._slots(hashes)
        entry = self.entry[slot]
        first = self.first[entry]
        counts = self.first[entry + 1] - first
        bounds = np.r_[0, np.cumsum(counts)]
        ids = self.pool[np.repeat(first - bounds[:-1], counts) + np.arange(bounds[-1])]
        return ids, bounds[np.searchsorted(start, offsets)]


@functools.lru_cache(maxsize=2)
def encoder(tokenizer: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer; tasks that follow one another share its table."""
    return TextEncoder(tokenizer)


def encoded(column: pa.Array, tokenizer: str) -> Iterator[np.ndarray]:
    """The ids of every text of a column; null texts are empty."""
    encode = encoder(tokenizer).encode_block
    for _, _, data, offsets in text_blocks(column):
        ids, bounds = encode(data, offsets)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield ids[a:b]
