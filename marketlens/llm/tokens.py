"""Byte-level BPE token ids of whole texts, at the speed a corpus needs.

A byte-level BPE model never joins characters across a single space that
stands between two visible characters, so a text can be cut there and every
distinct piece encoded once.  Texts repeat their pieces all the time; each
Python worker keeps the ids of the pieces it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

from marketlens.llm.workers import KEPT

# This work's name among those that keep something in a worker.
ENCODING = "encoding"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Where a text may be cut without changing its ids.
PIECE_GAP = re.compile(r"(?<=\S) (?=\S)")
# Marks that end a word without ever joining it.
MARKS = ".,;:!?"
DOUBLE_SPACE = re.compile(r"\s\s")
# Pieces kept per worker (about 200 bytes each) and the longest piece kept; a piece
# is kept once it returns, and all others are encoded again.
KEPT_PIECES = 400_000
KEPT_LENGTH = 48
# Marks for the hashes of pieces met before, one byte each.
MET_SLOTS = 1 << 22


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on.
    """
    visible, others = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}, iter(range(0x100, 0x200))
    return {b: b if b in visible else next(others) for b in range(256)}


BYTE_CHARACTERS = _byte_characters()


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, piece by piece."""

    def __init__(self, path: str) -> None:
        self.model = Tokenizer.from_file(path)
        self.merges = self.model.model
        self.added = [t.content for t in self.model.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.met = bytearray(MET_SLOTS)
        self.marks = dict(zip(MARKS, self._encode(list(MARKS))))

    def _encode(self, pieces: list[str]) -> list[bytes]:
        found = self.model.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_word(self, word: str) -> bytes:
        """Ids of a space and a word of letters, which the model always takes as one piece."""
        characters = f" {word}".encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [t.id for t in self.merges.tokenize(characters)]).tobytes()

    def _encode_plain(self, piece: str) -> bytes | None:
        """Ids of a word, or of a word and one mark after it, which are two pieces to the model; None for others."""
        if piece.isalpha():
            return self._encode_word(piece)
        mark = self.marks.get(piece[-1:])
        if mark and (word := piece[:-1]).isalpha():
            return (self.known.get(word) or self._encode_word(word)) + mark
        return None

    def _keep(self, found: dict[str, bytes]) -> None:
        """Keep the pieces met before; mark the others as met."""
        met, last = self.met, MET_SLOTS - 1
        for piece, ids in found.items():
            slot = hash(piece) & last
            if not met[slot]:
                met[slot] = 1
            elif len(piece) <= KEPT_LENGTH:
                self.known[piece] = ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as bytes; the same as encoding the text in one call."""
        if not text:
            return b""
        # The library finds added tokens before it cuts a text anywhere.
        if any(token in text for token in self.added):
            return self._encode([text])[0]
        first, *rest = PIECE_GAP.split(text) if DOUBLE_SPACE.search(text) else text.split(" ")
        ids = list(map(self.known.get, rest))
        new = {p for p, i in zip(rest, ids) if i is None} if None in ids else set()
        found = {p: plain for p in new if (plain := self._encode_plain(p))}
        others = [p for p in new if p not in found]
        start, *more = self._encode([first, *(" " + p for p in others)])
        if new:
            found.update(zip(others, more))
            ids = [found[p] if i is None else i for p, i in zip(rest, ids)]
            if len(self.known) < KEPT_PIECES:
                self._keep(found)
        return b"".join([start, *ids])


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for the tokenizer file at ``path``, kept until the worker does other work."""
    KEPT[ENCODING] = encoder.cache_clear
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(path)
