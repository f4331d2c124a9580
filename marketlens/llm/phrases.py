"""Document fingerprints by locally consistent parsing.

A text is cut into phrases where its own characters say so, not at fixed
offsets.  Deterministic coin tossing gives each symbol a small label that
differs from its neighbour's and depends on a few symbols around it; phrases
start where the label is a local maximum.  Each phrase is named by a hash of
its symbols, the names are parsed again, and so on.  Equal passages therefore
get equal phrase names inside, wherever they stand, and only the phrases at
their borders differ.

A fingerprint keeps the smallest phrase name of the last level in each of 64
bins; the share of bins that agree tells how alike two texts are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = 3
BINS = 64
# Hex digits per bin; an empty bin is written as dashes.
DIGITS = 4
EMPTY = "-" * DIGITS
# Texts are parsed together up to about this many characters, to fit a processor's cache.
BATCH_CHARS = 1 << 15
TOSSES = 4
ONE = np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# Odd multipliers for the places of a phrase.
PLACES = mixed(np.arange(1, 65, dtype=np.uint64)) | ONE


def coin_toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels of symbols that differ from their left neighbour: the lowest bit where they differ, and its value."""
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[first] = ~symbols[first]
    differ = symbols ^ before
    place = np.bitwise_count((differ & -differ) - symbols.dtype.type(1))
    bit = (symbols >> place.astype(symbols.dtype)).astype(np.uint8) & np.uint8(1)
    return place * np.uint8(2) + bit


def parse(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: names of the phrases of ``symbols`` and the number of the text each belongs to."""
    border = np.empty(len(text), dtype=bool)
    border[0], border[1:] = True, text[1:] != text[:-1]
    # Runs of one symbol become one symbol, so that neighbours always differ.
    new = border.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    if not new.all():
        start = np.flatnonzero(new)
        length = np.diff(np.append(start, len(symbols)))
        symbols, text, border = symbols[start], text[start], border[start]
        run = length > 1
        symbols[run] ^= mixed(length[run].astype(np.uint64)).astype(symbols.dtype)
        # A renamed run may by chance equal its neighbour; then it takes part in the coin toss unchanged.
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & ~border[1:]) + 1
        symbols[same] = ~symbols[same]
    label, first = symbols, np.flatnonzero(border)
    for _ in range(TOSSES):
        label = coin_toss(label, first)
    start = border.copy()
    # A local maximum needs both neighbours in its own text.
    start[1:-1] |= (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:]) & ~border[2:]
    start = np.flatnonzero(start)
    place = np.arange(len(symbols)) - np.repeat(start, np.diff(np.append(start, len(symbols))))
    return mixed(np.add.reduceat((symbols + ONE) * PLACES[place & (len(PLACES) - 1)], start)), text[start]


def fingerprints(texts: list[str | None]) -> list[str]:
    """Fingerprint of each text; equal texts have equal ones, and a text without characters only empty bins."""
    found: list[str] = []
    at = 0
    while at < len(texts):
        chars, n = [], 0
        while at < len(texts) and (not chars or n < BATCH_CHARS):
            chars.append(np.frombuffer((texts[at] or "").encode("utf-32-le"), dtype="<u4"))
            n, at = n + len(chars[-1]), at + 1
        symbols, text = np.concatenate(chars), np.repeat(np.arange(len(chars)), [len(c) for c in chars])
        for _ in range(LEVELS if n else 0):
            symbols, text = parse(symbols, text)
        symbols = symbols.astype(np.uint64)
        lowest = np.full((len(chars), BINS), np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(lowest, (text, (symbols % np.uint64(BINS)).astype(np.int64)), symbols)
        short = (lowest >> np.uint64(8)).astype(">u2").tobytes().hex()
        empty = lowest == np.iinfo(np.uint64).max
        width = BINS * DIGITS
        for k in range(len(chars)):
            row = short[k * width : (k + 1) * width]
            if empty[k].any():
                row = "".join(EMPTY if e else row[i * DIGITS : (i + 1) * DIGITS] for i, e in enumerate(empty[k]))
            found.append(row)
    return found


def phrase_fingerprint(text: Column) -> Column:
    """:func:`fingerprints` of a text column; a null text counts as empty."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts.to_pylist()), pa.string())

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bins among those that either fingerprint fills; 1 for two empty ones."""
    bins = F.sequence(F.lit(0), F.lit(BINS - 1))
    at = lambda f, i: F.substring(f, i * DIGITS + 1, F.lit(DIGITS))
    filled = F.size(F.filter(bins, lambda i: (at(a, i) != EMPTY) | (at(b, i) != EMPTY)))
    equal = F.size(F.filter(bins, lambda i: (at(a, i) == at(b, i)) & (at(a, i) != EMPTY)))
    return F.when(filled == 0, F.lit(1.0)).otherwise(equal / filled)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id, ``n_chars`` and ``fingerprint`` of every row of ``docs`` (doc_id, text).

    Null and repeated doc_ids stay as they are.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.length(text).cast("long").alias("n_chars"), phrase_fingerprint(text).alias("fingerprint"))
