"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has a bit set when most of its word shingles' 64-bit
hashes have it set, so similar texts differ in few bits.  Texts whose
fingerprints differ in at most three bits are linked, and linked texts form
groups.

Finding the linked pairs uses a covering code.  The first 62 bits are two
blocks of 31; of three differing bits at most one falls into one of the
blocks.  The anchors of a block are the words of the Hamming code of length
31, whose covering radius is 1.  A fingerprint is sent to every anchor within
1 + 1 bits of its block (16 of 2**26), and two fingerprints that differ in at
most one bit of the block always meet at an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from marketlens.llm.components import LocalGroups, connected_components
from marketlens.llm.rows import keyed_rows, same_row
from marketlens.llm.workers import free_unused
from marketlens.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCK_BITS = 31


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of UTF-8 ``text``: A-Z lower-cased, words split at ASCII white space.

    Fewer words than ``width`` count as one shingle; a text without words has 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(width, len(words))))))
    ones, total = np.zeros(64, dtype=np.int64), 0
    for block in batched(map(xxh64_digest, shingles, repeat(HASH_SEED)), 1 << 15):
        hashes = np.frombuffer(b"".join(block), dtype=np.uint8).reshape(-1, 8)
        ones += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
        total += len(block)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def fingerprint_column(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column, as a long with the same 64 bits."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        free_unused()
        found = [fingerprint(t, width) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return of(text)


def _anchor_flips() -> list[np.ndarray]:
    """For each syndrome of a 31-bit word, the bits to flip to reach every codeword within 2 bits."""
    flips = [np.zeros(1, dtype=np.uint64)]
    for s in range(1, BLOCK_BITS + 1):
        pairs = [(1 << (s - 1))] + [(1 << (p - 1)) | (1 << ((p ^ s) - 1)) for p in range(1, BLOCK_BITS + 1) if p < p ^ s and p != s]
        flips.append(np.array(pairs, dtype=np.uint64))
    return flips


def anchors(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(anchor, fingerprint) arrays that send each fingerprint to its anchors in both blocks."""
    flips = _anchor_flips()
    # The syndrome of a word is the exclusive or of the positions (from 1) of its set bits.
    checks = [sum(1 << (p - 1) for p in range(1, BLOCK_BITS + 1) if p >> k & 1) for k in range(5)]
    for block in range(2):
        word = (prints >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)
        syndrome = sum((np.bitwise_count(word & np.uint64(c)) & 1).astype(np.int64) << k for k, c in enumerate(checks))
        for s in np.unique(syndrome):
            at = syndrome == s
            reached = word[at][:, None] ^ flips[s][None, :]
            yield (reached | np.uint64(block << BLOCK_BITS)).ravel(), np.repeat(prints[at], len(flips[s]))


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for anchor, prints in anchors(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)):
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(prints.view(np.int64))], ["anchor", "print"])


def near_groups(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Label of each row's group of near fingerprints; rows are sorted by anchor.

    Many texts made from one template can meet at one anchor.  The 33 bits
    outside its block are cut into one part more than may differ, so near
    fingerprints agree in a part, and only those that do are compared.
    """
    groups = LocalGroups(len(anchor))
    same = anchor[1:] == anchor[:-1]
    met = np.flatnonzero(np.append(same, False) | np.append(False, same))
    block, low = anchor[met] >> BLOCK_BITS, prints[met] & np.uint64((1 << BLOCK_BITS) - 1)
    rest = np.where(block == 0, prints[met] >> np.uint64(BLOCK_BITS), low | prints[met] >> np.uint64(2 * BLOCK_BITS) << np.uint64(BLOCK_BITS))
    cuts = np.linspace(0, 64 - BLOCK_BITS, max_bits + 2).astype(int)
    for start, end in zip(cuts, cuts[1:]):
        part = rest >> np.uint64(start) & np.uint64((1 << int(end - start)) - 1)
        order = np.lexsort((part, anchor[met]))
        row, new = met[order], np.ones(len(met), dtype=bool)
        new[1:] = (np.diff(anchor[row]) != 0) | (np.diff(part[order]) != 0)
        shelf, at, step = np.cumsum(new), np.arange(len(row)), 1
        while len(at):
            at = at[at + step < len(row)]
            at = at[shelf[at] == shelf[at + step]]
            near = at[np.bitwise_count(prints[row[at]] ^ prints[row[at + step]]) <= max_bits]
            if len(near):
                groups.join(row[near], row[near + step])
            step += 1
    return groups.label


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links from each fingerprint to the first of its group at the anchor: never all pairs."""
    held: list[np.ndarray] = [np.zeros(0, np.int64), np.zeros(0, np.uint64)]

    def links(anchor: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        first = near_groups(anchor, prints, max_bits)
        linked = first != np.arange(len(first))
        ends = [pa.array(x.view(np.int64)) for x in (prints[linked], prints[first[linked]])]
        return pa.RecordBatch.from_arrays(ends, ["a", "b"])

    for batch in batches:
        anchor = np.concatenate([held[0], batch.column(0).to_numpy(zero_copy_only=False)])
        prints = np.concatenate([held[1], batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
        # The last anchor may go on in the next batch.
        cut = np.searchsorted(anchor, anchor[-1]) if len(anchor) else 0
        held = [anchor[cut:], prints[cut:]]
        yield links(anchor[:cut], prints[:cut])
    yield links(*held)


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links that connect all values of the long column ``print`` within ``max_bits`` (at most 3)."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}, got {max_bits}")
    sent = prints.select("print").distinct().mapInArrow(_spread, "anchor long, print long")
    met = sent.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(partial(_compare, max_bits=max_bits), "a long, b long")


def near_duplicate_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of every fingerprint: (print, first), ``first`` being the group's smallest key.

    ``prints`` has a long column ``print`` and any orderable column ``key``;
    null keys come last.
    """
    own = prints.groupBy("print").agg(F.min("key").alias("own"))
    linked = connected_components(linked_fingerprints(prints, max_bits))
    keyed = linked.join(own, linked.node == own.print).select("node", "component", "own")
    first = keyed.groupBy("component").agg(F.min("own").alias("low"))
    joined = linked.join(first, "component").select("node", "low")
    return own.join(joined, own.print == joined.node, "left").select(
        "print", F.when(F.col("node").isNull(), F.col("own")).otherwise(F.col("low")).alias("first"))


def simhash_components(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (doc_id, text).

    Returns doc_id, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest doc_id reachable over links.  A null text
    counts as empty; texts without words share fingerprint zero.  Repeated
    rows each return, a null doc_id stays null and names a group only where
    the group has no other id.  Other columns are ignored.
    """
    prints = materialize(docs.select("doc_id", fingerprint_column(F.col("text"), width).alias("print")), "fingerprints")
    # Both sides of the join come from files, so adaptive execution can split a fingerprint that very many texts share.
    groups = materialize(near_duplicate_groups(prints.withColumnRenamed("doc_id", "key"), max_bits), "groups")
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest doc_id.

    All columns are kept as they are.  Of rows that share the smallest
    doc_id, or have none, exactly one stays.
    """
    rows = keyed_rows(docs)
    prints = materialize(rows.select("id", "text_mark", fingerprint_column(F.col("doc.text"), width).alias("print")), "fingerprints")
    # A struct orders nulls first; the flag puts rows without an id last.
    key = F.struct(F.col("id").isNull().alias("none"), "id", "text_mark")
    kept = near_duplicate_groups(prints.select("print", key.alias("key")), max_bits).select("first.id", "first.text_mark").distinct()
    copies = Window.partitionBy("id", "text_mark").orderBy("text_mark")
    return rows.join(kept, same_row(rows, kept), "left_semi").withColumn(
        "copy", F.row_number().over(copies)).filter("copy = 1").select("doc.*")
