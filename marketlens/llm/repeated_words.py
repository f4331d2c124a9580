"""Removing runs of words that stand anywhere else in a corpus.

Every window of a fixed number of words has a Rabin-Karp hash.  Spark counts
the windows, whole runs of them first, and repeated windows that touch merge
into the longest possible intervals, which are taken out of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from marketlens.llm.repeats import counted_windows, keyed, window_runs, with_repeats
from marketlens.llm.windows import covered

WINDOW_WORDS = 35
CORE_WORDS = 10


def word_symbols(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word; words are split at ASCII white space."""
    return np.frombuffer(b"".join(map(xxh64_digest, text.split())), dtype="<u8")


def remove_repeated_words(docs: DataFrame, width: int = WINDOW_WORDS, core: int = CORE_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) without any word of a ``width``-word window that also starts elsewhere.

    Returns doc_id, ``n_words``, ``n_removed``, ``kept`` (the other words,
    joined by single spaces) and ``kept_sha256``.  Windows are judged on the
    given texts, whatever is removed around them, and all copies go.  A null
    text has no words.  Null and repeated doc_ids are rows of their own.
    Other columns are ignored.
    """
    texts = keyed(docs)
    repeated, looked_at = window_runs(texts, word_symbols, width, core)
    found = repeated.unionByName(counted_windows(looked_at, texts, word_symbols, width))

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def removed(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for text, runs in zip(texts.to_pylist(), repeats.to_pylist()):
            words = text.encode().split()
            kept = words
            if runs:
                first, count = np.array([(r["first"], r["count"]) for r in runs]).T
                gone = covered(first, count, width, len(words)).tolist()
                kept = [w for w, g in zip(words, gone) if not g]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = zip(*rows) if rows else [[], [], []]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["n_words", "n_removed", "kept"])

    return with_repeats(texts, found).select("doc_id", removed("text", "repeats").alias("r")).select(
        "doc_id", "r.n_words", "r.n_removed", "r.kept", F.sha2(F.col("r.kept"), 256).alias("kept_sha256"))
