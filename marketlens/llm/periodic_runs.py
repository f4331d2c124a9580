"""Text that repeats itself: runs of words with a period.

Reading a text word by word, every word looks up the latest earlier place where
the words before it were the same.  The distance to that place is the word's
lag.  While neighbouring words keep one lag, the match on that diagonal grows;
where it ends, a long enough match is a run.

Looking back over ``w`` words names the right lag for every period from w/2 to
w: inside a run of three periods, ``w`` equal words at a smaller distance would
give the run a smaller period.  So a few widths, each twice the one before, find
all runs, and no word is compared with more than one earlier place per width,
however often it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.windows import WindowHashes, scattered

# A run has this many words and this many periods at least.
MIN_WORDS = 24
MIN_PERIODS = 3
# Shortest stretch of words looked up; a run of the fewest words holds one of them and its period.
LEAST_WIDTH = 16

RUN = "struct<start: long, length: long, period: long>"


def _latest_lags(symbols: np.ndarray, width: int, hashes: WindowHashes) -> np.ndarray:
    """Distance from each ``width`` words to their latest earlier occurrence; 0 where there is none."""
    windows = hashes.of_width(width)
    order = np.argsort(windows, kind="stable")
    again = windows[order[1:]] == windows[order[:-1]]
    lags = np.zeros(len(windows), dtype=np.int64)
    lags[order[1:][again]] = np.diff(order)[again]
    return lags


def periodic_runs(symbols: np.ndarray) -> np.ndarray:
    """All runs of ``symbols`` as rows (start, length, period), by start and period.

    A run can't be longer with the same period, has no smaller one, and is at
    least 24 symbols and three periods long.
    """
    found, width, least = [np.zeros((0, 3), dtype=np.int64)], LEAST_WIDTH, 1
    hashes = WindowHashes(scattered(symbols.astype(np.uint64) + np.uint64(1)))
    while len(symbols) >= max(MIN_WORDS, MIN_PERIODS * least):
        lags = _latest_lags(symbols, width, hashes)
        if not lags.any():
            # Longer stretches can't occur again either.
            break
        first = np.flatnonzero(np.append(True, lags[1:] != lags[:-1]))
        last = np.append(first[1:], len(lags)) - 1
        period = lags[first]
        length = last + width - first + period
        whole = (period >= least) & (period <= width) & (length >= np.maximum(MIN_WORDS, MIN_PERIODS * period))
        found.append(np.stack([first - period, length, period], axis=1)[whole])
        width, least = 2 * width, width + 1
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def strongest(runs: np.ndarray) -> int:
    """Position of the run with the most periods; of equal ones the first, then the one with the smallest period."""
    best = 0
    for i, (_, length, period) in enumerate(runs.tolist()):
        if length * int(runs[best, 2]) > int(runs[best, 1]) * period:
            best = i
    return best


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` with one period left of every run."""
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return [w for w, n in zip(words, np.cumsum(steps).tolist()) if not n]


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every text of ``docs`` (doc_id, text), and the text without their repeats.

    Returns doc_id, ``runs`` (start, length and period in words, by start, then
    period), ``strongest`` (the run with the most periods, null without runs) and
    ``collapsed``: the words left, joined by one space, when of every run only the
    first period stays.  Words are parted by ASCII white space.  A null text has
    no words.  Null and repeated doc_ids stay as they are.  Other columns are
    ignored.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN}>, strongest: {RUN}, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        rows, run = [], ("start", "length", "period")
        for text in texts.cast(pa.binary()):
            words, number = (text.as_py() or b"").split(), {}
            runs = np.zeros((0, 3), dtype=np.int64)
            # Without words that come back at all there is nothing to look for.
            if len(words) >= MIN_WORDS and len(set(words)) < len(words):
                runs = periodic_runs(np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64))
            each = [dict(zip(run, r)) for r in runs.tolist()]
            kept = collapsed(words, runs) if each else words
            rows.append({"runs": each, "strongest": each[strongest(runs)] if each else None, "collapsed": b" ".join(kept).decode()})
        kind = pa.struct([(name, pa.int64()) for name in run])
        return pa.array(rows, pa.struct([("runs", pa.list_(kind)), ("strongest", kind), ("collapsed", pa.string())]))

    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of every text of ``docs`` in a few numbers, with checksums of all runs and of the collapsed text.

    Returns doc_id, ``n_runs``, start, length, period and ``exponent_milli``
    (thousandths of a period) of the strongest run, ``runs_sha256`` over one line
    ``start,length,period`` a run, and ``collapsed_sha256``.
    """
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    best = F.col("strongest")
    return collapse_periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.call_function("div", best["length"] * 1000, best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
