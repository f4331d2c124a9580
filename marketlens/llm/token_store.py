"""Token ids on disk with random access to every single token.

Ids are kept as directly addressable codes.  An id is split into chunks of
eight bits.  Level 0 holds the lowest chunk of every id, level 1 the next
chunk of those ids that need one, and so on.  A bitmap per level marks the
ids that go on in the next level, and a rank directory counts the marks
before every block of the bitmap, so the place of a token in the next level is
found without decoding any other token.

The corpus is stored in document order as a table of segments.  A segment
holds whole documents and has its own levels, so segments are written, read
and, after a lost executor, written again on their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tokens import encoder
from marketlens.session import run_dir

END_ID = 0
CHUNK_BITS = 8
# Bits of the bitmap between two entries of the rank directory.
RANK_BITS = 512
# A segment is closed once it has this many tokens; a longer document has one of its own.
SEGMENT_TOKENS = 1 << 20

SEGMENTS = (
    "shard int, segment int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "levels array<binary>, more array<binary>, ranks array<binary>")


def encode_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunk levels, continuation bitmaps and rank directories of unsigned 32-bit ``ids``."""
    levels, more, ranks = [], [], []
    while len(ids) or not levels:
        levels.append((ids & ((1 << CHUNK_BITS) - 1)).astype(np.uint8).tobytes())
        ids = ids >> CHUNK_BITS
        goes_on = ids > 0
        bits = np.packbits(goes_on, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))
        counts = np.bitwise_count(bits).reshape(-1, RANK_BITS // 8).sum(axis=1, dtype=np.uint32)
        more.append(bits.tobytes())
        ranks.append((np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4").tobytes())
        ids = ids[goes_on]
    return levels, more, ranks


def token_at(levels: list[bytes], more: list[bytes], ranks: list[bytes], i: int) -> int:
    """The ``i``-th token of a segment, read from one place per level."""
    token = 0
    for k, (chunks, bits, directory) in enumerate(zip(levels, more, ranks)):
        token |= chunks[i] << (CHUNK_BITS * k)
        if not bits[i >> 3] >> (i & 7) & 1:
            break
        block = i // RANK_BITS
        before = int.from_bytes(bits[block * RANK_BITS // 8 : (i >> 3) + 1], "little") & ((1 << (i - block * RANK_BITS)) - 1)
        i = int.from_bytes(directory[4 * block : 4 * block + 4], "little") + before.bit_count()
    return token


def decode_levels(levels: list[bytes], more: list[bytes]) -> np.ndarray:
    """All tokens of a segment."""
    ids = np.frombuffer(levels[0], dtype=np.uint8).astype("<u4")
    at = np.arange(len(ids))
    for k in range(1, len(levels)):
        goes_on = np.unpackbits(np.frombuffer(more[k - 1], dtype=np.uint8), count=len(at), bitorder="little")
        at = at[goes_on.astype(bool)]
        ids[at] |= np.frombuffer(levels[k], dtype=np.uint8).astype("<u4") << np.uint32(CHUNK_BITS * k)
    return ids


def _segments(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, segment_tokens: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("shard", pa.int32()), ("segment", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
        *((name, pa.list_(pa.binary())) for name in ("levels", "more", "ranks"))])
    model, end = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
    shard, number, first = None, 0, 0
    names: list[int | None] = []
    texts: list[bytes] = []

    def segment() -> pa.RecordBatch:
        nonlocal number, first
        sizes = [len(t) // 4 for t in texts]
        ids = np.frombuffer(b"".join(texts), dtype="<u4")
        row = [shard, number, first, len(ids), list(names), sizes, *encode_levels(ids)]
        number, first = number + 1, first + len(ids)
        names.clear(), texts.clear()
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema=schema)

    held = 0
    for batch in batches:
        for part, name, text in zip(*(c.to_pylist() for c in batch.columns)):
            shard = part
            names.append(name)
            texts.append(model.encode(text or "") + end)
            held += len(texts[-1]) // 4
            if held >= segment_tokens:
                yield segment()
                held = 0
    if names:
        yield segment()


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text) below ``path``, in ascending doc_id order.

    Each document ends with ``end_id``; a null text is empty.  Rows with a
    null doc_id come first; rows that share a doc_id stay in order of their
    texts.  Other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "text").mapInArrow(
        partial(_segments, tokenizer=tokenizer, end_id=end_id, segment_tokens=segment_tokens), SEGMENTS
    ).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_levels(row["levels"], row["more"])
            ends = np.cumsum(row["doc_tokens"])
            starts = ends - row["doc_tokens"]
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["shard"]] * len(sums), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(row["first_token"] + starts), pa.array(row["doc_tokens"], pa.int64()), pa.array(sums, pa.int64())],
                ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the store at ``path``, decoded from its files.

    ``start`` is the number of tokens of all documents before it, and
    ``ids_crc32`` the checksum of its ids as little-endian unsigned 32-bit
    integers.
    """
    stored = spark.read.schema(SEGMENTS).parquet(path)
    # One row per written partition: where each shard starts in the corpus.
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    docs = stored.select("shard", "first_token", "doc_ids", "doc_tokens", "levels", "more").mapInArrow(
        _documents, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_store_round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Store the ids of ``docs`` in a new folder of the shared folder and read them back."""
    path = run_dir(docs.sparkSession, "token-store")
    write_token_store(docs, path, tokenizer)
    return read_token_store(docs.sparkSession, path)
