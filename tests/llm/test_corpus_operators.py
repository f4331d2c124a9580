"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import mixing, near_vectors, packing, personal_data, phrases, quality, repeated_bytes, repeated_words, simhash, token_store
from marketlens.llm.suffixes import common_prefixes, suffix_array
from marketlens.llm.tokens import encoder, tokenizer_path

SCHEMA = "doc_id long, text string, source string, print long, row int, mark string, doc string"


def _texts() -> list[str | None]:
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 6)))
    passage = " ".join(word() for _ in range(60))
    long = " ".join(word() for _ in range(3000))
    plain = [" ".join(word() for _ in range(rnd.randint(1, 200))) for _ in range(12)]
    return [None, "", " \n ", "one", *plain, plain[3], f"{plain[4]} {passage} end", f"start {passage}\n{plain[5]}",
            "again and " * 60, "ends <|endoftext|> here", "x" * 700, long, long + " more", "Write to a.b@mail.example.org or +1 (555) 010-2030."]


@pytest.fixture(scope="module")
def rows():
    """Odd rows: null and repeated ids, nulls, equal texts, and columns named like the operators' own."""
    found = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 1, 2, "m", "d") for i, t in enumerate(_texts())]
    return [*found, found[6], (None, "without an id", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _kept(symbols: list, width: int) -> list[list[bool]]:
    """Which symbols stay when every repeated window is taken out."""
    count = Counter(s[i : i + width] for s in symbols for i in range(len(s) - width + 1))
    kept = [[True] * len(s) for s in symbols]
    for s, k in zip(symbols, kept):
        for i in range(len(s) - width + 1):
            if count[s[i : i + width]] > 1:
                k[i : i + width] = [False] * width
    return kept


def test_repeated_words(docs, rows):
    words = [tuple((r[1] or "").encode().split()) for r in rows]
    expected = Counter((r[0], len(w), b" ".join(x for x, k in zip(w, keep) if k).decode()) for r, w, keep in zip(rows, words, _kept(words, 35)))
    got = repeated_words.remove_repeated_words(docs).select("doc_id", "n_words", "kept").collect()
    assert Counter(map(tuple, got)) == expected


def test_repeated_bytes(docs, rows, monkeypatch):
    texts = [(r[1] or "").encode() for r in rows]
    expected = Counter((r[0], hashlib.sha256(bytes(x for x, k in zip(t, keep) if k)).hexdigest()) for r, t, keep in zip(rows, texts, _kept(texts, 200)))
    for rivals in (5000, 0):  # all in shards, then all counted one by one
        monkeypatch.setattr(repeated_bytes, "SHARD_RIVALS", rivals)
        got = repeated_bytes.remove_repeated_bytes(docs).select("doc_id", "kept_sha256").collect()
        assert Counter(map(tuple, got)) == expected


def test_suffix_array_and_common_prefixes():
    for seed in range(300):
        rnd = random.Random(seed)
        text = bytes(rnd.randint(1, rnd.choice([1, 2, 3, 250])) for _ in range(rnd.randint(0, 60))) + b"\0"
        order = sorted(range(len(text)), key=lambda i: text[i:])
        s = np.frombuffer(text, dtype=np.uint8)
        assert suffix_array(s).tolist() == order
        before, common = common_prefixes(s, np.array(order))
        for a, b in zip(order, order[1:]):
            n = next(k for k in range(len(text)) if text[a + k] != text[b + k])
            assert (before[b], common[b]) == (a, n)


def test_simhash_groups(docs, rows):
    prints = [simhash.fingerprint((r[1] or "").encode()) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    first = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    got = simhash.simhash_components(docs).collect()
    assert Counter(map(tuple, got)) == Counter((r[0], f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_every_pair_within_three_bits_meets_at_an_anchor():
    rnd = random.Random(3)
    for _ in range(300):
        a = rnd.getrandbits(64)
        b = a
        for bit in rnd.sample(range(64), rnd.randint(0, 3)):
            b ^= 1 << bit
        seen = [{int(x) for anchor, _ in simhash.anchors(np.array([p], dtype=np.uint64)) for x in anchor} for p in (a, b)]
        assert seen[0] & seen[1]


def test_groups_at_an_anchor_equal_those_of_all_pairs():
    rnd = np.random.default_rng(5)
    for max_bits in [0, 1, 2, 3] * 40:
        n = rnd.integers(0, 60)
        anchor = np.sort(rnd.integers(0, 2, n) << 31 | rnd.integers(0, 3, n))
        prints = rnd.integers(0, 1 << 63, 3, dtype=np.uint64)[rnd.integers(0, 3, n)]
        for _ in range(3):
            prints = prints ^ np.uint64(1) << rnd.integers(0, 64, n, dtype=np.uint64)
        near = (anchor[:, None] == anchor) & (np.bitwise_count(prints[:, None] ^ prints) <= max_bits)
        group = np.arange(n)
        for _ in range(n):
            group = np.array([group[row].min() for row in near], dtype=int)
        assert simhash.near_groups(anchor, prints, max_bits).tolist() == group.tolist()


def test_best_fit_decreasing_equals_one_piece_at_a_time():
    for seed in range(60):
        rnd = random.Random(seed)
        window = rnd.choice([7, 16, 50])
        lengths, rooms = [rnd.randint(1, window) for _ in range(rnd.randint(0, 120))], []
        for length in sorted(lengths, reverse=True):
            fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits)[1]] -= length
            else:
                rooms.append(window - length)
        filled = Counter()
        for length, low, high, each, first, _ in packing.best_fit_decreasing(Counter(lengths), window):
            for rank in range(high - low):
                filled[first + rank // each] += length
        assert sorted(window - n for n in filled.values()) == sorted(rooms)


def test_packed_and_stored_tokens_round_trip(docs, rows):
    model = Tokenizer.from_file(tokenizer_path())
    ids = lambda text, end: np.array([*model.encode(text or "", add_special_tokens=False).ids, end], dtype="<u4").tobytes()
    pieces = packing.pack_documents(docs, tokenizer_path(), window=64).collect()
    assert sum(len(p.ids) for p in pieces) == sum(len(ids(r[1], 1)) for r in rows)
    windows: dict[int, list] = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in windows.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    long = [p for p in pieces if p.doc_id == 22]
    assert b"".join(p.ids for p in sorted(long, key=lambda p: p.start)) == ids(rows[22][1], 1)

    stored = sorted(token_store.token_store_round_trip(docs, tokenizer_path()).collect(), key=lambda r: r.start)
    start = 0
    for got, row in zip(stored, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        expected = ids(row[1], 0)
        assert tuple(got) == (row[0], start, len(expected) // 4, zlib.crc32(expected))
        start += got.n_tokens


def test_single_tokens_are_read_in_place():
    ids = np.array([0, 255, 256, 70_000, 1 << 24, 5] * 200, dtype="<u4")
    levels = token_store.encode_levels(ids)
    assert [token_store.token_at(*levels, i) for i in range(len(ids))] == ids.tolist()


def test_cut_texts_have_the_ids_of_whole_ones():
    found = encoder(tokenizer_path())
    assert found.encode("x <|endoftext|> y") == np.array([87, 220, 50256, 331], dtype="<u4").tobytes()
    for text in [" a  b", "a ", "\t\ta b's 's ", "a b c　 d", "x <|endoftext|> y", "a\n b \n c", "a\x1c b"]:
        assert found.encode(text) == np.array(found.model.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("text", [
    "don't, it's. ok?! y,, end.", ". , ; :", "é, ñandú. 中文, ٣, ª, ǅ.", "a. a, a", "line.\nNext, line;"])
def test_marks_after_words_keep_their_ids(text):
    found = encoder(tokenizer_path())
    expected = np.array(found.model.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
    assert found.encode(text) == expected == found.encode(text)


def _shared_out(sizes: list[int]) -> list[float]:
    """What each source gets of all words by weight, none above three times its size."""
    weights, targets, full = [(5, 2, 1)[i % 3] for i in range(len(sizes))], [], set()
    while True:
        unit = (sum(sizes) - sum(3 * sizes[i] for i in full)) / (sum(w for i, w in enumerate(weights) if i not in full) or 1)
        targets = [3.0 * s if i in full else unit * w for i, (s, w) in enumerate(zip(sizes, weights))]
        above = {i for i, t in enumerate(targets) if t > 3 * sizes[i]}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize("sizes", [[1, 100, 100], [0, 0], [7], [0, 9, 400, 5, 5, 80, 2000, 31], [10 * i % 97 for i in range(60)]])
def test_targets_share_all_words_by_weight(spark, sizes):
    found = spark.createDataFrame([(f"s{i:03}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = [r.target for r in mixing.source_targets(found).orderBy("source_no").collect()]
    assert got == pytest.approx(_shared_out(sizes))
    assert sizes != [1, 100, 100] or got == [3.0, 132.0, 66.0]


def test_small_sources_take_their_targets(spark):
    # Sources of 70 and 20 words beside a large one: both can be taken three times and no more.
    sizes = {"a": 70, "b": 20, "c": 50_000}
    docs = spark.createDataFrame([(i, "word " * 10, s) for s, n in sizes.items() for i in range(n // 10)], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert {round(r.target): r.taken for r in got if r.target < 1000} == {210: 210, 60: 60}
    assert all(abs(r.target - r.taken) <= 64 for r in got)


def test_mix_comes_near_its_targets(docs, rows):
    got = mixing.mix_sources(docs, block_words=8).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((r[0], len((r[1] or "").encode().split())) for r in rows)
    assert all(r.taken <= 3 * r["size"] for r in got)
    taken = Counter()
    for r in got:
        taken[r.target] += r.taken
    assert all(abs(n - target) <= 5 * 8 for target, n in taken.items())
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_quality_on_held_out_documents(spark):
    rnd = random.Random(1)
    good = lambda: " ".join(rnd.choice(["the", "river", "was", "cold", "and", "slow.", "We"]) for _ in range(50))
    texts = [(i, good() if i % 2 else good().upper().replace(" ", "!! ")) for i in range(400)]
    docs = spark.createDataFrame([*texts, (400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    held_out = [r for r in quality.score_documents(docs, labels).collect() if r.held_out and r.doc_id < 400]
    assert held_out and all(r.predicted == r.doc_id % 2 for r in held_out)
    assert quality.score_documents(docs, labels.limit(0)).count() == 401


def test_personal_data(spark, docs):
    # Addresses, numbers and passwords made up for the test.
    rnd = random.Random(5)
    texts = [f"first password={rnd.getrandbits(80):020x}a1 then" for _ in range(12)]
    texts += ["my password=hunter2x9 is short", "card 4111 1111 1111 1111, host 10.0.0.256 or 10.0.0.7"]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(found).collect()}
    assert got[12].spans == "secret:12:21"  # only its pattern gives it away
    assert (got[13].n_card, got[13].n_ip, got[13].spans) == (1, 1, "ip:45:53,card:5:24")
    clean = personal_data.redact_personal_data(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.filter("text = 'Write to [EMAIL] or [PHONE].'").count() == 1


def test_phrase_fingerprints_follow_content():
    texts = [t or "" for t in _texts()]
    together = phrases.fingerprints(texts)
    assert together == [phrases.fingerprints([t])[0] for t in texts]
    shifted = phrases.fingerprints(["something else first " + texts[-3]])[0]
    same = sum(together[-3][i : i + 4] == shifted[i : i + 4] for i in range(0, 256, 4))
    assert same > 55


def test_near_vectors(spark):
    rnd = np.random.default_rng(2)
    base = rnd.normal(size=(40, 8))
    good = np.concatenate([base, base[:10] + rnd.normal(scale=0.12, size=(10, 8)), base[:3] * 7])
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    values = [*good.tolist(), good[0].tolist(), *odd]
    unit = good[[*range(len(good)), 0]]
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in unit:
        group = np.array([group[near[i]].min() for i in range(len(unit))])
    expected = [(i, int(near[i].sum()) - 1, int(group[i])) for i in range(len(unit))] + [(len(unit) + i, 0, len(unit) + i) for i in range(len(odd))]
    df = spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>")
    got = near_vectors.near_vector_components(df, cell_vectors=10).orderBy("vec_id").collect()
    assert [tuple(r)[:3] for r in got] == expected


def test_personal_data_of_any_form_after_trusted_words(spark):
    # Numbers and names made up for the test.
    texts = [f"reach phone: +1 (555) 010-2{i:03} or login=ab{i:02}{'0123456789abcdef' * 2} now" for i in range(30)]
    odd = ["phone: (714) 555-9345 today", "phone: 123 45 6789", "phone: 4471, then", "login=rosamund, then"]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert [got[30 + i] for i in range(4)] == ["phone:7:21", "phone:7:18", "phone:7:11", "secret:6:14"]
    assert all(got[i].count(":") == 4 for i in range(30))


def test_texts_without_ids_stay_apart(spark):
    # Made up for the test: two texts with the same 32-bit hash, of which only the first has a repeated passage and an address.
    passage, other = " ".join(f"w{i}" for i in range(35)), " ".join(f"v{i}" for i in range(45))
    texts = [f"{passage} write to a4075@mail.example.org", f"{other} 230352"]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert docs.select(F.hash("text")).distinct().count() == 1
    assert {r.text for r in personal_data.redact_personal_data(docs).collect()} == {f"{passage} write to [EMAIL]", texts[1]}
    assert {r.text for r in simhash.drop_near_duplicates(docs.unionAll(docs)).collect()} == set(texts)
    repeated = docs.unionAll(spark.createDataFrame([(1, passage)], docs.schema))
    assert {r.kept for r in repeated_words.remove_repeated_words(repeated).collect()} == {"write to a4075@mail.example.org", texts[1], ""}


def test_small_sources_beside_large_ones(spark):
    # One document per small source, some shorter than a block.
    sizes = [1 + i % 16 for i in range(400)] + [6000, 9000]
    docs = spark.createDataFrame([(i, "word " * n, f"s{i:03}") for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, block_words=8).collect()
    assert len(got) == len(sizes) and all(0 < r.taken <= 3 * r["size"] for r in got)
    assert {r.doc_id for r in mixing.mixed_documents(docs, block_words=8).select("doc_id").collect()} >= set(range(400))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for found in (
        simhash.simhash_components(none), simhash.drop_near_duplicates(none), packing.pack_documents(none, tokenizer_path()),
        repeated_words.remove_repeated_words(none), repeated_bytes.remove_repeated_bytes(none), mixing.mix_sources(none),
        mixing.mixed_documents(none), personal_data.find_personal_data(none), personal_data.redact_personal_data(none),
        token_store.token_store_round_trip(none, tokenizer_path()), phrases.fingerprint_documents(none),
        near_vectors.near_vector_components(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert found.count() == 0
