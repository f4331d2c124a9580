"""The whole corpus pipeline over a small corpus made up for the test."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm.packing import WINDOW_TOKENS
from marketlens.llm.tokens import tokenizer_path


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    rnd = random.Random(11)
    words = "market seller river before orders winter letter under morning paper which travel small garden often".split()
    prose = lambda: " ".join(" ".join(rnd.choices(words, k=12)).capitalize() + "." for _ in range(rnd.randint(4, 12)))
    junk = lambda: " ".join(rnd.choice(["$$$", "%%", "&&&&", "###", "0x00"]) for _ in range(rnd.randint(40, 120)))
    good, bad = {n: prose() for n in range(150)}, {n: junk() for n in range(150, 300)}
    good[3] += " Write to someone@mail.example.org now."
    copies = {300: good[7], 301: good[8]}
    docs = [(n, t, "en", "web", len(t)) for n, t in (good | bad | copies).items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(n in good), 0) for n in good | bad]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    ids: dict[int, bytes] = {}
    for p in pieces:
        ids[p.doc_id] = ids.get(p.doc_id, b"") + p.ids
    assert set(ids) == set(good)
    model = Tokenizer.from_file(tokenizer_path())
    text = {n: model.decode(list(memoryview(b[:-4]).cast("I"))) for n, b in ids.items()}
    assert "someone@" not in text[3] and text[3].startswith(good[3][:40])
    assert all(text[n] == good[n] for n in good if n != 3)
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= WINDOW_TOKENS
