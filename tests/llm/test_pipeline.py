"""The corpus pipeline from documents to token ids, on made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from txnrisk.llm import byte_bpe

WORDS = "the house was old and its garden ran down to the river where children played after school while boats went by slowly".split()


def test_stages_drop_and_cut_what_they_should(spark, scratch):
    rng = random.Random(9)
    # Two made-up languages, so that there is something to tell apart.
    other = [w[::-1] + "en" for w in WORDS]
    texts = [" ".join(rng.choices(words, k=150)) for words in (WORDS, other) for _ in range(40)]
    shared, item = (" ".join(rng.choices(WORDS, k=30)) for _ in range(2))
    rows = [(i, t, "en" if i < 40 else "xx", "web", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[3], "en", "web", 0), (101, "12 34 ...", "en", "web", 0), (102, None, None, "web", 0)]
    rows += [(i, f"{' '.join(rng.choices(WORDS, k=60))} {shared} {i}", "en", "web", 0) for i in (120, 130)]
    rows += [(140, f"{' '.join(rng.choices(WORDS, k=60))} {item} {' '.join(rng.choices(WORDS, k=60))}", "en", "web", 0)]
    root = os.path.join(scratch, "corpus-tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    tokens = corpus_pipeline.run(spark, root)
    found = {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(tokens, byte_bpe.default_ranks()).collect()}
    # Gone are a copy, two texts without words, and the one with a benchmark item.
    assert set(found) == {*range(80), 120, 130}
    assert all(found[i] == texts[i] for i in range(80))
    assert shared in found[120] and shared not in found[130]
