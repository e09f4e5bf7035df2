"""Near-duplicate groups and repeated strings against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from txnrisk.llm import repeats, simhash
from txnrisk.llm.components import connected_components

WORDS = "the cat sat on a mat and then it ran off to see old friends near the river Bank ÉTÉ naïve".split()


def made_up_texts(n: int, seed: int) -> list[str | None]:
    """Invented prose with copies, small edits, shared passages, loops and odd rows."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(n)]
    for _ in range(n // 2):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = rng.choice(["x", "", "river\n", "é"])
        texts.append(" ".join(words))
    shared = " ".join(rng.choices(WORDS, k=40))
    texts += [f"{t[:30]}{shared}{t[30:]}" for t in texts[:10]] + ["ab" * 150, "a" * 400, "", " \t\n", None, texts[0], texts[0]]
    return texts


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            least = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= radius)
            changed, group[i] = changed or least < group[i], min(least, group[i])
    return group


def test_near_duplicates_match_brute_force(spark):
    texts = made_up_texts(60, 1)
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints, 2)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    kept = {r.doc_id for r in simhash.keep_one_per_group(docs).collect()}
    assert kept == set(groups.values())


def test_near_duplicates_of_rows_without_id_and_of_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "only here")], schema)
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_planes_find_the_values_within_the_radius(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 1 << 16, 300).astype(np.uint64)
    values[100:200] = values[:100] ^ (np.uint64(1) << rng.integers(0, 16, 100).astype(np.uint64))
    planes = simhash.bit_planes(values, list(range(16)))
    for query in (0, 63, 64, 150, 299):
        near = simhash.within(planes, np.array([query]), len(values), radius)
        assert (near == (np.bitwise_count(values ^ values[query]) <= radius)).all()


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (500, 501), (501, 500)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {500: 500, 501: 500}
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def plain_repeats(texts: list[str | None], length: int) -> list[tuple]:
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        found.append((len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return found


@pytest.mark.parametrize(("length", "q"), [(100, 32), (31, 8)])
def test_repeated_strings_match_brute_force(spark, length, q):
    texts = made_up_texts(60, 2)
    docs = spark.createDataFrame([(i - 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, packed string")
    rows = repeats.remove_repeats(docs, length, q).collect()
    found = {r.doc.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows}
    assert found == {i - 5: e for i, e in enumerate(plain_repeats(texts, length))}


def test_repeated_strings_across_segments_of_a_long_text(spark, monkeypatch):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh ", k=3000))
    texts = ["".join(rng.choices("abcdefgh ", k=(1 << 20) - 1500)) + passage + "tail" * 60, passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc.doc_id: (r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs).collect()}
    assert found == {0: (240 - 4, 1), 1: (3000, 1)}


def test_removal_keeps_columns_and_whole_characters(spark):
    text = "é" * 10 + "".join(chr(0x4E00 + i) for i in range(80))
    docs = spark.createDataFrame([("a", 1, text), ("b", 2, "x" + text[5:] + "end"), ("c", 3, None)], "lang string, doc_id long, text string")
    rows = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    assert (rows[1].text, rows[2].text, rows[3].text) == (text, "xend", "")
    assert rows[2].asDict().keys() == {"lang", "doc_id", "text"} and rows[2].lang == "b"
    assert repeats.without_repeats(docs.limit(0)).count() == 0
