"""Hard negatives, shards and periodic runs against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import hard_negatives, periodic_runs, sharding

VECTORS = "vec_id long, label int, embedding array<float>, score long, rank string"


def plain_negatives(rows: dict[int, tuple[int, np.ndarray]], every: int) -> set[tuple[int, ...]]:
    found = set()
    for anchor in (i for i in rows if i % every == 0):
        label, vector = rows[anchor]
        scored = sorted((-int(v @ vector), i) for i, (_, v) in rows.items() if i != anchor)
        for worst, positive in [s for s in scored if rows[s[1]][0] == label][:5]:
            near = [s for s in scored if rows[s[1]][0] != label and 30 * -worst <= 100 * -s[0] <= 90 * -worst]
            found |= {(anchor, positive, k + 1, i, -worst, -s) for k, (s, i) in enumerate(near[:10])}
    return found


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_hard_negatives_match_brute_force(spark, scale):
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=6).round(1) * scale for _ in range(150)]
    vectors += [vectors[0]] * 60 + [np.zeros(6)] * 5
    labels = rng.integers(0, 3, len(vectors))
    rows = [(i, int(n), v.tolist(), 7, "x") for i, (n, v) in enumerate(zip(labels, vectors))]
    # Rows that take no part: repeated, without a label, id or vector, of another length, or not finite.
    odd = [rows[20], (1000, None, [1.0] * 6, 0, ""), (None, 1, [1.0] * 6, 0, ""), (1010, 1, None, 0, "")]
    odd += [(1020, 1, [1.0, 2.0], 0, ""), (1030, 1, [1.0] * 5 + [float("nan")], 0, ""), (1040, 1, [None] + [1.0] * 5, 0, "")]
    table = spark.createDataFrame(rows + odd, VECTORS)
    whole = {i: (n, np.floor(np.float32(v).astype(float) * 256).astype(np.int64)) for i, n, v, *_ in rows}
    found = [tuple(r) for r in hard_negatives.mine(table, every=10).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(whole, 10)
    assert len(found) > 100


def test_hard_negatives_of_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0, 2.0], 0, ""), (2, 2, [1.0, 1.0], 0, "")], VECTORS)
    assert hard_negatives.mine(table).count() == 0
    assert hard_negatives.mine(table.limit(0)).count() == 0


def test_tightest_room_is_found():
    rng, rooms, plain = random.Random(2), sharding.Rooms(), []
    for shard in range(400):
        plain.append((rng.randrange(100), shard))
        rooms.add(*plain[-1])
        if shard % 3:
            size = rng.randrange(110)
            best = min((r for r in plain if r[0] >= size), default=None)
            assert rooms.take_tightest(size) == best
            plain = [r for r in plain if r != best]


def plain_best_fit(sizes: list[int], capacity: int) -> list[int]:
    left = []
    for size in sorted(sizes, reverse=True):
        fits = [i for i, room in enumerate(left) if room >= size]
        if fits:
            left[min(fits, key=lambda i: (left[i], i))] -= size
        else:
            left.append(capacity - size)
    return sorted(left)


def test_packing_by_classes_equals_packing_one_by_one():
    rng = random.Random(8)
    for _ in range(50):
        sizes = [rng.randint(1, 40) for _ in range(rng.randint(1, 200))]
        classes = sorted(((s, sizes.count(s)) for s in set(sizes)), reverse=True)
        left = {}
        for size, first, end, shard in sharding.best_fit(classes, 60):
            left[shard] = left.get(shard, 60) - size * (end - first)
        assert sorted(left.values()) == plain_best_fit(sizes, 60)


def test_shards_keep_equal_texts_together_and_are_even(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc é", k=rng.randint(0, 90))) for _ in range(600)] + ["same text " * 9] * 400 + [None, "", "", None]
    rows = [(i if i % 50 else None, t, "x", 3) for i, t in enumerate(texts)] + [(5, "again", "x", 3)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, size int")
    found = sharding.assign_shards(docs, 6).collect()
    assert len(found) == len(rows)
    shards = [[r for r in found if r.shard == s] for s in range(6)]
    for shard in shards:
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
    where = {}
    for r in found:
        where.setdefault((r.size, r.text_crc32), set()).add(r.shard)
    assert all(len(s) == 1 for s in where.values())
    # The repeated text is larger than an even share, so it is alone; the others are even.
    sizes = sorted(sum(r.size for r in shard) for shard in shards)
    assert sizes[-1] == 400 * 98 and sizes[-2] - sizes[0] <= 60
    assert sum(sizes) == sum(len((r[1] or "").encode()) + 8 for r in rows)


def test_shards_of_fixed_capacity_and_of_no_rows(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 40)) for i in range(300)], "doc_id long, text string")
    found = sharding.assign_shards(docs, None, capacity=1000).groupBy("shard").sum("size").collect()
    assert max(r[1] for r in found) <= 1000 and len(found) == -(-sum(i % 40 + 8 for i in range(300)) // 1000)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    least = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                least.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in least.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force(spark):
    rng, texts = random.Random(6), [None, "", " \t\n", "word", "é à b " * 30, "a" * 5000, "same " * 700]
    for _ in range(400):
        words = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.choice([11, 12, 40, 300]))
        start = rng.randrange(len(words))
        period = rng.randint(1, 1 + len(words) // 8)
        words[start:] = [words[start + i % period] if start + i % period < len(words) else "z" for i in range(len(words) - start)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(4, texts[4], 1)], "runs long, text string, doc int")
    found = periodic_runs.find_runs(docs).select("doc.runs", F.col("runs").alias("found"), "collapsed").collect()
    assert len(found) == len(texts) + 1 and sum(len(r.found) for r in found) > 200
    for r in found:
        words = [w.decode() for w in (texts[r.runs] or "").encode().split()]
        expected = plain_runs(words)
        gone = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert [tuple(x) for x in r.found] == expected
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_report_of_runs(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 10 + "c " * 20), (2, "no runs here"), (3, None)], "doc_id long, text string")
    one, two, three = periodic_runs.runs_report(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 1, 20, 2, 10000)
    assert one.runs_sha256 == hashlib.sha256(b"1,20,2\n21,20,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"x a b c").hexdigest()
    assert (two.n_runs, two.start, two.exponent_milli) == (0, None, None)
    assert three.runs_sha256 == three.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_cover_has_all_differences_and_long_texts_are_dealt_with():
    assert {(a - b) % 31 for a in periodic_runs.COVER for b in periodic_runs.COVER} == set(range(31))
    words = [str(i) for i in range(40_000)]
    own, kept = periodic_runs._collapse([" ".join(words * 3).encode()], 12)
    assert own[0].tolist() == [[0, 120_000, 40_000]] and kept[0].decode().split() == words
