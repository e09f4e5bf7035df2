"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints that differ in at most `max_distance` of 64 bits agree wholly on some choice of
8 - max_distance of their 8 bytes. Rows are dealt out by each such choice, which leaves only
8 x max_distance bits to compare inside a group, so a group holds few distinct fingerprints
however many documents there are. Inside a group the remaining bits are stored as vertical bit
planes: one machine word holds one bit of 64 fingerprints, and carry-save counters update 64
distances at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components
from txnrisk.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
CHUNK = 1 << 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: each bit is set if it is set in over half the shingle hashes.

    Letters A-Z are lower-cased and words are runs of anything but ASCII white space. A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or b"").lower().split()
    n = max(1, len(words) - shingle_words + 1) if words else 0
    votes = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = words[start : start + CHUNK + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row; texts are read where they lie and never shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def bit_planes(values: np.ndarray, positions: list[int]) -> np.ndarray:
    """Row p holds bit positions[p] of every value, 64 values to a word."""
    bits = (values[None, :] >> np.array(positions, np.uint64)[:, None]) & np.uint64(1)
    padded = np.zeros((len(positions), -(-len(values) // 64) * 64), np.uint8)
    padded[:, : len(values)] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _exceeds(counter: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose bit-sliced counter is above `radius`."""
    above, equal = over, ~over
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal = equal & counter[k]
        else:
            above, equal = above | (equal & counter[k]), equal & ~counter[k]
    return above


def within(planes: np.ndarray, queries: np.ndarray, n: int, radius: int) -> np.ndarray:
    """Which of `n` values lie within `radius` bits of any of the values at index `queries`.

    Distances are counted by carry-save adders over the planes. After every few planes, blocks
    of 64 values that are all too far from every query are given up.
    """
    blocks = np.arange(planes.shape[1])
    signs = (planes[:, queries // 64] >> (queries % 64).astype(np.uint64)) & np.uint64(1)
    counter = [np.zeros((len(queries), len(blocks)), np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = np.zeros_like(counter[0])
    for p in range(len(planes)):
        carry = planes[p, blocks][None, :] ^ (signs[p] * ALL)[:, None]
        for k in range(len(counter)):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        over = over | carry
        if p % 4 == 3 and len(blocks) > 1:
            live = (_exceeds(counter, over, radius) != ALL).any(axis=0)
            if not live.all():
                blocks, over, counter = blocks[live], over[:, live], [c[:, live] for c in counter]
    near = np.zeros(planes.shape[1], "<u8")
    near[blocks] = np.bitwise_or.reduce(~_exceeds(counter, over, radius), axis=0)
    return np.unpackbits(near.view(np.uint8), bitorder="little")[:n].astype(bool)


def link_roots(values: np.ndarray, positions: list[int], radius: int) -> np.ndarray:
    """For each value the index of the first value it is linked to, directly or through others.

    Links are followed outwards from one value at a time, so a group where all are close costs
    one root per value, not one row per pair.
    """
    planes, root, waiting = bit_planes(values, positions), np.arange(len(values)), np.ones(len(values), bool)
    for seed in range(len(values)):
        frontier = np.array([seed])
        if not waiting[seed]:
            continue
        waiting[seed] = False
        while len(frontier) and waiting.any():
            near = np.zeros(len(values), bool)
            for start in range(0, len(frontier), 64):
                near |= within(planes, frontier[start : start + 64], len(values), radius)
            frontier = np.flatnonzero(near & waiting)
            waiting[frontier], root[frontier] = False, seed
    return root


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns mask, fingerprint, doc_id and group starts of sorted rows, cut only between groups."""
    rest = [np.empty(0, np.int64)] * 3
    for batch in batches:
        rows = [np.concatenate([a, batch.column(i).to_numpy()]) for i, a in enumerate(rest)]
        starts = _starts(rows)
        if len(starts):
            yield *(c[: starts[-1]] for c in rows), starts[:-1]
            rest = [c[starts[-1] :] for c in rows]
    yield *rest, _starts(rest)


def _starts(rows: list[np.ndarray]) -> np.ndarray:
    mask, value = rows[0], rows[1] & rows[0]
    changed = (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])
    return np.flatnonzero(np.concatenate([[True], changed])) if len(mask) else np.empty(0, np.int64)


def near_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(src, dst) links that join all distinct fingerprints within `max_distance` bits.

    `distinct` holds each fingerprint once, with the doc_id that stands for it.
    """
    masks = [sum(0xFF << 8 * b for b in kept) for kept in combinations(range(8), 8 - max_distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, value, doc, starts in _whole_groups(batches):
            ends, src, dst = np.append(starts[1:], len(mask)), [], []
            for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                free = [p for p in range(64) if not int(mask[a]) >> p & 1]
                root = link_roots(value[a:b].view(np.uint64), free, max_distance)
                moved = np.flatnonzero(root != np.arange(b - a))
                src.append(doc[a:b][moved])
                dst.append(doc[a:b][root[moved]])
            if src:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (src, dst)], ["src", "dst"])

    return (
        distinct.select(F.explode(F.array(*map(F.lit, signed))).alias("mask"), "fingerprint", "doc_id")
        .repartition("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        .sortWithinPartitions("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        .mapInArrow(run, "src long, dst long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of `docs` (doc_id, text, ...).

    component_id is the smallest doc_id reachable over fingerprints at most `max_distance` bits
    apart. Null and empty texts share fingerprint 0. A null doc_id keeps its row and takes the
    component of its fingerprint, or null if no row with an id has that fingerprint; rows that
    repeat a doc_id count as one document. Other columns are ignored. An empty table gives an empty result.
    """
    rows = materialize(fingerprints(docs, shingle_words))
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    found = connected_components(near_links(distinct.where("doc_id is not null"), max_distance))
    groups = distinct.join(found, distinct.doc_id == found.node, "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "doc_id").alias("component_id")
    )
    return rows.join(groups, rows.fingerprint == groups["of"], "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of `docs` with the smallest doc_id of their near-duplicate group, all columns kept.

    Rows without a doc_id stay, as nothing can tell them apart from the row that represents them.
    """
    dropped = near_duplicates(docs, shingle_words, max_distance).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped.distinct(), "doc_id", "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole `documents` table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
