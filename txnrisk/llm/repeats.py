"""Removal of long byte strings that a corpus has already had, by bucket refinement.

A full suffix array sorts every offset of the corpus. To find strings of `length` bytes that
occur twice, equality at that depth is enough, and only some offsets need to be kept: each
window of `length` bytes is represented by its smallest-hashing q-gram, so equal windows pick
the same offset in them. Neighbouring windows with the same offset form a run.

Offsets start in buckets by q-gram. Buckets with one member are dropped. The others are refined
by longer contexts of the same offsets: the whole run, half the missing bytes on either side, and
single windows. Each level reads what the last ones found. Only windows at the edges of a repeated
passage reach the last level.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.session import materialize

LENGTH = 100
Q = 32
SEGMENT_BITS = 20
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random odd number per byte value, the powers of the hash base, and of its inverse."""
    n = (1 << SEGMENT_BITS) + 4096
    powers = [np.cumprod(np.full(n, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64))]
    return np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1), *powers


class Segment:
    """Part of a text with its runs, and hashes of any of its byte ranges that do not depend on their place."""

    def __init__(self, data: np.ndarray, place: int):
        codes, powers, self.inverse = _tables()
        self.n, self.place = len(data), place
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(codes[data] * powers[: self.n], out=self.sums[1:])
        self.first = self.last = self.offset = np.empty(0, np.int64)

    def key(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverse[start]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return (x ^ (x >> np.uint64(29))).view(np.int64)

    def strings(self, length: int) -> np.ndarray:
        start = np.arange(self.n - length + 1)
        return self.key(start, start + length)

    def find_runs(self, length: int, q: int) -> np.ndarray:
        """For each run of windows with the same smallest q-gram, its length and where in it the q-gram starts."""
        place = np.uint64((1 << SEGMENT_BITS + 1) - 1)
        least = self.strings(q).view(np.uint64) & ~place | np.arange(self.n - q + 1, dtype=np.uint64)
        width, done = length - q + 1, 1
        while done < width:
            step = min(done, width - done)
            least, done = np.minimum(least[:-step], least[step:]), done + step
        offset = (least & place).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], offset[1:] != offset[:-1]]))
        return np.stack([np.diff(first, append=len(offset)), offset[first] - first], axis=1).astype(np.uint16)


def segments(text: bytes, length: int, runs: bytes = b"") -> Iterator[Segment]:
    """Cuts a text so that each window of `length` bytes lies in exactly one segment.

    `runs` holds what find_runs gave for all segments; no run crosses a cut.
    """
    data, size = np.frombuffer(text, np.uint8), 1 << SEGMENT_BITS
    counts, lead = np.frombuffer(runs, np.uint16).reshape(-1, 2).T.astype(np.int64)
    ends = np.cumsum(counts)
    for place in range(0, max(0, len(text) - length + 1), size):
        segment = Segment(data[place : place + size + length - 1], place)
        own = slice(*np.searchsorted(ends, [place, place + size], "right"))
        segment.first, segment.last = ends[own] - counts[own] - place, ends[own] - 1 - place
        segment.offset = segment.first + lead[own]
        yield segment


def _later(keys: np.ndarray) -> np.ndarray:
    """Which keys already stand earlier in the array."""
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return later


def grams(parts: Iterator[Segment], length: int, q: int) -> Iterator[np.ndarray]:
    """First level: the q-gram at each kept offset."""
    for s in parts:
        yield s.key(s.offset, s.offset + q)


def whole_runs(parts: Iterator[Segment], length: int, q: int, shared: np.ndarray) -> Iterator[np.ndarray]:
    """Second level: whole runs around the offsets whose q-gram other documents have."""
    for s in parts:
        mine = np.isin(s.key(s.offset, s.offset + q), shared)
        yield s.key(s.first[mine], s.last[mine] + length)


def _sides(s: Segment, length: int, q: int, shared: np.ndarray, runs: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs not seen before, a context before and one after the offset.

    A window holds its q-gram and at least half of what is missing on one of the two sides. Each
    side comes as keys, and the first and last window that hold it.
    """
    mine = np.isin(s.key(s.offset, s.offset + q), shared)
    mine[mine] = ~np.isin(s.key(s.first[mine], s.last[mine] + length), runs)
    first, last, offset = s.first[mine], s.last[mine], s.offset[mine]
    left, right = offset - (length - q + 1) // 2, offset + q + (length - q + 1) // 2
    held = left >= first
    yield s.key(left[held], offset[held] + q), first[held], np.minimum(left, last)[held]
    held = right <= last + length
    yield s.key(offset[held], right[held]), np.maximum(right - length, first)[held], last[held]


def sides(parts: Iterator[Segment], length: int, q: int, shared: np.ndarray, runs: np.ndarray) -> Iterator[np.ndarray]:
    """Third level: one side of the offsets in runs that no earlier document has as a whole.

    As each distinct run speaks once, a side that two documents name stands in different runs.
    """
    for s in parts:
        yield from (key for key, _, _ in _sides(s, length, q, shared, runs))


def windows(
    parts: Iterator[Segment], length: int, q: int, shared: np.ndarray, runs: np.ndarray, open_sides: np.ndarray
) -> Iterator[np.ndarray]:
    """Last level: the single windows around a side that stands in different runs."""
    for s in parts if len(open_sides) else ():
        for key, first, last in _sides(s, length, q, shared, runs):
            mine = np.isin(key, open_sides)
            start = _ranges(first[mine], last[mine])
            yield s.key(start, start + length)


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each `first` to its `last`."""
    counts = last - first + 1
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def removed(parts: list[Segment], n: int, length: int, q: int, runs: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Which of `n` bytes of a text lie in a window that stands earlier in the corpus or the text itself.

    `runs` and `single` are the keys of runs and windows that documents with a smaller doc_id have.
    """
    marks = np.zeros(n + 1, np.int64)

    def mark(first: np.ndarray, last: np.ndarray) -> None:
        np.add.at(marks, first, 1)
        np.add.at(marks, last + length, -1)

    for s in parts:
        if len(runs):
            known = np.isin(s.key(s.first, s.last + length), runs)
            mark(s.place + s.first[known], s.place + s.last[known])
        if len(single):
            start = s.place + np.flatnonzero(np.isin(s.strings(length), single))
            mark(start, start)
    _, back, counts = np.unique(
        np.concatenate([single[:0], *grams(parts, length, q)]), return_inverse=True, return_counts=True
    )
    if (counts > 1).any():
        again, starts, keys = counts[back] > 1, [], []
        for s in parts:
            mine, again = again[: len(s.offset)], again[len(s.offset) :]
            start = _ranges(s.first[mine], s.last[mine])
            starts.append(s.place + start)
            keys.append(s.key(start, start + length))
        start = np.concatenate(starts)[_later(np.concatenate(keys))]
        mark(start, start)
    return np.cumsum(marks[:-1]) > 0


def _packer(length: int, q: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch["text"].cast(pa.binary())]
            runs = [b"".join(s.find_runs(length, q).tobytes() for s in segments(t, length)) for t in texts]
            columns = [pa.array(c, pa.binary()) for c in (map(pack, texts), runs)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, batch["rest"]], ["doc_id", "packed", "layout", "rest"])

    return run


def _rows(batch: pa.RecordBatch, length: int, lists: list[str]) -> Iterator[tuple]:
    """doc_id, text, its segments and the known keys of each row; a null list is empty."""
    unpack, none = zstandard.ZstdDecompressor().decompress, np.empty(0, np.int64)
    for i, (doc, packed, runs) in enumerate(zip(*(batch[c] for c in ("doc_id", "packed", "layout")))):
        known = (batch[c][i].values for c in lists)
        text = unpack(packed.as_py())
        yield doc.as_py(), text, segments(text, length, runs.as_py()), *(none if k is None else k.to_numpy() for k in known)


def _keys(texts: DataFrame, level: Callable, length: int, q: int, *lists: str) -> DataFrame:
    """(key, doc_id): every key that `level` makes of a document, once; held for counting and joining."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, docs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for doc, _, parts, *known in _rows(batch, length, lists):
                keys.append(np.unique(np.concatenate([keys[0], *level(parts, length, q, *known)])))
                docs.append(np.full(len(keys[-1]), doc))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (keys, docs)], ["key", "doc_id"])

    found = texts.where("doc_id is not null").drop("rest").mapInArrow(run, "key long, doc_id long")
    return found.persist(StorageLevel.MEMORY_AND_DISK)


def _shared(keys: DataFrame, name: str) -> DataFrame:
    """(doc_id, name): per document its keys that other documents have too."""
    places = keys.groupBy("key").count().where("count > 1").drop("count")
    return _listed(keys.join(places, "key"), name)


def _seen(keys: DataFrame, name: str) -> DataFrame:
    """(doc_id, name): per document its keys that a document with a smaller doc_id has."""
    first = keys.groupBy("key").agg(F.min("doc_id").alias("first"))
    return _listed(keys.join(first, "key").where("first < doc_id"), name)


def _listed(keys: DataFrame, name: str) -> DataFrame:
    return keys.groupBy("doc_id").agg(F.collect_list("key").alias(name))


def remove_repeats(docs: DataFrame, length: int = LENGTH, q: int = Q, whole_characters: bool = False) -> DataFrame:
    """`docs` (doc_id, text, ...) without the bytes of strings that stand earlier in the corpus.

    Texts are UTF-8 bytes. A byte goes if it is covered by a string of `length` bytes that also
    starts earlier: in a document with a smaller doc_id, or sooner in the same text; overlaps
    count, and no string crosses documents. Returns struct `doc` (all columns of the row but
    text), `kept` (binary), `n_bytes`, `n_removed` and `n_spans`.

    With `whole_characters`, a character that would lose some of its bytes goes as a whole.

    Null texts are empty. Rows without a doc_id lose only what they repeat themselves and take
    nothing from others; rows with the same doc_id take nothing from each other. The packed texts
    are dealt out by doc_id once and cached, as each level reads them; so are the keys of a level,
    which are counted and then joined with their counts. Keys have 64 bits. An empty table gives an empty result.
    """
    if not 0 < q < length <= 4096:
        raise ValueError("q must be below length, and length at most 4096")
    spark = docs.sparkSession
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.struct(*others).alias("rest"))
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(c, T.BinaryType()) for c in ("packed", "layout")), rows.schema["rest"]])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = rows.mapInArrow(_packer(length, q), schema).repartition(parts, "doc_id").persist(StorageLevel.MEMORY_AND_DISK)

    def known(table: DataFrame, lists: DataFrame, how: str = "left") -> DataFrame:
        return table.join(lists.hint("shuffle_hash"), "doc_id", how)

    shared = _shared(_keys(texts, grams, length, q), "shared").persist(StorageLevel.MEMORY_AND_DISK)
    level = known(texts, shared, "inner")
    runs = materialize(_seen(_keys(level, whole_runs, length, q, "shared"), "runs"))
    level = known(level, runs)
    level = known(level, materialize(_shared(_keys(level, sides, length, q, "shared", "runs"), "open")), "inner")
    single = _seen(_keys(level, windows, length, q, "shared", "runs", "open"), "single")
    found = known(known(texts, runs), single)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, text, parts, *earlier in _rows(batch, length, ["runs", "single"]):
                gone = removed(list(parts), len(text), length, q, *earlier)
                if whole_characters:
                    character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
                    gone = np.bincount(character, gone, 1)[character] > 0
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                out.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), spans))
            kept, *numbers = zip(*out) if out else [()] * 4
            columns = [batch["rest"], pa.array(kept, pa.binary()), *(pa.array(n, pa.int64()) for n in numbers)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "kept", "n_bytes", "n_removed", "n_spans"])

    fields = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    kept = [T.StructField("doc", rows.schema["rest"].dataType), T.StructField("kept", T.BinaryType())]
    return found.mapInArrow(run, T.StructType([*kept, *fields]))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`docs` with the repeated strings cut out of text, and all other columns as they were.

    A character that loses some of its bytes goes as a whole. Null texts come back empty.
    """
    cut = remove_repeats(docs, length, whole_characters=True)
    return cut.select("doc.*", F.col("kept").cast("string").alias("text")).select(*(f"`{c}`" for c in docs.columns))


def repeats_report(spark: SparkSession, root: str) -> DataFrame:
    """What each row of `documents` loses to earlier strings of 100 bytes, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
