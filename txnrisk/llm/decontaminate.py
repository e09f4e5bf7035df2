"""Documents that contain benchmark items, a few replaced words notwithstanding.

Each mask looks at a window of words and ignores some positions in it, so a hash under that mask
survives replacements there. Every document window whose hash a benchmark item shares is a hit.
The item is then laid over the document at the hit, and word by word the overlap is counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MASKS = ("11111", "110111", "111011", "1101011", "1100111", "11011011")
MIN_SHARE = 0.8
BLOCK_ITEMS = 20_000
BLOCK_BYTES = 32 << 20
MULTIPLIER = 0x9E3779B97F4A7C15


def words(text: bytes | None) -> list[bytes]:
    """Words of a text without regard to the case of A-Z or to white space."""
    return (text or b"").lower().split()


def mask_hashes(codes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the window at each position, over the positions that the mask keeps."""
    n = len(codes) - len(mask) + 1
    found = np.zeros(max(0, n), np.uint64)
    for i in [i for i, kept in enumerate(mask) if kept == "1"] if n > 0 else []:
        found = (found ^ (found >> np.uint64(29)) ^ codes[i : i + n]) * np.uint64(MULTIPLIER)
    return found


class ItemIndex:
    """Masked hashes of a bounded block of benchmark items, with the place of each."""

    def __init__(self, items: list[tuple[int, bytes]], masks: tuple[str, ...], min_share: float):
        texts = [words(text) for _, text in items]
        self.code = {w: i + 1 for i, w in enumerate(sorted({w for t in texts for w in t}))}
        self.items = [(item, np.array([self.code[w] for w in t], np.uint64)) for (item, _), t in zip(items, texts) if t]
        self.min_share, self.tables = min_share, []
        for mask in masks:
            hashes = [mask_hashes(t, mask) for _, t in self.items]
            self.tables.append((mask, *self._sorted(hashes)))
        short = min(map(len, masks))
        self.short = [(k, t) for k, (_, t) in enumerate(self.items) if len(t) < short]

    @staticmethod
    def _sorted(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes in order, with item and position, and a bitmap that settles most look-ups."""
        flat = np.concatenate([np.empty(0, np.uint64), *hashes])
        order = np.argsort(flat, kind="stable")
        item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        position = np.concatenate([np.empty(0, np.int64), *(np.arange(len(h)) for h in hashes)])[order].astype(np.int64)
        bitmap = np.zeros(1 << 22, bool)
        bitmap[flat >> np.uint64(42)] = True
        return flat[order], item, position, bitmap

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, place in the document of its first word) of every hit, once each."""
        found = set()
        for mask, hashes, item, position, bitmap in self.tables:
            own = mask_hashes(codes, mask)
            at = np.flatnonzero(bitmap[own >> np.uint64(42)])
            low, high = (np.searchsorted(hashes, own[at], side) for side in ("left", "right"))
            for p, a, b in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                found.update(zip(item[a:b].tolist(), (p - position[a:b]).tolist()))
        for k, t in self.short:
            at = np.flatnonzero(codes[: len(codes) - len(t) + 1] == t[0]) if len(codes) >= len(t) else []
            found.update((k, int(p)) for p in at if (codes[p : p + len(t)] == t).all())
        yield from sorted(found)

    def overlaps(self, text: bytes | None) -> dict[int, tuple[int, int, int]]:
        """For each item found: words that agree, words of the item, place of its first word."""
        found: dict[int, tuple[int, int, int]] = {}
        codes = np.fromiter(map(self.code.get, words(text), repeat(0)), np.uint64)
        for k, start in self._hits(codes):
            item, own = self.items[k]
            a, b = max(start, 0), min(start + len(own), len(codes))
            same = int((codes[a:b] == own[a - start : b - start]).sum())
            if same >= self.min_share * len(own) and same > found.get(item, (0,))[0]:
                found[item] = same, len(own), a
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """Benchmark items in blocks of bounded count and size, read partition by partition."""
    held, size = [], 0
    for row in benchmark.select("item_id", F.col("text").cast("binary")).where("text is not null").toLocalIterator():
        if held and (len(held) == BLOCK_ITEMS or size + len(row[1]) > BLOCK_BYTES):
            yield held
            held, size = [], 0
        held.append((row[0], bytes(row[1])))
        size += len(row[1])
    yield held


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, min_share: float = MIN_SHARE
) -> DataFrame:
    """(doc_id, item_id, n_same, n_words, at_word) of each benchmark item that stands in a document.

    An item counts if at least `min_share` of its words stand in the document in their places. Of
    several places the one with most words in common is given. Items shorter than every mask must
    stand there word for word. Items and texts that are null or have no words match nothing. Rows
    that repeat an id are reported for each row. If either table is empty, so is the result.

    The benchmark goes to the executors in blocks of at most BLOCK_ITEMS items and BLOCK_BYTES
    bytes (or one item), and the documents are read once per block; no document is shuffled.
    """
    spark, found = docs.sparkSession, None
    names = ["doc_id", "item_id", "n_same", "n_words", "at_word"]
    for block in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value, masks, min_share)
            for batch in batches:
                texts = batch["text"].cast(pa.binary())
                rows = [
                    (doc.as_py(), item, *overlap)
                    for doc, text in zip(batch["doc_id"], texts)
                    for item, overlap in index.overlaps(text.as_py()).items()
                ]
                columns = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{n} long" for n in names))
        found = part if found is None else found.union(part)
    return found


def _clean(shared: Broadcast) -> Callable:
    """Whether each text contains none of the items in a block."""

    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(shared.value, MASKS, MIN_SHARE)
        for part in texts:
            yield part.map(lambda t: not index.overlaps(t.encode() if t else None)).astype(bool)

    return F.pandas_udf(clean, "boolean")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` whose text contains no benchmark item, with all their columns; all rows if there are no items."""
    for block in _blocks(benchmark):
        docs = docs.where(_clean(docs.sparkSession.sparkContext.broadcast(block))("text"))
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in the whole `documents` table."""
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_overlaps(docs, items)
