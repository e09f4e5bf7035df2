"""Nearest neighbours by cosine along several shifted Hilbert curves.

Unit vectors are projected to a few dimensions and ordered along a space-filling curve, several
times over with other projections and shifts. Neighbours on a curve are likely neighbours in
space; the windows around a query on all curves are merged and ranked by their true cosine. An
exact check then goes over all vectors with bounded blocks of queries and adds what beats the
worst neighbour found, so vectors that no curve brings close are not missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.session import materialize

CURVES = 4
DIMENSIONS, BITS = 6, 10
WINDOW = 64
QUERY_BLOCK = 8_192
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates below 2 ** bits."""
    x, d = points.T.astype(np.int64).copy(), points.shape[1]
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(d):
            swap = np.where(x[i] & q, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(x[i] & q, q - 1, swap)
            x[i] ^= swap if i else 0
    for i in range(1, d):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    key = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for i in range(d):
            key = key << 1 | ((x[i] ^ turn) >> b & 1)
    return key


def curve_keys(units: np.ndarray, curve: int) -> np.ndarray:
    """Hilbert keys of unit vectors under the projection and shift that belong to `curve`."""
    rng = np.random.default_rng(curve)
    flat = units @ rng.normal(size=(units.shape[1], DIMENSIONS)) + rng.uniform(-0.5, 0.5, DIMENSIONS)
    return hilbert_keys(np.clip((flat + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _best(query: int, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The k nearest of some vectors; each pair's cosine is summed in the same order everywhere."""
    dots = np.einsum("ij,j->i", vectors, own)
    scores = dots / (np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) * np.sqrt(np.einsum("i,i->", own, own)))
    order = np.lexsort((ids, -scores))
    order = order[ids[order] != query][:k]
    return [(query, int(ids[i]), float(scores[i])) for i in order]


def _batch(rows: list[tuple[int, int, float]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [(), (), ()]
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])


def _along_curves(vectors: DataFrame, dims: int, k: int) -> DataFrame:
    """The k best of the WINDOW vectors before and after each query on every curve."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(_matrix(batch["vector"], dims))
            for curve in range(CURVES):
                added = [pa.array(np.full(len(batch), curve)), pa.array(curve_keys(units, curve))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "curve", "place"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, 0
        for batch in _ended(batches):
            if batch is not None:
                rows = [batch["vec_id"].to_numpy(), batch["query"].to_numpy(zero_copy_only=False), _matrix(batch["vector"], dims)]
                held = rows if held is None else [np.concatenate(c) for c in zip(held, rows)]
            if held is None:
                continue
            ids, asks, points = held
            ready = len(ids) if batch is None else max(done, len(ids) - WINDOW)
            found = []
            for i in done + np.flatnonzero(asks[done:ready]):
                near = slice(max(0, i - WINDOW), i + WINDOW + 1)
                found += _best(int(ids[i]), points[i], ids[near], points[near], k)
            yield _batch(found)
            cut = max(0, ready - WINDOW)
            held, done = [c[cut:] for c in held], ready - cut

    schema = "vec_id long, vector array<float>, query boolean, curve long, place long"
    return (
        vectors.mapInArrow(keyed, schema)
        .repartitionByRange("curve", "place", "vec_id")
        .sortWithinPartitions("curve", "place", "vec_id")
        .mapInArrow(search, FOUND)
    )


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _checked(vectors: DataFrame, queries: DataFrame, dims: int, k: int) -> Iterator[DataFrame]:
    """For blocks of queries with the score to beat, the k best of each part of all vectors."""
    rows = queries.toLocalIterator()
    while block := [r for _, r in zip(range(QUERY_BLOCK), rows)]:
        parts = np.array([r.vec_id for r in block]), np.array([r.vector for r in block]), np.array([r.worst for r in block])
        shared = vectors.sparkSession.sparkContext.broadcast(parts)

        def check(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked, own, worst = shared.value
            units = _units(own)
            for batch in batches:
                ids, points = batch["vec_id"].to_numpy(), _matrix(batch["vector"], dims)
                near, found = units @ _units(points).T >= worst[:, None] - 1e-9, []
                for i in np.flatnonzero(near.any(axis=1)):
                    found += _best(int(asked[i]), own[i], ids[near[i]], points[near[i]], k)
                yield _batch(found)

        yield vectors.select("vec_id", "vector").mapInArrow(check, FOUND)


def nearest(vectors: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest by cosine of each vec_id divisible by `every`.

    `vectors` has vec_id and embedding; other columns are ignored. Ties go to the smaller vec_id,
    and a query is not its own neighbour. Rows with a null vec_id, and vectors that are null, zero,
    of another length than most, or hold null or non-finite numbers, take no part. Rows that are
    equal count once. An empty table gives an empty result.

    Of equal vectors only the k + 1 smallest ids can be among the nearest, so only those are
    searched, however many there are. Queries always take part.
    """
    of = F.col("embedding")
    usable = F.forall(of, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(of, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), of.cast("array<float>").alias("vector")).where(
        F.col("vec_id").isNotNull() & of.isNotNull() & usable
    )
    dims = rows.agg(F.mode(F.size("vector"))).first()[0] or 1
    rows = rows.where(F.size("vector") == dims).distinct().withColumn("query", F.col("vec_id") % every == 0)
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    first = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    searched = materialize(first)
    asked = materialize(rows.where("query"))
    found = materialize(_top(_along_curves(searched.union(asked).distinct(), dims, k), k))
    worst = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("worst"))
    queries = asked.join(worst, asked.vec_id == worst.query_id, "left").select(
        "vec_id", "vector", F.coalesce("worst", F.lit(-2.0)).alias("worst")
    )
    for part in _checked(searched, queries, dims, k):
        found = found.select("query_id", "vec_id", "score").union(part)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    one = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return one.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth vector of the `embeddings` table."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"))
