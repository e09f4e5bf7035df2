"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Each anchor is scored against every row. A part of the rows passes on only what can be among an
anchor's positives or negatives, so no anchor's scores are ever held together. What is left is
shuffled by anchor and sorted by falling score. A positive opens a window of scores below its own,
and the negatives that follow it in that order fill the window.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.session import job_folder, materialize

ANCHOR_BLOCK, SLICE = 4_096, 256
NONE = -np.iinfo(np.int64).max
SCORED = "anchor_id long, vec_id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices; each must fit in 64 bits."""
    if np.abs(left).max(initial=0) * float(np.abs(right).max(initial=0)) * left.shape[1] < 1 << 53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def first_in_windows(scores: np.ndarray, windows: np.ndarray, count: int) -> np.ndarray:
    """Which scores are among the `count` highest of any of their row's (low, high) windows.

    `scores` is (row, column) and `windows` (row, window, 2); of equal scores the first columns count.
    """
    order = np.argsort(-scores, axis=1, kind="stable")
    falling, chosen = np.take_along_axis(scores, order, 1), np.zeros(scores.shape, bool)
    for low, high in windows.transpose(1, 2, 0):
        place = (falling > high[:, None]).sum(axis=1)[:, None] + np.arange(min(count, scores.shape[1]))
        place = np.minimum(place, scores.shape[1] - 1)
        score = np.take_along_axis(falling, place, 1)
        row, near = np.nonzero((low[:, None] <= score) & (score <= high[:, None]))
        chosen[row, order[row, place[row, near]]] = True
    return chosen


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _against_all(rows: DataFrame, asked: DataFrame, wanted: Callable, count: int, dims: int) -> DataFrame:
    """(anchor_id, vec_id, score) of the rows that are first in an anchor's windows, in blocks of anchors.

    `asked` holds anchors with their `windows`; wanted(anchor labels, row labels) says which pairs count.
    Each part of `rows` gives at most `count` rows for each window.
    """
    spark = rows.sparkSession
    folder, anchors = os.path.join(job_folder(spark, "hard_negatives"), "scored"), asked.toLocalIterator()
    spark.createDataFrame([], SCORED).write.parquet(folder)
    while block := [r for _, r in zip(range(ANCHOR_BLOCK), anchors)]:
        fields = (np.array([r[c] for r in block], np.int64) for c in ("vec_id", "label", "vector", "windows"))
        shared = spark.sparkContext.broadcast(tuple(fields))

        def score(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            anchor, label, vector, windows = shared.value
            for batch in batches:
                batch = batch.sort_by("vec_id")
                ids, labels, own = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"], dims)
                for part in (slice(i, i + SLICE) for i in range(0, len(anchor) if len(ids) else 0, SLICE)):
                    scores = products(vector[part], own)
                    pairs = wanted(label[part, None], labels[None, :]) & (anchor[part, None] != ids[None, :])
                    scores[~pairs] = NONE
                    row, column = np.nonzero(first_in_windows(scores, windows[part], count))
                    found = [anchor[part][row], ids[column], scores[row, column]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["anchor_id", "vec_id", "score"])

        rows.mapInArrow(score, SCORED).write.mode("append").parquet(folder)
        shared.unpersist()
    return spark.read.schema(SCORED).parquet(folder)


def _fill_windows(low: int, high: int, count: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for at, score, negative, vec in zip(*(c.to_pylist() for c in batch.columns)):
                if at != anchor:
                    anchor, windows = at, []
                if not negative:
                    windows.append([vec, score, 0])
                    continue
                for window in windows:
                    positive, best, taken = window
                    if taken < count and low * best <= 100 * score <= high * best:
                        window[2] = taken + 1
                        found.append((at, positive, taken + 1, vec, best, score))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*found) if found else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"],
            )

    return run


def mine(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, scale: int = 256, low: int = 30, high: int = 90
) -> DataFrame:
    """Hard negatives of each anchor and positive, the highest scores first.

    `vectors` has vec_id, label (an integer) and embedding; other columns are ignored. A component x
    counts as floor(scale * x), and the score of two rows is the inner product of these integers.
    Anchors are the rows whose vec_id is divisible by `every`; their positives are the `positives`
    highest-scoring other rows of the same label. A negative has another label and between `low` and
    `high` per cent of the positive's score, so a positive with a negative score has none. Equal
    scores go by vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows take no part if vec_id, label or embedding is null, if a component is null or not finite, if
    the vector is empty or of another length than most, or if scores with it could exceed 64 bits. Of rows
    with the same vec_id the least one counts. An empty table gives an empty result.
    """
    of, dims = F.col("embedding"), F.size("vector")
    finite = F.forall(of, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    small = F.aggregate(of, F.lit(0.0), lambda sum, x: sum + F.pow(F.floor(x.cast("double") * scale), F.lit(2.0))) < float(1 << 62)
    whole = F.transform(of, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size(of) > 0)).where(small)
    rows = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))
    length = rows.agg(F.mode(dims)).first()[0] or 1
    one = rows.where(dims == length).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    # Little data means much work here, so parts must not be merged by their size.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(one.select("vec_id", "row.*").repartition(parts, "vec_id"))

    anchors, any_score = rows.where(F.col("vec_id") % every == 0), F.array(F.lit(NONE + 1), F.lit(-NONE))
    near = _against_all(rows, anchors.withColumn("windows", F.array(any_score)), np.equal, positives, length)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    opened = materialize(near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives))

    score = F.col("score").cast("decimal(38,0)")
    window = F.array(F.ceil(score * low / 100).cast("long"), F.floor(score * high / 100).cast("long"))
    # Anchors with fewer positives get windows that hold nothing, so that all have the same number.
    closed = F.array_repeat(F.array(F.lit(1).cast("long"), F.lit(0).cast("long")), positives)
    windows = opened.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    windows = windows.withColumn("windows", F.slice(F.concat("windows", closed), 1, positives))
    below = _against_all(rows, anchors.join(windows, "vec_id"), np.not_equal, negatives, length)

    # A positive comes before negatives of its own score, which only a score of 0 can have in its window.
    both = opened.select("anchor_id", "score", F.lit(False).alias("negative"), "vec_id").union(
        below.select("anchor_id", "score", F.lit(True), "vec_id")
    )
    keys = ("anchor_id", F.desc("score"), "negative", "vec_id")
    return both.repartition("anchor_id").sortWithinPartitions(*keys).mapInArrow(_fill_windows(low, high, negatives), MINED)
