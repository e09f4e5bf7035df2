"""Shards of near-equal size that keep equal texts together, by best-fit-decreasing packing.

Groups of equal texts are packed in order of falling size; each enters the shard with the least
room that still holds it. Groups of about the same size enter one shard after the other until it
is full, so the packing needs no more than a count of groups per size class, however many
documents there are. Spark then deals the groups of a class out to shards by their number in it.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.ranking import bucketed_rank
from txnrisk.session import materialize

SHARDS = 24
ROW_BYTES = 8
CLASS_BITS = 12
TEXT = ["size", "text_crc32", "text_hash"]


class Rooms:
    """Balanced search tree of (room left, shard), a treap; finds the tightest shard that fits."""

    def __init__(self):
        self.root, self.draw = None, random.Random(0).random

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        self.root = self._merge(self._merge(low, [self.draw(), (room, shard), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least (room, shard) with room for `size`, or None."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        if high[2] is None:
            found, high = high[1], high[3]
        else:
            above = high
            while above[2][2] is not None:
                above = above[2]
            found, above[2] = above[2][1], above[2][3]
        self.root = self._merge(low, high)
        return found

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[1] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[0] > high[0]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def best_fit(classes: list[tuple[int, int]], capacity: int, most: int | None = None) -> list[tuple[int, int, int, int]] | None:
    """(size, first, end, shard): where the groups numbered `first` to `end` - 1 of each size go.

    `classes` holds (size, number of groups) by falling size. A group above the capacity gets a shard
    of its own. None if more than `most` shards are needed.
    """
    rooms, shards, plan = Rooms(), 0, []
    for size, count in classes:
        first = 0
        while first < count:
            found = rooms.take_tightest(size)
            if found is None:
                if shards == most:
                    return None
                found, shards = (max(capacity, size), shards), shards + 1
            room, shard = found
            taken = min(count - first, room // size)
            plan.append((size, first, first + taken, shard))
            rooms.add(room - taken * size, shard)
            first += taken
    return plan


def even_fit(classes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Pack into at most `shards` shards of the least capacity at which best fit succeeds.

    A group that is larger than an equal share of what is left gets a shard of its own first, so that
    it doesn't set the capacity of the others.
    """
    plan, left, total = [], [], sum(size * count for size, count in classes)
    for size, count in classes:
        alone = 0
        while alone < count and shards > 1 and size * shards >= total:
            shards, total, alone = shards - 1, total - size, alone + 1
            plan.append((size, alone - 1, alone, shards))
        left.append((size, count - alone, alone))
    rest = [(size, count) for size, count, _ in left if count]
    if not rest:
        return plan
    low, best = -(-total // shards), None
    high = low + rest[0][0]
    while low < high or best is None:
        middle = (low + high) // 2
        found = best_fit(rest, middle, shards)
        if found is None:
            low = middle + 1
        else:
            best, high = found, middle
    skipped = {size: alone for size, _, alone in left}
    return plan + [(size, first + skipped[size], end + skipped[size], shard) for size, first, end, shard in best]


def assign_shards(docs: DataFrame, shards: int | None = SHARDS, capacity: int | None = None, row_bytes: int = ROW_BYTES) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row of `docs` (doc_id, text, ...).

    size is the UTF-8 length of the text plus `row_bytes`. Rows with equal texts share a shard, and a
    null text counts as an empty one. With `shards`, that many shards of near-equal size are filled,
    as far as groups of equal texts allow; a larger group has a shard to itself. With `shards` None,
    as few shards of `capacity` bytes as best fit gives are opened. slot numbers the rows of a shard
    without gaps from 0.

    Sizes of groups are rounded up to 12 leading bits for packing, so a shard never gets more than its
    capacity. Rows with a null or repeated doc_id are rows like any other; other columns are ignored.
    An empty table gives an empty result.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + row_bytes
    rows = docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    rows = materialize(rows)

    bytes_ = F.col("size") * F.col("copies")
    unit = F.pow(F.lit(2.0), F.greatest(F.length(F.bin(bytes_)) - CLASS_BITS, F.lit(0))).cast("long")
    groups = rows.groupBy(*TEXT).agg(F.count("*").alias("copies")).withColumn("class", F.ceil(bytes_ / unit).cast("long") * unit)
    groups = materialize(groups.withColumn("part", F.spark_partition_id()))
    classes = [tuple(r) for r in groups.groupBy("class").count().orderBy(F.desc("class")).collect()]
    plan = even_fit(classes, shards) if shards else best_fit(classes, capacity)
    columns = zip(*plan) if plan else [()] * 4
    plan = spark.createDataFrame(pa.table([pa.array(c, pa.int64()) for c in columns], ["in_class", "first", "end", "shard"]))

    number = F.col("number") - 1
    here = (F.col("class") == F.col("in_class")) & (F.col("first") <= number) & (number < F.col("end"))
    numbered = bucketed_rank(groups, ["class"], [("part", False)], [F.col(c) for c in TEXT], "number")
    groups = materialize(numbered.join(F.broadcast(plan), here).select(*TEXT, "copies", F.col("shard").cast("int")))

    # At most 1,000 texts can each make up over a thousandth of the rows; their rows are not shuffled.
    common = F.broadcast(groups.where(F.col("copies") * 1000 > rows.count()).drop("copies"))
    rare = rows.join(common, TEXT, "left_anti").join(groups.drop("copies"), TEXT)
    placed = materialize(rows.join(common, TEXT).unionByName(rare).withColumn("part", F.spark_partition_id()))
    slots = bucketed_rank(placed, ["shard"], [("part", False)], [F.col("doc_id"), F.col("text_hash")], "slot")
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The whole `documents` table in 24 shards with near-equal numbers of bytes."""
    return assign_shards(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
