"""Per-account sequence features that stay balanced under heavy account skew.

Every history feature orders an account's rows by (time, id): the gap to the
previous row, the mean of earlier amounts, the mean of the last three rows,
the row's position, and counts or sums over a trailing time range.  The rows of
an ordinary account meet in one partition and are sorted once.  The number of
partitions grows with the rows, so a task holds about as many at every size.

A busy account (a pooled aggregator can hold a large share of all rows) would
fill a task alone.  Its rows are partitioned by (account, time bucket) instead:

* inside a bucket, ordinary windows give positions, lags and running sums;
* a per-(account, bucket) summary, one row per non-empty bucket, carries what
  earlier buckets contribute (row and amount offsets, the last rows before the
  bucket, whole-bucket counts for range windows) and joins back on
  (account, bucket), which the rows are already partitioned by;
* range windows over (t - P, t] or [t - P, t) with P = k buckets add each row a
  second time, as a context row shifted forward by P into bucket b + k, so the
  partial bucket at the far end of the range is counted inside one partition.

The summary has at most one row per (account, bucket), so its per-account
window is bounded by the history span over the bucket width, never by the
account's row count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.config import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND
from txnrisk.functions import epoch_micros

DEFAULT_BUCKET_US = MICROS_PER_HOUR
# An account with more rows is busy: its rows are dealt out by time.
BUSY_ROWS = 10_000
ROWS_PER_TASK = 400_000


@dataclass(frozen=True)
class RangeWindow:
    """A trailing time-range aggregate per row.

    kind 'upto': rows with time in (t - period, t], ties at t included and the
    row itself included in `rows`.
    kind 'before': rows with time in [t - period, t), rows at instant t excluded.
    For each, the output has `<name>_rows` (rows in range), `<name>_amount_rows`
    (rows with a non-null amount) and `<name>_amount_sum`.
    """

    name: str
    period_us: int
    kind: str = "upto"


FREQUENCY_24H = RangeWindow("last24h", MICROS_PER_DAY, "upto")
TRAILING_7D = RangeWindow("trail7d", 7 * MICROS_PER_DAY, "before")


def sequence_features(
    rows: DataFrame,
    keys: tuple[str, ...] = ("user_id",),
    *,
    time_col: str = "timestamp",
    id_col: str = "transaction_id",
    amount_col: str = "transaction_amount",
    ranges: tuple[RangeWindow, ...] = (),
    bucket_us: int = DEFAULT_BUCKET_US,
    dedupe: bool = True,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Add per-sequence history columns to every row with a non-null time.

    Rows are deduplicated on `id_col` (copies share keys and time, so they
    meet in the same partition) unless `dedupe` is False.  Accounts with more than
    `busy_rows` rows are split by time; a job counts the rows of each account
    first.  Output columns:

    * `_us`: event time in microseconds
    * `seq`: 1-based position in the sequence ordered by (time, id)
    * `seq_rows`: rows in the sequence
    * `gap_us`: microseconds since the previous row, null on the first
    * `prev_amount_1`, `prev_amount_2`: amounts of the two previous rows
    * `prior_amount_sum`, `prior_amount_rows`: sum and count of the non-null
      amounts of all earlier rows
    * `seq_amount_sum`, `seq_amount_rows`: the same over the whole sequence
    * for each range window, its three columns (see `RangeWindow`)
    """
    for r in ranges:
        if r.period_us % bucket_us:
            raise ValueError(f"range {r.name}: period must be a multiple of the bucket width")
    keys = tuple(keys)
    base = rows.filter(F.col(time_col).isNotNull()).withColumn("_us", epoch_micros(time_col))
    partitions, busy = _account_sizes(base, keys, busy_rows)
    if busy is None:
        return _whole_accounts(base, keys, id_col, amount_col, ranges, partitions, dedupe)
    whole = base.join(busy, list(keys), "left_anti")
    split = base.join(busy, list(keys), "left_semi")
    return _whole_accounts(whole, keys, id_col, amount_col, ranges, partitions, dedupe).unionByName(
        _split_accounts(split, keys, id_col, amount_col, ranges, partitions, dedupe, bucket_us)
    )


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions of a shuffle of so many rows, of which a task then holds no more in larger tables."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def _account_sizes(base: DataFrame, keys: tuple[str, ...], busy_rows: int) -> tuple[int, DataFrame | None]:
    """Partitions for all rows, and the keys of busy accounts: at most one for each `busy_rows` rows."""
    spark = base.sparkSession
    sizes = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    found = sizes.agg(
        F.sum("_n").alias("rows"), F.collect_list(F.when(F.col("_n") > busy_rows, F.struct(*keys))).alias("busy")
    ).first()
    partitions = partitions_for(spark, found["rows"] or 0)
    if not found["busy"]:
        return partitions, None
    return partitions, F.broadcast(spark.createDataFrame(found["busy"], base.select(*keys).schema))


def _whole_accounts(
    base: DataFrame, keys: tuple[str, ...], id_col: str, amount_col: str, ranges: tuple[RangeWindow, ...],
    partitions: int, dedupe: bool,
) -> DataFrame:
    """The columns of `sequence_features` for accounts whose rows fit into one partition."""
    per_key = Window.partitionBy(*keys)
    ordered = per_key.orderBy("_us", id_col)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    u = base.repartition(partitions, *keys)
    if dedupe:
        # Copies have the same time and id, so they follow each other.
        u = u.withColumn("_copy", F.lag(F.struct("_us", id_col)).over(ordered).eqNullSafe(F.struct("_us", id_col)))
        u = u.filter(~F.col("_copy")).drop("_copy")
    amount = F.col(amount_col)
    out = u.withColumns({
        "seq": F.row_number().over(ordered).cast("long"),
        "seq_rows": F.count(F.lit(1)).over(everything),
        "gap_us": F.col("_us") - F.lag("_us", 1).over(ordered),
        "prev_amount_1": F.lag(amount_col, 1).over(ordered),
        "prev_amount_2": F.lag(amount_col, 2).over(ordered),
        "prior_amount_rows": F.count(amount).over(earlier),
        "prior_amount_sum": F.sum(amount).over(earlier),
        "seq_amount_rows": F.count(amount).over(everything),
        "seq_amount_sum": F.sum(amount).over(everything),
    })
    for r in ranges:
        first, last = (1 - r.period_us, 0) if r.kind == "upto" else (-r.period_us, -1)
        inside = per_key.orderBy("_us").rangeBetween(first, last)
        out = out.withColumns({
            f"{r.name}_rows": F.count(F.lit(1)).over(inside),
            f"{r.name}_amount_rows": F.count(amount).over(inside),
            f"{r.name}_amount_sum": F.coalesce(F.sum(amount).over(inside), F.lit(0.0)),
        })
    return out


def _split_accounts(
    base: DataFrame, keys: tuple[str, ...], id_col: str, amount_col: str, ranges: tuple[RangeWindow, ...],
    partitions: int, dedupe: bool, bucket_us: int,
) -> DataFrame:
    """The same columns for busy accounts, whose rows are dealt out by time bucket."""
    base = base.withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_us)).cast("long"))
    own = base.withColumn("_ctx", F.lit(0)).withColumn("_eff", F.col("_us")).withColumn("_rk", F.lit(None).cast("string"))
    parts = [own]
    for r in ranges:
        k = r.period_us // bucket_us
        ctx = base.select(
            *keys,
            id_col,
            amount_col,
            (F.col("_b") + F.lit(k)).alias("_b"),
            (F.col("_us") + F.lit(r.period_us)).alias("_eff"),
            F.lit(1).alias("_ctx"),
            F.lit(r.name).alias("_rk"),
        )
        parts.append(ctx)
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p, allowMissingColumns=True)
    u = u.repartition(partitions, *keys, "_b")
    if dedupe:
        u = u.dropDuplicates([*keys, "_b", "_ctx", "_rk", id_col])

    amt = F.col(amount_col)
    in_bucket = Window.partitionBy(*keys, "_b", "_ctx").orderBy("_us", id_col)
    run_excl = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    is_own = F.col("_ctx") == 0
    own_cols = {
        "_rn": F.when(is_own, F.row_number().over(in_bucket)),
        "_lag_us": F.when(is_own, F.lag("_us", 1).over(in_bucket)),
        "_lag_a1": F.when(is_own, F.lag(amount_col, 1).over(in_bucket)),
        "_lag_a2": F.when(is_own, F.lag(amount_col, 2).over(in_bucket)),
        "_run_s": F.when(is_own, F.sum(amt).over(run_excl)),
        "_run_c": F.when(is_own, F.count(amt).over(run_excl)),
        "_rn_desc": F.when(is_own, F.row_number().over(
            Window.partitionBy(*keys, "_b", "_ctx").orderBy(F.desc("_us"), F.desc(id_col)))),
    }
    range_cols: dict[str, Column] = {}
    for r in ranges:
        mine = F.col("_rk") == F.lit(r.name)
        w_all = Window.partitionBy(*keys, "_b")
        if r.kind == "upto":
            w_run = w_all.orderBy("_eff").rangeBetween(Window.unboundedPreceding, 0)
        else:
            w_run = w_all.orderBy("_eff").rangeBetween(Window.unboundedPreceding, -1)
        c_own = F.when(is_own, 1).otherwise(0)
        c_own_a = F.when(is_own & amt.isNotNull(), 1).otherwise(0)
        s_own = F.when(is_own, amt)
        c_ctx = F.when(mine, 1).otherwise(0)
        c_ctx_a = F.when(mine & amt.isNotNull(), 1).otherwise(0)
        s_ctx = F.when(mine, amt)
        n = r.name
        # Own-bucket rows at or before t ('upto') or strictly before t ('before').
        z, zf = F.lit(0), F.lit(0.0)
        range_cols[f"_{n}_own"] = F.coalesce(F.sum(c_own).over(w_run), z)
        range_cols[f"_{n}_own_a"] = F.coalesce(F.sum(c_own_a).over(w_run), z)
        range_cols[f"_{n}_own_s"] = F.coalesce(F.sum(s_own).over(w_run), zf)
        # Context rows of bucket b - k that still fall inside the range: those
        # whose shifted time lies after t ('upto') or at or after t ('before').
        range_cols[f"_{n}_ctx"] = F.sum(c_ctx).over(w_all) - F.coalesce(F.sum(c_ctx).over(w_run), z)
        range_cols[f"_{n}_ctx_a"] = F.sum(c_ctx_a).over(w_all) - F.coalesce(F.sum(c_ctx_a).over(w_run), z)
        range_cols[f"_{n}_ctx_s"] = F.coalesce(F.sum(s_ctx).over(w_all), zf) - F.coalesce(F.sum(s_ctx).over(w_run), zf)
    u = u.withColumns({**own_cols, **range_cols})
    own_rows = u.filter(is_own)

    # One summary row per non-empty (keys, bucket).  It aggregates the same
    # shuffled frame as the rows (own rows picked by condition rather than by a
    # filter), so both branches share one exchange and the input is read once.
    own_amt = F.when(is_own, amt)
    summary = u.groupBy(*keys, "_b").agg(
        F.count_if(is_own).alias("_n"),
        F.count(own_amt).alias("_na"),
        F.sum(own_amt).alias("_sa"),
        F.max(F.when(F.col("_rn_desc") == 1, F.col("_us"))).alias("_last_us"),
        F.max(F.when(F.col("_rn_desc") == 1, F.struct(amt.alias("v")))).alias("_last_a"),
        F.max(F.when(F.col("_rn_desc") == 2, F.struct(amt.alias("v")))).alias("_last2_a"),
    ).filter(F.col("_n") > 0)
    per_key = Window.partitionBy(*keys)
    before = per_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ordered = per_key.orderBy("_b")
    s_cols = {
        "_off_n": F.coalesce(F.sum("_n").over(before), F.lit(0)),
        "_off_na": F.coalesce(F.sum("_na").over(before), F.lit(0)),
        "_off_sa": F.sum("_sa").over(before),
        "_tot_n": F.sum("_n").over(per_key),
        "_tot_na": F.sum("_na").over(per_key),
        "_tot_sa": F.sum("_sa").over(per_key),
        "_prev_last_us": F.lag("_last_us", 1).over(ordered),
        "_prev_n": F.lag("_n", 1).over(ordered),
        "_prev_last_a": F.lag("_last_a", 1).over(ordered).getField("v"),
        "_prev_last2_a": F.lag("_last2_a", 1).over(ordered).getField("v"),
        "_prev2_last_a": F.lag("_last_a", 2).over(ordered).getField("v"),
    }
    for r in ranges:
        k = r.period_us // bucket_us
        if k > 1:
            mid = per_key.orderBy("_b").rangeBetween(-(k - 1), -1)
            s_cols[f"_{r.name}_mid"] = F.coalesce(F.sum("_n").over(mid), F.lit(0))
            s_cols[f"_{r.name}_mid_a"] = F.coalesce(F.sum("_na").over(mid), F.lit(0))
            s_cols[f"_{r.name}_mid_s"] = F.coalesce(F.sum("_sa").over(mid), F.lit(0.0))
    summary = summary.withColumns(s_cols).drop("_n", "_na", "_sa", "_last_us", "_last_a", "_last2_a")

    out = own_rows.join(summary, [*keys, "_b"], "left")
    rn = F.col("_rn")
    result = {
        "seq": (F.col("_off_n") + rn).cast("long"),
        "seq_rows": F.col("_tot_n").cast("long"),
        "gap_us": F.when(rn > 1, F.col("_us") - F.col("_lag_us")).otherwise(F.col("_us") - F.col("_prev_last_us")),
        "prev_amount_1": F.when(rn > 1, F.col("_lag_a1")).otherwise(F.col("_prev_last_a")),
        "prev_amount_2": F.when(rn > 2, F.col("_lag_a2"))
        .when(rn == 2, F.col("_prev_last_a"))
        .when(F.col("_prev_n") >= 2, F.col("_prev_last2_a"))
        .otherwise(F.col("_prev2_last_a")),
        "prior_amount_rows": (F.col("_off_na") + F.coalesce(F.col("_run_c"), F.lit(0))).cast("long"),
        "prior_amount_sum": F.when(
            F.col("_off_sa").isNotNull() | F.col("_run_s").isNotNull(),
            F.coalesce(F.col("_off_sa"), F.lit(0.0)) + F.coalesce(F.col("_run_s"), F.lit(0.0)),
        ),
        "seq_amount_rows": F.col("_tot_na").cast("long"),
        "seq_amount_sum": F.col("_tot_sa"),
    }
    for r in ranges:
        n = r.name
        k = r.period_us // bucket_us
        mid = (lambda s: F.col(f"_{n}_{s}")) if k > 1 else (lambda s: F.lit(0))
        result[f"{n}_rows"] = (F.col(f"_{n}_own") + F.col(f"_{n}_ctx") + mid("mid")).cast("long")
        result[f"{n}_amount_rows"] = (F.col(f"_{n}_own_a") + F.col(f"_{n}_ctx_a") + mid("mid_a")).cast("long")
        result[f"{n}_amount_sum"] = (
            F.coalesce(F.col(f"_{n}_own_s"), F.lit(0.0))
            + F.col(f"_{n}_ctx_s")
            + (F.col(f"_{n}_mid_s") if k > 1 else F.lit(0.0))
        )
    out = out.withColumns(result)
    drop = [c for c in out.columns if c.startswith("_") and c != "_us"]
    return out.drop(*drop)


def mean_of(*values: Column) -> Column:
    """Mean of the non-null values among `values`; null when all are null."""
    total = None
    count = None
    for v in values:
        s = F.coalesce(v, F.lit(0.0))
        c = F.when(v.isNotNull(), 1).otherwise(0)
        total = s if total is None else total + s
        count = c if count is None else count + c
    return F.try_divide(total, count.cast("double"))


def gap_seconds(gap_col: str = "gap_us") -> Column:
    """Microsecond gap as fractional seconds."""
    return F.col(gap_col).cast("double") / F.lit(float(MICROS_PER_SECOND))
