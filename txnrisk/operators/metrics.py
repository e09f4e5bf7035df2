"""Binary classification metrics over (group, label, score) tables.

Each metric first reduces rows to one per (group, distinct score) with its
positive and negative counts, a partial aggregation that runs before any
shuffle.  Curves then need running totals over scores in descending order;
those come from `descending_totals`, which ranks within score buckets, so a
model version holding a third of all rows is still spread over many tasks.
All ratios are taken from integer counts and divided last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_THRESHOLD, RISK_BANDS
from txnrisk.functions import ratio_or_zero, risk_level, safe_ratio
from txnrisk.operators.ranking import descending_totals

GROUP = ("model_version",)


def usable_scores(model_scores: DataFrame) -> DataFrame:
    """Model score exports with exact repeats once and both score and label present."""
    d = model_scores.dropDuplicates(["transaction_id", "model_version"])
    return d.filter(F.col("score").isNotNull() & F.col("is_fraud").isNotNull())


def score_counts(scored: DataFrame, group: Sequence[str] = GROUP, label="is_fraud", score="score") -> DataFrame:
    """One row per (group, distinct score) with positive and negative counts."""
    return scored.groupBy(*group, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def curve(scored: DataFrame, group: Sequence[str] = GROUP, label="is_fraud", score="score") -> DataFrame:
    """Per (group, threshold): tp and fp when predicting score >= threshold, and class totals."""
    counts = score_counts(scored, group, label, score)
    cum = descending_totals(counts, list(group), "threshold", ["pos", "neg"])
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return cum.join(F.broadcast(totals), list(group), "left").select(
        *group,
        "threshold",
        "pos",
        "neg",
        F.col("cum_pos").cast("long").alias("tp"),
        F.col("cum_neg").cast("long").alias("fp"),
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
    )


def _f1(tp, fp, fn) -> F.Column:
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def confusion_counts(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, group=GROUP, label="is_fraud",
                     score="score") -> DataFrame:
    """tp, fp, tn, fn per group at a fixed threshold."""
    pred = F.col(score) >= F.lit(threshold)
    y = F.col(label)
    return scored.groupBy(*group).agg(
        F.count_if(pred & (y == 1)).cast("long").alias("tp"),
        F.count_if(pred & (y == 0)).cast("long").alias("fp"),
        F.count_if(~pred & (y == 0)).cast("long").alias("tn"),
        F.count_if(~pred & (y == 1)).cast("long").alias("fn"),
    )


def confusion_matrix(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, group=GROUP) -> DataFrame:
    """Four cells per group, (actual, predicted) in {0,1} x {0,1}, empty cells as 0."""
    c = confusion_counts(scored, threshold, group)
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("count"))
            for a, p, n in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return c.select(*group, F.explode(cells).alias("c")).select(
        *group, F.col("c.actual").alias("actual"), F.col("c.predicted").alias("predicted"), F.col("c.count").alias("count")
    )


def classification_report(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, group=GROUP) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    c = confusion_counts(scored, threshold, group)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    f1_1, f1_0 = ratio_or_zero(2 * p1 * r1, p1 + r1), ratio_or_zero(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    c = c.select(
        *group,
        p0.alias("p0"), r0.alias("r0"), f1_0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1"), s1.alias("s1"),
        ratio_or_zero(tp + tn, n).alias("acc"), n.alias("n"),
    )

    def row(label, p, r, f, s):
        return F.struct(
            F.lit(label).alias("label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.cast("long").alias("support"),
        )

    col = F.col

    def wavg(a, b):
        return ratio_or_zero(a * col("s0") + b * col("s1"), col("n"))

    rows = F.array(
        row("0", col("p0"), col("r0"), col("f0"), col("s0")),
        row("1", col("p1"), col("r1"), col("f1"), col("s1")),
        row("accuracy", F.lit(None), F.lit(None), col("acc"), col("n")),
        row("macro avg", (col("p0") + col("p1")) / 2, (col("r0") + col("r1")) / 2, (col("f0") + col("f1")) / 2, col("n")),
        row("weighted avg", wavg(col("p0"), col("p1")), wavg(col("r0"), col("r1")), wavg(col("f0"), col("f1")), col("n")),
    )
    return c.select(*group, F.explode(rows).alias("r")).select(*group, "r.*")


def roc_auc(scored: DataFrame, group=GROUP) -> DataFrame:
    """Exact ROC area per group: pairs ranked correctly, ties half; null for one class."""
    return roc_from_curve(curve(scored, group), group)


def roc_from_curve(cv: DataFrame, group=GROUP) -> DataFrame:
    # Negatives strictly below a score: all negatives minus those at or above it.
    below = F.col("negatives") - F.col("fp")
    credit = F.col("pos").cast("double") * (below.cast("double") + F.lit(0.5) * F.col("neg").cast("double"))
    g = cv.groupBy(*group).agg(
        F.sum(credit).alias("_credit"), F.first("positives").alias("positives"), F.first("negatives").alias("negatives")
    )
    return g.select(
        *group,
        F.col("positives").cast("long"),
        F.col("negatives").cast("long"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_credit") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("roc_auc"),
    )


def approx_roc_auc(scored: DataFrame, group=GROUP, bins: int = 100000) -> DataFrame:
    """ROC area over scores binned to `bins` equal steps of [min, max] per group.

    Only pairs sharing a bin are misjudged, and each by at most one half.
    """
    rng = scored.groupBy(*group).agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    width = F.greatest(F.col("_hi") - F.col("_lo"), F.lit(1e-300))
    b = F.least(F.floor((F.col("score") - F.col("_lo")) / width * bins), F.lit(bins - 1)).cast("double")
    binned = scored.join(F.broadcast(rng), list(group), "left").withColumn("score", b)
    return roc_auc(binned.drop("_lo", "_hi"), group)


def pr_curve(scored: DataFrame, group=GROUP) -> DataFrame:
    """Precision and recall at every distinct score, plus the (recall 0, precision 1) end point.

    Only groups with at least one positive have a curve.
    """
    cv = curve(scored, group).filter(F.col("positives") > 0)
    points = cv.select(
        *group,
        "threshold",
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("positives")).alias("recall"),
    )
    ends = cv.select(*group).distinct().select(
        *group,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(ends)


def pr_auc(scored: DataFrame, group=GROUP) -> DataFrame:
    """Trapezoid area under the precision-recall curve, end point included.

    The point before a threshold is the next higher threshold's, whose
    counts are the running totals less the threshold's own rows; for the
    highest threshold it is the end point with precision 1.
    """
    return pr_from_curve(curve(scored, group), scored.select(*group).distinct(), group)


def pr_from_curve(cv: DataFrame, versions: DataFrame, group=GROUP) -> DataFrame:
    cv = cv.filter(F.col("positives") > 0)
    tp_prev = F.col("tp") - F.col("pos")
    fp_prev = F.col("fp") - F.col("neg")
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    prec_prev = F.when(tp_prev + fp_prev == 0, F.lit(1.0)).otherwise(tp_prev / (tp_prev + fp_prev))
    area = (F.col("pos") / F.col("positives")) * (prec + prec_prev) / 2
    g = cv.groupBy(*group).agg(F.sum(area).alias("pr_auc"))
    return versions.join(g, list(group), "left")


def f1_by_threshold(scored: DataFrame, group=GROUP) -> DataFrame:
    """Fraud-class F1 at every distinct score used as the threshold."""
    return f1_from_curve(curve(scored, group), group)


def f1_from_curve(cv: DataFrame, group=GROUP) -> DataFrame:
    fn = F.col("positives") - F.col("tp")
    return cv.select(
        *group,
        "threshold",
        "tp",
        "fp",
        fn.cast("long").alias("fn"),
        _f1(F.col("tp"), F.col("fp"), fn).alias("f1"),
    )


def optimal_threshold(scored: DataFrame, group=GROUP) -> DataFrame:
    """Threshold with the highest F1 per group, the lowest on ties, and F1 at 0.5."""
    return optimal_from_curve(curve(scored, group), scored, group)


def optimal_from_curve(cv: DataFrame, scored: DataFrame, group=GROUP) -> DataFrame:
    f = f1_from_curve(cv, group)
    best = f.groupBy(*group).agg(
        F.max_by(F.struct("threshold", "f1"), F.struct(F.col("f1"), -F.col("threshold"))).alias("b")
    )
    c = confusion_counts(scored, DEFAULT_THRESHOLD, group)
    d = c.select(*group, _f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1_at_default"))
    return best.join(d, list(group), "left").select(
        *group, F.col("b.threshold").alias("threshold"), F.col("b.f1").alias("f1"), "f1_at_default"
    )


def threshold_grid_sweep(scored: DataFrame, group=GROUP, steps: int = 20) -> DataFrame:
    """Counts, precision, recall and F1 at thresholds k / steps for k = 1 .. steps - 1."""
    counts = score_counts(scored, group)
    s = F.col("threshold")
    m0 = F.floor(s * steps).cast("int")
    # Exact index of the highest grid threshold <= score, guarding float rounding.
    m1 = F.when((m0 + 1) / F.lit(float(steps)) <= s, m0 + 1).otherwise(m0)
    m = F.least(F.greatest(F.when(m1 / F.lit(float(steps)) > s, m1 - 1).otherwise(m1), F.lit(0)), F.lit(steps))
    per_k = counts.groupBy(*group, m.alias("_k")).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    grid = totals.select(*group, "P", "N", F.explode(F.sequence(F.lit(1), F.lit(steps - 1))).alias("k"))
    # tp(k) = positives whose grid index >= k: a join on a tiny per-group table.
    joined = grid.join(per_k, list(group), "left").filter(F.col("_k") >= F.col("k"))
    agg = joined.groupBy(*group, "k").agg(F.sum("_p").alias("tp"), F.sum("_n").alias("fp"))
    full = grid.join(agg, [*group, "k"], "left")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("long")
    fp = F.coalesce(F.col("fp"), F.lit(0)).cast("long")
    out = full.select(
        *group,
        (F.col("k") / F.lit(float(steps))).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (F.col("N") - fp).cast("long").alias("tn"),
        (F.col("P") - tp).cast("long").alias("fn"),
    )
    return out.withColumns(
        {
            "precision": ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")),
            "recall": ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn")),
            "f1": _f1(F.col("tp"), F.col("fp"), F.col("fn")),
        }
    )


def risk_level_counts(model_scores: DataFrame, bands=RISK_BANDS) -> DataFrame:
    """Rows, labelled rows, fraud count and rate per (model version, risk band)."""
    d = model_scores.dropDuplicates(["transaction_id", "model_version"]).filter(F.col("score").isNotNull())
    g = d.groupBy("model_version", risk_level("score", bands).alias("risk_level")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("is_fraud").alias("labelled"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
    )
    grid = d.select("model_version").distinct().select(
        "model_version", F.explode(F.array(F.lit("LOW"), F.lit("MEDIUM"), F.lit("HIGH"))).alias("risk_level")
    )
    full = grid.join(g, ["model_version", "risk_level"], "left")
    z = F.lit(0).cast("long")
    return full.select(
        "model_version",
        "risk_level",
        F.coalesce(F.col("rows"), z).cast("long").alias("rows"),
        F.coalesce(F.col("labelled"), z).cast("long").alias("labelled"),
        F.coalesce(F.col("fraud_count"), z).cast("long").alias("fraud_count"),
        F.try_divide(F.col("fraud_count").cast("double"), F.col("labelled").cast("double")).alias("fraud_rate"),
    )


def decide_and_band(model_scores: DataFrame, threshold: float = DEFAULT_THRESHOLD, bands=RISK_BANDS) -> DataFrame:
    """Fraud decision at `threshold` and LOW / MEDIUM / HIGH band per scored row."""
    d = model_scores.dropDuplicates(["transaction_id", "model_version"])
    return d.select(
        "transaction_id",
        "model_version",
        "score",
        (F.col("score") >= F.lit(threshold)).cast("int").alias("decision"),
        risk_level("score", bands).alias("risk_level"),
    )


def model_comparison(scored: DataFrame, group=GROUP) -> DataFrame:
    """Side-by-side ranking quality and best F1 per model version, with a rank."""
    # One curve feeds every metric, so the plan repeats the same subtree and
    # its shuffles are reused rather than recomputed.
    cv = curve(scored, group)
    n = scored.groupBy(*group).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    roc = roc_from_curve(cv, group).select(*group, "roc_auc")
    pr = pr_from_curve(cv, n.select(*group), group)
    opt = optimal_from_curve(cv, scored, group).select(
        *group, F.col("threshold").alias("best_threshold"), F.col("f1").alias("best_f1"), "f1_at_default"
    )
    out = n.join(roc, list(group), "left").join(pr, list(group), "left").join(opt, list(group), "left")
    # One row per model version: a handful of rows, ranked in one small window.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("pr_auc").desc_nulls_last(), *[F.col(g) for g in group])
    return out.select(
        *group, "rows", "roc_auc", "pr_auc", "best_threshold", "best_f1", "f1_at_default",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def evaluate_at_thresholds(scored: DataFrame, group=GROUP) -> DataFrame:
    """Counts and metrics at 0.5 ('default') and at the F1-optimal threshold ('tuned')."""
    cv = curve(scored, group)
    opt = optimal_from_curve(cv, scored, group).select(*group, F.col("threshold").alias("_t"))
    cut = scored.join(opt, list(group), "left")
    y = F.col("is_fraud")

    def counts(kind: str, t: F.Column):
        pred = F.col("score") >= t
        return cut.groupBy(*group).agg(
            F.lit(kind).alias("threshold_kind"),
            F.first(t).cast("double").alias("threshold"),
            F.count_if(pred & (y == 1)).cast("long").alias("tp"),
            F.count_if(pred & (y == 0)).cast("long").alias("fp"),
            F.count_if(~pred & (y == 0)).cast("long").alias("tn"),
            F.count_if(~pred & (y == 1)).cast("long").alias("fn"),
        )

    both = counts("default", F.lit(DEFAULT_THRESHOLD)).unionByName(counts("tuned", F.col("_t")))
    roc = roc_from_curve(cv, group).select(*group, "roc_auc")
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    return both.join(roc, list(group), "left").select(
        *group, "threshold_kind", "threshold", "tp", "fp", "tn", "fn",
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        _f1(tp, fp, fn).alias("f1"),
        ratio_or_zero(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        "roc_auc",
    )


def fraud_amount_by_threshold(scored: DataFrame, transactions: DataFrame, group=GROUP) -> DataFrame:
    """Fraud money caught and missed, and legitimate money blocked, at 0.5 and at the F1-optimal threshold.

    Each scored row takes the amount of its transaction, 0 where that is
    missing.  Both thresholds are evaluated in one pass over the rows.
    """
    amounts = transactions.select("transaction_id", "transaction_amount").dropDuplicates(["transaction_id"])
    tuned = optimal_threshold(scored, group).select(*group, F.col("threshold").alias("_tuned"))
    rows = scored.join(amounts, "transaction_id", "left").join(F.broadcast(tuned), list(group), "left")
    fraud, amount = F.col("is_fraud") == 1, F.coalesce("transaction_amount", F.lit(0.0))

    def total(where: F.Column) -> F.Column:
        return F.sum(F.when(where, amount).otherwise(0.0))

    def outcome(kind: str, threshold: F.Column) -> F.Column:
        alert = F.col("score") >= threshold
        return F.struct(
            F.lit(kind).alias("threshold_kind"),
            F.first(threshold).alias("threshold"),
            F.count_if(alert).alias("alerts"),
            total(fraud).alias("fraud_amount"),
            total(fraud & alert).alias("caught_amount"),
            total(fraud & ~alert).alias("missed_amount"),
            total((F.col("is_fraud") == 0) & alert).alias("blocked_amount"),
        )

    outcomes = rows.groupBy(*group).agg(
        F.array(outcome("default", F.lit(DEFAULT_THRESHOLD)), outcome("tuned", F.col("_tuned"))).alias("o")
    )
    return outcomes.select(*group, F.inline("o")).withColumn(
        "caught_share", safe_ratio(F.col("caught_amount"), F.col("fraud_amount"))
    )


# Reference SQL (DuckDB dialect) over tables registered under their own names.
_USABLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_scores),
u AS (SELECT * FROM d WHERE score IS NOT NULL AND is_fraud IS NOT NULL),
s AS (SELECT model_version, score AS threshold,
             count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud = 0) AS neg
      FROM u GROUP BY 1, 2),
c AS (SELECT s.*,
             sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY model_version) AS P, sum(neg) OVER (PARTITION BY model_version) AS N
      FROM s WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f AS (SELECT model_version, threshold, tp, fp, P - tp AS fn,
             CASE WHEN 2 * tp + fp + (P - tp) > 0 THEN 2 * tp / (2 * tp + fp + (P - tp)) ELSE 0.0 END AS f1
      FROM c),
cm AS (SELECT model_version,
              count(*) FILTER (WHERE score >= 0.5 AND is_fraud = 1) AS tp,
              count(*) FILTER (WHERE score >= 0.5 AND is_fraud = 0) AS fp,
              count(*) FILTER (WHERE score < 0.5 AND is_fraud = 0) AS tn,
              count(*) FILTER (WHERE score < 0.5 AND is_fraud = 1) AS fn
       FROM u GROUP BY 1),
roc AS (SELECT model_version, sum(pos) AS positives, sum(neg) AS negatives,
               CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(pos * ((N - fp) + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
        FROM c GROUP BY 1),
pra AS (SELECT model_version,
               sum((pos / P) * (tp / (tp + fp) +
                   CASE WHEN (tp - pos) + (fp - neg) = 0 THEN 1.0 ELSE (tp - pos) / ((tp - pos) + (fp - neg)) END) / 2)
               AS pr_auc
        FROM c WHERE P > 0 GROUP BY 1),
opt AS (SELECT model_version, arg_max(threshold, (f1, -threshold)) AS threshold, max(f1) AS f1 FROM f GROUP BY 1),
dflt AS (SELECT model_version,
                CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_at_default
         FROM cm)
"""

CONFUSION_MATRIX_SQL = _USABLE_SQL + """
SELECT model_version, actual, predicted, CAST(cnt AS BIGINT) AS count FROM (
  SELECT model_version, 0 AS actual, 0 AS predicted, tn AS cnt FROM cm
  UNION ALL SELECT model_version, 0, 1, fp FROM cm
  UNION ALL SELECT model_version, 1, 0, fn FROM cm
  UNION ALL SELECT model_version, 1, 1, tp FROM cm)
"""

CLASSIFICATION_REPORT_SQL = _USABLE_SQL + """
, m AS (SELECT model_version, tp, fp, tn, fn, tp + fp + tn + fn AS n,
               CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
               CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
               CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
               CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1
        FROM cm),
k AS (SELECT m.*, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
             CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1x FROM m)
SELECT model_version, label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM (
  SELECT model_version, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM k
  UNION ALL SELECT model_version, '1', p1, r1, f1x, tp + fn FROM k
  UNION ALL SELECT model_version, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM k
  UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1x) / 2, n FROM k
  UNION ALL SELECT model_version, 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / n,
                   (r0 * (tn + fp) + r1 * (tp + fn)) / n, (f0 * (tn + fp) + f1x * (tp + fn)) / n, n FROM k)
"""

ROC_AUC_SQL = _USABLE_SQL + """
SELECT model_version, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives, roc_auc FROM roc
"""

PR_CURVE_SQL = _USABLE_SQL + """
SELECT model_version, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       tp / (tp + fp) AS precision, tp / P AS recall FROM c WHERE P > 0
UNION ALL
SELECT DISTINCT model_version, CAST(NULL AS DOUBLE), CAST(0 AS BIGINT), CAST(0 AS BIGINT), 1.0, 0.0 FROM c WHERE P > 0
"""

PR_AUC_SQL = _USABLE_SQL + """
SELECT v.model_version, pra.pr_auc FROM (SELECT DISTINCT model_version FROM u) v
LEFT JOIN pra ON v.model_version = pra.model_version
"""

F1_BY_THRESHOLD_SQL = _USABLE_SQL + """
SELECT model_version, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, f1 FROM f
"""

OPTIMAL_THRESHOLD_SQL = _USABLE_SQL + """
SELECT opt.model_version, opt.threshold, opt.f1, dflt.f1_at_default
FROM opt LEFT JOIN dflt ON opt.model_version = dflt.model_version
"""

THRESHOLD_GRID_SWEEP_SQL = _USABLE_SQL + """
, g AS (SELECT DISTINCT model_version, k / 20 AS threshold FROM u, range(1, 20) r(k)),
x AS (SELECT g.model_version, g.threshold,
             count(u.score) FILTER (WHERE u.score >= g.threshold AND u.is_fraud = 1) AS tp,
             count(u.score) FILTER (WHERE u.score >= g.threshold AND u.is_fraud = 0) AS fp,
             count(u.score) FILTER (WHERE u.score < g.threshold AND u.is_fraud = 0) AS tn,
             count(u.score) FILTER (WHERE u.score < g.threshold AND u.is_fraud = 1) AS fn
      FROM g JOIN u ON g.model_version = u.model_version GROUP BY 1, 2)
SELECT model_version, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM x
"""

MODEL_COMPARISON_SQL = _USABLE_SQL + """
, n AS (SELECT model_version, count(*) AS rows FROM u GROUP BY 1),
j AS (SELECT n.model_version, n.rows, roc.roc_auc, pra.pr_auc, opt.threshold AS best_threshold, opt.f1 AS best_f1,
             dflt.f1_at_default
      FROM n LEFT JOIN roc USING (model_version) LEFT JOIN pra USING (model_version)
      LEFT JOIN opt USING (model_version) LEFT JOIN dflt USING (model_version))
SELECT model_version, CAST(rows AS BIGINT) AS rows, roc_auc, pr_auc, best_threshold, best_f1, f1_at_default,
       CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, pr_auc DESC NULLS LAST, model_version) AS INTEGER) AS rank
FROM j
"""

EVALUATE_MODEL_VERSIONS_SQL = _USABLE_SQL + """
, t AS (SELECT model_version, 'default' AS threshold_kind, 0.5 AS threshold FROM opt
        UNION ALL SELECT model_version, 'tuned', threshold FROM opt),
x AS (SELECT t.model_version, t.threshold_kind, t.threshold,
             count(*) FILTER (WHERE u.score >= t.threshold AND u.is_fraud = 1) AS tp,
             count(*) FILTER (WHERE u.score >= t.threshold AND u.is_fraud = 0) AS fp,
             count(*) FILTER (WHERE u.score < t.threshold AND u.is_fraud = 0) AS tn,
             count(*) FILTER (WHERE u.score < t.threshold AND u.is_fraud = 1) AS fn
      FROM t JOIN u ON t.model_version = u.model_version GROUP BY 1, 2, 3)
SELECT x.model_version, threshold_kind, CAST(threshold AS DOUBLE) AS threshold,
       CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
       (tp + tn) / (tp + fp + tn + fn) AS accuracy, roc.roc_auc
FROM x LEFT JOIN roc ON x.model_version = roc.model_version
"""

RISK_LEVEL_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL),
b AS (SELECT *, CASE WHEN score < 0.3 THEN 'LOW' WHEN score < 0.7 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level FROM d),
g AS (SELECT DISTINCT model_version, r.risk_level FROM d, (VALUES ('LOW'), ('MEDIUM'), ('HIGH')) r(risk_level))
SELECT g.model_version, g.risk_level, count(b.model_version) AS rows, count(b.is_fraud) AS labelled,
       count(b.is_fraud) FILTER (WHERE b.is_fraud = 1) AS fraud_count,
       CASE WHEN count(b.is_fraud) > 0 THEN (count(b.is_fraud) FILTER (WHERE b.is_fraud = 1)) / count(b.is_fraud) END
         AS fraud_rate
FROM g LEFT JOIN b ON g.model_version = b.model_version AND g.risk_level = b.risk_level
GROUP BY 1, 2
"""

DECIDE_AND_BAND_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_scores)
SELECT transaction_id, model_version, score, CAST(score >= 0.5 AS INTEGER) AS decision,
       CASE WHEN score IS NULL THEN NULL WHEN score < 0.3 THEN 'LOW' WHEN score < 0.7 THEN 'MEDIUM' ELSE 'HIGH' END
         AS risk_level
FROM d
"""

FRAUD_AMOUNT_BY_THRESHOLD_SQL = _USABLE_SQL + """
, t AS (SELECT model_version, 'default' AS threshold_kind, 0.5 AS threshold FROM opt
        UNION ALL SELECT model_version, 'tuned', threshold FROM opt),
a AS (SELECT u.*, coalesce(x.transaction_amount, 0) AS amount
      FROM u LEFT JOIN (SELECT DISTINCT transaction_id, transaction_amount FROM transactions) x USING (transaction_id)),
m AS (SELECT t.model_version, t.threshold_kind, CAST(t.threshold AS DOUBLE) AS threshold,
             count(*) FILTER (WHERE score >= t.threshold) AS alerts,
             coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0) AS fraud_amount,
             coalesce(sum(amount) FILTER (WHERE is_fraud = 1 AND score >= t.threshold), 0) AS caught_amount,
             coalesce(sum(amount) FILTER (WHERE is_fraud = 1 AND score < t.threshold), 0) AS missed_amount,
             coalesce(sum(amount) FILTER (WHERE is_fraud = 0 AND score >= t.threshold), 0) AS blocked_amount
      FROM t JOIN a ON t.model_version = a.model_version GROUP BY 1, 2, 3)
SELECT *, CASE WHEN fraud_amount <> 0 THEN caught_amount / fraud_amount END AS caught_share FROM m
"""
