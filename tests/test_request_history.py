"""Request features among stored history, batch and streaming, against DuckDB."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck_frame
from txnrisk.plans import jobs
from txnrisk.sources.tables import read_table
from txnrisk.streaming.user_features import run_user_feature_stream

_REQUESTS_SQL = """
WITH f AS (
  SELECT transaction_id, arg_min(user_id, received_at) AS user_id, arg_min("timestamp", received_at) AS ts_text,
         arg_min(transaction_amount, received_at) AS amount, min(received_at) AS received_at
  FROM scoring_requests GROUP BY transaction_id
),
r AS (
  SELECT transaction_id, user_id, amount, received_at,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
              THEN TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS t
  FROM f
)
"""

WITH_HISTORY_SQL = _REQUESTS_SQL + """
, h AS (SELECT DISTINCT transaction_id, user_id, transaction_amount AS amount, "timestamp" AS t
        FROM transactions WHERE "timestamp" IS NOT NULL),
u AS (SELECT transaction_id, user_id, amount, t, false AS req FROM h WHERE user_id IN (SELECT user_id FROM r)
      UNION ALL SELECT transaction_id, user_id, amount, t, true FROM r WHERE t IS NOT NULL),
w AS (
  SELECT transaction_id, req, amount,
         (epoch_us(t) - lag(epoch_us(t)) OVER s) / 1e6 AS gap,
         avg(amount) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
         count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(t) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) - 1
           AS cnt
  FROM u WINDOW s AS (PARTITION BY user_id ORDER BY t, transaction_id)
)
SELECT transaction_id, coalesce(gap, -1.0) AS gap, cnt, coalesce(pm, __FILL__) AS mean,
       coalesce(amount / (pm + 1e-6), 1.0) AS ratio
FROM w WHERE req
"""

STREAM_SQL = _REQUESTS_SQL + """
, q AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at, transaction_id) AS ord
        FROM r WHERE t IS NOT NULL),
h AS (SELECT DISTINCT transaction_id, user_id, transaction_amount AS amount, "timestamp" AS t
      FROM transactions WHERE "timestamp" IS NOT NULL AND "timestamp" < TIMESTAMP '__END__'),
k AS (
  SELECT q.transaction_id, q.t, q.amount,
         greatest((SELECT max(h.t) FROM h WHERE h.user_id = q.user_id),
                  (SELECT max(p.t) FROM q p WHERE p.user_id = q.user_id AND p.ord < q.ord)) AS latest,
         coalesce((SELECT count(*) FROM h WHERE h.user_id = q.user_id
                     AND h.t > q.t - INTERVAL 1 DAY AND h.t <= q.t), 0)
         + coalesce((SELECT count(*) FROM q p WHERE p.user_id = q.user_id AND p.ord < q.ord
                     AND p.t > q.t - INTERVAL 1 DAY AND p.t <= q.t), 0) AS cnt,
         coalesce((SELECT sum(h.amount) FROM h WHERE h.user_id = q.user_id), 0)
         + coalesce((SELECT sum(p.amount) FROM q p WHERE p.user_id = q.user_id AND p.ord < q.ord), 0) AS s,
         coalesce((SELECT count(h.amount) FROM h WHERE h.user_id = q.user_id), 0)
         + coalesce((SELECT count(p.amount) FROM q p WHERE p.user_id = q.user_id AND p.ord < q.ord), 0) AS n
  FROM q
)
SELECT transaction_id, coalesce(t < latest, false) AS late,
       CASE WHEN t < latest THEN -1.0 WHEN latest IS NULL THEN -1.0 ELSE (epoch_us(t) - epoch_us(latest)) / 1e6 END AS gap,
       CASE WHEN t < latest THEN 0 ELSE cnt END AS cnt,
       CASE WHEN t < latest OR n = 0 THEN __FILL__ ELSE s / n END AS mean,
       CASE WHEN t < latest OR n = 0 OR amount IS NULL THEN 1.0 ELSE amount / (s / n + 1e-6) END AS ratio
FROM k
"""


def _close(a, b):
    return a == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_stream_user_features_match(spark, sf0001, scratch):
    end = "2026-11-28 00:00:00"
    model = jobs.latest_model(spark, sf0001)
    reqs = read_table(spark, sf0001, "scoring_requests")
    landing = os.path.join(scratch, "landing-features")
    us = F.unix_micros(F.col("received_at").cast("timestamp"))
    lo, hi = reqs.agg(F.min(us), F.max(us)).first()
    tagged = reqs.withColumn("_c", F.floor((us - F.lit(lo)) * 5 / F.lit(hi - lo + 1)))
    for i in range(5):
        tagged.filter(F.col("_c") == i).drop("_c").coalesce(1).write.parquet(f"{landing}/c{i}")
    got = run_user_feature_stream(
        spark, f"{landing}/c*/*.parquet", read_table(spark, sf0001, "transactions"), model.fill_mean,
        os.path.join(scratch, "features-stream"), history_end=end,
    ).toPandas().set_index("transaction_id")
    want = duck_frame(STREAM_SQL.replace("__FILL__", repr(model.fill_mean)).replace("__END__", end), sf0001).set_index("transaction_id")
    assert sorted(got.index) == sorted(want.index)
    for tid, w in want.iterrows():
        g = got.loc[tid]
        assert bool(g["is_late"]) == bool(w["late"])
        assert _close(g["time_since_last_transaction_user"], w["gap"])
        assert g["transaction_frequency_last_24h_user"] == w["cnt"]
        assert _close(g["user_avg_amount_history"], w["mean"])
        assert _close(g["amount_deviation_from_avg"], w["ratio"])
