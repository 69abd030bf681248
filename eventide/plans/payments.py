"""Payment reconciliation: app payments matched with provider confirmations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import joins
from eventide.sources.tables import read_table


def reconcile_from(app: DataFrame, provider: DataFrame, left_wait_ms: int = 5000,
                   right_wait_ms: int = 0) -> DataFrame:
    """Matched pairs and unmatched payments of either side, one status per row."""
    out = joins.reconcile(app, provider, "order_id", "ts", "ts", left_wait_ms, right_wait_ms)
    return out.select(F.coalesce("_l_order_id", "order_id").alias("order_id"), "status",
                      F.col("_l_ts").alias("app_ts"),
                      F.when(F.col("status") != "left_only", F.col("ts")).alias("provider_ts"),
                      F.when(F.col("status") != "left_only", F.col("status_p")).alias("provider_status"))


def reconcile_payments(spark: SparkSession, base: str, left_wait_ms: int = 5000,
                       right_wait_ms: int = 0) -> DataFrame:
    """App payments and provider confirmations matched within ``-right_wait <= p.ts - a.ts <= left_wait``."""
    app = read_table(spark, base, "app_payments")
    provider = read_table(spark, base, "provider_payments").withColumnRenamed("status", "status_p")
    return reconcile_from(app, provider, left_wait_ms, right_wait_ms)


def unmatched_outputs(result: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two separate outputs of unmatched app payments and unmatched provider confirmations."""
    return result.where(F.col("status") == "left_only"), result.where(F.col("status") == "right_only")


RECONCILE_PAYMENTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM app_payments), p AS (SELECT DISTINCT * FROM provider_payments),
m AS (SELECT a.order_id, a.source AS a_src, a.ts AS app_ts, p.source AS p_src, p.status AS p_status, p.ts AS provider_ts
      FROM a JOIN p ON a.order_id = p.order_id AND p.ts - a.ts BETWEEN 0 AND 5000)
SELECT order_id, 'matched' AS status, app_ts, provider_ts, p_status AS provider_status FROM m
UNION ALL
SELECT order_id, 'left_only', ts, NULL, NULL FROM a
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.order_id = a.order_id AND m.a_src = a.source AND m.app_ts = a.ts)
UNION ALL
SELECT order_id, 'right_only', NULL, ts, status FROM p
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.order_id = p.order_id AND m.p_src = p.source AND m.p_status = p.status
                  AND m.provider_ts = p.ts)
"""
