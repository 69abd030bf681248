"""Running aggregates over rows that share their time: spread over buckets, with results unchanged."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import scan


@pytest.mark.parametrize("times", [[5], [5, 5, 5, 9], [None, 5, 5, 7, 7, 7], list(range(40)) + [3] * 40])
def test_tied_rows_are_spread_and_counted_in_order(spark, times):
    rng = random.Random(1)
    rows = [("hot" if i % 3 else f"k{i % 5}", rng.choice(times), i if i % 50 else None, rng.randrange(100)) for i in range(4000)]
    df = spark.createDataFrame(rows, "key string, t long, seq long, v long")
    found = scan.running(df, ["key"], ["t", "seq", "v"], [scan.Running("n", "count", F.lit(1)), scan.Running("top", "max", F.col("v"))])
    got = sorted((r["key"], r["n"], r["top"]) for r in found.collect())
    expected, seen = [], {}
    low = float("-inf")
    for key, t, seq, v in sorted(rows, key=lambda r: (low if r[1] is None else r[1], low if r[2] is None else r[2], r[3])):
        n, top = seen.get(key, (0, 0))
        seen[key] = n + 1, max(top, v)
        expected.append((key, *seen[key]))
    assert got == sorted(expected)


def test_one_arrival_time_fills_many_buckets(spark):
    df = spark.range(100_000).select(F.lit(7).alias("t"), F.col("id").alias("seq"))
    sizes = [r["count"] for r in scan.add_order_buckets(df, "t", 32, then="seq").groupBy(scan.BKT).count().collect()]
    assert len(sizes) >= 30 and max(sizes) < 8000
