"""Stream-style joins expressed as batch DataFrame joins: interval, window,
co-group, and time-bounded reconciliation with unmatched rows on both sides.

Every time-bounded join adds a time bucket to its equality keys, so a key with
many rows (a busy user, say) is split by time and each task compares only rows
that can actually pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import floor_to, ms_to_ts, parse_duration_ms
from eventide.operators.windows import WE, WS


def interval_join(left: DataFrame, right: DataFrame, lkey: str, rkey: str, lts: str, rts: str,
                  lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal keys and ``l.ts + lower <= r.ts <= l.ts + upper`` (both bounds inclusive).

    The left side is bucketed by ``floor(ts / width)`` with ``width = upper - lower``;
    each right row is sent to the at most two buckets whose left rows it can
    match. Each pair is found once, in the bucket of its left row.
    """
    width = max(1, upper_ms - lower_ms)
    lb = left.withColumn("_jb", F.floor(F.col(lts) / width))
    first = F.floor((F.col(rts) - F.lit(upper_ms)) / width)
    last = F.floor((F.col(rts) - F.lit(lower_ms)) / width)
    rb = right.withColumn("_jb", F.explode(F.sequence(first, last)))
    cond = ((lb[lkey] == rb[rkey]) & (lb["_jb"] == rb["_jb"])
            & (rb[rts] >= lb[lts] + F.lit(lower_ms)) & (rb[rts] <= lb[lts] + F.lit(upper_ms)))
    return lb.join(rb, cond, "inner").drop(lb["_jb"]).drop(rb["_jb"])


def window_join(left: DataFrame, right: DataFrame, lkey: str, rkey: str, lts: str, rts: str,
                size) -> DataFrame:
    """All pairs with equal keys whose times fall in the same tumbling window."""
    size_ms = parse_duration_ms(size)
    lw = left.withColumn("_ws", floor_to(F.col(lts), size_ms))
    rw = right.withColumn("_rws", floor_to(F.col(rts), size_ms))
    out = lw.join(rw, (lw[lkey] == rw[rkey]) & (lw["_ws"] == rw["_rws"]), "inner")
    return (out.withColumn(WS, ms_to_ts("_ws")).withColumn(WE, ms_to_ts(F.col("_ws") + size_ms))
               .drop("_ws", "_rws"))


def cogroup_window(left: DataFrame, right: DataFrame, key: str, ts: str, lval: str, rval: str,
                   size, lname: str, rname: str) -> DataFrame:
    """Per key and tumbling window, the sorted list of each side's values; either may be empty."""
    size_ms = parse_duration_ms(size)
    tagged = (left.select(key, ts, F.col(lval).alias("_l"), F.lit(None).cast(right.schema[rval].dataType).alias("_r"))
              .unionByName(right.select(key, ts, F.lit(None).cast(left.schema[lval].dataType).alias("_l"),
                                        F.col(rval).alias("_r"))))
    out = (tagged.withColumn("_ws", floor_to(F.col(ts), size_ms))
                 .groupBy(key, "_ws")
                 .agg(F.array_sort(F.collect_list("_l")).alias(lname),
                      F.array_sort(F.collect_list("_r")).alias(rname)))
    return out.withColumn(WS, ms_to_ts("_ws")).withColumn(WE, ms_to_ts(F.col("_ws") + size_ms)).drop("_ws")


def reconcile(left: DataFrame, right: DataFrame, key: str, lts: str, rts: str,
              left_wait_ms: int = 5000, right_wait_ms: int = 0) -> DataFrame:
    """Match left and right rows by key with ``-right_wait <= r.ts - l.ts <= left_wait``.

    Identical rows on a side count once. Returns every matched pair with
    status 'matched', plus each unmatched left row ('left_only') and each
    unmatched right row ('right_only'). Left columns come back prefixed
    ``_l_``; right columns keep their names.
    """
    l = left.distinct()
    r = right.distinct()
    lcols = [c for c in l.columns]
    rcols = [c for c in r.columns]
    lr = l.select(*[F.col(c).alias(f"_l_{c}") for c in lcols])
    pairs = interval_join(lr, r, f"_l_{key}", key, f"_l_{lts}", rts, -right_wait_ms, left_wait_ms)
    matched = pairs.withColumn("status", F.lit("matched"))
    seen_l = pairs.select(*[F.col(f"_l_{c}").alias(f"_s_{c}") for c in lcols]).distinct()
    seen_r = pairs.select(*rcols).distinct().select(*[F.col(c).alias(f"_r_{c}") for c in rcols])
    left_only = (lr.join(seen_l, _null_safe(lr, seen_l, [f"_l_{c}" for c in lcols], [f"_s_{c}" for c in lcols]),
                         "left_anti")
                   .withColumn("status", F.lit("left_only")))
    right_only = (r.join(seen_r, _null_safe(r, seen_r, rcols, [f"_r_{c}" for c in rcols]), "left_anti")
                   .withColumn("status", F.lit("right_only")))
    return (matched.unionByName(left_only, allowMissingColumns=True)
                   .unionByName(right_only, allowMissingColumns=True))


def _null_safe(a: DataFrame, b: DataFrame, acols: list[str], bcols: list[str] | None = None):
    bcols = bcols or acols
    cond = None
    for x, y in zip(acols, bcols):
        c = a[x].eqNullSafe(b[y])
        cond = c if cond is None else cond & c
    return cond
