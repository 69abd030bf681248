"""Time windows over epoch event times: tumbling, sliding, cumulating, session.

All window bounds are epoch-aligned and half-open ``[start, end)``. Empty
windows emit nothing.

Sliding windows are counted in *panes* first: rows are aggregated per pane of
``gcd(size, slide)`` and key, and only the per-pane partial results are fanned
out to the ``size / slide`` windows that contain the pane. The fan-out then
grows with the number of distinct (pane, key) pairs, not with the number of
rows, and the row-level aggregation is a map-side-combined hash aggregate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import col_, floor_to, ms_to_ts, parse_duration_ms

WS, WE = "window_start", "window_end"


@dataclass(frozen=True)
class Agg:
    """A decomposable aggregate: ``kind`` is count, sum, min or max; ``expr`` its input."""

    name: str
    kind: str
    expr: object = None

    def partial(self) -> Column:
        e = col_(self.expr) if self.expr is not None else None
        if self.kind == "count":
            return (F.count(e) if e is not None else F.count(F.lit(1))).alias(self.name)
        return getattr(F, self.kind)(e).alias(self.name)

    def merge(self) -> Column:
        if self.kind in ("count", "sum"):
            return F.sum(self.name).alias(self.name)
        return getattr(F, self.kind)(self.name).alias(self.name)


def count_rows(name: str = "cnt") -> Agg:
    return Agg(name, "count")


def _with_bounds(df: DataFrame, start_ms: str, size_ms: int, unit: str = "ms") -> DataFrame:
    """Turn an epoch start column into ``window_start``/``window_end`` timestamps.

    ``unit`` is the unit of the epoch values: ``ms`` or ``us`` (sizes are then
    given in the same unit).
    """
    to_ts = ms_to_ts if unit == "ms" else F.timestamp_micros
    return (df.withColumn(WS, to_ts(F.col(start_ms)))
              .withColumn(WE, to_ts(F.col(start_ms) + F.lit(size_ms)))
              .drop(start_ms))


def tumble_start(ts_ms, size, offset=0) -> Column:
    """Start (epoch ms) of the tumbling window holding ``ts_ms``."""
    return floor_to(col_(ts_ms), parse_duration_ms(size), parse_duration_ms(offset))


def tumble_agg(df: DataFrame, ts_ms, size, keys: list[str], aggs: list[Agg],
               offset=0, unit: str = "ms") -> DataFrame:
    """Aggregate per key and tumbling window; adds ``window_start``/``window_end``.

    ``ts_ms`` holds epoch milliseconds, or microseconds when ``unit='us'``.
    """
    mul = 1000 if unit == "us" else 1
    size_ms = parse_duration_ms(size) * mul
    out = (df.withColumn("_ws", floor_to(col_(ts_ms), size_ms, parse_duration_ms(offset) * mul))
             .groupBy(*keys, "_ws").agg(*[a.partial() for a in aggs]))
    return _with_bounds(out, "_ws", size_ms, unit)


def hop_agg(df: DataFrame, ts_ms, size, slide, keys: list[str], aggs: list[Agg],
            offset=0, unit: str = "ms", tasks: int | None = None) -> DataFrame:
    """Aggregate per key and sliding window of ``size`` every ``slide``.

    Windows start at ``offset + k * slide``; the offset is reduced modulo the
    slide. Rows are first aggregated per pane of ``gcd(size, slide)``. The windows
    are shared out over ``tasks`` tasks, or as many as Spark chooses.
    """
    mul = 1000 if unit == "us" else 1
    size_ms, slide_ms = parse_duration_ms(size) * mul, parse_duration_ms(slide) * mul
    off = (parse_duration_ms(offset) * mul) % slide_ms
    pane = math.gcd(size_ms, slide_ms)
    panes = (df.withColumn("_ps", floor_to(col_(ts_ms), pane, off))
               .groupBy(*keys, "_ps").agg(*[a.partial() for a in aggs]))
    expanded = _expand_panes(panes, pane, size_ms, slide_ms, off)
    if tasks:
        # a window gets one row per pane and key, so there is nothing to combine before the shuffle
        expanded = expanded.repartition(tasks, *keys, "_ws")
    return _with_bounds(expanded.groupBy(*keys, "_ws").agg(*[a.merge() for a in aggs]), "_ws", size_ms, unit)


def _expand_panes(panes: DataFrame, pane: int, size_ms: int, slide_ms: int, off: int) -> DataFrame:
    """One row per (pane row, window containing the pane) as column ``_ws``."""
    last = floor_to(F.col("_ps"), slide_ms, off)
    low = F.col("_ps") + F.lit(pane - size_ms)
    # smallest window start on the slide grid that is > low - 1, i.e. >= low
    first = floor_to(low + F.lit(slide_ms - 1), slide_ms, off)
    return (panes.withColumn("_ws", F.explode(F.sequence(first, last, F.lit(slide_ms))))
                 .drop("_ps"))


def hop_windows_of(ts_ms, size, slide, offset=0) -> Column:
    """Array of start times (epoch ms) of every sliding window holding ``ts_ms``."""
    size_ms, slide_ms = parse_duration_ms(size), parse_duration_ms(slide)
    off = parse_duration_ms(offset) % slide_ms
    t = col_(ts_ms)
    last = floor_to(t, slide_ms, off)
    first = floor_to(t - F.lit(size_ms - 1) + F.lit(slide_ms - 1), slide_ms, off)
    return F.sequence(first, last, F.lit(slide_ms))


def hop_distinct_count(df: DataFrame, ts_ms, size, slide, value: str, keys: list[str] | None = None,
                       name: str = "uv", offset=0) -> DataFrame:
    """Exact distinct non-null ``value`` count per sliding window (and keys).

    Values are deduplicated per pane first, then per window, so the fan-out
    runs over distinct (pane, value) pairs only.
    """
    keys = keys or []
    size_ms, slide_ms = parse_duration_ms(size), parse_duration_ms(slide)
    off = parse_duration_ms(offset) % slide_ms
    pane = math.gcd(size_ms, slide_ms)
    panes = (df.where(F.col(value).isNotNull())
               .withColumn("_ps", floor_to(col_(ts_ms), pane, off))
               .select(*keys, "_ps", value).distinct())
    per_window = (_expand_panes(panes, pane, size_ms, slide_ms, off)
                  .select(*keys, "_ws", value).distinct()
                  .groupBy(*keys, "_ws").agg(F.count(F.lit(1)).alias(name)))
    return _with_bounds(per_window, "_ws", size_ms)


def cumulate_agg(df: DataFrame, ts_ms, period, step, keys: list[str], aggs: list[Agg]) -> DataFrame:
    """Aggregate from each period start to each step end: windows ``[period_start, e)``.

    A row at ``t`` lies in every window of its period whose end ``e`` is after
    ``t``. Rows are aggregated per step pane first, then fanned out.
    """
    period_ms, step_ms = parse_duration_ms(period), parse_duration_ms(step)
    panes = (df.withColumn("_ps", floor_to(col_(ts_ms), step_ms))
               .groupBy(*keys, "_ps").agg(*[a.partial() for a in aggs]))
    ws = floor_to(F.col("_ps"), period_ms)
    expanded = (panes.withColumn("_ws", ws)
                     .withColumn("_we", F.explode(F.sequence(F.col("_ps") + F.lit(step_ms),
                                                            ws + F.lit(period_ms), F.lit(step_ms))))
                     .groupBy(*keys, "_ws", "_we").agg(*[a.merge() for a in aggs]))
    return (expanded.withColumn(WS, ms_to_ts(F.col("_ws")))
                    .withColumn(WE, ms_to_ts(F.col("_we")))
                    .drop("_ws", "_we"))


def session_agg(df: DataFrame, time_col: str, gap, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Per-key sessions: rows at most ``gap`` apart (exactly ``gap`` included) share one.

    ``time_col`` is a timestamp; rows without one belong to no session. The
    session starts at its first row and ends at its last row plus the gap.

    A session is cut wherever a key's next distinct time is more than ``gap``
    after the one before it, and a time's session number is the count of cuts
    up to it. The distinct times are cut into order buckets (as in the prefix
    scan): each (key, bucket) finds its inner cuts with ``lag``, and a small
    per-bucket summary gives every bucket the last time and the cut count of
    the buckets before it. The rows are then aggregated per (key, session), so
    no step gathers a whole key in one task, however busy it is.
    """
    from pyspark.sql import Window

    from eventide.operators import scan

    gap_us = F.lit(parse_duration_ms(gap) * 1000)
    key = F.struct(*[F.col(k) for k in keys])
    timed = (df.withColumn("_tu", F.unix_micros(F.col(time_col))).where(F.col("_tu").isNotNull())
               .withColumn("_sk", key))
    times = scan.add_order_buckets(timed.select("_sk", "_tu").distinct(), "_tu")
    w = Window.partitionBy("_sk", scan.BKT).orderBy("_tu")
    times = times.withColumn("_lag", F.lag("_tu").over(w))
    times = times.withColumn("_cut", F.when(F.col("_tu") - F.col("_lag") > gap_us, 1).otherwise(0))
    times = times.withColumn("_cuts", F.sum("_cut").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = times.groupBy("_sk", scan.BKT).agg(F.min("_tu").alias("_mn"), F.max("_tu").alias("_mx"),
                                                 F.sum("_cut").alias("_nc"))
    before = Window.partitionBy("_sk").orderBy(scan.BKT).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_pmx", F.max("_mx").over(before))
    first_cut = F.when(F.col("_pmx").isNull() | (F.col("_mn") - F.col("_pmx") > gap_us), 1).otherwise(0)
    summary = summary.withColumn("_fc", first_cut)
    summary = summary.withColumn("_carry", F.coalesce(F.sum(F.col("_nc") + F.col("_fc")).over(before), F.lit(0)))
    carry = summary.select(F.col("_sk").alias("_ck"), F.col(scan.BKT).alias("_cb"), "_fc", "_carry")
    numbered = times.join(carry, (times["_sk"] == carry["_ck"]) & (times[scan.BKT] == carry["_cb"]))
    sid = numbered.select(F.col("_sk").alias("_ssk"), F.col("_tu").alias("_st"),
                          (F.col("_carry") + F.col("_fc") + F.col("_cuts")).alias("_sid"))
    joined = timed.join(sid, (timed["_sk"] == sid["_ssk"]) & (timed["_tu"] == sid["_st"]))
    out = joined.groupBy(*keys, "_sid").agg(F.min("_tu").alias("_lo"), F.max("_tu").alias("_hi"), *aggs)
    return (out.withColumn(WS, F.timestamp_micros(F.col("_lo")))
               .withColumn(WE, F.timestamp_micros(F.col("_hi") + gap_us))
               .drop("_sid", "_lo", "_hi"))


def tumble_distinct_count(df: DataFrame, ts_ms, size, value: str, keys: list[str] | None = None,
                          name: str = "uv") -> DataFrame:
    """Exact distinct non-null ``value`` count per tumbling window.

    Two chained aggregations: first distinct (window, value) — spread by value,
    so no single task sees a whole window — then a count per window. A window
    whose values are all null still gets a row with count 0.
    """
    keys = keys or []
    size_ms = parse_duration_ms(size)
    start = tumble_start(ts_ms, size_ms)
    pairs = (df.withColumn("_ws", start).groupBy(*keys, "_ws", value).agg(F.lit(1).alias("_one")))
    out = pairs.groupBy(*keys, "_ws").agg(F.count(F.col(value)).alias(name))
    return _with_bounds(out, "_ws", size_ms)
