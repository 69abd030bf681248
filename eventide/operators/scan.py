"""Running (prefix) aggregates in a given order, split so that no task holds a whole key.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key
to one task, and without a key it sends the whole table to one task. Here the
rows are first cut into *order buckets* (ranges of the leading order column,
bounded by approximate quantiles), then:

1. each (key, bucket) computes its running value with an ordinary window;
2. each (key, bucket) is summarised by one row holding its total;
3. the carry-in of a bucket is the running total of the earlier buckets of the
   same key, computed over the small summary table;
4. the carry-in is joined back and combined with the in-bucket value.

Any associative aggregate works: count, sum, min and max, including min and
max of structs, which give "first", "last", "arg-max" and "previous row".
A key holding a third of all rows is spread over every bucket.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import checkpoint_dir

BKT = "_bkt"
KEY = "_key"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is count, sum, min or max over ``expr``."""

    name: str
    kind: str
    expr: Column


def default_buckets(spark) -> int:
    return max(2, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))


def _order_value(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(c).cast("timestamp")).cast("double")
    return F.col(c).cast("double")


def _bucketed(df: DataFrame, value: str, bounds: list[float], out: str) -> DataFrame:
    """Add ``out``: the number of the range between ``bounds`` that ``value`` falls into; -1 for null."""
    # a table without order values has no quantiles; any one bound will do for it
    splits = [float("-inf")] + (sorted(set(bounds)) or [0.0]) + [float("inf")]
    found = Bucketizer(splits=splits, inputCol=value, outputCol="_bktd", handleInvalid="keep").transform(df)
    # a null order value sorts first, so it takes a bucket ahead of all others
    return found.withColumn(out, F.coalesce(F.col("_bktd").cast("int"), F.lit(-1))).drop("_bktd")


def _is_number_or_time(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.NumericType, T.TimestampType, T.TimestampNTZType))


def add_order_buckets(df: DataFrame, order_col: str, n_buckets: int | None = None,
                      bounds_from: DataFrame | None = None, then: str | None = None) -> DataFrame:
    """Add ``_bkt``: the range bucket of ``order_col`` (buckets ascend with it; nulls get -1).

    Where one value fills whole buckets (a load that gave all rows the same time), the next
    order column ``then`` divides its rows, if it is a number or a time.

    Bucket bounds are approximate quantiles, found in one pass with an error of a
    quarter bucket; only the ``n_buckets`` bounds reach the driver. ``bounds_from`` is a smaller table
    with the same ``order_col`` (say, the documents a token table came from)
    to take the bounds from instead of ``df``; any bounds give exact results.
    """
    n = n_buckets or default_buckets(df.sparkSession)
    keyed = df.withColumn("_okey", _order_value(df, order_col))
    source = keyed if bounds_from is None else bounds_from.select(_order_value(bounds_from, order_col).alias("_okey"))
    probs = [i / n for i in range(1, n)]
    qs = source.approxQuantile("_okey", probs, 1 / (4 * n)) if probs else []
    bucketed = _bucketed(keyed, "_okey", qs, BKT)
    tied = [value for value, times in Counter(qs).items() if times > 1]
    if tied and then is not None and bounds_from is None and _is_number_or_time(df, then):
        parts = max(Counter(qs).values()) + 1
        keyed = bucketed.withColumn("_next", _order_value(df, then))
        # at most n bounds for each of the few tied values
        found = keyed.where(F.col("_okey").isin(tied)).groupBy("_okey").agg(
            F.percentile_approx("_next", [i / parts for i in range(1, parts)], 4 * parts).alias("b")).collect()
        bounds = [b for row in found for b in row["b"] or []]
        size = len(set(bounds)) + 3
        # within its bucket a tied value comes first, followed by what is larger
        inside = F.when(F.col("_okey").isin(tied), F.col("_part") + 1).otherwise(size - 1)
        bucketed = _bucketed(keyed, "_next", bounds, "_part").withColumn(BKT, F.col(BKT) * size + inside).drop("_next", "_part")
    return bucketed.drop("_okey")


def _agg(kind: str, e: Column) -> Column:
    if kind == "count":
        return F.count(e)
    return getattr(F, kind)(e)


def _combine(kind: str, inside: Column, carry: Column) -> Column:
    if kind == "count":
        return F.coalesce(inside, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "sum":
        return F.when(inside.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(inside, F.lit(0)) + F.coalesce(carry, F.lit(0)))
    if kind == "min":
        return F.least(inside, carry)
    return F.greatest(inside, carry)


def running(df: DataFrame, keys: list[str], order_cols: list[str], aggs: list[Running],
            exclusive: bool = False, n_buckets: int | None = None,
            bucket_on: str | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Add one column per aggregate: its value over the key's rows up to this one.

    ``exclusive`` leaves the current row out (the value over earlier rows only;
    null or 0 for a key's first row). ``order_cols`` must order each key's rows
    uniquely, or rows tied in it must be interchangeable.
    """
    lead = bucket_on or order_cols[0]
    then = order_cols[1] if lead == order_cols[0] and len(order_cols) > 1 else None
    b = add_order_buckets(df, lead, n_buckets, bounds_from=bounds_from, then=then)
    # The keys travel as one struct: never null itself, with null fields equal,
    # so the carry-in join is a plain equi-join on the same (key, bucket)
    # columns the in-bucket window is partitioned by, and needs no new shuffle
    # of the large side when it is not broadcast. Keys that are never null serve
    # as they are, so the shuffle does not carry them twice.
    ids = keys
    if any(df.schema[k].nullable for k in keys):
        b, ids = b.withColumn(KEY, F.struct(*[F.col(k) for k in keys])), [KEY]
    part = [*ids, BKT]
    frame_end = -1 if exclusive else Window.currentRow
    w_in = (Window.partitionBy(*part).orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    inside = b
    for a in aggs:
        inside = inside.withColumn(f"_in_{a.name}", _agg(a.kind, a.expr).over(w_in))
    totals = b.groupBy(*part).agg(*[_agg(a.kind, a.expr).alias(f"_tot_{a.name}") for a in aggs])
    w_carry = (Window.partitionBy(*ids).orderBy(BKT) if keys else Window.orderBy(BKT)
               ).rowsBetween(Window.unboundedPreceding, -1)
    merge_kind = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}
    carry = totals.select(*[F.col(k).alias(f"_ck{i}") for i, k in enumerate(ids)], F.col(BKT).alias("_cb"),
                          *[_agg(merge_kind[a.kind], F.col(f"_tot_{a.name}")).over(w_carry)
                            .alias(f"_c_{a.name}") for a in aggs])
    if not keys:
        carry = F.broadcast(carry)
    cond = reduce(lambda x, y: x & y, [inside[k] == carry[f"_ck{i}"] for i, k in enumerate(ids)] + [inside[BKT] == carry["_cb"]])
    joined = inside.join(carry, cond, "inner")
    out = joined
    for a in aggs:
        out = out.withColumn(a.name, _combine(a.kind, F.col(f"_in_{a.name}"), F.col(f"_c_{a.name}")))
    drop = [f"_in_{a.name}" for a in aggs] + [f"_c_{a.name}" for a in aggs]
    return out.drop(*drop, *[f"_ck{i}" for i in range(len(ids))], "_cb", KEY, BKT)


def previous(df: DataFrame, keys: list[str], order_cols: list[str], values: list[str],
             prefix: str = "prev_", n_buckets: int | None = None) -> DataFrame:
    """Add ``prev_<v>`` for each value: the value of the key's previous row in order."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(v).alias(v) for v in values])
    out = running(df, keys, order_cols, [Running("_prevrow", "max", packed)], exclusive=True,
                  n_buckets=n_buckets)
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col("_prevrow")[v])
    return out.drop("_prevrow")


def trailing(df: DataFrame, keys: list[str], order_cols: list[str], preceding: int, values: list[str],
             aggs: list[Column], n_buckets: int | None = None) -> DataFrame:
    """Add ``aggs`` computed over each row and up to ``preceding`` rows before it per key (a ROWS frame).

    The rows of a key are numbered 1, 2, ... in order with the bucketed running
    count; row ``k`` is sent to the frames of rows ``k .. k + preceding`` and
    each frame is aggregated by (key, number), so a group holds at most
    ``preceding + 1`` rows however large its key. ``aggs`` are aggregate
    expressions over the ``values`` columns and ``_src``, the sent row's number.
    """
    numbered = running(df, keys, order_cols, [Running("_k", "count", F.lit(1))], n_buckets=n_buckets)
    # fixed once, so both uses below see the same numbering
    checkpoint_dir(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    sent = numbered.select(*[F.col(k).alias(f"_fk_{k}") for k in keys], *values, F.col("_k").alias("_src"),
                           F.explode(F.sequence(F.col("_k"), F.col("_k") + F.lit(preceding))).alias("_t"))
    framed = sent.groupBy(*[f"_fk_{k}" for k in keys], "_t").agg(*aggs)
    cond = reduce(lambda x, y: x & y,
                  [numbered[k].eqNullSafe(framed[f"_fk_{k}"]) for k in keys] + [numbered["_k"] == framed["_t"]])
    out = numbered.join(framed, cond, "inner")
    return out.drop(*[f"_fk_{k}" for k in keys], "_t", "_k")
