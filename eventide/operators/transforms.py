"""Row-level operators: rendering, filters, fan-out, routing, unions and SQL over views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import col_


def render_event(user="user", url="url", ts="ts") -> Column:
    """``Event{user='..', url='..', timestamp=yyyy-MM-dd HH:mm:ss.SSS}`` with null written as null."""
    when = F.date_format(F.timestamp_millis(col_(ts)), "yyyy-MM-dd HH:mm:ss.SSS")
    return F.concat(F.lit("Event{user='"), F.coalesce(col_(user), F.lit("null")),
                    F.lit("', url='"), F.coalesce(col_(url), F.lit("null")),
                    F.lit("', timestamp="), F.coalesce(when, F.lit("null")), F.lit("}"))


def project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select, reorder and rename: ``{new_name: column}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    return df.where(F.col(column) == F.lit(value))


def filter_contains(df: DataFrame, column: str, keyword: str) -> DataFrame:
    """Rows whose ``column`` contains ``keyword`` literally; null never matches."""
    return df.where(F.col(column).contains(F.lit(keyword)))


def sql_over_view(df: DataFrame, view: str, query: str, args: dict | None = None) -> DataFrame:
    """Register ``df`` as a temporary view and continue with the result of ``query`` over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query, args=args or {})


def flatmap_fields(df: DataFrame, name: str, key: str = "arrival_seq") -> DataFrame:
    """One row per field: (user, url) for ``name``; (user, url, ts as text) for everyone else."""
    is_named = F.col("user").eqNullSafe(F.lit(name))
    values = F.when(is_named, F.array(F.col("user"), F.col("url"))).otherwise(
        F.array(F.col("user"), F.col("url"), F.col("ts").cast("string")))
    return (df.select(key, F.posexplode(values).alias("pos", "value"))
              .withColumn("pos", F.col("pos").cast("int")))


def conditional_fanout(df: DataFrame, once_user: str, twice_user: str, key: str = "arrival_seq") -> DataFrame:
    """The user once (``once_user``) or twice (``twice_user``), then the rendered row."""
    u = F.col("user")
    reps = F.when(u.eqNullSafe(F.lit(once_user)), 1).when(u.eqNullSafe(F.lit(twice_user)), 2).otherwise(0)
    values = F.concat(F.array_repeat(u, reps), F.array(render_event()))
    return (df.select(key, F.posexplode(values).alias("pos", "value"))
              .withColumn("pos", F.col("pos").cast("int")))


def route_by_value(df: DataFrame, column: str, names: list[str], default: str = "main",
                   out: str = "route") -> DataFrame:
    """First-match routing: the first listed name equal to ``column``, else ``default``."""
    expr = F.lit(default)
    for name in reversed(names):
        expr = F.when(F.col(column) == F.lit(name), F.lit(name)).otherwise(expr)
    return df.withColumn(out, expr)


def write_routes(df: DataFrame, path: str, route: str = "route", fmt: str = "parquet") -> None:
    """Write each route to its own folder (``route=<name>``)."""
    df.write.mode("overwrite").partitionBy(route).format(fmt).save(path)


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Merge inputs of one shape, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def connect_comap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two differently shaped inputs, each already projected; missing columns are null."""
    return a.unionByName(b, allowMissingColumns=True)


def split_select(df: DataFrame, column: str, threshold: float, labels: list[str],
                 out: str = "label") -> DataFrame:
    """Label rows 'high' (> threshold) or 'low' (<= threshold) and keep the chosen labels.

    A null value gets no label and is never selected.
    """
    label = (F.when(F.col(column) > F.lit(threshold), F.lit("high"))
              .when(F.col(column) <= F.lit(threshold), F.lit("low")))
    return df.withColumn(out, label).where(F.col(out).isin(labels))


def threshold_alert(df: DataFrame, column: str, threshold: float, key: str,
                    message: str = "freezing alert for ") -> DataFrame:
    """Route rows below ``threshold`` to 'alert' with a message; all others to 'main'."""
    low = F.col(column) < F.lit(threshold)
    return (df.withColumn("route", F.when(low, F.lit("alert")).otherwise(F.lit("main")))
              .withColumn("alert", F.when(low, F.concat(F.lit(message), F.col(key)))))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round-robin), or gather them into one."""
    return df.repartition(n) if n > 1 else df.coalesce(1)
