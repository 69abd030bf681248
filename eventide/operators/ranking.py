"""Rankings: top-N per group, global top-N, and text leaderboards.

Ties are settled by the key ascending, so every ranking is deterministic.
``row_number() <= n`` over a partitioned window is planned as a
``WindowGroupLimit``: each map task keeps only its local top n per group
before the shuffle, so the exchange carries at most n rows per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import checkpoint_dir


def top_n(df: DataFrame, group_cols: list[str], order_cols: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order_cols`` (unique ranks)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols) if group_cols else Window.orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n)
              .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_n_global(df: DataFrame, order_cols: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows over the whole table, ranked 1..n.

    ``orderBy(..).limit(n)`` is planned as ``TakeOrderedAndProject``: each task
    keeps its own n best rows and only those reach the final merge.
    """
    best = df.orderBy(*order_cols).limit(n)
    return top_n(best, [], order_cols, n, rank_col)


def rank_all(df: DataFrame, order_cols: list[Column], rank_col: str = "rank") -> DataFrame:
    """Dense, gap-free ranks 1, 2, ... over the whole table in the given order.

    A global sort is range-partitioned; the rank of a row is its position in
    its partition plus the sizes of all earlier partitions (a prefix sum over
    one row per partition), so no single task holds the table.
    """
    checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order_cols)
    # Partition ids and positions depend on the physical sort, so the numbered
    # rows are checkpointed once and both uses below read the same snapshot.
    with_pid = (sorted_df.withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mono", F.monotonically_increasing_id())
                         .checkpoint(eager=True))
    sizes = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_m0"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return (with_pid.join(F.broadcast(offsets.select("_pid", "_off", "_m0")), "_pid")
                    .withColumn(rank_col, F.col("_off") + F.col("_mono") - F.col("_m0") + 1)
                    .drop("_pid", "_mono", "_off", "_m0"))


def leaderboard_text(df: DataFrame, group_cols: list[str], header: Column, line: Column,
                     rank_col: str = "rank", out: str = "report") -> DataFrame:
    """One text per group: a header line, then one line per ranked row in rank order."""
    agg = (df.groupBy(*group_cols)
             .agg(F.first(header).alias("_hdr"),
                  F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l")))).alias("_ls")))
    return agg.select(*group_cols,
                      F.concat_ws("\n", F.col("_hdr"), F.array_join(F.transform("_ls", lambda s: s["l"]), "\n"))
                      .alias(out))
