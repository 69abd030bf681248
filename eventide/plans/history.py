"""A click history stored by day and kept up to date from daily loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import ms_to_ts
from eventide.session import scratch_path
from eventide.sources.tables import SCHEMAS, read_table

SAME_CLICK = ["user", "url", "ts"]


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored clicks, each with the day it happened."""
    return spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SCHEMAS['page_clicks'])}, day date").parquet(folder)


def create_history(spark: SparkSession, folder: str) -> None:
    """An empty history; one that is there already stays as it is."""
    empty = spark.createDataFrame([], SCHEMAS["page_clicks"]).withColumn("day", F.lit(None).cast("date"))
    empty.write.mode("append").partitionBy("day").parquet(folder)


def add_load(history: str, load: DataFrame) -> None:
    """Add the clicks of ``load`` that the history lacks, each under the day it happened.

    Only files are added, and only to days that gain a click. Clicks that a failed or an earlier run of the
    same load has stored are found there and not stored again. Equal clicks within the load count once, as
    first arrived. Loads are added in order of arrival.
    """
    first = load.groupBy(*SAME_CLICK).agg(F.min(F.struct("ingest_ts", "arrival_seq")).alias("_first"))
    new = first.select("_first.arrival_seq", *SAME_CLICK, "_first.ingest_ts", F.to_date(ms_to_ts("ts")).alias("day"))
    stored = read_history(load.sparkSession, history).select("day", *SAME_CLICK).alias("s")
    same = (F.col("n.day") == F.col("s.day")) & (F.col("n.ts") == F.col("s.ts")) & F.col("n.user").eqNullSafe(
        F.col("s.user")) & F.col("n.url").eqNullSafe(F.col("s.url"))
    # clicks of one day are written by few tasks, those of a large day by several
    new.alias("n").join(stored, same, "left_anti").hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(history)


def click_history(spark: SparkSession, base: str) -> DataFrame:
    """All clicks without replays, stored by day from one load for each day of arrival."""
    clicks, folder = read_table(spark, base, "page_clicks"), scratch_path(spark, "click-history")
    create_history(spark, folder)
    for day in arrival_days(clicks):
        add_load(folder, clicks.where((F.col("ingest_ts") >= F.lit(day)) & (F.col("ingest_ts") < F.lit(day + dt.timedelta(days=1)))))
    return read_history(spark, folder)


def arrival_days(clicks: DataFrame) -> list[dt.datetime]:
    """The UTC days on which clicks arrived, in order: one small value a day."""
    days = clicks.select(F.to_date("ingest_ts").alias("day")).distinct().collect()
    return sorted(dt.datetime.combine(r["day"], dt.time(), dt.timezone.utc) for r in days)


CLICK_HISTORY_SQL = """
SELECT arg_min(arrival_seq, (ingest_ts, arrival_seq)) AS arrival_seq, "user", url, ts, min(ingest_ts) AS ingest_ts,
       CAST(make_timestamp(ts * 1000) AS DATE) AS day
FROM page_clicks GROUP BY "user", url, ts
"""
