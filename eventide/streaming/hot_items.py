"""Hot items as a restartable Structured Streaming job.

The behaviour log is read as a stream of ordered slices. Views get an event
time and a watermark; per (sliding window, item) counts are kept in state and
emitted once, in append mode, when the watermark passes the window end. Each
micro-batch's closed windows are ranked with a batch top-N inside
``foreachBatch`` and written under their batch id, so replaying a batch after
a restart overwrites its own output and no window appears twice.

At end of input the stream is given one far-future sentinel view, which
moves the watermark past every real window; the sentinel's own windows never
close, so it never reaches the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ranking
from eventide.operators.windows import WE, WS
from eventide.plans.shop import views
from eventide.sources.tables import SCHEMAS
from eventide.streaming.replay import read_staged

SENTINEL_TS = 253402214400  # 9999-12-31 00:00:00 UTC, epoch seconds


def ranked_windows(counts: DataFrame, n: int = 3) -> DataFrame:
    """Batch top-N per closed window, ties to the smaller item id."""
    flat = counts.select(F.col("window.start").alias(WS), F.col("window.end").alias(WE), "item_id", "cnt")
    top = ranking.top_n(flat, [WS], [F.desc("cnt"), F.asc("item_id")], n)
    return top.select(WS, WE, "rank", "item_id", "cnt")


def window_counts(stream: DataFrame, delay_s: int = 0, size: str = "60 minutes",
                  slide: str = "5 minutes") -> DataFrame:
    """Per (sliding window, item) view counts of a behaviour stream, final once the watermark passes."""
    v = views(stream).withColumn("event_time", F.timestamp_seconds("ts"))
    v = v.withWatermark("event_time", f"{delay_s} seconds")
    return v.groupBy(F.window("event_time", size, slide).alias("window"), "item_id").agg(
        F.count(F.lit(1)).alias("cnt"))


def start(spark: SparkSession, staged: str, output: str, checkpoint: str, delay_s: int = 0, n: int = 3):
    """Start (or resume) the job over the staged slices; runs until the staged input is consumed."""
    counts = window_counts(read_staged(spark, staged, SCHEMAS["user_behavior"]), delay_s)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ranked_windows(batch, n).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return (counts.writeStream.outputMode("append").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def close_input(spark: SparkSession, staged: str) -> None:
    """Append the end-of-input sentinel slice: one view far in the future."""
    row = spark.createDataFrame([(0, 0, None, "pv", SENTINEL_TS)], SCHEMAS["user_behavior"])
    row.coalesce(1).write.mode("append").parquet(staged)


def read_output(spark: SparkSession, output: str) -> DataFrame:
    """Every ranking written so far."""
    return spark.read.parquet(output).select(WS, WE, "rank", "item_id", "cnt")
