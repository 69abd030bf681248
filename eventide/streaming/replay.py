"""Replay a stored table as a stream of ordered slices.

Rows are numbered in file order: files by name, and the rows of a file as they
are stored. The numbers depend on the files alone, so every read gives the same
ones. A slice is an equal range of numbers. Slices are appended to a staging
folder one after another, each with as many files as Spark writes, and a
file-source stream takes what was added since its last run as one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.streaming.slices import ROWS_PER_FILE, stage_slices

SLICE = "slice"


def number_in_file_order(table: DataFrame, out: str = "_pos") -> DataFrame:
    """Number the rows of a table read from files 0, 1, ... in file order."""
    rows = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # one row per file, so the single-task window stays small
    sizes = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return rows.join(starts, "_file").withColumn(out, F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def cut_slices(table: DataFrame, n_slices: int) -> DataFrame:
    """Add ``slice`` 0..n-1: consecutive ranges of the file order, of equal size."""
    total = max(1, table.count())
    numbered = number_in_file_order(table)
    return numbered.withColumn(SLICE, F.floor(F.col("_pos") * n_slices / total)).drop("_pos")


def store_slices(sliced: DataFrame, n_slices: int, folder: str) -> DataFrame:
    """Store a :func:`cut_slices` result once, so that taking a slice reads that slice alone."""
    stage_slices(sliced.repartitionByRange(n_slices, SLICE), folder)
    return sliced.sparkSession.read.schema(sliced.schema).parquet(folder)


def append_slice(sliced: DataFrame, k: int, folder: str) -> None:
    """Append slice ``k`` of a :func:`cut_slices` result to the staging folder."""
    sliced.where(F.col(SLICE) == k).drop(SLICE).write.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(folder)


def read_staged(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The staged slices as a stream; all files added since the last run form one micro-batch."""
    return spark.readStream.schema(schema).parquet(folder)
