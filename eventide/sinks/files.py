"""File sinks: rolling UTF-8 line files and headerless CSV tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def one_line(text: Column) -> Column:
    """``text`` without line breaks: they become ``\\n`` and ``\\r``, and a backslash becomes two."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def original_text(line: Column) -> Column:
    """What :func:`one_line` was given."""
    # pairs of backslashes are split off first, so one that is left always belongs to a line break
    parts = F.transform(F.split(line, r"\\\\", -1), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def write_text_lines(df: DataFrame, path: str, column: str = "line", max_records_per_file: int = 1_000_000) -> None:
    """Write one UTF-8 line per row into ``path`` (batch), rolling files at a record count."""
    (df.select(one_line(F.col(column)).alias(column)).write.mode("append").option("maxRecordsPerFile", max_records_per_file)
       .option("encoding", "UTF-8").text(path))


def stream_text_lines(stream_df: DataFrame, path: str, checkpoint: str, column: str = "line",
                      max_records_per_file: int = 1_000_000, trigger: dict | None = None):
    """Write a stream as UTF-8 line files; a new file per micro-batch and task, rolled by record count.

    Spark's file sink has no byte-size or idle roll policy: the trigger
    interval stands in for the time roll, ``maxRecordsPerFile`` for the size
    roll. Readers that list the folder through the sink's metadata log see
    only files of committed batches, and a restart from ``checkpoint``
    neither loses nor repeats a batch.
    """
    writer = (stream_df.select(one_line(F.col(column)).alias(column)).writeStream.format("text")
              .option("path", path).option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", max_records_per_file).outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_committed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back every committed line of a text sink folder."""
    return spark.read.text(path).select(original_text(F.col("value")).alias("line"))


def create_csv_table(spark: SparkSession, name: str, schema_ddl: str, location: str) -> None:
    """Declare a headerless CSV table with a fixed schema at ``location``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING csv "
              f"OPTIONS (header 'false') LOCATION '{location}'")


def insert_by_position(df: DataFrame, table: str) -> None:
    """Insert rows into ``table`` matching columns by position, not by name."""
    df.write.insertInto(table)
