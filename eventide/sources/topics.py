"""Message-queue topics as DataFrames, through Spark's Kafka source and sink.

A topic is read into the message shape every queue job here takes:
``msg_partition, msg_offset, msg_ts, msg_key, value`` with key and value as
UTF-8 text. Jobs that publish return a DataFrame with a string ``value`` (and
optionally ``key``), which :func:`write_topic` sends one message per row.

Streams resume from their checkpoint, not from a consumer group: the
checkpointed offsets are the exactly-once position, so a restart neither
skips nor repeats input. The Kafka connector
(``org.apache.spark:spark-sql-kafka-0-10``) must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MESSAGE_COLUMNS = ["msg_partition", "msg_offset", "msg_ts", "msg_key", "value"]


def as_messages(raw: DataFrame) -> DataFrame:
    """The connector's rows (binary key and value) as text messages with their position."""
    return raw.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("msg_ts"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
               stream: bool = True, options: dict | None = None) -> DataFrame:
    """Messages of ``topic``; a stream by default, starting at the latest offset when no checkpoint exists."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return as_messages(reader.load())


def publishable(df: DataFrame) -> DataFrame:
    """Keep the connector's columns: ``value`` always, ``key`` when present (null key: unkeyed)."""
    cols = [F.col("value").cast("string").alias("value")]
    if "key" in df.columns:
        cols.insert(0, F.col("key").cast("string").alias("key"))
    return df.select(*cols)


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None,
                options: dict | None = None) -> StreamingQuery | None:
    """Send each row of ``df`` as one message; a streaming ``df`` needs a checkpoint folder."""
    out = publishable(df)
    if df.isStreaming:
        writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("topic", topic).option("checkpointLocation", checkpoint))
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        return writer.start()
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return None
