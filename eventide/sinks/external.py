"""Delivery to external stores from the executors: key-value hashes, search
indexes, wide-column cells and buffered receivers.

Each sink is a payload DataFrame and a client that the caller names. A task
opens one client (``client_factory(partition_id)``), sends its rows in bounded
groups and closes the client, also on failure. Writes are keyed (hash field,
document id, cell and version), so a retried task replaces what it wrote before
instead of adding to it. What is sent is first stored with Spark's own writer in
the cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import ship_package


def deliver(df: DataFrame, client_factory: Callable[[int], object], group_size: int = 1000) -> None:
    """Send every row of ``df`` from the executors, ``group_size`` rows per request."""
    ship_package(df.sparkSession)
    def run(rows: Iterable) -> None:
        ctx = TaskContext.get()
        client = client_factory(ctx.partitionId() if ctx else 0)
        try:
            group = []
            for row in rows:
                group.append(row.asDict(recursive=True))
                if len(group) >= group_size:
                    client.send(group)
                    group = []
            if group:
                client.send(group)
            client.commit()
        except BaseException:
            client.abort()
            raise

    df.foreachPartition(run)


def write_records(payload: DataFrame, folder: str) -> DataFrame:
    """Store the records below ``folder``, which the whole cluster shares, and read them back."""
    payload.write.parquet(folder)
    return payload.sparkSession.read.schema(payload.schema).parquet(folder)


# ---------------------------------------------------------------- payloads

def latest_hash_payload(df: DataFrame, name: str, field: str, value: str, order: list[str]) -> DataFrame:
    """One (hash, field, value) per field: the value of its last row in ``order`` (last write wins).

    Reducing to one entry per field before writing makes the store's result
    independent of write order and keeps each field to a single write.
    """
    kept = df.where(F.col(field).isNotNull() & F.col(value).isNotNull())
    latest = kept.groupBy(field).agg(F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_m"))
    return latest.select(F.lit(name).alias("hash"), F.col(field).alias("field"), F.col("_m._v").alias("value"))


def search_documents_payload(df: DataFrame, id_col: str, body_cols: list[str]) -> DataFrame:
    """One document per row: a deterministic id and a JSON body (null fields kept)."""
    body = F.to_json(F.struct(*body_cols), {"ignoreNullFields": "false"})
    return df.select(F.col(id_col).cast("string").alias("doc_id"), body.alias("body"))


def cells_payload(df: DataFrame, row_key, family: str, qualifier, version, value) -> DataFrame:
    """One wide-column cell per row; writes of the same cell and version collapse to one."""
    cells = df.select(row_key.alias("row_key"), F.lit(family).alias("family"), qualifier.alias("qualifier"),
                      version.alias("version"), value.alias("value"))
    return cells.where(F.col("row_key").isNotNull() & F.col("qualifier").isNotNull()).dropDuplicates(
        ["row_key", "family", "qualifier", "version"])


# ---------------------------------------------------------------- buffered delivery

def write_groups(batch: DataFrame, folder: str, group_size: int = 10) -> None:
    """Replace ``folder`` with the rows of ``batch`` in groups of at most ``group_size``.

    Row ids run on within a partition, so rows next to each other share a group;
    the last group of a partition holds what is left.
    """
    groups = (batch.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("_id"))
              .groupBy(F.floor(F.col("_id") / group_size).alias("group_no")).agg(F.collect_list("row").alias("rows")))
    groups.write.mode("overwrite").parquet(folder)


def stream_buffered(stream_df: DataFrame, folder: str, checkpoint: str, group_size: int = 10,
                    trigger: dict | None = None):
    """Deliver a stream in groups, one folder per micro-batch.

    A batch that runs again after a restart replaces its whole folder, whatever
    its partitions are then, so no row is lost or delivered twice.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_groups(batch, f"{folder}/batch={batch_id}", group_size)

    return (stream_df.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_groups(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every row that the receiver holds."""
    stored = T.StructType().add("group_no", T.LongType()).add("rows", T.ArrayType(schema))
    return spark.read.schema(stored).parquet(folder).select(F.inline("rows"))


# ---------------------------------------------------------------- per-task resources

def map_with_resource(df: DataFrame, open_resource: Callable[[], object], close_resource: Callable[[object], None],
                      use: Callable[[object, object], object] | None = None) -> DataFrame:
    """Pass every Arrow batch of a task through a resource opened once before the task's first
    batch and closed after its last, also on failure. ``use(resource, batch)`` may observe the
    batch; rows are returned unchanged."""
    ship_package(df.sparkSession)
    def run(batches):
        resource = open_resource()
        try:
            for batch in batches:
                if use is not None:
                    use(resource, batch)
                yield batch
        finally:
            close_resource(resource)

    return df.mapInArrow(run, df.schema)
