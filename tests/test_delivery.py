"""Streams and sinks over small tables built here: nothing lost, nothing delivered twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from table_checks import write_table

from eventide.plans import cells, lateness, profiles
from eventide.session import scratch_path
from eventide.sinks import external, files
from eventide.sources.tables import SCHEMAS, table_path
from eventide.streaming import replay

START = dt.datetime(2025, 6, 2)


def _clicks(n: int) -> list[tuple]:
    """Made-up clicks; one user name is longer than most databases allow for a key."""
    users = ["u1", "u1 ", "U1", None, "x" * 5000]
    return [(i, users[i % 5], f"./prod?id={i % 7}", i * 900, START + dt.timedelta(seconds=i)) for i in range(n)]


def _store(spark, folder, name, rows, parts):
    """Store a table as a folder of ``parts`` files."""
    spark.createDataFrame(rows, SCHEMAS[name]).repartition(parts).write.parquet(table_path(folder, name))


def test_replayed_batch_with_fewer_partitions_replaces_its_rows(spark, scratch):
    df = spark.range(95).select(F.col("id"), F.lit("x").alias("v"))
    external.write_groups(df.repartition(6), f"{scratch}/batch=0", 10)
    external.write_groups(df.repartition(2), f"{scratch}/batch=0", 10)
    assert sorted(r["id"] for r in external.read_groups(spark, scratch, df.schema).collect()) == list(range(95))
    sizes = [len(r["rows"]) for r in spark.read.parquet(f"{scratch}/batch=0").collect()]
    assert max(sizes) <= 10


def test_slices_follow_file_order(spark, scratch):
    folder = f"{scratch}/log"
    # a small first file: Spark reads the larger second one first
    spark.range(0, 5).coalesce(1).write.parquet(f"{folder}/part=a")
    spark.range(5, 400).coalesce(1).write.parquet(f"{folder}/part=b")
    sliced = replay.cut_slices(spark.read.parquet(folder), 4)
    got = {r["id"]: r["slice"] for r in sliced.collect()}
    assert got == {i: i // 100 for i in range(400)}


def test_late_counts_after_a_first_click_at_the_epoch(spark, scratch):
    now = 1_748_822_400_000
    rows = [(1, "u", "./a", 0, START), (2, "u", "./a", now, START + dt.timedelta(seconds=1)),
            (3, "u", "./a", now + 60_000, START + dt.timedelta(seconds=2))]
    write_table(spark, scratch, "page_clicks", rows)
    got = sorted((r["cnt"], r["fired_at_seq"] or 0) for r in lateness.late_url_counts(spark, scratch).collect())
    assert got == [(1, 0), (1, 2), (1, 3)]


def test_last_value_expires_against_clicks_without_a_user(spark, scratch):
    rows = [(1, "u", "./a", 0, START), (2, None, "./a", 0, START + dt.timedelta(hours=2))]
    write_table(spark, scratch, "page_clicks", rows)
    assert profiles.expiring_last_value(spark, scratch).collect() == []


def test_delete_markers_reach_cells_without_a_qualifier(spark, scratch):
    rows = [(1, "r", "info", None, 10, "old", "Put"), (2, "r", "info", None, 20, "new", "Put"),
            (3, "r", "info", None, 20, None, "Delete"), (4, "r", "info", "q", 5, "gone", "Put"),
            (5, "r", "info", "q", 7, None, "DeleteColumn")]
    write_table(spark, scratch, "cell_mutations", rows)
    assert [tuple(r) for r in cells.cells_apply_mutations(spark, scratch).collect()] == [("r", "info", None, 10, "old")]


def test_snapshot_view_moves_to_the_new_state(spark):
    view = "snapshot_" + scratch_path(spark, "v").rsplit("-", 1)[-1][:12]
    first = cells.write_snapshot(spark.range(3), view)
    assert spark.table(view).count() == 3
    cells.write_snapshot(spark.range(5), view)
    assert spark.table(view).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_line_breaks_in_values_stay_in_their_line(spark, scratch):
    texts = ["a\nb", "a\\nb", "\r\n", "\\", "\\\\n\n", "plain", ""]
    files.write_text_lines(spark.createDataFrame([(t,) for t in texts], "line STRING"), f"{scratch}/lines")
    assert sorted(r["line"] for r in files.read_committed_lines(spark, f"{scratch}/lines").collect()) == sorted(texts)
