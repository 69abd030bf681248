"""The click history is added to load by load; a load that failed or ran before changes nothing when run again."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest

from eventide.plans import history
from eventide.sources.tables import SCHEMAS, read_table


def files(folder):
    return {day: sorted(os.listdir(day)) for day in glob.glob(f"{folder}/day=*")}


def test_loads_can_run_again_and_leave_other_days_alone(spark, scratch, data_root):
    clicks = read_table(spark, f"{data_root}/odd", "page_clicks").cache()
    days = history.arrival_days(clicks)
    loads = [clicks.where(clicks.ingest_ts >= day).where(clicks.ingest_ts < until)
             for day, until in zip(days, [*days[1:], days[-1].replace(year=9999)], strict=True)]
    folder = f"{scratch}/history"
    history.create_history(spark, folder)
    for load in loads:
        history.add_load(folder, load.limit(load.count() // 2))  # as if the load had failed halfway
        history.add_load(folder, load)
    before = files(folder)
    history.create_history(spark, folder)
    for load in loads:
        history.add_load(folder, load)
    assert files(folder) == before
    stored = [(r["user"], r["url"], r["ts"]) for r in history.read_history(spark, folder).collect()]
    assert Counter(stored) == Counter({(r["user"], r["url"], r["ts"]) for r in clicks.collect()})


@pytest.mark.parametrize("rows", [0, 3])
def test_null_users_and_replays(spark, scratch, rows):
    made_up = spark.createDataFrame([(i, None, "./home", -1, None) for i in range(rows)], SCHEMAS["page_clicks"])
    history.create_history(spark, scratch)
    history.add_load(scratch, made_up)
    found = history.read_history(spark, scratch).collect()
    assert [(r["arrival_seq"], str(r["day"])) for r in found] == [(0, "1969-12-31")][:rows]
