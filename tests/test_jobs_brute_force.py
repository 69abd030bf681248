"""Jobs whose result no SQL statement gives, checked against plain Python.

Inputs are the odd table set (nulls, repeats, skewed keys) or small tables
built here, so a whole-input brute force stays cheap.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from table_checks import write_table

from eventide.functions import udfs
from eventide.plans import clicks, lateness, profiles
from eventide.sources import ingest
from eventide.sources.tables import read_table

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd table set")
    return folder


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_window_cogroup_lists_each_side(spark, odd):
    got = {(r["user"], r["window_start"]): (r["order_ids"], r["click_seqs"])
           for r in clicks.window_cogroup(spark, odd).collect()}
    want = defaultdict(lambda: ([], []))
    for r in read_table(spark, odd, "user_orders").collect():
        want[(r["user"], r["ts"] // 5000)][0].append(r["order_id"])
    for r in read_table(spark, odd, "page_clicks").where("user IS NOT NULL").collect():
        want[(r["user"], r["ts"] // 5000)][1].append(r["arrival_seq"])
    want = {(u, dt.datetime.fromtimestamp(w * 5, UTC).replace(tzinfo=None)): (sorted(o), sorted(c))
            for (u, w), (o, c) in want.items()}
    assert got == want


def test_union_keeps_duplicates(spark, odd):
    out = clicks.union_click_feeds(spark, odd)
    n_clicks = read_table(spark, odd, "page_clicks").count()
    n_lines = ingest.parse_click_csv(read_table(spark, odd, "click_lines")).where("valid").count()
    by_feed = {r["feed"]: r["count"] for r in out.groupBy("feed").count().collect()}
    assert by_feed == {"page_clicks": n_clicks, "click_lines": n_lines}


def test_keyed_profile_matches_replay(spark, odd):
    got = {r["arrival_seq"]: r for r in _rows(profiles.keyed_profile(spark, odd))}
    rows = sorted(_rows(read_table(spark, odd, "page_clicks").where("user IS NOT NULL")),
                  key=lambda r: (r["ingest_ts"], r["arrival_seq"]))
    state = {}
    for r in rows:
        s = state.setdefault(r["user"], {"cnt": 0, "first_url": r["url"], "max_ts": None, "urls": []})
        s["cnt"] += 1
        s["max_ts"] = r["ts"] if s["max_ts"] is None else max(s["max_ts"], r["ts"])
        s["urls"] = (s["urls"] + [r["url"]])[-5:]
        g = got[r["arrival_seq"]]
        assert (g["cnt"], g["first_url"], g["last_url"], g["max_ts"], list(g["recent"])) == \
            (s["cnt"], s["first_url"], r["url"], s["max_ts"], s["urls"]), r
    assert len(got) == len(rows)


def _replay_rising_alerts(rows, wait_us):
    """Per sensor in arrival order: a rise arms a timer unless one is pending; a fall cancels it."""
    alerts = []
    by_sensor = defaultdict(list)
    for r in rows:
        if r["temperature"] is not None:
            by_sensor[r["sensor_id"]].append(r)
    for sensor, rs in by_sensor.items():
        rs.sort(key=lambda r: (r["ingest_ts"], r["arrival_seq"]))
        last, timer = None, None
        for r in rs:
            t = int(r["ingest_ts"].replace(tzinfo=UTC).timestamp() * 1_000_000)
            if timer is not None and timer < t:
                alerts.append((sensor, timer))
                timer = None
            temp = r["temperature"]
            if last is not None and temp < last:
                timer = None
            elif last is not None and temp > last and timer is None:
                timer = t + wait_us
            last = temp
        if timer is not None:
            alerts.append((sensor, timer))
    return sorted(alerts)


def _alert_rows(df):
    return sorted((r["sensor_id"], int(r["alert_at"].replace(tzinfo=UTC).timestamp() * 1_000_000))
                  for r in df.collect())


def test_rising_temperature_alert_on_built_readings(spark, scratch):
    base = dt.datetime(2025, 6, 2, 10, 0, 0)

    def at(ms):
        return base + dt.timedelta(milliseconds=ms)

    # made-up readings: rises, falls inside and outside the wait, a fall exactly at the deadline,
    # equal readings, a null temperature and a rise at exactly the deadline
    readings = [
        (1, "s1", 0, 10.0, at(0)), (2, "s1", 0, 11.0, at(100)), (3, "s1", 0, 12.0, at(500)),
        (4, "s1", 0, 9.0, at(900)),
        (5, "s1", 0, 10.0, at(2000)), (6, "s1", 0, 10.0, at(2500)), (7, "s1", 0, None, at(2600)),
        (8, "s1", 0, 11.0, at(3000)), (9, "s1", 0, 12.0, at(4000)), (10, "s1", 0, 5.0, at(6000)),
        (11, "s2", 0, 1.0, at(0)), (12, "s2", 0, 2.0, at(1000)), (13, "s2", 0, 1.0, at(2000)),
        (14, "s3", 0, 1.0, at(0)), (15, "s3", 0, 2.0, at(1000)), (16, "s3", 0, 3.0, at(2000)),
        (17, "s3", 0, 4.0, at(2001)), (18, "s3", 0, 3.5, at(2500)),
    ]
    write_table(spark, scratch, "sensor_readings", readings)
    got = _alert_rows(lateness.rising_temperature_alert(spark, scratch))
    want = _replay_rising_alerts([dict(zip(["arrival_seq", "sensor_id", "ts", "temperature", "ingest_ts"], r))
                                  for r in readings], 1_000_000)
    assert got == want
    assert ("s2", int(at(2000).replace(tzinfo=UTC).timestamp() * 1_000_000)) not in got


def test_rising_temperature_alert_on_odd_readings(spark, odd):
    got = _alert_rows(lateness.rising_temperature_alert(spark, odd))
    assert got == _replay_rising_alerts(_rows(read_table(spark, odd, "sensor_readings")), 1_000_000)


def test_string_hash_job_over_every_click(spark, odd):
    got = {r["arrival_seq"]: r["hash"] for r in clicks.udf_string_hash(spark, odd).collect()}
    want = {r["arrival_seq"]: udfs._py_string_hash(r["user"]) for r in read_table(spark, odd, "page_clicks").collect()}
    assert got == want


def test_split_job_over_every_url(spark, odd):
    got = sorted((r["arrival_seq"], r["pos"], r["word"], r["length"]) for r in clicks.udtf_split(spark, odd).collect())
    want = sorted((r["arrival_seq"], pos, word, length)
                  for r in read_table(spark, odd, "page_clicks").where("url IS NOT NULL").collect()
                  for pos, word, length in udfs.SplitUrl.func().eval(r["url"]))
    assert got == want


def test_search_relay_round_trips(spark, odd):
    parsed = {(r["msg_partition"], r["msg_offset"]): r for r in ingest.ingest_search_json(spark, odd).collect()}
    relayed = {(r["msg_partition"], r["msg_offset"]): json.loads(r["value"])
               for r in ingest.search_topic_relay(spark, odd).collect()}
    valid = {k: {"user_id": r["user_id"], "search_keyword": r["search_keyword"]} for k, r in parsed.items() if r["valid"]}
    assert relayed == valid
    raw = {(r["msg_partition"], r["msg_offset"]): r["value"] for r in read_table(spark, odd, "search_messages").collect()}
    for key, r in parsed.items():
        try:
            obj = json.loads(raw[key])
        except ValueError:
            obj = None
        assert r["valid"] == isinstance(obj, dict), raw[key]
        if isinstance(obj, dict) and isinstance(obj.get("search_keyword"), str):
            assert r["search_keyword"] == obj["search_keyword"]
