"""Customer jobs over small tables built here, against plain-Python versions; one user is far busier than the rest."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

from table_checks import write_table

from eventide.functions import udfs
from eventide.plans import clicks, customers

START = 1_748_822_400


def test_purchases_are_credited_to_the_latest_search(spark, scratch):
    rng = random.Random(2)
    users = [7] * 10 + list(range(5))
    words = [" Red  Shoes", "red shoes", "HAT\t", "hat", "coat", "", None, "\n "]  # made up, like all that follows
    messages, found = [], []
    for i in range(600):
        user, at, word = rng.choice(users), START + rng.randrange(0, 400_000, 50), rng.choice(words)
        text = dt.datetime.fromtimestamp(at, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        text = rng.choice([text] * 8 + ["2025-02-30 10:00:00", text + "Z"])
        messages.append((i % 3, i, None, None, json.dumps({"user_id": user, "search_keyword": word, "action_time": text})))
        if word and word.strip() and text[-1] != "Z" and text[5:7] != "02":
            found.append((user, at, i % 3, i, " ".join(word.split()).lower()))
    log = [(rng.choice(users), 1, 1, rng.choice(["buy", "pv", "Buy"]), START + rng.randrange(0, 600_000, 50)) for _ in range(900)]
    write_table(spark, scratch, "search_messages", messages)
    write_table(spark, scratch, "user_behavior", log + log[:5])
    expected = defaultdict(lambda: [0, 0])
    for *_, word in found:
        expected[word][0] += 1
    for user, _, _, behavior, ts in log + log[:5]:
        own = [f[1:] for f in found if f[0] == user and 0 <= ts - f[1] <= 86_400]
        if behavior == "buy" and own:
            expected[max(own)[3]][1] += 1
    got = {r["keyword"]: [r["searches"], r["purchases"]] for r in customers.search_to_purchase(spark, scratch).collect()}
    assert got == dict(expected)


def test_large_baskets_are_paired_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(customers, "BASKET_PART", 7)
    rng = random.Random(3)
    log = [(0, i, 1, "buy", i) for i in range(60)] + [(rng.randrange(1, 30), rng.randrange(60), 1, "buy", 1) for _ in range(400)]
    write_table(spark, scratch, "user_behavior", log)
    baskets = defaultdict(set)
    for user, item, *_ in log:
        baskets[user].add(item)
    common = Counter((a, b) for items in baskets.values() for a in items for b in items if a != b)
    expected = set()
    for item in range(60):
        others = sorted((-n, b) for (a, b), n in common.items() if a == item)[:5]
        expected |= {(item, rank, b, -n) for rank, (n, b) in enumerate(others, 1)}
    assert set(map(tuple, customers.bought_together(spark, scratch).collect())) == expected


def test_table_aggregate_is_callable_from_sql(spark, data_root):
    base = f"{data_root}/odd"
    udfs.register(spark)
    clicks.clicks(spark, base).createOrReplaceTempView("all_clicks")
    rows = spark.sql("""
        SELECT window_start, window_end, value, rank FROM largest_two(TABLE(
            SELECT w.start AS window_start, w.end AS window_end, count(*) AS value
            FROM (SELECT window(timestamp_millis(ts), '10 seconds') AS w, user FROM all_clicks WHERE user IS NOT NULL)
            GROUP BY w, user) PARTITION BY (window_start, window_end))""").collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, clicks.udtagg_top2(spark, base).collect()))
