"""Operators and functions on small rows built here, checked against plain Python."""

from __future__ import annotations

import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from eventide.functions import udfs
from eventide.operators import scan, windows
from eventide.operators.scan import Running
from eventide.plans import reports
from eventide.sources import ingest


# ---------------------------------------------------------------- prefix scan

def _scan_rows():
    """One hot key with about a third of the rows, many small keys, null values and a null key."""
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rng.randint(0, 40)}")
        value = None if i % 11 == 0 else rng.randint(-50, 50)
        rows.append((key, rng.randint(0, 10_000), i, value))
    return rows


def _brute_running(rows, exclusive):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    out = {}
    for key_rows in by_key.values():
        key_rows.sort(key=lambda r: (r[1], r[2]))
        cnt, total, lo, hi = 0, None, None, None
        for r in key_rows:
            v = r[3]
            if exclusive:
                out[r[2]] = (cnt, total, lo, hi)
            cnt += 1 if v is not None else 0
            if v is not None:
                total = v if total is None else total + v
                lo = v if lo is None else min(lo, v)
                hi = v if hi is None else max(hi, v)
            if not exclusive:
                out[r[2]] = (cnt, total, lo, hi)
    return out


def test_running_matches_python_with_hot_key(spark):
    rows = _scan_rows()
    df = spark.createDataFrame(rows, "k STRING, t BIGINT, seq BIGINT, v BIGINT")
    aggs = [Running("c", "count", F.col("v")), Running("s", "sum", F.col("v")),
            Running("lo", "min", F.col("v")), Running("hi", "max", F.col("v"))]
    for exclusive in (False, True):
        got = {r["seq"]: (r["c"], r["s"], r["lo"], r["hi"])
               for r in scan.running(df, ["k"], ["t", "seq"], aggs, exclusive=exclusive, n_buckets=5).collect()}
        assert got == _brute_running(rows, exclusive)


def test_running_with_bounds_from_another_table_is_exact(spark):
    rows = _scan_rows()
    df = spark.createDataFrame(rows, "k STRING, t BIGINT, seq BIGINT, v BIGINT")
    # bounds from a table covering only part of the range still give exact counts
    other = spark.createDataFrame([(t,) for t in range(0, 3000, 7)], "t BIGINT")
    aggs = [Running("c", "count", F.col("v")), Running("s", "sum", F.col("v")),
            Running("lo", "min", F.col("v")), Running("hi", "max", F.col("v"))]
    got = {r["seq"]: (r["c"], r["s"], r["lo"], r["hi"])
           for r in scan.running(df, ["k"], ["t", "seq"], aggs, n_buckets=6, bounds_from=other).collect()}
    assert got == _brute_running(rows, False)


def test_running_moves_a_key_that_is_never_null_once(spark):
    rows = spark.range(40).selectExpr("id", "concat('word ', id & 1) AS word")
    out = scan.running(rows, ["word"], ["id"], [Running("cnt", "count", F.lit(1))])
    assert all(r["cnt"] == r["id"] // 2 + 1 for r in out.collect())
    assert "struct(word" not in out._jdf.queryExecution().executedPlan().toString()


def test_running_without_key_spans_all_rows(spark):
    rows = _scan_rows()
    df = spark.createDataFrame(rows, "k STRING, t BIGINT, seq BIGINT, v BIGINT")
    got = {r["seq"]: r["c"] for r in scan.running(df, [], ["t", "seq"], [Running("c", "count", F.lit(1))],
                                                 n_buckets=7).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(order)}


def test_trailing_frame_matches_python_with_hot_key(spark):
    rows = _scan_rows()
    df = spark.createDataFrame(rows, "k STRING, t BIGINT, seq BIGINT, v BIGINT")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"),
            F.array_sort(F.collect_list("_src")).alias("pos")]
    got = {r["seq"]: (r["n"], r["s"], list(r["pos"]))
           for r in scan.trailing(df, ["k"], ["t", "seq"], 3, ["v"], aggs, n_buckets=5).collect()}
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    want = {}
    for key_rows in by_key.values():
        key_rows.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(key_rows):
            frame = key_rows[max(0, i - 3):i + 1]
            vs = [x[3] for x in frame if x[3] is not None]
            want[r[2]] = (len(frame), sum(vs) if vs else None, list(range(max(1, i - 2), i + 2)))
    assert got == want


def test_running_keeps_rows_with_null_order_values(spark):
    rows = [(k, t, seq, v) for k, t, seq, v in _scan_rows()]
    rows = [(k, None if seq % 13 == 0 else t, seq, v) for k, t, seq, v in rows]
    df = spark.createDataFrame(rows, "k STRING, t BIGINT, seq BIGINT, v BIGINT")
    got = {r["seq"]: r["c"] for r in scan.running(df, ["k"], ["t", "seq"], [Running("c", "count", F.lit(1))],
                                                 n_buckets=5).collect()}
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    want = {}
    for key_rows in by_key.values():
        # nulls first, as Spark orders an ascending column
        key_rows.sort(key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[2]))
        for i, r in enumerate(key_rows):
            want[r[2]] = i + 1
    assert got == want


def test_previous_gives_prior_row_of_key(spark):
    rows = _scan_rows()
    df = spark.createDataFrame(rows, "k STRING, t BIGINT, seq BIGINT, v BIGINT")
    got = {r["seq"]: r["prev_seq"] for r in scan.previous(df, ["k"], ["t", "seq"], ["seq"], n_buckets=4).collect()}
    want = {}
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    for key_rows in by_key.values():
        key_rows.sort(key=lambda r: (r[1], r[2]))
        for before, r in zip([None] + key_rows[:-1], key_rows):
            want[r[2]] = before[2] if before else None
    assert got == want


# ---------------------------------------------------------------- user-defined functions

HASH_TEXTS = ["hello", "", "Aa", "BB", "guest", " Mary ", "café", "\U0001F600 smile", "中文", None]


def test_string_hash_known_values():
    assert udfs._py_string_hash("hello") == 99162322
    assert udfs._py_string_hash("Aa") == udfs._py_string_hash("BB") == 2112
    assert udfs._py_string_hash("") == 0
    assert udfs._py_string_hash(None) is None


def test_string_hash_column_and_python_forms_agree(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(HASH_TEXTS)], "i INT, s STRING")
    udfs.register(spark)
    got = df.select("i", udfs.string_hash("s").alias("a"), udfs.string_hash_udf("s").alias("b")).collect()
    for r in got:
        want = udfs._py_string_hash(HASH_TEXTS[r["i"]])
        assert r["a"] == want and r["b"] == want
    via_sql = spark.sql("SELECT string_hash('hello') AS h").first()["h"]
    assert via_sql == 99162322


URLS = ["./home", "./prod?id=7", "./search?q=a?b", "a??b", "?x", "x?", "x??", "?", "", "ü?\U0001F600", None]


def test_split_column_and_table_function_agree(spark):
    df = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)], "i INT, url STRING")
    udfs.register(spark)
    col_rows = sorted((r["i"], r["pos"], r["word"], r["length"])
                      for r in udfs.split_words(df.where("url IS NOT NULL"), "url").collect())
    df.createOrReplaceTempView("split_input")
    fn_rows = sorted((r["i"], r["pos"], r["word"], r["length"]) for r in spark.sql(
        "SELECT i, s.* FROM split_input, LATERAL split_url(url) s").collect())
    py_rows = sorted((i, pos, word, length) for i, u in enumerate(URLS) if u is not None
                     for pos, word, length in udfs.SplitUrl.func().eval(u))
    assert col_rows == fn_rows == py_rows
    assert [w for i, _, w, _ in py_rows if URLS[i] == "x??"] == ["x"]
    assert [w for i, _, w, _ in py_rows if URLS[i] == "a??b"] == ["a", "", "b"]
    assert [n for i, _, w, n in py_rows if URLS[i] == "ü?\U0001F600" and w != "ü"] == [2]


def test_weighted_avg_forms_agree(spark):
    rows = [("a", 10, 1), ("a", 21, 1), ("b", -7, 2), ("b", 4, 1), ("c", 5, 0), ("c", 9, 0),
            ("d", None, 3), ("d", 8, 1), (None, 3, 1), (None, 4, 1)]
    df = spark.createDataFrame(rows, "g STRING, v BIGINT, w BIGINT")
    udfs.register(spark)
    a = {r["g"]: r["x"] for r in df.groupBy("g").agg(udfs.weighted_avg("v", "w").alias("x")).collect()}
    b = {r["g"]: r["x"] for r in df.groupBy("g").agg(udfs.weighted_avg_udf("v", "w").alias("x")).collect()}
    assert a == b
    # (-14 + 4) / 3 truncates toward zero
    assert a == {"a": 15, "b": -3, "c": None, "d": 8, None: 3}


# ---------------------------------------------------------------- parsers

def test_click_csv_keeps_every_bad_line(spark):
    # made-up lines, including broken ones
    lines = ["u17, ./search?q=tv, 120500", "guest,./order?id=ORD9,88", "\tu4 , ./prod?id=731 ,\t7400 ", "",
             "who, where, when", "u17, ./faq", "w, x, y, 4", "u17, ./faq, 1.5", "u17, , 910", " , ./faq, 911",
             "u17, ./faq, 99999999999999999999", "u17, ./faq, -12", None, "u17, ./faq, 1000\r",
             "u17, ./faq, 9223372036854775807"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no BIGINT, line STRING")
    got = {r["line_no"]: r for r in ingest.parse_click_csv(df).collect()}
    assert len(got) == len(lines)
    assert got[0]["event_time"] is not None and got[14]["event_time"] is None
    good = {i: (r["user"], r["url"], r["ts"]) for i, r in got.items() if r["valid"]}
    assert good == {0: ("u17", "./search?q=tv", 120500), 1: ("guest", "./order?id=ORD9", 88),
                    2: ("u4", "./prod?id=731", 7400), 11: ("u17", "./faq", -12),
                    14: ("u17", "./faq", 9223372036854775807)}
    reasons = {i: r["reject_reason"] for i, r in got.items() if not r["valid"]}
    assert reasons[3] == "expected 3 fields, got 1"
    assert reasons[4] == "timestamp is not an integer"
    assert reasons[5] == "expected 3 fields, got 2"
    assert reasons[6] == "expected 3 fields, got 4"
    assert reasons[7] == "timestamp is not an integer"
    assert reasons[8] == "empty url"
    assert reasons[9] == "empty user"
    assert reasons[10] == "timestamp out of range"
    assert reasons[12] == "null line"
    assert reasons[13] == "timestamp is not an integer"


def test_access_log_rejects_malformed_lines(spark):
    # made-up log lines
    lines = ["10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /index.html",
             "10.0.0.2 u7 - 17/05/2015:10:05:04 +0000 POST /cart HTTP/1.1 200 512 \"-\" \"agent\"",
             "10.0.0.3 - - 31/02/2015:10:05:03 +0000 GET /x",
             "10.0.0.4 - - [17/05/2015:10:05:03 +0000] GET /x",
             "# a comment line",
             "10.0.0.5 - - 17/05/2015:10:05:03"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no BIGINT, line STRING")
    got = {r["line_no"]: r for r in ingest.parse_access_log(df).collect()}
    assert [i for i, r in sorted(got.items()) if r["valid"]] == [0, 1]
    assert (got[1]["ip"], got[1]["user_id"], got[1]["method"], got[1]["url"]) == ("10.0.0.2", "u7", "POST", "/cart")
    assert got[0]["event_time"].isoformat().startswith("2015-05-17T10:05:03")


def test_search_json_types_and_rejects(spark):
    # made-up queue messages
    values = ['{"user_id": 5, "search_keyword": "shoes", "action_time": "2025-06-02 10:00:00"}',
              '{"search_keyword": "Hat ", "user_id": 6, "extra": [1, 2]}',
              '{"user_id": "7", "search_keyword": null}',
              '{"user_id": 8, "search_keyword": "\\u00e9t\\u00e9"}',
              '{"user_id": 9, "search_keyword": "trunc',
              'not json', '[1, 2]', '""', '{"user_id": 1} junk', '{"user_id": 1}] junk', '{"user_id": 1}} junk',
              '{"user_id": 1}, {"user_id": 2}', '{"user_id": 1, "user_id": 2}', "", None]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                               "msg_partition INT, msg_offset BIGINT, value STRING")
    got = {r["msg_offset"]: r for r in ingest.parse_search_json(df).collect()}
    assert [i for i, r in sorted(got.items()) if r["valid"]] == [0, 1, 2, 3, 12]
    assert got[12]["user_id"] == 2
    assert (got[0]["user_id"], got[0]["search_keyword"], got[0]["action_time"]) == (5, "shoes", "2025-06-02 10:00:00")
    assert (got[1]["user_id"], got[1]["search_keyword"], got[1]["action_time"]) == (6, "Hat ", None)
    assert (got[2]["user_id"], got[2]["search_keyword"]) == (None, None)
    assert got[3]["search_keyword"] == "été"
    relay = {r["msg_offset"]: json.loads(r["value"])
             for r in ingest.search_relay_payload(ingest.parse_search_json(df)).collect()}
    assert relay == {0: {"user_id": 5, "search_keyword": "shoes"}, 1: {"user_id": 6, "search_keyword": "Hat "},
                     2: {"user_id": None, "search_keyword": None}, 3: {"user_id": 8, "search_keyword": "été"},
                     12: {"user_id": 2, "search_keyword": None}}


def test_topic_rows_feed_the_message_jobs(spark):
    import datetime as dt

    from eventide.sources import topics
    # made-up rows in the connector's shape: binary key and value
    raw = spark.createDataFrame(
        [(b"k1", b'{"user_id": 1, "search_keyword": "tv"}', "searches", 0, 5, dt.datetime(2025, 6, 2)),
         (None, b"oops", "searches", 3, 9, dt.datetime(2025, 6, 2))],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    messages = topics.as_messages(raw)
    assert messages.columns == topics.MESSAGE_COLUMNS
    relayed = topics.publishable(ingest.search_relay_payload(ingest.parse_search_json(messages)))
    assert relayed.columns == ["value"]
    assert [json.loads(r["value"]) for r in relayed.collect()] == [{"user_id": 1, "search_keyword": "tv"}]
    keyed = topics.publishable(messages.select(F.col("msg_key").alias("key"), "value"))
    assert keyed.columns == ["key", "value"]


# ---------------------------------------------------------------- text and CSV readers

def test_csv_reader_keeps_bad_lines(spark, scratch):
    folder = f"{scratch}/csv"
    # made-up lines for the test: three that fit the schema, one with a non-numeric time
    lines = ["s1,1000,20.5", "s2,oops,21.0", "s3,3000,", "s4, 4000, 22.5"]
    spark.createDataFrame([(x,) for x in lines], "value STRING").coalesce(1).write.text(folder)
    got = ingest.read_csv_table(spark, folder, "sensor_id STRING, ts BIGINT, temperature DOUBLE")
    rows = sorted(got.collect(), key=lambda r: r["sensor_id"])
    assert [(r["sensor_id"], r["ts"], r["temperature"], r["bad_line"]) for r in rows] == [
        ("s1", 1000, 20.5, None), ("s2", None, 21.0, "s2,oops,21.0"), ("s3", 3000, None, None),
        ("s4", 4000, 22.5, None)]
    assert got.where(F.col("bad_line").isNotNull()).count() == 1


def test_word_count_over_text_lines(spark, scratch):
    from eventide.plans import documents
    folder = f"{scratch}/text"
    texts = ["a b  a", "", "\tb\r\nc", "a"]
    spark.createDataFrame([(x,) for x in texts], "value STRING").coalesce(2).write.text(folder)
    got = {r["word"]: r["cnt"] for r in documents.word_count_text_files(spark, folder).collect()}
    want = defaultdict(int)
    for t in texts:
        for w in t.split():
            want[w] += 1
    assert got == dict(want)


# ---------------------------------------------------------------- session windows

def test_sessions_match_python_with_hot_key(spark):
    import datetime as dt

    from eventide.operators import windows
    rng = random.Random(11)
    rows = []
    for i in range(500):
        key = "hot" if i % 3 else f"u{rng.randint(0, 6)}"
        t = None if i % 41 == 0 else rng.choice([0, 10, 20, 30]) * 1000 + rng.randint(0, 400) * 100
        rows.append((key, t))
    rows += [("edge", 0), ("edge", 5000), ("edge", 10000), ("edge", 15001), ("edge", 15001)]
    df = spark.createDataFrame(rows, "k STRING, t_ms BIGINT").withColumn("t", F.timestamp_millis("t_ms"))
    got = sorted((r["k"], r["window_start"], r["window_end"], r["n"]) for r in
                 windows.session_agg(df, "t", "5 seconds", ["k"], [F.count(F.lit(1)).alias("n")]).collect())
    want = []
    by_key = defaultdict(list)
    for k, t in rows:
        if t is not None:
            by_key[k].append(t)
    epoch = dt.datetime(1970, 1, 1)
    for k, ts in by_key.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if t - last > 5000:
                want.append((k, start, last + 5000, n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((k, start, last + 5000, n))
    to_time = [(k, epoch + dt.timedelta(milliseconds=a), epoch + dt.timedelta(milliseconds=b), n)
               for k, a, b, n in want]
    norm_got = [(k, a.replace(tzinfo=None) if a.tzinfo else a, b.replace(tzinfo=None) if b.tzinfo else b, n)
                for k, a, b, n in got]
    assert norm_got == sorted(to_time)


# ---------------------------------------------------------------- memory of a task

def test_shop_report_sums_each_level_without_copies_of_its_rows(spark, data_root):
    plan = reports.shop_report(spark, f"{data_root}/odd")._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "Generate" not in plan
