"""Click-stream jobs over ``page_clicks``: windowed counts, reach, rankings,
projections, routing, user-defined functions, and the order/click joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import udfs
from eventide.functions.time import ms_to_ts
from eventide.operators import joins, ranking, scan, transforms, windows
from eventide.operators.windows import WE, WS, Agg, count_rows
from eventide.sources.tables import read_table

ARRIVAL = ["ingest_ts", "arrival_seq"]


def clicks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_clicks")


def _bounds_sql(expr_ms: str, size_ms: int) -> str:
    return (f"make_timestamp(({expr_ms}) * 1000) AS window_start, "
            f"make_timestamp(({expr_ms} + {size_ms}) * 1000) AS window_end")


def _floor_sql(c: str, size: int) -> str:
    return f"({c} - ((({c}) % {size}) + {size}) % {size})"


# ---------------------------------------------------------------- windowed counts

def window_uv(spark: SparkSession, base: str, size: str = "5 seconds") -> DataFrame:
    """Exact distinct users per tumbling window; a window of only null users has uv 0."""
    out = windows.tumble_distinct_count(clicks(spark, base), "ts", size, "user")
    return out.select(WS, WE, "uv")


WINDOW_UV_SQL = f"""
SELECT {_bounds_sql('ws', 5000)}, count(DISTINCT "user") AS uv
FROM (SELECT {_floor_sql('ts', 5000)} AS ws, "user" FROM page_clicks) GROUP BY ws
"""


def window_pv_per_uv(spark: SparkSession, base: str, size: str = "10 seconds",
                     slide: str = "2 seconds") -> DataFrame:
    """Views, distinct users and truncated views per user for each sliding window."""
    df = clicks(spark, base)
    pv = windows.hop_agg(df, "ts", size, slide, [], [count_rows("pv")])
    uv = windows.hop_distinct_count(df, "ts", size, slide, "user")
    out = pv.join(uv, [WS, WE], "left").withColumn("uv", F.coalesce("uv", F.lit(0)))
    return out.select(WS, WE, "pv", "uv",
                      udfs.truncated_div(F.col("pv"), F.col("uv")).alias("pv_per_uv"))


WINDOW_PV_PER_UV_SQL = f"""
WITH w AS (
    SELECT unnest(generate_series({_floor_sql('ts', 2000)} - 8000, {_floor_sql('ts', 2000)}, 2000)) AS ws,
           "user" FROM page_clicks
)
SELECT {_bounds_sql('ws', 10000)}, count(*) AS pv, count(DISTINCT "user") AS uv,
       CASE WHEN count(DISTINCT "user") = 0 THEN NULL
            ELSE CAST(count(*) // count(DISTINCT "user") AS BIGINT) END AS pv_per_uv
FROM w GROUP BY ws
"""


def url_view_count(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    """Clicks per url per tumbling window; null urls ignored."""
    df = clicks(spark, base).where(F.col("url").isNotNull())
    return windows.tumble_agg(df, "ts", size, ["url"], [count_rows()]).select("url", WS, WE, "cnt")


URL_VIEW_COUNT_SQL = f"""
SELECT url, {_bounds_sql('ws', 10000)}, count(*) AS cnt
FROM (SELECT url, {_floor_sql('ts', 10000)} AS ws FROM page_clicks WHERE url IS NOT NULL)
GROUP BY url, ws
"""


def avg_timestamp_tumbling(spark: SparkSession, base: str, size: str = "5 seconds") -> DataFrame:
    """Truncated mean click timestamp per user per tumbling window, summed as decimals."""
    df = clicks(spark, base).where(F.col("user").isNotNull())
    out = windows.tumble_agg(df, "ts", size, ["user"],
                             [Agg("_sum", "sum", F.col("ts").cast("decimal(38,0)")), count_rows("_n")])
    return out.select("user", WS, WE, udfs.truncated_div(F.col("_sum"), F.col("_n")).alias("avg_ts"))


AVG_TIMESTAMP_TUMBLING_SQL = f"""
SELECT "user", {_bounds_sql('ws', 5000)},
       CAST(sum(CAST(ts AS HUGEINT)) // count(*) AS BIGINT) AS avg_ts
FROM (SELECT "user", ts, {_floor_sql('ts', 5000)} AS ws FROM page_clicks WHERE "user" IS NOT NULL)
GROUP BY "user", ws
"""


def hop_count(spark: SparkSession, base: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Clicks per url per sliding window; null urls ignored."""
    df = clicks(spark, base).where(F.col("url").isNotNull())
    return windows.hop_agg(df, "ts", size, slide, ["url"], [count_rows()]).select("url", WS, WE, "cnt")


HOP_COUNT_SQL = f"""
SELECT url, {_bounds_sql('ws', 10000)}, count(*) AS cnt
FROM (SELECT url, unnest(generate_series({_floor_sql('ts', 5000)} - 5000, {_floor_sql('ts', 5000)}, 5000)) AS ws
      FROM page_clicks WHERE url IS NOT NULL)
GROUP BY url, ws
"""


def hop_count_every_4s(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per url over 10-second windows sliding every 4 seconds.

    The slide does not divide the size, so a click falls in two or three
    windows; panes of gcd(size, slide) = 2 s carry the partial counts.
    """
    return hop_count(spark, base, "10 seconds", "4 seconds")


HOP_COUNT_EVERY_4S_SQL = f"""
SELECT url, {_bounds_sql('ws', 10000)}, count(*) AS cnt
FROM (SELECT url, ts, unnest(generate_series({_floor_sql('ts', 4000)} - 8000, {_floor_sql('ts', 4000)}, 4000)) AS ws
      FROM page_clicks WHERE url IS NOT NULL)
WHERE ws + 10000 > ts
GROUP BY url, ws
"""


def cumulate_count(spark: SparkSession, base: str, period: str = "10 seconds", step: str = "5 seconds") -> DataFrame:
    """Clicks per user from each period start to each step end."""
    df = clicks(spark, base).where(F.col("user").isNotNull())
    return windows.cumulate_agg(df, "ts", period, step, ["user"], [count_rows()]).select("user", WS, WE, "cnt")


CUMULATE_COUNT_SQL = f"""
SELECT "user", make_timestamp(ps * 1000) AS window_start, make_timestamp(we * 1000) AS window_end, count(*) AS cnt
FROM (SELECT "user", {_floor_sql('ts', 10000)} AS ps,
             unnest(generate_series({_floor_sql('ts', 5000)} + 5000, {_floor_sql('ts', 10000)} + 10000, 5000)) AS we
      FROM page_clicks WHERE "user" IS NOT NULL)
GROUP BY "user", ps, we
"""


def session_count(spark: SparkSession, base: str, gap: str = "30 minutes") -> DataFrame:
    """Per-user sessions split by ``gap`` of inactivity: bounds and size."""
    df = clicks(spark, base).where(F.col("user").isNotNull()).withColumn("_t", ms_to_ts("ts"))
    out = windows.session_agg(df, "_t", gap, ["user"], [F.count(F.lit(1)).alias("cnt")])
    return out.select("user", F.col(WS).alias("session_start"), F.col(WE).alias("session_end"), "cnt")


SESSION_COUNT_SQL = """
WITH o AS (
    SELECT "user", ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts) <= 1800000
                            THEN 0 ELSE 1 END AS brk
    FROM page_clicks WHERE "user" IS NOT NULL
), s AS (
    SELECT "user", ts, sum(brk) OVER (PARTITION BY "user" ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o
)
SELECT "user", make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp((max(ts) + 1800000) * 1000) AS session_end, count(*) AS cnt
FROM s GROUP BY "user", sid
"""


def arrival_time_windows(spark: SparkSession, base: str, time_col: str = "ingest_ts") -> DataFrame:
    """Clicks per user in tumbling, sliding and session windows on arrival time."""
    df = clicks(spark, base).where(F.col("user").isNotNull()).withColumn("_us", F.unix_micros(time_col))
    tumble = windows.tumble_agg(df, "_us", "10 seconds", ["user"], [count_rows()], unit="us")
    hop = windows.hop_agg(df, "_us", "10 seconds", "5 seconds", ["user"], [count_rows()], unit="us")
    sess = windows.session_agg(df, time_col, "10 seconds", ["user"], [F.count(F.lit(1)).alias("cnt")])
    cols = ["user", WS, WE, "cnt"]
    return (tumble.select(F.lit("tumble").alias("kind"), *cols)
            .unionByName(hop.select(F.lit("hop").alias("kind"), *cols))
            .unionByName(sess.select(F.lit("session").alias("kind"), *cols)))


ARRIVAL_TIME_WINDOWS_SQL = f"""
WITH c AS (SELECT "user", epoch_us(ingest_ts) AS us FROM page_clicks WHERE "user" IS NOT NULL),
o AS (SELECT "user", us, CASE WHEN us - lag(us) OVER (PARTITION BY "user" ORDER BY us) <= 10000000
                              THEN 0 ELSE 1 END AS brk FROM c),
s AS (SELECT "user", us, sum(brk) OVER (PARTITION BY "user" ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT 'tumble' AS kind, "user", make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS cnt
FROM (SELECT "user", {_floor_sql('us', 10000000)} AS ws FROM c) GROUP BY "user", ws
UNION ALL
SELECT 'hop', "user", make_timestamp(ws), make_timestamp(ws + 10000000), count(*)
FROM (SELECT "user", unnest(generate_series({_floor_sql('us', 5000000)} - 5000000, {_floor_sql('us', 5000000)},
                                            5000000)) AS ws FROM c) GROUP BY "user", ws
UNION ALL
SELECT 'session', "user", make_timestamp(min(us)), make_timestamp(max(us) + 10000000), count(*)
FROM s GROUP BY "user", sid
"""


def window_early_results(spark: SparkSession, base: str, size: str = "5 seconds") -> DataFrame:
    """Growing count per url and tumbling window at every click, in arrival order."""
    df = clicks(spark, base).where(F.col("url").isNotNull()).withColumn(
        "_ws", windows.tumble_start("ts", size))
    out = scan.running(df, ["url", "_ws"], ARRIVAL, [scan.Running("cnt", "count", F.lit(1))])
    size_ms = windows.parse_duration_ms(size)
    return out.select("arrival_seq", "url", ms_to_ts("_ws").alias(WS),
                      ms_to_ts(F.col("_ws") + size_ms).alias(WE), "cnt")


WINDOW_EARLY_RESULTS_SQL = f"""
SELECT arrival_seq, url, {_bounds_sql('ws', 5000)},
       count(*) OVER (PARTITION BY url, ws ORDER BY ingest_ts, arrival_seq ROWS UNBOUNDED PRECEDING) AS cnt
FROM (SELECT *, {_floor_sql('ts', 5000)} AS ws FROM page_clicks WHERE url IS NOT NULL)
"""


# ---------------------------------------------------------------- rankings

def topn_users_tumbling(spark: SparkSession, base: str, n: int = 2, size: str = "10 seconds") -> DataFrame:
    """The ``n`` users with most url clicks per tumbling window; ties to the smaller user."""
    df = clicks(spark, base).where(F.col("user").isNotNull())
    counts = windows.tumble_agg(df, "ts", size, ["user"], [Agg("cnt", "count", "url")])
    ranked = ranking.top_n(counts, [WS], [F.desc("cnt"), F.asc("user")], n)
    return ranked.select(WS, WE, "rank", "user", "cnt")


TOPN_USERS_TUMBLING_SQL = f"""
WITH c AS (SELECT ws, "user", count(url) AS cnt
           FROM (SELECT {_floor_sql('ts', 10000)} AS ws, "user", url FROM page_clicks WHERE "user" IS NOT NULL)
           GROUP BY ws, "user"),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, "user") AS rnk FROM c)
SELECT {_bounds_sql('ws', 10000)}, CAST(rnk AS INTEGER) AS rank, "user", cnt FROM r WHERE rnk <= 2
"""


def topn_urls_sliding(spark: SparkSession, base: str, n: int = 5, size: str = "10 seconds",
                      slide: str = "5 seconds") -> DataFrame:
    """The ``n`` most clicked urls per sliding window, ranked once on complete counts."""
    df = clicks(spark, base).where(F.col("url").isNotNull())
    counts = windows.hop_agg(df, "ts", size, slide, ["url"], [count_rows()])
    ranked = ranking.top_n(counts, [WS], [F.desc("cnt"), F.asc("url")], n)
    return ranked.select(WS, WE, "rank", "url", "cnt")


TOPN_URLS_SLIDING_SQL = f"""
WITH c AS (SELECT ws, url, count(*) AS cnt
           FROM (SELECT url, unnest(generate_series({_floor_sql('ts', 5000)} - 5000, {_floor_sql('ts', 5000)}, 5000)) AS ws
                 FROM page_clicks WHERE url IS NOT NULL) GROUP BY ws, url),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS rnk FROM c)
SELECT {_bounds_sql('ws', 10000)}, CAST(rnk AS INTEGER) AS rank, url, cnt FROM r WHERE rnk <= 5
"""


def topn_urls_sliding_top3(spark: SparkSession, base: str) -> DataFrame:
    """The 3 most clicked urls per 10-second window sliding every 5 seconds (the one-report-per-window form)."""
    return topn_urls_sliding(spark, base, 3)


TOPN_URLS_SLIDING_TOP3_SQL = TOPN_URLS_SLIDING_SQL.replace("WHERE rnk <= 5", "WHERE rnk <= 3")


def topn_users_global(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The ``n`` users with most url clicks over all input."""
    df = clicks(spark, base).where(F.col("user").isNotNull())
    counts = df.groupBy("user").agg(F.count("url").alias("cnt"))
    return ranking.top_n_global(counts, [F.desc("cnt"), F.asc("user")], n).select("rank", "user", "cnt")


TOPN_USERS_GLOBAL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, "user") AS INTEGER) AS rank, "user", cnt
FROM (SELECT "user", count(url) AS cnt FROM page_clicks WHERE "user" IS NOT NULL GROUP BY "user")
ORDER BY cnt DESC, "user" LIMIT 2
"""


def udtagg_top2(spark: SparkSession, base: str, size: str = "10 seconds", n: int = 2) -> DataFrame:
    """The two largest per-user click counts per window as (value, rank); equal counts both count."""
    df = clicks(spark, base).where(F.col("user").isNotNull())
    counts = windows.tumble_agg(df, "ts", size, ["user"], [count_rows("value")])
    ranked = ranking.top_n(counts, [WS], [F.desc("value"), F.asc("user")], n)
    return ranked.select(WS, WE, "value", "rank")


UDTAGG_TOP2_SQL = f"""
WITH c AS (SELECT ws, "user", count(*) AS value
           FROM (SELECT {_floor_sql('ts', 10000)} AS ws, "user" FROM page_clicks WHERE "user" IS NOT NULL)
           GROUP BY ws, "user"),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY value DESC, "user") AS rnk FROM c)
SELECT {_bounds_sql('ws', 10000)}, value, CAST(rnk AS INTEGER) AS rank FROM r WHERE rnk <= 2
"""


def user_click_count(spark: SparkSession, base: str) -> DataFrame:
    """SQL group count: clicks with a url per user; null users form one group."""
    clicks(spark, base).createOrReplaceTempView("page_clicks_v")
    return spark.sql("SELECT user, count(url) AS cnt FROM page_clicks_v GROUP BY user")


USER_CLICK_COUNT_SQL = 'SELECT "user", count(url) AS cnt FROM page_clicks GROUP BY "user"'


# ---------------------------------------------------------------- projections and routing

def render_click_records(spark: SparkSession, base: str) -> DataFrame:
    """Each click as the text line the sinks deliver."""
    return clicks(spark, base).select("arrival_seq", transforms.render_event().alias("line"))


RENDER_CLICK_RECORDS_SQL = """
SELECT arrival_seq,
       'Event{user=''' || coalesce("user", 'null') || ''', url=''' || coalesce(url, 'null') ||
       ''', timestamp=' || strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S.%g') || '}' AS line
FROM page_clicks
"""


def keyword_filter(spark: SparkSession, base: str, keyword: str = "home") -> DataFrame:
    """Clicks whose url contains ``keyword`` literally (case-sensitive)."""
    return transforms.filter_contains(clicks(spark, base), "url", keyword).select("arrival_seq", "user", "url", "ts")


KEYWORD_FILTER_SQL = "SELECT arrival_seq, \"user\", url, ts FROM page_clicks WHERE contains(url, 'home')"


def project_and_filter(spark: SparkSession, base: str, name: str = "guest") -> DataFrame:
    """One user's clicks with fields selected, renamed and reordered: (page, visitor, event_ms, arrival_seq)."""
    picked = clicks(spark, base).where(F.col("user") == F.lit(name))
    return picked.select(F.col("url").alias("page"), F.col("user").alias("visitor"),
                         F.col("ts").alias("event_ms"), "arrival_seq")


PROJECT_AND_FILTER_SQL = """
SELECT url AS page, "user" AS visitor, ts AS event_ms, arrival_seq FROM page_clicks WHERE "user" = 'guest'
"""


def derive_event_time_seconds(spark: SparkSession, base: str) -> DataFrame:
    """Clicks with an event-time column at whole seconds: epoch ms divided down, the milliseconds dropped."""
    df = clicks(spark, base)
    secs = F.floor(F.col("ts") / F.lit(1000))
    return df.select("arrival_seq", "user", "url", "ts", F.timestamp_seconds(secs).alias("event_time"))


DERIVE_EVENT_TIME_SECONDS_SQL = """
SELECT arrival_seq, "user", url, ts, make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS event_time
FROM page_clicks
"""


def click_sql_view_query(spark: SparkSession, base: str, name: str = "guest") -> DataFrame:
    """Register clicks as a view, select one user's clicks in SQL, continue as a DataFrame."""
    return transforms.sql_over_view(
        clicks(spark, base), "clicks_view",
        "SELECT url, user, arrival_seq FROM clicks_view WHERE user = :name", {"name": name})


CLICK_SQL_VIEW_QUERY_SQL = "SELECT url, \"user\", arrival_seq FROM page_clicks WHERE \"user\" = 'guest'"


def flatmap_fields(spark: SparkSession, base: str, name: str = "guest") -> DataFrame:
    """One text row per field: user and url for ``name``; user, url and ts for everyone else."""
    return transforms.flatmap_fields(clicks(spark, base), name)


FLATMAP_FIELDS_SQL = """
SELECT arrival_seq, 0 AS pos, "user" AS value FROM page_clicks
UNION ALL SELECT arrival_seq, 1, url FROM page_clicks
UNION ALL SELECT arrival_seq, 2, CAST(ts AS VARCHAR) FROM page_clicks WHERE "user" IS DISTINCT FROM 'guest'
"""


def conditional_fanout(spark: SparkSession, base: str, once_user: str = "guest",
                       twice_user: str = "Guest") -> DataFrame:
    """The user name once or twice for two named users, then the rendered click."""
    return transforms.conditional_fanout(clicks(spark, base), once_user, twice_user)


CONDITIONAL_FANOUT_SQL = """
WITH r AS (""" + RENDER_CLICK_RECORDS_SQL + """), c AS (
    SELECT p.arrival_seq, p."user", r.line,
           CASE WHEN p."user" = 'guest' THEN 1 WHEN p."user" = 'Guest' THEN 2 ELSE 0 END AS k
    FROM page_clicks p JOIN r USING (arrival_seq)
)
SELECT arrival_seq, 0 AS pos, "user" AS value FROM c WHERE k >= 1
UNION ALL SELECT arrival_seq, 1, "user" FROM c WHERE k = 2
UNION ALL SELECT arrival_seq, k, line FROM c
"""


def route_by_user(spark: SparkSession, base: str, names: tuple[str, ...] = ("guest", "Guest")) -> DataFrame:
    """Whole click rows routed to the first listed user name that matches, else 'main'."""
    return transforms.route_by_value(clicks(spark, base), "user", list(names)).select(
        "arrival_seq", "user", "url", "ts", "route")


ROUTE_BY_USER_SQL = """
SELECT arrival_seq, "user", url, ts,
       CASE WHEN "user" = 'guest' THEN 'guest' WHEN "user" = 'Guest' THEN 'Guest' ELSE 'main' END AS route
FROM page_clicks
"""


def union_click_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Two click feeds of one type merged, duplicates kept, each row tagged with its feed."""
    from eventide.sources import ingest
    a = clicks(spark, base).select(F.lit("page_clicks").alias("feed"), F.col("arrival_seq").alias("src_id"),
                                   "user", "url", "ts")
    lines = ingest.parse_click_csv(read_table(spark, base, "click_lines")).where("valid")
    b = lines.select(F.lit("click_lines").alias("feed"), F.col("line_no").alias("src_id"), "user", "url", "ts")
    return transforms.union_all([a, b])


def merge_sensor_click_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Sensor readings and clicks as one tagged event table (connect and co-map)."""
    s = read_table(spark, base, "sensor_readings").select(
        F.lit("sensor").alias("kind"), F.col("arrival_seq").alias("src_id"), F.col("sensor_id").alias("entity"),
        (F.col("ts") * 1000).alias("ts_ms"), F.col("temperature").alias("number"))
    c = clicks(spark, base).select(
        F.lit("click").alias("kind"), F.col("arrival_seq").alias("src_id"), F.col("user").alias("entity"),
        F.col("ts").alias("ts_ms"), F.col("url").alias("text"))
    return transforms.connect_comap(s, c).select("kind", "src_id", "entity", "ts_ms", "number", "text")


MERGE_SENSOR_CLICK_FEEDS_SQL = """
SELECT 'sensor' AS kind, arrival_seq AS src_id, sensor_id AS entity, ts * 1000 AS ts_ms,
       temperature AS number, CAST(NULL AS VARCHAR) AS text FROM sensor_readings
UNION ALL
SELECT 'click', arrival_seq, "user", ts, CAST(NULL AS DOUBLE), url FROM page_clicks
"""


# ---------------------------------------------------------------- user-defined functions

def udf_string_hash(spark: SparkSession, base: str) -> DataFrame:
    """The 32-bit UTF-16 string hash of every click's user; also registered for SQL."""
    udfs.register(spark)
    return clicks(spark, base).select("arrival_seq", "user", udfs.string_hash("user").alias("hash"))


def udtf_split(spark: SparkSession, base: str) -> DataFrame:
    """Each click's url split at '?' into (pos, word, length) rows joined to the click."""
    udfs.register(spark)
    out = udfs.split_words(clicks(spark, base).where(F.col("url").isNotNull()), "url")
    return out.select("arrival_seq", "user", "url", "pos", "word", "length")


def udaf_weighted_avg(spark: SparkSession, base: str, weight=None) -> DataFrame:
    """Weighted mean click timestamp per user (null users one group), truncated."""
    udfs.register(spark)
    w = F.lit(1) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    return clicks(spark, base).groupBy("user").agg(udfs.weighted_avg(F.col("ts"), w).alias("weighted_avg"))


UDAF_WEIGHTED_AVG_SQL = """
SELECT "user", CAST(sum(CAST(ts AS HUGEINT)) // count(*) AS BIGINT) AS weighted_avg FROM page_clicks GROUP BY "user"
"""


# ---------------------------------------------------------------- joins

def orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_orders")


def order_click_interval_join(spark: SparkSession, base: str, lower_ms: int = -5000,
                              upper_ms: int = 10000) -> DataFrame:
    """Each order with the same user's clicks from 5 s before to 10 s after it (inclusive)."""
    o = orders(spark, base).select("order_id", "user", F.col("ts").alias("order_ts"))
    c = clicks(spark, base).select(F.col("user").alias("c_user"), F.col("arrival_seq").alias("click_seq"),
                                   "url", F.col("ts").alias("click_ts"))
    out = joins.interval_join(o, c, "user", "c_user", "order_ts", "click_ts", lower_ms, upper_ms)
    return out.select("order_id", "user", "order_ts", "click_seq", "url", "click_ts")


ORDER_CLICK_INTERVAL_JOIN_SQL = """
SELECT o.order_id, o."user", o.ts AS order_ts, c.arrival_seq AS click_seq, c.url, c.ts AS click_ts
FROM user_orders o JOIN page_clicks c ON o."user" = c."user"
 AND c.ts BETWEEN o.ts - 5000 AND o.ts + 10000
"""


def window_join(spark: SparkSession, base: str, size: str = "5 seconds") -> DataFrame:
    """All (order, click) pairs of one user within the same tumbling window."""
    o = orders(spark, base)
    c = clicks(spark, base)
    out = joins.window_join(o.select("order_id", "user", "ts"),
                            c.select(F.col("arrival_seq").alias("click_seq"), F.col("user").alias("c_user"),
                                     F.col("ts").alias("c_ts")),
                            "user", "c_user", "ts", "c_ts", size)
    return out.select(WS, WE, "order_id", "click_seq", "user")


WINDOW_JOIN_SQL = f"""
SELECT {_bounds_sql(_floor_sql('o.ts', 5000), 5000)}, o.order_id, c.arrival_seq AS click_seq, o."user"
FROM user_orders o JOIN page_clicks c ON o."user" = c."user"
 AND {_floor_sql('o.ts', 5000)} = {_floor_sql('c.ts', 5000)}
"""


def window_cogroup(spark: SparkSession, base: str, size: str = "5 seconds") -> DataFrame:
    """Per user and tumbling window, the sorted order ids and click sequence numbers."""
    o = orders(spark, base).select("user", "ts", F.col("order_id").alias("_v"))
    c = clicks(spark, base).where(F.col("user").isNotNull()).select("user", "ts", F.col("arrival_seq").alias("_v"))
    out = joins.cogroup_window(o, c, "user", "ts", "_v", "_v", size, "order_ids", "click_seqs")
    return out.select("user", WS, WE, "order_ids", "click_seqs")


def full_history_join(spark: SparkSession, base: str) -> DataFrame:
    """Every (app payment, provider confirmation) pair with equal order id; no time bound."""
    a = read_table(spark, base, "app_payments").select("order_id", F.col("ts").alias("app_ts"))
    p = read_table(spark, base, "provider_payments").select(
        "order_id", F.col("ts").alias("provider_ts"), F.col("status").alias("provider_status"))
    return a.join(p, "order_id", "inner").select("order_id", "app_ts", "provider_ts", "provider_status")


FULL_HISTORY_JOIN_SQL = """
SELECT a.order_id, a.ts AS app_ts, p.ts AS provider_ts, p.status AS provider_status
FROM app_payments a JOIN provider_payments p ON a.order_id = p.order_id
"""


# ---------------------------------------------------------------- follow-ups

def event_time_followups(spark: SparkSession, base: str, d_ms: int = 10000) -> DataFrame:
    """One follow-up per distinct (user, ts + d): the batch result of an event-time timer per click."""
    df = clicks(spark, base).where(F.col("user").isNotNull())
    return df.select("user", (F.col("ts") + d_ms).alias("fire_ts")).distinct()


EVENT_TIME_FOLLOWUPS_SQL = """
SELECT DISTINCT "user", ts + 10000 AS fire_ts FROM page_clicks WHERE "user" IS NOT NULL
"""


def arrival_time_followups(spark: SparkSession, base: str, d: str = "10 seconds",
                           clock: str = "ingest_ts") -> DataFrame:
    """One follow-up per distinct (user, arrival + d): the batch result of a processing-time timer."""
    df = clicks(spark, base).where(F.col("user").isNotNull())
    us = windows.parse_duration_ms(d) * 1000
    return df.select("user", F.timestamp_micros(F.unix_micros(clock) + F.lit(us)).alias("fire_at")).distinct()


ARRIVAL_TIME_FOLLOWUPS_SQL = """
SELECT DISTINCT "user", make_timestamp(epoch_us(ingest_ts) + 10000000) AS fire_at
FROM page_clicks WHERE "user" IS NOT NULL
"""
