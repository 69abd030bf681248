"""Late-data jobs: lateness audits, watermark progress of merged feeds, watermarked
window counts with late revisions, the late-row route, and self-anchored timers.

The watermark before a click is the largest event time of the clicks that
arrived before it, minus a delay. It is computed exactly, in arrival order
(``ingest_ts``, then ``arrival_seq``), with the bucketed prefix scan: no task
ever holds the whole table. A window closes when the watermark reaches its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_to, ms_to_ts, parse_duration_ms
from eventide.operators import chains, scan
from eventide.operators.scan import Running
from eventide.operators.windows import WE, WS
from eventide.session import checkpoint_dir
from eventide.sources.tables import read_table

ARRIVAL = ["ingest_ts", "arrival_seq"]


def clicks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_clicks")


def with_prior_max(df: DataFrame, value: str = "ts", out: str = "prior_max_ts", when=None) -> DataFrame:
    """Add the largest ``value`` (optionally only of rows matching ``when``) over all earlier arrivals."""
    expr = F.col(value) if when is None else F.when(when, F.col(value))
    return scan.running(df, [], ARRIVAL, [Running(out, "max", expr)], exclusive=True)


def lateness_audit(spark: SparkSession, base: str, delay_ms: int = 2000) -> DataFrame:
    """How far each click trails the latest earlier event time, and whether ``delay_ms`` covers it."""
    out = with_prior_max(clicks(spark, base))
    lag = F.col("prior_max_ts") - F.col("ts")
    return out.select("arrival_seq", "ts", "prior_max_ts", lag.alias("lag_ms"),
                      (lag.isNull() | (lag <= F.lit(delay_ms))).alias("covered"))


LATENESS_AUDIT_SQL = """
SELECT arrival_seq, ts, prior_max_ts, prior_max_ts - ts AS lag_ms,
       coalesce(prior_max_ts - ts <= 2000, true) AS covered
FROM (SELECT *, max(ts) OVER (ORDER BY ingest_ts, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS prior_max_ts FROM page_clicks)
"""


def marker_lateness_audit(spark: SparkSession, base: str, marker_user: str = "guest") -> DataFrame:
    """Clicks behind the completeness marker, where only the marker user's clicks advance it."""
    out = with_prior_max(clicks(spark, base), out="marker_ts", when=F.col("user") == F.lit(marker_user))
    behind = F.coalesce(F.col("ts") < F.col("marker_ts"), F.lit(False))
    return out.select("arrival_seq", "user", "ts", "marker_ts", behind.alias("behind"))


MARKER_LATENESS_AUDIT_SQL = """
SELECT arrival_seq, "user", ts, marker_ts, coalesce(ts < marker_ts, false) AS behind
FROM (SELECT *, max(CASE WHEN "user" = 'guest' THEN ts END)
                OVER (ORDER BY ingest_ts, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS marker_ts
      FROM page_clicks)
"""


def source_lag_audit(spark: SparkSession, base: str, click_delay_ms: int = 2000,
                     sensor_delay_ms: int = 5000) -> DataFrame:
    """Joint watermark of the click and sensor feeds after every arrival, and the feed holding it back."""
    c = clicks(spark, base).select(F.lit("clicks").alias("feed"), "arrival_seq", "ingest_ts",
                                   F.col("ts").alias("ts_ms"))
    s = read_table(spark, base, "sensor_readings").select(
        F.lit("sensors").alias("feed"), "arrival_seq", "ingest_ts", (F.col("ts") * 1000).alias("ts_ms"))
    merged = c.unionByName(s)
    out = scan.running(merged, [], ["ingest_ts", "feed", "arrival_seq"], [
        Running("_cmax", "max", F.when(F.col("feed") == "clicks", F.col("ts_ms"))),
        Running("_smax", "max", F.when(F.col("feed") == "sensors", F.col("ts_ms"))),
    ])
    wc = F.col("_cmax") - F.lit(click_delay_ms)
    ws = F.col("_smax") - F.lit(sensor_delay_ms)
    joint = F.when(wc.isNotNull() & ws.isNotNull(), F.least(wc, ws))
    holder = F.when(joint.isNotNull(), F.when(wc <= ws, F.lit("clicks")).otherwise(F.lit("sensors")))
    return out.select("feed", "arrival_seq", joint.alias("joint_wm_ms"), holder.alias("holder"))


SOURCE_LAG_AUDIT_SQL = """
WITH m AS (
    SELECT 'clicks' AS feed, arrival_seq, ingest_ts, ts AS ts_ms FROM page_clicks
    UNION ALL SELECT 'sensors', arrival_seq, ingest_ts, ts * 1000 FROM sensor_readings
), r AS (
    SELECT feed, arrival_seq,
           max(CASE WHEN feed = 'clicks' THEN ts_ms END) OVER w - 2000 AS wc,
           max(CASE WHEN feed = 'sensors' THEN ts_ms END) OVER w - 5000 AS ws
    FROM m WINDOW w AS (ORDER BY ingest_ts, feed, arrival_seq ROWS UNBOUNDED PRECEDING)
)
SELECT feed, arrival_seq, CASE WHEN wc IS NOT NULL AND ws IS NOT NULL THEN least(wc, ws) END AS joint_wm_ms,
       CASE WHEN wc IS NULL OR ws IS NULL THEN NULL WHEN wc <= ws THEN 'clicks' ELSE 'sensors' END AS holder
FROM r
"""


def classify_lateness(df: DataFrame, size, delay_ms: int, lateness_ms: int) -> DataFrame:
    """Tag each url click with its window and how it arrives relative to the watermark.

    ``_state`` is 'on_time' when the window end is after the watermark at
    arrival, 'revision' when it is late but within the allowed lateness, and
    'dropped' otherwise.
    """
    size_ms = parse_duration_ms(size)
    urls = df.where(F.col("url").isNotNull())
    out = with_prior_max(urls, out="_prior")
    ws = floor_to(F.col("ts"), size_ms)
    wm = F.col("_prior") - F.lit(delay_ms)
    we = F.col("_ws") + F.lit(size_ms)
    state = (F.when(F.col("_prior").isNull() | (we > wm), F.lit("on_time"))
              .when(wm < we + F.lit(lateness_ms), F.lit("revision"))
              .otherwise(F.lit("dropped")))
    return out.withColumn("_ws", ws).withColumn("_state", state)


def watermarked_url_counts(spark: SparkSession, base: str, delay_ms: int = 2000, size: str = "10 seconds") -> DataFrame:
    """Clicks per url per window counted only if they arrive before the watermark passes the window."""
    size_ms = parse_duration_ms(size)
    tagged = classify_lateness(clicks(spark, base), size, delay_ms, 0)
    out = tagged.where(F.col("_state") == "on_time").groupBy("url", "_ws").agg(F.count(F.lit(1)).alias("cnt"))
    return out.select("url", ms_to_ts("_ws").alias(WS), ms_to_ts(F.col("_ws") + size_ms).alias(WE), "cnt")


WATERMARKED_URL_COUNTS_SQL = """
WITH c AS (
    SELECT url, ts - (((ts % 10000) + 10000) % 10000) AS ws,
           max(ts) OVER (ORDER BY ingest_ts, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM page_clicks WHERE url IS NOT NULL
)
SELECT url, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS cnt
FROM c WHERE prior IS NULL OR ws + 10000 > prior - 2000 GROUP BY url, ws
"""


def _window_fire_points(tagged: DataFrame, ends: DataFrame, delay_ms: int) -> DataFrame:
    """For each window end in ``ends`` (column ``_we``), the click at which the watermark first reaches it.

    Only clicks that raise the running maximum move the watermark. They and the
    window ends are put in one order, latest first; the last such click before
    an end is the one that closes it. An end that no click reaches gets null.
    """
    raises = tagged.where(F.col("_prior").isNull() | (F.col("ts") > F.col("_prior")))
    points = (raises.select((F.lit(delay_ms) - F.col("ts")).alias("_v"), F.lit(0).alias("_end"), "arrival_seq",
                            F.lit(None).cast("long").alias("_we"))
              .unionByName(ends.select((-F.col("_we")).alias("_v"), F.lit(1).alias("_end"),
                                       F.lit(None).cast("long").alias("arrival_seq"), "_we")))
    closest = F.when(F.col("_end") == 0, F.struct("_v", "arrival_seq"))
    found = scan.running(points, [], ["_v", "_end"], [Running("_by", "max", closest)])
    return found.where(F.col("_end") == 1).select("_we", F.col("_by.arrival_seq").alias("fired_at_seq"))


def late_url_counts(spark: SparkSession, base: str, delay_ms: int = 2000, lateness_ms: int = 60000,
                    size: str = "10 seconds") -> DataFrame:
    """Per url and window: the on-time result when the watermark passes, then one row per late click.

    The on-time row fires at the click whose event time first moves the
    watermark to the window end (null when input ends first) and counts the
    on-time clicks. Each late click within the allowed lateness adds itself and
    emits a revision with the count so far.
    """
    size_ms = parse_duration_ms(size)
    tagged = classify_lateness(clicks(spark, base), size, delay_ms, lateness_ms)
    checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    on_time = (tagged.where(F.col("_state") == "on_time").groupBy("url", "_ws")
                     .agg(F.count(F.lit(1)).alias("_base")))
    ends = on_time.select((F.col("_ws") + F.lit(size_ms)).alias("_we")).distinct()
    fires = _window_fire_points(tagged, ends, delay_ms)
    fired = (on_time.join(fires, on_time["_ws"] + F.lit(size_ms) == fires["_we"], "left")
                    .select("url", "_ws", F.col("_base").alias("cnt"), "fired_at_seq"))
    late = tagged.where(F.col("_state") == "revision")
    late = scan.running(late, ["url", "_ws"], ARRIVAL, [Running("_k", "count", F.lit(1))])
    revisions = (late.join(on_time, ["url", "_ws"], "left")
                     .select("url", "_ws", (F.coalesce("_base", F.lit(0)) + F.col("_k")).alias("cnt"),
                             F.col("arrival_seq").alias("fired_at_seq")))
    out = fired.unionByName(revisions)
    return out.select("url", ms_to_ts("_ws").alias(WS), ms_to_ts(F.col("_ws") + size_ms).alias(WE),
                      "cnt", "fired_at_seq")


LATE_URL_COUNTS_SQL = """
WITH c AS (
    SELECT arrival_seq, ingest_ts, url, ts, ts - (((ts % 10000) + 10000) % 10000) AS ws,
           max(ts) OVER (ORDER BY ingest_ts, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
           max(ts) OVER (ORDER BY ingest_ts, arrival_seq ROWS UNBOUNDED PRECEDING) AS upto
    FROM page_clicks WHERE url IS NOT NULL
), t AS (
    SELECT *, CASE WHEN prior IS NULL OR ws + 10000 > prior - 2000 THEN 'on_time'
                   WHEN prior - 2000 < ws + 10000 + 60000 THEN 'revision' ELSE 'dropped' END AS state
    FROM c
), base AS (
    SELECT url, ws, count(*) AS n FROM t WHERE state = 'on_time' GROUP BY url, ws
), fire AS (
    SELECT b.url, b.ws, b.n,
           (SELECT arrival_seq FROM c c2 WHERE c2.upto - 2000 >= b.ws + 10000
             ORDER BY c2.ingest_ts, c2.arrival_seq LIMIT 1) AS fired_at_seq
    FROM base b
), rev AS (
    SELECT url, ws, arrival_seq,
           count(*) OVER (PARTITION BY url, ws ORDER BY ingest_ts, arrival_seq ROWS UNBOUNDED PRECEDING) AS k
    FROM t WHERE state = 'revision'
)
SELECT url, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       n AS cnt, fired_at_seq FROM fire
UNION ALL
SELECT r.url, make_timestamp(r.ws * 1000), make_timestamp((r.ws + 10000) * 1000), coalesce(b.n, 0) + r.k,
       r.arrival_seq
FROM rev r LEFT JOIN base b ON r.url = b.url AND r.ws = b.ws
"""


def late_rows_route(spark: SparkSession, base: str, delay_ms: int = 2000, lateness_ms: int = 60000,
                    size: str = "10 seconds") -> DataFrame:
    """Clicks too late even for a revision: ``prior_max - delay >= window_end + lateness``."""
    size_ms = parse_duration_ms(size)
    tagged = classify_lateness(clicks(spark, base), size, delay_ms, lateness_ms)
    return (tagged.where(F.col("_state") == "dropped")
                  .select("arrival_seq", "user", "url", "ts", ms_to_ts(F.col("_ws") + size_ms).alias(WE)))


LATE_ROWS_ROUTE_SQL = """
SELECT arrival_seq, "user", url, ts, make_timestamp((ws + 10000) * 1000) AS window_end
FROM (SELECT *, ts - (((ts % 10000) + 10000) % 10000) AS ws,
             max(ts) OVER (ORDER BY ingest_ts, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM page_clicks WHERE url IS NOT NULL)
WHERE prior - 2000 >= ws + 10000 + 60000
"""


# ---------------------------------------------------------------- self-anchored timers

def periodic_pv(spark: SparkSession, base: str, d_ms: int = 10000) -> DataFrame:
    """Each user's all-time count, reported ``d`` after the first click following the previous report.

    Anchors form a chain per user (the next anchor is the first click time
    after ``anchor + d``), walked with :func:`chains.walk`.
    """
    df = clicks(spark, base).where(F.col("user").isNotNull())
    per_ts = df.groupBy("user", "ts").agg(F.count(F.lit(1)).alias("_n"))
    # clicks strictly before each distinct time, per user
    with_lt = scan.running(per_ts, ["user"], ["ts"], [Running("_lt", "sum", F.col("_n"))], exclusive=True)
    with_lt = with_lt.withColumn("_lt", F.coalesce("_lt", F.lit(0)))
    probes = with_lt.select("user", "ts", (F.col("ts") + F.lit(d_ms)).alias("_fire"))
    nxt = chains.first_after(with_lt, probes, ["user"], "ts", "_fire",
                             F.struct(F.col("ts").alias("t"), F.col("_lt").alias("lt")))
    nodes = nxt.select("user", F.col("ts").alias("id"), F.col("_next.t").alias("next_id"),
                       F.col("_next.lt").alias("_lt_next"))
    nodes = nodes.checkpoint(eager=True)
    starts = per_ts.groupBy("user").agg(F.min("ts").alias("id"))
    anchors = chains.walk(nodes.select("user", "id", "next_id"), starts, ["user"])
    totals = per_ts.groupBy("user").agg(F.sum("_n").alias("_total"))
    out = (anchors.join(nodes, ["user", "id"]).join(totals, "user")
                  .select("user", (F.col("id") + F.lit(d_ms)).alias("fire_ts"),
                          F.coalesce(F.col("_lt_next"), F.col("_total")).cast("long").alias("pv")))
    return out


PERIODIC_PV_SQL = """
WITH RECURSIVE c AS (SELECT "user", ts FROM page_clicks WHERE "user" IS NOT NULL),
chain(u, anchor) AS (
    SELECT "user", min(ts) FROM c GROUP BY "user"
    UNION ALL
    SELECT ch.u, (SELECT min(ts) FROM c WHERE c."user" = ch.u AND c.ts > ch.anchor + 10000)
    FROM chain ch WHERE ch.anchor IS NOT NULL
)
SELECT u AS "user", anchor + 10000 AS fire_ts,
       (SELECT count(*) FROM c WHERE c."user" = chain.u AND c.ts <= chain.anchor + 10000) AS pv
FROM chain WHERE anchor IS NOT NULL
"""


def rising_temperature_alert(spark: SparkSession, base: str, wait: str = "1 second",
                             time_col: str = "ingest_ts") -> DataFrame:
    """Alert ``wait`` after a rise that no fall cancels in time; then wait for the next rise.

    Falls cut each sensor's readings into segments. Within a segment the
    pending deadlines form a chain: from a rise at ``t`` the next one to set a
    deadline is the first rise after ``t + wait``. A deadline alerts unless the
    segment's closing fall comes at or before it.
    """
    wait_us = parse_duration_ms(wait) * 1000
    df = (read_table(spark, base, "sensor_readings").where(F.col("temperature").isNotNull())
          .withColumn("_us", F.unix_micros(time_col)))
    order = [time_col, "arrival_seq"]
    prev = scan.previous(df, ["sensor_id"], order, ["temperature"])
    cmp = (F.when(F.col("prev_temperature").isNull(), F.lit("first"))
            .when(F.col("temperature") > F.col("prev_temperature"), F.lit("rise"))
            .when(F.col("temperature") < F.col("prev_temperature"), F.lit("fall"))
            .otherwise(F.lit("same")))
    tagged = prev.withColumn("_cmp", cmp)
    tagged = scan.running(tagged, ["sensor_id"], order,
                          [Running("_seg", "count", F.when(F.col("_cmp") == "fall", F.lit(1)))], exclusive=True)
    checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    keys = ["sensor_id", "_seg"]
    rises = tagged.where(F.col("_cmp") == "rise").select(*keys, "_us", "arrival_seq")
    closing = (tagged.where(F.col("_cmp") == "fall").select(*keys, F.col("_us").alias("_fall_us")))
    probes = rises.withColumn("_dl", F.col("_us") + F.lit(wait_us))
    nxt = chains.first_after(rises, probes, keys, "_us", "_dl",
                             F.struct(F.col("_us").alias("t"), F.col("arrival_seq").alias("s")))
    nodes = nxt.select(*keys, F.col("arrival_seq").alias("id"), F.col("_next.s").alias("next_id"), "_dl")
    nodes = nodes.checkpoint(eager=True)
    starts = (rises.groupBy(*keys).agg(F.min(F.struct("_us", "arrival_seq")).alias("_f"))
                   .select(*keys, F.col("_f.arrival_seq").alias("id")))
    anchors = chains.walk(nodes.select(*keys, "id", "next_id"), starts, keys)
    out = anchors.join(nodes, keys + ["id"]).join(closing, keys, "left")
    fired = out.where(F.col("next_id").isNotNull() | F.col("_fall_us").isNull() | (F.col("_fall_us") > F.col("_dl")))
    return fired.select("sensor_id", F.timestamp_micros("_dl").alias("alert_at"))
