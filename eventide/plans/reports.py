"""Reports over the raw logs: shop activity, hourly temperatures, page outages and the pages where visits begin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import ms_to_ts
from eventide.operators.scan import Running, running
from eventide.operators.transforms import union_all
from eventide.operators.windows import session_agg
from eventide.sources.ingest import parse_access_log
from eventide.sources.tables import read_table

COUNTED = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
LEVELS = {"day_category": ("day", "category_id"), "day": ("day",), "category": ("category_id",), "all": ()}


def shop_report(spark: SparkSession, base: str) -> DataFrame:
    """Actions and distinct shoppers per day and category, with totals per day, per category and overall.

    Actions are first summed per day, category and shopper, so the totals are made from those sums and a
    shopper of a level is one row of it: no task holds all shoppers of a busy category. Each level is summed
    by tasks of its own.
    """
    log = read_table(spark, base, "user_behavior").where(F.col("behavior").isin(*COUNTED.values()))
    sums = [F.sum(c).alias(c) for c in COUNTED]
    one = log.groupBy(F.to_date(F.timestamp_seconds("ts")).alias("day"), "category_id", "user_id").agg(
        *[F.count_if(F.col("behavior") == b).alias(c) for c, b in COUNTED.items()])
    levels = []
    for name, kept in LEVELS.items():
        shoppers = one if name == "day_category" else one.groupBy(*kept, "user_id").agg(*sums)
        total = shoppers.groupBy(*kept).agg(*sums, F.count("user_id").alias("shoppers")).where("views IS NOT NULL")
        levels.append(total.select(F.lit(name).alias("level"), *[
            (F.col(c) if c in kept else F.lit(None)).cast(kind).alias(c) for c, kind in (("day", "date"), ("category_id", "long"))],
            *COUNTED, "shoppers"))
    return union_all(levels)


SHOP_REPORT_SQL = """
SELECT CASE WHEN grouping(day) = 0 AND grouping(category_id) = 0 THEN 'day_category' WHEN grouping(day) = 0 THEN 'day'
            WHEN grouping(category_id) = 0 THEN 'category' ELSE 'all' END AS level, day, category_id,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT user_id) AS shoppers
FROM (SELECT *, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy'))
GROUP BY GROUPING SETS ((day, category_id), (day), (category_id), ())
HAVING count(*) > 0
"""


def sensor_hourly_series(spark: SparkSession, base: str, longest_gap: int = 6) -> DataFrame:
    """Each sensor's mean temperature per hour; gaps of up to ``longest_gap`` hours are filled along a straight line."""
    hour = F.floor(F.col("ts") / 3600)
    known = read_table(spark, base, "sensor_readings").where(
        "temperature IS NOT NULL AND NOT isnan(temperature) AND abs(temperature) < double('Infinity')")
    hours = (known.select("sensor_id", "ts", "temperature").distinct().groupBy("sensor_id", hour.alias("_h"))
             .agg(F.count("*").alias("readings"), F.avg("temperature").alias("_t")))
    # a sensor has one row per hour here, however many readings it sent
    order = Window.partitionBy("sensor_id").orderBy("_h")
    gap = F.lead("_h").over(order) - F.col("_h")
    steps = hours.withColumn("_gap", gap).withColumn("_next", F.lead("_t").over(order))
    last = F.when((F.col("_gap") > 1) & (F.col("_gap") <= longest_gap + 1), F.col("_gap") - 1).otherwise(0)
    filled = steps.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_k"))
    slope = F.when(F.col("_k") > 0, (F.col("_next") - F.col("_t")) * F.col("_k") / F.col("_gap")).otherwise(0.0)
    return filled.select("sensor_id", F.timestamp_seconds((F.col("_h") + F.col("_k")) * 3600).alias("hour_start"),
                         F.when(F.col("_k") == 0, F.col("readings")).otherwise(0).alias("readings"),
                         (F.col("_t") + slope).alias("temperature"))


SENSOR_HOURLY_SERIES_SQL = """
WITH r AS (SELECT DISTINCT sensor_id, ts, temperature FROM sensor_readings WHERE isfinite(temperature)),
h AS (SELECT sensor_id, CAST(floor(ts / 3600) AS BIGINT) AS h, count(*) AS readings, avg(temperature) AS t FROM r GROUP BY 1, 2),
n AS (SELECT *, lead(h) OVER w - h AS gap, lead(t) OVER w AS next FROM h WINDOW w AS (PARTITION BY sensor_id ORDER BY h)),
f AS (SELECT sensor_id, h, readings, t FROM h UNION ALL
      SELECT sensor_id, h + k, 0, t + (next - t) * k / gap FROM n, range(1, 7) AS s(k) WHERE gap <= 7 AND k < gap)
SELECT sensor_id, make_timestamp(h * 3600000000) AS hour_start, readings, t AS temperature FROM f
"""


def page_outages(spark: SparkSession, base: str, at_least: int = 3) -> DataFrame:
    """Unbroken runs of server errors of a page, with the clients they hit and when the page answered again.

    A run is numbered by the page's good answers before it, counted with a bucketed running sum, so a page
    with much of the log is spread over tasks. The good answer that ends a run is counted to its group.
    """
    status = F.get(F.split("raw_line", " ", -1), 8)
    asked = parse_access_log(read_table(spark, base, "access_lines")).where("valid").where(status.rlike(r"^[0-9]{3}\z")).select(
        "line_no", "event_time", "ip", F.substring_index("url", "?", 1).alias("page"), status.startswith("5").alias("failed"))
    good = F.when(F.col("failed"), 0).otherwise(1).cast("long")
    numbered = running(asked, ["page"], ["event_time", "line_no"], [Running("_good", "sum", good)])
    per_client = numbered.groupBy("page", (F.col("_good") - good).alias("_run"), "ip").agg(
        F.count_if("failed").alias("failures"), F.min(F.when(F.col("failed"), F.struct("event_time", "line_no"))).alias("_first"),
        F.max(F.when(~F.col("failed"), F.col("event_time"))).alias("ended_at"))
    runs = per_client.groupBy("page", "_run").agg(
        F.sum("failures").alias("failures"), F.count_if(F.col("failures") > 0).alias("clients"),
        F.min("_first").alias("_first"), F.max("ended_at").alias("ended_at"))
    return runs.where(F.col("failures") >= at_least).select(
        F.col("_first.line_no").alias("first_line"), "page", F.col("_first.event_time").alias("started_at"), "ended_at", "failures", "clients")


PAGE_OUTAGES_SQL = r"""
WITH p AS (SELECT line_no, string_split(line, ' ') AS f FROM access_lines),
t AS (SELECT line_no, trim(f[1]) AS ip, split_part(trim(f[7]), '?', 1) AS page, f[9][1] = '5' AS failed,
             CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS seen
      FROM p WHERE regexp_full_match(f[9], '[0-9]{3}')),
n AS (SELECT *, count(*) FILTER (NOT failed) OVER w AS run FROM t WHERE seen IS NOT NULL
      WINDOW w AS (PARTITION BY page ORDER BY seen, line_no))
SELECT arg_min(line_no, (seen, line_no)) AS first_line, page, min(seen) AS started_at,
       (SELECT min(o.seen) FROM n o WHERE o.page = n.page AND o.run = n.run + 1 AND NOT o.failed) AS ended_at,
       count(*) AS failures, count(DISTINCT ip) AS clients
FROM n WHERE failed GROUP BY page, run HAVING count(*) >= 3
"""


def landing_pages(spark: SparkSession, base: str, within_ms: int = 1_800_000) -> DataFrame:
    """Per page the visits that begin there, those of a single click, and those during which the user ordered.

    Visits of a user never overlap, so each order belongs to the latest visit begun before it; a bucketed
    running maximum over visits and orders in one order of time finds it.
    """
    clicks = (read_table(spark, base, "page_clicks").where("user IS NOT NULL AND url IS NOT NULL")
              .groupBy("user", "url", "ts").agg(F.min("arrival_seq").alias("arrival_seq")).withColumn("_time", ms_to_ts("ts")))
    first = F.min(F.struct("ts", "arrival_seq", F.substring_index("url", "?", 1).alias("page")))
    visits = session_agg(clicks, "_time", within_ms, ["user"], [first.alias("_f"), F.max("ts").alias("last"), F.count("*").alias("clicks")])
    visits = visits.select("user", F.col("_f.ts").alias("ts"), F.lit(0).alias("ordered"), F.col("_f.page").alias("page"), "last", "clicks")
    orders = read_table(spark, base, "user_orders").select("user", "ts", F.lit(1).alias("ordered"))
    both = visits.unionByName(orders, allowMissingColumns=True)
    visit = F.when(F.col("ordered") == 0, F.struct("ts", "page", "last", "clicks"))
    during = (F.col("ordered") == 1) & (F.col("ts") <= F.col("_visit.last") + within_ms)
    known = (running(both, ["user"], ["ts", "ordered"], [Running("_visit", "max", visit)]).where("_visit IS NOT NULL")
             .groupBy("user", "_visit").agg(F.max(during.cast("int")).alias("ordering")))
    return known.groupBy("_visit.page").agg(F.count("*").alias("visits"), F.count_if(F.col("_visit.clicks") == 1).alias("bounces"),
                                            F.sum("ordering").alias("ordering_visits"))


LANDING_PAGES_SQL = """
WITH c AS (SELECT "user", split_part(url, '?', 1) AS page, ts, min(arrival_seq) AS a FROM page_clicks
           WHERE "user" IS NOT NULL AND url IS NOT NULL GROUP BY "user", url, ts),
g AS (SELECT *, coalesce(ts - lag(ts) OVER w > 1800000, true) AS starts FROM c WINDOW w AS (PARTITION BY "user" ORDER BY ts, a)),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY "user" ORDER BY ts, a) AS visit FROM g),
v AS (SELECT "user", visit, arg_min(page, (ts, a)) AS page, min(ts) AS lo, max(ts) + 1800000 AS hi, count(*) AS clicks FROM n GROUP BY 1, 2)
SELECT page, count(*) AS visits, count(*) FILTER (clicks = 1) AS bounces,
       count(*) FILTER (EXISTS (SELECT 1 FROM user_orders o WHERE o."user" = v."user" AND o.ts BETWEEN lo AND hi)) AS ordering_visits
FROM v GROUP BY page
"""
