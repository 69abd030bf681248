"""What customers do over time: paying, returning, moving through the shop and buying together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ranking
from eventide.operators.scan import Running, previous, running
from eventide.session import scratch_path
from eventide.sources.ingest import parse_search_json
from eventide.sources.tables import read_table

BASKET_PART = 1000  # items of one buyer that are paired in one task


def order_timeout(spark: SparkSession, base: str, limit_s: int = 900) -> DataFrame:
    """Each order's creation and first payment after it, and whether the payment came within the limit."""
    events = read_table(spark, base, "order_events").where("event_type IN ('create', 'pay')")
    created = events.where("event_type = 'create'").groupBy("order_id").agg(F.min("ts").alias("created_ts"))
    pay = (F.col("event_type") == "pay") & (F.col("created_ts").isNull() | (F.col("ts") >= F.col("created_ts")))
    orders = events.join(created, "order_id", "left").groupBy("order_id").agg(
        F.max("created_ts").alias("created_ts"), F.min(F.when(pay, F.col("ts"))).alias("paid_ts"))
    status = (F.when(F.col("created_ts").isNull(), "no_create")
              .when(F.col("paid_ts") <= F.col("created_ts") + limit_s, "paid").otherwise("timeout"))
    return orders.select("order_id", status.alias("status"), "created_ts", "paid_ts")


ORDER_TIMEOUT_SQL = """
WITH c AS (SELECT order_id, min(ts) AS created_ts FROM order_events WHERE event_type = 'create' GROUP BY order_id),
p AS (SELECT e.order_id, min(e.ts) AS paid_ts FROM order_events e LEFT JOIN c USING (order_id)
      WHERE event_type = 'pay' AND (created_ts IS NULL OR e.ts >= created_ts) GROUP BY e.order_id),
o AS (SELECT DISTINCT order_id FROM order_events WHERE event_type IN ('create', 'pay'))
SELECT order_id, CASE WHEN created_ts IS NULL THEN 'no_create' WHEN paid_ts <= created_ts + 900 THEN 'paid'
                      ELSE 'timeout' END AS status, created_ts, paid_ts
FROM o LEFT JOIN c USING (order_id) LEFT JOIN p USING (order_id)
"""


def searches(messages: DataFrame) -> DataFrame:
    """Valid searches with a user, a real time and a keyword: ``user_id``, ``ts``, ``keyword`` and message position."""
    parsed = parse_search_json(messages).where("valid AND user_id IS NOT NULL")
    time = F.when(F.col("action_time").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
                  F.try_to_timestamp("action_time", F.lit("yyyy-MM-dd HH:mm:ss")))
    keyword = F.lower(F.btrim(F.regexp_replace("search_keyword", r"[ \t\r\n\f\x0B]+", " ")))
    return parsed.select("user_id", F.unix_seconds(time).alias("ts"), keyword.alias("keyword"), "msg_partition", "msg_offset").where(
        "ts IS NOT NULL AND keyword <> ''")


def search_to_purchase(spark: SparkSession, base: str, within_s: int = 86_400) -> DataFrame:
    """Per keyword its searches, and the purchases whose buyer searched for it last, a day before at most.

    Searches and purchases of a user are read in one order of time with a bucketed running maximum,
    so the latest search is at hand for each purchase and no task holds a busy user.
    """
    found = searches(read_table(spark, base, "search_messages")).withColumn("bought", F.lit(0))
    bought = read_table(spark, base, "user_behavior").where("behavior = 'buy'").select("user_id", "ts", F.lit(1).alias("bought"))
    both = found.unionByName(bought, allowMissingColumns=True)
    search = F.when(F.col("bought") == 0, F.struct("ts", "msg_partition", "msg_offset", "keyword"))
    latest = running(both, ["user_id"], ["ts", "bought"], [Running("_search", "max", search)])
    credited = (F.col("bought") == 1) & (F.col("ts") - F.col("_search.ts") <= within_s)
    keyword = F.when(F.col("bought") == 0, F.col("keyword")).when(credited, F.col("_search.keyword"))
    return (latest.select(keyword.alias("keyword"), "bought").where("keyword IS NOT NULL").groupBy("keyword")
            .agg(F.sum(1 - F.col("bought")).alias("searches"), F.sum("bought").cast("long").alias("purchases")))


def bought_together(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """For each item the ``n`` other items that most of its buyers bought too.

    The items of a buyer of very many are paired part by part, so no task holds all pairs of one buyer.
    """
    baskets = read_table(spark, base, "user_behavior").where("behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL")
    folder = scratch_path(spark, "baskets")
    baskets.select("user_id", "item_id").distinct().write.parquet(folder)
    baskets = spark.read.schema("user_id long, item_id long").parquet(folder)
    parts = baskets.groupBy("user_id").agg(F.ceil(F.count("*") / BASKET_PART).alias("parts")).where("parts > 1")
    sized = baskets.join(parts, "user_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one = sized.select("user_id", "item_id", F.pmod(F.xxhash64("item_id"), "parts").alias("part"))
    other = sized.select("user_id", F.col("item_id").alias("other_item_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (one.join(other, ["user_id", "part"]).where("item_id < other_item_id")
             .groupBy("item_id", "other_item_id").agg(F.count("*").alias("common_buyers")))
    both = pairs.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("_as_is")).select(
        F.when(F.col("_as_is"), F.col("item_id")).otherwise(F.col("other_item_id")).alias("item_id"),
        F.when(F.col("_as_is"), F.col("other_item_id")).otherwise(F.col("item_id")).alias("other_item_id"), "common_buyers")
    return ranking.top_n(both, ["item_id"], [F.desc("common_buyers"), F.asc("other_item_id")], n).select(
        "item_id", "rank", "other_item_id", "common_buyers")


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
p AS (SELECT a.item_id, o.item_id AS other_item_id, count(*) AS common_buyers
      FROM b a JOIN b o ON a.user_id = o.user_id AND a.item_id <> o.item_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY common_buyers DESC, other_item_id) AS rnk FROM p)
SELECT item_id, CAST(rnk AS INTEGER) AS rank, other_item_id, common_buyers FROM r WHERE rnk <= 5
"""


def category_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per category the users who viewed, then put something into the cart, then bought."""
    log = read_table(spark, base, "user_behavior").where(
        "behavior IN ('pv', 'cart', 'buy') AND category_id IS NOT NULL AND user_id IS NOT NULL")
    who = ["category_id", "user_id"]

    def first(behavior: str, name: str, after: DataFrame | None = None, since: str = "") -> DataFrame:
        rows = log.where(F.col("behavior") == behavior)
        if after is not None:
            rows = rows.join(after.select(*who, since), who).where(F.col("ts") >= F.col(since))
        return rows.groupBy(*who).agg(F.min("ts").alias(name))

    viewed = first("pv", "viewed")
    carted = first("cart", "carted", viewed, "viewed")
    bought = first("buy", "bought", carted, "carted")
    return viewed.join(carted, who, "left").join(bought, who, "left").groupBy("category_id").agg(
        F.count("viewed").alias("viewers"), F.count("carted").alias("carters"), F.count("bought").alias("buyers"))


CATEGORY_FUNNEL_SQL = """
WITH v AS (SELECT category_id, user_id, min(ts) AS t FROM user_behavior
           WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT b.category_id, b.user_id, min(b.ts) AS t FROM user_behavior b JOIN v USING (category_id, user_id)
      WHERE behavior = 'cart' AND b.ts >= v.t GROUP BY 1, 2),
p AS (SELECT DISTINCT b.category_id, b.user_id FROM user_behavior b JOIN c USING (category_id, user_id)
      WHERE behavior = 'buy' AND b.ts >= c.t)
SELECT category_id, count(*) AS viewers, (SELECT count(*) FROM c WHERE c.category_id = v.category_id) AS carters,
       (SELECT count(*) FROM p WHERE p.category_id = v.category_id) AS buyers
FROM v GROUP BY category_id
"""


def daily_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the users first seen on a day, how many are active on that day and on each later one."""
    days = (read_table(spark, base, "user_behavior").where("user_id IS NOT NULL")
            .select("user_id", F.to_date(F.timestamp_seconds("ts")).alias("day")).distinct())
    active = days.join(days.groupBy("user_id").agg(F.min("day").alias("cohort_day")), "user_id").groupBy(
        "cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(F.count("*").alias("active_users"))
    cohorts = active.where("day_no = 0").select("cohort_day", F.col("active_users").alias("cohort_users"))
    return active.join(cohorts, "cohort_day").select("cohort_day", "day_no", "cohort_users", "active_users")


DAILY_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM user_behavior),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_no, any_value(cohort_users) AS cohort_users, count(*) AS active_users
FROM d JOIN c USING (user_id) JOIN n USING (cohort_day) GROUP BY 1, 2
"""


def page_transitions(spark: SparkSession, base: str, within_ms: int = 1_800_000) -> DataFrame:
    """How often visitors go from one page to the next, and the share of each next page."""
    clicks = (read_table(spark, base, "page_clicks").where("user IS NOT NULL AND url IS NOT NULL")
              .groupBy("user", "url", "ts").agg(F.min("arrival_seq").alias("arrival_seq"))
              .select("user", "ts", "arrival_seq", F.substring_index("url", "?", 1).alias("page")))
    moves = (previous(clicks, ["user"], ["ts", "arrival_seq"], ["page", "ts"]).where(F.col("ts") - F.col("prev_ts") <= within_ms)
             .groupBy(F.col("prev_page").alias("from_page"), F.col("page").alias("to_page")).agg(F.count("*").alias("moves")))
    left = moves.groupBy("from_page").agg(F.sum("moves").alias("_all"))
    return moves.join(left, "from_page").select("from_page", "to_page", "moves", (F.col("moves") / F.col("_all")).alias("share"))


PAGE_TRANSITIONS_SQL = """
WITH c AS (SELECT "user", split_part(url, '?', 1) AS page, ts, min(arrival_seq) AS arrival_seq FROM page_clicks
           WHERE "user" IS NOT NULL AND url IS NOT NULL GROUP BY "user", url, ts),
n AS (SELECT page AS from_page, lead(page) OVER w AS to_page, lead(ts) OVER w - ts AS gap FROM c
      WINDOW w AS (PARTITION BY "user" ORDER BY ts, arrival_seq)),
m AS (SELECT from_page, to_page, count(*) AS moves FROM n WHERE gap <= 1800000 GROUP BY 1, 2)
SELECT from_page, to_page, moves, moves / sum(moves) OVER (PARTITION BY from_page) AS share FROM m
"""
