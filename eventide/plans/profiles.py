"""Per-user running values over clicks: counts, change feeds, leaders, profiles,
expiring last values, moving means and count windows.

Running values in arrival order use the bucketed prefix scan; count windows
are grouped by block number, so every aggregation is a map-side-combined
hash aggregate rather than a per-user fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.udfs import truncated_div
from eventide.operators import scan
from eventide.operators.scan import Running
from eventide.session import checkpoint_dir
from eventide.sources.tables import read_table

ARRIVAL = ["ingest_ts", "arrival_seq"]


def clicks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_clicks")


def _user_clicks(spark: SparkSession, base: str) -> DataFrame:
    return clicks(spark, base).where(F.col("user").isNotNull())


def with_click_number(df: DataFrame, out: str = "k") -> DataFrame:
    """Number each user's clicks 1, 2, ... in arrival order."""
    return scan.running(df, ["user"], ARRIVAL, [Running(out, "count", F.lit(1))])


def rolling_count(spark: SparkSession, base: str) -> DataFrame:
    """Clicks so far per user at every click (null users form one key)."""
    return with_click_number(clicks(spark, base), "cnt").select("arrival_seq", "user", "cnt")


ROLLING_COUNT_SQL = """
SELECT arrival_seq, "user",
       count(*) OVER (PARTITION BY "user" ORDER BY ingest_ts, arrival_seq ROWS UNBOUNDED PRECEDING) AS cnt
FROM page_clicks
"""


def aggregate_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Change feed of the per-user count: '+I' for a new user, then '-U' old and '+U' new."""
    numbered = with_click_number(_user_clicks(spark, base))
    k = F.col("k")
    changes = F.when(k == 1, F.array(F.struct(F.lit("+I").alias("op"), k.alias("cnt")))).otherwise(
        F.array(F.struct(F.lit("-U").alias("op"), (k - 1).alias("cnt")), F.struct(F.lit("+U").alias("op"),
                                                                                 k.alias("cnt"))))
    return (numbered.select("arrival_seq", "user", F.explode(changes).alias("_c"))
                    .select("arrival_seq", F.col("_c.op").alias("op"), "user", F.col("_c.cnt").alias("cnt")))


AGGREGATE_CHANGELOG_SQL = """
WITH k AS (SELECT arrival_seq, "user",
                  count(*) OVER (PARTITION BY "user" ORDER BY ingest_ts, arrival_seq ROWS UNBOUNDED PRECEDING) AS k
           FROM page_clicks WHERE "user" IS NOT NULL)
SELECT arrival_seq, '+I' AS op, "user", k AS cnt FROM k WHERE k = 1
UNION ALL SELECT arrival_seq, '-U', "user", k - 1 FROM k WHERE k > 1
UNION ALL SELECT arrival_seq, '+U', "user", k FROM k WHERE k > 1
"""


def running_leader(spark: SparkSession, base: str) -> DataFrame:
    """After every click, the user with most clicks so far; the most recently active wins ties.

    The leader is the running maximum of (count, arrival position, user): the
    click at which a user reaches count c carries c, and among users tied at
    the top the one whose latest click came last has the largest position.
    """
    numbered = with_click_number(_user_clicks(spark, base))
    packed = F.struct(F.col("k").alias("c"), F.unix_micros("ingest_ts").alias("t"),
                      F.col("arrival_seq").alias("s"), F.col("user").alias("u"))
    out = scan.running(numbered, [], ARRIVAL, [Running("_lead", "max", packed)])
    return out.select("arrival_seq", F.col("_lead.u").alias("leader"), F.col("_lead.c").alias("leader_cnt"))


RUNNING_LEADER_SQL = """
WITH k AS (SELECT arrival_seq, ingest_ts, "user",
                  count(*) OVER (PARTITION BY "user" ORDER BY ingest_ts, arrival_seq ROWS UNBOUNDED PRECEDING) AS k
           FROM page_clicks WHERE "user" IS NOT NULL)
SELECT arrival_seq, l.u AS leader, l.c AS leader_cnt
FROM (SELECT arrival_seq, max({'c': k, 't': epoch_us(ingest_ts), 's': arrival_seq, 'u': "user"})
                 OVER (ORDER BY ingest_ts, arrival_seq ROWS UNBOUNDED PRECEDING) AS l FROM k)
"""


def keyed_profile(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Running profile per user: count, first and last url, latest ts, and the last ``n`` urls."""
    df = _user_clicks(spark, base)
    out = scan.running(df, ["user"], ARRIVAL, [
        Running("cnt", "count", F.lit(1)),
        Running("_first", "min", F.struct(F.col("ingest_ts").alias("t"), F.col("arrival_seq").alias("s"),
                                          F.col("url").alias("u"))),
        Running("max_ts", "max", F.col("ts")),
    ])
    # The last n urls: the running count numbers a user's clicks 1, 2, ...;
    # click k is sent to clicks k .. k + n - 1 and gathered per (user, number),
    # so every group holds at most n entries however busy the user is.
    checkpoint_dir(spark)
    out = out.checkpoint(eager=True)
    sent = out.select("user", F.struct(F.col("cnt").alias("k"), F.col("url").alias("u")).alias("_e"),
                      F.explode(F.sequence(F.col("cnt"), F.col("cnt") + F.lit(n - 1))).alias("cnt"))
    recent = sent.groupBy("user", "cnt").agg(F.array_sort(F.collect_list("_e")).alias("_r"))
    joined = out.join(recent, ["user", "cnt"])
    urls = F.transform(F.col("_r"), lambda e: e["u"])
    return joined.select("arrival_seq", "user", "cnt", F.col("_first.u").alias("first_url"),
                         F.col("url").alias("last_url"), "max_ts", urls.alias("recent"))


def expiring_last_value(spark: SparkSession, base: str, as_of=None, ttl: str = "1 hour") -> DataFrame:
    """Each user's last click as of ``as_of`` (default: the latest arrival), dropped once older than ``ttl``.

    The last click per user is a ``max`` of (arrival time, seq, click) — a
    partial aggregate, so a busy user never gathers its rows in one task.
    """
    from eventide.functions.time import parse_duration_ms
    df = _user_clicks(spark, base)
    if as_of is None:
        # a single scalar: the latest arrival time of any click, also one without a user
        as_of = read_table(spark, base, "page_clicks").agg(F.max("ingest_ts")).first()[0]
    cutoff = F.lit(as_of).cast("timestamp")
    ttl_us = parse_duration_ms(ttl) * 1000
    scoped = df.where(F.col("ingest_ts") <= cutoff)
    last = scoped.groupBy("user").agg(F.max(F.struct("ingest_ts", "arrival_seq", "url", "ts")).alias("_l"))
    kept = last.where(F.unix_micros(F.col("_l.ingest_ts")) >= F.unix_micros(cutoff) - F.lit(ttl_us))
    return kept.select("user", F.col("_l.arrival_seq").alias("arrival_seq"), F.col("_l.url").alias("url"),
                       F.col("_l.ts").alias("ts"), F.col("_l.ingest_ts").alias("ingest_ts"))


EXPIRING_LAST_VALUE_SQL = """
WITH c AS (SELECT * FROM page_clicks WHERE "user" IS NOT NULL),
a AS (SELECT max(ingest_ts) AS as_of FROM page_clicks),
l AS (SELECT "user", arg_max({'seq': arrival_seq, 'url': url, 'ts': ts, 'it': ingest_ts}, (epoch_us(ingest_ts), arrival_seq)) AS r
      FROM c GROUP BY "user")
SELECT "user", r.seq AS arrival_seq, r.url AS url, r.ts AS ts, r.it AS ingest_ts
FROM l, a WHERE r.it >= a.as_of - INTERVAL 1 HOUR
"""


def moving_avg_ts(spark: SparkSession, base: str, preceding: int = 3) -> DataFrame:
    """Truncated mean ts over each click and up to 3 before it, per user in event-time order."""
    df = clicks(spark, base).select("arrival_seq", "user", "ts")
    framed = scan.trailing(df, ["user"], ["ts", "arrival_seq"], preceding, ["ts"],
                           [F.sum(F.col("ts").cast("decimal(38,0)")).alias("_total"), F.count(F.lit(1)).alias("_n")])
    return framed.select("arrival_seq", "user", "ts", truncated_div(F.col("_total"), F.col("_n")).alias("avg_ts"))


MOVING_AVG_TS_SQL = """
SELECT arrival_seq, "user", ts,
       CAST(sum(CAST(ts AS HUGEINT)) OVER w // count(*) OVER w AS BIGINT) AS avg_ts
FROM page_clicks
WINDOW w AS (PARTITION BY "user" ORDER BY ts, arrival_seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def count_window_avg(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Truncated mean ts of each full block of ``n`` clicks per user, in arrival order."""
    numbered = with_click_number(_user_clicks(spark, base))
    blocks = (numbered.withColumn("block", F.floor((F.col("k") - 1) / n).cast("long"))
                      .groupBy("user", "block")
                      .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("ts").cast("decimal(38,0)")).alias("_s")))
    return (blocks.where(F.col("_n") == n)
                  .select("user", "block", truncated_div(F.col("_s"), F.col("_n")).alias("avg_ts")))


COUNT_WINDOW_AVG_SQL = """
WITH k AS (SELECT "user", ts,
                  (row_number() OVER (PARTITION BY "user" ORDER BY ingest_ts, arrival_seq) - 1) // 5 AS block
           FROM page_clicks WHERE "user" IS NOT NULL)
SELECT "user", CAST(block AS BIGINT) AS block, CAST(sum(CAST(ts AS HUGEINT)) // 5 AS BIGINT) AS avg_ts
FROM k GROUP BY "user", block HAVING count(*) = 5
"""


def count_window_sliding(spark: SparkSession, base: str, size: int = 10, slide: int = 5) -> DataFrame:
    """At every ``slide``-th click of a user, the count and truncated mean ts of its last ``size`` clicks.

    Each click is copied to the report positions whose frame holds it (at most
    ``ceil(size / slide)`` of them) and the copies are aggregated per position.
    """
    numbered = with_click_number(_user_clicks(spark, base))
    totals = numbered.groupBy("user").agg(F.max("k").alias("_total"))
    k = F.col("k")
    first = F.ceil(k / slide) * slide
    last = F.floor((k + size - 1) / slide) * slide
    copies = numbered.select("user", "ts", F.explode(F.sequence(first.cast("long"), last.cast("long"),
                                                               F.lit(slide).cast("long"))).alias("row_no"))
    agg = copies.groupBy("user", "row_no").agg(F.count(F.lit(1)).alias("cnt"),
                                               F.sum(F.col("ts").cast("decimal(38,0)")).alias("_s"))
    out = agg.join(totals, "user").where(F.col("row_no") <= F.col("_total"))
    return out.select("user", "row_no", "cnt", truncated_div(F.col("_s"), F.col("cnt")).alias("avg_ts"))


COUNT_WINDOW_SLIDING_SQL = """
WITH k AS (SELECT "user", ts, row_number() OVER (PARTITION BY "user" ORDER BY ingest_ts, arrival_seq) AS k
           FROM page_clicks WHERE "user" IS NOT NULL),
f AS (SELECT "user", k AS row_no,
             count(*) OVER w AS cnt, sum(CAST(ts AS HUGEINT)) OVER w AS s
      FROM k WINDOW w AS (PARTITION BY "user" ORDER BY k ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT "user", row_no, cnt, CAST(s // cnt AS BIGINT) AS avg_ts FROM f WHERE row_no % 5 = 0
"""
