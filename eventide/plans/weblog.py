"""Web access log jobs: hot urls per sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ranking, windows
from eventide.operators.windows import WE, WS, count_rows
from eventide.sources.ingest import parse_access_log
from eventide.sources.tables import read_table


def hot_urls_from(lines: DataFrame, n: int = 5, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    """Top ``n`` urls of parsed log lines per sliding window, ranked once on complete counts.

    Lines are counted per 5 s pane and url first; each pane count is then
    added to the 120 windows that contain it, so the fan-out runs over pane
    counts rather than over raw lines.
    """
    parsed = parse_access_log(lines).where("valid").select("url", F.unix_millis("event_time").alias("_ms"))
    counts = windows.hop_agg(parsed, "_ms", size, slide, ["url"], [count_rows()])
    ranked = ranking.top_n(counts, [WS], [F.desc("cnt"), F.asc("url")], n)
    return ranked.select(WS, WE, "rank", "url", "cnt")


def hot_urls(spark: SparkSession, base: str) -> DataFrame:
    """The 5 most requested urls per 10-minute window sliding every 5 seconds."""
    return hot_urls_from(read_table(spark, base, "access_lines"))


def hot_urls_report(top: DataFrame) -> DataFrame:
    """One leaderboard text per window of :func:`hot_urls`."""
    from eventide.plans.shop import report_from
    return report_from(top, "url")


HOT_URLS_SQL = r"""
WITH p AS (SELECT string_split(line, ' ') AS f FROM access_lines),
t AS (SELECT trim(f[7]) AS url,
             CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS et, len(f) AS n FROM p),
v AS (SELECT url, epoch_ms(et) AS ms FROM t WHERE n >= 7 AND et IS NOT NULL),
w AS (SELECT url, unnest(generate_series(ms - (((ms % 5000) + 5000) % 5000) - 595000,
                                         ms - (((ms % 5000) + 5000) % 5000), 5000)) AS ws FROM v),
c AS (SELECT ws, url, count(*) AS cnt FROM w GROUP BY ws, url),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS rnk FROM c)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 600000) * 1000) AS window_end,
       CAST(rnk AS INTEGER) AS rank, url, cnt FROM r WHERE rnk <= 5
"""


def hot_urls_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """The hot-urls leaderboard of every window as printed text: the window end, then rank, url and count."""
    return hot_urls_report(hot_urls(spark, base))


HOT_URLS_LEADERBOARD_SQL = """
WITH top AS (""" + HOT_URLS_SQL + """)
SELECT window_start, window_end,
       'window_end=' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No.' || rank || ' url=' || coalesce(url, 'null') || ' cnt=' || cnt, chr(10) ORDER BY rank) AS report
FROM top GROUP BY window_start, window_end
"""
