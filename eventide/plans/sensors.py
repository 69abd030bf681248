"""Sensor jobs over ``sensor_readings``: windowed minima, running aggregates,
moving frames, routing by threshold, and change alerts.

Running values follow arrival order (``ingest_ts``, then ``arrival_seq``) and
use the bucketed prefix scan, so a chatty sensor is spread over many tasks.
Running sums of temperatures are exact decimal sums, so their value does not
depend on how the scan splits the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import scan, transforms, windows
from eventide.operators.scan import Running
from eventide.operators.windows import WE, WS, Agg
from eventide.sources.tables import read_table

ARRIVAL = ["ingest_ts", "arrival_seq"]
EXACT = "decimal(38,18)"


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def _arrival_struct(*extra):
    return F.struct(F.col("ingest_ts").alias("_t"), F.col("arrival_seq").alias("_s"), *extra)


def sensor_min_tumbling(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    """Lowest temperature per sensor per tumbling window (null if all null)."""
    df = readings(spark, base).withColumn("_ms", F.col("ts") * 1000)
    out = windows.tumble_agg(df, "_ms", size, ["sensor_id"], [Agg("min_temp", "min", "temperature")])
    return out.select("sensor_id", WS, WE, "min_temp")


SENSOR_MIN_TUMBLING_SQL = """
SELECT sensor_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       min(temperature) AS min_temp
FROM (SELECT sensor_id, temperature, ts - (((ts % 10) + 10) % 10) AS ws FROM sensor_readings)
GROUP BY sensor_id, ws
"""


def sensor_min_sliding(spark: SparkSession, base: str, size: str = "15 seconds", slide: str = "5 seconds",
                       offset: str | int = 0) -> DataFrame:
    """Lowest temperature per sensor over sliding windows; the offset is taken modulo the slide."""
    df = readings(spark, base).withColumn("_ms", F.col("ts") * 1000)
    out = windows.hop_agg(df, "_ms", size, slide, ["sensor_id"], [Agg("min_temp", "min", "temperature")],
                          offset=offset)
    return out.select("sensor_id", WS, WE, "min_temp")


SENSOR_MIN_SLIDING_SQL = """
SELECT sensor_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       min(temperature) AS min_temp
FROM (SELECT sensor_id, temperature,
             unnest(generate_series(ts - (((ts % 5) + 5) % 5) - 10, ts - (((ts % 5) + 5) % 5), 5)) AS ws
      FROM sensor_readings)
GROUP BY sensor_id, ws
"""


def rolling_sum(spark: SparkSession, base: str) -> DataFrame:
    """Running temperature sum per sensor; ``first_ts`` from the sensor's first reading."""
    out = scan.running(readings(spark, base), ["sensor_id"], ARRIVAL, [
        Running("_sum", "sum", F.col("temperature").cast(EXACT)),
        Running("_first", "min", _arrival_struct(F.col("ts").alias("ts"))),
    ])
    return out.select("arrival_seq", "sensor_id", F.col("_first.ts").alias("first_ts"),
                      F.col("_sum").cast("double").alias("temp_sum"))


ROLLING_SUM_SQL = """
SELECT arrival_seq, sensor_id,
       first_value(ts) OVER (PARTITION BY sensor_id ORDER BY ingest_ts, arrival_seq ROWS UNBOUNDED PRECEDING) AS first_ts,
       CAST(sum(CAST(CAST(temperature AS VARCHAR) AS DECIMAL(38,18))) OVER (PARTITION BY sensor_id ORDER BY ingest_ts, arrival_seq
                                                          ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS temp_sum
FROM sensor_readings
"""


def rolling_min_max(spark: SparkSession, base: str) -> DataFrame:
    """Running min and max temperature per sensor; ``first_ts`` from the first reading."""
    out = scan.running(readings(spark, base), ["sensor_id"], ARRIVAL, [
        Running("min_temp", "min", F.col("temperature")),
        Running("max_temp", "max", F.col("temperature")),
        Running("_first", "min", _arrival_struct(F.col("ts").alias("ts"))),
    ])
    return out.select("arrival_seq", "sensor_id", F.col("_first.ts").alias("first_ts"), "min_temp", "max_temp")


ROLLING_MIN_MAX_SQL = """
SELECT arrival_seq, sensor_id,
       first_value(ts) OVER w AS first_ts, min(temperature) OVER w AS min_temp, max(temperature) OVER w AS max_temp
FROM sensor_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, arrival_seq ROWS UNBOUNDED PRECEDING)
"""


def rolling_min_by_max_by(spark: SparkSession, base: str) -> DataFrame:
    """The whole reading holding the running min and max temperature; the earliest wins ties."""
    t = F.col("temperature")
    us = F.unix_micros("ingest_ts")
    lowest = F.when(t.isNotNull(), F.struct(t.alias("v"), us.alias("_t"), F.col("arrival_seq").alias("seq"),
                                            F.col("ts").alias("ts")))
    highest = F.when(t.isNotNull(), F.struct(t.alias("v"), (-us).alias("_t"), (-F.col("arrival_seq")).alias("_s"),
                                             F.col("arrival_seq").alias("seq"), F.col("ts").alias("ts")))
    out = scan.running(readings(spark, base), ["sensor_id"], ARRIVAL,
                       [Running("_min", "min", lowest), Running("_max", "max", highest)])
    return out.select("arrival_seq", "sensor_id",
                      F.col("_min.seq").alias("min_seq"), F.col("_min.ts").alias("min_ts"),
                      F.col("_min.v").alias("min_temp"),
                      F.col("_max.seq").alias("max_seq"), F.col("_max.ts").alias("max_ts"),
                      F.col("_max.v").alias("max_temp"))


ROLLING_MIN_BY_MAX_BY_SQL = """
WITH r AS (
    SELECT arrival_seq, sensor_id, ingest_ts,
           min(CASE WHEN temperature IS NOT NULL THEN
                    {'v': temperature, 't': epoch_us(ingest_ts), 'seq': arrival_seq, 'ts': ts} END) OVER w AS mn,
           max(CASE WHEN temperature IS NOT NULL THEN
                    {'v': temperature, 't': -epoch_us(ingest_ts), 's': -arrival_seq, 'seq': arrival_seq, 'ts': ts} END)
               OVER w AS mx
    FROM sensor_readings
    WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, arrival_seq ROWS UNBOUNDED PRECEDING)
)
SELECT arrival_seq, sensor_id, mn.seq AS min_seq, mn.ts AS min_ts, mn.v AS min_temp,
       mx.seq AS max_seq, mx.ts AS max_ts, mx.v AS max_temp
FROM r
"""


def rolling_reduce_latest(spark: SparkSession, base: str) -> DataFrame:
    """At a sensor's n-th reading: first ts + (n - 1), with this reading's temperature."""
    out = scan.running(readings(spark, base), ["sensor_id"], ARRIVAL, [
        Running("_n", "count", F.lit(1)),
        Running("_first", "min", _arrival_struct(F.col("ts").alias("ts"))),
    ])
    return out.select("arrival_seq", "sensor_id", (F.col("_first.ts") + F.col("_n") - 1).alias("ts"),
                      "temperature")


ROLLING_REDUCE_LATEST_SQL = """
SELECT arrival_seq, sensor_id,
       first_value(ts) OVER w + row_number() OVER w - 1 AS ts, temperature
FROM sensor_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, arrival_seq ROWS UNBOUNDED PRECEDING)
"""


def moving_count_avg_temp(spark: SparkSession, base: str, preceding: int = 2) -> DataFrame:
    """Count and mean temperature over each reading and up to 2 before it, in event-time order."""
    df = readings(spark, base).select("arrival_seq", "sensor_id", "ts", "temperature")
    framed = scan.trailing(df, ["sensor_id"], ["ts", "arrival_seq"], preceding, ["temperature"],
                           [F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")])
    return framed.select("arrival_seq", "sensor_id", "ts", "cnt", "avg_temp")


MOVING_COUNT_AVG_TEMP_SQL = """
SELECT arrival_seq, sensor_id, ts, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
FROM sensor_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, arrival_seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def temperature_jump_alert(spark: SparkSession, base: str, threshold: float = 10.0) -> DataFrame:
    """(previous, current) when consecutive non-null readings of a sensor differ by more than ``threshold``."""
    df = readings(spark, base).where(F.col("temperature").isNotNull())
    with_prev = scan.previous(df, ["sensor_id"], ARRIVAL, ["temperature"])
    return (with_prev.where(F.abs(F.col("temperature") - F.col("prev_temperature")) > F.lit(threshold))
                     .select("arrival_seq", "sensor_id", F.col("prev_temperature").alias("prev_temp"),
                             F.col("temperature").alias("temp")))


TEMPERATURE_JUMP_ALERT_SQL = """
SELECT arrival_seq, sensor_id, prev_temp, temperature AS temp
FROM (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ingest_ts, arrival_seq) AS prev_temp
      FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE abs(temperature - prev_temp) > 10.0
"""


def split_high_low(spark: SparkSession, base: str, threshold: float = 30.0,
                   labels: tuple[str, ...] = ("high", "low")) -> DataFrame:
    """Readings labelled high (> threshold) or low, keeping the chosen labels."""
    out = transforms.split_select(readings(spark, base), "temperature", threshold, list(labels))
    return out.select("arrival_seq", "sensor_id", "ts", "temperature", "label")


SPLIT_HIGH_LOW_SQL = """
SELECT arrival_seq, sensor_id, ts, temperature, CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END AS label
FROM sensor_readings WHERE temperature IS NOT NULL
"""


def freezing_alert(spark: SparkSession, base: str, threshold: float = 32.0) -> DataFrame:
    """Readings below 32 degrees routed to 'alert' with a message; the rest to 'main'."""
    out = transforms.threshold_alert(readings(spark, base), "temperature", threshold, "sensor_id")
    return out.select("arrival_seq", "sensor_id", "ts", "temperature", "route", "alert")


FREEZING_ALERT_SQL = """
SELECT arrival_seq, sensor_id, ts, temperature,
       CASE WHEN temperature < 32.0 THEN 'alert' ELSE 'main' END AS route,
       CASE WHEN temperature < 32.0 THEN 'freezing alert for ' || sensor_id END AS alert
FROM sensor_readings
"""
