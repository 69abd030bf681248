"""Parse raw text into typed tables, keeping every bad line in a reject route.

All parsing is built-in column expressions (split, trim, regex, try-casts and
the variant JSON reader), so it runs vectorised inside whole-stage code
generation and malformed input never raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

INT_TEXT = r"^-?[0-9]+\z"
ACCESS_TIME_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def parse_click_csv(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Headerless ``user, url, ts_ms`` lines to typed clicks, with ``valid`` and ``reject_reason``.

    A line splits at every comma and must have exactly 3 fields; each field
    is trimmed of spaces and tabs; user and url must be non-empty and ts a
    base-10 BIGINT. A ts beyond the range of timestamps is valid and has a null
    ``event_time``.
    """
    parts = F.split(F.col(line_col), ",", -1)
    user, url, ts_txt = [F.btrim(F.get(parts, i), F.lit(" \t")) for i in range(3)]
    n = F.size(parts)
    ts_val = F.when(ts_txt.rlike(INT_TEXT), ts_txt.try_cast("bigint"))
    reason = (F.when(F.col(line_col).isNull(), F.lit("null line"))
               .when(n != 3, F.concat(F.lit("expected 3 fields, got "), n.cast("string")))
               .when(user == "", F.lit("empty user"))
               .when(url == "", F.lit("empty url"))
               .when(~ts_txt.rlike(INT_TEXT), F.lit("timestamp is not an integer"))
               .when(ts_val.isNull(), F.lit("timestamp out of range")))
    return (lines.withColumn("_reason", reason)
                 .select(*[c for c in lines.columns if c != line_col],
                         F.when(F.col("_reason").isNull(), user).alias("user"),
                         F.when(F.col("_reason").isNull(), url).alias("url"),
                         F.when(F.col("_reason").isNull(), ts_val).alias("ts"),
                         F.when(F.col("_reason").isNull(), F.timestamp_micros(F.try_multiply(ts_val, F.lit(1000)))).alias("event_time"),
                         F.col("_reason").isNull().alias("valid"),
                         F.col("_reason").alias("reject_reason"),
                         F.col(line_col).alias("raw_line")))


def ingest_click_csv(spark: SparkSession, base: str) -> DataFrame:
    """Typed clicks from raw CSV lines; bad lines have ``valid`` false and a reason."""
    out = parse_click_csv(read_table(spark, base, "click_lines"))
    return out.select("line_no", "user", "url", "ts", "event_time", "valid", "reject_reason")


INGEST_CLICK_CSV_SQL = r"""
WITH p AS (
    SELECT line_no, string_split(line, ',') AS f FROM click_lines
), t AS (
    SELECT line_no, len(f) AS n,
           trim(f[1], ' ' || chr(9)) AS u, trim(f[2], ' ' || chr(9)) AS r, trim(f[3], ' ' || chr(9)) AS s
    FROM p
), v AS (
    SELECT *, CASE WHEN n <> 3 THEN 'expected 3 fields, got ' || n
                   WHEN u = '' THEN 'empty user'
                   WHEN r = '' THEN 'empty url'
                   WHEN NOT regexp_full_match(s, '-?[0-9]+') THEN 'timestamp is not an integer'
                   WHEN TRY_CAST(s AS BIGINT) IS NULL THEN 'timestamp out of range' END AS reason
    FROM t
)
SELECT line_no, CASE WHEN reason IS NULL THEN u END AS "user", CASE WHEN reason IS NULL THEN r END AS url,
       CASE WHEN reason IS NULL THEN CAST(s AS BIGINT) END AS ts,
       CASE WHEN reason IS NULL THEN make_timestamp(CAST(s AS BIGINT) * 1000) END AS event_time,
       reason IS NULL AS valid, reason AS reject_reason
FROM v
"""


def read_click_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless click CSV files as text lines (fixed one-column schema) and parse them."""
    lines = spark.read.schema("line STRING").text(path)
    return parse_click_csv(lines.withColumn("line_no", F.monotonically_increasing_id()))


def read_csv_table(spark: SparkSession, path: str, schema_ddl: str, bad_col: str = "bad_line") -> DataFrame:
    """A headerless CSV table read by its declared schema.

    Every line becomes a row; a line whose fields do not fit the schema keeps
    its text in ``bad_col`` (null for good lines), so rejects are counted and
    routed instead of failing the read or vanishing. Lines are parsed from
    the text with ``from_csv``, so a query may select the rejects alone. Spaces
    after a comma do not belong to the field.
    """
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": bad_col, "ignoreLeadingWhiteSpace": "true"}
    parsed = spark.read.text(path).select(F.from_csv(F.col("value"), f"{schema_ddl}, {bad_col} STRING", opts)
                                          .alias("_r"))
    return parsed.select("_r.*")


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Space-separated access log lines to (ip, user_id, event_time, method, url).

    Fields are split at every single space; a valid line has at least 7 and a
    real ``dd/MM/yyyy:HH:mm:ss`` time (UTC) in field 3.
    """
    parts = F.split(F.col(line_col), " ", -1)

    def f(i: int):
        return F.get(parts, i)

    t_txt = f(3)
    t = F.when(t_txt.rlike(ACCESS_TIME_TEXT), F.try_to_timestamp(t_txt, F.lit(ACCESS_TIME_FORMAT)))
    valid = (F.size(parts) >= 7) & t.isNotNull()
    valid = F.coalesce(valid, F.lit(False))

    def keep(c):
        return F.when(valid, F.trim(c))

    return lines.select(*[c for c in lines.columns if c != line_col],
                        keep(f(0)).alias("ip"), keep(f(1)).alias("user_id"),
                        F.when(valid, t).alias("event_time"),
                        keep(f(5)).alias("method"), keep(f(6)).alias("url"),
                        valid.alias("valid"), F.col(line_col).alias("raw_line"))


def ingest_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Parsed access log; malformed lines have ``valid`` false."""
    out = parse_access_log(read_table(spark, base, "access_lines"))
    return out.select("line_no", "ip", "user_id", "event_time", "method", "url", "valid")


INGEST_ACCESS_LOG_SQL = r"""
WITH p AS (SELECT line_no, string_split(line, ' ') AS f FROM access_lines),
t AS (SELECT line_no, f, CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                             THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS et FROM p),
v AS (SELECT *, coalesce(len(f) >= 7 AND et IS NOT NULL, false) AS ok FROM t)
SELECT line_no, CASE WHEN ok THEN trim(f[1]) END AS ip, CASE WHEN ok THEN trim(f[2]) END AS user_id,
       CASE WHEN ok THEN et END AS event_time, CASE WHEN ok THEN trim(f[6]) END AS method,
       CASE WHEN ok THEN trim(f[7]) END AS url, ok AS valid
FROM v
"""

INTEGER_VARIANTS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_search_json(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode JSON search messages: user_id (JSON integer), search_keyword and action_time (JSON strings).

    ``valid`` is true when the value is one JSON object and nothing else; of a
    repeated name the last value counts. A field of another JSON type than
    declared is null. Texts are kept exactly as decoded.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores what follows a complete value. Text after the object
    # breaks at least one of the two wrappings, whatever brackets it holds.
    listed = F.try_parse_json(F.concat(F.lit("["), value_col, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"m":'), value_col, F.lit("}")))
    v = F.try_variant_get(listed, "$[0]", "variant")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & named.isNotNull()
                        & F.try_variant_get(listed, "$[1]", "variant").isNull(), F.lit(False))

    def typed(path: str, kinds: list[str], to: str):
        part = F.try_variant_get(v, path, "variant")
        return F.when(is_obj & F.schema_of_variant(part).isin(kinds), F.try_variant_get(v, path, to))

    return messages.select(*[c for c in messages.columns if c != value_col],
                           typed("$.user_id", INTEGER_VARIANTS, "bigint").alias("user_id"),
                           typed("$.search_keyword", ["STRING"], "string").alias("search_keyword"),
                           typed("$.action_time", ["STRING"], "string").alias("action_time"),
                           is_obj.alias("valid"), F.col(value_col).alias("raw_value"))


def ingest_search_json(spark: SparkSession, base: str) -> DataFrame:
    """Typed search table from queue messages; undecodable messages have ``valid`` false."""
    out = parse_search_json(read_table(spark, base, "search_messages"))
    return out.select("msg_partition", "msg_offset", "user_id", "search_keyword", "action_time", "valid")


def search_relay_payload(parsed: DataFrame) -> DataFrame:
    """Valid messages re-encoded as JSON holding only user_id and search_keyword (nulls written)."""
    body = F.to_json(F.struct("user_id", "search_keyword"), {"ignoreNullFields": "false"})
    return parsed.where("valid").select("msg_partition", "msg_offset", body.alias("value"))


def search_topic_relay(spark: SparkSession, base: str) -> DataFrame:
    """Search messages relayed as ``{"user_id": .., "search_keyword": ..}``."""
    return search_relay_payload(parse_search_json(read_table(spark, base, "search_messages")))


def click_lines_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """Every stored click line as one unkeyed string message, unchanged."""
    return read_table(spark, base, "click_lines").select("line_no", F.col("line").alias("value"))


CLICK_LINES_TO_TOPIC_SQL = "SELECT line_no, line AS value FROM click_lines"
