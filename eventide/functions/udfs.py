"""User-defined functions: a scalar string hash, a url-splitting table function,
and a weighted-average aggregate.

Each has a built-in expression form, used by the jobs because it stays inside
whole-stage code generation, and a registered Python form so SQL users get the
same extension point. Tests check that the two agree.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.udtf import AnalyzeResult

from eventide.functions.time import col_
from eventide.session import ship_package

TWO_32 = 1 << 32
TWO_31 = 1 << 31


def utf16_length(c) -> Column:
    """Length in UTF-16 code units (a character beyond the BMP counts 2)."""
    return (F.octet_length(F.encode(col_(c), "UTF-16BE")) / 2).cast("int")


def string_hash(c) -> Column:
    """32-bit signed ``h = 31 * h + unit`` over the UTF-16 code units of ``c``.

    Units are read from the hex of the UTF-16BE bytes, four digits each, and
    folded modulo 2^32; the result is read as two's complement. Null gives null.
    """
    s = col_(c)
    units = F.transform(F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1),
                        lambda u: F.conv(u, 16, 10).cast("long"))
    h = F.aggregate(units, F.lit(0).cast("long"),
                    lambda acc, u: F.pmod(acc * F.lit(31) + u, F.lit(TWO_32)))
    signed = F.when(h >= F.lit(TWO_31), h - F.lit(TWO_32)).otherwise(h).cast("int")
    return F.when(s.isNull(), F.lit(None).cast("int")).otherwise(signed)


def _py_string_hash(s: str | None) -> int | None:
    if s is None:
        return None
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + ((data[i] << 8) | data[i + 1])) % TWO_32
    return h - TWO_32 if h >= TWO_31 else h


@pandas_udf(T.IntegerType())
def string_hash_udf(s: pd.Series) -> pd.Series:
    """Arrow-batched Python form of :func:`string_hash`."""
    return s.map(_py_string_hash).astype("Int32")


def split_keep_inner(c, sep: str = "?") -> Column:
    """Split at every ``sep``; drop empty pieces at the end only.

    A value without ``sep`` is one piece, even when empty. Null gives null.
    """
    s = col_(c)
    pieces = F.split(s, "\\" + sep if sep in ".?*+^$|()[]{}\\" else sep, -1)
    last = F.aggregate(F.sequence(F.lit(1), F.size(pieces)), F.lit(0),
                       lambda acc, i: F.when(F.element_at(pieces, i) != F.lit(""), i).otherwise(acc))
    trimmed = F.slice(pieces, F.lit(1), last)
    return F.when(s.contains(sep), trimmed).otherwise(F.array(s))


def split_words(df, col: str = "url", sep: str = "?"):
    """One row per piece of ``col`` split at ``sep``: ``pos``, ``word``, ``length`` (UTF-16 units)."""
    return (df.select("*", F.posexplode(split_keep_inner(col, sep)).alias("pos", "word"))
              .withColumn("pos", F.col("pos").cast("int"))
              .withColumn("length", utf16_length("word")))


@udtf(returnType="pos: int, word: string, length: int")
class SplitUrl:
    """Table function: the pieces of a url split at '?', with their UTF-16 lengths."""

    def eval(self, url: str | None):
        if url is None:
            return
        if "?" not in url:
            pieces = [url]
        else:
            pieces = url.split("?")
            while pieces and pieces[-1] == "":
                pieces.pop()
        for i, p in enumerate(pieces):
            yield i, p, len(p.encode("utf-16-be")) // 2


@udtf
class LargestTwo:
    """Table aggregate: the two rows of each partition with the largest last column, and their ``rank``.

    ``SELECT * FROM largest_two(TABLE(SELECT day, cnt FROM counts) PARTITION BY day)``. Rows whose last
    column is null are skipped; equal values both count.
    """

    @staticmethod
    def analyze(table):
        return AnalyzeResult(T.StructType([*table.dataType.fields, T.StructField("rank", T.IntegerType())]))

    def __init__(self):
        self.best = []

    def eval(self, row):
        if row[-1] is not None:
            self.best = sorted([*self.best, tuple(row)], key=lambda r: r[-1], reverse=True)[:2]

    def terminate(self):
        for rank, row in enumerate(self.best, 1):
            yield *row, rank


def truncated_div(num: Column, den: Column) -> Column:
    """Exact integer quotient truncated toward zero; null when ``den`` is null or 0.

    ``%`` keeps the sign of the dividend, so ``num - num % den`` is an exact
    multiple of ``den`` and the division is exact.
    """
    den = F.nullif(den, F.lit(0))
    return ((num - num % den) / den).cast("long")


def weighted_avg(value, weight) -> Column:
    """``sum(value * weight) div sum(weight)`` in exact integer arithmetic; null when the weights sum to 0.

    A row whose value or weight is null is skipped, weight included.
    """
    v, w = col_(value).cast("decimal(38,0)"), col_(weight).cast("decimal(38,0)")
    num = F.sum(v * w)
    den = F.sum(F.when(v.isNotNull(), w))
    return truncated_div(num, den)


@pandas_udf(T.LongType())
def weighted_avg_udf(value: pd.Series, weight: pd.Series) -> int | None:
    """Grouped-aggregate Python form of :func:`weighted_avg` (exact integers)."""
    pairs = [(int(v), int(w)) for v, w in zip(value, weight) if pd.notna(v) and pd.notna(w)]
    num = sum(v * w for v, w in pairs)
    den = sum(w for _, w in pairs)
    if den == 0:
        return None
    q = abs(num) // abs(den)
    return q if (num >= 0) == (den > 0) else -q


def register(spark: SparkSession) -> None:
    """Register the Python forms under SQL names: string_hash, split_url, largest_two, weighted_avg."""
    ship_package(spark)
    spark.udf.register("string_hash", string_hash_udf)
    spark.udtf.register("split_url", SplitUrl)
    spark.udtf.register("largest_two", LargestTwo)
    spark.udf.register("weighted_avg", weighted_avg_udf)
