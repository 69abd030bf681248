"""Benchmark decontamination: find and remove training text that repeats benchmark items.

The words of every benchmark item are cut into windows of ten words, and the
windows form a small hash table that is broadcast when its size allows it.
Every training text is split into words once; the hash of each of its word
windows is looked up in that table, and the words themselves are compared
before a hit counts. Only hits and one marker row per document are shuffled.

Everything is built from Spark SQL expressions that take part in code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import WORD_GAPS, ascii_lower
from eventide.sources.tables import read_table

WIDTH = 10
# Up to so many benchmark windows (about 100 bytes each) the lookup table is broadcast.
BROADCAST_WINDOWS = 500_000


def _split(text: str) -> Column:
    return F.split(ascii_lower(F.coalesce(F.col(text), F.lit(""))), WORD_GAPS)


def _with_words(df: DataFrame, text: str) -> DataFrame:
    """Add ``_w`` (the split text), ``_lead`` (1 if it starts with an empty piece) and ``_n`` (its number of words)."""
    out = df.withColumn("_w", _split(text))
    out = out.withColumn("_lead", (F.element_at("_w", 1) == "").cast("int"))
    tail = ((F.size("_w") > 1) & (F.element_at("_w", -1) == "")).cast("int")
    return out.withColumn("_n", F.size("_w") - F.col("_lead") - tail)


def benchmark_windows(benchmark: DataFrame, width: int = WIDTH, item_id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """One row per distinct word window: its ``hash``, ``len`` and ``window``, and the ``items`` that hold it.

    An item shorter than ``width`` words is a single window; one without words has none.
    """
    words = _with_words(benchmark.select(F.col(item_id).alias("_item"), F.col(text).alias("_text")), "_text")
    words = words.where("_n > 0").withColumn("_len", F.least("_n", F.lit(width)))
    starts = words.select("_item", "_w", "_lead", "_len", F.explode(F.sequence(F.lit(0), F.expr("_n - _len"))).alias("_s"))
    windows = starts.select("_item", "_len", F.expr("slice(_w, _lead + _s + 1, _len)").alias("window"))
    return (windows.groupBy("window", F.col("_len").alias("len"))
            .agg(F.collect_set(F.col("_item").cast("string")).alias("items"))
            .withColumn("hash", F.xxhash64("window")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       width: int = WIDTH) -> DataFrame:
    """One row per document: the word spans that repeat a benchmark window, and the items they come from.

    Returns the document's id under its own name, ``_text_hash`` (the 64-bit
    hash of the text), ``n_words``, ``n_hit`` (words in any span), ``spans``
    (word positions from 0, end excluded, apart from each other, ordered) and
    ``items`` (distinct ids as strings, sorted). A null or empty text has no
    words. Documents that repeat in id and text give one row each; a null id is
    an id like any other. An empty benchmark contaminates nothing. Benchmark
    rows with a null id mark words but name no item.
    """
    windows = benchmark_windows(benchmark, width).select("hash", "window", "items", "len")
    known = windows.groupBy("len").count().collect()  # at most `width` rows
    lengths = sorted(r["len"] for r in known) or [width]
    if sum(r["count"] for r in known) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    k = len(lengths)
    words = _with_words(docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")), "_text")
    words = words.select("_id", F.xxhash64("_text").alias("_h"), "_w", "_lead", "_n")
    # code -1 is the document's marker; any other one names a start and one of the window lengths
    codes = words.select("*", F.explode(F.sequence(F.lit(-1), F.col("_n") * k - 1)).alias("_code"))
    at = codes.withColumn("_s", F.expr(f"_code div {k}").cast("int"))
    length = F.lit(lengths[0])
    for i, n in enumerate(lengths[1:], 1):
        length = F.when(F.col("_code") % k == i, F.lit(n)).otherwise(length)
    at = at.withColumn("_len", length)
    at = at.where("_code = -1 or _s + _len <= _n")
    window = F.expr("slice(_w, _lead + _s + 1, _len)")
    key = F.when(F.col("_code") == -1, F.col("_h")).otherwise(F.xxhash64(window))
    found = at.withColumn("_key", key).join(windows, F.col("_key") == F.col("hash"), "left")
    found = found.where((F.col("_code") == -1) | (F.col("window") == window))
    marker = F.col("_code") == -1
    rows = found.select("_id", "_h", "_n", marker.cast("int").alias("_marker"),
                        F.when(marker, -1).otherwise(F.col("_s")).alias("_from"),
                        F.when(marker, -1).otherwise(F.col("_s") + F.col("len")).alias("_to"),
                        F.when(~marker, F.col("items")).alias("_items"))
    order = Window.partitionBy("_id", "_h").orderBy("_from", "_to")
    before = F.max("_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_new", F.coalesce(F.col("_from") > before, F.lit(True)).cast("int"))
    rows = rows.withColumn("_span", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = rows.groupBy("_id", "_h", "_n", "_span").agg(
        F.min("_from").alias("start"), F.max("_to").alias("end"), F.sum("_marker").alias("_copies"),
        F.array_distinct(F.flatten(F.collect_set("_items"))).alias("_items"))
    real = F.col("end") > F.col("start")
    report = spans.groupBy("_id", "_h", "_n").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.sum("_copies").alias("_copies"),
        F.array_sort(F.collect_list(F.when(real, F.struct("start", "end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_items")))).alias("items"))
    each = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    return report.select(F.col("_id").alias(doc_id), F.col("_h").alias("_text_hash"),
                         F.col("_n").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                         "spans", "items", each.alias("_copy")).drop("_copy")


def remove_contamination(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", doc_id: str = "doc_id",
                         text: str = "text", width: int = WIDTH) -> DataFrame:
    """``docs`` without what repeats the benchmark; columns and clean rows stay as they are.

    ``remove`` is ``documents`` (drop every document with a hit) or ``spans``
    (cut the hit words, each with the characters before it, out of the text).
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    hits = find_contamination(docs, benchmark, doc_id, text, width).where("n_hit > 0")
    hits = hits.select(F.col(doc_id).alias("_hit_id"), F.col("_text_hash").alias("_hit_hash"),
                       F.col("spans").alias("_hit_spans")).dropDuplicates(["_hit_id", "_hit_hash"])
    same = docs[doc_id].eqNullSafe(F.col("_hit_id")) & (F.xxhash64(docs[text]) == F.col("_hit_hash"))
    if remove == "documents":
        return docs.join(hits, same, "left_anti")
    word = WORD_GAPS[:-1].replace("[", "[^")
    pieces = F.regexp_extract_all(F.col(text), F.lit(f"({WORD_GAPS[:-1]}*{word}+)"), F.lit(1))
    tail = F.regexp_extract(F.col(text), f"({WORD_GAPS[:-1]}*)$", 1)
    clean = F.filter(pieces, lambda p, i: ~F.exists("_hit_spans", lambda s: (i >= s["start"]) & (i < s["end"])))
    cut = F.when(F.col("_hit_spans").isNull(), F.col(text)).otherwise(F.concat(F.array_join(clean, ""), tail))
    return docs.join(hits, same, "left").withColumn(text, cut).select(*docs.columns)


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats the benchmark table, and a digest of the items it repeats."""
    found = find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
