"""A quality rule whose cutoffs are proven on labelled documents.

The rule looks at several measures of a text, each relative to what is high for good
documents of its stratum (language), and rejects where the highest of them, the
document's level, reaches the stratum's cutoff. A third of the labelled good documents
tells what is high, the others are the evidence: for each cutoff, from the loosest on,
the exact binomial (Clopper-Pearson) upper bound on the share of good documents that
would be rejected is computed. The last cutoff before the first whose bound is over
the allowed false rejection is taken. As the order is fixed and ends at the first
failure, the error chance is divided by the number of strata only. A stratum without
such proof has no rule.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import broadcast_up_to, stored
from eventide.session import ship_package
from eventide.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_FALSE_REJECTION = 0.04  # of good documents, in any stratum
ERROR_CHANCE = 0.05  # that any chosen cutoff breaks its limit
STEPS = 40  # levels up to what is high for good documents
HIGH = 0.99  # the share of good documents that are below what is high
LEAST_HIGH = 0.01  # where good documents have next to nothing of a measure

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_capitals bigint, n_marks bigint"


def measure(text: bytes | None) -> tuple[int, ...]:
    """The counts of ``MEASURES`` for one UTF-8 text; all 0 for null."""
    text = text or b""
    words = text.split()
    n = len(words)
    ids: dict[bytes, int] = {}
    order = [ids.setdefault(w, len(ids)) for w in words]
    windows = list(zip(order, order[1:], order[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, reach = Counter(windows), 0
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated += i + 3 - max(reach, i)
                reach = i + 3
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = b"".join(words)
    chars = len(letters.decode())
    symbols = len(letters) - len(letters.translate(None, SYMBOLS))
    capitals = len(letters) - len(letters.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(letters) - len(letters.translate(None, b"!?#$%&*+/<=>@\\^_|~"))
    return n, chars, symbols, len(lines) - len(set(lines)), repeated, capitals, marks


def measures(text: Column) -> Column:
    """The measures of a text column as a struct."""
    names = [part.split()[0] for part in MEASURES.split(", ")]

    @F.arrow_udf(f"struct<{MEASURES.replace(' bigint', ':bigint')}>")
    def count(texts: pa.Array) -> pa.Array:
        rows = [measure(t) for t in texts.cast(pa.binary()).to_pylist()]
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
    return count(text)


def rule_values() -> dict[str, Column]:
    """What the rule looks at: shares between 0 and 1 of words or characters."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {"symbols": share("n_symbols", "word_chars"), "marks": share("n_marks", "word_chars"),
            "capitals": share("n_capitals", "word_chars"), "repeats": share("n_repeat_words", "n_words")}


def upper_bound(rejected: int, total: int, error: float) -> float:
    """The exact binomial upper bound: the rate at which ``rejected`` or fewer of ``total`` has chance ``error``."""
    if rejected >= total:
        return 1.0
    logs = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1) for k in range(rejected + 1)]
    low, high = rejected / total, 1.0
    for _ in range(40):
        rate = (low + high) / 2
        terms = [c + k * math.log(rate) + (total - k) * math.log1p(-rate) for k, c in enumerate(logs)]
        top = max(terms)
        likely = top + math.log(sum(math.exp(t - top) for t in terms)) > math.log(error)
        low, high = (rate, high) if likely else (low, rate)
    return high


def choose_cutoffs(counts: dict[object, dict[int, int]], max_false_rejection: float = MAX_FALSE_REJECTION,
                   error: float = ERROR_CHANCE) -> dict[object, int]:
    """The lowest proven level to reject from, per stratum; ``counts`` has its good documents by level."""
    chosen = {}
    for stratum, levels in counts.items():
        total, rejected = sum(levels.values()), 0
        if upper_bound(0, total, error / len(counts)) > max_false_rejection:
            continue
        for level in sorted(levels, reverse=True):  # from the loosest cutoff on; more is rejected at each
            rejected += levels[level]
            if (rejected > max_false_rejection * total
                    or upper_bound(rejected, total, error / len(counts)) > max_false_rejection):
                chosen[stratum] = level + 1
                break
    return chosen


def apply_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                stratum: str = "lang", label: str = "quality") -> DataFrame:
    """A verdict on every document: ``doc_id``, ``stratum``, the measures of its text, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    three-word windows. ``kept`` is false for these and for documents that the
    proven rule of their stratum rejects. A null stratum is a stratum of its own;
    one without enough labelled good documents has no rule.

    Texts of any length are measured whole and once; null and empty ones have no words and fail.
    Rows that repeat an id get a verdict each, and labels that do count once. An empty table gives
    no rows. Other columns are not read, so their names may be anything.
    """
    spark = docs.sparkSession
    ship_package(spark)
    read = docs.select(F.col(doc_id).alias("doc_id"), F.col(stratum).alias("stratum"), measures(F.col(text)).alias("_m"))
    counted = stored(read.select("doc_id", "stratum", "_m.*"), "text-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    rules = rule_values()
    kind = dict(docs.dtypes)[stratum]

    good = labels.where(F.col(label) == 1).select(F.col(doc_id).alias("doc_id")).distinct()
    proof = counted.where(~failed).join(good, "doc_id", "left_semi")
    third = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(3)) == 0

    # one row per stratum
    high = proof.where(third).groupBy("stratum").agg(
        *[F.greatest(F.percentile_approx(v, HIGH, 10_000), F.lit(LEAST_HIGH)).alias(f"_high_{r}") for r, v in rules.items()]
    ).collect()
    columns = f"_s {kind}, " + ", ".join(f"_high_{r} double" for r in rules)
    level = F.floor(F.greatest(*[v / F.col(f"_high_{r}") for r, v in rules.items()]) * STEPS)
    scales = broadcast_up_to(spark.createDataFrame([tuple(row) for row in high], columns), 100_000)
    # one row per stratum and level, of which there are at most STEPS / LEAST_HIGH
    table = (proof.where(~third).join(scales, F.col("stratum").eqNullSafe(F.col("_s")))
             .groupBy("_s", level.alias("level")).count().collect())
    counts: dict[object, dict[int, int]] = {}
    for row in table:
        counts.setdefault(row["_s"], {})[row["level"]] = row["count"]
    cutoffs = choose_cutoffs(counts)
    if not cutoffs:
        return counted.withColumn("kept", ~failed)
    rows = [(*row, cutoffs[row["stratum"]]) for row in high if row["stratum"] in cutoffs]
    found = broadcast_up_to(spark.createDataFrame(rows, columns + ", _cut long"), 100_000)
    rejected = F.coalesce(level >= F.col("_cut"), F.lit(False))
    return (counted.join(found, F.col("stratum").eqNullSafe(F.col("_s")), "left")
            .withColumn("kept", ~failed & ~rejected).drop("_s", "_cut", *[f"_high_{r}" for r in rules]))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality measures, and whether the base rule and the proven rule keep it."""
    return apply_rules(read_table(spark, base, "documents"), read_table(spark, base, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
