"""Mix document sources to target weights with Pareto order sampling.

Every source gets a target number of words: its share by weight of all words,
but at most ``cap`` times what it has. The target is spread over the source's
documents as expected copies, more for longer documents. The whole part of the
expected copies is certain; the fractional part is the document's chance of one
more copy. These chances are drawn as one fixed-size sample: documents are
ranked by random odds divided by inclusion odds, and taken from the lowest rank
on until the source's words reach its target.

Random numbers are hashes of the document, so a rerun gives the same mix. Rank
sums are taken per (source, rank range), so no task holds a whole source.
Everything is built from Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import broadcast_up_to, stored, token_count
from eventide.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
CAP = 3
RANK_RANGES = 4096
# Plans of up to so many (source, length class) rows are broadcast.
BROADCAST_PLAN = 500_000


def share_out(groups: DataFrame, within: list[str], order: list[str], weight: Column, limit: Column,
              total: Column) -> DataFrame:
    """Add ``_level``: the number c for which the sum of ``least(limit, c * weight)`` over ``within`` is ``total``.

    Groups at their limit leave their excess to the others, in proportion to
    weight. ``_level`` is null where every group is at its limit.
    """
    rows = groups.withColumn("_wt", weight).withColumn("_lim", limit).withColumn("_tot", total)
    by_fill = Window.partitionBy(*within).orderBy(F.try_divide("_lim", "_wt").asc_nulls_first(), *order)
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("_tot") - F.coalesce(F.sum("_lim").over(before), F.lit(0.0))
    rows = rows.withColumn("_c", F.try_divide(left, F.sum("_wt").over(after)))
    open_ = (F.col("_c") * F.col("_wt") < F.col("_lim")) & (F.col("_wt") > 0)
    first_open = F.min_by("_c", F.when(open_, F.try_divide("_lim", "_wt"))).over(Window.partitionBy(*within))
    return rows.withColumn("_level", first_open).drop("_wt", "_lim", "_tot", "_c")


def with_measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                  seed: int = 7) -> DataFrame:
    """Add ``_size`` (words), ``_class`` (bit length of the size), ``_source`` and ``_draw`` (uniform in (0, 1))."""
    size = token_count(F.col(text))
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11)
    return (docs.withColumn("_size", size).withColumn("_class", F.length(F.bin("_size")))
            .withColumn("_source", F.col(source)).withColumn("_draw", (bits + 0.5) / F.lit(float(2 ** 53))))


def _rank() -> Column:
    """Random odds over inclusion odds."""
    draw, chance = F.col("_draw"), F.col("_chance")
    return F.when(chance > 0, draw * (1 - chance) / ((1 - draw) * chance))


def _range() -> Column:
    return F.floor(F.col("_rank") / (1 + F.col("_rank")) * RANK_RANGES)


def mixing_plan(measured: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: int = CAP) -> DataFrame:
    """One row per (source, length class): certain copies, chance of one more, and the source's last rank taken."""
    classes = measured.groupBy("_source", "_class").agg(F.sum("_size").alias("_words"))
    sources = classes.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    # one row per source from here on, so windows without a key stay small
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("_weight", weight).withColumn("_all", F.sum("source_size").over(every))
    sources = sources.withColumn("_one", F.lit(0))
    sources = share_out(sources, ["_one"], ["_source"], F.col("_weight"), F.lit(float(cap)) * F.col("source_size"),
                        F.col("_all").cast("double"))
    limit = F.col("source_size") * float(cap)
    sources = sources.withColumn("target", F.coalesce(F.least(limit, F.col("_level") * F.col("_weight")), limit))
    sources = sources.select(F.col("_source").alias("_src"), "source_size", "target")

    plan = classes.join(sources, F.col("_source").eqNullSafe(F.col("_src"))).drop("_src")
    words = F.col("_words").cast("double")
    plan = share_out(plan, ["_source"], ["_class"], F.col("_class") * words, cap * words, F.col("target"))
    copies = F.coalesce(F.least(F.lit(float(cap)), F.col("_level") * F.col("_class")), F.lit(float(cap)))
    plan = plan.withColumn("_copies", copies).withColumn("_whole", F.floor("_copies"))
    plan = plan.withColumn("_chance", F.col("_copies") - F.col("_whole"))
    left = F.col("target") - F.sum(F.col("_whole") * F.col("_words")).over(Window.partitionBy("_source"))
    plan = plan.withColumn("_left", left).drop("_words", "_level", "_copies")
    plan = stored(plan, "mixing-plan")

    ranked = _attach(measured, plan).withColumn("_rank", _rank()).where("_rank is not null")
    ranked = ranked.withColumn("_range", _range())
    ranges = ranked.groupBy("_source", "_range").agg(F.sum("_size").alias("_in"))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("_source").alias("_src"), F.col("_range").alias("_rng"),
                           F.coalesce(F.sum("_in").over(earlier), F.lit(0)).alias("_before"))
    ranges = broadcast_up_to(ranges, BROADCAST_PLAN)
    ranked = ranked.join(ranges, F.col("_source").eqNullSafe(F.col("_src")) & (F.col("_range") == F.col("_rng")))
    inside = Window.partitionBy("_source", "_range").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_before") + F.coalesce(F.sum("_size").over(inside), F.lit(0)) + F.col("_size") / 2
    taken = ranked.withColumn("_middle", middle).where("_middle <= _left")
    last = taken.groupBy(F.col("_source").alias("_src")).agg(F.max("_rank").alias("_last"))
    return plan.join(last, F.col("_source").eqNullSafe(F.col("_src")), "left").drop("_src")


def _attach(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each measured document with the plan row of its source and length class."""
    plan = broadcast_up_to(plan.withColumnsRenamed({"_source": "_psource", "_class": "_pclass"}), BROADCAST_PLAN)
    same = F.col("_source").eqNullSafe(F.col("_psource")) & (F.col("_class") == F.col("_pclass"))
    return measured.join(plan, same).drop("_psource", "_pclass")


def with_copies(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies`` (0 to ``cap``) to every measured document, beside its source's size and target."""
    rows = _attach(measured, plan).withColumn("_rank", _rank())
    more = F.coalesce(F.col("_rank") <= F.col("_last"), F.lit(False)).cast("long")
    return rows.withColumn("copies", F.col("_whole") + more)


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, cap: int = CAP, seed: int = 7) -> DataFrame:
    """The mixed corpus: ``docs`` with each row repeated as often as the mix takes it, columns as they are.

    Sources take ``weights`` in turn, ordered by code point with null last.
    Null and empty texts have no words; they follow the copies of their source's
    shortest documents. Rows that repeat in id and text share one draw. An empty
    table gives an empty mix. Other columns may have any names.
    """
    measures = ["_size", "_class", "_source", "_draw"]
    # each row travels as one value, so its column names meet none of the plan's
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(doc_id).alias("_id"), F.col(text).alias("_text"),
                       F.col(source).alias("_from"))
    measured = with_measures(rows, "_id", "_text", "_from", seed).drop("_id", "_text", "_from")
    plan = stored(mixing_plan(stored(measured.select(*measures), "mixing-sizes"), weights, cap), "mixing-cuts")
    mixed = with_copies(measured, plan).where("copies > 0")
    return mixed.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """For every document, how many of its words the mix of all sources takes, repeats counted."""
    docs = read_table(spark, base, "documents")
    sized = stored(with_measures(docs).select("doc_id", "_size", "_class", "_source", "_draw"), "mixing-sizes")
    rows = with_copies(sized, mixing_plan(sized))
    return rows.select("doc_id", F.col("_size").alias("size"), "source_size", "target",
                       (F.col("copies") * F.col("_size")).alias("taken"))
