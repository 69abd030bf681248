"""Word counts over document text: final counts, ranked counts, and running counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ranking, scan
from eventide.sources.tables import read_table

# Token separators: space, tab, LF, vertical tab, form feed and CR (the ASCII
# whitespace of Java's \s); every other character, other Unicode spaces
# included, belongs to a token.
SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"


def tokens(text) -> Column:
    """Array of the maximal runs of non-separator characters; empty for null text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(t, F.lit("")), SEPARATORS, -1), lambda w: w != F.lit(""))


def word_count_from(docs: DataFrame, text: str = "text") -> DataFrame:
    return docs.select(F.explode(tokens(text)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every whitespace-separated token over all document text."""
    return word_count_from(read_table(spark, base, "documents"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def word_count_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Word counts over every line of the text files under ``path``, read line by line."""
    return word_count_from(read_text_lines(spark, path), "value")


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""


def word_count_ranked(spark: SparkSession, base: str) -> DataFrame:
    """Word counts with gap-free ranks by count descending, then word ascending."""
    ranked = ranking.rank_all(word_count(spark, base), [F.desc("cnt"), F.asc("word")])
    return ranked.select("rank", "word", "cnt")


WORD_COUNT_RANKED_SQL = ("SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt FROM ("
                         + WORD_COUNT_SQL + ")")


def word_count_running(spark: SparkSession, base: str) -> DataFrame:
    """For every token occurrence, the count of that token so far (documents by id, tokens in order)."""
    docs = read_table(spark, base, "documents")
    occ = docs.select("doc_id", F.posexplode(tokens("text")).alias("pos", "word"))
    occ = occ.withColumn("pos", F.col("pos").cast("int"))
    # bucket bounds come from the document ids, so the text is not split an extra time to find them
    out = scan.running(occ, ["word"], ["doc_id", "pos"], [scan.Running("cnt", "count", F.lit(1))],
                       bounds_from=docs)
    return out.select("doc_id", "pos", "word", "cnt")


WORD_COUNT_RUNNING_SQL = r"""
WITH t AS (
    SELECT doc_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word
    FROM (SELECT doc_id, list_filter(regexp_split_to_array(coalesce(text, ''), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w
          FROM documents)
)
SELECT doc_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY doc_id, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM t
"""
