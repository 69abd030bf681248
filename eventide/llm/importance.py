"""Resample a corpus towards a target text: documents whose words are likelier in the target are drawn more often.

Words and word sequences are hashed into a fixed number of buckets. A bucket's gain
is the logarithm of how much likelier it is in the target than in the corpus, and a
document's weight is the sum over its features. Random noise of the Gumbel kind,
fixed by the document's id, is added to the weights; the highest scores are then a
sample without replacement in proportion to the likelihood ratios.

Texts stay bytes: one 256-byte table lower-cases letters and blanks what separates
words, ``split`` gives the words, and the checksum of a sequence goes on from that of
its beginning.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import stored
from eventide.operators.ranking import rank_all
from eventide.session import ship_package
from eventide.sources.tables import read_table

WORDS_TOGETHER = 1
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

_KEPT = (string.ascii_letters + string.digits).encode()
# A-Z become a-z; every other ASCII character but digits and letters becomes a space.
WORD_BYTES = bytes(b if b > 127 else b"%c" % b in _KEPT and ord(chr(b).lower()) or 32 for b in range(256))


def features(text: bytes | None, together: int = WORDS_TOGETHER) -> tuple[int, list[int]]:
    """The number of words, and the CRC-32 of every run of 1 to ``together`` words joined by spaces."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs = list(map(crc32, words))
    found = runs[:]
    if together > 1:
        following = [b" " + w for w in words]
        for size in range(1, together):
            runs = list(map(crc32, following[size:], runs))
            found += runs
    return len(words), found


def bucket_counts(texts: DataFrame, text: str = "text", together: int = WORDS_TOGETHER, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; only one number per bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            seen: Counter[int] = Counter()
            for one in batch["text"].cast(pa.binary()).to_pylist():
                seen.update(features(one, together)[1])
            places = np.fromiter(seen, np.int64, len(seen)) % buckets
            np.add.at(total, places, np.fromiter(seen.values(), np.int64, len(seen)))
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    rows = (texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over that in the corpus, one added to every count."""
    buckets = len(corpus)
    all_corpus, all_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
             together: int = WORDS_TOGETHER, buckets: int = BUCKETS, min_words: int = MIN_WORDS,
             percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Score every document against the target texts and draw ``percent`` of those with ``min_words`` words or more.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, ... for drawn
    documents from the highest score on, null for others. The same ids, texts and seed give the same draw.

    Null and empty texts have no features and weigh 0; texts of any length count whole; a null id
    counts as an empty one; repeated rows count and are drawn each by itself; equal scores go by the
    smaller id; an empty table gives no rows, and an empty target makes all words equally welcome
    but for their frequency. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs, text, together, buckets),
                                                      bucket_counts(target, target_text, together, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for one in batch["text"].cast(pa.binary()).to_pylist():
                n_words, found = features(one, together)
                rows.append((n_words, len(found), gains.value[np.array(found, np.int64) % buckets].sum()))
            n_words, n_features, weight = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": n_words, "n_features": n_features, "weight": weight})

    weights = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance))).cast("long")
    scored = stored(weights.select("*", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= min_words).alias("able")), "importance")
    drawn = scored.where("able").count() * percent // 100
    ranked = rank_all(scored, [F.desc("able"), F.desc("score"), F.asc("doc_id")])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Draw a tenth of the documents so that their words resemble those of the benchmark texts."""
    return resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
