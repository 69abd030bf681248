"""Score whole documents with a gated recurrent language model trained on the corpus.

Word counts cover every training document. The most frequent words are the
model's vocabulary; any other word is one token to the model, shared out by the
counts. Training is spread out: every task trains the same starting model on its
own share of the training documents, and the weights are averaged.

Words too rare for the table that every task holds are counted by a join on the
word's hash, so the vocabulary may be of any size.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import portions, stored
from eventide.llm.recurrent import GatedModel
from eventide.session import ship_package
from eventide.sources.tables import read_table

MODEL_WORDS = 4096  # words that the model tells apart
TABLE_WORDS = 100_000  # words whose counts every task holds
HELD_OUT = (7, 2)  # documents whose id hash leaves 2 when divided by 7 are never learned from
CHUNK = 4096
TOGETHER_BYTES = 10 << 20  # text that a task reads side by side

SCORED = ("_row bigint, doc_id bigint, held_out boolean, n_tokens bigint, known bigint, logs double, model double, "
          "rare array<bigint>")


def _remainder(doc_id: int | None) -> int:
    return zlib.crc32(str(doc_id).encode()) % HELD_OUT[0] if doc_id is not None else 0


def _word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``hash`` and ``n`` over all training documents (columns ``_id``, ``_text``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def emit() -> pa.RecordBatch:
            batch = pa.record_batch({"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())})
            seen.clear()
            return batch
        for batch in batches:
            for one, text in zip(batch["_id"].to_pylist(), batch["_text"].cast(pa.binary()).to_pylist(), strict=True):
                if _remainder(one) != HELD_OUT[1]:
                    seen.update((text or b"").lower().split())
            if len(seen) > 1_000_000:
                yield emit()
        yield emit()
    words = docs.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return words


class Vocabulary:
    """The frequent words by falling count, and how the model numbers tokens."""

    def __init__(self, words: list[bytes], counts: list[int], all_tokens: int, all_words: int, ends: int):
        self.place = {w: i for i, w in enumerate(words)}
        self.counts = np.array(counts, np.int64)
        self.logs = np.log10(self.counts + 1.0)
        self.known_words = min(len(words), MODEL_WORDS)
        self.rare, self.end = self.known_words, self.known_words + 1
        in_model = int(self.counts[:self.known_words].sum())
        self.frequencies = np.append(self.counts[:self.known_words], [all_tokens - ends - in_model, ends]).astype(float)
        self.rare_total = all_tokens - ends - in_model + all_words - 1 - self.known_words + 1
        self.ends = ends

    def lookup(self, words: list[bytes]) -> np.ndarray:
        """Place of each word by falling count; -1 for words beyond the table."""
        return np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))

    def tokens(self, places: np.ndarray) -> np.ndarray:
        """The model's tokens, end included."""
        return np.append(np.where((places < 0) | (places >= self.known_words), self.rare, places), self.end).astype(np.int32)


def train(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights averaged over all tasks, each trained on all training documents that it reads."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        model, seen = GatedModel(words.frequencies), 0
        for batch in (part for whole in batches for part in portions(whole, "_text", TOGETHER_BYTES)):
            texts = [words.tokens(words.lookup((t or b"").lower().split()))
                     for one, t in zip(batch["_id"].to_pylist(), batch["_text"].cast(pa.binary()).to_pylist(), strict=True)
                     if _remainder(one) != HELD_OUT[1]]
            if texts:
                model.train(texts)
                seen += sum(map(len, texts))
        if seen:
            flat = model.flat()
            parts = [flat[i:i + CHUNK].astype(float) for i in range(0, len(flat), CHUNK)]
            yield pa.record_batch({"part": pa.array(range(len(parts)), pa.int32()), "weights": pa.array(parts, pa.list_(pa.float64())),
                                   "seen": pa.array([float(seen)] * len(parts))})

    parts = docs.mapInArrow(learn, "part int, weights array<double>, seen double")
    mean = parts.groupBy("part").agg(Summarizer.mean(array_to_vector("weights"), F.col("seen")).alias("mean"))
    # the model's own size, whatever the corpus
    rows = sorted(mean.select("part", vector_to_array("mean").alias("mean")).collect(), key=lambda r: r["part"])
    return np.concatenate([r["mean"] for r in rows]) if rows else GatedModel(vocabulary.frequencies).flat()


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: token counts, its base score by word counts alone, and the model's score.

    Both scores are log10 likelihoods of all words and the end. A null or empty
    text is just an end. Rows that repeat are scored each. An empty table gives
    an empty result; without training documents all words are unknown.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"))
    counts = stored(count_words(rows), "word-counts")
    held = F.col("_id").isNotNull() & (F.crc32(F.col("_id").cast("string").cast("binary")) % HELD_OUT[0] == HELD_OUT[1])
    ends = rows.where(~held).count()
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    tokens, words = sums["n"] + ends, sums["v"] + (ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(TABLE_WORDS).collect()
    vocabulary = Vocabulary([bytes(r["word"]) for r in top], [r["n"] for r in top], tokens, words, ends)
    weights = train(rows, vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, weights.astype(np.float32)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, flat = shared.value
        model, rare_log = GatedModel(words.frequencies).load(flat), math.log10(max(words.rare_total, 1))
        for batch in (part for whole in batches for part in portions(whole, "_text", TOGETHER_BYTES)):
            ids, texts, out, sequences = batch["_id"].to_pylist(), batch["_text"].cast(pa.binary()).to_pylist(), [], []
            for row, one, text in zip(batch["_row"].to_pylist(), ids, texts, strict=True):
                own = (text or b"").lower().split()
                places = words.lookup(own)
                sequences.append(words.tokens(places))
                found = places[places >= 0]
                to_rare = float(words.logs[found[found >= words.known_words]].sum())
                to_rare -= rare_log * (len(own) - np.count_nonzero(found < words.known_words))
                out.append({"_row": row, "doc_id": one, "held_out": _remainder(one) == HELD_OUT[1], "n_tokens": len(own) + 1,
                            "known": len(found) + (words.ends > 0), "logs": float(words.logs[found].sum()) + math.log10(words.ends + 1),
                            "model": to_rare, "rare": [_word_hash(own[i]) for i in np.flatnonzero(places < 0).tolist()]})
            for row, likelihood in zip(out, model.score(sequences).tolist(), strict=True):
                row["model"] += likelihood / math.log(10)
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_pylist(out, pa.schema([(c.split()[0], k) for c, k in zip(SCORED.split(", "), kinds, strict=True)]))

    scored = stored(rows.withColumn("_row", F.monotonically_increasing_id()).mapInArrow(score, SCORED), "scored")

    @F.arrow_udf("bigint")
    def hashed(values: pa.Array) -> pa.Array:
        return pa.array([_word_hash(w) for w in values.to_pylist()], pa.int64())

    # only words beyond the table in every task are looked up by a join
    tail = counts.where(F.col("n") <= (top[-1]["n"] if top else 0)).select(hashed("word").alias("hash"), "n")
    rare = scored.select("_row", F.explode("rare").alias("hash")).join(tail, "hash")
    looked_up = rare.groupBy("_row").agg(F.count("n").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_logs"))
    both = scored.drop("rare").join(looked_up, "_row", "left").fillna(0, ["_known", "_logs"])
    return both.select(F.col("doc_id").alias(doc_id), "held_out", "n_tokens", (F.col("known") + F.col("_known")).alias("n_known"),
                       F.lit(tokens).cast("long").alias("train_tokens"),
                       (F.col("logs") + F.col("_logs") - F.col("n_tokens") * F.log10(F.lit(float(tokens + words + 1)))).alias("base_score"),
                       (F.col("model") + F.col("_logs")).alias("score"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Every document's log likelihood under the corpus's own language model, beside its score by word counts."""
    return score_documents(read_table(spark, base, "documents"))
