"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text's words more?

One dictionary is trained on toxic text, from word beginnings that hardly occur
elsewhere, the other on the words of ordinary text that look most like them. Every
word of a text is a window and compressed with both. If the toxic dictionary gives
the shorter result, the share of the window that it saves is the window's distance,
else 0. A text's strongest window decides; its chance of being toxic is read from
distances measured on labelled documents that trained no dictionary. Longer words, and text written
without spaces, are cut into overlapping windows that cover all of it.

Only word beginnings of labelled documents are learned from, so the model holds
a few kilobytes and is sent to every task as it is.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import stored
from eventide.session import ship_package
from eventide.sources.tables import read_table

# The labelled documents that a model is fitted on: at most so many of each kind.
TOXIC_SAMPLE, ORDINARY_SAMPLE = 1000, 3000
# Bytes of a word (with its marks) that are compared, and those written in capitals so
# that the start of a word never matches the inside of another one.
WINDOW, CAPITALS = 12, 5
SHORTEST_MATCH = 5
# Least bytes from one window of a long word to the next; most Asian scripts take three for a character.
STRIDE = 3
PIECES = 150
# A run that always compresses, so that a single match in the window already shows.
PRIMER = b"-" * 24
# zstandard looks for no match that starts in the last eight bytes, so a window needs something behind it.
TAIL = b"-" * 8
# Bytes that no text has: what a window costs that neither dictionary shortens.
UNMATCHED = bytes(range(1, 9))
# A window's distance: the bytes saved, in twentieths of its length.
LEVELS = 20
CACHED_WINDOWS = 100_000  # some 15 MB in each worker
ARROW_KINDS = {"int": pa.int32(), "double": pa.float64(), "array<binary>": pa.list_(pa.binary()),
               "array<struct<window:binary,saved:int>>": pa.list_(pa.struct({"window": pa.binary(), "saved": pa.int32()}))}

_WORD_BYTES = bytes(i if 48 <= i < 58 or 97 <= i < 123 or i >= 128 else 32 for i in range(256))


def _window(word: bytes) -> bytes:
    return (b" " + word[:CAPITALS].upper() + word[CAPITALS:] + b" ")[:WINDOW]


def windows_of(words: Iterable[bytes]) -> set[bytes]:
    """The beginning of every word, and windows from character to character that cover the rest of long ones."""
    found = set()
    for word in words:
        found.add(_window(word))
        at, covered = 0, WINDOW - 1
        while covered < len(word):
            at += STRIDE
            while at < len(word) and word[at] & 0xC0 == 0x80:  # inside a character
                at += 1
            found.add(word[at:at + WINDOW])
            covered = at + WINDOW
    return found


def text_windows(text: bytes | None) -> set[bytes]:
    """The distinct windows of a whole text; none for null."""
    return windows_of(set((text or b"").lower().translate(_WORD_BYTES).split()))


def _compressor(pieces: list[bytes]) -> zstd.ZstdCompressor:
    options = zstd.ZstdCompressionParameters(
        window_log=12, hash_log=9, chain_log=11, search_log=5, strategy=zstd.STRATEGY_GREEDY,
        min_match=SHORTEST_MATCH, target_length=8, write_content_size=False, write_dict_id=False,
        format=zstd.FORMAT_ZSTD1_MAGICLESS)
    # the best pieces come last, nearest to the text, but for eight bytes that are not searched
    content = b"".join(reversed(pieces)) + b"\x00" * 8
    trained = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=options)
    return zstd.ZstdCompressor(dict_data=trained, compression_params=options)


def cover_texts(holders: dict[bytes, list[int]], foreign: dict[bytes, float], limit: int = PIECES) -> list[bytes]:
    """Word beginnings that together cover the texts that hold them several times over.

    ``foreign`` is how many ordinary texts hold each one, for as many ordinary texts as toxic ones.
    """
    numbers = {text: i for i, text in enumerate(sorted({t for texts in holders.values() for t in texts}))}
    cover = {p: np.array([numbers[t] for t in texts]) for p, texts in holders.items()}
    need = np.full(len(numbers), 6)

    def worth(piece: bytes) -> float:
        return (np.count_nonzero(need[cover[piece]] > 0) - 10 * foreign[piece]) * (len(piece) - 3)

    queue = [(-worth(p), p) for p in cover]
    heapq.heapify(queue)
    chosen: list[bytes] = []
    while queue and len(chosen) < limit:
        _, piece = heapq.heappop(queue)
        now = worth(piece)
        if np.count_nonzero(need[cover[piece]] > 0) < 3 or any(piece in c for c in chosen):
            continue
        if queue and now < -queue[0][0]:
            heapq.heappush(queue, (-now, piece))
            continue
        chosen.append(piece)
        need[cover[piece]] -= 1
    return chosen


@dataclass
class ToxicityModel:
    """Pieces of both dictionaries, and the chance of being toxic by strongest distance from 0 on."""

    toxic: list[bytes]
    ordinary: list[bytes]
    chances: list[float]

    def __post_init__(self) -> None:
        self._tools = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tools": None}

    def distance(self, windows: set[bytes]) -> int:
        """The largest share, 0 to ``LEVELS``, of any window that the toxic dictionary saves over the ordinary one."""
        if self._tools is None:
            content = b"".join(reversed(self.toxic)), b"".join(reversed(self.ordinary))
            matches = {c[i:i + SHORTEST_MATCH] for c in content for i in range(len(c) - SHORTEST_MATCH + 1)}
            toxic, ordinary = _compressor(self.toxic).compress, _compressor(self.ordinary).compress
            plain = len(toxic(PRIMER + UNMATCHED + TAIL)) - len(UNMATCHED)
            self._tools = toxic, ordinary, plain, matches, {}
        toxic, ordinary, plain, matches, known = self._tools
        if len(known) > CACHED_WINDOWS:
            known.clear()
        for w in windows:
            if w not in known:
                # where neither dictionary has a match, both compress alike
                same = matches.isdisjoint([w[i:i + SHORTEST_MATCH] for i in range(len(w) - SHORTEST_MATCH + 1)])
                size = 0 if same else len(toxic(PRIMER + w + TAIL))
                nearer = not same and size < len(ordinary(PRIMER + w + TAIL))
                known[w] = min(max(LEVELS * (plain + len(w) - size) // len(w), 0), LEVELS) if nearer else 0
        return max(map(known.__getitem__, windows), default=0)

    def score(self, text: bytes | None) -> float:
        return self.chances[min(self.distance(text_windows(text)), len(self.chances) - 1)]


def _rising(hits: np.ndarray, all_: np.ndarray) -> list[float]:
    """Rates that never fall from one level to the next: neighbours that would fall are pooled."""
    blocks: list[list[float]] = []
    for h, n in zip(hits, all_, strict=True):
        blocks.append([h, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            h2, n2, k2 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + h2, blocks[-1][1] + n2, blocks[-1][2] + k2]
    return [h / n for h, n, k in blocks for _ in range(k)]


def calibrate(model: ToxicityModel, levels: np.ndarray) -> ToxicityModel:
    """Read the chances from how many toxic (first row) and ordinary texts have each distance."""
    hits, all_ = levels[0], levels.sum(axis=0)
    prior = hits.sum() / max(all_.sum(), 1)
    model.chances = _rising(hits + prior * 0.1, all_ + 0.1)
    return model


def _per_text(kind: str, of_text: Callable[[bytes | None], object]) -> Callable[..., Column]:
    @F.arrow_udf(kind)
    def apply(texts: pa.Array) -> pa.Array:
        # one text at a time, so that a worker never holds a second copy of the batch
        return pa.array([of_text(t.as_py()) for t in texts.cast(pa.binary())], ARROW_KINDS[kind])
    return apply


def _beginnings(text: bytes | None) -> list[bytes]:
    return list({w[:n] for w in text_windows(text) for n in range(SHORTEST_MATCH, len(w) + 1)})


def toxic_pieces(texts: DataFrame, ratio: float) -> list[bytes]:
    """Word beginnings that at least three toxic texts hold and hardly any ordinary one; ``ratio`` ordinary texts to a toxic one."""
    pieces = texts.select("_id", "_toxic", F.explode(_per_text("array<binary>", _beginnings)("_text")).alias("piece"))
    rare = pieces.groupBy("piece").agg(F.count_if("_toxic").alias("own"), F.count_if(~F.col("_toxic")).alias("foreign")).where(
        (F.col("own") >= 3) & (F.col("foreign") <= 0.02 * ratio * F.col("own")))
    found = pieces.where("_toxic").join(rare, "piece").groupBy("piece", "foreign").agg(F.collect_set("_id").alias("texts")).collect()
    return cover_texts({bytes(r["piece"]): r["texts"] for r in found}, {bytes(r["piece"]): r["foreign"] / ratio for r in found})


def lookalikes(texts: DataFrame, toxic: list[bytes], ratio: float, limit: int = PIECES) -> list[bytes]:
    """The windows of ordinary texts that the toxic dictionary alone would shorten most often by mistake."""
    model = ToxicityModel(toxic, [], [])
    shortened = _per_text("array<struct<window:binary,saved:int>>", lambda text: [
        {"window": w, "saved": model.distance({w})} for w in text_windows(text) if model.distance({w})])
    counts = texts.select("_toxic", F.inline(shortened("_text"))).groupBy("window", "saved").agg(
        F.count_if(~F.col("_toxic")).alias("own"), F.count_if("_toxic").alias("foreign"))
    mistaken = counts.where((F.col("own") >= 3) & (2 * F.col("own") >= ratio * F.col("foreign")))
    return [bytes(r["window"]) for r in mistaken.orderBy(F.desc(F.col("own") * F.col("saved")), "window").limit(limit).collect()]


def fit_on(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
           label: str = "toxic") -> ToxicityModel:
    """Fit on whole texts of a bounded number of labelled documents, drawn by a hash of the id.

    Two thirds train the dictionaries, the others calibrate. Texts are taken apart on the executors; the
    driver gets the few pieces that may enter a dictionary. Null and empty texts have no windows, repeated
    rows count as often as they occur, labels other than 0 and 1 and labels of unknown documents are not
    used, and without toxic texts, as in an empty table, nothing is ever called toxic.
    """
    rows = labels.select(F.col(doc_id).alias("_id"), (F.col(label) == 1).alias("_toxic")).where(F.col(label).isin(0, 1))
    sizes = {r["_toxic"]: r["count"] for r in rows.groupBy("_toxic").count().collect()}
    order = F.xxhash64("_id", F.lit(11))
    sample = (rows.where("_toxic").orderBy(order, "_id").limit(TOXIC_SAMPLE)
              .unionByName(rows.where("not _toxic").orderBy(order, "_id").limit(ORDINARY_SAMPLE)))
    # the sample's bound above makes it small enough to broadcast
    found = stored(docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(sample), "_id"), "labelled-texts")
    calibrates = F.pmod(F.xxhash64("_id", F.lit(12)), F.lit(3)) == 0
    training = found.where(~calibrates)
    drawn = {r["_toxic"]: r["count"] for r in training.groupBy("_toxic").count().collect()}
    ratio = max(1, drawn.get(False, 0)) / max(1, drawn.get(True, 0))
    pieces = toxic_pieces(training, ratio)
    model = ToxicityModel(pieces, lookalikes(training, pieces, ratio), [0.0])

    distance = _per_text("int", lambda text: model.distance(text_windows(text)))
    levels = np.zeros((2, LEVELS + 1))
    for row in found.where(calibrates).groupBy("_toxic", distance("_text").alias("level")).count().collect():
        levels[0 if row["_toxic"] else 1, row["level"]] = row["count"]
    # each sampled text stands for as many as its kind has for each one drawn
    levels[0] *= max(1.0, sizes.get(True, 0) / TOXIC_SAMPLE)
    levels[1] *= max(1.0, sizes.get(False, 0) / ORDINARY_SAMPLE)
    return calibrate(model, levels)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The chance, 0 to 1, that each text is toxic; null and empty texts score as texts without a toxic word."""
    return _per_text("double", model.score)(text)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those whose chance of being toxic reaches ``threshold``; columns stay as they are."""
    ship_package(docs.sparkSession)
    model = fit_on(docs, labels.where(~_held_out()))
    return docs.where(toxicity(F.col("text"), model) < threshold)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's chance of being toxic, learned from four fifths of the labelled documents."""
    ship_package(spark)
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = fit_on(docs, labels.where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
