"""Pack tokenized documents into as few training sequences of fixed length as possible.

How documents fit together depends on their lengths alone, and there are no more
lengths than tokens in a sequence. The plan is therefore made from the number of
pieces of each length: for the longest piece left, the exact rest of the sequence is
looked up as one length, as the sum of two or as the sum of three, and taken as often
as the counts allow. What has no exact complement is packed by best fit. Each piece
then finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.common import portions, stored
from eventide.session import ship_package
from eventide.sources.tables import read_table

SEQUENCE = 1024
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
CACHED_CHUNKS = 1_000_000  # some 200 MB in each worker
PORTION = 4 << 20  # bytes of text

# Unicode white space. A text is cut before each blank that starts a word, where the tokenizer always cuts.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


# ---------------------------------------------------------------- tokens

class ChunkTokenizer:
    """Token ids of a byte-level tokenizer, each chunk of text encoded once and then looked up."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        packed = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        return [packed[a:b] for a, b in pairwise(accumulate((4 * len(i) for i in ids), initial=0))]

    def _learn(self, chunks: set[str]) -> set[str]:
        """Encode chunks not met before; stops and commas behind a word are tokens of their own, so each is encoded once."""
        ends = {}
        for chunk in chunks:
            word = chunk.rstrip(".,")
            if len(word) < len(chunk) and word[-1:].isalpha():
                ends[chunk] = word, chunk[len(word):]
        new = list((chunks - ends.keys()).union(*ends.values()).difference(self.known))
        self.known.update(zip(new, self._encode(new), strict=True))
        self.known.update({chunk: self.known[word] + self.known[end] for chunk, (word, end) in ends.items()})
        return chunks.union(new)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian 32-bit numbers."""
        split = [None if any(s in t for s in self.special) else CHUNKS.findall(t) for t in texts]
        full = len(self.known) > CACHED_CHUNKS
        new = self._learn(set().union(*filter(None, split)).difference(self.known))
        look_up = self.known.__getitem__
        found = [b"".join(map(look_up, chunks)) if chunks is not None else self._encode([text])[0]
                 for chunks, text in zip(split, texts, strict=True)]
        if full:  # the early, frequent chunks stay and the new ones go again
            for chunk in new:
                del self.known[chunk]
        return found


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> ChunkTokenizer:
    """One tokenizer per worker process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkTokenizer(path)


PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, nth long"


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE,
                 end_id: int = END_ID) -> DataFrame:
    """The token ids of all texts, each closed by ``end_id`` and cut into pieces of ``size`` if longer; stored.

    Only a document's first piece may be shorter than ``size``. ``nth`` numbers the pieces of one length in
    one ``part`` of the stored table.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for some in portions(batch, "text", PORTION):
                rows = []
                texts = [t or "" for t in some["text"].to_pylist()]
                for one, ids in zip(some["doc_id"].to_pylist(), _tokenizer(tokenizer).encode(texts), strict=True):
                    ids += end
                    total, start = len(ids) // 4, 0
                    stop = (total - 1) % size + 1
                    piece = 0
                    while start < total:
                        length = stop - start
                        rows.append((one, piece, start, length, ids[4 * start:4 * stop], part, seen[length]))
                        seen[length] += 1
                        start, stop, piece = stop, stop + size, piece + 1
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES_ARROW, strict=True)],
                                                 schema=PIECES_ARROW)

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return stored(texts.mapInArrow(cut, PIECES), "token-pieces")


PIECES_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                          ("ids", pa.binary()), ("part", pa.int32()), ("nth", pa.int64())])


# ---------------------------------------------------------------- plan

class Complements:
    """Counts of the lengths still to pack, with an index of which sums two of them reach."""

    def __init__(self, counts: dict[int, int], size: int):
        self.left = np.zeros(size + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self._index()

    def _index(self) -> None:
        some = (self.left > 0).astype(np.int64)
        self.pair_sums = np.convolve(some, some) > 0

    def _allowed(self, lengths: list[int]) -> int:
        return min(int(self.left[x]) // n for x, n in Counter(lengths).items())

    def exact(self, longest: int, gap: int) -> list[int] | None:
        """One, two or three lengths that sum to ``gap``, available together with ``longest``; large ones first."""
        if self._allowed([longest, gap]):
            return [gap]
        some = np.flatnonzero(self.left[:gap])[::-1]
        for b in some[self.left[gap - some] > 0].tolist():
            if self._allowed([longest, b, gap - b]):
                return [b, gap - b]
        for b in some[self.pair_sums[gap - some]].tolist():
            rest = gap - b
            others = some[some < rest]
            for c in others[self.left[rest - others] > 0].tolist():
                if self._allowed([longest, b, c, rest - c]):
                    return [b, c, rest - c]
        return None

    def take(self, lengths: list[int]) -> int:
        """Use the lengths together as often as their counts allow."""
        times = self._allowed(lengths)
        for x in lengths:
            self.left[x] -= times
        if not self.left[lengths].all():
            self._index()
        return times


def packing_plan(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to fill sequences of ``size`` with the given number of pieces of each length.

    Each entry is a number of sequences and what each of them holds: lengths and how many of each.
    """
    pool = Complements(counts, size)
    plan: list[tuple[int, list[tuple[int, int]]]] = []
    if pool.left[size]:
        plan.append((int(pool.left[size]), [(size, 1)]))
    for longest in range(size - 1, 0, -1):
        while pool.left[longest] and (rest := pool.exact(longest, size - longest)):
            plan.append((pool.take([longest, *rest]), list(Counter([longest, *rest]).items())))
    # best fit, longest first; sequences with the same gap and contents are filled together
    open_by_gap: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for length in range(size - 1, 0, -1):
        n = int(pool.left[length])
        while n:
            gap = min((g for g in open_by_gap if g >= length), default=size)
            times, held = open_by_gap[gap].pop() if gap in open_by_gap else (n, [])
            if gap in open_by_gap and not open_by_gap[gap]:
                del open_by_gap[gap]
            each = min(gap // length, n)
            filled = min(times, n // each)
            n -= filled * each
            open_by_gap.setdefault(gap - each * length, []).append((filled, [*held, (length, each)]))
            if held and times > filled:
                open_by_gap.setdefault(gap, []).append((times - filled, held))
    return plan + [entry for entries in open_by_gap.values() for entry in entries]


def _places(plan: list[tuple[int, list[tuple[int, int]]]]) -> dict[str, np.ndarray]:
    """The plan by length: which sequences and offsets the pieces of a length take, in the order of their numbers."""
    rows, first, used = [], 0, Counter()
    for times, held in plan:
        offset = 0
        for length, each in held:
            rows.append((length, used[length], each, first, offset))
            used[length] += times * each
            offset += length * each
        first += times
    names = ("length", "number", "each", "sequence", "offset")
    return dict(zip(names, np.array(sorted(rows), np.int64).reshape(-1, 5).T, strict=True))


def place_pieces(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the stored rows of :func:`token_pieces`, whose other columns stay."""
    spark = pieces.sparkSession
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "piece-lengths")
    # one row per length, so at most ``size``
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(packing_plan(counts, size)))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        at, length, number = places.value, lengths.to_numpy().astype(np.int64), numbers.to_numpy()
        found = np.empty(len(length), np.int64)
        for one in np.unique(length):
            low, high = np.searchsorted(at["length"], [one, one + 1])
            mine = length == one
            found[mine] = low + np.searchsorted(at["number"][low:high], number[mine], side="right") - 1
        sequence, slot = np.divmod(number - at["number"][found], at["each"][found])
        return pa.StructArray.from_arrays([pa.array(at["sequence"][found] + sequence),
                                           pa.array(at["offset"][found] + slot * length)], ["sequence_id", "offset"])

    numbered = pieces.join(sizes.select("length", "part", "_before"), ["length", "part"])
    placed = numbered.withColumn("_place", place(F.col("length"), F.col("nth") + F.col("_before")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "nth")], "_place.*")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and ``ids``, all their pieces' ids in order of offset."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(inside, F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Tokenize and pack documents: one row per piece, with its ``ids`` and its place in a sequence.

    Null and empty texts are the end id alone; a text of any length is packed whole, in as many
    pieces as it needs; repeated rows and null ids are packed like others; an empty table gives no rows.
    Other columns are not read. ``tokenizer`` is the file of a byte-level tokenizer.
    """
    return place_pieces(token_pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
                                     doc_id, text, size, end_id), size)


def document_packing(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = token_pieces(read_table(spark, base, "documents"), tokenizer)
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset")
