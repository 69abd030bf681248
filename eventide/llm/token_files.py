"""Token ids in compact binary files: range asymmetric numeral system (rANS) blocks.

One frequency table, counted over the whole corpus, serves every file. A file is
a row of independent blocks of whole documents. Within a block many coders take
turns, one token each, so a block is coded with array operations; all coders share
one stream of 32-bit words. Each block stores the coders' end states (the
checkpoint that decoding starts from) and a checksum, so any machine can decode
any block by itself.

File: blocks back to back, each a header (``HEADER``), document lengths as 32-bit
counts, coder states as 64-bit and the word stream as 32-bit numbers, all little-endian.
The block index (file, offset, length, documents) is a table beside the files.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import store
from eventide.llm.common import stored
from eventide.session import scratch_path, ship_package
from eventide.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SCALE = 20  # frequencies sum to 2 ** SCALE
CODERS = 4096
BLOCK_TOKENS = 1 << 20
LOW = np.uint64(1 << 31)  # coder states stay in [LOW, LOW << 32)
HEADER = struct.Struct("<4sIIIII")  # magic, documents, tokens, coders, words, crc32 of all that follows
CACHED_WORDS = 680_000  # a Python dict takes twice the memory from 699,051 entries on, and a megabyte of text may still follow
TOGETHER_BYTES = 1 << 20
LEARNED_TOGETHER = 10_000  # the tokenizer takes some hundred times a piece's size while it encodes
# Characters that never join a letter before them in one token.
PUNCTUATION = b".,:;!?#$%&*|"


# ---------------------------------------------------------------- tokens

class WordTokenizer:
    """Token ids of whole texts, for lower-casing tokenizers that drop white space and split punctuation from words.

    For those, a text's ids are those of its words in a row, and a word's are
    those of its letters and of the punctuation behind them. So each piece is
    encoded once and then looked up.
    """

    def __init__(self, path: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(path)
        # 16-bit ids where the vocabulary allows it; the first byte of a packed text tells the width
        self.width = 2 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        self.mark, self.end = bytes([self.width]), self._pack([end_id])
        self.known: dict[bytes, bytes] = {}

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def _learn(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Encode new pieces as one text and cut the ids at the pieces' borders."""
        # pieces that may hold a special token, which is found case by case
        learned = {p: self._pack(self.tokenizer.encode(p.decode(), add_special_tokens=False).ids) for p in pieces if b"<|" in p}
        plain = [p for p in pieces if p not in learned] if learned else pieces
        text = b" ".join(plain).decode()
        found = self.tokenizer.encode(text, add_special_tokens=False)
        ids = self._pack(found.ids)
        starts = np.cumsum([0] + [len(p) + 1 for p in (plain if text.isascii() else text.split(" "))])
        cuts = (self.width * np.searchsorted(np.array([a for a, _ in found.offsets], np.int64), starts)).tolist()
        learned.update(zip(plain, map(ids.__getitem__, map(slice, cuts, cuts[1:]))))
        return learned

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """Packed ids of every text, the end id last; a megabyte of text at a time. See :func:`unpack`."""
        part, size = [], 0
        for text in texts:
            part.append(text)
            size += len(text or b"")
            if size >= TOGETHER_BYTES:
                yield from self._encode(part)
                part, size = [], 0
        yield from self._encode(part)

    def _encode(self, texts: list[bytes | None]) -> list[bytes]:
        # special tokens are found in the text as written, so texts that may hold one keep their case
        split = [(text if b"<|" in text else text.lower()).split() if text else [] for text in texts]
        known = self.known
        found = [list(map(known.get, own)) for own in split]
        gaps = [(own, ids, [i for i, packed in enumerate(ids) if packed is None])
                for own, ids in zip(split, found, strict=True) if None in ids]
        fresh = self._new_words({own[i] for own, _, places in gaps for i in places})
        for own, ids, places in gaps:
            for i in places:
                ids[i] = fresh[own[i]]
        if len(known) <= CACHED_WORDS:  # once full, the early, frequent words stay
            known.update(fresh)
        return [b"".join([self.mark, *ids, self.end]) for ids in found]

    def _new_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Packed ids of words not yet known, and of the pieces they are made of."""
        whole, parts = {}, {}
        for word in words:
            low = word if b"<|" in word else word.lower()
            core = low.rstrip(PUNCTUATION)
            if b"<|" not in word and core != low and core and (
                    core[-1:].isalpha() or core[-1] > 127 and core.decode().lower()[-1].isalpha()):
                parts[word] = (core, low[len(core):])
            else:
                whole[word] = low
        known, fresh = self.known, {}
        new = list({*whole.values(), *(p for own in parts.values() for p in own)}.difference(known))
        for i in range(0, len(new), LEARNED_TOGETHER):
            fresh.update(self._learn(new[i:i + LEARNED_TOGETHER]))
        for word, low in whole.items():
            fresh[word] = fresh[low] if low in fresh else known[low]
        for word, (core, rest) in parts.items():
            fresh[word] = (fresh[core] if core in fresh else known[core]) + (fresh[rest] if rest in fresh else known[rest])
        return fresh


@lru_cache(maxsize=1)
def _tokenizer(path: str, end_id: int) -> WordTokenizer:
    """One tokenizer per worker process; the words it has seen serve later tasks too."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path, end_id)


def token_ids(docs: DataFrame, tokenizer: str, doc_id: str, text: str, end_id: int) -> DataFrame:
    """``_id`` and ``_ids``: every document's token ids, packed."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        # texts leave the batch a megabyte at a time, so that a worker never holds a second copy of it
        return pa.array(_tokenizer(tokenizer, end_id).encode(t.as_py() for t in texts.cast(pa.binary())), pa.binary())

    return docs.select(F.col(doc_id).cast("long").alias("_id"), encode(F.col(text)).alias("_ids"))


def unpack(packed: bytes) -> np.ndarray:
    """The ids of a packed text: a byte for their width, then little-endian numbers of that width."""
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype(np.uint32)


# ---------------------------------------------------------------- coding

class FrequencyTable:
    """Token frequencies scaled to a sum of ``2 ** SCALE``; every counted token keeps at least 1."""

    def __init__(self, counts: dict[int, int]):
        if len(counts) > 1 << SCALE:
            raise ValueError(f"{len(counts)} distinct tokens need a larger scale than {SCALE}")
        self.tokens = np.array(sorted(counts), np.uint32)
        exact = np.array([counts[t] for t in self.tokens.tolist()], float)
        spare = (1 << SCALE) - len(exact)
        self.freq = 1 + np.floor(exact / max(exact.sum(), 1) * spare).astype(np.int64)
        if len(exact):
            self.freq[exact.argmax()] += (1 << SCALE) - self.freq.sum()
        self.start = np.cumsum(self.freq) - self.freq

    def encoder(self) -> np.ndarray:
        """Position in the table by token id."""
        place = np.zeros(int(self.tokens.max(initial=0)) + 1, np.int64)
        place[self.tokens] = np.arange(len(self.tokens))
        return place

    def decoder(self) -> np.ndarray:
        """Position in the table by slot."""
        return np.repeat(np.arange(len(self.freq)), self.freq)


def encode_block(lengths: list[int], ids: np.ndarray, table: FrequencyTable, place: np.ndarray) -> bytes:
    """One block: ``ids`` of all its documents in a row, ``lengths`` of them each."""
    coders = min(CODERS, max(1, len(ids)))
    at = place[ids]
    freq, start = table.freq[at].astype(np.uint64), table.start[at].astype(np.uint64)
    state = np.full(coders, LOW, np.uint64)
    words: list[np.ndarray] = []
    for first in range((len(ids) - 1) // coders * coders, -1, -coders):
        f, s = freq[first:first + coders], start[first:first + coders]
        x = state[:len(f)]
        full = x >= f << np.uint64(63 - SCALE)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        whole, rest = np.divmod(x, f)
        state[:len(f)] = (whole << np.uint64(SCALE)) + rest + s
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
    body = np.array(lengths, "<u4").tobytes() + state.astype("<u8").tobytes() + stream.tobytes()
    return HEADER.pack(b"RANS", len(lengths), len(ids), coders, len(stream), zlib.crc32(body)) + body


def decode_block(block: bytes, table: FrequencyTable, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The document lengths and all token ids of a block; raises ValueError if it is damaged."""
    magic, docs, tokens, coders, n_words, checksum = HEADER.unpack_from(block)
    if magic != b"RANS" or zlib.crc32(block[HEADER.size:]) != checksum:
        raise ValueError("damaged token block")
    lengths = np.frombuffer(block, "<u4", docs, HEADER.size)
    state = np.frombuffer(block, "<u8", coders, HEADER.size + 4 * docs).astype(np.uint64)
    stream = np.frombuffer(block, "<u4", n_words, HEADER.size + 4 * docs + 8 * coders).astype(np.uint64)
    out, read = np.empty(tokens, np.int64), 0
    freq, start = table.freq.astype(np.uint64), table.start.astype(np.uint64)
    for first in range(0, tokens, coders):
        x = state[:min(coders, tokens - first)]
        slot = x & np.uint64((1 << SCALE) - 1)
        at = slots[slot.astype(np.int64)]
        out[first:first + len(x)] = at
        x = freq[at] * (x >> np.uint64(SCALE)) + slot - start[at]
        empty = np.flatnonzero(x < LOW)
        x[empty] = (x[empty] << np.uint64(32)) | stream[read:read + len(empty)]
        read += len(empty)
        state[:len(x)] = x
    return lengths, table.tokens[out]


# ---------------------------------------------------------------- files

def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for packed in batch["_ids"].to_pylist():
            counts = np.bincount(unpack(packed))
            if len(counts) > len(total):
                total = np.pad(total, (0, len(counts) - len(total)))
            total[:len(counts)] += counts
    seen = np.flatnonzero(total)
    yield pa.record_batch({"token": seen, "n": total[seen]})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> tuple[DataFrame, FrequencyTable]:
    """Write the token ids of all texts to files in ``folder``, documents in ascending id order, nulls first.

    Returns the block index (``part``, ``block``, ``file``, ``offset``, ``length``,
    ``tokens``, ``ids``: the block's documents) and the frequency table that decodes
    them. Null and empty texts are one end id. Rows that repeat an id follow each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ids = stored(token_ids(docs, tokenizer, doc_id, text, end_id), "token-ids")
    # at most one row per token of the vocabulary
    counts = ids.select("_ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    table = FrequencyTable({r["token"]: r["n"] for r in counts.collect()})
    shared = spark.sparkContext.broadcast(table)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, file, name, offset, block = None, None, "", 0, 0
        docs_in: list[int | None] = []
        texts_in: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            nonlocal offset, block
            data = encode_block([len(t) for t in texts_in], np.concatenate(texts_in), shared.value, place)
            file.write(data)
            row = {"part": part, "block": block, "file": name, "offset": offset, "length": len(data),
                   "tokens": sum(map(len, texts_in)), "ids": list(docs_in)}
            offset, block = offset + len(data), block + 1
            docs_in.clear()
            texts_in.clear()
            return pa.RecordBatch.from_pylist([row], INDEX_ARROW)

        held = 0
        for batch in batches:
            for part, one, packed in zip(*(batch[c].to_pylist() for c in ("_part", "_id", "_ids")), strict=True):
                if file is None:
                    place = shared.value.encoder()
                    name, file = store.create(folder, ".rans")
                docs_in.append(one)
                texts_in.append(unpack(packed))
                held += len(texts_in[-1])
                if held >= BLOCK_TOKENS:
                    yield flush()
                    held = 0
        if docs_in:
            yield flush()
        if file is not None:
            file.close()

    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = ids.repartitionByRange(n, F.col("_id").asc_nulls_first()).sortWithinPartitions(F.col("_id").asc_nulls_first())
    ordered = ordered.withColumn("_part", F.spark_partition_id())
    return stored(ordered.mapInArrow(write, INDEX), "token-index"), table


INDEX = "part int, block int, file string, offset long, length long, tokens long, ids array<bigint>"
INDEX_ARROW = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("file", pa.string()), ("offset", pa.int64()),
                         ("length", pa.int64()), ("tokens", pa.int64()), ("ids", pa.list_(pa.int64()))])


def read_token_files(index: DataFrame, folder: str, table: FrequencyTable) -> DataFrame:
    """Decode all blocks in parallel: ``doc_id``, ``start`` (ids before the document), ``n_tokens``, ``ids_crc32``."""
    spark = index.sparkSession
    shared = spark.sparkContext.broadcast(table)
    # one row per block of a million tokens: the running total fits one task
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    places = index.select("part", "block", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    blocks = index.join(places, ["part", "block"]).select("file", "offset", "length", "first", "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = None
        for batch in batches:
            for row in range(batch.num_rows):
                file, offset, length, first, ids = (batch[c][row].as_py() for c in ("file", "offset", "length", "first", "ids"))
                slots = shared.value.decoder() if slots is None else slots
                lengths, tokens = decode_block(store.read_range(folder, file, offset, length), shared.value, slots)
                ends = np.cumsum(lengths, dtype=np.int64)
                data = memoryview(tokens.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "start": first + ends - lengths,
                                       "n_tokens": lengths.astype(np.int64), "ids_crc32": pa.array(sums, pa.int64())})

    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return blocks.repartition(n, "file", "offset").mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all texts as token files under the shared folder and report every document as read back from them."""
    folder = scratch_path(docs.sparkSession, "token-files")
    index, table = write_token_files(docs, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(index, folder, table)


def corpus_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Token files of the documents table, read back: where each document starts, its tokens and their checksum."""
    return token_file_report(read_table(spark, base, "documents"))
