"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

A fingerprint sums up the hashes of a text's word shingles, so similar texts get
similar fingerprints. Two fingerprints that differ in at most ``d`` bits agree
on at least ``k - d`` of any ``k`` blocks of bits. Every distinct fingerprint is
therefore filed under each choice of ``k - d`` blocks, and only fingerprints
filed together are compared. Copies with the same fingerprint count once. A file
that is still large is split again over the bits its members may differ in, which
leaves at most a few thousand fingerprints to compare at once, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import stored
from eventide.llm.components import connected_components
from eventide.session import ship_package
from eventide.sources.tables import read_table

SHINGLE = 3
MAX_BITS = 3
HASH_SEED = 42
# A file with more fingerprints than this is split again.
LARGE_FILE = 2000

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of one UTF-8 text; 0 if it has no words.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A bit
    is set if it is set in over half of the shingle hashes, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle)
    spans = zip(starts[:last + 1].tolist(), ends[len(words) - 1 - last:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    bits = 0
    for lane in range(8):
        ones = np.bincount(lanes[:, lane], minlength=256) @ _BYTE_BITS
        for bit in np.flatnonzero(2 * ones > len(hashes)):
            bits |= 1 << (8 * lane + int(bit))
    return bits


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of a text column as a BIGINT that holds the 64 bits."""
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        found = [simhash(t, shingle) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))
    return prints(text)


def _masks(bits: list[int], blocks: int, differ: int) -> list[int]:
    """Masks of the given bit positions cut into ``blocks``, one per choice of all but ``differ`` blocks."""
    parts = [sum(1 << int(b) for b in part) for part in np.array_split(bits, blocks)]
    return [sum(chosen) for chosen in combinations(parts, blocks - differ)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _file_under(prints: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
    """One row per fingerprint and (number, mask): the masked bits are the file's name."""
    names = F.array(*[F.struct(F.lit(i).alias("no"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                      for i, m in masks])
    return prints.select(*prints.columns, F.explode(names).alias("_name"))


def _links_in_files(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to a first one of its cluster; rows come sorted by file, so a file stays together."""
    kept: list[np.ndarray] = []

    def clusters(rows: np.ndarray) -> pa.RecordBatch:
        file, fp = rows["file"], rows["fp"]
        root = np.arange(len(fp))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        at, lag = np.arange(len(fp)), 1
        while len(at):
            at = at[at + lag < len(fp)]
            at = at[file[at] == file[at + lag]]
            near = at[np.bitwise_count(fp[at] ^ fp[at + lag]) <= max_bits]
            for i in near[root[near] != root[near + lag]].tolist():
                a, b = find(i), find(i + lag)
                root[max(a, b)] = min(a, b)
            while len(near) and (root[root] != root).any():
                root = root[root]
            lag += 1
        linked = np.flatnonzero(root != np.arange(len(fp)))
        return pa.record_batch({"a": fp[linked].view(np.int64), "b": fp[root[linked]].view(np.int64)})

    for batch in batches:
        rows = np.empty(batch.num_rows, dtype=[("file", "i8"), ("fp", "u8")])
        rows["file"], rows["fp"] = batch["file"].to_numpy(), batch["fp"].to_numpy().view(np.uint64)
        if not len(rows):
            continue
        kept.append(rows)
        if rows["file"][-1] != kept[0]["file"][0]:
            rows = np.concatenate(kept)
            cut = np.searchsorted(rows["file"], rows["file"][-1])
            yield clusters(rows[:cut])
            kept = [rows[cut:]]
    if kept:
        yield clusters(np.concatenate(kept))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` at most ``max_bits`` bits apart.

    Two close fingerprints are always connected, not always by a link of their
    own: a cluster of n in one file gives n - 1 links, not all its pairs.
    """
    blocks = 2 * max_bits
    masks = list(enumerate(_masks(list(range(64)), blocks, max_bits)))
    filed = _file_under(prints.select("fp"), masks)
    large = filed.groupBy("_name").count().where(F.col("count") > LARGE_FILE).select("_name", F.lit(True).alias("_large"))
    filed = filed.join(large, "_name", "left")
    finer = []
    for i, mask in masks:
        free = [b for b in range(64) if not mask >> b & 1]
        finer.append(F.array(*[F.lit(_signed(mask | m)) for m in _masks(free, max_bits + 5, max_bits)]))
    again = F.element_at(F.array(*finer), F.col("_name.no") + 1)
    split = F.transform(again, lambda m, j: F.xxhash64(F.col("_name.no"), j, F.col("fp").bitwiseAND(m)))
    whole = F.array(F.xxhash64(F.col("_name.no"), F.lit(-1), F.col("_name.bits")))
    filed = filed.select("fp", F.explode(F.when(F.col("_large"), split).otherwise(whole)).alias("file"))
    # a file of one has nothing to compare; files that share a hash are only compared more than needed
    filed = filed.repartition("file").sortWithinPartitions("file", "fp")
    return filed.mapInArrow(lambda batches: _links_in_files(batches, max_bits), "a bigint, b bigint")


def near_copies(prints: DataFrame, doc_id: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """Map every distinct fingerprint ``_fp`` to the smallest document id in its component.

    Returns ``fp`` and ``component_id``. Documents are connected when a chain of
    fingerprints links them, each at most ``max_bits`` bits from the next. A null
    id never names a component that has another id.
    """
    distinct = stored(prints.groupBy(F.col("_fp").alias("fp")).agg(F.min(doc_id).alias("_least")), "fingerprints")
    roots = connected_components(close_pairs(distinct, max_bits))
    whole = distinct.join(roots, F.col("fp") == F.col("node"), "left").withColumn("_root", F.coalesce("root", "fp"))
    ids = whole.groupBy("_root").agg(F.min("_least").alias("component_id"))
    return whole.select("fp", "_root").join(ids, "_root").select("fp", "component_id", F.col("_root").alias("component"))


def deduplicate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Columns stay as they are. Null and empty texts are copies of each other. If
    rows repeat an id, one of those rows stays. An empty table stays empty.
    """
    ship_package(docs.sparkSession)
    marked = docs.withColumn("_fp", fingerprint(F.col(text), shingle)).withColumn("_row", F.monotonically_increasing_id())
    marked = stored(marked, "fingerprinted")
    keys = marked.select(F.col(doc_id).alias("_id"), "_fp", "_row")
    groups = near_copies(keys, "_id", max_bits)
    first = keys.join(groups, F.col("_fp") == F.col("fp")).groupBy("component").agg(
        F.min_by("_row", F.struct(F.col("_id").isNull(), "_id", "_row")).alias("_row"))
    return marked.join(first.select("_row"), "_row", "left_semi").select(*docs.columns)


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id among its near copies."""
    ship_package(spark)
    docs = read_table(spark, base, "documents")
    prints = stored(docs.select("doc_id", fingerprint(F.col("text")).alias("_fp")), "fingerprints")
    groups = near_copies(prints)
    return prints.join(groups, F.col("_fp") == F.col("fp")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
