"""Phrases whose words stand together more often than their parts would suggest, for each language.

Every word of a text starts a suffix, of which only the first few words matter.
Suffixes are brought together by their leading words and sorted there by a
multikey quicksort: three-way partitions around a pivot word, the equal part
going on to the next word. The size of an equal part is the count of the phrase
its rows share, and parts too small to hold a frequent phrase are left unsorted.

Before anything is moved, a first pass counts words in a fixed number of hash
buckets. It shows which words are too rare for any phrase, so suffixes end before
them, and which are so busy that their suffixes are brought together by the next
word too. Equal suffixes of one portion of text travel as one row with a count.
"""

from __future__ import annotations

import string
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import portions, stored
from eventide.operators.ranking import top_n
from eventide.session import ship_package
from eventide.sources.tables import read_table

MAX_WORDS = 3
MIN_COUNT = 10
PER_LANGUAGE = 2000
HELD_IN_LONGER = 50  # percent of a phrase's places inside one longer phrase that make it a mere part

# A-Z become a-z, tabs become spaces, and what ends a piece becomes a byte that no UTF-8 text holds.
BREAK = b"\xff"
LETTERS = bytes.maketrans(string.ascii_uppercase.encode() + b"\t.,;:!?\n\x0b\x0c\r",
                          string.ascii_lowercase.encode() + b" " + 10 * BREAK)

BUCKETS = 1 << 22  # of the first pass; a shared bucket costs time, never a count
BUSY = 1 << 18  # occurrences from which a word's suffixes are told apart by the next word
GROUP = 1 << 19  # suffixes that are sorted together, about
PORTION = 4 << 20  # bytes of text


def _words(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """For each language of a batch, its distinct words and all words in a row as places among them; -1 between pieces."""
    texts = defaultdict(list)
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
        texts[lang].append(text.translate(LETTERS))
    for lang, found in texts.items():
        line = BREAK.join(found).replace(BREAK, b" " + BREAK + b" ")
        split = pc.split_pattern(pa.array([b"".join((BREAK, b"  ", line))], pa.binary()), " ").flatten().dictionary_encode()
        places = split.indices.to_numpy()  # BREAK and the empty word come first
        yield lang, split.dictionary.to_pylist()[2:], np.maximum(places[places != 1].astype(np.int64) - 2, -1)


def _marks(words: list[bytes], lang: str) -> np.ndarray:
    """A number for each word of a language, the same in every task."""
    seed = zlib.crc32(lang.encode())
    return np.array([zlib.crc32(w, seed) for w in words], np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in portions(batch, "text", PORTION):
            for lang, words, line in _words(part):
                yield pa.record_batch({"lang": pa.array([lang] * len(words), pa.string()), "bucket": _marks(words, lang) % BUCKETS,
                                       "n": np.bincount(line[line >= 0], minlength=len(words))})


def _same(code: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct code, and the summed weight of all its places."""
    order = np.argsort(code)
    first = np.flatnonzero(np.diff(code[order], prepend=-1))
    return order[first], np.add.reduceat(weight[order], first) if len(first) else weight


def _suffixes(lang: str, words: list[bytes], line: np.ndarray, kinds: np.ndarray, depth: int, groups: int) -> Iterator[pa.RecordBatch]:
    """The distinct suffixes of one portion with their counts, those of one group packed into one row.

    A group is named by the first ``lead`` words of its suffixes. A suffix whose leading words are busy
    moves on to a group of more leading words. What it leaves behind is an entry for the busy words
    alone, so every phrase is counted in exactly one group.
    """
    marks = _marks(words, lang)
    kind = kinds[marks % BUCKETS]
    known = np.flatnonzero(kind)
    marks, busy = np.append(0, marks[known]).astype(np.uint64), np.append(False, kind[known] == 2)
    number = np.zeros(len(words) + 1, np.int64)  # 0 for rare words and, at the end, for what lies between pieces
    number[known] = np.arange(1, len(known) + 1)
    texts = pa.array([BREAK, *[words[i] for i in known.tolist()]], pa.binary())
    line = np.append(number[line], np.zeros(depth, np.int64))
    columns = [line[:len(line) - depth]]
    for d in range(1, depth):
        columns.append(np.where(columns[-1] > 0, line[d:len(line) - depth + d], 0))
    columns = [c[columns[0] > 0] for c in columns]
    codes, most = [columns[0]], len(known) + 1
    for column in columns[1:]:
        code = codes[-1]
        if most * (len(known) + 1) >= 1 << 63:
            _, code = np.unique(code, return_inverse=True)
            most = len(code)
        codes.append(code * (len(known) + 1) + column)
        most *= len(known) + 1
    first, weight = _same(codes[-1], np.ones(len(columns[0]), np.int64))
    columns, codes = [c[first] for c in columns], [c[first] for c in codes]

    def rows(at: np.ndarray, n: np.ndarray, length: int, lead: int) -> pa.RecordBatch:
        group = np.zeros(len(at), np.uint64)
        for c in columns[:lead]:
            group = (group * np.uint64(0x9E3779B97F4A7C15) + marks[c[at]]) ^ (group >> np.uint64(29))
        group = (group % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        at, group = at[order], group[order]
        parts = [texts.take(pa.array(c[at] if d < length else np.zeros(len(at), np.int64))) for d, c in enumerate(columns)]
        phrases = pc.binary_join_element_wise(*parts, b"", b"\n")
        cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(at))
        _, offsets, data = phrases.buffers()
        ends = np.frombuffer(offsets, np.int32)[cuts] if len(at) else np.zeros(1, np.int32)
        names = group[cuts[:-1]]
        return pa.record_batch({
            "group": names, "lang": pa.array([lang] * len(names), pa.string()), "lead": np.full(len(names), lead, np.int32),
            "phrases": pa.Array.from_buffers(pa.binary(), len(names), [None, pa.py_buffer(ends), data]),
            "counts": pa.Array.from_buffers(pa.binary(), len(names), [None, pa.py_buffer((4 * cuts).astype(np.int32)),
                                                                      pa.py_buffer(n[order].astype("<u4"))])})

    at = np.arange(len(weight))
    for lead in range(1, depth):
        further = busy[columns[lead - 1][at]]
        yield rows(at[~further], weight[at[~further]], depth, lead)
        at = at[further]
        short, n = _same(codes[lead - 1][at], weight[at])
        yield rows(at[short], n, lead, lead)
        at = at[columns[lead][at] > 0]
    yield rows(at, weight[at], depth, depth)


def _end_before_rare(columns: list[np.ndarray], weight: np.ndarray, least: int) -> list[np.ndarray]:
    """End each row before the word that makes its start rare, as far as hashed sums of weights show it."""
    code, out = np.zeros(len(weight), np.int64), []
    size = 1 << (4 * len(weight)).bit_length()
    for column in columns:
        code = (code * 1_000_003 + column) % size
        column = np.where(np.bincount(code, weight, size)[code] >= least, column, 0)
        out.append(column if not out else np.where(out[-1] > 0, column, 0))
    return out


def frequent_prefixes(columns: list[np.ndarray], weight: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of row pointers; ``columns`` hold each row's words as numbers, 0 past its end.

    Yields a row, a number of words and the summed weight of all rows that start with the
    same words as that row, for every start whose sum reaches ``least``.
    """
    todo = [(np.arange(len(weight)), 0)]
    while todo:
        rows, depth = todo.pop()
        if weight[rows].sum() < least:
            continue
        words = columns[depth][rows]
        pivot = words[len(words) // 2]
        equal = rows[words == pivot]
        if len(equal) < len(rows):
            todo += [(rows[words < pivot], depth), (rows[words > pivot], depth)]
        total = int(weight[equal].sum())
        if pivot and total >= least:
            yield int(equal[0]), depth + 1, total
            if depth + 1 < len(columns):
                todo.append((equal, depth + 1))


def _count_phrases(batches: Iterator[pa.RecordBatch], depth: int, least: int) -> Iterator[pa.RecordBatch]:
    """Count the phrases of every group; rows come sorted by group."""
    def count(rows: list[tuple]) -> pa.RecordBatch:
        langs, leads, phrases, counts = zip(*rows, strict=True)
        words = pc.split_pattern(pa.array([b"".join(phrases)[:-1]], pa.binary()), "\n").flatten().dictionary_encode()
        ids = words.indices.to_numpy().reshape(-1, depth).astype(np.int64) + 1
        ids[ids == 1 + words.dictionary.index(BREAK).as_py()] = 0
        sizes = [len(c) // 4 for c in counts]
        # language and number of leading words come first, so a sorted part never mixes them
        kinds = list(dict.fromkeys(zip(langs, leads, strict=True)))
        kind = np.repeat([kinds.index(k) for k in zip(langs, leads, strict=True)], sizes)
        weight = np.frombuffer(b"".join(counts), "<u4").astype(np.int64)
        columns = _end_before_rare([kind + 1, *ids.T], weight, least)
        found = [(row, size - 1, n) for row, size, n in frequent_prefixes(columns, weight, least) if size - 1 >= kinds[kind[row]][1]]
        names = words.dictionary.to_pylist()
        return pa.record_batch({
            "lang": pa.array([kinds[kind[row]][0] for row, _, _ in found], pa.string()),
            "phrase": pa.array([b" ".join([names[i - 1] for i in ids[row, :size]]).decode() for row, size, _ in found], pa.string()),
            "words": pa.array([size for _, size, _ in found], pa.int32()), "n": pa.array([n for _, _, n in found], pa.int64())})

    group, held = None, []
    for batch in batches:
        for name, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if name != group and held:
                yield count(held)
                held = []
            group = name
            held.append(row)
    if held:
        yield count(held)


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                  busy: int = BUSY) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times or more in a language, and its word total.

    ``docs`` has ``lang`` and ``text``, neither null. Returns (``lang``, ``phrase``, ``words``,
    ``n``) and (``lang``, ``total``). Phrases lie within pieces of text that no punctuation cuts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    words = docs.mapInArrow(_count_words, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    words = stored(words, "word-buckets")
    # at most one row per bucket, whatever the corpus
    common = (words.groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
              .select(F.col("bucket").cast("int"), (F.col("n") > busy).alias("busy")).toArrow())
    kinds = np.zeros(BUCKETS, np.uint8)
    kinds[common["bucket"].to_numpy()] = 1 + common["busy"].to_numpy().astype(np.uint8)
    shared = spark.sparkContext.broadcast(kinds)

    groups = 1 + words.agg(F.sum("n")).first()[0] // GROUP if len(common) else 1

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", PORTION):
                for lang, words_in, line in _words(part):
                    yield from _suffixes(lang, words_in, line, shared.value, max_words, groups)

    routed = docs.mapInArrow(suffixes, "group long, lang string, lead int, phrases binary, counts binary")
    routed = routed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "group").sortWithinPartitions("group")
    counts = routed.mapInArrow(lambda b: _count_phrases(b, max_words, min_count),
                               "lang string, phrase string, words int, n long")
    return stored(counts, "phrase-counts"), words.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", max_words: int = MAX_WORDS,
                 min_count: int = MIN_COUNT, top: int = PER_LANGUAGE, held_in_longer: int = HELD_IN_LONGER) -> DataFrame:
    """The strongest phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase that occurs ``a`` times scores a million times a * a / (l * r), where ``l`` and
    ``r`` count the two parts of its weakest cut; ``n`` is the language's number of words.
    A phrase is left out if one longer phrase holds ``held_in_longer`` percent of its places.

    A null language is ``und``; null and empty texts have no words; repeated rows count each
    time; texts of any length count whole; an empty table gives no rows. Other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text <> ''")
    counts, totals = phrase_counts(texts, max_words, min_count)
    phrases = counts.where("words > 1")
    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "right", F.expr("substring_index(phrase, ' ', k - words)"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = "cast({} as decimal(15, 0))".format
    cuts = cuts.withColumn("score", F.expr(
        f"cast(1000000 as decimal(7, 0)) * ({exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(0, words - size), "
                   "i -> array_join(slice(split(phrase, ' '), i + 1, size), ' '))))")
    longer = (phrases.where("words > 2").select("lang", "n", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < held_in_longer * F.col("cut.a")))
    best = top_n(kept.select("lang", "phrase", "cut.*"), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r",
                                            F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents table."""
    return collocations(read_table(spark, base, "documents"))
