"""Quotation linking: turn messages that quote each other into reply-ordered conversations without quotes.

Quoted lines start with ``>``, once per level. Every run of lines of one level is
a passage; passages are compared by a hash of their words in lower case. A quoted
passage is joined to the original messages that hold it as a paragraph of their
own; a message replies to the writer of what it quotes at the first level.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stored
from eventide.llm.components import connected_components
from eventide.operators.scan import Running, running
from eventide.session import ship_package

_MARK = re.compile(r"^(?:[ \t]*>)+")
_INTRO = re.compile(r"^.{0,200}\bwrote:[ \t]*$")
PARTS = "struct<own:string,passages:array<struct<level:int,hash:bigint>>>"


def passage_hash(text: str) -> int | None:
    """A signed 64-bit hash of a passage's words in lower case; None if it has no words."""
    words = re.findall(r"\w+", text.lower())
    if not words:
        return None
    return int.from_bytes(xxhash.xxh64_digest(" ".join(words)), "big", signed=True)


def parse_message(text: str | None) -> tuple[str, list[tuple[int, int]]]:
    """The message's own text, and the (level, hash) of each passage; own paragraphs have level 0.

    A line that announces a quote ("... wrote:") right before one goes with it.
    Paragraphs end at lines without words.
    """
    lines = []
    for line in (text or "").split("\n"):
        mark = _MARK.match(line)
        lines.append((mark[0].count(">"), line[mark.end():].removeprefix(" ")) if mark else (0, line))
    own, passages, block, level = [], [], [], 0

    def close() -> None:
        found = passage_hash("\n".join(block))
        if found is not None:
            passages.append((level, found))
        block.clear()

    for i, (depth, line) in enumerate(lines):
        if depth == 0 and i + 1 < len(lines) and lines[i + 1][0] > 0 and _INTRO.match(line):
            continue
        if depth != level or not line.strip():
            close()
        level = depth
        if line.strip():
            block.append(line)
        if depth == 0:
            own.append(line)
    close()
    return re.sub(r"\n{3,}", "\n\n", "\n".join(own)).strip("\n"), passages


def message_parts(text: Column) -> Column:
    """Own text and passages of each message."""
    kind = pa.struct([("own", pa.string()), ("passages", pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64())])))])

    @F.arrow_udf(PARTS)
    def parse(texts: pa.Array) -> pa.Array:
        rows = (parse_message(t) for t in texts.to_pylist())
        return pa.array([{"own": own, "passages": [{"level": a, "hash": h} for a, h in found]} for own, found in rows], kind)
    return parse(text)


def link_quotations(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """One row per message: the message it replies to, its conversation, its place there and its text without quotes.

    Returns ``message_id``, ``reply_to`` (null for an opening message),
    ``conversation`` (the smallest id linked to it), ``depth`` (replies above
    it), ``n_quotes`` (quoted passages), ``n_linked`` (those with a known
    original) and ``text``.

    A quoted passage belongs to the latest message before the quoting one (by
    id) that wrote it, so replies never run in a circle. A message replies to the
    writer of the passage, or pair of neighbouring passages, that the fewest
    messages wrote before: greetings and short answers say little about whom it
    quotes. Between equals the latest writer counts. Rows without an id are left out; of
    rows that repeat an id, the one with the smallest text counts. A null text is empty.
    """
    ship_package(messages.sparkSession)
    rows = messages.where(F.col(message_id).isNotNull()).groupBy(F.col(message_id).alias("id")).agg(F.min(text).alias("_text"))
    parts = stored(rows.select("id", message_parts(F.col("_text")).alias("p")).select("id", "p.*"), "message-parts")
    originals = originals_of(parts)
    known, single = F.col("writer").isNotNull(), F.col("level") > 0
    closest = F.when(known & (F.abs("level") == 1), F.struct(-F.col("writers"), "writer"))
    links = originals.groupBy("id").agg(F.count_if(single).alias("n_quotes"), F.count_if(single & known).alias("n_linked"),
                                        F.max(closest)["writer"].alias("reply_to"))
    links = stored(links, "quote-links")
    replies = links.where("reply_to is not null").select("id", "reply_to")
    groups = connected_components(replies.select(F.col("id").alias("a"), F.col("reply_to").alias("b")))
    linked = parts.select("id", "own").join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    placed = linked.join(reply_depths(replies).withColumnRenamed("id", "_did"), F.col("id") == F.col("_did"), "left")
    return placed.select(F.col("id").alias(message_id), "reply_to", F.coalesce("root", "id").alias("conversation"),
                         F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
                         F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"), F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
                         F.col("own").alias("text"))


def originals_of(parts: DataFrame) -> DataFrame:
    """Each quoted passage with the latest earlier ``writer`` of it and the number of earlier ``writers``.

    Pairs of neighbouring passages quoted at the first level have the level -1.
    """
    def at_level(level: int) -> Column:
        return F.transform(F.filter("passages", lambda p: p["level"] == level), lambda p: p["hash"])

    def pairs(hashes: Column) -> Column:
        return F.zip_with(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
                          lambda a, b: F.xxhash64(a, b))

    def marked(hashes: Column, level: int) -> Column:
        return F.transform(hashes, lambda h: F.struct(F.lit(level).alias("level"), h.alias("hash")))

    own, quoted = at_level(0), at_level(1)
    rows = F.concat(marked(F.array_distinct(F.concat(own, pairs(own))), 0), F.filter("passages", lambda p: p["level"] > 0),
                    marked(pairs(quoted), -1))
    passages = parts.select("id", F.explode(rows).alias("x")).select("id", "x.level", "x.hash")
    passages = stored(passages.withColumn("_own", F.col("level") == 0), "passages")
    # at one id quotes come before what the message wrote itself, so it is never its own original
    wrote = F.when(F.col("_own"), F.col("id"))
    found = running(passages, ["hash"], ["id", "_own"], [Running("writer", "max", wrote), Running("writers", "count", wrote)])
    return found.where("not _own").select("id", "level", "writer", "writers")


def reply_depths(replies: DataFrame) -> DataFrame:
    """``id`` and ``depth``: the length of each reply's chain up to the opening message.

    Every round doubles how far each message looks up, so the number of rounds
    grows with the logarithm of the longest chain.
    """
    up = stored(replies.select("id", F.col("reply_to").alias("above"), F.lit(1).cast("long").alias("depth")), "reply-depths")
    while True:
        far = up.select(F.col("id").alias("_i"), F.col("above").alias("_a"), F.col("depth").alias("_d"))
        up_next = up.join(far, F.col("above") == F.col("_i"), "left").select(
            "id", F.when(F.col("_i").isNull(), F.col("above")).otherwise(F.col("_a")).alias("above"),
            (F.col("depth") + F.coalesce("_d", F.lit(0))).alias("depth"), F.col("_i").isNotNull().alias("_moved"))
        up_next = stored(up_next, "reply-depths")
        up = up_next.drop("_moved")
        if up_next.where("_moved").limit(1).count() == 0:
            return up.select("id", "depth")
