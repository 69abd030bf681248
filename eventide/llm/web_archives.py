"""Web archives as seekable Zstandard bundles of WARC records.

Records are packed into frames that decompress independently; a seek table at the
end of each file (the public seekable format, a skippable frame that plain
decompressors ignore) lists the frames. The record index beside the files maps
each record to its frame and its offset in it, so one record costs one frame.

Pages with equal payloads are stored once: the others are revisit records that
refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import store
from eventide.llm.common import stored
from eventide.session import scratch_path, ship_package
from eventide.sources.tables import read_table

FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")

INDEX = "page_id bigint, file string, frame bigint, frame_bytes bigint, offset bigint, length bigint"
RECORD = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
          "url string, payload binary")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page(name: str) -> int | None:
    number = name.strip("<>").rpartition(":")[2]
    return None if number == "none" else int(number)


def record(page_id: int | None, url: str | None, html: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the payload's length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if revisit else http + html
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page_id), "WARC-Date": date,
              "WARC-Target-URI": quote(url, safe="/:?#[]@!$&'()*+,;=%~") if url else _name(page_id)[1:-1],
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(html).digest()).decode()}
    if revisit:
        fields |= {"WARC-Refers-To": _name(refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one decompressed frame (or any part of it that starts and ends at records)."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        if lines[0] != "WARC/1.1":
            raise ValueError(f"no WARC record at offset {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        body = end + 4
        size = int(fields["Content-Length"])
        http, _, payload = data[body:body + size].partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        yield {"page_id": _page(fields["WARC-Record-ID"]), "payload_bytes": int(http.rpartition(b": ")[2]),
               "payload_digest": digest, "record_type": fields["WARC-Type"],
               "refers_to": _page(fields["WARC-Refers-To"]) if revisit else None,
               "url": fields["WARC-Target-URI"], "payload": None if revisit else payload}
        at = body + size + 4


def with_first_copies(pages: DataFrame, page_id: str = "page_id", html: str = "html", min_bytes: int = 0) -> DataFrame:
    """Add ``_first``: the largest id among pages of equal payload, and ``_revisit``: whether this page refers to it."""
    content = F.coalesce(F.col(html), F.lit(""))
    keyed = pages.withColumn("_digest", F.sha1(content))
    groups = keyed.where(F.octet_length(content) >= min_bytes).groupBy(F.col("_digest").alias("_same")).agg(
        F.max(page_id).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_same", "_first")
    joined = keyed.join(groups, F.col("_digest") == F.col("_same"), "left").drop("_digest", "_same")
    return joined.withColumn("_revisit", F.col("_first").isNotNull() & ~F.col(page_id).eqNullSafe(F.col("_first")))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page into bundles in ``folder`` and return the record index.

    ``date`` stands in every record, as the table has no capture time. Pages of
    at least ``min_bytes`` with equal payloads are revisits of the one with the
    largest id; rows that repeat that id are responses too. A null page is an
    empty payload; a null id is below all others.
    """
    ship_package(pages.sparkSession)
    rows = with_first_copies(pages.select(F.col(page_id).cast("long").alias("_id"), F.col(url).alias("_url"), F.col(html).alias("_html")),
                             "_id", "_html", min_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, frames, held, index, place = "", None, [], [], [], 0
        pack = zstd.ZstdCompressor(level=3)

        def flush() -> pa.RecordBatch:
            nonlocal place
            data = b"".join(held)
            frame = pack.compress(data)
            file.write(frame)
            frames.append((len(frame), len(data)))
            rows = [(i, name, place, len(frame), at, size) for i, at, size in index]
            place += len(frame)
            held.clear()
            index.clear()
            names = [part.split()[0] for part in INDEX.split(", ")]
            kinds = [pa.int64(), pa.string()] + [pa.int64()] * 4
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        size = 0
        for batch in batches:
            for one, at, page, first, revisit in zip(*(batch[c].to_pylist() for c in ("_id", "_url", "_html", "_first", "_revisit")), strict=True):
                if file is None:
                    name, file = store.create(folder, ".warc.zst")
                held.append(record(one, at, (page or "").encode(), first, revisit, date))
                index.append((one, size, len(held[-1])))
                size += len(held[-1])
                if size >= FRAME_BYTES:
                    yield flush()
                    size = 0
        if held:
            yield flush()
        if file is not None:
            file.write(seek_table(frames))
            file.close()

    return stored(rows.mapInArrow(write, INDEX), "archive-index")


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists all frames by compressed and plain size."""
    table = b"".join(ENTRY.pack(*f) for f in frames) + FOOTER.pack(len(frames), 0, SEEKABLE)
    return ENTRY.pack(SKIPPABLE, len(table)) + table


def frames_of(folder: str, name: str) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame, from the seek table at the end of the file."""
    size = store.file_size(folder, name)
    n, _, magic = FOOTER.unpack(store.read_range(folder, name, size - FOOTER.size, FOOTER.size))
    if magic != SEEKABLE:
        raise ValueError(f"{name} has no seek table")
    table = store.read_range(folder, name, size - FOOTER.size - n * ENTRY.size, n * ENTRY.size)
    frames, at = [], 0
    for packed, _ in ENTRY.iter_unpack(table):
        frames.append((at, packed))
        at += packed
    return frames


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """All records of the indexed files: their seek tables deal the frames out to tasks."""
    def list_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch[0].to_pylist():
                at, size = zip(*frames_of(folder, name), strict=True)
                yield pa.record_batch({"file": [name] * len(at), "at": pa.array(at, pa.int64()), "size": pa.array(size, pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for name, at, size in zip(*(batch[c].to_pylist() for c in ("file", "at", "size")), strict=True):
                data = zstd.ZstdDecompressor().decompress(store.read_range(folder, name, at, size))
                yield pa.RecordBatch.from_pylist(list(parse_records(data)), pa.schema(list(zip(names, kinds, strict=True))))

    frames = index.select("file").distinct().mapInArrow(list_frames, "file string, at bigint, size bigint")
    n = max(1, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return frames.repartition(n, "file", "at").mapInArrow(read, RECORD)


def read_record(folder: str, file: str, frame: int, frame_bytes: int, offset: int, length: int) -> dict:
    """One record by its index row; only its frame is read."""
    data = zstd.ZstdDecompressor().decompress(store.read_range(folder, file, frame, frame_bytes))
    return next(parse_records(data[offset:offset + length]))


def page_archive_records(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as web archives under the shared folder and report every record as read back."""
    folder = scratch_path(spark, "archives")
    index = write_archives(read_table(spark, base, "pages"), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
