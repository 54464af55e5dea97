"""WARC archives in seekable Zstandard bundles, written and read by Spark.

A bundle is a Zstandard file of independent frames, each with a group of
records, and a last, skippable frame that lists the sizes of all others. Any
reader of .warc.zst files can read it whole. One that knows the table jumps to
the frame of a record and decompresses that alone; the index says at which byte
of the frame the record starts.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
# Spark's text writer stores the bytes of each row as they are and ends them with a separator,
# which can't be empty. The seek table's last three bytes are this character in UTF-8.
_LAST_BYTES = "꒏"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class BundleSize:
    """Bytes of records in a frame, and of compressed frames in a bundle, after which the next begins."""

    frame: int = 256 << 10
    bundle: int = 8 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit of page ``refers_to`` with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        fields += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*fields, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The skippable frame that closes a bundle: compressed and plain size of every frame, their number, a mark."""
    entries = b"".join(struct.pack("<II", *pair) for pair in sizes)
    return struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(sizes), 0, _SEEKABLE)


def bundles(records: Iterable[bytes], size: BundleSize) -> Iterator[bytes]:
    """Group records into frames and frames into bundles. A record is never split."""
    compressor = zstandard.ZstdCompressor()
    frames: list[bytes] = []
    sizes: list[tuple[int, int]] = []
    group: list[bytes] = []

    def close_frame() -> None:
        plain = b"".join(group)
        frames.append(compressor.compress(plain))
        sizes.append((len(frames[-1]), len(plain)))
        group.clear()

    waiting = 0
    for record in records:
        group.append(record)
        waiting += len(record)
        if waiting >= size.frame:
            close_frame()
            waiting = 0
            if sum(s for s, _ in sizes) >= size.bundle:
                yield b"".join(frames) + seek_table(sizes)
                frames.clear()
                sizes.clear()
    if group:
        close_frame()
    if frames:
        yield b"".join(frames) + seek_table(sizes)


def frame_places(bundle: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the table at the bundle's end. An empty file has none."""
    if not bundle:
        return []
    n, _, mark = struct.unpack("<IBI", bundle[-9:])
    if mark != _SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    sizes = [s for s, _ in struct.iter_unpack("<II", bundle[-9 - 8 * n:-9])]
    return [(sum_before, s) for sum_before, s in zip(_sums(sizes), sizes)]


def _sums(sizes: list[int]) -> Iterator[int]:
    total = 0
    for s in sizes:
        yield total
        total += s


def read_frame(bundle: bytes, place: tuple[int, int]) -> bytes:
    return zstandard.ZstdDecompressor().decompress(bundle[place[0]:sum(place)])


def parse_record(frame: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """The header fields and block of the record at byte ``at`` of a frame, and where the next one starts."""
    head = frame.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in frame[at:head].decode().split("\r\n")[1:])
    end = head + 4 + int(fields["Content-Length"])
    return fields, frame[head + 4:end], end + 4


def write_archive(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
    min_revisit_bytes: int = 0, size: BundleSize | None = None, date: str | None = None,
) -> None:
    """Write one record per row to new bundles in the folder ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one with the largest
    id is written as a response and the others as revisits of it; copies of the row with that
    id are responses too. A null payload counts as empty. Other columns are ignored.
    ``date`` is the time of capture, by default now.
    """
    size = size or BundleSize()
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    # Digests combine before the shuffle, so a payload that many pages share is a few rows.
    shared = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(shared, "digest", "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for page, url, text, original in zip(*(batch.column(c) for c in ("id", "url", "payload", "original"))):
                payload, page, original = text.as_py().encode(), page.as_py(), original.as_py()
                yield warc_record(page, url.as_py(), payload, payload_digest(payload), date,
                                  None if original == page else original)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in bundles(records(batches), size):
            yield pa.RecordBatch.from_arrays([pa.array([bundle[:-3]], pa.binary())], names=["bundle"])

    (
        rows.mapInArrow(write, "bundle binary").select(F.col("bundle").cast("string"))
        .write.option("lineSep", _LAST_BYTES).option("maxRecordsPerFile", 1).text(path)
    )


_RECORDS = ("file string, frame int, offset bigint, length bigint, record_type string, page_id bigint, refers_to bigint, "
            "url string, payload_bytes bigint, payload_digest string, payload binary")


def _row(file: str, frame: int, at: int, plain: bytes) -> tuple[tuple, int]:
    fields, block, after = parse_record(plain, at)
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    is_response = fields["WARC-Type"] == "response"
    length = len(payload) if is_response else int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = payload_digest(payload) if is_response else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return (file, frame, at, after - at, fields["WARC-Type"], page("WARC-Record-ID"), page("WARC-Refers-To"),
            fields["WARC-Target-URI"], length, digest, payload if is_response else None), after


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(),
             pa.string(), pa.binary()]
    names = [part.split()[0] for part in _RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the bundles in ``path``, with its ``file``, ``frame``, and ``offset`` and ``length`` in the frame.

    Digests and lengths of responses come from their payloads, those of revisits from their
    headers. Select the first four columns and ``page_id`` for an index to use with :func:`fetch_records`.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                bundle = content.as_py()
                for number, place in enumerate(frame_places(bundle)):
                    plain, at, rows = read_frame(bundle, place), 0, []
                    while at < len(plain):
                        row, at = _row(file.as_py(), number, at, plain)
                        rows.append(row)
                    yield _record_batch(rows)

    return _files(spark, path).mapInArrow(read, _RECORDS)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def fetch_records(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """The records at ``places`` (rows of an index: ``file``, ``frame``, ``offset``).

    Of each bundle, only the frames with such records are decompressed.
    """
    wanted = places.groupBy("file").agg(F.sort_array(F.collect_set(F.struct("frame", "offset"))).alias("at"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content, at in zip(*(batch.column(c) for c in ("file", "content", "at"))):
                bundle, open_frame, plain, rows = content.as_py(), None, b"", []
                frames = frame_places(bundle)
                for place in at.as_py():
                    if place["frame"] != open_frame:
                        open_frame = place["frame"]
                        plain = read_frame(bundle, frames[open_frame])
                    rows.append(_row(file.as_py(), open_frame, place["offset"], plain)[0])
                yield _record_batch(rows)

    return _files(spark, path).withColumnRenamed("path", "file").join(wanted, "file").mapInArrow(fetch, _RECORDS)
