"""Web archives (WARC) in seekable Zstandard bundles.

Records are grouped into frames that decompress alone.  A skippable frame at the end of each file
holds the seek table of the public Zstandard seekable format, and an index maps every record to its frame and
its offset there, so one record costs one frame to read.  Any Zstandard tool unpacks a whole file to plain WARC.

A payload that another page has already stored becomes a revisit record, which refers to the first.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylake.llm.shared_files import create, file_uri, open_file
from querylake.llm.tables import map_batches, new_folder, stored

#: Uncompressed bytes after which a frame, or a file, is complete.
FRAME_BYTES = 1 << 20
FILE_BYTES = 1 << 30

#: Payloads shorter than this are stored each time.
SHORTEST_REVISIT = 100

#: Marks of the seekable format: skippable frame and end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "page_id long, file string, frame int, offset int"


def record_id(page_id: int | None) -> str:
    """The record's URN: a version 8 UUID that holds the page's number."""
    number = (page_id or 0) & (1 << 64) - 1
    return uuid.UUID(int=(page_id is None) << 80 | 8 << 76 | number >> 62 << 64 | 2 << 62 | number & (1 << 62) - 1).urn


def page_of(urn: str) -> int | None:
    """The page number within a record's URN."""
    value = uuid.UUID(urn).int
    number = (value >> 64 & 3) << 62 | value & (1 << 62) - 1
    return None if value >> 80 & 1 else number - (number >> 63 << 64)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which keeps the response's head but not its payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id(page_id)}>", f"WARC-Date: {date}"]
    if url:
        head.append(f"WARC-Target-URI: {''.join(url.split())}")
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{record_id(refers_to)}>"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, offset: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, the HTTP headers and the payload of the record at ``offset``."""

    def headers(start: int) -> tuple[dict[str, str], int]:
        end = data.find(b"\r\n\r\n", start)
        lines = data[start:end].decode("utf-8", "surrogatepass").split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines), end + 4

    own, block = headers(offset)
    http, payload = headers(block)
    return own, http, data[payload : block + int(own["Content-Length"])]


class Bundle:
    """One file of frames with its seek table."""

    def __init__(self, folder: str):
        self.uri, self.stream = create(folder, ".warc.zst")
        self.pack = zstandard.ZstdCompressor(level=3).compress
        self.frame = bytearray()
        self.sizes: list[tuple[int, int]] = []
        self.total = 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Store a record; returns its frame and its offset there."""
        if self.frame and len(self.frame) + len(data) > FRAME_BYTES:
            self._flush()
        place = len(self.sizes), len(self.frame)
        self.frame += data
        self.total += len(data)
        return place

    def _flush(self) -> None:
        packed = self.pack(bytes(self.frame))
        self.stream.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.frame = bytearray()

    def close(self) -> None:
        if self.frame:
            self._flush()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.stream.close()


class Frames:
    """Reads single frames of a bundle through its seek table."""

    def __init__(self, uri: str):
        self.source = open_file(uri)
        size = self.source.size()
        count, _, magic = struct.unpack("<IBI", self.source.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        entries = struct.unpack(f"<{2 * count}I", self.source.read_at(8 * count, size - 9 - 8 * count))
        self.sizes = entries[::2]
        self.starts = [0]
        for packed in self.sizes:
            self.starts.append(self.starts[-1] + packed)
        self.unpack = zstandard.ZstdDecompressor().decompress

    def read(self, frame: int) -> bytes:
        return self.unpack(self.source.read_at(self.sizes[frame], self.starts[frame]))


def write_archive(pages: DataFrame, date: datetime | None = None) -> DataFrame:
    """Store every page's ``html`` in UTF-8 and return the index: ``page_id``, ``file``, ``frame``, ``offset``.

    Of pages with equal payloads of ``SHORTEST_REVISIT`` bytes or more, the one with the smallest
    ``page_id`` is the response and the others revisit it; repeated rows of that page are all responses, and so are
    pages without an id.  A null ``html`` is an empty payload.  An empty table gives no files.
    """
    folder = file_uri(pages.sparkSession, new_folder(pages.sparkSession, "warc"))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, rows = None, []
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(column if n == 2 else column.to_pylist() for n, column in enumerate(batch.columns))):
                if bundle is None:
                    bundle = Bundle(folder)
                place = bundle.add(record(page_id, url, html.as_py(), digest, refers_to, stamp))
                rows.append((page_id, bundle.uri, *place))
                if bundle.total >= FILE_BYTES:
                    bundle.close()
                    yield _index(rows)
                    bundle, rows = None, []
        if bundle:
            bundle.close()
            yield _index(rows)

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    digests = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("html"))
    digests = digests.withColumn("digest", F.sha2("html", 256))
    long_enough = F.octet_length("html") >= SHORTEST_REVISIT
    firsts = digests.where(long_enough & F.col("page_id").isNotNull()).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    joined = digests.join(firsts.where("n > 1").select("digest", "first"), "digest", "left")
    refers_to = F.when(long_enough & (F.col("page_id") != F.col("first")), F.col("first"))
    return stored(map_batches(joined.select("page_id", "url", "html", "digest", refers_to.alias("refers_to")), task, INDEX_SCHEMA), "warc-index")


def _index(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=["page_id", "file", "frame", "offset"])


def read_archive(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` lists, all or some, straight from their frames.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-256) of the full payload,
    ``record_type``, ``refers_to``, and with ``payloads`` the ``payload`` itself, null for revisits.  A response
    whose payload does not have its recorded digest is an error.
    """
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
    if not payloads:
        kinds.pop("payload")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, frames, data = (None, None), None, b""
        for batch in batches:
            rows = []
            for file, frame, offset in zip(*(batch.column(n).to_pylist() for n in (1, 2, 3))):
                if file != at[0]:
                    frames = Frames(file)
                if (file, frame) != at:
                    at, data = (file, frame), frames.read(frame)
                own, http, payload = parse(data, offset)
                digest = own["WARC-Payload-Digest"].removeprefix("sha256:")
                response = own["WARC-Type"] == "response"
                if response and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{file}: damaged payload in frame {frame} at {offset}")
                refers_to = None if response else page_of(own["WARC-Refers-To"].strip("<>"))
                row = (page_of(own["WARC-Record-ID"].strip("<>")), int(http["Content-Length"]), digest, own["WARC-Type"], refers_to)
                rows.append((*row, payload if response else None) if payloads else row)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], names=list(kinds))

    ordered = index.repartition("file", "frame").sortWithinPartitions("file", "frame", "offset")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * payloads
    return map_batches(ordered, task, schema)
