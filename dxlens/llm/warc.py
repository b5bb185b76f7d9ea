"""Web archives: writing pages as WARC records and salvaging damaged files.

Each task writes one file of separately compressed records and reports it; only
reported files belong to the archive, so a task that ran twice leaves no
repeated records.  Pages with equal payloads are stored once, the others refer
to that record.

The reader checks every record.  After a failed check it searches the next
compressed member or version line from which a valid record can be read, goes on
there, and reports the skipped bytes.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxlens.llm.tables import stored
from dxlens.session import scratch_path

# Payloads from this size on are stored once.
MIN_REVISIT_BYTES = 1000
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 18


def _open(path: str, mode: str) -> pa.NativeFile:
    """A file in any store that Arrow reaches: shared folders, HDFS, S3 and others."""
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(path)
    if mode == "rb":
        return store.open_input_stream(name, compression=None)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record; a revisit keeps the HTTP head only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url) if url else f"{_ID}{page_id}"
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{_ID}{page_id}>"), ("WARC-Date", date), ("WARC-Target-URI", target),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{_ID}{refers_to}>"), ("WARC-Profile", _PROFILE)]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archive(pages: DataFrame, folder: str | None = None, date: str | None = None) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) and return the files: ``file, records``.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with
    the largest id is stored, the others become revisits.  Null html is empty.
    """
    folder = folder or scratch_path(pages.sparkSession, "archive")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digests = stored(pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select(
        "page_id", F.sha1(payload).alias("digest")), "archive-digests")
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    revisits = stored(digests.join(kept.where("n > 1"), "digest").where("page_id != refers_to").select(
        "page_id", "refers_to"), "archive-revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or _open(path, "wb")
                packer = zlib.compressobj(5, wbits=31)
                out.write(packer.compress(record(page_id, url, html, refers_to, date)) + packer.flush())
                n += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n])], ["file", "records"])

    return stored(pages.select("page_id", "url", payload.alias("html")).join(
        revisits, "page_id", "left").mapInArrow(write, "file string, records long"), "archive-files")


class Damaged(Exception):
    """Bytes that are no valid record."""


class Salvage:
    """Records and gaps of one file, read front to back.

    Only the bytes of the record in hand are kept; a damaged length can make that
    the rest of the file.
    """

    def __init__(self, stream: BinaryIO, chunk: int = _CHUNK):
        self.stream, self.chunk = stream, chunk
        self.held, self.offset = bytearray(), 0

    def _more(self) -> bool:
        data = self.stream.read(self.chunk)
        self.held += data
        return bool(data)

    def _member(self) -> tuple[bytes, int]:
        """The content of the compressed member at the front, and its length."""
        unpacker, content, at = zlib.decompressobj(wbits=31), [], 0
        while not unpacker.eof:
            if at == len(self.held) and not self._more():
                raise Damaged
            part = bytes(self.held[at:at + _CHUNK])
            at += len(part)
            try:
                content.append(unpacker.decompress(part))
            except zlib.error as error:
                raise Damaged from error
        return b"".join(content), at - len(unpacker.unused_data)

    def _plain(self) -> tuple[bytes, int]:
        """The uncompressed record at the front, and its length."""
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise Damaged
        length = end + 8 + int(_fields(bytes(self.held[:end])).get("content-length", "-1"))
        while len(self.held) < length:
            if not self._more():
                raise Damaged
        return bytes(self.held[:length]), length

    def _skip(self) -> None:
        """Drop bytes up to the next possible start of a record."""
        del self.held[:1]
        self.offset += 1
        while True:
            starts = [i for s in (b"\x1f\x8b\x08", b"WARC/1.") if (i := self.held.find(s)) >= 0]
            # A start may be cut in two by the end of what was read.
            drop = min(starts) if starts else max(0, len(self.held) - 6)
            del self.held[:drop]
            self.offset += drop
            if starts:
                return
            if not self._more():
                self.offset += len(self.held)
                self.held.clear()
                return

    def __iter__(self) -> Iterator[tuple[int, int, dict | None]]:
        """``offset, length, record``; the record is null for a gap."""
        gap = None
        while self.held or self._more():
            while len(self.held) < 8 and self._more():
                pass  # the kind of record shows in its first bytes
            try:
                content, length = self._member() if self.held[:2] == b"\x1f\x8b" else self._plain()
                found = parse_record(content)
            except (Damaged, ValueError):
                gap = self.offset if gap is None else gap
                self._skip()
                continue
            if gap is not None:
                yield gap, self.offset - gap, None
                gap = None
            yield self.offset, length, found
            del self.held[:length]
            self.offset += length
        if gap is not None:
            yield gap, self.offset - gap, None


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/1."):
        raise Damaged
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def parse_record(content: bytes) -> dict:
    """Fields and payload of one record; raises when lengths or digests disagree."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields["content-length"]) if "content-length" in fields else -1
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise Damaged
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields.get("warc-payload-digest", "").removeprefix("sha1:")).hex()
    revisit = fields.get("warc-type") == "revisit"
    if not revisit and digest != hashlib.sha1(payload).hexdigest():
        raise Damaged
    lengths = [line.partition(b":")[2] for line in http.split(b"\r\n")
               if line.lower().startswith(b"content-length:")]
    return {"record_type": fields.get("warc-type"), "page_id": _page(fields.get("warc-record-id")),
            "url": fields.get("warc-target-uri"), "payload_digest": digest,
            "payload_bytes": int(lengths[0]) if revisit else len(payload),
            "refers_to": _page(fields.get("warc-refers-to")), "payload": None if revisit else payload}


def _page(identifier: str | None) -> int | None:
    return int(identifier.strip("<>").removeprefix(_ID)) if identifier else None


_READ = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                   ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                   ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                   ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archive(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of archive ``file``s, and one row of type ``gap`` for each run of
    bytes that holds no valid record.  ``payloads=False`` leaves the payload null."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["file"].to_pylist():
                rows, held = [], 0
                with _open(path, "rb") as stream:
                    for offset, length, found in Salvage(stream):
                        row = {"record_type": "gap"} if found is None else found
                        rows.append({"file": path, "offset": offset, "length": length, **row,
                                     "payload": row.get("payload") if payloads else None})
                        held += length
                        if held > 1 << 23 or len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, _READ)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _READ)

    # One task per file: the table of files is tiny, its files are not.
    return files.select("file").repartition(max(1, files.count())).mapInArrow(
        read, "file string, offset long, length long, record_type string, page_id long, url string, "
              "payload_digest string, payload_bytes long, refers_to long, payload binary")
