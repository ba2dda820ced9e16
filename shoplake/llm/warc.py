"""Web archives: one gzip member per record, written and read inside tasks.

Archives go through ``pyarrow.fs`` to the cluster's shared folder. A task
writes under a name of its own and reports it, and only reported archives are
read, so a task that was lost and run again leaves no record twice.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored
from shoplake.llm.textarrays import slices
from shoplake.session import work_dir

RECORD_ID = "urn:page:"
CHUNK = 1 << 18


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    fields = headers | {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


class Records:
    """Reads the records of an archive from start to end, holding one at a time.

    Raises ValueError on a cut-off file, a wrong length or a wrong digest.
    """

    def __init__(self, source: BinaryIO):
        self.source = source

    def members(self) -> Iterator[bytes]:
        """The gzip members, each decompressed chunk by chunk."""
        rest, unpacker, parts = b"", None, []
        while chunk := rest or self.source.read(CHUNK):
            unpacker = unpacker or zlib.decompressobj(31)
            parts.append(unpacker.decompress(chunk))
            rest = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = None, []
        if unpacker:
            raise ValueError("the archive ends within a record")

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes]]:
        for member in self.members():
            head, _, rest = member.partition(b"\r\n\r\n")
            version, *fields = head.decode().split("\r\n")
            headers = dict(f.split(": ", 1) for f in fields)
            length = int(headers["Content-Length"])
            block = rest[:length]
            if not version.startswith("WARC/") or len(block) != length or rest[length:] != b"\r\n\r\n":
                raise ValueError("the record's length doesn't match its Content-Length")
            if headers["WARC-Block-Digest"] != f"sha1:{digest(block)}":
                raise ValueError("the record's block doesn't match its digest")
            yield headers, block


def page_record(page_id: int | None, url: str | None, payload: bytes, response: int | None) -> bytes:
    """A response record, or a revisit record if ``response`` names another page."""
    headers = {"WARC-Type": "response" if response is None else "revisit", "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
               "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
               "Content-Type": "application/http;msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if response is None:
        return record(headers, http + payload)
    return record(headers | {"WARC-Refers-To": f"<{RECORD_ID}{response}>",
                             "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, http)


def arrow_uri(folder: str) -> str:
    """A folder as Arrow names it: Hadoop's ``s3a`` is ``s3`` there, and a bare path needs a scheme."""
    if "://" in folder:
        return re.sub("^s3[an]://", "s3://", folder)
    return f"file://{folder.removeprefix('file:')}"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives into ``folder``; returns their paths.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest page_id is a response and the others refer to it.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("sha1", F.sha1("payload"))
    equal = (rows.where(F.length("payload") >= least_bytes).groupBy("sha1")
             .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = (rows.join(equal, "sha1", "left").drop("sha1")
            .withColumn("response", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(arrow_uri(folder))
        path, out = f"{root}/{uuid.uuid4().hex}.warc.gz", None
        for batch in slices(batches, "payload"):
            out = out or store.open_output_stream(path, compression=None)
            for page in batch.to_pylist():
                out.write(page_record(page["page_id"], page["url"], page["payload"], page["response"]))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(rows.select("page_id", "url", "payload", "response").mapInArrow(write, "path string"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read the records of the archives named in ``path``, each archive by one task.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and
    payload (null for revisits).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(arrow_uri(folder))
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with store.open_input_stream(path, compression=None) as source:
                rows, size = [], 0
                for headers, block in Records(source):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    own, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                    if kind == "response" and digest(payload) != own:
                        raise ValueError("the record's payload doesn't match its digest")
                    number = [int(x) if (x := headers.get(k, "").strip("<>").removeprefix(RECORD_ID)) else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
                    rows.append((number[0], int(http.rpartition(b"Content-Length: ")[2]), own, kind, number[1], payload if kind == "response" else None))
                    size += len(payload)
                    if size > CHUNK * 16 or len(rows) >= 5000:
                        yield to_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield to_batch(rows)

    return archives.repartition(max(1, archives.count())).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])


def archive_round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write the pages as archives in the shared folder, then read them back.

    A null html is an empty payload. Pages without page_id are archived too;
    they never are what others refer to while an equal page has an id. Rows
    that share the largest page_id and the payload are all responses. Other
    columns are ignored; an empty table gives an empty result.
    """
    folder = work_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder, least_bytes), folder)
