"""Web archives in the dictionary-compressed WARC format (``.warc.zst``).

A Zstandard dictionary built from the records is embedded in a leading skippable frame of
every file, and each record is a frame of its own, so single records can be read.  Payloads
that occur more than once are stored once; the other records revisit that one.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ledger.llm.joins import spread_join

DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2026-01-01T00:00:00Z"


def link_copies(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1 of the payload) and ``refers_to`` to ``page_id, url, html`` rows.

    Among equal payloads of ``least_bytes`` or more the largest ``page_id`` stands for all;
    the others refer to it.  A null page is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= least_bytes)
    first = large.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Only ids and digests are joined by digest; the payloads follow by page.
    copies = spread_join(large.select("page_id", "digest"), first, ["digest"], F.col("page_id")).where("page_id <> first")
    return rows.join(copies.select("page_id", F.col("first").alias("refers_to")), "page_id", "left")


def _name(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record with an HTTP block; a revisit keeps the HTTP header without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Page-ID: {page_id}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_name(refers_to)}", f"X-Refers-To-Page-ID: {refers_to}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(pages: DataFrame, records: int = 1000, size: int = 64 << 10) -> bytes:
    """A dictionary from about ``records`` rows of ``page_id, url, html``, 16 KB of each at most.

    Where they are too few to train one, the records themselves are the dictionary.
    """
    share = min(1.0, records / max(1, pages.count()))
    sample = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) <= int(share * (1 << 20)))
    rows = sample.select("page_id", "url", F.substring(F.coalesce("html", F.lit("")), 1, 16 << 10).alias("html")).limit(2 * records).collect()
    samples = [record(r["page_id"], r["url"], r["html"].encode(), hashlib.sha1(r["html"].encode()).hexdigest(), None) for r in rows]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _uri(folder: str) -> str:
    return "file://" + folder.removeprefix("file:") if folder.startswith(("/", "file:/")) and not folder.startswith("file://") else folder


def write_archives(pages: DataFrame, dictionary: bytes, folder: str, level: int = 3) -> DataFrame:
    """Write the rows of :func:`link_copies` as archives in ``folder``; returns ``path, records``.

    ``dictionary`` is embedded in each.  ``folder`` must be new and shared by all executors; any file system that pyarrow opens by
    URI will do.  Each attempt of a task writes a file of its own, and only the files listed in
    the result count, so a lost executor or a repeated task leaves no half or double archive.
    """
    target = _uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(target)
        codec = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary))
        path, out, n = f"{root}/{uuid.uuid4().hex}.warc.zst", None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(codec.compress(record(**row)))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "path string, records long").checkpoint()


def read_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a dictionary-compressed archive, one at a time."""
    _, size = struct.unpack("<II", stream.read(8))
    codec = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    rest = b""
    while True:
        frame, data = codec.decompressobj(), []
        while not frame.eof:
            rest = rest or stream.read(1 << 20)
            if not rest:
                return
            data.append(frame.decompress(rest))
            rest = frame.unused_data
        head, _, block = b"".join(data).partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        yield headers, block[: int(headers["Content-Length"])]


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read the archives listed in ``archives`` back, one row per record.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.  The digest and
    size of a response are taken from its payload, those of a revisit from its headers.
    """
    target = _uri(folder)
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def rows(store: fs.FileSystem, path: str) -> Iterator[tuple]:
        with store.open_input_stream(path, compression=None) as stream:
            for headers, block in read_archive(stream):
                http, _, payload = block.partition(b"\r\n\r\n")
                to = headers.get("X-Refers-To-Page-ID")
                if headers["WARC-Type"] == "revisit":
                    size, digest = int(http.rpartition(b"Content-Length: ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                else:
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                yield int(headers["X-Page-ID"]), size, digest, headers["WARC-Type"], int(to) if to else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(target)
        schema = pa.schema([(n, pa.string() if n in ("payload_digest", "record_type") else pa.int64()) for n in names])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                found = []
                for row in rows(store, path):
                    found.append(dict(zip(names, row, strict=True)))
                    if len(found) == 5000:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found = []
                yield pa.RecordBatch.from_pylist(found, schema)

    return archives.select("path").mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def remove_archives(folder: str) -> None:
    """Remove a folder that :func:`write_archives` has made; one that it didn't make (no rows) is no error."""
    store, root = fs.FileSystem.from_uri(_uri(folder))
    if store.get_file_info(root).type == fs.FileType.Directory:
        store.delete_dir(root)
