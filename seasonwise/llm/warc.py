"""Web archives (WARC 1.1) with Zstandard compression.

A ``.warc.zst`` file starts with a skippable frame that holds a dictionary; every
record follows as a frame of its own, compressed with it.  Pages resemble each
other, so the dictionary saves much of what separate frames would cost, and a
single record can still be read alone.

Payloads that occur more than once are stored once, as the ``response`` record of
the smallest page id.  The others are ``revisit`` records that name it.
"""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha1
from typing import BinaryIO

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonwise.llm.expressions import broadcast_if_small, store
from seasonwise.llm.files import locate, new_file
from seasonwise.sources.storage import work_dir

# Frame that holds the dictionary, and the most bytes the dictionary may have.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024

VERSION = "WARC/1.1"
_PORTION = 1 << 16

# Bytes of content after which the rows read so far are handed on.
_BATCH_BYTES = 16 << 20


class ArchiveError(ValueError):
    """A file that is not a well-formed archive."""


@dataclass(frozen=True)
class Record:
    """One record: its fields by their names in lower case, and its content block."""

    fields: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None = None, revisit: bool = False) -> bytes:
    """A page as the bytes of a record; as a revisit it has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url and url.isprintable():
        fields["WARC-Target-URI"] = url
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{first_id}>"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"{VERSION}\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class Writer:
    """Writes records to an open file; the first ones also make the dictionary."""

    def __init__(self, file: BinaryIO, samples: list[bytes]) -> None:
        dictionary = b"".join(s[: DICTIONARY_BYTES // max(1, len(samples))] for s in samples)[:DICTIONARY_BYTES]
        file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self._file, self._pack = file, zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)

    def write(self, record: bytes) -> None:
        self._file.write(self._pack.compress(record))


def parse_record(data: bytes) -> Record:
    """Check one record's version line, fields and length."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not gap or not version.startswith("WARC/1."):
        raise ArchiveError("a record does not start with a WARC header")
    fields, name = {}, ""
    for line in lines:
        if name and line[:1] in (" ", "\t"):
            fields[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise ArchiveError(f"not a header field: {line[:80]!r}")
        name = name.strip().lower()
        fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ArchiveError(f"header fields are missing: {sorted(missing)}")
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"a record's content is not {length} bytes long")
    return Record(fields, rest[:-4])


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The records of an archive one after another; holds one record and a small buffer."""
    start = file.read(8)
    if len(start) < 8:
        raise ArchiveError("the archive ends before its dictionary")
    magic, size = struct.unpack("<II", start)
    if magic not in (DICTIONARY_FRAME, zstandard.MAGIC_NUMBER):
        raise ArchiveError("the archive starts with neither a dictionary nor a record")
    # The dictionary may be absent; then the first bytes belong to a record.
    rest, size = (b"", size) if magic == DICTIONARY_FRAME else (start, 0)
    dictionary = file.read(size)
    if len(dictionary) < size:
        raise ArchiveError("the archive ends inside its dictionary")
    if dictionary[:4] == struct.pack("<I", zstandard.MAGIC_NUMBER):
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    unpack = zstandard.ZstdDecompressor(dict_data=shared)
    rest += file.read(_PORTION)
    while rest:
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ArchiveError("the archive ends inside a record")
            try:
                parts.append(frame.decompress(rest))
            except zstandard.ZstdError as error:
                raise ArchiveError(f"a record cannot be decompressed: {error}") from error
            rest = frame.unused_data if frame.eof else file.read(_PORTION)
        yield parse_record(b"".join(parts))
        rest = rest or file.read(_PORTION)


def page_of(record: Record) -> dict:
    """A record of any type as a row of ``read_archives``; a payload stored as it was sent must fit its SHA-1."""
    fields, kind = record.fields, record.fields["warc-type"]
    http, payload = b"", record.block
    if fields.get("content-type", "").lower().startswith("application/http"):
        head, gap, payload = record.block.partition(b"\r\n\r\n")
        http = head + gap
    header = http.decode("latin-1")
    sent = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in header.split("\r\n"))}
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    whole = kind == "response" and not {"warc-truncated", "warc-segment-number"} & fields.keys() and "transfer-encoding" not in sent
    if whole and algorithm.lower() == "sha1" and len(digest) == 32 and payload_digest(payload) != digest.upper():
        raise ArchiveError(f"the payload of {fields['warc-record-id']} is damaged")
    length = sent.get("content-length", "")
    return {
        "record_id": fields["warc-record-id"],
        "record_type": kind,
        "headers": fields,
        "http_header": header if http else None,
        "payload": payload,
        "payload_bytes": len(payload) if kind != "revisit" else int(length) if length.isdecimal() else None,
    }


def write_pages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every row of ``pages`` as a record into archives in ``folder``, one for each partition.

    Returns a stored table of the archives' ``path``s.  Only files listed there are complete; a task that
    was lost may leave others.  A null payload is empty.  Of equal payloads the rows with the smallest
    page id are responses (all of them, if rows repeat it); null ids come last.
    """
    source = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        (F.col(url) if url in pages.columns else F.lit(None)).cast("string").alias("url"),
        F.coalesce(F.encode(F.col(html), "UTF-8"), F.lit(b"")).alias("payload"),
    )
    digest = F.sha1("payload")
    copies = source.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    copies = store(copies.where((F.col("n") > 1) & F.col("first_id").isNotNull()).drop("n"), "repeated-payloads")
    marked = source.withColumn("digest", digest).join(broadcast_if_small(copies), "digest", "left").drop("digest")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    own = None if pd.isna(row.page_id) else int(row.page_id)
                    first = int(row.first_id) if row.revisit else None
                    yield page_record(own, row.url, row.payload, first, row.revisit)

        made = records()
        samples = [r for _, r in zip(range(16), made)]
        if not samples:
            return
        path = new_file(folder, ".warc.zst")
        system, place = locate(path)
        with system.open_output_stream(place, compression=None) as file:
            writer = Writer(file, samples)
            for record in samples:
                writer.write(record)
            for record in made:
                writer.write(record)
        yield pd.DataFrame({"path": [path]})

    return store(marked.withColumn("revisit", revisit).mapInPandas(write, "path string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives listed in ``archives`` (column ``path``), each file read by one task.

    ``headers`` maps the record's fields, with names in lower case, to their values.  ``http_header`` is the HTTP
    header with the blank line after it, null in records without one; ``payload`` is the rest of the content.
    ``payload_bytes`` is its length; for a revisit, which has no payload, the length that the HTTP header states.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, place = locate(path)
                with system.open_input_stream(place, compression=None) as file:
                    rows, size = [], 0
                    for record in read_records(file):
                        rows.append(page_of(record))
                        size += len(record.block)
                        if len(rows) == 10_000 or size >= _BATCH_BYTES:
                            yield _frame(rows)
                            rows, size = [], 0
                    if rows:
                        yield _frame(rows)

    files = max(1, archives.count())
    schema = "record_id string, record_type string, headers map<string,string>, http_header string, payload binary, payload_bytes long"
    return archives.select("path").repartition(files).mapInPandas(read, schema)


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).astype({"payload_bytes": "Int64"})


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of archives made by ``write_pages``, with their page ids, URLs and digests in columns of their own."""

    def page(record_id: Column) -> Column:
        return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    headers = F.col("headers")
    return read_archives(archives).withColumns(
        {
            "page_id": page(F.col("record_id")),
            "url": headers["warc-target-uri"],
            "payload_digest": F.regexp_replace(headers["warc-payload-digest"], "^sha1:", ""),
            "refers_to": page(headers["warc-refers-to"]),
        }
    )


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to archives (in ``folder``, or a new one below the checkpoint folder) and read them back."""
    return read_pages(write_pages(pages, folder or work_dir(pages.sparkSession, "web-archives")))
