"""WARC archives of web pages, written and read as streams of bounded chunks.

Each task writes the records it holds to one archive in a shared folder and reports its path, so
files of lost attempts are never read. Reading gives a chunk table: a record's payload comes as
rows of record identifier and chunk number, each with the size and digest of all bytes up to there.
No step holds more than a chunk of an archived record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilstack.llm.staging import stage
from perilstack.session import new_state_dir

CHUNK_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "record_id string, record_type string, target_uri string, refers_to string, chunk long, data binary, "
    "bytes_so_far long, digest_so_far string, is_last boolean"
)


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _write_record(out: BinaryIO, row, date: str) -> None:
    payload = b"" if row.refers_to else memoryview((row.payload or "").encode("utf-8", "replace"))
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if row.refers_to else "response", "WARC-Record-ID": f"<{row.record_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s+", "%20", row.target_uri or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(row.sha1))}",
        **({"WARC-Refers-To": f"<{row.refers_to}>", "WARC-Profile": PROFILE} if row.refers_to else {}),
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(head) + len(payload)),
    }
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)  # each record is a gzip member of its own
    out.write(packer.compress(("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + head))
    for at in range(0, len(payload), CHUNK_BYTES):
        out.write(packer.compress(payload[at : at + CHUNK_BYTES]))
    out.write(packer.compress(b"\r\n\r\n") + packer.flush())


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records to gzipped WARC files in ``folder``; returns ``path, records`` of each file.

    ``records``: ``record_id`` (a URI), ``target_uri``, ``payload`` (text), ``payload_bytes``,
    ``sha1`` (hexadecimal, of the payload) and ``refers_to``, the record that a revisit repeats.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _opened(folder)
        store.create_dir(root)
        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    _write_record(out, row, date)
                    n += 1
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})

    return stage(records.mapInPandas(run, "path string, records long"), "archives")


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case."""
    found = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _read_records(stream: BinaryIO) -> Iterator[tuple]:
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        header = _fields(stream)
        names = [header.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")]
        start = stream.tell()
        stream.readline()
        http = _fields(stream)
        left = int(header["content-length"]) - (stream.tell() - start)
        if names[1] == "revisit":
            yield (*names, 0, None, int(http["content-length"]), header["warc-payload-digest"].removeprefix("sha1:"), True)
            continue
        digest, chunk, size = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, CHUNK_BYTES))
            if left and not data:
                raise EOFError(f"{names[0]}: the archive ends inside this record")
            digest.update(data)
            left, size = left - len(data), size + len(data)
            yield (*names, chunk, data, size, _base32(digest.digest()), not left)
            chunk += 1
            if not left:
                break


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunk table of all archives in a table with their ``path``.

    Columns: ``record_id, record_type, target_uri, refers_to, chunk, data, bytes_so_far,
    digest_so_far, is_last``. A revisit is one row without data, with the size and digest of the
    payload that it repeats. An empty payload is one empty chunk.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in CHUNKS.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                store, name = _opened(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in _read_records(stream):
                        rows.append(row)
                        held += len(row[5] or b"")
                        if held >= 16 * CHUNK_BYTES or len(rows) >= 10_000:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(run, CHUNKS)


def archive_pages(pages: DataFrame, least_bytes: int = 0, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive every page and return the chunk table read back from the archives.

    Pages with equal payloads of at least ``least_bytes`` bytes are stored once, with the largest
    page id; the others become revisits of it. Null and empty pages have an empty payload. Record
    identifiers are ``urn:page:`` and the page's id.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    pages = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("target_uri"), payload.alias("payload"),
    ).withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    digests = pages.where(F.col("payload_bytes") >= least_bytes).select("page_id", "sha1")
    repeated = digests.groupBy("sha1").agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    revisits = digests.join(repeated, "sha1").where("page_id <> first").select(
        "page_id", F.concat(F.lit("urn:page:"), "first").alias("refers_to")
    ).distinct()
    records = pages.join(revisits, "page_id", "left").withColumn("record_id", F.concat(F.lit("urn:page:"), "page_id"))
    return read_archives(write_archives(records.drop("page_id"), new_state_dir(pages.sparkSession, "warc")))
