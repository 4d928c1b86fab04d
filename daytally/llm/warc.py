"""Web archives: export, normalising and reading of WARC files.

``export_pages`` writes each partition as one archive that is a single gzip stream,
the form many crawlers leave.  Such a file can only be read from its start.
``normalise_archives`` inflates it once and writes every record again as a gzip
member of its own, with a sidecar index of offsets, so one record can be read alone.
On the way, repeated payloads become revisit records.

A null payload is empty.  A null URL leaves out the target header.  Pages with the
same id stay separate records.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import files

REVISIT_BYTES = 1000
READ_BYTES = 1 << 20
_GZIP = 31  # zlib's window setting for gzip headers


def _name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in headers + lines)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _response(page_id: int, url: str | None, payload: bytes, digest: bytes, date: str) -> bytes:
    headers = [("WARC-Type", "response"), ("WARC-Record-ID", _name(page_id)), ("WARC-Date", date),
               ("WARC-Payload-Digest", "sha1:" + base64.b32encode(digest).decode())]
    if url is not None:  # white space and control characters would break the header
        headers.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _record(headers, http.encode() + payload)


def export_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) as archives in ``folder`` and
    returns their contents: ``path``, ``number`` of the record in its archive,
    ``page_id``, ``payload_bytes`` and ``digest``."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        path = files.own_name(folder, "export", TaskContext.get().partitionId(), ".warc.gz")
        out = None
        packer = zlib.compressobj(1, zlib.DEFLATED, _GZIP)
        number = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or files.create(path)
            sizes, digests = [], []
            payloads = batch.column(2).cast(pa.binary())
            for page_id, url, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), payloads, strict=True):
                payload = html.as_py() or b""
                digests.append(hashlib.sha1(payload).digest())
                sizes.append(len(payload))
                out.write(packer.compress(_response(page_id, url, payload, digests[-1], date)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(sizes)), pa.array(range(number, number + len(sizes)), pa.int64()),
                 batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())],
                ["path", "number", "page_id", "payload_bytes", "digest"])
            number += len(sizes)
        if out is not None:
            out.write(packer.flush())
            out.close()

    table = f"{folder}/exported.parquet"
    pages.select("page_id", "url", "html").mapInArrow(
        write, "path string, number long, page_id long, payload_bytes long, digest binary"
    ).write.parquet(table)
    return pages.sparkSession.read.parquet(table)


def revisits(records: DataFrame, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``path``, ``number`` and ``refers_to`` of the records whose payload, of at least
    ``min_bytes``, is also that of a record with a larger page id."""
    long = records.where(F.col("payload_bytes") >= min_bytes)
    latest = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    return long.join(latest.where("n > 1").drop("n"), "digest").where(
        F.col("page_id") < F.col("refers_to")
    ).select("path", "number", "refers_to")


def _records(stream) -> Iterator[tuple[bytes, bytes]]:
    """(headers, block) of each record of a gzip stream, inflated piece by piece."""
    unpacker = zlib.decompressobj(_GZIP)
    held = bytearray()

    def more() -> bool:
        nonlocal unpacker
        raw = unpacker.unused_data if unpacker.eof else b""
        raw = raw or stream.read(READ_BYTES)
        if not raw:
            return False
        if unpacker.eof:  # the next member of a file that has several
            unpacker = zlib.decompressobj(_GZIP)
        held.extend(unpacker.decompress(raw))
        return True

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more():
                if held.strip():
                    raise ValueError("the archive ends inside a record")
                return
        head = bytes(held[:end])
        size = next(int(line[15:]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        stop = end + 4 + size + 4
        while len(held) < stop:
            if not more():
                raise ValueError("the archive ends inside a record")
        yield head, bytes(held[end + 4 : stop - 4])
        del held[:stop]


def _as_revisit(head: bytes, block: bytes, refers_to: int) -> bytes:
    headers = [tuple(line.split(": ", 1)) for line in head.decode().split("\r\n")[1:]]
    kept = [(k, v) for k, v in headers if k not in ("Content-Type", "Content-Length", "WARC-Type")]
    new = [("WARC-Type", "revisit"), ("WARC-Refers-To", _name(refers_to)),
           ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return _record(new + kept, block[: block.index(b"\r\n\r\n") + 4])


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites archives record by record into ``folder``.

    ``archives`` has a row per file: ``path`` and ``changes``, an array of (``number``,
    ``refers_to``) for records that become revisits.  Returns the new files: ``path``
    and ``index``, whose lines hold offset and length of each member.
    """

    def rewrite(batches):
        for batch in batches:
            for path, changes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                to = files.own_name(folder, "archive", TaskContext.get().partitionId(), ".warc.gz")
                changed = {c["number"]: c["refers_to"] for c in changes or ()}
                at = 0
                with files.open_seekable(path) as source, files.create(to) as out, files.create(to + ".idx") as index:
                    for number, (head, block) in enumerate(_records(source)):
                        record = (
                            _as_revisit(head, block, changed[number]) if number in changed
                            else head + b"\r\n\r\n" + block + b"\r\n\r\n"
                        )
                        packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        index.write(b"%d %d\n" % (at, len(member)))
                        at += len(member)
                yield pa.RecordBatch.from_arrays([pa.array([to]), pa.array([to + ".idx"])], ["path", "index"])

    table = f"{folder}/archives.parquet"
    one_each = archives.select("path", "changes").repartition(max(1, archives.count()))
    one_each.mapInArrow(rewrite, "path string, index string").write.parquet(table)
    return archives.sparkSession.read.parquet(table)


def read_member(raw: bytes) -> dict:
    """The record in one gzip member."""
    head, _, rest = zlib.decompress(raw, _GZIP).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    revisit = headers["WARC-Type"] == "revisit"
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    if not revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload does not match its digest")

    def page(name: str) -> int | None:
        return int(headers[name][10:-1]) if name in headers else None

    return {
        "page_id": page("WARC-Record-ID"), "payload_bytes": int(fields["Content-Length"]),
        "payload_digest": digest.hex(), "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        "url": headers.get("WARC-Target-URI"), "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """The records of normalised archives, payload included (null for revisits)."""
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(), "url": pa.string(), "payload": pa.binary()}

    def read(batches):
        for batch in batches:
            for path, index in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with files.open_seekable(index) as lines:
                    places = [tuple(map(int, line.split())) for line in lines.read().splitlines()]
                with files.open_seekable(path) as source:
                    for k in range(0, len(places), 500):
                        rows = []
                        for offset, length in places[k : k + 500]:
                            source.seek(offset)
                            rows.append(read_member(source.read(length)))
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))

    return archives.select("path", "index").repartition(max(1, archives.count())).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, url string, payload binary"
    )


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Exports, normalises and reads back; returns the records."""
    records = export_pages(pages, f"{folder}/export")
    changes = revisits(records).groupBy("path").agg(  # at most the records of one file
        F.collect_list(F.struct("number", "refers_to")).alias("changes")
    )
    archives = normalise_archives(records.select("path").distinct().join(changes, "path", "left"), f"{folder}/archive")
    return read_archives(pages.sparkSession, archives)
