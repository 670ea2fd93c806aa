"""Web archives: WARC records packed in ZIP files, read back by byte ranges.

An archive is a ZIP file with two members that are stored as they are:
``archive/data.warc.gz``, whose records are compressed one by one, and
``indexes/index.cdx``, one line per record with its offset and length.  A reader
parses the ZIP directory at the end of the file, its 64-bit form where sizes ask
for it, finds where the members' bytes lie, and fetches single records from
there.  Nothing is extracted.
"""

from __future__ import annotations

import hashlib
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.common import NewFile, materialise, nonempty, open_store, read_exactly
from obslake.session import scratch_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "2024-01-01T00:00:00Z"
_RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
_TAIL = 22 + 65_535 + 20


def _record(row: dict) -> bytes:
    payload = row["html"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    url = "".join(c if c.isprintable() else "%" + c.encode().hex() for c in row["url"] or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        *([f"WARC-Target-URI: {url}"] if row["url"] is not None else []), f"WARC-Date: {_DATE}",
        f"WARC-Payload-Digest: sha1:{row['digest']}", "Content-Type: application/http; msgtype=response",
        *([f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{row['refers_to']}>"] if revisit else []),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    file, index, offset, records = None, [], 0, 0
    for batch in nonempty(batches):
        if file is None:
            file = NewFile(folder, ".zip")
            archive = zipfile.ZipFile(file.stream, "w", zipfile.ZIP_STORED)
            member = archive.open(DATA, "w", force_zip64=True)
        for row in batch.to_pylist():
            packer = zlib.compressobj(1, wbits=31)
            data = packer.compress(_record(row)) + packer.flush()
            member.write(data)
            index.append(b"%d %d\n" % (offset, len(data)))
            offset, records = offset + len(data), records + 1
    if file is not None:
        member.close()
        archive.writestr(INDEX, b"".join(index))
        archive.close()
        file.stream.close()
        yield pa.RecordBatch.from_pylist([{"name": file.name, "records": records}])


def write_archives(pages: DataFrame, shared_from: int = 1000, folder: str | None = None) -> tuple[str, DataFrame]:
    """Write ``pages`` (page_id, url, html), a record per row; returns the folder and its files (name, records).

    Of the pages with equal payloads of ``shared_from`` bytes or more, that
    with the largest page_id is stored and the others revisit it.  Null html is
    an empty payload.  Rows without a page_id, and rows that repeat the largest
    one, are stored whole.  No pages give no files."""
    folder = folder or scratch_dir(pages.sparkSession, "archives")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    marks = materialise(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")), "digests")
    stored = marks.where(F.col("size") >= shared_from).groupBy("digest", "size").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null").drop("n")
    revisits = marks.join(stored, ["digest", "size"]).where("page_id < refers_to").select(
        "page_id", "digest", "refers_to").distinct()
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    rows = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")
    return folder, materialise(rows.mapInArrow(lambda b: _write(b, folder), "name string, records long"), "archive-files")


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Stored members of an open ZIP file: name to (offset of its bytes, length).

    Reads the end of the file, the central directory and each member's local
    header, in ZIP64 form where the plain fields are at their limit.
    Compressed members are left out."""
    tail_at = max(0, size - _TAIL)
    tail = read_exactly(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = tail.rfind(b"PK\x06\x07", 0, end)
        (at,) = struct.unpack_from("<Q", tail, locator + 8)
        count, length, start = struct.unpack_from("<QQQ", read_exactly(file, at, 56), 32)
    directory, at, out = read_exactly(file, start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_len, extra_len, note_len = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len:at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            tag, size_ = struct.unpack_from("<HH", extra)
            if tag == 1:  # 64-bit values, only of the fields that are at their limit
                wide = iter(struct.unpack_from(f"<{size_ // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + size_:]
        if method == 0:
            local_name, local_extra = struct.unpack_from("<HH", read_exactly(file, offset, 30), 26)
            out[name] = (offset + 30 + local_name + local_extra, packed)
        at += 46 + name_len + extra_len + note_len
    return out


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode().split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}


def parse_record(data: bytes) -> dict:
    """One compressed record to its fields; ``payload`` is None for a revisit.

    Raises ValueError if a stored payload does not match its digest."""
    text = zlib.decompress(data, wbits=31)
    head, _, rest = text.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    page, refers = (warc.get(k, "").removeprefix("<urn:page:").rstrip(">") for k in ("warc-record-id", "warc-refers-to"))
    kind, digest = warc["warc-type"], warc["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of page {page} does not match its digest")
    return {"page_id": int(page) if page else None, "url": warc.get("warc-target-uri"),
            "payload_bytes": int(_headers(http)["content-length"]), "payload_digest": digest, "record_type": kind,
            "refers_to": int(refers) if refers else None, "payload": payload if kind == "response" else None}


def records(folder: str, name: str) -> Iterator[dict]:
    """The records of one archive, each fetched by its own byte range."""
    store, inner = open_store(folder)
    with store.open_input_file(posixpath.join(inner, name)) as file:
        found = members(file, file.size())
        (data, _), (index, size) = found[DATA], found[INDEX]
        for line in read_exactly(file, index, size).splitlines():
            offset, length = map(int, line.split())
            yield parse_record(read_exactly(file, data + offset, length))


def read_archives(folder: str, files: DataFrame, payloads: bool = False) -> DataFrame:
    """Records of all ``files`` (name), a task for each: one row per record, with its payload if wanted."""
    schema = _RECORDS + ", payload binary" * payloads
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"url": pa.string(), "payload_digest": pa.string(), "record_type": pa.string(), "payload": pa.binary()}
        for batch in nonempty(batches):
            for row in batch.to_pylist():
                held = []
                for record in records(folder, row["name"]):
                    held.append(record)
                    if len(held) == 500:
                        yield table(held, types)
                        held = []
                if held:
                    yield table(held, types)

    def table(rows: list[dict], types: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types.get(n, pa.int64())) for n in names], names=names)

    return files.repartition(max(1, files.count())).mapInArrow(read, schema)
