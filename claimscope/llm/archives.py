"""Web pages in WARC archives, written and read in parallel.

Every record is a gzip member of its own. Pages with equal payloads are stored once, as a
response; the others only refer to it (revisits). Archives are read
from front to back: decompressed piece by piece, cut at the lengths that the records state, and checked
against their digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.stages import stored
from claimscope.sources.files import file_at

#: Compressed bytes after which a task goes on in a new file, and bytes read at a time.
ARCHIVE_BYTES, PIECE_BYTES = 1 << 30, 1 << 18
#: Payload bytes and records that the reader hands over together.
BATCH_BYTES, BATCH_RECORDS = 8 << 20, 1000
END = b"\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = ("id string, record_type string, url string, payload binary, payload_bytes long, payload_digest string, refers_to string, intact boolean")


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _block(fields: dict[str, str | None], first: str = "") -> bytes:
    """A header block; fields without a value are left out, and control characters and spaces can't break the lines."""
    lines = [f"{name}: {re.sub('[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', value) if name.endswith('URI') else value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first, *lines]).encode() + END


def _fields(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def warc_record(record_id: str, page_id: str | None, url: str | None, payload: bytes, date: str, original: tuple[str, str | None] | None = None) -> bytes:
    """One record as a gzip member. With ``original`` (record id, page id) it is a revisit and holds only the HTTP header.

    Page ids stand in two fields of our own, which other readers skip."""
    http = _block({"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}, "HTTP/1.1 200 OK")
    block = http if original else http + payload
    head = _block({
        "WARC-Type": "revisit" if original else "response", "WARC-Record-ID": f"<urn:uuid:{record_id}>", "WARC-Date": date, "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}", "WARC-Block-Digest": f"sha1:{base32_sha1(block)}", "Page-ID": page_id,
        "WARC-Refers-To": f"<urn:uuid:{original[0]}>" if original else None, "Refers-To-Page-ID": original[1] if original else None,
        "WARC-Profile": REVISIT if original else None, "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}, "WARC/1.1")
    return gzip.compress(head + block + END, mtime=0)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each row of ``pages`` to archives under ``folder``; ``date`` is when the pages were fetched.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the largest id is the response (of
    repeated ids, one row) and the others are revisits. A null payload is empty. Null ids are the smallest. Returns the manifest, also
    written there: (path, records), one row per archive. A task that runs twice writes two archives, and only the one
    whose row was committed is listed. Copies are found by digest, so only digests and row numbers are grouped.
    """
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = stored(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("content"),
                               F.monotonically_increasing_id().alias("row")), "pages")
    # Stored, so that its size is known: where few pages have copies, the payloads needn't be shuffled to find them.
    copied = stored(rows.where(F.octet_length("payload") >= least_bytes).groupBy("content")
                    .agg(F.max(F.struct("id", "row")).alias("original"), F.count("*").alias("copies")).where("copies > 1").select("content", "original"), "copied")
    joined = rows.join(copied, "content", "left").select(
        F.col("id").cast("string").alias("id"), F.col("url").cast("string").alias("url"), "payload", "row",
        F.when(F.col("original.row") != F.col("row"), F.col("original.row")).alias("original_row"), F.col("original.id").cast("string").alias("original_id"))
    run = uuid.uuid4()
    system, root = file_at(folder)
    system.create_dir(root, recursive=True)

    def write(batches):
        system, root = file_at(folder)
        name, out, records = "", None, 0
        for batch in batches:
            for k in range(len(batch)):
                page, url, data, row, original, original_id = (column[k].as_py() for column in batch.columns)
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                record_id = lambda number: str(uuid.uuid5(run, str(number)))
                out.write(warc_record(record_id(row), page, url, data, date, None if original is None else (record_id(original), original_id)))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})
                    out, records = None, 0
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    joined.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member in turn."""
    rest = b""
    while rest := rest or stream.read(PIECE_BYTES):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            rest = rest or stream.read(PIECE_BYTES)
            if not rest:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data
        yield b"".join(parts)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by lower-case name, block) of each record of a compressed archive.

    A record that doesn't have the length it states, or isn't closed as it should be, raises an error, as nothing after it can be trusted."""
    for member in _members(stream):
        at = 0
        while at < len(member):
            begin = member.find(END, at) + len(END)
            fields = _fields(member[at:begin]) if begin >= len(END) and member.startswith(b"WARC/", at) else {}
            length = fields.get("content-length", "")
            end = begin + int(length) if length.isdecimal() else -1
            if end < begin or member[end : end + len(END)] != END:
                raise ValueError("the archive holds a record without a proper header, length or end")
            yield fields, member[begin:end]
            at = end + len(END)


def _page(fields: dict[str, str], block: bytes) -> tuple:
    """A record as a row of ``READ_SCHEMA``."""
    http, sign, payload = block.partition(END) if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    revisit = fields["warc-type"] == "revisit"
    size = int(_fields(http).get("content-length", 0)) if revisit else len(payload)
    intact = fields.get("warc-block-digest", "") in ("", f"sha1:{base32_sha1(block)}") and (revisit or digest in (None, base32_sha1(payload)))
    return (fields.get("page-id"), fields["warc-type"], fields.get("warc-target-uri"), None if revisit else payload, size, digest, fields.get("refers-to-page-id"), intact)


def read_archives(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """Every response and revisit of the archives in ``paths`` (path): (id, record_type, url, payload, payload_bytes, payload_digest, refers_to, intact).

    Each archive is read from front to back by one task. A revisit has no payload of its own, but its length and digest.
    ``intact`` is false where a record's content doesn't match its digests. Ids are strings; other kinds of records are passed over.
    """
    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                system, name = file_at(path)
                with system.open_input_stream(name, compression=None) as stream:
                    for fields, block in read_records(stream):
                        if fields.get("warc-type") in ("response", "revisit"):
                            rows.append(_page(fields, block))
                            held += len(block)
                        if held >= BATCH_BYTES or len(rows) >= BATCH_RECORDS:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return paths.select("path").repartition(tasks, "path").mapInArrow(read, READ_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=[part.split()[0] for part in READ_SCHEMA.split(", ")])
