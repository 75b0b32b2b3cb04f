"""WARC records as other tools write them, damaged archives, and pages with odd values."""

import gzip
import hashlib
import io

import pytest

from claimscope.llm import archives


def record(kind, block, *fields, length=None):
    head = ["WARC/1.0", f"WARC-Type: {kind}", *fields, f"Content-Length: {len(block) if length is None else length}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_members_with_several_records():
    data = gzip.compress(record("warcinfo", b"software: a tool") + record("metadata", b"")) + gzip.compress(record("resource", b"x" * 300_000))
    found = [(f["warc-type"], len(b)) for f, b in archives.read_records(io.BytesIO(data))]
    assert found == [("warcinfo", 16), ("metadata", 0), ("resource", 300_000)]


@pytest.mark.parametrize("damage", [
    lambda d: d[:-9], lambda d: gzip.compress(record("response", b"abc", length=2)), lambda d: gzip.compress(record("response", b"abc", length=99)),
    lambda d: gzip.compress(b"no header"), lambda d: gzip.compress(record("response", b"abc").replace(b"Content-Length: 3", b"Other: 3"))])
def test_broken_frames_are_errors(damage):
    # Deliberately corrupted archives, made up for the test.
    with pytest.raises(ValueError):
        list(archives.read_records(io.BytesIO(damage(gzip.compress(record("response", b"abc"))))))


def test_odd_pages_come_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 2000)
    long = "<p>é</p>" * 400_000
    pages = [(1, "https://a.example/ü?q=1\r\nWARC-Type: none", "same"), (2, None, "same"), (2, None, "same"), (None, "x", "same"), (3, "https://b.example/", None), (4, "", ""), (5, "y", long)]
    pages += [(k, f"https://c.example/{k}", hashlib.sha256(str(k).encode()).hexdigest() * 9) for k in range(10, 60)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, id string")
    manifest = archives.write_archives(df, f"{tmp_path}/a")
    assert manifest.count() > 8
    rows = archives.read_archives(spark, manifest).collect()
    assert len(rows) == len(pages) and all(r.intact for r in rows)
    found = {(r.id, r.record_type): r for r in rows}
    assert sorted((r.id or "", r.record_type, r.refers_to) for r in rows if r.payload_bytes == 4) == [("", "revisit", "2"), ("1", "revisit", "2"), ("2", "response", None), ("2", "revisit", "2")]
    assert found["1", "revisit"].url == "https://a.example/ü?q=1%0D%0AWARC-Type:%20none" and found["1", "revisit"].payload is None
    assert found["4", "response"].payload == b"" and found["3", "revisit"].refers_to == "4" and found["3", "revisit"].payload_bytes == 0
    assert found["5", "response"].payload.decode() == long
    few = archives.read_archives(spark, archives.write_archives(df, f"{tmp_path}/b", least_bytes=5)).collect()
    assert {r.record_type for r in few} == {"response"}
    assert archives.read_archives(spark, archives.write_archives(df.limit(0), f"{tmp_path}/c")).count() == 0


def test_changed_content_is_marked(spark, tmp_path):
    good = archives.warc_record("0" * 8, "1", "u", b"payload", "2026-01-01T00:00:00Z")
    (tmp_path / "a.warc.gz").write_bytes(good + gzip.compress(gzip.decompress(good).replace(b"payload", b"pAyload")))
    paths = spark.createDataFrame([(str(tmp_path / "a.warc.gz"),)], "path string")
    assert sorted((r.payload, r.intact) for r in archives.read_archives(spark, paths).collect()) == [(b"pAyload", False), (b"payload", True)]
