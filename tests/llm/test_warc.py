"""Archives: round trips, revisits and damaged files; all pages are made up for the test."""

from __future__ import annotations

import gzip
import io

import pytest

from crashlens.llm.warc import RecordReader, digest, read_archive, write_archive

PAGES = [(1, "http://a/ b%20", "<p>é\r\n\r\nx</p>"), (2, None, "<p>é\r\n\r\nx</p>"), (3, "http://c/", None), (4, "http://d/\r\nX: y", ""), (5, "", "z" * 900_000),
         (None, "http://e/", "<p>é\r\n\r\nx</p>"), (7, "http://f/", "alone"), (9, "http://g/", "<p>é\r\n\r\nx</p>")]
SCHEMA = "page_id long, url string, html string"


def test_round_trip(spark, tmp_path):
    files = write_archive(spark.createDataFrame([(*p, "own") for p in PAGES], f"{SCHEMA}, refers_to string"), str(tmp_path / "a"), file_bytes=500)
    rows = {r.page_id: r for r in read_archive(files).collect()}
    assert len(rows) == len(PAGES) == sum(r.records for r in files.collect())
    first = {1: None, 2: 1, 9: 1, 3: None, 4: 3, 5: None, 7: None, None: None}
    for page_id, url, html in PAGES:
        r, payload = rows[page_id], (html or "").encode()
        assert (r.url or None, r.refers_to, r.verified) == (url or None, first[page_id], True)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), digest(payload))
        assert r.record_type == ("response" if first[page_id] is None else "revisit")
        assert r.payload is None if r.refers_to else bytes(r.payload) == payload


def test_one_member_for_each_record(spark, tmp_path):
    write_archive(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), str(tmp_path / "a"), least_revisit_bytes=100)
    members = b"".join(p.read_bytes() for p in (tmp_path / "a").glob("*.warc.gz")).count(b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\x03")
    assert members == len(PAGES)
    assert b"WARC-Type: revisit" not in b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "a").glob("*.warc.gz"))


def test_damage_is_an_error(spark, tmp_path):
    write_archive(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), str(tmp_path / "a"))
    whole = next(p.read_bytes() for p in (tmp_path / "a").glob("*.warc.gz"))
    assert list(RecordReader(io.BytesIO(whole)))
    with pytest.raises(EOFError):
        list(RecordReader(io.BytesIO(whole[:-9])))


def test_empty_table(spark, tmp_path):
    assert read_archive(write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "a"))).collect() == []
