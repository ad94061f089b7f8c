from __future__ import annotations

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from contrail.llm import archives
from pyspark.sql import functions as F

SCHEMA = "page_id long, url string, html string, sha1 string, original int, block string"
BODY = "<p>Über\r\n\r\nWARC/1.1\r\n uns\n\r</p>" * 60

#: Made-up pages: equal ones from short to long, line ends of every kind, no text, no address, an address that would break a header.
PAGES = [
    (1, "http://a.example/1", BODY),
    (2, "http://a.example/2", BODY),
    (9, "http://b.example/ü ?x=1\r\nWARC-Type: fake", BODY),
    (3, "http://a.example/3", "short"),
    (4, None, "short"),
    (5, "http://a.example/5", None),
    (6, "http://a.example/6", ""),
    (7, "http://a.example/7", "x" * 999),
    (8, "http://a.example/8", "x" * 999),
    (10, "http://a.example/10", "y" * 1000),
    (11, "http://a.example/11", "y" * 1000),
    (12, "http://a.example/12", "long line " * 300000),
    (13, "http://a.example/13", "\n" * 30000),
]


def table(spark, pages):
    return spark.createDataFrame([(*page, "s", 1, "b") for page in pages], SCHEMA).repartition(3)


def expected(pages):
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        largest = max(other for other, _, text in pages if (text or "") == (html or ""))
        revisit = len(payload) >= 1000 and largest != page_id
        rows.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", largest if revisit else None))
    return sorted(rows)


def test_pages_come_back(spark, scratch):
    found = archives.archive_pages(table(spark, PAGES)).collect()
    assert sorted(tuple(row)[:5] for row in found) == expected(PAGES)
    assert all(row.intact for row in found)


def test_payloads_of_revisits_are_resolved(spark, scratch):
    archives.write_archives(table(spark, PAGES), f"{scratch}/warc")
    records = archives.read_archives(spark, f"{scratch}/warc")
    assert records.filter("record_type = 'revisit' AND payload IS NOT NULL").count() == 0
    resolved = archives.resolve_revisits(records).select("page_id", F.col("payload").cast("string"))
    assert sorted(map(tuple, resolved.collect())) == sorted((page_id, html or "") for page_id, _, html in PAGES)


def test_files_follow_the_format(spark, scratch):
    """Every record is found by its own length alone, and holds the digests in base 32."""
    archives.write_archives(table(spark, PAGES), f"{scratch}/warc")
    data = b"".join(gzip.decompress(file.read_bytes()) for file in Path(f"{scratch}/warc").glob("*.gz"))
    kinds, at = [], 0
    while at < len(data):
        head, _, rest = data[at:].partition(b"\r\n\r\n")
        length = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: ") and rest[length : length + 4] == b"\r\n\r\n"
        assert re.search(rb"\r\nWARC-Payload-Digest: sha1:[A-Z2-7]{32}\r\n", head + b"\r\n")
        kinds.append(head.split()[2])
        at += len(head) + 4 + length + 4
    assert sorted(kinds) == [b"response"] * 10 + [b"revisit"] * 3


def test_odd_and_no_pages(spark):
    repeated = [(1, "u", BODY), (1, "u", BODY), (1, "u", "other"), (None, None, BODY), (2, None, BODY), (2, None, BODY)]
    found = archives.archive_pages(table(spark, repeated)).select("page_id", "record_type", "refers_to").collect()
    both = [(1, "revisit", 2)] * 2 + [(1, "response", None), (None, "revisit", 2)] + [(2, "response", None)] * 2
    assert sorted(map(tuple, found), key=repr) == sorted(both, key=repr)
    assert archives.archive_pages(table(spark, PAGES).filter("false")).count() == 0


def test_archive_cut_short(spark, scratch):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    Path(f"{scratch}/a.warc.gz").write_bytes(gzip.compress(record) + gzip.compress(record))
    found = archives.read_archives(spark, f"{scratch}/a.warc.gz").select("record_type", "payload_bytes").collect()
    assert list(map(tuple, found)) == [("resource", 5)] * 2
    Path(f"{scratch}/b.warc.gz").write_bytes(gzip.compress(record[:-20]))
    with pytest.raises(Exception, match="ends within a record"):
        archives.read_archives(spark, f"{scratch}/b.warc.gz").collect()
