"""Web archives (WARC) of pages, in which equal payloads are stored once.

Only the pages' headers are shuffled by payload digest.  Of equal payloads the
page with the largest id keeps its ``response`` record; the others become
``revisit`` records that name it and hold no payload.  Spark's own writer and
reader move the files, so any shared store will do.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import fresh_dir, materialize

#: Shorter payloads are stored again each time: a revisit record would save little.
MIN_SHARED_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes that the reader gathers before it hands records on.
BATCH_BYTES = 1 << 24

RECORDS = (
    "record_id string, record_type string, target_uri string, page_id long, refers_to string, "
    "payload_bytes long, payload_digest string, intact boolean, payload binary"
)


def _record_id(page_id: Column, url: Column, sha1: Column) -> Column:
    name = F.md5(F.concat_ws("\n", F.coalesce(page_id.cast("string"), F.lit("")), F.coalesce(url, F.lit("")), sha1))
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"))


def _target(url: Column, record_id: Column) -> Column:
    """The address without blanks and control characters, which would break the header; without address the record's own name."""
    return F.coalesce(F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20"), record_id)


def _base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in the base 32 that archive tools expect: five digits become four."""
    groups = [F.lpad(F.conv(F.substring(sha1, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines with a blank line after them; a field whose value is null is left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")), F.lit("")) for name, value in fields]
    return F.concat(*lines, F.lit("\r\n"))


def find_revisits(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """page_id and sha1 of the pages whose payload a page with a larger id has too, with that page's id and url.

    Payloads count as equal if SHA-1, length and a second hash agree.
    """
    payload = F.coalesce("html", F.lit(""))
    same = ["sha1", "n_bytes", "second_hash"]
    headers = pages.select(
        "page_id", "url", F.sha1(payload.cast("binary")).alias("sha1"), F.octet_length(payload).alias("n_bytes"), F.xxhash64(payload).alias("second_hash")
    ).filter(F.col("n_bytes") >= min_bytes)
    originals = headers.groupBy(*same).agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")).filter("n > 1")
    revisits = headers.join(originals, same).filter(~F.col("page_id").eqNullSafe(F.col("original.page_id")))
    return revisits.select("page_id", "sha1", "original").distinct()


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write one record per page to gzip archives in the new folder ``path``.

    ``pages`` has page_id, url and html; a null html is an empty payload.  Rows
    that repeat a page_id with the same payload all keep the kind of record that
    one of them would have.
    """
    spark = pages.sparkSession
    revisits = materialize(find_revisits(pages, min_bytes), "revisits")
    revisits = revisits.select(F.col("page_id").alias("revisit_id"), F.col("sha1").alias("revisit_sha1"), "original")
    written = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    written = written.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    written = written.join(revisits, F.col("page_id").eqNullSafe(F.col("revisit_id")) & (F.col("sha1") == F.col("revisit_sha1")), "left")

    own_id = _record_id(F.col("page_id"), F.col("url"), F.col("sha1"))
    original_id = _record_id(F.col("original.page_id"), F.col("original.url"), F.col("sha1"))
    is_revisit = F.col("original").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.octet_length("html").cast("string"))),
    )
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("html")))
    now = spark.range(1).select(F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _lines(
            ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", F.concat(F.lit("<"), own_id, F.lit(">"))),
            ("WARC-Date", now),
            ("WARC-Target-URI", _target(F.col("url"), own_id)),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.col("sha1")))),
            ("WARC-Profile", F.when(is_revisit, REVISIT_PROFILE)),
            ("WARC-Refers-To", F.when(is_revisit, F.concat(F.lit("<"), original_id, F.lit(">")))),
            ("WARC-Refers-To-Target-URI", F.when(is_revisit, _target(F.col("original.url"), original_id))),
            ("Page-ID", F.col("page_id").cast("string")),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", F.octet_length("block").cast("string")),
        ),
    )
    # A record ends with two line ends; the writer adds the last character.
    written.withColumn("block", block).select(F.concat(head, F.col("block"), F.lit("\r\n\r"))).write.option("lineSep", "\n").text(path, compression="gzip")


def _hex_sha1(declared: str | None) -> str | None:
    """A declared digest in lower-case hexadecimal; none if it isn't a SHA-1."""
    name, _, value = (declared or "").partition(":")
    if name.lower() != "sha1" or len(value) not in (32, 40):
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def _row(head: bytes, block: bytes, with_payload: bool) -> tuple:
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    kind, declared = fields.get("warc-type"), _hex_sha1(fields.get("warc-payload-digest"))
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    page_id = fields.get("page-id")
    named = [fields[name].strip("<>") if name in fields else None for name in ("warc-record-id", "warc-refers-to")]
    if kind == "revisit":
        size, digest, intact, payload = None, declared, None, None
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        intact = None if declared is None else digest == declared
    return named[0], kind, fields.get("warc-target-uri"), int(page_id) if page_id else None, named[1], size, digest, intact, payload if with_payload else None


def _whole_records(data: bytes) -> tuple[list[tuple[bytes, bytes]], int, int]:
    """Head and block of every whole record in ``data``, where the rest begins, and how long that must get."""
    found, at = [], 0
    while (end_of_head := data.find(b"\r\n\r\n", at)) >= 0:
        head = data[at:end_of_head]
        if not head.startswith(b"WARC/"):
            raise ValueError("not at the start of an archive record: archives must be gzip files or fit in one split")
        length = next(int(line[15:]) for line in head.split(b"\r\n") if line[:15].lower() == b"content-length:")
        end = end_of_head + 4 + length
        if end + 4 > len(data):
            return found, at, end + 4 - at
        found.append((head, data[end_of_head + 4 : end]))
        at = end + 4
    return found, at, 0


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the gzip archives in ``path``, with the columns of ``RECORDS``.

    Archives stream through their tasks line by line, so their size doesn't
    matter; a task holds one record, however long.  ``payload`` is the page without
    the HTTP header, null for revisits and without ``with_payload``.
    ``payload_digest`` is its SHA-1, for revisits the declared one; ``intact`` says
    whether it agrees with the declared one.  An archive that ends within a record is an error.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size, needed, current = [], 0, 0, None
        rows, held = [], 0
        columns = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for archive, lines in batch.groupby("archive", sort=False)["value"]:
                if archive != current and size:
                    raise ValueError("an archive ends within a record")
                current = archive
                parts.append(b"\n".join(lines) + b"\n")
                size += len(parts[-1])
                if size < needed:
                    continue
                data = b"".join(parts)
                found, rest, needed = _whole_records(data)
                parts, size = [data[rest:]], len(data) - rest
                for head, block in found:
                    rows.append(_row(head, block, with_payload))
                    held += len(block) if with_payload else 0
                    if held > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)
            rows, held = [], 0
        if size:
            raise ValueError("an archive ends within a record")

    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("value").cast("binary").alias("value"), F.xxhash64("_metadata.file_path").alias("archive")).mapInPandas(parse, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records with each revisit's payload columns taken from the response it refers to, and that page's id as original_page_id."""
    taken = ["payload_bytes", "intact", "payload"]
    of_response = [F.col(name).alias(f"of_{name}") for name in taken]
    responses = records.filter("record_type = 'response'").select(F.col("record_id").alias("of_record"), F.col("page_id").alias("original_page_id"), *of_response)
    responses = responses.dropDuplicates(["of_record"])
    resolved = records.join(responses, F.col("refers_to") == F.col("of_record"), "left")
    return resolved.withColumns({name: F.coalesce(name, f"of_{name}") for name in taken}).select(*records.columns, "original_page_id")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the checkpoint folder and say what these hold for each page.

    Returns page_id, payload_bytes, payload_digest (hexadecimal SHA-1), record_type,
    refers_to (page_id of the response that a revisit stands for) and intact.
    """
    path = fresh_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    records = materialize(read_archives(pages.sparkSession, path, with_payload=False), "archive-records")
    return resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("original_page_id").alias("refers_to"), "intact"
    )
