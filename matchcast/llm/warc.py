"""Write web pages to WARC 1.1 archives in parallel, with byte-identical output across runs.

Each record is a separate gzip member, so readers can start at any record. Page ids are stored in two extension
headers: ``Page-ID`` and ``Refers-To-Page-ID``. Duplicates are detected from digests alone, so each payload is shuffled
only once, by URL, regardless of how many pages share it.
"""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm.expressions import sanitize_text
from matchcast.llm.shards import (
    KeyRanges,
    ShardFolder,
    commit_manifest,
    read_shards,
    write_shards,
)
from matchcast.llm.tasks import ROW_OVERHEAD_BYTES, SLICE_BYTES, stored
from matchcast.operators.lookups import skew_safe_left_join

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
# Standard WARC profile for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MISSING_URI = "about:blank"

MANIFEST_ENTRY_SCHEMA = (
    "range int, sequence int, file string, n_records long, n_bytes long, sha256 string"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, file string"
)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _format_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else MISSING_URI


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _encode_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Encode one record as a gzip member, omitting headers whose value is None."""
    headers = {
        **headers,
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        VERSION_LINE + lines.encode() + BLANK_LINE + block + BLANK_LINE, level, mtime=0
    )


def _encode_warcinfo_record(
    filename: str, first_record: bytes, date: str, level: int
) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(
            filename, hashlib.sha1(first_record).hexdigest()
        ),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        headers, b"software: matchcast\r\nformat: WARC File Format 1.1\r\n", level
    )


def _encode_page_record(
    page: dict, original: dict | None, duplicate_index: int, date: str, level: int
) -> bytes:
    """Encode a page as a response record, or as a revisit record if ``original`` is given.

    ``duplicate_index`` is the number of preceding identical rows, which keeps record ids unique.
    """
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(
            page["id"], page["url"], page["sha1"], duplicate_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["sha1"])),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["id"], original["url"], page["sha1"], 0
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    return _encode_record(
        headers,
        http_head.encode() + BLANK_LINE + (b"" if original else page["payload"]),
        level,
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``id``, ``url``, ``sha1`` and the ``original`` page of each duplicate, without shuffling payloads."""
    large_pages = pages.filter(F.col("size") >= min_bytes)
    digests = stored(
        large_pages.select(
            "id", "url", "sha1", F.unhex(F.sha2("payload", 256)).alias("content")
        )
    )
    groups = digests.groupBy("content").agg(
        F.max(F.struct("id", "url")).alias("original"), F.count("*").alias("pages")
    )
    joined = skew_safe_left_join(
        digests, stored(groups.filter("pages > 1").drop("pages")), ["content"]
    )
    return joined.filter("original IS NOT NULL AND NOT original.id <=> id").drop(
        "content"
    )


def write_warc(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    revisit_min_bytes: int = 1000,
    max_file_bytes: int = 1_000_000_000,
    pages_per_range: int = 8192,
    compression_level: int = 6,
) -> DataFrame:
    """Write one record per page, sorted by URL and integer id, and return the manifest. ``path`` must not exist.

    Payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits of it. Output rolls over to a new file when the next record would push the compressed
    size above ``max_file_bytes``; an oversized record gets its own file. ``date`` is the capture time of all records.

    Null HTML is written as an empty payload, and a null or empty URL as ``about:blank``. Spaces, control characters
    and non-ASCII characters in URLs are percent-encoded. Null ids sort first. Rows that tie for the largest id, such
    as duplicate rows, are all written as responses. Empty input produces an empty manifest. Other columns are ignored.
    """

    def encode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for _, group in groupby(rows, itemgetter("id", "url", "sha1")):
            original, duplicate_counter = None, count()
            for row in group:
                if row["original"]:
                    original = row["original"]
                else:
                    yield _encode_page_record(
                        row, original, next(duplicate_counter), date, compression_level
                    )

    def write_range(
        folder: ShardFolder, range_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        records = encode_records(batches)
        record, sequence = next(records, None), 0
        while record:
            filename = f"pages-{range_id:05d}-{sequence:05d}.warc.gz"
            warcinfo = _encode_warcinfo_record(
                filename, record, date, compression_level
            )
            digest, n_records = hashlib.sha256(warcinfo), 0
            with folder.create(filename) as file:
                n_bytes = file.write(warcinfo)
                while record and (
                    n_records == 0 or n_bytes + len(record) <= max_file_bytes
                ):
                    n_bytes += file.write(record)
                    digest.update(record)
                    record, n_records = next(records, None), n_records + 1
            file_stats = {
                "n_records": n_records,
                "n_bytes": n_bytes,
                "sha256": digest.hexdigest(),
            }
            yield {
                "range": range_id,
                "sequence": sequence,
                "file": filename,
                **file_stats,
            }
            sequence += 1

    prepared = pages.select(
        F.col(id_col).cast("long").alias("id"),
        sanitize_text(url_col).alias("url"),
        sanitize_text(html_col).cast("binary").alias("payload"),
    ).withColumns({"size": F.length("payload"), "sha1": F.sha1("payload")})
    # Revisit marker rows have a null size, so each sorts directly before its page. This avoids joining the payloads.
    with_revisits = prepared.unionByName(
        _find_revisits(prepared, revisit_min_bytes), allowMissingColumns=True
    )
    sort_key = F.struct("url", "id")
    sorted_pages = KeyRanges.of(prepared, sort_key, pages_per_range).sort(
        with_revisits, sort_key, "sha1", "size"
    )
    return commit_manifest(
        write_shards(sorted_pages, path, write_range, MANIFEST_ENTRY_SCHEMA), path
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and block of each record in an uncompressed archive. Raise an error on corrupt records."""
    while line := stream.readline():
        if line != VERSION_LINE:
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")
        headers = dict(
            field.decode().rstrip("\r\n").split(": ", 1)
            for field in iter(stream.readline, b"\r\n")
        )
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != BLANK_LINE or headers[
            "WARC-Block-Digest"
        ] != _format_digest(hashlib.sha1(block).digest()):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        yield headers, block


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    http_head, _, payload = block.partition(BLANK_LINE)
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = headers["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} is damaged"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload)
            if is_response
            else int(http_head.rpartition(b"Content-Length: ")[2])
        ),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read archives written by ``write_warc`` into one row per page, verifying digests and record counts.

    A revisit has a null ``payload``; its ``payload_bytes`` and ``payload_digest`` are those of the page it refers to.
    """

    def read_file(
        folder: ShardFolder, entry: dict, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes, n_records = [], 0, 0
        with folder.open(entry["file"]) as file, gzip.GzipFile(
            fileobj=file, mode="rb"
        ) as stream:
            for headers, block in parse_records(stream):
                if headers["WARC-Type"] != "warcinfo":
                    rows.append(
                        _record_to_row(headers, block) | {"file": entry["file"]}
                    )
                    buffered_bytes, n_records = (
                        buffered_bytes + len(block) + ROW_OVERHEAD_BYTES,
                        n_records + 1,
                    )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} has {n_records} records, but the manifest says {entry['n_records']}"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)

    return read_shards(spark, path, read_file, RECORD_SCHEMA)
