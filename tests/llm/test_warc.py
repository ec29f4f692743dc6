import gzip
import hashlib
import io

import pytest

from matchcast.llm.warc import parse_records, read_warc, write_warc
from matchcast.runtime import create_small_df
from tests.llm.corpus import collect_sorted_by_id, prose, with_conflicting_columns
from tests.work import measured

AT_LIMIT, UNDER_LIMIT = "é" * 500, "x" * 999
# Synthetic pages. One payload looks like a WARC record, and one URL attempts header injection.
PAGES = [
    (1, "http://c.test/", AT_LIMIT),
    (2, "http://b.test/", UNDER_LIMIT),
    (3, "http://z.test/ü b\r\nPage-ID: 0", AT_LIMIT),
    (4, None, UNDER_LIMIT),
    (5, "http://a.test/", None),
    (6, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (7, "http://d.test/", "y" * 2000),
    (7, "http://d.test/", "y" * 2000),
    (None, "http://e.test/", AT_LIMIT),
    (8, "http://long.test/", prose(0, 200_000)),
    *((i, f"http://site{i % 7}.test/{i}", prose(i, 80)) for i in range(10, 200)),
]


def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id long, url string, html string")


def read_archives(folder):
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


def read_warc_records(folder):
    return [
        record
        for data in read_archives(folder).values()
        for record in parse_records(io.BytesIO(gzip.decompress(data)))
    ]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "out"
    pages_df = with_conflicting_columns(
        make_pages_df(spark, PAGES), "payload", "original"
    )
    return folder, collect_sorted_by_id(
        write_warc(pages_df, str(folder), max_file_bytes=20_000, pages_per_range=70),
        "file",
    )


def test_pages_round_trip_as_response_and_revisit_records(spark, written):
    rows = collect_sorted_by_id(read_warc(spark, str(written[0])), "page_id")
    for row, (page_id, _, html) in zip(
        rows, sorted(PAGES, key=lambda page: page[0] or -1), strict=True
    ):
        payload = (html or "").encode()
        is_revisit = page_id in (None, 1)
        assert (row["page_id"], row["payload_bytes"]) == (page_id, len(payload))
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        expected = ("revisit", 3, None) if is_revisit else ("response", None, payload)
        assert (row["record_type"], row["refers_to"], row["payload"]) == expected
    assert [rows[i]["url"] for i in (3, 4)] == [
        "http://z.test/%C3%BC%20b%0D%0APage-ID:%200",
        "about:blank",
    ]


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(written):
    folder, manifest = written
    files = read_archives(folder)
    assert [entry["file"] for entry in manifest] == list(files) and len(files) > 6
    for entry in manifest:
        data = files[entry["file"]]
        assert (entry["n_bytes"], entry["sha256"]) == (
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
        assert len(data) <= 20_000 or entry["n_records"] == 1
    urls = [
        headers["WARC-Target-URI"]
        for headers, _ in read_warc_records(folder)
        if headers["WARC-Type"] != "warcinfo"
    ]
    assert urls == sorted(urls) and not list(folder.glob(".*pending"))


def test_record_ids_are_unique_and_revisits_reference_original_response(written):
    all_headers = [headers for headers, _ in read_warc_records(written[0])]
    by_record_id = {headers["WARC-Record-ID"]: headers for headers in all_headers}
    assert len(by_record_id) == len(all_headers)
    assert [
        by_record_id[h["WARC-Refers-To"]]["Page-ID"]
        for h in all_headers
        if "WARC-Refers-To" in h
    ] == ["3", "3"]


def test_output_bytes_are_independent_of_row_order_and_partitioning(
    spark, written, tmp_path
):
    reordered_df = make_pages_df(spark, PAGES[::-1]).repartition(5)
    write_warc(
        reordered_df, str(tmp_path / "out"), max_file_bytes=20_000, pages_per_range=70
    )
    assert read_archives(tmp_path / "out") == read_archives(written[0])


def test_payloads_are_shuffled_once_when_most_pages_are_duplicates(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    n_pages, page_bytes = 6000, 6400
    # Synthetic pages of pseudorandom hex digits. A third share one payload, and the rest are duplicate pairs.
    html_expr = "array_join(transform(sequence(1, 50), part -> sha2(concat(kind, ' ', part), 512)), '')"
    payload_keys_df = spark.range(n_pages).selectExpr(
        "id AS page_id", "IF(id % 3 = 0, -1, id div 3) AS kind"
    )
    pages_df = payload_keys_df.selectExpr(
        "page_id",
        "concat('http://a.test/', hash(page_id)) AS url",
        f"{html_expr} AS html",
    )
    with measured(spark) as metrics:
        manifest_df = write_warc(pages_df, str(tmp_path / "out"), pages_per_range=750)

    assert sum(metrics.bytes_shuffled) < n_pages * page_bytes
    assert (
        max(entry["n_records"] for entry in collect_sorted_by_id(manifest_df, "file"))
        < n_pages / 4
    )
    response_ids = [(n_pages - 3, i + 1, i)[i % 3] for i in range(n_pages)]
    rows = collect_sorted_by_id(read_warc(spark, str(tmp_path / "out")), "page_id")
    assert [row["refers_to"] for row in rows] == [
        None if i == response_id else response_id
        for i, response_id in enumerate(response_ids)
    ]
    assert {row["payload_bytes"] for row in rows} == {page_bytes}


def test_detects_corrupt_records(written):
    # Deliberately corrupt the archive.
    data = gzip.decompress(next(iter(read_archives(written[0]).values()))).replace(
        b"200 OK", b"404 NO"
    )
    with pytest.raises(ValueError, match="damaged"):
        list(parse_records(io.BytesIO(data)))


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path / "out")).count() == 0
    assert read_warc(spark, str(tmp_path / "out")).count() == 0
