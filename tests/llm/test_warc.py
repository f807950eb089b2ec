import base64
import gzip
import hashlib
import re

import pytest

from tallyhouse.llm import jobs, warc
from tallyhouse.session import create_literal_df
from tests.llm.support import generate_text, read_rows
from tests.support import sort_rows, collect_sorted_rows

# Synthetic pages, some containing text that mimics WARC record headers and delimiters.
PAGES = [
    *[(page_id, f"http://a.example/{page_id}", "<p>é</p>") for page_id in (5, 3, None)],
    *[
        (1, None, None),
        (2, "http://a.example/a b\r\nWARC-Type: x", ""),
        (7, "http://a.example/7", generate_text(0, 400_000)),
    ],
    *[(4, "http://a.example/4", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n")] * 2,
]


def make_pages_df(spark, rows=PAGES):
    pages_df = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    return pages_df.selectExpr(
        "*", "1 AS payload", "2 AS content", "3 AS original", "4 AS offset"
    )


def get_payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_job_returns_record_metadata_for_every_page(spark, sample_dir):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(read_rows(sample_dir, "pages", "page_id", "html")):
        first_id = first_id_by_html.setdefault(html or "", page_id)
        expected.append(
            (
                page_id,
                *get_payload_length_and_digest(html),
                *(("response", None) if first_id == page_id else ("revisit", first_id)),
            )
        )
    assert (
        collect_sorted_rows(jobs.archived_pages(spark, sample_dir).drop("url"))
        == expected
    )


@pytest.mark.parametrize(
    "min_bytes, revisits", [(0, {5: 3, None: 3, 2: 1}), (9, {5: 3, None: 3}), (10, {})]
)
def test_round_trip_handles_edge_cases(spark, tmp_path, min_bytes, revisits):
    archive_dir = str(tmp_path / "an archive")
    index_df = warc.write_archive(
        make_pages_df(spark), archive_dir, min_revisit_bytes=min_bytes
    )

    records = collect_sorted_rows(
        warc.read_records(index_df, archive_dir),
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
    )
    assert records == sort_rows(
        (page_id, *get_payload_length_and_digest(html), revisits.get(page_id))
        for page_id, _, html in PAGES
    )
    restored_pages = collect_sorted_rows(
        warc.read_pages(index_df, archive_dir), "page_id", "url", "html"
    )
    assert restored_pages == sort_rows(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )
    assert collect_sorted_rows(
        warc.read_pages(index_df.filter("page_id = 5"), archive_dir), "html"
    ) == [("<p>é</p>",)]


def test_files_parse_as_standard_warc_without_index(spark, tmp_path):
    warc.write_archive(make_pages_df(spark).coalesce(1), str(tmp_path), file_bytes=1000)
    files = list(tmp_path.glob("*.warc.gz"))
    records = []
    for file in files:
        with gzip.open(file) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                headers = dict(
                    re.fullmatch(r"(.+?): (.+)\r\n", line.decode()).groups()
                    for line in lines
                )
                assert stream.read(int(headers["Content-Length"])).startswith(
                    b"HTTP/1.1 200 OK\r\n"
                )
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                records.append(headers)
    assert len(files) > 1 and len(records) == len(PAGES)
    response_ids = {
        headers["WARC-Record-ID"]
        for headers in records
        if headers["WARC-Type"] == "response"
    }
    assert {
        headers["WARC-Refers-To"]
        for headers in records
        if headers["WARC-Type"] == "revisit"
    } < response_ids


def test_reads_only_selected_byte_ranges(spark, tmp_path):
    index_df = warc.write_archive(make_pages_df(spark).coalesce(1), str(tmp_path))
    corrupt_entry = index_df.filter("page_id = 7").first()
    with open(tmp_path / corrupt_entry.file, "r+b") as file:
        file.seek(corrupt_entry.offset + 100)
        file.write(b"damage made up for the test")
    (tmp_path / "remains of a lost attempt.warc.gz").write_bytes(b"cut off")

    assert (
        len(warc.read_records(index_df.filter("page_id != 7"), str(tmp_path)).collect())
        == 6
    )
    with pytest.raises(Exception, match="zlib|gzip"):
        warc.read_records(index_df, str(tmp_path)).collect()


def test_coalesces_nearby_ranges_into_one_read():
    file_offsets = [
        ("a", 0),
        ("a", 10),
        ("a", 25),
        ("a", 41),
        ("a", 51),
        ("a", 61),
        ("a", 71),
        ("a", 81),
        ("b", 91),
    ]
    entries = [
        {"file": file, "offset": offset, "length": 10} for file, offset in file_offsets
    ]
    reads = warc.coalesce_ranges(entries, max_gap=5, max_bytes=40)
    assert [[entry["offset"] for entry in read] for read in reads] == [
        [0, 10, 25],
        [41, 51, 61, 71],
        [81],
        [91],
    ]
