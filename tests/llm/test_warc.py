"""Tests for lossless WARC round trips and the sort order of the merged capture index."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from shelfwise.llm import capture_index, warc
from shelfwise.llm.capture_index import loser_tree_merge, merge_capture_index, url_key
from shelfwise.llm.queries import archived_captures
from tests.comparing import assert_rows_equal, create_df, to_sorted_rows
from tests.llm.corpora import generate_text, read_table_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_warc_record(
    record_type: str, url: str, second: str, block: bytes, extra_headers: str = ""
) -> bytes:
    """Build a synthetic WARC record formatted like third-party crawler output."""
    header = (
        f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Record-ID: <urn:test>\r\n"
        f"WARC-Target-URI:\r\n <{url}>\r\nWARC-Date: 2024-03-01T00:00:{second}Z\r\n"
        f"{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path):
    # A synthetic page whose content mimics the boundary between two WARC records.
    boundary_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    long_html = generate_text(1, 400_000)
    rows = [
        (5, "http://a.example/x", boundary_html),
        (2, "http://a.example/y z\r\nInjected: é", boundary_html),
        (None, "http://a.example/z", boundary_html),
        (7, None, None),
        (8, "", ""),
        (0, "http://b.example/", long_html),
        (0, "http://b.example/", long_html),
        (9, "http://b.example/", long_html),
    ]
    extra_columns = {
        name: lit(1) for name in ("digest", "payload", "capture", "original", "date")
    }
    output_dir = str(tmp_path / "with space")
    warc.write_archives(
        create_df(spark, rows, PAGES_SCHEMA).withColumns(extra_columns).repartition(3),
        output_dir,
    )
    actual = warc.read_archives(spark, output_dir).drop(
        "date", "archive", "offset", "length"
    )

    def make_expected_row(page_id, url, html, refers_to=None):
        is_response = refers_to is None
        record_type, payload = (
            ("response", html.encode()) if is_response else ("revisit", None)
        )
        return (
            page_id,
            url,
            record_type,
            refers_to,
            digest(html),
            len(html.encode()),
            payload,
        )

    expected = [
        make_expected_row(5, "http://a.example/x", boundary_html, 2),
        make_expected_row(
            2, "http://a.example/y%20z%0D%0AInjected:%20%C3%A9", boundary_html
        ),
        make_expected_row(None, "http://a.example/z", boundary_html, 2),
        make_expected_row(7, "about:blank", ""),
        make_expected_row(8, "about:blank", "", 7),
        *[make_expected_row(0, "http://b.example/", long_html)] * 2,
        make_expected_row(9, "http://b.example/", long_html, 0),
    ]
    assert_rows_equal(actual, expected)


def test_index_is_globally_sorted_with_valid_record_offsets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 9000)
    monkeypatch.setattr(capture_index, "CAPTURES_PER_RANGE", 25)
    rng = random.Random(1)
    hosts = ["hot"] * 10 + [f"host{i}" for i in range(20)]
    rows = [
        (i, f"http://{rng.choice(hosts)}.example/", "x" * (i % 9), captured_at)
        for i in range(400)
        for captured_at in [datetime(2024, 3, rng.randint(1, 9), 23, 30, tzinfo=UTC)]
    ]
    pages = create_df(
        spark, rows, f"{PAGES_SCHEMA}, captured_at timestamp"
    ).repartition(3)
    manifest = warc.write_archives(pages, str(tmp_path), min_revisit_bytes=2).collect()
    assert len(manifest) > 10 and sum(row.n_records for row in manifest) == 400
    index = merge_capture_index(warc.read_archives(spark, str(tmp_path))).orderBy(
        "position"
    )

    capture_counts = Counter()
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[3], row[0]))
    for position, (entry, (page_id, url, html, captured_at)) in enumerate(
        zip(index.collect(), sorted_rows)
    ):
        assert (entry.position, entry.capture_number) == (position, capture_counts[url])
        assert (entry.page_id, entry.date) == (
            page_id,
            f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        )
        assert (entry.record_type == "response") == (len(html) < 2 or page_id < 9)
        archive = (tmp_path / "archives" / entry.archive).read_bytes()
        gzip_member = archive[entry.offset : entry.offset + entry.length]
        assert warc.parse_record(gzip.decompress(gzip_member))["page_id"] == page_id
        capture_counts[url] += 1
    assert capture_counts.total() == 400


def test_ignores_orphaned_archives_and_rejects_truncated_archives(spark, tmp_path):
    pages = create_df(
        spark, [(i, "http://a.example/", str(i)) for i in range(5)], PAGES_SCHEMA
    ).coalesce(1)
    archive = (
        tmp_path
        / "archives"
        / warc.write_archives(pages, str(tmp_path)).first().archive
    )
    archive.with_name("left-by-a-lost-task.warc.gz").write_bytes(archive.read_bytes())
    assert warc.read_archives(spark, str(tmp_path)).count() == 5
    archive.write_bytes(archive.read_bytes()[:-10])
    with pytest.raises(PythonException, match="ends after"):
        warc.read_archives(spark, str(tmp_path)).count()


def test_fetches_payloads_of_selected_captures_via_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 3000)
    monkeypatch.setattr(warc, "CHUNK_BYTES", 100)
    rows = [
        (i, f"http://a.example/{i % 7}", "é" * (i % 5 * 20) or None) for i in range(60)
    ]
    warc.write_archives(create_df(spark, rows, PAGES_SCHEMA), str(tmp_path))
    index = merge_capture_index(
        warc.read_archives(spark, str(tmp_path), payloads=False)
    )
    selected = index.where("page_id >= 3").withColumns(
        {"place": lit(1), "capture": lit(2)}
    )
    archive_dir = str(tmp_path / "archives")
    fetched = warc.fetch_payloads(selected, index.where("page_id != 1"), archive_dir)
    assert fetched.columns == [*selected.columns, "payload"]
    expected = [
        (i, None if i % 5 == 1 else (html or "").encode()) for i, _, html in rows[3:]
    ]
    assert_rows_equal(fetched["page_id", "payload"], expected)
    assert warc.fetch_payloads(selected.limit(0), index, archive_dir).isEmpty()


def test_merges_third_party_archives_into_one_index(spark, tmp_path):
    url = "http://a.example/"
    digest_header = f"WARC-Payload-Digest: sha1:{digest('hi')}\r\n"
    chunked_response = (
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhi\r\n0\r\n\r\n"
    )
    files = {
        "first 100%.warc.gz": [
            make_warc_record("request", url, "01", b"GET / HTTP/1.1\r\n\r\n"),
            make_warc_record(
                "response",
                url,
                "01.250",
                b"HTTP/1.0 200 OK\nServer: caf\xe9\nodd\n\nhi",
            ),
            make_warc_record("response", url, "03", chunked_response, digest_header),
        ],
        "second.warc.gz": [
            make_warc_record("revisit", url, "02", b"", digest_header),
            make_warc_record("response", "ftp://b.example/", "00", b"a\n\nb"),
        ],
        "unfinished.warc.gz.open": [make_warc_record("response", url, "04", b"")],
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes(b"".join(map(gzip.compress, records)))
    index = merge_capture_index(warc.read_crawl(spark, str(tmp_path)))
    expected = [
        (0, 0, url, "2024-03-01T00:00:01Z", digest("hi"), 2),
        (1, 1, url, "2024-03-01T00:00:02Z", digest("hi"), None),
        (2, 2, url, "2024-03-01T00:00:03Z", digest("hi"), 12),
        (3, 0, "ftp://b.example/", "2024-03-01T00:00:00Z", digest("a\n\nb"), 4),
    ]
    columns = "position capture_number url date payload_digest payload_bytes".split()
    assert_rows_equal(index.select(columns), expected)


def test_rejects_corrupt_records():
    # These records are deliberately corrupted.
    digest_header = f"WARC-Payload-Digest: sha1:{digest('a page')}\r\n"
    record = make_warc_record(
        "response", "http://a.example/", "00", b"a page", digest_header
    )
    for corrupt_record in (
        record * 2,
        record[:-6],
        record.replace(b"a page", b"a cage"),
    ):
        with pytest.raises(ValueError):
            warc.parse_record(corrupt_record)


def test_report_covers_every_page(spark, sample_dir):
    pages = read_table_rows(sample_dir, "pages", "page_id", "html")
    report = archived_captures(spark, sample_dir)
    expected = [
        (i, len(html.encode()), digest(html), "response", None) for i, html in pages
    ]
    assert_rows_equal(report.select(report.columns[:5]), expected)


def test_url_variants_normalize_to_same_key(spark):
    expected_keys = {
        "HTTPS://me@WWW.Example.org:443/A/?c=2&b=1#top": "org,example)/a?b=1&c=2",
        "http://example.org/a?b=1&c=2": "org,example)/a?b=1&c=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "example.org/": "org,example)/",
        None: ")/",
    }
    urls = create_df(spark, [(url,) for url in expected_keys], "url string")
    assert (
        dict(to_sorted_rows(urls.select("url", url_key(col("url"))))) == expected_keys
    )


@pytest.mark.parametrize("k", [0, 1, 2, 3, 8, 21])
def test_loser_tree_merges_sorted_runs(k):
    rng = random.Random(k)
    runs = [sorted(rng.choices(range(30), k=rng.randrange(12))) for _ in range(k)]
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_empty_input(spark, tmp_path):
    assert warc.write_archives(
        create_df(spark, [], PAGES_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert merge_capture_index(warc.read_archives(spark, str(tmp_path))).isEmpty()
