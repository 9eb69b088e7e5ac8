"""All pages and archives in this module are synthetic; some are intentionally corrupt."""

import gzip
import random
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    write_corpus,
)
from threadmill.llm import queries, queries_sql
from threadmill.llm.warc.archives import read_pages, read_records, write_archives
from threadmill.llm.warc.index import capture_histories, index_captures, merge_runs
from threadmill.llm.warc.records import url_key

PAYLOADS = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    "same",
    "same",
    "same",
]
PAGES = [
    (n - 2, f"https://example.org/ü/{n % 3}", html) for n, html in enumerate(PAYLOADS)
]
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"WARC-Target-URI: <http://example.org/>\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
)


def test_report_matches_sql(spark, tmp_path, data_dir, either_join):
    for corpus_dir in (write_corpus(tmp_path, pages=PAGES), data_dir):
        report = queries.archived_pages(spark, corpus_dir)
        assert_matches_sql(report, queries_sql.ARCHIVED_PAGES, corpus_dir)


def test_round_trip_preserves_pages(spark, tmp_path):
    pages = [
        *PAGES,
        PAGES[-1],
        (None, None, "same"),
        (50, "a b\r\nWARC-Type: x", "z" * 17_000_000),
    ]
    write_archives(
        with_conflicting_columns(table(spark, "pages", pages)), str(tmp_path / "crawl")
    )
    expected = [(page_id, url, html or "") for page_id, url, html in pages[:-1]]
    expected.append((50, "a%20b%0D%0AWARC-Type:%20x", pages[-1][2]))
    actual = collect_rows(read_pages(spark, str(tmp_path)), "page_id", "url", "html")
    assert sorted(map(hash, actual)) == sorted(map(hash, expected))


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    write_archives(
        table(spark, "pages", PAGES), str(tmp_path / "crawl"), min_revisit_bytes=4
    )
    revisits = read_records(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert collect_rows(revisits, "page_id", "refers_to", "payload") == [
        (6, 8, None),
        (7, 8, None),
    ]


def test_index_is_globally_sorted_and_splits_hot_url_across_shards(spark, tmp_path):
    pages = spark.range(1500).selectExpr(
        "id AS page_id",
        "if(id % 3 = 0, 'http://www.hot.example/', concat('http://h', id % 97, '.example')) AS url",
        "string(id % 2) AS html",
        "timestamp_seconds(pmod(hash(id), 200) / 2) AS captured_at",
    )
    write_archives(pages, str(tmp_path / "crawl"), archive_bytes=30_000)
    index = index_captures(spark, str(tmp_path), shard_captures=100)
    rows = sorted(index.collect())

    sort_keys = [
        (row.url_key, row.captured_at, row.archive, row.offset) for row in rows
    ]
    assert sort_keys == sorted(sort_keys) and sorted(
        row.page_id for row in rows
    ) == list(range(1500))
    assert (
        len({row.archive for row in rows}) > 10
        and max(row.position for row in rows) < 250
    )
    for row in random.Random(0).sample(rows, 20):
        content = Path(row.archive.removeprefix("file:")).read_bytes()
        record = gzip.decompress(content[row.offset : row.offset + row.length])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert f"\r\nWARC-Page-ID: {row.page_id}\r\n".encode() in record

    hot_history = capture_histories(index).filter("url_key = 'example,hot)/'").first()
    assert (hot_history.n_captures, hot_history.n_versions, hot_history.starts_at) == (
        500,
        2,
        rows[1000][:2],
    )


def test_reads_third_party_archives_and_names_corrupt_file_in_error(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    records = read_records(spark, str(tmp_path))
    actual = collect_rows(
        records.selectExpr("url", "CAST(captured_at AS timestamp_ntz)", "payload")
    )
    assert (
        actual == [("http://example.org/", datetime(2020, 1, 2, 3, 4, 5), b"body")] * 2
    )

    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC)[:-20])
    with pytest.raises(PySparkException, match="cut.warc.gz is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(PySparkException, match="already exists"):
        write_archives(table(spark, "pages", PAGES), str(tmp_path))


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    "url, key",
    [
        ("HTTPS://me@www.Example.com:443/A/?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://blog.example.com:8080", "com,example,blog:8080)/"),
        ("not a url", "not%20a%20url)/"),
        (None, ""),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key
