"""Tests that WARC archives round-trip losslessly and are byte-for-byte reproducible. All pages are synthetic."""

import gzip
import hashlib
import re

import pytest
from pyspark.errors import AnalysisException, PythonException

from paysieve.llm.documents import BROADCAST_BYTES_KEY
from paysieve.llm.warc import read_archive, read_manifest, write_archive
from paysieve.session import scoped_conf
from tests.llm.support import LONG_TEXT, prose, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
PAGES = [
    (
        page_id,
        f"http://site{page_id % 7}.example/{page_id}",
        prose(page_id if page_id % 3 else 0),
    )
    for page_id in range(240)
]
SMALL_SIZE_LIMITS = {"shard_bytes": 40_000, "file_bytes": 10_000}


def read_files(directory):
    return {
        path.name: path.read_bytes()
        for path in sorted(directory.iterdir())
        if path.is_file()
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    write_archive(
        table(spark, PAGES, PAGE_SCHEMA), str(archive_dir), **SMALL_SIZE_LIMITS
    )
    return archive_dir


def test_payloads_round_trip_via_response_or_revisit_records(spark, archive):
    records = read_archive(spark, str(archive)).collect()
    payloads_by_id = {
        record.record_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    pages = [
        (r.page_id, r.url, payloads_by_id[r.refers_to_record or r.record_id].decode())
        for r in records
    ]
    assert sorted(pages) == PAGES
    revisits = {
        record.page_id: record.refers_to
        for record in records
        if record.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(range(3, 240, 3), 0)


def test_files_are_sorted_rolled_over_and_listed_in_manifest(spark, archive):
    files = read_files(archive)
    manifest = read_manifest(spark, str(archive))
    expected_entries = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert collect_sorted_rows(manifest, "file", "bytes", "sha256") == expected_entries
    assert max(map(len, files.values())) <= SMALL_SIZE_LIMITS["file_bytes"]
    assert {(1, 0), (1, 1)} < set(collect_sorted_rows(manifest, "shard", "part"))
    text = gzip.decompress(b"".join(files.values())).decode()
    assert re.findall(r"\r\nWARC-Target-URI: (.*)\r\n", text) == sorted(
        url for _, url, _ in PAGES
    )


def test_urls_with_long_common_prefix_are_sorted_and_distributed_across_shards(
    spark, tmp_path
):
    pages = [
        (
            page_id,
            f"http://site.example/{'a' * 3000}/{page_id * 7 % 240}",
            prose(page_id),
        )
        for page_id in range(240)
    ]
    manifest = write_archive(
        table(spark, pages, PAGE_SCHEMA), str(tmp_path), **SMALL_SIZE_LIMITS
    )
    text = gzip.decompress(b"".join(read_files(tmp_path).values())).decode()
    url_suffixes = re.findall(r"\r\nWARC-Target-URI: .*/(\d+)\r\n", text)
    assert url_suffixes == sorted(map(str, range(240)))
    assert all(
        num_records < len(pages) / 2
        for _, num_records in collect_sorted_rows(
            manifest.groupBy("shard").sum("records")
        )
    )


def test_output_bytes_are_independent_of_partitioning_and_join_strategy(
    spark, archive, tmp_path
):
    with scoped_conf(
        spark, {BROADCAST_BYTES_KEY: "0", "spark.sql.shuffle.partitions": "3"}
    ):
        write_archive(
            table(spark, PAGES[::-1], PAGE_SCHEMA).repartition(5),
            tmp_path.as_uri(),
            **SMALL_SIZE_LIMITS,
        )
    assert read_files(tmp_path) == read_files(archive)


def test_committed_archive_is_not_overwritten(spark, archive):
    original_files = read_files(archive)
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(table(spark, PAGES[:1], PAGE_SCHEMA), str(archive))
    assert read_files(archive) == original_files


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n".ljust(99, "\0")
    cases = [
        (1, None, None, None),
        (2, "", "", None),
        (3, "http://a.example/\r\nWARC-Type: revisit ü", LONG_TEXT, None),
        (4, "u", "x" * 99, None),
        (5, "u", "x" * 99, None),
        *[(-6, "u", warc_like_html, None), (7, "u", warc_like_html, -6)] * 2,
        (None, "u", warc_like_html, -6),
    ]
    write_archive(
        with_conflicting_columns(table(spark, cases, PAGE_SCHEMA)), str(tmp_path)
    )
    payloads = [
        (page_id, (html or "").encode(), refers_to)
        for page_id, _, html, refers_to in cases
    ]
    expected = [
        (page_id, len(data), hashlib.sha256(data).hexdigest(), refers_to)
        for page_id, data, refers_to in payloads
    ]
    records = read_archive(spark, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(
            records, "page_id", "payload_bytes", "payload_digest", "refers_to"
        ),
        expected,
    )


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    write_archive(table(spark, PAGES[:1], PAGE_SCHEMA), str(tmp_path))
    (committed_file,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "from-a-lost-task.warc.gz").write_bytes(committed_file.read_bytes())
    assert read_archive(spark, str(tmp_path)).count() == 1
    # Deliberately corrupt the file listed in the manifest.
    committed_file.write_bytes(
        gzip.compress(
            gzip.decompress(committed_file.read_bytes()).replace(b"200 OK", b"404 NO")
        )
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_archive(spark, str(tmp_path)).count()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(table(spark, [], PAGE_SCHEMA), str(tmp_path)).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0
