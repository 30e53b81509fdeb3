"""Write pages to byte-for-byte reproducible WARC 1.1 archives and read them back.

Records are range-partitioned into shards and sorted by URL and page id. Each record is a separate
gzip member, and a shard's task rolls over to a new file at a compressed size limit. Files are written
under a temporary name and renamed on completion to include their hash, so task retries are idempotent.
The archive exists only once Spark has committed the manifest, and consists only of the files it lists.

Tasks access the directory through PyArrow, which supports ``file:``, ``hdfs:``, ``s3:`` and ``gs:`` paths.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import warc_records
from paysieve.llm.documents import prepare_for_join
from paysieve.llm.tasks import map_columns, slice_batches
from paysieve.session import materialize
from paysieve.sources.files import HadoopDirectory

MANIFEST_SCHEMA = (
    "file string, shard int, part int, records long, bytes long, sha256 string"
)

# Limits the key sample collected to compute range bounds. Past this limit, shards get larger instead.
_MAX_SHARDS = 1 << 14
_SAMPLES_PER_SHARD = 16
_READ_BATCH_BYTES = 1 << 22


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    shard_bytes: int = 16 << 20,
    file_bytes: int = 10**9,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last) gets a response
    record and the others get revisit records. All headers and digests are regenerated, with ``date`` as
    the capture time. A null URL becomes ``about:blank``. Duplicate rows are all written, extra
    columns are ignored, and empty input produces an empty manifest.

    Shards hold about ``shard_bytes`` before compression. A file exceeds ``file_bytes`` only if a
    single record does. Fails if the directory already contains a manifest.
    """
    spark = pages.sparkSession
    uri = HadoopDirectory(spark, archive_dir).uri
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        payload.alias("payload"),
        F.length(payload).cast("long").alias("length"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    index = materialize(records.drop("payload"))
    bounds = spark.sparkContext.broadcast(_compute_range_bounds(index, shard_bytes))

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "payload"):
            rows = batch.to_pylist()
            shards = [bisect_right(bounds.value, row["key"]) for row in rows]
            yield shards, batch["key"], [
                gzip.compress(warc_records.build_record(row, date), 6, mtime=0)
                for row in rows
            ]

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        members = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["member"].to_pylist())
        )
        for (shard, part), file_members in groupby(
            _assign_file_parts(members, file_bytes), key=itemgetter(0)
        ):
            yield [
                [value]
                for value in _write_file(
                    uri, shard, part, map(itemgetter(1), file_members)
                )
            ]

    joined_df = records.join(
        prepare_for_join(_find_revisit_targets(index, min_revisit_bytes)),
        "digest",
        "left",
    ).select("*", _sort_key())
    sorted_df = (
        map_columns(joined_df, compress_records, "shard int, key binary, member binary")
        .repartitionById(len(bounds.value) + 1, "shard")
        .sortWithinPartitions("shard", "key", "member")
    )
    map_columns(sorted_df, write_shards, MANIFEST_SCHEMA).write.json(
        _manifest_path(archive_dir)
    )
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one ``MANIFEST_SCHEMA`` row per archive file."""
    return spark.read.schema(MANIFEST_SCHEMA).json(_manifest_path(archive_dir))


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one ``warc_records.RECORD_SCHEMA`` row per record. Fails on corrupt records or truncated files."""
    uri = HadoopDirectory(spark, archive_dir).uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            fs, root = _open(uri)
            record_count = 0
            with fs.open_input_stream(
                f"{root}/{entry['file']}", compression=None
            ) as raw, gzip.open(raw) as stream:
                for _, records in groupby(
                    warc_records.parse_records(stream),
                    key=lambda _: stream.tell() // _READ_BATCH_BYTES,
                ):
                    rows = list(records)
                    record_count += len(rows)
                    yield map(list, zip(*rows))
            if record_count != entry["records"]:
                raise ValueError(
                    f"{entry['file']} has {record_count} records instead of {entry['records']}"
                )

    manifest = read_manifest(spark, archive_dir)
    num_partitions = min(max(1, manifest.count()), _MAX_SHARDS)
    return map_columns(
        manifest.repartitionById(num_partitions, F.col("shard") + F.col("part")),
        read_files,
        warc_records.RECORD_SCHEMA,
    )


def _sort_key() -> Column:
    """Build a binary sort key that orders by URL, then by page id."""
    sortable_id = F.unhex(
        F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    )
    return F.concat("url", F.lit(b"\0"), F.coalesce(sortable_id, F.lit(b""))).alias(
        "key"
    )


def _find_revisit_targets(index: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the id and URL of the page that stores each deduplicated payload."""
    original_page = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url")).alias(
        "original"
    )
    by_digest = index.filter(F.col("length") >= min_revisit_bytes).groupBy("digest")
    return (
        by_digest.agg(original_page, F.count("*").alias("copies"))
        .filter("copies > 1")
        .select(
            "digest",
            F.col("original.page_id").alias("original_id"),
            F.col("original.url").alias("original_url"),
        )
    )


def _compute_range_bounds(index: DataFrame, shard_bytes: int) -> list[bytes]:
    """Compute shard lower bounds from a size-weighted hash sample that is independent of input partitioning.

    URLs can be long, so the sample is streamed to the driver, and each bound is truncated to the
    shortest prefix that distinguishes it from the previous sampled key.
    """
    record_bytes = F.col("length") + warc_records.HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 0
    bytes_per_sample = math.ceil(
        max(shard_bytes, total_bytes / _MAX_SHARDS) / _SAMPLES_PER_SHARD
    )
    sampled_df = index.filter(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(bytes_per_sample)) < record_bytes
    )
    keys = (
        bytes(key)
        for (key,) in sampled_df.select(_sort_key())
        .distinct()
        .orderBy("key")
        .toLocalIterator()
    )
    boundary_pairs = islice(
        pairwise(keys), _SAMPLES_PER_SHARD - 1, None, _SAMPLES_PER_SHARD
    )
    return [
        key[: len(commonprefix([prev_key, key])) + 1]
        for prev_key, key in boundary_pairs
    ]


def _assign_file_parts(
    members: Iterable[tuple[int, bytes]], file_bytes: int
) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Yield each gzip member keyed by the ``(shard, part)`` of its output file."""
    for shard, shard_members in groupby(members, key=itemgetter(0)):
        part, size = 0, 0
        for _, member in shard_members:
            if size and size + len(member) > file_bytes:
                part, size = part + 1, 0
            size += len(member)
            yield (shard, part), member


def _write_file(uri: str, shard: int, part: int, members: Iterable[bytes]) -> tuple:
    """Write one archive file and return its manifest row."""
    fs, root = _open(uri)
    temp_path = f"{root}/_{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    record_count = 0
    size = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in members:
            stream.write(member)
            digest.update(member)
            record_count, size = record_count + 1, size + len(member)
    file_name = f"{shard:05d}-{part:05d}-{digest.hexdigest()[:16]}.warc.gz"
    fs.move(temp_path, f"{root}/{file_name}")
    return file_name, shard, part, record_count, size, digest.hexdigest()


def _open(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _manifest_path(archive_dir: str) -> str:
    return f"{archive_dir.rstrip('/')}/manifest"
