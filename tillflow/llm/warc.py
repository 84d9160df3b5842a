"""Writes pages to sharded, byte-for-byte reproducible WARC files, and reads them back.

Pages are range-partitioned into shards and sorted by id, and each shard rolls over to a new file at a
compressed size limit. A task writes each file under a temporary name and renames it on completion. The
final name includes the file's digest, which makes task retries idempotent. Publishing the manifest commits
the archive, and readers open only the files that it lists.
"""

import gzip
import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct, unhex

from tillflow.llm.batches import map_partitions, to_utf8_bytes
from tillflow.llm.tables import uniform_hash
from tillflow.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from tillflow.operators.rows import prepare_for_skew_join, with_range_bucket
from tillflow.storage import Folder, Scratch

_MANIFEST_NAME = "manifest"
_MANIFEST_SCHEMA = "file string, shard int, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, file string"
)
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and deduplication settings for an archive.

    Each shard holds about `shard_bytes` of pages, subject to `min_shards` and `max_shards`. A file exceeds
    `file_bytes` only if it holds a single oversized page. Payloads of at least `revisit_bytes` are
    deduplicated. All records use `date`, since pages have no timestamp and the current time is not reproducible.
    """

    shard_bytes: int = 1 << 30
    min_shards: int = 16
    max_shards: int = 32_768
    file_bytes: int = 1 << 28
    revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row under `path`, and return the manifest.

    When pages share a large payload, the one with the largest id is the response and the rest are revisits.
    Null html is written as empty, a null or empty url becomes "about:blank", and null ids sort first.
    Duplicate rows each get a record of the same type. Empty input produces an archive with no WARC files.
    `path` must be accessible to every executor through PyArrow. Raises FileExistsError if it has a manifest.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if (folder / _MANIFEST_NAME).exists():
        raise FileExistsError(f"{path} already holds an archive")
    captures = pages.select(col("page_id").cast("long"), "url", to_utf8_bytes("html"))
    captures = captures.withColumn("fingerprint", unhex(sha2("html", 256)))
    with Scratch() as scratch:
        index = scratch.table(
            captures.select(
                "page_id", "url", "fingerprint", length("html").alias("size")
            )
        )
        boundaries = _compute_shard_boundaries(index, layout)
        # Sort each revisit marker row directly before its page to avoid joining against the payloads.
        records = captures.unionByName(
            _find_revisits(index, layout), allowMissingColumns=True
        )
        sorted_records = (
            with_range_bucket(records, "page_id", boundaries, "shard")
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions(
                "shard", "page_id", "fingerprint", "url", col("original").isNull()
            )
            .select("shard", "page_id", "fingerprint", "url", "html", "original")
        )
        manifest = map_partitions(
            sorted_records,
            partial(_write_shards, folder.create().uri, layout),
            _MANIFEST_SCHEMA,
        )
        folder.publish(_MANIFEST_NAME, manifest.write.json)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archive file with its shard, page record count, size, SHA-256 and page id range."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        (Folder(spark, path) / _MANIFEST_NAME).path
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The page records of an archive. A task fails if a file does not match its digests or the manifest."""
    files = read_manifest(spark, path).select("file", "records")
    return map_partitions(
        files.repartition(max(files.count(), 1)),
        partial(_read_files, Folder(spark, path).uri),
        _RECORD_SCHEMA,
    )


def _compute_shard_boundaries(index: DataFrame, layout: ArchiveLayout) -> list[int]:
    """Return page id boundaries for shards of roughly equal byte size, using deterministic hash sampling."""
    record_bytes = col("size") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 0
    num_shards = min(
        max(math.ceil(total_bytes / layout.shard_bytes), layout.min_shards),
        layout.max_shards,
    )
    sample = index.filter(
        uniform_hash("page_id") * total_bytes / (num_shards * _SAMPLES_PER_SHARD)
        < record_bytes
    )
    ids = sorted(
        row.page_id for row in sample.select("page_id").dropna().distinct().collect()
    )
    return (
        sorted({ids[len(ids) * shard // num_shards] for shard in range(1, num_shards)})
        if ids
        else []
    )


def _find_revisits(index: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return the pages to write as revisit records, each with the `original` page it duplicates."""
    large_pages = index.filter(col("size") >= layout.revisit_bytes)
    originals = large_pages.groupBy("fingerprint").agg(
        F.max(struct("page_id", "url")).alias("original"), F.count("*").alias("copies")
    )
    duplicates = large_pages.join(
        prepare_for_skew_join(originals.filter(col("copies") > 1)), "fingerprint"
    )
    revisits = duplicates.filter(~col("page_id").eqNullSafe(col("original.page_id")))
    return revisits.select("page_id", "url", "fingerprint", "original")


class _ArchiveFile:
    """Writes one WARC file of a shard, using a temporary name until it is committed."""

    def __init__(self, uri: str, shard: int, file_index: int, date: str):
        self._files, self._folder = fs.FileSystem.from_uri(uri)
        self._shard = shard
        self._stem = f"part-{shard:05d}-{file_index:05d}"
        self._temporary = f"{self._folder}/_{self._stem}-{uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._temporary, compression=None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self._records = 0
        self._first_id = None
        self._last_id = None
        self.size = 0
        self._write(build_warcinfo_record(self._stem, date))

    def add(self, page_id: int | None, gzip_member: bytes) -> None:
        if not self._records:
            self._first_id = page_id
        self._records, self._last_id = self._records + 1, page_id
        self._write(gzip_member)

    def commit(self) -> tuple:
        """Move the file to its final name and return its manifest row."""
        self._stream.close()
        digest = self._digest.hexdigest()
        filename = f"{self._stem}-{digest[:16]}.warc.gz"
        if self._files.get_file_info(f"{self._folder}/{filename}").is_file:
            self._files.delete_file(self._temporary)
        else:
            self._files.move(self._temporary, f"{self._folder}/{filename}")
        return (
            filename,
            self._shard,
            self._records,
            self.size,
            digest,
            self._first_id,
            self._last_id,
        )

    def _write(self, gzip_member: bytes) -> None:
        self._stream.write(gzip_member)
        self._digest.update(gzip_member)
        self.size += len(gzip_member)


def _write_shards(
    uri: str, layout: ArchiveLayout, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        file, file_index = None, 0
        for page_id, gzip_member in _members(shard_rows, layout.date):
            if file and file.size + len(gzip_member) > layout.file_bytes:
                yield file.commit()
                file, file_index = None, file_index + 1
            file = file or _ArchiveFile(uri, shard, file_index, layout.date)
            file.add(page_id, gzip_member)
        yield file.commit()


def _members(rows: Iterator[tuple], date: str) -> Iterator[tuple[int | None, bytes]]:
    for (page_id, _, url), page_rows in groupby(rows, itemgetter(1, 2, 3)):
        original, duplicate_index = None, 0
        for *_, html, revisit_marker in page_rows:
            if revisit_marker:
                original = Capture(revisit_marker["page_id"], revisit_marker["url"])
            else:
                yield page_id, build_page_record(
                    Capture(page_id, url, duplicate_index), html, date, original
                )
                duplicate_index += 1


def _read_files(uri: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    for filename, expected_count in rows:
        count = 0
        with filesystem.open_input_stream(
            f"{folder}/{filename}", compression=None
        ) as raw, gzip.open(raw) as stream:
            for count, record in enumerate(read_records(stream), 1):
                yield *record, filename
        if count != expected_count:
            raise ValueError(
                f"{filename} holds {count} records, but the manifest lists {expected_count}"
            )
