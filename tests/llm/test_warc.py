import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException

from tests.llm.support import random_text
from tests.support import assert_rows_equal, frame
from tillflow.llm.warc import ArchiveLayout, read_archive, write_archive

PAGES_SCHEMA = "page_id bigint, url string, html string"
LAYOUT = ArchiveLayout(min_shards=3, file_bytes=6000)
SHARED, SMALL = "é" * 500, "x" * 999
# The injected WARC record and header are synthetic test data.
EDGE_CASE_ROWS = [
    (None, None, SHARED),
    (
        100,
        "http://a.example/é b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    *(
        (page_id, "", html)
        for page_id, html in [(101, None), (102, ""), (103, SMALL), (104, SMALL)]
    ),
    *((page_id, "http://b.example/", SHARED) for page_id in (-5, -5, 105, 106, 106)),
    (107, "http://c.example/", random_text(1, 200_000)),
]
ROWS = [
    (n, f"http://site.example/{n}", random_text(n, 150)) for n in range(60)
] + EDGE_CASE_ROWS


def read_part_files(archive_dir):
    return {path.name: path.read_bytes() for path in sorted(archive_dir.glob("part-*"))}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    pages_df = frame(
        spark, f"{PAGES_SCHEMA}, shard string", [(*row, "mine") for row in ROWS]
    )
    return archive_dir, sorted(
        write_archive(pages_df, str(archive_dir), LAYOUT).collect()
    )


def test_pages_round_trip_and_large_duplicates_become_revisits_of_last_page(
    spark, archive
):
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        is_revisit = html == SHARED and page_id != 106
        record_type, original_id, stored_payload = (
            ("revisit", 106, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                record_type,
                original_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                stored_payload,
            )
        )
    records = read_archive(spark, str(archive[0])).drop("file").collect()
    assert_rows_equal([(row[0], *row[2:]) for row in records], expected)
    assert {"about:blank", "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20revisit"} < {
        row.url for row in records
    }


def test_files_are_range_partitioned_roll_by_size_and_match_manifest(archive):
    archive_dir, manifest = archive
    files = read_part_files(archive_dir)
    assert [(row.file, row.bytes, row.sha256) for row in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert {row.shard for row in manifest} == {0, 1, 2} and len(manifest) > 6
    assert all(row.bytes <= LAYOUT.file_bytes or row.records == 1 for row in manifest)
    decompressed = b"".join(map(gzip.decompress, files.values()))
    page_ids = [
        int(digits) for digits in re.findall(rb"\nPage-ID: (\S+)", decompressed)
    ]
    assert page_ids == sorted(row[0] for row in ROWS if row[0] is not None)
    record_ids = re.findall(rb"\nWARC-Record-ID: (\S+)", decompressed)
    assert len(set(record_ids)) == len(record_ids) == len(ROWS) + len(files)
    assert set(re.findall(rb"\nWARC-Refers-To: (\S+)", decompressed)) < set(record_ids)


def test_rerun_after_partial_write_is_byte_identical_and_corruption_is_detected(
    spark, archive, tmp_path
):
    files = read_part_files(archive[0])
    name, data = next(iter(files.items()))
    (tmp_path / name).write_bytes(data)
    (tmp_path / "_left-by-a-lost-task.open").write_bytes(data[:50])
    pages_df = frame(spark, PAGES_SCHEMA, ROWS[::-1]).repartition(5)
    write_archive(pages_df, str(tmp_path), LAYOUT)
    assert (
        read_part_files(tmp_path) == files and len(list(tmp_path.glob("*.open"))) == 1
    )
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path), LAYOUT)

    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b" w", b" W"))
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(frame(spark, PAGES_SCHEMA, []), str(tmp_path)).isEmpty()
    assert read_archive(spark, str(tmp_path)).isEmpty()
