"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

A corpus does not fit in one suffix array, so suffixes are partitioned by anchor (minimizer): the minimum
k-gram hash within their first `min_length` bytes. Identical substrings always have the same anchor.
Adjacent suffixes usually share an anchor and are shuffled together as one text segment. A first pass
counts anchors so that only segments with a repeated anchor are shuffled. For exact duplicate texts, only
the first is searched, since it already contains a match for every suffix of the others.

Within a bucket, segments are arranged in corpus order and their suffixes are sorted. A suffix's longest
earlier match is then with the nearest preceding or following sorted suffix that has a smaller position
(Crochemore and Ilie, "Computing longest previous factor in linear time", 2008). Anchor hashes only
determine partitioning; substring matches are always confirmed by comparing bytes.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    crc32,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)

from tillflow.llm.batches import map_partitions, iter_tuples, to_utf8_bytes
from tillflow.operators.rows import prepare_for_skew_join
from tillflow.storage import materialize

_POSITION_BITS = 16
_CHUNK_BYTES = 1 << _POSITION_BITS
_BLOCK_BYTES = 1 << 14
_ANCHORS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SEGMENTS_SCHEMA = (
    "bucket long, doc_id long, variant long, start long, bytes binary, is_hot boolean"
)
_MATCHES_SCHEMA = "doc_id long, variant long, start long, stop long, unsettled binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_length: int = 100, skew_threshold: int = 2048
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by offset. Matches are computed on the original input, may
    overlap, and never span texts. Each input row yields its `doc_id`, its UTF-8 size `n_bytes`, the merged
    removed `spans`, and the `kept` bytes, which may be invalid UTF-8 if a span splits a character.

    Null text is treated as empty. Rows with a null ID are excluded from matching and keep their full text.
    Duplicate rows count as one document and all get its result. Texts sharing an ID are ordered by CRC-32.

    Anchors occurring more than `skew_threshold` times are hot keys and are salted across several buckets.
    A second pass then deduplicates the first occurrences from each of those buckets.
    """
    if not 8 <= min_length <= _CHUNK_BYTES // 2:
        raise ValueError(f"min_length must lie between 8 and {_CHUNK_BYTES // 2}")
    # All joins reuse one shuffle of the texts. Even a no-op cast of the ID would prevent exchange reuse.
    all_texts = docs.select("doc_id", to_utf8_bytes("text"))
    texts = all_texts.filter(col("doc_id").isNotNull())
    duplicates = materialize(_exact_duplicate_spans(texts, min_length))
    is_duplicate = (col("doc_id") == col("copy_id")) & (
        crc32("text") - col("variant") == 0
    )
    originals = texts.join(
        duplicates.withColumnRenamed("doc_id", "copy_id"), is_duplicate, "left_anti"
    )

    anchors = originals.mapInArrow(
        partial(_count_anchors, min_length), "doc_id long, anchor long, count long"
    )
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("count").alias("total"))
        .filter(col("total") > 1)
    )
    anchors_by_doc = (
        anchors.join(prepare_for_skew_join(repeated_anchors), "anchor")
        .groupBy("doc_id")
        .agg(
            collect_set(
                struct("anchor", ceil(col("total") / skew_threshold).alias("lanes"))
            ).alias("wanted")
        )
    )
    segments = map_partitions(
        texts.join(anchors_by_doc, "doc_id").select(
            "doc_id", "text", "wanted.anchor", "wanted.lanes"
        ),
        partial(_segments, min_length),
        _SEGMENTS_SCHEMA,
    )
    buckets = segments.repartition("bucket").sortWithinPartitions("bucket")
    matches = map_partitions(buckets, partial(_matches, min_length), _MATCHES_SCHEMA)

    is_confirmed = col("unsettled").isNull()
    substring_window = Window.partitionBy(
        "unsettled", when(is_confirmed, col("doc_id"))
    )
    is_later_occurrence = (
        row_number().over(substring_window.orderBy("doc_id", "variant", "start")) > 1
    )
    spans_to_remove = (
        matches.withColumn("goes", is_confirmed | is_later_occurrence)
        .filter("goes")
        .unionByName(duplicates, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(collect_list(struct("variant", "start", "stop")).alias("cuts"))
    )
    annotated = texts.join(spans_to_remove, "doc_id", "left").unionByName(
        all_texts.filter(col("doc_id").isNull()), allowMissingColumns=True
    )
    return map_partitions(
        annotated.select("doc_id", "text", "cuts.variant", "cuts.start", "cuts.stop"),
        _cut,
        _RESULT_SCHEMA,
    )


def _exact_duplicate_spans(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the full span of each text of at least `min_length` bytes that also occurs under a smaller ID."""
    digest = unhex(sha2("text", 256))
    checksum = crc32("text")
    num_bytes = F.length("text").cast("long")
    summaries = texts.filter(num_bytes >= min_length).select(
        "doc_id", digest, checksum, num_bytes
    )
    summaries = summaries.toDF("doc_id", "digest", "variant", "stop")
    groups = summaries.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = summaries.join(
        prepare_for_skew_join(groups.filter(col("first") < col("last"))), "digest"
    )
    return duplicates.filter(col("doc_id") > col("first")).select(
        "doc_id", "variant", lit(0).alias("start"), "stop"
    )


def longest_previous_factors(
    text: bytes, starts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any earlier one, capped at `max_length`.

    The suffix offsets in `starts` must be ascending, each with at least `max_length` bytes remaining.
    """
    suffixes = sliding_window_view(np.frombuffer(text, np.uint8), max_length)[starts]
    suffix_array = np.argsort(suffixes.view(f"V{max_length}").ravel())
    suffixes = suffixes[suffix_array]
    mismatches = np.ones((len(starts) - 1, max_length + 1), bool)
    np.not_equal(suffixes[1:], suffixes[:-1], out=mismatches[:, :max_length])
    adjacent_lcp = mismatches.argmax(axis=1)

    previous_lcp = _lcp_with_previous_smaller(suffix_array, adjacent_lcp)
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], adjacent_lcp[::-1])[::-1]
    factors = np.empty_like(suffix_array)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix that has a smaller position.

    Uses vectorized pointer jumping, tracking the minimum LCP over the skipped suffixes.
    """
    lcp = np.concatenate([[0], adjacent_lcp])
    pointers = np.arange(-1, len(adjacent_lcp))
    active = np.flatnonzero(lcp)
    while (active := active[positions[pointers[active]] > positions[active]]).size:
        skipped = pointers[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        pointers[active] = pointers[skipped]
        active = active[lcp[active] > 0]
    return lcp


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine sliding-window aggregates of size `width` into aggregates of size `target_width`."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _iter_anchors(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's offset and per-window anchors, with anchor positions packed into the low bits."""
    gram_size = max(length // 24, 1) * 8
    for offset in range(0, len(text) - length + 1, _CHUNK_BYTES - length + 1):
        chunk = text[offset : offset + _CHUNK_BYTES]
        words = (
            np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)) * _HASH_MULTIPLIER
        )
        hashes = _widen_windows(
            words,
            8,
            gram_size,
            lambda left, right: ((left >> 29) + left ^ right) * _HASH_MULTIPLIER,
        )
        packed = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        yield offset, _widen_windows(packed, 1, length - gram_size + 1, np.minimum)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _count_anchors(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch() -> pa.RecordBatch:
        doc_ids, anchors, counts = zip(*buffer)
        columns = (
            np.repeat(doc_ids, list(map(len, anchors))),
            np.concatenate(anchors),
            np.concatenate(counts),
        )
        return pa.record_batch(
            [column.astype(np.int64) for column in columns],
            ["doc_id", "anchor", "count"],
        )

    buffer, num_buffered = [], 0
    for doc_id, text in iter_tuples(batches):
        for _, packed in _iter_anchors(text, length):
            anchors, counts = np.unique(
                packed[_run_starts(packed)] >> _POSITION_BITS, return_counts=True
            )
            buffer.append((doc_id, anchors, counts))
            num_buffered += len(anchors)
            if num_buffered >= _ANCHORS_PER_BATCH:
                yield build_batch()
                buffer, num_buffered = [], 0
    if buffer:
        yield build_batch()


def _segments(length: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a bucketed text segment for each run of consecutive windows that share a repeated anchor."""
    for doc_id, text, repeated_anchors, salt_counts in rows:
        salt_count_by_anchor = dict(zip(repeated_anchors, salt_counts))
        checksum = zlib.crc32(text)
        for offset, packed in _iter_anchors(text, length):
            anchors = packed >> _POSITION_BITS
            run_starts = _run_starts(anchors)
            bounds = [*(run_starts + offset).tolist(), len(anchors) + offset]
            for anchor, start, stop in zip(
                anchors[run_starts].tolist(), bounds, bounds[1:]
            ):
                if salt_count := salt_count_by_anchor.get(anchor):
                    bucket = anchor + hash((doc_id, start)) % salt_count
                    yield bucket, doc_id, checksum, start, text[
                        start : stop + length - 1
                    ], salt_count > 1


def _matches(length: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Find matches in complete buckets, batching small buckets into a single suffix array."""
    block, block_bytes = [], 0
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        segments = {row[1:] for row in bucket_rows}
        block += segments
        block_bytes += sum(len(segment[3]) for segment in segments)
        if block_bytes >= _BLOCK_BYTES:
            yield from _find_block_matches(length, sorted(block))
            block, block_bytes = [], 0
    if block:
        yield from _find_block_matches(length, sorted(block))


def _find_block_matches(length: int, segments: list[tuple]) -> Iterator[tuple]:
    """Yield a block's duplicate spans, plus first occurrences under hot anchors for the cross-bucket pass."""
    doc_ids, checksums, offsets, texts, is_hot = zip(*segments)
    window_counts = np.array([len(text) - length + 1 for text in texts])
    segment_ids = np.repeat(np.arange(len(texts)), window_counts)
    window_ids = np.arange(len(segment_ids))
    block_text = b"".join(texts)
    block_offsets = window_ids + segment_ids * (length - 1)
    doc_offsets = (
        window_ids + (offsets - window_counts.cumsum() + window_counts)[segment_ids]
    )
    is_duplicate = longest_previous_factors(block_text, block_offsets, length) >= length

    run_starts = _run_starts(2 * segment_ids + is_duplicate)
    run_ends = np.append(run_starts[1:], len(segment_ids)) - 1
    runs = np.column_stack(
        [
            segment_ids[run_starts],
            doc_offsets[run_starts],
            doc_offsets[run_ends] + length,
        ]
    )
    for segment_id, start, stop in runs[is_duplicate[run_starts]].tolist():
        yield doc_ids[segment_id], checksums[segment_id], start, stop, None
    if any(is_hot):
        candidates = np.column_stack([segment_ids, doc_offsets, block_offsets])[
            np.array(is_hot)[segment_ids] & ~is_duplicate
        ]
        for segment_id, start, pos in candidates.tolist():
            yield doc_ids[segment_id], checksums[
                segment_id
            ], start, start + length, block_text[pos : pos + length]


def _cut(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, checksums, starts, stops in rows:
        text_checksum, spans = zlib.crc32(text), []
        for checksum, start, stop in (
            sorted(zip(checksums, starts, stops)) if checksums else ()
        ):
            if checksum != text_checksum:
                continue
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(spans[-1][1], stop)
            else:
                spans.append((start, stop))
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        yield doc_id, len(text), spans, b"".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )
