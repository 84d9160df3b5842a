"""Group near-duplicate documents using MinHash LSH, odd sketches and exact verification of shingle sets.

Documents with identical shingle sets are first collapsed into one node. Nodes that share a band are
compared in tiles of bounded size. Odd sketches prune dissimilar pairs, so text is fetched only for the
remaining candidates. These are compared exactly unless they are already known to be connected, and each
tile emits at most one edge per member rather than one per pair.

Buckets too large for one tile take two passes. Members are first compared within random blocks, which
connects a large cluster of near-duplicates in linear time. Members outside the bucket's largest component
are then compared with all others, block by block, so no candidate is missed. Only this second pass is
quadratic in the bucket size, and only for texts that are similar enough to share a band but are not linked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sign,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillflow.llm.batches import map_partitions, to_utf8_bytes
from tillflow.llm.odd_sketches import (
    SimilarityConfig,
    band_keys,
    hamming_distances,
    minhash_samples,
    odd_sketch,
)
from tillflow.llm.tables import (
    deduplicate_by_key,
    apply_bloom_filter,
    text_hash,
    unpack_rows,
)
from tillflow.operators.graphs import connected_components
from tillflow.operators.rows import prepare_for_skew_join, top_per_key
from tillflow.storage import Scratch, materialize

_ROW_KEY = ["doc_id", "text_hash"]
_SIGNATURES_SCHEMA = "doc_id long, text_hash long, n_shingles long, fingerprint binary, bands array<long>, sketch binary"
_CANDIDATES_SCHEMA = (
    "tile long, seat long, component long, doc_id long, text_hash long, partners binary"
)
_SHINGLES_PER_LOAD = 1024
_WARM_UP_BANDS = 3
_TILE_ENTRIES_PER_BATCH = 32


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_load: int = 2048,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and that document is marked as kept. Rows
    with a null id, a null text or no words are never linked. Rows with a null id are kept with a null
    component. Duplicate rows get the same result. A block holds about `block_load` documents, with long
    documents counting as several; this bounds task memory and does not affect the result.
    """
    texts = docs.select(col("doc_id").cast("long"), text_hash(), to_utf8_bytes("text"))
    with Scratch() as scratch:
        signatures = scratch.table(
            map_partitions(
                texts, partial(_compute_signatures, similarity), _SIGNATURES_SCHEMA
            )
        )
        by_fingerprint = signatures.dropna(subset="fingerprint").groupBy("fingerprint")
        nodes = by_fingerprint.agg(
            min_by(struct("*"), struct(*_ROW_KEY)).alias("first")
        ).select("first.*")
        nodes = scratch.table(nodes.withColumn("node", monotonically_increasing_id()))
        linked_nodes = nodes.join(
            _SimilaritySearch(
                texts, nodes, similarity, block_load, scratch
            ).components(),
            "node",
        )
        min_doc_ids = linked_nodes.groupBy("component").agg(
            F.min("doc_id").alias("smallest")
        )
        canonical_ids = nodes.select("fingerprint", col("doc_id").alias("first")).join(
            linked_nodes.join(prepare_for_skew_join(min_doc_ids), "component").select(
                "fingerprint", "smallest"
            ),
            "fingerprint",
            "left",
        )
        component_id = coalesce("smallest", "first", "doc_id")
        result_columns = component_id.alias("component_id"), component_id.eqNullSafe(
            col("doc_id")
        ).alias("kept")
        joined = signatures.join(
            prepare_for_skew_join(canonical_ids), "fingerprint", "left"
        )
        return materialize(joined.select(*_ROW_KEY, "n_shingles", *result_columns))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the canonical row of each near-duplicate group, deduplicating rows with the same id and text."""
    canonical_keys = (
        group_near_duplicates(docs, similarity)
        .filter("kept")
        .select(struct(*_ROW_KEY).alias("identity"))
    )
    unique_docs = deduplicate_by_key(
        docs, col("doc_id").cast("long").alias("doc_id"), text_hash()
    )
    return unpack_rows(
        unique_docs.join(canonical_keys.distinct(), "identity", "left_semi")
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Finds edges between similar `nodes`. A tile assignment (seat) maps a node and its component to a side of a tile."""

    texts: DataFrame
    nodes: DataFrame
    similarity: SimilarityConfig
    block_load: int
    scratch: Scratch

    def components(self) -> DataFrame:
        """Return the `component` of each `node` that has at least one edge."""
        members = self._members()
        large_bucket_members = members.filter(col("blocks") > 1)
        # A block holds only part of its bucket, so it cannot assume that an earlier band covers any pair.
        warm_up = top_per_key(
            large_bucket_members, ["node"], ["band"], _WARM_UP_BANDS, "turn"
        ).withColumn("band", lit(0))
        assignments = members.filter(col("blocks") == 1).unionByName(
            warm_up.drop("turn")
        )
        tile = xxhash64("bucket", pmod(xxhash64("node", "bucket"), "blocks"))
        initial_components = self._connect(
            assignments.withColumns(
                {"tile": tile, "side": lit(0), "component": col("node")}
            )
        )

        remaining_assignments = self._remaining_seats(
            large_bucket_members, initial_components
        )
        if remaining_assignments.isEmpty():
            return initial_components
        merged = self._connect(remaining_assignments)
        remapped = initial_components.join(
            merged.toDF("component", "merged"), "component", "left"
        )
        return (
            remapped.select("node", coalesce("merged", "component").alias("component"))
            .union(merged)
            .distinct()
        )

    def _members(self) -> DataFrame:
        """Return the members of each non-singleton bucket, with the number of `blocks` the bucket needs."""
        load = ceil(col("n_shingles") / _SHINGLES_PER_LOAD).alias("load")
        members = self.nodes.select(
            "node", load, posexplode("bands").alias("band", "bucket")
        )
        shared_buckets = (
            members.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                ceil(F.sum("load") / self.block_load).alias("blocks"),
            )
            .filter(col("size") > 1)
        )
        shared_buckets = self.scratch.table(shared_buckets.drop("size"))
        return self.scratch.table(
            apply_bloom_filter(members, "bucket", shared_buckets).join(
                shared_buckets, "bucket"
            )
        )

    def _remaining_seats(
        self, large_bucket_members: DataFrame, initial_components: DataFrame
    ) -> DataFrame:
        """Return tile assignments covering all pairs in each multi-block bucket, except within its largest component."""
        members = large_bucket_members.join(
            initial_components, "node", "left"
        ).withColumn("component", coalesce("component", "node"))
        bucket_layout = (
            members.groupBy("bucket", "component")
            .agg(F.sum("load").alias("load"))
            .groupBy("bucket")
            .agg(
                F.max(struct("load", "component"))["component"].alias("largest"),
                ceil(F.max("load") / self.block_load).alias("inner"),
                ceil((F.sum("load") - F.max("load")) / self.block_load).alias("outer"),
            )
        )
        num_inner_blocks = col("inner")
        num_outer_blocks = col("outer")
        node_hash = xxhash64("node")
        in_largest_component = col("component") == col("largest")
        other_block = col("other")
        block = when(
            in_largest_component, num_outer_blocks + pmod(node_hash, num_inner_blocks)
        ).otherwise(pmod(node_hash, num_outer_blocks))
        other_blocks = sequence(
            lit(0),
            when(in_largest_component, num_outer_blocks).otherwise(
                num_outer_blocks + num_inner_blocks
            )
            - 1,
        )
        tile = xxhash64(
            "bucket", least(block, other_block), greatest(block, other_block)
        )
        return self.scratch.table(
            members.join(
                prepare_for_skew_join(bucket_layout.filter(num_outer_blocks > 0)),
                "bucket",
            )
            .withColumn("other", explode(other_blocks))
            .select(
                "node",
                "component",
                "band",
                tile.alias("tile"),
                sign(block - other_block).cast("int").alias("side"),
            )
        )

    def _connect(self, assignments: DataFrame) -> DataFrame:
        """Compare nodes within each tile and map each linked input component (`node`) to its merged `component`."""
        sketches = apply_bloom_filter(self.nodes, "node", assignments).join(
            assignments, "node"
        )
        sketches = sketches.select(
            "tile",
            "band",
            "side",
            "component",
            *_ROW_KEY,
            "n_shingles",
            "sketch",
            "bands"
        )
        tiles = sketches.repartition("tile").sortWithinPartitions(
            "tile", "side", *_ROW_KEY
        )
        candidates = self.scratch.table(
            map_partitions(
                tiles, partial(_filter_candidates, self.similarity), _CANDIDATES_SCHEMA
            )
        )

        candidate_texts = (
            apply_bloom_filter(self.texts, "doc_id", candidates)
            .dropDuplicates(_ROW_KEY)
            .join(candidates, _ROW_KEY)
        )
        tiles = candidate_texts.select(
            "tile", "seat", "component", "partners", "text"
        ).repartition("tile")
        verify = partial(_verify_candidates, self.similarity)
        edges = map_partitions(
            tiles.sortWithinPartitions("tile", "seat"), verify, "a long, b long"
        )
        return connected_components(edges, self.scratch.table)


def _compute_signatures(
    similarity: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    banding = similarity.banding()
    for doc_id, digest, text in rows:
        shingles = similarity.shingles(text)
        if doc_id is None or not shingles.size:
            yield doc_id, digest, shingles.size, None, None, None
            continue
        samples = minhash_samples(shingles)
        keys = band_keys(samples, *banding).tolist()
        yield doc_id, digest, shingles.size, xxh3_128_digest(
            shingles
        ), keys, odd_sketch(samples)


def _filter_candidates(
    similarity: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the tile entries that pass the sketch filter, each with a bitmap of later entries to compare against."""
    max_distance = similarity.most_differing_bits()
    for (tile, band), entries in groupby(rows, itemgetter(0, 1)):
        _, _, sides, components, doc_ids, digests, sizes, sketches, bands = zip(
            *entries
        )
        # Compare each pair only in the first band it shares.
        if any(len(set(keys)) == 1 for keys in zip(*(keys[:band] for keys in bands))):
            continue
        count = len(doc_ids)
        earlier_bands = np.array(bands)[:, :band].T
        labels = np.array(components)
        sizes = np.array(sizes)
        indices = np.arange(count)
        sketch_matrix = np.frombuffer(b"".join(sketches), np.uint64).reshape(count, -1)
        right = slice(sides.count(-1), count)
        left_count = count - sides.count(1)
        candidate_pairs = np.zeros((count, count), bool)
        for start in range(0, left_count, _TILE_ENTRIES_PER_BATCH):
            left = slice(start, min(start + _TILE_ENTRIES_PER_BATCH, left_count))
            is_candidate = (
                hamming_distances(sketch_matrix[left], sketch_matrix[right])
                <= max_distance
            ) & (indices[left, None] < indices[right])
            is_candidate &= labels[left, None] != labels[right]
            if is_candidate.any():
                left_sizes = sizes[left, None]
                right_sizes = sizes[right]
                is_candidate &= 100 * np.minimum(
                    left_sizes, right_sizes
                ) >= similarity.percent * np.maximum(left_sizes, right_sizes)
                for keys in earlier_bands:
                    is_candidate &= keys[left, None] != keys[right]
                candidate_pairs[left, right] = is_candidate
        for index in np.flatnonzero(
            candidate_pairs.any(axis=0) | candidate_pairs.any(axis=1)
        ).tolist():
            yield tile, index, components[index], doc_ids[index], digests[
                index
            ], np.packbits(candidate_pairs[index]).tobytes()


def _verify_candidates(
    similarity: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Compare candidates exactly and yield an edge from each component to the smallest one connected to it in the tile."""
    for _, candidates in groupby(rows, itemgetter(0)):
        entry_indices, components, bitmaps, shingle_sets = zip(
            *((*row[1:4], similarity.shingles(row[4])) for row in candidates)
        )
        entry_indices, labels = np.array(entry_indices), np.array(components)
        for i, bitmap in enumerate(bitmaps):
            is_candidate = np.unpackbits(np.frombuffer(bitmap, np.uint8))[entry_indices]
            for j in np.flatnonzero(is_candidate & (labels != labels[i])).tolist():
                if labels[i] != labels[j] and similarity.links(
                    shingle_sets[i], shingle_sets[j]
                ):
                    min_label, max_label = sorted((labels[i], labels[j]))
                    labels[labels == max_label] = min_label
        yield from {
            (old, new) for old, new in zip(components, labels.tolist()) if old != new
        }
