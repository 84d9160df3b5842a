"""Approximate nearest-neighbour search by Euclidean distance, over learned partitions.

Each vector is stored in its most probable partition. A query probes its most probable partitions and
reranks their vectors by exact distance. The number of probes is calibrated: a brute-force search over all
rows gives the ground truth for a sample of vectors, and the smallest number that meets the target recall
is used. Clustered data needs few probes, while data without clusters needs most partitions probed.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillflow.llm.tables import bounded_sample
from tillflow.llm.vector_partitions import PartitionRouter, fit_router
from tillflow.operators.rows import long_array, top_per_key
from tillflow.storage import materialize

_CANDIDATE_SCHEMA = "query_id long, vec_id long, partition long, score double"
_SAMPLES_PER_PARTITION = 32
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorIndex:
    """Indexed `rows` with their partition ids, the partition `sizes`, and the recall measured at `probes`."""

    rows: DataFrame
    router: PartitionRouter
    sizes: np.ndarray
    neighbours: int
    probes: int
    measured_recall: float


def build_index(
    vectors: DataFrame,
    neighbours: int = 10,
    target_recall: float = 0.97,
    sample_size: int = 16_384,
    calibration_queries: int = 256,
) -> VectorIndex:
    """Index all valid (`vec_id`, `embedding`) rows for k-NN search, with k = `neighbours`.

    Partitions are learned from at most `sample_size` rows, and the probe count is calibrated on at most
    `calibration_queries`. Rows are dropped if the id is null, or if the vector is null, all zeros, contains
    a null or non-finite value, or does not have the most common dimension. Rows are deduplicated.
    """
    valid = _filter_valid_vectors(vectors)
    most_common = (
        valid.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimension, num_rows = most_common or (1, 0)
    valid = valid.filter(size("vector") == dimension)

    sample = bounded_sample(valid, "vec_id", sample_size, num_rows).toArrow()
    num_partitions = max(
        min(math.isqrt(num_rows) // 2, len(sample) // _SAMPLES_PER_PARTITION), 1
    )
    router = fit_router(
        _to_matrix(sample["vector"]) if num_rows else np.ones((1, 1)),
        num_partitions,
        neighbours,
    )

    def assign_partition(batch: pa.Array) -> pa.Array:
        return pa.array(router.log_odds(_to_matrix(batch)).argmax(axis=1))

    rows = materialize(
        valid.distinct().withColumn(
            "partition", arrow_udf(assign_partition, "long")("vector")
        )
    )
    recalls = _estimate_recall_by_probes(
        rows, router, neighbours, calibration_queries, num_rows
    )
    num_probes = (
        min(int(np.searchsorted(recalls, target_recall)), num_partitions - 1) + 1
    )
    sizes = _get_partition_sizes(rows, num_partitions)
    return VectorIndex(
        rows, router, sizes, neighbours, num_probes, float(recalls[num_probes - 1])
    )


def search(index: VectorIndex, queries: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Return approximate nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and distance `score`.

    Queries (`vec_id`, `embedding`) are validated like indexed rows and never match their own id. Ties go
    to the smaller id. A query probes extra partitions until it has enough candidates, so it gets fewer
    neighbours only if the index has too few rows. Different vectors with the same query id share one
    ranking. To handle skew, each partition's rows and queries are cogrouped in blocks of about
    `block_rows` per side, even when many vectors are identical.
    """
    router = index.router
    sizes = index.sizes
    neighbours = index.neighbours
    num_probes = index.probes

    def route_queries(batch: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(batch))
        probe_counts = np.maximum(
            (sizes[ranking].cumsum(axis=1) <= neighbours).sum(axis=1) + 1, num_probes
        )
        return pa.array(
            [order[:count] for order, count in zip(ranking, probe_counts)],
            pa.list_(pa.int64()),
        )

    def rerank(asking: pa.Table, indexed: pa.Table) -> pa.Table:
        return _find_nearest_neighbours(asking, indexed, neighbours)

    def count_blocks(row_counts: np.ndarray) -> Column:
        return get(
            long_array(np.maximum(-(-row_counts // block_rows), 1).tolist()),
            col("partition").cast("int"),
        )

    valid = (
        _filter_valid_vectors(queries)
        .filter(size("vector") == len(router.centre))
        .distinct()
    )
    routed = materialize(
        valid.withColumn(
            "partitions", arrow_udf(route_queries, "array<long>")("vector")
        )
    )
    probes = routed.select("vec_id", "vector", explode("partitions").alias("partition"))
    num_index_blocks = count_blocks(sizes)
    num_query_blocks = count_blocks(_get_partition_sizes(probes, len(sizes)))
    id_hash = xxhash64("vec_id")
    salted_queries = probes.select(
        "*",
        _explode_range(num_index_blocks).alias("lane"),
        pmod(id_hash, num_query_blocks).alias("turn"),
    )
    salted_index = index.rows.select(
        "*",
        pmod(id_hash, num_index_blocks).alias("lane"),
        _explode_range(num_query_blocks).alias("turn"),
    )
    block_keys = ["partition", "lane", "turn"]
    candidates = (
        salted_queries.groupBy(*block_keys)
        .cogroup(salted_index.groupBy(*block_keys))
        .applyInArrow(rerank, _CANDIDATE_SCHEMA)
    )
    return _best(candidates, neighbours).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _best(candidates: DataFrame, neighbours: int) -> DataFrame:
    return top_per_key(
        candidates, ["query_id"], ["score", "vec_id"], neighbours, "rank"
    )


def _get_partition_sizes(rows: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _estimate_recall_by_probes(
    rows: DataFrame,
    router: PartitionRouter,
    neighbours: int,
    num_queries: int,
    num_rows: int,
) -> np.ndarray:
    """Estimate recall at 1, 2, ... probes against the exact neighbours of a sample of rows."""
    # Sample on a hash of the id so the queries are independent of the router's training sample.
    queries = bounded_sample(
        rows.withColumn("lot", xxhash64("vec_id")), "lot", num_queries, num_rows
    ).toArrow()
    candidates = rows.mapInArrow(
        partial(_search_batches, queries, neighbours), _CANDIDATE_SCHEMA
    )
    ground_truth = (
        _best(candidates, neighbours).select("query_id", "partition").collect()
    )
    if not ground_truth:
        return np.ones(len(router.biases))
    probe_ranks = dict(
        zip(
            queries["vec_id"].to_pylist(),
            router.ranking(_to_matrix(queries["vector"])).argsort(axis=1),
        )
    )
    hits = np.bincount(
        [probe_ranks[query_id][partition] for query_id, partition in ground_truth],
        minlength=len(router.biases),
    )
    return hits.cumsum() / len(ground_truth)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def _search_batches(
    asking: pa.Table, neighbours: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _find_nearest_neighbours(
            asking, pa.table(batch), neighbours
        ).to_batches()


def _find_nearest_neighbours(
    asking: pa.Table, indexed: pa.Table, neighbours: int
) -> pa.Table:
    """Return each query's nearest indexed rows, shortlisted by a matrix product and reranked by exact distance."""
    query_ids, vec_ids, partitions = (
        c.to_numpy()
        for c in (asking["vec_id"], indexed["vec_id"], indexed["partition"])
    )
    results = [(query_ids[:0], vec_ids[:0], np.empty(0))]
    if len(query_ids) and len(vec_ids):
        queries = _to_matrix(asking["vector"])
        vectors = _to_matrix(indexed["vector"])
        squared_norms = (vectors**2).sum(axis=1)
        kth = min(neighbours, len(vec_ids)) - 1
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            for query_id, query, approx_scores in zip(
                query_ids[start:], batch, squared_norms - 2 * batch @ vectors.T
            ):
                not_self = vec_ids != query_id
                tolerance = 1e-10 * (squared_norms.max() + query @ query)
                threshold = (
                    np.partition(np.where(not_self, approx_scores, np.inf), kth)[kth]
                    + tolerance
                )
                candidates = np.flatnonzero(not_self & ~(approx_scores > threshold))
                scores = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
                top_k = np.lexsort((vec_ids[candidates], scores))[:neighbours]
                results.append(
                    (np.full(len(top_k), query_id), candidates[top_k], scores[top_k])
                )
    result_query_ids, indices, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": result_query_ids,
            "vec_id": vec_ids[indices],
            "partition": partitions[indices],
            "score": scores,
        }
    )
