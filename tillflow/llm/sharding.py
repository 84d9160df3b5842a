"""Size-balanced sharding that keeps each group in one shard, using only DataFrame functions.

Groups are ordered by hash, which also randomizes the corpus order. Binary search finds the minimum
capacity at which greedy packing fits within the requested number of shards, and that packing defines the
shard boundaries. This minimizes the maximum shard size over all contiguous partitionings.

The search runs on a histogram of hash ranges instead of collecting all groups, and relaxes the problem by
allowing a boundary anywhere inside a multi-group range. Ranges containing a boundary are refined by
further aggregations until every boundary falls between two ranges. The relaxation can only lower the
capacity, so the result is exact.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    get,
    greatest,
    lit,
    struct,
    xxhash64,
)

from tillflow.llm.tables import unpack_rows
from tillflow.operators.rows import long_array, with_range_bucket
from tillflow.operators.sequences import running_sum, with_running_aggregates
from tillflow.storage import Scratch, materialize


class _HashRange(NamedTuple):
    """An inclusive range of group hashes, `first` to `last`, with the total size of its groups."""

    first: int
    last: int
    size: int


def assign_shards(
    df: DataFrame,
    size: Column,
    group: Column,
    order: Column,
    num_shards: int,
    tolerance: float = 0.0,
    resolution: int = 512,
) -> DataFrame:
    """Add a zero-based `shard` ID and a consecutive, zero-based `slot` within that shard to each row.

    Rows with the same `group`, including null, are contiguous in one shard and sorted by `order`, nulls
    first. Ties and duplicate rows get adjacent slots. A `size` that is null or below 1 is treated as 1.
    A group larger than the target shard size gets its own shard, and the other groups are balanced across
    the remaining shards. A shard is empty only if there are fewer groups than shards.

    Each search iteration collects about `resolution` ranges per shard. The exact optimum takes three or
    four iterations for a few shards, but dozens for thousands. For high shard counts, set `tolerance` to
    a small fraction by which the largest shard may exceed the optimum.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    shard_cols = (
        greatest(size.cast("long"), lit(1)).alias("size"),
        xxhash64(group).alias("key"),
        order.alias("tie"),
    )
    keyed = materialize(df.select(struct("*").alias("row"), *shard_cols))
    with Scratch() as scratch:
        groups = scratch.table(keyed.groupBy("key").agg(F.sum("size").alias("size")))
        boundaries = _find_shard_boundaries(
            groups, num_shards, tolerance, resolution * num_shards
        )
    numbered = with_running_aggregates(
        with_range_bucket(keyed, "key", boundaries, "shard"),
        ["shard"],
        ["key", "tie"],
        count=running_sum(lit(1)),
    )
    return unpack_rows(numbered, shard=col("shard"), slot=col("count") - 1)


def _find_shard_boundaries(
    groups: DataFrame, num_shards: int, tolerance: float, resolution: int
) -> list[int]:
    """Return the starting group hash of every shard except the first."""
    ranges = _split_ranges(
        groups, [_HashRange(-(1 << 63), (1 << 63) - 1, 0)], resolution
    )
    while ranges:
        cum_sizes = list(accumulate(r.size for r in ranges))
        capacity = bisect_left(
            range(cum_sizes[-1]),
            True,
            key=lambda c: _pack_greedily(ranges, cum_sizes, num_shards, c)[-1]
            == cum_sizes[-1],
        )
        shard_ends = [
            end
            for end in _pack_greedily(ranges, cum_sizes, num_shards, capacity)
            if end < cum_sizes[-1]
        ]
        end_indices = [bisect_left(cum_sizes, end) for end in shard_ends]
        # Assign one trailing group to each shard that greedy packing leaves empty.
        tail_indices = (
            range(max(len(ranges) - num_shards, 0), len(ranges))
            if len(shard_ends) < num_shards - 1
            else range(0)
        )
        inexact_indices = [
            i
            for i, end in zip(end_indices, shard_ends)
            if cum_sizes[i] - end > tolerance * capacity
        ]
        # Splitting shifts the boundaries slightly, so split the adjacent ranges as well.
        candidates = {r for i in inexact_indices for r in ranges[max(i - 1, 0) : i + 2]}
        coarse_ranges = {
            r
            for r in candidates.union(ranges[i] for i in tail_indices)
            if r.first != r.last
        }
        if not coarse_ranges:
            start_indices = dict.fromkeys(
                [*(i + 1 for i in end_indices), *reversed(tail_indices[1:])]
            )
            return sorted(
                [ranges[start].first for start in start_indices if start < len(ranges)][
                    : num_shards - 1
                ]
            )
        ranges = sorted(
            [
                *(set(ranges) - coarse_ranges),
                *_split_ranges(groups, sorted(coarse_ranges), resolution),
            ]
        )
    return []


def _pack_greedily(
    ranges: Sequence[_HashRange],
    cum_sizes: Sequence[int],
    num_shards: int,
    capacity: int,
) -> list[int]:
    """Greedily fill shards up to `capacity` and return the cumulative size at the end of each shard."""
    shard_ends = [0]
    for _ in range(num_shards):
        end = min(shard_ends[-1] + capacity, cum_sizes[-1])
        i = bisect_right(cum_sizes, end)
        if i < len(ranges) and ranges[i].first == ranges[i].last:
            group_start = cum_sizes[i] - ranges[i].size
            end = group_start if group_start > shard_ends[-1] else cum_sizes[i]
        shard_ends.append(end)
    return shard_ends[1:]


def _split_ranges(
    groups: DataFrame, coarse_ranges: Sequence[_HashRange], resolution: int
) -> list[_HashRange]:
    """Split the sorted `coarse_ranges` and return the non-empty subranges in order."""
    split_bits = max((resolution // len(coarse_ranges)).bit_length() - 1, 1)
    shifts = [
        max((r.last - r.first).bit_length() - split_bits, 0) for r in coarse_ranges
    ]
    key, range_id = col("key"), col("number")
    subranges = (
        with_range_bucket(groups, "key", [r.first for r in coarse_ranges], "number")
        .filter(key <= get(long_array([r.last for r in coarse_ranges]), range_id - 1))
        .groupBy(
            range_id,
            call_function(
                "shiftright", key, get(long_array(shifts), range_id - 1).cast("int")
            ),
        )
        .agg(
            F.min(key).alias("first"),
            F.max(key).alias("last"),
            F.sum("size").alias("size"),
        )
    )
    return sorted(
        _HashRange(*row) for row in subranges.select(*_HashRange._fields).collect()
    )
