"""Iterative graph algorithms. Each iteration is checkpointed, so executor loss recomputes at most one step."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillflow.functions.numbers import total
from tillflow.operators.rows import prepare_for_skew_join
from tillflow.session import cached
from tillflow.storage import Scratch, count_input_files, materialize


def connected_components(
    edges: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the representative node of its `component`.

    Each iteration contracts every node into the smallest of itself and its neighbours, which resolves
    stars and cliques immediately. Whenever an iteration fails to halve the edge count, the next one
    compares reseeded node hashes instead. This shrinks any graph, including long chains, by a constant
    factor (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    The result is written by `materialize_fn`; intermediate tables are deleted.
    """
    a, b = col("a"), col("b")
    both_directions = array(struct(a, b), struct(b.alias("a"), a.alias("b")))
    contractions: list[DataFrame] = []
    previous_edge_count = math.inf
    with Scratch() as scratch:
        while True:
            undirected = edges.filter(a != b).select(
                least(a, b).alias("a"), greatest(a, b).alias("b")
            )
            edges = scratch.table(undirected.distinct())
            edge_count = edges.count()
            if not edge_count:
                break
            seed = lit(len(contractions))
            priorities = (
                (
                    xxhash64(endpoint, seed)
                    if 2 * edge_count > previous_edge_count
                    else seed
                )
                for endpoint in (a, b)
            )
            candidates = (
                struct(priority.alias("lot"), endpoint.alias("node"))
                for priority, endpoint in zip(priorities, (a, b))
            )
            contraction = scratch.table(
                edges.select(inline(both_directions))
                .groupBy(a.alias("node"))
                .agg(F.min(least(*candidates))["node"].alias("component"))
            )
            contractions.append(contraction)
            previous_edge_count = edge_count
            for endpoint in ("a", "b"):
                joined = edges.join(
                    contraction.withColumnRenamed("node", endpoint), endpoint
                )
                edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)

        labels = contractions.pop() if contractions else edges.toDF("node", "component")
        for contraction in reversed(contractions):
            final_labels = labels.toDF("component", "final")
            labels = contraction.join(final_labels, "component", "left").select(
                "node", coalesce("final", "component").alias("component")
            )
        return materialize_fn(labels)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a weighted PageRank `score` to each `node`, given edges with `source`, `target` and `weight`.

    The score of a dangling node (no outgoing edges) is distributed evenly across all nodes, so scores sum to 1.
    `nodes` is read twice.
    """
    node_count = max(nodes.count(), 1)
    # A node's score is the uniform `base_score` plus the contributions from its incoming edges.
    base_score = 1 / node_count
    inflow = nodes.select("node", lit(0.0).alias("inflow")).limit(0)
    with Scratch() as scratch:
        edges = scratch.table(edges)
        out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
        normalized_edges = edges.join(
            prepare_for_skew_join(out_weights), "source"
        ).select(
            col("source").alias("node"),
            "target",
            (col("weight") / col("outgoing")).alias("share"),
        )
        # Shuffle the edges only once. Use one partition per stored file, as the file count reflects their size.
        with cached(
            normalized_edges.repartition(
                max(count_input_files(edges), 1), "node"
            ).sortWithinPartitions("node")
        ) as links:
            for _ in range(iterations):
                contribution = (
                    damping * col("share") * (base_score + coalesce("inflow", lit(0.0)))
                )
                next_inflow = (
                    links.join(inflow, "node", "left")
                    .groupBy(col("target").alias("node"))
                    .agg(F.sum(contribution).alias("inflow"))
                )
                inflow_observation, previous_inflow = Observation(), inflow
                inflow = scratch.table(
                    next_inflow.observe(
                        inflow_observation, total("inflow").alias("score")
                    )
                )
                scratch.free(previous_inflow)
                base_score = (1 - inflow_observation.get["score"]) / node_count
        scored = nodes.join(inflow, "node", "left")
        return materialize(
            scored.select(
                *nodes.columns,
                (base_score + coalesce("inflow", lit(0.0))).alias("score")
            )
        )
