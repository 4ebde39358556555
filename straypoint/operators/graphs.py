"""Iterative algorithms on the neighbour graph."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    count,
    count_if,
    expr,
    lit,
    pmod,
)

from straypoint.kernels.spent_lists import possible_parents
from straypoint.operators.cells import CellIndex
from straypoint.operators.lof import with_reach_dist
from straypoint.operators.neighbors import to_edges, with_self
from straypoint.operators.search import NeighborSearch, prepare_for_search
from straypoint.plans.joins import (
    find_hot_keys,
    join_within_groups,
    lookup_join,
    with_salt,
)
from straypoint.plans.limits import Limits, max_partitions
from straypoint.plans.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    materialize_result,
)

MAX_JUMPS = 50
STEPS_PER_CHECKPOINT = 5


def mutual_links(edges: DataFrame) -> DataFrame:
    """Return one row for each pair of mutual neighbours."""
    return (
        edges.selectExpr(
            "greatest(id, neighbor_id) AS id", "least(id, neighbor_id) AS neighbor_id"
        )
        .groupBy("id", "neighbor_id")
        .count()
        .filter("count = 2")
        .drop("count")
    )


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the minimum id in a node's connected component, and ``component_size``.

    Every pass partitions the edges into chunks and contracts each component of a chunk to its root.
    Nodes that occur in several chunks connect these roots, which gives the next graph. Roots are
    chosen in a new random order, so each pass removes a constant fraction of the nodes whatever the
    graph's shape (Boegeholz, Brand and Todor, ICDE 2020); neighbour graphs need only a few passes.
    """
    rooted = join_within_groups(nodes, connected_roots(edges), ["id"], how="left")
    rooted = materialize(rooted.withColumn("root", coalesce("root", "id")))
    components = rooted.groupBy("root").agg(
        F.min("id").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(rooted, components, ["root"]).drop("root")


def connected_roots(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``root`` for every edge endpoint; connected nodes have the same root."""
    return materialize_result(edges.sparkSession, lambda: _contract_components(edges))


def _contract_components(edges: DataFrame, pass_no: int = 0) -> DataFrame:
    spark = edges.sparkSession
    edges, n_edges = materialize_counted(edges.select("id", "neighbor_id"))
    n_chunks = 1 + n_edges // Limits.of(spark).cell_rows
    hashed = edges.selectExpr(
        "*",
        f"xxhash64(id, {pass_no}) AS lot",
        f"xxhash64(neighbor_id, {pass_no}) AS neighbor_lot",
    ).selectExpr("*", "greatest(lot, neighbor_lot) AS later_lot")
    if n_chunks == 1:
        return _chunk_roots(hashed.withColumn("chunk", lit(0)))

    salted = with_salt(hashed, ["later_lot"], find_hot_keys(hashed, ["later_lot"]))
    chunks = salted.withColumn("chunk", pmod(F.hash("later_lot", "_salt"), n_chunks))
    chunks = chunks.repartitionById(min(n_chunks, max_partitions(spark)), "chunk")
    roots = materialize(_chunk_roots(chunks))

    min_roots, n_nodes = materialize_counted(
        roots.groupBy("id").agg(F.min("root").alias("via"))
    )
    root_edges = (
        lookup_join(roots, min_roots, ["id"], table_rows=n_nodes)
        .filter("root != via")
        .selectExpr("root AS id", "via AS neighbor_id")
        .distinct()
    )
    resolved = _contract_components(root_edges, pass_no + 1).withColumnRenamed(
        "id", "via"
    )
    return lookup_join(min_roots, resolved, ["via"], how="left").selectExpr(
        "id", "nvl(root, via) AS root"
    )


def _chunk_roots(chunks: DataFrame) -> DataFrame:
    def find_roots(chunk: pa.Table) -> pa.Table:
        ids = np.concatenate([chunk["id"], chunk["neighbor_id"]])
        nodes, first_idx, endpoints = np.unique(
            ids, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(
            np.concatenate([chunk["lot"], chunk["neighbor_lot"]])[first_idx]
        )
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        return pa.table({"id": nodes, "root": nodes[root]})

    return chunks.groupBy("chunk").applyInArrow(find_roots, "id bigint, root bigint")


def parent_candidates(points: DataFrame, k: int) -> DataFrame:
    """Return k-nearest-neighbour lists without entries that cannot be the nearest denser neighbour.

    Lists are pruned in the task that computes them, and ``k_distance`` refers to the full list. In
    a cell's interior a list is marked ``is_decided``: it holds only that neighbour, or is empty.
    """
    index = CellIndex(prepare_for_search(points, k), "k")
    neighbor_lists, _ = NeighborSearch(index).own_points(
        eps=0.0, keep_lists=possible_parents
    )
    derived_cols = (
        "nvl(k_distance, array_max(distances)) AS k_distance",
        "lrd IS NOT NULL AS is_decided",
    )
    return index.unfold(
        neighbor_lists.selectExpr("id", "neighbor_ids", "distances", *derived_cols)
    )


def nearest_denser_neighbor(neighbor_lists: DataFrame) -> DataFrame:
    """Return ``id`` and ``parent_id``, the nearest neighbour with a smaller k-distance, if any.

    On equal k-distances the lower id counts as denser, so parents never form a cycle. Accepts full
    neighbour lists or, to join far fewer edges, the output of :func:`parent_candidates`.
    """
    if "is_decided" not in neighbor_lists.columns:
        default_cols = {"k_distance": array_max("distances"), "is_decided": lit(False)}
        neighbor_lists = neighbor_lists.withColumns(default_cols)
    edges = to_edges(with_self(neighbor_lists.filter("NOT is_decided")), ["k_distance"])
    edges = with_reach_dist(edges, neighbor_lists, [], neighbor_lists.count())
    is_denser = "(neighbor_k_distance, neighbor_id) < (k_distance, id)"
    parent = f"min_by(neighbor_id, neighbor_rank) FILTER (WHERE {is_denser})"
    decided = neighbor_lists.filter("is_decided").selectExpr(
        "id", "get(neighbor_ids, 0)"
    )
    return edges.groupBy("id").agg(expr(parent).alias("parent_id")).union(decided)


def follow_to_roots(parents: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``n_hops`` to a forest of ``id, parent_id``; roots have a null parent.

    Uses pointer jumping, so a chain of length n takes log2(n) passes. A node that has reached its
    root is not written again.
    """
    return materialize_result(
        parents.sparkSession, lambda: _run_pointer_jumping(parents)
    )


def _run_pointer_jumping(parents: DataFrame) -> DataFrame:
    state = parents.selectExpr(
        "id",
        "parent_id",
        "coalesce(parent_id, id) AS root_id",
        "bigint(parent_id IS NOT NULL) AS n_hops",
        "parent_id IS NULL AS arrived",
    )
    finished, n_nodes = [], None
    for _ in range(MAX_JUMPS):
        state, metrics = materialize_with_metrics(
            state, n_nodes=count("*"), n_arrived=count_if("arrived")
        )
        all_nodes = reduce(DataFrame.union, finished, state)
        n_nodes = n_nodes or metrics["n_nodes"]
        if metrics["n_arrived"] == metrics["n_nodes"]:
            return all_nodes.drop("arrived")
        finished.append(state.filter("arrived"))
        ancestors = all_nodes.selectExpr(
            "id AS root_id", "root_id AS next_id", "n_hops AS more_hops", "arrived"
        )
        pending = state.filter("NOT arrived").drop("arrived")
        state = lookup_join(
            pending, ancestors, ["root_id"], table_rows=n_nodes
        ).selectExpr(
            "id",
            "parent_id",
            "next_id AS root_id",
            "n_hops + more_hops AS n_hops",
            "arrived",
        )
    raise ValueError("the parents form a cycle")


def propagate_values(neighbor_lists: DataFrame, n_steps: int) -> DataFrame:
    """Propagate values along the neighbour graph and return ``id, is_fixed, value``.

    ``neighbor_lists`` also has a ``fixed_value`` column. Points that have one keep it; all others
    start at 0 and, in every step, take the mean of their neighbours' values from the previous step.
    """
    # A point that keeps its value gets a self-loop as its only edge.
    sources = (
        "if(fixed_value IS NULL AND size(neighbor_ids) > 0, neighbor_ids, array(id))"
    )
    graph, n_points = materialize_counted(
        neighbor_lists.selectExpr(
            "id",
            "fixed_value IS NOT NULL AS is_fixed",
            "coalesce(fixed_value, 0d) AS value",
            f"{sources} AS sources",
        )
    )
    edges = graph.selectExpr("id", "is_fixed", "explode(sources) AS neighbor_id")
    values = graph.drop("sources")
    for step in range(n_steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            values = materialize(values)
        previous_values = values.selectExpr("id AS neighbor_id", "value")
        values = (
            lookup_join(edges, previous_values, ["neighbor_id"], table_rows=n_points)
            .groupBy("id", "is_fixed")
            .agg(avg("value").alias("value"))
        )
    return values
