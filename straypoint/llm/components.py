"""Connected components formed by near-duplicate edges and by dense cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, nvl

from straypoint.llm.frames import SizedTable
from straypoint.operators.graphs import connected_roots

# A cell is dense if it has more than this many cross-side pairs per member.
DENSE_CELL_PAIR_THRESHOLD = 8


def find_component_roots(edges: DataFrame, n_nodes: int) -> SizedTable:
    """Return ``node`` and its component ``root`` for each endpoint of the ``node, other`` edges."""
    roots = connected_roots(edges.selectExpr("node AS id", "other AS neighbor_id"))
    return SizedTable(roots.withColumnRenamed("id", "node"), n_nodes, 2)


def with_component_id(nodes: SizedTable, roots: SizedTable) -> DataFrame:
    """Keep nodes with an edge or ``n_rows > 1``, labelled with their component's minimum ``id``."""
    with_roots = roots.joined_to(nodes.rows, "node", how="left")
    min_ids = (
        with_roots.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("id").alias("least_id"))
    )
    duplicates = with_roots.filter("root IS NOT NULL OR n_rows > 1")
    return (
        SizedTable(min_ids, nodes.n_rows, 2)
        .joined_to(
            duplicates.withColumn("root", nvl("root", "node")), "root", how="left"
        )
        .withColumn("component_id", nvl("least_id", "id"))
        .drop("root", "least_id")
    )


def find_dense_cells(members: DataFrame) -> SizedTable:
    """Return each dense ``cell`` with its cross-side ``n_pairs`` and its minimum ``side``."""
    pair_counts = _count_cross_side_pairs(members, "cell")
    return SizedTable.of(
        pair_counts.filter(f"n_pairs > {DENSE_CELL_PAIR_THRESHOLD} * n_members").drop(
            "n_members"
        )
    )


def find_dense_regions(
    members: DataFrame, dense_cells: SizedTable, n_nodes: int
) -> SizedTable:
    """Map ``side`` to ``region`` where overlapping dense cells would cause redundant comparisons.

    Sides connected by dense cells form a region if comparing all its members once needs no more
    pairs than processing those cells separately. ``members`` has columns ``cell, node, side``.
    """
    edges = dense_cells.select("cell", "side AS other").joined_to(members, "cell")
    roots = find_component_roots(
        edges.selectExpr("side AS node", "other").distinct(), n_nodes
    )
    roots = roots.select("node AS side", "root AS region")
    region_members = roots.joined_to(members.select("node", "side").distinct(), "side")
    negated_region_pairs = _count_cross_side_pairs(region_members, "region").selectExpr(
        "region", "-n_pairs"
    )
    pair_deltas = (
        roots.joined_to(dense_cells.rows, "side")
        .select("region", "n_pairs")
        .union(negated_region_pairs)
    )
    dense_regions = (
        pair_deltas.groupBy("region")
        .agg(F.sum("n_pairs").alias("saved"))
        .filter("saved >= 0")
    )
    return SizedTable.of(
        SizedTable.of(dense_regions.select("region")).joined_to(roots.rows, "region")
    )


def _count_cross_side_pairs(members: DataFrame, group_col: str) -> DataFrame:
    side_counts = members.groupBy(group_col, "side").agg(expr("double(count(*)) AS n"))
    agg_exprs = "sum(n) AS n_members", "(pow(sum(n), 2) - sum(n * n)) / 2 AS n_pairs"
    return side_counts.groupBy(group_col).agg(
        *map(expr, agg_exprs), F.min("side").alias("side")
    )
