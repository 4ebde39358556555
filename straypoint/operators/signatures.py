"""Partition signatures for large collections of sets over few tags (Arasu et al., VLDB 2006).

In such a collection no tag is rare, so a join on shared tags is close to a cross join. However, the
larger the collection, the closer a set's neighbours are. With the tags split into m partitions, two
sets that differ in at most h tags are identical in at least m - h of them. Each combination of that
many partitions gives a set one signature, and only sets that share a signature are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode_outer,
    expr,
    lit,
    pmod,
    xxhash64,
)

from straypoint.operators.neighbors import merge_neighbors
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.ordering import top_rows
from straypoint.plans.scratch import materialize, materialize_with_metrics


class SignatureScheme(NamedTuple):
    """A blocking scheme where sets differing in at most ``n_differing`` tags share a signature."""

    n_parts: int
    n_differing: int

    @property
    def choices(self) -> list[tuple[int, ...]]:
        return list(combinations(range(self.n_parts), self.n_parts - self.n_differing))

    def in_cells(self, sets: DataFrame, n_cells: int) -> DataFrame:
        """Return one row per set and ``cell``. Signatures share cells to amortize tile overhead."""
        part_hashes = {
            f"part_{n}": expr(
                f"xxhash64(filter(tokens, t -> t % {self.n_parts} = {n}))"
            )
            for n in range(self.n_parts)
        }
        signatures = (
            xxhash64(lit(index), *(f"part_{n}" for n in part_ids))
            for index, part_ids in enumerate(self.choices)
        )
        cells = array_distinct(array(*(-1 - pmod(sig, n_cells) for sig in signatures)))
        return sets.withColumns(part_hashes).select(
            *sets.columns, explode_outer(cells).alias("cell")
        )

    def horizon(self) -> str:
        """Return SQL for a lower bound on the distance to any set with no signature in common."""
        return f"1 - size(tokens) / (size + {self.n_differing + 1})"


SCHEMES = (SignatureScheme(4, 2), SignatureScheme(6, 3), SignatureScheme(8, 5))


def resolve_by_signatures(
    sets: DataFrame, costs: DataFrame, k: int, sets_per_cell: int, search: Callable
) -> list[tuple[DataFrame, DataFrame]]:
    """Return ``(ids, edges)`` pairs for the sets whose exact neighbours are found by signature.

    Schemes are tried from most to least selective. A set uses a scheme only if that more than
    halves its candidate count, and is resolved if its k-th neighbour is closer than the lower
    bound from :meth:`SignatureScheme.horizon`.

    Args:
        sets: ``id, size, radius`` and the shared tags as ``tokens``.
        costs: for each ``id`` to resolve, its candidate count without signatures, as ``cost``.
        sets_per_cell: target number of sets per cell.
        search: returns edges from queries to the points in the same ``cell``.
    """
    results = []
    total_cost = expr("nvl(sum(cost), 0)")
    costs, metrics = materialize_with_metrics(costs, total=total_cost)
    n_sets = sets.count() if metrics["total"] else 0
    for scheme in SCHEMES:
        n_rows = n_sets * len(scheme.choices)
        if metrics["total"] <= 2 * sets_per_cell * n_rows:
            break
        n_cells = n_rows // sets_per_cell + 1
        representatives = top_rows(sets, k + 1, ["id"], "copy_no", ["size", "tokens"])
        points = materialize(
            scheme.in_cells(representatives.select("id", "size", "tokens"), n_cells)
        )
        queries = materialize(
            scheme.in_cells(join_within_groups(sets, costs, ["id"]), n_cells)
        )
        eligible = materialize(
            lookup_join(
                queries, points.groupBy("cell").count(), ["cell"], table_rows=n_cells
            )
            .groupBy("id", "cost", "radius", expr(scheme.horizon()).alias("horizon"))
            .agg(F.sum("count").alias("n_met"))
            .filter("2 * n_met < cost")
        )
        queries = join_within_groups(
            queries.drop("cost"), eligible.select("id"), ["id"]
        )
        edges = materialize(merge_neighbors(search(queries, points), k))
        k_distances = edges.filter(col("neighbor_rank") == k).select("id", "dist")
        resolved = join_within_groups(eligible, k_distances, ["id"], how="left").filter(
            "nvl(dist, radius) < horizon"
        )
        resolved = materialize(resolved.select("id"))
        results.append((resolved, join_within_groups(edges, resolved, ["id"])))
        unresolved = join_within_groups(costs, resolved, ["id"], how="left_anti")
        costs, metrics = materialize_with_metrics(unresolved, total=total_cost)
    return results
