"""Per-group k-means, as a cheap baseline for neighbour-based scores.

Vectors are packed into blocks once. Each iteration joins the blocks to their group's centroids,
computes partial sums per cluster and aggregates them in Spark, so vectors are never reshuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, count, expr, rank, size

from straypoint.kernels.centres import fit_centroids, squared_distances
from straypoint.kernels.columns import vectors, with_columns
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.limits import Limits, default_partitions
from straypoint.plans.ordering import top_rows
from straypoint.plans.scratch import materialize, materialize_with_metrics, store

VALUES_PER_BLOCK = 1 << 16
MAX_PASSES = 200


def score_by_mode(
    points: DataFrame, by: Sequence[str], n_clusters: int = 5, tolerance: float = 0.015
) -> tuple[DataFrame, DataFrame]:
    """Split each group into up to ``n_clusters`` clusters and score points by centroid distance.

    Centroids are initialized from one block, which is a random sample, and refined iteratively over
    all points. A group converges once it has as many clusters as its distinct vectors allow and the
    fraction of points closer to another cluster's mean than to their own is at most ``tolerance``.

    Returns:
        A tuple of scores and clusters. Scores have one row per point, with ``cluster_no`` (0-based,
        ordered by minimum id), ``dist`` to the cluster mean and ``score`` (``dist`` divided by the
        cluster's mean distance). Clusters have ``cluster_no``, ``centre``, ``n_points`` and
        ``mean_dist``.
    """
    group_stats, metrics = materialize_with_metrics(
        points.groupBy(*by).agg(
            count("*").alias("n"), F.max(size("features")).alias("dims")
        ),
        n_groups=count("*"),
        dims=expr("coalesce(max(dims), 1)"),
    )
    n_groups = metrics["n_groups"]
    blocks = materialize(
        _pack_blocks(lookup_join(points, group_stats, [], by, table_rows=n_groups), by)
    )

    def join_centroids(state: DataFrame) -> DataFrame:
        width = 2 * n_clusters * (metrics["dims"] + 2)
        state = state.select(*by, "earlier", "centres")
        return lookup_join(
            blocks, state, [], by, table_rows=n_groups, table_width=width
        )

    converged = _run_kmeans(
        _init_centres(blocks, by, n_clusters), join_centroids, by, n_clusters, tolerance
    )
    assignments = materialize(
        _map_blocks(
            join_centroids(converged),
            by,
            _assign_modes,
            "id bigint, mode bigint, dist double",
        )
    )
    clusters = materialize(
        assignments.groupBy(*by, "mode")
        .agg(
            expr("count(*) n_points"),
            expr("avg(dist) mean_dist"),
            expr("min(id) first_id"),
        )
        .withColumn(
            "cluster_no", rank().over(Window.partitionBy(*by).orderBy("first_id")) - 1
        )
    )
    scores = lookup_join(
        assignments, clusters, ["mode"], by, table_rows=n_groups * n_clusters
    )
    centroids = join_within_groups(clusters, converged, [], by).withColumn(
        "centre", expr("centres[mode]")
    )
    return (
        scores.select(
            *by, "id", "cluster_no", "dist", expr("try_divide(dist, mean_dist) score")
        ),
        centroids.select(*by, "cluster_no", "centre", "n_points", "mean_dist"),
    )


def _pack_blocks(points: DataFrame, by: Sequence[str]) -> DataFrame:
    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        packed = {
            "ids": [block["id"].to_numpy()],
            "values": [vectors(block["features"]).ravel()],
        }
        return with_columns(block.slice(0, 1), [*by, "block"], **packed)

    cell_rows = Limits.of(points.sparkSession).cell_rows
    block_rows = f"least({cell_rows}, 64 + {VALUES_PER_BLOCK} div dims)"
    block = expr(f"pmod(hash(id), ceil(n / {block_rows})) AS block")
    key_schema = points.select(*by).schema.toDDL()
    return (
        points.select(*by, "id", "features", block)
        .repartition(default_partitions(points.sparkSession), *by, "block")
        .groupBy(*by, "block")
        .applyInArrow(
            pack_block,
            f"{key_schema}, block long, ids array<long>, values array<double>",
        )
    )


def _map_blocks(
    blocks: DataFrame, by: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each block's row and vectors. It must return the columns in ``schema``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, row in enumerate(batch.to_struct_array()):
                columns = func(
                    row, row["values"].values.to_numpy().reshape(-1, len(row["ids"]))
                )
                n_rows = len(next(iter(columns.values())))
                keys = batch.select(by).take(np.full(n_rows, row_idx))
                yield from with_columns(keys, by, **columns).to_batches()

    return blocks.mapInArrow(
        process_batches, f"{blocks.select(*by).schema.toDDL()}, {schema}"
    )


def _init_centres(blocks: DataFrame, by: Sequence[str], n_clusters: int) -> DataFrame:
    def fit_sample(_: pa.StructScalar, sample: np.ndarray) -> dict:
        return {"centres": [fit_centroids(sample, n_clusters)]}

    first_blocks = top_rows(blocks, 1, ["block"], "place", by)
    repartitioned = first_blocks.repartition(default_partitions(blocks.sparkSession))
    centroids = _map_blocks(
        repartitioned, by, fit_sample, "centres array<array<double>>"
    )
    return materialize(
        centroids.selectExpr("*", "centres AS earlier", "false AS are_means")
    )


def _run_kmeans(
    state, join_centroids: Callable, by, n_clusters: int, tolerance: float
) -> DataFrame:
    """Run k-means until every group converges.

    Returns each group's assignment centroids (``earlier``) and resulting cluster means (``centres``).
    """
    converged = []
    for _ in range(MAX_PASSES):
        updated = join_within_groups(
            state, _update_means(join_centroids(state), by), [], by
        )
        updated = updated.selectExpr(
            "*", f"size(means) < {n_clusters} AND can_split AS is_short"
        )
        has_converged = expr(
            f"are_means AND NOT is_short AND size(means) = size(centres) AND moved <= {tolerance}"
        )
        updated = store(
            state.sparkSession, updated.withColumn("is_settled", has_converged)
        )
        converged.append(updated.filter("is_settled").select(*by, "earlier", "centres"))
        updated = updated.filter("NOT is_settled")
        n_unconverged, n_to_reseed = updated.selectExpr(
            "count(*)", "count_if(is_short)"
        ).first()
        if not n_unconverged:
            return reduce(DataFrame.union, converged)

        if n_to_reseed:
            farthest = _find_farthest_points(
                join_centroids(updated.filter("is_short")), by
            )
            updated = join_within_groups(updated, farthest, [], by, "left")
            updated = updated.withColumn(
                "means", array_compact(expr("means || array(farthest)"))
            )
        state = updated.select(
            *by,
            expr("centres AS earlier"),
            expr("means AS centres"),
            expr("NOT is_short AND size(means) = size(centres) AS are_means"),
        )
    raise RuntimeError(f"k-means did not settle within {MAX_PASSES} passes")


def _update_means(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run one iteration of Lloyd's algorithm.

    Returns the ``means`` of non-empty clusters and the fraction of points reassigned (``moved``).
    """

    def aggregate_block(row: pa.StructScalar, points: np.ndarray) -> dict:
        labels, prev_labels = (
            _nearest(points, row[name]) for name in ("centres", "earlier")
        )
        order = np.argsort(labels, kind="stable")
        cluster_ids, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        n_moved = np.bincount(labels, labels != prev_labels)[cluster_ids]
        cluster_stats = {"mode": cluster_ids, "n": sizes, "n_moved": n_moved}
        reducers = {"total": np.add, "low": np.minimum, "high": np.maximum}
        return {
            "axis": np.arange(len(points)).repeat(len(cluster_ids)),
            **{
                name: np.tile(values, len(points))
                for name, values in cluster_stats.items()
            },
            **{
                name: f.reduceat(points[:, order], starts, 1).ravel()
                for name, f in reducers.items()
            },
        }

    schema = "axis long, mode long, n long, n_moved double, total double, low double, high double"
    mean_expr = "if(min(low) = max(high), min(low), sum(total) / sum(n))"
    counts = expr("sum(n) AS n"), expr("sum(n_moved) AS n_moved")
    centroid = expr("sort_array(collect_list(struct(axis, mean))).mean AS mean")
    can_split = expr("max(can_split) AS can_split")
    return (
        _map_blocks(blocks, by, aggregate_block, schema)
        .groupBy(*by, "mode", "axis")
        .agg(
            expr(f"{mean_expr} AS mean"),
            expr("min(low) < max(high) AS can_split"),
            *counts,
        )
        .repartition(*by)
        .groupBy(*by, "mode")
        .agg(centroid, can_split, *counts)
        .groupBy(*by)
        .agg(
            expr("sort_array(collect_list(struct(mode, mean))).mean AS means"),
            expr("sum(n_moved) / sum(n) AS moved"),
            can_split,
        )
    )


def _find_farthest_points(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find each group's ``farthest`` point from its nearest centroid, to seed a missing cluster."""

    def find_farthest(row: pa.StructScalar, points: np.ndarray) -> dict:
        min_sq_dists = squared_distances(points, row["centres"].as_py()).min(axis=0)
        return {
            "gap": [min_sq_dists.max()],
            "point": [points[:, min_sq_dists.argmax()]],
        }

    candidates = _map_blocks(
        blocks, by, find_farthest, "gap double, point array<double>"
    )
    return candidates.groupBy(*by).agg(
        expr("max(struct(gap, point)).point AS farthest")
    )


def _assign_modes(row: pa.StructScalar, points: np.ndarray) -> dict:
    labels = _nearest(points, row["earlier"])
    sq_dists = squared_distances(points, row["centres"].as_py())[
        labels, np.arange(len(labels))
    ]
    return {"id": row["ids"].values, "mode": labels, "dist": np.sqrt(sq_dists)}


def _nearest(points: np.ndarray, centroids: pa.ListScalar) -> np.ndarray:
    return squared_distances(points, centroids.as_py()).argmin(axis=0)
