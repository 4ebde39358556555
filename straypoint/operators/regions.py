"""Density-based clustering with noise detection: DBSCAN (Ester et al., KDD 1996).

In a dense region nearly all points are within the radius of each other, so those pairs are never
enumerated. A point's role is derived from its few nearest neighbours. Core points are then bucketed
into grid *squares* small enough that all points in a square are connected (Gan and Tao, SIGMOD
2015), so only edges between squares are needed.

A grid is ineffective in higher dimensions. There, the neighbour lists group core points into
connected components (*patches*), and points probe cells in range only to find adjacent patches.
"""

from __future__ import annotations

import itertools
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    min_by,
    rint,
    sqrt,
)

from straypoint.functions.numbers import SCORE_DECIMALS, round_distance
from straypoint.functions.vectors import euclidean_distance
from straypoint.kernels.columns import split_queries_and_points, vectors
from straypoint.kernels.linking import find_spanning_edges
from straypoint.kernels.metric import Metric
from straypoint.operators.cells import WHOLE_GROUP, CellIndex, cells_within
from straypoint.operators.graphs import connected_roots, with_component
from straypoint.operators.neighbors import knn_join, neighbor_lists, to_edges
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)
from straypoint.plans.tiles import meet_in_tiles

# The number of neighbouring squares grows exponentially with the number of dimensions.
MAX_GRID_DIMS = 4

_MEASURES = {"example": "min_by({}, id)", "low": "min({})", "high": "max({})"}


def density_clusters(points: DataFrame, radius: float, min_neighbors: int) -> DataFrame:
    """Run DBSCAN on points of any dimension and return ``id, role, cluster_id, cluster_size``.

    Two points are neighbours if their rounded distance is at most ``radius``. A ``core`` point has
    at least ``min_neighbors`` neighbours, excluding itself. Neighbouring core points form a cluster,
    identified by its lowest core id. A ``border`` point is assigned to the cluster of its nearest
    core neighbour (lowest id on a tie) and never connects clusters. All other points are ``noise``,
    with null cluster columns.
    """
    if not 10.0**-SCORE_DECIMALS <= radius < math.inf:
        raise ValueError(f"radius must be positive and finite, not {radius}")
    points = points.selectExpr(
        "id", "features", "CAST(features AS array<double>) AS position"
    )
    neighbors = neighbor_lists(
        materialize(points), min_neighbors, decimals=SCORE_DECIMALS
    )
    is_core = _is_within_radius(get("distances", min_neighbors - 1), radius).eqNullSafe(
        True
    )
    neighbors, metrics = materialize_with_metrics(
        neighbors.withColumn("is_core", is_core),
        dims=expr("nvl(max(size(position)), 1)"),
        n_cores=count_if("is_core"),
    )
    graph_cls = _Grid if metrics["dims"] <= MAX_GRID_DIMS else _Patches
    graph = graph_cls(
        neighbors.filter("is_core").select("id", "position"), radius, metrics["dims"]
    )
    core_nodes = graph.cores.select("id", "node")
    size_hints = {"table_rows": metrics["n_cores"]}
    edges = to_edges(neighbors, ["is_core"]).filter(
        _is_within_radius(col("dist"), radius)
    )
    edges = materialize(
        lookup_join(
            edges,
            core_nodes.toDF("neighbor_id", "other"),
            ["neighbor_id"],
            **size_hints,
        )
    )
    known_edges = lookup_join(edges, core_nodes, ["id"], **size_hints).filter(
        "node != other"
    )
    clusters = graph.clusters(known_edges.select("node", "other").distinct())

    borders = (
        edges.filter("NOT is_core").groupBy("id").agg(min_by("other", "neighbor_rank"))
    )
    members = core_nodes.withColumn("role", lit("core")).union(
        borders.select("*", lit("border"))
    )
    members = materialize(
        lookup_join(members, clusters, ["node"], table_rows=graph.n_nodes)
    )
    sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    labelled = join_within_groups(
        neighbors, lookup_join(members, sizes, ["cluster_id"]), ["id"], how="left"
    )
    return labelled.selectExpr(
        "id", "nvl(role, 'noise') AS role", "cluster_id", "cluster_size"
    )


def _is_within_radius(distance: Column, radius: float) -> Column:
    return round_distance(distance) <= radius


class _Patches:
    """Core points deduplicated by position. Each position is a ``node`` keyed by its lowest id."""

    def __init__(self, cores: DataFrame, radius: float, dims: int):
        self.radius = radius
        positions = cores.groupBy("position").agg(F.min("id").alias("node"))
        self.positions, self.n_nodes = materialize_counted(positions)
        size_hints = {"table_rows": self.n_nodes, "table_width": dims + 3}
        cores = lookup_join(cores, self.positions, ["position"], **size_hints)
        self.cores = materialize(cores.drop("position"))

    def clusters(self, known_edges: DataFrame) -> DataFrame:
        """Return ``node, cluster_id`` without comparing points that belong to the same patch."""
        roots = connected_roots(known_edges.toDF("id", "neighbor_id"))
        nodes = self.positions.selectExpr("node AS id", "position AS features")
        points = join_within_groups(nodes, roots, ["id"], how="left")
        points = materialize(
            points.selectExpr("id", "features", "nvl(root, id) AS patch")
        )
        edges = self._touching(CellIndex(points, 1, fold_piles=False)).union(roots)
        clusters = with_component(nodes.select("id"), edges)
        return clusters.selectExpr("id AS node", "component AS cluster_id")

    def _touching(self, index: CellIndex) -> DataFrame:
        """Return each tile's spanning edges between adjacent patches as ``id, neighbor_id``."""
        radius = self.radius
        metric = Metric(decimals=SCORE_DECIMALS)

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            queries, points = (
                (vectors(side["features"]), side["patch"].to_numpy())
                for side in split_queries_and_points(tile)
            )
            edges = find_spanning_edges(*queries, *points, radius, metric)
            return pa.table(list(edges), ["id", "neighbor_id"])

        points = index.points.drop("tile", "n_tiles")
        tile_rows = index.tile_rows
        tiles = meet_in_tiles(
            build_patch_probes(index, radius), points, [], tile_rows, tile_rows
        )
        return tiles.applyInArrow(find_tile_edges, "id bigint, neighbor_id bigint")


def build_patch_probes(index: CellIndex, radius: float) -> DataFrame:
    """Return one row per point and ``cell`` to probe, covering all cross-patch pairs within ``radius``.

    Between cells with the same dominant patch, only points outside that patch are sent as probes.
    Any other pair of cells is probed in one direction. The interior of a dense region therefore
    generates very few probes.
    """
    search_radius = lit(1.001 * radius + 10.0**-SCORE_DECIMALS)
    cells = (
        cells_within(index.cell_map, search_radius)
        if index.cell_map
        else lit([WHOLE_GROUP])
    )
    patch_sizes = index.points.groupBy("cell", "patch").count()
    main_patch = expr("max(struct(count, patch)).patch AS main_patch")
    main_patches, n_cells = materialize_counted(
        patch_sizes.groupBy("cell").agg(main_patch)
    )
    probes = lookup_join(
        index.points,
        main_patches.toDF("cell", "home_patch"),
        ["cell"],
        table_rows=n_cells,
    )
    probes = probes.withColumnRenamed("cell", "home").withColumn("cell", explode(cells))
    return materialize(
        lookup_join(probes, main_patches, ["cell"], table_rows=n_cells)
        .filter("if(main_patch = home_patch, patch != main_patch, home < cell)")
        .select("id", "features", "patch", "cell")
    )


class _Grid:
    """Core points by grid square. Each is a ``node`` keyed by its lowest id, with a tight bounding box."""

    def __init__(self, cores: DataFrame, radius: float, dims: int):
        self.radius, self.axes = radius, range(dims)
        # Use a power of two so that even the largest coordinates map to the correct square.
        self.side = 2.0 ** math.floor(math.log2(0.999 * radius / math.sqrt(dims)))
        square = array(*(rint(col("position")[n] / self.side) + 0.0 for n in self.axes))
        cores = cores.withColumn("square", square)
        agg_exprs = (
            array(*(expr(template.format(f"position[{n}]")) for n in self.axes)).alias(
                name
            )
            for name, template in _MEASURES.items()
        )
        squares = cores.groupBy("square").agg(F.min("id").alias("node"), *agg_exprs)
        self.squares, self.n_nodes = materialize_counted(squares)
        self._size = {"table_rows": self.n_nodes, "table_width": 4 * (dims + 3)}
        nodes = self.squares.select("square", "node")
        self.cores = materialize(
            lookup_join(cores, nodes, ["square"], **self._size).drop("square")
        )

    def clusters(self, known_edges: DataFrame) -> DataFrame:
        """Return ``node, cluster_id``, comparing points only where that could merge two clusters."""
        pairs = materialize(self._pairs_in_reach())
        edges = known_edges.union(pairs.filter("is_linked").select("node", "other"))
        roots = connected_roots(edges.toDF("id", "neighbor_id"))
        candidates = pairs.filter("NOT is_linked")
        for endpoint in ("node", "other"):
            endpoint_roots = roots.toDF(endpoint, f"{endpoint}_root")
            candidates = lookup_join(
                candidates, endpoint_roots, [endpoint], how="left", **self._size
            )
        candidates = candidates.filter("nvl(node_root, node) != nvl(other_root, other)")
        candidates, n_candidates = materialize_counted(candidates)
        if n_candidates:
            roots = roots.union(self._confirmed(candidates, n_candidates))
        nodes = self.squares.selectExpr("node AS id")
        clusters = with_component(nodes, roots.toDF("id", "neighbor_id"))
        return clusters.selectExpr("id AS node", "component AS cluster_id")

    def _pairs_in_reach(self) -> DataFrame:
        """Return the unique pairs of squares whose bounding boxes are within the radius.

        ``is_linked`` is true if their representative points are also within the radius.
        """
        max_offset = math.floor(1.001 * self.radius / self.side) + 1
        offsets = [
            list(map(float, offset))
            for offset in itertools.product(
                range(-max_offset, max_offset + 1), repeat=len(self.axes)
            )
            if offset > (0,) * len(offset)
            and math.hypot(*(max(abs(n) - 1, 0) for n in offset))
            <= 1.001 * self.radius / self.side
        ]
        neighbor_square = array(*(col("square")[n] + col("step")[n] for n in self.axes))
        probes = self.squares.withColumn("step", explode(lit(offsets)))
        other_squares = self.squares.toDF(
            "square", "other", *(f"other_{name}" for name in _MEASURES)
        )
        is_linked = _is_within_radius(
            euclidean_distance("example", "other_example"), self.radius
        )
        return (
            join_within_groups(
                probes.withColumn("square", neighbor_square), other_squares, ["square"]
            )
            .filter(self._boxes_are_close("low", "high", "other_low", "other_high"))
            .withColumn("is_linked", is_linked)
            .drop("square", "step", "example", "other_example")
        )

    def _confirmed(self, pairs: DataFrame, n_pairs: int) -> DataFrame:
        """Return the square pairs where a point in one is within the radius of a point in the other."""
        pair_keys = ["node", "other"]
        size_hints = {**self._size, "table_rows": n_pairs}
        queries, points = (
            materialize(
                lookup_join(
                    self.cores.withColumnRenamed("node", endpoint),
                    pairs,
                    [endpoint],
                    **size_hints,
                )
                .filter(
                    self._boxes_are_close(
                        "position", "position", f"{box_prefix}low", f"{box_prefix}high"
                    )
                )
                .selectExpr(*pair_keys, "id", "position AS features")
            )
            for endpoint, box_prefix in (("node", "other_"), ("other", ""))
        )
        nearest = knn_join(queries, points, 1, pair_keys)
        return (
            nearest.filter(_is_within_radius(get("distances", 0), self.radius))
            .select(pair_keys)
            .distinct()
        )

    def _boxes_are_close(
        self, low: str, high: str, other_low: str, other_high: str
    ) -> Column:
        gap = f"greatest({other_low}[{{0}}] - {high}[{{0}}], {low}[{{0}}] - {other_high}[{{0}}], 0d)"
        squared_distance = " + ".join(f"{gap} * {gap}".format(n) for n in self.axes)
        return _is_within_radius(sqrt(expr(squared_distance)), self.radius)
