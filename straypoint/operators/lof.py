"""The local outlier factor (Breunig, Kriegel, Ng and Sander, SIGMOD 2000).

For a point p with neighbours N(p)::

    k_distance(p) = the distance to its farthest neighbour
    reach_dist(p, o) = max(dist(p, o), k_distance(o))
    lrd(p) = 1 / (eps + mean of reach_dist(p, o) over N(p))
    lof(p) = (mean of lrd(o) over N(p)) / lrd(p)

A score near 1 means a point's density matches its neighbours'; higher scores indicate outliers.
With ``eps = 0``, a location with more than k duplicates has infinite density: its points score NaN
and adjacent points score Infinity. ``SMOOTHING`` keeps all scores finite. A point without
neighbours has a null score.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct
from pyspark.sql.types import IntegralType

from straypoint.functions.numbers import ratio
from straypoint.functions.vectors import all_finite, assemble_features
from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import NeighborRule
from straypoint.kernels.spent_lists import TrimFunction, possible_outliers
from straypoint.operators.borders import exchange_densities, supports_border_exchange
from straypoint.operators.cells import CellIndex
from straypoint.operators.neighbors import to_edges
from straypoint.operators.search import NeighborSearch, check_k, prepare_for_search
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.ordering import with_position
from straypoint.plans.scratch import materialize, materialize_counted

# Default neighbour count, and the standard smoothing term added to the mean reachability distance.
DEFAULT_K = 50
SMOOTHING = 1e-10


def local_outlier_factor(
    points: DataFrame,
    k: int | str = DEFAULT_K,
    by: Sequence[str] = (),
    *,
    eps: float = 0.0,
    metric: str = "euclidean",
    decimals: int | None = None,
    thoroughness: float = 1.0,
    keep_lists: bool = False,
    fetch: Sequence[str] = (),
    lists_above: float | None = None,
    listers: bool = False,
) -> DataFrame:
    """Score each point, replacing ``features`` with ``k_distance``, ``lrd`` and ``lof``.

    Every neighbourhood has exactly ``k`` points, or all other points if there are fewer; ties are
    broken by lowest id. A cell's interior points are scored in the task that finds their
    neighbours. Edges are written or shuffled only for points near a cell border.

    Args:
        points: input points. Additional columns are passed through.
        k: the neighbour count, or the name of a column with one count per group.
        by: grouping columns. Each group is scored independently.
        metric: ``euclidean``, ``manhattan`` or ``cosine``.
        decimals: round distances to this many decimal places when selecting neighbours.
        thoroughness: values below 1 use a faster, approximate search; see :class:`NeighborRule`.
        keep_lists: also return ``neighbor_ids`` and ``distances``.
        fetch: with ``keep_lists``, columns to collect from the neighbours as ``neighbor_<column>``.
        lists_above: with ``keep_lists``, lists may be empty for scores at or below this threshold.
        listers: add the ``listers`` (reverse neighbours) column, which lets
            :func:`chunked_reverse_lists` skip most of its shuffle.
    """
    rule = NeighborRule(Metric(metric, decimals), thoroughness=thoroughness)
    index = CellIndex(prepare_for_search(points, k, rule), "k", by)
    if keep_lists and lists_above is not None:
        keep_lists = partial(possible_outliers, above=lists_above)
    search = NeighborSearch(index, rule, fetch, listers=listers)
    return score_own_points(search, eps, keep_lists=keep_lists).drop("k")


def attach_lof(
    rows: DataFrame,
    key: str | Sequence[str],
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    k: int = DEFAULT_K,
    *,
    eps: float = 0.0,
    decimals: int | None = None,
) -> DataFrame:
    """Add a ``lof`` column to any DataFrame. Rows with non-finite features get a null score.

    Features are the ``include`` columns if given, otherwise all numeric columns except ``exclude``.

    Args:
        key: one or more columns of any orderable type that uniquely identify a row. They are never
            used as features, and ties are broken by lowest key.
        decimals: round distances when selecting neighbours. Useful for columns such as prices,
            where many distances differ only by floating-point error.
    """
    keys = [key] if isinstance(key, str) else list(key)
    features = assemble_features(rows, include, [*keys, *exclude]).alias("features")
    packed = rows.select(struct("*").alias("row"), struct(*keys).alias("key"), features)
    if len(keys) == 1 and isinstance(rows.schema[keys[0]].dataType, IntegralType):
        rows_with_id = packed.withColumn("id", col("key")[keys[0]].cast("long"))
    else:
        rows_with_id = materialize(
            with_position(packed, ["key"]).withColumnRenamed("position", "id")
        )
    points = rows_with_id.select("id", "features").filter(all_finite("features"))
    scores = local_outlier_factor(points, k, eps=eps, decimals=decimals).select(
        "id", "lof"
    )
    input_cols = [
        col("row")[name].alias(name) for name in rows.columns if name != "lof"
    ]
    return join_within_groups(rows_with_id, scores, ["id"], how="left").select(
        *input_cols, "lof"
    )


def lof_sweep(
    points: DataFrame,
    k_values: Sequence[int],
    by: Sequence[str] = (),
    *,
    eps: float = 0.0,
) -> DataFrame:
    """Score several neighbour counts with a single search, returning one row per point and ``k``."""
    check_k(min(k_values))
    index = CellIndex(prepare_for_search(points, max(k_values)), "k", by)
    return score_own_points(NeighborSearch(index), eps, sweep=sorted(set(k_values)))


def score_own_points(
    search: NeighborSearch,
    eps: float,
    sweep: Sequence[int] = (),
    keep_lists: bool | TrimFunction = False,
) -> DataFrame:
    """Score the indexed points, resolving densities that cannot be computed within a single cell.

    When only scores are needed, cells exchange these densities directly where supported. Otherwise
    they are resolved with joins.
    """
    index = search.index
    lof = ratio("neighbor_lrd", "lrd")
    if supports_border_exchange(search) and not (sweep or keep_lists):
        scores = (
            exchange_densities(search, eps).withColumn("lof", lof).drop("neighbor_lrd")
        )
        return index.unfold(scores, is_stored=True)

    partial_scores, crossed_borders = search.own_points(sweep, eps, keep_lists)
    drop_cols = (
        ["neighbor_lrd"]
        if keep_lists
        else ["neighbor_lrd", "neighbor_ids", "distances"]
    )
    if not crossed_borders:
        return index.unfold(partial_scores.withColumn("lof", lof).drop(*drop_cols))

    partial_scores = partial_scores.withColumn(
        "k_distance", expr("coalesce(k_distance, array_max(distances))")
    )
    by = [*index.by, "k"] if sweep else index.by
    n_rows = index.n_points * max(len(sweep), 1)
    reach_edges = with_reach_dist(
        to_edges(partial_scores.filter("lrd IS NULL"), by), partial_scores, by, n_rows
    )
    border_lrd = compute_lrd(reach_edges, by, eps)
    all_lrd = (
        partial_scores.filter("lrd IS NOT NULL")
        .select(*by, "id", "lrd")
        .union(border_lrd)
    )

    pending = partial_scores.filter("neighbor_lrd IS NULL").drop("neighbor_lrd")
    neighbor_lrd = mean_neighbor_lrd(
        with_neighbor_lrd(to_edges(pending, by), all_lrd, by, n_rows), by
    )
    border_scores = join_within_groups(
        pending, border_lrd.withColumnRenamed("lrd", "late_lrd"), ["id"], by, "left"
    )
    border_scores = join_within_groups(border_scores, neighbor_lrd, ["id"], by, "left")
    border_scores = border_scores.withColumn("lrd", coalesce("lrd", "late_lrd")).drop(
        "late_lrd"
    )
    if keep_lists is True:
        # With all full lists materialized, callers can reread them without storing another copy.
        border_scores = materialize(border_scores)
    interior_scores = (
        partial_scores.filter("neighbor_lrd IS NOT NULL")
        .withColumn("lof", lof)
        .drop(*drop_cols)
    )
    return index.unfold(
        interior_scores.unionByName(
            border_scores.withColumn("lof", lof).drop(*drop_cols)
        )
    )


def with_reach_dist(
    edges: DataFrame,
    known: DataFrame,
    by: Sequence[str] = (),
    n_known: int | None = None,
) -> DataFrame:
    """Add ``neighbor_k_distance`` and ``reach_dist``, null for neighbours missing from ``known``."""
    reach_expr = "CASE WHEN neighbor_k_distance IS NOT NULL THEN greatest(dist, neighbor_k_distance) END"
    joined = _with_neighbor_value(edges, known, "k_distance", by, n_known)
    return joined.withColumn("reach_dist", expr(reach_expr))


def with_neighbor_lrd(
    edges: DataFrame,
    known: DataFrame,
    by: Sequence[str] = (),
    n_known: int | None = None,
) -> DataFrame:
    """Add ``neighbor_lrd``, null for neighbours missing from ``known``."""
    return _with_neighbor_value(edges, known, "lrd", by, n_known)


def _with_neighbor_value(edges, known, col_name: str, by, n_known) -> DataFrame:
    lookup = known.select(
        *by, expr("id AS neighbor_id"), expr(f"{col_name} AS neighbor_{col_name}")
    )
    return lookup_join(edges, lookup, ["neighbor_id"], by, "left", table_rows=n_known)


def compute_lrd(
    edges: DataFrame, by: Sequence[str] = (), eps: float = 0.0
) -> DataFrame:
    """Compute each point's local reachability density (``lrd``) from edges with ``reach_dist``."""
    lrd = ratio(lit(1.0), eps + edge_mean(edges, "reach_dist"))
    return edges.groupBy(*by, "id").agg(lrd.alias("lrd"))


def mean_neighbor_lrd(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return edges.groupBy(*by, "id").agg(
        edge_mean(edges, "neighbor_lrd").alias("neighbor_lrd")
    )


def edge_mean(edges: DataFrame, col_name: str) -> Column:
    """Average over a point's edges, weighted by ``weight`` if present; null if any value is null."""
    mean_expr = (
        f"sum(weight * {col_name}) / sum(weight)"
        if "weight" in edges.columns
        else f"avg({col_name})"
    )
    return expr(f"CASE WHEN count({col_name}) = count(*) THEN {mean_expr} END")


def score_edges(
    edges: DataFrame, by: Sequence[str] = (), eps: float = 0.0
) -> DataFrame:
    """Compute ``n_neighbors``, ``k_distance``, ``lrd`` and ``lof`` from a neighbour graph.

    Works with any distance metric. An edge with a ``weight`` represents that many identical
    neighbours. Values that depend on a neighbour with no edges are null. Reads ``edges`` three times.
    """
    k_dists, n_points = materialize_counted(k_distances(edges, by))
    lrd = materialize(
        compute_lrd(with_reach_dist(edges, k_dists, by, n_points), by, eps)
    )
    return join_within_groups(
        k_dists, compute_lof(edges, lrd, by, n_points), ["id"], by
    )


def k_distances(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    n_neighbors = F.sum("weight") if "weight" in edges.columns else count("*")
    return edges.groupBy(*by, "id").agg(
        n_neighbors.alias("n_neighbors"), F.max("dist").alias("k_distance")
    )


def compute_lof(
    edges: DataFrame,
    lrd: DataFrame,
    by: Sequence[str] = (),
    n_points: int | None = None,
) -> DataFrame:
    """Add a ``lof`` column to a DataFrame of ``lrd`` values."""
    neighbor_lrd = mean_neighbor_lrd(with_neighbor_lrd(edges, lrd, by, n_points), by)
    joined = join_within_groups(lrd, neighbor_lrd, ["id"], by)
    return joined.withColumn("lof", ratio("neighbor_lrd", "lrd")).drop("neighbor_lrd")
