"""Exact k-nearest-neighbour joins and conversions between neighbour graph representations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sort_array

from straypoint.kernels.metric import Metric
from straypoint.kernels.nearest import NeighborRule
from straypoint.operators.cells import CellIndex
from straypoint.operators.search import NeighborSearch, check_k, prepare_for_search
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.limits import Limits
from straypoint.plans.ordering import in_ranges, top_rows
from straypoint.plans.scratch import materialize, materialize_counted

PIECE_ENTRIES = 4096

_NEAREST_FIRST = "struct(dist, id != neighbor_id, id)"


def neighbor_lists(
    points: DataFrame,
    k: int | str,
    by: Sequence[str] = (),
    *,
    metric: str = "euclidean",
    ties: str = "first",
    decimals: int | None = None,
    fetch: Sequence[str] = (),
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours, or all other points if there are fewer.

    Args:
        points: input points. Columns other than ``features`` are passed through.
        k: the neighbour count, or the name of a column with one count per group.
        metric: ``euclidean``, ``manhattan`` or ``cosine``.
        ties: ``first``, ``include`` or ``distinct``; see :class:`NeighborRule`.
        decimals: round distances to this many decimal places before comparing them.
        fetch: columns to collect from the neighbours as ``neighbor_<column>``.
    """
    rule = NeighborRule(Metric(metric, decimals), ties)
    index = CellIndex(
        prepare_for_search(points, k, rule), "k", by, fold_piles=ties == "first"
    )
    lists, _ = NeighborSearch(index, rule, fetch).own_points()
    return index.unfold(lists).drop("k")


def knn_join(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    by: Sequence[str] = (),
    *,
    metric: str = "euclidean",
    ties: str = "first",
) -> DataFrame:
    """Find the ``k`` nearest ``points`` for each query, without excluding points with the same id."""
    rule = NeighborRule(Metric(metric), ties)
    points = prepare_for_search(points.select(*by, "id", "features"), k, rule)
    index = CellIndex(points, "k", by, fold_piles=ties == "first")
    return NeighborSearch(index, rule).lists_for(queries, k)


def distances_to(points: DataFrame, targets: Sequence[Sequence[float]]) -> DataFrame:
    """Return one row per point and target with ``target_no`` and ``dist`` (null if dimensions differ)."""

    def build_distance_expr(target: Sequence[float]) -> str:
        diffs = (
            f"(features[{axis}] - {float(value)!r}d)"
            for axis, value in enumerate(target)
        )
        sum_of_squares = " + ".join(f"{diff} * {diff}" for diff in diffs)
        return f"if(size(features) = {len(target)}, sqrt({sum_of_squares}), NULL)"

    distance_exprs = ", ".join(map(build_distance_expr, targets))
    return points.selectExpr(
        "*", f"posexplode(array({distance_exprs})) AS (target_no, dist)"
    )


def to_edges(lists: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Explode neighbour lists into one row per point and neighbour, keeping ``extra_cols``."""
    return lists.selectExpr(
        "*", "posexplode(neighbor_ids) AS (_pos, neighbor_id)"
    ).select(
        *extra_cols,
        "id",
        "neighbor_id",
        expr("get(distances, _pos) AS dist"),
        expr("_pos + 1 AS neighbor_rank"),
    )


def with_self(lists: DataFrame) -> DataFrame:
    """Prepend each point to its own neighbour list, at distance 0."""
    return lists.withColumns(
        {
            "neighbor_ids": expr("concat(array(id), neighbor_ids)"),
            "distances": expr("concat(array(0d), distances)"),
        }
    )


def with_neighbor_features(
    edges: DataFrame, points: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the neighbour's feature vector to each edge as ``neighbor_features``."""
    n_points, dims = points.selectExpr(
        "count(*)", "coalesce(max(size(features)), 0)"
    ).first()
    lookup = points.select(
        *by, expr("id AS neighbor_id"), expr("features AS neighbor_features")
    )
    width = dims + len(lookup.columns)
    return lookup_join(
        edges, lookup, ["neighbor_id"], by, table_rows=n_points, table_width=width
    )


def reverse_lists(
    lists: DataFrame,
    include_self: bool = False,
    nearest_first: bool = False,
    split_at: int | None = None,
) -> DataFrame:
    """Return each point's reverse neighbours sorted by id, or an empty list if it has none.

    Args:
        nearest_first: sort by distance instead, with the point itself before its duplicates.
        split_at: split longer lists into several rows of at most roughly this many entries. This
            limits skew from hubs, such as the first of many duplicates, which can be a neighbour
            of a large fraction of all points.
    """
    edges = to_edges(with_self(lists)).drop("neighbor_rank")
    keys = ["neighbor_id"]
    if split_at is not None:
        part_counts = edges.groupBy(keys).agg(
            expr(f"ceil(count(*) / {split_at}) AS n_parts")
        )
        edges = lookup_join(edges, part_counts.filter("n_parts > 1"), keys, how="left")
        edges = edges.selectExpr("*", "pmod(hash(id), n_parts) AS part")
        keys = [*keys, "part"]
    entry = _NEAREST_FIRST if nearest_first else "struct(id, dist)"
    entry = entry if include_self else f"if(id != neighbor_id, {entry}, NULL)"
    return _gathered(edges, keys, entry)


def chunked_reverse_lists(lists: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Build reverse neighbour lists with bounded row size, sorted by distance with self first.

    Returns a tuple of the lists with up to ``Limits.list_entries`` entries and the longer lists
    split into chunks ordered by ``piece_no`` (None if there are no longer lists). A hub's edges are
    sorted across many tasks and never collected into a single list.

    If the input has the ``listers`` column from :func:`local_outlier_factor`, only edges to points
    with a reverse neighbour near a cell border are shuffled.
    """
    max_entries = Limits.of(lists.sparkSession).list_entries
    if "listers" not in lists.columns:
        return _collect_in_chunks(
            to_edges(with_self(lists)).drop("neighbor_rank"), max_entries
        )

    lists = lists.select("id", "neighbor_ids", "distances", "listers")
    is_interior = expr(
        f"listers.is_inner AND size(listers.ids) + size(neighbor_ids) < {max_entries}"
    )
    border_lists = materialize(lists.filter(~is_interior))
    uncounted_edges = to_edges(border_lists.filter("NOT listers.is_counted")).drop(
        "neighbor_rank"
    )
    target_ids = uncounted_edges.selectExpr("neighbor_id AS id").distinct()
    target_ids = join_within_groups(
        target_ids, border_lists.select("id"), ["id"], how="left_anti"
    )
    target_ids, n_targets = materialize_counted(target_ids)
    complete, incomplete = (
        lookup_join(
            lists.filter(is_interior), target_ids, ["id"], how=how, table_rows=n_targets
        )
        for how in ("left_anti", "left_semi")
    )
    counted_edges = to_edges(
        _counted_reverse_lists(border_lists.unionByName(materialize(incomplete)))
    )
    counted_edges = counted_edges.selectExpr(
        "neighbor_id AS id", "id AS neighbor_id", "dist"
    )
    collected_lists, chunks = _collect_in_chunks(
        counted_edges.union(uncounted_edges), max_entries
    )
    return _counted_reverse_lists(complete).union(collected_lists), chunks


def _counted_reverse_lists(lists: DataFrame) -> DataFrame:
    """Build possibly incomplete reverse neighbour lists from the ``listers`` column."""
    entries_type = "array<struct<dist: double, id: bigint>>"
    mutual = "filter(arrays_zip(distances, neighbor_ids), (entry, n) -> get(listers.is_mutual, n))"
    non_mutual = "arrays_zip(listers.distances, listers.ids)"
    merged = f"sort_array(CAST({mutual} AS {entries_type}) || CAST({non_mutual} AS {entries_type})) AS entries"
    unzipped = "entries.id AS neighbor_ids", "entries.dist AS distances"
    return with_self(lists.selectExpr("id", merged).selectExpr("id", *unzipped))


def _collect_in_chunks(
    edges: DataFrame, max_entries: int
) -> tuple[DataFrame, DataFrame | None]:
    keys = ["neighbor_id"]
    in_degrees = edges.groupBy(keys).count()
    hubs, n_hubs = materialize_counted(
        in_degrees.filter(col("count") > max_entries).select(keys)
    )
    if not n_hubs:
        return _gathered(edges, keys, _NEAREST_FIRST), None

    non_hub_edges, hub_edges = (
        lookup_join(edges, hubs, keys, how=how, table_rows=n_hubs)
        for how in ("left_anti", "left_semi")
    )
    sorted_edges = in_ranges(
        hub_edges, [*keys, "dist", expr("id != neighbor_id"), "id"]
    )
    chunked_edges = sorted_edges.selectExpr(
        "*", f"_serial div {min(max_entries, PIECE_ENTRIES)} AS piece_no"
    )
    chunks = _gathered(chunked_edges, [*keys, "piece_no"], _NEAREST_FIRST, "piece_no")
    return _gathered(non_hub_edges, keys, _NEAREST_FIRST), chunks


def _gathered(
    edges: DataFrame, keys: Sequence[str], entry: str, *kept: str
) -> DataFrame:
    # Map-side aggregation does not reduce the data for collect_list, so shuffle the raw edges.
    return (
        edges.repartition(*keys)
        .groupBy(*keys)
        .agg(expr(f"collect_list({entry}) AS entries"))
        .withColumn("entries", sort_array("entries"))
        .selectExpr(
            "neighbor_id AS id",
            "entries.id AS neighbor_ids",
            "entries.dist AS distances",
            *kept,
        )
    )


def merge_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    """Merge candidate edges from possibly overlapping searches, keeping each point's ``k`` nearest.

    Pairs are deduplicated by minimum distance and self-loops are dropped. Spark limits each
    partition to ``k`` rows per point before shuffling them for the ranking.
    """
    check_k(k)
    pairs = candidates.filter("id != neighbor_id").groupBy("id", "neighbor_id")
    edges = pairs.agg(F.min("dist").alias("dist"))
    return top_rows(edges, k, ["dist", "neighbor_id"], "neighbor_rank", ["id"])
