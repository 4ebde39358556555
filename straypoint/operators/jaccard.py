"""Exact nearest neighbours and outlier factors of sets under Jaccard distance.

Each set's tags are sorted by ascending frequency, and two sets are joined on their first shared
tag. Only the suffixes from that tag onward matter, which allows two optimizations for common tags:

* A set stops probing at the tag where its suffix becomes too short to beat its current k-th
  neighbour (prefix filtering; Xiao, Wang, Lin and Shang, ICDE 2009).
* Sets with the same size and suffix are interchangeable for a tag, so only the k + 1 with the
  lowest ids are kept. The most common tags have few distinct suffixes.

Joining on a later shared tag overestimates a pair's distance. This is harmless, because only the
minimum distance per pair is kept.

Sets that have no rare tag at all are first tried with :mod:`straypoint.operators.signatures`.
"""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, expr, lit

from straypoint.kernels.overlap import find_nearest_sets
from straypoint.operators.lof import score_edges
from straypoint.operators.neighbors import merge_neighbors
from straypoint.operators.search import check_k
from straypoint.operators.signatures import resolve_by_signatures
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.limits import Limits
from straypoint.plans.ordering import in_ranges, top_rows
from straypoint.plans.scratch import materialize, materialize_counted
from straypoint.plans.tiles import meet_in_tiles

MAX_SETS_PER_TILE = 8192
SETS_PER_SHARED_CELL = 256
# A tag is hot if its sets would fill more than this many shared cells.
CROWDED_CELLS = 16


def jaccard_lof(sets: DataFrame, k: int, eps: float = 0.0) -> DataFrame:
    """Compute ``k_distance``, ``lrd`` and ``lof`` for each row of ``id, tags``."""
    scores = score_edges(materialize(jaccard_neighbors(sets, k)), eps=eps)
    return join_within_groups(
        sets.select("id"), scores.drop("n_neighbors"), ["id"], how="left"
    )


def jaccard_neighbors(sets: DataFrame, k: int, max_distance: float = 1.0) -> DataFrame:
    """Return edges from each set to its ``k`` nearest neighbours within ``max_distance``.

    Args:
        sets: ``id`` and a non-null array ``tags``, in which nulls and duplicates are ignored.
    """
    check_k(k)
    encoded = materialize(_encode_sets(sets, k)).withColumn(
        "radius", lit(float(max_distance))
    )
    suffix_key = ["size", "tokens"]
    points = materialize(
        top_rows(
            _candidate_suffixes(encoded), k + 1, ["id"], "copy_no", suffix_key
        ).select("cell", "id", *suffix_key)
    )

    resolved = _resolve_hot_tag_sets(encoded, points, k)
    unresolved = encoded
    for ids, _ in resolved:
        unresolved = materialize(
            join_within_groups(unresolved, ids, ["id"], how="left_anti")
        )

    seeds = _candidate_suffixes(unresolved).filter("is_seed")
    seed_edges = materialize(merge_neighbors(_search(seeds, points, k), k))
    radii = seed_edges.filter(col("neighbor_rank") == k).selectExpr(
        "id", "dist AS radius"
    )
    bounded = join_within_groups(unresolved.drop("radius"), radii, ["id"], how="left")
    bounded = materialize(bounded.fillna({"radius": max_distance}))
    candidates = seed_edges.drop("neighbor_rank").unionByName(
        _search(_candidate_suffixes(bounded).filter("NOT is_seed"), points, k)
    )
    if max_distance >= 1:
        # Disjoint sets are all at distance 1, so pad short neighbour lists with the lowest ids.
        lowest_ids = [row.id for row in encoded.select("id").orderBy("id").take(k + 1)]
        padding = explode(lit(lowest_ids).cast("array<bigint>")).alias("neighbor_id")
        incomplete = bounded.filter("radius >= 1")
        candidates = candidates.unionByName(
            incomplete.select("id", padding, lit(1.0).alias("dist"))
        )
    return reduce(
        DataFrame.unionByName, (e for _, e in resolved), merge_neighbors(candidates, k)
    )


def _resolve_hot_tag_sets(encoded: DataFrame, points: DataFrame, k: int) -> list[tuple]:
    """Try a signature search for the sets whose seed cells belong to hot tags."""
    cell_sizes = points.groupBy("cell").count()
    is_hot = col("count") > CROWDED_CELLS * SETS_PER_SHARED_CELL
    hot_cells, n_hot = materialize_counted(cell_sizes.filter(is_hot))
    if not n_hot:
        return []
    seeds = lookup_join(
        _candidate_suffixes(encoded).filter("is_seed"),
        hot_cells,
        ["cell"],
        table_rows=n_hot,
    )
    # A set goes on to probe about a third of its tags, which are at least as frequent.
    costs = seeds.groupBy("id").agg(
        expr("sum(count * (1 + size(tokens) div 3)) AS cost")
    )
    sets = encoded.select("id", "size", "tokens", "radius")
    search = partial(_search, k=k)
    return resolve_by_signatures(sets, costs, k, SETS_PER_SHARED_CELL, search)


def _encode_sets(sets: DataFrame, k: int) -> DataFrame:
    """Encode each set as its ``size``, ``tokens`` (shared tags, rarest first) and their ``cells``.

    An empty set is given a single null tag, which puts it at distance 0 from other empty sets
    and at 1 from the rest. ``n_rare`` counts the tokens that are too rare to yield k neighbours.
    """
    set_tags = sets.selectExpr(
        "id", "array_distinct(array_compact(tags)) AS tags"
    ).selectExpr("id", "greatest(size(tags), 1) AS size", "explode_outer(tags) AS tag")
    shared_tags = (
        set_tags.groupBy("tag").agg(count("*").alias("n_sets")).filter("n_sets > 1")
    )
    # Rare tags share a cell, since a tile has a fixed cost. Negative cells are hash-partitioned.
    cell_expr = f"-1 - _serial + pmod(_serial, greatest({SETS_PER_SHARED_CELL} div n_sets, 1)) AS cell"
    by_frequency = in_ranges(shared_tags, ["n_sets", "tag"])
    vocabulary = by_frequency.selectExpr("tag", "n_sets", "_serial AS token", cell_expr)
    n_tags, tag_bytes = vocabulary.selectExpr(
        "count(*)", "avg(octet_length(tag))"
    ).first()
    width = 5 + int(tag_bytes or 0) // 8
    return (
        lookup_join(
            set_tags,
            vocabulary,
            [],
            ["tag"],
            "left",
            table_rows=n_tags,
            table_width=width,
        )
        .groupBy("id", "size")
        .agg(
            expr(
                "sort_array(collect_list(nvl2(token, struct(token, cell), NULL))) AS known"
            ),
            count_if(col("n_sets") <= k).alias("n_rare"),
        )
        .selectExpr(
            "id", "size", "n_rare", "known.token AS tokens", "known.cell AS cells"
        )
    )


def _candidate_suffixes(encoded: DataFrame) -> DataFrame:
    """Return a set's token suffix at each of its cells, if it could still match within the radius.

    A set's *seeds* are its rarest cells, up to the first that is guaranteed to yield k neighbours.
    """
    return (
        encoded.selectExpr("*", "explode(array_distinct(cells)) AS cell")
        .selectExpr("*", "int(array_position(cells, cell)) - 1 AS pos")
        .filter("1 - (size(tokens) - pos) / size <= radius")
        .selectExpr(
            "cell",
            "id",
            "size",
            "slice(tokens, pos + 1, size(tokens)) AS tokens",
            "radius",
            "pos <= n_rare AS is_seed",
        )
    )


def _search(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    def search_tile(tile: pa.Table) -> pa.Table:
        return find_nearest_sets(tile, k)

    tile_size = min(MAX_SETS_PER_TILE, Limits.of(queries.sparkSession).cell_rows)
    tiles = meet_in_tiles(queries.drop("is_seed"), points, [], tile_size, tile_size)
    return tiles.applyInArrow(search_tile, "id bigint, neighbor_id bigint, dist double")
