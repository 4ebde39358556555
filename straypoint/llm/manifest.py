"""Build a Merkle tree manifest for a table and audit rows with inclusion proofs.

Each row is a leaf. A shard's leaves are hashed pairwise, level by level, into its *subroot*, and
the subroots are hashed the same way into the *root*. A node's digest is the SHA-256 of its
children's concatenated hex digests; the last node of a level may have only one child.

The manifest is a table of nodes, each linked to its ``parent``. An audit is a recursive query that
follows these links from every leaf. Each iteration shuffles all proofs, so to reduce iterations a
link may span several levels, with its row storing the siblings for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    shiftright,
)

from straypoint.llm.frames import SizedTable
from straypoint.llm.texts import column
from straypoint.plans.joins import lookup_join
from straypoint.plans.limits import Limits
from straypoint.plans.ordering import with_position
from straypoint.plans.scratch import materialize_result, store

MAX_STRIDE = 12
# Node ID = first_leaf * TIERS + tier, where the tier increases with each parent link.
SUBROOT_TIER, ROOT_TIER, TIERS = 64, 127, 128
# Conservative size estimate for one digest in a row, in 8-byte words.
DIGEST_WIDTH = 9

_PROOF_PATH_SQL = """
WITH RECURSIVE climb (key, lane, node, leaf, subroot, siblings, sides, folded) AS (
    SELECT key, lane, parent, unhex(digest), binary(NULL), siblings, sides, unhex({fold_leaf})
    FROM {{starts}} n
    UNION ALL
    SELECT /*+ {strategy}(n) */
        c.key, c.lane, n.parent, c.leaf, if(n.kind = 'subroot', unhex(n.digest), c.subroot),
        c.siblings || n.siblings, c.sides || n.sides, unhex({fold_node})
    FROM climb c JOIN {{links}} n ON c.node = n.node AND c.lane = n.lane
    WHERE c.node != {root})
SELECT * FROM climb LIMIT ALL"""


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<bytes>:<value>`` (``-`` if null)."""
    values = [column(name).cast("string") for name in fields]
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def proof_root_sql(
    digest: str = "leaf", siblings: str = "siblings", sides: str = "sides"
) -> str:
    """Return SQL that recomputes the root from a leaf digest and its proof, without a manifest."""
    steps_sql = f"""transform({siblings}, (bytes, level) -> named_struct(
        'sibling', lower(hex(bytes)), 'side', substr({sides}, level + 1, 1)))"""
    pair_sql = "if(step.side = 'L', step.sibling || below, below || step.sibling)"
    return f"aggregate({steps_sql}, {digest}, (below, step) -> sha2({pair_sql}, 256))"


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    key: str = "doc_id",
    shard: str | None = None,
    stride: int = 8,
) -> DataFrame:
    """Build a Merkle tree over the ``key`` and ``fields`` of all rows, as a node table to persist.

    Returns ``node``, ``parent``, ``kind`` (leaf, inner, subroot or root), ``digest``, ``key`` (for
    leaves), the subtree's ``first_leaf`` and ``last_leaf`` indices, and the proof path to the
    parent: ``siblings`` has one digest per level (empty if there is no sibling), and ``sides``
    records whether each is on the left or right.

    Leaves are sorted by shard and key, ascending with nulls first and strings compared bytewise.
    Ties are broken by digest, and each duplicate row gets its own leaf. Texts are hashed in full
    regardless of length, and null is distinct from the empty string. Other columns are ignored
    regardless of name. An empty table produces no nodes.

    Args:
        stride: number of levels spanned by a leaf's parent link. Higher links are far fewer, so
            they span 1.5 times as many. This does not affect digests or proofs.
    """
    if not 1 <= stride <= MAX_STRIDE:
        raise ValueError(f"stride must lie between 1 and {MAX_STRIDE}, not {stride}")
    leaves_df = df.select(
        (column(shard) if shard else lit(0)).alias("shard"),
        column(key).alias("key"),
        leaf_digest([key, *fields]).alias("digest"),
    )
    return materialize_result(df.sparkSession, lambda: _nodes(leaves_df, stride))


def _nodes(leaves_df: DataFrame, stride: int) -> DataFrame:
    spark, tier_dfs = leaves_df.sparkSession, []

    def build_tiers(
        level_df: DataFrame, kind: str, max_width: int, tier: int, top_tier: int
    ) -> DataFrame:
        """Append tiers until each ``tree`` is reduced to a single root, and return those roots."""
        root_dfs, tier_stride = [], stride
        while not root_dfs or max_width > 1:
            parents_df = store(spark, _build_parent_level(level_df, tier_stride))
            parent_sql = f"first_leaf * {TIERS} + if(width = 1, {top_tier}, {tier + 1}) AS parent"
            tier_dfs.append(
                _assign_node_ids(
                    parents_df.selectExpr(parent_sql, "inline(children)"), kind, tier
                )
            )
            root_dfs.append(parents_df.drop("children").filter("width = 1"))
            level_df = parents_df.drop("children").filter("width > 1")
            kind = "inner"
            tier = tier + 1
            max_width = (max_width - 1 >> tier_stride) + 1
            tier_stride = min(3 * stride // 2, MAX_STRIDE)
        return reduce(DataFrame.union, root_dfs)

    ranked_df = with_position(store(spark, leaves_df), ["shard", "key", "digest"])
    shards = SizedTable.of(
        ranked_df.groupBy("shard").agg(
            expr("min(position) AS tree"), expr("count(*) AS width")
        ),
        "nvl(octet_length(string(shard)), 0)",
    )
    size_hints = {"table_rows": shards.n_rows, "table_width": shards.width}
    level_df = lookup_join(
        ranked_df, shards.rows, [], ["shard"], **size_hints
    ).selectExpr(
        *("tree", "width", "position - tree AS position", "key", "digest"),
        *("position AS first_leaf", "position AS last_leaf"),
    )
    max_width = shards.rows.agg(F.max("width")).first()[0] or 1
    subroots_df = build_tiers(level_df, "leaf", max_width, 0, SUBROOT_TIER)
    level_df = with_position(subroots_df.drop("position"), ["first_leaf"])
    level_df = level_df.withColumns({"tree": lit(0), "width": col("n_rows")})
    root_df = build_tiers(level_df, "subroot", shards.n_rows, SUBROOT_TIER, ROOT_TIER)
    root_df = _assign_node_ids(
        root_df.withColumn("parent", lit(None).cast("long")), "root", ROOT_TIER
    )
    return reduce(DataFrame.union, tier_dfs, root_df)


def _build_parent_level(level_df: DataFrame, stride: int) -> DataFrame:
    """Build the nodes ``stride`` levels up (capped at each tree's root), with their ``children``.

    Each input node has a ``position`` among the ``width`` nodes at that level of its ``tree``.
    """
    members = expr(
        "sort_array(collect_list(struct(first_leaf, last_leaf, key, digest)))"
    )
    parents_df = (
        level_df.groupBy(
            "tree", "width", shiftright("position", stride).alias("position")
        )
        .agg(members.alias("members"))
        .withColumn("level_0", col("members.digest"))
    )
    for n in (levels := range(stride)):
        pair_sql = f"concat_ws('', level_{n}[at], get(level_{n}, at + 1))"
        next_level_sql = f"transform(sequence(0, size(level_{n}) - 1, 2), at -> sha2({pair_sql}, 256))"
        parents_df = parents_df.selectExpr(
            "*", f"if(width > {1 << n}, {next_level_sql}, level_{n}) level_{n + 1}"
        )

    height_sql = " + ".join(f"int(width > {1 << n})" for n in levels)
    siblings_sql = ", ".join(
        f"unhex(nvl(get(level_{n}, shiftright(at, {n}) ^ 1), ''))" for n in levels
    )
    sides_sql = ", ".join(f"if(getbit(at, {n}) = 1, 'L', 'R')" for n in levels)
    child_sql = f"""struct(m.first_leaf, m.last_leaf, m.key, m.digest,
        slice(array({siblings_sql}), 1, {height_sql}) AS siblings, left(concat({sides_sql}), {height_sql}) sides)"""
    return parents_df.selectExpr(
        "tree",
        f"shiftright(width - 1, {stride}) + 1 AS width",
        "position",
        "nullif(members[0].key, members[0].key) AS key",
        f"level_{stride}[0] AS digest",
        "members[0].first_leaf AS first_leaf",
        "element_at(members, -1).last_leaf AS last_leaf",
        "CAST(array() AS array<binary>) AS siblings",
        "'' AS sides",
        f"transform(members, (m, at) -> {child_sql}) AS children",
    )


def _assign_node_ids(nodes_df: DataFrame, kind: str, tier: int) -> DataFrame:
    return nodes_df.selectExpr(
        f"first_leaf * {TIERS} + {tier} AS node",
        "parent",
        f"'{kind}' AS kind",
        *("digest", "key", "first_leaf", "last_leaf", "siblings", "sides"),
    )


def get_root_digest(manifest_df: DataFrame) -> str | None:
    """Return the root digest to publish with a release, or None for an empty table."""
    return manifest_df.filter("kind = 'root'").agg(F.max("digest")).first()[0]


def audit_rows(
    df: DataFrame,
    manifest_df: DataFrame,
    fields: Sequence[str],
    key: str = "doc_id",
    trusted_root: str | None = None,
) -> DataFrame:
    """Verify each row against a manifest built over the same ``key`` and ``fields``.

    Returns one row per input row, containing only: its ``key``; the manifest's ``leaf``,
    ``subroot`` and ``root``; the inclusion proof as ``siblings`` and ``sides``; ``folded_root``,
    recomputed from the proof and the row's current values; and ``verified``, which is true if
    ``folded_root`` equals ``root``.

    If several leaves share a row's key, the first with a matching digest is used, falling back to
    the first with that key. Duplicate rows therefore get identical results, and key matching is
    null-safe. A row whose key is not in the manifest is unverified and has no proof. To detect
    deleted rows, see :func:`find_missing_rows`.

    Args:
        trusted_root: the published root digest, used instead of the manifest's root. Pass it if the
            manifest came with the data, since anyone who modified the rows could also rebuild it.
    """
    leaves_df = manifest_df.filter("kind = 'leaf'")
    stats = manifest_df.selectExpr(
        "count_if(kind = 'leaf') AS n_leaves",
        "int(nvl(avg(octet_length(string(key))), 0) / 8) + 2 AS key_width",
        f"{DIGEST_WIDTH} * (nvl(max(size(siblings)), 0) + 2) AS link_width",
        "nvl(max(node) FILTER (WHERE kind = 'root'), -1) AS root_node",
        "max(digest) FILTER (WHERE kind = 'root') AS root",
    ).first()

    def join_leaves(
        digests_df: DataFrame, lookup_df: DataFrame, join_key: str, width: int
    ) -> DataFrame:
        return lookup_join(
            digests_df,
            lookup_df,
            [],
            [join_key],
            "left",
            table_rows=stats.n_leaves,
            table_width=width,
        )

    spark = df.sparkSession
    digests_df = df.select(
        column(key).alias("key"), leaf_digest([key, *fields]).alias("claimed")
    )
    leaf_by_digest_df = leaves_df.groupBy(col("digest").alias("claimed")).agg(
        F.min("node").alias("equal")
    )
    leaf_by_key_df = leaves_df.groupBy("key").agg(F.min("node").alias("first"))
    digests_df = join_leaves(
        store(spark, digests_df), leaf_by_digest_df, "claimed", DIGEST_WIDTH + 1
    )
    digests_df = join_leaves(digests_df, leaf_by_key_df, "key", stats.key_width + 1)
    digests_df = store(
        spark, digests_df.selectExpr("key", "claimed", "nvl(equal, first) AS node")
    )
    start_nodes_df = join_leaves(
        digests_df, leaves_df.drop("key"), "node", stats.link_width
    )

    expected_root = stats.root if trusted_root is None else trusted_root.lower()
    proofs_df = _build_proofs(
        start_nodes_df, manifest_df, stats.root_node, stats.link_width
    )
    return proofs_df.select(
        "key",
        *(lower(F.hex(name)).alias(name) for name in ("leaf", "subroot")),
        lit(expected_root).cast("string").alias("root"),
        "siblings",
        "sides",
        lower(F.hex("folded")).alias("folded_root"),
    ).withColumn("verified", expr("(folded_root = root) IS TRUE"))


def find_missing_rows(
    df: DataFrame, manifest_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return ``key, n_leaves, n_rows`` for each key with fewer rows than manifest leaves.

    Inclusion proofs show membership but not completeness; this checks completeness using only the
    keys. Key matching is null-safe, and duplicate rows must appear as many times as they originally
    did. An empty table reports every key as missing, and an empty manifest reports none.
    """
    leaves_df = manifest_df.filter("kind = 'leaf'").select(
        "key", lit(True).alias("is_leaf")
    )
    return (
        leaves_df.union(df.select(column(key), lit(False)))
        .groupBy("key")
        .agg(
            expr("count_if(is_leaf) AS n_leaves"),
            expr("count_if(NOT is_leaf) AS n_rows"),
        )
        .filter("n_rows < n_leaves")
    )


def _build_proofs(
    start_nodes_df: DataFrame, manifest_df: DataFrame, root_node: int, link_width: int
) -> DataFrame:
    """Traverse from each start node to the root, collecting siblings and recomputing the digest.

    Most leaves share the same few ancestors, which would skew the join. To avoid hot keys, leaves
    are grouped into buckets of bounded size (``lane``), and each node is replicated to every
    bucket in its subtree.
    """
    spark = start_nodes_df.sparkSession
    limits = Limits.of(spark)
    first_bucket, last_bucket = (
        f"{bound}_leaf div {limits.hot_key_rows}" for bound in ("first", "last")
    )
    links_df = manifest_df.filter("kind IN ('inner', 'subroot')").drop("key")
    links_df = links_df.selectExpr(
        "*", f"explode(sequence({first_bucket}, {last_bucket})) AS lane"
    )
    can_broadcast = 8 * link_width * links_df.count() <= limits.broadcast_bytes
    query = _PROOF_PATH_SQL.format(
        fold_leaf=proof_root_sql("claimed", "n.siblings", "n.sides"),
        fold_node=proof_root_sql("lower(hex(c.folded))", "n.siblings", "n.sides"),
        strategy="BROADCAST" if can_broadcast else "MERGE",
        root=root_node,
    )
    paths_df = spark.sql(
        query,
        starts=start_nodes_df.withColumn("lane", expr(first_bucket)),
        links=links_df,
    )
    return paths_df.filter(f"node IS NULL OR node = {root_node}")
