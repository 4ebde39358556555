"""Reusable DuckDB SQL fragments for the jobs' reference queries.

A point source has the columns ``grp, id, features``. Everything is computed by brute force.
"""

from __future__ import annotations

EUCLIDEAN = "list_distance(a.features, b.features)"
UNSIGNED = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
NUMBER = f"[+-]?{UNSIGNED}"

POINTS = """(
    SELECT 0 AS grp, point_id AS id, [x, y] AS features, x, y
    FROM points WHERE isfinite(x) AND isfinite(y))"""

PROBES = """(
    SELECT DISTINCT 0 AS grp, probe_id AS id, [x, y] AS features, x, y, observed_at
    FROM probes WHERE isfinite(x) AND isfinite(y))"""

VECTORS = """(
    SELECT DISTINCT feed_id AS grp, vector_id AS id, features, observed_at, received_at,
        n_neighbors, contamination
    FROM feed_vectors JOIN feeds USING (feed_id)
    WHERE len(features) = dims AND len(list_filter(features, lambda v: isfinite(v))) = dims)"""

EMBEDDINGS = """(
    SELECT 0 AS grp, vec_id AS id, embedding::DOUBLE[] AS features, label FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64)"""

LINE_POINTS = f"""(
    SELECT 0 AS grp, id, [x, y] AS features, x, y, file_name, line_no FROM (
        SELECT *, row_number() OVER (ORDER BY file_name, line_no) - 1 AS id,
            try_cast(trim(split_part(line_text, ',', 1)) AS DOUBLE) AS x,
            try_cast(trim(split_part(line_text, ',', 2)) AS DOUBLE) AS y
        FROM point_lines)
    WHERE regexp_full_match(line_text, ' *{NUMBER} *, *{NUMBER} *')
        AND isfinite(x) AND isfinite(y))"""

EDITED_POINTS = """(
    SELECT 0 AS grp, point_id AS id, [x, y] AS features, x, y, was_edited FROM (
        SELECT point_id, x, y, false AS is_delete, false AS was_edited
        FROM points ANTI JOIN point_edits USING (point_id)
        UNION ALL
        SELECT point_id, x, y, is_delete, true FROM point_edits
        QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY edited_at DESC, edit_id DESC) = 1)
    WHERE NOT is_delete AND isfinite(x) AND isfinite(y))"""

LABELS = """(
    SELECT point_id AS id, arg_max(is_outlier, review_id) AS label
    FROM point_reviews WHERE is_outlier IS NOT NULL GROUP BY point_id)"""

SCORE_LINES = f"""(
    SELECT run_name, file_name, line_no,
        try_cast(trim(split_part(plain, ',', 1)) AS BIGINT) AS id,
        try_cast(trim(split_part(plain, ',', 2)) AS DOUBLE) AS score
    FROM (SELECT *, translate(line_text, '()', '') AS plain FROM score_lines)
    WHERE regexp_full_match(plain, ' *[0-9]{{1,18}} *, *({NUMBER}|Infinity|NaN) *'))"""

LATEST_SCORES = f"""(
    SELECT run_name, id, score FROM {SCORE_LINES}
    QUALIFY row_number() OVER (PARTITION BY run_name, id ORDER BY file_name DESC, line_no DESC) = 1
)"""

_ENTRY_PATTERN = rf"\([0-9]{{1,18}},{UNSIGNED}\)"
NEIGHBOR_LINES = rf"""(
    SELECT *, regexp_full_match(line_text, '[0-9]{{1,18}}\[({_ENTRY_PATTERN}(,{_ENTRY_PATTERN})*)?\]')
        AND len(list_filter(distances, lambda d: isfinite(d))) = len(distances) AS is_good
    FROM (
        SELECT *, try_cast(split_part(line_text, '[', 1) AS BIGINT) AS id,
            try_cast(regexp_extract_all(line_text, '\(([0-9]+),', 1) AS BIGINT[]) AS neighbor_ids,
            try_cast(regexp_extract_all(line_text, ',([^(),]+)\)', 1) AS DOUBLE[]) AS distances
        FROM neighbor_lines))"""


def run_scores(run_name: str) -> str:
    return f"(SELECT id, score FROM {LATEST_SCORES} WHERE run_name = '{run_name}')"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def grid_cell(axis: str) -> str:
    low = f"min({axis}) OVER ()"
    high = f"max({axis}) OVER ()"
    cell_index = f"least(63, floor(64 * ({axis} - {low}) / ({high} - {low})))"
    return (
        f"(CASE WHEN {low} = {high} THEN 0 ELSE {cell_index} END)::INT AS cell_{axis}"
    )


def edges(
    points: str,
    k: int | str,
    distance: str = EUCLIDEAN,
    order: str = "dist, neighbor_id",
    rank: str = "row_number",
    queries: str | None = None,
) -> str:
    """Build a subquery of k-NN edges: ``grp, id, neighbor_id, dist, neighbor_rank``.

    Searches ``points`` for the neighbours of ``queries`` if given, otherwise of each point.
    """
    pair_filter = "true" if queries else "a.id <> b.id"
    return f"""(
        SELECT grp, id, neighbor_id, dist,
            {rank}() OVER (PARTITION BY grp, id ORDER BY {order}) AS neighbor_rank
        FROM (
            SELECT a.grp, a.id, b.id AS neighbor_id, {distance} AS dist, {k} AS own_k
            FROM {queries or points} a JOIN {points} b ON a.grp = b.grp WHERE {pair_filter})
        QUALIFY neighbor_rank <= {k if isinstance(k, int) else "own_k"})"""


def _density_ctes(edges_sql: str, eps: float) -> str:
    return f"""
        graph AS MATERIALIZED {edges_sql},
        reach AS (SELECT grp, id, count(*) size, max(dist) k_distance FROM graph GROUP BY ALL),
        density AS MATERIALIZED (
            SELECT e.grp, e.id, 1 / ({eps} + avg(greatest(dist, k_distance))) AS lrd
            FROM graph e JOIN reach r ON r.grp = e.grp AND r.id = e.neighbor_id GROUP BY ALL)"""


def scores(points: str, k: int | str, eps: float = 0.0, **kwargs: str) -> str:
    """Build a subquery that adds ``size, k_distance, lrd, lof`` to ``points``.

    ``kwargs`` are passed to :func:`edges`.
    """
    return f"""(
        WITH source AS MATERIALIZED {points}, {_density_ctes(edges("source", k, **kwargs), eps)},
        around AS (
            SELECT e.grp, e.id, avg(lrd) AS neighbor_lrd
            FROM graph e JOIN density d ON d.grp = e.grp AND d.id = e.neighbor_id GROUP BY ALL)
        SELECT source.*, size, k_distance, lrd, neighbor_lrd / lrd AS lof FROM source
        LEFT JOIN reach USING (grp, id) LEFT JOIN density USING (grp, id)
        LEFT JOIN around USING (grp, id))"""


def novelty_scores(queries: str, points: str, k: int, eps: float) -> str:
    """Build a subquery scoring ``queries`` against ``points``, adding ``nearest_id, lrd, lof``."""
    return f"""(
        WITH source AS MATERIALIZED {points}, asked AS MATERIALIZED {queries},
        {_density_ctes(edges("source", k), eps)},
        around AS (
            SELECT e.grp, e.id, arg_min(neighbor_id, neighbor_rank) AS nearest_id,
                1 / ({eps} + avg(greatest(dist, k_distance))) AS lrd, avg(d.lrd) AS neighbor_lrd
            FROM {edges("source", k, queries="asked")} e
            JOIN reach r ON r.grp = e.grp AND r.id = e.neighbor_id
            JOIN density d ON d.grp = e.grp AND d.id = e.neighbor_id GROUP BY ALL)
        SELECT asked.*, nearest_id, lrd, neighbor_lrd / lrd AS lof
        FROM asked LEFT JOIN around USING (grp, id))"""
