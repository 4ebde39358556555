"""Incrementally update LOF scores from a stream of point inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from straypoint.jobs import sql
from straypoint.operators import stored_cells
from straypoint.operators.changes import (
    as_changes,
    neighborhood_reach,
    rescore_changes,
    score_with_lists,
    split_overgrown,
    winning_edits,
)
from straypoint.operators.lof import SMOOTHING
from straypoint.operators.stored_cells import StoredCells
from straypoint.plans.joins import join_within_groups, lookup_join
from straypoint.plans.scratch import (
    materialize,
    materialize_counted,
    new_folder,
    scratch_scope,
)
from straypoint.plans.skipping import build_skipping_filter
from straypoint.sources.keyed_table import KeyedTable
from straypoint.sources.tables import Tables
from straypoint.streaming.job import StreamJob

_SCORES_SCHEMA = (
    "id bigint, cell int, features array<double>, neighbor_ids array<bigint>,"
    " distances array<double>, k_distance double, lrd double, lof double"
)
_DIRECTORY_SCHEMA = "id bigint, block bigint, features array<double>, edited_at timestamp, edit_id bigint"
# Query the ID index by blocks of IDs, since a skipping filter can list only a limited number of values.
_BLOCK_EXPR = "shiftright(id, 12) AS block"


class IncrementalScores(StreamJob):
    """Keep ``scores`` equal to a full rescore of the edited points, upserting only changed rows.

    Scores are sorted by cell, and a batch of any size reads only the cells near its edits. A cell
    is split when it doubles in size. An ID index (``_directory``) provides each edited point's
    previous position. It stores coordinates rather than cells, so cell splits do not affect it.

    The index retains each point's latest edit timestamp even after a delete, as a tombstone, so a
    late-arriving older edit cannot undo it. The initial ``points`` are scored on the first run only.
    """

    def __init__(self, spark: SparkSession, folder: str, points: DataFrame, k: int = 5):
        super().__init__(spark, folder)
        self.k = k
        self.scores = KeyedTable(
            spark, f"{folder}/scores", _SCORES_SCHEMA, ["id"], sorted_by=["cell"]
        )
        self._cells = KeyedTable(spark, f"{folder}/cells", stored_cells.SCHEMA, [])
        self._directory = KeyedTable(
            spark, f"{folder}/directory", _DIRECTORY_SCHEMA, ["id"], ["block"]
        )
        if self._cells.last_version() < 1:
            with scratch_scope(spark):
                self._score_first(points.select("id", "features"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 2
        edits, n_edits = materialize_counted(self._newer_edits(batch, version))
        if not n_edits:
            return
        changes = edits.select("id", "features")
        old_points = edits.selectExpr("id", "previous AS features").dropna()
        old_scores = self.scores.read(before=version)
        old_cells = self._load_cells(before=version)
        rescored, cells = rescore_changes(
            old_scores, changes, old_cells, self.k, SMOOTHING, old_points
        )
        if oversized := cells.overgrown(old_cells):
            changed_ids = changes.select("id")
            rescored, cells = split_overgrown(
                old_scores, rescored, changed_ids, cells, oversized, self.k
            )
        self._save_cells(cells, version)
        self.scores.upsert(
            rescored, deleted=changes.filter("features IS NULL"), version=version
        )
        self._directory.upsert(edits, version=version)

    def report(self) -> DataFrame:
        """Return the coordinates and scores of each current point."""
        return self.scores.read().selectExpr(
            "id AS point_id", "features[0] AS x", "features[1] AS y", "lrd", "lof"
        )

    def _score_first(self, points: DataFrame) -> None:
        """Compute the initial scores, saving cell boundaries first so that a restart reuses them."""
        self._save_cells(StoredCells.cut(points, self.k), version=0)
        cells = self._load_cells(before=1)
        self.scores.replace(
            materialize(score_with_lists(points, cells, self.k, SMOOTHING)), 1
        )
        self._directory.replace(
            points.selectExpr("*", _BLOCK_EXPR, "NULL edited_at", "NULL edit_id"), 1
        )
        self._save_cells(
            cells.measured(self.scores.read(), neighborhood_reach(self.k), None), 1
        )

    def _load_cells(self, before: int) -> StoredCells:
        return StoredCells.from_row(self._cells.read(before).toArrow())

    def _save_cells(self, cells: StoredCells, version: int) -> None:
        cells_df = self.spark.createDataFrame(cells.to_row(), stored_cells.SCHEMA)
        self._cells.replace(cells_df, version)

    def _newer_edits(self, batch: DataFrame, version: int) -> DataFrame:
        """Return each point's latest change and ``previous`` position, dropping stale edits."""
        edits = as_changes(winning_edits(batch)).selectExpr("*", _BLOCK_EXPR)
        edits, n_edits = materialize_counted(edits)
        existing = self._directory.read(before=version).filter(
            build_skipping_filter(edits, "block")
        )
        existing = lookup_join(
            existing, edits.select("id"), ["id"], table_rows=n_edits
        ).selectExpr(
            "id", "features AS previous", "struct(edited_at, edit_id) AS applied"
        )
        is_newer = "applied.edit_id IS NULL OR (edited_at, edit_id) > applied"
        return (
            join_within_groups(edits, existing, ["id"], how="left")
            .filter(is_newer)
            .drop("applied")
        )


def stream_incremental_lof(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update LOF scores from streamed inserts, updates and deletes, and return the final scores."""
    tables = Tables(spark, tables_dir)
    job = IncrementalScores(
        spark, output_dir or new_folder(spark, "output"), tables.points()
    )
    job.backfill(tables.read("point_edits"), arrival=col("edit_id"))
    return job.report()


STREAM_INCREMENTAL_LOF_SQL = f"""
SELECT id AS point_id, x, y, lrd, lof FROM {sql.scores(sql.EDITED_POINTS, 5, SMOOTHING)}"""
