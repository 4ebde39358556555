"""Streaming top-N ranking of score files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from straypoint.plans.ordering import top_rows
from straypoint.sources.keyed_table import KeyedTable
from straypoint.sources.score_files import parse_valid_scores, watch_score_runs
from straypoint.streaming.job import StreamJob


class TopScores(StreamJob):
    """Maintains each run's top ``n`` IDs by peak score in the ``top`` table.

    Peak scores never decrease, so an evicted ID can only re-enter when it gets a new record.
    The stored ranking is therefore the only state required.
    """

    def __init__(self, spark: SparkSession, output_dir: str, n: int = 100):
        super().__init__(spark, output_dir)
        self.n = n
        schema = "run_name string, id bigint, peak_score double, score_rank int"
        self.top = KeyedTable(spark, f"{output_dir}/top", schema, ["run_name", "id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_valid_scores(stream).selectExpr(
            "run_name", "id", "score AS peak_score"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        peak_scores = (
            batch.filter("NOT isnan(peak_score)")
            .unionByName(self.top.read(before=batch_id).drop("score_rank"))
            .groupBy("run_name", "id")
            .agg(F.max("peak_score").alias("peak_score"))
        )
        top_scores = top_rows(
            peak_scores, self.n, [desc("peak_score"), "id"], "score_rank", ["run_name"]
        )
        self.top.replace(top_scores, version=batch_id)


def update_top_scores(
    spark: SparkSession,
    runs_dir: str,
    output_dir: str,
    n: int = 100,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Process score files added since the last call and return the top ``n`` IDs per run."""
    job = TopScores(spark, output_dir, n)
    job.catch_up(watch_score_runs(spark, runs_dir, files_per_batch))
    return job.top.read()
