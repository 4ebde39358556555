"""Tests that each job with a SQL specification returns the same result as that query."""

import sys

import pytest

from straypoint.__main__ import find_jobs
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_tables

JOBS = find_jobs()
SPECIFICATIONS = {
    name: query
    for name, job in sorted(JOBS.items())
    if (query := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}


def assert_job_matches_sql(spark, name, tables_dir):
    result_df = JOBS[name](spark, tables_dir)
    assert_matches_sql(result_df, tables_dir, SPECIFICATIONS[name])


@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_matches_sql_on_edge_case_rows(spark, odd_tables, name):
    assert_job_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize("name", ["inspect_score_regions", "top_embedding_outliers"])
def test_matches_sql_on_sample_tables(spark, sample_tables, name):
    assert_job_matches_sql(spark, name, sample_tables)


@pytest.mark.parametrize(
    "name",
    [
        "abod_scores",
        "box_outlier_summary",
        "density_clusters_and_noise",
        "lof_cosine_per_label",
        "lof_jaccard",
        "score_table_rows",
    ],
)
def test_matches_sql_with_large_table_plans(spark, odd_tables, tiny_limits, name):
    assert_job_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize("n_rows", [0, 1])
@pytest.mark.parametrize(
    "name",
    [
        "density_clusters_and_noise",
        "lof_ties_included",
        "predict_contamination",
        "rank_lof_and_abod",
    ],
)
def test_matches_sql_on_nearly_empty_tables(spark, tmp_path, name, n_rows):
    assert_job_matches_sql(spark, name, write_tables(tmp_path, n_rows))
