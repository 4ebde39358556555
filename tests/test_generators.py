import numpy as np
from numpy.testing import assert_allclose

from straypoint.jobs import point_files
from straypoint.operators.lof import SMOOTHING
from straypoint.sources.generators import generate_points
from straypoint.sources.point_files import read_table
from straypoint.sources.tables import SCHEMAS
from tests import brute_force
from tests.conftest import session_settings

MEDIAN_RADIUS = {"disc": 0.70711, "blob": 1.17741}


def test_shapes_match_expected_distributions_regardless_of_partitioning(spark):
    rows = [(1, "disc", 5.0, -5.0, 2.0, 20_000), (2, "blob", 5.0, -5.0, 2.0, 20_000)]
    specs = spark.createDataFrame(rows, SCHEMAS["cluster_specs"])

    def generate_sorted(seed):
        return generate_points(specs, seed).orderBy("spec_id", "point_no").toArrow()

    points = generate_sorted(seed=1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert generate_sorted(seed=1) == points
    assert generate_sorted(seed=2)["x"] != points["x"]
    assert abs(np.corrcoef(points["x"].to_numpy().reshape(2, -1))[0, 1]) < 0.03
    for shape, cluster in points.to_pandas().groupby("shape"):
        radius = np.hypot(cluster.x - 5, cluster.y + 5) / 2
        median_splits = cluster.x > 5, cluster.y > -5, radius < MEDIAN_RADIUS[shape]
        assert cluster.point_no.tolist() == list(range(20_000))
        assert_allclose(np.mean(median_splits, axis=1), 0.5, atol=0.015)
        assert (radius.max() <= 1) == (shape == "disc")


def test_writes_points_only_for_valid_specs(spark, odd_tables, tmp_path):
    points = point_files.generate_point_files(spark, odd_tables, str(tmp_path))
    counts = dict(points.groupBy("spec_id").count().collect())
    assert counts == {1: 1, 2: 200, 3: 1, 4: 150, 5: 12, 9: 70}
    written = read_table(spark, f"{tmp_path}/points", "x double, y double")
    assert sorted(written.collect()) == sorted(points.select("x", "y").collect())


def test_pipeline_scores_generated_points(spark, odd_tables, tmp_path):
    scores = point_files.generate_and_score(spark, odd_tables, str(tmp_path))
    scores = scores.orderBy("id").toPandas()
    assert scores.id.tolist() == list(range(221))
    assert scores.spec_id.tolist() == [1] + [4] * 150 + [9] * 70
    assert_allclose(scores.lof, brute_force.lof(scores[["x", "y"]], 50))
    indexed = read_table(spark, f"{tmp_path}/indexed", "id bigint, x double, y double")
    assert indexed.orderBy("id").toPandas().equals(scores[["id", "x", "y"]])


def test_each_blob_is_scored_and_flagged_independently(spark, odd_tables):
    flagged = (
        point_files.generate_blobs_and_flag(spark, odd_tables)
        .orderBy("point_no")
        .toPandas()
    )
    blobs = dict(list(flagged.groupby("spec_id")))
    assert blobs[3].lof.isna().all() and not blobs[3].is_outlier.any()
    for blob in (blobs[2], blobs[5]):
        lof = brute_force.lof(blob[["x", "y"]], 20, SMOOTHING)
        assert_allclose(blob.lof, lof)
        assert (
            blob.is_outlier == (lof.round(9) > np.quantile(lof, 0.97).round(9))
        ).all()
