"""Tests for text sources, sinks and file-based jobs. All malformed lines are synthetic."""

import math

import pytest

from straypoint.__main__ import main
from straypoint.jobs import neighbor_files, point_files, scoring
from straypoint.sources.neighbor_files import read_neighbor_lists, write_neighbor_lists
from straypoint.sources.point_files import read_points, write_points
from straypoint.sources.score_files import read_scores, write_scores
from straypoint.sources.text import read_lines
from tests.conftest import session_settings
from tests.frames import create_points_df, values

EXPECTED_LOF = [11 / 12, 6 / 5, 11 / 12, 11 / 6, 9 / 2]


def write_files(directory, files):
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text("".join(f"{line}\n" for line in lines))
    return str(directory)


def read_output_lines(directory):
    return sorted(
        line
        for path in directory.glob("part-*")
        for line in path.read_text().splitlines()
    )


@pytest.fixture
def points_dir(tmp_path):
    files = {
        "b.csv": ["7,0", "1,NaN", " 2e1 , +0 "],
        "a.csv": ["x,y", "0,0", "1,0", "3,0\r"],
    }
    return write_files(tmp_path / "points", files)


@pytest.fixture
def runs_dir(tmp_path):
    files = {
        "run_name=new/1.txt": ["ID,SCORE", "1,0.5", "2,1.0", "", "3,NaN"],
        "run_name=new/2.txt": ["1,7", "1,Infinity", "1,", "5,2"],
        "run_name=old/1.txt": ["(1,0.9)", "(2,4.5)"],
    }
    return write_files(tmp_path / "runs", files)


def test_positions_follow_file_name_and_line_order_across_splits(spark, tmp_path):
    files = {
        "a b": range(300),
        "a!": range(300, 8700),
        "a+": [],
        "é": range(8700, 9000),
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        lines = (
            read_lines(spark, write_files(tmp_path, files))
            .orderBy("position")
            .collect()
        )
    assert [(row.position, row.line_text) for row in lines] == [
        (n, str(n)) for n in range(9000)
    ]
    assert [row.line_no for row in lines] == [*range(300), *range(8400), *range(300)]


def test_points_scores_and_neighbor_lists_round_trip(spark, tmp_path):
    positions = [[5e-324, -1.7976931348623157e308, 0.1 + 0.2], [2e23, 1e-4, -0.0]] * 20
    write_points(
        create_points_df(spark, positions).repartition(3), f"{tmp_path}/points"
    )
    assert (
        values(read_points(spark, f"{tmp_path}/points", dims=3), "features")
        == positions
    )

    scores = [math.inf, math.nan, 1 / 3, None]
    scores_df = spark.createDataFrame(list(enumerate(scores)), "id bigint, lof double")
    write_scores(scores_df, "lof", f"{tmp_path}/scores")
    assert repr(values(read_scores(spark, f"{tmp_path}/scores"), "score")) == repr(
        scores[:3]
    )

    neighbor_rows = [(-(2**63), [2**63 - 1, 0], [1e-300, math.inf]), (1, [], [])]
    schema = "id bigint, neighbor_ids array<bigint>, distances array<double>"
    write_neighbor_lists(
        spark.createDataFrame(neighbor_rows, schema), f"{tmp_path}/lists"
    )
    assert (
        sorted(read_neighbor_lists(spark, f"{tmp_path}/lists", strict=False).collect())
        == neighbor_rows
    )


def test_writer_does_not_overwrite_by_default(spark, points_dir):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_points(create_points_df(spark, [1]), points_dir)


def test_score_point_files_writes_all_stages_and_overwrites_stale_output(
    spark, points_dir, tmp_path
):
    output = tmp_path / "output"
    write_files(output, {"lof/part-stale": ["99,1.0"], "notes.txt": ["not a result"]})
    scores_df = point_files.score_point_files(spark, points_dir, str(output), k=2)

    assert values(scores_df, "lof") == pytest.approx(EXPECTED_LOF)
    assert read_output_lines(output / "kneighbors")[0] == "1[(1,0.0),(2,1.0),(3,3.0)]"
    assert read_output_lines(output / "reverse")[-2:] == [
        "4[(4,0.0),(6,13.0)]",
        "6[(6,0.0)]",
    ]
    for stage, expected_last in (
        ("lrd", 1 / 15),
        ("averagelrd", 9 / 2),
        ("lof", 135 / 2),
    ):
        values_by_id = dict(
            line.split(",") for line in read_output_lines(output / stage)
        )
        assert list(values_by_id) == list("12346") and float(
            values_by_id["6"]
        ) == pytest.approx(expected_last)
    quarantined_rows = (
        spark.read.parquet(str(output / "quarantine")).orderBy("file_name").collect()
    )
    assert [(row.file_name[-5:], *row[1:]) for row in quarantined_rows] == [
        ("a.csv", 0, "x,y", "not_numeric"),
        ("b.csv", 1, "1,NaN", "not_finite"),
    ]
    assert (output / "notes.txt").exists()


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"on_invalid": "error"}, "not a valid"),
        ({"on_invalid": "fix"}, "one of"),
        ({"k": 0}, "k "),
    ],
)
def test_score_point_files_raises_on_invalid_input_or_options(
    spark, points_dir, tmp_path, options, message
):
    with pytest.raises(ValueError, match=message):
        point_files.score_point_files(
            spark, points_dir, f"{tmp_path}/output", **options
        )


def test_cli_extracts_anomalies(spark, points_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("straypoint.__main__.get_session", lambda: spark)
    result_path = f"{tmp_path}/result"
    options = [
        "--input-dir",
        points_dir,
        "--k",
        "2",
        "--share",
        "0.1",
        "--result",
        result_path,
    ]
    main(["extract_anomalies", *options])
    assert spark.read.parquet(result_path).collect() == [
        pytest.approx((6, 20, 0, 4.5, 3.433333))
    ]


def test_scores_are_joined_to_lines_by_position(spark, points_dir, runs_dir):
    joined_df = point_files.overlay_scores(spark, points_dir, runs_dir, "old")
    assert sorted(joined_df.collect()) == [(1, 0, 0, 0.9), (2, 1, 0, 4.5)]


def test_scoring_resumes_from_shards_and_reuses_completed_stages(spark, tmp_path):
    shards = {
        "east/0": [
            "0[(0,0.0),(1,1.5),(3,7)]",
            "1[(0,1),(2,2)]",
            "2[(0,3),(1,2)]",
            "3[(2,4),(1,",
        ],
        "west/0": [
            "0[(2,3),(1,1)]",
            "3[(2,4),(1,6)]",
            "4[(3,13),(2,17)]",
            "5[(9,1)]",
            "6[(5,2)]",
        ],
    }
    neighbors_dir = write_files(tmp_path / "lists", shards)
    output = tmp_path / "output"
    initial_df = neighbor_files.resume_scoring(spark, neighbors_dir, str(output), k=2)
    assert values(initial_df, "lof") == pytest.approx([*EXPECTED_LOF, None, None])
    assert values(initial_df, "lrd")[5:] == [None, 0.5]

    initial_files = {
        stage: set((output / stage).glob("part-*")) for stage in ("edges", "lrd", "lof")
    }
    (output / "lof" / "_SUCCESS").unlink()
    resumed_df = neighbor_files.resume_scoring(spark, neighbors_dir, str(output), k=2)
    assert values(resumed_df, "lof") == pytest.approx([*EXPECTED_LOF, None, None])
    reused_stages = [
        stage
        for stage in initial_files
        if initial_files[stage] == set((output / stage).glob("part-*"))
    ]
    assert reused_stages == ["edges", "lrd"]

    changed_k_df = neighbor_files.resume_scoring(spark, neighbors_dir, str(output), k=1)
    assert values(changed_k_df, "lof")[:5] == pytest.approx([1, 1, 2, 2, 13 / 4])
    write_files(tmp_path / "lists", {"west/1": ["9[(5,1)]"]})
    changed_input_df = neighbor_files.resume_scoring(
        spark, neighbors_dir, str(output), k=1
    )
    assert values(changed_input_df, "lof")[5:] == pytest.approx([1, 2, 1])


def test_folders_are_validated_indexed_and_audited(spark, points_dir, tmp_path):
    report_df = point_files.validate_point_folder(spark, points_dir, str(tmp_path))
    assert values(report_df, "first_bad_line", "file_name") == [0, 1]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert values(quarantine_df, "line_text", "file_name") == ["x,y", "1,NaN"]

    indexed_df = point_files.index_point_folder(spark, points_dir, str(tmp_path))
    assert values(indexed_df, "line_no") == [1, 2, 3, 0, 2]
    assert read_output_lines(tmp_path / "indexed")[-1] == "6,20.0,0.0"

    neighbors_dir = write_files(
        tmp_path / "lists", {"east/0": ["0[(1,2),(7,1)]", "", "1[(0,", "1[]"]}
    )
    assert neighbor_files.audit_neighbor_folder(spark, neighbors_dir).first()[1:] == (
        1,
        2,
        1,
        1,
        2,
        1,
    )


def test_reconciles_run_with_input(spark, points_dir, tmp_path):
    files = {
        "0": ["0,1", "1,1.5", "2,NaN", "3,1"],
        "1": ["(2,NaN)", "3,2", "6,1", "7,1"],
    }
    scores_dir = write_files(tmp_path / "run", files)
    discrepancies_df = point_files.reconcile_run_folders(spark, points_dir, scores_dir)
    assert sorted(
        discrepancies_df.select("id", "problem", "n_scores", "line_no").collect()
    ) == [
        (0, "not_a_point", 1, 0),
        (2, "repeated", 2, 2),
        (3, "conflicting", 2, 3),
        (4, "unscored", 0, 0),
        (7, "no_line", 1, None),
    ]


def test_non_finite_vectors_are_quarantined_or_raise(spark, tmp_path, tiny_limits):
    points_df = create_points_df(spark, [0] * 200 + [1, math.inf])
    with pytest.raises(ValueError, match="not a valid point"):
        scoring.score_vectors(points_df, str(tmp_path), on_invalid="error")
    assert scoring.score_vectors(points_df, str(tmp_path)).count() == 201
    assert spark.read.parquet(f"{tmp_path}/quarantine").collect() == [(201, [math.inf])]
    # Even a point with high in-degree is written as one line: itself first, the farthest last.
    reverse_neighbors = dict(
        line.split("[") for line in read_output_lines(tmp_path / "reverse")
    )
    assert len(reverse_neighbors) == len(read_output_lines(tmp_path / "reverse")) == 201
    assert reverse_neighbors["1"].startswith("(1,0.0),(0,0.0),") and reverse_neighbors[
        "1"
    ].endswith(",(200,1.0)]")
