"""Small tables of edge-case rows. All data, including the malformed text, is synthetic.

Each table is skewed: one key, position or value accounts for about a third of the rows.
"""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from straypoint.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
START = datetime.datetime(1969, 12, 30, tzinfo=datetime.UTC)
INVALID_POSITIONS = [(None, 1.0), (2.0, None), (NAN, 3.0), (4.0, INF), (-INF, -INF)]
ALL_SCHEMAS = SCHEMAS | {
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,"
        " p_retailprice double"
    ),
    "events": "event_id bigint, user_id bigint, event_type string, value double",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}

EDGE_CASE_POINT_LINES = [
    *(
        "",
        "   ",
        "x,y",
        "1,2,3",
        "7",
        "1;2",
        "1,,2",
        ",",
        '"1","2"',
        "1\t,2",
        "1d,2",
        "0x10,2",
    ),
    *(
        "NaN,1",
        "1,-Infinity",
        "+Infinity,1",
        "1e999,0",
        "nan,1",
        "１２,3",
        "−1,2",
        "1,2\r",
    ),
    *(" 1.5 , +2e0 ", "5.,.5", "-0,0", "1E-400,3", ",".join(["1"] * 1500)),
]
EDGE_CASE_SCORE_LINES = [
    *(
        "",
        "ID,SCORE",
        "7",
        "7,",
        ",1.5",
        "7,1,2",
        "7.5,2",
        "-7,2",
        "7,n/a",
        "7,-Infinity",
        "7,1f",
    ),
    *(
        "1234567890123456789,2",
        " 003 , 1.2 ",
        "((6),(1.0))",
        "9,1e999",
        "12,-1e999",
        "15,-0.0",
    ),
    *("18,0.125", "21,-0.125", "24,1e12", "999999,3"),
]
EDGE_CASE_NEIGHBOR_LINES = [
    *(
        "",
        "  ",
        "5[]",
        "5[(6,1.0)",
        "5[(6,1.0),]",
        "5[(6,-1.0)]",
        "5[(6,1e999)]",
        "5[(6, 1)]",
    ),
    *(
        "5[(6,NaN)]",
        "[(6,1.0)]",
        "007[(08,.5),(9,2.)]",
        "900[(901,0)]",
        "901[(900,0.0)]",
    ),
    *("902[(900,1.5)]", "903[(777,1.0)]", "904[(903,1.0)]", "905[(905,0.0)]"),
    "1[" + ",".join(f"({n},{n}.5)" for n in range(3000)) + "]",
]


def write_tables(output_dir: Path, limit: int | None = None) -> str:
    """Write the first ``limit`` rows of each table as Parquet. Requires an active Spark session."""
    for name, rows in _generate_tables(random.Random(7)).items():
        schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[name]))
        rows = rows[:limit]
        random.Random(name).shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    positions = _generate_positions(rng, 420)
    ids = [3 * n for n in range(len(positions) - 2)] + [-5, 2**40]
    points = [(point_id, *coords) for point_id, coords in zip(ids, positions)]
    return {
        "points": points
        + [(2**41 + n, *coords) for n, coords in enumerate(INVALID_POSITIONS)],
        "point_lines": _generate_point_lines(rng),
        "score_lines": _generate_score_lines(rng, [*ids, 2**41]),
        "neighbor_lines": _generate_neighbor_lines(rng),
        "probes": _generate_probes(rng),
        "point_edits": _generate_edits(rng, ids),
        "point_reviews": _generate_reviews(rng, points),
        "feed_vectors": _generate_feed_vectors(rng),
        "feeds": [
            (1, "busy", 3, 10, 0.1),
            (2, None, 1, None, None),
            (3, "wide", 30, 0, 0.6),
            (4, "stuck", 2, 3, 0.5),
            (5, "single", 2, 5, 0.1),
            (6, "pair", 4, 2**31 - 1, NAN),
            (7, "silent", 2, 5, 0.1),
        ],
        "tag_sets": _generate_tag_sets(rng),
        "cluster_specs": [
            (4, "disc", 10.0, 10.0, 5.0, 150),
            (2, "blob", -3.0, 8.0, 0.3, 200),
            (9, "disc", 100.0, 100.0, 20.0, 70),
            (1, "disc", 110.0, 5.0, 1.0, 1),
            (3, "blob", 0.0, 0.0, 2.0, 1),
            (5, "blob", 0.0, 0.0, 2.0, 12),
            *(
                (20 + n, "disc", 0.0, 0.0, invalid, 5)
                for n, invalid in enumerate((0.0, NAN, INF, None))
            ),
            (30, None, 0.0, 0.0, 1.0, 5),
            (31, "blob", NAN, 0.0, 1.0, 5),
            (32, "blob", 0.0, 0.0, 1.0, -1),
        ],
        "view_boxes": [
            (1, None, None, None, None),
            (2, 0.0, 45.0, 0.0, 45.0),
            (3, 41.0, 44.0, None, 43.0),
            (4, 50.0, 10.0, 0.0, 100.0),
            (5, NAN, 100.0, None, None),
            (6, None, NAN, None, None),
            (7, -INF, INF, -1e-9, 1e-9),
            (8, 5000.0, None, 5000.0, 6000.0),
        ],
        "embeddings": _generate_embeddings(rng),
        "part": [
            (
                n,
                f"part {n}",
                "brand",
                None,
                n % 4 or None,
                900 + n % 70 / 10 if n % 31 else NAN,
            )
            for n in range(1, 300)
        ],
        "events": _generate_events(rng),
        "weighted_points": [
            (
                site_id,
                *coords,
                rng.choice([*[1] * 30, 2, 2, 3, 7, 49, 50, 51, 2**62, 0, -1, None]),
            )
            for site_id, coords in enumerate(
                _generate_positions(rng, 150) + INVALID_POSITIONS
            )
        ],
        "orders": [(n, n % 100 if n != 7 else None) for n in range(160)],
        "lineitem": _generate_line_items(rng),
    }


def _generate_line_items(rng: random.Random) -> list[tuple]:
    quantities = [*range(1, 9), *range(1, 9), 0.1, 0.0, -3.0, NAN, INF, None]
    part_keys = [*range(60), *[0] * 30, 2**40, None]
    rows = [
        (rng.randrange(70), rng.choice(part_keys), rng.choice(quantities))
        for _ in range(400)
    ]
    rows += [(order_key, 5, 2.0) for order_key in range(70, 95)] + [
        (95, 5, 2.0),
        (95, 5, -2.0),
    ]
    return rows + rows[:40] + [(101, 3, 1.0), (999, 3, 1.0)]


def _generate_positions(rng: random.Random, count: int) -> list[tuple[float, float]]:
    positions = [(rng.choice((0.0, -0.0)), 0.0) for _ in range(count // 3)]
    positions += [(40.0 + n % 7, 40.0 + n // 7) for n in range(count // 7)]
    positions += [(110.0, 5.0)] * 4 + [
        (0.5, 0.5),
        (1e9, -1e9),
        (5.0, 100.0),
        (70.0, 20.0),
    ]
    positions += [
        (rng.uniform(-50, 150), rng.uniform(-50, 150)) for _ in range(count // 10)
    ]
    positions += [
        (rng.gauss(90, 3), rng.gauss(90, 3)) for _ in range(count - len(positions))
    ]
    rng.shuffle(positions)
    return positions


def _hours_after_start(hours: float) -> datetime.datetime:
    return START + datetime.timedelta(hours=hours)


def _assign_lines_to_files(rng: random.Random, lines: list[str]) -> list[tuple]:
    file_names = ["a", "a", "a b", "B", "é", "_x/y"]
    return [(rng.choice(file_names), 2 * i, line) for i, line in enumerate(lines)]


def _generate_point_lines(rng: random.Random) -> list[tuple]:
    return _assign_lines_to_files(
        rng,
        [f"{x!r},{y!r}" for x, y in _generate_positions(rng, 240)]
        + EDGE_CASE_POINT_LINES,
    )


def _generate_score_lines(rng: random.Random, ids: list[int]) -> list[tuple]:
    def generate_score() -> str:
        edge_case = rng.choice(["1.2", "1.5", "NaN", "Infinity", "1.0E-4", "3.1E10"])
        return rng.choice(
            ["1.0", "1.0", edge_case, *(repr(rng.uniform(0.8, 2)) for _ in range(3))]
        )

    runs = {
        "current": [
            f"{n},{generate_score()}" for n in ids + ids[:30] + [30] * 200 if n != 60
        ],
        "legacy": [f"({n},{generate_score()})" for n in ids[10:]],
        "by_line": [
            line for n in range(0, 300, 2) for line in (f"{n},{generate_score()}", "")
        ],
        "Current": [],
        "a/b=c 100%+": [],
        "": [],
    }
    rows = [
        (run, *row)
        for run in runs
        for row in _assign_lines_to_files(rng, runs[run] + EDGE_CASE_SCORE_LINES)
    ]
    return rows + [("headers only", "a", 0, "ID,SCORE")]


def _generate_neighbor_lines(rng: random.Random) -> list[tuple]:
    def generate_line(point_id: int) -> str:
        neighbor_ids = [0, 0, *(rng.randrange(60) for _ in range(4))]
        return (
            f"{point_id}["
            + ",".join(f"({n},{rng.randrange(9) / 4})" for n in neighbor_ids)
            + "]"
        )

    return _assign_lines_to_files(
        rng,
        [generate_line(n) for n in [*range(60)] * 2 + [3] * 60]
        + EDGE_CASE_NEIGHBOR_LINES,
    )


def _generate_probes(rng: random.Random) -> list[tuple]:
    probes = [
        (*coords, _hours_after_start(rng.uniform(0, 96)))
        for coords in _generate_positions(rng, 90) + INVALID_POSITIONS
    ]
    probes += [
        (-250.0, 300.0, _hours_after_start(hours))
        for hours in [50, 52, 54.0001, 60] * 15 + [51, 53]
    ]
    probes += [(500.0, 500.0, None), (2e15, 0.0, _hours_after_start(1))]
    rows = [(probe_id, *probe) for probe_id, probe in enumerate(probes)]
    return rows + rows[::9]


def _generate_edits(rng: random.Random, ids: list[int]) -> list[tuple]:
    target_ids = (
        rng.sample(ids, 30) * 2 + [ids[0]] * 35 + [10_001, 10_002, 10_003, 10_004] * 2
    )
    rng.shuffle(target_ids)
    positions = _generate_positions(rng, 60) + INVALID_POSITIONS
    rows = []
    for edit_id, point_id in enumerate(target_ids):
        is_delete = rng.random() < 0.3
        position = (None, None) if is_delete else rng.choice(positions)
        rows.append(
            (
                edit_id,
                point_id,
                is_delete,
                *position,
                _hours_after_start(rng.randrange(4)),
            )
        )
    return rows + rows[::10]


def _generate_reviews(rng: random.Random, points: list[tuple]) -> list[tuple]:
    def generate_label(x: float, y: float) -> bool | None:
        is_outlier = (
            min(math.dist((x, y), center) for center in ((0, 0), (43, 44), (90, 90)))
            > 8
        )
        return rng.choices([is_outlier, not is_outlier, None], [17, 1, 2])[0]

    reviewed = (
        points + rng.choices(points, k=40) + points[:1] * 200 + [(777_777, 0.0, 0.0)]
    )
    return [
        (review_id, point_id, generate_label(x, y))
        for review_id, (point_id, x, y) in enumerate(reviewed)
    ]


def _generate_feed_vectors(rng: random.Random) -> list[tuple]:
    def sample_noise(*scales: float) -> list[float]:
        return [round(rng.gauss(0, 64)) * scale for scale in scales]

    vectors = [(1, sample_noise(100, 1, 0.25)) for _ in range(260)] + [
        (1, [0.1, 0.1, 0.1])
    ] * 140
    vectors += [(2, sample_noise(1)) for _ in range(90)] + [
        (3, sample_noise(*[1] * 29, 0)) for _ in range(80)
    ]
    vectors += [(4, [0.1, 0.7])] * 25 + [
        (5, [1.0, 2.0]),
        (6, [1.0] * 4),
        (6, [2.0] * 4),
    ]
    vectors += [
        (None, [1.0]),
        (99, [1.0]),
        (2, None),
        (2, []),
        (2, [None]),
        (2, [1.0] * 2048),
    ]
    vectors += [(1, [NAN, 1.0, 1.0]), (1, [1.0, -INF, None])]
    rows = []
    for vector_id, (feed_id, features) in zip(
        rng.sample(range(10**6), len(vectors)), vectors
    ):
        hour = rng.randrange(0, 96, 2)
        received_at = _hours_after_start(hour + rng.choice([0, 0, 0, 0, -1, 6, 8, 40]))
        observed_at = _hours_after_start(hour) if rng.random() < 0.97 else None
        rows.append((vector_id, feed_id, observed_at, received_at, features))
    return rows + rows[::25]


def _generate_events(rng: random.Random) -> list[tuple]:
    event_types = ["view", "View", "view ", "é", "", None]
    values = [0.25, 1.5, 8.0, 40.0, NAN, INF, None]
    user_ids = [None, *range(1, 40)]
    rows = [
        (n // 2, *map(rng.choice, (user_ids, event_types, values))) for n in range(600)
    ]
    return rows + rows[::7] + [(1000 + n, 7, "view", 1.5) for n in range(300)]


def _generate_tag_sets(rng: random.Random) -> list[tuple]:
    tag_groups = [[f"{prefix}{n}" for n in range(12)] for prefix in "abc"]
    tag_sets = [
        rng.sample(rng.choice(tag_groups), rng.randrange(2, 9)) for _ in range(120)
    ]
    tag_sets += [["a1", "a2", "b3"]] * 100
    tag_sets += [["common", f"own{n}", *tag_sets[n][: n % 3]] for n in range(70)]
    tag_sets += [
        None,
        [],
        [],
        [None],
        [""],
        ["", ""],
        ["A1", "a1 ", "a1", "a1", None],
        ["alone"],
    ]
    tag_sets += [["é"], ["é"], [f"long{n}" for n in range(600)] + ["a1"]]
    tag_sets += [[f"long{n}" for n in range(50, 620)]]
    return list(zip(rng.sample(range(10**4), len(tag_sets)), tag_sets))


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    centers = [[rng.gauss(0, 3) for _ in range(64)] for _ in range(6)]
    vectors = [
        [value + rng.gauss(0, 1) for value in rng.choice(centers)] for _ in range(220)
    ]
    vectors += [vectors[0]] * 100 + [[2 * value for value in vectors[1]], [0.0] * 64]
    vectors += [None, [], [1.0] * 63, [NAN] * 64, [None] * 64]
    return [
        (n, v, 7 if n == 5 else rng.choice([0, 1, None])) for n, v in enumerate(vectors)
    ]
