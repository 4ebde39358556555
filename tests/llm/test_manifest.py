import pytest
from pyspark.sql.functions import expr, lit

from straypoint.llm.manifest import (
    audit_rows,
    build_manifest,
    proof_root_sql,
    find_missing_rows,
    get_root_digest,
)
from tests.conftest import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    collect_sorted_rows,
)
from tests.llm.definitions import (
    folded,
    compute_leaf_hash,
    sha256,
    build_sharded_proofs,
)

FIELDS = ["lang", "text"]
# Skewed shards: one language has a third of the rows; the other sizes are near powers of two.
SHARD_SIZES = {
    "en": 65,
    None: 33,
    "": 32,
    "é": 31,
    "Z": 17,
    "\U00010000": 2,
    "\uffff": 1,
    "de": 3,
}


def create_release_df(spark, rows):
    """Create a release DataFrame with extra columns whose names collide with manifest columns."""
    df = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    return df.withColumns(
        dict.fromkeys(("key", "digest", "position", "leaf"), lit("mine"))
    )


def generate_release_rows():
    languages = [lang for lang, size in SHARD_SIZES.items() for _ in range(size)]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(50_000, 1),
        *(generate_text(3, n) for n in range(len(languages))),
    ]
    return [
        (n * 7919 % 1000 - 300, *row) for n, row in enumerate(zip(languages, texts))
    ]


@pytest.mark.parametrize(("stride", "n_rows"), [(1, 6), (3, 184), (8, 184)])
def test_merkle_proofs_match_reference_and_detect_modified_rows(
    spark, stride, n_rows, request
):
    if stride == 3:
        request.getfixturevalue("tiny_limits")
    rows = sorted(generate_release_rows()[-n_rows:])
    received_rows = [
        (key, lang, f"{text}!" if key % 5 == 0 else text) for key, lang, text in rows
    ]
    root, proofs = build_sharded_proofs(
        [(row[1], row[0], compute_leaf_hash(row)) for row in rows]
    )
    manifest_df = build_manifest(
        create_release_df(spark, rows), FIELDS, shard="lang", stride=stride
    )
    with session_settings(spark, {"spark.sql.cteRecursionRowLimit": "10"}):
        audit_df = audit_rows(
            create_release_df(spark, received_rows), manifest_df, FIELDS
        )
        results = collect_sorted_rows(
            audit_df.withColumn("refolded", expr(proof_root_sql())), "key"
        )

    for row, received_row, result in zip(rows, received_rows, results, strict=True):
        subroot, proof = proofs[compute_leaf_hash(row)]
        assert result == {
            "key": row[0],
            "leaf": compute_leaf_hash(row),
            "subroot": subroot,
            "root": root,
            "siblings": [bytes.fromhex(left + right) for left, right in proof],
            "sides": "".join("L" if left else "R" for left, _ in proof),
            "folded_root": folded(compute_leaf_hash(received_row), proof),
            "verified": received_row == row,
            "refolded": root,
        }


def test_audits_duplicate_null_and_unknown_keys_against_saved_manifest(spark, tmp_path):
    rows = [(1, "en", "a")] * 3 + [(1, "en", "b"), (None, None, None), (None, "en", "")]
    build_manifest(create_release_df(spark, rows), FIELDS, shard="lang").write.parquet(
        f"{tmp_path}/nodes"
    )
    manifest_df = spark.read.parquet(f"{tmp_path}/nodes")
    root, _ = build_sharded_proofs(
        [(row[1], row[0], compute_leaf_hash(row)) for row in rows]
    )
    assert [row.digest for row in manifest_df.filter("parent IS NULL").collect()] == [
        root
    ]

    received_df = create_release_df(spark, [*rows, (1, "en", "c"), (2, "en", "a")])
    results = audit_rows(received_df, manifest_df, FIELDS).collect()
    failed = {row.key: row for row in results if not row.verified}
    assert len(results) == len(rows) + len(failed) == 8
    assert failed[1].folded_root not in (None, root)
    assert (failed[2].leaf, failed[2].siblings, failed[2].root) == (None, None, root)


def test_single_row_root_equals_leaf_hash(spark):
    release_df = create_release_df(spark, [(7, None, "é")])
    (result,) = audit_rows(
        release_df, build_manifest(release_df, FIELDS), FIELDS
    ).collect()
    assert (
        result.leaf
        == result.subroot
        == result.root
        == result.folded_root
        == sha256("1:7-2:é")
    )
    assert (result.siblings, result.verified) == ([], True)


def test_trusted_root_detects_manifest_rebuilt_from_tampered_rows(spark):
    release_df, tampered_df = (
        create_release_df(spark, [(1, "en", "a"), (2, "en", text)]) for text in "bc"
    )
    manifest_df = build_manifest(release_df, FIELDS)
    rebuilt_manifest_df = build_manifest(tampered_df, FIELDS)
    published_root = get_root_digest(manifest_df)
    assert published_root == sha256(
        compute_leaf_hash((1, "en", "a")) + compute_leaf_hash((2, "en", "b"))
    )

    def get_verified_flags(nodes_df, root):
        audit_df = audit_rows(tampered_df, nodes_df, FIELDS, trusted_root=root)
        return [row["verified"] for row in collect_sorted_rows(audit_df, "key")]

    assert get_verified_flags(rebuilt_manifest_df, None) == [True, True]
    assert get_verified_flags(rebuilt_manifest_df, published_root) == [False, False]
    assert get_verified_flags(manifest_df, published_root.upper()) == [True, False]


def test_empty_tables(spark):
    empty_df = create_release_df(spark, [])
    manifest_df = build_manifest(empty_df, FIELDS, shard="lang")
    assert (
        manifest_df.collect()
        == audit_rows(empty_df, manifest_df, FIELDS).collect()
        == []
    )
    assert get_root_digest(manifest_df) is None
    assert (
        not audit_rows(create_release_df(spark, [(1, "en", "a")]), manifest_df, FIELDS)
        .first()
        .verified
    )


def test_reports_missing_rows_by_key(spark):
    docs_df = create_docs_df(spark, ["a", "b", "b", None, "d"], [1, 2, 2, None, 4])
    nodes_df = build_manifest(docs_df, ["text"])

    def get_missing(df, manifest_df=nodes_df):
        return [
            tuple(row.values())
            for row in collect_sorted_rows(find_missing_rows(df, manifest_df), "key")
        ]

    received_df = create_docs_df(spark, ["changed", "b", "new"], [1, 2, 5]).selectExpr(
        "*", "4 AS key"
    )
    assert get_missing(received_df) == [(2, 2, 1), (4, 1, 0), (None, 1, 0)]
    assert get_missing(docs_df.limit(0)) == [
        (1, 1, 0),
        (2, 2, 0),
        (4, 1, 0),
        (None, 1, 0),
    ]
    assert (
        get_missing(docs_df)
        == get_missing(docs_df.union(docs_df))
        == get_missing(docs_df, nodes_df.limit(0))
        == []
    )
