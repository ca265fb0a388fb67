"""Test the manifest and its inclusion proofs against in-memory Merkle trees. The modified texts are synthetic."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from gemtally.llm.merkle import (
    DOCUMENT_FIELDS,
    TOP_TREE_ID,
    build_manifest,
    compare_manifests,
    find_leaves,
    compute_root_from_proof,
    build_inclusion_proofs,
    load_manifest,
    find_proof_siblings,
    save_manifest,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.by_hand import compute_merkle_proofs
from tests.llm.corpora import make_documents_df, make_edge_case_rows

# Covers a skewed source whose last node group has a single node on two levels, an exactly full group,
# single-leaf trees, and source names that sort differently in UTF-16 than in UTF-8.
SOURCES = ["hot"] * 257 + ["full"] * 16 + ["", "ｚ", "😀", *"abcdefghijklmn"]
ROWS = [
    *((900 - n, f"Text {n}", source, "en") for n, source in enumerate(SOURCES)),
    *make_edge_case_rows(),
]


def expected_proofs(docs_df):
    return [
        ({"doc_id": row[0]}, *rest)
        for row, *rest in compute_merkle_proofs(
            collect_rows(docs_df.select(*DOCUMENT_FIELDS))
        )
    ]


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(make_documents_df(spark, ROWS))


def test_partition_requests_only_siblings_it_cannot_compute():
    missing = find_proof_siblings(
        [(0, 40, index) for index in range(14, 32)] + [(1, 1, 0)], trees=3
    )
    assert sorted(missing) == [
        (TOP_TREE_ID, 0, 2),
        *((0, 0, index) for index in range(14)),
        (0, 1, 2),
    ]
    assert find_proof_siblings([(0, 300, index) for index in range(300)], trees=1) == []


def test_inclusion_proofs_match_reference_tree(spark, manifest):
    proofs_df = build_inclusion_proofs(manifest, manifest.leaves, per_partition=23)
    root_checks = [
        compute_root_from_proof(leaf) == F.col("root")
        for leaf in ("leaf", F.sha2("leaf", 256))
    ]
    expected = [
        (*row, True, False) for row in expected_proofs(make_documents_df(spark, ROWS))
    ]
    assert_same_rows(proofs_df.select("*", *root_checks), expected)


def test_only_unchanged_rows_get_inclusion_proofs(spark, manifest):
    received_df = make_documents_df(
        spark, [ROWS[5], ROWS[5], ROWS[280], (ROWS[6][0], "Altered", *ROWS[6][2:])]
    )
    expected = [
        row
        for row in expected_proofs(make_documents_df(spark, ROWS))
        if row[0]["doc_id"] in (895, 620)
    ]
    assert_same_rows(
        build_inclusion_proofs(manifest, find_leaves(manifest, received_df)), expected
    )


def test_rejects_tampered_leaves(manifest):
    tampered_df = manifest.leaves.filter("position = 3").withColumn(
        "leaf", F.sha2("leaf", 256)
    )
    with pytest.raises(PythonException, match="do not lead to the manifest's root"):
        build_inclusion_proofs(manifest, tampered_df).collect()


def test_saved_manifest_detects_changes_in_later_version(spark, manifest, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_manifest(spark, str(tmp_path))
    save_manifest(manifest, str(tmp_path))
    with pytest.raises(ValueError, match="has the root"):
        load_manifest(spark, str(tmp_path), "0" * 64)

    # Update a row in the skewed source, delete a single-leaf source, add a third copy of a row and add a new source.
    rows = [
        (895, "Altered", "hot", "en"),
        *(row for row in ROWS if row[0] not in (895, 620)),
        ROWS[-7],
        (1, "", "new"),
    ]
    saved_manifest = load_manifest(spark, str(tmp_path), manifest.root)
    new_manifest = build_manifest(make_documents_df(spark, rows))
    changes_df = compare_manifests(saved_manifest, new_manifest).select(
        "row.doc_id", "change"
    )
    assert_same_rows(changes_df, [(895, -1), (895, 1), (620, -1), (-1, 1), (1, 1)])


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "a lone leaf"])
def test_empty_and_single_row_datasets(spark, rows, tmp_path):
    docs_df = make_documents_df(spark, rows)
    save_manifest(build_manifest(docs_df), str(tmp_path))
    manifest = load_manifest(spark, str(tmp_path))
    expected = expected_proofs(docs_df) if rows else []
    assert manifest.root == (expected[0][1] if rows else None)
    assert_same_rows(build_inclusion_proofs(manifest, manifest.leaves), expected)
