"""Merkle manifest against a tree that is built in one piece, for groups of many sizes."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from yearlens.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root of a list of digests, and the sibling digests on each one's way up."""
    siblings, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = place // 16 * 16
            siblings[k] += "".join(nodes[j] for j in range(run, min(run + 16, len(nodes))) if j != place)
            at[k] = place // 16
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [
    {"a": 4200, "b": 1, None: 3, "c": 17, "d": 256, "é": 257}, {"a": 1}, {f"s{k}": k % 5 + 1 for k in range(300)}, {}])
def test_proofs_match_a_tree_in_one_piece(spark, sizes):
    rows = [(source, k, sha(f"{source}{k}"), "clash") for source, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string, tree string")
    found = merkle.build_manifest(leaves, "source", "doc_id").select(
        "*", merkle.fold(F.col("leaf"), F.col("proof")).alias("folded"), merkle.proof_digest(F.col("proof")).alias("digest")).collect()
    assert len(found) == len(rows)
    if rows:
        names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
        trees = {s: tree([sha(f"{s}{k}") for k in range(sizes[s])]) for s in names}
        root, above = tree([trees[s][0] for s in names])
        for row in found:
            assert (row.subroot, row.root, row.folded, row.tree) == (trees[row.source][0], root, root, "clash")
            assert row.digest == sha(trees[row.source][1][row.doc_id] + above[names.index(row.source)])


def test_leaves_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "é", None), (1, "é", None), (None, "", 5)], "doc_id long, text string, n int")
    leaves = docs.select("*", merkle.leaf_digest([F.col("doc_id"), F.col("text"), F.col("n")]).alias("leaf"), F.lit("s").alias("source"))
    found = merkle.build_manifest(leaves, "source", "doc_id").collect()
    assert sorted(row.leaf for row in found) == sorted([sha("1:12:é-"), sha("1:12:é-"), sha("-0:1:5")])
    assert {row.root for row in found} == {sha(sha("-0:1:5") + sha("1:12:é-") * 2)}
