"""The Merkle manifest against a plain recursive version, on small rows made up for the tests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from churnscope.llm import merkle, queries
from tests.conftest import data

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, digest string"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(digests, fanout):
    """The root, and for each leaf the siblings left and right of it on every level."""
    paths, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        runs, nodes = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)], []
        for run in runs:
            for at, (_, own) in enumerate(run):
                for leaf in own:
                    paths[leaf].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1 :])))
            nodes.append((sha(*(d for d, _ in run)), [leaf for _, own in run for leaf in own]))
    return nodes[0][0], paths


def expected(rows, fanout):
    first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    groups = sorted({r[2] for r in rows}, key=first)
    trees = {g: sorted(((r[0], leaf_of(r[:5])) for r in rows if r[2] == g), key=lambda x: (*first(x[0]), x[1])) for g in groups}
    subroots = {g: climb([d for _, d in trees[g]], fanout) for g in groups}
    root, upper = climb([subroots[g][0] for g in groups], fanout)
    out = []
    for g, above in zip(groups, upper):
        for (key, leaf), path in zip(trees[g], subroots[g][1]):
            out.append((key, leaf, subroots[g][0], root, [tuple(step) for step in path + above]))
    return out


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_plain_version(spark, fanout):
    rows = [(i, f"s{i % 3}", ["en", "de", "ä", None, "z"][min(i % 11, 4)], i * 7, "é" * (i % 5), "x", "y") for i in range(40)]
    rows += [(99, None, "alone", None, None, None, None), (None, "s", "en", 1, "", "x", "y"), rows[3], rows[3]]
    found = merkle.dataset_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, fanout=fanout).collect()
    order = lambda r: (str(r[0]), r[1], r[4])
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in found), key=order)
    assert got == sorted(expected(rows, fanout), key=order)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_changed_rows_fail_and_small_tables_work(spark):
    rows = [(i, "s", "en", i, "t", "x", "y") for i in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    copy = merkle.row_digest([F.when(F.col("doc_id") == 4, "T").otherwise(F.col(c)) if c == "text" else F.col(c) for c in COLUMNS])
    found = merkle.dataset_manifest(docs, COLUMNS, received=copy).collect()
    assert {r.doc_id for r in found if not r.verified} == {4}
    one = merkle.dataset_manifest(docs.limit(1), COLUMNS).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.path == []
    assert merkle.dataset_manifest(docs.limit(0), COLUMNS).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_manifest(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data(folder)}/documents.parquet").select(COLUMNS).collect()]
    want = {(key, leaf): (subroot, root, sha(*(a + b for a, b in path))) for key, leaf, subroot, root, path in expected(rows, 2)}
    found = queries.document_manifest(spark, data(folder)).collect()
    assert len(found) == len(rows)
    sizes = {leaf_of(r): r[3] for r in rows}
    for r in found:
        assert r.verified == (zlib.crc32(str(r.doc_id).encode()) % 7 != 0 or sizes[r.leaf] is None)
        assert r.verified == (r.folded_root == r.root)
        assert len({k for k in want if k == (r.doc_id, r.leaf)}) == 1 and (r.subroot, r.root) == want[r.doc_id, r.leaf][:2]
    if len(want) == len(rows):
        assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof_sha256) for r in found} == want
