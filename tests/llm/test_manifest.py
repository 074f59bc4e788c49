"""The Merkle manifest against trees that the test builds node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import merkle
from tests.llm.odd_rows import documents


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, fanout):
    """The root over ``nodes`` and for each the digests left and right of its way up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + fanout, len(nodes))) for at in range(0, len(nodes), fanout)]
        for run in runs:
            for place in run:
                for i in below[place]:
                    paths[i].append(("".join(nodes[run.start:place]), "".join(nodes[place + 1:run.stop])))
        nodes, below = ([digest("".join(nodes[r.start:r.stop])) for r in runs],
                        [[i for place in r for i in below[place]] for r in runs])
    return nodes[0], paths


def manifest(rows, fanout):
    groups = {}
    for doc_id, text, lang, source in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, text, lang, source), doc_id))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    lower = [tree([r[2] for r in sorted(groups[g], key=lambda r: r[:3])], fanout) for g in names]
    root, upper = tree([subroot for subroot, _ in lower], fanout)
    return [(r[3], r[2], subroot, root, path + above)
            for g, (subroot, paths), above in zip(names, lower, upper)
            for r, path in zip(sorted(groups[g], key=lambda r: r[:3]), paths)]


def proven(docs, fanout):
    leaves = docs.withColumn("leaf", merkle.row_digest(*[F.col(c) for c in ("doc_id", "text", "lang", "source")]))
    return merkle.proofs(leaves, "leaf", "lang", ["doc_id"], fanout)


# Rows made up for the test: one group with most rows, one with a single row, and one that is null.
MANY = [(i * 7 % 101, f"text {i}", "en" if i < 90 else None, None) for i in range(100)] + [(5, "x", "", "a")]


@pytest.mark.parametrize("fanout", [2, 3, 8])
@pytest.mark.parametrize("rows", [None, MANY])
def test_proofs_equal_those_of_a_tree_built_by_hand(spark, fanout, rows):
    docs = documents(spark) if rows is None else documents(spark, rows)
    got = proven(docs, fanout).select("doc_id", "leaf", "subroot", "root", "path").collect()
    known = [(r.doc_id, r.text, r.lang, r.source) for r in docs.collect()]
    key = lambda r: (r[1], str(r[4]))
    assert sorted([(*r[:4], [tuple(p) for p in r.path]) for r in got], key=key) == sorted(manifest(known, fanout), key=key)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = proven(documents(spark), 8)
    checked = rows.select("root", merkle.folded(F.col("leaf")).alias("same"),
                          merkle.folded(F.sha2(F.col("leaf"), 256)).alias("other")).collect()
    assert all(r.same == r.root and r.other != r.root for r in checked)


def test_empty_and_single_row_tables(spark):
    assert proven(documents(spark).limit(0), 8).collect() == []
    only = proven(documents(spark, [(1, "x", "en", "a")]), 8).select("leaf", "subroot", "root", "path").first()
    assert only.leaf == only.subroot == only.root and only.path == []
