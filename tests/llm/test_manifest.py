from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sparkprep.llm.manifest import verified_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root int, place string"


def h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def grown(nodes):
    """The root of a list of nodes, and each one's siblings, level by level."""
    groups, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in groups[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        groups = [[leaf for i in run for leaf in groups[i]] for run in runs]
        nodes = [h(nodes[i] for i in run) for run in runs]
    return nodes[0], proofs


def leaf(row):
    return h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def by_hand(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *grown([leaf(r) for r in own])))
    root, upper = grown([t[1] for t in trees])
    return sorted((str(r[0]), leaf(r), subroot, root, h(own_proof + above))
                  for (own, subroot, proofs), above in zip(trees, upper) for r, own_proof in zip(own, proofs))


def documents(sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((i * 7919 % 1_000_003, source, "en" if i % 3 else None, i % 50, f"Text é {i}" if i % 11 else None, 0, "x"))
            i += 1
    return rows


@pytest.mark.parametrize("sizes", [
    {"only": 1}, {"only": 16}, {"only": 17, None: 1}, {"a": 4096, "B": 4097, "é": 257, None: 3, "": 2},
    {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_equals_a_plain_tree(spark, sizes):
    rows = documents(sizes)
    found = verified_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == by_hand(rows)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_changed_rows_are_found(spark):
    docs = spark.createDataFrame(documents({"a": 300, "b": 20}), SCHEMA)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    found = {r.doc_id: r for r in verified_manifest(docs, {"text": changed}).collect()}
    for r in docs.collect():
        assert found[r.doc_id].verified == (r.doc_id % 5 != 0 or r.text is None)


def test_repeated_rows_and_none(spark):
    rows = documents({"a": 20})
    rows += [rows[3], rows[3], (None, "a", None, None, None, 0, "x"), (rows[4][0], "a", "de", 1, "other", 0, "x")]
    found = verified_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == by_hand(rows)
    assert verified_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
