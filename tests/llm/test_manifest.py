"""The manifest of a dataset, compared with hash trees built level by level."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from groundtime.llm.manifest import dataset_manifest, folded
from tests.llm.conftest import SCHEMA, odd_rows


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf the nodes before and behind it in every run."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, path in enumerate(paths):
            run = at[n] // 3 * 3
            path.append((nodes[run:at[n]], nodes[at[n] + 1:run + 3]))
            at[n] //= 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    leaves = defaultdict(list)
    for doc, text, lang, source, chars in rows:
        leaves[source].append((doc, leaf(doc, source, lang, chars, text)))
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    grown = {s: tree([node for _, node in sorted(leaves[s])]) for s in order}
    root, above = tree([grown[s][0] for s in order])
    return sorted((doc, node, grown[s][0], root, digest(*(n for before, behind in own + up for n in before + behind)))
                  for s, up in zip(order, above) for (doc, node), own in zip(sorted(leaves[s]), grown[s][1]))


def test_leaves_roots_and_proofs(docs):
    got = dataset_manifest(docs.withColumn("tree", F.create_map(F.lit("a"), F.lit(1)))).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(odd_rows())
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_a_source_of_several_blocks_and_stages(spark):
    rows = [(n, f"text {n}", None, "large" if n % 50 else f"small {n % 7}", n) for n in range(2400)]
    got = dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows)
    one = got[7]
    assert folded(bytes.fromhex(one.leaf), bytes(one.witness))[0].hex() == one.root


def test_changed_rows_are_found(docs):
    now = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("."))).otherwise(F.col("text"))
    got = dataset_manifest(docs.withColumn("now", now), received={"text": "now"}).collect()
    texts = {doc: text for doc, text, *_ in odd_rows()}
    for r in got:
        assert r.verified == (r.doc_id % 2 == 1 or texts[r.doc_id] is None) == (r.folded_root == r.root)


def test_one_row_and_no_rows(spark, no_docs):
    row = (1, None, None, None, None)
    only, = dataset_manifest(spark.createDataFrame([row], SCHEMA)).collect()
    assert only.leaf == only.subroot == only.root == leaf(1, None, None, None, None)
    assert only.proof_sha256 == digest() and only.verified
    assert dataset_manifest(no_docs).count() == 0
