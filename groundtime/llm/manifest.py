"""A manifest of a dataset that proves which rows belong to it.

Every row is a leaf of a hash tree: rows of one source form a tree of runs of ``RUN`` nodes, and
the sources' roots form another one above. A row's witness lists the other nodes of each run from
the row up to the root, so whoever holds the root can check a single row without the others.

Rows are appended in key order, block by block. Appending keeps the subtrees that are still open;
when a run is complete, the nodes that stand beside a subtree extend the witnesses of all rows
below it. The roots of blocks are appended in the same way one stage higher, so a source of any
size is spread over many tasks, and only one row for each block moves between stages.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtime.llm.texts import stored
from groundtime.operators.joins import lookup_join
from groundtime.operators.ranking import global_rank

RUN = 3
#: Levels of a tree that one block grows: a block holds up to ``RUN ** LEVELS`` nodes.
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(values: list[Column]) -> Column:
    """The digest of a row: each value as its UTF-8 byte count, a colon and itself, ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
             for v in (value.cast("string") for value in values)]
    return F.sha2(F.concat(*parts), 256)


def parent(nodes: list[bytes]) -> bytes:
    """The digest of a run: its nodes' digests are joined as hexadecimal text."""
    return sha256(b"".join(nodes).hex().encode()).digest()


def height(size: int) -> int:
    """Levels between ``size`` nodes and their root."""
    levels = 0
    while RUN**levels < size:
        levels += 1
    return levels


class Block:
    """Subtrees grown by appending nodes, with a witness for every node appended.

    A witness is a sequence of steps from the node upwards. Each has a byte for the number of
    nodes before it in the run, one for the number behind it, and their digests.
    """

    def __init__(self, levels: int):
        self.open: list[list[tuple[bytes, int]]] = [[] for _ in range(levels + 1)]
        self.witnesses: list[bytearray] = []

    def append(self, node: bytes) -> None:
        self.open[0].append((node, len(self.witnesses)))
        self.witnesses.append(bytearray())
        level = 0
        while level < len(self.open) - 1 and len(self.open[level]) == RUN:
            self.close(level)
            level += 1

    def close(self, level: int) -> None:
        """Replace the open run of ``level`` by its parent and extend the witnesses below."""
        run, self.open[level] = self.open[level], []
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for place, ((_, first), end) in enumerate(zip(run, ends)):
            step = bytes([place, len(run) - place - 1]) + b"".join(n for at, (n, _) in enumerate(run) if at != place)
            for row in range(first, end):
                self.witnesses[row] += step
        self.open[level + 1].append((parent([node for node, _ in run]), run[0][1]))

    def root(self) -> bytes:
        """Close what is open; the last run of a level may be short."""
        for level in range(len(self.open) - 1):
            if self.open[level]:
                self.close(level)
        return self.open[-1][0][0]


def grown(nodes: pd.Series, sizes: pd.Series) -> pd.DataFrame:
    """Root and witnesses of each block, given the number of nodes of its whole tree."""
    found = []
    for held, size in zip(nodes, sizes):
        block = Block(min(LEVELS, height(size)))
        for node in held:
            block.append(node)
        found.append((block.root(), [bytes(w) for w in block.witnesses]))
    return pd.DataFrame(found, columns=["root", "witnesses"])


def folded(node: bytes, witness: bytes) -> tuple[bytes, bytes]:
    """The root that ``node`` leads to by its witness, and the digest of all nodes listed there."""
    at, listed = 0, []
    while at < len(witness):
        before, behind = witness[at], witness[at + 1]
        middle, end = at + 2 + 32 * before, at + 2 + 32 * (before + behind)
        listed.append(witness[at + 2:end])
        node = parent([witness[at + 2:middle], node, witness[middle:end]])
        at = end
    return node, parent(listed)


def followed(nodes: pd.Series, witnesses: pd.Series) -> pd.DataFrame:
    pairs = (folded(bytes.fromhex(node), witness) for node, witness in zip(nodes, witnesses))
    return pd.DataFrame([(root.hex(), proof.hex()) for root, proof in pairs], columns=["root", "proof"])


def grow(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The stages of blocks above ``nodes``, and ``tree`` and ``root`` of every tree.

    ``nodes`` has ``tree``, ``place`` (from 0), ``size`` (nodes of the tree), ``node`` (digest)
    and ``row`` (anything that goes with it); ``largest`` is the greatest size.
    """
    stages, width = [], RUN**LEVELS
    root_and_witnesses = F.pandas_udf(grown, "root binary, witnesses array<binary>")
    while not stages or largest > 1:
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / width).alias("block")).agg(
            F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "node", "row"))).alias("held"))
        stages.append(stored(blocks.withColumn("grown", root_and_witnesses("held.node", "size"))))
        largest = -(-largest // width)
        nodes = stages[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"),
                                  F.col("grown.root").alias("node"), F.lit(0).alias("row"))
    return stages, nodes.select("tree", F.col("node").alias("root"))


def witnessed(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``subroot``, ``row`` and whole ``witness`` of the nodes that the stages grew from.

    ``above`` has the witness of every tree's root (``tree``, ``subroot``, ``witness``).
    """
    above = above.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(stages):
        upper = above.select("tree", F.col("place").alias("block"), "subroot", F.col("witness").alias("above"))
        each = blocks.join(upper, ["tree", "block"]).select(
            "tree", "subroot", "above", F.explode(F.arrays_zip("held", "grown.witnesses")).alias("own"))
        above = each.select("tree", "subroot", "own.held.place", "own.held.row",
                            F.concat("own.witnesses", "above").alias("witness"))
    return above


def dataset_manifest(rows: DataFrame, fields: tuple[str, ...] = FIELDS, key: str = "doc_id",
                     group: str = "source", received: dict[str, str] | None = None) -> DataFrame:
    """Leaf, roots and witness of every row, and whether the row still belongs to the dataset.

    A leaf covers ``fields``; trees are made for each value of ``group`` (null is one), in order
    of ``key``. To check a copy of the rows that came back, add its values as columns and name
    them in ``received``, as in ``{"text": "text_now"}``: the leaf is made again with those and
    followed up to the root with the original witness. Returns one row per input row: ``key``,
    ``leaf``, ``subroot``, ``root``, ``witness``, ``proof_sha256`` (digest of the witness's
    nodes), ``folded_root`` and ``verified``. Rows with one key are ordered by leaf, equal rows
    are leaves of their own, null keys come first, and an empty table gives an empty result.
    """
    now = received or {}
    leaves = rows.select(
        F.struct(F.col(group).alias("value")).alias("tree"), F.col(key).alias("key"),
        leaf([F.col(f) for f in fields]).alias("leaf"), leaf([F.col(now.get(f, f)) for f in fields]).alias("leaf_now"))
    ranked = stored(global_rank(leaves, ["tree", "key", "leaf"], "number"))
    sizes = stored(global_rank(ranked.groupBy("tree").agg(
        F.min("number").alias("first"), F.count("*").alias("size")), ["tree"], "tree_number"))
    trees, largest = sizes.agg(F.count("*"), F.max("size")).first()
    nodes = lookup_join(ranked, sizes.select("tree", "first", "size"), "tree", "inner", count_first=True).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", F.unhex("leaf").alias("node"),
        F.struct("key", "leaf", "leaf_now").alias("row"))
    stages, roots = grow(nodes, largest or 0)

    dataset = F.struct(F.lit(0).alias("value")).alias("tree")
    subroots = sizes.join(roots, "tree").select(
        dataset, (F.col("tree_number") - 1).alias("place"), F.lit(trees).cast("long").alias("size"),
        F.col("root").alias("node"), F.struct("tree", F.lower(F.hex("root")).alias("subroot")).alias("row"))
    upper, top = grow(subroots, trees)
    root = F.lit(next((bytes(r.root).hex() for r in top.collect()), None))
    nothing = rows.sparkSession.range(1).select(dataset, F.lit("").alias("subroot"), F.lit(b"").alias("witness"))
    sources = witnessed(upper, nothing).select("row.tree", "row.subroot", "witness")

    follow = F.pandas_udf(followed, "root string, proof string")
    found = witnessed(stages, sources).select(
        F.col("row.key").alias(key), F.col("row.leaf").alias("leaf"), "subroot", root.alias("root"), "witness",
        follow("row.leaf_now", "witness").alias("now"))
    return found.select(key, "leaf", "subroot", "root", "witness", F.col("now.proof").alias("proof_sha256"),
                        F.col("now.root").alias("folded_root"), (F.col("now.root") == F.col("root")).alias("verified"))
