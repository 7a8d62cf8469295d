"""Near-duplicate documents from an inverted join over MinHash signatures.

A text becomes the set of its word shingles, and the set a signature of ``COORDINATES`` values;
two sets agree in a coordinate as often as they overlap. Texts with the same set are one class
from the start. Each class is posted under its coordinate-value pairs. Similar classes collide
in at least ``least_collisions`` of them, so a class with fewer shared values has no partner,
and of the others only the rarest few need posting: two similar classes always meet in one of
these, and values common to many texts are skipped. Classes that meet form clusters, inside
which full shingle sets decide every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from groundtime.llm.components import connected
from groundtime.llm.hashing import FACTOR, mixed, run_hashes, word_hashes
from groundtime.llm.texts import documents, row_mark, stored

COORDINATES = 32
#: Chance that a pair just at the similarity threshold collides too rarely to be found.
MISSED = 1e-4
#: Classes of a cluster whose sets are compared in one task.
BLOCK = 500


def least_collisions(similarity: float) -> int:
    """The most collisions that all but ``MISSED`` of the pairs at ``similarity`` reach."""
    below = 0.0
    for hits in range(COORDINATES + 1):
        below += comb(COORDINATES, hits) * similarity**hits * (1 - similarity)**(COORDINATES - hits)
        if below > MISSED:
            return max(1, hits)
    return COORDINATES


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles, A to Z in lower case; a text with fewer
    than ``size`` words is one shingle, one without words has none."""
    words = word_hashes((text or b"").lower())
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate's hash function over the set."""
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    keys = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64) * FACTOR) | np.uint64(1)
    for at in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (shingles[at:at + 4096, None] * keys).min(axis=0))
    return (mixed(lowest) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``row``, ``key``, ``mark``, set size, digest of the set and signature of each text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), size) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("key"), batch.column("mark"),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([signature(s) for s in sets], pa.list_(pa.int32()))],
                ["row", "key", "mark", "n_shingles", "digest", "signature"])
    return docs.select(F.monotonically_increasing_id().alias("row"), "key", "mark", "text").mapInArrow(
        sign, "row long, key long, mark long, n_shingles long, digest binary, signature array<int>")


def candidate_clusters(classes: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``root`` of the classes that may have a partner; roots are nodes as well."""
    least = least_collisions(similarity)
    posted = classes.select("class", F.posexplode("signature").alias("coordinate", "value"))
    shared = posted.groupBy("coordinate", "value").agg(F.count("*").alias("uses")).where("uses > 1")
    rarest = F.sort_array(F.collect_list(F.struct("uses", "coordinate", "value")))
    prefix = posted.join(shared, ["coordinate", "value"]).groupBy("class").agg(rarest.alias("found")).where(
        F.size("found") >= least).select("class", F.explode(F.slice("found", 1, F.size("found") - least + 1)).alias("at"))
    postings = stored(prefix.select("class", "at.coordinate", "at.value"))
    first = postings.groupBy("coordinate", "value").agg(F.min("class").alias("first"))
    edges = postings.join(first, ["coordinate", "value"]).select(F.col("class").alias("a"), F.col("first").alias("b"))
    clusters = connected(edges)
    return clusters.union(clusters.select("root", "root").distinct())


def similar_pairs(block: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Links among the sets of one task that connect all that is similar: each set is linked to
    the first set it resembles in every part that earlier links have not joined yet."""
    block = block.drop_duplicates("class").sort_values("class")
    names, sides = block["class"].to_numpy(), block["side"].to_numpy()
    sizes = block["shingles"].map(len).to_numpy()
    _, flat = np.unique(np.concatenate(block["shingles"].to_list()), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    part, links = np.arange(len(names)), []
    present = np.zeros(flat.max() + 1, np.int64)
    for i in range(1, len(names)):
        own = flat[starts[i]:starts[i + 1]]
        present[own] = 1
        common = np.add.reduceat(present[flat[:starts[i]]], starts[:i])
        present[own] = 0
        for j in np.flatnonzero(100 * common >= similarity * (sizes[:i] + sizes[i] - common)):
            if part[i] != part[j]:
                part[part == part[i]] = part[j]
                links.append((names[i], names[j]))
    return pd.DataFrame(links, columns=["a", "b"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                    similarity: int = 80) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Documents are linked if their sets of ``shingle``-word shingles share at least ``similarity``
    percent of their union. Returns one row per input row: ``key`` (a long), ``n_shingles``,
    ``component_id``, the smallest key that links lead to, ``kept`` for the row with that key,
    and ``mark``, a hash of the whole row. Texts without words are linked with nothing. Of rows
    that share the smallest key, one is kept. An empty table gives an empty result.
    """
    named = docs.select(F.col(key).cast("long").alias("key"), row_mark(docs).alias("mark"),
                        F.col(text).cast("string").cast("binary").alias("text"))
    signed = stored(signatures(named, shingle))
    classes = stored(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct("row", "mark", "signature")).alias("first"))
        .select("digest", F.col("first.row").alias("class"), "first.mark", "first.signature"))
    clusters = candidate_clusters(classes, similarity / 100)

    # a cluster is dealt into blocks, and each pair of its blocks is compared in one task
    members = clusters.join(classes, F.col("node") == F.col("class")).select("root", "class", "mark")
    sized = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = stored(members.join(sized, "root").withColumn("side", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")))

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_set(t, shingle).view(np.int64))

    sets = named.select("mark", "text").join(placed, "mark").withColumn("shingles", shingles("text")).drop("text")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = sets.withColumn("other", other).select(
        "root", "class", "side", "shingles", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    links = tasks.groupBy("root", "low", "high").applyInPandas(
        lambda block: similar_pairs(block, similarity), "a long, b long")
    groups = connected(links)

    joined = signed.join(classes.select("digest", "class"), "digest", "left").join(
        groups, F.col("class") == F.col("node"), "left").withColumn(
        "group", F.when(F.col("n_shingles") > 0, F.coalesce("root", "class")).otherwise(-1 - F.col("row")))
    grouped = stored(joined.select("row", "key", "mark", "n_shingles", "group"))
    first = stored(grouped.groupBy("group").agg(F.min(F.struct("key", "row")).alias("first")))
    return grouped.join(first, "group").select(
        F.col("key").alias(key), "n_shingles", F.col("first.key").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"), "mark")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of similar ones, all columns unchanged.

    Of rows that are equal in every column one stays, unless their texts have no words: such
    texts are similar to nothing.
    """
    kept = near_duplicates(docs, key, text).where("kept").groupBy("mark").agg(F.count("*").alias("copies"))
    named = docs.select(row_mark(docs).alias("mark"), F.struct("*").alias("doc"))
    copy = F.row_number().over(Window.partitionBy("mark").orderBy("mark"))
    return named.join(kept, "mark").withColumn("copy", copy).where("copy <= copies").select("doc.*")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(documents(spark, tables), shingle=3, similarity=85).drop("mark")
