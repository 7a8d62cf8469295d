"""Mixing sources to target weights, dealt over output shards.

Every source is shuffled and cut into blocks of about a million words. Its target says how many
blocks the mix takes, a second pass included where the target exceeds the source. These exact
quotas are split among the output shards by a tree: each node halves its shards and draws the
left half's blocks at random without replacement, so every shard has the same size and its
composition varies only as a fair draw does. The shards then take disjoint runs of each source's
shuffled blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundtime.llm.texts import documents, row_mark, stored, whole, word_count

#: Weights by rank of the source's name, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix for each word of the input, and the most often that a source is passed over.
SHARE, PASSES = 1.5, 2
BLOCK_WORDS = 1_000_000
#: Parts in which a source's rows meet its target, so that a very large source isn't one task.
PARTS = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words that the mix takes from each source.

    Targets are in proportion to the weights and add up to ``share`` times all sizes. None exceeds
    ``PASSES`` times its source; what it can't take goes to the others by weight. Sources are
    ranked by name with null last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(rank, F.lit(len(weights))) + 1))
    # sources reach their cap in the order of cap by weight; the first that doesn't sets the level
    most = PASSES * F.col("source_size")
    order = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    capped_before = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = share * F.sum("source_size").over(Window.partitionBy())
    levels = weighed.withColumn("level", (wanted - capped_before) / weight_left)
    open_level = F.min(F.when(F.col("level") <= most / F.col("weight"), F.struct(
        (most / F.col("weight")).alias("cap"), F.col("level").alias("level")))).over(Window.partitionBy())["level"]
    return levels.withColumn("open_level", open_level).select(
        "source", "source_size", "docs",
        F.least(most.cast("double"), F.coalesce(F.col("open_level") * F.col("weight"), most.cast("double"))).alias("target"))


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> Iterator[np.ndarray]:
    """The blocks that each shard takes of every source; they add up to ``quotas``."""
    if shards == 1:
        yield quotas
        return
    left = shards // 2
    drawn = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    yield from split_quotas(drawn, left, random)
    yield from split_quotas(quotas - drawn, shards - left, random)


def shard_runs(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """``source_id``, ``shard``, ``first`` and ``last``: each shard's run of a source's drawn blocks.

    The tree needs one number per source, which is all that reaches the driver.
    """
    counted = blocks.groupBy("source_id").agg(F.sum(F.size("drawn")).cast("long").alias("quota")).orderBy("source_id").collect()
    quotas = np.array([row["quota"] for row in counted], np.int64)
    first, runs = np.zeros(len(quotas), np.int64), []
    for shard, taken in enumerate(split_quotas(quotas, shards, np.random.default_rng(seed)) if len(quotas) else ()):
        runs += [(row["source_id"], shard, int(a), int(a + n)) for row, a, n in zip(counted, first, taken) if n]
        first = first + taken
    return blocks.sparkSession.createDataFrame(runs, "source_id long, shard int, first long, last long")


def mix_sources(rows: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``rows`` (``row``, ``source``, ``size``) with ``source_size``, ``target`` and ``shards``, the
    output shards that the row's copies go to.

    A row is taken whole, at most ``PASSES`` times, and each source's total is within one row of
    its target. Null sources are a source of their own, empty rows may be taken but add nothing,
    equal rows are drawn one by one, and the same rows give the same mix in any order or layout.
    """
    drawn = stored(rows.select("row", "source", F.coalesce("size", F.lit(0)).alias("size"),
                               F.xxhash64("row", F.lit(seed)).alias("draw"),
                               F.monotonically_increasing_id().alias("id")))
    n_blocks = F.ceil((F.col("source_size") + 100 * F.col("docs")) / BLOCK_WORDS).cast("long")
    targets = stored(source_targets(drawn).withColumn("n_blocks", n_blocks)
                     .withColumn("source_id", F.xxhash64("source", F.col("source").isNull())))
    block = F.pmod(F.xxhash64("draw"), F.col("n_blocks"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))
    dealt = drawn.withColumns({"source_id": F.xxhash64("source", F.col("source").isNull()),
                               "part": F.pmod("draw", F.lit(PARTS))}).join(
        targets.drop("source").select("*", every_part.alias("part")), ["source_id", "part"]).withColumn("block", block)

    in_source = Window.partitionBy("source_id").orderBy("block")
    filled = dealt.groupBy("source_id", "block").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    before = F.coalesce(F.sum("words").over(in_source.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    passes = F.array(*map(F.lit, range(PASSES)))
    blocks = stored(filled.withColumn("before", before).select(
        "source_id", "block", "before", F.filter(
            passes, lambda p: F.col("before") + p * F.col("source_size") < F.col("target")).alias("drawn")))
    turn = Window.partitionBy("source_id").orderBy("pass", "block")
    taken = blocks.select("source_id", "block", F.explode("drawn").alias("pass")).withColumn(
        "turn", (F.row_number().over(turn) - 1).cast("long"))
    runs = shard_runs(blocks, shards, seed)
    turns = runs.select("source_id", "shard", F.explode(F.sequence("first", F.col("last") - 1)).alias("turn"))
    places = taken.join(turns, ["source_id", "turn"]).groupBy("source_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("places"))
    placed = stored(blocks.drop("drawn").join(places, ["source_id", "block"], "left"))

    in_block = Window.partitionBy("source_id", "block").orderBy("draw", "size", "id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("size").over(in_block), F.lit(0)) + F.col("size") / 2

    def within(place: Column) -> Column:
        return F.col("middle") + place["pass"] * F.col("source_size") <= F.col("target")

    return dealt.join(placed, ["source_id", "block"]).withColumn("middle", middle).select(
        "row", "source", "size", "source_size", "target",
        F.transform(F.filter(F.coalesce("places", F.array()), within), lambda place: place["shard"]).alias("shards"))


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", shards: int | None = None,
                    seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as it is drawn, all columns unchanged.

    Each output shard is one partition in random order. By default there are as many shards as
    the session has shuffle partitions, so that their size doesn't grow with the corpus.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = docs.select(row_mark(docs).alias("row"), F.col(source).alias("source"),
                         word_count(whole(text)).alias("size"))
    # equal rows share a block and so its shards; what differs is how many of them each pass takes
    drawn = mix_sources(marked, shards, seed).groupBy("row").agg(
        F.max("shards").alias("shards"),
        F.array(*[F.sum((F.size("shards") > n).cast("long")) for n in range(PASSES)]).alias("taken"))
    named = docs.select(row_mark(docs).alias("row"), F.struct("*").alias("doc")).join(drawn, "row")
    turn = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    own = F.filter("shards", lambda shard, n: F.get("taken", n) >= F.col("turn"))
    return (named.withColumn("turn", turn).select("row", "turn", "doc", F.posexplode(own).alias("copy", "shard"))
            .repartitionById(shards, "shard").sortWithinPartitions(F.xxhash64("row", "turn", "copy", F.lit(seed)))
            .select("doc.*"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mix takes."""
    sizes = documents(spark, tables).select(
        F.col("doc_id").alias("row"), "source", word_count(whole("text")).alias("size"))
    return mix_sources(sizes).select(
        F.col("row").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.size("shards")).alias("taken"))
