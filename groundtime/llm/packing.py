"""Packing documents into training sequences of a fixed length with as little padding as possible.

Documents become token ids with an end mark, and only those longer than a sequence are cut. The
pieces are dealt into equal blocks, and each block is packed by a grouping genetic algorithm:
its genes are whole sequences, so crossover puts well-filled sequences of one parent into the
other, drops the sequences that now hold a piece twice, exchanges the pieces displaced by that for
shorter ones where they fill a sequence better, and finds the best-fitting gap for the rest. Several islands search every block and hand their best packing on to
the next island between epochs. A packing that needs no more sequences than the block's tokens
fill can't be improved, and its search ends there.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain, combinations
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundtime.llm.encoding import encoder, tokenizer_file
from groundtime.llm.texts import documents, stored

#: Pieces searched together, islands for each such block, and epochs between which elites migrate.
BLOCK, ISLANDS, EPOCHS = 10_000, 3, 2
#: Packings kept by an island, and children bred in an epoch.
POPULATION, CHILDREN = 3, 6
END_OF_TEXT = 0
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"

Packing = list[list[int]]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Each document's pieces: number, ids before it, length and checksum of its ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encoder(tokenizer).encode(part.column(1).to_pylist())):
                    ids = np.append(ids, END_OF_TEXT).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        held = ids[start:start + capacity]
                        rows.append((doc, piece, start, len(held), crc32(held.tobytes())))
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select(F.col(key).cast("long"), F.col(text).cast("string").cast("binary")).mapInArrow(cut, PIECE)


def best_fit(items: list[int], lengths: list[int], capacity: int, packing: Packing) -> Packing:
    """Add ``items``, longest first, each to the fullest sequence that has room for it."""
    rooms = sorted((capacity - sum(lengths[i] for i in held), n) for n, held in enumerate(packing))
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        place = bisect_left(rooms, (lengths[item], -1))
        if place < len(rooms):
            room, n = rooms.pop(place)
            packing[n].append(item)
        else:
            room, n = capacity, len(packing)
            packing.append([item])
        if room > lengths[item]:
            insort(rooms, (room - lengths[item], n))
    return packing


def exchange(items: list[int], lengths: list[int], capacity: int, packing: Packing) -> list[int]:
    """Fill sequences better by giving them one of ``items`` for one or two shorter pieces they
    hold; returns the pieces that are left over, which are shorter in total."""
    loose = sorted((lengths[i], i) for i in items)
    for held in packing:
        room, best = capacity - sum(lengths[i] for i in held), (0, 0, ())
        for out in chain(combinations(held, 1), combinations(held, 2)) if room else ():
            size = sum(lengths[i] for i in out)
            at = bisect_left(loose, (size + room + 1, -1)) - 1
            if at >= 0 and loose[at][0] - size > best[0]:
                best = loose[at][0] - size, at, out
        if best[0]:
            held.append(loose.pop(best[1])[1])
            for i in best[2]:
                held.remove(i)
                insort(loose, (lengths[i], i))
    return [i for _, i in loose]


def crossover(parent: Packing, donor: Packing, lengths: list[int], capacity: int,
              random: np.random.Generator) -> Packing:
    """A child of ``parent`` that holds some of the fullest sequences of ``donor`` whole."""
    fullest = sorted(donor, key=lambda held: -sum(lengths[i] for i in held))[:max(1, len(donor) // 2)]
    chosen = random.choice(len(fullest), size=max(1, len(fullest) // 2), replace=False)
    injected = [list(fullest[n]) for n in chosen]
    taken = {i for held in injected for i in held}
    intact = [list(held) for held in parent if taken.isdisjoint(held)]
    displaced = [i for held in parent if not taken.isdisjoint(held) for i in held if i not in taken]
    packing = injected + intact
    return best_fit(exchange(displaced, lengths, capacity, packing), lengths, capacity, packing)


def fitness(packing: Packing, lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences first, then more uneven filling, which leaves larger gaps to use."""
    return len(packing), -sum(sum(lengths[i] for i in held) ** 2 for held in packing)


def evolve(lengths: list[int], capacity: int, elites: list[Packing], seed: int) -> Packing:
    """The best packing that one island finds in one epoch, starting from ``elites``."""
    least = -(-sum(lengths) // capacity)
    population = elites or [best_fit(list(range(len(lengths))), lengths, capacity, [])]
    random = np.random.default_rng(seed)
    while len(population) < POPULATION and min(map(len, population)) > least:
        opened = random.permutation(len(lengths))[:len(lengths) // 4].tolist()
        population.append(best_fit(list(set(range(len(lengths))) - set(opened)), lengths, capacity,
                                   best_fit(opened, lengths, capacity, [])))
    for _ in range(CHILDREN):
        population.sort(key=lambda p: fitness(p, lengths))
        if len(population[0]) <= least:
            break
        first, second = random.choice(len(population), size=2, replace=False)
        population = population[:POPULATION - 1] + [
            crossover(population[first], population[second], lengths, capacity, random)]
    return min(population, key=lambda p: fitness(p, lengths))


def numbered(packing: Packing, size: int) -> list[int]:
    """The sequence that holds each of ``size`` pieces."""
    places = [0] * size
    for n, held in enumerate(packing):
        for item in held:
            places[item] = n
    return places


def listed(places: np.ndarray) -> Packing:
    packing: Packing = [[] for _ in range(int(max(places, default=-1)) + 1)]
    for item, n in enumerate(places):
        packing[n].append(item)
    return packing


def pack_pieces(pieces: DataFrame, capacity: int, length: str = "length", seed: int = 0) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of ``capacity``; columns of
    those names are replaced.

    Offsets are gapless from 0. Pieces must be 1 to ``capacity`` long. Equal rows are packed as
    often as they occur, nulls in other columns are kept, and an empty table gives an empty result.
    """
    @F.pandas_udf("array<int>")
    def search(lengths: pd.Series, own: pd.Series, neighbour: pd.Series, seeds: pd.Series) -> pd.Series:
        found = []
        for sizes, *elites, start in zip(lengths, own, neighbour, seeds):
            sizes = sizes.tolist()
            packing = evolve(sizes, capacity, [listed(e) for e in elites if e is not None], start)
            found.append(numbered(packing, len(sizes)))
        return pd.Series(found)

    def by_id(one: Column, other: Column) -> Column:
        return F.when(one["id"] < other["id"], -1).when(one["id"] > other["id"], 1).otherwise(0)

    rows = stored(pieces.select(F.struct("*").alias("row"), F.col(length).cast("int").alias("length"),
                                F.monotonically_increasing_id().alias("id")))
    partial = rows.where(F.col("length") < capacity)
    blocks = max(1, round(partial.count() / BLOCK))
    dealt = stored(partial.groupBy(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks)).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("id", "length", "row")), by_id).alias("held")))

    none = F.lit(None).cast("array<int>")
    islands = dealt.select("block", F.col("held.length").alias("lengths"), none.alias("own"), none.alias("neighbour"),
                           F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    ring = Window.partitionBy("block").orderBy("island")
    for epoch in range(EPOCHS):
        start = F.pmod(F.xxhash64("block", "island", F.lit(epoch), F.lit(seed)), F.lit(2**31))
        evolved = stored(islands.withColumn("own", search("lengths", "own", "neighbour", start)))
        islands = evolved.withColumn("neighbour", F.coalesce(
            F.lead("own").over(ring), F.first("own").over(Window.partitionBy("block"))))
    best = evolved.groupBy("block").agg(F.min_by("own", F.array_max("own")).alias("places"))

    placed = dealt.join(best, "block").select("block", F.posexplode("held").alias("at", "piece"), "places").select(
        "piece.*", F.struct("block", F.get("places", F.col("at"))).alias("sequence"))
    before = Window.partitionBy("sequence").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    filled = placed.select("row", (F.first("id").over(before.rowsBetween(Window.unboundedPreceding, 0))).alias("sequence_id"),
                           F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    whole = rows.where(F.col("length") == capacity).select(
        "row", F.col("id").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = [F.col(f"row.`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    return filled.unionByName(whole).select(*rest, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The pieces of all documents and their places in sequences of ``capacity`` token ids.

    A null or empty text is a single end mark; a null key is kept.
    """
    return pack_pieces(token_pieces(docs, tokenizer, capacity, key, text), capacity)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2,048 token ids."""
    return pack_documents(documents(spark, tables), tokenizer_file())
