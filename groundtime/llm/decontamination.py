"""Finding and removing documents that contain passages of benchmark items.

The training text is indexed, not the benchmark: each shard of documents gets a suffix array over
its words, and every suffix of every item is looked up there by binary search. That gives the
longest verbatim match of the suffix and where it is; where it spans a whole window, all places
that share the window are its neighbours in the array. Only runs of words that items have at all
enter the array, as no other place can match. Shards are made where the documents are read, so
nothing is shuffled; items are sent to the shards in blocks of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.llm.texts import documents

WINDOW = 10
#: Bytes of text in one suffix array; a longer document has an array of its own.
SHARD = 8_000_000
#: Bytes of item text looked up together.
BLOCK = 8_000_000
#: Letters A to Z in lower case; every other ASCII character but digits and letters parts words.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(PLAIN).split()


class Items:
    """The words of some benchmark items as numbers, and all their suffixes worth a look.

    ``text`` has a 0 behind each item. A suffix counts from ``starts`` on and must match over
    ``needs`` words: a window, or the whole of an item that is shorter.
    """

    def __init__(self, rows: list[tuple[str, bytes | None]], window: int):
        split = [(name, held) for name, text in rows if (held := words(text))]
        self.names = np.array([name for name, _ in split], object)
        self.numbers = {w: n for n, w in enumerate(dict.fromkeys(chain.from_iterable(h for _, h in split)), 1)}
        sizes = np.array([len(held) for _, held in split], np.int64)
        self.text = np.fromiter(chain.from_iterable((*map(self.numbers.get, held), 0) for _, held in split), np.int64)
        suffixes = np.maximum(sizes - window, 0) + 1
        self.item = np.repeat(np.arange(len(split)), suffixes)
        self.place = np.arange(len(self.item)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
        self.starts = (np.cumsum(sizes + 1) - sizes - 1)[self.item] + self.place
        self.needs = np.minimum(sizes, window)[self.item]
        self.left = sizes[self.item] - self.place

        # equal windows get one number, so that a window of many items is looked up once
        shape = np.arange(window)
        held = np.where(shape < self.needs[:, None], self.text[np.minimum(self.starts[:, None] + shape, len(self.text) - 1)], 0)
        self.window = np.unique(held, axis=0, return_inverse=True)[1].reshape(-1) if len(held) else self.item
        by_window = np.unique(np.stack([self.window, self.item]), axis=1)
        self.owners = by_window[1]
        self.first_owner = np.searchsorted(by_window[0], np.arange(self.window.max(initial=-1) + 2))

    def having(self, windows: np.ndarray) -> set[str]:
        """Names of the items that have one of ``windows``."""
        return {name for w in np.unique(windows)
                for name in self.names[self.owners[self.first_owner[w]:self.first_owner[w + 1]]]}


class SuffixArray:
    """The suffixes of ``text`` (numbers, 0 ends a run) in order of their first ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text = text
        rank = text + 1
        self.order, known = np.argsort(rank, kind="stable"), 1
        while known < depth:
            key = rank * (max(len(text), rank.max(initial=0)) + 2)
            key[:-known] += rank[known:]
            self.order = np.argsort(key, kind="stable")
            rank = np.empty_like(rank)
            rank[self.order] = np.cumsum(np.diff(key[self.order], prepend=-1) != 0)
            known *= 2
            if rank.max(initial=0) == len(text):
                break

    def compare(self, places: np.ndarray, items: Items, starts: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that each suffix here shares with one of ``items``, up to its depth, and which
        one comes first: -1 for the suffix here, 0 for neither."""
        shared, sign = depths.copy(), np.zeros(len(places), np.int64)
        todo, step = np.arange(len(places)), 0
        while len(todo):
            here, there = self.text[places[todo] + step], items.text[starts[todo] + step]
            same = here == there
            shared[todo[~same]], sign[todo[~same]] = step, np.sign(here - there)[~same]
            step += 1
            todo = todo[same & (depths[todo] > step)]
        return shared, sign

    def search(self, items: Items, starts: np.ndarray, depths: np.ndarray, behind: bool = False) -> np.ndarray:
        """Where each item suffix belongs in the order: before or ``behind`` all that equal it."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order))
        while len(todo := np.flatnonzero(low < high)):
            middle = (low[todo] + high[todo]) // 2
            smaller = self.compare(self.order[middle], items, starts[todo], depths[todo])[1] < behind
            low[todo] = np.where(smaller, middle + 1, low[todo])
            high[todo] = np.where(smaller, high[todo], middle)
        return low

    def longest(self, items: Items) -> tuple[np.ndarray, np.ndarray]:
        """Length and place of the longest match of each item suffix: it is beside the place
        where the suffix itself would be."""
        if not len(self.order):
            return np.zeros(len(items.starts), np.int64), np.zeros(len(items.starts), np.int64)
        at = self.search(items, items.starts, items.left)
        sides = [self.order[np.clip(at + side, 0, len(self.order) - 1)] for side in (-1, 0)]
        before, behind = (self.compare(side, items, items.starts, items.left)[0] for side in sides)
        return np.maximum(before, behind), np.where(before > behind, *sides)


class Shard:
    """Some documents with the suffix array of those words that could match."""

    def __init__(self, texts: list[bytes | None], items: Items):
        split = [words(text) for text in texts]
        self.sizes = np.fromiter(map(len, split), np.int64, len(split))
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        flat = np.fromiter(map(items.numbers.get, chain.from_iterable((*held, None) for held in split), repeat(0)),
                           np.int64, self.sizes.sum() + len(split))
        edges = np.flatnonzero(np.diff(flat > 0, prepend=False, append=False)).reshape(-1, 2)
        runs = edges[edges[:, 1] - edges[:, 0] >= items.needs.min(initial=WINDOW)]
        held = np.zeros(len(flat) + 1, np.int64)
        held[runs[:, 0]] += 1
        held[runs[:, 1] + 1] -= 1  # with the 0 that ends the run
        self.places = np.flatnonzero(np.cumsum(held))
        self.array = SuffixArray(flat[self.places], items.left.max(initial=0))

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, side="right") - 1

    def hits(self, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start in the shard, length and number of every window found."""
        matched = np.flatnonzero(self.array.longest(items)[0] >= items.needs)
        windows, first = np.unique(items.window[matched], return_index=True)
        starts, needs = items.starts[matched[first]], items.needs[matched[first]]
        low = self.array.search(items, starts, needs)
        count = self.array.search(items, starts, needs, behind=True) - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return self.places[self.array.order[at]], np.repeat(needs, count), np.repeat(windows, count)


def shards(column: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """The texts of a batch in runs of about ``SHARD`` bytes, each with its first row."""
    texts = column.cast(pa.binary()).to_pylist()
    first, size = 0, 0
    for row, text in enumerate(texts):
        size += len(text or b"")
        if size >= SHARD or row == len(texts) - 1:
            yield first, texts[first:row + 1]
            first, size = row + 1, 0


def blocks(items: DataFrame, item: str, text: str, window: int) -> Iterator[Broadcast]:
    """The items in blocks of about ``BLOCK`` bytes."""
    named = items.select(F.coalesce(F.col(item).cast("string"), F.lit("null")).alias("item"),
                         F.col(text).cast("string").cast("binary").alias("text"))
    parts = int((named.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK) + 1
    for part in range(parts):
        rows = named.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield items.sparkSession.sparkContext.broadcast(Items([(r.item, r.text) for r in rows], window))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """The words of each document that ``benchmark`` items have as well.

    A window is ``window`` consecutive words of an item, or all words of a shorter item; letters
    A to Z in either case are equal. Returns one row per document: ``row`` (all its columns),
    ``n_words``, ``passages`` (ranges of words inside found windows: start and end, from 0, the
    end exclusive) and ``items`` (names of the items found, each once, as text). Null and empty
    texts have no words, items without words are never found, a null item name reads ``null``.
    """
    at = docs.columns.index(text)
    found = docs.withColumn(text, F.col(text).cast("string")).select(
        F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:long,end:long>>").alias("passages"), F.array().cast("array<string>").alias("items"))

    def look(sent: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sent.value
        for batch in batches:
            for first, texts in shards(batch.column("row").field(at)):
                part, shard = batch.slice(first, len(texts)), Shard(texts, items)
                starts, lengths, windows = shard.hits(items)
                passages, names = part.column("passages").to_pylist(), part.column("items").to_pylist()
                order = np.argsort(starts, kind="stable")
                owners = shard.document(starts[order])
                for own in np.split(order, np.flatnonzero(np.diff(owners)) + 1) if len(order) else []:
                    doc = int(shard.document(starts[own[:1]])[0])
                    begin = (starts[own] - shard.starts[doc]).tolist()
                    passages[doc] = merged([*((p["start"], p["end"]) for p in passages[doc]),
                                            *zip(begin, (starts[own] - shard.starts[doc] + lengths[own]).tolist())])
                    names[doc] = sorted(items.having(windows[own]).union(names[doc]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(shard.sizes), pa.array(passages, part.column("passages").type),
                     pa.array(names, pa.list_(pa.string()))], ["row", "n_words", "passages", "items"])

    for sent in blocks(benchmark, item, item_text, window):
        found = found.mapInArrow(lambda batches, sent=sent: look(sent, batches), found.schema)
    return found


def merged(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The ranges that cover the same numbers without touching each other."""
    out: list[dict[str, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def longest_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """For each item that a document has a window of: the longest verbatim match of all documents.

    Returns ``item`` (as text), ``words`` (length of the match), ``item_start``, the document's
    ``key`` and ``doc_start`` (first words of the match, from 0). Of equally long matches, the
    one that starts last in its item stays, then the one with the greatest key.
    """
    kind = dict(docs.dtypes)[key]
    schema = f"item string, words long, item_start long, key {kind}, doc_start long"

    def look(sent: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sent.value
        for batch in batches:
            for first, texts in shards(batch.column("text")):
                shard = Shard(texts, items)
                lengths, at = shard.array.longest(items)
                best = np.lexsort((items.place, lengths, items.item))
                best = best[np.diff(items.item[best], append=-1) != 0]
                best = best[lengths[best] >= items.needs[best]]
                places = shard.places[at[best]]
                owners = shard.document(places)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items.names[items.item[best]], pa.string()), pa.array(lengths[best]),
                     pa.array(items.place[best]), batch.column("key").take(pa.array(first + owners)),
                     pa.array(places - shard.starts[owners])], ["item", "words", "item_start", "key", "doc_start"])

    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    found = [texts.mapInArrow(lambda batches, sent=sent: look(sent, batches), schema)
             for sent in blocks(benchmark, item, item_text, window)]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    best = every.groupBy("item").agg(F.max(F.struct("words", "item_start", "key", "doc_start")).alias("best"))
    return best.select("item", "best.words", "best.item_start", F.col("best.key").alias(key), "best.doc_start")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                        item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without those that contain a window of an item, all columns unchanged."""
    found = benchmark_passages(docs, benchmark, text, item, item_text, window)
    return found.where(F.size("passages") == 0).select("row.*")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document stand in ten-word windows of benchmark items, and whose."""
    found = benchmark_passages(documents(spark, tables).select("doc_id", "text"),
                               spark.read.parquet(f"{tables}/benchmark.parquet"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select("row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("passages") > 0).alias("contaminated"))
