"""Removing passages that an earlier document already has.

A repeat of ``WINDOW`` words always holds one whole block of ``BLOCK`` words that starts at a
multiple of ``BLOCK`` in the earlier document. So the fixed, non-overlapping blocks of all
documents are the index, and every rolling run of ``BLOCK`` words probes it. Only around hits
are full windows compared; neighbouring windows that match join into maximal repeats.

Runs are dealt to tasks by their hash, as packed arrays rather than rows. Each task first settles
what it can among its own documents and passes on one document per run, so a passage that a third
of all documents share costs no task more than one entry from each other task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.llm.hashing import run_hashes, word_hashes
from groundtime.llm.texts import documents

WINDOW, BLOCK = 13, 7
#: Bytes of text whose runs are settled together, and that a task holds of each dealt part.
TEXT_BYTES = 8_000_000
#: Entries: runs by hash (``keys``) at word ``places`` of document ``docs``, in table row ``rows``;
#: ``part`` is the task they are for, and settled ones are only passed on.
ENTRIES = "part long, settled boolean, keys binary, docs binary, rows binary, places binary"
NAMES = ["keys", "docs", "rows", "places"]
TYPES = {"keys": np.dtype("<u8"), "docs": np.dtype("<i8"), "rows": np.dtype("<i8"), "places": np.dtype("<u4")}
ANCHORED, SHARED = np.uint64(1), np.uint64(2)

Runs = dict[str, np.ndarray]


def packed(values: np.ndarray, kind: np.dtype) -> bytes:
    """The values byte by byte, all first bytes first: neighbours are alike and compress well."""
    return values.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes()


def unpacked(data: bytes, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind).ravel()


def dealt(runs: Runs, parts: np.ndarray, settled: bool) -> Iterator[tuple]:
    """One row of packed entries for each part."""
    order = np.argsort(parts, kind="stable")
    names, starts = np.unique(parts[order], return_index=True)
    for part, held in zip(names.tolist(), np.split(order, starts[1:]) if len(order) else []):
        yield part, settled, *(packed(runs[n][held], TYPES[n]) if n in runs else b"" for n in NAMES)


def gathered(block: pd.DataFrame) -> Runs:
    """The entries of several rows together."""
    return {n: np.concatenate([unpacked(data, TYPES[n]) for data in block[n]] or [np.zeros(0, TYPES[n])]) for n in NAMES}


def groups(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together, where each key starts in it, the key number of
    each entry, and the smallest document of each key."""
    order = np.argsort(keys, kind="stable")
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    starts = np.flatnonzero(fresh)
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(fresh) - 1
    return order, starts, number, np.minimum.reduceat(docs[order], starts) if len(keys) else docs


def probes(docs: np.ndarray, texts: list[bytes | None], parts: int) -> Iterator[tuple]:
    """Entries for every rolling run of ``BLOCK`` words, marked where it is an indexed block."""
    found = [run_hashes(word_hashes(text), BLOCK) for text in texts]
    sizes = [len(f) for f in found]
    keys, owner = np.concatenate(found), np.repeat(docs, sizes)
    places = np.concatenate([np.arange(n) for n in sizes])
    if not len(keys):
        return
    order, starts, number, first = groups(keys, owner)
    anchored = np.logical_or.reduceat((places % BLOCK == 0)[order], starts)[number]
    own = owner == first[number]
    shared = np.logical_or.reduceat(~own[order], starts)[number]
    # the lowest bits of the hash make room for two marks; a rare false hit is sorted out later
    marked = (keys >> np.uint64(34) << np.uint64(2)) | anchored * ANCHORED | shared * SHARED
    yield from dealt({"keys": marked[own], "docs": owner[own], "places": places[own]},
                     (keys[own] % np.uint64(parts)).astype(np.int64), False)
    yield from dealt({"docs": owner[~own], "places": places[~own]}, owner[~own] % parts, True)


def hits(block: pd.DataFrame, parts: int) -> pd.DataFrame:
    """The runs that an indexed block of another document equals, and those blocks themselves."""
    runs = gathered(block[~block["settled"]])
    rows = list(block[block["settled"]][ENTRY_COLUMNS].itertuples(index=False, name=None))
    if len(runs["keys"]):
        order, starts, number, first = groups(runs["keys"] >> np.uint64(2), runs["docs"])
        anchored = np.logical_or.reduceat((runs["keys"] & ANCHORED > 0)[order], starts)
        shared = np.logical_or.reduceat(((runs["keys"] & SHARED > 0) | (runs["docs"] != first[number]))[order], starts)
        hit = (anchored & shared)[number]
        found = {n: runs[n][hit] for n in ("docs", "places")}
        rows += dealt(found, found["docs"] % parts, True)
    return pd.DataFrame(rows, columns=ENTRY_COLUMNS)


def by_document(entries: Runs, name: str) -> dict[int, np.ndarray]:
    """The places of each document or row."""
    order = np.argsort(entries[name], kind="stable")
    names, starts = np.unique(entries[name][order], return_index=True)
    return dict(zip(names.tolist(), np.split(entries["places"][order].astype(np.int64), starts[1:]) if len(order) else []))


def windows(texts: pd.DataFrame, found: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Entries for the full windows around hits; repeats within this part are settled."""
    hit, held = by_document(gathered(found), "docs"), []
    for doc, row, text in zip(texts["doc"], texts["row"], texts["text"]):
        if doc in hit:
            whole = run_hashes(word_hashes(text), WINDOW)
            near = np.zeros(len(whole) + WINDOW, np.int64)
            for at in range(WINDOW - BLOCK + 1):
                start = hit[doc] - at
                near[start[(start >= 0) & (start < len(whole))]] = 1
            places = np.flatnonzero(near[:len(whole)])
            held.append((whole[places], np.full(len(places), doc), np.full(len(places), row), places))
    if not sum(len(h[0]) for h in held):
        return pd.DataFrame([], columns=ENTRY_COLUMNS)
    runs = dict(zip(NAMES, map(np.concatenate, zip(*held))))
    _, _, number, first = groups(runs["keys"], runs["docs"])
    own = runs["docs"] == first[number]
    sent, later = ({n: v[mask] for n, v in runs.items()} for mask in (own, ~own))
    return pd.DataFrame([*dealt(sent, (sent["keys"] % np.uint64(parts)).astype(np.int64), False), *repeated(later, parts)],
                        columns=ENTRY_COLUMNS)


def repeated(runs: Runs, parts: int) -> Iterator[tuple]:
    """Settled entries for windows that are repeats; only their places are still needed."""
    return dealt({"rows": runs["rows"], "places": runs["places"]}, runs["docs"] % parts, True)


def repeats(block: pd.DataFrame, parts: int) -> pd.DataFrame:
    """The windows that a document with a smaller key has too."""
    runs = gathered(block[~block["settled"]])
    rows = list(block[block["settled"]][ENTRY_COLUMNS].itertuples(index=False, name=None))
    if len(runs["keys"]):
        _, _, number, first = groups(runs["keys"], runs["docs"])
        later = runs["docs"] > first[number]
        rows += repeated({n: v[later] for n, v in runs.items()}, parts)
    return pd.DataFrame(rows, columns=ENTRY_COLUMNS)


def without_repeats(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """Each text's words outside all repeats, joined by spaces, and their numbers."""
    repeated, out = by_document(gathered(found), "rows"), []
    for row, text in zip(texts["row"], texts["text"]):
        words = (text or b"").split()
        covered = np.zeros(len(words) + 1, np.int64)
        if row in repeated:
            starts = np.unique(repeated[row])
            covered[starts] += 1
            covered[starts + WINDOW] -= 1
        kept = np.flatnonzero(np.cumsum(covered)[:-1] == 0)
        out.append((len(words), len(words) - len(kept), b" ".join([words[i] for i in kept] if row in repeated else words)))
    return texts[["doc"]].assign(**dict(zip(("n_words", "n_removed", "kept"), zip(*out))))


ENTRY_COLUMNS = ["part", "settled", *NAMES]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """Each document without the words that lie in a window of ``WINDOW`` words which also starts
    in a document with a smaller key.

    Returns one row per input row: ``key`` (a long), ``n_words``, ``n_removed`` and ``kept_text``,
    the remaining words joined by single spaces, or its SHA-256 as ``kept_sha256`` if ``digest``.
    Windows are judged on the input. A null text has no words, a null key is the smallest, rows
    that share a key don't count as repeats of each other, and an empty table gives no rows.
    """
    smallest = F.lit(-(2**63)).cast("long")
    named = docs.select(F.coalesce(F.col(key).cast("long"), smallest).alias("doc"),
                        F.col(text).cast("string").cast("binary").alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TEXT_BYTES) | 1

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(t.as_py() or b"") for t in batch.column("text")])
            cuts = np.unique(np.searchsorted(sizes, np.arange(0, sizes[-1] + TEXT_BYTES, TEXT_BYTES), "left")).tolist() if len(sizes) else []
            for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
                if low < high:
                    part = batch.slice(low, high - low)
                    rows = list(probes(part.column("doc").to_numpy(), part.column("text").to_pylist(), parts))
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=ENTRY_COLUMNS), schema=SCHEMA, preserve_index=False)

    texts = named.select(F.pmod("doc", F.lit(parts)).alias("part"), "doc", F.xxhash64("doc", "text").alias("row"), "text")
    near = named.mapInArrow(probe, ENTRIES).groupBy("part").applyInPandas(lambda b: hits(b, parts), ENTRIES)
    full = texts.groupBy("part").cogroup(near.groupBy("part")).applyInPandas(lambda t, f: windows(t, f, parts), ENTRIES)
    again = full.groupBy("part").applyInPandas(lambda b: repeats(b, parts), ENTRIES)
    left = texts.groupBy("part").cogroup(again.groupBy("part")).applyInPandas(
        lambda t, f: finished(t, f, digest), "doc long, n_words long, n_removed long, kept string")
    return left.select(F.nullif("doc", smallest).alias(key), "n_words", "n_removed",
                       F.col("kept").alias("kept_sha256" if digest else "kept_text"))


SCHEMA = pa.schema([("part", pa.int64()), ("settled", pa.bool_()), *((n, pa.binary()) for n in NAMES)])


def finished(texts: pd.DataFrame, found: pd.DataFrame, digest: bool) -> pd.DataFrame:
    if texts.empty:
        return pd.DataFrame([], columns=["doc", "n_words", "n_removed", "kept"])
    out = without_repeats(texts, found)
    return out.assign(kept=[sha256(k).hexdigest() if digest else k.decode("utf-8", "replace") for k in out["kept"]])


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    return remove_repeats(documents(spark, tables), digest=True)
