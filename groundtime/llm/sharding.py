"""A reproducible shuffle into shards whose every position can be computed.

Rows get global numbers in key order, and a keyed permutation of those numbers says where each
row goes. The permutation is a Feistel network on pairs of digits; a result beyond the last row
is fed through again until it falls inside. Nothing is stored but the seed and the row count, so
any reader can compute the shard and slot of a row number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.llm.texts import documents, row_mark, whole
from groundtime.operators.ranking import global_rank

ROUNDS = 6


def scrambled(values: np.ndarray, key: int) -> np.ndarray:
    """Pseudo-random 64-bit values, one for each input value and key."""
    x = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permuted(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A one-to-one shuffle of the numbers 0 to ``size`` - 1."""
    base = np.uint64(int(np.ceil(np.sqrt(float(size)))) + 1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] // base, out[todo] % base
        for turn in range(ROUNDS):
            left, right = right, (left + scrambled(right, seed * ROUNDS + turn) % base) % base
        out[todo] = left * base + right
        todo = todo[out[todo] >= np.uint64(size)]
    return out.astype(np.int64)


def assign_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, both from 0, replacing columns of those names.

    Shard sizes differ by one row at most and slots have no gaps. The same rows get the same
    places whatever their order or partitioning; a null key comes first, and rows that share a
    key are told apart by their other columns. Equal rows may swap places. Pass the columns that
    the result needs: they are sorted and stored once.
    """
    named = rows.select(F.struct("*").alias("row"), F.col(key).alias("key"),
                        row_mark(rows).alias("mark"), F.monotonically_increasing_id().alias("copy"))
    ranked = global_rank(named, ["key", "mark", "copy"], "number")
    size = ranked.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy() - 1, size, seed))

    placed = ranked.select("row", place("number").alias("place"))
    rest = [F.col(f"row.`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    return placed.select(*rest, F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col("place") / shards).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = whole("text")
    sized = documents(spark, tables).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sized, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
