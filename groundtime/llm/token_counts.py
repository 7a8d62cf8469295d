"""Token counts of a corpus for every context length, from one exact histogram.

Each document is reduced to its number of token ids, and documents are counted by that number.
Sums over the histogram then say, for any context limit, how many documents fit, how many tokens
remain when longer ones are cut there, and which length a given share of documents stays within.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundtime.llm.encoding import encoder, tokenizer_file
from groundtime.llm.texts import documents, stored

#: Texts encoded together; neighbouring lengths summed together.
BATCH, BAND = 500, 512


def encoded_lengths(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``length``: the number of token ids of each row's text; a null text counts as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                lengths = encoder(tokenizer).lengths(batch.column(0).slice(start, BATCH).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["length"])
    return docs.select(F.col(text).cast("string").cast("binary")).mapInArrow(count, "length long")


def length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``length`` and ``n_docs``: the documents with exactly that many token ids."""
    return encoded_lengths(docs, tokenizer, text).groupBy("length").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, one row per length that occurs.

    ``docs_within`` documents have at most ``context_limit`` ids and ``share_within`` is their
    share, so the q-quantile is the first limit whose share reaches q. Cutting longer documents
    at the limit keeps ``tokens_kept`` ids and loses ``tokens_cut``. Between two rows, each step
    of the limit keeps one more id of every document not within the lower row. An empty
    histogram gives no rows.
    """
    banded = stored(histogram.select(
        "length", "n_docs", (F.col("length") * F.col("n_docs")).alias("n_tokens"),
        F.floor(F.col("length") / BAND).alias("band")))
    longer_bands = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = banded.groupBy("band").agg(F.sum("n_docs").alias("docs"), F.sum("n_tokens").alias("tokens"))
    above = bands.select("band", *[F.coalesce(F.sum(c).over(longer_bands), F.lit(0)).alias(f"{c}_above")
                                   for c in ("docs", "tokens")],
                         *[F.sum(c).over(Window.partitionBy()).alias(f"all_{c}") for c in ("docs", "tokens")])
    longer = Window.partitionBy("band").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    docs_cut = F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_above")
    tokens_longer = F.coalesce(F.sum("n_tokens").over(longer), F.lit(0)) + F.col("tokens_above")
    cut = banded.join(above, "band").select(
        F.col("length").alias("context_limit"), "n_docs", docs_cut.alias("docs_cut"),
        tokens_longer.alias("tokens_longer"), "all_docs", "all_tokens")
    tokens_cut = F.col("tokens_longer") - F.col("docs_cut") * F.col("context_limit")
    return cut.select(
        "context_limit", "n_docs", (F.col("all_docs") - F.col("docs_cut")).alias("docs_within"),
        (1 - F.col("docs_cut") / F.col("all_docs")).alias("share_within"),
        (F.col("all_tokens") - tokens_cut).alias("tokens_kept"), tokens_cut.alias("tokens_cut"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Totals, quantiles and truncated totals of all documents for every context limit."""
    return context_limits(length_histogram(documents(spark, tables), tokenizer_file()))
