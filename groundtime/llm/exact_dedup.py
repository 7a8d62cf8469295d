"""Exact deduplication by content-defined chunks.

Every text is cut where its own content says so: behind three bytes whose hashes meet a condition
that holds about once in a thousand places. No cut depends on where the text begins, so an
insertion changes only the chunks it touches, and documents that share long passages share chunks. Equal chunks get one identifier,
proven equal by their SHA-256 digests, and a document becomes the ordered list of its chunks'
identifiers. Two documents are equal when their lists are; only digests and identifiers are
shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundtime.llm.texts import SPACE, documents, stored, whole

#: Bytes between two cuts: at least, and at most where no place for a cut comes up.
LEAST, MOST = 64, 8000


def byte_class(turn: int, size: int) -> str:
    """A pattern for ``size`` of the 256 bytes, dealt out by a multiplicative hash."""
    return "[" + "".join(f"\\x{b:02X}" for b in range(256) if (b * 157 + turn * 89) % 256 < size) + "]"


#: Three bytes after which a text is cut, about once in a thousand bytes of ordinary text.
CUT = "".join(byte_class(turn, 36) for turn in range(3))
#: Each match is one chunk; the matches together are the whole text.
CHUNK = f"(?s).{{{LEAST - 3},{MOST - 3}}}?{CUT}|(?s).{{1,{MOST}}}"


def one_space(text: Column) -> Column:
    """``text`` with every run of white space replaced by one space."""
    return F.regexp_replace(text, SPACE, " ")


def chunks(text: Column) -> Column:
    """The content-defined chunks of a text in order, as bytes; an empty text is one empty chunk.

    The pattern sees the text's UTF-8 bytes, so the rule is the same in every script.
    """
    latin = "ISO-8859-1"
    found = F.regexp_extract_all(F.decode(F.encode(text, "UTF-8"), latin), F.lit(CHUNK), 0)
    return F.when(text == "", F.array(F.lit(b""))).otherwise(F.transform(found, lambda c: F.encode(c, latin)))


def chunk_recipes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``row``, ``key``, ``text_sha256`` and ``recipe``, the ordered
    identifiers of its chunks. Equal recipes mean equal texts up to white space."""
    texts = docs.select(F.col(key).alias("key"), one_space(whole(text)).alias("text"))
    digests = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), "key",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda c: F.unhex(F.sha2(c, 256))).alias("digests")))
    places = digests.select("row", "key", "text_sha256", F.posexplode("digests").alias("place", "digest"))
    names = (places.withColumn("chunk_id", F.monotonically_increasing_id())
             .groupBy("digest").agg(F.min("chunk_id").alias("chunk_id")))
    listed = F.sort_array(F.collect_list(F.struct("place", "chunk_id")))
    return (places.join(names, "digest").groupBy("row", "key", "text_sha256")
            .agg(F.transform(listed, lambda c: c["chunk_id"]).alias("recipe")))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal once white space is evened out.

    Returns one row per input row: ``key``, ``keep_id`` (smallest key of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the evened text. Null and empty texts form
    one group; a null key counts as smaller than any other. Where equal rows share the smallest
    key, exactly one of them is kept. An empty table gives an empty result.
    """
    recipes = stored(chunk_recipes(docs, key, text))
    groups = stored(recipes.groupBy("recipe").agg(
        F.min(F.struct("key", "row")).alias("first"), F.count("*").alias("group_size")))
    return recipes.join(groups, "recipe").select(
        F.col("key").alias(key), F.col("first.key").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Rows that repeat both key and text are copies too, so one of them stays.
    """
    kept = exact_duplicates(docs, key, text).where("kept").select(
        F.struct(F.col(key).alias("key"), F.col("text_sha256").alias("digest")).alias("match"))
    named = docs.select(
        F.struct(F.col(key).alias("key"), F.sha2(one_space(whole(text)), 256).alias("digest")).alias("match"),
        F.struct("*").alias("doc"))
    copy = F.row_number().over(Window.partitionBy("match").orderBy("match"))
    return named.join(kept, "match").withColumn("copy", copy).where("copy = 1").select("doc.*")


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(documents(spark, tables))
