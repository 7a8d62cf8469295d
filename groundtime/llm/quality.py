"""Quality rules whose limits adapt to each language and source.

A fixed cut-off that suits encyclopedia prose throws away source code and keeps junk elsewhere.
Here each measure of a text is compared with what is usual in its own language and source. The
usual values come from quantile sketches: counts in buckets of a fixed relative width, which are
built next to the data, merge by adding up, and are the same in every run and for any layout.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.llm.texts import SPACE, WORD, bind, documents, keep_marked, row_mark, stored, total, whole

#: Characters that pile up in markup, tables and damaged text.
SYMBOLS = "#*$%&|<>"
#: Each measure, with the least distance above the median that can count as unusual: in a source
#: where almost every text has the same value, any other value would otherwise be far off.
MEASURES = {"symbols_per_word": 0.1, "duplicate_lines": 0.4, "repeated_words": 0.45, "word_length": 1.5}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: Column) -> Column:
    """Number of words inside a run of three words that occurs twice or more in the text."""
    def run(word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
    runs = F.slice(F.transform(words, run), 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return bind(runs, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long"))
                .otherwise(covered_by_repeats(found)))


def covered_by_repeats(runs: Column) -> Column:
    """Number of words covered by the runs of three words whose hashes occur more than once.

    The low bits of each hash are replaced by the run's position, so that one sort of plain
    numbers brings equal runs together and still tells where they are. Whole hashes then decide
    among the few that look equal.
    """
    bits = F.ceil(F.log2(F.size(runs) + F.lit(1.0))).cast("int")
    three = F.lit(3).cast("long")

    def covered(bits: Column) -> Column:
        placed = F.transform(runs, lambda run, i: F.call_function("shiftleft", run, bits).bitwiseOR(i.cast("long")))
        return bind(F.sort_array(placed), lambda keys: repeats(keys, bits))

    def repeats(keys: Column, bits: Column) -> Column:
        def same(key: Column, other: Column) -> Column:
            return F.call_function("shiftrightunsigned", key.bitwiseXOR(other), bits) == 0
        again = F.filter(keys, lambda key, i: same(key, F.get(keys, i + 1)) | same(key, F.get(keys, i - 1)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        whole_runs = F.transform(again, lambda key: F.struct(
            F.get(runs, key.bitwiseAND(mask).cast("int")).alias("run"), key.bitwiseAND(mask).alias("place")))
        return bind(F.sort_array(whole_runs), counted)

    def counted(found: Column) -> Column:
        equal = F.filter(found, lambda one, i: (one["run"] == F.get(found, i + 1)["run"]) | (one["run"] == F.get(found, i - 1)["run"]))
        return bind(F.sort_array(F.transform(equal, lambda one: one["place"])), lambda at: total(F.transform(
            at, lambda place, i: F.least(three, F.coalesce(F.get(at, i + 1) - place, three)))))

    return bind(bits, covered)


def text_counts(text: Column) -> dict[str, Column]:
    """The counts the rules are made of, for a text that is not null."""
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "words": bind(words, lambda found: F.struct(
            F.size(found).cast("long").alias("n"), F.length(F.array_join(found, "")).cast("long").alias("chars"),
            repeated_words(found).alias("repeated"))),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "lines": bind(lines, lambda found: F.struct(
            F.size(found).cast("long").alias("n"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("again"))),
    }


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """The counts and measures of each text, beside ``doc`` (the other columns) and ``mark``, a
    hash of the whole row by which a decision finds its row again."""
    rest = [f"`{c}`" for c in docs.columns if c != text]
    counted = docs.select(
        F.struct(*rest, F.lit(None).alias("_")).alias("doc"), row_mark(docs).alias("mark"),
        whole(text).alias("text")).select(
            "doc", "mark", *[count.alias(name) for name, count in text_counts(F.col("text")).items()])
    words, lines = F.greatest(F.col("words.n"), F.lit(1)), F.greatest(F.col("lines.n"), F.lit(1))
    return counted.select(
        "doc", "mark", F.col("words.n").alias("n_words"), F.col("words.chars").alias("word_chars"), "n_symbols",
        F.col("lines.again").alias("n_dup_lines"), F.col("words.repeated").alias("n_repeat_words"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("lines.again") / lines).alias("duplicate_lines"),
        (F.col("words.repeated") / words).alias("repeated_words"),
        (F.col("words.chars") / words).alias("word_length"))


def bucket(value: Column) -> Column:
    """Number of the sketch's bucket for ``value``: about 0.00005 wide near 0, half a percent from 0.01 on."""
    return F.round(F.asinh(value * 100) * 200).cast("long")


def adaptive_limits(measures: DataFrame, lang: str = "lang", source: str = "source", spread: float = 4.0) -> DataFrame:
    """The largest usual value of each measure per language and source, whatever their size.

    It lies ``spread`` interquartile ranges above the median. A quantile is off by half a bucket
    at most, which is a quarter of a percent or 0.000025.
    """
    group = [F.col(f"doc.{lang}").alias("lang"), F.col(f"doc.{source}").alias("source")]
    sketch = measures.select(*group, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), bucket(F.col(m)).alias("bucket")) for m in MEASURES])).alias("at")).groupBy(
        "lang", "source", "at").agg(F.count("*").alias("n"))
    quartiles = sketch.groupBy("lang", "source", "at.measure").agg(F.transform(
        F.percentile("at.bucket", [0.25, 0.5, 0.75], F.col("n")), lambda at: F.sinh(at / 200) / 100).alias("q"))
    return quartiles.groupBy("lang", "source").agg(*[
        F.max(F.when(F.col("measure") == m, F.col("q")[1] + F.greatest(F.lit(least), spread * (F.col("q")[2] - F.col("q")[0]))))
        .alias(f"{m}_limit") for m, least in MEASURES.items()])


def quality_verdicts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Judge every document; one row per input row with its counts, ``base_failed`` and ``kept``.

    A text fails outright with fewer than 50 words, or when over half of its words are in
    repeated runs of three. The rest is kept if no measure exceeds its language's and source's
    limit. Null texts count as empty and fail; null languages and sources are groups of their
    own; equal rows get equal verdicts.
    """
    measures = stored(measured(docs, text))
    limits = adaptive_limits(measures, lang, source)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = reduce(and_, [F.col(m) <= F.col(f"{m}_limit") for m in MEASURES])
    return measures.join(limits, F.col(f"doc.{lang}").eqNullSafe(F.col("lang"))
                         & F.col(f"doc.{source}").eqNullSafe(F.col("source"))).select(
        "doc", "mark", *COUNTS, failed.alias("base_failed"), (~failed & usual).alias("kept"))


def keep_good_documents(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` without the rows that the quality rules reject, all columns unchanged."""
    good = quality_verdicts(docs, text, lang, source).where("kept").select("mark")
    return keep_marked(docs, good)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document."""
    return quality_verdicts(documents(spark, tables)).select("doc.doc_id", *COUNTS, "base_failed", "kept")
