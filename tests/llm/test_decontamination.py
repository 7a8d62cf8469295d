"""Benchmark passages in documents, compared with a plain search for every window."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from groundtime.llm import decontamination
from tests.llm.conftest import odd_rows, prose

PASSAGE = prose(2, 30)
#: Made-up benchmark items: a shared passage, parts of it, short items, other case and signs, nulls and copies.
ITEMS = [(1, PASSAGE), (2, " ".join(PASSAGE.split()[4:17]) + " and more"), (3, "One, TWO!"), (4, "漢字 😀 é"), (5, None), (6, " .,"),
         (7, prose(99, 40)), (1, PASSAGE), (8, "-".join(prose(8, 9000).upper().split()[8000:8025])), (None, "a b c a b c a b c a b c")]


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items, window=10):
    windows = {}
    for item, text in items:
        held = words(text)
        size = min(window, len(held))
        for i in range(len(held) - size + 1) if size else ():
            windows.setdefault(tuple(held[i:i + size]), set()).add("null" if item is None else str(item))
    out = []
    for doc, text, *_ in rows:
        held, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(held) - size + 1):
                if tuple(held[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(held[i:i + size])]
        out.append((doc, len(held), len(hit), sorted(found)))
    return sorted(out)


def found(df):
    return sorted((r.row.doc_id, r.n_words, sum(p.end - p.start for p in r.passages), r["items"]) for r in df.collect())


def test_passages(spark, docs, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    exact = expected(odd_rows(), ITEMS)
    assert sum(bool(e[3]) for e in exact) > 5
    with_map = docs.withColumn("items", F.create_map(F.lit("a"), F.lit(1)))
    assert found(decontamination.benchmark_passages(with_map, items)) == exact
    monkeypatch.setattr(decontamination, "BLOCK", 300)
    assert found(decontamination.benchmark_passages(docs, items)) == exact


def test_affected_documents_go(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    left = decontamination.remove_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [e[0] for e in expected(odd_rows(), ITEMS) if not e[3]]


def test_longest_match_of_each_item(spark):
    """Item 1 has 30 words; one document has the first 12 of them, another one 20 from the fifth on."""
    held = PASSAGE.split()
    rows = [(1, " ".join(["x", *held[:12], "y"])), (2, " ".join(["x", "y", "z", *held[4:24]])), (3, " ".join(held[:9]))]
    got = decontamination.longest_matches(spark.createDataFrame(rows, "doc_id long, text string"),
                                          spark.createDataFrame(ITEMS[:1], "item_id long, text string")).collect()
    assert [tuple(r) for r in got] == [("1", 20, 4, 2, 3)]


def test_empty_tables(spark, docs, no_docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.benchmark_passages(no_docs, items).count() == 0
    none = decontamination.benchmark_passages(docs, items.limit(0))
    assert found(none) == expected(odd_rows(), [])
    assert decontamination.longest_matches(docs, items.limit(0)).count() == 0
