"""Exact and near duplicates and repeated passages, compared with plain loops over all documents."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

from groundtime.llm import exact_dedup, near_dedup, substring_dedup
from tests.llm.conftest import SCHEMA, odd_rows, prose

SPACE = "[\x20\x09-\x0d]+"


def words(text):
    return [w for w in re.split(SPACE, text or "") if w]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(docs):
    groups = defaultdict(list)
    for doc, text, *_ in odd_rows():
        groups[re.sub(SPACE, " ", text or "")].append(doc)
    expected = sorted((doc, min(ids), len(ids), sha256(text.encode()).hexdigest())
                      for text, ids in groups.items() for doc in ids)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_chunks_make_up_the_text_and_survive_an_insertion(spark):
    """Texts with and without sentence ends or spaces: new words in front change hardly any chunk."""
    sentences = " ".join(f"Sentence number {n} says {prose(n, 3)}." for n in range(900))
    texts = [sentences, prose(1, 5000), prose(2, 5000).replace(" ", ""), "".join(chr(0x4E00 + n * n % 7919) for n in range(20000))]
    rows = [(n, text, f"Something new and odd {text}") for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "n long, a string, b string")
    for r in df.select("n", "a", "b", exact_dedup.chunks(df.a).alias("x"), exact_dedup.chunks(df.b).alias("y")).collect():
        first, second = [bytes(c) for c in r.x], [bytes(c) for c in r.y]
        assert b"".join(first).decode() == r.a and b"".join(second).decode() == r.b
        assert len(first) > 10 and all(len(c) <= exact_dedup.MOST for c in first)
        assert len(set(first) & set(second)) >= 0.9 * len(set(first)), r.n


def test_one_copy_stays_with_all_columns(docs):
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    texts = [re.sub(SPACE, " ", r.text or "") for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(SPACE, " ", r[1] or "") for r in odd_rows()})


def near_groups(rows, size, similarity):
    sets, parent = [], list(range(len(rows)))
    for _, text, *_ in rows:
        w = words(lower(text))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())

    def top(n):
        return n if parent[n] == n else top(parent[n])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                parent[top(i)] = top(j)
    least = defaultdict(lambda: 10**9)
    for n, (doc, *_) in enumerate(rows):
        least[top(n)] = min(least[top(n)], doc)
    return sorted((rows[n][0], len(sets[n]), least[top(n)]) for n in range(len(rows)))


def test_near_groups(docs):
    for size, similarity in ((3, 85), (5, 80)):
        got = near_dedup.near_duplicates(docs, shingle=size, similarity=similarity).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == near_groups(odd_rows(), size, similarity)


def test_chain_of_near_copies_is_one_group(spark):
    """Each text resembles the next one, the ends don't resemble each other."""
    base = [f"w{n}" for n in range(200)]
    rows = [(n, " ".join(base[4 * n:4 * n + 120])) for n in range(20)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_near_copies_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    base = [f"w{n}" for n in range(100)]
    rows = [(n, " ".join([*base[:n], "other", *base[n:]])) for n in range(30)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_passages_of_earlier_documents_go(docs):
    rows, first = odd_rows(), {}
    for doc, text, *_ in rows:
        w = words(text)
        for i in range(len(w) - 12):
            first[tuple(w[i:i + 13])] = min(first.get(tuple(w[i:i + 13]), doc), doc)
    expected = []
    for doc, text, *_ in rows:
        w, gone = words(text), set()
        for i in range(len(w) - 12):
            if first[tuple(w[i:i + 13])] < doc:
                gone |= set(range(i, i + 13))
        expected.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = substring_dedup.remove_repeats(docs).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    digests = substring_dedup.remove_repeats(docs, digest=True).collect()
    assert sorted(r.kept_sha256 for r in digests) == sorted(sha256(e[3].encode()).hexdigest() for e in expected)


def test_empty_tables(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0
    assert near_dedup.near_duplicates(no_docs).count() == 0
    assert near_dedup.drop_near_duplicates(no_docs).count() == 0
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_equal_rows_are_near_duplicates_too(spark):
    rows = [(1, prose(1, 60), "en", "s", None)] * 3 + [(2, prose(2, 60), "en", "s", None)] + [(3, "", "en", "s", None)] * 2
    left = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 3]
