"""Quality rules, personal data and secrets. All personal data and credentials here are made up."""

from __future__ import annotations

import re
from collections import Counter
from string import ascii_letters, digits

import numpy as np
from pyspark.sql import functions as F

from groundtime.llm import pii, quality, secrets
from tests.llm.conftest import SCHEMA, odd_rows, prose

WORD = "[^\x20\x09-\x0d]"


def counts(text):
    text = text or ""
    words = re.findall(f"{WORD}+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts(spark, docs):
    extra = ["x y z\nx y z\n\nx y z q", "#a| <b>\n#a| <b>\n", "a b a b a b a", "one two three one two three", "\x0b\x0c tab\tend "]
    rows = [*[r[1] for r in odd_rows()], *extra]
    table = docs.select("text").union(spark.createDataFrame([(t,) for t in extra], "text string"))
    got = quality.measured(table).select(*quality.COUNTS).collect()
    assert sorted(map(tuple, got)) == sorted(counts(t) for t in rows)


def test_limits_adapt_to_the_source(spark):
    """A source of marked-up texts keeps them; the same text is unusual in a source of plain prose."""
    marked = [(n, " ".join(w + "#" * (n % 3) for w in prose(n, 80).split()), "en", "code", None) for n in range(300)]
    plain = [(1000 + n, prose(5000 + n, 80), "en", "books", None) for n in range(300)]
    stray = [(2000, " ".join(w + "##" for w in prose(1, 80).split()), "en", "books", None)]
    rows = quality.quality_verdicts(spark.createDataFrame(marked + plain + stray, SCHEMA)).select("doc.doc_id", "kept").collect()
    rejected = {r.doc_id for r in rows if not r.kept}
    assert rejected == {2000}


def test_limits_are_near_exact_quantiles_and_repeat(spark):
    rows = [(n, prose(n, 60 + n % 50) + " #" * (n * n % 37), "en", "ab"[n % 2], None) for n in range(400)]
    measures = quality.measured(spark.createDataFrame(rows, SCHEMA)).persist()
    limits = {r.source: r.asDict() for r in quality.adaptive_limits(measures).collect()}
    assert {r.source: r.asDict() for r in quality.adaptive_limits(measures.orderBy("mark").repartition(7)).collect()} == limits
    for source, limit in limits.items():
        for name, least in quality.MEASURES.items():
            values = [r[0] for r in measures.where(F.col("doc.source") == source).select(name).collect()]
            low, middle, high = np.percentile(values, [25, 50, 75])
            assert abs(limit[f"{name}_limit"] - middle - max(least, 4 * (high - low))) <= 0.01 * (middle + 8 * high) + 0.001


def test_good_documents_stay_whole(docs, no_docs):
    left = quality.keep_good_documents(docs)
    assert left.columns == docs.columns
    assert all(counts(r.text)[0] >= 50 for r in left.collect()) and left.count() > 5
    assert quality.keep_good_documents(no_docs).count() == 0


CHECKS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 14 <= len(d) <= 19 and checksum(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 10 <= len(d) <= 15),
}


def checksum(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def strict_personal_data(text):
    return sorted((m.start(), m.end(), kind) for kind, (pattern, check) in CHECKS.items()
                  for m in re.finditer(pattern, text or "") if check(m[0], re.sub("[^0-9]", "", m[0])))


PERSONAL = ["a@b.com_x@y.org, a@b.com.x@y.org", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.255", "4111 1111 1111 1111  4111-1111-1111-1112",
            "41111111111111111111 4111  1111 5500000000000004", "+1 (499) 555-6503+1 2 +123456789012345678 +44-20-7946-0958.",
            "😀 a@b.co é 4111111111111111", None, "", "@" * 50 + "a" * 50, "9" * 3000 + " " + "a." * 3000 + "@x.y" + ".z" * 3000]


def test_strict_personal_data_and_what_the_trees_add(spark):
    more = ["please call (499) 555-6503 soon", "order 123-456-7890 is late", "mail me, ann.lee [at] mail.example.com",
            "we can look at docs.example.com"]
    rows = spark.createDataFrame(list(enumerate(PERSONAL + more)), "doc_id long, text string")
    found = {r.doc_id: r.found for r in pii.personal_data(rows).select("doc.doc_id", "found").collect()}
    for n, text in enumerate(PERSONAL + more):
        assert sorted((s.start, s.end, s.kind) for s in found[n] if s.strict) == strict_personal_data(text)
    added = [[(s.kind, s.start) for s in found[len(PERSONAL) + n]] for n in range(4)]
    assert added == [[("phone", 12)], [], [("email", 9)], []]


def test_trees_hold_out_of_sample(spark):
    model, thresholds = pii.fit_trees(spark)
    fresh = pii.scored(model, pii.features(pii.labelled_examples(spark, 800, 99)))
    right = sum((r.score >= thresholds[r.kind]) == bool(r.label) for r in fresh.select("kind", "label", "score").collect())
    assert right >= 0.9 * 800


def test_strict_secrets():
    text = 'PASSWORD = "hunter2hunter2" token: short api-key=abcdefabcdef12 AKIA' + "Q7" * 8 + " " + "0af9" * 8 + " secret=a secret=" + "z" * 12
    expected = []
    for kind, pattern, check in (
            (0, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
            (1, "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), (2, "[0-9a-f]+", lambda m: len(m[0]) >= 16)):
        expected += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if check(m)]
    assert secrets.strict_spans(text) == sorted(expected) and len(expected) == 4


def test_network_finds_held_out_secrets():
    weights, threshold = secrets.fit_network()
    symbols, labels = secrets.labelled_strings(1000, 99)
    hit = secrets.forward(weights, symbols)[0] >= threshold
    assert hit[labels == 1].mean() >= 0.9 and hit[labels == 0].mean() <= 0.05


def test_secrets_in_documents(spark, docs, no_docs):
    made_up = "export KEY=" + "".join(np.random.default_rng(4).choice(list(ascii_letters + digits), 36))
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(99, made_up)], "doc_id long, text string"))
    rows = secrets.secrets(table).collect()
    assert len(rows) == len(odd_rows()) + 1
    assert [(s.start, s.kind) for r in rows if r.doc_id == 99 for s in r.found] == [(11, "assign")]
    assert not any(r.found for r in rows if r.doc_id != 99)
    assert secrets.secrets(no_docs).count() == 0 and pii.personal_data(no_docs).count() == 0
    assert pii.personal_data(docs).where(F.size("found") > 0).count() == 0


def random_token(seed, size, among=ascii_letters + digits):
    """A made-up credential."""
    return "".join(np.random.default_rng(seed).choice(list(among), size))


def test_secrets_behind_a_long_beginning(spark):
    """The network reads all of a string, not only its first characters."""
    texts = [f"post to https://hooks.example.com/services/T0AB12CD3/B0EF45GH6/{random_token(n, 24)} now" for n in range(20)]
    texts += [f"see backup2-of-the-old-server-in-the-cellar-{random_token(n, 32)} there" for n in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.found for r in secrets.secrets(rows).collect()}
    ends = [re.search(r"\w+(?= (now|there)$)", text).end() for text in texts]
    assert sum(any(s.end == end for s in found[n]) for n, end in enumerate(ends)) >= 38


def test_secrets_without_early_digits(spark):
    """Letters alone, and a token at the end of a path, are found; paths and long words are not."""
    texts = [f"/home/build/projects/service/config/credentials/{random_token(n, 32)} x" for n in range(20)]
    texts += [f"use {random_token(n, 32, ascii_letters)} x" for n in range(20)]
    plain = ["/home/build/projects/service/config/credentials/", "Geschwindigkeitsbegrenzung", "customer-account-settings-page"]
    rows = spark.createDataFrame(list(enumerate(texts + plain)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.found] for r in secrets.secrets(rows).collect()}
    assert sum(found[n] == [(len(text) - 34, len(text) - 2)] for n, text in enumerate(texts)) >= 36
    assert not any(found[len(texts) + n] for n in range(len(plain)))


def test_context_reaches_over_neighbouring_matches(spark):
    """Later numbers of a contact list are judged with the words before the first one."""
    texts = ["call 415-555-0101, 415-555-0102 or 415-555-0103", "order 415-555-0101, 415-555-0102 or 415-555-0103"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = pii.proposals(pii.matched(rows, "text")).where("not strict").collect()
    assert len(spans) >= 6
    assert all((s.before, s.after) in [(t[max(0, s.start - 40):s.start], t[s.end:s.end + 40]) for t in texts] for s in spans)
    found = {r.doc_id: [s.start for s in r.found] for r in pii.personal_data(rows).select("doc.doc_id", "found").collect()}
    assert found == {0: [5, 19, 35], 1: []}


def test_short_addresses_and_national_numbers(spark):
    texts = ["login from ip 2001:db8::1 today", "call 020 7946 0958 soon", "phone: 0171 1234567", "we met on 2021-03-04 there"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [t[s.start:s.end] for s in r.found] for t, r in zip(texts, sorted(
        pii.personal_data(rows).select("doc.doc_id", "found").collect(), key=lambda r: r.doc_id))}
    assert found == {0: ["2001:db8::1"], 1: ["020 7946 0958"], 2: ["0171 1234567"], 3: []}


def test_small_sources_have_their_own_limits(spark):
    """A few marked-up texts stay beside many of plain prose."""
    marked = [(n, " ".join(w + "#" * (n % 3) for w in prose(n, 80).split()), "en", "code", None) for n in range(100)]
    plain = [(1000 + n, prose(5000 + n, 80), "en", "books", None) for n in range(300)]
    rows = quality.quality_verdicts(spark.createDataFrame(marked + plain, SCHEMA))
    assert rows.where("kept").count() == 400


def test_runs_with_similar_hashes_are_no_repeats(spark):
    """The hashes are made up; they differ in their highest bits only."""
    rows = spark.createDataFrame([([7, 7 + 2**62, 9],), ([7, 7 + 2**62, 7],)], "runs array<long>")
    assert [r[0] for r in rows.select(quality.covered_by_repeats(F.col("runs"))).collect()] == [0, 5]
