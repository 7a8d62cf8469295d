"""Token counts, packing, mixing and sharding."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from groundtime.llm import mixing, packing, sharding, token_counts
from groundtime.llm.encoding import WordEncoder, tokenizer_file
from tests.llm.conftest import odd_rows, prose

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def plain_ids(text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids


@needs_tokenizer
def test_words_encode_as_whole_texts_do():
    texts = ["It's 5 o'clock,\n\nISN'T it?", "<|endoftext|>x y", "a\x1cb  c d　e", "İstanbul é ́x ΑΣ", "", "  ",
             "x\x85y", *[r[1] for r in odd_rows() if r[1]]]
    encoder = WordEncoder(tokenizer_file())
    assert [ids.tolist() for ids in encoder.encode([t.encode() for t in texts])] == [plain_ids(t) for t in texts]
    assert encoder.lengths([t.encode() for t in texts]).tolist() == [len(plain_ids(t)) for t in texts]


@needs_tokenizer
def test_context_limits(docs, no_docs):
    lengths = [len(plain_ids(r[1])) for r in odd_rows()]
    histogram = token_counts.length_histogram(docs, tokenizer_file())
    rows = {r.context_limit: r for r in token_counts.context_limits(histogram).collect()}
    assert set(rows) == set(lengths)
    for limit, row in rows.items():
        assert row.docs_within == sum(n <= limit for n in lengths)
        assert row.tokens_kept == sum(min(n, limit) for n in lengths)
        assert row.tokens_cut == sum(max(n - limit, 0) for n in lengths)
    assert token_counts.context_limits(token_counts.length_histogram(no_docs, tokenizer_file())).count() == 0


@needs_tokenizer
def test_packed_pieces_are_the_documents(docs, no_docs):
    capacity = 256
    rows = packing.pack_documents(docs, tokenizer_file(), capacity).collect()
    pieces = Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    expected = Counter()
    for doc, text, *_ in odd_rows():
        ids = np.array([*plain_ids(text), 0], "<u4")
        expected.update((doc, n, s, len(ids[s:s + capacity]), crc32(ids[s:s + capacity].tobytes()))
                        for n, s in enumerate(range(0, len(ids), capacity)))
    assert pieces == expected
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(held) <= math.ceil(sum(r.length for r in rows) / capacity) + 1
    assert packing.pack_documents(no_docs, tokenizer_file()).count() == 0


def test_search_improves_on_best_fit():
    """Best fit by decreasing length needs 19 sequences here, a perfect packing 18."""
    lengths, capacity = [6, 5, 5, 4, 4, 3, 3], 10
    lengths = lengths * 6
    start = packing.best_fit(list(range(len(lengths))), lengths, capacity, [])
    best = min((packing.evolve(lengths, capacity, [start], seed) for seed in range(5)), key=len)
    assert sorted(i for held in best for i in held) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in held) <= capacity for held in best)
    assert (len(start), len(best)) == (19, 18)


def test_crossover_keeps_every_piece_once():
    lengths = [int(x) for x in np.random.default_rng(1).integers(1, 90, 300)]
    items = list(range(300))
    first, second = packing.best_fit(items[:], lengths, 100, []), packing.best_fit(items[150:], lengths, 100, packing.best_fit(items[:150], lengths, 100, []))
    child = packing.crossover(first, second, lengths, 100, np.random.default_rng(2))
    assert sorted(i for held in child for i in held) == items


def test_targets_follow_weights_up_to_twice_the_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 900)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx(expected_targets({"a": (100, 5), "b": (1000, 2), "c": (1000, 1), None: (900, 5)}))


def expected_targets(sources):
    total, capped = 1.5 * sum(s for s, _ in sources.values()), set()
    while True:
        rest = total - sum(2 * sources[n][0] for n in capped)
        weights = sum(w for n, (_, w) in sources.items() if n not in capped)
        targets = {n: 2 * s if n in capped else rest * w / weights for n, (s, w) in sources.items()}
        over = {n for n, t in targets.items() if n not in capped and t > 2 * sources[n][0]}
        if not over:
            return targets
        capped |= over


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 5000)
    rows = [(n, f"s{n % 4}" if n % 4 < 3 else None, 1 + n * 7919 % 200) for n in range(1200)]
    table = spark.createDataFrame(rows, "row long, source string, size long")
    mixed = mixing.mix_sources(table, shards=4).collect()
    again = {r.row: r.shards for r in mixing.mix_sources(table.repartition(7), shards=4).collect()}
    assert {r.row: r.shards for r in mixed} == again
    taken, target = Counter(), {}
    for r in mixed:
        assert len(r.shards) <= 2
        taken[r.source] += r.size * len(r.shards)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 200 for s in target)
    shares = Counter(s for r in mixed for s in r.shards for _ in range(r.size))
    assert len(shares) == 4 and max(shares.values()) < 1.5 * min(shares.values())


def test_quotas_add_up():
    quotas = np.array([5, 0, 17, 40])
    parts = list(mixing.split_quotas(quotas, 7, np.random.default_rng(3)))
    assert len(parts) == 7 and (sum(parts) == quotas).all()
    assert max(p.sum() for p in parts) - min(p.sum() for p in parts) <= 2


def test_mixed_documents_are_input_rows(docs, no_docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    given, got = Counter(map(tuple, docs.collect())), Counter(map(tuple, mixed.collect()))
    assert all(n <= 2 * given[row] for row, n in got.items())
    assert mixing.mixed_documents(no_docs).count() == 0


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 10, 97, 1000, 4096):
        assert sorted(sharding.permuted(np.arange(size), size, 5).tolist()) == list(range(size))


def test_shards_are_even_and_reproducible(spark, docs, no_docs):
    table = spark.createDataFrame([(n * 3, prose(n, 3)) for n in range(500)], "doc_id long, text string")
    placed = {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(table, "doc_id", 7).collect()}
    again = {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(table.repartition(5), "doc_id", 7).collect()}
    assert placed == again
    slots = defaultdict(list)
    for shard, slot in placed.values():
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {71, 72}
    assert sharding.assign_shards(docs, "doc_id", 4).count() == len(odd_rows())
    assert sharding.assign_shards(no_docs, "doc_id", 4).count() == 0


@needs_tokenizer
def test_words_in_either_case_have_the_ids_of_the_whole_text():
    """The encoder looks words up one by one, and in small letters where the tokenizer folds case."""
    texts = ["Mixed CASE words, O'NEIL'S I'M; ÉCOLE İstanbul ǅ ẞ", "A\u030angström K 1,234.5 x_Y", None, "", " \t\n", *(r[1] for r in odd_rows())]
    found = WordEncoder(tokenizer_file()).encode([t if t is None else t.encode() for t in texts])
    assert [f.tolist() for f in found] == [plain_ids(t) for t in texts]
