"""Tables with a map column and with columns named like the jobs' own values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from groundtime.llm import decontamination, exact_dedup, manifest, mixing, near_dedup, packing, quality, sharding
from tests.llm.conftest import odd_rows

OWN_NAMES = ["row_id", "mark", "doc", "key", "place", "number", "copy", "copies", "shard", "slot", "sequence_id", "offset", "id", "length",
             "block", "source_id", "size", "part", "turn", "taken", "shards", "digest", "match", "group", "root", "node", "passages"]
KEEPS_COLUMNS = {
    "quality": quality.keep_good_documents, "exact": exact_dedup.drop_exact_duplicates, "near": near_dedup.drop_near_duplicates,
    "mixing": mixing.mixed_documents, "sharding": lambda d: sharding.assign_shards(d, "doc_id", 3),
    "packing": lambda d: packing.pack_pieces(d.withColumn("n_chars", F.lit(3)), 10, "n_chars"),
    "benchmark": lambda d: decontamination.remove_contaminated(d, d.sparkSession.createDataFrame([(1, "no such words")], "item_id long, text string")),
}


@pytest.fixture(scope="module")
def crowded(docs):
    own = {name: F.lit(n) for n, name in enumerate(OWN_NAMES)}
    return docs.withColumns({**own, "meta": F.create_map(F.lit("url"), F.col("text")), "a.b": F.array(F.create_map(F.lit(1), F.lit(2)))})


@pytest.mark.parametrize("name", KEEPS_COLUMNS)
def test_columns_stay(crowded, name):
    left = KEEPS_COLUMNS[name](crowded)
    new = {"sharding": ["shard", "slot"], "packing": ["sequence_id", "offset"]}.get(name, [])
    assert left.columns == [c for c in crowded.columns if c not in new] + new
    rows = left.collect()
    assert 0 < len(rows) and all(r.meta == {"url": r.text} and r["key"] == OWN_NAMES.index("key") for r in rows)


def test_manifest_reads_its_fields_only(crowded):
    assert manifest.dataset_manifest(crowded).where("verified").count() == len(odd_rows())
