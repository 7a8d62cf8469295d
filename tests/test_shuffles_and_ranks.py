"""Seeded permutations, splits, mini-batches and exact ranks."""

from __future__ import annotations

from groundtime.operators.ranking import global_rank


def _df(spark, n=200):
    rows = [(i, None if i % 17 == 0 else float(i % 23), ["x", "y", None][i % 3]) for i in range(n)]
    return spark.createDataFrame(rows, "unnamed_0_2 bigint, v double, g string")


def test_global_rank_is_sorted_position(spark):
    df = _df(spark).repartition(5)
    got = {r["unnamed_0_2"]: r["rank"] for r in global_rank(df, ["v", "unnamed_0_2"]).collect()}
    ordered = sorted(df.collect(), key=lambda r: (r["v"] is not None, r["v"] or 0, r["unnamed_0_2"]))
    assert got == {r["unnamed_0_2"]: i + 1 for i, r in enumerate(ordered)}
