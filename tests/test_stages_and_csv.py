"""Stage tables survive failed rewrites, and CSV exports keep every value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from groundtime.operators.features import trim_outliers
from groundtime.operators.turnarounds import cumulative_ground_time
from groundtime.plans import cleaning
from groundtime.sources.csvfiles import read_csv
from groundtime.sources.stages import read_stage, stage_exists, write_stage


def test_failed_rewrite_keeps_the_old_table(spark, tmp_path):
    path = f"{tmp_path}/stage"
    write_stage(spark.range(3), path, about="a")
    bad = spark.range(3).withColumn("id", F.raise_error(F.lit("stop")).cast("long"))
    with pytest.raises(Exception, match="stop"):
        write_stage(bad, path)
    assert read_stage(spark, path).count() == 3
    assert [p.name for p in tmp_path.iterdir()] == ["stage"]
    write_stage(read_stage(spark, path).union(spark.range(1)), path, about="b")
    assert read_stage(spark, path).count() == 4
    assert stage_exists(spark, path, "b") and not stage_exists(spark, path, "a") and stage_exists(spark, path)


def test_columns_bind_by_name_and_text_stays_text(spark, tmp_path):
    """The exports are made up; their columns are in different orders."""
    (tmp_path / "a.csv").write_text('hex,level,note\n4006E2,222,"a, ""b"" "\n400123,NA,n/a\n')
    (tmp_path / "b.csv").write_text("note,level,hex,extra\n x ,33,NA,7\n")
    rows = read_csv(spark, str(tmp_path)).select("hex", "level", "note", "extra").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("4006E2", "222", 'a, "b" ', None), ("400123", None, None, None),
                                                        (None, "33", " x ", "7")], key=str)
    stacked = cleaning.stack_folder_by_name(spark, str(tmp_path))
    assert dict(stacked.dtypes) == {"hex": "string", "level": "bigint", "note": "string", "extra": "bigint"}
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "none"))


@pytest.mark.parametrize("targets", [[], [5.0], [7.0] * 20])
def test_nothing_lies_between_equal_cuts(spark, targets):
    stays = spark.createDataFrame([(t,) for t in targets], "turnaroundtime_s double")
    assert trim_outliers(stays).count() == 0


def test_one_address_never_meets_in_one_partition(spark):
    """All messages are from one address; joins and windows still spread them by hour."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        messages = spark.range(100).select(F.col("id").alias("row_id"), F.lit("000000").alias("HexCode"), (F.col("id") * 60).alias("UnixTime"))
        plan = cumulative_ground_time(messages)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joined = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert any("hour" in line for line in joined)
    assert not any("[HexCode" in line and "hour" not in line and "_seq_bucket" not in line for line in joined)
