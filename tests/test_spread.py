"""Tasks get no more rows when a table grows. All rows are made up."""

from __future__ import annotations

import datetime as dt
import glob

from terrasight.operators import ranking
from terrasight.operators.spread import spread
from terrasight.plans import air_quality
from terrasight.sources.tables import AIR_READINGS


def test_partitions_grow_with_the_rows(spark):
    for n in (1_000, 8_000):
        rows = spark.range(n).selectExpr("id", "id % 2000 AS k")
        parts = [[r["k"] for r in p] for p in spread(rows, "k", rows_a_task=500).rdd.glom().collect()]
        assert len(parts) == n // 500 + 1 and max(map(len, parts)) < 1_000 and sum(map(len, parts)) == n
        assert sum(len(set(p)) for p in parts) == min(n, 2_000)  # equal keys are together


def test_crowded_group_is_ranked_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_ROWS_A_TASK", 100)
    rows = spark.range(2_000).selectExpr("if(id < 1900, NULL, id % 7) AS k", "id")
    first = ranking.latest_per_key(rows, ["k"], [rows["id"].desc()])
    assert "__part" in first._jdf.queryExecution().toString()
    best = {r["k"]: r["id"] for r in first.collect()}
    assert best == {None: 1_899} | {i % 7: i for i in range(1_900, 2_000)} and first.count() == 8


def test_clean_readings_are_written_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(air_quality, "READINGS_A_TASK", 20)
    when = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
    rows = [(f"s{i}", None, "TH", "pm25", None if i % 10 == 0 else float(i), "ug", when, 1.0, 2.0, None, None) for i in range(100)] * 2
    spark.createDataFrame(rows, AIR_READINGS).write.parquet(f"{tmp_path}/air_readings.parquet")
    clean = air_quality.readings_ingest(spark, str(tmp_path), f"{tmp_path}/clean", f"{tmp_path}/bad")
    assert sorted(r["location"] for r in clean.collect()) == sorted(f"s{i}" for i in range(100) if i % 10)
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 20 and len(glob.glob(f"{tmp_path}/clean/*.parquet")) > 5
