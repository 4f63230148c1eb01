"""Jobs with sinks: what they write, and what they leave alone."""

from __future__ import annotations

import os
import tempfile

from terrasight.plans import air_quality


def test_snapshot_with_no_matching_rows_writes_nothing(spark, sf001):
    layer = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "layer")
    df = air_quality.air_quality_snapshot(spark, sf001, country="no such country", layer_path=layer)
    assert df.count() == 0
    assert [f.name for f in df.schema.fields][-3:] == ["tooltip", "popup", "n_readings"]
    assert not os.path.exists(layer)


def test_ingest_quarantines_each_unusable_row_once_per_occurrence(spark, data_root):
    from pyspark.sql import functions as F

    from terrasight.sources.tables import AIR_READINGS

    odd = os.path.join(data_root, "odd")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clean = air_quality.readings_ingest(
        spark, odd, clean_path=os.path.join(work, "clean"), quarantine_path=os.path.join(work, "quarantine")
    )
    quarantine = spark.read.parquet(os.path.join(work, "quarantine"))
    raw = spark.read.schema(AIR_READINGS).parquet(os.path.join(odd, "air_readings.parquet"))
    bad = raw.where(
        F.col("location").isNull() | F.col("pollutant").isNull() | F.col("timestamp").isNull()
        | F.col("value").isNull() | F.isnan("value")
    )
    assert quarantine.count() == bad.count()
    assert {r["reason"] for r in quarantine.select("reason").distinct().collect()} <= {"missing_key", "missing_value"}
    assert clean.count() == raw.subtract(bad).count()
