"""Properties that must hold whatever the partitioning or row order:
newest-row ranking, the split, the confusion matrix total."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrasight.operators import air_quality as aq
from terrasight.plans import models
from terrasight.sources.tables import AIR_READINGS

_T0 = dt.datetime(2023, 1, 1)

# Made-up readings on a coarse time grid so that ties on timestamp are common;
# values include NaN, NULL and negatives.
reading = st.tuples(
    st.sampled_from(["A", "B", "B "]),
    st.sampled_from(["pm25", "o3"]),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 50, allow_nan=False)),
    st.integers(0, 3),
    st.sampled_from(["x", "y"]),
)


def _frame(spark, rows):
    data = [
        (loc, "C", "TH", pol, val, "ug/m3", _T0 + dt.timedelta(hours=h), 1.0, 2.0, src, 1.0)
        for loc, pol, val, h, src in rows
    ]
    return spark.createDataFrame(data, AIR_READINGS)


def _rank_key(v):
    # NULL lowest, NaN highest, as the ranking defines.
    return (0, 0.0) if v is None else (2, 0.0) if v != v else (1, v)


@settings(max_examples=15, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(rows=st.lists(reading, min_size=1, max_size=25), seed=st.integers(0, 1000))
def test_latest_ignores_partitioning_and_order(spark, rows, seed):
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    a = aq.latest_readings(_frame(spark, rows)).collect()
    b = aq.latest_readings(_frame(spark, shuffled).repartition(3)).collect()
    def key(r):
        return (r["location"], r["pollutant"])

    # Compare as text: NaN never equals itself as a float.
    assert sorted(str(tuple(r)) for r in a) == sorted(str(tuple(r)) for r in b)
    # Brute force: per key, the greatest (timestamp, value) wins.
    best = {}
    for loc, pol, val, h, _ in rows:
        k = (h, _rank_key(val))
        if (loc, pol) not in best or k > best[(loc, pol)]:
            best[(loc, pol)] = k
    got = {key(r): (int((r["timestamp"] - _T0).total_seconds() // 3600), _rank_key(r["value"])) for r in a}
    assert got == best


@settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(ids=st.lists(st.integers(0, 10**12), min_size=1, max_size=40))
def test_split_is_disjoint_complete_and_stable(spark, ids):
    df = spark.createDataFrame([(i, 1) for i in ids], "point_id long, class_id int")
    a = models.split_rows(df).groupBy("split").count().collect()
    assert sum(r["count"] for r in a) == len(ids)
    b = {(r["point_id"], r["split"]) for r in models.split_rows(df.repartition(4)).collect()}
    assert b == {(r["point_id"], r["split"]) for r in models.split_rows(df).collect()}
    assert all(s in ("train", "test") for _, s in b)


def test_confusion_matrix_sums_to_test_rows(spark, sf001):
    from terrasight.plans.models import _scored_samples, confusion_from
    from terrasight.sources.tables import land_classes

    scored = _scored_samples(spark, sf001, "rf_v1")
    test = scored.where(F.col("split") == "test")
    matrix = confusion_from(test, land_classes(spark, sf001))
    assert matrix.count() == 16
    assert matrix.agg(F.sum("n")).first()[0] == test.where(F.col("classification").isNotNull()).count()


def test_salted_top_n_matches_plain_window(spark):
    from pyspark.sql import Window

    from terrasight.operators.ranking import top_n_per_group

    # One hot group holding most rows, plus small ones; ties broken by id.
    rows = [(0 if i % 4 else 1 + i % 3, (i * 7919) % 101, i) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, score int, id int")
    order = [F.col("score").desc(), F.col("id").asc()]
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 40")
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "10")
    try:
        salted = top_n_per_group(df, ["g"], order, 40)
        got = sorted(map(tuple, salted.select("g", "id", "rank").collect()))
    finally:
        spark.conf.set(key, old)
    assert got == sorted(map(tuple, plain.select("g", "id", "rank").collect()))
