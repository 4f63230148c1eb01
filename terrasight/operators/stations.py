"""Physical stations from the positions that are reported under one name.

Positions of a name at most a given distance apart are one station, and such links
chain. Space is cut into cubes whose corners are no further apart than that, so the
positions in a cube are one station without being compared. Cubes near each other are
first compared by one position of each; only those still apart compare all of theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.operators.components import component_labels
from terrasight.operators.nearest import AXES, sphere_distance, unit_vector
from terrasight.sources import storage

#: Side of a cube as a part of the distance; its diagonal is 0.99 of it.
SIDE = 0.57
CUBE = [f"cube_{a}" for a in AXES]


def _links(pairs: DataFrame, one: DataFrame, other: DataFrame, km: float) -> DataFrame:
    """Pairs of cubes (u, v) that have positions at most `km` apart."""
    met = pairs.join(one.toDF("u", "lat", "lon"), "u").join(other.toDF("v", "lat2", "lon2"), "v")
    return met.where(sphere_distance(F.col("lon"), F.col("lat"), F.col("lon2"), F.col("lat2")) <= km).select("u", "v").distinct()


def station_numbers(positions: DataFrame, km: float = 1.0) -> DataFrame:
    """`positions` (name, latitude, longitude and others) with the number of their
    `station`. A null name is a name of its own."""
    storage.checkpoint_dir(positions.sparkSession)
    side = SIDE * km / C.EARTH_RADIUS_KM
    vector = unit_vector(F.col("longitude"), F.col("latitude"))
    # a struct, unlike a null name, equals itself in a join
    placed = positions.select(F.struct("name", *[F.floor(vector[a] / side).alias(c) for a, c in zip(AXES, CUBE, strict=True)]).alias("cube"), F.struct(*positions.columns).alias("p"))
    placed = placed.checkpoint()
    cubes = placed.groupBy("cube").agg(F.min(F.struct("p.latitude", "p.longitude")).alias("first")).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    steps = F.array(*[F.lit(i) for i in range(-2, 3)])
    around = cubes.select("node", "cube")
    for c in CUBE:
        around = around.withColumn("step", F.explode(steps)).withColumn("cube", F.col("cube").withField(c, F.col(f"cube.{c}") + F.col("step"))).drop("step")
    pairs = around.select("cube", F.col("node").alias("u")).join(cubes.select("cube", F.col("node").alias("v")), "cube").where("u < v").select("u", "v").checkpoint()
    numbered = placed.join(cubes.select("cube", "node"), "cube").select("node", "p")
    every = numbered.select("node", "p.latitude", "p.longitude")
    first = cubes.select("node", "first.latitude", "first.longitude")
    links = _links(pairs, first, every, km).unionByName(_links(pairs, every, first, km))
    labels = component_labels(links)
    label = lambda end: labels.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label"))
    apart = pairs.join(label("u"), "u", "left").join(label("v"), "v", "left")
    apart = apart.where(F.coalesce("u_label", "u") != F.coalesce("v_label", "v")).select("u", "v")
    more = _links(apart, every, every, km).checkpoint()
    if not more.isEmpty():
        labels = component_labels(labels.where("node != label").toDF("u", "v").unionByName(more))
    return numbered.join(labels, "node", "left").select("p.*", F.coalesce("label", "node").alias("station"))
