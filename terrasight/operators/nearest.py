"""Nearest neighbours on the sphere, exactly and without comparing all pairs.

Positions are points of the unit sphere, so neither the date line nor a pole is
special. Sites are held in a tree of cubes, each split into 64. A search goes down
the tree, one join per level: of the cubes below those it still has, it keeps the
ones that can hold a site nearer than the best representative that it has seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.sources import storage

LEVELS, SPLIT = 8, 4  # the smallest cubes are about 200 m wide
#: Cubes of a level are sent to every task up to this number.
MAX_BROADCAST_CUBES = 50_000
AXES = ("x", "y", "z")


def unit_vector(lon: Column, lat: Column) -> dict[str, Column]:
    lo, la = F.radians(lon), F.radians(lat)
    return {"x": F.cos(la) * F.cos(lo), "y": F.cos(la) * F.sin(lo), "z": F.sin(la)}


def sphere_distance(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Great-circle distance in km (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return F.lit(2 * C.EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _slot(level: int, value: Column) -> Column:
    """Which of the cubes of `level` along an axis holds a coordinate."""
    n = SPLIT**level
    return F.least(F.greatest(F.floor((value + 1) / 2 * n), F.lit(0)), F.lit(n - 1))


def _cube(level: int, columns: dict[str, Column]) -> Column:
    """Number of the cube of `level` that holds a point."""
    n = SPLIT**level
    at = [_slot(level, columns[a]) for a in AXES]
    return (at[0] * n + at[1]) * n + at[2]


def nearest(places: DataFrame, sites: DataFrame, order: list[str]) -> DataFrame:
    """Each distinct position (lon, lat) of `places` with its nearest row of `sites`
    (lon, lat and others) as the struct `site`, and `distance_km`. Of sites equally
    far away, the first by the columns `order` wins. Positions must not be null;
    without sites the result is empty."""
    storage.checkpoint_dir(places.sparkSession)
    point = unit_vector(F.col("lon"), F.col("lat"))
    # of several sites at one position only the first can win
    first = sites.groupBy("lon", "lat").agg(F.min_by(F.struct(*sites.columns), F.struct(*order)).alias("site"))
    indexed = first.select("lon", "lat", "site", *[v.alias(k) for k, v in point.items()], _cube(LEVELS, point).alias("cube")).checkpoint()
    searching = places.select("lon", "lat").distinct().select("lon", "lat", *[v.alias(f"p{k}") for k, v in point.items()], F.lit(0).cast("long").alias("cube"))
    xyz = {a: F.col(a) for a in AXES}
    for level in range(1, LEVELS + 1):
        width = 2 / SPLIT**level
        low = {a: _slot(level, F.col(a)) * width - 1 for a in AXES}
        cubes = indexed.groupBy(_cube(level - 1, xyz).alias("cube"), _cube(level, xyz).alias("child")).agg(F.first(F.struct(*AXES, *[low[a].alias(f"low_{a}") for a in AXES])).alias("c"))
        cubes = cubes.checkpoint()
        cubes = F.broadcast(cubes) if cubes.count() <= MAX_BROADCAST_CUBES else cubes
        gap = lambda a: F.greatest(F.col(f"c.low_{a}") - F.col(f"p{a}"), F.col(f"p{a}") - F.col(f"c.low_{a}") - width, F.lit(0.0))
        least = sum((gap(a) * gap(a) for a in AXES), F.lit(0.0))
        seen = sum(((F.col(f"c.{a}") - F.col(f"p{a}")) * (F.col(f"c.{a}") - F.col(f"p{a}")) for a in AXES), F.lit(0.0))
        met = searching.join(cubes, "cube").select("lon", "lat", "px", "py", "pz", F.col("child").alias("cube"), least.alias("least"), seen.alias("seen"))
        best = F.min("seen").over(Window.partitionBy("lon", "lat"))
        # the slack is wider than any rounding error of squared distances
        searching = met.withColumn("best", best).where(F.col("least") <= F.col("best") * (1 + 1e-9) + 1e-14).select("lon", "lat", "px", "py", "pz", "cube").checkpoint()
    found = indexed.select("cube", F.col("lon").alias("site_lon"), F.col("lat").alias("site_lat"), "site")
    away = sphere_distance(F.col("lon"), F.col("lat"), F.col("site_lon"), F.col("site_lat"))
    ranked = searching.join(found, "cube").select("lon", "lat", "site", away.alias("distance_km"))
    return ranked.groupBy("lon", "lat").agg(F.min_by(F.struct("site", "distance_km"), F.struct("distance_km", *[F.col(f"site.{c}") for c in order])).alias("n")).select("lon", "lat", "n.site", "n.distance_km")
