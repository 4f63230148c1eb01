"""Planar geometry over WKT columns, with built-in array expressions only.

A geometry is held as nested arrays: parts -> rings -> vertices, each vertex a
struct(x, y) in lon/lat degrees. POLYGON and MULTIPOLYGON parts are polygons
(first ring the shell, the rest holes); a LINESTRING or each line of a
MULTILINESTRING is a part with one ring; a POINT is one part, one ring, one
vertex.

Everything here is a Column expression evaluated inside the scan's stage, so
parsing, bounding boxes, centroids and the AOI test never shuffle. Spatial
pruning is by bounding box first; the exact test only runs on survivors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasight.config import Box

# Possessive repeats keep no place to return to, so the matcher needs no stack
# frame for each vertex of a long ring.
_NUM = r"[-+]?(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][-+]?\d++)?+"
_PT = rf"{_NUM}\s++{_NUM}"
_SEQ = rf"\(\s*+{_PT}(?:\s*+,\s*+{_PT})*+\s*+\)"
_SEQS = rf"\(\s*+{_SEQ}(?:\s*+,\s*+{_SEQ})*+\s*+\)"
WKT_PATTERNS = {
    "POINT": rf"(?i)^\s*POINT\s*\(\s*{_PT}\s*\)\s*$",
    "LINESTRING": rf"(?i)^\s*LINESTRING\s*{_SEQ}\s*$",
    "MULTILINESTRING": rf"(?i)^\s*MULTILINESTRING\s*{_SEQS}\s*$",
    "POLYGON": rf"(?i)^\s*POLYGON\s*{_SEQS}\s*$",
    "MULTIPOLYGON": rf"(?i)^\s*MULTIPOLYGON\s*\(\s*{_SEQS}(?:\s*+,\s*+{_SEQS})*+\s*\)\s*$",
}
POLYGON_KINDS = ("POLYGON", "MULTIPOLYGON")


def wkt_kind(wkt: Column) -> Column:
    """Upper-case WKT keyword when the text is well-formed WKT of a supported
    kind, else NULL."""
    keyword = F.upper(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)", 1))
    expr = None
    for kind, pattern in WKT_PATTERNS.items():
        test = (keyword == F.lit(kind)) & wkt.rlike(pattern)
        expr = F.when(test, F.lit(kind)) if expr is None else expr.when(test, F.lit(kind))
    return expr


def _vertices(seq: Column) -> Column:
    """'x y,x y,...' -> array<struct<x, y>>."""
    return F.transform(
        F.split(seq, ","),
        lambda v: F.struct(
            F.split(v, " ")[0].cast("double").alias("x"), F.split(v, " ")[1].cast("double").alias("y")
        ),
    )


def _rings(seqs: Column) -> Column:
    """'x y,...),(x y,...' -> array of rings."""
    return F.transform(F.split(seqs, r"\),\("), _vertices)


def parse_parts(wkt: Column, kind: Column) -> Column:
    """Nested parts/rings/vertices of a well-formed WKT string of `kind`."""
    squeezed = F.trim(F.regexp_replace(wkt, r"\s+", " "))
    tight = F.regexp_replace(squeezed, r"\s*([(),])\s*", "$1")
    inner = F.regexp_extract(tight, r"^[A-Za-z]+\((.*)\)$", 1)
    strip1 = F.regexp_extract(inner, r"^\((.*)\)$", 1)
    strip2 = F.regexp_extract(inner, r"^\(\((.*)\)\)$", 1)
    return (
        F.when(kind == "POINT", F.array(F.array(_vertices(inner))))
        .when(kind == "LINESTRING", F.array(F.array(_vertices(inner))))
        .when(kind == "MULTILINESTRING", F.transform(_rings(strip1), lambda r: F.array(r)))
        .when(kind == "POLYGON", F.array(_rings(strip1)))
        .when(kind == "MULTIPOLYGON", F.transform(F.split(strip2, r"\)\),\(\("), _rings))
    )


def materialize(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add `cols` through a one-row generator. Filters on them then cannot be
    pushed below the generator, so Catalyst cannot re-evaluate an expensive
    expression (a parse, a box) inside every predicate that uses it: each is
    computed once per row."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def all_vertices(parts: Column) -> Column:
    return F.flatten(F.flatten(parts))


def bbox(parts: Column) -> dict[str, Column]:
    """min_lon, min_lat, max_lon, max_lat over all vertices."""
    verts = all_vertices(parts)
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return {
        "min_lon": F.array_min(xs),
        "min_lat": F.array_min(ys),
        "max_lon": F.array_max(xs),
        "max_lat": F.array_max(ys),
    }


def counts(parts: Column, kind: Column) -> dict[str, Column]:
    """n_parts, n_rings (polygon kinds only) and n_vertices as written."""
    n_rings = F.aggregate(parts, F.lit(0), lambda acc, p: acc + F.size(p))
    return {
        "n_parts": F.when(kind.isin("MULTIPOLYGON", "MULTILINESTRING"), F.size(parts)).otherwise(F.lit(1)),
        "n_rings": F.when(kind.isin(*POLYGON_KINDS), n_rings).otherwise(F.lit(0)),
        "n_vertices": F.size(all_vertices(parts)),
    }


def _segments(ring: Column) -> Column:
    """Consecutive vertex pairs of a closed ring: array<struct<a, b>>."""
    n = F.size(ring)
    return F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def with_centroid(df: DataFrame, parts: str = "_parts") -> DataFrame:
    """Add lon, lat and area: the area-weighted planar centroid of a polygon
    or multipolygon held in column `parts`. Shells add and holes subtract
    whatever their winding; coordinates are shifted to the first vertex so
    the shoelace sums stay exact for small shapes far from the origin. With
    zero total area the centroid is the mean of all vertices, each ring's
    closing vertex left out.

    Lambdas get no common-subexpression reuse, so each sum is built once:
    per ring one pass gives (cross, x-moment, y-moment), the rings fold into
    one total, and the totals are materialized before lon/lat read them.
    """
    p = F.col(parts)
    origin = p[0][0][0]
    x0, y0 = origin["x"], origin["y"]
    zero3 = F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))

    def add_segment(acc: Column, sg: Column) -> Column:
        ax, ay = sg["a"]["x"] - x0, sg["a"]["y"] - y0
        bx, by = sg["b"]["x"] - x0, sg["b"]["y"] - y0
        return F.struct(
            (acc["c"] + (ax * by - bx * ay)).alias("c"),
            (acc["cx"] + (ax + bx) * (ax * by - bx * ay)).alias("cx"),
            (acc["cy"] + (ay + by) * (ax * by - bx * ay)).alias("cy"),
        )

    rings = F.flatten(
        F.transform(
            p,
            lambda part: F.transform(
                part,
                lambda r, i: F.struct(F.aggregate(_segments(r), zero3, add_segment).alias("s"), (i == 0).alias("shell")),
            ),
        )
    )

    def add_ring(acc: Column, v: Column) -> Column:
        sign = F.signum(v["s"]["c"]) * F.when(v["shell"], F.lit(1.0)).otherwise(F.lit(-1.0))
        return F.struct(
            (acc["a"] + sign * v["s"]["c"] / 2.0).alias("a"),
            (acc["mx"] + sign * v["s"]["cx"] / 6.0).alias("mx"),
            (acc["my"] + sign * v["s"]["cy"] / 6.0).alias("my"),
        )

    zero_total = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    total = F.aggregate(rings, zero_total, add_ring)
    open_vertices = F.flatten(F.transform(F.flatten(p), lambda r: F.slice(r, 1, F.size(r) - 1)))
    zero_mean = F.struct(F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"), F.lit(0).alias("n"))
    mean = F.aggregate(
        open_vertices,
        zero_mean,
        lambda acc, v: F.struct((acc["sx"] + v["x"]).alias("sx"), (acc["sy"] + v["y"]).alias("sy"), (acc["n"] + 1).alias("n")),
    )
    staged = materialize(df, {"_ct": total, "_cm": mean, "_co": origin})
    t, m, o = F.col("_ct"), F.col("_cm"), F.col("_co")
    zero_area = t["a"] == 0
    return staged.withColumns(
        {
            "lon": F.when(zero_area, m["sx"] / m["n"]).otherwise(t["mx"] / t["a"] + o["x"]),
            "lat": F.when(zero_area, m["sy"] / m["n"]).otherwise(t["my"] / t["a"] + o["y"]),
            "area": t["a"],
        }
    ).drop("_ct", "_cm", "_co")


def _box_cols(box: Box | dict[str, Column]) -> tuple[Column, Column, Column, Column]:
    if isinstance(box, Box):
        return F.lit(box.west), F.lit(box.south), F.lit(box.east), F.lit(box.north)
    return box["west"], box["south"], box["east"], box["north"]


def bbox_overlaps(bb: dict[str, Column], box: Box | dict[str, Column]) -> Column:
    """Bounding box of a geometry meets the box (touching edges count)."""
    w, s, e, n = _box_cols(box)
    return (bb["min_lon"] <= e) & (bb["max_lon"] >= w) & (bb["min_lat"] <= n) & (bb["max_lat"] >= s)


def _segment_meets_box(seg: Column, w: Column, s: Column, e: Column, n: Column) -> Column:
    ax, ay, bx, by = seg["a"]["x"], seg["a"]["y"], seg["b"]["x"], seg["b"]["y"]
    in_range = (F.greatest(ax, bx) >= w) & (F.least(ax, bx) <= e) & (F.greatest(ay, by) >= s) & (F.least(ay, by) <= n)
    dx, dy = bx - ax, by - ay
    sides = [dx * (cy - ay) - dy * (cx - ax) for cx, cy in ((w, s), (w, n), (e, s), (e, n))]
    all_pos = sides[0] > 0
    all_neg = sides[0] < 0
    for d in sides[1:]:
        all_pos = all_pos & (d > 0)
        all_neg = all_neg & (d < 0)
    return in_range & ~all_pos & ~all_neg


def _point_in_part(part: Column, px: Column, py: Column) -> Column:
    """Even-odd rule over all rings of one polygon (holes excluded)."""
    crossings = F.aggregate(
        F.transform(
            part,
            lambda r: F.size(
                F.filter(
                    _segments(r),
                    lambda sg: ((sg["a"]["y"] > py) != (sg["b"]["y"] > py))
                    & (
                        px
                        < (sg["b"]["x"] - sg["a"]["x"]) * (py - sg["a"]["y"]) / (sg["b"]["y"] - sg["a"]["y"])
                        + sg["a"]["x"]
                    ),
                )
            ),
        ),
        F.lit(0),
        lambda acc, c: acc + c,
    )
    return F.pmod(crossings, F.lit(2)) == 1


def bbox_within(bb: dict[str, Column], box: Box | dict[str, Column]) -> Column:
    """Bounding box of a geometry lies inside the box: the geometry meets it."""
    w, s, e, n = _box_cols(box)
    return (bb["min_lon"] >= w) & (bb["max_lon"] <= e) & (bb["min_lat"] >= s) & (bb["max_lat"] <= n)


def polygon_meets_box(parts: Column, box: Box | dict[str, Column]) -> Column:
    """Exact planar test that a (multi)polygon, holes respected, meets a closed
    box: some ring edge touches the box, or the box lies inside a part (then
    its south-west corner does, as no edge reaches the box)."""
    w, s, e, n = _box_cols(box)
    edge_hit = F.exists(
        F.flatten(parts), lambda r: F.exists(_segments(r), lambda sg: _segment_meets_box(sg, w, s, e, n))
    )
    corner_inside = F.exists(parts, lambda p: _point_in_part(p, w, s))
    return edge_hit | corner_inside
