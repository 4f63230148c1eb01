"""Queries without reference SQL, checked against plain-Python versions of
their definitions over the same sf0.01 tables."""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest

from terrasight import config as C
from terrasight.plans import air_quality, labels, landuse, models, raster
from tests.compare import duckdb_frame


def _table(data_dir: str, name: str):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')").df()


# --- geometry ----------------------------------------------------------------


def _rings_of(wkt: str) -> list[list[list[tuple[float, float]]]]:
    body = wkt[wkt.index("(") :]
    parts = re.split(r"\)\)\s*,\s*\(\(", body.strip()[1:-1]) if wkt.upper().startswith("MULTI") else [body.strip()[1:-1]]
    out = []
    for p in parts:
        rings = re.split(r"\)\s*,\s*\(", p.strip("()"))
        out.append([[tuple(map(float, v.split())) for v in r.strip("()").split(",")] for r in rings])
    return out


def _centroid(parts):
    x0, y0 = parts[0][0][0]
    a = mx = my = 0.0
    verts = []
    for p in parts:
        for i, r in enumerate(p):
            c = cx = cy = 0.0
            for (ax, ay), (bx, by) in zip(r[:-1], r[1:]):
                ax, ay, bx, by = ax - x0, ay - y0, bx - x0, by - y0
                k = ax * by - bx * ay
                c, cx, cy = c + k, cx + (ax + bx) * k, cy + (ay + by) * k
            s = math.copysign(1.0, c) if c else 0.0
            s = s if i == 0 else -s
            a, mx, my = a + s * c / 2, mx + s * cx / 6, my + s * cy / 6
            verts.extend(r[:-1])
    if a == 0:
        return sum(v[0] for v in verts) / len(verts), sum(v[1] for v in verts) / len(verts), 0.0
    return mx / a + x0, my / a + y0, a


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_polygon_centroid(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = labels.polygon_centroid(spark, data_dir).toPandas()
    mf = _table(data_dir, "map_features")
    polys = mf[(mf.feature_type == "multipolygons") & mf.geometry.str.match(r"^\s*(MULTI)?POLYGON", case=False)]
    assert len(got) == len(polys)
    exp = sorted(_centroid(_rings_of(g)) for g in polys.geometry)
    mine = sorted(zip(got.lon, got.lat, got.area))
    assert np.allclose(np.array(mine), np.array(exp), rtol=0, atol=1e-9)


def _seg_meets_box(a, b, box):
    w, s, e, n = box
    if max(a[0], b[0]) < w or min(a[0], b[0]) > e or max(a[1], b[1]) < s or min(a[1], b[1]) > n:
        return False
    d = [(b[0] - a[0]) * (cy - a[1]) - (b[1] - a[1]) * (cx - a[0]) for cx, cy in ((w, s), (w, n), (e, s), (e, n))]
    return not (all(v > 0 for v in d) or all(v < 0 for v in d))


def _inside(part, x, y):
    hits = 0
    for r in part:
        for (ax, ay), (bx, by) in zip(r[:-1], r[1:]):
            if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                hits += 1
    return hits % 2 == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_aoi_candidates(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    aoi = C.DEFAULT_AOI
    box = (aoi.west, aoi.south, aoi.east, aoi.north)
    mf = _table(data_dir, "map_features")
    mf = mf[(mf.feature_type == "multipolygons") & mf.geometry.str.match(r"^\s*(MULTI)?POLYGON", case=False)]
    seen, expect = set(), Counter()
    for row in mf.itertuples():
        key = (str(row.osm_id), str(row.osm_way_id), row.geometry, json.dumps([dict(t) for t in row.all_tags]), row.osm_version, str(row.osm_timestamp))
        if key in seen:
            continue
        seen.add(key)
        parts = _rings_of(row.geometry)
        hit = any(_seg_meets_box(a, b, box) for p in parts for r in p for a, b in zip(r[:-1], r[1:]))
        hit = hit or any(_inside(p, aoi.west, aoi.south) for p in parts)
        if hit:
            fid = row.osm_way_id if pd.isna(row.osm_id) else row.osm_id
            expect[(None if pd.isna(fid) else int(fid), row.geometry)] += 1
    got = Counter(
        (None if r["feature_id"] is None else int(r["feature_id"]), r["geometry"])
        for r in labels.aoi_candidates(spark, data_dir).collect()
    )
    assert got == expect


# --- air quality ---------------------------------------------------------------


def test_station_popups_text(spark, sf001):
    latest = duckdb_frame(sf001, air_quality.LATEST_READINGS_SQL)
    latest = latest[latest.city.notna()]
    expect = {}
    head = (
        '<br><table border="1" cellspacing="0" cellpadding="3" style="margin-top:4px">'
        "<tr><th>Pollutant</th><th>Value</th><th>Timestamp (UTC)</th></tr>"
    )
    for key, g in latest.groupby(["location", "city", "latitude", "longitude"]):
        rows = ""
        for r in sorted(g.itertuples(), key=lambda r: r.pollutant.encode()):
            ts = r.timestamp.tz_convert("UTC").to_pydatetime().isoformat(sep=" ")
            rows += f"<tr><td>{r.pollutant}</td><td>{r.value:.2f} {r.unit}</td><td>{ts}</td></tr>"
        expect[key] = f"<b>{key[0]}</b><br>{key[1]}{head}{rows}</table>"
    got = {(r["location"], r["city"], r["latitude"], r["longitude"]): r["popup"] for r in air_quality.station_popups(spark, sf001).collect()}
    assert got == expect


def test_marker_clusters(spark, sf001):
    markers = air_quality.station_markers(spark, sf001).select("lon", "lat").collect()
    expect = defaultdict(list)
    for m in markers:
        for z in range(0, 19):
            n = 2 ** z
            x = math.floor((m["lon"] + 180) / 360 * n)
            p = math.radians(m["lat"])
            y = math.floor((1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * n)
            expect[(z, x, y)].append((m["lon"], m["lat"]))
    got = {(r["zoom"], r["tile_x"], r["tile_y"]): r for r in air_quality.marker_clusters(spark, sf001).collect()}
    assert set(got) == set(expect)
    for k, pts in expect.items():
        assert got[k]["n_stations"] == len(pts)
        assert got[k]["lon"] == pytest.approx(sum(p[0] for p in pts) / len(pts))


def test_approx_quantiles_within_rank_error(spark, sf001):
    ar = _table(sf001, "air_readings")
    ar = ar[(ar.pollutant == "pm25") & ar.value.notna()]
    got = air_quality.approx_pm25_quantiles(spark, sf001).collect()
    for r in got:
        vals = np.sort(ar[ar.country == r["country"]].value.to_numpy()) if r["country"] is not None else np.sort(ar[ar.country.isna()].value.to_numpy())
        assert r["n"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * len(vals) - 1 <= q * len(vals) <= hi + 0.01 * len(vals) + 1


def test_approx_distinct_within_five_percent(spark, sf001):
    ar = _table(sf001, "air_readings")
    exact = ar.groupby(ar.country.fillna("<null>")).location.nunique().to_dict()
    for r in air_quality.approx_distinct_stations(spark, sf001).collect():
        e = exact[r["country"] if r["country"] is not None else "<null>"]
        assert abs(r["n_stations"] - e) <= 0.05 * e + 1e-9


# --- raster and model ----------------------------------------------------------


def test_train_test_split(spark, sf001):
    for r in models.train_test_split(spark, sf001).collect():
        u = int(hashlib.md5(f"{r['point_id']}_42_split".encode()).hexdigest()[:13], 16) / 2 ** 52
        assert r["u"] == u
        assert r["split"] == ("train" if u < 0.7 else "test")


def _walk(nodes, x):
    by_id = {n["id"]: n for n in nodes}
    n = by_id[0]
    while "class" not in n:
        n = by_id[n["left"] if x[n["feature"]] <= n["threshold"] else n["right"]]
    return n["class"]


def test_classify_samples_by_tree_walk(spark, sf001):
    trees = _table(sf001, "rf_model_trees")
    trees = [json.loads(t) for t in trees[trees.model_version == "rf_v1"].sort_values("tree_index").tree_string]
    samples = {r["point_id"]: r.asDict() for r in raster.build_training_samples(spark, sf001).collect()}
    for r in models.classify_samples(spark, sf001).collect():
        votes = Counter(_walk(t, samples[r["point_id"]]) for t in trees)
        best = max(votes.values())
        assert (r["classification"], r["votes"]) == (min(c for c, v in votes.items() if v == best), best)


def test_land_use_area_and_tiles(spark, sf001):
    m = landuse.build_land_use_map(spark, sf001).toPandas()
    d = raster.cell_sizes(spark, sf001).first()["d"]
    area = defaultdict(float)
    for r in m.itertuples():
        n, s = math.radians(21 - r.py * d), math.radians(21 - (r.py + 1) * d)
        area[None if r.class_id != r.class_id or r.class_id is None else int(r.class_id)] += C.EARTH_RADIUS_KM ** 2 * math.radians(d) * (math.sin(n) - math.sin(s))
    got = {(None if r["class_id"] is None else r["class_id"]): r["area_km2"] for r in landuse.land_use_area(spark, sf001).collect()}
    assert got.keys() == area.keys()
    for k in got:
        assert got[k] == pytest.approx(area[k], rel=1e-9)
    # Tiles: most common class per tile pixel at one zoom, ties to the lowest id.
    z, n = 12, 2 ** 12
    cells = defaultdict(list)
    for r in m[m.class_id.notna()].itertuples():
        x = (r.lon + 180) / 360 * n
        p = math.radians(r.lat)
        y = (1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * n
        cells[(math.floor(x), math.floor(y), math.floor(x * 256) % 256, math.floor(y * 256) % 256)].append(int(r.class_id))
    tiles = landuse.class_tile_pyramid(spark, sf001).where(f"zoom = {z}").collect()
    got = {(r["tile_x"], r["tile_y"], r["col"], r["row"]): (r["class_id"], r["n_cells"]) for r in tiles}
    expect = {}
    for k, cs in cells.items():
        cnt = Counter(cs)
        best = max(cnt.values())
        expect[k] = (min(c for c, v in cnt.items() if v == best), len(cs))
    assert got == expect


def test_approx_median_within_rank_band(spark, sf001):
    exact = {(r["px"], r["py"]): r for r in raster.median_composite(spark, sf001).collect()}
    approx = raster.approx_median_composite(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["px"], r["py"])]
        assert r["n_obs"] == e["n_obs"]
        for b in C.BANDS:
            assert (r[b] is None) == (e[b] is None)
            if r[b] is not None:
                assert r[b] == pytest.approx(e[b])


def test_label_points_per_tile_match_single_aoi_runs(spark, sf001):
    from terrasight.config import Box
    from terrasight.sources.tables import scenes

    boxes = labels.tile_boxes(scenes(spark, sf001)).collect()
    per_tile = labels.label_points_per_tile(spark, sf001).collect()
    for b in boxes:
        aoi = Box(west=b["west"], south=b["south"], east=b["east"], north=b["north"])
        single = labels.build_label_points(spark, sf001, aoi=aoi).collect()
        mine = sorted((r["point_id"], r["class_id"], r["lon"], r["lat"]) for r in per_tile if r["tile_id"] == b["tile_id"])
        assert mine == sorted((r["point_id"], r["class_id"], r["lon"], r["lat"]) for r in single)


def test_tile_summary_matches_map_of_each_tile(spark, sf001):
    from terrasight.config import Box
    from terrasight.sources.tables import scenes

    summary = {(r["tile_id"], r["class_id"]): (r["n_cells"], r["share"]) for r in landuse.tile_land_use_summary(spark, sf001).collect()}
    for b in labels.tile_boxes(scenes(spark, sf001)).collect():
        aoi = Box(west=b["west"], south=b["south"], east=b["east"], north=b["north"])
        cells = Counter(r["class_id"] for r in landuse.build_land_use_map(spark, sf001, aoi=aoi).collect())
        total = sum(cells.values())
        assert {k[1]: v for k, v in summary.items() if k[0] == b["tile_id"]} == {
            c: (n, pytest.approx(n / total)) for c, n in cells.items()
        }


def test_version_diff_and_agreement_are_consistent_with_the_maps(spark, sf001):
    a = {(r["px"], r["py"]): r["class_id"] for r in landuse.classify_raster(spark, sf001, version="rf_v0").collect()}
    b = {(r["px"], r["py"]): r["class_id"] for r in landuse.classify_raster(spark, sf001, version="rf_v1").collect()}
    diff = {(r["class_a"], r["class_b"]): r["n_cells"] for r in landuse.model_version_diff(spark, sf001).collect()}
    assert diff == dict(Counter((a[k], b[k]) for k in a))
    cells = raster.points_to_cells(spark, sf001).collect()
    agree = {(r["label_class"], r["map_class"]): (r["n_points"], r["agree"]) for r in landuse.map_vs_labels_agreement(spark, sf001).collect()}
    expect = Counter((r["class_id"], b.get((r["px"], r["py"]))) for r in cells)
    assert agree == {k: (n, k[0] == k[1]) for k, n in expect.items()}


def test_true_color_tiles(spark, sf001):
    feats = {(r["px"], r["py"]): (r["lon"], r["lat"]) for r in raster.build_feature_raster(spark, sf001).collect()}
    rgb = {(r["px"], r["py"]): (r["r"], r["g"], r["b"]) for r in raster.true_color(spark, sf001).collect()}
    z, n = 9, 2 ** 9
    groups = defaultdict(list)
    for k, (lon, lat) in feats.items():
        x = (lon + 180) / 360 * n
        p = math.radians(lat)
        y = (1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * n
        groups[(math.floor(x), math.floor(y), math.floor(x * 256) % 256, math.floor(y * 256) % 256)].append(rgb[k])
    got = {
        (r["tile_x"], r["tile_y"], r["col"], r["row"]): r
        for r in landuse.true_color_tiles(spark, sf001).where(f"zoom = {z}").collect()
    }
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k]["n_cells"] == len(vals)
        for i, ch in enumerate(("r", "g", "b")):
            present = [v[i] for v in vals if v[i] is not None]
            assert got[k][ch] == (pytest.approx(sum(present) / len(present)) if present else None)


def test_sampling_loss_report_matches_stage_tables(spark, sf001):
    r = models.sampling_loss_report(spark, sf001).first()
    split = models.train_test_split(spark, sf001).collect()
    assert r["n_points"] == labels.build_label_points(spark, sf001).count()
    assert r["n_in_aoi"] == raster.points_to_cells(spark, sf001).where("in_aoi").count()
    assert r["n_sampled"] == raster.sample_at_points(spark, sf001).count()
    assert r["n_complete"] == len(split)
    assert (r["n_train"], r["n_test"]) == (sum(s["split"] == "train" for s in split), sum(s["split"] == "test" for s in split))
    assert r["n_points"] >= r["n_in_aoi"] >= r["n_sampled"] >= r["n_complete"] == r["n_train"] + r["n_test"]
