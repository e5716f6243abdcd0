"""Cone search and cone join against exact brute force, including poles and the RA seam."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from skyframe.functions.sphere import ra_cells_touched, ra_intervals
from skyframe.operators import cone
from skyframe.operators.cone import cone_filter, cone_join


def _sep(ra1, dec1, ra2, dec2):
    r = math.radians
    h = math.sin(r(dec1 - dec2) / 2) ** 2 + math.cos(r(dec1)) * math.cos(r(dec2)) * math.sin(r(ra1 - ra2) / 2) ** 2
    return math.degrees(2 * math.asin(min(1.0, math.sqrt(max(0.0, h)))))


def _points(n=3000, seed=7):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        ra = rnd.uniform(0, 360)
        dec = math.degrees(math.asin(rnd.uniform(-1, 1)))
        pts.append((i, 1 + i % 3, ra, dec))
    # odd rows: seam, poles, NaN and nulls
    extra = [(0.0, 10.5), (360.0, 10.5), (0.0, 90.0), (123.0, 90.0), (10.0, -90.0), (359.95, 12.0),
             (0.01, 12.0), (float("nan"), 1.0), (1.0, float("nan")), (None, 1.0)]
    for j, (ra, dec) in enumerate(extra):
        for g in (1, 2, 3):
            pts.append((n + 3 * j + g, g, ra, dec))
    return pts


CONES = [(0.0, 10.5, 3.0), (359.9, 12.0, 1.0), (0.0, 90.0, 2.0), (180.0, -89.9, 0.5), (45.0, 0.0, 180.0),
         (150.0, -31.0, 6.0), (10.0, 60.0, 40.0), (200.0, 89.0, 5.0), (90.0, 0.0, 0.0), (300.0, -45.0, 120.0)]


def _inside(ra, dec, c):
    if ra is None or dec is None or math.isnan(ra) or math.isnan(dec):
        return False
    ra0, dec0, r = c
    return r >= 180 or _sep(ra, dec, ra0, dec0) <= r + 1e-9


def test_cone_filter_equals_brute_force(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "id long, gsm_id long, ra_deg double, dec_deg double")
    for c in CONES:
        got = {r.id for r in cone_filter(df, *c).collect()}
        want = {p[0] for p in pts if _inside(p[2], p[3], c)}
        near = {p[0] for p in pts if p[2] is not None and p[3] is not None and not math.isnan(p[2])
                and not math.isnan(p[3]) and abs(_sep(p[2], p[3], c[0], c[1]) - c[2]) < 1e-9}
        assert got ^ want <= near, c


def test_ra_intervals_cover_seam():
    assert ra_intervals(0.0, 10.5, 3.0)[0][0] == 0.0
    assert ra_intervals(0.0, 89.0, 3.0) is None
    assert len(ra_intervals(359.0, 0.0, 2.0)) == 2


def test_cone_join_equals_brute_force(spark):
    pts = _points(1500)
    comps = spark.createDataFrame(pts, "id long, gsm_id long, ra_deg double, dec_deg double")
    reqs = [(f"f{i}", i, 1 + i % 3, c[0], c[1], c[2]) for i, c in enumerate(CONES)]
    req_df = spark.createDataFrame(reqs, "flow_id string, pos int, catalogue_id long, ra_deg double, dec_deg double, fov_deg double")
    got = {(r.req_flow_id, r.id) for r in cone_join(req_df, comps).collect()}
    want = {(f, p[0]) for f, _, g, ra, dec, r in reqs for p in pts if p[1] == g and _inside(p[2], p[3], (ra, dec, r))}
    assert got == want


def test_cone_join_plan_has_no_nested_loop(spark):
    comps = spark.createDataFrame(_points(100), "id long, gsm_id long, ra_deg double, dec_deg double")
    req_df = spark.createDataFrame([("f", 0, 1, 10.0, 10.0, 5.0)],
                                   "flow_id string, pos int, catalogue_id long, ra_deg double, dec_deg double, fov_deg double")
    plan = cone_join(req_df, comps)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_cone_bounds_reach_parquet_scan(spark, scratch):
    df = spark.createDataFrame(_points(200), "id long, gsm_id long, ra_deg double, dec_deg double")
    df.write.parquet(f"{scratch}/c")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    q = cone_filter(spark.read.parquet(f"{scratch}/c").filter(F.col("gsm_id") == 1), 150.0, -31.0, 2.0)
    plan = q._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters" in plan and "GreaterThanOrEqual(dec_deg" in plan and "LessThanOrEqual(ra_deg" in plan


def test_shuffled_cone_join_equals_broadcast_join(spark):
    comps = spark.createDataFrame(_points(800), "id long, gsm_id long, ra_deg double, dec_deg double")
    reqs = [(f"f{i}", i, 1 + i % 3, c[0], c[1], c[2]) for i, c in enumerate(CONES)]
    req_df = spark.createDataFrame(reqs, "flow_id string, pos int, catalogue_id long, ra_deg double, dec_deg double, fov_deg double")
    broadcast = {(r.req_flow_id, r.id) for r in cone_join(req_df, comps).collect()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert {(r.req_flow_id, r.id) for r in cone_join(req_df, comps).collect()} == broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_many_wide_cones_are_not_broadcast(spark):
    """Their files are small, but each stands once for every cell of the sky in memory."""
    comps = spark.createDataFrame([(1, 1, 10.0, 20.0), (2, 2, 10.0, 20.0), (3, 1, float("nan"), 20.0)], "id long, gsm_id long, ra_deg double, dec_deg double")
    req_df = spark.range(60).selectExpr("id AS pos", "1L AS catalogue_id", "0D AS ra_deg", "0D AS dec_deg", "180D AS fov_deg")
    joined = cone_join(req_df, comps)
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.req_pos, r.id) for r in joined.collect()) == [(i, 1) for i in range(60)]


def test_small_cones_touch_few_cells(spark):
    row = spark.range(1).select(*[
        F.size(ra_cells_touched(F.lit(ra), F.lit(dec), F.lit(r), 24)).alias(name)
        for name, ra, dec, r in [("small", 100.0, 0.0, 1.0), ("seam", 0.0, 0.0, 1.0), ("pole", 10.0, 89.5, 1.0), ("wide", 10.0, 0.0, 60.0)]
    ]).first()
    assert (row.small, row.seam, row.pole) == (1, 2, 24) and 8 <= row.wide <= 10


def test_crowded_cells_are_dealt_out_in_parts(spark, monkeypatch):
    """The components of a cell with many pairs get several join keys, and each pair is still found once."""
    comps = spark.createDataFrame([(i, 1, 10.0 + i / 100, 20.0) for i in range(50)] + [(50, 1, 100.0, 20.0)], "id long, gsm_id long, ra_deg double, dec_deg double")
    req_df = spark.range(20).selectExpr("id AS pos", "1L AS catalogue_id", "10D AS ra_deg", "20D AS dec_deg", "180D AS fov_deg")
    monkeypatch.setattr(cone, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(cone, "PART_PAIRS", 100)
    parts = []
    monkeypatch.setattr(cone, "_in_parts", lambda *sides, deal=cone._in_parts: parts.append(deal(*sides)) or parts[-1])
    found = sorted((r.req_pos, r.id) for r in cone_join(req_df, comps).collect())
    assert found == [(pos, i) for pos in range(20) for i in range(51)]
    components, requests = parts[0]
    assert {r._part for r in components.where("id < 50").collect()} == set(range(10))
    assert {r._part for r in components.where("id = 50").collect()} == {0}
    assert requests.where("req_zone = 110 and req_cell = 0").count() == 200
