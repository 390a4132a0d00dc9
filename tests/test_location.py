"""Location semantics on hand-built rows, and the prebuilt-fingerprint job
against a brute-force re-derivation in plain Python."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellprint.operators.densest_grid import answer_columns
from cellprint.operators.reports import REPORT_KEY
from cellprint.plans import fingerprints as fpj
from cellprint.plans import locate as loc
from cellprint.tables import Tables

ROW_SCHEMA = (
    "objid string, scpci string, scrsrp double, ncci string, ncpci string, ncrsrp double, "
    "lon double, lat double, timestamp_ms bigint, s1apid string, host string, cover_type string, "
    "region_name string"
)
TRAIN_SCHEMA = "objid string, scrsrp double, ncci string, ncrsrp double, lon double, lat double"


def rows(spark, reports):
    """Neighbour rows from (objid, scrsrp, ts, s1apid, lon, lat, [(ncci, ncrsrp)])."""
    out = []
    for objid, s, ts, sid, lon, lat, nbs in reports:
        for ncci, v in nbs:
            out.append((objid, "1", s, ncci, "2", v, lon, lat, ts, sid, "h", "outdoor", "d"))
    return spark.createDataFrame(out, ROW_SCHEMA)


def training(spark, points):
    """Training rows from (objid, serving, lon, lat, {ncci: strength})."""
    out = []
    for objid, s, lon, lat, nbs in points:
        for ncci, v in nbs.items():
            out.append((objid, s, ncci, v, lon, lat))
    return spark.createDataFrame(out, TRAIN_SCHEMA)


@pytest.fixture()
def survey(spark):
    return training(spark, [
        ("C", 50.0, 102.00012, 25.00011, {"n1": 30.0, "n2": 40.0}),             # grid A
        ("C", 52.0, 102.00031, 25.00021, {"n1": 31.0, "n2": 41.0, "n3": 20.0}),  # grid A
        ("C", 48.0, 102.00071, 25.00081, {"n1": 29.0, "n2": 39.0}),             # grid B
        ("C", 48.0, 102.00091, 25.00091, {"n2": 39.0}),                          # lacks n1
        ("D", 40.0, 102.10012, 25.10011, {"m1": 10.0}),
        ("D", 40.0, 102.10072, 25.10081, {"m1": 10.0}),                          # same values
    ])


def answers(df):
    return {r["objid"] + "/" + r["s1apid"]: (r["est_lon"], r["est_lat"], r["location"]) for r in df.collect()}


def test_averaged_location_semantics(spark, survey):
    reports = rows(spark, [
        ("C", 50.0, 1, "r1", 102.1, 25.1, [("n1", 30.0), ("n2", 40.0)]),
        ("C", 50.0, 2, "r2", 102.1, 25.1, [("n1", 30.0), ("null", 40.0)]),   # dropped: 'null' id
        ("C", 50.0, 3, "r3", 102.1, 25.1, [("n9", 30.0)]),                  # matches nothing
        ("C", 50.0, 4, "r4", 102.1, 25.1, [(None, 30.0)]),                  # no neighbours
        ("D", 40.0, 5, "r5", 102.1, 25.1, [("m1", 10.0)]),                  # equal scores
        ("C", 50.0, 6, "r6", 102.1, 25.1, [(" n1", 30.0), ("n2", None)]),   # trimmed; one entry
    ])
    got = answers(loc.as_answers(loc.averaged_answers(reports, survey), REPORT_KEY))
    # r1 matches three positions; grid A holds two of them: mean of 1020001/1020003 and
    # 250001/250002 (half-up on 250001.5).
    assert got["C/r1"] == (102.0002, 25.0002, "102.0002-25.0002")
    assert "C/r2" not in got and "C/r3" not in got and "C/r4" not in got
    # Two single-member grids tie; equal scores collapse to the greatest position.
    assert got["D/r5"] == (102.1007, 25.1008, "102.1007-25.1008")
    # r6 names only n1 (its n2 row has no strength): all four C positions contain n1
    # except the last, so grid A (2 members) wins again.
    assert got["C/r6"] == (102.0002, 25.0002, "102.0002-25.0002")


def test_keep_ties_and_unmatched_reports(spark, survey):
    reports = rows(spark, [
        ("D", 40.0, 5, "r5", 102.1, 25.1, [("m1", 10.0)]),
        ("C", 50.0, 3, "r3", 102.1, 25.1, [("n9", 30.0)]),
    ])
    from cellprint.operators.fingerprints import averaged_fingerprints
    from cellprint.operators.matching import fingerprint_side
    from cellprint.operators.reports import located_reports

    fp = fingerprint_side(averaged_fingerprints(survey), "scrsrp_avg")
    kept = loc.locate(located_reports(reports), fp, REPORT_KEY, "keep", True)
    got = {r["s1apid"]: r for r in kept.select(*answer_columns(REPORT_KEY), "n_members").collect()}
    # Keeping equal scores pools both tied grids: the plain mean of both positions.
    assert got["r5"]["location"] == "102.1004-25.1005"
    assert got["r5"]["n_members"] == 2
    assert got["r3"]["location"] == "" and got["r3"]["est_lon"] is None
    assert got["r3"]["n_members"] == 0


def test_repeated_rows_count_in_score_not_in_matches(spark, survey):
    once = rows(spark, [("C", 50.0, 1, "r1", 102.1, 25.1, [("n1", 30.0), ("n2", 41.0)])])
    twice = rows(spark, [("C", 50.0, 1, "r1", 102.1, 25.1, [("n1", 30.0), ("n2", 41.0), ("n2", 41.0)])])
    s1 = {(r["fp_lon"]): r["score"] for r in loc.averaged_pairs(once, survey).collect()}
    s2 = {(r["fp_lon"]): r["score"] for r in loc.averaged_pairs(twice, survey).collect()}
    assert set(s1) == set(s2)
    assert math.isclose(s1[102.00012], 1.0)
    assert math.isclose(s2[102.00012], math.sqrt(2.0))


def test_copies_collapse_into_one_counted_entry(spark, survey):
    """Fifty copies of one row give one list entry carrying 50; the score
    weights it 50 times and the report listing prints all 50."""
    from cellprint.operators.reports import assemble_reports, expanded

    copies = rows(spark, [("C", 50.0, 1, "r1", 102.1, 25.1, [("n1", 30.0)] + [("n2", 41.0)] * 50)])
    nb = assemble_reports(copies).first()["neighbours"]
    assert [(e["ncci"], e["ncrsrp"], e["n"]) for e in nb] == [("n1", 30.0, 1), ("n2", 41.0, 50)]
    listed = assemble_reports(copies).select(expanded(F.col("neighbours")).alias("l")).first()["l"]
    assert len(listed) == 51
    s = {r["fp_lon"]: r["score"] for r in loc.averaged_pairs(copies, survey).collect()}
    assert math.isclose(s[102.00012], math.sqrt(50.0))


def _text4(x: float, width: int) -> str:
    return repr(x)[:width].ljust(width, "0")


def _brute_force_prebuilt(root: str):
    """Re-derive the prebuilt-fingerprint answers with plain Python loops."""
    nm = pq.read_table(os.path.join(root, "neighbour_meas.parquet")).to_pylist()
    fp = pq.read_table(os.path.join(root, "fp_prebuilt.parquet")).to_pylist()
    reports = defaultdict(lambda: {"entries": [], "null": False})
    for r in nm:
        key = (r["objid"], r["scrsrp"], r["timestamp_ms"], r["s1apid"],
               None if r["lon"] is None else _text4(r["lon"], 8),
               None if r["lat"] is None else _text4(r["lat"], 7))
        rep = reports[key]
        if r["ncci"] is not None and "null" in r["ncci"]:
            rep["null"] = True
        if r["ncci"] is not None and r["ncrsrp"] is not None:
            rep["entries"].append((r["ncci"].strip(" "), r["ncrsrp"]))
    prints = defaultdict(list)
    for f in {tuple(sorted(d.items())) for d in fp}:
        f = dict(f)
        ids, vals = f["ncci_list"].split("-"), f["ncrsrp_list"].split("-")
        try:
            values = [float(v) for v in vals]
            s = float(f["scrsrp_avg"])
        except ValueError:
            continue
        if len(ids) != len(vals):
            continue
        lon4, lat4 = f["lonlat"].rsplit("-", 1)
        prints[f["objid"]].append((f["lonlat"], round(float(lon4) * 10000), round(float(lat4) * 10000),
                                   s, dict(zip(ids, values))))
    out = {}
    for key, rep in reports.items():
        if rep["null"]:
            continue
        entries = sorted(rep["entries"])
        ids = {i for i, _ in entries}
        members = set()
        for lonlat, le, te, s, m in prints.get(key[0], []):
            if ids and ids <= set(m):
                score = math.sqrt((key[1] - s) ** 2 + sum((v - m[i]) ** 2 for i, v in entries))
                members.add((lonlat, le, te, round(score, 6)))
        grids = defaultdict(list)
        for mem in members:
            grids[(mem[1] - mem[1] % 5, mem[2] - mem[2] % 5)].append(mem)
        if not grids:
            out[key] = ""
            continue
        top = max(len(v) for v in grids.values())
        pooled = [m for v in grids.values() if len(v) == top for m in v]
        n = len(pooled)
        le = (2 * sum(m[1] for m in pooled) + n) // (2 * n)
        te = (2 * sum(m[2] for m in pooled) + n) // (2 * n)
        out[key] = f"{le // 10000}.{le % 10000:04d}-{te // 10000}.{te % 10000:04d}"
    return out


def test_prebuilt_location_matches_brute_force(spark, small):
    expected = _brute_force_prebuilt(small)
    got = {
        (r["objid"], r["scrsrp"], r["timestamp_ms"], r["s1apid"], r["lon4"], r["lat4"]): r["location"]
        for r in loc.prebuilt_location(spark, small).collect()
    }
    assert got == expected
    assert any(v for v in got.values()) and any(v == "" for v in got.values())


def _plan_tree(df) -> str:
    """The operator tree of the main query, as ``explain('formatted')`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue().split("\n(1)")[0]


def test_no_shuffle_or_aggregate_between_match_and_answer(spark, small):
    """Reports are answered from the matches joined to them, so the join is free
    to split a partition that one busy neighbour set fills."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = _plan_tree(loc.averaged_location(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in tree
    after = tree.split("SortMergeJoin")[0]
    assert "Exchange" not in after and "Aggregate" not in after


# Two surveyed positions of cell 1 hear neighbour 7 at 20; raw serving strengths 40-42 and 45.
SURVEY = [("1", 40.0, "7", 20.0, 102.5001, 24.7001), ("1", 42.0, "7", 20.0, 102.5001, 24.7001),
          ("1", 45.0, "7", 20.0, 102.6001, 24.8001)]


def _survey(spark):
    return spark.createDataFrame(SURVEY, "objid string, scrsrp double, ncci string, ncrsrp double, lon double, lat double")


def _report_rows(spark, strengths):
    rows = [("1", s, "7", 20.0, 102.5, 24.7, i, "a") for i, s in enumerate(strengths)]
    return spark.createDataFrame(
        rows, "objid string, scrsrp double, ncci string, ncrsrp double, lon double, lat double, timestamp_ms long, s1apid string")


def test_serving_range_holds_at_both_edges(spark):
    got = loc.serving_range_pairs(_report_rows(spark, [39.9, 40.0, 42.0, 42.1, 43.0, 47.0, 47.1]), _survey(spark))
    found = {(r["scrsrp"], r["lonlat"], r["n_serving"]) for r in got.collect()}
    near, far = "102.5001-24.7001", "102.6001-24.8001"
    assert found == {(40.0, near, 2), (42.0, near, 2), (43.0, far, 1), (47.0, far, 1)}


def test_one_busy_neighbour_set_is_split_across_tasks(spark):
    """All reports of one cell hear the same neighbour: adaptive execution cuts
    the join partition they fill, and every report is still answered once."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = _report_rows(spark, [40.0]).drop("timestamp_ms").crossJoin(
            spark.range(30_000).withColumnRenamed("id", "timestamp_ms")).repartition(8)
        answers = loc.averaged_answers(rows, _survey(spark))
        got = answers.groupBy("n_members").count().collect()
        plan = answers._jdf.queryExecution().executedPlan()
        answers.collect()
        assert "skew=true" in plan.toString()
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert sum(r["count"] for r in got) == 30_000


# A prebuilt fingerprint file: cell, position, serving strength, neighbour ids and strengths.
PREBUILT = [("C", "102.0001-25.0001", "50.0", "n1-n2", "30.0-40.0"), ("C", "102.0003-25.0002", "52.0", "n1-n2-n3", "31.0-41.0-20.0"),
            ("C", "102.0007-25.0008", "48.0", "n1-n2", "29.0-39.0"), ("D", "102.0007-25.0008", "48.0", "n1", "29.0")]


def _rtt_line(cell, connection, serving, neighbour, strength):
    fields = ["x"] * 42
    fields[2], fields[3], fields[6] = cell, connection, "2026-04-01 00:00:00.000"
    fields[28], fields[34], fields[13] = serving, neighbour, strength
    return ",".join(fields)


def test_rtt_answers_and_reports_that_fail(spark, scratch):
    lines = [_rtt_line(*x) for x in [
        ("C", "near", "50", "n1", "30"), ("C", "near", "50", "n2", "40"), ("C", "alone", "50", "n9", "30"),
        ("C", "serving", "NIL", "n1", "30"), ("C", "strength", "50", "n1", "30"), ("C", "strength", "50", "n2", ""),
        ("C", "none", "50", "null", "30"), ("D", "elsewhere", "50", "n1", "30"), ("C", "unmatched", "NIL", "n9", "30")]] + ["C,short"]
    tables = Tables(scratch, {
        "rtt_lines": spark.createDataFrame([(i, "V", "2026040100", x) for i, x in enumerate(lines)],
                                           "line_id long, vendor string, hour_dir string, line string"),
        "region_cells": spark.createDataFrame([("C", "city\r"), ("C", "city")], "objid string, city string"),
        "fp_prebuilt": spark.createDataFrame(PREBUILT, "objid string, lonlat string, scrsrp_avg string, ncci_list string, ncrsrp_list string")})
    # Two of the three matching positions share a grid square: their mean, half rounded up.
    assert {(r["s1apid"], r["location"]) for r in loc.rtt_location(spark, tables).collect()} == {
        ("near", "102.0002-25.0002"), ("alone", ""), ("unmatched", "")}
    assert {(r["s1apid"], r["bad_field"]) for r in loc.rtt_failing(spark, tables).collect()} == {
        ("serving", "scrsrp"), ("strength", "ncrsrp")}


def test_payload_answers(spark, survey, scratch):
    def line(connection, *neighbours):
        fields = [""] * 28
        fields[0], fields[1], fields[2], fields[5], fields[26], fields[27] = "1", connection, "C", "50", "102.1", "25.1"
        for k, (cell, strength) in enumerate(neighbours):
            fields[6 + 4 * k], fields[9 + 4 * k] = cell, strength
        return ",".join(fields) + "\r"

    lines = [line("near", ("n1", "30"), ("n2", "40")), line("near", ("n1", "30"), ("n2", "40")), line("none", ("n1", "30"), ("null", "1")),
             line("alone", ("n9", "30")), "C,short", line("three", ("n1", "30"), ("n2", "40"), ("n3", "20"))]
    tables = Tables(scratch, {"training_meas": survey, "payload_lines": spark.createDataFrame(
        list(enumerate(lines)), "line_id long, line string")})
    assert sorted((r["s1apid"], r["location"]) for r in loc.payload_location(spark, tables).collect()) == [
        ("near", "102.0002-25.0002"), ("three", "102.0003-25.0002")]


def test_built_fingerprints_compared_and_merged_with_a_file(spark, survey, scratch):
    rows = [("C", "102.0001-25.0001", "50.0", "n1-n2", "30.0-40.0"), ("C", "102.0003-25.0002", "52.0", "n1-n4", "99.0-7.0"),
            ("E", "102.0003-25.0002", "52.0", "n1", "1.0")]
    tables = Tables(scratch, {"training_meas": survey, "fp_prebuilt": spark.createDataFrame(
        rows, "objid string, lonlat string, scrsrp_avg string, ncci_list string, ncrsrp_list string")})
    status = {(r["objid"], r["lonlat"]): r["status"] for r in fpj.fingerprint_changes(spark, tables).collect()}
    assert status == {
        ("C", "102.0001-25.0001"): "same", ("C", "102.0003-25.0002"): "changed", ("E", "102.0003-25.0002"): "removed",
        ("C", "102.0007-25.0008"): "added", ("C", "102.0009-25.0009"): "added",
        ("D", "102.1001-25.1001"): "added", ("D", "102.1007-25.1008"): "added"}
    merged = {r["lonlat"]: r["merged"] for r in fpj.merged_neighbour_maps(spark, tables).collect()}
    assert merged == {"102.0001-25.0001": {"n1": 30.0, "n2": 40.0},
                      "102.0003-25.0002": {"n1": 99.0, "n2": 41.0, "n3": 20.0, "n4": 7.0}}
