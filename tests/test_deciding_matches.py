"""Only the matches that can decide an answer go on to the reports."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from cellprint.functions.scoring import report_entries, score_counts, similarities, similarity
from cellprint.operators.densest_grid import densest_counted, densest_grid, densest_of_groups
from cellprint.operators.matching import candidate_pairs, deciding_sets, in_groups, pair_blocks, with_ids
from cellprint.plans.locate import report_columns, scored_pairs

FINGERPRINT = ("objid string, fp_lon double, fp_lat double, lonlat string, lon_e4 int, lat_e4 int, fp_scrsrp double,"
               " fp_map map<string,double>")


def test_only_squares_that_can_be_densest_reach_the_reports(spark):
    def fingerprint(lon_e4, strength):
        return ("c", lon_e4 / 1e4, 25.0, f"{lon_e4 / 1e4:.4f}-25.0000", lon_e4, 250000, strength, {"n": strength, "m": 1.0})

    # Two positions in one square, three fingerprints at one position, one apart.
    rows = [fingerprint(1020000, 1.0), fingerprint(1020001, 2.0), *[fingerprint(1030000, s) for s in (1.0, 2.0, 3.0)],
            fingerprint(1040000, 1.0)]
    reports = with_ids(spark.createDataFrame(
        [("c", [("n", 1.0, 1)])], "objid string, neighbours array<struct<ncci:string,ncrsrp:double,n:int>>"))
    positions = {ties: sorted((m["lon_e4"], len(m["fps"])) for r in deciding_sets(
        reports, spark.createDataFrame(rows, FINGERPRINT), ties).collect() for m in r["matches"])
        for ties in ("collapse", "keep")}
    assert positions == {"collapse": [(1020000, 1), (1020001, 1)],
                         "keep": [(1020000, 1), (1020001, 1), (1030000, 3)]}


def test_time_of_an_answer_does_not_grow_with_the_square_of_its_matches(spark):
    n = 40_000
    member = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.struct(
        i.cast("string").alias("lonlat"), i.alias("lon_e4"), i.alias("lat_e4"), i.cast("double").alias("score")))
    for ties in ("keep", "collapse"):
        began = time.monotonic()
        answer = densest_grid(spark.range(1).select("id", member.alias("members")), ["id"], ties).first()
        # Squares of five positions, but for the first four and the last.
        assert answer["n_members"] == n - 5
        assert time.monotonic() - began < 20


def test_reports_of_one_set_are_scored_together(spark):
    neighbours = "array<struct<ncci:string,ncrsrp:double,n:int>>"
    rows = [("r0", "c", 50.0, [("b", 30.0, 2), ("a", 31.5, 1)]), ("r1", "c", None, [("a", 1.0, 1), ("b", 2.0, 1)]),
            ("r2", "c", 44.0, [("a", 20.0, 1), ("a", 25.0, 1), ("b", None, 1)]), ("r3", "c", 41.0, [("a", 9.0, 1), ("b", 8.0, 3)])]
    reports = with_ids(spark.createDataFrame(rows, f"id string, objid string, scrsrp double, neighbours {neighbours}"))
    entries = report_entries(F.col("neighbours"), F.col("_ids")).alias("entries")
    groups = in_groups(reports, ["id"], ["id", "scrsrp", entries], parts=1)
    assert groups.count() == 1
    fps = [[(40.0, 30.0, 20.0), (41.0, 9.5, 8.0)], [(50.0, 31.0, 30.0)]]  # serving strength, a, b
    literal = F.array(*[F.array(*[F.array(*map(F.lit, fp)) for fp in position]) for position in fps])
    one = lambda fp: similarity(F.col("scrsrp"), fp[0], F.col("neighbours"), F.create_map(F.lit("a"), fp[1], F.lit("b"), fp[2]))
    wanted = {r["id"]: r["s"] for r in reports.select(
        "id", F.transform(literal, lambda p: F.transform(p, one)).alias("s")).collect()}
    for smallest in (False, True):
        found = groups.select("reports.id", similarities(F.col("reports.scrsrp"), F.col("reports.entries"), literal, smallest).alias("s"))
        least = lambda p: min((x for x in p if x is not None), default=None)
        assert {i: s for r in found.collect() for i, s in zip(r["id"], r["s"])} == {
            i: [least(p) for p in s] if smallest else s for i, s in wanted.items()}


def test_scores_of_a_position_are_counted_where_the_pairs_are(spark):
    # 300 reports and 1,200 fingerprints at three positions: more pairs than one step scores.
    report = "transform(sequence(0, 299), i -> cast(i % 30 as double))"
    entries = "transform(sequence(0, 299), i -> array(struct(1L as at, cast(i % 7 as double) as strength, 1D as copies)))"
    fps = "transform(sequence(0, 2), p -> transform(sequence(1, 200 * (p + 1)), i -> array(i % 9 + p / 2D, i % 5 + 0D)))"
    one = spark.range(1).select(F.expr(report).alias("s"), F.expr(entries).alias("e"), F.expr(fps).alias("f"))
    got = one.select("s", "e", "f", score_counts(F.col("s"), F.col("e"), F.col("f")).alias("n"),
                     similarities(F.col("s"), F.col("e"), F.col("f"), True).alias("least")).first()
    for serving, entry, counts, least in zip(got["s"], got["e"], got["n"], got["least"]):
        scores = [[((serving - a) ** 2 + (entry[0]["strength"] - b) ** 2) ** 0.5 for a, b in place] for place in got["f"]]
        assert counts == [len({round(x, 6) for x in place}) for place in scores]
        assert least == [min(place) for place in scores]


def test_counted_members_give_the_answer_of_their_scores(spark):
    # Two squares of three members each, one of two, and a position that is missing.
    places = [("a", 1020000, 250000, 1), ("b", 1020001, 250001, 2), ("c", 1030000, 250000, 3), ("d", 1040000, 250000, 2), ("e", None, None, 9)]
    one = lambda rows, last: spark.createDataFrame(
        [(1, rows), (2, []), (3, None)], f"id int, members array<struct<lonlat:string,lon_e4:int,lat_e4:int,{last}>>")
    scored = [(*place, float(score)) for *place, n in places for score in range(n)]
    wanted = densest_grid(one(scored, "score:double"), ["id"], "keep").orderBy("id").collect()
    assert densest_counted(one(places, "n:bigint"), ["id"]).orderBy("id").collect() == wanted
    assert wanted[0]["n_members"] == 6


def test_groups_of_reports_are_answered_like_single_reports(spark):
    deal = random.Random(7)
    groups, members = [], []
    for group in range(60):
        # Few different strengths, so that many scores are equal.
        places = [(f"{lon}-{lat}", lon, lat, [[deal.choice([40.0, 41.0]), deal.choice([20.0, 22.0])] for _ in range(deal.randint(1, 3))])
                  for lon, lat in {(deal.randint(0, 11), deal.randint(0, 6)) for _ in range(group % 9)}]
        reports = [((f"{group}/{i}",), deal.choice([40.0, 43.0, None]), [(1, deal.choice([20.0, 21.0]), 2.0)]) for i in range(1 + group % 4)]
        groups.append((reports, places or None))
        for (key,), serving, [(_, strength, copies)] in reports:
            score = lambda fp: None if serving is None else ((serving - fp[0]) ** 2 + copies * (strength - fp[1]) ** 2) ** 0.5
            members.append((key, [(*place, score(fp)) for *place, fps in places for fp in fps]))
    place = "lonlat:string,lon_e4:int,lat_e4:int"
    report = "key:struct<id:string>,scrsrp:double,entries:array<struct<at:bigint,strength:double,copies:double>>"
    together = spark.createDataFrame(groups, f"reports array<struct<{report}>>, matches array<struct<{place},fps:array<array<double>>>>")
    single = spark.createDataFrame(members, f"id string, members array<struct<{place},score:double>>")
    for ties in ("keep", "collapse"):
        wanted = densest_grid(single, ["id"], ties).orderBy("id").collect()
        assert densest_of_groups(together, ["id"], ties).orderBy("id").collect() == wanted
        assert len({r["n_members"] for r in wanted}) >= 4


def test_pairs_of_a_busy_set_are_scored_in_small_blocks(spark):
    fps = spark.range(600).select(
        F.lit("c").alias("objid"), (F.col("id") / 1e4).alias("fp_lon"), F.lit(25.0).alias("fp_lat"), F.col("id").cast("string").alias("lonlat"),
        F.lit(0).alias("lon_e4"), F.lit(0).alias("lat_e4"), (F.col("id") % 50).cast("double").alias("fp_scrsrp"),
        F.create_map(F.lit("n"), F.lit(2.5), F.lit("m"), (F.col("id") % 7).cast("double")).alias("fp_map"))
    reports = with_ids(spark.range(400).select(
        "id", F.lit("c").alias("objid"), (F.col("id") % 40).cast("double").alias("scrsrp"),
        F.expr("array(named_struct('ncci', 'n', 'ncrsrp', 4.5D, 'n', 2), named_struct('ncci', 'm', 'ncrsrp', 3D, 'n', 1))").alias("neighbours")))
    blocks = pair_blocks(reports, fps, ["id"], report_columns(["id"]))
    assert blocks.select(F.max(F.size("reports") * F.size("matches"))).first()[0] <= 2500
    one = similarity(F.col("scrsrp"), F.col("fp_scrsrp"), F.col("neighbours"), F.col("fp_map"))
    columns = ["id", "fp_lon", "fp_lat", "lonlat"]
    wanted = candidate_pairs(reports, fps).select(*columns, F.round(one, 9).alias("score"))
    found = scored_pairs(reports, fps, ["id"]).select(*columns, F.round("score", 9).alias("score"))
    assert found.count() == 400 * 600
    assert found.exceptAll(wanted).isEmpty()
