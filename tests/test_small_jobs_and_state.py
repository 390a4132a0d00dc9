"""Word count, weighted sum, approximate profiles, the fingerprint merge
state and fingerprint export round trip."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from cellprint.operators.fingerprints import averaged_fingerprints, export_lines
from cellprint.operators.profiles import word_count
from cellprint.plans import reports as rj
from cellprint.plans.fingerprint_store import FingerprintStore
from cellprint.sources.fingerprint_file import parse_fingerprint_file
from cellprint.tables import read_table
from support import compare, spark_rows


def test_word_count_line_rules(spark):
    texts = spark.createDataFrame([("a  b \nb\n\n   \nA\tb",)], "text string")
    got = {r["token"]: r["n"] for r in word_count(texts).collect()}
    assert got == {"a": 1, "": 2, "b": 2, "A\tb": 1}


def test_weighted_sum_nulls(spark, scratch):
    rows = [("X", 10.0, 2), ("X", None, 5), ("X ", 1.0, 1), (None, 2.0, 3), ("Y", None, 1), ("X", 1.0, -1)]
    df = spark.createDataFrame(rows, "make string, retail_value double, stock long")
    df.write.parquet(os.path.join(scratch, "car_stock.parquet"))
    from cellprint.plans.small_jobs import weighted_sum_by_make

    got = {r["make"]: r["total"] for r in weighted_sum_by_make(spark, scratch).collect()}
    assert got == {"X": 19.0, "X ": 1.0, None: 6.0, "Y": None}


def test_approximate_profiles_close_to_exact(spark, medium):
    approx = {r["objid"]: r["approx_reports"] for r in rj.approx_reports_per_cell(spark, medium).collect()}
    exact = {r["objid"]: r["n"] for r in rj.assembled_reports(spark, medium).groupBy("objid")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errs = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approximate_percentiles_are_within_one_percent_of_their_rank(spark, medium):
    values = {r["objid"]: sorted(r["v"]) for r in rj.assembled_reports(spark, medium).where("scrsrp IS NOT NULL")
              .groupBy("objid").agg(F.collect_list("scrsrp").alias("v")).collect()}
    for r in rj.approx_serving_quantiles(spark, medium).collect():
        v = values[r["objid"]]
        for name, share in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            low, high = bisect_left(v, r[name]) + 1, bisect_right(v, r[name])
            slack = max(1, 0.01 * len(v))
            assert low <= high and low - slack <= share * len(v) <= high + slack, (r, len(v))


def test_merge_state_equals_rebuild_and_skips_repeats(spark, small, scratch):
    training = read_table(spark, small, "training_meas")
    parity = F.pmod(F.xxhash64("objid", "lon", "lat", "ncci", "ncrsrp"), F.lit(3))
    parts = [training.where(parity == i) for i in range(3)]
    store = FingerprintStore(spark, os.path.join(scratch, "store"))
    assert store.merge(parts[2]) and store.merge(parts[0]) and store.merge(parts[1])
    assert not store.merge(parts[0])
    assert store.current_version() == 3
    cols = ["objid", "lon", "lat", "lonlat", "scrsrp_avg", "neighbours"]
    rebuilt = averaged_fingerprints(training).select(*cols)
    assert not compare(spark_rows(store.fingerprints().select(*cols)), spark_rows(rebuilt))


def test_a_merge_leaves_files_of_other_cells_alone(spark, small, scratch):
    training = read_table(spark, small, "training_meas")
    store = FingerprintStore(spark, os.path.join(scratch, "store"))
    assert store.state().count() == store.fingerprints().count() == 0
    store.merge(training)
    before = store.part_paths()
    one_cell = training.where(F.col("objid") == training.first()["objid"])
    store.merge(one_cell.withColumn("scrsrp", F.col("scrsrp") + 1))
    after = store.part_paths()
    assert before.keys() == after.keys() and len(before) > 2
    assert sum(before[p] != after[p] for p in before) == 1


def test_export_lines_read_back_as_the_same_fingerprints(spark, small):
    fp = averaged_fingerprints(read_table(spark, small, "training_meas"))
    lines = export_lines(fp).select(F.split("line", ",").alias("f"))
    file_rows = lines.select(*[F.col("f")[i].alias(n) for i, n in enumerate(
        ["objid", "lonlat", "scrsrp_avg", "ncci_list", "ncrsrp_list"])])
    parsed = parse_fingerprint_file(file_rows)
    assert parsed.where(~F.col("valid")).count() == 0
    back = parsed.select("objid", "lonlat", "scrsrp_avg", "neighbours")
    built = fp.select("objid", "lonlat", "scrsrp_avg", "neighbours")
    assert not compare(sorted(set(spark_rows(back))), sorted(set(spark_rows(built))))
