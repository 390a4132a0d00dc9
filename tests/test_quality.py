"""Quality diagnosis: transposition order, features, text format and the
forest's accuracy. Line contents are made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F

from cellprint.operators import quality as q
from cellprint.plans import quality as qj
from cellprint.sources.quality import parse_quality_lines
from test_parsers import BASE, quality_line


def lines_frame(spark, neighbours, base=None):
    base = base or BASE
    rows = []
    for i, (earfcn, pci, rsrp) in enumerate(neighbours):
        rows.append((i, "f", quality_line({**base, 10: earfcn, 11: pci, 12: rsrp})))
    return spark.createDataFrame(rows, "line_id long, src_file string, line string")


def test_transpose_keeps_six_strongest_in_order(spark):
    nbs = [("2452", str(p), str(r)) for p, r in
           [(1, -80), (2, -70), (3, -90), (4, -70), (5, -60), (6, -100), (7, -75), (8, -85)]]
    nbs.append(nbs[0])  # a repeated line counts once
    rep = q.transpose_reports(parse_quality_lines(lines_frame(spark, nbs))).first()
    got = [(n["pci"], n["rsrp"]) for n in rep["neighbours"]]
    assert got == [(5, -60.0), (4, -70.0), (2, -70.0), (7, -75.0), (1, -80.0), (8, -85.0)]
    assert all(n["rsrq"] == 0.0 for n in rep["neighbours"])
    assert rep["s_rsrp"] == -77.0 and rep["phr_value"] == 47.0


def test_report_with_a_bad_number_is_dropped(spark):
    nbs = [("2452", "1", "-80"), ("2452", "2", "NIL")]
    assert q.transpose_reports(parse_quality_lines(lines_frame(spark, nbs))).count() == 0


def test_features(spark):
    # Serving earfcn 2452, pci 468 (mod 3 = 0), rsrp -77.
    nbs = [("2452", "75", "-75"), ("2452", "10", "-80"), ("2452", "12", "-90"), ("1300", "3", "-60")]
    rep = q.transpose_reports(parse_quality_lines(lines_frame(spark, nbs)))
    f = q.report_features(rep).first()
    # Order: -60 (other earfcn), -75 (co, 75 mod 3 = 0), -80 (co, 10 mod 3 = 1), -90 (not co).
    assert (f["f1"], f["f2"], f["f3"], f["f4"], f["f5"]) == (-77.0, 2.0, 1.0, 47.0, 21.0)
    assert (f["f6"], f["f7"], f["f8"]) == (-60.0, -90.0, -17.0)


def test_formatted_line_pads_four_fields_per_missing_neighbour(spark):
    nbs = [("2452", "75", "-75"), ("2452", "10", "-80")]
    rep = q.transpose_reports(parse_quality_lines(lines_frame(spark, nbs)))
    line = rep.select(q.formatted_line(rep).alias("l")).first()["l"]
    prefix = ",".join(["", "", "", "", "eci1", "enb", "1775941483", "2452", "468", "-77", "47", "21",
                       "C468", "962", "", "msisdn-token", ""])
    body = "2452,75,-75.0,2452,10,-80.0"
    assert line == prefix + "," + body + "," + ",".join([",,,"] * 4)
    assert line.count(",") == 16 + 1 + 5 + 4 * 4


def test_feature_laws_and_forest_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    feats = qj.report_feature_table(spark, root)
    bad = feats.where(~((F.col("f3") >= 0) & (F.col("f3") <= F.col("f2")) & (F.col("f2") <= 6)))
    assert bad.count() == 0
    summary = {r["label"]: r for r in qj.fit_summary(spark, root).collect()}
    n = sum(r["n_train"] for r in summary.values())
    correct = sum(r["n_train"] * r["train_recall"] for r in summary.values())
    assert n >= 1000 and correct / n >= 0.6
    assert set(summary) <= set(range(7))


def test_holdout_splits(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    n = q.class_rows(qj.labelled_training_rows(spark, root)).count()
    runs = qj.holdout(spark, root).collect()
    assert [r["run"] for r in runs] == [1, 2, 3, 4, 5]
    for r in runs:
        assert 0.2 * n <= r["n_test"] <= 0.4 * n
        assert 0.0 <= r["accuracy"] <= 1.0


def test_predictions_depend_only_on_features(spark, small):
    p = qj.predictions(spark, small)
    f = qj.report_feature_table(spark, small)
    j = p.join(f, ["seci", "enb", "timetoken", "msisdn", "c20", "c21", "phr", "sinr_ul"])
    per = j.groupBy(*q.FEATURES).agg(F.count_distinct("prediction").alias("k"))
    assert per.where("k > 1").count() == 0
    assert p.where((F.col("prediction") < 0) | (F.col("prediction") > 6)).count() == 0


def test_diagnosis_lines_are_report_text_and_cause(spark, small):
    """Each line is the report's formatted text, a comma and its cause name,
    exactly as a join of predictions with the formatted reports gives it."""
    from cellprint.sources.quality import QUALITY_KEY
    from cellprint.tables import read_table

    model = qj.fitted_model(spark, small)
    got = {tuple(r[:-1]): r[-1] for r in qj.diagnosis_lines(spark, small, model).collect()}
    reports = q.transpose_reports(parse_quality_lines(read_table(spark, small, "quality_lines")))
    text = reports.select(*QUALITY_KEY, q.formatted_line(reports).alias("t"))
    pred = q.with_cause(q.predict(model, q.report_features(reports)))
    joined = pred.join(text, QUALITY_KEY).select(*QUALITY_KEY, F.concat_ws(",", "t", "cause"))
    expected = {tuple(r[:-1]): r[-1] for r in joined.collect()}
    assert got and got == expected


def test_bounded_transpose_equals_collected_lines(spark, small):
    """The windowed transposition (six strongest lines per key, limited before
    the shuffle) equals transposing each report's full collected line set,
    including a report with many repeated lines and equal strengths."""
    from cellprint.tables import read_table

    nbs = [("2452", str(p % 4), "-70") for p in range(12)] * 3
    frames = [parse_quality_lines(read_table(spark, small, "quality_lines")),
              parse_quality_lines(lines_frame(spark, nbs))]
    for parsed in frames:
        bounded = q.transpose_reports(parsed)
        collected = q.transpose_collected(q.collect_lines(parsed)).select(*bounded.columns)
        got, expected = sorted(bounded.collect()), sorted(collected.collect())
        assert got and got == expected


def test_cause_summary_counts_every_diagnosed_report(spark, small):
    model = qj.fitted_model(spark, small)
    expected = Counter(
        (r["seci"], datetime.fromtimestamp(int(r["timetoken"]), timezone.utc).date(), r["cause"])
        for r in qj.diagnosis(spark, small, model).collect())
    got = {(r["seci"], r["day"], r["cause"]): r["n_reports"] for r in qj.cause_summary(spark, small, model).collect()}
    assert got and got == expected
