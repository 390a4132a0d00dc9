"""Stores that deliveries feed one after the other, and reports that close."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellprint.operators.quality import class_rows
from cellprint.operators.reports import REPORT_KEY, assemble_reports
from cellprint.plans import locate as loc
from cellprint.plans import quality as qj
from cellprint.plans.day_store import ReportDayStore
from cellprint.plans.retraining import CauseClassifierStore, accuracies
from cellprint.sources.delivered import READERS
from cellprint.sources.report_text import usable_report13
from cellprint.streaming.report_close import OPEN_MS, ReportCloser, _count_until_closed, loaded_late
from cellprint.tables import Tables, read_table
from support import compare, spark_rows


def test_day_store_equals_one_run_however_lines_arrive(spark, odd, scratch):
    lines = read_table(spark, odd, "report_lines").select("line_id", "line")
    fp = read_table(spark, odd, "fp_prebuilt")
    one_run = loc.prebuilt_location(spark, Tables(odd, {"neighbour_meas": usable_report13(lines)}))
    expected = spark_rows(one_run)
    store = ReportDayStore(spark, scratch, fp)
    part = F.pmod(F.xxhash64("line_id"), F.lit(3))
    assert store.answers().count() == 0
    assert [store.load(lines.where(part == p)) for p in (2, 0, 2, 1)] == [True, True, False, True]
    answers = store.answers()
    assert expected and not compare(spark_rows(answers.select(*one_run.columns)), expected)
    assert answers.where("day <> date(timestamp_millis(timestamp_ms))").count() == 0
    assert store.quarantine().count() == lines.count() - usable_report13(lines).count() > 0


def test_a_late_line_rewrites_only_its_day_and_can_remove_a_report(spark, small, scratch):
    # Report lines made up for the test: two days, one report each.
    line = "7,1,40,{n},2,30,102.5,24.9,{t},9,host,indoor,east"
    days = {day: int(dt.datetime(2026, 4, day, tzinfo=dt.timezone.utc).timestamp() * 1000) for day in (1, 2)}
    deliver = lambda *rows: spark.createDataFrame(list(rows), "line_id long, line string")
    store = ReportDayStore(spark, scratch, read_table(spark, small, "fp_prebuilt"))
    store.load(deliver((1, line.format(n="8", t=days[1])), (2, line.format(n="8", t=days[2]))))
    assert [r["day"].day for r in store.answers().orderBy("day").collect()] == [1, 2]
    store.load(deliver((3, line.format(n="null", t=days[2])), (4, "cut,line")))
    assert [r["day"].day for r in store.answers().collect()] == [1]
    assert [[d.day for d in r["days"]] for r in store.log.entries()][1] == [2]
    assert [r["line_id"] for r in store.quarantine().collect()] == [4]
    store.load(deliver((5, "cut,line")))  # nothing usable
    assert store.answers().count() == 1


def test_classifier_is_replaced_only_by_a_better_one(spark, medium, scratch):
    train = read_table(spark, medium, "quality_train")
    labelled = class_rows(qj.labelled_training_rows(spark, medium)).count()
    store = CauseClassifierStore(spark, os.path.join(scratch, "store"))
    for part in range(3):
        path = os.path.join(scratch, str(part))
        columns = train.columns[part:] + train.columns[:part]  # files are read by column name
        train.where(F.pmod(F.xxhash64(*train.columns), F.lit(3)) == part).select(*columns).write.csv(path, header=True)
        before = store.model_path()
        promoted = store.learn(READERS["quality_train"](spark, path))
        assert promoted == (store.model_path() != before)
        assert not store.learn(READERS["quality_train"](spark, path))  # taken in already
    rows = store.history().orderBy("delivery").collect()
    assert [r["delivery"] for r in rows] == [1, 2, 3] and rows[-1]["n_train"] + rows[-1]["n_test"] == labelled
    assert rows[0]["current_accuracy"] is None and rows[0]["promoted"]
    assert all(r["promoted"] == (r["candidate_accuracy"] > r["current_accuracy"]) for r in rows[1:])
    held_out = spark.read.parquet(store.rows_path).where("held_out")
    in_use = accuracies({"m": PipelineModel.load(store.model_path())}, held_out)["m"]
    assert in_use == max(rows[-1]["candidate_accuracy"], rows[-1]["current_accuracy"])


def test_classifier_waits_for_labelled_rows(spark, small, scratch):
    store = CauseClassifierStore(spark, scratch)
    assert not store.learn(read_table(spark, small, "quality_train").where("quality = ''"))
    assert store.model_path() is None and store.history().first()["n_train"] == 0


def test_reports_close_once_after_a_stop_and_restart(spark, small, scratch):
    rows = read_table(spark, small, "neighbour_meas")
    # Made up: a phone whose clock runs years ahead, which must close no other report.
    ahead = rows.orderBy("loaded_at").limit(1).withColumn("timestamp_ms", F.col("timestamp_ms") + 10**11)
    rows = rows.unionByName(ahead)
    arrived = os.path.join(scratch, "in")
    ordered = rows.withColumn("part", F.ntile(3).over(Window.orderBy("loaded_at"))).persist()
    closer = lambda: ReportCloser(spark, os.path.join(scratch, "work"), os.path.join(scratch, "out"))
    stream = lambda: spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(arrived)
    for part in (1, 2, 3):
        ordered.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(arrived)
        if part < 3:
            for query in closer().start(stream()):
                query.awaitTermination()
    closed_before = closer().reports().count()
    closer().close(stream())
    in_time = assemble_reports(rows.where(~loaded_late()))
    got = closer().reports()
    assert 0 < closed_before < got.count()
    assert not compare(spark_rows(got), spark_rows(in_time))
    assert not compare(spark_rows(closer().late_rows()), spark_rows(rows.where(loaded_late())))
    ordered.unpersist()


class KeptState:
    """What a stream keeps for one group, with the clock at ``clock``."""

    exists = hasTimedOut = False

    def __init__(self, clock):
        self.clock = clock

    def update(self, value):
        self.get, self.exists = value, True

    def remove(self):
        self.exists = False

    def setTimeoutTimestamp(self, at):
        self.timeout = at

    def getCurrentWatermarkMs(self):
        return self.clock


def test_reports_of_one_hour_share_a_state_and_close_apart():
    columns = [*REPORT_KEY, "ncci", "ncrsrp", "n_copies", "has_null"]
    row = lambda at, ncci, strength: ("c", 40.0, at, "s", None, None, ncci, strength, 1, False)
    state = KeptState(0)
    for rows in ([row(1000, "a", 7.0), row(5000, None, None)], [row(1000, "a", 7.0), row(1000, "b", 8.0)]):
        assert not list(_count_until_closed((0, 3), iter([pd.DataFrame(rows, columns=columns)]), state))
    closed = []
    state.hasTimedOut = True
    for first in (1000, 5000):
        assert state.exists and state.timeout == first + OPEN_MS
        state.clock = state.timeout + 1
        closed += [r for frame in _count_until_closed((0, 3), iter([]), state) for r in frame.to_dict("records")]
    assert not state.exists
    assert [(r["timestamp_ms"], dict(zip(r["ncci"], r["n_copies"]))) for r in closed] == [(1000, {"a": 2, "b": 1}), (5000, {None: 1})]
