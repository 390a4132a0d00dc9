"""A daily store of located reports that late lines correct.

Report text arrives in deliveries, and the lines of one report may arrive apart. A
delivery's usable lines are filed by day (the UTC date of their event time), and its
other lines go to a quarantine table. All lines of a report carry its event time, so
only the days that a delivery touches can change: these are located anew from all
of their lines delivered so far, and all other days stay in the files they are in.

A report that a late line disqualifies stays in the store, marked ``removed``. Every
day that holds lines therefore has rows, and its latest files always replace the
earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellprint.functions.coords import utc_day_of_millis
from cellprint.operators.densest_grid import answer_columns
from cellprint.operators.matching import fingerprint_side
from cellprint.operators.reports import REPORT_KEY, assemble_reports
from cellprint.plans.delivery_log import DeliveryLog
from cellprint.plans.fingerprint_store import content_id
from cellprint.plans.locate import locate
from cellprint.sources.fingerprint_file import valid_fingerprints
from cellprint.sources.report_text import REPORT13_COLUMNS, unusable_report13, usable_report13

_ROWS = ", ".join(["line_id bigint", *[f"{name} {kind}" for name, kind in REPORT13_COLUMNS], "day date", "delivery int"])
_ANSWERS = ("objid string, scrsrp double, timestamp_ms bigint, s1apid string, lon4 string, lat4 string, "
            "est_lon double, est_lat double, location string, removed boolean, delivery int, day date")


class ReportDayStore:
    """Located reports by day in the folder ``path``, answered from ``fp_file``."""

    def __init__(self, spark: SparkSession, path: str, fp_file: DataFrame):
        self.spark = spark
        self.rows_path = os.path.join(path, "rows")
        self.answers_path = os.path.join(path, "answers")
        self.quarantine_path = os.path.join(path, "quarantine")
        self.log = DeliveryLog(spark, os.path.join(path, "deliveries"), "days array<date>")
        self.fp_file = fp_file

    def load(self, lines: DataFrame, delivery_id: str | None = None) -> bool:
        """Take in report lines (line_id, line). Returns False, and changes
        nothing, for a delivery already loaded: one with the same id, which is
        its content unless given."""
        delivery_id = delivery_id or content_id(lines)
        known = self.log.entries()
        if any(r["delivery_id"] == delivery_id for r in known):
            return False
        number = len(known) + 1
        folder = f"delivery={number}"
        rows = usable_report13(lines).withColumn("day", utc_day_of_millis(F.col("timestamp_ms")))
        self._write_days(rows, self.rows_path, folder)
        unusable_report13(lines).write.mode("overwrite").parquet(os.path.join(self.quarantine_path, folder))
        staged = self.spark.read.schema(_ROWS).parquet(self.rows_path).where(F.col("delivery") <= number)
        days = [r["day"] for r in staged.where(F.col("delivery") == number).select("day").distinct().collect()]
        if days:
            # A line delivered a second time within another delivery counts once.
            so_far = staged.where(F.col("day").isin(days)).dropDuplicates(["line_id"])
            self._write_days(self._answers(so_far), self.answers_path, folder)
        self.log.append(number, delivery_id, days)
        return True

    def _write_days(self, df: DataFrame, path: str, folder: str) -> None:
        # Rebalancing gives a day few files, and a busy day several tasks.
        df.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(os.path.join(path, folder))

    def _answers(self, rows: DataFrame) -> DataFrame:
        """Reports of ``rows`` with their answers. Those with a 'null' neighbour
        are marked and matched with nothing."""
        reports = assemble_reports(rows).withColumn("neighbours", F.filter("neighbours", lambda _: ~F.col("has_null")))
        fp = fingerprint_side(valid_fingerprints(self.fp_file), "scrsrp_avg")
        keys = [*REPORT_KEY, "has_null"]
        return locate(reports, fp, keys, "keep", True).select(*answer_columns(keys)).withColumnRenamed(
            "has_null", "removed").withColumn("day", utc_day_of_millis(F.col("timestamp_ms")))

    def answers(self) -> DataFrame:
        """One row per report with its day and answer, as one run over all lines
        delivered would give them."""
        latest = {day: r["delivery"] for r in self.log.entries() for day in r["days"]}
        if latest:
            paths = [os.path.join(self.answers_path, f"delivery={n}", f"day={day}") for day, n in latest.items()]
            stored = self.spark.read.schema(_ANSWERS).option("basePath", self.answers_path).parquet(*paths)
        else:
            stored = self.spark.createDataFrame([], _ANSWERS)
        return stored.where("NOT removed").select("day", *REPORT_KEY, "est_lon", "est_lat", "location")

    def quarantine(self) -> DataFrame:
        """The dropped lines of all deliveries."""
        return self.spark.read.schema("line_id bigint, line string, delivery int").parquet(self.quarantine_path).where(
            F.col("delivery") <= len(self.log.entries()))
