"""Tables delivered as text files.

Each reader takes a path, which may hold ``*`` and ``{a,b}`` patterns so that
folders outside the pattern are never listed or read, and returns the columns
that the jobs expect of the table. Lines are numbered within one read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellprint.sources.delimited import field, with_fields
from cellprint.sources.report_text import usable_report13


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files below the folders of ``path``, with their file."""
    files = spark.read.option("recursiveFileLookup", True).text(path)
    return files.select(F.monotonically_increasing_id().alias("line_id"),
                        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def rtt_lines(spark: SparkSession, path: str) -> DataFrame:
    """RTT lines below ``<vendor>/<hour>`` folders, for example
    ``/data/mro/*/2026040113``; the hour is named YYYYMMDDHH. Folders that Spark
    partitioned, ``vendor=<vendor>/hour_dir=<hour>``, are read alike."""
    folders = r"^.*/(?:vendor=)?([^/]+)/(?:hour_dir=)?([0-9]{10})/"
    return _lines(spark, path).select(
        "line_id", F.regexp_extract("file", folders, 1).alias("vendor"),
        F.regexp_extract("file", folders, 2).alias("hour_dir"), "line")


def payload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Wide payload lines."""
    return _lines(spark, path).select("line_id", "line")


def quality_lines(spark: SparkSession, path: str) -> DataFrame:
    """Quality query lines with the file each came from."""
    return _lines(spark, path).select("line_id", F.col("file").alias("src_file"), "line")


def _typed(spark: SparkSession, path: str, columns: str, ignored: int = 0) -> DataFrame:
    """Comma-separated lines with the given columns ('name type, ...'), and up to
    ``ignored`` fields after them; other lines and those with a number missing
    or malformed are dropped."""
    named = [c.split() for c in columns.split(", ")]
    rows = with_fields(spark.read.text(path), "value").where(
        F.col("n_fields").between(len(named), len(named) + ignored))
    return rows.select(*[field(i).try_cast(kind).alias(name) for i, (name, kind) in enumerate(named)]).dropna(
        subset=[name for name, kind in named if kind != "string"])


def training_meas(spark: SparkSession, path: str) -> DataFrame:
    """Survey measurements; a seventh field is ignored."""
    return _typed(spark, path, "objid string, scrsrp double, ncci string, ncrsrp double, lon double, lat double", 1)


def neighbour_meas(spark: SparkSession, path: str) -> DataFrame:
    """Reports in lines of 13 fields, one per heard neighbour. Lines that are
    malformed or lack a number are dropped; an empty neighbour id is a missing one."""
    return usable_report13(spark.read.text(path), "value").withColumn("ncci", F.nullif("ncci", F.lit("")))


def quality_train(spark: SparkSession, path: str) -> DataFrame:
    """Labelled quality reports from files with a header line, all cells as text."""
    return spark.read.csv(path, header=True)


def combined_reports(spark: SparkSession, path: str) -> DataFrame:
    """Reports delivered one per line with dash-joined neighbour lists."""
    return _typed(spark, path, "objid string, scrsrp double, timestamp_ms string, s1apid string, "
                  "lon double, lat double, ncci_list string, ncrsrp_list string")


def fingerprint_fields(lines: DataFrame, line_col: str) -> DataFrame:
    """The five text fields of fingerprint lines. Short lines keep nulls, which
    the parser flags as invalid."""
    f = with_fields(lines, line_col, drop_trailing_empty=False)
    names = ["objid", "lonlat", "scrsrp_avg", "ncci_list", "ncrsrp_list"]
    return f.select(*[F.get("f", F.lit(i)).alias(name) for i, name in enumerate(names)])


def fp_prebuilt(spark: SparkSession, path: str) -> DataFrame:
    """A fingerprint file as ``export-fingerprints`` writes it."""
    return fingerprint_fields(spark.read.text(path), "value")


def region_cells(spark: SparkSession, path: str) -> DataFrame:
    """Cells of the main region with their city."""
    return _typed(spark, path, "objid string, city string")


READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "rtt_lines": rtt_lines,
    "payload_lines": payload_lines,
    "quality_lines": quality_lines,
    "training_meas": training_meas,
    "neighbour_meas": neighbour_meas,
    "quality_train": quality_train,
    "combined_reports": combined_reports,
    "fp_prebuilt": fp_prebuilt,
    "region_cells": region_cells,
}
