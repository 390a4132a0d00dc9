"""Measurement reports: from one row per (report, heard neighbour) to one row
per report.

A report is the set of rows sharing serving cell, serving strength, event time,
connection id and truncated position. Assembly counts equal rows first and then
gathers each report's distinct neighbours; the key includes time and connection
id, so even a serving cell that carries a third of all rows spreads over many
reducers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellprint.functions.coords import (
    LAT_TEXT_WIDTH,
    LON_TEXT_WIDTH,
    e4_from_text,
    truncated_text,
)

# Columns identifying one report.
REPORT_KEY = ["objid", "scrsrp", "timestamp_ms", "s1apid", "lon4", "lat4"]
# Identity of a report when its position is not considered.
REPORT_IDENTITY = ["objid", "scrsrp", "timestamp_ms", "s1apid"]


def with_truncated_position(rows: DataFrame) -> DataFrame:
    """Add lon4/lat4: coordinates truncated to four decimals, as text."""
    return rows.withColumn("lon4", truncated_text(F.col("lon"), LON_TEXT_WIDTH)).withColumn(
        "lat4", truncated_text(F.col("lat"), LAT_TEXT_WIDTH)
    )


def neighbour_entry() -> Column:
    """(trimmed ncci, ncrsrp) of a row, null when either is missing."""
    return F.when(
        F.col("ncci").isNotNull() & F.col("ncrsrp").isNotNull(),
        F.struct(F.trim(F.col("ncci")).alias("ncci"), F.col("ncrsrp").alias("ncrsrp")),
    )


def counted_entry(entry: Column, n: Column) -> Column:
    """A neighbour list item: (ncci, ncrsrp) and ``n``, how many rows carry it;
    null when ``entry`` is null."""
    item = F.struct(entry["ncci"].alias("ncci"), entry["ncrsrp"].alias("ncrsrp"), n.cast("long").alias("n"))
    return F.when(entry.isNotNull(), item)


def has_null_text() -> Column:
    """True when any row of the group names its neighbour with the text 'null'."""
    return F.coalesce(F.max(F.col("ncci").contains("null")), F.lit(False))


def collect_entries(rows: DataFrame, key: list[str], entry: Column) -> DataFrame:
    """Per ``key``: the sorted distinct neighbour entries, each with the number
    of rows carrying it, and the 'null' flag.

    Rows are first counted per (key, entry); Spark combines repeated rows
    map-side there, so a row delivered any number of times becomes one entry
    with its count before the per-report list is built, and no report's list
    grows with its copies.
    """
    per = rows.groupBy(*key, entry.alias("_e")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.col("ncci").contains("null")).alias("_null")
    )
    item = counted_entry(F.col("_e"), F.col("_n"))
    return per.groupBy(*key).agg(
        F.array_sort(F.collect_list(item)).alias("neighbours"),
        F.coalesce(F.max("_null"), F.lit(False)).alias("has_null"),
    )


def neighbour_count(neighbours: Column) -> Column:
    """Length of a report's neighbour list with repeated rows counted."""
    return F.aggregate(neighbours, F.lit(0).cast("long"), lambda acc, e: acc + e["n"])


def expanded(neighbours: Column) -> Column:
    """The neighbour list with each entry repeated once per row carrying it."""
    return F.flatten(
        F.transform(
            neighbours,
            lambda e: F.array_repeat(F.struct(e["ncci"].alias("ncci"), e["ncrsrp"].alias("ncrsrp")), e["n"].cast("int")),
        )
    )


def assemble_reports(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per report with its sorted neighbour list and a 'null' flag.

    ``key`` defaults to the report key with truncated position; pass
    REPORT_IDENTITY to group without position. ``neighbours`` holds each
    distinct (ncci, ncrsrp) with ``n``, its number of rows (a repeated delivery
    counts twice in the score), sorted by (ncci, ncrsrp) so downstream sums are
    deterministic.
    """
    key = REPORT_KEY if key is None else key
    if "lon4" in key or "lat4" in key:
        rows = with_truncated_position(rows)
    return collect_entries(rows, key, neighbour_entry())


def drop_null_reports(reports: DataFrame) -> DataFrame:
    """Drop every report with a 'null' neighbour row (the whole report, never a
    single row) and add the neighbour count (repeats counted)."""
    return (
        reports.where(~F.col("has_null"))
        .drop("has_null")
        .withColumn("n_neighbours", neighbour_count(F.col("neighbours")))
    )


def located_reports(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Reports as the location jobs take them: assembled, 'null' reports dropped."""
    return drop_null_reports(assemble_reports(rows, key))


def reports_from_lists(
    combined: DataFrame, key: list[str], ids_col: str = "ncci_list", values_col: str = "ncrsrp_list"
) -> DataFrame:
    """Reports delivered already combined: one row per report with dash-joined
    neighbour ids and strengths. Pairs are zipped by position; a pair whose
    strength is blank or not a number adds no entry; a report whose id list
    contains the text 'null' is flagged. Rows repeating a key are merged."""
    ids = F.split(F.coalesce(F.col(ids_col), F.lit("")), "-", -1)
    vals = F.split(F.coalesce(F.col(values_col), F.lit("")), "-", -1)
    pairs = F.arrays_zip(ids.alias("ncci"), F.transform(vals, lambda v: v.try_cast("double")).alias("ncrsrp"))
    entries = F.filter(pairs, lambda e: e["ncci"].isNotNull() & e["ncrsrp"].isNotNull() & (e["ncci"] != ""))
    x = combined.select(
        *key,
        F.transform(
            entries,
            lambda e: F.struct(F.trim(e["ncci"]).alias("ncci"), e["ncrsrp"].alias("ncrsrp"), F.lit(1).cast("long").alias("n")),
        ).alias("e"),
        F.coalesce(F.col(ids_col).contains("null"), F.lit(False)).alias("n"),
    )
    return x.groupBy(*key).agg(
        F.array_sort(F.flatten(F.collect_list("e"))).alias("neighbours"),
        F.max("n").alias("has_null"),
    )


def keep_few_neighbours(reports: DataFrame, limit: int = 6) -> DataFrame:
    """Keep reports listing fewer than ``limit`` neighbours, repeats counted."""
    return reports.where(neighbour_count(F.col("neighbours")) < limit)


def distinct_positions(rows: DataFrame) -> DataFrame:
    """Each distinct recorded position with its truncated text and integer forms."""
    pos = rows.select("lon", "lat").where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    pos = with_truncated_position(pos.distinct())
    return pos.select(
        "lon",
        "lat",
        "lon4",
        "lat4",
        e4_from_text(F.col("lon4")).alias("lon_e4"),
        e4_from_text(F.col("lat4")).alias("lat_e4"),
        F.concat_ws("-", "lon4", "lat4").alias("lonlat"),
    )


# Validation checks in the order they are applied; the first failing one names
# the row's reason.
VALIDATION_REASONS = ["no_position", "no_ncci", "null_ncci", "no_ncrsrp"]


def validate_rows(rows: DataFrame) -> DataFrame:
    """Rows that cannot form a usable report neighbour, with the first failing
    check as ``reason``. Passing rows are not returned; repeats stay repeated."""
    ncci = F.trim(F.col("ncci"))
    reason = (
        F.when(F.col("lon").isNull() | F.col("lat").isNull(), F.lit("no_position"))
        .when(F.col("ncci").isNull() | (ncci == ""), F.lit("no_ncci"))
        .when(F.lower(ncci) == "null", F.lit("null_ncci"))
        .when(F.col("ncrsrp").isNull(), F.lit("no_ncrsrp"))
    )
    cols = ["objid", "scrsrp", "ncci", "ncrsrp", "lon", "lat", "timestamp_ms", "s1apid"]
    return rows.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())


def exact_copy_profile(rows: DataFrame) -> DataFrame:
    """Per serving cell: all rows, distinct rows (every column compared, nulls
    equal) and the extra copies.

    The first aggregate groups on every column (spread over reducers by the
    whole row); the second sums partial counts per cell with a map-side combine,
    so a hot cell costs one small row per reducer.
    """
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("c"))
    out = copies.groupBy("objid").agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return out.select(
        "objid",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_extra"),
    )
