"""Profiles of the report traffic: coverage, lateness, busy cells, neighbour
relations and approximate per-cell statistics.

Every aggregate here is algebraic or has a mergeable partial state (counts,
sums, HyperLogLog sketches, quantile summaries), so a serving cell holding a
third of all rows is combined map-side and reaches its reducer as one partial
row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellprint.functions.coords import utc_day_of_millis
from cellprint.operators.reports import (
    REPORT_IDENTITY,
    REPORT_KEY,
    has_null_text,
    with_truncated_position,
)

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile summary (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10000


def late_row_profile(rows: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per UTC event day: rows, rows landing more than ``late_after_s`` seconds
    after their event time, and the largest delay in seconds."""
    delay = F.unix_micros(F.col("loaded_at")) / F.lit(1e6) - F.col("timestamp_ms") / F.lit(1e3)
    x = rows.select(utc_day_of_millis(F.col("timestamp_ms")).alias("day"), delay.alias("d"))
    return x.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count(F.when(F.col("d") > late_after_s, True)).cast("long").alias("n_late"),
        F.max("d").alias("max_delay_s"),
    )


def report_keys(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Distinct report keys (before any filter)."""
    key = REPORT_KEY if key is None else key
    r = with_truncated_position(rows) if ("lon4" in key) else rows
    return r.select(*key).distinct()


def approx_distinct_reports(rows: DataFrame) -> DataFrame:
    """Per serving cell, a HyperLogLog estimate of its distinct report keys,
    computed straight from the rows (no shuffle of the keys themselves)."""
    r = with_truncated_position(rows)
    key_hash = F.xxhash64(*REPORT_KEY)
    return r.groupBy("objid").agg(
        F.approx_count_distinct(key_hash, DISTINCT_RSD).cast("long").alias("approx_reports")
    )


def approx_rsrp_quantiles(rows: DataFrame) -> DataFrame:
    """Per serving cell, approximate 10th, 50th and 90th percentiles of the
    serving strength of its distinct reports."""
    keys = report_keys(rows)
    q = F.percentile_approx("scrsrp", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    g = keys.groupBy("objid").agg(q.alias("q"))
    return g.select("objid", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def top_cells(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` serving cells with the most neighbour rows.

    Counts are exact: a per-cell count is a map-side combined aggregate whose
    result has one row per cell, so only the final top-k is ordered.
    """
    c = rows.groupBy("objid").agg(F.count(F.lit(1)).cast("long").alias("approx_rows"))
    return c.orderBy(F.col("approx_rows").desc(), F.col("objid")).limit(k)


def neighbour_pair_counts(rows: DataFrame) -> DataFrame:
    """Per (serving cell, trimmed neighbour id) over reports without 'null'
    ids: distinct reports hearing it, rows, and mean neighbour strength.

    Rows are first reduced per (report, neighbour) -- partial counts and sums
    -- and only those partials are grouped per report to drop 'null' reports,
    then per (cell, neighbour).
    """
    r = with_truncated_position(rows)
    per = r.groupBy(*REPORT_KEY, F.trim("ncci").alias("nc")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("ncrsrp").alias("s"),
        F.count("ncrsrp").alias("k"),
        has_null_text().alias("z"),
    )
    rep = per.groupBy(*REPORT_KEY).agg(
        F.collect_list(F.when(F.col("nc").isNotNull(), F.struct("nc", "n", "s", "k"))).alias("e"),
        F.max("z").alias("has_null"),
    )
    e = rep.where(~F.col("has_null")).select("objid", F.explode("e").alias("e"))
    g = e.groupBy("objid", F.col("e.nc").alias("ncci")).agg(
        F.count(F.lit(1)).cast("long").alias("n_reports"),
        F.sum("e.n").cast("long").alias("n_rows"),
        (F.sum("e.s") / F.sum("e.k")).alias("mean_ncrsrp"),
    )
    return g


def coverage_counts(reports: DataFrame, matched: DataFrame) -> DataFrame:
    """Distinct report identities (no position) and those with at least one
    match, per serving cell plus an all-cells row with objid '*'.

    ``reports``: 'null'-filtered reports; ``matched``: their rows that have a
    candidate pair (any columns including REPORT_IDENTITY).
    """
    ids = reports.select(*REPORT_IDENTITY).distinct()
    hit = matched.select(*REPORT_IDENTITY).distinct().withColumn("m", F.lit(1))
    x = ids.join(hit, REPORT_IDENTITY, "left")
    per = x.groupBy("objid").agg(
        F.count(F.lit(1)).cast("long").alias("n_reports"),
        F.count("m").cast("long").alias("n_matched"),
    )
    total = per.agg(
        F.lit("*").alias("objid"),
        F.sum("n_reports").cast("long").alias("n_reports"),
        F.sum("n_matched").cast("long").alias("n_matched"),
    )
    out = per.unionByName(total)
    return out.withColumn("match_rate", F.col("n_matched") / F.col("n_reports"))


def cells_without_fingerprints(reports: DataFrame, fp: DataFrame) -> DataFrame:
    """Serving cells (trimmed) with reports but no fingerprint, with their
    number of distinct report keys."""
    keys = reports.select(*REPORT_KEY).distinct()
    counts = keys.groupBy(F.trim("objid").alias("objid")).agg(
        F.count(F.lit(1)).cast("long").alias("n_reports")
    )
    cells = fp.select(F.trim("objid").alias("objid")).distinct()
    return counts.join(cells, "objid", "left_anti")


def word_count(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Tokens of text split into lines at '\\n' and each line on single spaces.

    Trailing empty tokens of a line are dropped, inner empty tokens count as
    '', a line of only spaces yields none and an empty line yields one ''.
    """
    lines = texts.select(F.explode(F.split(F.col(text_col), "\n", -1)).alias("line"))
    body = F.rtrim(F.col("line"))
    tokens = (
        F.when(F.col("line") == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )
    t = lines.select(F.explode(tokens).alias("token"))
    return t.groupBy("token").agg(F.count(F.lit(1)).cast("long").alias("n"))
