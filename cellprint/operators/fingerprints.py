"""Signal fingerprints: per serving cell and surveyed position, the expected
serving strength and the expected strength of every neighbour heard there.

Built in two aggregates: first per (cell, position, neighbour), which a map-side
combine shrinks a lot because survey points are measured many times, then per
(cell, position) to gather the neighbour map. The serving mean is carried
through the first aggregate as (sum, count) so no second pass over raw rows is
needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellprint.functions.coords import (
    LAT_TEXT_WIDTH,
    LON_TEXT_WIDTH,
    e4_from_text,
    e4_text,
    grid_e4,
    truncated_text,
)
from cellprint.functions.maps import canonical_entries, merge_right_wins

FP_KEY = ["objid", "lon", "lat"]


def kept_training_rows(training: DataFrame) -> DataFrame:
    """Training rows that name a neighbour: null ncci and the text 'null' are
    ignored (the row only), ncci is trimmed. Extra columns are ignored."""
    ncci = F.trim(F.col("ncci"))
    return training.where(F.col("ncci").isNotNull() & (ncci != "null")).select(
        "objid", "scrsrp", ncci.alias("ncci"), "ncrsrp", "lon", "lat"
    )


def lonlat_text(lon: Column, lat: Column) -> Column:
    """'lon4-lat4' of a raw position."""
    return F.concat(
        truncated_text(lon, LON_TEXT_WIDTH), F.lit("-"), truncated_text(lat, LAT_TEXT_WIDTH)
    )


def _per_neighbour(rows: DataFrame, with_serving_range: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("scrsrp").alias("s_sum"),
        F.count("scrsrp").alias("s_cnt"),
        F.avg("ncrsrp").alias("v"),
    ]
    if with_serving_range:
        aggs += [F.min("scrsrp").alias("s_low"), F.max("scrsrp").alias("s_high")]
    return rows.groupBy("objid", "lon", "lat", "ncci").agg(*aggs)


def fingerprints(training: DataFrame, rounded: bool, with_serving_range: bool = False) -> DataFrame:
    """Fingerprints keyed by (objid, raw lon, raw lat).

    rounded=False: means as they are (``scrsrp_mean``); rounded=True: serving and
    neighbour means rounded half-up to one decimal (``scrsrp_avg``). Every
    repeated row weighs by its count. Also carries lonlat and the exact integer
    position and grid of the truncated text.
    """
    per_nb = _per_neighbour(kept_training_rows(training), with_serving_range)
    value = F.round("v", 1) if rounded else F.col("v")
    aggs = [
        (F.sum("s_sum") / F.sum("s_cnt")).alias("s_mean"),
        F.map_from_entries(F.collect_list(F.struct(F.col("ncci"), value.alias("v")))).alias(
            "neighbours"
        ),
    ]
    if with_serving_range:
        aggs += [F.min("s_low").alias("serving_low"), F.max("s_high").alias("serving_high"),
                 F.sum("s_cnt").cast("long").alias("n_serving")]
    fp = per_nb.groupBy(*FP_KEY).agg(*aggs)
    serving_name = "scrsrp_avg" if rounded else "scrsrp_mean"
    serving = F.round("s_mean", 1) if rounded else F.col("s_mean")
    lon4 = truncated_text(F.col("lon"), LON_TEXT_WIDTH)
    lat4 = truncated_text(F.col("lat"), LAT_TEXT_WIDTH)
    cols = [
        "objid",
        "lon",
        "lat",
        F.concat(lon4, F.lit("-"), lat4).alias("lonlat"),
        serving.alias(serving_name),
        "neighbours",
        e4_from_text(lon4).alias("lon_e4"),
        e4_from_text(lat4).alias("lat_e4"),
    ]
    if with_serving_range:
        cols += ["serving_low", "serving_high", "n_serving"]
    return fp.select(*cols)


def raw_fingerprints(training: DataFrame, with_serving_range: bool = False) -> DataFrame:
    """Unrounded means per (cell, raw position)."""
    return fingerprints(training, rounded=False, with_serving_range=with_serving_range)


def averaged_fingerprints(training: DataFrame) -> DataFrame:
    """Means rounded half-up to one decimal per (cell, raw position)."""
    return fingerprints(training, rounded=True)


def lonlat_collisions(fp: DataFrame) -> DataFrame:
    """(objid, lonlat) texts held by two or more raw position groups."""
    return (
        fp.groupBy("objid", "lonlat")
        .agg(F.count(F.lit(1)).alias("n_groups"))
        .where(F.col("n_groups") >= 2)
        .select("objid", "lonlat", F.col("n_groups").cast("long").alias("n_groups"))
    )


def one_decimal_text(value: Column) -> Column:
    """A number with exactly one decimal, e.g. '36.3' or '-5.0'."""
    return F.format_string("%.1f", value)


def export_lines(fp: DataFrame) -> DataFrame:
    """Averaged fingerprints as 'objid,lonlat,scrsrp_avg,ids,values' text lines.

    Ids are sorted ascending as text and joined with '-'; values follow in the
    same order with one decimal each.
    """
    entries = F.array_sort(F.map_entries("neighbours"))
    ids = F.concat_ws("-", F.transform(entries, lambda e: e["key"]))
    vals = F.concat_ws("-", F.transform(entries, lambda e: one_decimal_text(e["value"])))
    line = F.concat_ws(",", "objid", "lonlat", one_decimal_text(F.col("scrsrp_avg")), ids, vals)
    return fp.select(line.alias("line"))


def one_per_lonlat_fresh(fp: DataFrame) -> DataFrame:
    """Built fingerprints keyed by (objid, lonlat): of several raw groups sharing
    a text position, the one with the smallest (lon, lat)."""
    best = F.min_by(F.struct("scrsrp_avg", "neighbours"), F.struct("lon", "lat"))
    return fp.groupBy("objid", "lonlat").agg(best.alias("b")).select(
        "objid", "lonlat", "b.scrsrp_avg", "b.neighbours"
    )


def one_per_lonlat_prebuilt(fp: DataFrame) -> DataFrame:
    """Prebuilt fingerprints keyed by (objid, lonlat): the row with the smallest
    scrsrp_avg (then the smallest neighbour entries, for a stable choice)."""
    best = F.min_by(
        F.struct("scrsrp_avg", "neighbours"),
        F.struct(F.col("scrsrp_avg"), canonical_entries(F.col("neighbours"))),
    )
    return fp.groupBy("objid", "lonlat").agg(best.alias("b")).select(
        "objid", "lonlat", "b.scrsrp_avg", "b.neighbours"
    )


def compare_fingerprints(fresh: DataFrame, prebuilt: DataFrame) -> DataFrame:
    """Status of every (objid, lonlat) in either table: 'added' (fresh only),
    'removed' (prebuilt only), 'changed' (values differ) or 'same'."""
    a = one_per_lonlat_fresh(fresh).select(
        "objid",
        "lonlat",
        F.col("scrsrp_avg").alias("a_s"),
        canonical_entries(F.col("neighbours")).alias("a_m"),
        F.lit(True).alias("in_a"),
    )
    b = one_per_lonlat_prebuilt(prebuilt).select(
        "objid",
        "lonlat",
        F.col("scrsrp_avg").alias("b_s"),
        canonical_entries(F.col("neighbours")).alias("b_m"),
        F.lit(True).alias("in_b"),
    )
    j = a.join(b, ["objid", "lonlat"], "full_outer")
    status = (
        F.when(F.col("in_b").isNull(), F.lit("added"))
        .when(F.col("in_a").isNull(), F.lit("removed"))
        .when((F.col("a_s") != F.col("b_s")) | (F.col("a_m") != F.col("b_m")), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return j.select("objid", "lonlat", status.alias("status"))


def fingerprint_index(parsed: DataFrame) -> DataFrame:
    """Per serving cell, what an in-memory lookup would hold: distinct
    fingerprints, distinct positions, distinct grid squares and the largest
    neighbour map. Input: valid parsed prebuilt rows."""
    v = parsed.where("valid")
    fp_identity = F.struct("lonlat", "scrsrp_avg", canonical_entries(F.col("neighbours")))
    grid = F.struct("grid_lon_e4", "grid_lat_e4")
    return v.groupBy("objid").agg(
        F.count_distinct(fp_identity).cast("long").alias("n_fingerprints"),
        F.count_distinct("lonlat").cast("long").alias("n_positions"),
        F.count_distinct(grid).cast("long").alias("n_grids"),
        F.max(F.size("neighbours")).cast("int").alias("max_neighbours"),
    )


def grid_columns(lonlat: Column) -> list[Column]:
    """lon_e4, lat_e4, grid_lon_e4, grid_lat_e4 and grid text of a 'lon-lat' text
    split at its last '-'."""
    lon4 = F.regexp_extract(lonlat, r"^(.*)-([^-]*)$", 1)
    lat4 = F.regexp_extract(lonlat, r"^(.*)-([^-]*)$", 2)
    lon_e4 = e4_from_text(F.when(lon4 != "", lon4))
    lat_e4 = e4_from_text(F.when(lat4 != "", lat4))
    return [
        lon_e4.alias("lon_e4"),
        lat_e4.alias("lat_e4"),
        grid_e4(lon_e4).alias("grid_lon_e4"),
        grid_e4(lat_e4).alias("grid_lat_e4"),
        F.concat(e4_text(grid_e4(lon_e4)), F.lit("-"), e4_text(grid_e4(lat_e4))).alias("grid"),
    ]


def map_merge(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per (objid, lonlat) present in both: the left map overlaid by the right."""
    a = one_per_lonlat_fresh(left).select("objid", "lonlat", F.col("neighbours").alias("l"))
    b = one_per_lonlat_prebuilt(right).select("objid", "lonlat", F.col("neighbours").alias("r"))
    return a.join(b, ["objid", "lonlat"]).select(
        "objid", "lonlat", merge_right_wins(F.col("l"), F.col("r")).alias("merged")
    )
