"""Matching reports to fingerprints of their serving cell.

A fingerprint is a candidate for a report when it has the same serving cell
and its neighbour map contains every distinct neighbour id the report heard.

Many reports of a cell hear the same neighbours, so the match is made once per
distinct (serving cell, neighbour ids) set, not once per report. Each
fingerprint is posted once per neighbour id it contains and each set is joined
on (serving cell, anchor), the anchor being its smallest id: a containing
fingerprint necessarily holds the anchor, so no candidate is lost. The other
ids are checked inside the join, before any candidate row is made.

The matches of a set are kept as one array, at most the fingerprints of one
cell. Reports join it on (cell, ids) and are scored and answered from that
array, so no aggregate follows the join and Spark's skew handling is free to
split the partition of a set that very many reports share.

Both the reports and the fingerprints of a busy cell grow with the input, so
their pairs grow with its square. An answer needs few of them: which grid squares
can be the densest is known per set, before any report is compared, and only the
fingerprints of these squares go on to the reports (``deciding_sets``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellprint.functions.coords import grid_square

# Columns a fingerprint frame brings to a candidate pair.
FP_COLUMNS = ["fp_lon", "fp_lat", "lonlat", "lon_e4", "lat_e4", "fp_scrsrp", "fp_map"]
# Range and count of a fingerprint's raw serving strengths, where it carries them.
SERVING_RANGE = ["serving_low", "serving_high", "n_serving"]
# Arrays that the reports of one set are dealt into.
PARTS_OF_SET = 16
# Reports and fingerprints of a set that are paired in one row of ``pair_blocks``. Many
# such rows go to Python at once, so each is kept small.
REPORTS_AT_ONCE, FINGERPRINTS_AT_ONCE = 10, 250


def distinct_ids(neighbours: Column) -> Column:
    """Distinct neighbour ids of a report's neighbour list."""
    return F.array_distinct(F.transform(neighbours, lambda n: n["ncci"]))


def with_ids(reports: DataFrame, ids_col: str = "neighbours") -> DataFrame:
    """Add ``_ids``, the sorted distinct neighbour ids, and ``_cell``, the serving
    cell. ``_cell`` is never null, so joining on it adds no null filter and all
    uses of the same reports share one shuffle."""
    return reports.withColumn("_ids", F.array_sort(distinct_ids(F.col(ids_col)))).withColumn(
        "_cell", F.coalesce("objid", F.lit("")))


def fingerprint_side(fp: DataFrame, serving_col: str) -> DataFrame:
    """Normalise a fingerprint frame to the matching columns.

    Accepts built fingerprints (objid, lon, lat, lonlat, lon_e4, lat_e4,
    serving, neighbours) and parsed prebuilt ones (no raw lon/lat: the exact
    position stands in).
    """
    cols = set(fp.columns)
    lon = F.col("lon") if "lon" in cols else (F.col("lon_e4") / F.lit(10000.0))
    lat = F.col("lat") if "lat" in cols else (F.col("lat_e4") / F.lit(10000.0))
    extra = [c for c in SERVING_RANGE if c in cols]
    return fp.select(
        "objid",
        lon.alias("fp_lon"),
        lat.alias("fp_lat"),
        "lonlat",
        "lon_e4",
        "lat_e4",
        F.col(serving_col).alias("fp_scrsrp"),
        F.col("neighbours").alias("fp_map"),
        *extra,
    )


def postings(fp_side: DataFrame) -> DataFrame:
    """One row per (fingerprint, neighbour id it contains)."""
    return fp_side.select(
        F.col("objid").alias("_fp_objid"), F.explode(F.map_keys("fp_map")).alias("_fp_anchor"), "*"
    ).drop("objid")


def holders(fp_side: DataFrame) -> DataFrame:
    """Per cell (_held_cell) the map ``held``: how many of its fingerprints hold
    each neighbour id. A map has as many entries as a cell has neighbours."""
    held = postings(fp_side).groupBy("_fp_objid", "_fp_anchor").agg(F.count("*").alias("n"))
    return held.groupBy(F.col("_fp_objid").alias("_held_cell")).agg(
        F.map_from_entries(F.collect_list(F.struct("_fp_anchor", "n"))).alias("held"))


def with_rarest_anchor(sets: DataFrame, fp_side: DataFrame) -> DataFrame:
    """Sets (_cell, _ids) with ``anchor``, the id that the fewest fingerprints of
    the cell hold (the smallest such id), and ``n_anchor``, their number. Sets
    with an id that none holds are left out: nothing contains them."""
    rarest = F.array_min(F.transform("_ids", lambda x: F.struct(F.col("held")[x].alias("n"), x.alias("id"))))
    return (
        sets.join(holders(fp_side), F.col("_cell") == F.col("_held_cell"))
        .select("_cell", "_ids", rarest.alias("r")).where("r.n IS NOT NULL")
        .select("_cell", "_ids", F.col("r.id").alias("anchor"), F.col("r.n").alias("n_anchor"))
    )


def rarest_anchor_pairs(reports: DataFrame, fp_side: DataFrame) -> DataFrame:
    """The pairs of ``candidate_pairs``, found through the rarest anchor of each
    set of neighbour ids instead of the smallest, with anchor and n_anchor.

    In a cell whose fingerprints nearly all hold one neighbour, joining on that
    one compares a set with nearly all of them; the rarest id compares it with
    the fewest. Choosing it costs one more join per distinct set."""
    sets = with_rarest_anchor(reports.where(F.size("_ids") > 0).select("_cell", "_ids").distinct(), fp_side)
    fields = [c for c in FP_COLUMNS if c != "fp_map"]
    found = (
        sets.join(postings(fp_side), (F.col("_cell") == F.col("_fp_objid")) & (F.col("anchor") == F.col("_fp_anchor"))
                  & F.forall("_ids", lambda x: F.map_contains_key(F.col("fp_map"), x)))
        .groupBy(F.col("_cell").alias("_set_cell"), F.col("_ids").alias("_set_ids"), "anchor", "n_anchor")
        .agg(F.collect_list(F.struct(*fields)).alias("matches"))
    )
    out = reports.join(found, (F.col("_cell") == F.col("_set_cell")) & (F.col("_ids") == F.col("_set_ids")))
    return out.drop("_cell", "_ids", "_set_cell", "_set_ids").select("*", F.inline("matches")).drop("matches")


def set_matches(reports: DataFrame, fp_side: DataFrame) -> DataFrame:
    """One row (_set_cell, _set_ids, match) per distinct set of the reports and
    containing fingerprint. The fingerprint's map is cut down to the ids of the
    set."""
    sets = reports.where(F.size("_ids") > 0).select("_cell", "_ids").distinct()
    strengths = F.map_from_arrays("_ids", F.transform("_ids", lambda x: F.col("fp_map")[x]))
    fields = [c for c in [*FP_COLUMNS, *SERVING_RANGE] if c in fp_side.columns]
    match = F.struct(*[strengths.alias(c) if c == "fp_map" else F.col(c) for c in fields])
    return sets.join(
        postings(fp_side),
        (F.col("_cell") == F.col("_fp_objid")) & (F.array_min("_ids") == F.col("_fp_anchor"))
        & F.forall("_ids", lambda x: F.map_contains_key(F.col("fp_map"), x))
    ).select(F.col("_cell").alias("_set_cell"), F.col("_ids").alias("_set_ids"), match.alias("match"))


def matched_sets(reports: DataFrame, fp_side: DataFrame) -> DataFrame:
    """Distinct (_set_cell, _set_ids) of the reports with ``matches``, an array of
    their containing fingerprints; sets without any are left out."""
    return set_matches(reports, fp_side).groupBy("_set_cell", "_set_ids").agg(F.collect_list("match").alias("matches"))


def strengths_of_match() -> Column:
    """A fingerprint's serving strength and its strength for each id of the set."""
    heard = F.transform(F.map_values("match.fp_map"), lambda v: F.coalesce(v, F.lit(0.0)))
    return F.concat(F.array("match.fp_scrsrp"), heard)


def deciding_sets(reports: DataFrame, fp_side: DataFrame, ties: str) -> DataFrame:
    """Distinct (_set_cell, _set_ids) of the reports with ``matches``: the positions
    (lonlat, lon_e4, lat_e4) of their containing fingerprints that can lie in a
    densest grid square, each with its fingerprints ``fps``: arrays of the serving
    strength and the strength for each id of the set.
    ``ties`` as in ``densest_grid``.

    A square has at least as many members as positions. It has no more than that
    with ties='collapse', and no more than fingerprints with ties='keep'. Squares
    that can't reach the greatest sure number are left out."""
    one_set, place = ["_set_cell", "_set_ids"], ["lonlat", "lon_e4", "lat_e4"]
    # Dealt out by set once, for both aggregates and the windows.
    places = set_matches(reports, fp_side).repartition(*one_set).groupBy(
        *one_set, *[F.col(f"match.{c}").alias(c) for c in place]).agg(
        F.collect_list(strengths_of_match()).alias("fps"))
    in_square = Window.partitionBy(*one_set, "square")
    sure = F.count("square").over(in_square)
    most = sure if ties == "collapse" else F.sum(F.size("fps")).over(in_square)
    counted = places.withColumn("square", grid_square(F.col("lon_e4"), F.col("lat_e4"))).select(
        "*", sure.alias("sure"), most.alias("most")).withColumn("top", F.max("sure").over(Window.partitionBy(*one_set)))
    # Sets whose fingerprints have no position keep an empty array.
    near = F.when(F.col("square").isNotNull() & (F.col("most") >= F.col("top")), F.struct(*place, "fps"))
    return counted.groupBy(*one_set).agg(F.collect_list(near).alias("matches"))


def join_sets(reports: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Rows with ``_cell`` and ``_ids`` joined to what was found for their set."""
    # Compared as one value, so that Spark deals the sets out anew for this join:
    # it splits busy partitions only where both sides come straight from a shuffle.
    same = F.struct("_cell", "_ids") == F.struct(F.col("_set_cell").alias("_cell"), F.col("_set_ids").alias("_ids"))
    return reports.join(found, same, how).drop("_cell", "_ids", "_set_cell", "_set_ids")


def with_matches(reports: DataFrame, fp_side: DataFrame, how: str = "inner") -> DataFrame:
    """Reports (with ``_ids`` and ``_cell``) and the array ``matches``.

    how='inner' keeps matched reports only, how='left' also the others, with a
    null array; how='left_semi' keeps matched reports without the array.
    """
    return join_sets(reports, matched_sets(reports, fp_side), how)


def in_groups(reports: DataFrame, keys: list[str], columns: list[str | Column], parts: int = PARTS_OF_SET) -> DataFrame:
    """Rows (_cell, _ids, reports): the reports of one set, dealt by their keys into up
    to ``parts`` arrays, each report with the ``columns``. Its fingerprints then go to an
    array of reports at once, and a set that very many reports share still fills
    several tasks."""
    part = F.pmod(F.xxhash64(*keys), F.lit(parts))
    return reports.withColumn("_part", part).groupBy("_cell", "_ids", "_part").agg(
        F.collect_list(F.struct(*columns)).alias("reports")).drop("_part")


def in_slices(rows: DataFrame, name: str, size: int) -> DataFrame:
    """One row for every ``size`` items of the array column ``name``."""
    starts = F.sequence(F.lit(1), F.size(name), F.lit(size))
    return rows.select(*[c for c in rows.columns if c != name],
                       F.explode(F.transform(starts, lambda i: F.slice(name, i, size))).alias(name))


def pair_blocks(reports: DataFrame, fp_side: DataFrame, keys: list[str], columns: list[str | Column]) -> DataFrame:
    """The pairs of ``candidate_pairs`` in blocks: ``reports``, some reports of one set with
    the ``columns``, and ``matches``, some fingerprints that contain it, each with its
    position and ``fp``, the strengths that ``similarities`` takes."""
    position = [F.col(f"match.{c}").alias(c) for c in ("fp_lon", "fp_lat", "lonlat")]
    found = set_matches(reports, fp_side).groupBy("_set_cell", "_set_ids").agg(
        F.collect_list(F.struct(*position, strengths_of_match().alias("fp"))).alias("matches"))
    return join_sets(in_slices(in_groups(reports, keys, columns), "reports", REPORTS_AT_ONCE),
                     in_slices(found, "matches", FINGERPRINTS_AT_ONCE), "inner")


def candidate_pairs(reports: DataFrame, fp_side: DataFrame) -> DataFrame:
    """One row per (report, containing fingerprint)."""
    found = with_matches(reports, fp_side)
    return found.select(*[c for c in found.columns if c != "matches"], F.inline("matches"))


def within_serving_range(report_scrsrp: Column, tolerance: float = 2.0) -> Column:
    """True when every raw serving strength of the fingerprint lies within
    ``tolerance`` dB of the report's serving strength."""
    inside = (report_scrsrp - F.col("serving_low") <= tolerance) & (F.col("serving_high") - report_scrsrp <= tolerance)
    return (F.col("n_serving") == 0) | inside
