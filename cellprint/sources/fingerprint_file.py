"""The prebuilt fingerprint file: five text fields per row,
'objid, lon4-lat4, scrsrp_avg, id-id-..., value-value-...'.

Every field arrives as text; a row is valid only when both dash lists have the
same length and every number parses. Invalid rows are flagged, not dropped, so
a caller can count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellprint.functions.maps import map_from_lists_last_wins
from cellprint.operators.fingerprints import grid_columns


def parse_fingerprint_file(fp: DataFrame) -> DataFrame:
    """One typed row per distinct raw row (exact repeats collapse).

    lonlat splits at its last '-'; positions and grids are exact integers;
    ``neighbours`` maps each id to the value at the same position (the last
    position wins for a repeated id); ``valid`` is false (and the map null) when
    the lists differ in length or a value is not a number.
    """
    raw = fp.select("objid", "lonlat", "scrsrp_avg", "ncci_list", "ncrsrp_list").distinct()
    ids = F.split(F.col("ncci_list"), "-", -1)
    vals_text = F.split(F.col("ncrsrp_list"), "-", -1)
    vals = F.transform(vals_text, lambda v: v.try_cast("double"))
    valid = (
        (F.size(ids) == F.size(vals_text))
        & F.forall(vals, lambda v: v.isNotNull())
        & F.col("scrsrp_avg").try_cast("double").isNotNull()
    )
    g = grid_columns(F.col("lonlat"))
    return raw.select(
        "objid",
        "lonlat",
        *g[:4],
        F.col("scrsrp_avg").try_cast("double").alias("scrsrp_avg"),
        F.when(valid, map_from_lists_last_wins(ids, vals)).alias("neighbours"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def valid_fingerprints(fp: DataFrame) -> DataFrame:
    """Parsed valid rows with a known position, ready for matching."""
    p = parse_fingerprint_file(fp)
    return p.where(F.col("valid") & F.col("lon_e4").isNotNull() & F.col("lat_e4").isNotNull())
