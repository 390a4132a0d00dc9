"""Wide payload report lines: 28 comma-separated fields, one line per report.

Fields (0-based): 0 event time, 1 connection id, 2 serving cell, 5 serving
strength, neighbour (id, strength) pairs at (6,9) (10,13) (14,17) (18,21)
(22,25), 26 longitude, 27 latitude. Missing neighbours are blank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellprint.functions.coords import LAT_TEXT_WIDTH, LON_TEXT_WIDTH
from cellprint.sources.delimited import field, split_by_arity

PAYLOAD_FIELDS = 28
# (id field, strength field) of the five neighbour slots.
NEIGHBOUR_SLOTS = [(6, 9), (10, 13), (14, 17), (18, 21), (22, 25)]


def parse_payload(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reports, quarantine) of wide payload lines.

    A neighbour slot is kept iff its trimmed id is non-empty; id and strength
    are kept or dropped together, in slot order, so the two arrays always line
    up. A blank strength is null.
    """
    valid, bad = split_by_arity(lines, PAYLOAD_FIELDS)
    slots = F.array(
        *[
            F.struct(field(i).alias("ncci"), field(j).try_cast("double").alias("ncrsrp"))
            for i, j in NEIGHBOUR_SLOTS
        ]
    )
    kept = F.filter(slots, lambda s: s["ncci"] != "")
    lon_t, lat_t = field(26), field(27)
    reports = valid.select(
        "line_id",
        field(0).alias("timestamp"),
        field(1).alias("s1apid"),
        field(2).alias("objid"),
        field(5).try_cast("double").alias("scrsrp"),
        lon_t.try_cast("double").alias("lon"),
        lat_t.try_cast("double").alias("lat"),
        F.rpad(lon_t, LON_TEXT_WIDTH, "0").alias("lon4"),
        F.rpad(lat_t, LAT_TEXT_WIDTH, "0").alias("lat4"),
        F.transform(kept, lambda s: s["ncci"]).alias("ncci"),
        F.transform(kept, lambda s: s["ncrsrp"]).alias("ncrsrp"),
    )
    quarantine = bad.select("line_id", "n_fields", "line")
    return reports, quarantine
