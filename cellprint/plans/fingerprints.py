"""Fingerprint jobs: building, exporting, comparing and indexing fingerprints,
and the prebuilt file's parse, grid and distance views. Each job takes
(spark, root) and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellprint.functions.geo import great_circle_m
from cellprint.operators import fingerprints as fpo
from cellprint.sinks import write_text
from cellprint.sources.fingerprint_file import parse_fingerprint_file, valid_fingerprints
from cellprint.tables import read_table


def _training(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "training_meas")


def _prebuilt(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fp_prebuilt")


def raw_fingerprint_table(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded fingerprints per (cell, raw position)."""
    fp = fpo.raw_fingerprints(_training(spark, root))
    return fp.select("objid", "lon", "lat", "lonlat", "scrsrp_mean", "neighbours")


def averaged_fingerprint_table(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints rounded to one decimal per (cell, raw position)."""
    fp = fpo.averaged_fingerprints(_training(spark, root))
    return fp.select("objid", "lon", "lat", "lonlat", "scrsrp_avg", "neighbours")


def shared_position_texts(spark: SparkSession, root: str) -> DataFrame:
    """Position texts shared by several raw fingerprint groups of one cell."""
    return fpo.lonlat_collisions(fpo.averaged_fingerprints(_training(spark, root)))


def fingerprint_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Averaged fingerprints as five-field text lines."""
    return fpo.export_lines(fpo.averaged_fingerprints(_training(spark, root)))


def write_fingerprint_file(lines: DataFrame, out: str) -> None:
    """Write fingerprint lines as a headerless text folder (overwrite)."""
    write_text(lines.select(F.col("line").alias("value")), out)


def parsed_fingerprint_file(spark: SparkSession, root: str) -> DataFrame:
    """The prebuilt file parsed, with validity flags."""
    return parse_fingerprint_file(_prebuilt(spark, root))


def fingerprint_lookup_index(spark: SparkSession, root: str) -> DataFrame:
    """Per cell: distinct fingerprints, positions, grid squares, largest map."""
    return fpo.fingerprint_index(parse_fingerprint_file(_prebuilt(spark, root)))


def grid_squares(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct prebuilt position with its 0.0005-degree grid square."""
    pos = _prebuilt(spark, root).select("lonlat").distinct()
    return pos.select("lonlat", *fpo.grid_columns(F.col("lonlat")))


def fingerprint_changes(spark: SparkSession, root: str) -> DataFrame:
    """Freshly built against prebuilt fingerprints: added, removed, changed, same."""
    fresh = fpo.averaged_fingerprints(_training(spark, root))
    return fpo.compare_fingerprints(fresh, valid_fingerprints(_prebuilt(spark, root)))


def merged_neighbour_maps(spark: SparkSession, root: str) -> DataFrame:
    """Built maps overlaid by prebuilt maps per (cell, position)."""
    fresh = fpo.averaged_fingerprints(_training(spark, root))
    return fpo.map_merge(fresh, valid_fingerprints(_prebuilt(spark, root)))


def distance_to_first_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle metres from each recorded report position to its cell's
    first (smallest text) valid prebuilt fingerprint position."""
    rows = read_table(spark, root, "neighbour_meas")
    pos = rows.select("objid", "lon", "lat").where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull()
    ).distinct()
    fp = valid_fingerprints(_prebuilt(spark, root))
    first = fp.groupBy("objid").agg(F.min_by(F.struct("lonlat", "lon_e4", "lat_e4"), F.col("lonlat")).alias("b"))
    j = pos.join(first, "objid")
    metres = great_circle_m(
        F.col("lat"), F.col("lon"), F.col("b.lat_e4") / F.lit(10000.0), F.col("b.lon_e4") / F.lit(10000.0)
    )
    return j.select("objid", "lon", "lat", F.col("b.lonlat").alias("lonlat"), metres.alias("metres"))


# Reference SQL (DuckDB, tables registered under their names).

_KEPT_TRAINING = """
tr AS (
  SELECT objid, scrsrp, trim(ncci) AS ncci, ncrsrp, lon, lat FROM training_meas
  WHERE ncci IS NOT NULL AND trim(ncci) <> 'null'
)"""


def _fingerprint_sql(rounded: bool) -> str:
    s = "round(avg(scrsrp), 1)" if rounded else "avg(scrsrp)"
    v = "round(avg(ncrsrp), 1)" if rounded else "avg(ncrsrp)"
    name = "scrsrp_avg" if rounded else "scrsrp_mean"
    return f"""
WITH {_KEPT_TRAINING},
fps AS (SELECT objid, lon, lat, {s} AS s FROM tr GROUP BY objid, lon, lat),
fpn AS (SELECT objid, lon, lat, ncci, {v} AS v FROM tr GROUP BY ALL),
maps AS (
  SELECT objid, lon, lat, map_from_entries(list(struct_pack(k := ncci, v := v))) AS m
  FROM fpn GROUP BY objid, lon, lat
)
SELECT f.objid, f.lon, f.lat,
       rpad(CAST(f.lon AS VARCHAR), 8, '0') || '-' || rpad(CAST(f.lat AS VARCHAR), 7, '0') AS lonlat,
       f.s AS {name}, m.m AS neighbours
FROM fps f JOIN maps m ON f.objid = m.objid AND f.lon = m.lon AND f.lat = m.lat
"""


# Raw-mean fingerprints per (cell, raw position).
RAW_FINGERPRINTS_SQL = _fingerprint_sql(False)
# Fingerprints rounded half-up to one decimal.
AVERAGED_FINGERPRINTS_SQL = _fingerprint_sql(True)

# Averaged fingerprints as 'objid,lonlat,scrsrp_avg,ids,values' lines: ids
# sorted as text, values in the same order, one decimal each.
FINGERPRINT_LINES_SQL = f"""
WITH {_KEPT_TRAINING},
fps AS (SELECT objid, lon, lat, round(avg(scrsrp), 1) AS s FROM tr GROUP BY objid, lon, lat),
fpn AS (SELECT objid, lon, lat, ncci, round(avg(ncrsrp), 1) AS v FROM tr GROUP BY ALL),
lists AS (
  SELECT objid, lon, lat, string_agg(ncci, '-' ORDER BY ncci) AS ids,
         string_agg(printf('%.1f', v), '-' ORDER BY ncci) AS vals
  FROM fpn GROUP BY objid, lon, lat
)
SELECT f.objid || ',' || rpad(CAST(f.lon AS VARCHAR), 8, '0') || '-' || rpad(CAST(f.lat AS VARCHAR), 7, '0')
       || ',' || printf('%.1f', f.s) || ',' || l.ids || ',' || l.vals AS line
FROM fps f JOIN lists l ON f.objid = l.objid AND f.lon = l.lon AND f.lat = l.lat
"""

# Position texts shared by two or more raw groups of one cell.
SHARED_POSITIONS_SQL = f"""
WITH {_KEPT_TRAINING},
g AS (
  SELECT DISTINCT objid, lon, lat,
         rpad(CAST(lon AS VARCHAR), 8, '0') || '-' || rpad(CAST(lat AS VARCHAR), 7, '0') AS lonlat
  FROM tr
)
SELECT objid, lonlat, count(*)::BIGINT AS n_groups FROM g GROUP BY ALL HAVING count(*) >= 2
"""

# Grid square of every distinct prebuilt position.
GRID_SQUARES_SQL = """
WITH p AS (
  SELECT DISTINCT lonlat,
         CAST(CAST(regexp_extract(lonlat, '^(.*)-([^-]*)$', 1) AS DECIMAL(24, 8)) * 10000 AS INTEGER) AS lon_e4,
         CAST(CAST(regexp_extract(lonlat, '^(.*)-([^-]*)$', 2) AS DECIMAL(24, 8)) * 10000 AS INTEGER) AS lat_e4
  FROM fp_prebuilt
)
SELECT lonlat, lon_e4, lat_e4, lon_e4 - lon_e4 % 5 AS grid_lon_e4, lat_e4 - lat_e4 % 5 AS grid_lat_e4,
       printf('%d.%04d-%d.%04d', (lon_e4 - lon_e4 % 5) // 10000, (lon_e4 - lon_e4 % 5) % 10000,
              (lat_e4 - lat_e4 % 5) // 10000, (lat_e4 - lat_e4 % 5) % 10000) AS grid
FROM p
"""

# Valid prebuilt rows: equal-length lists whose values are all numbers.
_VALID_PREBUILT = """
raw AS (SELECT DISTINCT objid, lonlat, scrsrp_avg, ncci_list, ncrsrp_list FROM fp_prebuilt),
lists AS (
  SELECT *, string_split(ncci_list, '-') AS ids, string_split(ncrsrp_list, '-') AS vs FROM raw
),
valid AS (
  SELECT * FROM lists
  WHERE len(ids) = len(vs) AND TRY_CAST(scrsrp_avg AS DOUBLE) IS NOT NULL
    AND len(list_filter(vs, lambda x: TRY_CAST(x AS DOUBLE) IS NULL)) = 0
)"""

# Metres from each recorded position to its cell's smallest valid prebuilt position.
DISTANCE_TO_FIRST_SQL = f"""
WITH {_VALID_PREBUILT},
first AS (SELECT objid, min(lonlat) AS lonlat FROM valid GROUP BY objid),
b AS (
  SELECT objid, lonlat,
         CAST(regexp_extract(lonlat, '^(.*)-([^-]*)$', 1) AS DOUBLE) AS blon,
         CAST(regexp_extract(lonlat, '^(.*)-([^-]*)$', 2) AS DOUBLE) AS blat
  FROM first
),
p AS (SELECT DISTINCT objid, lon, lat FROM neighbour_meas WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT p.objid, p.lon, p.lat, b.lonlat,
       6371000 * acos(greatest(-1, least(1,
           sin(radians(p.lat)) * sin(radians(b.blat))
         + cos(radians(p.lat)) * cos(radians(b.blat)) * cos(radians(p.lon) - radians(b.blon))))) AS metres
FROM p JOIN b ON p.objid = b.objid
"""

# Per cell: distinct valid fingerprints, positions, grid squares, largest map.
LOOKUP_INDEX_SQL = f"""
WITH {_VALID_PREBUILT},
e AS (
  SELECT objid, lonlat, scrsrp_avg, ncci_list, ncrsrp_list, ids[i] AS id,
         CAST(vs[i] AS DOUBLE) AS v, i
  FROM valid, range(1, len(ids) + 1) t(i)
),
last AS (
  SELECT * FROM e QUALIFY i = max(i) OVER (PARTITION BY objid, lonlat, scrsrp_avg, ncci_list, ncrsrp_list, id)
),
fp AS (
  SELECT objid, lonlat, CAST(scrsrp_avg AS DOUBLE) AS s,
         list_sort(list(struct_pack(k := id, v := v))) AS entries, count(*) AS msize
  FROM last GROUP BY objid, lonlat, scrsrp_avg, ncci_list, ncrsrp_list
),
pos AS (
  SELECT *, CAST(CAST(regexp_extract(lonlat, '^(.*)-([^-]*)$', 1) AS DECIMAL(24, 8)) * 10000 AS INTEGER) AS le,
            CAST(CAST(regexp_extract(lonlat, '^(.*)-([^-]*)$', 2) AS DECIMAL(24, 8)) * 10000 AS INTEGER) AS te
  FROM fp
)
SELECT objid, count(DISTINCT row(lonlat, s, entries))::BIGINT AS n_fingerprints,
       count(DISTINCT lonlat)::BIGINT AS n_positions,
       count(DISTINCT row(le - le % 5, te - te % 5))::BIGINT AS n_grids,
       CAST(max(msize) AS INTEGER) AS max_neighbours
FROM pos GROUP BY objid
"""
