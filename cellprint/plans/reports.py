"""Report-level jobs: assembly, filters, validation, duplicates, coverage and
traffic profiles. Each job takes (spark, root) and returns its result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellprint.operators import profiles
from cellprint.operators.fingerprints import averaged_fingerprints, kept_training_rows
from cellprint.operators.reports import (
    REPORT_KEY,
    assemble_reports,
    distinct_positions,
    drop_null_reports,
    exact_copy_profile,
    expanded,
    keep_few_neighbours,
    located_reports,
    validate_rows,
)
from cellprint.operators.matching import fingerprint_side, with_ids, with_matches
from cellprint.plans.locate import location_statement, matched_reports
from cellprint.tables import read_table


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "neighbour_meas")


def assembled_reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per report with its neighbour list (every row's entry, repeats
    included) and 'null' flag."""
    r = assemble_reports(_rows(spark, root))
    return r.withColumn("neighbours", expanded(F.col("neighbours")))


def reports_without_null(spark: SparkSession, root: str) -> DataFrame:
    """Reports without any 'null' neighbour id, with their neighbour count."""
    r = located_reports(_rows(spark, root))
    return r.withColumn("neighbours", expanded(F.col("neighbours"))).withColumn(
        "n_neighbours", F.col("n_neighbours").cast("int")
    )


def reports_with_few_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """'null'-filtered reports listing fewer than six neighbours."""
    r = keep_few_neighbours(located_reports(_rows(spark, root)))
    return r.select(*REPORT_KEY, F.col("n_neighbours").cast("int"))


def truncated_positions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct recorded positions with truncated texts and integer forms."""
    return distinct_positions(_rows(spark, root))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per serving cell: rows, distinct rows and extra copies."""
    return exact_copy_profile(_rows(spark, root))


def invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour rows that cannot form a usable report neighbour, with reason."""
    return validate_rows(_rows(spark, root))


def neighbour_relations(spark: SparkSession, root: str) -> DataFrame:
    """How often each serving cell hears each neighbour, with mean strength."""
    return profiles.neighbour_pair_counts(_rows(spark, root))


def lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: rows, late rows and the largest delay."""
    return profiles.late_row_profile(_rows(spark, root))


def approx_reports_per_cell(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reports per serving cell."""
    return profiles.approx_distinct_reports(_rows(spark, root))


def approx_serving_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate serving-strength percentiles per serving cell."""
    return profiles.approx_rsrp_quantiles(_rows(spark, root))


def busiest_cells(spark: SparkSession, root: str) -> DataFrame:
    """The 20 serving cells with the most neighbour rows."""
    return profiles.top_cells(_rows(spark, root), 20)


def uncovered_cells(spark: SparkSession, root: str) -> DataFrame:
    """Serving cells with reports but no averaged fingerprint."""
    reports = located_reports(_rows(spark, root))
    fp = averaged_fingerprints(read_table(spark, root, "training_meas"))
    return profiles.cells_without_fingerprints(reports, fp)


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reports and matched reports per serving cell and overall."""
    rows, training = _rows(spark, root), read_table(spark, root, "training_meas")
    reports = located_reports(rows)
    fp = fingerprint_side(averaged_fingerprints(training), "scrsrp_avg")
    return profiles.coverage_counts(reports, matched_reports(reports, fp))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each stage of the averaged location job.

    Reports are assembled once for their own counts and once for the match, where
    a matched report gives one answer and as many pairs as it has matches.
    """
    rows, training = _rows(spark, root), read_table(spark, root, "training_meas")
    reports = assemble_reports(rows)
    fp = averaged_fingerprints(training)
    found = with_matches(with_ids(drop_null_reports(reports)), fingerprint_side(fp, "scrsrp_avg"))
    n = F.count(F.lit(1))
    stages = [
        (rows, {"input_rows": n}),
        (reports, {"reports": n, "reports_after_null": F.count_if(~F.col("has_null"))}),
        (kept_training_rows(training), {"training_rows_kept": n}),
        (fp, {"fingerprints": n}),
        (found, {"matched_pairs": F.coalesce(F.sum(F.size("matches")), F.lit(0)), "located": n}),
    ]
    counts = [
        df.agg(F.array(*[F.struct(F.lit(name).alias("stage"), c.cast("long").alias("n")) for name, c in by.items()])
               .alias("counts")).select(F.inline("counts"))
        for df, by in stages
    ]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB, tables registered under their names).

_TRUNCATED = """
nm AS (
  SELECT *, rpad(CAST(lon AS VARCHAR), 8, '0') AS lon4, rpad(CAST(lat AS VARCHAR), 7, '0') AS lat4
  FROM neighbour_meas
)"""

# Reports without 'null' ids listing fewer than six neighbours.
FEW_NEIGHBOURS_SQL = f"""
WITH {_TRUNCATED}
SELECT objid, scrsrp, timestamp_ms, s1apid, lon4, lat4,
       CAST(count(*) FILTER (WHERE ncci IS NOT NULL AND ncrsrp IS NOT NULL) AS INTEGER) AS n_neighbours
FROM nm GROUP BY objid, scrsrp, timestamp_ms, s1apid, lon4, lat4
HAVING NOT coalesce(bool_or(contains(ncci, 'null')), false)
   AND count(*) FILTER (WHERE ncci IS NOT NULL AND ncrsrp IS NOT NULL) < 6
"""

# Distinct positions with truncated texts and exact ten-thousandths.
TRUNCATED_POSITIONS_SQL = """
WITH p AS (
  SELECT DISTINCT lon, lat FROM neighbour_meas WHERE lon IS NOT NULL AND lat IS NOT NULL
), t AS (
  SELECT lon, lat, rpad(CAST(lon AS VARCHAR), 8, '0') AS lon4, rpad(CAST(lat AS VARCHAR), 7, '0') AS lat4
  FROM p
)
SELECT lon, lat, lon4, lat4,
       CAST(CAST(lon4 AS DECIMAL(24, 8)) * 10000 AS INTEGER) AS lon_e4,
       CAST(CAST(lat4 AS DECIMAL(24, 8)) * 10000 AS INTEGER) AS lat_e4,
       lon4 || '-' || lat4 AS lonlat
FROM t
"""

# Rows, distinct rows and extra copies per serving cell.
EXACT_COPIES_SQL = """
WITH c AS (SELECT *, count(*) AS c FROM neighbour_meas GROUP BY ALL)
SELECT objid, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct,
       (sum(c) - count(*))::BIGINT AS n_extra
FROM c GROUP BY objid
"""

# Rows failing validation with the first failing check.
INVALID_ROWS_SQL = """
SELECT * FROM (
  SELECT objid, scrsrp, ncci, ncrsrp, lon, lat, timestamp_ms, s1apid,
         CASE WHEN lon IS NULL OR lat IS NULL THEN 'no_position'
              WHEN ncci IS NULL OR trim(ncci) = '' THEN 'no_ncci'
              WHEN lower(trim(ncci)) = 'null' THEN 'null_ncci'
              WHEN ncrsrp IS NULL THEN 'no_ncrsrp' END AS reason
  FROM neighbour_meas
) WHERE reason IS NOT NULL
"""

# Serving cell / neighbour relations over reports without 'null' ids.
NEIGHBOUR_RELATIONS_SQL = f"""
WITH {_TRUNCATED},
bad AS (
  SELECT objid, scrsrp, timestamp_ms, s1apid, lon4, lat4 FROM nm
  GROUP BY ALL HAVING coalesce(bool_or(contains(ncci, 'null')), false)
),
kept AS (
  SELECT nm.* FROM nm ANTI JOIN bad b
    ON nm.objid = b.objid AND nm.scrsrp = b.scrsrp AND nm.timestamp_ms = b.timestamp_ms
   AND nm.s1apid = b.s1apid AND nm.lon4 IS NOT DISTINCT FROM b.lon4
   AND nm.lat4 IS NOT DISTINCT FROM b.lat4
)
SELECT objid, trim(ncci) AS ncci,
       count(DISTINCT row(scrsrp, timestamp_ms, s1apid, lon4, lat4))::BIGINT AS n_reports,
       count(*)::BIGINT AS n_rows, avg(ncrsrp) AS mean_ncrsrp
FROM kept WHERE ncci IS NOT NULL GROUP BY objid, trim(ncci)
"""

# Rows, late rows and largest delay per UTC event day.
LATENESS_SQL = """
SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE epoch(loaded_at) - timestamp_ms / 1000.0 > 3600)::BIGINT AS n_late,
       max(epoch(loaded_at) - timestamp_ms / 1000.0) AS max_delay_s
FROM neighbour_meas GROUP BY 1
"""

# Cells with reports (no 'null' ids) but no averaged fingerprint.
UNCOVERED_CELLS_SQL = f"""
WITH {_TRUNCATED},
rep AS (
  SELECT objid, scrsrp, timestamp_ms, s1apid, lon4, lat4 FROM nm
  GROUP BY ALL HAVING NOT coalesce(bool_or(contains(ncci, 'null')), false)
),
fp AS (
  SELECT DISTINCT trim(objid) AS objid FROM training_meas
  WHERE ncci IS NOT NULL AND trim(ncci) <> 'null'
)
SELECT trim(objid) AS objid, count(*)::BIGINT AS n_reports FROM rep
WHERE trim(objid) NOT IN (SELECT objid FROM fp)
GROUP BY 1
"""

_IDENTITY_JOIN = """
  ON i.objid = m.objid AND i.scrsrp = m.scrsrp AND i.timestamp_ms = m.timestamp_ms
 AND i.s1apid = m.s1apid"""

# Distinct report identities (no position) after the 'null' filter and those
# with a candidate pair, per serving cell and overall ('*').
COVERAGE_SQL = location_statement(True, f"""
, idn AS (SELECT DISTINCT objid, scrsrp, timestamp_ms, s1apid FROM rep WHERE NOT has_null),
m AS (SELECT DISTINCT objid, scrsrp, timestamp_ms, s1apid FROM pairs),
per AS (
  SELECT i.objid, count(*)::BIGINT AS n_reports, count(m.objid)::BIGINT AS n_matched
  FROM idn i LEFT JOIN m {_IDENTITY_JOIN} GROUP BY i.objid
  UNION ALL
  SELECT '*', count(*)::BIGINT, count(m.objid)::BIGINT FROM idn i LEFT JOIN m {_IDENTITY_JOIN}
)
SELECT objid, n_reports, n_matched, CAST(n_matched AS DOUBLE) / n_reports AS match_rate FROM per""",
    collapse=False)

# Row counts at each stage of the averaged location job.
STAGE_COUNTS_SQL = location_statement(True, """
SELECT 'input_rows' AS stage, (SELECT count(*) FROM neighbour_meas)::BIGINT AS n
UNION ALL SELECT 'reports', (SELECT count(*) FROM rep)::BIGINT
UNION ALL SELECT 'reports_after_null', (SELECT count(*) FROM rep WHERE NOT has_null)::BIGINT
UNION ALL SELECT 'training_rows_kept', (SELECT count(*) FROM tr)::BIGINT
UNION ALL SELECT 'fingerprints', (SELECT count(*) FROM fps)::BIGINT
UNION ALL SELECT 'matched_pairs', (SELECT count(*) FROM pairs)::BIGINT
UNION ALL SELECT 'located', (SELECT count(*) FROM answers)::BIGINT""")

# The 20 busiest serving cells by rows (exact counts).
BUSIEST_CELLS_SQL = """
SELECT objid, count(*)::BIGINT AS approx_rows FROM neighbour_meas
GROUP BY objid ORDER BY approx_rows DESC, objid LIMIT 20
"""
