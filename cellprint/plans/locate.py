"""Fingerprint location jobs.

All variants are one composition: assemble reports -> match to containing
fingerprints of the same serving cell -> score -> densest grid -> answer. They
differ in where reports and fingerprints come from, whether fingerprint values
are rounded, how equal scores are treated, and whether unmatched reports are
kept:

================  ====================  ==================  =========  =========
job               reports               fingerprints        ties       unmatched
================  ====================  ==================  =========  =========
averaged          neighbour rows        averaged (1 dec.)   collapse   dropped
raw               neighbour rows        raw means           collapse   dropped
payload           wide payload lines    raw means           collapse   dropped
combined          combined list rows    raw means           collapse   dropped
prebuilt          neighbour rows        prebuilt file       keep       kept ('')
rtt               vendor RTT lines      prebuilt file       keep       kept ('')
================  ====================  ==================  =========  =========
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellprint.functions.geo import great_circle_m

from cellprint.functions.parse import number
from cellprint.functions.scoring import report_entries, similarities
from cellprint.operators.densest_grid import answer_columns, densest_of_groups
from cellprint.operators.fingerprints import averaged_fingerprints, raw_fingerprints
from cellprint.operators.matching import (
    candidate_pairs,
    deciding_sets,
    fingerprint_side,
    in_groups,
    join_sets,
    pair_blocks,
    with_ids,
    with_matches,
    within_serving_range,
)
from cellprint.operators.reports import (
    REPORT_IDENTITY,
    REPORT_KEY,
    collect_entries,
    counted_entry,
    drop_null_reports,
    keep_few_neighbours,
    located_reports,
    reports_from_lists,
    with_truncated_position,
)
from cellprint.sinks import joined_line, write_csv, write_text_files
from cellprint.sources.fingerprint_file import valid_fingerprints
from cellprint.sources.payload import parse_payload
from cellprint.sources.rtt import parse_rtt, region_filter
from cellprint.tables import read_table


def scored_pairs(reports: DataFrame, fp_side: DataFrame, keys: list[str]) -> DataFrame:
    """Candidate pairs with their similarity score: keys, fp_lon, fp_lat, lonlat, score.
    Only the scores come back from Python; each takes its report and fingerprint from
    the block that it was computed in."""
    blocks = pair_blocks(reports, fp_side, keys, report_columns(keys))
    scores = similarities(F.col("reports.scrsrp"), F.col("reports.entries"), F.array("matches.fp"))
    each = blocks.select("matches", F.explode(
        F.arrays_zip(F.col("reports.key").alias("key"), scores.alias("scores"))).alias("report"))
    pairs = each.select("matches", "report.key", F.posexplode(F.col("report.scores")[0]).alias("at", "score"))
    match = F.get("matches", F.col("at"))
    return pairs.select("key.*", *[match[c].alias(c) for c in ("fp_lon", "fp_lat", "lonlat")], "score")


def report_columns(keys: list[str]) -> list[Column]:
    """What is scored of a report that has its ids (see ``with_ids``), and its keys."""
    return [F.struct(*keys).alias("key"), F.col("scrsrp").cast("double").alias("scrsrp"),
            report_entries(F.col("neighbours"), F.col("_ids")).alias("entries")]


def locate(
    reports: DataFrame, fp_side: DataFrame, keys: list[str], ties: str, keep_unmatched: bool
) -> DataFrame:
    """Answers for reports that carry ``keys``, ``objid``, ``scrsrp`` and a
    sorted ``neighbours`` array<struct<ncci, ncrsrp>>; one row per report.

    Returns keys, est_lon_e4, est_lat_e4, n_members (0 and null estimates for
    unmatched reports when they are kept).
    """
    reports = with_ids(reports)
    groups = in_groups(reports, keys, report_columns(keys))
    found = join_sets(groups, deciding_sets(reports, fp_side, ties), "left" if keep_unmatched else "inner")
    return densest_of_groups(found, keys, ties)


def matched_reports(reports: DataFrame, fp_side: DataFrame) -> DataFrame:
    """The reports that have a containing fingerprint."""
    return with_matches(with_ids(reports), fp_side, "left_semi")


def averaged_answers(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Reports located against averaged fingerprints; matched reports only."""
    fp = fingerprint_side(averaged_fingerprints(training), "scrsrp_avg")
    return locate(located_reports(rows), fp, REPORT_KEY, "collapse", False)


def raw_answers(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Reports located against unrounded raw-mean fingerprints; matched only."""
    fp = fingerprint_side(raw_fingerprints(training), "scrsrp_mean")
    return locate(located_reports(rows), fp, REPORT_KEY, "collapse", False)


def prebuilt_answers(rows: DataFrame, fp_file: DataFrame) -> DataFrame:
    """Every report after the 'null' filter located against the prebuilt
    fingerprint file; unmatched reports kept with no estimate."""
    fp = fingerprint_side(valid_fingerprints(fp_file), "scrsrp_avg")
    return locate(located_reports(rows), fp, REPORT_KEY, "keep", True)


def as_answers(located: DataFrame, keys: list[str]) -> DataFrame:
    """keys, est_lon, est_lat, location."""
    return located.select(*answer_columns(keys))


RTT_REPORT_KEY = ["objid", "scrsrp_text", "timestamp", "s1apid"]
PAYLOAD_REPORT_KEY = ["timestamp", "s1apid", "objid", "scrsrp", "lon4", "lat4"]


def pair_columns(extra: list[str] | None = None) -> list[str]:
    """Output columns of a pair listing."""
    return [*REPORT_KEY, "fp_lon", "fp_lat", "lonlat", *(extra or [])]


def averaged_pairs(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Scored pairs against averaged fingerprints."""
    fp = fingerprint_side(averaged_fingerprints(training), "scrsrp_avg")
    return scored_pairs(with_ids(located_reports(rows)), fp, REPORT_KEY)


def raw_pairs(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Scored pairs against raw-mean fingerprints."""
    fp = fingerprint_side(raw_fingerprints(training), "scrsrp_mean")
    return scored_pairs(with_ids(located_reports(rows)), fp, REPORT_KEY)


def serving_range_pairs(rows: DataFrame, training: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Raw-fingerprint pairs whose raw serving strengths all lie within
    ``tolerance`` dB of the report's serving strength."""
    fp = fingerprint_side(raw_fingerprints(training, with_serving_range=True), "scrsrp_mean")
    pairs = candidate_pairs(with_ids(located_reports(rows)), fp)
    return pairs.where(within_serving_range(F.col("scrsrp"), tolerance))


def candidate_dump(rows: DataFrame, training: DataFrame, max_neighbours: int = 6) -> DataFrame:
    """Unscored pairs of reports without position (fewer than
    ``max_neighbours`` neighbours, no 'null') and raw fingerprints."""
    reports = keep_few_neighbours(located_reports(rows, REPORT_IDENTITY), max_neighbours)
    fp = fingerprint_side(raw_fingerprints(training), "scrsrp_mean")
    pairs = candidate_pairs(with_ids(reports), fp)
    return pairs.select(
        *REPORT_IDENTITY, "lonlat", "fp_lon", "fp_lat", F.col("n_neighbours").cast("int")
    )


def candidate_lines(pairs: DataFrame) -> DataFrame:
    """Candidate pairs as comma-joined text lines."""
    cols = [*REPORT_IDENTITY, "lonlat", "fp_lon", "fp_lat", "n_neighbours"]
    return pairs.select(joined_line(cols).alias("value"))


def payload_reports(parsed: DataFrame) -> DataFrame:
    """Wide payload lines to reports: duplicated line content counts once,
    lines sharing a report key are merged, 'null' ids flag the report."""
    e = F.arrays_zip(F.col("ncci").alias("ncci"), F.col("ncrsrp").alias("ncrsrp"))
    # collect_set drops repeated line content within a report in the same
    # aggregate that merges the report's lines: one shuffle, combined map-side.
    g = parsed.groupBy(*PAYLOAD_REPORT_KEY).agg(F.array_sort(F.flatten(F.collect_set(e))).alias("nb"))
    nb = F.transform("nb", lambda n: counted_entry(n, F.lit(1)))
    flag = F.exists("nb", lambda n: n["ncci"].contains("null"))
    return g.select(*PAYLOAD_REPORT_KEY, nb.alias("neighbours"), flag.alias("has_null"))


def payload_answers(parsed: DataFrame, training: DataFrame) -> DataFrame:
    """Payload reports located against raw-mean fingerprints; matched only."""
    reports = drop_null_reports(payload_reports(parsed))
    fp = fingerprint_side(raw_fingerprints(training), "scrsrp_mean")
    return locate(reports, fp, PAYLOAD_REPORT_KEY, "collapse", False)


def combined_answers(combined: DataFrame, training: DataFrame) -> DataFrame:
    """Reports delivered as combined list rows, located against raw-mean
    fingerprints (matched only), with coverage counts on every row:
    n_reports (distinct identities after the 'null' filter) and n_located
    (distinct identities among matched reports)."""
    reports = with_truncated_position(combined)
    reports = drop_null_reports(reports_from_lists(reports, REPORT_KEY))
    fp = fingerprint_side(raw_fingerprints(training), "scrsrp_mean")
    answers = locate(reports, fp, REPORT_KEY, "collapse", False)
    identity = F.struct(*REPORT_IDENTITY)
    counts = reports.agg(F.count_distinct(identity).alias("n_reports"))
    located = matched_reports(reports, fp).agg(F.count_distinct(identity).alias("n_located"))
    return attach_scalars(answers, counts, located)


def attach_scalars(df: DataFrame, *one_row: DataFrame) -> DataFrame:
    """Add the columns of one-row aggregates to every row of ``df``.

    Each value is a scalar subquery: Spark computes it once and hands the
    value to every task, with no join.
    """
    out = df
    for r in one_row:
        for name in r.columns:
            out = out.withColumn(name, r.select(name).scalar())
    return out


def rtt_reports(rows: DataFrame, extra_key: list[str] | None = None) -> DataFrame:
    """RTT rows (parsed, region-filtered) to reports keyed by (objid, serving
    strength text, time, connection id). Every line adds its (ncci, ncrsrp)
    entry, repeats kept (one line under two vendors counts twice); ``bad`` is
    true when the serving or any neighbour strength is not a number.

    Repeated lines become one entry with its count (see collect_entries).
    The aggregate collects only the entries and the 'null' flag: the serving
    strength is the number of the key's text and the neighbour flag follows
    from the entries, so both are derived after grouping. Every plan that
    groups these rows then shares one aggregate, and Spark runs it once.
    """
    entry = F.struct(F.col("ncci").alias("ncci"), F.col("ncrsrp").alias("ncrsrp"))
    g = collect_entries(rows, [*(extra_key or []), *RTT_REPORT_KEY], entry)
    scrsrp = number(F.col("scrsrp_text"))
    return g.select(
        *(extra_key or []),
        *RTT_REPORT_KEY,
        "neighbours",
        scrsrp.alias("scrsrp"),
        "has_null",
        scrsrp.isNull().alias("bad_serving"),
        F.exists("neighbours", lambda n: n["ncrsrp"].isNull()).alias("bad_neighbour"),
    )


def rtt_answers(
    rows: DataFrame,
    fp_file: DataFrame,
    observation: Observation | str | None = None,
    extra_key: list[str] | None = None,
) -> DataFrame:
    """RTT reports located against the prebuilt fingerprints. Unmatched
    reports stay with no estimate; matched reports with a strength that is not
    a number are dropped. With ``observation`` the report count after the
    'null' filter is collected as ``reports_after_null`` while the job runs,
    without a separate counting pass."""
    reports = drop_null_reports(rtt_reports(rows, extra_key))
    if observation is not None:
        reports = reports.observe(observation, F.count(F.lit(1)).alias("reports_after_null"))
    fp = fingerprint_side(valid_fingerprints(fp_file), "scrsrp_avg")
    keys = [*(extra_key or []), *RTT_REPORT_KEY, "bad_serving", "bad_neighbour"]
    located = locate(reports, fp, keys, "keep", True)
    bad = F.col("bad_serving") | F.col("bad_neighbour")
    return located.where(~((F.col("n_members") > 0) & bad))


def rtt_failing_reports(rows: DataFrame, fp_file: DataFrame) -> DataFrame:
    """Matched RTT reports (containment only) that the location job drops
    because a strength is not a number, with the failing field."""
    reports = drop_null_reports(rtt_reports(rows))
    bad = reports.where(F.col("bad_serving") | F.col("bad_neighbour"))
    fp = fingerprint_side(valid_fingerprints(fp_file), "scrsrp_avg")
    matched = matched_reports(bad, fp)
    field = F.when(F.col("bad_serving"), F.lit("scrsrp")).otherwise(F.lit("ncrsrp"))
    return matched.select(
        "objid", "timestamp", "s1apid", F.col("scrsrp_text").alias("scrsrp"), field.alias("bad_field")
    )


# Reference SQL (DuckDB, tables registered under their names) stating the
# location jobs independently: containment by relational division, scores by
# joining neighbour entries to fingerprint values, densest grid by windows.
# Pieces are shared CTE texts; each *_SQL constant is one full statement.

_REPORT_CTES = """
nm AS (
  SELECT objid, scrsrp, timestamp_ms, s1apid,
         rpad(CAST(lon AS VARCHAR), 8, '0') AS lon4,
         rpad(CAST(lat AS VARCHAR), 7, '0') AS lat4,
         ncci, ncrsrp
  FROM neighbour_meas
),
rep AS (
  SELECT objid, scrsrp, timestamp_ms, s1apid, lon4, lat4,
         coalesce(bool_or(contains(ncci, 'null')), false) AS has_null
  FROM nm GROUP BY ALL
),
ent AS (
  SELECT n.objid, n.scrsrp, n.timestamp_ms, n.s1apid, n.lon4, n.lat4,
         trim(n.ncci) AS ncci, n.ncrsrp
  FROM nm n JOIN rep r
    ON n.objid = r.objid AND n.scrsrp = r.scrsrp AND n.timestamp_ms = r.timestamp_ms
   AND n.s1apid = r.s1apid AND n.lon4 IS NOT DISTINCT FROM r.lon4
   AND n.lat4 IS NOT DISTINCT FROM r.lat4
  WHERE NOT r.has_null AND n.ncci IS NOT NULL AND n.ncrsrp IS NOT NULL
),
ids AS (SELECT DISTINCT objid, scrsrp, timestamp_ms, s1apid, lon4, lat4, ncci FROM ent),
nids AS (
  SELECT objid, scrsrp, timestamp_ms, s1apid, lon4, lat4, count(*) AS k FROM ids GROUP BY ALL
)"""


def _training_ctes(rounded: bool) -> str:
    s = "round(avg(scrsrp), 1)" if rounded else "avg(scrsrp)"
    v = "round(avg(ncrsrp), 1)" if rounded else "avg(ncrsrp)"
    return f"""
tr AS (
  SELECT objid, scrsrp, trim(ncci) AS ncci, ncrsrp, lon, lat FROM training_meas
  WHERE ncci IS NOT NULL AND trim(ncci) <> 'null'
),
fps AS (
  SELECT objid, lon, lat, {s} AS s,
         rpad(CAST(lon AS VARCHAR), 8, '0') AS flon4, rpad(CAST(lat AS VARCHAR), 7, '0') AS flat4
  FROM tr GROUP BY objid, lon, lat
),
fpn AS (SELECT objid, lon, lat, ncci, {v} AS v FROM tr GROUP BY ALL)"""


_PAIR_CTES = """
hits AS (
  SELECT i.objid, i.scrsrp, i.timestamp_ms, i.s1apid, i.lon4, i.lat4, f.lon, f.lat, count(*) AS h
  FROM ids i JOIN fpn f ON i.objid = f.objid AND i.ncci = f.ncci GROUP BY ALL
),
pairs AS (
  SELECT h.* FROM hits h JOIN nids n
    ON h.objid = n.objid AND h.scrsrp = n.scrsrp AND h.timestamp_ms = n.timestamp_ms
   AND h.s1apid = n.s1apid AND h.lon4 IS NOT DISTINCT FROM n.lon4
   AND h.lat4 IS NOT DISTINCT FROM n.lat4
  WHERE h.h = n.k
),
scored AS (
  SELECT p.objid, p.scrsrp, p.timestamp_ms, p.s1apid, p.lon4, p.lat4, p.lon, p.lat,
         fps.flon4, fps.flat4,
         sqrt(power(p.scrsrp - fps.s, 2) + sum(power(e.ncrsrp - f.v, 2))) AS score
  FROM pairs p
  JOIN fps ON fps.objid = p.objid AND fps.lon = p.lon AND fps.lat = p.lat
  JOIN ent e ON e.objid = p.objid AND e.scrsrp = p.scrsrp AND e.timestamp_ms = p.timestamp_ms
   AND e.s1apid = p.s1apid AND e.lon4 IS NOT DISTINCT FROM p.lon4
   AND e.lat4 IS NOT DISTINCT FROM p.lat4
  JOIN fpn f ON f.objid = p.objid AND f.lon = p.lon AND f.lat = p.lat AND f.ncci = e.ncci
  GROUP BY p.objid, p.scrsrp, p.timestamp_ms, p.s1apid, p.lon4, p.lat4, p.lon, p.lat,
           fps.flon4, fps.flat4, fps.s
)"""

_COLLAPSE_CTES = """
mem AS (
  SELECT objid, scrsrp, timestamp_ms, s1apid, lon4, lat4, flon4 || '-' || flat4 AS lonlat,
         CAST(CAST(flon4 AS DECIMAL(18, 4)) * 10000 AS BIGINT) AS le,
         CAST(CAST(flat4 AS DECIMAL(18, 4)) * 10000 AS BIGINT) AS te,
         min(round(score, 6)) AS skey
  FROM scored GROUP BY ALL
),
g AS (
  SELECT *, count(*) OVER (PARTITION BY objid, scrsrp, timestamp_ms, s1apid, lon4, lat4,
                                        le - le % 5, te - te % 5) AS c
  FROM mem
),
w AS (
  SELECT *, max(c) OVER (PARTITION BY objid, scrsrp, timestamp_ms, s1apid, lon4, lat4) AS mc
  FROM g
),
kept AS (
  SELECT objid, scrsrp, timestamp_ms, s1apid, lon4, lat4, skey, max(lonlat) AS lonlat
  FROM w WHERE c = mc GROUP BY ALL
),
sums AS (
  SELECT objid, scrsrp, timestamp_ms, s1apid, lon4, lat4, count(*) AS n,
         sum(CAST(CAST(split_part(lonlat, '-', 1) AS DECIMAL(18, 4)) * 10000 AS BIGINT)) AS sl,
         sum(CAST(CAST(split_part(lonlat, '-', 2) AS DECIMAL(18, 4)) * 10000 AS BIGINT)) AS st
  FROM kept GROUP BY ALL
),
answers AS (
  SELECT objid, scrsrp, timestamp_ms, s1apid, lon4, lat4,
         ((2 * sl + n) // (2 * n)) / 10000.0 AS est_lon,
         ((2 * st + n) // (2 * n)) / 10000.0 AS est_lat,
         printf('%.4f-%.4f', ((2 * sl + n) // (2 * n)) / 10000.0,
                ((2 * st + n) // (2 * n)) / 10000.0) AS location,
         CAST(n AS INTEGER) AS n_members
  FROM sums
)"""


def location_statement(rounded: bool, tail: str, collapse: bool = True) -> str:
    """One statement: report, training and pair CTEs (plus the densest-grid
    ones when ``collapse``), then ``tail``."""
    parts = [_REPORT_CTES, _training_ctes(rounded), _PAIR_CTES] + ([_COLLAPSE_CTES] if collapse else [])
    return "WITH " + ",".join(parts) + "\n" + tail


_ANSWER_COLUMNS = "objid, scrsrp, timestamp_ms, s1apid, lon4, lat4, est_lon, est_lat, location"
_PAIR_COLUMNS = (
    "objid, scrsrp, timestamp_ms, s1apid, lon4, lat4, lon AS fp_lon, lat AS fp_lat,"
    " flon4 || '-' || flat4 AS lonlat"
)

# Matched reports located against averaged fingerprints (equal scores collapsed).
AVERAGED_LOCATION_SQL = location_statement(True, f"SELECT {_ANSWER_COLUMNS} FROM answers")
# The same against unrounded raw-mean fingerprints.
RAW_LOCATION_SQL = location_statement(False, f"SELECT {_ANSWER_COLUMNS} FROM answers")
# Averaged-job answers with the number of staying members.
COLLAPSED_GRID_SQL = location_statement(True, f"SELECT {_ANSWER_COLUMNS}, n_members FROM answers")
# Report / averaged-fingerprint pairs by containment.
AVERAGED_PAIRS_SQL = location_statement(True, f"SELECT {_PAIR_COLUMNS} FROM scored", collapse=False)
# The same pairs with their similarity score.
AVERAGED_SCORES_SQL = location_statement(True, f"SELECT {_PAIR_COLUMNS}, score FROM scored", collapse=False)
# Pairs scored against raw-mean fingerprints.
RAW_SCORES_SQL = location_statement(False, f"SELECT {_PAIR_COLUMNS}, score FROM scored", collapse=False)
# Accuracy of the averaged job per serving cell (law of cosines, metres).
LOCATION_ERROR_SQL = location_statement(True, """
, err AS (
  SELECT objid, CASE WHEN lat4 IS NOT NULL AND lon4 IS NOT NULL THEN
           6371000 * acos(greatest(-1, least(1,
             sin(radians(est_lat)) * sin(radians(CAST(lat4 AS DOUBLE)))
           + cos(radians(est_lat)) * cos(radians(CAST(lat4 AS DOUBLE)))
             * cos(radians(est_lon) - radians(CAST(lon4 AS DOUBLE)))))) END AS e
  FROM answers
)
SELECT objid, count(*)::BIGINT AS n_located, avg(e) AS mean_error_m, max(e) AS max_error_m,
       count(*) FILTER (WHERE e <= 100)::BIGINT AS within_100m
FROM err GROUP BY objid""")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: each takes (spark, root) and returns the result.
# ---------------------------------------------------------------------------


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def averaged_location(spark: SparkSession, root: str) -> DataFrame:
    """Matched reports located against averaged training fingerprints."""
    a = averaged_answers(_t(spark, root, "neighbour_meas"), _t(spark, root, "training_meas"))
    return as_answers(a, REPORT_KEY)


def raw_location(spark: SparkSession, root: str) -> DataFrame:
    """Matched reports located against unrounded raw-mean fingerprints."""
    a = raw_answers(_t(spark, root, "neighbour_meas"), _t(spark, root, "training_meas"))
    return as_answers(a, REPORT_KEY)


def prebuilt_location(spark: SparkSession, root: str) -> DataFrame:
    """Every report located against the prebuilt fingerprint file; '' when
    nothing matches."""
    a = prebuilt_answers(_t(spark, root, "neighbour_meas"), _t(spark, root, "fp_prebuilt"))
    return as_answers(a, REPORT_KEY)


def candidate_listing(spark: SparkSession, root: str) -> DataFrame:
    """Unscored candidate pairs of reports without position."""
    return candidate_dump(_t(spark, root, "neighbour_meas"), _t(spark, root, "training_meas"))


def payload_location(spark: SparkSession, root: str) -> DataFrame:
    """Wide payload reports located against raw-mean fingerprints."""
    parsed, _ = parse_payload(_t(spark, root, "payload_lines"))
    a = payload_answers(parsed, _t(spark, root, "training_meas"))
    return as_answers(a, PAYLOAD_REPORT_KEY)


def rtt_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed 42-field RTT rows of the region's cells."""
    rows, _ = parse_rtt(_t(spark, root, "rtt_lines"))
    return region_filter(rows, _t(spark, root, "region_cells"))


def rtt_location(spark: SparkSession, root: str) -> DataFrame:
    """RTT reports of the region located against the prebuilt fingerprints."""
    a = rtt_answers(rtt_rows(spark, root), _t(spark, root, "fp_prebuilt"))
    out = as_answers(a, RTT_REPORT_KEY)
    return out.select(
        "objid", "timestamp", "s1apid", F.col("scrsrp_text").alias("scrsrp"),
        "est_lon", "est_lat", "location",
    )


def rtt_failing(spark: SparkSession, root: str) -> DataFrame:
    """Matched RTT reports dropped for a strength that is not a number."""
    return rtt_failing_reports(rtt_rows(spark, root), _t(spark, root, "fp_prebuilt"))


def averaged_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Reports paired with every containing averaged fingerprint."""
    reports = with_ids(located_reports(_t(spark, root, "neighbour_meas")))
    fp = fingerprint_side(averaged_fingerprints(_t(spark, root, "training_meas")), "scrsrp_avg")
    return candidate_pairs(reports, fp).select(*pair_columns())


def averaged_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pairs scored against averaged fingerprints."""
    return averaged_pairs(_t(spark, root, "neighbour_meas"), _t(spark, root, "training_meas"))


def raw_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pairs scored against raw-mean fingerprints."""
    return raw_pairs(_t(spark, root, "neighbour_meas"), _t(spark, root, "training_meas"))


def serving_range_listing(spark: SparkSession, root: str) -> DataFrame:
    """Raw-fingerprint pairs within 2 dB on every raw serving strength."""
    p = serving_range_pairs(_t(spark, root, "neighbour_meas"), _t(spark, root, "training_meas"))
    return p.select(*pair_columns(["n_serving"]))


def _with_members(located: DataFrame) -> DataFrame:
    return located.select(*answer_columns(REPORT_KEY), "n_members")


def densest_grid_kept_ties(spark: SparkSession, root: str) -> DataFrame:
    """Densest-grid answers against prebuilt fingerprints, equal scores kept."""
    rows, fp_file = _t(spark, root, "neighbour_meas"), _t(spark, root, "fp_prebuilt")
    fp = fingerprint_side(valid_fingerprints(fp_file), "scrsrp_avg")
    return _with_members(locate(located_reports(rows), fp, REPORT_KEY, "keep", False))


def densest_grid_collapsed_ties(spark: SparkSession, root: str) -> DataFrame:
    """Densest-grid answers against averaged fingerprints, equal scores collapsed."""
    return _with_members(
        averaged_answers(_t(spark, root, "neighbour_meas"), _t(spark, root, "training_meas"))
    )


def location_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per serving cell: distance from each averaged-job estimate to the
    report's recorded (truncated) position."""
    a = averaged_location(spark, root)
    err = great_circle_m(
        F.col("est_lat"), F.col("est_lon"), F.col("lat4").cast("double"), F.col("lon4").cast("double")
    )
    e = a.select("objid", err.alias("e"))
    return e.groupBy("objid").agg(
        F.count(F.lit(1)).cast("long").alias("n_located"),
        F.avg("e").alias("mean_error_m"),
        F.max("e").alias("max_error_m"),
        F.count(F.when(F.col("e") <= 100, True)).cast("long").alias("within_100m"),
    )


def write_answers(answers: DataFrame, out: str) -> None:
    """Write location answers as a headerless CSV folder."""
    write_csv(answers, out)


def write_candidates(pairs: DataFrame, out: str, files: int = 10) -> None:
    """Write candidate pairs as text lines in ``files`` files."""
    write_text_files(candidate_lines(pairs), out, files)
