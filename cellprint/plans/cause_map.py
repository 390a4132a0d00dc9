"""Placing diagnosed quality reports on the map.

Quality reports name their neighbours by frequency and physical id only. RTT lines
carry both these and the cell ids, so they serve as the dictionary between the two;
with cell ids a quality report is located like any other report.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellprint.functions.coords import grid_e4
from cellprint.functions.parse import strict_int
from cellprint.operators.densest_grid import answer_columns, densest_grid
from cellprint.operators.matching import fingerprint_side, with_matches
from cellprint.operators.quality import predict, report_features, with_cause
from cellprint.sources.delimited import field
from cellprint.sources.fingerprint_file import valid_fingerprints
from cellprint.sources.quality import QUALITY_KEY
from cellprint.sources.rtt import RTT_NEIGHBOUR_EARFCN, RTT_NEIGHBOUR_PCI, parse_rtt


def neighbour_dictionary(rtt_lines: DataFrame) -> DataFrame:
    """Per cell (dictionary_cell) the map ``known`` from a neighbour's (earfcn, pci)
    to its cell id: the one that most lines give, ties to the smallest. A map has
    as many entries as a cell has neighbours."""
    rows, _ = parse_rtt(rtt_lines, kept=("f",))
    radio = {"earfcn": strict_int(field(RTT_NEIGHBOUR_EARFCN)), "pci": strict_int(field(RTT_NEIGHBOUR_PCI))}
    named = rows.select("objid", "ncci", *[v.alias(k) for k, v in radio.items()]).where(
        "earfcn IS NOT NULL AND pci IS NOT NULL AND ncci <> '' AND NOT contains(ncci, 'null')")
    counts = named.groupBy("objid", "earfcn", "pci", "ncci").agg(F.count("*").alias("n"))
    best = counts.groupBy("objid", "earfcn", "pci").agg(F.min(F.struct(-F.col("n"), "ncci"))["ncci"].alias("ncci"))
    return best.groupBy(F.col("objid").alias("dictionary_cell")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("earfcn", "pci"), "ncci"))).alias("known"))


def placed_causes(reports: DataFrame, model: PipelineModel, rtt_lines: DataFrame, fp_file: DataFrame) -> DataFrame:
    """Transposed quality reports with their predicted cause and estimated
    position, '' and nulls where no fingerprint holds their known neighbours."""
    named = reports.join(neighbour_dictionary(rtt_lines), F.col("seci") == F.col("dictionary_cell"), "left")
    ids = F.transform("neighbours", lambda n: F.col("known")[F.struct(n["earfcn"].alias("earfcn"), n["pci"].alias("pci"))])
    ids = F.coalesce(F.array_sort(F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))), F.array().cast("array<string>"))
    # The ids ride along with the features, so that no report is joined back.
    found = with_cause(predict(model, report_features(named, ids.alias("_ids"))))
    fp = fingerprint_side(valid_fingerprints(fp_file), "scrsrp_avg")
    matched = with_matches(found.withColumn("_cell", F.coalesce("seci", F.lit(""))), fp, "left")
    # Without strengths to compare, every matched position counts once.
    members = F.transform("matches", lambda m: F.struct(
        m["lonlat"].alias("lonlat"), m["lon_e4"].alias("lon_e4"), m["lat_e4"].alias("lat_e4"), F.lit(0.0).alias("score")))
    keys = [*QUALITY_KEY, "prediction", "cause"]
    return densest_grid(matched.select(*keys, members.alias("members")), keys).select(*answer_columns(keys))


def causes_per_square(placed: DataFrame) -> DataFrame:
    """Reports per grid square and cause, of those that have a position."""
    square = [grid_e4(F.round(F.col(f"est_{c}") * 10000).cast("int")).alias(f"grid_{c}_e4") for c in ("lon", "lat")]
    return placed.where("location <> ''").groupBy(*square, "cause").agg(F.count("*").alias("n_reports"))
