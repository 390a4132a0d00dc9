"""Quality query lines and headered quality training reports.

Query lines: 29 cells separated by U+0001, one line per (report, heard
neighbour). Cells used (0-based): 1 serving cell id, 2 base station, 3 time
token (epoch seconds), 4/5/6 serving earfcn/pci/rsrp, 10/11/12 neighbour
earfcn/pci/rsrp, 18 subscriber token, 20/21 area and cell tags, 24/25 validity
flags ('1' = valid), 27 PHR, 28 uplink SINR.

Training reports: one row per report with named columns, up to six neighbour
column groups (npci_i, nearfcn_i, nrsrp_i, nrsrq_i) and a cause label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellprint.sources.delimited import field, with_fields

QUALITY_CELLS = 29
QUALITY_SEP = "\x01"
# Report key cells, in key order, and their names.
QUALITY_KEY_CELLS = [(1, "seci"), (2, "enb"), (3, "timetoken"), (18, "msisdn"),
                     (20, "c20"), (21, "c21"), (27, "phr"), (28, "sinr_ul")]
QUALITY_KEY = [name for _, name in QUALITY_KEY_CELLS]
# Cells that must be numbers for a report to be transposed.
QUALITY_NUMERIC_CELLS = [4, 5, 6, 10, 11, 12, 27, 28]
NEIGHBOUR_GROUPS = 6


def split_quality_lines(lines: DataFrame) -> DataFrame:
    """All lines with their cells ``f`` (empty cells kept, nothing trimmed) and
    a ``valid`` flag: exactly 29 cells and both validity flags '1'."""
    x = with_fields(lines, sep=QUALITY_SEP, strip_cr=False, drop_trailing_empty=False)
    valid = (F.col("n_fields") == QUALITY_CELLS) & (F.col("f")[24] == "1") & (F.col("f")[25] == "1")
    return x.withColumn("valid", F.coalesce(valid, F.lit(False)))


def parse_quality_lines(lines: DataFrame) -> DataFrame:
    """One typed row per valid line: key cells as text, serving and neighbour
    earfcn/pci as INT and rsrp as DOUBLE (null when a cell is not a number),
    plus the line text and the numeric-check flag used by transposition."""
    x = split_quality_lines(lines).where("valid")
    num_ok = F.lit(True)
    for i in QUALITY_NUMERIC_CELLS:
        num_ok = num_ok & field(i, trim=False).try_cast("double").isNotNull()
    return x.select(
        "line_id",
        *[field(i, trim=False).alias(n) for i, n in QUALITY_KEY_CELLS],
        field(4, trim=False).try_cast("int").alias("s_earfcn"),
        field(5, trim=False).try_cast("int").alias("s_pci"),
        field(6, trim=False).try_cast("double").alias("s_rsrp"),
        field(10, trim=False).try_cast("int").alias("n_earfcn"),
        field(11, trim=False).try_cast("int").alias("n_pci"),
        field(12, trim=False).try_cast("double").alias("n_rsrp"),
        F.col("line"),
        F.col("f"),
        num_ok.alias("numeric_ok"),
    )


def _blank(c) -> F.Column:
    return F.coalesce(F.trim(c), F.lit("")) == ""


def parse_quality_train(train: DataFrame) -> DataFrame:
    """Training reports with an ordered neighbour list and optional label.

    Neighbour i is present iff npci_i is not blank, kept in column order.
    ``label`` is the quality text as a number (null when blank or not a
    number). ``parse_ok`` is false when any required number (serving values,
    PHR, SINR, and every field of a present neighbour) fails to parse; such
    rows keep their text columns and label, with null features.
    """
    groups = []
    for i in range(1, NEIGHBOUR_GROUPS + 1):
        groups.append(
            F.when(
                ~_blank(F.col(f"npci{i}")),
                F.struct(
                    F.trim(F.col(f"npci{i}")).try_cast("int").alias("pci"),
                    F.trim(F.col(f"nearfcn{i}")).try_cast("int").alias("earfcn"),
                    F.trim(F.col(f"nrsrp{i}")).try_cast("double").alias("rsrp"),
                    F.trim(F.col(f"nrsrq{i}")).try_cast("double").alias("rsrq"),
                ),
            )
        )
    nb = F.filter(F.array(*groups), lambda n: n.isNotNull())
    scalars = {
        "phr": F.col("ltescphr").try_cast("double"),
        "sinr_ul": F.col("ltescsinrul").try_cast("double"),
        "s_pci": F.trim(F.col("spci")).try_cast("int"),
        "s_earfcn": F.trim(F.col("searfcn")).try_cast("int"),
        "s_rsrp": F.col("srsrp").try_cast("double"),
        "s_rsrq": F.col("rsrq").try_cast("double"),
    }
    x = train.select(
        "msisdn", "seci", "timetoken",
        *[v.alias(k) for k, v in scalars.items()],
        nb.alias("neighbours"),
        F.col("quality").try_cast("double").alias("label"),
    )
    ok = F.lit(True)
    for k in scalars:
        ok = ok & F.col(k).isNotNull()
    ok = ok & F.forall(
        "neighbours",
        lambda n: n["pci"].isNotNull() & n["earfcn"].isNotNull() & n["rsrp"].isNotNull() & n["rsrq"].isNotNull(),
    )
    x = x.withColumn("parse_ok", F.coalesce(ok, F.lit(False)))
    feature_cols = [*scalars, "neighbours"]
    return x.select(
        "msisdn", "seci", "timetoken",
        *[F.when(F.col("parse_ok"), F.col(c)).alias(c) for c in feature_cols],
        "label", "parse_ok",
    )
