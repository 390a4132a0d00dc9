"""Delimited report text with 13 fields per (report, neighbour) line:
objid, scpci, scrsrp, ncci, ncpci, ncrsrp, lon, lat, timestamp (epoch ms),
s1apid, host, cover_type, region_name.

Two ways to read: ``parse_report13`` fails the whole job on the first field that
should be a number and is none (empty fields are missing values and read as null,
in text columns too); ``usable_report13`` drops the lines that lack a required
number. Both drop lines of the wrong field count, counted without empty fields at
the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellprint.sources.delimited import split_by_arity

REPORT13_FIELDS = 13
REPORT13_COLUMNS = [
    ("objid", "string"), ("scpci", "string"), ("scrsrp", "double"), ("ncci", "string"),
    ("ncpci", "string"), ("ncrsrp", "double"), ("lon", "double"), ("lat", "double"),
    ("timestamp_ms", "bigint"), ("s1apid", "string"), ("host", "string"),
    ("cover_type", "string"), ("region_name", "string"),
]
#: Columns that a line must have a number for.
_REQUIRED = [name for name, kind in REPORT13_COLUMNS if kind != "string"]
# Text of a required number: decimals with white space around them, event times without.
_NUMBERS = {
    "double": r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$",
    "bigint": r"^[+-]?[0-9]+$",
}


def parse_report13(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Typed 13-column rows from a frame with a ``value`` text column; a
    malformed number fails the job."""
    valid, _ = split_by_arity(lines, REPORT13_FIELDS, line_col="value", sep=sep)
    cols = []
    for i, (name, typ) in enumerate(REPORT13_COLUMNS):
        value = F.nullif(F.col("f")[i], F.lit(""))
        if typ != "string":
            parsed = F.trim(value).try_cast(typ)
            # Fails the job whatever the session's ANSI setting.
            message = F.concat(F.lit(f"malformed {name}: '"), value, F.lit("'"))
            value = F.when(value.isNotNull() & parsed.isNull(), F.raise_error(message).cast(typ)).otherwise(parsed)
        cols.append(value.alias(name))
    return valid.select(*cols)


def _typed_report13(lines: DataFrame, line_col: str, sep: str) -> tuple[DataFrame, DataFrame]:
    """(13-field lines with their typed columns, all others). A number that is
    missing or malformed is null."""
    valid, bad = split_by_arity(lines, REPORT13_FIELDS, line_col=line_col, sep=sep)
    return valid.select(*lines.columns, *[
        (F.col("f")[i] if typ == "string" else F.when(
            F.col("f")[i].rlike(_NUMBERS[typ]), F.regexp_replace(F.col("f")[i], r"\s", "").try_cast(typ))).alias(name)
        for i, (name, typ) in enumerate(REPORT13_COLUMNS)]), bad


def usable_report13(lines: DataFrame, line_col: str = "line", sep: str = ",") -> DataFrame:
    """Typed 13-column rows, after the other columns of ``lines``, of the lines
    whose five numbers are all there and well formed. Texts stay as given."""
    return _typed_report13(lines, line_col, sep)[0].drop(line_col).dropna(subset=_REQUIRED)


def unusable_report13(lines: DataFrame, line_col: str = "line", sep: str = ",") -> DataFrame:
    """The lines that ``usable_report13`` drops, as they came."""
    typed, bad = _typed_report13(lines, line_col, sep)
    lacking = typed.where(" OR ".join(f"{name} IS NULL" for name in _REQUIRED))
    return lacking.select(*lines.columns).unionByName(bad.select(*lines.columns))


def read_report13(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a folder of 13-field report text files."""
    return parse_report13(spark.read.text(path), sep=sep)
