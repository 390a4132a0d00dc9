"""Delimited text lines with a fixed field count.

Vendor files carry one record per line, fields separated by a single
character. Java-style splitting drops trailing empty fields, so a line with
empty last fields counts fewer fields; lines are therefore counted after
trailing delimiters are removed. Valid and quarantined lines come from the same
split, so a job can write both without reading its input twice.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellprint.functions.parse import strip_one_cr


def split_fields(line: Column, sep: str = ",", drop_trailing_empty: bool = True) -> Column:
    """Split ``line`` on the single character ``sep`` keeping inner empty
    fields; trailing empty fields are removed first when asked."""
    quoted = re.escape(sep) if sep not in ("\x01",) else "\\x01"
    text = F.rtrim(line, F.lit(sep)) if drop_trailing_empty else line
    return F.split(text, quoted, -1)


def with_fields(
    lines: DataFrame,
    line_col: str = "line",
    sep: str = ",",
    strip_cr: bool = True,
    drop_trailing_empty: bool = True,
) -> DataFrame:
    """Add ``f`` (the fields) and ``n_fields`` to a frame of text lines."""
    text = strip_one_cr(F.col(line_col)) if strip_cr else F.col(line_col)
    f = split_fields(text, sep, drop_trailing_empty)
    return lines.withColumn("f", f).withColumn("n_fields", F.size("f"))


def split_by_arity(lines: DataFrame, arity: int, **kw) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine): lines with exactly ``arity`` fields, and all others."""
    x = with_fields(lines, **kw)
    return x.where(F.col("n_fields") == arity), x.where(F.col("n_fields") != arity)


def field(i: int, trim: bool = True) -> Column:
    """Field ``i`` (0-based) of the split line as text."""
    v = F.col("f")[i]
    return F.trim(v) if trim else v
