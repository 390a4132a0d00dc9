"""Text cleaning and number parsing shared by the readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trim_space_cr: white space and line-end characters.
_EDGE_SPACE = r"^[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+$"


def trim_space_cr(text: Column) -> Column:
    """Trim white space and carriage returns from both ends."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def strip_one_cr(text: Column) -> Column:
    """Remove one trailing carriage return (lines delivered with CRLF ends)."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - F.lit(1))).otherwise(text)


def strict_long(text: Column) -> Column:
    """A 64-bit integer from text with an optional sign and digits only (after
    trimming spaces); null when the text is anything else or overflows."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def strict_int(text: Column) -> Column:
    """As strict_long for 32-bit integers."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def number(text: Column) -> Column:
    """A double from text, null when the text is not a number."""
    return text.try_cast("double")
