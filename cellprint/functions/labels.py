"""Names of the poor-radio-quality causes predicted by the classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cause names by class code; any other code has the empty name.
CAUSE_NAMES = {
    1: "weak coverage",
    2: "MOD3 interference",
    3: "overlapping coverage",
    4: "external interference",
    5: "suspected missing neighbour",
    6: "high UE transmit power",
}


def cause_name(code: Column) -> Column:
    """Cause text for an integer class code, '' for 0, null or unknown codes."""
    names = F.create_map(*[x for k, v in CAUSE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(names[code.cast("int")], F.lit(""))
