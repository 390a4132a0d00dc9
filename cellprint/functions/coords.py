"""Positions as fixed-width truncated text and as exact integers.

Reports and fingerprints name a position by its coordinates truncated (never
rounded) to four decimals, e.g. ``102.8242``. Keeping the integer form
``lon_e4 = 1028242`` next to the text makes grid snapping and averaging exact:
no floating-point mean can round a half the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the truncated texts: 3-digit longitude and 2-digit latitude degrees,
# a point and four decimals.
LON_TEXT_WIDTH = 8
LAT_TEXT_WIDTH = 7

# Grid cell edge in ten-thousandths of a degree (0.0005 degree).
GRID_STEP_E4 = 5


def truncated_text(value: Column, width: int) -> Column:
    """First ``width`` characters of the shortest decimal text of a double,
    right-padded with '0' (``rpad`` both pads and cuts). Null stays null."""
    return F.rpad(value.cast("string"), width, "0")


def e4_from_text(text: Column) -> Column:
    """A truncated position text read as ten-thousandths of a degree, exactly.

    The decimal cast keeps every digit; the int cast then truncates any digit
    beyond the fourth decimal instead of rounding it.
    """
    return (text.cast("decimal(24,8)") * F.lit(10000)).cast("int")


def grid_e4(e4: Column) -> Column:
    """Snap to the 0.0005-degree grid: the fourth decimal becomes 5 when it is
    5 or more, else 0 (floor to a multiple of 5)."""
    return e4 - F.pmod(e4, F.lit(GRID_STEP_E4))


def grid_square(lon_e4: Column, lat_e4: Column) -> Column:
    """One number for the grid square of a position; null without a position."""
    return grid_e4(lon_e4).cast("long") * 100_000_000 + grid_e4(lat_e4)


def e4_text(e4: Column) -> Column:
    """Ten-thousandths back to a 4-decimal text, exactly ('-' kept for
    negative values)."""
    a = F.abs(e4.cast("long"))
    body = F.concat(
        F.floor(a / F.lit(10000)).cast("long").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(a, F.lit(10000)).cast("string"), 4, "0"),
    )
    return F.when(e4.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(e4 < 0, F.concat(F.lit("-"), body)).otherwise(body)
    )


def half_up_mean_e4(total: Column, count: Column) -> Column:
    """Exact mean of integers, rounded half away from zero, as an integer.

    Works in 64-bit integers: sign(s) * ((2|s| + n) div 2n).
    """
    s = total.cast("long")
    n = count.cast("long")
    mag = _int_div(F.lit(2) * F.abs(s) + n, F.lit(2) * n)
    return F.when(n.isNull() | (n == 0), F.lit(None).cast("long")).otherwise(
        F.when(s < 0, -mag).otherwise(mag)
    )


def _int_div(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs: the remainder is removed first,
    so the quotient is exact."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def utc_day_of_millis(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond instant, whatever the
    session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86400000)).cast("int"))


def utc_day_of_seconds(s: Column) -> Column:
    """UTC calendar day of an epoch-second instant."""
    return F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))


def utc_hour_of_millis(ms: Column) -> Column:
    """Start of the UTC hour of an epoch-millisecond instant, as a timestamp."""
    return F.timestamp_seconds(F.floor(ms / F.lit(3600000)) * F.lit(3600))
