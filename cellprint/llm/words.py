"""Column expressions that cut texts into words, shared by the operators that
run on built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII characters that separate words of letters and digits, once A-Z are
#: lower-cased; every non-ASCII character belongs to a word.
NOT_ALNUM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased; other alphabets keep their case. Texts of one byte per
    character take the faster built-in, which gives the same there."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def alnum_words(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and non-ASCII characters; a
    null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_ALNUM), "")


def spaced_words(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def window_hash(words: Column, at: Column, size: int) -> Column:
    """64-bit hash of the ``size`` words from position ``at`` (from 0). Windows
    that reach past the end hash fewer words; callers check the length."""
    return F.xxhash64(*[F.get(words, at + k) for k in range(size)])


def covered_words(spans: Column) -> Column:
    """Number of words covered by (at, len) spans sorted by start."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["at"] + s["len"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), s["at"] + s["len"] - F.greatest(acc["end"], s["at"])))
            .cast("long").alias("n"),
        ),
        lambda acc: acc["n"],
    )
