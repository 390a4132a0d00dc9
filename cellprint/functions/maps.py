"""Neighbour-strength maps (neighbour id -> strength)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_from_lists_last_wins(ids: Column, values: Column) -> Column:
    """Map from two parallel arrays; when an id repeats, its last position wins.

    Entries whose id appears again later are dropped before the map is built, so
    the result never depends on the session's duplicate-key policy. The caller
    checks that the arrays have equal length.
    """
    entries = F.arrays_zip(ids.alias("k"), values.alias("v"))
    last = F.filter(
        entries,
        lambda e, i: ~F.array_contains(F.slice(ids, i + 2, F.size(ids) + 1), e["k"]),
    )
    return F.map_from_entries(last)


def merge_right_wins(left: Column, right: Column) -> Column:
    """Union of two maps; on ids present in both, the right value wins."""
    only_left = F.map_filter(left, lambda k, v: ~F.map_contains_key(right, k))
    return F.map_concat(only_left, right)


def canonical_entries(m: Column) -> Column:
    """A map as its entries sorted by key: comparable, groupable and hashable,
    unlike the map type itself."""
    return F.array_sort(F.map_entries(m))
