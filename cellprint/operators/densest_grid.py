"""The location answer: the densest 0.0005-degree grid square of a report's
matches.

Each report's matched fingerprint positions (its members) are bucketed by grid
square; the square or squares holding the most members win, their members are
pooled, and the answer is the mean of the pooled positions. The score does not
weight the answer; it only decides which members are distinct:

* ties='keep':     members are distinct (position, score) pairs, so one
                   position reached with two scores counts twice.
* ties='collapse': members are distinct positions (each with its smallest
                   score), and pooled members with equal scores collapse to the
                   one with the greatest position text.

Scores are compared after rounding to 6 decimals, so equal scores reached by
different floating-point summation orders stay equal.

The mean is exact: positions are integers in ten-thousandths of a degree, the
sum and count are integers, and the half-up rounding happens in integer
arithmetic.

Everything is computed from the report's own array of matches, which holds at
most the fingerprints of one cell, so answering needs no aggregate and no
shuffle. ``densest_of_groups`` answers reports that share their matches together,
where they are scored: no member becomes a value of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellprint.functions.binding import bound
from cellprint.functions.coords import e4_text, grid_square, half_up_mean_e4
from cellprint.functions.scoring import (
    SCORE_DECIMALS,
    different_scores,
    list_sizes,
    score_keys,
    smallest_scores,
    squared_scores,
)


def _longest_run(squares: Column) -> Column:
    """Length of the longest run of equal neighbours in an array."""
    start = F.struct(F.lit(None).cast("long").alias("square"), F.lit(0).alias("n"), F.lit(0).alias("top"))

    def longer(run: Column, square: Column) -> Column:
        n = F.when(run["square"] == square, run["n"] + 1).otherwise(1)
        return F.struct(square.alias("square"), n.alias("n"), F.greatest(run["top"], n).alias("top"))

    return F.aggregate(squares, start, longer, lambda run: run["top"])


def _densest(members: Column) -> Column:
    """Members in the densest squares, of members sorted by square. No run is
    longer than the longest, so each densest square starts where the same square
    is still there that many places on; time grows with the members only."""
    def pooled(squares: Column, top: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(squares) - top + 1),
                          lambda i: F.get(squares, i - 1) == F.get(squares, i + top - 2))
        return F.flatten(F.transform(starts, lambda i: F.slice(members, i, top)))

    return bound(F.transform(members, lambda m: m["square"]),
                 lambda squares: bound(_longest_run(squares), lambda top: pooled(squares, top)))


def _first_of_each(members: Column, name: str | None = None) -> Column:
    """Sorted members without those that repeat their predecessor, or its ``name``."""
    value = lambda m: m[name] if name else m
    return F.filter(members, lambda m, i: (i == 0) | ~F.equal_null(value(F.get(members, i - 1)), value(m)))


def _by_score(a: Column, b: Column) -> Column:
    """Order by score, then by position text descending."""
    return (F.when(a["skey"] < b["skey"], -1).when(a["skey"] > b["skey"], 1)
            .when(a["lonlat"] > b["lonlat"], -1).when(a["lonlat"] < b["lonlat"], 1).otherwise(0))


def _sums(members: Column) -> Column:
    """Number of members and the sums of their positions."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        members, F.struct(zero.alias("n"), zero.alias("lon"), zero.alias("lat")),
        lambda s, m: F.struct((s["n"] + 1).alias("n"), (s["lon"] + m["lon_e4"]).alias("lon"),
                              (s["lat"] + m["lat_e4"]).alias("lat")))


def _pooled_sums(members: Column) -> Column:
    """``_sums`` over the densest squares of members sorted by square, where a member
    stands for ``n`` with the same position. One pass: whenever a square ends, its sums
    replace those of the densest squares so far, or are added to them."""
    zero = F.lit(0).cast("long")
    none = F.struct(zero.alias("n"), zero.alias("lon"), zero.alias("lat"))
    added = lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in ("n", "lon", "lat")])

    def ended(s: Column) -> Column:
        one, top = s["one"], s["top"]
        return (F.when(one["n"] > top, F.struct(one["n"].alias("top"), one.alias("pooled")))
                .when(one["n"] == top, F.struct(top.alias("top"), added(s["pooled"], one).alias("pooled")))
                .otherwise(F.struct(top.alias("top"), s["pooled"].alias("pooled"))))

    def step(s: Column, m: Column) -> Column:
        here = F.struct(m["n"].alias("n"), (m["n"] * m["lon_e4"]).alias("lon"), (m["n"] * m["lat_e4"]).alias("lat"))
        same = F.struct(s["square"].alias("square"), added(s["one"], here).alias("one"), s["top"].alias("top"), s["pooled"].alias("pooled"))
        new = bound(ended(s), lambda best: F.struct(
            m["square"].alias("square"), here.alias("one"), best["top"].alias("top"), best["pooled"].alias("pooled")))
        return F.when(s["square"] == m["square"], same).otherwise(new)

    start = F.struct(F.lit(None).cast("long").alias("square"), none.alias("one"), zero.alias("top"), none.alias("pooled"))
    return F.aggregate(members, start, step, lambda s: ended(s)["pooled"])


def _answers(reports: DataFrame, keys: list[str], sums: Column) -> DataFrame:
    """keys, est_lon_e4, est_lat_e4, n_members from the sums of the pooled members."""
    n = F.coalesce("sums.n", F.lit(0))
    return reports.select(*keys, sums.alias("sums")).select(
        *keys,
        half_up_mean_e4(F.col("sums.lon"), n).alias("est_lon_e4"),
        half_up_mean_e4(F.col("sums.lat"), n).alias("est_lat_e4"),
        n.cast("int").alias("n_members"),
    )


def densest_counted(reports: DataFrame, keys: list[str]) -> DataFrame:
    """``densest_grid`` with ties='keep', from ``members`` counted beforehand: an array
    of different positions (lon_e4, lat_e4), each with ``n``, its number of scores."""
    placed = F.filter(F.transform("members", lambda m: F.struct(
        grid_square(m["lon_e4"], m["lat_e4"]).alias("square"), m["lon_e4"].cast("long").alias("lon_e4"),
        m["lat_e4"].cast("long").alias("lat_e4"), m["n"].alias("n"))), lambda m: m["square"].isNotNull())
    return _answers(reports, keys, _pooled_sums(F.array_sort(placed)))


def densest_grid(reports: DataFrame, keys: list[str], ties: str = "keep") -> DataFrame:
    """Answer per report from its scored matches.

    ``reports`` has the ``keys`` columns and ``members``, an array of (lonlat,
    lon_e4, lat_e4, score); a null or empty array gives a null answer. Returns
    keys, est_lon_e4, est_lat_e4, n_members.
    """
    if ties not in ("keep", "collapse"):
        raise ValueError("ties must be 'keep' or 'collapse'")
    # Sorted by square, position and score; null scores come last within a position.
    members = F.array_sort(F.transform("members", lambda m: F.struct(
        grid_square(m["lon_e4"], m["lat_e4"]).alias("square"), m["lonlat"].alias("lonlat"), m["lon_e4"].alias("lon_e4"),
        m["lat_e4"].alias("lat_e4"), m["score"].isNull().alias("unscored"),
        F.round(m["score"], SCORE_DECIMALS).alias("skey"))))
    if ties == "keep":
        # Repeats lie side by side; array_distinct would compare all pairs of structs.
        pooled = bound(bound(members, lambda ms: _first_of_each(ms)), _densest)
    else:
        one_per_position = bound(members, lambda ms: _first_of_each(ms, "lonlat"))
        ordered = F.array_sort(bound(one_per_position, _densest), _by_score)
        pooled = bound(ordered, lambda ms: _first_of_each(ms, "skey"))
    return _answers(reports, keys, _sums(pooled))


def _group_sums(scrsrp: Column, entries: Column, matches: Column, ties: str) -> Column:
    """For each report of a group the number of its pooled members and the sums of their
    positions. ``scrsrp`` and ``entries`` as in ``similarities``; ``matches`` is an array of
    different positions (lonlat, lon_e4, lat_e4), each with its fingerprints ``fps``."""
    blocks, sizes, least, different, keys = squared_scores(), list_sizes(), smallest_scores(), different_scores(), score_keys()
    keep = ties == "keep"

    def of_batch(scrsrp: pa.Array, entries: pa.Array, fps: pa.Array, places: pa.Array) -> pa.Array:
        n_reports, n_places = sizes(scrsrp), sizes(places)
        sums = np.zeros((3, n_reports.sum()), np.int64)
        text, *numbers = places.flatten().flatten()
        square, lon, lat = (x.to_numpy(zero_copy_only=False) for x in numbers)
        # The greatest position text comes first.
        latest = pc.rank(text, sort_keys="descending", tiebreaker="dense").to_numpy()
        # Squares are numbered from 0 within their set, in the order of the positions.
        set_of = np.repeat(np.arange(len(places)), n_places)
        order = np.lexsort((square, set_of))
        new_set = np.diff(set_of[order], prepend=-1) != 0
        number = np.cumsum(new_set | (np.diff(square[order], prepend=-1) != 0))
        in_set = np.empty(len(order), np.int64)
        in_set[order] = number - np.repeat(number[new_set], n_places[n_places > 0])
        places_of_report = np.repeat(n_places, n_reports)
        for reports, place, squares, first in blocks(scrsrp, entries, fps):
            n_members = places_of_report[reports]
            starts = np.cumsum(n_members) - n_members
            # Members per report and square; a report has no more squares than members.
            at = np.repeat(starts, n_members) + in_set[place]
            n = different(squares, first) if keep else np.ones(len(place), np.int64)
            in_square = np.bincount(at, n, len(place))
            n = n * (in_square[at] == np.repeat(np.maximum.reduceat(in_square, starts), n_members))
            if not keep:
                # Of the pooled members with one score only the first stays.
                pooled = np.flatnonzero(n)
                report = np.repeat(np.arange(len(reports)), n_members)[pooled]
                score = keys(least(squares, first)[pooled])
                order = np.lexsort((latest[place[pooled]], score, report))
                same = (np.diff(report[order]) == 0) & (np.diff(score[order]) == 0)
                n[pooled[order[1:][same]]] = 0
            sums[:, reports] = [np.add.reduceat(x, starts) for x in (n, n * lon[place], n * lat[place])]
        of_report = pa.StructArray.from_arrays([pa.array(x) for x in sums], ["n", "lon", "lat"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n_reports))), pa.int32()), of_report)

    places = F.transform(matches, lambda m: F.struct(
        m["lonlat"].alias("lonlat"), grid_square(m["lon_e4"], m["lat_e4"]).alias("square"),
        m["lon_e4"].cast("long").alias("lon"), m["lat_e4"].cast("long").alias("lat")))
    return F.arrow_udf(of_batch, "array<struct<n:bigint,lon:bigint,lat:bigint>>")(scrsrp, entries, matches["fps"], places)


def densest_of_groups(groups: DataFrame, keys: list[str], ties: str) -> DataFrame:
    """``densest_grid`` for reports that share their matches. ``groups`` has ``reports``, an
    array of (key, scrsrp, entries) with the ``keys`` columns in key, and ``matches`` as
    ``deciding_sets`` finds them."""
    sums = _group_sums(F.col("reports.scrsrp"), F.col("reports.entries"), F.col("matches"), ties)
    each = groups.select(F.explode(F.arrays_zip(F.col("reports.key").alias("key"), sums.alias("sums"))).alias("report"))
    return _answers(each.select("report.key.*", "report.sums"), keys, F.col("sums"))


def answer_columns(keys: list[str]) -> list[Column]:
    """keys, est_lon, est_lat and the 'lon-lat' location text ('' when the
    report has no match)."""
    loc = F.concat(e4_text(F.col("est_lon_e4")), F.lit("-"), e4_text(F.col("est_lat_e4")))
    return [
        *[F.col(k) for k in keys],
        (F.col("est_lon_e4") / F.lit(10000.0)).alias("est_lon"),
        (F.col("est_lat_e4") / F.lit(10000.0)).alias("est_lat"),
        F.coalesce(loc, F.lit("")).alias("location"),
    ]
