"""Signal similarity between a report and a fingerprint.

A report is the vector [serving strength, strength of each heard neighbour]; a
fingerprint gives the expected value of each. The score is their Euclidean
distance: 0 for an exact match, larger for less alike. Single pairs are scored by
a higher-order column expression; ``similarities`` scores a report against all
fingerprints of its matches at once, which takes a small part of that time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance returned for vectors of different lengths (the largest double).
UNEQUAL_LENGTH_DISTANCE = 1.7976931348623157e308


def euclidean(x: Column, y: Column) -> Column:
    """sqrt(sum (x_i - y_i)^2) of two double arrays; the largest double when
    their lengths differ."""
    sq = F.aggregate(
        F.zip_with(x, y, lambda a, b: F.pow(a - b, 2)), F.lit(0.0), lambda acc, v: acc + v
    )
    return F.when(F.size(x) != F.size(y), F.lit(UNEQUAL_LENGTH_DISTANCE)).otherwise(F.sqrt(sq))


def similarity(scrsrp: Column, fp_scrsrp: Column, neighbours: Column, fp_map: Column) -> Column:
    """Distance between a report and a fingerprint.

    ``neighbours`` is the report's array<struct<ncci, ncrsrp, n>>: an entry
    carried by ``n`` rows counts ``n`` times; ``fp_map`` maps neighbour id to
    expected strength. A neighbour missing from the map contributes
    (ncrsrp - 0)^2, which never happens after the containment match. Any null
    strength gives a null score.
    """
    start = F.pow(scrsrp - fp_scrsrp, 2)
    sq = F.aggregate(
        neighbours,
        start,
        lambda acc, e: acc
        + e["n"].cast("double") * F.pow(e["ncrsrp"] - F.coalesce(fp_map[e["ncci"]], F.lit(0.0)), 2),
    )
    return F.sqrt(sq)


#: Pairs of a report and a fingerprint that are scored in one step.
PAIRS_AT_ONCE = 50_000
#: Scores are compared after rounding to so many decimals.
SCORE_DECIMALS = 6


def report_entries(neighbours: Column, ids: Column) -> Column:
    """The neighbours of a report as ``similarities`` takes them: the place of each in
    ``ids``, the report's distinct neighbour ids, its strength and number of copies."""
    return F.transform(neighbours, lambda n: F.struct(
        F.coalesce(F.array_position(ids, n["ncci"]), F.lit(0)).cast("long").alias("at"),
        n["ncrsrp"].cast("double").alias("strength"), n["n"].cast("double").alias("copies")))


def similarities(scrsrp: Column, entries: Column, fps: Column, smallest: bool = False) -> Column:
    """``similarity`` of many reports to many fingerprints of the same neighbour ids.

    ``scrsrp`` and ``entries`` (see ``report_entries``) are arrays with one item per
    report. ``fps`` is an array, one item per position, of arrays of fingerprints, each
    an array of its serving strength and its strength for each id. For each report the
    result has an array of scores laid out as ``fps``; with ``smallest`` it has just the
    smallest score of each position. Missing scores are null."""
    return _per_position(scrsrp, entries, fps, smallest_scores() if smallest else None, "double")


def score_counts(scrsrp: Column, entries: Column, fps: Column) -> Column:
    """How many different scores each report has at each position; arguments as for
    ``similarities``. Scores that are missing count as one."""
    return _per_position(scrsrp, entries, fps, different_scores(), "bigint")


# The functions below give functions that run in tasks. Made anew, they travel to the
# tasks whole, so that these need not have the library. Nothing loops over sets or
# reports: most sets have few of them.

def smallest_scores() -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from squared scores and the place at which each position starts to the
    smallest score at each position."""
    return lambda squares, first: np.sqrt(np.fmin.reduceat(squares, first))  # passes over missing scores


def score_keys() -> Callable[[np.ndarray], np.ndarray]:
    """A function from scores to numbers that are equal for equal scores, missing ones too."""
    scale = 10.0 ** SCORE_DECIMALS
    return lambda scores: np.nan_to_num(np.floor(scores * scale + 0.5), nan=-1.0)


def different_scores() -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """As ``smallest_scores``, for the number of different scores at each position."""
    keys = score_keys()

    def different(squares: np.ndarray, first: np.ndarray) -> np.ndarray:
        sizes = np.diff(first, append=len(squares))
        counts = np.ones(len(first), np.int64)
        several = sizes > 1
        position = np.repeat(np.arange(len(first)), np.where(several, sizes, 0))
        score = keys(np.sqrt(squares[np.repeat(several, sizes)]))
        order = np.lexsort((score, position))
        score = score[order]
        new = (score[1:] != score[:-1]) & (position[1:] == position[:-1])
        return counts + np.bincount(position[1:][new], minlength=len(first))

    return different


def list_sizes() -> Callable[[pa.Array], np.ndarray]:
    """A function from an array of lists to their lengths, 0 for a missing one."""
    return lambda lists: pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def item_numbers() -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from the first item of some lists and their lengths to the numbers of all items."""
    return lambda first, sizes: np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def squared_scores() -> Callable[[pa.Array, pa.Array, pa.Array], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]:
    """A function from ``scrsrp``, ``entries`` and ``fps`` (see ``similarities``) to blocks of
    squared scores: the numbers of some reports among all, those of the positions that each
    meets, one report after the other, the squared scores of all their fingerprints, and the
    place at which each position starts. Reports without positions are left out."""
    at_once, sizes, items = PAIRS_AT_ONCE, list_sizes(), item_numbers()
    starts = lambda n: np.cumsum(n) - n
    numbers = lambda values: values.to_numpy(zero_copy_only=False)

    def blocks(scrsrp: pa.Array, entries: pa.Array, fps: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        entries, positions = entries.flatten(), fps.flatten()
        each = positions.flatten()
        n_entries, n_places, n_fps = sizes(entries), sizes(fps), sizes(positions)
        first_entry, first_place, first_fp, first_value = starts(n_entries), starts(n_places), starts(n_fps), starts(sizes(each))
        serving, values = numbers(scrsrp.flatten()), numbers(each.flatten())
        at, strength, copies = (numbers(x) for x in entries.flatten().flatten())
        upto = np.concatenate(([0], np.cumsum(n_fps)))
        fps_of_set = upto[first_place + n_places] - upto[first_place]
        set_of = np.repeat(np.arange(len(fps)), sizes(scrsrp))
        all_reports = np.flatnonzero(fps_of_set[set_of])
        block_of = np.cumsum(fps_of_set[set_of[all_reports]]) // at_once
        for reports in np.split(all_reports, np.flatnonzero(np.diff(block_of)) + 1) if len(all_reports) else []:
            of = set_of[reports]
            n = fps_of_set[of]
            value = first_value[items(upto[first_place[of]], n)]
            squares = (np.repeat(serving[reports], n) - values[value]) ** 2
            for i in range(n_entries[reports].max()):
                have = n_entries[reports] > i
                e = np.where(have, first_entry[reports] + i, 0)
                apart = values[value + np.repeat(np.where(have, at[e], 0), n)]
                apart -= np.repeat(np.where(have, strength[e], 0.0), n)
                apart *= apart
                apart *= np.repeat(np.where(have, copies[e], 0.0), n)
                squares += apart
            places = items(first_place[of], n_places[of])
            yield reports, places, squares, starts(n_fps[places])

    return blocks


def _per_position(
    scrsrp: Column, entries: Column, fps: Column, summary: Callable[[np.ndarray, np.ndarray], np.ndarray] | None, kind: str
) -> Column:
    """For each report an array with the ``summary`` of its squared scores at each
    position (see ``smallest_scores``), or all its scores without one."""
    blocks, sizes, items = squared_scores(), list_sizes(), item_numbers()

    def nested(sizes: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), values)

    def of_batch(scrsrp: pa.Array, entries: pa.Array, fps: pa.Array) -> pa.Array:
        found = [np.sqrt(squares) if summary is None else summary(squares, first)
                 for _, _, squares, first in blocks(scrsrp, entries, fps)]
        result = pa.array(np.concatenate(found or [np.zeros(0)]), pa.int64() if kind == "bigint" else pa.float64(), from_pandas=True)
        n_reports, n_places = sizes(scrsrp), sizes(fps)
        places_of_report = np.repeat(n_places, n_reports)
        if summary is None:
            first_place = np.repeat(np.cumsum(n_places) - n_places, n_reports)
            result = nested(sizes(fps.flatten())[items(first_place, places_of_report)], result)
        return nested(n_reports, nested(places_of_report, result))

    kinds = f"array<{kind}>" if summary else f"array<array<{kind}>>"
    return F.arrow_udf(of_batch, f"array<{kinds}>")(scrsrp, entries, fps)
