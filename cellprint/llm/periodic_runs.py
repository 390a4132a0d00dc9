"""Periodic runs: stretches of a text in which the same few words come again and
again, such as "buy now buy now buy now buy now".

A run of period ``q`` equals itself moved by ``q`` words, so it lies on the
diagonal of lag ``q`` when the text is compared with itself. A run of at least
``COPIES`` periods matches itself over at least ``COPIES - 1`` of them. That
overlap is guaranteed, so its word sequences of that length (the seeds) occur
again exactly ``q`` words later and not in between: equal neighbours in an index
of the seeds are enough, however often one occurs. Periods are searched in
octaves, each with the seed length that its shortest period guarantees.

Each seed is extended along its diagonal to both sides. Seeds that a longer
extension of the same lag has already covered are skipped, so that work grows
with the length of a text, not with the number of its repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run holds at least so many periods ...
COPIES = 4
#: ... and at least so many words.
MIN_WORDS = 6

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers that are equal where both values are."""
    return np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]


def _extent(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """First and last place (exclusive) around ``at`` from where on words equal
    those ``lag`` later without a break."""
    low, high, step = at, at, 64
    while low > 0:
        back = max(0, low - step)
        other = np.flatnonzero(words[back:low] != words[back + lag:low + lag])
        low, step = (back + other[-1] + 1, 0) if len(other) else (back, 2 * step)
        if not step:
            break
    step = 64
    while high + lag < len(words):
        far = min(len(words) - lag, high + step)
        other = np.flatnonzero(words[high:far] != words[high + lag:far + lag])
        high, step = (high + other[0], 0) if len(other) else (far, 2 * step)
        if not step:
            break
    return int(low), int(high)


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of numbered words, sorted. The period
    is the smallest, and no neighbouring word continues it."""
    runs: list[tuple[int, int, int]] = []
    octave = 1
    # ``same`` numbers the sequences of ``size`` words from each place on.
    same, size = words, 1
    while len(words) >= max(MIN_WORDS, COPIES * octave):
        # Every run of these periods, octave to 2 * octave - 1, overlaps itself by so much.
        seed = max(MIN_WORDS - (2 * octave - 1), (COPIES - 1) * octave)
        while 2 * size <= seed:
            same, size = _joined(same[:-size], same[size:]), 2 * size
        seeds = _joined(same[:len(words) - seed + 1], same[seed - size:]) if seed > size else same
        order = np.argsort(seeds, kind="stable")
        again = seeds[order[1:]] == seeds[order[:-1]]
        if not again.any():
            break  # longer sequences do not occur twice either
        first, lag = order[:-1][again], np.diff(order)[again]
        near = (lag >= octave) & (lag < 2 * octave)
        by_place = np.lexsort((first[near], lag[near]))
        first, lag = first[near][by_place], lag[near][by_place]
        # Neighbouring seeds of one lag lie on one stretch.
        opens = np.concatenate(([True], (np.diff(first) != 1) | (np.diff(lag) != 0)))[:len(first)]
        covered, of = 0, 0
        for at, q in zip(first[opens].tolist(), lag[opens].tolist()):
            if q == of and at < covered:
                continue
            low, covered = _extent(words, at, q)
            of = q
            if covered - low + q >= max(MIN_WORDS, COPIES * q):
                runs.append((low, covered - low + q, q))
        octave *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def find_in_text(text: str | None) -> tuple[list[dict[str, int]], str]:
    """Runs of a text and its words, joined by spaces, with each run cut down to
    its first period."""
    words = (text or "").encode().split()  # at ASCII white space
    numbers: dict[bytes, int] = {}
    runs = periodic_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [w for w, dropped in zip(words, np.cumsum(edges).tolist()) if not dropped]
    return [dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(words).decode()


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of the documents with ``runs``, sorted by start and period, and
    ``collapsed``, the text with each run cut down to its first period. Columns
    of these names are replaced.

    Words stand between ASCII white space, and runs are given in words from 0.
    Null, empty and white-space texts have no runs and collapse to ''. Long texts
    are searched whole; time grows with their length times the number of octaves
    in which anything repeats. Repeated rows give equal results.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.col(text).alias("text"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(kept)])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in batches:
            found = [find_in_text(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([r for r, _ in found], kind), pa.array([t for _, t in found], pa.string())],
                [*batch.schema.names[1:], "runs", "collapsed"])

    out = rows.drop("text").withColumn("runs", F.lit(None).cast(_RUNS)).withColumn("collapsed", F.lit(""))
    return rows.mapInArrow(of_batches, out.schema).toDF(*kept, "runs", "collapsed")
