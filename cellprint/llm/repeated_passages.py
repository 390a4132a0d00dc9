"""Removal of passages that occur more than once in a corpus.

A passage is any string of PASSAGE bytes that starts at two places, in one
document or in two. Ordering all suffixes of the corpus would put equal
passages next to each other, but a full suffix array is far more order than
needed: only suffixes equal through PASSAGE bytes matter. So suffixes are
grouped digit by digit, most significant first, and only groups with more than
one member go on. The digits are the texts of DEPTHS bytes, each longer than
the one before; after the last one equal groups are exactly the repeated
passages.

To keep the first digits from needing a row per byte, neighbouring suffixes
travel together: the digit of a suffix is the smallest-hashed string of that
depth inside its passage, which neighbours share, so a run of suffixes with one
digit is one row. Runs whose whole text also occurs elsewhere are settled at
once; one of each is passed on for the sake of the others in its group, with
all runs that are not settled. Only those are looked at in the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellprint.llm.store import saved, saved_for_now

PASSAGE = 200
#: Bytes compared by each pass; the last one compares whole passages.
DEPTHS = (32, 128, 184, PASSAGE)
#: Longest string hashed directly; longer ones combine two that overlap.
HALF = 128
#: Bytes worked on together, small enough for the processor's cache.
CHUNK_BYTES = 1 << 16

_BYTE_HASHES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))
_MIX_TEXT = (np.uint64(0x94D049BB133111EB), np.uint64(0xD6E8FEB86659FD93))


def _mix(a: np.ndarray, b: np.ndarray, by: tuple[np.uint64, np.uint64] = _MIX) -> np.ndarray:
    """Hash of a pair of hashes."""
    x = a * by[0]
    x += b
    x ^= x >> np.uint64(29)
    x *= by[1]
    return x


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every window of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def suffix_runs(flat: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with one digit in texts laid end to end: the text's
    number, first and last start (in ``flat``), digit, hash of the run's whole
    text, and whether suffixes of the run may equal one another."""
    n = len(flat) - PASSAGE + 1
    if n <= 0:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    hashes, size, short = _BYTE_HASHES[flat], 1, None
    while size < HALF:
        hashes, size = _mix(hashes[:-size], hashes[size:]), 2 * size
        if size == depth:
            short = hashes
    reach = PASSAGE - depth + 1
    if short is None:
        short = _mix(hashes[:len(flat) - depth + 1], hashes[depth - HALF:])
    digit = _sliding(short, reach, np.minimum)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:n]
    start = np.flatnonzero(np.arange(n) <= ends[text] - PASSAGE)
    if not len(start):
        return suffix_runs(flat[:0], ends, depth)
    mine = digit[start]
    opens = np.concatenate(([True], (mine[1:] != mine[:-1]) | (start[1:] != start[:-1] + 1)))
    first = np.flatnonzero(opens)
    if np.diff(first, append=len(start)).max() > reach:  # repetitive text: keep runs short
        place = np.arange(len(start)) - np.repeat(first, np.diff(first, append=len(start)))
        first = np.flatnonzero(place % reach == 0)
    low, high = start[first], start[np.append(first[1:], len(start)) - 1]
    whole = _mix(*(_mix(hashes[x], hashes[x + PASSAGE - HALF], _MIX_TEXT) for x in (low, high)), _MIX_TEXT)
    # Equal suffixes of one run hold its digit at two places.
    lowest = _sliding(np.pad(digit, reach - 1), reach, np.maximum)
    held = np.flatnonzero(short == lowest)
    twice = np.concatenate(([0], np.cumsum(short[held[1:]] == short[held[:-1]]), [0]))
    a, b = np.searchsorted(held, low), np.searchsorted(held, high + reach)
    return text[low], low, high, digit[low], whole, (b - a > 1) & (twice[np.maximum(b - 1, 0)] > twice[a])


def _runs(segments: DataFrame, depth: int) -> DataFrame:
    """``suffix_runs`` of segments (doc, base, body), with starts in the document."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            body = batch.column(2)
            sizes = np.array([len(x) for x in body.to_pylist()], np.int64)
            parts = np.cumsum(sizes) // CHUNK_BYTES
            bounds = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
            for a, b in zip(bounds, bounds[1:]):
                part = batch.slice(a, b - a)
                ends = np.cumsum(sizes[a:b])
                flat = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8)
                text, low, high, digit, whole, own = suffix_runs(flat, ends, depth)
                shift = part.column(1).to_numpy() - (ends - sizes[a:b])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), pa.array((low + shift[text]).astype(np.int32)),
                     pa.array((high + shift[text]).astype(np.int32)), pa.array(digit.view(np.int64)),
                     pa.array(whole.view(np.int64)), pa.array(own)],
                    ["doc", "low", "high", "digit", "whole", "own"])

    kind = segments.schema["doc"].dataType.simpleString()
    return segments.select("doc", "base", "body").mapInArrow(
        of_batches, f"doc {kind}, low int, high int, digit bigint, whole bigint, own boolean")


def _pass(segments: DataFrame, depth: int) -> DataFrame:
    """Runs left after a pass: doc, low, high, settled (every suffix in it is
    repeated) and goes_on (the next pass must look at it)."""
    runs = _runs(segments, depth)
    groups = runs.groupBy("digit").agg(
        F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"), F.max("own").alias("any_own"),
    ).where("n > 1 OR any_own").select(F.col("digit").alias("of"), (F.expr("a <> b") | F.col("any_own")).alias("mixed"))
    grouped = runs.join(groups, F.col("digit") == F.col("of")).select(
        "doc", "low", "high", "digit", "whole", "mixed")
    with saved_for_now(grouped, "suffix-groups") as left:
        texts = left.where("mixed").groupBy(F.col("digit").alias("d"), F.col("whole").alias("w")).agg(
            F.count("*").alias("n"), F.min(F.struct("doc", "low")).alias("one"))
        return saved(
            left.join(texts, F.col("mixed") & (F.col("digit") == F.col("d")) & (F.col("whole") == F.col("w")), "left")
            .select("doc", "low", "high", (~F.col("mixed") | (F.col("n") > 1)).alias("settled"),
                    (F.col("mixed") & (F.struct("doc", "low") == F.col("one"))).alias("goes_on")), "suffix-runs")


def cut(body: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the passages that start in the runs (sorted), and the
    number of separate stretches removed."""
    kept, at, spans = [], 0, 0
    for low, high in runs:
        if low > at or not spans:
            kept.append(body[at:low])
            spans += 1
        at = max(at, high + PASSAGE)
    kept.append(body[at:])
    return b"".join(kept), spans


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """row (all columns), body (UTF-8 bytes) and doc, which tells texts apart
    even where ids are null or repeated."""
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.select(F.struct("*").alias("row"), body.alias("body"),
                       F.struct(F.col(doc_id).alias("id"), F.hash(body).alias("mark")).alias("doc"))


def changed_texts(keyed: DataFrame) -> DataFrame:
    """What removal leaves of each document (doc, body) that loses anything:
    doc, kept (bytes) and n_spans. Repeated rows give repeated results."""
    docs = keyed.select("doc", "body")
    found = _pass(docs.select("doc", F.lit(0).alias("base"), "body"), DEPTHS[0])
    touched = saved(docs.join(found.select("doc").distinct(), "doc", "left_semi"), "repeats")
    settled = found.where("settled")
    for depth in DEPTHS[1:]:
        piece = F.expr(f"substring(body, low + 1, high - low + {PASSAGE})")
        segments = found.where("goes_on").join(touched, "doc").select("doc", F.col("low").alias("base"), piece.alias("body"))
        found = _pass(segments, depth)
        settled = settled.unionByName(found.where("settled"))
    runs = settled.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("runs"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, found = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            kept, spans = zip(*[cut(b, [(r["low"], r["high"]) for r in x]) for b, x in zip(bodies, found)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, pa.int64())], ["doc", "kept", "n_spans"])

    kind = docs.schema["doc"].dataType.simpleString()
    return touched.join(runs, "doc").select("doc", "body", "runs").mapInArrow(
        of_batches, f"doc {kind}, kept binary, n_spans bigint")


def repeat_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: its id, n_bytes, n_removed, n_spans (separate
    stretches removed) and kept_sha256 of the bytes left.

    Null texts are empty. Texts shorter than a passage lose nothing. A repeated
    row repeats all its passages, so both lose them. Other columns are ignored.
    """
    keyed = _keyed(docs, doc_id, text)
    changed = changed_texts(keyed).select(
        "doc", "n_spans", F.length("kept").alias("n_kept"), F.sha2("kept", 256).alias("sha")).distinct()
    whole = keyed.select("doc", F.length("body").cast("long").alias("n_bytes"), F.sha2("body", 256).alias("whole_sha"))
    return whole.join(changed, "doc", "left").select(
        F.col("doc.id").alias(doc_id), "n_bytes",
        F.coalesce(F.col("n_bytes") - F.col("n_kept"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("sha", "whole_sha").alias("kept_sha256"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every repeated passage cut from their texts, all other
    columns unchanged. Bytes left of a character cut in half at an edge go where
    they form none; null texts stay null."""
    keyed = _keyed(docs, doc_id, text)
    changed = changed_texts(keyed).select("doc", "kept")

    def whole_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([x.decode("utf-8", "ignore") for x in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["of", "left"])

    kind = changed.schema["doc"].dataType.simpleString()
    changed = changed.mapInArrow(whole_characters, f"of {kind}, left string").groupBy("of").agg(
        F.first("left").alias("left"))
    old = F.col("row").getField(text)
    return keyed.select("row", "doc").join(changed, F.col("doc") == F.col("of"), "left").select(*[
        F.when(F.col("left").isNull() | old.isNull(), old).otherwise(F.col("left")).alias(c)
        if c == text else F.col("row").getField(c).alias(c) for c in docs.columns])
