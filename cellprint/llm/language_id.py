"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is
bound into one vector by permuting each letter's vector by its place in the run
and multiplying them; a text bundles (sums) the vectors of all its runs, and a
language prototype bundles the normalised vectors of its training texts. A text
gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vector length, and the seed of the letter vectors.
DIMENSIONS = 512
SEED = 7
#: Letters outside a-z share this many vectors by code point; place 0 is the
#: gap between words.
SYMBOLS = 256
#: About this many training texts are used of each language; a rarer one is learned from all of its texts.
MAX_TRAINING_TEXTS = 20_000
#: Labels beyond this many languages would make the prototypes unbounded.
MAX_LANGUAGES = 2_000
NO_LANGUAGE = "und"


def _letter_vectors() -> np.ndarray:
    """Letter vectors permuted for places 0, 1 and 2 of a run."""
    base = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(base, place, axis=1) for place in (2, 1, 0)])


def _symbols(text: str) -> np.ndarray:
    """Symbol of each character: letters by code point, runs of others as one gap."""
    lowered = text.lower()
    code = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    plain = (code >= 97) & (code <= 122)
    symbol = np.where(plain, code - 96, 0)
    if (high := np.flatnonzero(code > 127)).size:
        kinds, at = np.unique(code[high], return_inverse=True)
        letter = np.array([chr(k).isalpha() for k in kinds.tolist()])
        symbol[high] = np.where(letter, 27 + kinds * 31 % (SYMBOLS - 27), 0)[at]
    symbol = np.concatenate(([0], symbol, [0]))
    return symbol[np.concatenate(([True], (symbol[1:] != 0) | (symbol[:-1] != 0)))]


def profiles(texts: list[str | None], letters: np.ndarray) -> np.ndarray:
    """One unit vector per text; zero for a null text or one without letters."""
    found = np.zeros((len(texts), DIMENSIONS), np.float32)
    runs, counts, owner = [], [], []
    for i, text in enumerate(texts):
        s = _symbols(text or "")
        if s.any():
            run, n = np.unique((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], return_counts=True)
            runs.append(run), counts.append(n), owner.append(np.full(len(run), i))
    if not runs:
        return found
    kinds, at = np.unique(np.concatenate(runs), return_inverse=True)
    owners, n = np.concatenate(owner), np.concatenate(counts).astype(np.float32)
    step = 4096  # runs bound at a time, which bounds memory
    for low in range(0, len(kinds), step):
        part = kinds[low:low + step]
        bound = letters[0][part // SYMBOLS**2] * letters[1][part // SYMBOLS % SYMBOLS] * letters[2][part % SYMBOLS]
        inside = (at >= low) & (at < low + step)
        tally = np.zeros((len(texts), len(part)), np.float32)
        tally[owners[inside], at[inside] - low] = n[inside]
        found += tally @ bound
    length = np.linalg.norm(found, axis=1, keepdims=True)
    return found / np.where(length > 0, length, 1)


def train_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang",
                     max_texts: int = MAX_TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Unit prototype vector of every language among the labelled documents.

    Rows with a null label or text are skipped. Of a language with more than
    ``max_texts`` rows a fixed pseudo-random share of about that many is used,
    picked by text, and at least one text.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    place = F.pmod(F.xxhash64("text"), F.lit(10**9))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min(place).alias("least")).limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages among the labels")
    if large := [(r["lang"], max(r["least"], 10**9 * max_texts // r["n"])) for r in sizes if r["n"] > max_texts]:
        shares = docs.sparkSession.createDataFrame(large, "of string, last long")
        rows = rows.join(F.broadcast(shares), F.col("lang") == F.col("of"), "left").where(
            F.col("last").isNull() | (place <= F.col("last"))).select("text", "lang")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = _letter_vectors(), {}
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                for name, v in zip(part.column(1).to_pylist(), profiles(part.column(0).to_pylist(), letters)):
                    sums[name] = sums.get(name, 0) + v.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "v"])

    sums = (
        rows.mapInArrow(bundle, "lang string, v array<double>")
        .select("lang", F.posexplode("v").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "x"))).alias("v"))
        .select("lang", "v.x").orderBy("lang").collect()
    )
    vectors = {r["lang"]: np.array(r["x"]) for r in sums}
    return {k: (v / n).astype(np.float32) for k, v in vectors.items() if (n := np.linalg.norm(v)) > 0}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """All columns of the documents with lang_pred and score (cosine with the
    chosen prototype, 0 to 1) added, replacing columns of these names.

    A null text, a text without letters, and every text when there are no
    prototypes get 'und' and score 0. Equal cosines go to the first language in
    alphabetical order.
    """
    names = sorted(prototypes)
    matrix = np.stack([prototypes[n] for n in names]).T if names else np.zeros((DIMENSIONS, 0), np.float32)
    kept = docs.drop("lang_pred", "score")
    at = kept.columns.index(text)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letter_vectors()
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                vectors = profiles(part.column(at).to_pylist(), letters)
                cosines = vectors @ matrix if names else np.zeros((len(vectors), 1), np.float32)
                best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), -1) if names else np.full(len(vectors), -1)
                score = np.where(best >= 0, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([names[b] if b >= 0 else NO_LANGUAGE for b in best]), pa.array(score)],
                    [*part.schema.names, "lang_pred", "score"])

    out = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return kept.mapInArrow(label, out)
