"""Near-duplicates by the similarity of their word shingles.

Two texts are linked when the shingles they share make up at least a given share
of all shingles they have. Candidates come from min-max hashing: each hash
function orders all shingles, and a text keeps its first and its last one. Both
agree between two texts as often as the texts are similar, so one evaluation
gives two values. They are put together in bands of VALUES; texts with one band
in common are candidates. With BANDS bands, two texts that are 85 % alike share
none in about one of ten billion cases.

Texts with equal shingles form a class, and only classes are compared. Where many
classes share a band, they are not paired with each other: each is first compared
with the most central class of its bands, which already connects most groups.
What is left are bands whose classes are not all connected yet. There, only the
members outside the largest connected part are paired with the others, each pair
in its first common band, and only if their sketches (a few bits of each value)
are about as alike as those of similar texts. Every link is confirmed on the full
sets of shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellprint.llm.components import components
from cellprint.llm.store import saved

SHINGLE_WORDS = 5
#: Smallest share of common shingles, in percent.
MIN_PERCENT = 85
BANDS = 48
#: Values of a band: the first and the last shingle of half as many hash functions.
VALUES = 6
#: Bits of each value that go into the sketch.
SKETCH_BITS = 4
#: Most bits in which the sketches of similar texts differ. Texts that are 85 %
#: alike differ in 86 on average, and in more than this in one of 100 million cases.
MAX_SKETCH_BITS = 165
#: Text worked on together, small enough for the processor's cache.
CHUNK_BYTES = 1 << 17

_RANDOM = np.random.default_rng(12)


def _odd(*shape: int) -> np.ndarray:
    return _RANDOM.integers(0, 1 << 63, shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


#: Value of each byte, upper-case ASCII letters like lower-case ones.
_BYTES = _odd(256)
_BYTES[65:91] = _BYTES[97:123]
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = int(_odd(1)[0])
_MIX = _odd(3)
_HASHES = _odd(BANDS, VALUES // 2, 2)
_BAND = _odd(VALUES)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of ``x``."""
    x = x * _MIX[0]
    x ^= x >> np.uint64(32)
    x *= _MIX[1]
    x ^= x >> np.uint64(29)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word between ASCII white space."""
    white = _WHITE[flat]
    edges = np.flatnonzero(np.diff(white, prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    # The hash of a word is a polynomial of its bytes, wherever it stands.
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTES[flat] * _powers(_BASE, len(flat)))))
    back = _powers(pow(_BASE, -1, 1 << 64), len(flat) + 1)
    return start, _mixed((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def shingle_sets(bodies: list[bytes], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of the word shingles of each text; of a text with
    fewer words, the hash of all its words."""
    ends = np.cumsum([len(b) + 1 for b in bodies])
    start, words = word_hashes(np.frombuffer(b" ".join([*bodies, b""]), np.uint8))
    upto = np.searchsorted(start, ends)
    weights = _powers(int(_MIX[2]), size + 1)[1:]
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    shingles = _mixed(sum((padded[k:k + len(words)] * weights[k] for k in range(size)), np.uint64(0)))
    sets = []
    for low, high in zip([0, *upto.tolist()], upto.tolist()):
        if 0 < high - low < size:
            sets.append(_mixed(np.array([(words[low:high] * weights[:high - low]).sum()], np.uint64)))
        else:
            sets.append(np.unique(shingles[low:max(low, high - size + 1)]))
    return sets


def signature(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the bands and sketch of each set; none may be empty."""
    flat = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.empty((len(sets), BANDS), np.uint64)
    bits = np.zeros((len(sets), -(-BANDS * VALUES * SKETCH_BITS // 64)), np.uint64)
    at = 0
    for band, functions in enumerate(_HASHES):
        key = np.full(len(sets), band, np.uint64)
        for k, (a, b) in enumerate(functions):
            order = flat * a + b
            for value, weight in zip((np.minimum.reduceat(order, first), np.maximum.reduceat(order, first)), _BAND[2 * k:]):
                key += value * weight
                bits[:, at // 64] |= (value & np.uint64(2 ** SKETCH_BITS - 1)) << np.uint64(at % 64)
                at += SKETCH_BITS
        keys[:, band] = _mixed(key)
    return keys.view(np.int64), bits.view(np.int64)


def _digest(shingles: np.ndarray) -> bytes | None:
    """128 bits that name a set; None for the empty one."""
    if len(shingles):
        return np.array([_mixed(shingles).sum(), _mixed(shingles ^ _MIX[2]).sum()], np.uint64).tobytes()


def _mapped(rows: DataFrame, shingle_words: int, columns: str,
            describe: Callable[[pa.Array, list[bytes], list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """Rows of two columns, the second a text in UTF-8, turned into ``columns`` by
    ``describe``, which takes the first column, the texts and their sets."""
    names = [c.split()[0] for c in columns.split(", ")]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = [b or b"" for b in batch.column(1).to_pylist()]
            part = np.cumsum([len(b) for b in bodies]) // CHUNK_BYTES
            bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
            for low, high in zip(bounds, bounds[1:]):
                texts = bodies[low:high]
                described = describe(batch.column(0).slice(low, high - low), texts, shingle_sets(texts, shingle_words))
                yield pa.RecordBatch.from_arrays(described, names)

    return rows.mapInArrow(of_batches, columns)


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (id, body) as id, n_shingles, cls (digest of the set), bands and
    sketch; the last three are null where there are no words."""
    def describe(ids: pa.Array, texts: list[bytes], sets: list[np.ndarray]) -> list[pa.Array]:
        full = [s for s in sets if len(s)]
        found = [iter(x) for x in (signature(full) if full else ([], []))]
        signed = [pa.array([next(x) if len(s) else None for s in sets], pa.list_(pa.int64())) for x in found]
        return [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_digest, sets), pa.binary()), *signed]

    kind = docs.schema["id"].dataType.simpleString()
    return _mapped(docs.select("id", "body"), shingle_words,
                   f"id {kind}, n_shingles bigint, cls binary, bands array<bigint>, sketch array<bigint>", describe)


def class_sets(docs: DataFrame, classes: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The sets (cls, shingles) of some classes (column cls). One text of each is
    looked up in the documents, so that no other set is stored or shuffled."""
    texts = _mapped(docs.select(F.lit(None).cast("binary"), "body"), shingle_words, "of binary, body binary",
                    lambda _, texts, sets: [pa.array(map(_digest, sets), pa.binary()), pa.array(texts, pa.binary())])
    one = texts.join(classes.select("cls").distinct(), F.col("of") == F.col("cls"), "left_semi").groupBy("of").agg(
        F.first("body").alias("body"))
    return _mapped(one, shingle_words, "cls binary, shingles array<bigint>", lambda cls, _, sets: [
        cls, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))])


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs of classes (a, b) whose sets are similar enough."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= min_percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def similar_links(signed: DataFrame, docs: DataFrame, min_percent: int = MIN_PERCENT,
                  shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Links (a, b) between similar classes of the signed documents, enough to connect all that are
    connected: no component would change with the links left out."""
    classes = signed.where("cls IS NOT NULL").groupBy("cls").agg(F.first("bands").alias("bands"))
    banded = classes.select("cls", F.explode("bands").alias("band"))
    common = banded.groupBy(F.col("band").alias("shared")).agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(banded.join(common, F.col("band") == F.col("shared")).select("cls", "band", "n"), "bands")
    # The class that shares most is compared with all others of its bands.
    weights = shared.groupBy(F.col("cls").alias("of")).agg(F.sum("n").alias("weight"))
    weighted = shared.join(weights, F.col("cls") == F.col("of")).select("cls", "band", F.struct("weight", "cls").alias("w"))
    centres = weighted.groupBy(F.col("band").alias("in")).agg(F.max("w").alias("centre"))
    stars = weighted.join(centres, F.col("band") == F.col("in")).groupBy(F.col("cls").alias("a")).agg(
        F.max("centre").alias("c")).select("a", F.col("c.cls").alias("b")).where("a <> b")
    sets = saved(class_sets(docs, shared, shingle_words), "sets")
    links = saved(_confirmed(stars, sets, min_percent), "links")

    parts = components(links)
    placed = saved(shared.join(parts, F.col("cls") == F.col("node"), "left").select(
        "band", "cls", F.coalesce("root", "cls").alias("part")), "placed")
    sizes = placed.groupBy(F.col("band").alias("in"), "part").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("in").agg(F.max(F.struct("n", "part")).alias("most"), F.count("*").alias("parts")).where(
        "parts > 1").select("in", F.col("most.part").alias("largest"))
    split = placed.join(largest, F.col("band") == F.col("in")).select("band", "cls", "part", "largest")
    signs = signed.join(split.select(F.col("cls").alias("of")).distinct(), F.col("cls") == F.col("of"), "left_semi").groupBy(
        F.col("cls").alias("of")).agg(F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    split = saved(split.join(signs, F.col("cls") == F.col("of")).drop("of"), "split")
    x, y = split.where("part <> largest").alias("x"), split.alias("y")
    differing = sum(F.bit_count(F.get("x.sketch", F.lit(i)).bitwiseXOR(F.get("y.sketch", F.lit(i))))
                    for i in range(-(-BANDS * VALUES * SKETCH_BITS // 64)))
    first_common = F.coalesce(*[F.when(F.get("x.bands", F.lit(i)) == F.get("y.bands", F.lit(i)), F.get("x.bands", F.lit(i)))
                                for i in range(BANDS)])
    # Of two members outside the largest part, the smaller one is paired with the other.
    once = (F.col("y.part") == F.col("y.largest")) | (F.col("x.cls") < F.col("y.cls"))
    pairs = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.part") != F.col("y.part")) & once
                   & (differing <= MAX_SKETCH_BITS) & (first_common == F.col("x.band")))
    pairs = pairs.select(F.col("x.cls").alias("a"), F.col("y.cls").alias("b")).distinct()
    return links.unionByName(_confirmed(saved(pairs, "pairs"), sets, min_percent))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_percent: int = MIN_PERCENT,
                   shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document row: its id, n_shingles (distinct), component_id, the
    smallest id that links lead to, itself included, and kept, true for the row
    that names its component.

    A-Z count as a-z, and words stand between ASCII white space. A text with
    fewer words than a shingle is one shingle. Null texts and texts without
    words have none and are linked with nothing. Repeated rows get equal
    results; null ids never name a component unless it has no other id. Long
    texts are read whole. Other columns are ignored.
    """
    if not 85 <= min_percent <= 100:
        raise ValueError("the bands find texts that are 85 to 100 percent alike")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("body"))
    signed = saved(signatures(rows, shingle_words), "signatures")
    firsts = signed.where("cls IS NOT NULL").groupBy("cls").agg(F.min("id").alias("first"))
    linked = firsts.join(components(similar_links(signed, rows, min_percent, shingle_words)), F.col("cls") == F.col("node"))
    named = linked.groupBy(F.col("root").alias("named")).agg(F.min("first").alias("group_id"))
    of_linked = linked.join(named, F.col("root") == F.col("named")).select(F.col("node").alias("linked"), "group_id")
    of_class = firsts.join(of_linked, F.col("cls") == F.col("linked"), "left").select(
        F.col("cls").alias("of"), F.coalesce("group_id", "first").alias("group_id"))
    component = F.when(F.col("cls").isNull(), F.col("id")).otherwise(F.col("group_id"))
    return signed.select("id", "cls", "n_shingles").join(
        of_class, F.col("cls") == F.col("of"), "left").select(
        F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
