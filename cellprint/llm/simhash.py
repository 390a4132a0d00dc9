"""SimHash near-duplicate detection.

Each text gets a 64-bit fingerprint: bit by bit the majority over the hashes of
its word shingles. Two texts are linked when their fingerprints differ in few
bits, and linked texts form one component.

Links come from a byte-position index. Fingerprints at most ``d`` bits apart
differ in at most ``d`` of their eight bytes, so they share at least ``8 - d``
bytes at equal positions. A list per single shared byte would hold 1/256 of the
corpus, so lists are keyed by every choice of that guaranteed number of byte
positions with their values. Within a list the shared bytes of a pair are
tallied; the pair is kept once, in the list of its first shared positions, and
verified by counting differing bits. Copies share a fingerprint and enter the
index once.

Every table joined here grows with the corpus. Merge joins keep them all on the
executors, where a broadcast would first gather one in the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellprint.llm.components import components
from cellprint.llm.store import saved

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(k)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document row: its id and fp, the fingerprint as a long."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("body"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fp"])

    out = rows.select("id", F.lit(0).cast("long").alias("fp")).schema
    return rows.mapInArrow(of_batches, out)


def masked(fp: Column, positions: tuple[int, ...]) -> Column:
    """The fingerprint with all bytes but those at ``positions`` cleared."""
    mask = sum(0xFF << 8 * p for p in positions)
    return fp.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long"))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints (column fp) that differ in
    at most ``max_bits`` bits, each pair once."""
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be between 0 and 7: one shared byte is needed")
    choices = list(combinations(range(8), 8 - max_bits))
    index = prints.select("fp", F.inline(F.array(*[
        F.struct(F.lit(c).alias("choice"), masked(F.col("fp"), p).alias("bytes"))
        for c, p in enumerate(choices)])))
    differ = F.col("l.fp").bitwiseXOR(F.col("r.fp"))
    shared = sum((F.when(masked(differ, (p,)) == 0, 1 << p).otherwise(0) for p in range(8)), F.lit(0))
    # For each set of shared positions, the choice made of its first ones.
    first = [next((c for c, p in enumerate(choices) if list(p) == [i for i in range(8) if s >> i & 1][:len(p)]), -1)
             for s in range(256)]
    return (
        index.alias("l").join(
            index.alias("r").hint("merge"),
            (F.col("l.choice") == F.col("r.choice")) & (F.col("l.bytes") == F.col("r.bytes"))
            & (F.col("l.fp") < F.col("r.fp")) & (F.bit_count(differ) <= max_bits)
            & (F.get(F.lit(first), shared) == F.col("l.choice")))
        .select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b"))
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document row: its id, fingerprint (16 hex digits) and
    component_id, the smallest id that links of at most ``max_bits`` differing
    bits lead to, itself included.

    Null, empty and white-space texts have fingerprint zero and are linked like
    any other. Texts shorter than a shingle are one shingle. Repeated rows get
    equal results; null ids never name a component unless it has no other id.
    Other columns are ignored.
    """
    prints = saved(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = components(near_links(prints.select("fp").distinct(), max_bits))
    linked = firsts.join(roots.hint("merge"), F.col("fp") == F.col("node")).select("fp", "root", "first_id")
    named = linked.groupBy(F.col("root").alias("named")).agg(F.min("first_id").alias("group_id"))
    of_linked = linked.join(named.hint("merge"), F.col("root") == F.col("named")).select(F.col("fp").alias("linked_fp"), "group_id")
    by_print = firsts.join(of_linked.hint("merge"), F.col("fp") == F.col("linked_fp"), "left").select(
        F.col("fp").alias("of_fp"), F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(by_print.hint("merge"), F.col("fp") == F.col("of_fp"), "left").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of each group of near-duplicates, all columns unchanged.

    The smallest id stays; of different texts with that id the one with the
    smallest hash, and any one of rows with equal id and text. A null id comes
    after all others.
    """
    body = F.col(text)
    key = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.xxhash64(body).alias("mark"))
    keyed = docs.select(F.struct("*").alias("row"), body.alias("body"), key.alias("key"))
    first = F.col("key") == F.col("component_id")
    # Keys that do not stay, or stay once of several rows; all other rows stay as they are.
    copies = saved(
        near_duplicates(keyed, "key", "body", **options).groupBy("key", "component_id").agg(F.count("*").alias("n"))
        .where(~first | (F.col("n") > 1)).select(F.col("key").alias("of"), first.alias("first")), "copies")
    rows, same = keyed.select("row", "key"), F.col("key") == F.col("of")
    once = rows.join(copies.where("first").hint("merge"), same, "left_semi").dropDuplicates(["key"])
    return rows.join(copies.hint("merge"), same, "left_anti").unionByName(once).select("row.*")
