"""Benchmark decontamination: find training documents that contain passages of
test items.

Every run of ``window`` consecutive item words (a shorter item is one run) is a
window. The distinct windows of all items form a hash set that is broadcast;
each document's windows are looked up in it, and a hit is verified word by
word, so a hash collision never marks a document. Only hits are grouped and
shuffled, never text. A set of more than ``MAX_BROADCAST_WINDOWS`` windows is
broadcast in parts of about that size, one after the other, and the documents are
scanned once for each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellprint.llm.store import saved
from cellprint.llm.words import alnum_words, covered_words, window_hash

WINDOW = 10
#: Windows sent to every executor at once (about 250 bytes a window).
MAX_BROADCAST_WINDOWS = 200_000


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text",
                 window: int = WINDOW) -> DataFrame:
    """Distinct windows: win_len, win_hash, win_words and win_items (the ids,
    as text, of all items holding the window)."""
    words = items.select(F.col(item_id).cast("string").alias("item"), alnum_words(F.col(text)).alias("w"))
    size = F.least(F.lit(window), F.size("w"))
    hashed = F.coalesce(*[F.when(F.col("win_len") == n, window_hash(F.col("win_words"), F.lit(0), n))
                          for n in range(1, window + 1)])
    return (
        words.where(F.size("w") > 0)
        .select("item", "w", size.alias("win_len"),
                F.explode(F.sequence(F.lit(1), F.size("w") - size + 1)).alias("at"))
        .select("item", "win_len", F.expr("slice(w, at, win_len)").alias("win_words"))
        .groupBy("win_len", "win_words")
        .agg(F.collect_set("item").alias("win_items"))
        .withColumn("win_hash", hashed)
    )


def find_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       window: int = WINDOW) -> DataFrame:
    """One row per document: its id, n_words, n_hit (words inside any occurrence
    of a window), n_items and item_ids (items with an occurring window, as
    text, sorted).

    Null and word-less texts have no words and no hits; word-less items have no
    window. Repeated items share their windows and each is reported. Rows that
    share an id (null included) are one document with the hits of all of them
    and the largest n_words. Other columns are ignored.
    """
    windows = item_windows(items, item_id, item_text, window)
    # At most `window` rows: the lengths of the items' windows.
    sizes = {r["win_len"]: r["n"] for r in windows.groupBy("win_len").agg(F.count("*").alias("n")).collect()}
    parts = max(1, -(-sum(sizes.values()) // MAX_BROADCAST_WINDOWS))
    words = docs.select(F.col(doc_id).alias("id"), alnum_words(F.col(text)).alias("w"))
    at = F.col("at")
    # Each word position is a row only inside the scan stage: positions without
    # a hit are dropped right after the lookup, and so are the words of the others,
    # which the aggregate would otherwise hold once per hit. Position 0 stays, so
    # every document reaches the result.
    places = words.select("id", "w", F.posexplode_outer("w").alias("at", "word")).select(
        "id", "w", "at", F.inline(F.array(*[
            F.struct(F.lit(n).alias("len"), window_hash(F.col("w"), at, n).alias("hash"))
            for n in sorted(sizes) or [window]])))
    scans = [
        places.join(F.broadcast(windows.where(F.pmod("win_hash", F.lit(parts)) == part)),
                    (F.col("hash") == F.col("win_hash")) & (F.col("len") == F.col("win_len"))
                    & (F.expr("slice(w, at + 1, len)") == F.col("win_words")), "left")
        .where(F.col("win_hash").isNotNull() | at.isNull() | (at == 0))
        .select("id", F.size("w").alias("size"), F.when(F.col("win_hash").isNotNull(), F.struct("at", "len")).alias("span"),
                "win_items")
        for part in range(parts)]
    if parts > 1:  # so that executors hold one part at a time
        scans = [saved(scan, "window-hits") for scan in scans]
    return (
        reduce(DataFrame.unionByName, scans)
        .groupBy(F.col("id").alias(doc_id))
        .agg(
            F.max("size").cast("long").alias("n_words"),
            F.sort_array(F.collect_set("span")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("win_items")))).alias("item_ids"),
        )
        .select(doc_id, "n_words", covered_words(F.col("spans")).alias("n_hit"),
                F.size("item_ids").cast("long").alias("n_items"), "item_ids")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                      text: str = "text", **options) -> DataFrame:
    """The documents without any test-item window, all columns unchanged. Each row
    is judged by its own text, also where ids are null or shared."""
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("mark"))
    keyed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), key.alias("key"))
    found = find_contamination(keyed, items, "key", "text", **options)
    bad = found.where("n_hit > 0").select(F.col("key").alias("bad"))
    return keyed.select("row", "key").join(bad, F.col("key") == F.col("bad"), "left_anti").select("row.*")
