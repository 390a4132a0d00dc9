"""Licence scans by diagonal voting.

Templates are short licence phrases. Every pair of neighbouring document words
is hashed and joined to the template positions holding the same pair; a match
votes for the diagonal (document position minus template position). Votes are
counted per diagonal, neighbouring diagonals are merged so that an inserted or
missing word does not split a phrase, and a merged span counts when it covers
enough of its template. One edit costs a short phrase too many pairs for that,
so the words around each match are also compared with the phrase: it counts with
one word put in, missing or changed. The words that name a licence must be
there in either case. Word pairs are compared as words after the hash join,
so a phrase found whole on one diagonal is an exact consecutive occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellprint.llm.words import alnum_words, window_hash

#: Words hashed together.
GRAM = 2
#: Phrases that count wherever their words stand consecutively: (label, phrase).
BASE_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
#: Longer phrases that may carry small edits: (label, phrase).
EDITED_PHRASES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("gpl-notice", "licensed under the gnu general public license version"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
)
#: Words of the longer phrases that tell a licence from others, by label.
NAMING_WORDS = {
    "apache-2.0": "apache 2", "cc-by-nc": "cc by nc", "cc-by-sa": "cc by sa", "gpl-notice": "gnu", "mit": "mit",
    "mpl-2.0": "mozilla 2",
}
#: Diagonals this close belong to one span; spans must cover this share.
SLACK = 2
MIN_COVER = 0.8


def template_grams(spark: SparkSession, base: Sequence[tuple[str, str]],
                   edited: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per word pair of each template; size is fixed by the phrases."""
    rows = [
        (t, label, exact, len(words) - GRAM + 1, at, words[at:at + GRAM], words,
         [k for k, w in enumerate(words) if not exact and w in NAMING_WORDS.get(label, "").split()])
        for t, (label, phrase, exact) in enumerate(
            [(*p, True) for p in base] + [(*p, False) for p in edited])
        for words in [phrase.split()]
        for at in range(len(words) - GRAM + 1)
    ]
    grams = spark.createDataFrame(
        rows, "template int, label string, exact boolean, n_grams int, t_at int, gram array<string>, "
        "phrase array<string>, naming array<int>")
    return grams.withColumn("gram_hash", window_hash(F.col("gram"), F.lit(0), GRAM))


def one_edit_away(words: Column, start: Column) -> Column:
    """Whether the template's phrase stands at about ``start`` with at most one
    word put in, missing or changed, and with all its naming words."""
    n = F.size("phrase")
    # Each word becomes one character, its place in the phrase, or "@" if it has none.
    letter = lambda word: F.char(64 + F.coalesce(F.array_position("phrase", word), F.lit(0)))
    phrase = F.array_join(F.transform("phrase", letter), "")
    around = F.array_join(F.transform(F.sequence(start - 1, start + n), lambda at: letter(F.get(words, at))), "")
    # From the start with any length, or up to the end with any start.
    places = F.array(*[F.substring(around, first, n + more) for first, more in ((2, 0), (2, -1), (2, 1), (3, -1), (1, 1))])
    return F.exists(places, lambda p: (F.levenshtein(p, phrase) <= 1) & F.forall(
        "naming", lambda k: F.contains(p, letter(F.get("phrase", k)))))


def diagonal_votes(docs: DataFrame, doc_id: str, text: str, base: Sequence[tuple[str, str]],
                   edited: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per document, template and diagonal with votes: the template
    positions seen there, and near, whether a longer phrase stands there with at
    most one edit. Every document also has a row without template."""
    templates = F.broadcast(template_grams(docs.sparkSession, base, edited))
    words = docs.select(F.col(doc_id).alias("id"), alnum_words(F.col(text)).alias("w"))
    at = F.col("at")
    return (
        # Each word position is a row only inside the scan stage: positions
        # without a match are dropped right after the lookup.
        words.select("id", "w", F.posexplode_outer("w").alias("at", "word"))
        .withColumn("hash", window_hash(F.col("w"), at, GRAM))
        .join(templates, (F.col("hash") == F.col("gram_hash"))
              & (F.expr(f"slice(w, at + 1, {GRAM})") == F.col("gram")), "left")
        .where(F.col("gram_hash").isNotNull() | at.isNull() | (at == 0))
        # Only the word count goes on: votes must not carry their text into the aggregate.
        .select("id", "template", "label", "exact", "n_grams", "t_at", (at - F.col("t_at")).alias("diagonal"),
                F.size("w").alias("n_words"), "naming",
                F.when(~F.col("exact"), one_edit_away(F.col("w"), at - F.col("t_at"))).alias("near"))
        .groupBy("id", "template", "label", "exact", "n_grams", "naming", "diagonal")
        .agg(F.collect_set("t_at").alias("seen"), F.max("n_words").alias("n_words"), F.max("near").alias("near"))
    )


def license_spans(votes: DataFrame) -> DataFrame:
    """Verified spans of the diagonal votes: id, n_words, label, exact (a whole
    base phrase), first_at and last_at (word positions from 0) and cover (share
    of the template's word pairs found). Templates seen too little for a span,
    and documents without votes, keep a row with a null label."""
    by_template = W.partitionBy("id", "template").orderBy("diagonal")
    # A base phrase must stand whole on one diagonal, so its diagonals never merge.
    near = (F.col("diagonal") - F.lag("diagonal").over(by_template) <= SLACK) & ~F.col("exact")
    span = F.sum(F.coalesce(near, F.lit(False)).cast("int") - 1).over(by_template)
    cover = F.col("n_seen") / F.col("n_grams")
    named = F.forall("naming", lambda k: F.array_contains("all_seen", k) | F.array_contains("all_seen", k - 1))
    found = F.when(F.col("exact"), cover == 1).otherwise(F.col("near") | (cover >= MIN_COVER) & named)
    return (
        votes.withColumn("span", span)
        .groupBy("id", "template", "label", "exact", "n_grams", "naming", "span")
        .agg(
            F.max("n_words").alias("n_words"),
            F.min(F.col("diagonal") + F.array_min("seen")).alias("first_at"),
            F.max(F.col("diagonal") + F.array_max("seen") + (GRAM - 1)).alias("last_at"),
            F.array_distinct(F.flatten(F.collect_list("seen"))).alias("all_seen"),
            F.max("near").alias("near"),
        )
        .withColumn("n_seen", F.size("all_seen"))
        .select("id", "n_words", *[F.when(found, c).alias(n) for n, c in (
            ("label", F.col("label")), ("exact", F.col("exact")), ("first_at", F.col("first_at")),
            ("last_at", F.col("last_at")), ("cover", cover))])
    )


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  base: Sequence[tuple[str, str]] = BASE_PHRASES,
                  edited: Sequence[tuple[str, str]] = EDITED_PHRASES) -> DataFrame:
    """One row per document: its id, n_words, n_base (places of base phrases),
    first_word and last_word (smallest and largest start of such a place),
    base_labels, labels (of all spans; both sorted and comma-joined) and score
    (best template coverage, 0 without a span).

    A null or empty text has no words and no spans. Rows that share an id (null
    included) are one document with the places of all of them and the largest
    n_words. Other columns are ignored.
    """
    def joined(column):
        return F.array_join(F.array_sort(F.collect_set(column)), ",")

    whole = F.col("exact")
    return license_spans(diagonal_votes(docs, doc_id, text, base, edited)).groupBy(F.col("id").alias(doc_id)).agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count(F.when(whole, 1)).alias("n_base"),
        F.min(F.when(whole, F.col("first_at"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("first_at"))).cast("long").alias("last_word"),
        joined(F.when(whole, F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.coalesce(F.max("cover"), F.lit(0.0)).alias("score"),
    )
