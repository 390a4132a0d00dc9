"""Repeated rows, shared ids and null ids on the way through duplicate and
passage removal. All texts are made up for the tests."""

from __future__ import annotations

import random

from cellprint.llm import repeated_passages, simhash


def test_one_whole_text_of_each_group_stays(spark):
    rng = random.Random(12)
    a, b, c, d, e = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(5))
    rows = [(1, a), (1, a), (3, a), (None, a), (None, b), (None, b), (None, c), (4, d), (5, d), (5, e), (6, None), (6, None)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, key string, row string").repartition(3)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    left = [(1, a), (None, b), (None, c), (4, d), (5, e), (6, None)]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(*r, "x", "y") for r in left], key=repr)
    whole = repeated_passages.remove_repeats(kept).select("doc_id", "text").collect()
    assert sorted(map(tuple, whole), key=repr) == sorted(left, key=repr)
