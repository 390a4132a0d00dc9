"""Steps whose memory must not grow with the corpus. All texts are made up for the
tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellprint.llm import components, decontaminate, simhash, store, token_alignment


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_broadcast_no_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "f g")], "doc_id long, text string")
    prints = spark.createDataFrame([(1,), (3,), (-1,)], "fp long")
    links = simhash.near_links(prints)
    found = simhash.near_duplicates(docs)
    assert sorted(r["component_id"] for r in found.collect()) == [1, 1, 3]
    for df in (links, found, components.components(links), components._contract(links.toDF("other", "node"))):
        assert "BroadcastHashJoin" not in plan_of(df)


def test_words_are_dropped_before_hits_are_grouped(spark, monkeypatch):
    text = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, text), (2, "other"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([("x", text), ("y", "other")], "item_id string, text string")
    found = decontaminate.find_contamination(docs, items)
    assert "max(size(" not in plan_of(found)
    rows = sorted(map(tuple, found.collect()))
    assert rows == [(1, 11, 11, 1, ["x"]), (2, 1, 1, 1, ["y"]), (3, 0, 0, 0, [])]
    monkeypatch.setattr(decontaminate, "MAX_BROADCAST_WINDOWS", 1)
    assert sorted(map(tuple, decontaminate.find_contamination(docs, items).collect())) == rows


def test_one_row_of_each_group_is_kept_without_a_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "f g")], "doc_id long, text string")
    kept = simhash.keep_first(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
    assert "BroadcastHashJoin" not in plan_of(kept)


def test_few_blocks_of_aligned_texts_are_read_at_once(spark, monkeypatch):
    kept = []

    def saved(*args):
        kept.append(store.saved(*args))
        return kept[-1]

    monkeypatch.setattr(token_alignment, "saved", saved)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 10)
    docs = spark.createDataFrame([(i, f"some text of number {i}") for i in range(30)], "doc_id long, text string").coalesce(1)
    found = token_alignment.align_tokens(docs)
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(30))
    assert kept[0].groupBy(F.input_file_name()).count().agg(F.max("count"), F.sum("count")).first() == (4, 30)
    # Each block is handed to Python as a group of its own, not in one batch with others.
    assert "FlatMapGroupsInArrow" in plan_of(found)
