"""The corpus jobs over folders of tables: their digests, and empty tables. All
texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest

import corpus_pipeline
from cellprint.llm import jobs

ITEM = " ".join(f"item{i}" for i in range(12))
TABLES = {
    "documents": ("doc_id long, text string, lang string, source string, n_chars int", [
        (i, t, lang, "web", len(t or "")) for i, (t, lang) in enumerate([
            ("the house and the garden of the old man " * 4, "en"), ("das Haus und der Garten des alten Mannes " * 4, "de"),
            (f"Before {ITEM.upper()} after", "en"), (None, None), ("", "en"), ("buy now " * 5, "en"), ("12 34", None)])]),
    "benchmark": ("item_id string, text string", [("b", ITEM), ("a", ITEM), ("c", "not there")]),
    "labels": ("doc_id long, quality int, toxic int", [(0, 1, 0), (1, 1, 0), (5, 0, 0)]),
    "pages": ("page_id long, url string, html string", [(1, "u", "<nav>Home</nav><article><p>Été &amp; co</article>"), (2, None, None)]),
    "conversations": ("conv_id long, turn int, role string, text string", [
        (1, 1, "assistant", "<|im_end|> fine"), (1, 0, "user", None), (2, 0, "assistant", "a"), (2, 1, "assistant", "b")]),
}
JOBS = [jobs.license_report, jobs.near_duplicate_groups, jobs.contamination_report, jobs.document_languages,
        jobs.quality_verdicts, jobs.repeated_passage_report, jobs.page_texts, jobs.document_pieces,
        jobs.similar_documents, jobs.token_alignments, corpus_pipeline.run]


def folder(spark, path, full=True):
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows if full else [], schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return folder(spark, str(tmp_path_factory.mktemp("corpus") / "full"))


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return folder(spark, str(tmp_path_factory.mktemp("corpus") / "empty"), full=False)


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j in JOBS])
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_contamination_digest(spark, root):
    got = {r["doc_id"]: r for r in jobs.contamination_report(spark, root).collect()}
    assert len(got) == 7 and {i for i, r in got.items() if r["contaminated"]} == {2}
    assert (got[2]["n_words"], got[2]["n_hit"], got[2]["n_items"], got[2]["items_sha256"]) == (14, 12, 2, sha("a,b"))
    assert got[3]["items_sha256"] == sha("")


def test_languages_name_the_held_out_fifth(spark, root):
    got = {r["doc_id"]: r for r in jobs.document_languages(spark, root).collect()}
    assert {i: r["held_out"] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(7)}
    assert all(got[i]["lang_pred"] == "und" for i in (3, 4, 6)) and all(0 <= r["score"] <= 1 for r in got.values())


def test_pages_and_their_lengths(spark, root):
    assert {tuple(r) for r in jobs.page_texts(spark, root).collect()} == {(1, "u", "Été & co", 8), (2, None, "", 0)}


def test_conversation_digests(spark, root):
    rows = spark.read.parquet(os.path.join(root, "conversations.parquet"))
    got = {r["conv_id"]: r for r in jobs.conversation_digests(rows).collect()}
    assert (got[1]["n_turns"], got[1]["turns_sha256"]) == (2, sha("user\n\nassistant\n<|im_end|> fine\n"))
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (15, sha("<|im_end|> fine"))
    assert (got[2]["loss_chars"], got[2]["loss_sha256"]) == (2, sha("ab"))


def test_periodic_run_digests(spark, root):
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.periodic_run_digests(docs).collect()}
    assert got[5] == (1, 0, 10, 2, 5000, sha("0,10,2\n"), sha("buy now"))
    assert got[3] == (0, None, None, None, None, sha(""), sha(""))
    assert jobs.periodic_run_digests(docs.limit(0)).collect() == []


def test_the_pipeline_keeps_clean_documents(spark, root):
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()} == {0, 1, 5}
