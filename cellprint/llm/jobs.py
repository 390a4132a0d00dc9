"""The corpus operators applied to a folder of tables: job(spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellprint.llm import (
    chat_format,
    decontaminate,
    language_id,
    license_scan,
    minhash,
    page_text,
    periodic_runs,
    piece_codec,
    quality_rules,
    repeated_passages,
    simhash,
    token_alignment,
    token_counts,
)
from cellprint.tables import read_table


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases in every document."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    found = decontaminate.find_contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by id, that language training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones
    outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    prototypes = language_id.train_prototypes(docs.where(~held_out()))
    return language_id.identify(docs.select("doc_id", "text"), prototypes).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rejected_by")


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when repeated passages are removed."""
    return repeated_passages.repeat_report(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extract_text(read_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to it."""
    encoded = piece_codec.decode(piece_codec.encode(read_table(spark, root, "documents").select("doc_id", "text")))
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted and read back, as counts and digests."""
    back = chat_format.read_back(chat_format.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "rewrites_history")


def edited_token_counts(docs: DataFrame) -> DataFrame:
    """Token counts of documents before and after the edits in their column
    ``edits``, and how many characters the second count had to encode."""
    counted = token_counts.count_tokens(docs.select("doc_id", "text", "edits")).withColumn("before", F.col("n_tokens"))
    return token_counts.recount_edited(counted).select(
        "doc_id", F.col("before").alias("n_tokens"), F.col("n_tokens").alias("n_tokens_edited"), "encoded_chars")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return minhash.similar_groups(read_table(spark, root, "documents"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one that repeats most
    often, and digests of all runs and of the text without the repeats."""
    found = periodic_runs.find_runs(docs)
    # Runs are sorted, so the first of equally frequent ones stays.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "most.start", "most.length", "most.period",
             F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def token_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.align_tokens(read_table(spark, root, "documents"))
