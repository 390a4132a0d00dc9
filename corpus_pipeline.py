"""Preparing a document table for language-model training, stage by stage.

Each stage is a function of (spark, docs, sf_dir). It works on all documents
its predecessor kept, and its result is written as Parquet and read again as
the next one's input, so a lost executor costs at most one stage. All stages
but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellprint.llm import decontaminate, language_id, piece_codec, repeated_passages, simhash
from cellprint.llm.store import saved
from cellprint.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters in their text. Missing labels are filled in where
    there are labelled documents to learn the languages from."""
    labelled = language_id.identify(docs, language_id.train_prototypes(docs))
    found = F.nullif("lang_pred", F.lit(language_id.NO_LANGUAGE))
    return labelled.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their texts without passages found more than once."""
    return repeated_passages.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents with their SentencePiece ids and the text these
    decode to."""
    return piece_codec.decode(piece_codec.encode(docs))


STAGES = [
    ("language identification", with_language),
    ("near-duplicate removal", without_near_copies),
    ("repeated passage removal", without_repeats),
    ("benchmark decontamination", without_test_items),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
