"""Preparation of a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the one before
kept. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmatch.llm.line_dedup import without_repeated_lines
from roadmatch.llm.packing import pack_documents
from roadmatch.llm.quality_model import keep_likely_good
from roadmatch.llm.quality_rules import keep_good_documents
from roadmatch.llm.similar_sets import one_of_each_group
from roadmatch.llm.tokens import tokenizer_file
from roadmatch.session import fresh_path
from roadmatch.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return keep_good_documents(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, fitted on all labelled ones of the data folder, takes for bad."""
    return keep_likely_good(docs, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out of a document that one with a smaller id holds; a document without a word left goes."""
    return without_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return one_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 1024."""
    # Python workers live on from stage to stage, so their caches stay small
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), cached_pieces=150_000)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written to the shared folder before the next."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        place = fresh_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
