"""A corpus prepared for training: from raw documents to packed sequences.

Each stage takes the stored result of the one before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm.line_dedup import drop_boilerplate_lines
from lakewatch.llm.packing import cut_documents, pack_pieces
from lakewatch.llm.quality_rules import apply_quality_rules
from lakewatch.llm.simhash_dedup import find_near_duplicates
from lakewatch.llm.suffix_dedup import remove_repeated_passages
from lakewatch.llm.tables import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(documents: DataFrame, text) -> DataFrame:
    """The documents' columns, with a new text and its length."""
    return documents.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")).select(*COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or are mostly template, and template lines."""
    judged = apply_quality_rules(docs.select(*COLUMNS))
    return _with_text(judged.filter("kept"), F.col("kept_text"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that stand on many pages of their source."""
    return _with_text(drop_boilerplate_lines(docs.select(*COLUMNS)), F.col("text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id.

    A row without an id stays only if its whole group has none. Equal ids are
    told apart by their texts, and of repeated rows one stays.
    """
    keyed = docs.select(*COLUMNS, F.struct(
        F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64("text").alias("text"), F.coalesce(F.length("text"), F.lit(0)).alias("length"))
        .alias("row_key"))
    first = find_near_duplicates(keyed, key="row_key").select(
        F.col("component_id").alias("row_key")).distinct()
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*COLUMNS)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that documents with smaller ids hold too.

    A cut can split a character; what is left of it goes as well. Documents of
    which nothing but white space is left are dropped.
    """
    cleaned = remove_repeated_passages(docs.select(*COLUMNS))
    return _with_text(cleaned, F.col("kept_text")).filter(F.trim("text") != "")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(cut_documents(docs, tokenizer)).drop("piece")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("suffix-array dedup", suffix_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
