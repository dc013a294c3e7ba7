"""The corpus operations applied to the tables of a folder, one function per report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm.bpe import decode_documents, encode_documents
from lakewatch.llm.html_text import extract_main_text
from lakewatch.llm.license_scan import scan_licenses
from lakewatch.llm.line_dedup import drop_boilerplate_lines
from lakewatch.llm.line_quality import score_documents, train_on
from lakewatch.llm.packing import cut_documents, pack_pieces
from lakewatch.llm.quality_rules import apply_quality_rules
from lakewatch.llm.simhash_dedup import find_near_duplicates
from lakewatch.llm.suffix_dedup import remove_repeated_passages
from lakewatch.llm.whitening import COMPONENTS, fit_whitening, whiten


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(path: str | None) -> str:
    """The given tokenizer file, or the byte-level one in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the keep or reject verdict of every document."""
    judged = apply_quality_rules(_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "template_chars")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the boilerplate lines of its host."""
    cleaned = drop_boilerplate_lines(_table(spark, root, "documents"))
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped_lines", "text")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return find_near_duplicates(_table(spark, root, "documents"))


def encode_and_decode(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = _tokenizer(tokenizer)
    encoded = encode_documents(_table(spark, root, "documents").select("doc_id", "text"), tokenizer)
    return decode_documents(encoded, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    pieces = cut_documents(_table(spark, root, "documents"), _tokenizer(tokenizer))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a model that never saw a third of the ids."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1,
                          F.lit(False))
    model = train_on(documents, labels.filter(~held_out))
    return score_documents(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of documents before it."""
    cleaned = remove_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans",
                          F.sha2("kept_bytes", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, root: str,
                        components: int = COMPONENTS) -> DataFrame:
    """Every embedding's whitened leading components, one row each.

    ``explained`` is the component's share of the variance. A component without
    variance has no rows.
    """
    embeddings = _table(spark, root, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(embeddings, components=components)
    shares = [] if model is None else [float(v / model.trace) for v in model.values]
    return whiten(embeddings, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), "place").alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or quotes.

    ``score`` grows with the most wording that one licence had to match: about 0.3
    for a name alone, close to 1 for a whole licence text, 0 without any.
    """
    scanned = scan_licenses(_table(spark, root, "documents").select("doc_id", "text"))
    named = F.filter("licenses", lambda found: found["is_name"])

    def joined(found):
        return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")

    return scanned.select(
        "doc_id", "n_words",
        F.aggregate(named, F.lit(0).cast("long"), lambda n, found: n + found["places"])
        .alias("n_base"),
        F.array_min(named["first_word"]).alias("first_word"),
        F.array_max(named["last_word"]).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform(
            "licenses", lambda found: found["fixed_words"] / (found["fixed_words"] + F.lit(5.0)))),
            F.lit(0.0)).alias("score"))
