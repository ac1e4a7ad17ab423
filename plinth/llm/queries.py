"""The corpus operators applied to the ``documents`` table of a folder.

Each function takes ``(spark, folder)`` and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import bpe, hamming, language, lines, mixing, pii, quality, repeats, simhash, tokenfiles, toxicity
from plinth.llm.common import id_fold, saved
from plinth.session import run_dir
from plinth.sources.tables import read_table


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_fold(F.col("doc_id"), 5) == 0
    model = language.learn(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_fold(F.col("doc_id"), 3) == 1
    field = toxicity.learn(docs.filter(~held_out), read_table(spark, folder, "labels").filter(~held_out))
    return toxicity.tag(docs, field).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    s = "stats."
    return quality.judge(docs, read_table(spark, folder, "labels")).select(
        "row.doc_id", s + "n_words", s + "word_chars", s + "n_symbols", s + "n_dup_lines", s + "n_repeat_words",
        "base_failed", "kept", "anomaly")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 takes from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select("row.doc_id", "size", "source_size", "target",
                                   (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return lines.drop_boilerplate(docs).select("row.doc_id", "row.source", "n_lines", "n_removed", "text")


def token_digests(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY)
    return bpe.digests(docs, file)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in pii.KINDS]
    return pii.personal_data(docs).select(
        "doc_id", *counts, F.sha2(pii.listed("base").cast("binary"), 256).alias("base_sha256"),
        pii.listed("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth vector."""
    codes = saved(hamming.sign_codes(read_table(spark, folder, "embeddings")), "codes")
    return hamming.nearest_codes(codes, codes.filter(F.col("vec_id") % 20 == 0))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that repeat."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.drop_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None, end_id: int = 1) -> DataFrame:
    """Place, size and checksum of every document's tokens, as read back from token files."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY)
    path = run_dir(spark, "token-files")
    tokenfiles.write_tokens(docs, path, file, end_id)
    return tokenfiles.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
