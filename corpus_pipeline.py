"""The corpus pipeline: from raw documents to token digests of a training mix.

``run`` applies the stages in order. Each stage's result is written to the shared
work folder and read again, so a lost executor or a restart costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import bpe, lines, mixing, quality, simhash
from plinth.llm.common import saved
from plinth.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.judge(docs, read_table(spark, folder, "labels")).filter("kept").select("row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the lines that a source repeats on many of its documents."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return lines.drop_boilerplate(docs).select(
        *[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token count and digests of every document of the mix."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY)
    return bpe.digests(docs, file)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
