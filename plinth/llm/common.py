"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.session import run_dir, work_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


#: Texts sent to a Python task at once; Spark's default of 10,000 is meant for short rows.
TEXTS_PER_BATCH = 1000


def for_long_texts(spark: SparkSession) -> None:
    """Let this session send whole texts to Python in batches that fit small executors."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key, "10000"))
    if not 0 < now <= TEXTS_PER_BATCH:
        spark.conf.set(key, str(TEXTS_PER_BATCH))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def id_fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: CRC-32 of its id's decimal text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The copy survives lost executors, is computed once however often it is
    used, and tells the optimizer its true size.
    """
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder, for loops that feed on their own result."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def null_safe(key: Column) -> Column:
    """A never-NULL text key for grouping and joining on a nullable column."""
    return F.coalesce(F.concat(F.lit("="), key.cast("string")), F.lit(""))
