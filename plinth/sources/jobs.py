"""The typed ``jobs`` table of occupation headcount and pay by year.

Its three text columns are declared ``VARCHAR(250)``. Rows whose texts are
longer (counted in code points) are quarantined rather than truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.session import write_attempt

TEXT_COLUMNS = ("occupation", "major_category", "minor_category")
MAX_TEXT = 250

# Column names and declared types of the jobs table, in declaration order.
JOBS_COLUMNS = (
    ("year", "INT"),
    ("occupation", "VARCHAR(250)"),
    ("major_category", "VARCHAR(250)"),
    ("minor_category", "VARCHAR(250)"),
    ("total_workers", "INT"),
    ("workers_male", "INT"),
    ("workers_female", "INT"),
    ("percent_female", "DECIMAL(20,5)"),
    ("total_earnings", "INT"),
    ("total_earnings_male", "INT"),
    ("total_earnings_female", "INT"),
    ("wage_percent_of_male", "DECIMAL(20,5)"),
    ("total_full_time", "DECIMAL(20,5)"),
    ("total_part_time", "DECIMAL(20,5)"),
    ("full_time_female", "DECIMAL(20,5)"),
    ("part_time_female", "DECIMAL(20,5)"),
    ("full_time_male", "DECIMAL(20,5)"),
    ("part_time_male", "DECIMAL(20,5)"),
)

COLUMN_NAMES = tuple(name for name, _ in JOBS_COLUMNS)


def _fits() -> F.Column:
    cond = F.lit(True)
    for c in TEXT_COLUMNS:
        cond = cond & (F.coalesce(F.char_length(c), F.lit(0)) <= MAX_TEXT)
    return cond


def typed(stats: DataFrame) -> DataFrame:
    """The 18 columns in declaration order with their declared types
    (texts as STRING)."""
    return stats.select(*[F.col(n).cast("string" if t.startswith("VARCHAR") else t).alias(n)
                          for n, t in JOBS_COLUMNS])


def load_jobs(stats: DataFrame) -> DataFrame:
    """Rows that fit the declared text lengths, all 18 columns unchanged."""
    return typed(stats).where(_fits())


def rejected_jobs(stats: DataFrame) -> DataFrame:
    """Rows with a text over 250 characters, with the reason."""
    return typed(stats).where(~_fits()).withColumn("reason", F.lit("text longer than 250 characters"))


#: Table property that marks the tables made by this module.
MADE_HERE = "plinth.jobs"


def jobs_ddl(table: str = "jobs", location: str | None = None) -> str:
    cols = ",\n  ".join(f"{n} {t}" for n, t in JOBS_COLUMNS)
    where = f"\nLOCATION '{location}'" if location else ""
    return f"CREATE TABLE {table} (\n  {cols}\n) USING parquet{where}\nTBLPROPERTIES ('{MADE_HERE}' = 'true')"


def create_jobs_table(spark: SparkSession, stats: DataFrame, table: str, location: str) -> DataFrame:
    """Declare the typed table over a new folder under ``location``, insert
    the rows that fit, and return it. Spark checks the ``VARCHAR(250)``
    lengths again on insert.

    An earlier table of that name that this function made is unregistered
    first; its files stay where they are. Any other table of that name is left
    alone and reported as an error.
    """
    if spark.catalog.tableExists(table):
        if MADE_HERE not in {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}:
            raise ValueError(f"another table named {table} exists; refusing to replace it")
        spark.sql(f"DROP TABLE {table}")

    def load(path: str) -> None:
        spark.sql(jobs_ddl(table, path))
        load_jobs(stats).write.insertInto(table)

    write_attempt(spark, location, load)
    return spark.table(table)
