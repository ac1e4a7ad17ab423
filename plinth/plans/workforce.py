"""Jobs over the occupation statistics (table ``job_stats``).

The reports read the loaded jobs table: the ``job_stats`` rows whose three
texts fit in 250 characters, repeated rows and NULLs kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plinth.operators import workforce
from plinth.session import run_dir, work_dir
from plinth.sources.jobs import create_jobs_table as declare_and_load
from plinth.sources.jobs import load_jobs, rejected_jobs
from plinth.sources.tables import read_table


def _jobs(spark: SparkSession, folder: str) -> DataFrame:
    return load_jobs(read_table(spark, folder, "job_stats"))


def create_jobs_table(spark: SparkSession, folder: str, table: str = "jobs",
                      location: str | None = None) -> DataFrame:
    """Create the typed ``jobs`` table, load the rows that fit and quarantine the rest.

    The table's files live in a new folder under ``location`` (by default a
    folder of the work directory), so the table does not depend on a local
    warehouse folder and earlier loads are never overwritten.
    """
    stats = read_table(spark, folder, "job_stats")
    rejected_jobs(stats).write.mode("error").parquet(os.path.join(run_dir(spark, "create_jobs_table"),
                                                                  "quarantine"))
    where = location or os.path.join(work_dir(spark), "plinth", "tables", table)
    return declare_and_load(spark, stats, table, where)


def pay_gap_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Average female and male pay, and their ratio, per year and major category."""
    return workforce.pay_gap(_jobs(spark, folder))


def occupations_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.occupations_in_category(_jobs(spark, folder))


def distinct_occupations(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.distinct_occupations(_jobs(spark, folder))


def occupation_records(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.occupation_records(_jobs(spark, folder))


def female_workers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.female_workers_by_year(_jobs(spark, folder))


def male_earnings_total(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.male_earnings_total(_jobs(spark, folder))


def female_worker_records(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.female_worker_records(_jobs(spark, folder))


def earnings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.earnings_by_year(_jobs(spark, folder))


def female_earnings_matching(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.female_earnings_matching(_jobs(spark, folder))


def work_time_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.work_time_by_year(_jobs(spark, folder))


def approx_distinct_occupations(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.approx_distinct_occupations(_jobs(spark, folder))


# DuckDB statements over a view ``job_stats`` that state what the reports return.
JOBS_CTE = """
WITH jobs AS (
  SELECT * FROM job_stats
  WHERE coalesce(length(occupation), 0) <= 250 AND coalesce(length(major_category), 0) <= 250
    AND coalesce(length(minor_category), 0) <= 250
)
"""

CREATE_JOBS_TABLE_SQL = JOBS_CTE + "SELECT * FROM jobs"

OCCUPATIONS_IN_CATEGORY_SQL = JOBS_CTE + """
SELECT occupation FROM jobs WHERE major_category = 'Computer, Engineering, and Science' AND year = 2013
"""

DISTINCT_OCCUPATIONS_SQL = JOBS_CTE + """
SELECT COUNT(DISTINCT occupation) AS distinct_occupations FROM jobs
WHERE minor_category = 'Business and Financial Operations'
"""

OCCUPATION_RECORDS_SQL = JOBS_CTE + "SELECT * FROM jobs WHERE occupation = 'Bus drivers'"

FEMALE_WORKERS_BY_YEAR_SQL = JOBS_CTE + """
SELECT year, CAST(SUM(workers_female) AS BIGINT) AS workers_female_sum FROM jobs
WHERE major_category = 'Management, Business, and Financial' GROUP BY year
"""

MALE_EARNINGS_TOTAL_SQL = JOBS_CTE + """
SELECT CAST(SUM(total_earnings_male) AS BIGINT) AS total_earnings_male_sum FROM jobs
WHERE major_category = 'Service' AND year = 2015
"""

FEMALE_WORKER_RECORDS_SQL = JOBS_CTE + """
SELECT COUNT(workers_female) AS female_worker_records FROM jobs
WHERE minor_category = 'Management' AND year = 2015
"""

EARNINGS_BY_YEAR_SQL = JOBS_CTE + """
SELECT year, CAST(SUM(total_earnings_female) AS BIGINT) AS total_earnings_female_sum,
       CAST(SUM(total_earnings_male) AS BIGINT) AS total_earnings_male_sum
FROM jobs GROUP BY year ORDER BY year
"""

FEMALE_EARNINGS_MATCHING_SQL = JOBS_CTE + """
SELECT CAST(SUM(total_earnings_female) AS BIGINT) AS total_earnings_female_sum FROM jobs
WHERE occupation LIKE '%Engineer%' AND year = 2016
"""

WORK_TIME_BY_YEAR_SQL = JOBS_CTE + """
SELECT year, CAST(SUM(full_time_male) AS DECIMAL(30,5)) AS full_time_male_sum,
       CAST(SUM(full_time_female) AS DECIMAL(30,5)) AS full_time_female_sum,
       CAST(SUM(part_time_male) AS DECIMAL(30,5)) AS part_time_male_sum,
       CAST(SUM(part_time_female) AS DECIMAL(30,5)) AS part_time_female_sum
FROM jobs GROUP BY year ORDER BY year
"""

PAY_GAP_BY_CATEGORY_SQL = """
SELECT year, category, f AS female_pay, m AS male_pay, CASE WHEN m <> 0 THEN 100 * f / m END AS percent_of_male
FROM (
  SELECT year, lower(trim(major_category)) AS category,
         SUM(workers_female::DOUBLE * total_earnings_female) / NULLIF(SUM(workers_female), 0) AS f,
         SUM(workers_male::DOUBLE * total_earnings_male) / NULLIF(SUM(workers_male), 0) AS m
  FROM (SELECT DISTINCT * FROM job_stats
        WHERE length(occupation) <= 250 AND length(major_category) <= 250 AND length(minor_category) <= 250)
  WHERE workers_female IS NOT NULL AND workers_male IS NOT NULL
    AND total_earnings_female IS NOT NULL AND total_earnings_male IS NOT NULL
  GROUP BY ALL)
"""
