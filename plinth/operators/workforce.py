"""Reports over the jobs table.

Text filters are exact: case and trailing spaces matter. Sums skip NULLs and a
sum over no value is NULL; integer sums are BIGINT, decimal sums keep their
scale with ten more digits of precision.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def occupations_in_category(jobs: DataFrame, major: str = "Computer, Engineering, and Science",
                            year: int = 2013) -> DataFrame:
    """``occupation`` of every row of one major category and year; duplicates kept."""
    return jobs.where((F.col("major_category") == major) & (F.col("year") == year)).select("occupation")


def distinct_occupations(jobs: DataFrame, minor: str = "Business and Financial Operations") -> DataFrame:
    """Exact number of distinct occupations in a minor category (0 if none)."""
    return (jobs.where(F.col("minor_category") == minor)
            .agg(F.count_distinct("occupation").alias("distinct_occupations")))


def occupation_records(jobs: DataFrame, occupation: str = "Bus drivers") -> DataFrame:
    """Every row of one occupation, all columns."""
    return jobs.where(F.col("occupation") == occupation)


def female_workers_by_year(jobs: DataFrame, major: str = "Management, Business, and Financial") -> DataFrame:
    """``(year, workers_female_sum)`` for the years with a row of the category."""
    return (jobs.where(F.col("major_category") == major).groupBy("year")
            .agg(F.sum("workers_female").alias("workers_female_sum")))


def male_earnings_total(jobs: DataFrame, major: str = "Service", year: int = 2015) -> DataFrame:
    """One row: summed ``total_earnings_male`` of a category and year (NULL if none)."""
    return (jobs.where((F.col("major_category") == major) & (F.col("year") == year))
            .agg(F.sum("total_earnings_male").alias("total_earnings_male_sum")))


def female_worker_records(jobs: DataFrame, minor: str = "Management", year: int = 2015) -> DataFrame:
    """One row: the number of matching rows with a non-NULL ``workers_female``."""
    return (jobs.where((F.col("minor_category") == minor) & (F.col("year") == year))
            .agg(F.count("workers_female").alias("female_worker_records")))


def earnings_by_year(jobs: DataFrame) -> DataFrame:
    """Female and male earnings sums per year, in year order."""
    return (jobs.groupBy("year")
            .agg(F.sum("total_earnings_female").alias("total_earnings_female_sum"),
                 F.sum("total_earnings_male").alias("total_earnings_male_sum"))
            .orderBy("year"))


def female_earnings_matching(jobs: DataFrame, pattern: str = "%Engineer%", year: int = 2016,
                             case_sensitive: bool = True) -> DataFrame:
    """One row: summed ``total_earnings_female`` of the year's occupations
    matching a LIKE pattern."""
    occ = F.col("occupation")
    match = occ.like(pattern) if case_sensitive else occ.ilike(pattern)
    return (jobs.where(match & (F.col("year") == year))
            .agg(F.sum("total_earnings_female").alias("total_earnings_female_sum")))


def work_time_by_year(jobs: DataFrame) -> DataFrame:
    """Exact decimal sums of the full- and part-time shares by sex, per year."""
    return (jobs.groupBy("year")
            .agg(F.sum("full_time_male").alias("full_time_male_sum"),
                 F.sum("full_time_female").alias("full_time_female_sum"),
                 F.sum("part_time_male").alias("part_time_male_sum"),
                 F.sum("part_time_female").alias("part_time_female_sum"))
            .orderBy("year"))


def approx_distinct_occupations(jobs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct occupations per major category."""
    return (jobs.groupBy("major_category")
            .agg(F.approx_count_distinct("occupation", rsd=rsd).cast("double").alias("distinct_occupations")))


def pay_gap(jobs: DataFrame) -> DataFrame:
    """Average pay of women and men per year and major category, weighted by
    workers: ``(year, category, female_pay, male_pay, percent_of_male)``.

    Repeated rows count once; rows with a suppressed head count or pay are left
    out. Categories differ neither by case (A-Z) nor by spaces around them.
    """
    pairs = {"female": ("workers_female", "total_earnings_female"), "male": ("workers_male", "total_earnings_male")}
    category = F.translate(F.trim("major_category"), string.ascii_uppercase, string.ascii_lowercase)
    used = jobs.distinct().dropna(subset=[c for pair in pairs.values() for c in pair])

    def pay(workers: str, earnings: str):
        total = F.sum(F.col(workers).cast("double") * F.col(earnings))
        return F.try_divide(total, F.sum(workers).cast("double"))

    return (used.groupBy("year", category.alias("category"))
            .agg(*[pay(*pair).alias(f"{sex}_pay") for sex, pair in pairs.items()])
            .withColumn("percent_of_male", F.try_divide(100 * F.col("female_pay"), F.col("male_pay"))))
