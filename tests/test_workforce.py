import pytest
from decimal import Decimal

from plinth.operators import workforce
from plinth.plans import workforce as plans
from plinth.sources.jobs import COLUMN_NAMES, load_jobs, rejected_jobs

from comparing import same_as_sql

REPORTS = ["occupations_in_category", "distinct_occupations", "occupation_records", "female_workers_by_year",
           "male_earnings_total", "female_worker_records", "earnings_by_year", "female_earnings_matching",
           "work_time_by_year"]


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir", "mid_dir"])
@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(plans, name)(spark, folder)
    same_as_sql(df, folder, getattr(plans, name.upper() + "_SQL"), "job_stats")


def test_ordered_reports_come_in_year_order(spark, mid_dir):
    for name in ("earnings_by_year", "work_time_by_year"):
        years = [r.year for r in getattr(plans, name)(spark, mid_dir).collect()]
        assert years == sorted(years)


def test_work_time_sums_are_exact_decimals(spark, mid_dir):
    df = plans.work_time_by_year(spark, mid_dir)
    assert str(df.schema["full_time_male_sum"].dataType) == "DecimalType(30,5)"
    assert isinstance(df.first().full_time_male_sum, Decimal)


def _jobs_frame(spark, rows):
    schema = ", ".join(f"{n} {'string' if n in ('occupation', 'major_category', 'minor_category') else ('int' if n in ('year', 'total_workers', 'workers_male', 'workers_female', 'total_earnings', 'total_earnings_male', 'total_earnings_female') else 'decimal(20,5)')}" for n in COLUMN_NAMES)
    full = [tuple(r.get(n) for n in COLUMN_NAMES) for r in rows]
    return spark.createDataFrame(full, schema)


def test_edge_cases(spark):
    rows = [dict(year=2015, occupation="a", major_category="Service", minor_category="Management", workers_female=10),
            dict(year=2015, occupation="b", major_category="Service", minor_category="Management", workers_female=None),
            dict(year=2015, occupation="c", major_category="Service ", minor_category="Management", workers_female=0),
            dict(year=2016, occupation="Engineers", major_category="x", minor_category="y", total_earnings_female=5),
            dict(year=2016, occupation="Civil engineers", major_category="x", minor_category="y",
                 total_earnings_female=7)]
    jobs = _jobs_frame(spark, rows)
    assert workforce.female_worker_records(jobs).first()[0] == 2
    assert workforce.female_earnings_matching(jobs).first()[0] == 5
    assert workforce.female_earnings_matching(jobs, case_sensitive=False).first()[0] == 12
    assert [tuple(r) for r in workforce.male_earnings_total(jobs, "Nothing").collect()] == [(None,)]
    assert workforce.distinct_occupations(jobs, "none").first()[0] == 0


def test_long_texts_are_quarantined(spark, scratch):
    long = "x" * 251
    rows = [dict(year=2015, occupation=long, major_category="m", minor_category="n"),
            dict(year=2015, occupation="y" * 250, major_category="m", minor_category="n"),
            dict(year=2015, occupation="é" * 250, major_category="m", minor_category="n")]
    stats = _jobs_frame(spark, rows)
    assert load_jobs(stats).count() == 2
    assert rejected_jobs(stats).count() == 1


def test_create_jobs_table(spark, mid_dir):
    table = plans.create_jobs_table(spark, mid_dir, table="jobs_test_table")
    stats = spark.read.parquet(f"{mid_dir}/job_stats.parquet")
    assert table.count() + rejected_jobs(stats).count() == stats.count()
    ddl = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE jobs_test_table").collect()}
    assert ddl["occupation"].lower() == "varchar(250)"
    assert ddl["percent_female"].lower() == "decimal(20,5)"
    same_as_sql(table, mid_dir, plans.CREATE_JOBS_TABLE_SQL, "job_stats")
    # loading again replaces the table's rows instead of adding to them
    again = plans.create_jobs_table(spark, mid_dir, table="jobs_test_table")
    assert again.count() == table.count()


def test_approx_distinct_occupations_within_bound(spark, mid_dir):
    jobs = load_jobs(spark.read.parquet(f"{mid_dir}/job_stats.parquet"))
    from pyspark.sql import functions as F
    exact = {r[0]: r[1] for r in jobs.groupBy("major_category").agg(F.count_distinct("occupation")).collect()}
    for r in plans.approx_distinct_occupations(spark, mid_dir).collect():
        assert abs(r.distinct_occupations - exact[r.major_category]) <= max(1, 0.05 * exact[r.major_category])
