"""Jobs see what has landed since they last ran, and leave other people's data alone."""

import os
import shutil

import pytest

from comparing import same_as_sql
from plinth.operators.knn import knn_classify, knn_join
from plinth.plans import intrusion, ratings, records, text, workforce
from plinth.sources.jobs import create_jobs_table


def land(folder, table, source):
    os.makedirs(os.path.join(folder, f"{table}.parquet"), exist_ok=True)
    n = len(os.listdir(os.path.join(folder, f"{table}.parquet")))
    shutil.copyfile(os.path.join(source, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet", f"{n}.parquet"))


def test_counts_and_profiles_include_new_files(spark, small_dir, scratch):
    for table in ("text_lines", "conn_lines"):
        land(scratch, table, small_dir)
    words = text.clean_word_count(spark, scratch).groupBy().sum("count").first()[0]
    values = intrusion.connection_profile(spark, scratch).groupBy().sum("count").first()[0]
    for table in ("text_lines", "conn_lines"):
        land(scratch, table, small_dir)
    assert text.clean_word_count(spark, scratch).groupBy().sum("count").first()[0] == 2 * words
    assert intrusion.connection_profile(spark, scratch).groupBy().sum("count").first()[0] == 2 * values


def test_resumed_centres_follow_new_points(spark, small_dir, odd_dir, scratch):
    land(scratch, "point_lines", small_dir)
    records.kmeans_resume(spark, scratch, passes=2).collect()
    land(scratch, "point_lines", odd_dir)
    got = records.kmeans_resume(spark, scratch, passes=2).collect()
    assert got == records.kmeans_refine(spark, scratch, passes=2).collect()


def test_nearest_neighbours_with_few_training_rows_and_one_hot_vector(spark):
    train = spark.createDataFrame([(1, 0.0, 0), (2, 5.0, 1)], "record_id long, x double, y int")
    queries = spark.createDataFrame([(i, 1.0 if i % 2 else float(i)) for i in range(10, 60)], "record_id long, x double")
    rows = knn_join(queries, train, ["x"], k=5).collect()
    assert len(rows) == 100
    assert {(r["rank"], r["neighbor_id"]) for r in rows if r["query_id"] == 11} == {(1, 1), (2, 2)}
    assert knn_classify(queries, train, ["x"], "y", k=5).count() == 50


def test_top_words_of_a_folder_of_text_files(spark, scratch):
    for name, lines in (("a.txt", "one two, two\n"), ("b.txt", "two\n")):
        with open(os.path.join(scratch, name), "w") as file:
            file.write(lines)
    assert [tuple(r)[-2:] for r in text.top_words(spark, scratch).collect()] == [("two", 3), ("one", 1)]


def test_counts_are_published_where_asked_and_never_over_an_old_folder(spark, small_dir, scratch):
    out = os.path.join(scratch, "counts")
    n = text.line_count(spark, small_dir, out).first()[1]
    assert spark.read.text(out).first()[0] == f"linecount\t{n}"
    with pytest.raises(Exception, match="(?i)exists"):
        text.word_count(spark, small_dir, out)


def test_a_foreign_jobs_table_is_left_alone(spark, small_dir, scratch):
    spark.range(3).write.parquet(os.path.join(scratch, "own"))
    spark.sql(f"CREATE TABLE others_jobs USING parquet LOCATION '{scratch}/own'")
    try:
        stats = spark.read.parquet(f"{small_dir}/job_stats.parquet")
        with pytest.raises(ValueError, match="refusing"):
            create_jobs_table(spark, stats, "others_jobs", os.path.join(scratch, "jobs"))
        assert spark.table("others_jobs").count() == 3
    finally:
        spark.sql("DROP TABLE others_jobs")


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql, table", [
    (text.distinctive_words, text.DISTINCTIVE_WORDS_SQL, "text_lines"),
    (intrusion.sorted_value_counts, intrusion.SORTED_VALUE_COUNTS_SQL, "conn_lines"),
    (workforce.pay_gap_by_category, workforce.PAY_GAP_BY_CATEGORY_SQL, "job_stats"),
    (ratings.rating_late_arrivals, ratings.RATING_LATE_ARRIVALS_SQL, "rating_feed"),
])
def test_reports_match_sql(spark, request, folder_fixture, job, sql, table):
    folder = request.getfixturevalue(folder_fixture)
    same_as_sql(job(spark, folder), folder, sql, table, digits=5)
