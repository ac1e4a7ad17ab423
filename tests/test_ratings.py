import math
import re
import time

import pytest
from pyspark.sql import functions as F

from plinth.operators import recommend
from plinth.plans import ratings as plans
from plinth.sources.ratings import read_ratings_csv, valid_ratings

from comparing import same_as_sql

SQL_JOBS = ["parse_ratings", "rating_totals_by_movie", "rating_totals_by_user", "top_movies", "top_users"]


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir", "mid_dir"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_rating_jobs_match_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    same_as_sql(getattr(plans, name)(spark, folder), folder, getattr(plans, name.upper() + "_SQL"), "ratings")


def test_sum_not_count(spark):
    df = spark.createDataFrame([(1, 5, 1), (2, 2, 1), (2, 2, 2), (2, 2, 3)], "movie_id int, rating int, user_id int")
    got = [tuple(r) for r in recommend.top_by_total(df, "movie_id", 2).collect()]
    assert got == [(1, 2, 6), (2, 1, 5)]


def test_random_split_laws(spark, mid_dir):
    a = plans.ratings_random_split(spark, mid_dir)
    valid = valid_ratings(spark.read.parquet(f"{mid_dir}/ratings.parquet"))
    n = valid.count()
    assert a.count() == n
    share = a.where("split = 'test'").count() / n
    assert abs(share - 0.2) <= 0.01
    b = recommend.split_ratings(valid.repartition(5), (0.8, 0.2), 12)
    key = ["user_id", "movie_id", "rating", "rated_at", "split"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))
    # exact repeats land together
    sides = a.groupBy("user_id", "movie_id", "rating", "rated_at").agg(F.countDistinct("split").alias("k"))
    assert sides.where("k > 1").count() == 0
    c = plans.ratings_random_split(spark, mid_dir, (0.6, 0.4))
    assert abs(c.where("split = 'test'").count() / n - 0.4) <= 0.01


def test_metrics_edge_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 6.0)], "rating double, prediction double")
    m = recommend.regression_metrics(df).first()
    assert (m.mse, m.mae) == (5.0, 2.0) and math.isclose(m.rmse, math.sqrt(5))


def test_als_models_beat_baseline(spark, mid_dir):
    valid = valid_ratings(spark.read.parquet(f"{mid_dir}/ratings.parquet"))
    f = plans.als_fit(spark, mid_dir)
    assert f.where("side = 'user'").select("id").distinct().count() == valid.select("user_id").distinct().count()
    assert f.groupBy("side", "id").count().where("count > 1").count() == 0
    assert set(len(r.features) for r in f.select("features").collect()) == {4}
    nn = plans.als_fit_nonnegative(spark, mid_dir)
    assert nn.select(F.explode("features").alias("v")).where("v < 0").count() == 0
    pred = plans.predict_ratings(spark, mid_dir)
    train, test = plans._train_test(spark, mid_dir)
    base = recommend.baseline_metrics(train, test).first()
    got = recommend.regression_metrics(pred).first()
    assert got.rmse < base.rmse
    cmp = {r.train_fraction: r for r in plans.als_compare_splits(spark, mid_dir).collect()}
    assert set(cmp) == {0.8, 0.6}
    for r in cmp.values():
        assert math.isclose(r.rmse, math.sqrt(r.mse)) and r.mae <= r.rmse


def test_tuning_and_recommendations(spark, small_dir):
    res = plans.als_tune(spark, small_dir)
    rows = res.collect()
    assert len(rows) == 36 and len({r.validation_mae for r in rows}) > 1
    again = plans.als_tune(spark, small_dir)  # resumes from the saved candidates
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    report = plans.als_tune_report(spark, small_dir).first()
    assert (report["rank"], report.max_iter, report.reg) == recommend.best_candidate(res)
    train, test = plans._train_test(spark, small_dir)
    assert report.test_mae < recommend.baseline_metrics(train, test).first().mae
    recs = plans.recommend_all_users(spark, small_dir)
    n_movies = train.select("movie_id").distinct().count()
    per_user = {r.user_id: r["count"] for r in recs.groupBy("user_id").count().collect()}
    assert set(per_user.values()) == {min(15, n_movies)}
    assert len(per_user) == train.select("user_id").distinct().count()
    for u in list(per_user)[:5]:
        scores = [r.score for r in recs.where(F.col("user_id") == u).orderBy("rank").collect()]
        assert scores == sorted(scores, reverse=True)
    some = plans.recommend_for_users(spark, small_dir)
    chosen = recs.where(F.col("user_id").isin(10, 14))
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, chosen.collect()))


class TiedScores:
    """Stands in for a factor model: user 1 scores 90 movies alike, user 2 all differently."""

    def __init__(self, spark):
        self.spark = spark

    def best(self, users, n):
        score = {1: lambda m: 1.0 if m < 90 else 2.0, 2: float}
        rows = [(u, sorted(((m, score[u](m)) for m in range(100)), key=lambda r: (-r[1], -r[0]))[:n]) for u in users]
        return self.spark.createDataFrame(rows, "user_id int, recommendations array<struct<movie_id: int, rating: float>>")

    def recommendForAllUsers(self, n):
        return self.best([1, 2], n)

    def recommendForUserSubset(self, users, n):
        return self.best([r.user_id for r in users.collect()], n)


def test_long_ties_at_the_cut_go_to_the_lower_movie(spark):
    rows = recommend.recommend_all(TiedScores(spark), n=15, slack=3).orderBy("user_id", "rank").collect()
    assert [r.movie_id for r in rows if r.user_id == 1] == [*range(90, 100), *range(5)]
    assert [r.movie_id for r in rows if r.user_id == 2] == list(range(99, 84, -1))


def test_recommended_lists_are_ranked_without_a_shuffle(spark):
    found = recommend.recommend_all(TiedScores(spark), n=15, slack=3)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert [f.dataType.simpleString() for f in found.schema] == ["int", "int", "int", "float"]


def test_read_ratings_csv_roundtrip(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/ratings.parquet").select(
        F.col("movie_id").alias("movieId"), "rating", F.col("user_id").alias("userId"))
    raw.repartition(3).write.option("header", "true").csv(f"{scratch}/csv")
    back = read_ratings_csv(spark, f"{scratch}/csv")
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "int", "int"]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)


def test_similar_movies(spark, small_dir, mid_dir, odd_dir, monkeypatch):
    for folder, paired in ((small_dir, 1000), (mid_dir, 1000), (odd_dir, 1000), (mid_dir, 7)):
        monkeypatch.setattr(recommend, "PAIRED", paired)  # few users a task: popular movies are split
        same_as_sql(plans.similar_movies(spark, folder), folder, plans.SIMILAR_MOVIES_SQL, "ratings")
    none = spark.createDataFrame([], "user_id int, movie_id int, rating int, rated_at timestamp")
    assert recommend.similar_movies(none).collect() == []


def test_similar_movies_counts_pairs_where_they_arise(spark, small_dir):
    found = recommend.similar_movies(valid_ratings(spark.read.parquet(f"{small_dir}/ratings.parquet")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(block#\d+, \d+\)", plan)  # users' lists
    assert not re.search(r"Exchange hashpartitioning\(block#\d+, a#", plan)  # single pairs


def test_tuning_sends_factors_to_few_parts(spark, monkeypatch, scratch):
    real, made = recommend.als, []
    monkeypatch.setattr(recommend, "als", lambda *a: made.append(real(*a)) or made[-1])
    ratings = spark.range(900).selectExpr("int(id % 30) AS user_id", "int(id / 30) AS movie_id", "int(id * 7 % 5) AS rating",
                                          "timestamp_seconds(id) AS rated_at")
    assert recommend.tune(ratings, [(2, 1, 0.1)], f"{scratch}/few").count() == 1
    monkeypatch.setattr(recommend, "RATINGS_PER_BLOCK", 100)  # large inputs get more parts
    assert recommend.tune(ratings, [(2, 1, 0.1)], f"{scratch}/many").count() == 1
    parts = [(m.getNumUserBlocks(), m.getNumItemBlocks()) for m in made]
    assert parts[0] == (2, 2) and min(parts[1]) > 5


def shuffles_on_disk(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return set(re.findall(r"shuffle_(\d+)_", files))


def left_after(spark, before: set[str], most: int) -> int:
    """Shuffles written since ``before`` that stay on disk; Spark deletes files a moment after it is told to."""
    for _ in range(50):
        if len(shuffles_on_disk(spark) - before) <= most:
            break
        time.sleep(0.2)
    return len(shuffles_on_disk(spark) - before)


def test_fits_delete_their_shuffle_files(spark, scratch):
    ratings = spark.range(900).selectExpr("int(id % 30) AS user_id", "int(id / 30) AS movie_id", "int(id * 7 % 5) AS rating",
                                          "timestamp_seconds(id) AS rated_at")
    before = shuffles_on_disk(spark)
    model = recommend.fit(ratings, 2, 10, 0.1, blocks=2)
    assert left_after(spark, before, 8) <= 8  # not two for each iteration
    assert model.rank == 2
    before = shuffles_on_disk(spark)
    recommend.tune(ratings, [(2, 2, reg / 10) for reg in range(1, 7)], f"{scratch}/grid", parallelism=1)
    assert left_after(spark, before, 12) <= 12  # not six or more for each candidate
