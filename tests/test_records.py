import os

import pytest
from pyspark.sql import functions as F

from plinth.operators import kmeans
from plinth.plans import records
from plinth.sources.records import parse_integers, parse_key_amounts, parse_points, rejected, valid

from comparing import same_as_sql


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir", "mid_dir"])
@pytest.mark.parametrize("name,table", [
    ("parity_count", "number_lines"), ("salary_totals", "salary_lines"),
    ("parse_points", "point_lines"), ("assign_clusters", "point_lines"),
    ("update_centroids", "point_lines"), ("cluster_sizes", "point_lines"), ("kmeans_cost", "point_lines"),
])
def test_record_jobs_match_sql(spark, request, folder_fixture, name, table):
    folder = request.getfixturevalue(folder_fixture)
    fn = records.parse_point_lines if name == "parse_points" else getattr(records, name)
    sql = getattr(records, name.upper() + "_SQL")
    same_as_sql(fn(spark, folder), folder, sql, table, digits=6)


def test_integer_rules(spark):
    vals = ["-3", "-2", "0", "7", "9", " 42 ", "+17", "-0", "3.0", "1e3", "0x1F", "1,000", "NaN", "--5",
            "7\r", "１２", "", "9223372036854775807", "9223372036854775808", "-9223372036854775808"]
    lines = spark.createDataFrame(list(enumerate(vals)), "line_id long, value string")
    parsed = parse_integers(lines)
    got = {r.value: r.n for r in valid(parsed, ["value", "n"]).collect()}
    assert got == {"-3": -3, "-2": -2, "0": 0, "7": 7, "9": 9, " 42 ": 42, "+17": 17, "-0": 0, "7\r": 7,
                   "9223372036854775807": 9223372036854775807,
                   "-9223372036854775808": -9223372036854775808}
    assert rejected(parsed, ["line_id", "value"]).count() + len(got) == len(vals)


def test_parity_of_negative_odd_numbers(spark):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(["-3", "-2", "0", "7", "9"])],
                                  "line_id long, value string")
    parsed = parse_integers(lines)
    from plinth.functions.numeric import parity
    got = dict(valid(parsed, ["n"]).groupBy(parity("n").alias("p")).count().collect())
    assert got == {"even": 2, "odd": 3}


def test_key_amount_rules(spark):
    rows = ["IT 10", "HR 5", "IT -3 x", "Ops  5", "Ops\t5", "ops 1", " Ops 4", "Ops 123k", "Ops 7\r", ""]
    lines = spark.createDataFrame(list(enumerate(rows)), "line_id long, value string")
    got = {r.key: r.total for r in valid(parse_key_amounts(lines), ["key", "amount"])
           .groupBy("key").agg(F.sum("amount").alias("total")).collect()}
    assert got == {"IT": 7, "HR": 5, "ops": 1, "Ops": 7}


def test_point_rules(spark):
    rows = ["1.5,2", " 3 , 4 ", "1,2,extra", "NaN,1.0", "Infinity,2", "x,y", "", "5", "1e999,1",
            "1.82e+01,-1.0e-1", "1;2"]
    lines = spark.createDataFrame(list(enumerate(rows)), "point_id long, value string")
    got = {r.point_id: (r.x, r.y) for r in valid(parse_points(lines), ["point_id", "x", "y"]).collect()}
    assert got == {0: (1.5, 2.0), 1: (3.0, 4.0), 2: (1.0, 2.0), 9: (18.2, -0.1)}


def test_nearest_centre_ties_go_low(spark):
    pts = spark.createDataFrame([(0.0, 0.0)], "x double, y double")
    assert kmeans.assign_clusters(pts, [(1.0, 0.0), (-1.0, 0.0)]).first().cluster == 0


def test_refine_drops_empty_clusters_and_renumbers(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)], "x double, y double")
    start = [(-40.0, -40.0), (1.0, 1.0), (9.0, 3.0)]
    assert kmeans.refine(pts, start, passes=1) == [(1, 0.0, 1.0), (2, 10.0, 1.0)]
    assert kmeans.refine(pts, start, passes=2) == [(0, 0.0, 1.0), (1, 10.0, 1.0)]


def test_cost_never_rises(spark, small_dir):
    pts = records.valid_points(spark, small_dir)
    centres = [(-10.0, 5.0), (0.0, 0.0), (20.0, 30.0), (40.0, 40.0)]
    last = None
    for passes in range(1, 6):
        rows = kmeans.refine(pts, centres, passes)
        cost = kmeans.kmeans_cost(pts, [(x, y) for _, x, y in rows]).first().cost
        if last is not None:
            assert cost <= last + 1e-6
        last = cost


def test_seeded_start_rules():
    for k in (3, 6, 50):
        s = kmeans.seeded_start(k, 7)
        xs, ys = [p[0] for p in s], [p[1] for p in s]
        assert len(set(xs)) == k and len(set(ys)) == k
        assert all(-50 <= v < 50 and v == int(v) for v in xs + ys)
    assert kmeans.seeded_start(6, 7) == kmeans.seeded_start(6, 7)
    with pytest.raises(ValueError):
        kmeans.seeded_start(101, 1)


def test_kmeans_job_reproducible_and_published(spark, small_dir, scratch):
    out = os.path.join(scratch, "centres")
    a = records.kmeans_job(spark, small_dir, 3, seed=11, output=out)
    rows_a = sorted(tuple(r) for r in a.collect())
    b = records.kmeans_job(spark, small_dir, 3, seed=11, output=out)
    assert sorted(tuple(r) for r in b.collect()) == rows_a
    again = kmeans.refine(records.valid_points(spark, small_dir), kmeans.seeded_start(3, 11), 20)
    assert [tuple(r) for r in again] == rows_a
    published = []
    from plinth.session import latest_attempt
    for r in spark.read.text(latest_attempt(spark, out)).collect():
        c, point = r.value.split("\t")
        x, y = point.split(",")
        published.append((int(c), float(x), float(y)))
    assert sorted(published) == rows_a


def test_resume_after_stop_equals_straight_run(spark, small_dir, scratch):
    pts = records.valid_points(spark, small_dir)
    start = [(-30.0, -20.0), (0.0, 10.0), (25.0, 45.0), (49.0, -50.0)]
    straight = kmeans.refine(pts, start, 20)
    state = os.path.join(scratch, "state")
    kmeans.refine_resumable(pts, start, state, passes=3)  # stop after three passes
    assert kmeans.last_saved_pass(spark, state) == 3
    saved = kmeans.load_pass(spark, state, 3)
    assert saved == kmeans.refine(pts, start, 3)
    resumed = kmeans.refine_resumable(pts, start, state, passes=20)
    assert resumed == straight


def test_line_feed_is_not_trimmed(spark):
    lines = spark.createDataFrame([(1, "7\n"), (2, "7\r")], "line_id long, value string")
    assert [r.line_id for r in valid(parse_integers(lines), ["line_id"]).collect()] == [2]
    pts = spark.createDataFrame([(1, "1,2\n"), (2, "1,2,\n")], "point_id long, value string")
    assert [r.point_id for r in valid(parse_points(pts), ["point_id"]).collect()] == [2]


def test_kmeans_compare_matches_the_seeded_jobs(spark, small_dir, scratch):
    got = {r.k: r for r in records.kmeans_compare(spark, small_dir, ks=(3, 6), seed=11).collect()}
    pts = records.valid_points(spark, small_dir)
    for k in (3, 6):
        final = kmeans.refine(pts, kmeans.seeded_start(k, 11), 20)
        cost = kmeans.kmeans_cost(pts, [(x, y) for _, x, y in final]).first()
        assert got[k].clusters == len(final) <= k
        assert abs(got[k].cost - cost.cost) < 1e-6 * max(1.0, cost.cost)
        assert got[k].points == cost.points
