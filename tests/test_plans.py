"""The physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from plinth.plans import intrusion, ratings, records, text, workforce


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_top_k_does_not_sort_everything(spark, small_dir):
    p = plan(text.top_words(spark, small_dir))
    assert "TakeOrderedAndProject" in p
    p = plan(ratings.top_movies(spark, small_dir))
    assert "TakeOrderedAndProject" in p


def test_per_group_top_k_limits_before_the_shuffle(spark, small_dir):
    p = plan(text.top_words_by_book(spark, small_dir))
    assert "WindowGroupLimit" in p and "Partial" in p and "Final" in p


def test_keyword_filter_runs_before_the_aggregate(spark, small_dir):
    p = plan(text.keyword_count(spark, small_dir))
    agg_at = p.index("partial_count")
    assert "Filter" in p[agg_at:]  # listed below the partial aggregate, so it runs first


def test_report_filters_reach_the_scan(spark, small_dir):
    p = plan(workforce.occupations_in_category(spark, small_dir))
    pushed = p[p.index("PushedFilters"):].splitlines()[0]
    assert "EqualTo(major_category" in pushed and "EqualTo(year" in pushed
    assert "ReadSchema: struct<year:int,occupation:string,major_category:string,minor_category:string>" in p


def test_cluster_assignment_needs_no_join_or_shuffle(spark, small_dir):
    p = plan(records.assign_clusters(spark, small_dir))
    assert "Exchange" not in p and "Join" not in p


def test_category_encoding_does_not_shuffle_the_records(spark, small_dir):
    p = plan(intrusion.connection_features(spark, small_dir))
    # a small input may be spread round-robin; the code table goes to every task
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p and "hashpartitioning" not in p


def test_no_python_in_counting_jobs(spark, small_dir):
    for df in (text.word_count(spark, small_dir), text.clean_word_count(spark, small_dir),
               intrusion.connection_profile(spark, small_dir)):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p
