import pytest
from pyspark.sql import functions as F

from plinth.operators import words
from plinth.plans import text
from plinth.sources.text import drop_header

from comparing import same_as_sql


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["word_count", "line_count", "keyword_count", "clean_word_count",
                                  "top_words", "rarest_words", "top_words_by_book",
                                  "tokenize_lines", "drop_header_lines"])
def test_text_jobs_match_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(text, name)(spark, folder)
    sql = getattr(text, name.upper() + "_SQL")
    same_as_sql(df, folder, sql, "text_lines")


def test_tokenizer_edge_cases(spark):
    # "a  b\ta," exercises double spaces, a tab and glued punctuation.
    lines = spark.createDataFrame([(1, "a  b\ta,")], "line_id long, line string")
    ws = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert ws == {"a": 1, "b": 1, "a,": 1}
    sp = {r.word: r["count"] for r in words.word_count(lines, mode="space").collect()}
    assert sp == {"a": 1, "": 1, "b\ta,": 1}
    cl = {r.word: r["count"] for r in words.word_count(lines, mode="clean").collect()}
    assert cl == {"a": 1, "b\ta": 1}


def test_clean_rule_keeps_non_ascii_marks(spark):
    lines = spark.createDataFrame([(1, "don't well-known -- «é»")], "line_id long, line string")
    got = {r.word: r["count"] for r in words.clean_word_count(lines).collect()}
    assert got == {"dont": 1, "wellknown": 1, "«é»": 1}


def test_vertical_tab_is_part_of_a_whitespace_token(spark):
    lines = spark.createDataFrame([(1, "a\u000bb c\fd")], "line_id long, line string")
    got = sorted(r.word for r in words.tokenize(lines).collect())
    assert got == ["a\u000bb", "c", "d"]


def test_keyword_count_is_exact_and_drops_absent(spark):
    lines = spark.createDataFrame([(1, "Lord Lord, lord")], "line_id long, line string")
    got = [tuple(r) for r in words.keyword_count(lines, ["Lord", "why", "Lord"]).collect()]
    assert got == [("Lord", 1)]


def test_line_count_empty_gives_no_row(spark):
    lines = spark.createDataFrame([], "line_id long, line string")
    assert words.line_count(lines).collect() == []


def test_drop_header_keeps_near_copies(spark):
    rows = [(1, 1, 1, "TITLE"), (2, 1, 2, "x"), (3, 1, 3, "TITLE"), (4, 1, 4, "TITLE "), (5, 1, 5, "TITLE\r")]
    lines = spark.createDataFrame(rows, "line_id long, book_id long, line_no int, line string")
    got = sorted(r.line_id for r in drop_header(lines).collect())
    assert got == [2, 4, 5]


def test_word_counts_add_up_over_pieces(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/text_lines.parquet")
    a, b = lines.where("line_id % 2 = 0"), lines.where("line_id % 2 = 1")
    whole = {r.word: r["count"] for r in words.word_count(lines).collect()}
    parts = {}
    for piece in (a, b):
        for r in words.word_count(piece).collect():
            parts[r.word] = parts.get(r.word, 0) + r["count"]
    assert whole == parts
    total = lines.select(F.sum(F.size(F.regexp_extract_all("line", F.lit(r"[^ \t\n\r\f]+"), 0)))).first()[0]
    assert sum(whole.values()) == total


def test_approx_distinct_words_within_bound(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/text_lines.parquet")
    exact = words.word_count(lines).count()
    est = text.approx_distinct_words(spark, mid_dir).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    est2 = words.approx_distinct_words(lines.repartition(3)).first()[0]
    assert abs(est2 - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/text_lines.parquet")
    exact = {r.word: r["count"] for r in words.word_count(lines).collect()}
    total = sum(exact.values())
    e = 0.001 * total
    got = {r.word: r["count"] for r in text.approx_top_words(spark, mid_dir).collect()}
    assert len(got) == 10
    for w, c in got.items():
        assert abs(c - exact[w]) <= e
    tenth = sorted(exact.values(), reverse=True)[9]
    for w, c in exact.items():
        if c > tenth + 2 * e:
            assert w in got
