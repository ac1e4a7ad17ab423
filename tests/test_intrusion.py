import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.operators import classify, knn
from plinth.plans import intrusion
from plinth.sources import connections as conn

from comparing import same_as_sql

SQL_JOBS = ["capture_quality", "connection_field_counts", "connection_profile", "most_common_labels", "least_common_same_srv_rates",
            "binarize_label", "connection_features", "preview_connections", "list_capture_files"]


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_connection_jobs_match_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(intrusion, name)(spark, folder)
    same_as_sql(df, folder, getattr(intrusion, name.upper() + "_SQL"), "conn_lines")


def test_validation_rules(spark):
    good = ",".join(["0", "tcp", "http", "SF"] + ["1"] * 20 + ["0.50"] * 7 + ["3", "4"] + ["1"] * 8 + ["normal."])
    rows = [good, good + "\r", " " + good, good.replace("tcp", " tcp"), good + ",x", good.rsplit(",", 1)[0],
            good.replace(",1,", ",12a,", 1), "", good.replace("normal.", "NORMAL."), good + "\r\r"]
    from plinth.sources.connections import connection_records
    lines = spark.createDataFrame([(i, "c", r) for i, r in enumerate(rows)], "record_id long, capture string, line string")
    got = {r.record_id: r.protocol_type for r in connection_records(lines).collect()}
    assert sorted(got) == [0, 1, 3, 8, 9]
    assert got[3] == " tcp"


def brute_knn(train, queries, k):
    tf = np.array([t[1] for t in train], dtype=float)
    tid = np.array([t[0] for t in train])
    out = {}
    for qid, qf in queries:
        d = np.sqrt(((np.array(qf)[None, :] - tf) ** 2).sum(axis=1))
        order = np.lexsort((tid, d))[:k]
        out[qid] = [(int(tid[o]), float(d[o])) for o in order]
    return out


def test_knn_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    train = [(i, [float(v) for v in rng.integers(0, 4, size=3)]) for i in range(300)]
    queries = [(1000 + i, [float(v) for v in rng.integers(0, 4, size=3)]) for i in range(60)]
    tdf = spark.createDataFrame([(i, *f) for i, f in train], "record_id long, a double, b double, c double")
    qdf = spark.createDataFrame([(i, *f) for i, f in queries], "record_id long, a double, b double, c double")
    want = brute_knn(train, queries, 5)
    for cell_size in (8, 5000):
        got = {}
        for r in knn.knn_join(qdf, tdf, ["a", "b", "c"], 5, cell_size=cell_size).collect():
            got.setdefault(r.query_id, []).append((r.rank, r.neighbor_id, r.distance))
        for q, rows in got.items():
            rows.sort()
            assert [(i, round(d, 9)) for _, i, d in rows] == [(i, round(d, 9)) for i, d in want[q]]
        assert set(got) == set(want)


def test_knn_classify_vote(spark):
    train = spark.createDataFrame([(i, float(i), i // 3) for i in range(6)], "record_id long, x double, y int")
    queries = spark.createDataFrame([(10, 0.0), (11, 5.0)], "record_id long, x double")
    got = dict((r.query_id, r.prediction) for r in knn.knn_classify(queries, train, ["x"], "y", 5).collect())
    assert got == {10: 0, 11: 1}


def test_knn_join_job_against_brute_force(spark, small_dir):
    data, _, _ = intrusion.prepared(spark, small_dir)
    rows = data.collect()
    feats = list(intrusion.FEATURES)
    train = [(r.record_id, [r[f] for f in feats]) for r in rows if r.split == "train"]
    test = [(r.record_id, [r[f] for f in feats]) for r in rows if r.split == "test"]
    want = brute_knn(train, test, 5)
    got = {}
    for r in intrusion.knn_join(spark, small_dir).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.neighbor_id, r.distance))
    assert set(got) == set(want)
    for q, rs in got.items():
        rs.sort()
        assert [i for _, i, _ in rs] == [i for i, _ in want[q]]


def test_svm_beats_majority_and_report(spark, small_dir):
    pred = intrusion.linear_svc_intrusion(spark, small_dir)
    data, _, _ = intrusion.prepared(spark, small_dir)
    test = data.where("split = 'test'").join(pred.select("record_id", "prediction"), "record_id")
    acc = classify.accuracy(test, "class_code", "prediction").first()[0]
    assert acc >= classify.majority_share(test, "class_code")
    report = {(r.model, r.split): r.accuracy for r in intrusion.intrusion_report(spark, small_dir).collect()}
    assert set(report) == {("linear_svm", "train"), ("linear_svm", "test"), ("knn", "train"), ("knn", "test")}
    assert abs(report[("linear_svm", "test")] - acc) < 1e-12
    nn = intrusion.knn_classify(spark, small_dir).join(data.select("record_id", "class_code"), "record_id")
    knn_test = classify.accuracy(nn.where("split = 'test'"), "class_code", "prediction").first()[0]
    assert abs(report[("knn", "test")] - knn_test) < 1e-12
    assert knn_test >= classify.majority_share(test, "class_code")


def test_knn_with_heavy_ties_on_the_cut_axis(spark):
    # most rows share one value of the widest feature, so cells need a second cut
    rng = np.random.default_rng(11)
    def row(i):
        x = 500.0 if i % 7 == 0 else 0.0
        return (i, [x, float(rng.integers(0, 60)), float(rng.integers(0, 3))])
    train = [row(i) for i in range(1500)]
    queries = [(10_000 + i, row(i)[1]) for i in range(200)]
    tdf = spark.createDataFrame([(i, *f) for i, f in train], "record_id long, a double, b double, c double")
    qdf = spark.createDataFrame([(i, *f) for i, f in queries], "record_id long, a double, b double, c double")
    want = brute_knn(train, queries, 5)
    got = {}
    for r in knn.knn_join(qdf, tdf, ["a", "b", "c"], 5, cell_size=16).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.neighbor_id, r.distance))
    assert set(got) == set(want)
    for q, rows in got.items():
        rows.sort()
        assert [i for _, i, _ in rows] == [i for i, _ in want[q]]


def test_one_large_group_is_numbered_by_several_tasks(spark, scratch, monkeypatch):
    from plinth.operators import ranking
    monkeypatch.setattr(ranking, "run_dir", lambda *_: f"{scratch}/numbered")
    # Without merging small ranges, as with larger data.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(5000).select(F.when(F.col("id") < 4000, "big").otherwise("small").alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
        got = ranking.numbered_in_groups(rows, "g", ["v"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for group in ("big", "small"):
        of = sorted((r["rank"], r["v"]) for r in got if r["g"] == group)
        assert [r for r, _ in of] == list(range(1, len(of) + 1)) and [v for _, v in of] == sorted(v for _, v in of)
    big = spark.read.parquet(f"{scratch}/numbered").where("g = 'big'")
    assert big.select(F.shiftright("_place", 33)).distinct().count() > 3


def test_landed_lines_are_parsed_once_into_both_outputs(spark, mid_dir, scratch):
    lines = spark.read.parquet(f"{mid_dir}/conn_lines.parquet")
    counts = conn.ingest(lines, f"{scratch}/landed")
    records, rejected = conn.landed_records(spark, f"{scratch}/landed"), conn.landed_quarantine(spark, f"{scratch}/landed")
    assert counts == {"valid": records.count(), "rejected": rejected.count()} and counts["rejected"] > 0
    parsed = conn.parse_connections(lines)
    assert records.exceptAll(conn.valid_connections(parsed)).isEmpty()
    assert sorted(map(tuple, rejected.collect())) == sorted(map(tuple, conn.quarantined_connections(parsed).collect()))
    files = spark.read.parquet(f"{scratch}/landed/captures")
    assert sorted(map(tuple, files.collect())) == sorted(map(tuple, conn.capture_files(lines).collect()))
    assert conn.ingest(lines.limit(0), f"{scratch}/none") == {"valid": 0, "rejected": 0}
    assert conn.landed_records(spark, f"{scratch}/none").collect() == []


def test_cells_stay_small_whatever_is_tied(spark, monkeypatch):
    # The two widest features have few values; one of them is nearly always the largest.
    rng = np.random.default_rng(4)
    def row(i):
        return (i, [1000.0 if i % 50 else -float(i), 700.0 * (i % 3 == 0), float(rng.integers(0, 50)), float(rng.integers(0, 9))])
    train, queries = [row(i) for i in range(1500)], [(10_000 + i, row(i)[1]) for i in range(150)]
    schema = "record_id long, a double, b double, c double, d double"
    points, write = [], knn.saved
    monkeypatch.setattr(knn, "saved", lambda df, name: points.append((name, write(df, name))) or points[-1][1])
    near = knn.knn_join(spark.createDataFrame([(i, *f) for i, f in queries], schema),
                        spark.createDataFrame([(i, *f) for i, f in train], schema), list("abcd"), 5, cell_size=20)
    want, got = brute_knn(train, queries, 5), {}
    for r in near.collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.neighbor_id))
    assert {q: [i for _, i in sorted(rows)] for q, rows in got.items()} == {q: [i for i, _ in rows] for q, rows in want.items()}
    cells = [df for name, df in points if name == "knn_points"][-1].where("single").groupBy("cell").count()
    assert cells.count() > 50 and cells.agg(F.max("count")).first()[0] <= 20


def test_svm_keeps_the_start_if_nothing_was_better(spark, monkeypatch):
    from types import SimpleNamespace
    # A history as the solver leaves it when every step made things worse.
    monkeypatch.setattr(classify.LinearSVCModel, "summary", lambda _: SimpleNamespace(objectiveHistory=[0.4, 0.9, 0.7]))
    rows = spark.createDataFrame([(float(i), int(i > 5)) for i in range(12)], "x double, y int")
    model = classify.fit_linear_svc(rows, ["x"], "y")
    assert model.coefficients.toArray().tolist() == [0.0] and model.intercept == 0.0
