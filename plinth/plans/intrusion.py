"""Jobs over network connection capture lines (table ``conn_lines``).

The modelling jobs share one prepared data set: the valid records encoded as
six unscaled numbers (duration, protocol, service and flag codes, source and
destination bytes), the binary class (1 for ``normal.``, else 0) and the
train/test split. It is written once per input under the work directory,
together with the category codes, and reused by the classifiers.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from plinth.operators import classify, encoding, knn, profile, splits
from plinth.operators.ranking import numbered_in_groups
from plinth.session import input_signature, job_dir, latest_attempt, run_dir, saved, write_attempt, write_once
from plinth.sources import connections as conn
from plinth.sources.tables import read_table, table_path

TABLE = "conn_lines"
CATEGORY_CODES = {"protocol_type": "protocol_code", "service": "service_code", "flag": "flag_code"}
FEATURES = ("duration", "protocol_code", "service_code", "flag_code", "src_bytes", "dst_bytes")
NORMAL_LABEL = "normal."
TEST_SIZE, SPLIT_SEED = 0.2, 5


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def _records(spark: SparkSession, folder: str, names=conn.FIELD_NAMES) -> DataFrame:
    return conn.connection_records(_lines(spark, folder), names)


def binary_class(label: str = "label") -> F.Column:
    """``'normal'`` only for a label exactly ``normal.``; anything else is ``'attack'``."""
    return F.when(F.col(label) == NORMAL_LABEL, F.lit("normal")).otherwise(F.lit("attack"))


def class_code(label: str = "label") -> F.Column:
    """1 for ``normal.``, 0 for every other label."""
    return F.when(F.col(label) == NORMAL_LABEL, F.lit(1)).otherwise(F.lit(0))


def encode_features(records: DataFrame, codes: DataFrame) -> DataFrame:
    """``(record_id, six features as doubles)`` from typed records, and ``class_code`` if they have a label."""
    label = [class_code().cast("int").alias("class_code")] if "label" in records.columns else []
    return encoding.encode(records, codes, CATEGORY_CODES).select(
        "record_id", *[F.col(f).cast("double").alias(f) for f in FEATURES], *label)


_USED = ("duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "label")


def prepared(spark: SparkSession, folder: str, test_size: float = TEST_SIZE, seed: int = SPLIT_SEED
             ) -> tuple[DataFrame, DataFrame, str]:
    """The encoded valid records with their split, the category codes and the
    folder they are saved in, beside the quarantined lines. Built once per
    input and reused afterwards."""
    key = (os.path.abspath(folder), input_signature(spark, table_path(folder, TABLE)), test_size, seed)

    def build(path: str) -> None:
        # Four actions read the records (codes, split histogram, cut, write):
        # parse them once.
        records = _records(spark, folder, _USED).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            encoding.category_codes(records, list(CATEGORY_CODES)).write.mode("error").parquet(os.path.join(path, "codes"))
            codes = spark.read.parquet(os.path.join(path, "codes"))
            split = splits.exact_split(encode_features(records, codes), "record_id", test_size, seed)
            split.write.mode("error").parquet(os.path.join(path, "data"))
        finally:
            records.unpersist()
        rejected = conn.quarantined_connections(conn.parse_connections(_lines(spark, folder)))
        rejected.write.mode("error").parquet(os.path.join(path, "quarantine"))

    base = write_once(spark, job_dir(spark, "intrusion_prepared", *key), build)
    codes = spark.read.parquet(os.path.join(base, "codes"))
    return spark.read.parquet(os.path.join(base, "data")), codes, base


def ingest_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw lines as a typed Parquet table with quarantine and capture list."""
    dest = run_dir(spark, "ingest_connections")
    conn.ingest(_lines(spark, folder), dest)
    return conn.landed_records(spark, dest)


def connection_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw lines per comma-separated field count."""
    return (_lines(spark, folder).groupBy(conn.field_count("line").cast("int").alias("n_fields"))
            .agg(F.count(F.lit(1)).alias("lines")))


def _text_fields(spark: SparkSession, folder: str, names) -> DataFrame:
    parsed = conn.parse_connections(_lines(spark, folder))
    return parsed.where(F.col("reason").isNull()).select(*[conn.field(n, typed=False) for n in names])


def connection_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency tables of protocol, service, flag, label and same-service rate
    (as written) over the valid records, in one pass."""
    names = ("protocol_type", "service", "flag", "label", "same_srv_rate")
    return profile.field_value_counts(_text_fields(spark, folder, names), names)


def sorted_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(field, rank, value, count)``: every value of the profiled fields, rarest first."""
    ranked = numbered_in_groups(connection_profile(spark, folder), "field", ["count", "value"])
    return ranked.select("field", F.col("rank").cast("int").alias("rank"), "value", "count")


def most_common_labels(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n most frequent labels among valid records."""
    return profile.most_common(_text_fields(spark, folder, ("label",)), "label", n)


def least_common_same_srv_rates(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The n least frequent same-service rate texts among valid records."""
    return profile.least_common(_text_fields(spark, folder, ("same_srv_rate",)), "same_srv_rate", n, "value")


def binarize_label(spark: SparkSession, folder: str) -> DataFrame:
    """``(record_id, class)`` with class normal or attack."""
    return _records(spark, folder, ("label",)).select("record_id", binary_class().alias("class"))


def connection_features(spark: SparkSession, folder: str) -> DataFrame:
    """The six encoded features and the class code of every valid record."""
    records = _records(spark, folder, _USED)
    codes = saved(encoding.category_codes(records, list(CATEGORY_CODES)), "category_codes")
    return encode_features(records, codes)


def preview_connections(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first n valid records by record_id with their main fields."""
    names = ("duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "label")
    return _records(spark, folder, names).drop("capture").orderBy("record_id").limit(n)


def capture_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture file: valid and quarantined lines, the share of valid ones
    and the most frequent rejection reason (ties by reason), to spot a bad
    capture hour before its records feed the models."""
    parsed = conn.parse_connections(_lines(spark, folder)).select("capture", "reason")
    per_reason = parsed.groupBy("capture", "reason").agg(F.count(F.lit(1)).alias("n"))
    totals = per_reason.groupBy("capture").agg(
        F.sum(F.when(F.col("reason").isNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("valid"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint")
        .alias("quarantined"))
    worst = Window.partitionBy("capture").orderBy(F.col("n").desc(), F.col("reason").asc())
    top = (per_reason.where(F.col("reason").isNotNull()).withColumn("_rn", F.row_number().over(worst))
           .where(F.col("_rn") == 1).select("capture", F.col("reason").alias("top_reason")))
    return (totals.join(top, "capture", "left")
            .select("capture", "valid", "quarantined",
                    (F.col("valid") / (F.col("valid") + F.col("quarantined"))).alias("valid_share"),
                    "top_reason"))


def list_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """Capture files with their line counts and sizes."""
    return conn.capture_files(_lines(spark, folder))


def connection_exact_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test split with exactly ceil(0.2 n) test records (seed 5); saved."""
    data, _, _ = prepared(spark, folder)
    return data.select("record_id", "split")


def _svm(spark: SparkSession, folder: str, C: float = 1.0):
    """The prepared data, codes and the linear SVM fitted on its train split
    (fitted once and saved beside the data)."""
    data, codes, base = prepared(spark, folder)
    models = os.path.join(base, f"linear_svc_C{C}")
    path = latest_attempt(spark, models)
    if path is None:
        model = classify.fit_linear_svc(data.where(F.col("split") == "train"), FEATURES, "class_code", C=C)
        path = write_attempt(spark, models, lambda p: model.write().save(p))
    return data, codes, classify.LinearSVCModel.load(path), path


def pinned_svm(spark: SparkSession, folder: str, pin: str):
    """The category codes and linear SVM that ``pin`` names. The first call fits
    (or finds) the model over ``folder`` and records it there; later calls keep
    it, whatever has landed since."""
    def choose(path: str) -> None:
        model_path = _svm(spark, folder)[3]
        base = os.path.dirname(os.path.dirname(model_path))
        spark.createDataFrame([(base, model_path)], "base string, model string").coalesce(1).write.parquet(path)

    chosen = spark.read.parquet(write_once(spark, pin, choose)).first()
    codes = spark.read.parquet(os.path.join(chosen["base"], "codes"))
    return codes, classify.LinearSVCModel.load(chosen["model"])


def linear_svc_intrusion(spark: SparkSession, folder: str, C: float = 1.0) -> DataFrame:
    """Fit the linear SVM on the train split; predict every valid record.

    The model is saved next to the category codes of the prepared data."""
    data, _, model, _ = _svm(spark, folder, C)
    return data.select("record_id", "split", classify.predict(model, FEATURES).alias("prediction"))


def knn_join(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k nearest train records of every test record."""
    data, _, _ = prepared(spark, folder)
    return knn.knn_join(data.where(F.col("split") == "test"), data.where(F.col("split") == "train"),
                        FEATURES, k)


def _knn_predictions(data: DataFrame, k: int) -> DataFrame:
    train = data.where(F.col("split") == "train")
    pred = knn.knn_classify(data, train, FEATURES, "class_code", k)
    return (data.select("record_id", "split", "class_code")
            .join(pred.withColumnRenamed("query_id", "record_id"), "record_id"))


def _saved_knn_predictions(spark: SparkSession, folder: str, k: int) -> DataFrame:
    """k-NN predictions of every valid record, computed once per prepared data
    set and saved beside it."""
    data, _, base = prepared(spark, folder)
    path = write_once(spark, os.path.join(base, f"knn_predictions_k{k}"),
                      lambda p: _knn_predictions(data, k).write.mode("error").parquet(p))
    return spark.read.parquet(path)


def knn_classify(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Majority class of the k nearest train records, for every valid record."""
    return _saved_knn_predictions(spark, folder, k).select("record_id", "split", "prediction")


def intrusion_report(spark: SparkSession, folder: str, C: float = 1.0, k: int = 5) -> DataFrame:
    """Train and test accuracy of the linear SVM and of k-NN: four rows."""
    data, _, model, _ = _svm(spark, folder, C)
    svm = data.select("split", "class_code", classify.predict(model, FEATURES).alias("prediction"))
    nn = _saved_knn_predictions(spark, folder, k).select("split", "class_code", "prediction")
    rows = (svm.withColumn("model", F.lit("linear_svm"))
            .unionByName(nn.withColumn("model", F.lit("knn"))))
    return (rows.groupBy("model", "split")
            .agg(F.avg((F.col("class_code") == F.col("prediction")).cast("double")).alias("accuracy")))


# DuckDB statements over a view ``conn_lines`` that state what the jobs return.
VALID_CTE = r"""
WITH s AS (
  SELECT record_id, capture, line,
         string_split(regexp_replace(line, '\r$', ''), ',') AS f,
         regexp_replace(line, '\r$', '') AS t
  FROM conn_lines
), v AS (
  SELECT * FROM s
  WHERE len(f) = 42 AND regexp_full_match(t,
    '[0-9]+,[^,]*,[^,]*,[^,]*,([0-9]+,){20}([0-9]+(\.[0-9]+)?,){7}[0-9]+,[0-9]+,([0-9]+(\.[0-9]+)?,){8}[^,]*')
)
"""

CONNECTION_FIELD_COUNTS_SQL = r"""
SELECT CAST(len(string_split(regexp_replace(line, '\r$', ''), ',')) AS INTEGER) AS n_fields, COUNT(*) AS lines
FROM conn_lines GROUP BY 1
"""

CONNECTION_PROFILE_SQL = VALID_CTE + """
SELECT field, value, COUNT(*) AS count FROM (
  SELECT 'protocol_type' AS field, f[2] AS value FROM v UNION ALL
  SELECT 'service', f[3] FROM v UNION ALL
  SELECT 'flag', f[4] FROM v UNION ALL
  SELECT 'label', f[42] FROM v UNION ALL
  SELECT 'same_srv_rate', f[29] FROM v)
GROUP BY field, value
"""

SORTED_VALUE_COUNTS_SQL = (
    "SELECT field, CAST(row_number() OVER (PARTITION BY field ORDER BY count, value) AS INTEGER) AS rank, value, count"
    f" FROM ({CONNECTION_PROFILE_SQL})"
)

MOST_COMMON_LABELS_SQL = VALID_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, label) AS INTEGER) AS rank, label, count
FROM (SELECT f[42] AS label, COUNT(*) AS count FROM v GROUP BY 1)
ORDER BY count DESC, label LIMIT 20
"""

LEAST_COMMON_SAME_SRV_RATES_SQL = VALID_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count, value) AS INTEGER) AS rank, value, count
FROM (SELECT f[29] AS value, COUNT(*) AS count FROM v GROUP BY 1)
ORDER BY count, value LIMIT 50
"""

BINARIZE_LABEL_SQL = VALID_CTE + """
SELECT record_id, CASE WHEN f[42] = 'normal.' THEN 'normal' ELSE 'attack' END AS class FROM v
"""

CONNECTION_FEATURES_SQL = VALID_CTE + """
SELECT record_id, CAST(f[1] AS DOUBLE) AS duration,
       CAST(dense_rank() OVER (ORDER BY f[2]) - 1 AS DOUBLE) AS protocol_code,
       CAST(dense_rank() OVER (ORDER BY f[3]) - 1 AS DOUBLE) AS service_code,
       CAST(dense_rank() OVER (ORDER BY f[4]) - 1 AS DOUBLE) AS flag_code,
       CAST(f[5] AS DOUBLE) AS src_bytes, CAST(f[6] AS DOUBLE) AS dst_bytes,
       CASE WHEN f[42] = 'normal.' THEN 1 ELSE 0 END AS class_code
FROM v
"""

PREVIEW_CONNECTIONS_SQL = VALID_CTE + """
SELECT record_id, CAST(f[1] AS BIGINT) AS duration, f[2] AS protocol_type, f[3] AS service, f[4] AS flag,
       CAST(f[5] AS BIGINT) AS src_bytes, CAST(f[6] AS BIGINT) AS dst_bytes, f[42] AS label
FROM v ORDER BY record_id LIMIT 10
"""

LIST_CAPTURE_FILES_SQL = """
SELECT capture, COUNT(*) AS records, CAST(SUM(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM conn_lines GROUP BY capture
"""

_DUCK_TYPE = {"int": "BIGINT", "rate": "DOUBLE", "text": "VARCHAR"}

INGEST_CONNECTIONS_SQL = VALID_CTE + "SELECT record_id, capture, " + ", ".join(
    f"CAST(f[{i + 1}] AS {_DUCK_TYPE[kind]}) AS {name}" for i, (name, kind) in enumerate(conn.CONNECTION_FIELDS)
) + " FROM v"

LABEL_COUNTS_SQL = VALID_CTE + "SELECT f[42] AS label, COUNT(*) AS count FROM v GROUP BY 1"

CAPTURE_QUALITY_SQL = r"""
WITH s AS (
  SELECT capture, string_split(regexp_replace(line, '\r$', ''), ',') AS f, regexp_replace(line, '\r$', '') AS t
  FROM conn_lines
), r AS (
  SELECT capture, CASE
    WHEN NOT regexp_full_match(t,
      '[0-9]+,[^,]*,[^,]*,[^,]*,([0-9]+,){20}([0-9]+(\.[0-9]+)?,){7}[0-9]+,[0-9]+,([0-9]+(\.[0-9]+)?,){8}[^,]*')
    THEN CASE WHEN len(f) <> 42 THEN 'expected 42 fields, found ' || CAST(len(f) AS VARCHAR)
              ELSE 'malformed numeric field' END
  END AS reason
  FROM s
), per AS (SELECT capture, reason, COUNT(*) AS n FROM r GROUP BY capture, reason),
tot AS (
  SELECT capture, CAST(SUM(CASE WHEN reason IS NULL THEN n ELSE 0 END) AS BIGINT) AS valid,
         CAST(SUM(CASE WHEN reason IS NOT NULL THEN n ELSE 0 END) AS BIGINT) AS quarantined
  FROM per GROUP BY capture
), top AS (
  SELECT capture, reason AS top_reason FROM (
    SELECT capture, reason, row_number() OVER (PARTITION BY capture ORDER BY n DESC, reason) AS rn
    FROM per WHERE reason IS NOT NULL) WHERE rn = 1
)
SELECT tot.capture, valid, quarantined, valid / (valid + quarantined) AS valid_share, top_reason
FROM tot LEFT JOIN top USING (capture)
"""
