import gzip
import os

from pyspark.sql import functions as F
from plinth.sources import connections as conn
from plinth.sources.files import describe_fields, list_files, read_capture_records


def write_gzip_captures(spark, folder, dest):
    """Write the conn_lines rows back out as one gzip text file per capture."""
    rows = spark.read.parquet(f"{folder}/conn_lines.parquet").orderBy("record_id").collect()
    by_capture = {}
    for r in rows:
        by_capture.setdefault(r.capture, []).append(r.line)
    os.makedirs(dest)
    for name, lines in by_capture.items():
        with gzip.open(os.path.join(dest, name if name.endswith(".gz") else name + ".gz"), "wt",
                       encoding="utf-8", newline="") as f:
            for line in lines:
                f.write(line + "\n")
    return by_capture


def test_list_files_reads_no_content(spark, small_dir, scratch):
    files = list_files(spark, small_dir, "*.parquet")
    names = {r.name: r.length for r in files.collect()}
    assert names["conn_lines.parquet"] == os.path.getsize(f"{small_dir}/conn_lines.parquet")
    assert "content" not in files.columns


def test_describe_fields(spark, small_dir):
    recs = conn.connection_records(spark.read.parquet(f"{small_dir}/conn_lines.parquet"))
    desc = describe_fields(recs).collect()
    assert len(desc) == 44 and desc[2].name == "duration" and desc[2].type == "bigint"
    assert desc[-1].name == "label" and desc[-1].type == "string"


def test_fields_of_gzip_files_keep_blank_lines_and_empty_pieces(spark, scratch):
    for name, text in {"a": 'x,"1,,\n\n y ,\r\nlast\rcut\n', "2026-03-01": "only\n"}.items():
        os.makedirs(f"{scratch}/files/capture={name}")
        with gzip.open(f"{scratch}/files/capture={name}/lines.gz", "wt", newline="") as file:
            file.write(text)
    got = sorted((r.capture, r.fields) for r in read_capture_records(spark, f"{scratch}/files").collect())
    assert got == [("2026-03-01", ["only"]), ("a", [""]), ("a", [" y ", ""]), ("a", ["cut"]), ("a", ["last"]), ("a", ["x", '"1', "", ""])]
