"""Landing collected records as JSON chunks and reading them back."""

from datetime import datetime

from pyspark.sql import functions as F

from keywatch.schemas import RECORD_SCHEMA
from keywatch.session import new_run_dir
from keywatch.sources.chunks import read_chunk_records, write_raw_chunks


def test_chunks_round_trip_exactly(spark):
    records = [
        ("s__1", "s", None, "u1", "t", None, datetime(2026, 6, 30, 1, 2, 3, 456789), ["a"], "ünïcode ✓\n"),
        ("s__2", "s", "au", "u2", None, "d", None, [], "x"),
        ("s__3", "s", "au", "u3", "t3", "d3", datetime(2026, 6, 29), ["b", "c"], "y"),
    ]
    df = spark.createDataFrame(records, RECORD_SCHEMA)
    traced = df.withColumn("feed", F.lit("f")).withColumn("crawl_id", F.lit(7).cast("long")).withColumn(
        "page", F.when(F.col("id") == "s__3", 2).otherwise(1)
    ).withColumn("pos", F.substring("id", 4, 1).cast("int"))
    path = f"{new_run_dir(spark, 'test_chunks')}/landing"
    summary = sorted(tuple(r) for r in write_raw_chunks(traced, path).collect())
    assert summary == [("s", "f", 7, 1, 2), ("s", "f", 7, 2, 1)]
    back = sorted(tuple(r) for r in read_chunk_records(spark, path).collect())
    assert back == sorted(tuple(r) for r in df.collect())
