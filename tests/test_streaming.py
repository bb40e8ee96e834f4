"""Streams equal their batch counterparts across micro-batch splits,
restarts and a failed batch."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from keywatch.operators.cleaning import load_batch
from keywatch.operators.enrichment import enrich
from keywatch.operators.merging import upsert_by_key, upsert_matches
from keywatch.operators.reports import daily_threat_counts, latest_per_category
from keywatch.schemas import ENRICHED_SCHEMA, LEXICON_SCHEMA, POST_SCHEMA, RAW_POST_SCHEMA
from keywatch.session import new_run_dir
from keywatch.sources.store import write_partitioned
from keywatch.streaming import reports as stream_reports
from keywatch.streaming.common import read_file_stream, run_to_end, start_batches
from keywatch.streaming.enrichment import (
    enriched_stream,
    enrichment_sink,
    read_enriched_table,
    run_enrichment,
    seed_enriched_table,
)
from keywatch.streaming.ingest import read_change_stream, run_ingest

LEXICON = [("net", "botnet", "high"), ("net", "phish", None), ("vuln", "exploit", "medium")]


# Posts, stored hits and landed records below are made up for the tests.
def post(i, text, day):
    created = datetime(2024, 1, day, 12, 0) if day else None
    return (f"p{i}", "s", None, None, None, None, created, [], text, created.date() if created else None)


POSTS = [post(i, text, day) for i, (text, day) in enumerate([
    ("a botnet", 30), ("phish and exploit", 29), ("nothing", 28), ("EXPLOIT", None), ("", 30),
    ("botnet exploit", 25), ("phishing", 30), ("calm", 29),
])]

STORED_HITS = [
    ("p0", "s", "older text", datetime(2024, 1, 1), "net", "trojan", "high"),
    ("p0", "s", "older text", datetime(2024, 1, 1), None, None, None),
    ("zz", "s", "not streamed", None, "net", "botnet", "high"),
    ("zz", "s", "not streamed", None, "net", "botnet", "high"),
]


def frames(spark):
    posts = spark.createDataFrame(POSTS, POST_SCHEMA)
    lexicon = spark.createDataFrame(LEXICON, LEXICON_SCHEMA)
    hits = spark.createDataFrame(STORED_HITS, ENRICHED_SCHEMA)
    return posts, lexicon, hits


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def arrive(posts, part, parts, folder):
    posts.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).write.mode("append").parquet(folder)


def test_stream_enrichment_survives_stops_and_a_failed_batch(spark):
    posts, lexicon, hits = frames(spark)
    expected = upsert_matches(hits, enrich(posts, lexicon))
    run = new_run_dir(spark, "test_stream_enrichment")
    table, arrivals = f"{run}/enriched", f"{run}/arrivals"
    seed_enriched_table(hits, table)

    def go(sink=None):
        run_enrichment(spark, arrivals, table, f"{run}/checkpoint", lexicon, f"{run}/staging", sink=sink)

    arrive(posts, 0, 3, arrivals)
    go()
    arrive(posts, 1, 3, arrivals)
    calls = []

    def failing(batch, batch_id):
        enrichment_sink(table, f"{run}/staging")(batch, batch_id)
        calls.append(batch_id)
        raise RuntimeError("sink failed after writing")

    with pytest.raises(Exception, match="sink failed"):
        go(failing)
    go()
    arrive(posts, 2, 3, arrivals)
    go()
    assert calls
    assert sorted_rows(read_enriched_table(spark, table)) == sorted_rows(expected)


def test_streaming_reports_equal_batch_reports(spark):
    posts, lexicon, _ = frames(spark)
    run = new_run_dir(spark, "test_stream_reports")
    arrivals = f"{run}/arrivals"
    for part in range(3):
        arrive(posts, part, 3, arrivals)
    stream = enriched_stream(read_file_stream(spark, arrivals, POST_SCHEMA, max_files_per_trigger=1), lexicon)
    counts = start_batches(stream_reports.daily_counts_state(stream), stream_reports.overwrite_sink(f"{run}/c"),
                           f"{run}/ck1", output_mode="complete")
    run_to_end(counts)
    as_of = "2024-01-31T00:00:00Z"
    stream = enriched_stream(read_file_stream(spark, arrivals, POST_SCHEMA, max_files_per_trigger=1), lexicon)
    latest = start_batches(stream_reports.latest_hit_rows(stream_reports.latest_hit_state(stream, as_of)),
                           stream_reports.overwrite_sink(f"{run}/l"), f"{run}/ck2", output_mode="complete")
    run_to_end(latest)
    batch = enrich(posts, lexicon)
    assert sorted_rows(spark.read.parquet(f"{run}/c")) == sorted_rows(daily_threat_counts(batch))
    assert sorted_rows(spark.read.parquet(f"{run}/l")) == sorted_rows(latest_per_category(batch, as_of))


def raw(i, text, landed_hour, created="2024-01-30T10:00:00Z"):
    return (f"p{i}", "s", None, None, None, None, created, [], text, "f.json", datetime(2024, 2, 1, landed_hour))


def test_streaming_ingest_then_enrichment(spark):
    posts, lexicon, hits = frames(spark)
    run = new_run_dir(spark, "test_stream_ingest")
    landed = f"{run}/landed"
    batches = [
        [raw(0, "edited botnet", 1), raw(9, "fresh exploit", 1)],
        [raw(0, "edited again, calm", 2), raw(9, "fresh exploit", 2), raw(10, None, 2)],
    ]
    posts_table, changes = f"{run}/posts", f"{run}/changes"
    write_partitioned(posts, posts_table)
    for rows in batches:
        spark.createDataFrame(rows, RAW_POST_SCHEMA).write.mode("append").parquet(landed)
        run_ingest(spark, landed, posts_table, changes, f"{run}/ck-ingest", f"{run}/staging")
    final_posts = {r["id"]: r["content"] for r in spark.read.schema(POST_SCHEMA).parquet(posts_table).collect()}
    assert final_posts["p0"] == "edited again, calm" and final_posts["p9"] == "fresh exploit"
    assert len(final_posts) == len(POSTS) + 1
    table = f"{run}/enriched"
    seed_enriched_table(hits, table)
    stream = enriched_stream(read_change_stream(spark, changes), lexicon)
    run_to_end(start_batches(stream, enrichment_sink(table, f"{run}/staging-e"), f"{run}/ck-enrich"))
    got = sorted_rows(read_enriched_table(spark, table))
    assert [r for r in got if r[0] == "p0"] == [("p0", "s", "edited again, calm", datetime(2024, 1, 30, 10), None, None, None)]
    assert [r[4:6] for r in got if r[0] == "p9"] == [("vuln", "exploit")]
    assert len([r for r in got if r[0] == "zz"]) == 2


def test_streaming_ingest_in_any_file_order_equals_one_load(spark):
    posts, lexicon, _ = frames(spark)
    run = new_run_dir(spark, "test_ingest_order")
    landings = [
        [raw(0, "newest", 5), raw(1, "tie b", 3), raw(2, "first", 1)],
        [raw(0, "older", 2), raw(1, "tie a", 3), raw(2, "second", 2)],
        [raw(1, "tie c", 3), raw(2, None, 9), (*POSTS[3][:6], None, [], POSTS[3][8], "f.json", datetime(2024, 2, 1))],
        [raw(0, "oldest", 1)],
    ]
    table, changes = f"{run}/posts", f"{run}/changes"
    write_partitioned(posts, table)
    for rows in landings:
        spark.createDataFrame(rows, RAW_POST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/landed")
        run_ingest(spark, f"{run}/landed", table, changes, f"{run}/checkpoint", f"{run}/staging")
    batch = load_batch(spark.createDataFrame(sum(landings, []), RAW_POST_SCHEMA))
    stored = spark.read.schema(POST_SCHEMA).parquet(table)
    assert sorted_rows(stored) == sorted_rows(upsert_by_key(posts, batch))
    assert {r["content"] for r in stored.where("id in ('p0', 'p1', 'p2')").collect()} == {"newest", "tie c", "second"}

    # p3 landed equal to its stored row, so its outdated hit goes.
    outdated = [("p3", "s", "EXPLOIT", None, "net", "retired", None)]
    seed_enriched_table(spark.createDataFrame(outdated, ENRICHED_SCHEMA), f"{run}/enriched")
    stream = enriched_stream(read_change_stream(spark, changes), lexicon)
    run_to_end(start_batches(stream, enrichment_sink(f"{run}/enriched", f"{run}/staging-e"), f"{run}/checkpoint-e"))
    assert sorted_rows(read_enriched_table(spark, f"{run}/enriched")) == sorted_rows(enrich(batch, lexicon))


def test_ingest_batch_replayed_after_its_merge_keeps_its_changes(spark):
    from keywatch.streaming.ingest import ingest_sink

    posts, _, _ = frames(spark)
    run = new_run_dir(spark, "test_ingest_replay")
    posts_table, changes = f"{run}/posts", f"{run}/changes"
    write_partitioned(posts, posts_table)
    landed = spark.createDataFrame([raw(0, "edited", 1), raw(20, "new one", 1)], RAW_POST_SCHEMA)
    sink = ingest_sink(posts_table, changes, f"{run}/staging")
    sink(landed, 0)
    first = sorted_rows(spark.read.parquet(changes))
    sink(landed, 0)
    assert sorted_rows(spark.read.parquet(changes)) == first
    assert sorted(r["change"] for r in spark.read.parquet(changes).collect()) == ["insert", "update"]


def test_enrichment_on_the_default_trigger_picks_up_new_arrivals(spark):
    posts, lexicon, hits = frames(spark)
    run = new_run_dir(spark, "test_stream_continuous")
    table, arrivals = f"{run}/enriched", f"{run}/arrivals"
    seed_enriched_table(hits, table)
    arrive(posts, 0, 2, arrivals)
    query = run_enrichment(spark, arrivals, table, f"{run}/checkpoint", lexicon, f"{run}/staging",
                           available_now=False)
    try:
        query.processAllAvailable()
        arrive(posts, 1, 2, arrivals)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = upsert_matches(hits, enrich(posts, lexicon))
    assert sorted_rows(read_enriched_table(spark, table)) == sorted_rows(expected)
