"""Cleaning of landed records: validation, time parsing, dedup and rejects."""

import random
from datetime import datetime

from keywatch.operators.cleaning import (
    clean_raw_posts,
    corrupt_file_counts,
    dedup_landed,
    landing_row_counts,
    rejected_records,
)
from keywatch.functions.times import parse_iso_instant
from tests.rows import GOLDEN_RAW, LANDED, raw_frame, raw_row


def test_iso_parsing_forms(spark):
    texts = [
        "2026-06-21T02:04:23+09:00",
        "2026-06-21T02:04:23Z",
        "2026-06-21T02:04:23.680638+00:00",
        "2026-06-21T02:04:23",
        "2026-02-30T00:00:00Z",
        "0",
        "",
        "not-a-date",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_instant(df.t)).collect()]
    assert got[:3] == [
        datetime(2026, 6, 20, 17, 4, 23),
        datetime(2026, 6, 21, 2, 4, 23),
        datetime(2026, 6, 21, 2, 4, 23, 680638),
    ]
    assert got[3:] == [None] * 6


def test_latest_landing_wins_then_time_then_content(spark):
    early = LANDED.replace(hour=0)
    rows = [
        raw_row("x", "s", "2024-01-01T00:00:00Z", "old", landed=early),
        raw_row("x", "s", "2024-01-02T00:00:00Z", "new", landed=LANDED),
        raw_row("y", "s", None, "zzz", landed=LANDED),
        raw_row("y", "s", "2024-01-01T00:00:00Z", "aaa", landed=LANDED),
        raw_row("z", "s", "2024-01-01T00:00:00Z", "abc", landed=LANDED),
        raw_row("z", "s", "2024-01-01T00:00:00Z", "abd", landed=LANDED),
        raw_row("bad", "s", "yesterday", "kept with a null time", landed=LANDED),
    ]
    got = {r["id"]: (r["content"], r["created_at_utc"]) for r in clean_raw_posts(raw_frame(spark, rows)).collect()}
    assert got["x"][0] == "new"
    assert got["y"][0] == "aaa"
    assert got["z"][0] == "abd"
    assert got["bad"] == ("kept with a null time", None)


def test_cleaning_does_not_depend_on_row_order(spark):
    rows = list(GOLDEN_RAW) * 2
    first = sorted(map(tuple, clean_raw_posts(raw_frame(spark, rows)).collect()), key=str)
    random.Random(3).shuffle(rows)
    second = sorted(map(tuple, clean_raw_posts(raw_frame(spark, rows).repartition(5)).collect()), key=str)
    assert first == second


def test_dedup_keeps_whole_rows(spark):
    rows = [
        raw_row("x", "s", "2024-01-01T00:00:00Z", "one", chunk_file="f1"),
        raw_row("x", "s", "2024-01-01T00:00:00Z", "one", chunk_file="f1"),
        raw_row(None, "s", "2024-01-01T00:00:00Z", "one"),
    ]
    got = dedup_landed(raw_frame(spark, rows)).collect()
    assert len(got) == 1 and got[0]["chunk_file"] == "f1"


def test_rejected_records_and_reasons(spark):
    # A made-up row as a truncated chunk file leaves it: only file fields set.
    truncated = raw_row(None, None, None, None, tags=None, chunk_file="cut.json")
    rows = [truncated, raw_row(None, "s", None, "text"), raw_row("x", "s", None, None), raw_row("y", "s", None, "")]
    reasons = sorted(r["reason"] for r in rejected_records(raw_frame(spark, rows)).collect())
    assert reasons == ["missing_content", "missing_id", "truncated_file"]
    corrupt = corrupt_file_counts(raw_frame(spark, rows)).collect()
    assert [(r["chunk_file"], r["corrupt_rows"], r["total_rows"]) for r in corrupt] == [("cut.json", 1, 1)]


def test_landing_counts(spark):
    got = landing_row_counts(raw_frame(spark)).collect()
    assert [(r["rows_landed"], r["rows_complete"], r["distinct_ids"]) for r in got] == [(9, 7, 6)]


def test_epoch_seconds(spark):
    from keywatch.functions.times import epoch_seconds_to_instant

    df = spark.createDataFrame([(1782861890.977,), (0.0,), (1e20,), (None,)], "s double")
    got = [r[0] for r in df.select(epoch_seconds_to_instant(df.s)).collect()]
    assert got == [datetime(2026, 6, 30, 23, 24, 50, 977000), datetime(1970, 1, 1), None, None]


def test_a_time_followed_by_a_newline_is_not_a_time(spark):
    df = spark.createDataFrame([("2026-06-30T10:00:00Z\n",), ("2026-06-30T10:00:00Z",)], "t string")
    assert [r[0] is None for r in df.select(parse_iso_instant(df.t)).collect()] == [True, False]
