"""The hand-written golden case: clean, enrich and report."""

from datetime import date

from keywatch.operators.cleaning import clean_raw_posts
from keywatch.operators.enrichment import enrich
from keywatch.operators.reports import (
    daily_threat_counts,
    daily_threat_ratio,
    latest_per_category,
    rounded_ratio,
    trailing_window,
)
from tests.rows import lexicon_frame, raw_frame

AS_OF = "2024-01-31T00:00:00Z"


def golden_enriched(spark):
    posts = clean_raw_posts(raw_frame(spark))
    return enrich(posts, lexicon_frame(spark))


def test_cleaning_drops_incomplete_and_duplicates(spark):
    ids = sorted(r["id"] for r in clean_raw_posts(raw_frame(spark)).collect())
    assert ids == ["a__1", "a__2", "a__3", "b__1", "b__2", "b__3"]


def test_enrichment_rows(spark):
    rows = {(r["id"], r["category"], r["keyword"]) for r in golden_enriched(spark).collect()}
    assert rows == {
        ("a__1", "net", "zero-day exploit"),
        ("a__1", "vuln", "zero-day"),
        ("a__2", "net", "Phish"),
        ("a__3", None, None),
        ("b__1", None, None),
        ("b__2", "vuln", "zero-day"),
        ("b__3", "net", "Phish"),
    }


def test_daily_counts(spark):
    rows = [tuple(r) for r in daily_threat_counts(golden_enriched(spark)).collect()]
    assert rows == [
        (date(2024, 1, 23), "b", "vuln", 1),
        (date(2024, 1, 24), "b", "net", 1),
        (date(2024, 1, 30), "a", "net", 2),
        (date(2024, 1, 30), "a", "vuln", 1),
    ]


def test_daily_ratio_by_row_and_by_post(spark):
    enriched = golden_enriched(spark)
    rows = [tuple(r) for r in daily_threat_ratio(enriched).collect()]
    assert rows == [
        (date(2024, 1, 23), "b", 1, 1, 1.0),
        (date(2024, 1, 24), "b", 1, 1, 1.0),
        (date(2024, 1, 30), "a", 3, 4, 0.75),
        (date(2024, 1, 30), "b", 0, 1, 0.0),
    ]
    by_post = {(r[0], r[1]): tuple(r)[2:] for r in daily_threat_ratio(enriched, grain="post").collect()}
    assert by_post[(date(2024, 1, 30), "a")] == (2, 3, 0.667)


def test_latest_per_category_window_edges(spark):
    rows = {r["category"]: (r["id"], r["rn"]) for r in latest_per_category(golden_enriched(spark), AS_OF).collect()}
    assert rows == {"net": ("a__2", 1), "vuln": ("a__1", 1)}


def test_trailing_window_keeps_the_cut_off_instant(spark):
    ids = {r["id"] for r in trailing_window(golden_enriched(spark), AS_OF).collect()}
    assert "b__3" in ids and "b__2" not in ids


def test_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(201, 400), (2, 3), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(df.n, df.d)).collect()]
    assert got == [0.503, 0.667, 0.125]
