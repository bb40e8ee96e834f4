"""Listing payloads: parsing, item rules, audits and the stale cut-off.
Payloads below are made up for the tests."""

import json
from datetime import date, datetime

from keywatch.operators import listings
from keywatch.schemas import LISTING_PAGE_SCHEMA

FETCHED = datetime(2026, 7, 1)


def page(crawl_id, source, feed, number, body, archive_date=None):
    return (crawl_id, source, feed, number, archive_date, FETCHED, body)


def article(i, published, **fields):
    item = {"type_of": "article", "id": i, "url": f"u{i}", "title": f"t{i}", "description": "d",
            "published_at": published, "tag_list": ["x"], "user": {"name": f"n{i}"}}
    item.update(fields)
    return {k: v for k, v in item.items() if v != "<absent>"}


def forum(i, created, **fields):
    data = {"id": f"f{i}", "author": "a", "title": "t", "permalink": f"/p/{i}", "selftext": "body",
            "created_utc": created}
    data.update(fields)
    return {"kind": "t3", "data": {k: v for k, v in data.items() if v != "<absent>"}}


FRESH = "2026-06-30T10:00:00Z"
STALE = "2026-06-20T10:00:00Z"
FRESH_EPOCH = 1782813600.5  # 2026-06-30
STALE_EPOCH = 1781949600.0  # 2026-06-20


def pages_frame(spark):
    rows = [
        page(1, "articlehub", "latest", 1, json.dumps([
            article(10, FRESH),
            article("11", FRESH, type_of="podcast"),
            article(12, STALE, url=""),
            article(13, STALE),
            article(14, FRESH, id="<absent>", tag_list="<absent>"),
        ])),
        page(1, "articlehub", "latest", 2, "[]"),
        page(2, "threadboard", "netsec", 1, json.dumps({"kind": "Listing", "data": {"after": None, "children": [
            forum(1, FRESH_EPOCH),
            forum(2, 0),
            forum(3, FRESH_EPOCH, selftext=""),
            forum(4, STALE_EPOCH),
            forum(5, FRESH_EPOCH, author="<absent>"),
        ]}})),
        page(3, "ledgerblog", "archive", 1, "", date(2026, 6, 29)),
        page(4, "ledgerblog", "archive", 1, "<div id='content'></div>", date(2026, 6, 20)),
    ]
    return spark.createDataFrame(rows, LISTING_PAGE_SCHEMA)


def test_article_listing_keeps_order_and_text_ids(spark):
    rows = listings.parse_article_listing(pages_frame(spark)).collect()
    assert [(r["page"], r["pos"], r["id"]) for r in rows] == [
        (1, 0, "10"), (1, 1, "11"), (1, 2, "12"), (1, 3, "13"), (1, 4, None)
    ]
    assert rows[4]["tag_list"] is None and rows[2]["url"] == ""


def test_forum_listing(spark):
    rows = listings.parse_forum_listing(pages_frame(spark)).collect()
    assert [r["id"] for r in rows] == ["f1", "f2", "f3", "f4", "f5"]
    assert rows[1]["created_utc"] == 0.0 and rows[4]["author"] is None


def test_take_until_stale_stops_each_run_at_the_first_stale_item(spark):
    rows = listings.take_until_stale(pages_frame(spark), "2026-07-01").collect()
    kept = sorted((r["crawl_id"], r["pos"]) for r in rows)
    # Article run: 11 is not an article and 12 has no url, so neither stops
    # the run; 13 is stale and stops it, so 14 drops although fresh.
    # Forum run: 2 (time 0) and 3 (no text) are invalid; 4 is stale.
    assert kept == [(1, 0), (2, 0)]


def test_archive_window(spark):
    rows = listings.archive_pages_in_window(pages_frame(spark), "2026-07-01", 5, 0).collect()
    assert [r["crawl_id"] for r in rows] == [3]


def test_audit_counts_absent_and_empty(spark):
    rows = listings.audit_fields(pages_frame(spark)).collect()
    got = {(r["source"], r["field"]): (r["absent_count"], r["empty_count"]) for r in rows}
    assert got[("articlehub", "id")] == (1, 0)
    assert got[("articlehub", "tag_list")] == (1, 0)
    assert got[("articlehub", "url")] == (0, 1)
    assert got[("articlehub", "user")] == (0, 0)
    assert got[("threadboard", "created_utc")] == (0, 1)
    assert got[("threadboard", "selftext")] == (0, 1)
    assert got[("threadboard", "author")] == (1, 0)
    assert len(got) == 14


def test_a_page_fetched_twice_lists_its_items_once(spark):
    body = json.dumps([article(10, FRESH), article(11, FRESH)])
    rows = [
        (1, "articlehub", "latest", 1, None, datetime(2026, 7, 1, 0, 0), body),
        (1, "articlehub", "latest", 1, None, datetime(2026, 7, 1, 0, 5), body),
    ]
    parsed = listings.parse_article_listing(spark.createDataFrame(rows, LISTING_PAGE_SCHEMA)).collect()
    assert sorted((r["page"], r["pos"]) for r in parsed) == [(1, 0), (1, 1)]


def test_a_bad_element_drops_alone_and_numbers_differ_from_text(spark):
    # Made-up page: one element is not an object, one url is the number 0, one title is the text "0".
    items = [article(1, "2026-06-30T00:00:00Z", title="0"), 7, article(3, "2026-06-30T00:00:00Z", url=0)]
    pages = spark.createDataFrame([page(1, "articlehub", "latest", 1, json.dumps(items))], LISTING_PAGE_SCHEMA)
    assert [row["pos"] for row in listings.parse_article_listing(pages).collect()] == [0, 2]
    assert [row["pos"] for row in listings.article_items_passing(pages).collect()] == [0]
    counts = {row["field"]: row["empty_count"] for row in listings.audit_fields(pages).collect() if row["source"] == "articlehub"}
    assert counts["title"] == 0 and counts["url"] == 1


def test_texts_are_never_items(spark):
    body = [article(1, FRESH), json.dumps(article(2, FRESH)), 3, None, [article(4, FRESH)], article(5, FRESH)]
    children = [forum(1, FRESH_EPOCH), json.dumps(forum(2, FRESH_EPOCH)), {"data": json.dumps({"id": "f3"})}, forum(4, FRESH_EPOCH)]
    pages = spark.createDataFrame([
        page(1, "articlehub", "latest", 1, json.dumps(body)),
        page(2, "threadboard", "netsec", 1, json.dumps({"data": {"children": children}})),
    ], LISTING_PAGE_SCHEMA)
    assert [(r.pos, r.id) for r in listings.parse_article_listing(pages).collect()] == [(0, "1"), (5, "5")]
    assert [(r.pos, r.id) for r in listings.parse_forum_listing(pages).collect()] == [(0, "f1"), (3, "f4")]


def test_a_numeric_zero_is_an_empty_field(spark):
    items = [article(1, FRESH), article(2, 0), article(3, FRESH, url=0), article(4, FRESH, url="0", type_of="podcast")]
    pages = spark.createDataFrame([page(1, "articlehub", "latest", 1, json.dumps(items))], LISTING_PAGE_SCHEMA)
    assert [r.pos for r in listings.complete_article_items(pages).collect()] == [0, 3]
    assert [r.pos for r in listings.article_items_passing(pages).collect()] == [0]
