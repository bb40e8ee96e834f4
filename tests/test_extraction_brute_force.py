"""Page extraction against a plain regular-expression reading of the simple
pages of the bundled tables (every paragraph closed, no comments, scripts,
lists or nested blocks inside the body)."""

import html as std_html
import re

from pyspark.sql import functions as F

from keywatch.plans import collection
from keywatch.sources.tables import read_table

BODY = re.compile(r'<div id="article-body">(.*?)</div>', re.S)
PARAGRAPH = re.compile(r"<p>(.*?)</p>", re.S)
TAG = re.compile(r"<[^>]+>")


def simple_body(page: str):
    found = BODY.search(page)
    if not found:
        return None
    body = found.group(1)
    if re.search(r"<!--|<script|<style|<ul|<ol|<div|<blockquote|<table", body):
        return None
    if body.count("<p>") != body.count("</p>") or re.sub(r"<p>.*?</p>", "", body, flags=re.S).strip():
        return None
    return "".join(std_html.unescape(TAG.sub("", p)) + "\n" for p in PARAGRAPH.findall(body))


def test_paragraphs_match_a_regex_reading_of_simple_pages(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.01"
    pages = {r["url"]: r["html"] for r in read_table(spark, tables_dir, "article_html").collect()}
    expected = {url: text for url, page in pages.items() if (text := simple_body(page)) is not None}
    assert len(expected) > 20
    got = {
        r["url"]: r["content"]
        for r in collection.extract_article_paragraphs(spark, tables_dir)
        .where(F.col("url").isin(list(expected)))
        .collect()
    }
    assert got == expected


def _present(item, field):
    value = item.get(field)
    return value is not None and value != "" and not (isinstance(value, (int, float)) and value == 0)


def test_required_fields_match_plain_json_parsing(spark, tables_root):
    import json

    tables_dir = f"{tables_root}/sf0.01"
    expected = set()
    for page in read_table(spark, tables_dir, "listing_pages").collect():
        if page["source"] == "articlehub":
            for pos, item in enumerate(json.loads(page["body"])):
                if _present(item, "url") and _present(item, "published_at"):
                    expected.add(("articlehub", page["crawl_id"], page["page"], pos))
        elif page["source"] == "threadboard":
            children = json.loads(page["body"]).get("data", {}).get("children") or []
            for pos, child in enumerate(children):
                item = child.get("data", {})
                if _present(item, "selftext") and _present(item, "created_utc"):
                    expected.add(("threadboard", page["crawl_id"], page["page"], pos))
        elif page["body"]:
            articles = re.findall(r"<article\b.*?</article>", page["body"], re.S)
            for pos, article in enumerate(articles):
                if re.search(r'<h2 class="entry-title"><a href="[^"]+"', article):
                    expected.add(("ledgerblog", page["crawl_id"], page["page"], pos))
    got = {tuple(r) for r in collection.require_non_empty_fields(spark, tables_dir).collect()}
    assert got == expected
