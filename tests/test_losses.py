"""Losses between listings and post records add up to what the collectors make."""

import pytest

from keywatch.operators import listings
from keywatch.plans import collection


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_losses_account_for_every_item(spark, tables_root, scale):
    tables_dir = f"{tables_root}/{scale}"
    losses = {(row.source, row.outcome): row.items for row in collection.collection_losses(spark, tables_dir).collect()}
    collected = {row.source: row["count"] for row in collection.collect_all_sources(spark, tables_dir).groupBy("source").count().collect()}
    assert {source: items for (source, outcome), items in losses.items() if outcome == "collected"} == collected
    pages = spark.read.parquet(f"{tables_dir}/listing_pages.parquet")
    parsers = (listings.parse_article_listing, listings.parse_blog_archive_listing, listings.parse_forum_listing)
    for source, parse in zip((listings.ARTICLE_SOURCE, listings.BLOG_SOURCE, listings.FORUM_SOURCE), parsers):
        assert sum(items for (of, _), items in losses.items() if of == source) == parse(pages).count()
    assert {"not_article", "missing_field", "out_of_window", "no_page"} <= {outcome for _, outcome in losses}
