"""Each filtering job on the bundled tables returns some rows and removes some."""

import pytest
from pyspark.sql import functions as F

from keywatch.operators import listings
from keywatch.sources.tables import read_table


def test_archive_window_drops_old_pages(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.01"
    pages = read_table(spark, tables_dir, "listing_pages").where(F.col("source") == "ledgerblog")
    last = pages.agg(F.max("archive_date")).first()[0]
    kept = listings.archive_pages_in_window(pages, last, days=0).count()
    assert 0 < kept < pages.count()
