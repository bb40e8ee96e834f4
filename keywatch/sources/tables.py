"""Opening stored tables by folder and name, always with declared schemas
where the table has a fixed one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keywatch.schemas import (
    ARTICLE_HTML_SCHEMA,
    ENRICHED_SCHEMA,
    LEXICON_DOC_SCHEMA,
    LEXICON_SCHEMA,
    LISTING_PAGE_SCHEMA,
    POST_SCHEMA,
    RAW_POST_SCHEMA,
)

# Declared schemas of the stored tables this project reads.
TABLE_SCHEMAS: dict[str, StructType] = {
    "web_posts_raw": RAW_POST_SCHEMA,
    "post_store": POST_SCHEMA,
    "hit_store": ENRICHED_SCHEMA,
    "listing_pages": LISTING_PAGE_SCHEMA,
    "article_html": ARTICLE_HTML_SCHEMA,
    "threat_terms": LEXICON_SCHEMA,
    "lexicon_docs": LEXICON_DOC_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A glob naming exactly one stored table; file streams accept globs
    where they reject a single-file path."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str, view: str | None = None) -> DataFrame:
    """Open a stored table; with ``view`` it is also registered for SQL."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    if view:
        df.createOrReplaceTempView(view)
    return df
