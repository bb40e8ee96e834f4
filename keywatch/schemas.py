"""Declared schemas of every stored table and landed file.

Declaring them saves an inference pass over the data, and file streams
require them.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine fields every collector emits for one post.
POST_FIELDS = [
    "id",
    "source",
    "author",
    "article_url",
    "title",
    "short_description",
    "created_at_utc",
    "tags",
    "content",
]


def _post_fields(created_type):
    return [
        StructField("id", StringType()),
        StructField("source", StringType()),
        StructField("author", StringType()),
        StructField("article_url", StringType()),
        StructField("title", StringType()),
        StructField("short_description", StringType()),
        StructField("created_at_utc", created_type),
        StructField("tags", ArrayType(StringType())),
        StructField("content", StringType()),
    ]


# A collected record: the nine post fields with a typed creation time.
RECORD_SCHEMA = StructType(_post_fields(TimestampType()))

# One element of a landed JSON chunk: the creation time is ISO 8601 text.
CHUNK_ELEMENT_SCHEMA = StructType(_post_fields(StringType()))

# A landed raw record as stored, with the file it came from and its arrival.
RAW_POST_SCHEMA = StructType(
    _post_fields(StringType())
    + [StructField("chunk_file", StringType()), StructField("landed_at", TimestampType())]
)

# The posts table: one row per id, partitioned by the UTC date of creation.
POST_SCHEMA = StructType(_post_fields(TimestampType()) + [StructField("event_date", DateType())])

MATCH_TYPE = StructType(
    [
        StructField("category", StringType()),
        StructField("keyword", StringType()),
        StructField("severity", StringType()),
    ]
)

# The enriched table: one row per post and lexicon entry hit, or one benign row.
ENRICHED_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("source", StringType()),
        StructField("content", StringType()),
        StructField("created_at_utc", TimestampType()),
        StructField("category", StringType()),
        StructField("keyword", StringType()),
        StructField("severity", StringType()),
    ]
)

LEXICON_SCHEMA = StructType(
    [
        StructField("category", StringType()),
        StructField("pattern", StringType()),
        StructField("severity", StringType()),
    ]
)

LEXICON_DOC_SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("name", StringType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

LISTING_PAGE_SCHEMA = StructType(
    [
        StructField("crawl_id", LongType()),
        StructField("source", StringType()),
        StructField("feed", StringType()),
        StructField("page", IntegerType()),
        StructField("archive_date", DateType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

ARTICLE_HTML_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("html", StringType()),
    ]
)

# One item of the article API listing. Every field is read as text so that a
# numeric id keeps its decimal spelling.
ARTICLE_ITEM_SCHEMA = StructType(
    [
        StructField("type_of", StringType()),
        StructField("id", StringType()),
        StructField("url", StringType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("published_at", StringType()),
        StructField("tag_list", ArrayType(StringType())),
        StructField("user", StructType([StructField("name", StringType())])),
    ]
)

FORUM_POST_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("author", StringType()),
        StructField("title", StringType()),
        StructField("permalink", StringType()),
        StructField("selftext", StringType()),
        StructField("created_utc", DoubleType()),
    ]
)
