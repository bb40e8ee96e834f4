"""Small hand-built inputs shared by the unit tests. All text is made up."""

from __future__ import annotations

from keywatch.schemas import LEXICON_SCHEMA, RAW_POST_SCHEMA
from keywatch.functions.times import as_instant

# A three-entry lexicon: an overlapping phrase and word, and mixed case.
GOLDEN_LEXICON = [
    ("net", "zero-day exploit", "critical"),
    ("net", "Phish", "medium"),
    ("vuln", "zero-day", "high"),
]

LANDED = as_instant("2024-01-31T00:00:00Z")


def raw_row(id_, source, created, content, landed=LANDED, **extra):
    row = {
        "id": id_,
        "source": source,
        "author": extra.get("author"),
        "article_url": extra.get("article_url"),
        "title": extra.get("title"),
        "short_description": extra.get("short_description"),
        "created_at_utc": created,
        "tags": extra.get("tags", []),
        "content": content,
        "chunk_file": extra.get("chunk_file", "chunk_1.json"),
        "landed_at": landed.replace(tzinfo=None),
    }
    return row


# Made-up raw posts: duplicates, a post from another zone, a null content and
# a null id, and two posts either side of a seven-day window.
GOLDEN_RAW = [
    raw_row("a__1", "a", "2024-01-30T10:00:00Z", "A ZERO-DAY exploit"),
    raw_row("a__2", "a", "2024-01-30T11:00:00Z", "phishing, more phishing"),
    raw_row("a__2", "a", "2024-01-30T11:00:00Z", "phishing, more phishing"),
    raw_row("a__3", "a", "2024-01-30T12:00:00Z", "zero day"),
    raw_row("b__1", "b", "2024-01-29T23:30:00-05:00", ""),
    raw_row("b__2", "b", "2024-01-23T23:59:59Z", "zero-day"),
    raw_row("b__3", "b", "2024-01-24T00:00:00Z", "phish"),
    raw_row("b__4", "b", "2024-01-30T10:00:00Z", None),
    raw_row(None, "b", "2024-01-30T10:00:00Z", "phish"),
]


def raw_frame(spark, rows=GOLDEN_RAW):
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_POST_SCHEMA.fields) for r in rows],
                                 RAW_POST_SCHEMA)


def lexicon_frame(spark, entries=GOLDEN_LEXICON):
    return spark.createDataFrame(entries, LEXICON_SCHEMA)
