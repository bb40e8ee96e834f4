"""Posts that write a lexicon keyword with a typo, odd spacing or a disguise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keywatch.functions.keywords import lower_text
from keywatch.functions.spelling import near_spellings
from keywatch.operators.enrichment import BETWEEN_WORDS

MIN_LENGTH = 6


def compared_text(text: Column) -> Column:
    """Lower-cased words joined by single spaces."""
    return F.trim(F.regexp_replace(lower_text(text), BETWEEN_WORDS, " "))


def misspelt_keyword_hits(posts: DataFrame, lexicon: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Spellings within one edit of a keyword, in posts that the keyword itself does not hit.

    A spelling is a run of whole words; inserting, deleting or replacing a
    character, or swapping two neighbours, is one edit, and spaces count. So
    "ransomwre", "ransom ware" and "RANSOM-WARE" are all near "ransomware".
    Keywords whose words have fewer than ``min_length`` characters are left
    out. One row per post id, (category, keyword) and spelling.

    The lexicon is curated by people and is collected; posts are not shuffled
    except to drop repeated rows.
    """
    patterns = lexicon.select("category", "pattern").distinct()
    patterns = patterns.select(compared_text(F.col("pattern")), lower_text(F.col("pattern")), "category", "pattern")
    entries = [tuple(row) for row in patterns.collect() if row[0] is not None and len(row[0]) >= min_length]
    shared = posts.sparkSession.sparkContext.broadcast(entries)
    content = F.col("content")
    found = near_spellings(lower_text(content), compared_text(content), shared)
    return posts.select("id", F.explode(found).alias("_near")).select("id", "_near.*").distinct()
