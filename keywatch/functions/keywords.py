"""Case-insensitive literal keyword matching as a column expression.

A post hits a lexicon entry when its lower-cased content contains the
lower-cased pattern as a plain substring: no word boundaries, no regex, no
trimming. Each entry hits a post at most once and overlapping entries all
hit. An Aho-Corasick automaton finds them all in one pass over the text, so
the cost of a post does not grow with the lexicon.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keywatch.functions.automaton import matched_entries
from keywatch.schemas import MATCH_TYPE

# Entries per automaton; a larger lexicon is matched slice by slice.
SLICE_ENTRIES = 200_000

Entry = tuple[str, str, "str | None"]


def lexicon_entries(lexicon: DataFrame) -> list[Entry]:
    """Distinct (category, pattern, severity) entries in their order.

    The lexicon is configuration that people curate, so it is collected.
    """
    rows = lexicon.select("category", "pattern", "severity").distinct().collect()
    return sorted((tuple(row) for row in rows), key=entry_sort_key)


def entry_sort_key(entry: Entry):
    """Order entries by category, pattern, then severity with null first,
    all in code-point order."""
    category, pattern, severity = entry
    return (category or "", pattern or "", severity is not None, severity or "")


def lower_text(text: Column) -> Column:
    """Unicode lower-casing, the same on content and on patterns."""
    return F.lower(text)


def keyword_matches(lowered: Column, entries: Sequence[Entry]) -> Column:
    """Array of (category, keyword, severity) for every entry whose pattern
    occurs in ``lowered`` (already lower-cased text), in ``entries`` order.

    Null or empty text gives an empty array, never null.
    """
    spark = SparkSession.active()
    slices = [
        matched_entries(lowered, _broadcast_entries(spark, entries[start : start + SLICE_ENTRIES]))
        for start in range(0, len(entries), SLICE_ENTRIES)
    ]
    if not slices:
        return F.array().cast(f"array<{MATCH_TYPE.simpleString()}>")
    return slices[0] if len(slices) == 1 else F.concat(*slices)


def _broadcast_entries(spark: SparkSession, entries: Sequence[Entry]):
    # Spark lower-cases the patterns, so both sides fold case by the same rules.
    patterns = spark.createDataFrame(list(enumerate(e[1] for e in entries)), "place int, pattern string")
    needles = dict(patterns.select("place", lower_text(F.col("pattern"))).collect())
    return spark.sparkContext.broadcast([(needles[i], *entry) for i, entry in enumerate(entries)])
