"""Keyword matching: literal, case-insensitive substrings, every entry once."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keywatch.functions.keywords import keyword_matches
from keywatch.operators.enrichment import enrich, keyword_hit_counts, match_keywords, post_match_arrays
from keywatch.schemas import LEXICON_SCHEMA

LEXICON = [
    ("intrusion", "exploit kit", "high"),
    ("unpatched", "exploit", "medium"),
    ("intrusion", "doxxing", "medium"),
    ("harassment", "doxxing", "high"),
    ("unpatched", "c2.server", "high"),
    ("fraud", "$$$ guaranteed", "low"),
    ("violence", "überfall", "medium"),
    ("harassment", "rat ", "low"),
    ("harassment", "swatting", None),
    ("dormant", "zxqv-never-used", "low"),
]


def posts(spark, rows):
    return spark.createDataFrame(
        [(f"p{i}", "s", text, None) for i, text in enumerate(rows)],
        "id string, source string, content string, created_at_utc timestamp",
    )


def lexicon(spark, entries=LEXICON):
    return spark.createDataFrame(entries, LEXICON_SCHEMA)


def hits(spark, texts, entries=LEXICON):
    result = match_keywords(posts(spark, texts), lexicon(spark, entries)).collect()
    return {(r["id"], r["category"], r["keyword"]) for r in result}


def test_overlaps_all_hit_and_each_entry_once(spark):
    got = hits(spark, ["Exploit KIT and another exploit kit, EXPLOIT"])
    assert got == {("p0", "intrusion", "exploit kit"), ("p0", "unpatched", "exploit")}


def test_pattern_in_two_categories_hits_both(spark):
    got = hits(spark, ["this is doxxing"])
    assert got == {("p0", "intrusion", "doxxing"), ("p0", "harassment", "doxxing")}


def test_regex_characters_are_literal(spark):
    assert hits(spark, ["connect to c2xserver"]) == set()
    assert hits(spark, ["connect to C2.Server now"]) == {("p0", "unpatched", "c2.server")}
    assert hits(spark, ["earn $$$ GUARANTEED"]) == {("p0", "fraud", "$$$ guaranteed")}


def test_whitespace_counts_and_nothing_is_trimmed(spark):
    assert hits(spark, ["a rat"]) == set()
    assert hits(spark, ["a rat here", "a pirat ship"]) == {
        ("p0", "harassment", "rat "),
        ("p1", "harassment", "rat "),
    }


def test_non_ascii_case_folding(spark):
    assert hits(spark, ["ein ÜBERFALL heute"]) == {("p0", "violence", "überfall")}


def test_null_and_empty_content_are_benign(spark):
    df = posts(spark, [None, "", "swatting"])
    rows = enrich(df, lexicon(spark)).collect()
    by_id = {r["id"]: (r["category"], r["keyword"], r["severity"]) for r in rows}
    assert by_id["p0"] == (None, None, None)
    assert by_id["p1"] == (None, None, None)
    assert by_id["p2"] == ("harassment", "swatting", None)
    assert len(rows) == 3


def test_duplicate_lexicon_rows_count_once(spark):
    entries = [("intrusion", "botnet", "high"), ("intrusion", "botnet", "high")]
    rows = enrich(posts(spark, ["a botnet"]), lexicon(spark, entries)).collect()
    assert len(rows) == 1


def test_keyword_hit_counts_lists_unused_entries(spark):
    counts = keyword_hit_counts(posts(spark, ["exploit", "exploit kit", "nothing"]), lexicon(spark)).collect()
    by_entry = {(r["category"], r["keyword"], r["severity"]): r["posts_hit"] for r in counts}
    assert by_entry[("unpatched", "exploit", "medium")] == 2
    assert by_entry[("intrusion", "exploit kit", "high")] == 1
    assert by_entry[("dormant", "zxqv-never-used", "low")] == 0
    assert len(by_entry) == len(LEXICON)


def test_post_match_arrays_are_ordered_and_never_null(spark):
    entries = [("b", "x", "low"), ("a", "x", "low"), ("a", "x", None)]
    rows = post_match_arrays(posts(spark, ["x", None]), lexicon(spark, entries)).collect()
    by_id = {r["id"]: [tuple(m) for m in r["matches"]] for r in rows}
    assert by_id["p0"] == [("a", "x", None), ("a", "x", "low"), ("b", "x", "low")]
    assert by_id["p1"] == []


ALPHABET = st.sampled_from(list("abcxyz -.$") + ["É", "é", "Ü", "ü", "ß", "İ", "Σ", "ς", "ﬁ"])


@settings(max_examples=25, deadline=None)
@given(
    texts=st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=6),
    patterns=st.lists(st.text(ALPHABET, min_size=1, max_size=3), min_size=1, max_size=4, unique=True),
)
def test_matches_equal_python_substring_test(spark, texts, patterns):
    entries = [("c", p, "low") for p in patterns]
    df = posts(spark, texts).select("id", F.lower("content").alias("lc"))
    got = {
        (r["id"], m["keyword"])
        for r in df.select("id", keyword_matches(F.col("lc"), entries).alias("m")).collect()
        for m in r["m"]
    }
    expected = {
        (f"p{i}", p)
        for i, text in enumerate(texts)
        for p in patterns
        if text and p.lower() in text.lower()
    }
    assert got == expected


@pytest.mark.parametrize("size", [1, 600, 5000])
def test_lexicons_of_any_size_match_alike(spark, size):
    rng = random.Random(size)
    entries = [(f"c{i % 7}", f"w{i}x", None if i % 5 == 0 else "low") for i in range(size)]
    texts = [" ".join(f"W{rng.randint(0, 2 * size)}X" for _ in range(8)) for _ in range(50)] + [None, ""]
    hits = enrich(posts(spark, texts), lexicon(spark, entries), keep_benign=False)
    expected = {(f"p{i}", e[1]) for i, text in enumerate(texts) for e in entries if e[1] in (text or "").lower()}
    assert {(r["id"], r["keyword"]) for r in hits.collect()} == expected
