"""Reports for reviewing hits and lexicon changes, on made-up rows."""

import re
from collections import Counter
from datetime import date, datetime

import pytest

from keywatch.operators import enrichment, reports
from keywatch.schemas import ENRICHED_SCHEMA, LEXICON_SCHEMA, POST_SCHEMA

DAY = datetime(2026, 6, 30, 12)
TERMS = [("net", "Botnet", "high"), ("net", "bot", None)]


def posts(spark):
    rows = [("a", "threadboard", ["f1", "x"], "x" * 50 + " BOTNET " + "y" * 50), ("b", "threadboard", [], "bot"),
            ("c", "threadboard", None, "calm"), ("d", "articlehub", ["f1"], "botnet")]
    return spark.createDataFrame(
        [(i, source, None, None, None, None, DAY, tags, text, DAY.date()) for i, source, tags, text in rows], POST_SCHEMA
    )


def test_severity_score_weighs_known_grades_only(spark):
    grades = ["critical", "high", "medium", "low", "LOW", None]
    rows = [("p", "s", "c", DAY, "cat", "k", grade) for grade in grades] + [("q", "t", "c", None, None, None, "critical")]
    rows += [("r", "t", "c", None, "cat", "k", "low")]
    result = reports.severity_weighted_daily_score(spark.createDataFrame(rows, ENRICHED_SCHEMA)).collect()
    assert [tuple(row) for row in result] == [(date(2026, 6, 30), "s", 10), (None, "t", 1)]


def test_hits_by_feed_counts_each_entry(spark):
    result = reports.hits_by_feed(posts(spark), spark.createDataFrame(TERMS, LEXICON_SCHEMA), "threadboard").collect()
    assert {tuple(row) for row in result} == {("f1", DAY.date(), 2), (None, DAY.date(), 1)}


def test_hit_context_is_cut_at_the_ends(spark):
    rows = enrichment.hit_context(posts(spark), spark.createDataFrame(TERMS, LEXICON_SCHEMA)).collect()
    found = {(row.id, row.keyword): (row.hit_pos, row.snippet) for row in rows}
    assert found["a", "Botnet"] == (51, "x" * 39 + " botnet " + "y" * 39)
    assert found["b", "bot"] == (0, "bot") and len(found) == 5


def test_only_wrong_stored_hits_are_reported(spark):
    def hit(i, category=None, keyword=None, severity=None):
        return (i, "s", "text", DAY, category, keyword, severity)

    stored = [hit("a", "net", "Botnet", "high"), hit("a", "net", "bot"), hit("a", "net", "bot"),  # in order
              hit("b", "net", "bot", "low"), hit("gone"), hit("c")]
    rows = enrichment.audit_stored_hits(
        posts(spark), spark.createDataFrame(TERMS, LEXICON_SCHEMA), spark.createDataFrame(stored, ENRICHED_SCHEMA)
    )
    assert {tuple(row) for row in rows.collect()} == {
        ("b", "outdated", 1, 1), ("gone", "orphaned", 0, 0), ("d", "never_enriched", 2, 0)
    }


def test_backtest_counts_hits_of_both_lexicons(spark):
    current = spark.createDataFrame(TERMS, LEXICON_SCHEMA)
    proposed = spark.createDataFrame([("net", "botnet", None), ("mood", "calm", None)], LEXICON_SCHEMA)
    rows = {tuple(row)[1:] for row in enrichment.backtest_lexicon(posts(spark), current, proposed).collect()}
    assert rows == {("threadboard", "net", 3, 1), ("articlehub", "net", 2, 1), ("threadboard", "mood", 0, 1)}
    assert all(row.current_count == row.proposed_count for row in enrichment.backtest_lexicon(posts(spark), current, current).collect())


def test_suggested_terms_equal_a_plain_count(spark):
    texts = ["Botnet rental, cheap RENTAL", "cheap botnets for hire", "cheap flights", "caf\u00e9 hire 24", "", None, "bot 24"]
    terms = [("net", "botnet", None), ("net", "bot", None), ("ads", "cheap f", None)]
    rows = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "id string, content string")
    lexicon_table = spark.createDataFrame(terms, LEXICON_SCHEMA)
    counts = enrichment.category_word_counts(rows, lexicon_table)
    got = {(r.category, r.word): tuple(r)[2:] for r in enrichment.suggest_lexicon_terms(counts, lexicon_table).collect()}

    words = [set(re.findall(r"\w+", (text or "").lower())) for text in texts]
    hits = [{c for c, pattern, _ in terms if pattern in (text or "").lower()} for text in texts]
    known = {word for _, pattern, _ in terms for word in pattern.split()}
    every, hitting = Counter(w for found in words for w in found), Counter(c for found in hits for c in found)
    pairs = Counter((c, w) for found, cats in zip(words, hits) for w in found for c in cats)
    expected = {
        (c, w): (n, every[w], pytest.approx(n / hitting[c] / (every[w] / len(texts))))
        for (c, w), n in pairs.items() if w not in known and not any(pattern in w for _, pattern, _ in terms)
    }
    assert got == expected and ("net", "24") in got and ("net", "cheap") not in got
