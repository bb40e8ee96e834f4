"""Threat activity over hand-made posts. All text and authors are made up."""

import random
from datetime import datetime, timedelta

import pytest

from keywatch.functions.spelling import one_edit_apart
from keywatch.operators import misspellings, resemblance
from keywatch.operators.enrichment import enrich
from keywatch.schemas import LEXICON_SCHEMA, POST_SCHEMA
from tests.rows import raw_row

START = datetime(2026, 5, 1)
LEXICON = [("net", "botnet", "medium"), ("net", "rootkit", "critical"), ("fraud", "skimmer", "critical")]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, LEXICON_SCHEMA)


def posts_frame(spark, rows):
    """Posts from (author, hours after the start, content)."""
    posts = []
    for at, (author, hours, content) in enumerate(rows):
        created = None if hours is None else START + timedelta(hours=hours)
        posts.append((f"a__{at}", "a", author, None, None, None, created, [], content, created and created.date()))
    return spark.createDataFrame(posts, POST_SCHEMA)


def test_misspelt_keywords_equal_brute_force(spark, lexicon):
    chance = random.Random(4)
    words = ["botnet", "skimmer", "rootkit"]

    def scrambled():
        word = list(chance.choice(words))
        for _ in range(chance.choice([1, 1, 2])):
            at, edit = chance.randrange(len(word) - 1), chance.randrange(5)
            word[at : at + 2] = [
                [word[at + 1], word[at]], [word[at]], ["x", word[at + 1]], [word[at], " ", word[at + 1]], [word[at], "-é", word[at + 1]]
            ][edit]
        return "".join(word)

    texts = [" ".join(chance.choice([scrambled(), "the", "a", "Net!"]) for _ in range(6)) for _ in range(300)]
    texts += ["BOT-NET", "botnet bontet", "", "s kimmer", "skimmers"]
    expected = set()
    for at, text in enumerate(texts):
        own = "".join(char if char.isalnum() else " " for char in text.lower()).split()
        runs = {" ".join(own[start:end]) for start in range(len(own)) for end in range(start + 1, len(own) + 1)}
        for category, keyword, _ in LEXICON:
            if keyword not in text.lower():
                expected |= {(f"a__{at}", category, keyword, run) for run in runs if brute_force_near(run, keyword)}
    result = misspellings.misspelt_keyword_hits(posts_frame(spark, [("ann", 0, text) for text in texts]), lexicon).collect()
    assert len(result) == len(expected) > 100 and {tuple(row) for row in result} == expected


def brute_force_near(text, keyword):
    letters = set(text)
    edits = {keyword}
    for at in range(len(keyword) + 1):
        edits |= {keyword[:at] + letter + keyword[at:] for letter in letters}
        edits |= {keyword[:at] + letter + keyword[at + 1 :] for letter in letters}
        edits |= {keyword[:at] + keyword[at + 1 :], keyword[:at] + keyword[at : at + 2][::-1] + keyword[at + 2 :]}
    return text in edits


def test_one_edit():
    assert all(one_edit_apart("abcd", other) for other in ("abcd", "bcd", "abc", "abxcd", "abdc", "axcd", "bacd"))
    assert not any(one_edit_apart("abcd", other) for other in ("badc", "cbad", "ab", "abcdef", "axyd", ""))


def test_similar_posts_score_higher(spark, lexicon):
    chance = random.Random(1)
    common = "market garden river window music".split()
    crime = "payload victim exfil dump loader".split()
    rows = [("ann", at, " ".join(chance.choices(crime if at % 2 else common, k=6))) for at in range(400)]
    rows = [(author, at, text + " botnet" if at % 2 and at % 8 != 1 else text) for author, at, text in rows]
    scores = {row.id: row for row in resemblance.rank_posts_for_review(posts_frame(spark, rows), lexicon).collect()}
    assert len(scores) == 400 and sum(row.is_threat for row in scores.values()) == 150
    missed = [scores[f"a__{at}"].threat_score for at in range(1, 400, 8)]
    assert min(missed) > max(scores[f"a__{at}"].threat_score for at in range(0, 400, 2))
    one_kind = resemblance.rank_posts_for_review(posts_frame(spark, [("ann", 0, "calm")] * 3), lexicon).collect()
    assert [row.threat_score for row in one_kind] == [0.0] * 3


def landed(hours, content, created="2026-05-01T00:00:00Z", **fields):
    return raw_row("a__1", "a", created, content, START + timedelta(hours=hours), **fields)
