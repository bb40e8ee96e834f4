"""Quality of documents from their text, their site and their section of the site."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from keywatch.llm.language import held_out
from keywatch.llm.tables import RunTables, logistic_weights

LABELLED_TEXTS = 20_000  # labelled texts the text classifier learns from, at most
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0  # documents that a prior may count for
LETTERS = string.ascii_letters.encode()
SENTENCE_MARKS = b".,;:!?'\"()-"
SYMBOLS = bytes(set(string.punctuation.encode()) - set(SENTENCE_MARKS))


def text_traits(text: bytes | None) -> list[float]:
    """Shares and sizes that tell prose from junk; all zero for a text without words."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * 9
    size, count = len(text), len(words)
    share = lambda characters: (size - len(text.translate(None, characters))) / size
    return [
        np.log(count),
        len(set(words)) / count,
        size / count / 10,
        share(LETTERS),
        share(string.ascii_uppercase.encode()) * 10,
        share(string.digits.encode()) * 10,
        share(SENTENCE_MARKS) * 10,
        share(SYMBOLS) * 10,
        text.count(b"\n") / count * 10,
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def _traits(texts: pa.Array) -> pa.Array:
    return pa.array([text_traits(text) for text in texts.to_pylist()], pa.list_(pa.float64()))


def text_evidence(tables: RunTables, docs: DataFrame, labels: DataFrame) -> Column:
    """Log-odds of good quality by the text alone, learned from a bounded sample of labels."""
    marked = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min((F.col("quality") > 0).cast("int")).alias("good"))
    chosen = tables.write(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sample.select(_traits(F.col("text").cast("binary")).alias("traits"), "good").toPandas()
    traits = np.array(rows["traits"].tolist(), float).reshape(-1, len(text_traits(None)))
    # Squares let the classifier prefer the middle of a range.
    weights = logistic_weights(np.column_stack([traits, traits**2]), rows["good"].to_numpy(float), ridge=1.0)
    found, size = _traits(F.col("text").cast("binary")), traits.shape[1]
    terms = F.zip_with(found, F.array(*map(F.lit, weights[:size].tolist())), lambda x, w: x * w)
    squares = F.zip_with(found, F.array(*map(F.lit, weights[size:-1].tolist())), lambda x, w: x * x * w)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda sum_, value: sum_ + value)
    return total(terms) + total(squares) + float(weights[-1])


def log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def prior_strength(groups: DataFrame, prior: str) -> float:
    """How many documents the prior of ``groups(good, docs, ...)`` counts for, by the method of moments.

    Groups that differ from their prior no more than chance allows get a
    strong prior; groups that differ a lot keep their own rates.
    """
    rate, prior_rate = F.col("good") / F.col("docs"), F.col(prior)
    spread, noise, base = groups.agg(
        F.sum(F.col("docs") * (rate - prior_rate) ** 2) / F.sum("docs"),
        F.sum(prior_rate * (1 - prior_rate)) / F.sum("docs"),
        F.avg(prior_rate * (1 - prior_rate)),
    ).first()
    extra = (spread or 0.0) - (noise or 0.0)
    return MAX_STRENGTH if extra <= 0 else float(np.clip(base / extra - 1, MIN_STRENGTH, MAX_STRENGTH))


def score_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """Chance of good quality for every row of ``docs(doc_id, text, site, section, ...)``.

    A classifier judges the text. Its chances are summed per section of a site
    and per site; a site's rate is shrunk toward the rate of the corpus and a
    section's toward its site's, the more so the fewer documents it has. The
    score adds the log-odds of text and section, less those of the corpus.

    Returns (doc_id, held_out, text_score, section_rate, score, good) per row;
    good is 1 from 0.5 on. Rows of the held-out fold teach the classifier
    nothing. Null and blank texts are judged like texts without any trait, null
    sites and sections form groups of their own, and a corpus without labels
    scores 0.5 throughout.
    """
    tables = RunTables(docs.sparkSession, "quality")
    evidence = text_evidence(tables, docs, labels.where(~held_out(5, 0)))
    chance = 1 / (1 + F.exp(-F.greatest(F.lit(-12.0), F.least(F.lit(12.0), evidence))))
    judged = tables.write(
        docs.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"), chance.alias("text_score"))
    )
    counts = (F.sum("good").alias("good"), F.sum("docs").alias("docs"))
    sections = tables.write(
        judged.groupBy("site", "section").agg(F.sum("text_score").alias("good"), F.count("*").alias("docs"))
    )
    good, total = sections.agg(*counts).first()
    base = (good or 0.0) / total if total else 0.5
    sites = tables.write(sections.groupBy("site").agg(*counts).withColumn("corpus_rate", F.lit(base)))
    strength = prior_strength(sites, "corpus_rate")
    rates = sites.select(
        F.col("site").alias("of_site"), ((F.col("good") + base * strength) / (F.col("docs") + strength)).alias("site_rate")
    )
    sections = tables.write(sections.join(rates, F.col("site").eqNullSafe(F.col("of_site"))))
    strength = prior_strength(sections, "site_rate")
    rates = tables.write(
        sections.select(
            "of_site",
            F.col("section").alias("of_section"),
            ((F.col("good") + F.col("site_rate") * strength) / (F.col("docs") + strength)).alias("section_rate"),
        )
    )
    same = F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section"))
    odds = log_odds(F.col("text_score")) + log_odds(F.col("section_rate")) - log_odds(F.lit(base))
    score = 1 / (1 + F.exp(-odds))
    return (
        judged.join(rates, same)
        .select("doc_id", held_out(5, 0).alias("held_out"), "text_score", "section_rate", score.alias("score"))
        .withColumn("good", (F.col("score") >= 0.5).cast("int"))
    )
