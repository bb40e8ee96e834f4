"""Posts that resemble known threats, to find those that the lexicon misses."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywatch.functions.keywords import keyword_matches, lexicon_entries, lower_text
from keywatch.operators.enrichment import words_of

log = logging.getLogger(__name__)

FOLDS = 2
WORD_SLOTS = 1 << 16
RIDGE = 0.01


def rank_posts_for_review(posts: DataFrame, lexicon: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(id, is_threat, threat_score) of every post; benign posts with high scores are worth a review.

    A post is a threat when the lexicon hits it. ``threat_score`` is the
    chance of that, judged from the words of its content by a logistic
    regression. Posts are split by a hash of their id, and each part is
    scored by the model of the others, so no post is scored by a model that
    learned from it. A part whose other posts are all alike gets their label
    as its score; without other posts it is 0.
    """
    hits = keyword_matches(lower_text(F.col("content")), lexicon_entries(lexicon))
    words = F.coalesce(words_of(F.col("content")), F.array().cast("array<string>"))
    labelled = posts.select(
        "id",
        (F.size(hits) > 0).alias("is_threat"),
        words.alias("words"),
        F.pmod(F.xxhash64("id"), F.lit(folds)).cast("int").alias("fold"),
    )
    slots = HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_SLOTS, binary=True)
    rows = slots.transform(labelled).withColumn("label", F.col("is_threat").cast("double")).drop("words")
    counts = {row.fold: (row.posts, row.threats) for row in rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("label").alias("threats")).collect()}
    scored = []
    for fold in range(folds):
        own = rows.where(F.col("fold") == fold)
        others, threats = (sum(found[at] for other, found in counts.items() if other != fold) for at in (0, 1))
        if 0 < threats < others:
            model = LogisticRegression(regParam=RIDGE, maxIter=30).fit(rows.where(F.col("fold") != fold))
            score = vector_to_array("probability")[1]
            scored.append(model.transform(own).select("id", "is_threat", score.alias("threat_score")))
        else:
            scored.append(own.select("id", "is_threat", F.lit(float(threats > 0)).alias("threat_score")))
    result = scored[0]
    for part in scored[1:]:
        result = result.union(part)
    return result


def report_separation(scores: DataFrame) -> float:
    """Log and return how often a threat scores higher than a benign post."""
    labelled = scores.withColumn("label", F.col("is_threat").cast("double"))
    share = BinaryClassificationEvaluator(rawPredictionCol="threat_score", labelCol="label", numBins=0).evaluate(labelled)
    log.info("a threat scores higher than a benign post in %.1f%% of pairs", 100 * share)
    return share
