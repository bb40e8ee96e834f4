"""Topic modelling of stored posts with Spark ML: a richer enrichment than
keyword matching, grouping posts by the vocabulary they share.

Tokens are lower-cased words of three or more letters with common stop
words removed; a vocabulary of the most frequent terms feeds an online LDA
model, and each post is assigned its most probable topic. Everything runs
as distributed Spark ML stages; only the fitted model (topics x vocabulary)
lives on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keywatch.session import use_utc
from keywatch.sources.tables import read_table

TOPICS = 8
VOCABULARY = 2000
TOP_TERMS = 8


def topic_model(posts: DataFrame, k: int = TOPICS, vocabulary: int = VOCABULARY,
                max_iter: int = 20, seed: int = 7):
    """Fit tokenizer, stop words, vocabulary and LDA on ``posts.content``."""
    stages = [
        RegexTokenizer(inputCol="content", outputCol="_tokens", pattern=r"[^\p{L}]+", minTokenLength=3),
        StopWordsRemover(inputCol="_tokens", outputCol="_terms"),
        CountVectorizer(inputCol="_terms", outputCol="_counts", vocabSize=vocabulary, minDF=2.0),
        LDA(featuresCol="_counts", topicDistributionCol="_topics", k=k, maxIter=max_iter,
            seed=seed, optimizer="online"),
    ]
    return Pipeline(stages=stages).fit(posts.where(F.col("content").isNotNull()))


def assign_topics(posts: DataFrame, k: int = TOPICS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Each post with its most probable topic, that topic's weight, and the
    topic's top terms. A post with no term of the vocabulary (empty or
    very short text) has a null topic."""
    model = topic_model(posts, k)
    vocab = model.stages[2].vocabulary
    lda = model.stages[3]
    described = lda.describeTopics(top_terms)
    terms = F.transform("termIndices", lambda i: F.element_at(F.lit(vocab) if vocab else F.array(), i + 1))
    topic_terms = described.select(F.col("topic").cast("int").alias("topic"), terms.alias("topic_terms"))
    scored = model.transform(posts.where(F.col("content").isNotNull())).select(
        "id", vector_to_array("_topics").alias("_p")
    )
    weight = F.array_max("_p")
    best = scored.select(
        "id",
        F.when(weight > 0, weight).alias("topic_weight"),
        F.when(weight > 0, F.array_position("_p", weight) - 1).cast("int").alias("topic"),
    )
    return best.join(F.broadcast(topic_terms), "topic", "left").select("id", "topic", "topic_weight", "topic_terms")


def topic_model_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every stored post with content to one of the learned topics."""
    use_utc(spark)
    return assign_topics(read_table(spark, tables_dir, "post_store"))
