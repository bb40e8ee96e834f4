"""Toxicity of texts, scored clause by clause with a weighted pattern grammar."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keywatch.llm.language import held_out
from keywatch.llm.tables import RunTables, logistic_weights, share

COUNTED_FEATURES = 500_000  # word features that a task counts before it passes them on
STEMS = (4, 5, 6)  # lengths of word beginnings that may stand for a family of insults
MIN_SURPRISE = 20.0  # log-likelihood ratio that admits a word to the lexicon
KNOWN_WORDS = 1_000_000  # words whose symbol a worker remembers

# Words of the grammar that are not learned, in English, French, German and Spanish.
THREATS = "kill murder strangle tuer égorger töten umbringen matar degollar"
TARGETS = "you your yourself tu toi vous du dich euch usted ustedes vosotros"
NEGATIONS = "not never isn't nobody jamais aucun nicht niemals kein nunca tampoco jamás"
REPORTS = "said says wrote quoted alleged dit écrit sagte schrieb dijo escribió"

# Each transducer reads the symbols of a clause and answers (next state, factor);
# a pair that is not listed keeps the state at factor 1.
NEGATION = {(0, "negation"): (1, 1.0), (1, "insult"): (1, 0.3), (1, "threat"): (1, 0.1)}
REPORTED = {(0, "report"): (1, 1.0), (1, "insult"): (1, 0.5), (1, "threat"): (1, 0.5)}
TARGETED = {(0, "target"): (1, 1.0), (1, "insult"): (1, 1.5), (0, "threat"): (0, 0.0), (1, "threat"): (1, 1.0)}
SYMBOLS = ("insult", "threat", "target", "negation", "report")

TOKENS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]").findall
CLAUSE_END = ("end", 0.0)


def compose(*machines: dict) -> dict:
    """One transducer that runs the given ones side by side and multiplies their factors."""
    table = {}
    for states in product((0, 1), repeat=len(machines)):
        for symbol in SYMBOLS:
            steps = [machine.get((state, symbol), (state, 1.0)) for machine, state in zip(machines, states)]
            table[states, symbol] = tuple(state for state, _ in steps), math.prod(factor for _, factor in steps)
    return table


class Grammar(dict):
    """Maps a word to its (symbol, weight), or None, and scores texts by their clauses."""

    def __init__(self, insults: dict[str, float]) -> None:
        super().__init__()
        self.insults = insults
        self.fixed: dict[str, tuple[str, float]] = dict.fromkeys(".!?;\n", CLAUSE_END)
        for symbol, words in zip(SYMBOLS[1:], (THREATS, TARGETS, NEGATIONS, REPORTS)):
            self.fixed.update(dict.fromkeys(words.split(), (symbol, 2.0)))
        self.table = compose(NEGATION, REPORTED, TARGETED)

    def __missing__(self, word: str) -> tuple[str, float] | None:
        weights = [self.insults[key] for key in word_features(word) if key in self.insults]
        found = ("insult", max(weights)) if weights else self.fixed.get(word)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found
        return found

    def score(self, text: str | None) -> float:
        """Sum of the weights of insults and threats, each changed by the clause it stands in."""
        symbols = [found for found in map(self.__getitem__, TOKENS((text or "").lower())) if found]
        if not any(symbol in ("insult", "threat") for symbol, _ in symbols):
            return 0.0
        total, state = 0.0, (0, 0, 0)
        for symbol, weight in symbols:
            if symbol == "end":
                state = (0, 0, 0)
                continue
            state, factor = self.table[state, symbol]
            if symbol in ("insult", "threat"):
                total += weight * factor
        return total


def word_features(word: str) -> list[str]:
    """The word itself and its longer beginnings, marked with a hyphen."""
    return [word, *(word[:size] + "-" for size in STEMS if len(word) >= size)]


def texts_holding(texts: DataFrame) -> DataFrame:
    """(feature, clean, toxic): how many clean and toxic ones of ``texts(text, toxic)`` hold each word feature."""

    def counted(counts: tuple[Counter[str], Counter[str]]) -> pa.RecordBatch:
        clean, toxic = counts
        features = list(clean | toxic)
        columns = [pa.array([own[feature] for feature in features], pa.int64()) for own in counts]
        return pa.RecordBatch.from_arrays([pa.array(features, pa.string()), *columns], ["feature", "clean", "toxic"])

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()
        for batch in rows:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                counts[toxic].update({feature for word in set(TOKENS(text.lower())) for feature in word_features(word)})
                if len(counts[toxic]) > COUNTED_FEATURES:
                    yield counted(counts)
                    counts = Counter(), Counter()
        yield counted(counts)

    found = texts.select("text", "toxic").mapInArrow(batches, "feature string, clean long, toxic long")
    return found.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def insult_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words and word families that mark toxic texts in ``labelled(text, toxic)``, with weights.

    A word enters when toxic texts hold it more often than chance allows over
    all words tried (a likelihood-ratio test), and at least nine in ten texts
    with it are toxic. Its weight is the log-odds. Only words that enter reach
    this process.
    """
    clean_texts, toxic_texts = labelled.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    if not toxic_texts:
        return {}
    base = toxic_texts / (clean_texts + toxic_texts + 1)
    clean, toxic = F.col("clean"), F.col("toxic")
    part = toxic / (toxic + clean)
    surprise = toxic * F.log(part / base) + F.when(clean > 0, clean * F.log((1 - part) / (1 - base))).otherwise(0)
    entered = texts_holding(labelled).where((toxic > 0) & (part >= 0.9)).where(surprise >= MIN_SURPRISE)
    return {
        row.feature: math.log((row.toxic + 0.5) / (toxic_texts + 1)) - math.log((row.clean + 0.5) / (clean_texts + 1))
        for row in entered.collect()
    }


def calibration(weights: np.ndarray, labels: np.ndarray, texts: np.ndarray) -> tuple[float, float]:
    """Slope and intercept from a text's clause weight, as log1p, to its chance of a toxic label.

    Each weight and label stands for a number of ``texts``. Two made-up
    points, a clean text at 0 and a toxic one at 4, keep them defined for any
    labels.
    """
    features = np.concatenate([weights, [0.0, 4.0]])[:, None]
    slope, start = logistic_weights(features, np.concatenate([labels, [0.0, 1.0]]), times=np.concatenate([texts, [1.0, 1.0]]))
    return float(slope), float(start)


def toxicity_score(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> Callable[[str], Column]:
    """Learn from labelled documents; returns a function from a text column's name to its score.

    The insults and the calibration come from ``labels(doc_id, toxic, ...)``
    outside the held-out fold, from all their texts. Labels that are null
    count as missing, repeated ones as the highest, also among equal texts.
    Without labels only threats can score high. Labels are sent to all tasks,
    so that no text without one is shuffled.
    """
    tables = RunTables(docs.sparkSession, "toxicity")
    marked = labels.where(F.col("toxic").isNotNull() & ~held_out(folds, fold)).groupBy("doc_id")
    marked = tables.write(marked.agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic")))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(marked), "doc_id")
    labelled = tables.write(texts.groupBy("text").agg(F.max("toxic").alias("toxic")))
    grammar = share(docs.sparkSession, Grammar(insult_lexicon(labelled)))

    @F.arrow_udf("double")
    def clause_weight(texts: pa.Array) -> pa.Array:
        return pa.array([grammar().score(text) for text in texts.to_pylist()], pa.float64())

    # Texts whose weights agree to three digits count together with their mean, so that few rows come back for any number of texts.
    weighed = labelled.select("toxic", F.log1p(clause_weight("text")).alias("weight"))
    scored = weighed.groupBy("toxic", F.round("weight", 3)).agg(F.avg("weight").alias("weight"), F.count("*").alias("texts")).toPandas()
    slope, start = calibration(*(scored[name].to_numpy(float) for name in ("weight", "toxic", "texts")))
    return lambda text: 1 / (1 + F.exp(-(F.log1p(clause_weight(text)) * slope + start)))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs(doc_id, text, ...)`` for toxicity.

    Returns (doc_id, held_out, score, predicted) per row; score is the
    probability of a toxic label and depends on the text alone, predicted is 1
    from 0.5 on. Null and empty texts score like a text without any match.
    """
    score = toxicity_score(docs, labels)
    return docs.select("doc_id", held_out(5, 0).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is predicted to be toxic; all columns stay."""
    return docs.where(toxicity_score(docs, labels)("text") < 0.5)
