"""Mixing the sources of a corpus to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keywatch.llm.tables import RunTables

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0


@F.arrow_udf(LongType())
def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array([len(text.split()) for text in texts.to_pylist()], pa.int64())


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return _count_words(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def source_targets(
    tables: RunTables, sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float
) -> DataFrame:
    """(source, source_size, target) from ``sizes(source, source_size)``, one row per source.

    Weights repeat over the sources in order of code points, null last. A
    source whose share would exceed ``max_repeats`` times its size stops
    there, and the excess is shared again by weight among the others, until
    none is above. If all stop, the mix is smaller than asked for.
    """
    ordered = sizes.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    shares = tables.write(
        ordered.map(lambda row: (row[0].source, row[0].source_size, row[1]))
        .toDF("source string, source_size long, place long")
        .select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).alias("most"))
    )
    total = total_share * (shares.agg(F.sum("source_size")).first()[0] or 0)
    per_weight = 0.0  # what one unit of weight gets; it only rises as sources stop
    while True:
        stopped = F.col("weight") * per_weight > F.col("most")
        stops, open_weight = shares.agg(
            F.coalesce(F.sum(F.when(stopped, F.col("most"))), F.lit(0.0)), F.sum(F.when(~stopped, F.col("weight")))
        ).first()
        share = (total - stops) / open_weight if open_weight else per_weight
        if share <= per_weight:
            target = F.least(F.col("weight") * per_weight, "most")
            return tables.write(shares.select("source", "source_size", target.alias("target")))
        per_weight = share


def source_rates(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """(of, source_size, target, rate) for each source of ``docs(text, source, ...)``.

    ``rate`` is how often the mix takes the source's words; 0 for a source
    without words. One small written table, which Spark broadcasts only if its
    size allows, so documents are not shuffled by source.
    """
    tables = RunTables(docs.sparkSession, "mixing")
    sizes = docs.select("source", word_count().alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(tables, tables.write(sizes), weights, total_share, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return tables.write(targets.select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate")))


def copies(doc_id: str, rate: str = "rate") -> Column:
    """floor(rate) copies and one more with the probability of the fraction, drawn from a hash of the id."""
    draw = F.pmod(F.xxhash64(F.col(doc_id)), F.lit(1 << 32)) / float(1 << 32)
    return (F.floor(rate) + (draw < F.col(rate) - F.floor(rate)).cast("long")).cast("int")


def taken_words(docs: DataFrame) -> DataFrame:
    """How many words a mix with target weights takes from each row of ``docs(doc_id, text, source, ...)``.

    Returns (doc_id, size, source_size, target, taken); size is the number of
    words, taken counts repeats. Reruns agree, and repeated rows get the same
    draw. Null and blank texts have size 0; a null source is a source.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    return sized.join(source_rates(docs), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies("doc_id")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as often as its draw says."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    taken = rows.join(source_rates(docs), F.col("row.source").eqNullSafe(F.col("of")))
    return taken.select(F.explode(F.array_repeat("row", copies("row.doc_id"))).alias("row")).select("row.*")
