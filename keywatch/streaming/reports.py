"""Reports kept current while posts arrive as a stream.

Both reports are streaming aggregations whose state holds one row per
output group (days x sources x categories, or one per category), so it
stays small however many posts arrive. Each micro-batch rewrites the small
report table whole from the aggregate state (complete output mode), which
makes a replayed batch harmless. No watermark is set: a post arriving long
after its creation still counts in its own date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywatch.functions.times import instant_window_start, timestamp_literal
from keywatch.operators.enrichment import ENRICHED_COLUMNS, threats_only


def daily_counts_state(enriched: DataFrame) -> DataFrame:
    """Streaming aggregate of threat hits per (event_date, source, category)."""
    return (
        threats_only(enriched)
        .groupBy(F.to_date("created_at_utc").alias("event_date"), "source", "category")
        .agg(F.count(F.lit(1)).alias("threat_count"))
    )


def latest_hit_state(enriched: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Streaming aggregate of the newest recent hit per category.

    ``min`` over (negated time, id, keyword, rest of the row) keeps the
    latest hit, ties to the smallest id then keyword; an older hit arriving
    late never displaces it.
    """
    start = instant_window_start(as_of, days)
    recent = threats_only(enriched).where(F.col("created_at_utc") >= timestamp_literal(start))
    best = F.min(
        F.struct(
            (-F.unix_micros("created_at_utc")).alias("_neg_ts"),
            F.col("id").alias("_id"),
            F.col("keyword").alias("_kw"),
            # Remaining ties in the batch report's order, nulls first.
            F.col("severity").alias("_sev"),
            F.col("source").alias("_src"),
            F.col("content").alias("_text"),
            F.struct(*ENRICHED_COLUMNS).alias("_row"),
        )
    )
    return recent.groupBy("category").agg(best.alias("_best"))


def latest_hit_rows(state: DataFrame) -> DataFrame:
    """The latest-hit state as report rows: seven columns plus ``rn`` = 1."""
    return state.select("_best._row.*").select(*ENRICHED_COLUMNS).withColumn("rn", F.lit(1))


def overwrite_sink(path: str):
    """Replace the report table at ``path`` with each batch's complete result."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write_batch
