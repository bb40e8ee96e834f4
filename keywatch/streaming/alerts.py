"""Alerts raised while posts land, as soon as several hit one threat category within a day.

Alerts are final: the watermark follows the creation times of accepted
records, which land at most ``MAX_DELAY_HOURS`` after their creation, so a
window closes only when no further record can fall into it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keywatch.functions.keywords import keyword_matches, lexicon_entries, lower_text
from keywatch.functions.times import parse_iso_instant
from keywatch.operators.cleaning import drop_incomplete
from keywatch.schemas import RAW_POST_SCHEMA
from keywatch.streaming.common import read_file_stream, run_to_end

MIN_POSTS = 3
MAX_DELAY_HOURS = 48
WINDOW_HOURS = 24
SLIDE_HOURS = 6
END_OF_TIME = datetime(9000, 1, 1)


def threat_alerts(landed: DataFrame, lexicon: DataFrame, min_posts: int = MIN_POSTS,
                  max_delay_hours: int = MAX_DELAY_HOURS) -> DataFrame:
    """(category, window_start, window_end, posts) of windows in which at least ``min_posts`` ids hit a category.

    ``landed`` is a stream of landed records, in landing order across its
    micro-batches. Records without id, content or readable creation time, and
    those that landed before their creation or later than ``max_delay_hours``
    after it, never count. An id counts once a window: ids are counted first,
    so a busy category is not gathered in one place.
    """
    delay = F.unix_micros("landed_at") - F.unix_micros("created")
    timely = drop_incomplete(landed).withColumn("created", parse_iso_instant(F.col("created_at_utc"))).where(
        delay.between(0, max_delay_hours * 3_600_000_000)
    )
    matches = keyword_matches(lower_text(F.col("content")), lexicon_entries(lexicon))
    categories = F.array_distinct(F.transform(matches, lambda match: match["category"]))
    hits = timely.withWatermark("created", f"{max_delay_hours} hours").select("id", "created", F.explode(categories).alias("category"))
    span = F.window("created", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours")
    ids = hits.groupBy(span, "category", "id").count()
    alerts = ids.groupBy("window", "category").agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") >= min_posts)
    return alerts.select("category", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "posts")


def run_alerts(spark: SparkSession, landed_path: str, closing_path: str, alerts_path: str, checkpoint: str,
               lexicon: DataFrame, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the alert stream; alerts are appended to ``alerts_path``.

    ``closing_path`` is a folder of the same schema in which
    :func:`close_windows` says that nothing more will land. A restart with the
    same checkpoint goes on where the stream stopped.
    """
    landed = read_file_stream(spark, landed_path, RAW_POST_SCHEMA, max_files_per_trigger)
    closing = read_file_stream(spark, closing_path, RAW_POST_SCHEMA)
    writer = threat_alerts(landed.union(closing), lexicon).writeStream.outputMode("append").format("parquet")
    writer = writer.option("path", alerts_path).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        run_to_end(query)
    return query


def open_closing_folder(spark: SparkSession, closing_path: str) -> None:
    """Create the folder that :func:`close_windows` writes to."""
    spark.createDataFrame([], RAW_POST_SCHEMA).write.mode("append").parquet(closing_path)


def close_windows(spark: SparkSession, closing_path: str) -> None:
    """Declare the landed records complete: the next run raises the alerts of windows still open.

    It leaves an empty record of the far future, which moves the watermark
    past every window and hits nothing.
    """
    fields = dict.fromkeys(RAW_POST_SCHEMA.names) | {
        "id": "end", "content": "", "created_at_utc": f"{END_OF_TIME.isoformat()}Z", "landed_at": END_OF_TIME
    }
    spark.createDataFrame([tuple(fields.values())], RAW_POST_SCHEMA).write.mode("append").parquet(closing_path)
