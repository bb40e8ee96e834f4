"""Validation, time parsing and deduplication of landed raw post records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keywatch.functions.times import date_window_start, parse_iso_instant
from keywatch.schemas import POST_FIELDS

RAW_EXTRA_FIELDS = ["chunk_file", "landed_at"]


def is_truncated_row() -> Column:
    """True for a row left by a truncated chunk file: every post field null."""
    test = F.lit(True)
    for name in POST_FIELDS:
        test = test & F.col(name).isNull()
    return test


def flag_truncated(raw: DataFrame) -> DataFrame:
    """All columns unchanged plus ``corrupt``: the row came from a truncated file."""
    return raw.withColumn("corrupt", is_truncated_row())


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop records with a null id or null content; '' content stays."""
    return df.where(F.col("id").isNotNull() & F.col("content").isNotNull())


def rejection_reason() -> Column:
    """Why the posts load rejects a raw record, or null when it is kept."""
    return (
        F.when(is_truncated_row(), F.lit("truncated_file"))
        .when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("content").isNull(), F.lit("missing_content"))
    )


def rejected_records(raw: DataFrame) -> DataFrame:
    """Every record the load drops, with all its columns and a ``reason``."""
    return raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One whole row per ``key`` (a column or a list of columns): the
    greatest by the ``order`` columns
    (compared in turn, nulls counting as smallest), then by the row's other
    columns in their order.

    Implemented as ``max`` over a struct of the row, which Spark aggregates
    partially on the map side: a key holding a large share of all rows is
    reduced before the shuffle instead of being sent whole to one task as a
    window would. Each column appears once in the struct.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = df.columns
    rest = [c for c in columns if c not in keys and c not in order]
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return df.groupBy(*keys).agg(F.max(ordered).alias("_best")).select(*keys, "_best.*").select(*columns)


def dedup_landed(raw: DataFrame) -> DataFrame:
    """One whole landed record per id: the latest ``landed_at``; ties go to
    the greater creation text, then the greater content (code-point order),
    nulls losing. Rows with a null id are not records and drop."""
    return latest_per_key(
        raw.where(F.col("id").isNotNull()), "id", ["landed_at", "created_at_utc", "content"]
    )


LANDING_ORDER = ["landed_at", "created_at_utc", "content"]


def clean_raw_posts(raw: DataFrame, per: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed records to one typed post per id.

    Null id or content drops the record. The creation time is parsed from
    ISO 8601 text with an explicit zone; anything else becomes null and the
    record stays. Per id the latest landed record wins, ties to the later
    parsed time, then the greater content. Parsing happens before the
    dedup, so ties compare instants rather than text. Columns named in
    ``per`` split the dedup (one post per id and value) and are kept;
    ``keep=("landed_at",)`` keeps the landing time after the post.
    """
    typed = drop_incomplete(raw).withColumn(
        "created_at_utc", parse_iso_instant(F.col("created_at_utc"))
    )
    best = latest_per_key(
        typed.select(*per, *POST_FIELDS, "landed_at"), [*per, "id"], LANDING_ORDER
    )
    return best.select(*per, *POST_FIELDS, *keep)


def with_event_date(posts: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``created_at_utc``."""
    return posts.withColumn("event_date", F.to_date(F.col("created_at_utc")))


def load_batch(raw: DataFrame, per: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed records as a posts-table batch: cleaned, one row per id (and
    value of the ``per`` columns), dated."""
    return with_event_date(clean_raw_posts(raw, per, keep))


def later_landings(batch: DataFrame, stored: DataFrame, landings: DataFrame) -> DataFrame:
    """Posts of a batch that win over the landing their stored row came from.

    ``batch`` carries ``landed_at``; ``landings(id, landed_at)`` are those
    loaded earlier. The order is that of the dedup, ties included, so a set
    of landings gives the same table in whatever batches it arrives. A
    stored row without an earlier landing always gives way.
    """
    ids = batch.select("id")
    held = landings.join(ids, "id", "left_semi").groupBy("id").agg(F.max("landed_at").alias("landed_at"))
    held = stored.join(held, "id").select(*batch.columns, F.lit(False).alias("_arrived"))
    both = batch.withColumn("_arrived", F.lit(True)).unionByName(held)
    return latest_per_key(both, "id", LANDING_ORDER).where("_arrived").drop("_arrived")


def filter_recent_text(raw: DataFrame, as_of, days: int = 5) -> DataFrame:
    """Keep raw records whose ISO creation time falls on a UTC date on or
    after ``as_of - days``; unparsable or null times drop."""
    start = date_window_start(as_of, days)
    parsed = parse_iso_instant(F.col("created_at_utc"))
    return raw.where(F.to_date(parsed) >= F.lit(start))


def filter_min_length(df: DataFrame, n: int = 50, column: str = "content") -> DataFrame:
    """Keep rows whose text is strictly longer than ``n`` code points."""
    return df.where(F.length(F.col(column)) > F.lit(n))


def landing_row_counts(raw: DataFrame) -> DataFrame:
    """Per UTC landing day: all records, complete records, and distinct ids
    among the complete ones."""
    complete = F.col("id").isNotNull() & F.col("content").isNotNull()
    return (
        raw.groupBy(F.to_date("landed_at").alias("landing_date"))
        .agg(
            F.count(F.lit(1)).alias("rows_landed"),
            F.count_if(complete).alias("rows_complete"),
            F.count_distinct(F.when(complete, F.col("id"))).alias("distinct_ids"),
        )
    )


def failed_rules() -> dict[str, Column]:
    """Rules for landed records, each true where a record fails it."""
    prefix = F.concat("source", F.lit("__"))
    passes = {
        "id_format": F.startswith("id", prefix) & (F.length("id") > F.length(prefix)),
        "item_id": F.col("id") != F.concat(prefix, F.lit("0")),
        "full_link": F.col("article_url").startswith("http://") | F.col("article_url").startswith("https://"),
        "created_time": parse_iso_instant(F.col("created_at_utc")).isNotNull(),
        "min_length": F.length("content") > 50,
    }
    # An id or source that is null fails id_format, not item_id as well.
    return {rule: ~F.coalesce(passed, F.lit(rule == "item_id")) for rule, passed in passes.items()}


def check_landed_posts(raw: DataFrame) -> DataFrame:
    """Per source and rule, the landed records and those that fail the rule."""
    rules = failed_rules()
    counts = raw.groupBy("source").agg(
        F.count(F.lit(1)).alias("total_records"), *[F.count_if(failed).alias(rule) for rule, failed in rules.items()]
    )
    return counts.unpivot(["source", "total_records"], list(rules), "rule", "failed_records").select(
        "source", "rule", "total_records", "failed_records"
    )


def corrupt_file_counts(raw: DataFrame) -> DataFrame:
    """Chunk files holding rows left by truncation, with corrupt and total counts."""
    return (
        raw.groupBy("chunk_file")
        .agg(
            F.count_if(is_truncated_row()).alias("corrupt_rows"),
            F.count(F.lit(1)).alias("total_rows"),
        )
        .where(F.col("corrupt_rows") > 0)
    )
