"""Merges expressed as joins: upserts of posts and of enrichment rows, and
the change feed of a load.

Each merge is an anti join of the target against the source keys followed
by a union with the source. Spark's adaptive execution picks a broadcast
join when the source keys are small at run time, and a shuffle join
otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywatch.schemas import POST_SCHEMA

POST_TABLE_COLUMNS = [f.name for f in POST_SCHEMA.fields]


def upsert_by_key(target: DataFrame, source: DataFrame, key: str = "id", keys: DataFrame | None = None) -> DataFrame:
    """Source rows replace every target row with the same key; other target
    rows stay. No recency check: the source always wins. ``keys`` may give
    the source's keys from a cheaper place than the source itself."""
    keys = (source if keys is None else keys).select(key).distinct()
    kept = target.join(keys, key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_matches(target: DataFrame, source: DataFrame, replace_post: bool = True,
                   posts: DataFrame | None = None) -> DataFrame:
    """Merge fresh enrichment rows into stored ones.

    ``replace_post=True`` replaces every stored row of each re-enriched id,
    so hits that no longer occur disappear. ``replace_post=False`` matches
    rows on (id, category, keyword) with null equal to null and keeps stored
    rows no fresh row matches. ``posts`` are the enriched posts; with benign
    rows kept their ids are those of ``source``, and enrichment runs once.
    """
    if replace_post:
        return upsert_by_key(target, source, "id", posts)
    identity = ["id", "category", "keyword"]
    keys = source.select(*[F.col(c).alias(f"_k_{c}") for c in identity]).distinct()
    condition = reduce(
        lambda acc, c: acc & F.col(c).eqNullSafe(F.col(f"_k_{c}")),
        identity[1:],
        F.col("id") == F.col("_k_id"),
    )
    kept = target.join(keys, condition, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def with_change(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch posts with ``change``: 'insert' when new, 'update' when they
    differ from their stored row in any column, null when they equal it.

    Columns compare null-safely; arrays element by element. The stored
    table is first cut down to the batch's ids with a semi join (the ids
    are broadcast when small), so only those stored rows are shuffled for
    the comparison.
    """
    candidates = stored.join(batch.select("id"), "id", "left_semi")
    stored_cols = candidates.select(*[F.col(c).alias(f"_s_{c}") for c in POST_TABLE_COLUMNS])
    joined = batch.join(stored_cols, F.col("id") == F.col("_s_id"), "left")
    same = reduce(
        lambda acc, c: acc & F.col(c).eqNullSafe(F.col(f"_s_{c}")),
        POST_TABLE_COLUMNS[1:],
        F.lit(True),
    )
    change = F.when(F.col("_s_id").isNull(), F.lit("insert")).when(~same, F.lit("update"))
    return joined.select(*batch.columns, change.alias("change"))


def changed_posts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """New and changed posts of a batch with their kind of change; posts
    equal to their stored row drop."""
    return with_change(batch.select(*POST_TABLE_COLUMNS), stored).where(F.col("change").isNotNull())
