"""Table writes: whole-table overwrite, the date-partitioned posts table, and
an upsert that appends new keys and rewrites only the date partitions that
hold replaced keys; and tables that keep their loads apart, for many loads in
a row, each of which replaces keys of most dates.

The upsert works on plain Parquet with Spark's dynamic partition overwrite,
so it is single-writer and not atomic: a reader may see a half-replaced set
of partitions while it runs. Where a table format with ``MERGE`` is
available, prefer ``DataFrame.mergeInto``.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

log = logging.getLogger(__name__)

PARTITION_COLUMN = "event_date"
LOAD_COLUMN = "load"
# Hive's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a whole table. ``df`` must not read from ``path``."""
    df.write.mode("overwrite").parquet(path)


def _spread(df: DataFrame, partition_column: str) -> DataFrame:
    # A rebalance on the partition column lets adaptive execution split a
    # date holding a large share of all rows across several tasks and merge
    # small dates, so each date gets few, reasonably sized files.
    return df.hint("rebalance", partition_column)


def write_partitioned(df: DataFrame, path: str, partition_column: str = PARTITION_COLUMN,
                      key: str = "id", mode: str = "errorifexists") -> None:
    """Create a table partitioned by ``partition_column``."""
    _spread(df, partition_column).write.mode(mode).partitionBy(partition_column).parquet(path)


def append_load(df: DataFrame, path: str, load: str) -> None:
    """Merge ``df`` into a table that keeps its loads apart, by writing nothing but ``df``.

    The rows of a key's last load, in the order of the loads' names, replace
    all earlier ones when ``latest_rows`` reads the table.
    """
    df.write.parquet(f"{path}/{LOAD_COLUMN}={load}")


def latest_rows(spark: SparkSession, path: str, schema: StructType, key: str = "id") -> DataFrame:
    """The rows of a table written by ``append_load`` that no later load replaced."""
    loads = spark.read.schema(StructType([*schema.fields, StructField(LOAD_COLUMN, StringType())])).parquet(path)
    newest = loads.groupBy(F.col(key).alias("_key")).agg(F.max(LOAD_COLUMN).alias("_newest"))
    current = F.col(key).eqNullSafe(F.col("_key")) & (F.col(LOAD_COLUMN) == F.col("_newest"))
    return loads.join(newest, current, "left_semi").select(*schema.names)


def create_or_upsert(spark: SparkSession, path: str, batch: DataFrame, staging_dir: str,
                     key: str = "id", partition_column: str = PARTITION_COLUMN,
                     stage_batch: bool = True, exists: bool | None = None) -> dict:
    """Create the partitioned table at ``path`` from ``batch`` when absent,
    else merge ``batch`` into it on ``key``, replacing every row of a key
    the batch holds (whole rows; a key may have several rows).

    Only partitions that hold rows of replaced keys are rewritten, without
    those rows; the batch is then appended. Keys new to the table (most of a
    typical load) therefore cost an append, not a rewrite, and a post whose
    date moved leaves no stale copy behind. A partition left without rows
    is overwritten with an empty file. Rewritten partitions are staged under
    ``staging_dir`` first, so no write overwrites a path its own plan reads.

    Re-running the same batch gives the same table, also after a failure
    part-way: keys whose rows were already removed are appended as new, and
    keys already appended are replaced again.

    ``batch`` is itself staged first unless ``stage_batch`` is off (for a
    batch that is cheap to recompute). ``exists`` skips the existence check
    when the caller knows whether the table is there. Returns counts of batch
    rows, rows replaced and the difference.
    """
    if stage_batch:
        staged_batch = f"{staging_dir}/batch-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(staged_batch)
        batch = spark.read.schema(batch.schema).parquet(staged_batch)

    if exists is None:
        exists = table_exists(spark, path)
    if not exists:
        # Append: a folder left empty by an earlier empty batch is reused.
        write_partitioned(batch, path, partition_column, key, mode="append")
        # Counted from the written files' metadata, not by running the batch again.
        rows = spark.read.schema(batch.schema).parquet(path).count()
        return {"rows": rows, "new": rows, "replaced": 0}

    target = spark.read.schema(batch.schema).parquet(path)
    batch_keys = batch.select(key).distinct()
    # One small job: the batch's row count and the partitions holding
    # rows of its keys. Only the key and partition columns of the table
    # are read; adaptive execution broadcasts the batch keys when small.
    old = target.select(key, partition_column).join(batch_keys, key, "left_semi")
    dated = (
        batch.select(partition_column, F.lit(True).alias("_new"))
        .unionByName(old.select(partition_column, F.lit(False).alias("_new")))
        .groupBy(partition_column, "_new")
        .agg(F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    rows = sum(r["rows"] for r in dated if r["_new"])
    replaced = sum(r["rows"] for r in dated if not r["_new"])
    old_dates = {r[partition_column] for r in dated if not r["_new"]}
    if rows == 0:
        return {"rows": 0, "new": 0, "replaced": 0}

    if old_dates:
        _remove_keys(spark, path, target, batch_keys, old_dates, staging_dir, key, partition_column)
    _spread(batch.select(*target.columns), partition_column).write.mode("append").partitionBy(
        partition_column
    ).parquet(path)
    log.info("upsert into %s: %d rows, %d replaced, %d partitions rewritten", path, rows, replaced, len(old_dates))
    return {"rows": rows, "new": rows - replaced, "replaced": replaced}


def _observed_partitions(observation: Observation, written: DataFrame, partition_column: str) -> set:
    """Partition values of the rows an observed write wrote. A write that
    ran no task reports no metrics; the written rows are then listed."""
    try:
        metrics = observation.get
    except Exception:
        return {r[partition_column] for r in written.select(partition_column).distinct().collect()}
    present = set(metrics["dates"])
    if metrics["nulls"]:
        present.add(None)
    return present


def _remove_keys(spark: SparkSession, path: str, target: DataFrame, keys: DataFrame, dates: set,
                 staging_dir: str, key: str, partition_column: str) -> None:
    """Rewrite the partitions ``dates`` of the table without rows of ``keys``."""
    values = [d for d in dates if d is not None]
    in_dates = F.col(partition_column).isin(values) if values else F.lit(False)
    if None in dates:
        in_dates = in_dates | F.col(partition_column).isNull()
    kept = target.where(in_dates).join(keys, key, "left_anti")
    written = Observation(f"kept-{uuid.uuid4().hex[:8]}")
    kept = kept.observe(written, F.collect_set(partition_column).alias("dates"),
                        F.count_if(F.col(partition_column).isNull()).alias("nulls"))
    staged = f"{staging_dir}/partitions-{uuid.uuid4().hex[:8]}"
    write_partitioned(kept, staged, partition_column, key)
    # With nothing kept the staged folder holds no file; reading it with the
    # schema then gives no rows.
    staged_rows = spark.read.schema(target.schema).parquet(staged)
    present = _observed_partitions(written, staged_rows, partition_column)
    if present:
        (
            staged_rows
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_column)
            .parquet(path)
        )
    data_schema = target.drop(partition_column).schema
    for value in dates - present:
        folder = NULL_PARTITION if value is None else value.isoformat()
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(
            f"{path}/{partition_column}={folder}"
        )
