"""Stream sources and query runners shared by the streaming jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def read_file_stream(spark: SparkSession, path: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over an append-only folder (or a glob), with a
    declared schema. Files are taken in arrival order, existing files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_batches(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None, available_now: bool = True,
                  output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` with ``sink`` called once per micro-batch.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs on the default trigger until stopped. A sink error
    fails the query, so the batch is not committed and is replayed on the
    next start.
    """
    writer = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
