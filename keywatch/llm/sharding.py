"""Uniform shuffle of a corpus into shards of exact sizes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from keywatch.llm.tables import RunTables

SHARDS = 8
SEED = 17
PLACE_BITS = 33  # low bits of monotonically_increasing_id: the row's number in its partition
BUCKETS_PER_PARTITION = 8
NUMPY_LIMIT = 10**9  # numpy draws hypergeometric numbers below this population only


def draw_good(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement are good ones.

    Beyond numpy's limit each item is first taken on its own, with the
    probability ``draws / (good + bad)``. The few items too many are then put
    back, or the few missing ones taken, at random, which leaves every choice
    of ``draws`` items equally likely.
    """
    if max(good, bad) < NUMPY_LIMIT:
        return int(random.hypergeometric(good, bad, draws))
    share = draws / (good + bad)
    taken, others = int(random.binomial(good, share)), int(random.binomial(bad, share))
    surplus = taken + others - draws
    among, pool = (taken, taken + others) if surplus > 0 else (good - taken, good + bad - taken - others)
    moved: set[int] = set()
    while len(moved) < abs(surplus):
        moved.add(int(random.integers(pool)))
    hits = sum(item < among for item in moved)
    return taken - hits if surplus > 0 else taken + hits


def matrix_row(starts: np.ndarray, shard_sizes: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """How many rows of one partition go to each shard: its row of the communication matrix.

    ``starts`` holds the number of rows before each partition, then the total.
    The partitions are halved until one is left; each halving draws what the
    left half sends to every shard. Its seed is the halving's own, so tasks
    that compute different rows agree on the matrix without sharing it.
    """
    low, high, sizes = 0, len(starts) - 1, shard_sizes.astype(np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        random = np.random.default_rng([seed, low, high])
        left, rows, rest = np.zeros_like(sizes), int(starts[middle] - starts[low]), int(sizes.sum())
        for shard, size in enumerate(sizes.tolist()):
            rest -= size
            left[shard] = draw_good(random, size, rest, rows)
            rows -= int(left[shard])
        if partition < middle:
            high, sizes = middle, left
        else:
            low, sizes = middle, sizes - left
    return sizes


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: every order of the rows over the shards is equally likely.

    Shard sizes differ by one row at most; slots count from 0 within a shard.
    The rows of each partition are dealt to the shards in a random order by
    exact counts, exchanged, and ordered at random again where they arrive.
    Every row counts, repeated ones and those with nulls too. Columns of
    ``docs`` named shard or slot are replaced. The same input partitions and
    seed give the same result.
    """
    tables = RunTables(docs.sparkSession, "sharding")
    placed = tables.write(
        docs.select(F.monotonically_increasing_id().alias("place"), F.struct(*docs.columns).alias("row"))
    )
    counts = placed.groupBy(F.shiftright("place", PLACE_BITS).alias("part")).count().toArrow()
    rows = np.zeros(max(counts["part"].to_pylist(), default=0) + 1, np.int64)
    rows[counts["part"].to_numpy()] = counts["count"].to_numpy()
    starts = np.concatenate([[0], np.cumsum(rows)])
    sizes = starts[-1] // shards + (np.arange(shards) < starts[-1] % shards)
    shared = docs.sparkSession.sparkContext.broadcast(starts)  # one number a partition

    @F.arrow_udf(IntegerType())
    def dealt(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current, order = -1, np.zeros(0, np.int32)
        for batch in batches:
            places = batch.to_numpy(zero_copy_only=False)
            parts, found = places >> PLACE_BITS, np.zeros(len(places), np.int32)
            for part in np.unique(parts).tolist():
                if part != current:
                    row = matrix_row(shared.value, sizes, part, seed)
                    order = np.random.default_rng([seed, part]).permutation(np.repeat(np.arange(shards, dtype=np.int32), row))
                    current = part
                own = parts == part
                found[own] = order[places[own] & ((1 << PLACE_BITS) - 1)]
            yield pa.array(found)

    buckets = -(-BUCKETS_PER_PARTITION * len(rows) // shards)
    draw = F.xxhash64("place", F.lit(seed))
    bucket = F.pmod(draw, F.lit(buckets)).cast("int").alias("bucket")
    target = Window.partitionBy("shard").orderBy("bucket")
    filled = placed.select(dealt("place").alias("shard"), bucket).groupBy("shard", "bucket").count()
    begins = tables.write(filled.select("shard", "bucket", (F.sum("count").over(target) - F.col("count")).alias("begin")))
    arrived = placed.select("place", "row", dealt("place").alias("shard"), bucket).join(begins, ["shard", "bucket"])
    order = Window.partitionBy("shard", "bucket").orderBy(draw, "place")
    slot = (F.col("begin") + F.row_number().over(order) - 1).alias("slot")
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name.lower() not in ("shard", "slot")]
    return arrived.select(*kept, "shard", slot)


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write the shuffled corpus as Parquet, one folder a shard, the rows of each file in slot order."""
    shuffle_into_shards(docs, shards, seed).write.partitionBy("shard").parquet(path)
