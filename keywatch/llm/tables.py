"""Steps that several corpus operators share: written tables, key groups, components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from keywatch.session import new_run_dir

T = TypeVar("T")


class RunTables:
    """Intermediate tables of one run, written under the shared checkpoint folder.

    A written table is read back by later steps, so a lost executor never
    costs more than the step it was working on.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self.count = 0

    def write(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def key_groups(batches: Iterable[pa.RecordBatch], key: str = "key") -> Iterator[pa.Table]:
    """Tables holding whole groups of equal keys, from batches sorted by an integer key."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest


def group_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of two or more equal values."""
    edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
    large = np.flatnonzero(np.diff(edges) > 1)
    yield from zip(edges[large].tolist(), edges[large + 1].tolist())


def spanning_links(
    size: int, near: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect ``size`` items exactly as all their near pairs would.

    ``near(item, others)`` tells which others are near. Each item is reached
    once, so a family of n near copies gives n - 1 links, not n squared.
    """
    left = np.arange(size)
    while left.size > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and left.size:
            item = queue.pop()
            hit = near(item, left)
            if hit.any():
                yield item, left[hit]
                queue.extend(left[hit].tolist())
                left = left[~hit]


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node that some links connect with a smaller one, and the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    found = np.arange(len(nodes))
    while True:
        lower, before = np.minimum(found[a], found[b]), found.copy()
        for end in (a, b):
            np.minimum.at(found, before[end], lower)
        found = found[found]
        if (found == before).all():
            moved = found != np.arange(len(nodes))
            return nodes[moved], nodes[found[moved]]


def connected_components(tables: RunTables, links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links(a, b)``; component is the smallest node reached.

    Alternates two steps until all links are stars around their smallest node:
    every larger neighbour of a node moves to the node's smallest neighbour,
    then every smaller one does. Minima aggregate before
    the shuffle, and they are written before they are joined, so that
    adaptive execution can split the links of a hub.
    """
    edges = tables.write(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    while True:
        seen = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            edges.select("low", F.lit(0), F.lit(1))
        )
        seen = seen.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if seen.where("up > 1 OR up = 1 AND down = 1").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        ends = edges.select(F.col("high").alias("low"), F.col("low").alias("other")).union(
            edges.select("low", F.col("high").alias("other"))
        )
        smallest = tables.write(
            ends.groupBy("low").agg(F.min("other").alias("other")).select("low", F.least("low", "other").alias("to"))
        )
        edges = tables.write(
            edges.join(smallest, "low").select("high", F.col("to").alias("low")).where("high != low").distinct()
        )
        smallest = tables.write(edges.groupBy("high").agg(F.min("low").alias("to")))
        edges = tables.write(
            edges.join(smallest, "high")
            .where("low != to")
            .select(F.col("low").alias("high"), F.col("to").alias("low"))
            .union(smallest)
            .distinct()
        )


def share(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of this package; the function returned gives it to a worker.

    Its class travels along, so workers need not have the package, and a
    worker keeps one object for all its tasks.
    """
    data = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load() -> T:
        if not hasattr(data, "loaded"):
            data.loaded = cloudpickle.loads(data.value)
        return data.loaded

    return load


@F.arrow_udf(BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Compressed UTF-8 text, for texts that have to be shuffled."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([None if text is None else pack(text) for text in texts.cast(pa.binary()).to_pylist()], pa.binary())


def unpacked(data: bytes | None) -> bytes | None:
    """The text that ``packed`` compressed."""
    return None if data is None else zstandard.ZstdDecompressor().decompress(data)


def logistic_weights(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.01, times: np.ndarray | None = None
) -> np.ndarray:
    """Weights of P(label = 1) for the columns of ``features``, the intercept last.

    Newton steps on standardised columns, halved while they don't lower the
    loss. A row counts as often as ``times`` says, or once.
    """
    times = np.ones(len(features)) if times is None else times
    middle = np.average(features, axis=0, weights=times) if len(features) else np.zeros(features.shape[1])
    scale = np.sqrt(np.average((features - middle) ** 2, axis=0, weights=times)) if len(features) else np.ones(features.shape[1])
    scale = np.where(scale > 1e-9, scale, 1.0)
    design = np.column_stack([(features - middle) / scale, np.ones(len(features))])

    def loss(weights: np.ndarray) -> float:
        odds = design @ weights
        return float(times @ np.logaddexp(0, odds) - odds @ (times * labels) + ridge / 2 * weights @ weights)

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (times * (chance - labels)) + ridge * weights
        bend = (design.T * (times * chance * (1 - chance))) @ design + ridge * np.eye(len(weights))
        step, before = np.linalg.solve(bend, slope), loss(weights)
        while loss(weights - step) > before and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    slopes = weights[:-1] / scale
    return np.append(slopes, weights[-1] - slopes @ middle)
