"""Near-duplicate embeddings, searched in a pruned neighbour graph."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keywatch.llm.tables import RunTables, connected_components, key_groups

SIMILARITY = 0.9
SHARD_VECTORS = 1500  # vectors per cluster centre
MAX_CENTRES = 4096  # centres are drawn from the vectors and broadcast
OVERLAP = 3  # nearest clusters that each vector joins at first
DEGREE = 24  # neighbours that a vector keeps in one shard
SLACK = 0.1  # how far below the similarity the search goes on
DETOUR = 1.2  # a neighbour is dropped if a kept one is this much nearer to it
AUDITED = 200  # vectors whose links are counted by brute force at a time
AUDITED_LINKED = 50  # vectors with links that an audit looks for
MAX_AUDITS = 16  # times that an audit draws vectors to find so many
MIN_RECALL = 0.95
MEMBER = "shard int, node long, copies long, shards array<int>, vector array<double>"


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of an array column of equally long lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) scaled to length 1, without null, zero, non-finite or incomplete vectors."""

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, vectors = [], []
            for vec_id, values in zip(batch["vec_id"].to_pylist(), batch["vector"].to_pylist()):
                values = np.array(values, float)
                if np.isfinite(values).all() and values.any():
                    values = values / np.abs(values).max()  # first, to keep the squares in range
                    ids.append(vec_id)
                    vectors.append(values / np.sqrt(values @ values) + 0.0)
            columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector"])

    rows = embeddings.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )
    return rows.mapInArrow(batches, "vec_id long, vector array<double>")


def shard_members(nodes: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """Each vector under each of its nearest centres, with the list of them."""
    shared = nodes.sparkSession.sparkContext.broadcast(centres)

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            if batch.num_rows:
                nearest = np.argsort(-(matrix(batch["vector"]) @ shared.value.T), axis=1, kind="stable")[:, :overlap]
                nearest = nearest.astype(np.int32)
                joined = pa.array(list(nearest), pa.list_(pa.int32()))
                for shards in nearest.T:
                    columns = [pa.array(shards), batch["node"], batch["copies"], joined, batch["vector"]]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "node", "copies", "shards", "vector"])

    return nodes.select("node", "copies", "vector").mapInArrow(batches, MEMBER)


def pruned_neighbours(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each row: the nearest first, less those that a kept one stands for."""
    found, most = [], min(len(vectors), 4 * DEGREE)
    for start in range(0, len(vectors), 512):
        likeness = vectors[start : start + 512] @ vectors.T
        near = np.argpartition(-likeness, most - 1, axis=1)[:, :most]
        for row, places in enumerate(near):
            places = places[np.argsort(-likeness[row, places], kind="stable")]
            places, kept = places[places != start + row], []
            distance = 1 - likeness[row, places]
            between = 1 - vectors[places] @ vectors[places].T
            open_ = np.ones(len(places), bool)
            for at in range(len(places)):
                if open_[at]:
                    kept.append(places[at])
                    open_ &= between[at] * DETOUR > distance
                    if len(kept) == DEGREE:
                        break
            found.append(np.array(kept, np.int64))
    return found


def graph_links(members: DataFrame) -> DataFrame:
    """(node, near): the pruned graphs of all shards, both ways."""

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(rows, "shard"):
            shards, nodes, vectors = table["shard"].to_numpy(), table["node"].to_numpy(), matrix(table["vector"])
            for shard in np.unique(shards):
                own = np.flatnonzero(shards == shard)
                near = pruned_neighbours(vectors[own])
                a = np.repeat(nodes[own], [len(found) for found in near])
                b = nodes[own][np.concatenate(near)]
                yield pa.RecordBatch.from_arrays([pa.array(np.append(a, b)), pa.array(np.append(b, a))], ["node", "near"])

    dealt = members.repartition("shard").sortWithinPartitions("shard")
    return dealt.mapInArrow(batches, "node long, near long")


def search_range(vectors: np.ndarray, near: list[np.ndarray], query: int, medoid: int) -> np.ndarray:
    """Rows at ``SIMILARITY`` or more to a query row, by greedy search and range expansion.

    The search walks from the medoid to the query's surroundings, then follows
    all neighbours within ``SLACK`` of the similarity asked for.
    """
    target, at = vectors[query], medoid
    while True:
        likeness = vectors[near[at]] @ target if len(near[at]) else np.zeros(0)
        if not len(likeness) or likeness.max() <= vectors[at] @ target:
            break
        at = int(near[at][likeness.argmax()])
    seen, found = np.zeros(len(vectors), bool), [np.array([query])]
    seen[[query, at]] = True
    front = np.unique([query, at])
    if at != query and vectors[at] @ target >= SIMILARITY:
        found.append(np.array([at]))
    while len(front):
        front = np.unique(np.concatenate([near[place] for place in front]))
        front = front[~seen[front]]
        seen[front] = True
        likeness = vectors[front] @ target
        found.append(front[likeness >= SIMILARITY])
        front = front[likeness >= SIMILARITY - SLACK]
    return np.concatenate(found)


def search_shards(members: DataFrame, graph: DataFrame) -> DataFrame:
    """(node, n_rows, n_nodes, near): for each vector of each shard, its links there and a node that connects it.

    Two vectors may meet in several shards; only the first that both have
    joined counts their link, for both. ``n_rows`` counts all copies, the
    vector's own included, and ``n_nodes`` different vectors. ``near`` joins
    all nodes that links within the shard connect.
    """
    lists = graph.groupBy("node").agg(F.collect_set("near").alias("neighbours"))

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(rows, "shard"):
            shards = table["shard"].to_numpy()
            for shard in np.unique(shards):
                own = table.filter(pa.array(shards == shard))
                order = np.argsort(own["node"].to_numpy())
                own = own.take(pa.array(order))
                nodes, copies, vectors = own["node"].to_numpy(), own["copies"].to_numpy(), matrix(own["vector"])
                near = []
                for listed in own["neighbours"].to_pylist():
                    places = np.searchsorted(nodes, np.array(listed or [], np.int64))
                    places = np.minimum(places, len(nodes) - 1)
                    near.append(places[nodes[places] == np.array(listed or [], np.int64)])
                medoid = int((vectors @ vectors.mean(axis=0)).argmax())
                label, joined = np.arange(len(nodes)), matrix(own["shards"])
                counts = np.zeros((2, len(nodes)), np.int64)
                for query in range(len(nodes)):
                    found = search_range(vectors, near, query, medoid)
                    earlier = joined[query][joined[query] < shard]
                    counted = found[~np.isin(joined[found], earlier).any(axis=1)]
                    counts[:, query] = copies[counted].sum(), len(counted)
                    labels = np.unique(label[found])
                    if len(labels) > 1:
                        label[np.isin(label, labels)] = labels[0]
                columns = [nodes, *counts, nodes[label]]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["node", "n_rows", "n_nodes", "near"])

    dealt = members.join(lists, "node", "left").repartition("shard").sortWithinPartitions("shard")
    return dealt.mapInArrow(batches, "node long, n_rows long, n_nodes long, near long")


def audit(nodes: DataFrame, found: DataFrame) -> float:
    """Share of the true links to other vectors that the search found, by brute force, averaged over vectors.

    Vectors are drawn until ``AUDITED_LINKED`` of them have links, at most
    ``MAX_AUDITS`` times; if none has a link, the share is 1. Copies of a
    vector are found without a search and don't count.
    """
    shares: list[float] = []
    place, last = F.xxhash64("node"), -(1 << 63)
    for _ in range(MAX_AUDITS):
        if len(shares) >= AUDITED_LINKED:
            break
        drawn = nodes.select("node", "vector", place.alias("place")).where(F.col("place") > last).orderBy("place").limit(AUDITED).toPandas()
        if drawn.empty:
            break
        last = int(drawn["place"].max())
        queries = nodes.sparkSession.sparkContext.broadcast(np.stack(drawn["vector"].to_list()))

        def batches(rows: Iterable[pa.RecordBatch], queries=queries) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                if batch.num_rows:
                    linked = (matrix(batch["vector"]) @ queries.value.T >= SIMILARITY).sum(axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(linked))), pa.array(linked)], ["query", "links"])

        true = nodes.select("vector").mapInArrow(batches, "query long, links long").groupBy("query").agg(F.sum("links"))
        true = dict(true.collect())
        known = dict(found.where(F.col("node").isin(drawn["node"].tolist())).select("node", "n_nodes").collect())
        pairs = [(true[at] - 1, known[node] - 1) for at, node in enumerate(drawn["node"].tolist())]
        shares += [min(1.0, got / links) for links, got in pairs if links > 0]
    return float(np.mean(shares)) if shares else 1.0


def link_embeddings(embeddings: DataFrame) -> DataFrame:
    """Link vectors whose cosine is ``SIMILARITY`` or more.

    Returns (vec_id, n_links, component_id, kept) for every row of
    ``embeddings(vec_id, embedding, ...)``: the number of other vectors linked
    to it, the smallest vec_id that links reach, and whether that is its own.
    Equal vectors are searched for once and counted as often as they occur.

    Pairs are verified in double precision, so none is below the similarity;
    some may be missed. The links of some vectors are counted by brute force
    (``audit``), and while fewer than ``MIN_RECALL`` of them were found, vectors
    join twice as many clusters. Null, zero, non-finite and incomplete vectors,
    vectors without an id and those of another length than most link with nothing.
    """
    tables = RunTables(embeddings.sparkSession, "embeddings")
    vectors = tables.write(unit_vectors(embeddings))
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = vectors.where(F.size("vector") == (lengths.length if lengths else 0))
    nodes = tables.write(usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    count = nodes.count()
    centres = nodes.orderBy(F.xxhash64("node", F.lit(1))).limit(min(MAX_CENTRES, count // SHARD_VECTORS + 1))
    centres = np.array([row.vector for row in centres.select("vector").collect()]).reshape(-1, 1 if not count else len(nodes.first().vector))
    overlap = OVERLAP
    while True:
        members = tables.write(shard_members(nodes, centres, overlap))
        found = tables.write(search_shards(members, tables.write(graph_links(members).distinct())))
        linked = tables.write(found.groupBy("node").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_nodes").alias("n_nodes")))
        if overlap >= len(centres) or audit(nodes, linked) >= MIN_RECALL:
            break
        overlap *= 2
    groups = connected_components(tables, found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    named = linked.select("node", (F.col("n_rows") - 1).alias("n_links")).join(groups, "node", "left")
    named = named.select("node", "n_links", F.coalesce("component", "node").alias("component_id"))
    named = tables.write(nodes.join(named, "node").select("vector", "n_links", "component_id"))
    linked = tables.write(vectors.join(named, "vector").select(F.col("vec_id").alias("of"), "n_links", "component_id").distinct())
    component: Column = F.coalesce("component_id", "vec_id")
    return embeddings.select("vec_id").join(linked, F.col("vec_id") == F.col("of"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
