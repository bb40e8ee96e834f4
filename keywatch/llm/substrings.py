"""Removal of word passages that already occur earlier in a corpus.

Every run of ``WINDOW`` words is the start of a suffix of its document. In the
suffix tree of the corpus, suffixes that share those words lie below one node
of that depth, and all but the earliest are repeats. The tree is never built
whole: suffixes are split into groups by a short word sequence they contain,
groups that hold a single suffix are discarded by counting, and the nodes of
the others are found by sorting path hashes within a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keywatch.llm.tables import RunTables, key_groups, packed, unpacked

WINDOW = 20
PREFIX = 8  # words of the sequence that names a group
PARTS_PER_TASK = 4
FACTORS = {1: 0x9E3779B97F4A7C15}
for _width in (2, 4, 8, 16):
    FACTORS[_width] = FACTORS[_width // 2] ** 2 % 2**64
BLOCKS = "part int, hash binary, doc_id binary, place binary"


def path_hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each suffix start: the place of its group's sequence, that sequence's hash and the window's hash.

    The sequence is the one with the smallest hash inside the window, so equal
    windows belong to the same group wherever they occur.
    """
    hashes = {1: np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))}
    for width in (2, 4, 8, 16):
        half = hashes[width // 2]
        hashes[width] = half[: -width // 2] * np.uint64(FACTORS[width // 2]) + half[width // 2 :]
    count = len(words) - WINDOW + 1
    sequences = np.lib.stride_tricks.sliding_window_view(hashes[PREFIX], WINDOW - PREFIX + 1)
    places = np.argmin(sequences, axis=1) + np.arange(count)
    windows = hashes[16][:count] * np.uint64(FACTORS[4]) + hashes[4][16 : 16 + count]
    return places, hashes[PREFIX][places], windows


def blocks(part: np.ndarray, hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row per part, with its entries packed into binary columns."""
    order = np.argsort(part, kind="stable")
    numbers, starts = np.unique(part[order], return_index=True)
    columns = [
        pa.array([piece.tobytes() for piece in np.split(values[order], starts[1:])] if len(part) else [], pa.binary())
        for values in (hashes.astype(np.uint64), docs.astype(np.int64), places.astype(np.int32))
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers.astype(np.int32)), *columns], ["part", "hash", "doc_id", "place"]
    )


def entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kinds = (("hash", np.uint64), ("doc_id", np.int64), ("place", np.int32))
    return tuple(np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds)


def sequence_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """The group sequences of all documents, one entry for each place.

    A sequence that a task meets several times is sent on once, at place -1,
    and its own places are passed through with hash 0: so a passage that very
    many documents share doesn't gather in one part.
    """

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = (text.as_py() or b"").split()
                if len(words) >= WINDOW:
                    places, hashes, _ = path_hashes(words)
                    first = np.flatnonzero(np.diff(places, prepend=-1))
                    for column, values in zip(found, (hashes[first] | np.uint64(1), np.full(len(first), doc_id), places[first])):
                        column.append(values)
            if not found[0]:
                continue
            hashes, owners, places = map(np.concatenate, found)
            names, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            repeated, often = counts[inverse] > 1, names[counts > 1]
            hashes = np.concatenate([np.where(repeated, np.uint64(0), hashes), often])
            part = np.concatenate([np.where(repeated, owners % parts, names[inverse] % np.uint64(parts)), often % np.uint64(parts)])
            gone = np.full(len(often), -1)
            yield blocks(part.astype(np.int64), hashes, np.concatenate([owners, gone]), np.concatenate([places, gone]))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.where("doc_id IS NOT NULL").mapInArrow(batches, BLOCKS)


def shared_sequences(blocks: DataFrame) -> DataFrame:
    """(doc_id, place) of the sequences that occur more than once."""

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(rows, "part"):
            for part in np.unique(table["part"].to_numpy()):
                hashes, docs, places = entries(table.filter(pc.equal(table["part"], int(part))))
                _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
                kept = ((hashes == 0) | (counts[inverse] > 1)) & (places >= 0)
                yield pa.RecordBatch.from_arrays([pa.array(docs[kept]), pa.array(places[kept])], ["doc_id", "place"])

    return blocks.repartition("part").sortWithinPartitions("part").mapInArrow(batches, "doc_id long, place int")


def repeats(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which suffixes share their window with one that starts earlier."""
    order = np.lexsort((places, docs, hashes))
    fresh = np.diff(hashes[order], prepend=~hashes[order][:1]) != 0
    first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    found = np.zeros(len(order), bool)
    found[order] = (docs[order] != docs[first]) | (places[order] != places[first])
    return found


def window_blocks(texts: DataFrame, parts: int) -> DataFrame:
    """The suffixes in groups of ``texts(doc_id, packed, places)``, dealt by group.

    Of equal windows in one task only the earliest is sent on; the others are
    repeats already and pass through with hash 0.
    """

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [], [], [], []
            for doc_id, data, shared in zip(batch["doc_id"].to_pylist(), batch["packed"], batch["places"]):
                words = unpacked(data.as_py()).split()
                if len(words) < WINDOW:
                    continue
                places, groups, windows = path_hashes(words)
                starts = np.flatnonzero(np.isin(places, shared.values.to_numpy()))
                values = (groups[starts], windows[starts] | np.uint64(1), np.full(len(starts), doc_id), starts)
                for column, own in zip(found, values):
                    column.append(own)
            if found[0]:
                groups, windows, owners, starts = map(np.concatenate, found)
                windows = np.where(repeats(windows, owners, starts), np.uint64(0), windows)
                yield blocks((groups >> np.uint64(20)) % np.uint64(parts), windows, owners, starts)

    return texts.mapInArrow(batches, BLOCKS)


def repeated_runs(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, count): runs of suffixes whose window starts earlier as well."""

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(rows, "part"):
            for part in np.unique(table["part"].to_numpy()):
                hashes, docs, places = entries(table.filter(pc.equal(table["part"], int(part))))
                known = hashes == 0
                found = known.copy()
                found[~known] = repeats(hashes[~known], docs[~known], places[~known])
                docs, places = docs[found], places[found].astype(np.int64)
                order = np.lexsort((places, docs))
                docs, places = docs[order], places[order]
                first = np.flatnonzero((np.diff(docs, prepend=docs[:1] - 1) != 0) | (np.diff(places, prepend=-2) != 1))
                counts = np.diff(np.append(first, len(docs)))
                columns = [pa.array(docs[first]), pa.array(places[first], pa.int32()), pa.array(counts, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "count"])

    return blocks.repartition("part").sortWithinPartitions("part").mapInArrow(batches, "doc_id long, start int, count int")


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """Remove every word that a repeated passage of ``WINDOW`` words covers.

    A passage is repeated when the same words also start in a document of
    smaller doc_id, or earlier in the same one; passages are judged on the
    input, not on what is left. Returns (doc_id, n_words, n_removed,
    kept_sha256, kept_text) for every row of ``docs(doc_id, text, ...)``;
    kept_text joins the kept words with single spaces, kept_sha256 is its hash.
    Words lie between ASCII white space. Null texts have no words. Rows without
    a doc_id lose nothing, and rows that share one count as one document.
    Passages are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    tables, parts = RunTables(spark, "substrings"), PARTS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = shared_sequences(sequence_blocks(docs, parts)).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    texts = docs.select(F.col("doc_id").cast("long"), packed("text").alias("packed"))
    runs = repeated_runs(window_blocks(texts.join(tables.write(shared), "doc_id").select("doc_id", "packed", "places"), parts))
    runs = tables.write(runs.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts")))

    def cut(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            if not batch.num_rows:
                continue
            found = []
            for data, starts, counts in zip(batch["packed"], batch["starts"], batch["counts"]):
                words = (unpacked(data.as_py()) or b"").split()
                total = len(words)
                if starts.is_valid:
                    edges, first = np.zeros(total + 1, np.int64), starts.values.to_numpy()
                    np.add.at(edges, first, 1)
                    np.add.at(edges, np.minimum(first + counts.values.to_numpy() + WINDOW - 1, total), -1)
                    covered = np.cumsum(edges[:-1]) > 0
                    words = [words[at] for at in np.flatnonzero(~covered)]
                text = b" ".join(words)
                found.append((total, total - len(words), hashlib.sha256(text).hexdigest(), text.decode()))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    joined = texts.join(runs, "doc_id", "left").select("doc_id", "packed", "starts", "counts")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
