"""Near-duplicate documents by SimHash, searched with pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keywatch.llm.tables import RunTables, connected_components, group_bounds, key_groups, spanning_links

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BAND = 8  # distances to the first pivot that share a partition
PIVOTS = np.random.default_rng(1).integers(0, 2**64, 16, dtype=np.uint64)
SALTS = np.random.default_rng(2).integers(0, 2**64, 256, dtype=np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of UTF-8 text, A-Z lower-cased; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return majority_bits(np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = len(words) - shingle_words + 1
    return majority_bits(np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, count))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed 64-bit integer."""

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [text_fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(batches, "doc_id long, fingerprint long")


def block_masks(max_bits: int) -> list[np.uint64]:
    """Masks of every two of ``max_bits + 2`` bit blocks.

    Fingerprints that differ in ``max_bits`` bits agree on at least two blocks.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [np.uint64(a | b) for a, b in combinations(blocks, 2)]


def block_rows(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint, node): each fingerprint under every key that a near one may share.

    A key holds two bit blocks and a band of distances to the first pivot.
    Near fingerprints differ by at most ``max_bits`` in that distance, so a
    fingerprint close to the lower edge of its band also joins the band below.
    """
    masks = block_masks(max_bits)

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints, nodes = (batch[name].to_numpy(zero_copy_only=False) for name in ("fingerprint", "node"))
            bits = prints.view(np.uint64)
            distance = np.bitwise_count(bits ^ PIVOTS[0]).astype(np.int64)
            band, low = distance // BAND, (distance % BAND < max_bits) & (distance >= BAND)
            for number, mask in enumerate(masks):
                block = (bits & mask) ^ SALTS[number]
                keys = np.concatenate([block ^ SALTS[128 + band], block[low] ^ SALTS[127 + band[low]]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys.view(np.int64)),
                        pa.array(np.concatenate([prints, prints[low]])),
                        pa.array(np.concatenate([nodes, nodes[low]])),
                    ],
                    ["key", "fingerprint", "node"],
                )

    return prints.select("fingerprint", "node").mapInArrow(batches, "key long, fingerprint long, node long")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the nodes of distinct fingerprints at ``max_bits`` or fewer bits.

    Within a key, a table of distances to all pivots is computed first; a
    pair whose distances to any pivot differ by more than ``max_bits`` is
    discarded, and the pairs left are verified bit by bit.
    """

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(rows):
            prints = table["fingerprint"].to_numpy().view(np.uint64)
            nodes, ends = table["node"].to_numpy(), ([], [])
            for start, end in group_bounds(table["key"].to_numpy()):
                group = prints[start:end]
                pivots = np.bitwise_count(group[:, None] ^ PIVOTS).astype(np.int8)

                def near(item: int, others: np.ndarray, group=group, pivots=pivots) -> np.ndarray:
                    hit = np.abs(pivots[others] - pivots[item]).max(axis=1) <= max_bits
                    hit[hit] = np.bitwise_count(group[others[hit]] ^ group[item]) <= max_bits
                    return hit

                for item, others in spanning_links(end - start, near):
                    ends[0].append(np.full(len(others), nodes[start + item]))
                    ends[1].append(nodes[start + others])
            if ends[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(end)) for end in ends], ["a", "b"])

    keyed = block_rows(prints, max_bits).repartition("key").sortWithinPartitions("key")
    return keyed.mapInArrow(batches, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by ``max_bits`` or fewer differing bits.

    Returns (doc_id, fingerprint as 16 hex digits, component_id) for every row
    of ``docs(doc_id, text, ...)``; component_id is the smallest doc_id of the
    group. Null and blank texts share fingerprint zero. Repeated rows are all
    returned. A null doc_id never names a group that has another id. Other
    columns are ignored.

    Equal fingerprints are one node of the search, named by their smallest
    doc_id, however many copies they stand for.
    """
    tables = RunTables(docs.sparkSession, "simhash")
    prints = tables.write(fingerprints(docs, shingle_words))
    nodes = tables.write(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(tables, near_links(nodes.where("node IS NOT NULL"), max_bits))
    named = tables.write(
        nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first_of_groups(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` without the documents that have a near copy of smaller doc_id."""
    copies = simhash_groups(docs, **options).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
