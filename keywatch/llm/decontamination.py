"""Benchmark passages inside documents, found with q-gram counts and verified by alignment."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keywatch.llm.tables import share

Q = 8
MAX_EDITS = 0.1  # edits per character of an item
SLICE_CHARS = 4_000_000  # benchmark text that is broadcast and searched for at once
BATCH_CHARS = 500_000  # document text scanned at once
FILTER_BITS = 22
MATCH = "array<struct<item_id: long, edits: int, similarity: double>>"


def characters(text: str | None) -> np.ndarray:
    """UTF-16 units of lower-cased text with single spaces."""
    return np.frombuffer(" ".join((text or "").lower().split()).encode("utf-16-le", "surrogatepass"), np.uint16)


def gram_hashes(units: np.ndarray) -> np.ndarray:
    """Hash of the Q characters from each place on, by joining halves of 1, 2 and 4."""
    hashes, width = units.astype(np.uint64), 1
    factor = 0x9E3779B97F4A7C15
    while width < Q:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % 2**64, width * 2
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def alignment_edits(text: np.ndarray, starts: np.ndarray, widths: np.ndarray, items: list[np.ndarray]) -> np.ndarray:
    """Fewest edits that turn each item into a part of ``text`` on its band of diagonals.

    Row i of the band holds the costs of the first i characters of the item
    against text that ends on each diagonal; a part may start anywhere. All
    bands advance together, and an item's row stays once it is complete.
    """
    lengths, band = np.array([len(item) for item in items]), int(widths.max())
    letters = np.zeros((len(items), int(lengths.max())), np.uint16)
    for row, item in enumerate(items):
        letters[row, : len(item)] = item
    steps, limit = np.arange(band), len(text) - 1
    outside = steps >= widths[:, None]
    costs = np.where(outside, 1 << 20, 0)
    for place in range(letters.shape[1]):
        at = starts[:, None] + place + steps
        other = (text[np.clip(at, 0, limit)] != letters[:, place, None]) | (at < 0) | (at > limit)
        after = costs + other
        after[:, :-1] = np.minimum(after[:, :-1], costs[:, 1:] + 1)
        after = np.minimum.accumulate(after - steps, axis=1) + steps
        after[outside] = 1 << 20
        costs = np.where((place < lengths)[:, None], after, costs)
    return costs.min(axis=1)


class PassageIndex:
    """The q-grams of some benchmark items, with the edit budget of each item."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        coded = [(number, characters(text)) for number, text in items]
        coded = [(number, units) for number, units in coded if len(units) >= Q]
        self.ids, self.items = [number for number, _ in coded], [units for _, units in coded]
        lengths = np.array([len(units) for units in self.items], np.int64)
        # An item with k edits keeps at least length + 1 - Q - k * Q of its q-grams.
        self.edits = np.minimum((lengths * MAX_EDITS).astype(np.int64), (lengths - Q) // Q)
        self.needed = lengths + 1 - Q - self.edits * Q
        hashes = [gram_hashes(units) for units in self.items]
        places = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(found)) for found in hashes)])
        owners = np.repeat(np.arange(len(hashes)), [len(found) for found in hashes])
        flat = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(flat, kind="stable")
        self.places, self.owners = places[order], owners[order]
        self.hashes, self.first, self.many = np.unique(flat[order], return_index=True, return_counts=True)
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[flat >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, texts: list[str | None]) -> list[list[tuple[int, int, float]]]:
        """(item_id, edits, similarity) of the items that each text holds within their edit budget."""
        gap = np.zeros(Q, np.uint16)
        parts = [part for text in texts for part in (characters(text), gap)]
        text = np.concatenate([gap, *parts])
        ends = np.cumsum([len(part) for part in parts])[1::2] + len(gap)
        found: list[dict[int, int]] = [{} for _ in texts]
        hashes = gram_hashes(text)
        at = np.flatnonzero(self.present[hashes >> np.uint64(64 - FILTER_BITS)])
        gram = np.searchsorted(self.hashes, hashes[at])
        known = gram < len(self.hashes)
        known[known] = self.hashes[gram[known]] == hashes[at[known]]
        at, first, many = at[known], self.first[gram[known]], self.many[gram[known]]
        entry = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        owner, diagonal = self.owners[entry], np.repeat(at, many) - self.places[entry]
        # Bands are two steps wide and start at every step, so the diagonals of
        # an alignment within budget lie together in at least one of them.
        step = self.edits[owner] + 1
        keys = (owner << 40) + diagonal // step + (1 << 20)
        keys, counts = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
        keys = keys[counts >= self.needed[keys >> 40]]
        for start in range(0, len(keys), 512):
            owners, bands = keys[start : start + 512] >> 40, (keys[start : start + 512] & (1 << 40) - 1) - (1 << 20)
            steps = self.edits[owners] + 1
            edits = alignment_edits(text, bands * steps, steps * 2, [self.items[owner] for owner in owners.tolist()])
            middle = (bands + 1) * steps + np.array([len(self.items[owner]) for owner in owners.tolist()]) // 2
            holders = np.minimum(np.searchsorted(ends, middle, "right"), len(texts) - 1)
            for holder, owner, cost in zip(holders.tolist(), owners.tolist(), edits.tolist()):
                if cost <= self.edits[owner]:
                    found[holder][owner] = min(cost, found[holder].get(owner, cost))
        return [
            [(self.ids[owner], cost, 1 - cost / len(self.items[owner])) for owner, cost in sorted(own.items())]
            for own in found
        ]


def _search_udf(index: Callable[[], PassageIndex]) -> Callable[[str], Column]:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("similarity", pa.float64())]))

    @F.arrow_udf(MATCH)
    def found(texts: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
        matches = []
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(np.cumsum(lengths) // BATCH_CHARS)) + 1):
            if len(part):
                matches += index().search(texts.slice(int(part[0]), len(part)).to_pylist())
        return pa.array([[dict(zip(("item_id", "edits", "similarity"), one)) for one in own] for own in matches], kind)

    return found


def passage_searches(benchmark: DataFrame) -> Iterator[Callable[[str], Column]]:
    """Functions from a text column's name to the benchmark items it holds.

    Each searches for one slice of ``benchmark(item_id, text, ...)`` of about
    ``SLICE_CHARS`` characters, so what is broadcast stays bounded however
    large the benchmark is.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = chars // SLICE_CHARS + 1
    for number in range(slices):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == number).distinct().collect()
        index = share(benchmark.sparkSession, PassageIndex([tuple(row) for row in rows]))
        yield _search_udf(index)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that documents hold, whole, with up to a tenth of their characters edited.

    Returns (doc_id, item_id, edits, similarity) for every row of
    ``docs(doc_id, text, ...)`` and every item found in it; documents without
    one have no row. Case and the kind of white space don't matter. Null texts
    hold nothing; items shorter than ``Q`` characters are not searched for.
    """
    leaks = None
    for search in passage_searches(benchmark):
        found = docs.select("doc_id", F.explode(search("text")).alias("match")).select("doc_id", "match.*")
        leaks = found if leaks is None else leaks.union(found)
    return leaks


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all columns stay."""
    for search in passage_searches(benchmark):
        docs = docs.where(F.size(search("text")) == 0)
    return docs
