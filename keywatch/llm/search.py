"""Ranked lexical search: the best documents for every item of a query set."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keywatch.llm.tables import RunTables, share

TOP = 10
SLICE_BYTES = 1_000_000  # query text that one pass over the documents answers
BLOCK_CELLS = 8_000_000  # documents times query terms that are indexed and searched together
PIECE_BYTES = 1 << 22
NO_ID = (1 << 63) - 1
TERM_CHARACTERS = string.digits.encode() + string.ascii_letters.encode() + bytes(range(128, 256))
PLAIN = bytes(byte if byte in TERM_CHARACTERS else 32 for byte in range(256)).translate(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
)


def term_lists(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of UTF-8 text in order, a bounded piece at a time.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A-Z are lower-cased.
    """
    plain, start = (text or b"").translate(PLAIN), 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


class Queries:
    """Items with the number of times they hold each term, in flat arrays."""

    def __init__(self, item_ids: pa.Array, texts: Iterable[bytes | None]) -> None:
        bags = [Counter(term for terms in term_lists(text) for term in terms) for text in texts]
        self.item_ids = item_ids
        self.numbers = {term: number for number, term in enumerate(dict.fromkeys(term for bag in bags for term in bag))}
        self.terms = np.array([self.numbers[term] for bag in bags for term in bag], np.int64)
        self.times = np.array([times for bag in bags for times in bag.values()], np.int64)
        self.sizes = np.array([len(bag) for bag in bags], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def weigh(self, counts: np.ndarray) -> None:
        """Take the documents that hold each term, then their number and their terms in all."""
        *frequencies, self.documents, self.length = counts.tolist()
        self.weights = np.array(
            [math.floor(1000 * math.log((2 * self.documents + 2) / (2 * found + 1))) for found in frequencies], np.int64
        )

    def known(self, text: bytes | None) -> tuple[int, list[int]]:
        """Number of terms in the text, and the numbers of those that an item holds."""
        length, found = 0, []
        for terms in term_lists(text):
            length += len(terms)
            found += [number for number in map(self.numbers.get, terms) if number is not None]
        return length, found


class Block:
    """Posting lists of some documents, with tables that give the greatest impact in any range of a list.

    All lists lie in one array, ordered by term and document. Row k of the
    table names, for each place, the posting of greatest impact among the
    2^k that start there; two overlapping entries cover any range.
    """

    def __init__(self, queries: Queries, doc_ids: list[int], lengths: list[int], terms: list[np.ndarray]) -> None:
        self.queries, self.doc_ids, self.size = queries, np.array(doc_ids, np.int64), len(doc_ids)
        owners = np.repeat(np.arange(self.size), [len(found) for found in terms])
        self.keys, times = np.unique(np.concatenate(terms) * self.size + owners, return_counts=True)
        held = np.bincount(self.keys, minlength=len(queries.numbers) * self.size)
        self.before = np.concatenate([[0], np.cumsum(held)]).astype(np.int32)  # postings before each term and document
        longer = np.array([25 + 75 * length * queries.documents // queries.length for length in lengths], np.int64)
        self.impacts = queries.weights[self.keys // self.size] * (
            1_000_000_000 * times // (1000 * times + 8 * longer[self.keys % self.size])
        )
        longest = np.bincount(self.keys // self.size).max(initial=1)
        self.peaks = np.zeros((int(longest).bit_length(), len(self.keys)), np.int32)
        self.peaks[0] = np.arange(len(self.keys))
        for level in range(1, len(self.peaks)):
            step, above = 1 << level - 1, self.peaks[level - 1]
            self.peaks[level] = above
            self.peaks[level, :-step] = self.greater(above[:-step], above[step:])

    def greater(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.where(self.impacts[one] >= self.impacts[other], one, other)

    def bounds(self, items: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greatest score that a document from ``low`` up to ``high`` can have, and the document of greatest single impact.

        The bound sums each term's greatest impact in the interval, so that of
        one document is its score.
        """
        sizes = self.queries.sizes[items]
        owner = np.repeat(np.arange(len(items)), sizes)
        place = np.arange(len(owner)) + np.repeat(self.queries.starts[items] - (np.cumsum(sizes) - sizes), sizes)
        first = self.queries.terms[place] * self.size
        left, right = self.before[first + low[owner]], self.before[first + high[owner]]
        held = np.flatnonzero(right > left)
        left, right, owner = left[held], right[held], owner[held]
        level = np.frexp(right - left)[1] - 1
        peak = self.greater(self.peaks[level, left], self.peaks[level, right - (1 << level)])
        values = self.queries.times[place[held]] * self.impacts[peak]
        total, split = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
        if len(held):
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            total[owner[begins]] = np.add.reduceat(values, begins)
            most = np.repeat(np.maximum.reduceat(values, begins), np.diff(begins, append=len(owner)))
            strongest = np.flatnonzero(values == most)[::-1]
            split[owner[strongest]] = self.keys[peak[strongest]] % self.size
        return total, split


def leading(items: np.ndarray, scores: np.ndarray, ties: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` greatest scores of each item, equal ones by ascending tie value."""
    order = np.lexsort((ties, -scores, items))
    ranked = items[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < count]


class Search:
    """The best documents found so far for each item."""

    def __init__(self, queries: Queries, top: int) -> None:
        self.queries, self.top = queries, top
        self.found = np.zeros((3, 0), np.int64)  # items, scores, doc_ids
        self.least = np.ones(len(queries.sizes), np.int64)  # score that a further document must reach

    def add(self, items: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        found = np.concatenate([self.found, [items, scores, doc_ids]], axis=1)
        self.found = found[:, leading(*found, self.top)]
        items, counts = np.unique(self.found[0], return_counts=True)
        full = np.cumsum(counts)[counts == self.top] - 1
        self.least[self.found[0, full]] = self.found[1, full]

    def visit(self, block: Block) -> None:
        """Best first: split the intervals of greatest bound until no bound reaches an item's ``top`` best scores.

        An interval is split at its document of greatest impact, whose score
        is then known. The intervals of all items are handled together, more
        of them in each step.
        """
        items = np.flatnonzero(self.queries.sizes)
        low, high = np.zeros_like(items), np.full_like(items, block.size)
        waiting, width = np.zeros((5, 0), np.int64), 8
        while items.size:
            bound, split = block.bounds(items, low, high)
            single = high - low == 1
            scored = single & (bound >= self.least[items])
            self.add(items[scored], bound[scored], block.doc_ids[low[scored]])
            waiting = np.concatenate([waiting, np.stack([items, low, high, bound, split])[:, ~single]], axis=1)
            waiting = waiting[:, waiting[3] >= self.least[waiting[0]]]
            chosen = leading(waiting[0], waiting[3], waiting[1], width)
            items, low, high, _, split = waiting[:, chosen]
            waiting = np.delete(waiting, chosen, axis=1)
            items, low, high = np.tile(items, 3), np.concatenate([low, split, split + 1]), np.concatenate([split, split + 1, high])
            filled = high > low
            items, low, high, width = items[filled], low[filled], high[filled], width * 2


def blocks(queries: Queries, rows: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    doc_ids, lengths, terms = [], [], []
    for batch in rows:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            length, found = queries.known(text.as_py())
            if found:
                doc_ids.append(doc_id)
                lengths.append(length)
                terms.append(np.array(found, np.int64))
            if len(doc_ids) * len(queries.numbers) >= BLOCK_CELLS:
                yield Block(queries, doc_ids, lengths, terms)
                doc_ids, lengths, terms = [], [], []
    if doc_ids:
        yield Block(queries, doc_ids, lengths, terms)


def answers(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(item_id, number, score, doc_id): the ``top`` best documents that each task found for each item."""
    spark, terms = docs.sparkSession, len(queries.numbers)
    plain = share(spark, queries)

    def count(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(terms + 2, np.int64)
        for batch in rows:
            for text in batch["text"]:
                length, found = plain().known(text.as_py())
                counts[list(set(found))] += 1
                counts[terms:] += length > 0, length
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(terms + 2, np.int64)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    queries.weigh(counts)
    weighed = share(spark, queries)

    def look_up(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(weighed(), top)
        for block in blocks(weighed(), rows):
            search.visit(block)
        items, scores, doc_ids = map(pa.array, search.found)
        yield pa.RecordBatch.from_arrays(
            [weighed().item_ids.take(items), items, scores, doc_ids], ["item_id", "number", "score", "doc_id"]
        )

    return docs.mapInArrow(look_up, "item_id long, number long, score long, doc_id long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs(doc_id, text, ...)`` that score highest for each of ``items(item_id, text, ...)``.

    Returns (item_id, rank, doc_id, score), rank 1 the best. A term's score in
    a document grows with its rarity and its share of the text; an item's is
    the sum over its terms, repeats included, in whole numbers. Documents
    without a common term are not returned; equal scores go by ascending
    doc_id, missing ids last. Null texts hold no terms. Repeated documents
    all count. Rows of ``items`` that share an item_id, or have none, are one
    item with the smallest of their texts.

    The documents are read twice, to count terms and to search; items beyond
    ``SLICE_BYTES`` of text take another pass.
    """
    tables = RunTables(docs.sparkSession, "search")
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    items = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").cast("binary").alias("text"))
    items = tables.write(items)
    slices = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_BYTES + 1
    found = []
    for number in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == number).toArrow()
        queries = Queries(part["item_id"].combine_chunks(), part["text"].to_pylist())
        found.append(tables.write(answers(texts, queries, top)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
