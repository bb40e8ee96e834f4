"""Token counts of byte-level BPE vocabularies, merged in rank order over numpy arrays."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywatch.llm.tables import share

MAX_TOKENS = 512
BATCH_CHARS = 1_000_000  # text whose pre-tokens are held and merged together
CACHED_PIECES = 1_000_000  # pieces of text whose counts a worker remembers
NO_RANK = np.int64(1 << 40)
SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
SPLIT = regex.compile(
    rf" ?\p{{L}}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
).findall
PIECES = re.compile(" *[^ ]+| +").findall


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(moved)) for byte in range(256)]


class Vocabulary:
    """The merges of a byte-level BPE vocabulary file as sorted arrays."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids, merges = stored["model"]["vocab"], stored["model"]["merges"]
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        self.size = len(ids)
        self.byte_ids = np.array([ids[character] for character in byte_characters()], np.int64)
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        specials = [regex.escape(token["content"]) for token in stored.get("added_tokens", [])]
        self.special = regex.compile("|".join(specials) or "(?!)")
        self.known: dict[str, int] = {}

    def pair_ranks(self, symbols: np.ndarray, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each place; a sequence's last symbol starts none."""
        keys = symbols[at] * self.size + symbols[np.minimum(at + 1, len(symbols) - 1)]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[found] == keys) & ~ends[at], self.ranks[found], NO_RANK)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each non-empty pre-token.

        All pre-tokens lie in one ragged array. Each round finds the lowest
        rank within every sequence and merges that pair everywhere in it;
        sequences without a pair left keep the symbols they have.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts, active = lengths.copy(), np.arange(len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.zeros(len(symbols), bool)
        ends[np.cumsum(lengths) - 1] = True
        ranks = self.pair_ranks(symbols, ends, np.arange(len(symbols)))
        while active.size:
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            places = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks < NO_RANK))
            # Overlapping pairs, as in "aaa": every second one of a run merges, from the left.
            order = np.arange(len(places))
            fresh = np.concatenate([[True], places[1:] != places[:-1] + 1])[: len(places)]
            places = places[(order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0]
            symbols[places] = self.merged[ranks[places]]
            ends[places] = ends[places + 1]
            kept, changed = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
            kept[places + 1], changed[places] = False, True
            counts[active] = merged_lengths = np.add.reduceat(kept, starts, dtype=np.int64)
            going = (lowest < NO_RANK) & (merged_lengths > 1)
            kept &= np.repeat(going, lengths)
            symbols, ends, ranks, changed = symbols[kept], ends[kept], ranks[kept], changed[kept]
            changed[:-1] |= changed[1:]
            places = np.flatnonzero(changed)
            ranks[places] = self.pair_ranks(symbols, ends, places)
            active, lengths = active[going], merged_lengths[going]
        return counts

    def count_texts(self, texts: list[str]) -> list[int]:
        """Tokens of each text.

        A text is cut before each run of spaces; no pre-token reaches over such
        a cut, so the count of a piece holds wherever it occurs and is
        remembered for later texts, up to ``CACHED_PIECES`` pieces.
        """
        parts = [self.special.split(text) for text in texts]
        pieces = [[piece for part in found for piece in PIECES(part)] for found in parts]
        unknown = set().union(*pieces).difference(self.known)
        if len(self.known) + len(unknown) > CACHED_PIECES:
            self.known = {}
            unknown = set().union(*pieces)
        if unknown:
            words = [SPLIT(piece) for piece in unknown]
            distinct = list({word for found in words for word in found})
            counts = dict(zip(distinct, self.count([word.encode() for word in distinct]).tolist()))
            self.known.update(zip(unknown, (sum(map(counts.__getitem__, found)) for found in words)))
        return [len(found) - 1 + sum(map(self.known.__getitem__, own)) for found, own in zip(parts, pieces)]


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Token count of every text in ``docs(doc_id, text, ...)``.

    Returns (doc_id, n_bytes, n_tokens, over_limit), one row per input row;
    over_limit marks texts of more than ``max_tokens`` tokens. A null text
    counts as empty. Special strings inside a text count as one token each.
    ``vocabulary_path`` is a tokenizer file of the byte-level BPE kind on the
    driver; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shared = share(docs.sparkSession, Vocabulary(path))

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sizes = np.cumsum(batch["n_bytes"].to_numpy()) // BATCH_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                tokens = pa.array(shared().count_texts(part["text"].to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["n_bytes"], tokens], ["doc_id", "n_bytes", "n_tokens"]
                )

    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = texts.mapInArrow(batches, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
