"""Language identification by cross-parsing against reference texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keywatch.llm.tables import share

REFERENCE_CHARS = 20_000  # letters of labelled text that each language learns from
REFERENCE_TEXTS = 50  # labelled texts those letters are drawn from, per language
LETTERS = 60  # most frequent letters with a symbol of their own; others share one
PIECE = 256  # symbols parsed in one run; longer texts are parsed in several
LANES = 1 << 15  # pieces parsed side by side
SPACE, RARE, PAD = 0, LETTERS + 1, LETTERS + 2
UNKNOWN = "und"
LETTER_POINTS = np.fromiter((chr(point).isalpha() for point in range(0x32400)), bool)


def letters_of(text: str) -> np.ndarray:
    """Code points of lower-cased text, each run of other characters as one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = LETTER_POINTS[np.minimum(points, len(LETTER_POINTS) - 1)]
    points = np.where(letter, points, 32)
    return points[letter | np.concatenate([[False], letter[:-1]])]


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Transitions [state, symbol] of the automaton that accepts every substring.

    State 0 is the start and doubles as "no transition". The padding symbol
    keeps any state.
    """
    moves: list[dict[int, int]] = [{}]
    lengths, links, last = [0], [-1], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at, last = last, state
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = links[at]
        if at >= 0:
            target = moves[at][symbol]
            if lengths[target] != lengths[at] + 1:
                moves.append(dict(moves[target]))
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                links[target] = copy = len(moves) - 1
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = links[at]
                target = copy
            links[state] = target
    table = np.zeros((len(moves), PAD + 1), np.int32)
    for state, row in enumerate(moves):
        table[state, list(row)] = list(row.values())
    table[:, PAD] = np.arange(len(moves))
    return table


def phrase_counts(pieces: np.ndarray, automaton: np.ndarray) -> np.ndarray:
    """Phrases of each row of ``pieces``: longest matches with the reference, from left to right."""
    moves, width = automaton.ravel(), automaton.shape[1]
    state = np.zeros(len(pieces), np.int32)
    phrases = np.ones(len(pieces), np.int32)
    for column in np.ascontiguousarray(pieces.T):
        after = moves[state * width + column]
        ended = np.flatnonzero((after == 0) & (column != PAD))
        phrases[ended] += 1
        after[ended] = moves[column[ended]]
        state = after
    return phrases


class LanguageModel:
    """One suffix automaton per language over a shared alphabet."""

    def __init__(self, references: dict[str, str]) -> None:
        points = {language: letters_of(text) for language, text in references.items()}
        points = {language: found[:REFERENCE_CHARS] for language, found in points.items()}
        frequent = Counter(np.concatenate([np.zeros(0, np.uint32), *points.values()]).tolist())
        frequent.pop(32, None)
        self.symbols = np.full(0x110000, RARE, np.uint8)
        self.symbols[32] = SPACE
        for symbol, (point, _) in enumerate(frequent.most_common(LETTERS), 1):
            self.symbols[point] = symbol
        self.languages = sorted(points)
        self.automata = [suffix_automaton(self.symbols[points[name]].tolist()) for name in self.languages]
        # A phrase is named by its place in the reference and the letter that ends it. That
        # costs more in a long reference, which makes references of any length comparable.
        self.costs = np.array([np.log(max(len(points[name]), 1) * LETTERS) for name in self.languages])

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        coded = [self.symbols[letters_of(text or "")] for text in texts]
        lengths = np.array([len(codes) for codes in coded], np.int64)
        counts = -(-lengths // PIECE)
        flat = np.full(int(counts.sum()) * PIECE, PAD, np.uint8)
        starts = (np.cumsum(counts) - counts) * PIECE
        for start, codes in zip(starts.tolist(), coded):
            flat[start : start + len(codes)] = codes
        pieces, owner = flat.reshape(-1, PIECE), np.repeat(np.arange(len(texts)), counts)
        phrases = np.zeros((len(self.languages), len(texts)))
        for row, automaton in enumerate(self.automata):
            for at in range(0, len(pieces), LANES):
                found = phrase_counts(pieces[at : at + LANES], automaton)
                phrases[row] += np.bincount(owner[at : at + LANES], found, len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        phrases *= self.costs[:, None]
        ordered = np.sort(phrases, axis=0)
        second = ordered[min(1, len(ordered) - 1)]
        known = lengths > 0
        score = np.where(known, second / np.maximum(second + ordered[0], 1), 0.0)
        best = phrases.argmin(axis=0)
        return [self.languages[at] if ok else UNKNOWN for at, ok in zip(best.tolist(), known.tolist())], score


def held_out(folds: int, fold: int) -> Column:
    """True for the documents whose CRC-32 of the id as text falls into ``fold`` of ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from a bounded sample of ``labelled(doc_id, text, lang, ...)``.

    Each language gives its first ``REFERENCE_TEXTS`` texts in order of a hash
    of their ids, and ``REFERENCE_CHARS`` letters of those. Rows without a
    language or a letter teach nothing.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = usable.select("doc_id", "lang", F.row_number().over(order).alias("place"))
    drawn = F.broadcast(drawn.where(F.col("place") <= REFERENCE_TEXTS).select("doc_id", "place"))
    rows = usable.join(drawn, "doc_id").select("lang", "place", F.substring("text", 1, REFERENCE_CHARS).alias("part"))
    references: dict[str, str] = {}
    for row in sorted(rows.collect()):
        references[row.lang] = references.get(row.lang, "") + " " + row.part
    return LanguageModel(references)


def identify_languages(docs: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """Predict the language of every text in ``docs(doc_id, text, lang, ...)``.

    Returns (doc_id, held_out, lang_pred, score) per row. The model learns
    from the rows outside the held-out fold only, and sees nothing but texts
    when it predicts. A text's language is the one whose reference text covers
    its letters with the cheapest phrases, each costing the logarithm of the
    reference's length; ties go to the first name. Score is the runner-up's
    share of the best two costs, so 0.5 is a tie. A
    text that is null or has no letter, or any text when nothing was labelled,
    gets ``und`` and score 0.
    """
    model = share(docs.sparkSession, learn_languages(docs.where(~held_out(folds, fold))))

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            languages, scores = model().predict(batch["text"].to_pylist())
            columns = [batch["doc_id"], batch["held_out"], pa.array(languages, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), held_out(folds, fold).alias("held_out"), "text")
    return texts.mapInArrow(batches, "doc_id long, held_out boolean, lang_pred string, score double")
