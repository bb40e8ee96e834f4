"""Near spellings of keywords, found in one pass over each text.

An edit leaves one half of a keyword as it is, unless it swaps the two
letters in the middle. Every near spelling therefore starts with the first
half, ends with the second half, or is the keyword with its middle swapped.
An Aho-Corasick automaton finds these at word boundaries, and only the few
places found are compared letter by letter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

SPELLING_TYPE = StructType([StructField(name, StringType()) for name in ("category", "keyword", "spelling")])
_FIELDS = pa.list_(pa.struct([(field.name, pa.string()) for field in SPELLING_TYPE]))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether the texts are equal or one insertion, deletion, replacement or swap of neighbours apart."""
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((at for at, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = next((at for at, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - end], b[: len(b) - end]
    return max(len(a), len(b)) <= 1 or (len(a) == len(b) == 2 and a == b[::-1])


class Spellings:
    """Keywords with the pieces of them that near spellings keep."""

    def __init__(self, entries: list[tuple[str, str, str, str]]) -> None:
        """``entries`` are (compared text, lower-cased pattern, category, pattern)."""
        self.entries, pieces = entries, {}
        for place, (text, *_) in enumerate(entries):
            half = len(text) // 2
            swapped = text[: half - 1] + text[half] + text[half - 1] + text[half + 1 :]
            for piece, starts in ((f" {text[:half]}", True), (f"{text[half:]} ", False), (f" {swapped} ", True)):
                pieces.setdefault(piece, []).append((place, starts, len(piece)))
        self.machine = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.machine.add_word(piece, places)
        if pieces:
            self.machine.make_automaton()

    def near(self, compared: str) -> Iterator[tuple[int, str]]:
        """(entry, spelling) of every run of whole words that is near an entry's text."""
        text = f" {compared} "
        for last, found in self.machine.iter(text) if self.entries else ():
            for place, starts, length in found:
                keyword = self.entries[place][0]
                for size in range(len(keyword) - 1, len(keyword) + 2):
                    start = last - length + 2 if starts else last - size
                    end = start + size
                    whole = start > 0 and end < len(text) and text[start - 1] == text[end] == " "
                    if whole and one_edit_apart(keyword, text[start:end]):
                        yield place, text[start:end]


def near_spellings(lowered: Column, compared: Column, entries: Broadcast) -> Column:
    """Distinct (category, keyword, spelling) near the broadcast entries, without
    entries whose pattern ``lowered`` contains; empty for null or empty text."""

    @F.arrow_udf(ArrayType(SPELLING_TYPE))
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = Spellings(entries.value)
        for texts, words in batches:
            rows = []
            for text, own in zip(texts.to_pylist(), words.to_pylist()):
                found = sorted(set(known.near(own))) if own else []
                named = ((known.entries[place], spelling) for place, spelling in found)
                rows.append([(entry[2], entry[3], spelling) for entry, spelling in named if entry[1] not in text])
            fields = [dict(zip(SPELLING_TYPE.names, row)) for found in rows for row in found]
            ends = [0]
            for found in rows:
                ends.append(ends[-1] + len(found))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(fields, _FIELDS.value_type))

    return find(lowered, compared)


# Python workers may not have this package installed; the UDF carries this
# module's code instead of importing it by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
