"""Multi-pattern substring search in one pass over each text.

An Aho-Corasick automaton finds every occurrence of every pattern, overlaps
included. The lexicon entries travel to executors as a broadcast variable;
each task builds the automaton once and keeps it for later batches.
Texts and patterns arrive lower-cased by Spark.
"""

from __future__ import annotations

import sys

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keywatch.schemas import MATCH_TYPE

_AUTOMATA: dict[int, object] = {}
_FIELDS = ("category", "keyword", "severity")


def _automaton(broadcast):
    """(automaton, places of empty needles, matches) for broadcast entries."""
    key = broadcast.id if hasattr(broadcast, "id") else id(broadcast)
    found = _AUTOMATA.get(key)
    if found is None:
        machine = ahocorasick.Automaton()
        by_needle: dict[str, list[int]] = {}
        for place, (needle, *_) in enumerate(broadcast.value):
            if needle is not None:
                by_needle.setdefault(needle, []).append(place)
        # An empty needle occurs in every non-empty text.
        empty = by_needle.pop("", [])
        for needle, places in by_needle.items():
            machine.add_word(needle, places)
        if by_needle:
            machine.make_automaton()
        matches = [dict(zip(_FIELDS, entry)) for _, *entry in broadcast.value]
        found = _AUTOMATA[key] = (machine if by_needle else None, empty, matches)
    return found


def matched_entries(lowered: Column, entries_broadcast) -> Column:
    """The (category, keyword, severity) of the broadcast entries (needle,
    category, keyword, severity) whose needle occurs in ``lowered``, in their
    order; an empty array for null or empty text."""
    kind = pa.list_(pa.struct([(name, pa.string()) for name in _FIELDS]))

    @F.arrow_udf(ArrayType(MATCH_TYPE))
    def find(texts: pa.Array) -> pa.Array:
        machine, empty, matches = _automaton(entries_broadcast)

        def hits(text):
            if not text:
                return []
            found: set[int] = set(empty)
            if machine is not None:
                for _, places in machine.iter(text):
                    found.update(places)
            return [matches[place] for place in sorted(found)]

        return pa.array([hits(text) for text in texts.to_pylist()], kind)

    return find(lowered)


# Python workers may not have this package installed; the UDF carries this
# module's code instead of importing it by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
